"""feedlens: analytics over social-media page feeds, written as Spark DataFrame jobs.

The library turns landed page-feed data (raw JSON response pages and an archive of
post snapshots) into a typed post table, reports on comments, posting dates and text
lengths, cleans and tokenizes English and Arabic text, counts words, and builds
bag-of-words features with a reproducible train/test split and min-max scaling.

Every operator is a lazy ``DataFrame -> DataFrame`` function built from Spark's own
expressions, so Catalyst can prune columns, push filters into the Parquet scan and
pre-aggregate before each shuffle.
"""

__version__ = "0.1.0"

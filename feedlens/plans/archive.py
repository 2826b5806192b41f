"""Queries over the snapshot archive itself: the current post table, copies, late rows, upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from feedlens.plans.common import CURRENT_POSTS_SQL, write_table
from feedlens.plans.ingest import FLAT_POSTS_SQL
from feedlens.session import job_folder
from feedlens.sinks import latest_version
from feedlens.sources import snapshots as S
from feedlens.sources.responses import flatten_checked, with_validity
from feedlens.sources.tables import read_responses, read_snapshots

MERGED_POST_COLUMNS = [
    "post_id", "account_id", "fetched_at", "created_time", "message", "description", "link", "comment_count", "source",
]


def current_posts(spark: SparkSession, tables_dir: str, output_dir: str | None = None, resume: bool = False) -> DataFrame:
    """Write the current post table (latest snapshot per post) and return it as written."""
    folder = job_folder(spark, "current-posts", output_dir, resume)
    return write_table(S.current_posts(read_snapshots(spark, tables_dir)), folder, "current_posts")


def duplicate_snapshot_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.duplicate_snapshot_rows(read_snapshots(spark, tables_dir))


def late_snapshot_rows(spark: SparkSession, tables_dir: str, max_delay_seconds: int = 86_400) -> DataFrame:
    return S.late_snapshot_rows(read_snapshots(spark, tables_dir), max_delay_seconds)


def description_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.description_edits(read_snapshots(spark, tables_dir))


def post_state_history(spark: SparkSession, tables_dir: str, output_dir: str | None = None, resume: bool = False) -> DataFrame:
    """Write every state of every post with the time it was valid, and return the table as written.

    :func:`feedlens.sources.snapshots.posts_as_of` gives the post table of any time from it.
    """
    folder = job_folder(spark, "post-states", output_dir, resume)
    return write_table(S.post_states(read_snapshots(spark, tables_dir)), folder, "post_states")


def upsert_posts(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert ``incoming`` posts into ``existing`` by post_id: the latest fetched_at wins.

    On equal fetched_at a 'response' row beats a 'snapshot' row, then the larger
    response_id wins. The result keeps the same columns, so merging the same input again
    changes nothing. Both sides are unioned and reduced with a per-post top-1, whose
    partial step runs before the shuffle on post_id.
    """
    both = existing.select(*MERGED_POST_COLUMNS, "response_id").unionByName(
        incoming.select(*MERGED_POST_COLUMNS, "response_id")
    )
    order = Window.partitionBy("post_id").orderBy(
        F.desc("fetched_at"),
        F.desc(F.col("source") == "response"),
        F.desc_nulls_last("response_id"),
    )
    return (
        both.withColumn("_rank", F.row_number().over(order))
        .filter(F.col("_rank") == 1)
        .drop("_rank")
    )


def snapshot_candidates(snapshots: DataFrame) -> DataFrame:
    return S.current_posts(snapshots).select(
        *[c for c in MERGED_POST_COLUMNS if c != "source"],
        F.lit("snapshot").alias("source"),
        F.lit(None).cast("string").alias("response_id"),
    )


def response_candidates(responses: DataFrame) -> DataFrame:
    # Copies of a response may stay here: the upsert keeps one row per post.
    return flatten_checked(with_validity(responses)).select(
        *[c for c in MERGED_POST_COLUMNS if c != "source"],
        F.lit("response").alias("source"),
        "response_id",
    )


def merge_feed_posts(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, resume: bool = False, update: bool = False
) -> DataFrame:
    """Upsert the posts of the landed feed responses into the post table of the archive.

    The merged table is written to ``output_dir`` (by default a new folder under the
    checkpoint folder) and returned as written, without the helper ``response_id``. With
    ``update``, the newest table merged into ``output_dir`` before is brought up to date: its
    posts stay, unless a later state of them has come in.
    """
    before = latest_version(spark, output_dir, "run-", "posts") if update and output_dir else None
    folder = job_folder(spark, "merged-posts", output_dir, resume)
    merged = upsert_posts(
        snapshot_candidates(read_snapshots(spark, tables_dir)),
        response_candidates(read_responses(spark, tables_dir)),
    )
    if before:
        merged = upsert_posts(spark.read.parquet(before), merged)
    return write_table(merged, folder, "posts").select(*MERGED_POST_COLUMNS)


CURRENT_POSTS_TABLE_SQL = f"WITH {CURRENT_POSTS_SQL}\nSELECT * FROM posts"

DUPLICATE_SNAPSHOT_ROWS_SQL = """
SELECT snapshot_id, count(*) AS copies FROM post_snapshots GROUP BY snapshot_id HAVING count(*) > 1"""

LATE_SNAPSHOT_ROWS_SQL = """
SELECT DISTINCT snapshot_id, post_id, fetched_at,
       CAST(floor((epoch_us(landed_at) - epoch_us(fetched_at)) / 1000000) AS BIGINT) AS delay_seconds
FROM post_snapshots WHERE epoch_us(landed_at) - epoch_us(fetched_at) > CAST(86400 AS BIGINT) * 1000000"""

# DuckDB: the snapshot posts and the response posts, one row per post_id by the upsert rule.
MERGE_FEED_POSTS_SQL = FLAT_POSTS_SQL + "," + CURRENT_POSTS_SQL + """,
candidates AS (
  SELECT post_id, account_id, fetched_at, created_time, message, description, link, comment_count,
         'snapshot' AS source, CAST(NULL AS VARCHAR) AS response_id FROM posts
  UNION ALL
  SELECT post_id, account_id, fetched_at, created_time, message, description, link, comment_count,
         'response', response_id FROM flat)
SELECT post_id, account_id, fetched_at, created_time, message, description, link, comment_count, source
FROM candidates
QUALIFY row_number() OVER (PARTITION BY post_id
                           ORDER BY fetched_at DESC, (source = 'response') DESC, response_id DESC NULLS LAST) = 1"""

POST_STATE_HISTORY_SQL = """
WITH seen AS (
  SELECT post_id, fetched_at, account_id, created_time, message, description, link,
         CAST(COALESCE(comments.summary.total_count, 0) AS INTEGER) AS comment_count
  FROM post_snapshots QUALIFY row_number() OVER (PARTITION BY post_id, fetched_at ORDER BY snapshot_id DESC) = 1),
marked AS (
  SELECT *, row(account_id, created_time, message, description, link, comment_count) AS state,
         row_number() OVER w AS nth, lag(row(account_id, created_time, message, description, link, comment_count)) OVER w AS before
  FROM seen WINDOW w AS (PARTITION BY post_id ORDER BY fetched_at))
SELECT post_id, fetched_at AS valid_from, lead(fetched_at) OVER (PARTITION BY post_id ORDER BY fetched_at) AS valid_to,
       account_id, created_time, message, description, link, comment_count
FROM (SELECT * FROM marked WHERE nth = 1 OR state IS DISTINCT FROM before)"""

DESCRIPTION_EDITS_SQL = """
WITH obs AS (SELECT DISTINCT ON (snapshot_id) post_id, snapshot_id, fetched_at, description FROM post_snapshots),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY fetched_at, snapshot_id) AS r_first,
            row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC, snapshot_id DESC) AS r_last,
            count(*) OVER (PARTITION BY post_id) AS snapshots
  FROM obs)
SELECT f.post_id, f.snapshots, f.fetched_at AS first_fetched_at, l.fetched_at AS last_fetched_at,
       CAST(length(f.description) AS INTEGER) AS first_length, CAST(length(l.description) AS INTEGER) AS last_length,
       COALESCE(suffix(l.description, ' (edited)'), false) AS marked_edited
FROM ranked f JOIN ranked l ON f.post_id = l.post_id AND f.r_first = 1 AND l.r_last = 1
WHERE f.description IS DISTINCT FROM l.description"""

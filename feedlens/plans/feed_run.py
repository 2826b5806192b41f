"""The whole analysis as one job: landed responses to reports and scaled features.

Steps, each written to its own folder under the output folder:

1. quarantine: invalid responses and invalid posts, with reasons;
2. posts: the numbered post table of valid posts;
3. reports: profile, comment, posting-date and text-length reports over the posts;
4. words: description word counts and word-cloud records (JSON Lines);
5. features: bag-of-words vectors of descriptions, split by a hash of the post id and
   min-max scaled with training ranges.

A step whose output is already committed in the output folder is skipped, so a rerun
after a stop continues where the last run ended; outputs are written once and never
replaced (:mod:`feedlens.sinks`). Every step's output depends only on the input, so
resuming or running from scratch gives the same tables.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators import features as M
from feedlens.operators import lengths as L
from feedlens.operators import profile as P
from feedlens.operators import words as W
from feedlens.plans.dates import posting_date_parts
from feedlens.plans.engagement import comment_activity_parts
from feedlens.plans.features import FEATURE_SEED, fit_bag_of_words, require_terms
from feedlens.plans.ingest import FLAT_POSTS_SQL
from feedlens.plans.words import tokens_sql, word_cloud_records
from feedlens.session import job_folder
from feedlens.sinks import committed, write_once
from feedlens.sources import responses as R
from feedlens.sources.snapshots import POST_COLUMNS
from feedlens.sources.tables import read_responses


class _Steps:
    """Steps of one run; a step whose output is already committed is not run again."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def parquet(self, name: str, build) -> DataFrame:
        path = os.path.join(self.folder, name)
        if not committed(self.spark, path):
            write_once(build(), path)
        return self.spark.read.parquet(path)

    def parquet_many(self, builds: dict, parallelism: int = 4) -> dict[str, DataFrame]:
        """Run independent steps side by side from a few driver threads."""
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            futures = {name: pool.submit(self.parquet, name, build) for name, build in builds.items()}
            return {name: f.result() for name, f in futures.items()}

    def text(self, name: str, build) -> None:
        path = os.path.join(self.folder, name)
        if not committed(self.spark, path):
            write_once(build(), path, fmt="text")


def feed_analysis_run(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
    seed: int = FEATURE_SEED,
) -> DataFrame:
    """Run every step over ``feed_responses`` of ``tables_dir``; return the scaled feature table."""
    steps = _Steps(spark, job_folder(spark, "feed-analysis", output_dir, resume))
    responses = read_responses(spark, tables_dir)

    checked = R.checked_responses(responses).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        steps.parquet_many({
            "quarantine/invalid_responses": lambda: R.invalid_responses_of(checked),
            "quarantine/invalid_posts": lambda: R.invalid_posts_of(checked),
        })
        posts = steps.parquet("posts", lambda: R.number_posts(R.flatten_checked(checked)))
    finally:
        checked.unpersist()

    table = posts.select(*POST_COLUMNS)
    missing = P.missing_rows(table, "message")
    reports = {
        "profile/column_profile": P.column_profile(table),
        "profile/shape": P.shape(table),
        "profile/complete_shape": P.shape(P.complete_rows(table)),
        "profile/missing_message_rows": missing,
        "profile/missing_message_count": missing.agg(F.count(F.lit(1)).alias("n_rows")),
        "lengths/length_stats": L.length_stats(posts, "description"),
        "lengths/max_length": L.max_text_length(posts, "description"),
        "lengths/longest_posts": L.longest_text(posts, "description"),
        "lengths/length_histogram": L.length_histogram(posts, "description"),
        "lengths/tenth_post": L.nth_post_description(posts, 10),
    }
    reports.update({f"comments/{k}": v for k, v in comment_activity_parts(posts).items()})
    reports.update({f"dates/{k}": v for k, v in posting_date_parts(posts).items()})
    corpus = W.corpus(posts, "description").select("response_id", "position", "post_id", "filtered_words")
    corpus = corpus.persist(StorageLevel.MEMORY_AND_DISK)

    def words_step() -> None:
        counts = steps.parquet("words/word_counts", lambda: W.word_counts(corpus))
        steps.text("words/word_cloud", lambda: word_cloud_records(counts))

    try:
        # Reports, word counts and features depend only on the written post table, so their
        # Spark jobs run side by side.
        with ThreadPoolExecutor(max_workers=6) as pool:
            pending = [pool.submit(steps.parquet, f"reports/{name}", (lambda df=df: df)) for name, df in reports.items()]
            pending.append(pool.submit(words_step))
            scaled = pool.submit(steps.parquet, "features/scaled_features", lambda: _scaled(corpus, seed))
            for job in pending:
                job.result()
            return scaled.result()
    finally:
        corpus.unpersist()


def _scaled(corpus: DataFrame, seed: int) -> DataFrame:
    bow = require_terms(fit_bag_of_words(corpus))
    flagged = M.with_split(bow.vectors, seed)
    model = M.fit_min_max(flagged.filter(F.col("split") == "train"))
    return M.scale_features(flagged, model).select(
        "response_id", "position", "post_id", "split", M.as_array("scaled_features").alias("scaled_features")
    )


# DuckDB: the scaled feature table of the run, one row per corpus post occurrence.
FEED_ANALYSIS_RUN_SQL = FLAT_POSTS_SQL + "," + tokens_sql("description", "flat", "response_id, position, post_id") + f""",
counts AS (SELECT word, count(*) AS count FROM (SELECT unnest(filtered_words) AS word FROM corpus) GROUP BY word),
vocab AS (
  SELECT CAST(row_number() OVER (ORDER BY count DESC, word) - 1 AS INTEGER) AS term_index, word AS term, count
  FROM counts ORDER BY count DESC, word LIMIT 1000),
cells AS (
  SELECT c.response_id, c.position, v.term_index, count(*) AS n
  FROM (SELECT response_id, position, unnest(filtered_words) AS w FROM corpus) c JOIN vocab v ON v.term = c.w
  GROUP BY c.response_id, c.position, v.term_index),
vectors AS (
  SELECT c.response_id, c.position, c.post_id,
         list_transform(range(0, (SELECT count(*) FROM vocab)), lambda i: CAST(COALESCE(m.counts[i], 0) AS DOUBLE)) AS v,
         CASE WHEN ('0x' || substr(md5('{FEATURE_SEED}:' || c.post_id), 1, 8))::UBIGINT < 3435973836
              THEN 'train' ELSE 'test' END AS split
  FROM corpus c
  LEFT JOIN (SELECT response_id, position, map(list(CAST(term_index AS BIGINT)), list(n)) AS counts
             FROM cells GROUP BY response_id, position) m
    ON m.response_id = c.response_id AND m.position = c.position),
grid AS (
  SELECT response_id, position, post_id, split, unnest(v) AS x, CAST(unnest(range(0, len(v))) AS INTEGER) AS term_index
  FROM vectors),
ranges AS (SELECT term_index, min(x) AS lo, max(x) AS hi FROM grid WHERE split = 'train' GROUP BY term_index)
SELECT g.response_id, g.position, g.post_id, g.split,
       list(CASE WHEN r.hi = r.lo THEN 0.5 ELSE (g.x - r.lo) / (r.hi - r.lo) END ORDER BY g.term_index) AS scaled_features
FROM grid g JOIN ranges r ON r.term_index = g.term_index
GROUP BY g.response_id, g.position, g.post_id, g.split"""

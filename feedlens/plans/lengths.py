"""Queries about text lengths of the current posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlens.operators import lengths as L
from feedlens.operators.distributions import approx_length_quantiles
from feedlens.plans.common import materialized_posts, posts, with_posts, write_tables
from feedlens.session import job_folder
from feedlens.sources.snapshots import first_in_arrival_order, first_posts_in_arrival_order
from feedlens.sources.tables import read_snapshots


def tenth_post(snapshots: DataFrame, n: int = 10) -> DataFrame:
    return L.nth_post_description(first_posts_in_arrival_order(snapshots, n), n)


def text_length_report(spark: SparkSession, tables_dir: str, output_dir: str | None = None, resume: bool = False) -> DataFrame:
    """Write the description-length report and return its summary statistics.

    Also written: the longest non-null description length, the posts that reach it, the
    histogram of lengths and the tenth post's description with both of its lengths.
    """
    folder = job_folder(spark, "text-lengths", output_dir, resume)
    p = materialized_posts(spark, tables_dir, folder, ["post_id", "description", "first_fetched_at"])
    parts = {
        "length_stats": L.length_stats(p, "description"),
        "max_length": L.max_text_length(p, "description"),
        "longest_posts": L.longest_text(p, "description"),
        "length_histogram": L.length_histogram(p, "description"),
        "tenth_post": L.nth_post_description(first_in_arrival_order(p, 10), 10),
    }
    return write_tables(parts, folder)["length_stats"]


def max_description_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.max_text_length(posts(spark, tables_dir), "description")


def longest_description_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.longest_text(posts(spark, tables_dir), "description")


def description_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.length_histogram(posts(spark, tables_dir), "description")


def mean_length_by_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.mean_length_by_length(posts(spark, tables_dir))


def text_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.text_lengths(posts(spark, tables_dir))


def tenth_post_description(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return tenth_post(read_snapshots(spark, tables_dir), n)


def approx_description_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_length_quantiles(posts(spark, tables_dir), "description")


_LEN = "length(COALESCE(description, ''))"

TEXT_LENGTH_STATS_SQL = with_posts(f"""
SELECT count(*) AS n, avg({_LEN}) AS mean, stddev_samp({_LEN}) AS stddev,
       CAST(min({_LEN}) AS INTEGER) AS min_length, CAST(max({_LEN}) AS INTEGER) AS max_length
FROM posts""")

MAX_DESCRIPTION_LENGTH_SQL = with_posts("SELECT CAST(max(length(description)) AS INTEGER) AS max_length FROM posts")

LONGEST_DESCRIPTION_POSTS_SQL = with_posts("""
SELECT post_id, CAST(length(description) AS INTEGER) AS length FROM posts
WHERE description IS NOT NULL AND length(description) = (SELECT max(length(description)) FROM posts)""")

DESCRIPTION_LENGTH_HISTOGRAM_SQL = with_posts(
    f"SELECT CAST({_LEN} AS INTEGER) AS length, count(*) AS posts FROM posts GROUP BY 1"
)

MEAN_LENGTH_BY_LENGTH_SQL = with_posts("""
SELECT text_column, CAST(length AS INTEGER) AS length, avg(length) AS mean_length FROM (
  SELECT 'message' AS text_column, length(COALESCE(message, '')) AS length FROM posts
  UNION ALL
  SELECT 'description', length(COALESCE(description, '')) FROM posts)
GROUP BY text_column, length""")

_UTF16 = (
    "length(COALESCE(description, '')) + "
    "length(regexp_replace(COALESCE(description, ''), '[^\\x{10000}-\\x{10FFFF}]', '', 'g'))"
)

TEXT_LENGTHS_SQL = with_posts(f"""
SELECT post_id, CAST(length(COALESCE(message, '')) AS INTEGER) AS message_length,
       CAST({_LEN} AS INTEGER) AS description_length,
       CAST({_UTF16} AS INTEGER) AS description_utf16_length
FROM posts""")

TENTH_POST_DESCRIPTION_SQL = f"""
WITH ranked AS (
  SELECT *, min(fetched_at) OVER (PARTITION BY post_id) AS first_fetched_at,
         row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC, snapshot_id DESC) AS r
  FROM post_snapshots),
numbered AS (
  SELECT post_id, description, row_number() OVER (ORDER BY first_fetched_at, post_id) AS post_number
  FROM ranked WHERE r = 1)
SELECT post_id, description, CAST({_LEN} AS INTEGER) AS length, CAST({_UTF16} AS INTEGER) AS utf16_length
FROM numbered WHERE post_number = 10"""

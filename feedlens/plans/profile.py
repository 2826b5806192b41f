"""Queries that profile the post table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators import profile as P
from feedlens.plans.common import posts, with_posts, write_table, write_tables
from feedlens.session import job_folder
from feedlens.sources.snapshots import POST_COLUMNS, first_posts_in_arrival_order, numbered_posts, post_table, without_texts
from feedlens.sources.tables import read_snapshots


def post_profile_report(spark: SparkSession, tables_dir: str, output_dir: str | None = None, resume: bool = False) -> DataFrame:
    """Write the profile of the numbered post table and return the per-column profile.

    Also written: shape before and after dropping rows with any null, and the rows with a
    null message with their count.

    Everything but those rows is counted on a table with emptied texts (``presence``). The
    texts of the rows without a message are then read from the snapshots they come from.
    """
    folder = job_folder(spark, "post-profile", output_dir, resume)
    snapshots = read_snapshots(spark, tables_dir)
    presence = write_table(numbered_posts(without_texts(snapshots)).select(*POST_COLUMNS, "snapshot_id"), folder, "presence")
    table = presence.select(*POST_COLUMNS)
    missing = P.missing_rows(presence, "message").select("snapshot_id", "post_number", "comment_count")
    texts = P.missing_rows(snapshots, "message").select("snapshot_id", "post_id", "created_time", "message", "description", "link")
    parts = {
        "column_profile": P.column_profile(table),
        "shape": P.shape(table),
        "complete_shape": P.shape(P.complete_rows(table)),
        "missing_message_rows": texts.join(missing, "snapshot_id").dropDuplicates(["snapshot_id"]).select(*POST_COLUMNS),
        "missing_message_count": missing.agg(F.count(F.lit(1)).alias("n_rows")),
    }
    return write_tables(parts, folder)["column_profile"]


_POST_COLUMNS = ["post_id", "created_time", "message", "description", "link", "comment_count"]


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and columns of the post table.

    Numbering does not change the number of rows, so the rows are counted on the current
    posts without computing post_number; the column count is that of the post table.
    """
    rows = posts(spark, tables_dir).agg(F.count(F.lit(1)).alias("n_rows"))
    return rows.withColumn("n_columns", F.lit(len(POST_COLUMNS)).cast("int"))


def posts_missing_message(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.missing_rows(posts(spark, tables_dir), "message").select(
        "post_id", "created_time", "description", "link", "comment_count"
    )


def complete_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.complete_rows(posts(spark, tables_dir).select(*_POST_COLUMNS))


def post_summary_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.post_summaries(post_table(read_snapshots(spark, tables_dir)))


def first_posts(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return first_posts_in_arrival_order(read_snapshots(spark, tables_dir), n).select(
        "post_number", "post_id", "created_time", "message", "comment_count"
    )


def free_keyword_flags(spark: SparkSession, tables_dir: str, keyword: str = "free") -> DataFrame:
    return P.flag_keyword(posts(spark, tables_dir), "description", keyword, "is_free").select("post_id", "is_free")


_NUMBERED_POSTS_SQL = """
WITH ranked AS (
  SELECT *, min(fetched_at) OVER (PARTITION BY post_id) AS first_fetched_at,
         row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC, snapshot_id DESC) AS r
  FROM post_snapshots),
numbered AS (
  SELECT post_id, created_time, row_number() OVER (ORDER BY first_fetched_at, post_id) AS post_number,
         message, description, link, CAST(COALESCE(comments.summary.total_count, 0) AS INTEGER) AS comment_count
  FROM ranked WHERE r = 1)"""

COLUMN_PROFILE_SQL = _NUMBERED_POSTS_SQL + """
SELECT * FROM (VALUES
  ('post_id', 'string', (SELECT count(*) FILTER (WHERE post_id IS NULL) FROM numbered)),
  ('created_time', 'string', (SELECT count(*) FILTER (WHERE created_time IS NULL) FROM numbered)),
  ('post_number', 'bigint', (SELECT count(*) FILTER (WHERE post_number IS NULL) FROM numbered)),
  ('message', 'string', (SELECT count(*) FILTER (WHERE message IS NULL) FROM numbered)),
  ('description', 'string', (SELECT count(*) FILTER (WHERE description IS NULL) FROM numbered)),
  ('link', 'string', (SELECT count(*) FILTER (WHERE link IS NULL) FROM numbered)),
  ('comment_count', 'int', (SELECT count(*) FILTER (WHERE comment_count IS NULL) FROM numbered))
) AS t(column_name, data_type, null_count)"""

TABLE_SHAPE_SQL = with_posts("SELECT count(*) AS n_rows, 7 AS n_columns FROM posts")

POSTS_MISSING_MESSAGE_SQL = with_posts(
    "SELECT post_id, created_time, description, link, comment_count FROM posts WHERE message IS NULL"
)

COMPLETE_POSTS_SQL = with_posts("""
SELECT post_id, created_time, message, description, link, comment_count FROM posts
WHERE created_time IS NOT NULL AND message IS NOT NULL AND description IS NOT NULL AND link IS NOT NULL""")

POST_SUMMARY_LINES_SQL = _NUMBERED_POSTS_SQL + """
SELECT post_id,
  'Post ID: ' || COALESCE(post_id, 'No ID') || ', Created Time: ' || COALESCE(created_time, 'No created time')
  || ', Post Number: ' || COALESCE(CAST(post_number AS VARCHAR), '-1') || ', Message: ' || COALESCE(message, 'No message')
  || ', Description: ' || COALESCE(description, 'No description') || ', Link: ' || COALESCE(link, 'No link')
  || ', Total Count: ' || CAST(comment_count AS VARCHAR) AS summary
FROM numbered"""

FIRST_POSTS_SQL = _NUMBERED_POSTS_SQL + """
SELECT post_number, post_id, created_time, message, comment_count FROM numbered WHERE post_number <= 10"""

FREE_KEYWORD_FLAGS_SQL = with_posts("""
SELECT post_id, CASE WHEN contains(lower(description), 'free') THEN 'Yes' ELSE 'No' END AS is_free FROM posts""")

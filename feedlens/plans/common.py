"""Shared inputs of the queries and helpers for writing job outputs."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from feedlens.sinks import write_once
from feedlens.sources.snapshots import current_posts, posts_with_first_fetch
from feedlens.sources.tables import read_snapshots


def posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current posts (latest snapshot of each post) of the archive in ``tables_dir``."""
    return current_posts(read_snapshots(spark, tables_dir))


def write_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` as Parquet to ``folder/name`` once and read it back.

    An output already committed there by an earlier run is reused, not replaced.
    """
    path = os.path.join(folder, name)
    write_once(df, path)
    return df.sparkSession.read.parquet(path)


def write_json_lines(df: DataFrame, folder: str, name: str) -> str:
    """Write a one-string-column DataFrame as JSON Lines text to ``folder/name`` once."""
    path = os.path.join(folder, name)
    write_once(df, path, fmt="text")
    return path


def write_tables(parts: dict[str, DataFrame], folder: str, parallelism: int = 4) -> dict[str, DataFrame]:
    """Write independent DataFrames side by side and read each back.

    The writes are separate Spark jobs submitted from a few driver threads, so small
    outputs share the cluster instead of waiting for each other.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(parts)))) as pool:
        futures = {name: pool.submit(write_table, df, folder, name) for name, df in parts.items()}
        return {name: f.result() for name, f in futures.items()}


def materialized_posts(spark: SparkSession, tables_dir: str, folder: str, columns: list[str]) -> DataFrame:
    """Write the ``columns`` of the current posts that a report needs to ``folder/posts``.

    ``first_fetched_at``, a post's earliest fetch, is also available.

    Jobs with several outputs read this table instead of collapsing the archive once per
    output; writing it also cuts the lineage, so a lost executor never sends the job
    back to the raw archive.
    """
    table = posts_with_first_fetch if "first_fetched_at" in columns else current_posts
    return write_table(table(read_snapshots(spark, tables_dir)).select(*columns), folder, "posts")


# DuckDB: the current posts of the archive, shared by the oracle SQL of the queries.
CURRENT_POSTS_SQL = """
posts AS (
  SELECT post_id, snapshot_id, account_id, fetched_at, created_time, message, description, link,
         CAST(COALESCE(comments.summary.total_count, 0) AS INTEGER) AS comment_count
  FROM post_snapshots
  QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC, snapshot_id DESC) = 1
)"""

# DuckDB: the calendar date written at the start of created_time, or null.
POST_DATE_SQL = (
    "CASE WHEN regexp_matches(created_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "AND (length(created_time) = 10 OR substr(created_time, 11, 1) IN ('T', ' ')) "
    "THEN TRY_CAST(substr(created_time, 1, 10) AS DATE) END"
)


def with_posts(sql: str) -> str:
    """Prefix a query over ``posts`` with the current-posts CTE."""
    return f"WITH {CURRENT_POSTS_SQL}\n{sql}"

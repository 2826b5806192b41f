"""Queries that ingest landed feed responses."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from feedlens.plans.common import write_table
from feedlens.session import job_folder
from feedlens.sources import responses as R
from feedlens.sources.tables import read_responses


def ingest_feed_responses(spark: SparkSession, tables_dir: str, output_dir: str | None = None, resume: bool = False) -> DataFrame:
    """Validate landed responses, quarantine the invalid ones and write the numbered post table.

    Written to ``output_dir`` (by default a new folder under the checkpoint folder):
    ``posts``, ``invalid_responses`` and ``invalid_posts``, all from one persisted pass that
    deduplicates and parses the responses. Every output is replaced on a
    rerun and its content depends only on the input, so a rerun writes the same tables.
    Returns the post table as written.
    """
    folder = job_folder(spark, "ingest", output_dir, resume)
    checked = R.checked_responses(read_responses(spark, tables_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_table(R.invalid_responses_of(checked), folder, "invalid_responses")
        write_table(R.invalid_posts_of(checked), folder, "invalid_posts")
        return write_table(R.number_posts(R.flatten_checked(checked)), folder, "posts")
    finally:
        checked.unpersist()


def quarantine_invalid_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.invalid_responses(read_responses(spark, tables_dir))


def quarantine_invalid_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.invalid_posts(read_responses(spark, tables_dir))


def response_fetch_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.response_fetch_summary(read_responses(spark, tables_dir))


# DuckDB: distinct responses with their validity, and the elements of posts.data of the valid ones.
RESPONSE_ELEMENTS_SQL = """
WITH responses AS (
  SELECT * FROM feed_responses QUALIFY row_number() OVER (PARTITION BY response_id) = 1),
checked AS (
  SELECT *,
    CASE WHEN http_status <> 200 THEN 'status'
         WHEN NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'json'
         WHEN COALESCE(json_type(body, '$.posts.data'), '') <> 'ARRAY' THEN 'no_posts' END AS reason
  FROM responses),
elements AS (
  SELECT response_id, account_id, fetched_at, CAST(position AS INTEGER) AS position,
         json_extract(body, '$.posts.data[' || position || ']') AS p
  FROM (SELECT *, unnest(range(CAST(json_array_length(body, '$.posts.data') AS BIGINT))) AS position
        FROM checked WHERE reason IS NULL)),
classified AS (
  SELECT *,
    CASE WHEN COALESCE(json_type(p, '$.id'), '') <> 'VARCHAR' THEN 'missing_id'
         WHEN COALESCE(json_type(p, '$.created_time'), '') <> 'VARCHAR' THEN 'missing_created_time' END AS post_reason
  FROM elements)"""


def _string(path: str) -> str:
    return f"CASE WHEN json_type(p, '{path}') = 'VARCHAR' THEN json_extract_string(p, '{path}') END"


FLAT_POSTS_SQL = RESPONSE_ELEMENTS_SQL + f""",
flat AS (
  SELECT response_id, position, account_id, fetched_at,
         json_extract_string(p, '$.id') AS post_id, json_extract_string(p, '$.created_time') AS created_time,
         {_string('$.message')} AS message, {_string('$.description')} AS description, {_string('$.link')} AS link,
         CAST(CASE WHEN json_type(p, '$.comments.summary.total_count') IN ('BIGINT', 'UBIGINT')
                   THEN CAST(json_extract(p, '$.comments.summary.total_count') AS BIGINT) ELSE 0 END AS INTEGER) AS comment_count
  FROM classified WHERE post_reason IS NULL)"""

INGEST_FEED_RESPONSES_SQL = FLAT_POSTS_SQL + """
SELECT response_id, position, account_id, fetched_at, post_id, created_time,
       row_number() OVER (ORDER BY response_id, position) AS post_number,
       message, description, link, comment_count
FROM flat"""

QUARANTINE_INVALID_RESPONSES_SQL = RESPONSE_ELEMENTS_SQL + """
SELECT response_id, account_id, http_status, reason FROM checked WHERE reason IS NOT NULL"""

QUARANTINE_INVALID_POSTS_SQL = RESPONSE_ELEMENTS_SQL + """
SELECT response_id, position, post_reason AS reason FROM classified WHERE post_reason IS NOT NULL"""

RESPONSE_FETCH_SUMMARY_SQL = RESPONSE_ELEMENTS_SQL + """,
per_response AS (
  SELECT c.account_id, c.reason IS NULL AS valid,
         count(e.position) FILTER (WHERE e.post_reason IS NULL) AS n_valid,
         count(e.position) FILTER (WHERE e.post_reason IS NOT NULL) AS n_invalid
  FROM checked c LEFT JOIN classified e ON e.response_id = c.response_id
  GROUP BY c.response_id, c.account_id, c.reason)
SELECT r.account_id, r.responses, r.valid_responses, r.invalid_responses, r.posts, r.invalid_posts, l.last_fetched_at
FROM (SELECT account_id, count(*) AS responses, count(*) FILTER (WHERE valid) AS valid_responses,
             count(*) FILTER (WHERE NOT valid) AS invalid_responses,
             CAST(sum(n_valid) AS BIGINT) AS posts, CAST(sum(n_invalid) AS BIGINT) AS invalid_posts
      FROM per_response GROUP BY account_id) r
JOIN (SELECT account_id, max(fetched_at) AS last_fetched_at FROM feed_responses GROUP BY account_id) l
  ON l.account_id = r.account_id"""

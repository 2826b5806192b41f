"""Queries about distinct message and description values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlens.operators import distributions as V
from feedlens.plans.common import posts, with_posts

TEXT_COLUMNS = ["message", "description"]


def posts_per_message(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.value_counts(posts(spark, tables_dir), "message")


def posts_per_description(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.value_counts(posts(spark, tables_dir), "description")


def distinct_text_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.distinct_count(posts(spark, tables_dir), TEXT_COLUMNS)


def message_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.value_shares(posts(spark, tables_dir), "message", denominator="distinct")


def description_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.value_shares(posts(spark, tables_dir), "description", denominator="distinct")


def approx_distinct_text_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.approx_distinct_count(posts(spark, tables_dir), TEXT_COLUMNS)


POSTS_PER_MESSAGE_SQL = with_posts("SELECT message, count(*) AS posts FROM posts GROUP BY message")

POSTS_PER_DESCRIPTION_SQL = with_posts("SELECT description, count(*) AS posts FROM posts GROUP BY description")

DISTINCT_TEXT_COUNTS_SQL = with_posts(
    "SELECT count(DISTINCT message) AS distinct_messages, count(DISTINCT description) AS distinct_descriptions FROM posts"
)

MESSAGE_SHARES_SQL = with_posts("""
SELECT message, count(*) AS posts,
       count(*) * 100.0 / NULLIF((SELECT count(DISTINCT message) FROM posts), 0) AS percentage
FROM posts GROUP BY message""")

DESCRIPTION_SHARES_SQL = with_posts("""
SELECT description, count(*) AS posts,
       count(*) * 100.0 / NULLIF((SELECT count(DISTINCT description) FROM posts), 0) AS percentage
FROM posts GROUP BY description""")

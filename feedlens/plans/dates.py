"""Queries about when posts were made."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlens.operators import dates as D
from feedlens.plans.common import POST_DATE_SQL, materialized_posts, posts, with_posts, write_tables
from feedlens.session import job_folder


def posting_date_parts(p: DataFrame) -> dict[str, DataFrame]:
    return {
        "posts_by_date": D.posts_by_date(p),
        "posts_per_created_time": D.posts_per_created_time(p),
        "posts_per_month": D.posts_by_month(p),
    }


def posting_date_report(spark: SparkSession, tables_dir: str, output_dir: str | None = None, resume: bool = False) -> DataFrame:
    """Write posts per date, per exact created_time and per month; return posts per date."""
    folder = job_folder(spark, "posting-dates", output_dir, resume)
    p = materialized_posts(spark, tables_dir, folder, ["post_id", "created_time"])
    return write_tables(posting_date_parts(p), folder)["posts_by_date"]


def posts_per_created_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.posts_per_created_time(posts(spark, tables_dir))


def posts_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.posts_by_month(posts(spark, tables_dir))


def monthly_posts_by_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.monthly_posts_by_account(posts(spark, tables_dir))


def mean_comments_by_month_and_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.mean_comments_by_month_and_page(posts(spark, tables_dir))


def daily_comment_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.daily_comment_totals(posts(spark, tables_dir))


def mean_description_length_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.mean_description_length_by_month(posts(spark, tables_dir))


def unparseable_created_time_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.unparseable_created_time(posts(spark, tables_dir))


POSTS_BY_DATE_SQL = with_posts(f"SELECT {POST_DATE_SQL} AS date, count(*) AS posts FROM posts GROUP BY 1")

POSTS_PER_CREATED_TIME_SQL = with_posts("SELECT created_time, count(*) AS posts FROM posts GROUP BY created_time")

POSTS_PER_MONTH_SQL = with_posts(
    f"SELECT CAST(month({POST_DATE_SQL}) AS INTEGER) AS month, count(*) AS posts FROM posts GROUP BY 1"
)

MONTHLY_POSTS_BY_ACCOUNT_SQL = with_posts(f"""
SELECT account_id, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       count(*) AS posts, CAST(sum(comment_count) AS BIGINT) AS total_comments
FROM (SELECT *, {POST_DATE_SQL} AS d FROM posts) WHERE d IS NOT NULL GROUP BY 1, 2, 3""")

MEAN_COMMENTS_BY_MONTH_AND_PAGE_SQL = with_posts(f"""
SELECT account_id, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       count(*) AS posts, avg(comment_count) AS mean_comments, max(comment_count) AS max_comments
FROM (SELECT *, {POST_DATE_SQL} AS d FROM posts) WHERE d IS NOT NULL GROUP BY 1, 2, 3""")

DAILY_COMMENT_TOTALS_SQL = with_posts(f"""
SELECT {POST_DATE_SQL} AS date, count(*) AS posts, CAST(sum(comment_count) AS BIGINT) AS total_comments,
       max(comment_count) AS max_comments
FROM posts GROUP BY 1""")

MEAN_DESCRIPTION_LENGTH_BY_MONTH_SQL = with_posts(f"""
SELECT CAST(month({POST_DATE_SQL}) AS INTEGER) AS month, count(*) AS posts,
       avg(length(COALESCE(description, ''))) AS mean_length
FROM posts GROUP BY 1""")

UNPARSEABLE_CREATED_TIME_POSTS_SQL = with_posts(
    f"SELECT post_id, created_time FROM posts WHERE ({POST_DATE_SQL}) IS NULL"
)

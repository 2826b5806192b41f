"""When posts were made: counts per creation-time string, date and month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.columns import post_date, text_length


def with_date(posts: DataFrame) -> DataFrame:
    return posts.withColumn("date", post_date("created_time"))


def with_month(posts: DataFrame) -> DataFrame:
    return posts.withColumn("month", F.month(post_date("created_time")).cast("int"))


def posts_per_created_time(posts: DataFrame) -> DataFrame:
    """Posts per exact created_time string (null is one group)."""
    return posts.groupBy("created_time").agg(F.count(F.lit(1)).alias("posts"))


def posts_by_date(posts: DataFrame) -> DataFrame:
    """Posts per calendar date; posts without a readable date form the null group."""
    return with_date(posts).groupBy("date").agg(F.count(F.lit(1)).alias("posts"))


def posts_by_month(posts: DataFrame) -> DataFrame:
    """Posts per month of the year, years merged; null month for posts without a date."""
    return with_month(posts).groupBy("month").agg(F.count(F.lit(1)).alias("posts"))


def monthly_posts_by_account(posts: DataFrame) -> DataFrame:
    """Posts and comments per page, year and month; posts without a date are left out."""
    dated = with_date(posts).filter(F.col("date").isNotNull())
    return dated.groupBy(
        "account_id",
        F.year("date").cast("int").alias("year"),
        F.month("date").cast("int").alias("month"),
    ).agg(
        F.count(F.lit(1)).alias("posts"),
        F.sum("comment_count").cast("long").alias("total_comments"),
    )


def mean_comments_by_month_and_page(posts: DataFrame) -> DataFrame:
    """Per page, year and month: posts, mean and largest comment count; undated posts left out."""
    dated = with_date(posts).filter(F.col("date").isNotNull())
    return dated.groupBy(
        "account_id",
        F.year("date").cast("int").alias("year"),
        F.month("date").cast("int").alias("month"),
    ).agg(
        F.count(F.lit(1)).alias("posts"),
        F.avg("comment_count").alias("mean_comments"),
        F.max("comment_count").cast("int").alias("max_comments"),
    )


def daily_comment_totals(posts: DataFrame) -> DataFrame:
    """Per creation date (null included): posts, their total and largest comment count."""
    return with_date(posts).groupBy("date").agg(
        F.count(F.lit(1)).alias("posts"),
        F.sum("comment_count").cast("long").alias("total_comments"),
        F.max("comment_count").cast("int").alias("max_comments"),
    )


def mean_description_length_by_month(posts: DataFrame) -> DataFrame:
    """Per month of year (null included): posts and mean description length (null as 0)."""
    return with_month(posts).groupBy("month").agg(
        F.count(F.lit(1)).alias("posts"),
        F.avg(text_length("description")).alias("mean_length"),
    )


def unparseable_created_time(posts: DataFrame) -> DataFrame:
    """Posts whose created_time yields no calendar date (null and empty included)."""
    return posts.filter(post_date("created_time").isNull()).select("post_id", "created_time")

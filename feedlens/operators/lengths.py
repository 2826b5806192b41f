"""Text-length reports. Lengths count code points and null text counts as 0,
except where a report is about non-null text only (the longest description)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.columns import text_length, utf16_length


def with_text_length(df: DataFrame, column: str, name: str = "length") -> DataFrame:
    return df.withColumn(name, text_length(column))


def text_lengths(posts: DataFrame) -> DataFrame:
    """Per post: message and description length, and the description's UTF-16 length."""
    return posts.select(
        "post_id",
        text_length("message").alias("message_length"),
        text_length("description").alias("description_length"),
        utf16_length("description").alias("description_utf16_length"),
    )


def length_stats(posts: DataFrame, column: str = "description") -> DataFrame:
    """Count, mean, sample standard deviation, min and max of a text length (null as 0)."""
    n = text_length(column)
    return posts.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(n).alias("mean"),
        F.stddev_samp(n).alias("stddev"),
        F.min(n).cast("int").alias("min_length"),
        F.max(n).cast("int").alias("max_length"),
    )


def max_text_length(posts: DataFrame, column: str = "description") -> DataFrame:
    """Largest length among non-null values; null when every value is null."""
    return posts.agg(F.max(F.length(column)).cast("int").alias("max_length"))


def longest_text(posts: DataFrame, column: str = "description") -> DataFrame:
    """Every post tied for the longest non-null text.

    The maximum enters the filter as an uncorrelated scalar subquery, so the filter runs
    in the distributed scan with no driver round trip.
    """
    longest = max_text_length(posts, column)
    return (
        posts.select("post_id", F.length(column).cast("int").alias("length"))
        .filter(F.col("length").isNotNull() & (F.col("length") == longest.scalar()))
    )


def length_histogram(posts: DataFrame, column: str = "description") -> DataFrame:
    """Posts per exact length (null counted as 0), in ascending order of length."""
    return posts.groupBy(text_length(column).alias("length")).agg(F.count(F.lit(1)).alias("posts")).orderBy("length")


def mean_length(posts: DataFrame, column: str, by: str | None = None) -> DataFrame:
    """Mean length of ``column`` per group. With ``by=None`` the group is the length itself,
    so the mean equals the key; pass another column to group by it instead."""
    length = text_length(column)
    key = length.alias("length") if by is None else F.col(by)
    return posts.groupBy(key).agg(F.avg(length).alias("mean_length"))


def mean_length_by_length(posts: DataFrame) -> DataFrame:
    """Mean message length per message length, and the same for descriptions, in one table."""
    both = posts.select(
        F.explode(
            F.array(
                F.struct(F.lit("message").alias("text_column"), text_length("message").alias("length")),
                F.struct(F.lit("description").alias("text_column"), text_length("description").alias("length")),
            )
        ).alias("t")
    ).select("t.*")
    return both.groupBy("text_column", "length").agg(F.avg("length").alias("mean_length"))


def nth_post_description(numbered_head: DataFrame, n: int = 10) -> DataFrame:
    """The description of the post with post_number ``n`` and both of its lengths."""
    return numbered_head.filter(F.col("post_number") == n).select(
        "post_id",
        "description",
        text_length("description").alias("length"),
        utf16_length("description").alias("utf16_length"),
    )

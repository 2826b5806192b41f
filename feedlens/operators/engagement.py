"""Comment activity over posts: totals, filters, rankings, per-page summaries.

All functions take a post table with ``post_id``, ``comment_count`` (int, never null)
and, where needed, ``account_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.columns import DEFAULT_PERMALINK_BASE, permalink
from feedlens.operators.distributions import value_shares
from feedlens.operators.numbering import number_rows


def flag_commented(posts: DataFrame, name: str = "has_comments") -> DataFrame:
    """Add a boolean that is false only when comment_count is exactly 0."""
    return posts.withColumn(name, F.when(F.col("comment_count") == 0, False).otherwise(True))


def with_permalink(posts: DataFrame, base_url: str = DEFAULT_PERMALINK_BASE, name: str = "permalink") -> DataFrame:
    """Add the post's permalink (base URL + post_id); the post's own ``link`` is kept."""
    return posts.withColumn(name, permalink("post_id", base_url))


def total_comments(posts: DataFrame) -> DataFrame:
    """One row: the sum of comment_count over all posts (0 for no posts)."""
    return posts.agg(F.coalesce(F.sum("comment_count"), F.lit(0)).cast("long").alias("total_comments"))


def posts_with_comments(posts: DataFrame, equals: int | None = None, above: int | None = None) -> DataFrame:
    """Posts whose comment_count equals ``equals`` or is strictly greater than ``above``."""
    if (equals is None) == (above is None):
        raise ValueError("give exactly one of equals= or above=")
    cond = F.col("comment_count") == equals if equals is not None else F.col("comment_count") > above
    return posts.filter(cond)


def count_posts_with_comments(posts: DataFrame, n: int = 10) -> DataFrame:
    """One row: how many posts have exactly ``n`` comments."""
    return posts.agg(F.count_if(F.col("comment_count") == n).alias("n_posts"))


def comment_count_shares(posts: DataFrame) -> DataFrame:
    """Posts per comment count, as a percentage of the total number of comments.

    The denominator is the number of comments, not of posts, so the percentages need not
    add up to 100; it is null when there are no comments. The total is derived from the
    grouped table itself (the sum of count x posts over the groups), so the posts are
    aggregated once.
    """
    return value_shares(posts, "comment_count", denominator="sum")


def rank_by_comments(posts: DataFrame) -> DataFrame:
    """All posts with rank 1..N by comment_count descending, ties by post_id.

    A global ranking needs a total order: this uses a range-partitioned sort (no
    single-task window) followed by distributed numbering.
    """
    keyed = posts.select("post_id", "comment_count")
    return number_rows(keyed, [F.desc("comment_count"), F.asc("post_id")], "rank").select(
        "rank", "post_id", "comment_count"
    )


def top_posts(posts: DataFrame, k: int = 5, base_url: str = DEFAULT_PERMALINK_BASE) -> DataFrame:
    """The k most-commented posts (ties by post_id) with rank and permalink.

    ``orderBy().limit(k)`` becomes a top-k in every task, so only k rows per task move.
    """
    head = posts.select("post_id", "comment_count").orderBy(F.desc("comment_count"), "post_id").limit(k)
    order = Window.orderBy(F.desc("comment_count"), "post_id")
    return head.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "post_id",
        "comment_count",
        permalink("post_id", base_url).alias("permalink"),
    )


def commented_links(posts: DataFrame, base_url: str = DEFAULT_PERMALINK_BASE) -> DataFrame:
    """Permalinks of every post with at least one comment (the post's own link is not used)."""
    commented = flag_commented(posts).filter(F.col("has_comments"))
    return with_permalink(commented, base_url).select("post_id", "permalink")


def top_posts_per_account(posts: DataFrame, k: int = 5) -> DataFrame:
    """Each page's k most-commented posts.

    Planned as a per-page top-k: every task keeps its k best rows per page before the
    shuffle on account_id, so a page that owns a large share of all posts still moves at
    most k rows per task.
    """
    order = Window.partitionBy("account_id").orderBy(F.desc("comment_count"), "post_id")
    return (
        posts.select("account_id", "post_id", "comment_count")
        .withColumn("rank", F.row_number().over(order).cast("int"))
        .filter(F.col("rank") <= k)
        .select("account_id", "rank", "post_id", "comment_count")
    )


def account_comment_summary(posts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per page of ``accounts``: posts, comments, mean comments and uncommented posts.

    Posts are first reduced to one row per account_id (partial aggregation absorbs a hot
    page), so the join only meets two tables of page size.
    """
    per_account = posts.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("posts"),
        F.sum("comment_count").cast("long").alias("total_comments"),
        F.count_if(F.col("comment_count") == 0).alias("posts_without_comments"),
    )
    joined = accounts.select("account_id", "handle").join(per_account, "account_id", "left")
    posts_n = F.coalesce(F.col("posts"), F.lit(0)).cast("long")
    total = F.coalesce(F.col("total_comments"), F.lit(0)).cast("long")
    return joined.select(
        "account_id",
        "handle",
        posts_n.alias("posts"),
        total.alias("total_comments"),
        F.when(posts_n > 0, total / posts_n).alias("mean_comments"),
        F.coalesce(F.col("posts_without_comments"), F.lit(0)).cast("long").alias("posts_without_comments"),
    )

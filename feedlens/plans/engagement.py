"""Queries about comment activity over the current posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlens.functions.columns import DEFAULT_PERMALINK_BASE
from feedlens.operators import engagement as E
from feedlens.operators.distributions import value_shares
from feedlens.plans.common import materialized_posts, posts, with_posts, write_tables
from feedlens.session import job_folder
from feedlens.sources.snapshots import comment_count_history as _history
from feedlens.sources.tables import read_accounts, read_snapshots


def comment_activity_parts(p: DataFrame, k: int = 5, n: int = 10, base_url: str = DEFAULT_PERMALINK_BASE) -> dict[str, DataFrame]:
    """All parts of the comment report over a post table."""
    return {
        "comment_shares": E.comment_count_shares(p),
        "total_comments": E.total_comments(p),
        "posts_without_comments": E.posts_with_comments(p, equals=0).select("post_id", "created_time"),
        "posts_with_n_comments": E.count_posts_with_comments(p, n),
        "posts_with_several_comments": E.posts_with_comments(p, above=1).select("post_id", "comment_count"),
        "top_posts": E.top_posts(p, k, base_url),
        "commented_links": E.commented_links(p, base_url),
    }


def comment_activity_report(spark: SparkSession, tables_dir: str, output_dir: str | None = None, resume: bool = False) -> DataFrame:
    """Write the comment report and return its main table, posts per comment count.

    The report (comment shares, total comments, posts with 0, with exactly 10 and with
    more than one comment, the top five posts with permalinks and the permalinks of all
    commented posts) is written to ``output_dir``, by default a new folder under the
    session's checkpoint folder.
    """
    folder = job_folder(spark, "comment-activity", output_dir, resume)
    p = materialized_posts(spark, tables_dir, folder, ["post_id", "created_time", "comment_count"])
    return write_tables(comment_activity_parts(p), folder)["comment_shares"]


def total_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.total_comments(posts(spark, tables_dir))


def posts_without_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.posts_with_comments(posts(spark, tables_dir), equals=0).select("post_id", "created_time")


def posts_with_ten_comments(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return E.count_posts_with_comments(posts(spark, tables_dir), n)


def posts_with_several_comments(spark: SparkSession, tables_dir: str, above: int = 1) -> DataFrame:
    return E.posts_with_comments(posts(spark, tables_dir), above=above).select("post_id", "comment_count")


def comment_count_true_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per comment count as a percentage of all posts (shares add up to 100)."""
    return value_shares(posts(spark, tables_dir), "comment_count", denominator="rows")


def posts_by_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.rank_by_comments(posts(spark, tables_dir))


def top_commented_posts(spark: SparkSession, tables_dir: str, k: int = 5, base_url: str = DEFAULT_PERMALINK_BASE) -> DataFrame:
    return E.top_posts(posts(spark, tables_dir), k, base_url)


def commented_post_links(spark: SparkSession, tables_dir: str, base_url: str = DEFAULT_PERMALINK_BASE) -> DataFrame:
    return E.commented_links(posts(spark, tables_dir), base_url)


def top_posts_per_account(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return E.top_posts_per_account(posts(spark, tables_dir), k)


def account_comment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.account_comment_summary(posts(spark, tables_dir), read_accounts(spark, tables_dir))


def comment_count_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _history(read_snapshots(spark, tables_dir))


COMMENT_SHARES_SQL = with_posts("""
SELECT comment_count, count(*) AS posts,
       count(*) * 100.0 / NULLIF((SELECT sum(comment_count) FROM posts), 0) AS percentage
FROM posts GROUP BY comment_count""")

COMMENT_COUNT_TRUE_SHARES_SQL = with_posts("""
SELECT comment_count, count(*) AS posts, count(*) * 100.0 / NULLIF((SELECT count(*) FROM posts), 0) AS percentage
FROM posts GROUP BY comment_count""")

TOTAL_COMMENTS_SQL = with_posts("SELECT CAST(COALESCE(sum(comment_count), 0) AS BIGINT) AS total_comments FROM posts")

POSTS_WITHOUT_COMMENTS_SQL = with_posts("SELECT post_id, created_time FROM posts WHERE comment_count = 0")

POSTS_WITH_TEN_COMMENTS_SQL = with_posts("SELECT count(*) FILTER (WHERE comment_count = 10) AS n_posts FROM posts")

POSTS_WITH_SEVERAL_COMMENTS_SQL = with_posts("SELECT post_id, comment_count FROM posts WHERE comment_count > 1")

POSTS_BY_COMMENTS_SQL = with_posts("""
SELECT row_number() OVER (ORDER BY comment_count DESC, post_id) AS rank, post_id, comment_count
FROM posts""")

TOP_COMMENTED_POSTS_SQL = with_posts("""
SELECT CAST(row_number() OVER (ORDER BY comment_count DESC, post_id) AS INTEGER) AS rank, post_id, comment_count,
       'https://www.facebook.com/' || post_id AS permalink
FROM posts ORDER BY comment_count DESC, post_id LIMIT 5""")

COMMENTED_POST_LINKS_SQL = with_posts("""
SELECT post_id, 'https://www.facebook.com/' || post_id AS permalink FROM posts WHERE comment_count <> 0""")

TOP_POSTS_PER_ACCOUNT_SQL = with_posts("""
SELECT account_id, CAST(rank AS INTEGER) AS rank, post_id, comment_count FROM (
  SELECT account_id, post_id, comment_count,
         row_number() OVER (PARTITION BY account_id ORDER BY comment_count DESC, post_id) AS rank
  FROM posts) WHERE rank <= 5""")

ACCOUNT_COMMENT_SUMMARY_SQL = with_posts("""
SELECT a.account_id, a.handle,
       count(p.post_id) AS posts,
       CAST(COALESCE(sum(p.comment_count), 0) AS BIGINT) AS total_comments,
       CASE WHEN count(p.post_id) > 0 THEN sum(p.comment_count) / count(p.post_id) END AS mean_comments,
       count(*) FILTER (WHERE p.comment_count = 0) AS posts_without_comments
FROM accounts a LEFT JOIN posts p ON p.account_id = a.account_id
GROUP BY a.account_id, a.handle""")

COMMENT_COUNT_HISTORY_SQL = """
WITH obs AS (
  SELECT DISTINCT post_id, snapshot_id, fetched_at,
         CAST(COALESCE(comments.summary.total_count, 0) AS INTEGER) AS count
  FROM post_snapshots),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY fetched_at, snapshot_id) AS r_first,
            row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC, snapshot_id DESC) AS r_last,
            count(*) OVER (PARTITION BY post_id) AS snapshots
  FROM obs)
SELECT f.post_id, f.snapshots, f.fetched_at AS first_fetched_at, f.count AS first_count,
       l.fetched_at AS last_fetched_at, l.count AS last_count,
       CAST(l.count AS BIGINT) - f.count AS growth
FROM ranked f JOIN ranked l ON f.post_id = l.post_id AND f.r_first = 1 AND l.r_last = 1"""

"""The report on pages that act together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators.coordination import connected_groups, matching_posts
from feedlens.plans.common import posts, write_table
from feedlens.plans.timing import with_dated
from feedlens.session import job_folder


def coordinated_pages_job(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, resume: bool = False, seconds: int = 3600
) -> DataFrame:
    """Groups of pages that post the same messages at nearly the same time, one row per page.

    Written: ``pages``, returned as written, and ``messages``, each group's matching messages with
    their posts and pages.
    """
    folder = job_folder(spark, "coordinated-pages", output_dir, resume)
    current = posts(spark, tables_dir)
    matching = write_table(matching_posts(current, seconds), folder, "matching_posts")
    groups = connected_groups(matching.select(F.col("account_id").alias("id"), F.explode("others").alias("other")))
    of_page = matching.join(groups.select(F.col("id").alias("account_id"), F.col("group").alias("group_id")), "account_id")
    pages = of_page.groupBy("group_id", "account_id").agg(F.count(F.lit(1)).alias("matching_posts"))
    sizes = pages.groupBy("group_id").agg(F.count(F.lit(1)).alias("pages"))
    written = write_table(pages.join(sizes, "group_id").select("account_id", "group_id", "pages", "matching_posts"), folder, "pages")
    texts = of_page.join(current.select("post_id", "message"), "post_id").groupBy("group_id", "words")
    messages = texts.agg(F.min("message").alias("message"), F.count(F.lit(1)).alias("posts"), F.array_sort(F.collect_set("account_id")).alias("pages"))
    write_table(messages.drop("words"), folder, "messages")
    return written


COORDINATED_PAGES_SQL = with_dated("""
SELECT account_id, group_id, count(*) OVER (PARTITION BY group_id) AS pages, matching_posts
FROM (SELECT a AS account_id, min(b) AS group_id FROM reached GROUP BY a)
JOIN (SELECT a AS account_id, count(DISTINCT post_id) AS matching_posts FROM pairs GROUP BY a) USING (account_id)""", """,
said AS (
  SELECT d.post_id, d.account_id, epoch(created) AS s, array_to_string(regexp_extract_all(lower(message), '[a-z\\x{0623}-\\x{064A}]+'), ' ') AS w
  FROM dated d JOIN posts USING (post_id)),
pairs AS (
  SELECT x.post_id, x.account_id AS a, y.account_id AS b
  FROM said x JOIN said y ON x.w = y.w AND x.w <> '' AND x.account_id <> y.account_id AND abs(x.s - y.s) <= 3600),
reached AS (SELECT DISTINCT a, b FROM pairs UNION SELECT r.a, p.b FROM reached r JOIN pairs p ON r.b = p.a)""").replace("WITH", "WITH RECURSIVE", 1)

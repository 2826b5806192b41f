"""Pages that post the same messages at nearly the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.text import letter_words
from feedlens.operators.timing import with_creation
from feedlens.session import checkpoint_dir


def matching_posts(posts: DataFrame, seconds: int = 3600) -> DataFrame:
    """Posts that another page matched: same words, at most ``seconds`` apart, with that page as ``other``.

    In the order of time, the nearest posts of other pages stand right before and after a page's run
    of posts, so no pairs are built. Neighbours link all pages that any matches link, if not directly.
    Only a digest of the words travels.
    """
    words = letter_words("message")
    dated = with_creation(posts).select("post_id", "account_id", F.unix_seconds("created_at").alias("at"), words.alias("words"))
    dated = dated.where(F.size("words") > 0).withColumn("words", F.unhex(F.sha2(F.array_join("words", " "), 256)))
    order = [F.col("at"), F.col("account_id"), F.col("post_id")]
    near = []
    for keys in (order, [k.desc() for k in order]):
        in_time = Window.partitionBy("words").orderBy(*keys)
        before = F.lag(F.struct("account_id", "at")).over(in_time)
        new_run = F.when(before["account_id"] != F.col("account_id"), before)
        near.append((new_run, in_time.rowsBetween(Window.unboundedPreceding, 0)))
    found = dated.withColumn("b", near[0][0]).withColumn("a", near[1][0])
    found = found.withColumns({name: F.last(name, ignorenulls=True).over(frame) for name, (_, frame) in zip("ba", near)})
    close = F.filter(F.array("b", "a"), lambda other: other.isNotNull() & (F.abs(other["at"] - F.col("at")) <= seconds))
    return found.select("post_id", "account_id", "words", "at", F.transform(close, lambda o: o["account_id"]).alias("others")).where(F.size("others") > 0)


def connected_groups(links: DataFrame) -> DataFrame:
    """The group of every ``id`` in ``links`` (``id``, ``other``): the smallest id that links lead to.

    Each round takes over the smallest group of all neighbours, then the group of that one, so long
    chains shrink fast. Rounds are checkpointed.
    """
    checkpoint_dir(links.sparkSession)
    links = links.unionByName(links.select(F.col("other").alias("id"), F.col("id").alias("other"))).distinct().checkpoint()
    groups = links.groupBy("id").agg(F.least("id", F.min("other")).alias("group")).checkpoint()
    while True:
        of_other = groups.select(F.col("id").alias("other"), F.col("group").alias("near"))
        nearest = links.join(of_other, "other").groupBy("id").agg(F.min("near").alias("near"))
        lower = groups.join(nearest, "id").select("id", F.col("group").alias("before"), F.least("group", "near").alias("via"))
        of_via = groups.select(F.col("id").alias("via"), "group")
        new = lower.join(of_via, "via").select("id", "before", F.least("via", "group").alias("group")).checkpoint()
        groups = new.select("id", "group")
        if new.where(F.col("before") != F.col("group")).isEmpty():
            return groups

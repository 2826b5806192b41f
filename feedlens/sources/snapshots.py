"""The post-snapshot archive: current posts, the numbered post table and archive checks.

``post_snapshots`` holds one row per observation of a post. Copies of a row (same
snapshot_id, every column equal) are re-landed duplicates and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.columns import comment_count
from feedlens.operators.numbering import number_rows

POST_COLUMNS = ["post_id", "created_time", "post_number", "message", "description", "link", "comment_count"]
CURRENT_POST_COLUMNS = [
    "post_id", "snapshot_id", "account_id", "fetched_at", "created_time",
    "message", "description", "link", "comment_count",
]


def _latest_first() -> Window:
    return Window.partitionBy("post_id").orderBy(F.desc("fetched_at"), F.desc("snapshot_id"))


def current_posts(snapshots: DataFrame) -> DataFrame:
    """One row per post_id: its latest snapshot (latest fetched_at, then larger snapshot_id).

    Planned as a top-1 per post: Spark keeps each task's best row per post before the
    shuffle on post_id, so even a post with a huge number of snapshots moves one row
    per task. Copies tie on every column, so whichever copy wins gives the same row.
    """
    return (
        snapshots.withColumn("_rank", F.row_number().over(_latest_first()))
        .filter(F.col("_rank") == 1)
        .select(*CURRENT_POST_COLUMNS[:-1], comment_count("comments").alias("comment_count"))
    )


def first_fetches(snapshots: DataFrame) -> DataFrame:
    """Per post the earliest fetch over all its snapshots."""
    return snapshots.groupBy("post_id").agg(F.min("fetched_at").alias("first_fetched_at"))


def posts_with_first_fetch(snapshots: DataFrame) -> DataFrame:
    """Current posts plus ``first_fetched_at``, the earliest fetch over all snapshots of the post.

    The earliest fetch is a partially-aggregated minimum per post and the current row a
    per-post top-1, so neither moves more than one row per post and task; the two
    one-row-per-post sides are then joined on post_id.
    """
    return current_posts(snapshots).join(first_fetches(snapshots), "post_id")


ARRIVAL_ORDER = ["first_fetched_at", "post_id"]


def numbered_posts(snapshots: DataFrame) -> DataFrame:
    """Current posts with ``post_number``, 1..N by earliest fetch, then post_id.

    Only post ids and fetch times are numbered; the numbers are then joined to the posts.
    """
    numbers = number_rows(first_fetches(snapshots), ARRIVAL_ORDER, "post_number").select("post_id", "post_number")
    return current_posts(snapshots).join(numbers, "post_id")


def post_table(snapshots: DataFrame) -> DataFrame:
    """The seven columns of the numbered post table."""
    return numbered_posts(snapshots).select(*POST_COLUMNS)


def without_texts(snapshots: DataFrame) -> DataFrame:
    """Snapshots whose texts are emptied: enough to tell which values are missing, and small to shuffle."""
    texts = ("created_time", "message", "description", "link")
    return snapshots.withColumns({c: F.when(F.col(c).isNotNull(), F.lit("")) for c in texts})


def first_in_arrival_order(posts: DataFrame, n: int) -> DataFrame:
    """The first ``n`` of posts that carry ``first_fetched_at``, with their post_number.

    ``orderBy(...).limit(n)`` is planned as a top-n (each task keeps n rows), so only
    n rows per task are shuffled; the final numbering runs over those n rows.
    """
    head = posts.orderBy(*ARRIVAL_ORDER).limit(n)
    return head.withColumn("post_number", F.row_number().over(Window.orderBy(*ARRIVAL_ORDER)).cast("long"))


def first_posts_in_arrival_order(snapshots: DataFrame, n: int) -> DataFrame:
    """The first ``n`` posts of the archive in arrival order, without numbering every post."""
    return first_in_arrival_order(posts_with_first_fetch(snapshots), n)


def duplicate_snapshot_rows(snapshots: DataFrame) -> DataFrame:
    """snapshot_ids that were landed more than once, with the number of copies."""
    return (
        snapshots.groupBy("snapshot_id")
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


def late_snapshot_rows(snapshots: DataFrame, max_delay_seconds: int = 86_400) -> DataFrame:
    """Snapshots that reached the archive more than ``max_delay_seconds`` after they were fetched."""
    delay = F.unix_micros("landed_at") - F.unix_micros("fetched_at")
    late = (
        snapshots.select("snapshot_id", "post_id", "fetched_at", F.floor(delay / 1_000_000).cast("long").alias("delay_seconds"))
        .filter(delay > F.lit(max_delay_seconds * 1_000_000))
    )
    # Copies are equal in every column, so removing them after the narrow filter is exact
    # and shuffles only the late rows.
    return late.dropDuplicates(["snapshot_id"])


def comment_count_history(snapshots: DataFrame) -> DataFrame:
    """Per post: distinct snapshots and the comment count at its first and last observation.

    Copies are removed by grouping on the snapshot key (all fixed-width columns, a hash
    aggregate), then each post is reduced with partial aggregation, so a post with very
    many snapshots is pre-aggregated in every task before the shuffle on post_id.
    """
    observations = snapshots.select(
        "post_id", "snapshot_id", "fetched_at", comment_count("comments").alias("count")
    ).distinct()
    order = ["fetched_at", "snapshot_id", "count"]
    per_post = observations.groupBy("post_id").agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.min(F.struct(*order)).alias("first"),
        F.max(F.struct(*order)).alias("last"),
    )
    return per_post.select(
        "post_id",
        "snapshots",
        F.col("first.fetched_at").alias("first_fetched_at"),
        F.col("first.count").alias("first_count"),
        F.col("last.fetched_at").alias("last_fetched_at"),
        F.col("last.count").alias("last_count"),
        (F.col("last.count").cast("long") - F.col("first.count").cast("long")).alias("growth"),
    )


def description_edits(snapshots: DataFrame) -> DataFrame:
    """Posts whose description changed between their first and last observation.

    Descriptions are compared by hash and length, so no text leaves the task that reads it:
    copies are removed on these fixed-width columns, and each post's first and latest
    observation (by fetched_at, then snapshot_id) come from one partially-aggregated pass.
    """
    observations = snapshots.select(
        "post_id",
        "snapshot_id",
        "fetched_at",
        F.xxhash64("description").alias("hash"),
        F.length("description").cast("int").alias("length"),
        F.coalesce(F.col("description").endswith(" (edited)"), F.lit(False)).alias("marked"),
    ).distinct()
    values = F.struct("fetched_at", "snapshot_id", "hash", "length", "marked")
    per_post = observations.groupBy("post_id").agg(
        F.count(F.lit(1)).alias("snapshots"), F.min(values).alias("first"), F.max(values).alias("last")
    )
    same = (F.col("first.hash") == F.col("last.hash")) & F.col("first.length").eqNullSafe(F.col("last.length"))
    return per_post.filter(~same).select(
        "post_id",
        "snapshots",
        F.col("first.fetched_at").alias("first_fetched_at"),
        F.col("last.fetched_at").alias("last_fetched_at"),
        F.col("first.length").alias("first_length"),
        F.col("last.length").alias("last_length"),
        F.col("last.marked").alias("marked_edited"),
    )


STATE_VALUES = ["account_id", "created_time", "message", "description", "link", "comment_count"]


def post_states(snapshots: DataFrame) -> DataFrame:
    """Every state of every post with the time it was valid: ``valid_from`` included, ``valid_to`` not.

    A state lasts from the first snapshot that shows its values to the first that shows others,
    and a post's last one has no end. Of snapshots with the same fetch time, the largest
    snapshot_id counts. Runs of equal states are found on digests of the values, so texts are not
    sorted by post, and a post with very many snapshots stays small.
    """
    values = snapshots.withColumn("comment_count", comment_count("comments"))
    digest = F.unhex(F.sha2(F.to_json(F.struct(*STATE_VALUES)), 256))
    seen = values.groupBy("post_id", "fetched_at").agg(F.max(F.struct("snapshot_id", digest.alias("digest"))).alias("s"))
    in_time = Window.partitionBy("post_id").orderBy("fetched_at")
    starts = seen.withColumn("before", F.lag("s.digest").over(in_time)).where(~F.col("s.digest").eqNullSafe(F.col("before")))
    states = starts.select("post_id", F.col("fetched_at").alias("valid_from"), F.lead("fetched_at").over(in_time).alias("valid_to"), "s.snapshot_id")
    return states.join(values.select("snapshot_id", *STATE_VALUES).dropDuplicates(["snapshot_id"]), "snapshot_id").select(
        "post_id", "valid_from", "valid_to", *STATE_VALUES
    )


def posts_as_of(states: DataFrame, time) -> DataFrame:
    """The post table as it stood at ``time`` (a timestamp, or a column), from :func:`post_states`."""
    time = F.lit(time).cast("timestamp")
    valid = (F.col("valid_from") <= time) & (F.col("valid_to").isNull() | (time < F.col("valid_to")))
    return states.where(valid).drop("valid_from", "valid_to")

"""Each page's daily sentiment while feed responses land.

Two streams follow each other. The first scores the posts of each batch of responses. The second
keeps what is known of every post in its state, without texts, and writes changes to the daily counts:
when a later response shows a post again, its old sentiment is taken back. The counts are the sum of
all changes, so a batch costs what it changes, and a restart counts nothing twice.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from feedlens.functions.columns import post_date
from feedlens.operators.sentiment import SentimentModel, score_sentiment, sentiment_input
from feedlens.sinks import is_folder, write_batch_once
from feedlens.sources.responses import flatten_posts, invalid_responses
from feedlens.streaming.jobs import StreamJob, _trigger

#: Where a post was seen; the largest in this order counts.
_SEEN = "fetched_at bigint, response_id string, position int"
#: What is counted for it. Dates travel as text, since pandas has no null date in a column of dates.
_COUNTED = "account_id bigint, date string, sentiment string"
_CHANGES = f"{_COUNTED}, posts bigint"
#: Posts share their state with others of the same hash, as a call of Python costs more than a post.
#: A stream's checkpoint depends on this number.
_GROUPS = 20_000
_COLUMNS = [field.split()[0] for field in f"{_SEEN}, {_COUNTED}".split(", ")]


def start_scoring(responses: DataFrame, model: SentimentModel, folder: str, available_now: bool = True) -> StreamJob:
    """Score the valid posts of landing responses to ``folder/scored``, and quarantine invalid responses."""
    keys = ["response_id", "position"]

    def score(batch: DataFrame, batch_id: int) -> None:
        name = f"batch={batch_id:012d}"
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_batch_once(invalid_responses(batch), os.path.join(folder, "invalid_responses", name))
            latest = Window.partitionBy("post_id").orderBy(F.desc("fetched_at"), F.desc("response_id"), F.desc("position"))
            posts = flatten_posts(batch).withColumn("nth", F.row_number().over(latest)).where("nth = 1")
            posts = posts.withColumns({"date": post_date("created_time").cast("string"), "fetched_at": F.unix_micros("fetched_at")})
            words = sentiment_input(posts, "post_id", "fetched_at", *keys, "account_id", "date")
            write_batch_once(score_sentiment(words, model, keys).drop("words", "log_odds"), os.path.join(folder, "scored", name))
        finally:
            batch.unpersist()

    writer = responses.writeStream.foreachBatch(score).option("checkpointLocation", os.path.join(folder, "checkpoint", "scoring"))
    return StreamJob(_trigger(writer, available_now).start(), os.path.join(folder, "scored"))


def _changes(key: tuple[int], batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The changes that a group of posts makes to the counts: what a post counted for before is taken back."""
    known = dict(zip(state.get[0], zip(*state.get[1:]))) if state.exists else {}
    before = {}
    for batch in batches:
        columns = [batch[c].astype(object).where(batch[c].notna(), None).tolist() for c in ["post_id", *_COLUMNS]]
        for post, *values in zip(*columns):
            old = known.get(post)
            if old is None or old[:3] < tuple(values[:3]):
                before.setdefault(post, old)
                known[post] = tuple(values)
    if before:
        state.update((list(known), *map(list, zip(*known.values()))))
        changes = [(*known[post][3:], 1) for post in before] + [(*old[3:], -1) for old in before.values() if old]
        yield pd.DataFrame(changes, columns=["account_id", "date", "sentiment", "posts"]).astype({"account_id": "Int64"})


def start_page_counts(spark: SparkSession, folder: str, available_now: bool = True) -> StreamJob:
    """Turn the posts scored in ``folder`` into changes of the daily counts, in ``folder/changes``."""
    schema = f"post_id string, {_SEEN}, {_COUNTED}"
    scored = spark.readStream.schema(schema).option("recursiveFileLookup", True).parquet(os.path.join(folder, "scored"))
    kept = ", ".join(f"{name} array<{kind}>" for name, kind in (field.split() for field in schema.split(", ")))
    grouped = scored.withColumn("group", F.pmod(F.xxhash64("post_id"), F.lit(_GROUPS))).groupBy("group")
    changes = grouped.applyInPandasWithState(_changes, _CHANGES, kept, "update", GroupStateTimeout.NoTimeout)

    def write(batch: DataFrame, batch_id: int) -> None:
        added = batch.groupBy("account_id", "date", "sentiment").agg(F.sum("posts").alias("posts")).where("posts != 0")
        write_batch_once(added, os.path.join(folder, "changes", f"batch={batch_id:012d}"))

    writer = changes.writeStream.outputMode("update").foreachBatch(write)
    writer = writer.option("checkpointLocation", os.path.join(folder, "checkpoint", "counts"))
    return StreamJob(_trigger(writer, available_now).start(), os.path.join(folder, "changes"))


def read_page_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Posts and their sentiments per page and creation date, as of the last batch."""
    path = os.path.join(folder, "changes")
    changes = spark.read.schema(_CHANGES).parquet(path) if is_folder(spark, path) else spark.createDataFrame([], _CHANGES)
    of = [F.coalesce(F.sum(F.when(F.col("sentiment") == s, F.col("posts"))), F.lit(0)).alias(s) for s in ("positive", "negative", "neutral")]
    counts = changes.groupBy("account_id", "date").agg(F.sum("posts").alias("posts"), *of).where("posts > 0")
    return counts.withColumn("date", F.col("date").cast("date"))

"""Alerts for posts whose comments surge, while snapshots of the archive stream in.

Snapshots may come in any order, so a post's observations stay in the state, without texts. More
of them can only move a post's first surge forward in time or raise it. So an alert is revised by a
later one with an earlier surge or a greater rise, and repeated rows change nothing. Spark keeps the
observations itself; Python only sees posts whose comments differ by enough for a surge.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.functions.columns import comment_count, created_at
from feedlens.sinks import is_folder, write_batch_once
from feedlens.streaming.jobs import StreamJob, _trigger

_SURGE = "post_id string, snapshot_id bigint, account_id bigint, surge_at bigint, comment_count int, rise bigint"
_SURGE_TYPES = {
    "post_id": pa.string(), "snapshot_id": pa.int64(), "account_id": pa.int64(),
    "surge_at": pa.int64(), "comment_count": pa.int32(), "rise": pa.int64(),
}


def first_surge(observations: list[tuple[int, int, int, int]], least: int, within: int) -> tuple | None:
    """The first snapshot with ``least`` comments more than an earlier observation at most ``within`` before it.

    Observations are (time, snapshot_id, comments, account_id), -1 as the id of a post's creation.
    Returns the snapshot and its rise; of snapshots at the same time, the largest id.
    """
    lowest, waiting, found = deque(), [], None  # lowest: times and comments, both ascending
    for time, snapshot, comments, account in sorted(observations):
        if found and time > found[0]:
            break
        while waiting and waiting[0][0] < time:
            seen = waiting.pop(0)
            while lowest and lowest[-1][1] >= seen[1]:
                lowest.pop()
            lowest.append(seen)
        while lowest and lowest[0][0] < time - within:
            lowest.popleft()
        if snapshot >= 0 and lowest and comments - lowest[0][1] >= least:
            found = (time, snapshot, comments, account, comments - lowest[0][1])
        waiting.append((time, comments))
    return found


def start_comment_surges(
    snapshots: DataFrame, folder: str, checkpoint: str, least: int = 100, within_seconds: int = 86_400, available_now: bool = True
) -> StreamJob:
    """Write an alert to ``folder/batch=<id>`` whenever a post's first surge is found or revised."""
    within = within_seconds * 1_000_000
    seen = F.struct(F.unix_micros("fetched_at").alias("at"), "snapshot_id", comment_count("comments").alias("n"), "account_id")
    created = F.unix_micros(created_at("created_time"))
    made = F.when(created.isNotNull(), F.struct(created.alias("at"), F.lit(-1).cast("bigint").alias("snapshot_id"), F.lit(0).alias("n"), F.lit(0).cast("bigint").alias("account_id")))
    observed = snapshots.groupBy("post_id").agg(F.collect_set(seen).alias("seen"), F.collect_set(made).alias("made"))

    def surges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for post, *columns in zip(*(batch.column(c).to_pylist() for c in ("post_id", "at", "snapshot_id", "n", "account_id"))):
                if surge := first_surge(list(zip(*columns)), least, within):
                    at, snapshot, comments, account, rise = surge
                    found.append((post, snapshot, account, at, comments, rise))
            columns = zip(*found) if found else [[]] * len(_SURGE_TYPES)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _SURGE_TYPES.values())], list(_SURGE_TYPES))

    def write(batch: DataFrame, batch_id: int) -> None:
        all_seen = batch.select("post_id", F.concat("seen", "made").alias("o"))
        # Without such a difference a post has no surge, and most posts have none.
        rose = all_seen.where(F.array_max("o.n").cast("bigint") - F.array_min("o.n") >= least)
        found = rose.select("post_id", "o.at", "o.snapshot_id", "o.n", "o.account_id").mapInArrow(surges, _SURGE)
        if is_folder(batch.sparkSession, folder):
            found = found.subtract(batch.sparkSession.read.schema(_SURGE).parquet(folder).select(*_SURGE_TYPES))
        write_batch_once(found, os.path.join(folder, f"batch={batch_id:012d}"))

    writer = observed.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    return StreamJob(_trigger(writer, available_now).start(), folder)


def read_comment_surges(spark: SparkSession, folder: str) -> DataFrame:
    """Every post's first surge, as of the last batch."""
    alerts = spark.read.schema(_SURGE).parquet(folder) if is_folder(spark, folder) else spark.createDataFrame([], _SURGE)
    last = Window.partitionBy("post_id").orderBy("surge_at", F.desc("snapshot_id"), F.desc("rise"))
    first = alerts.withColumn("nth", F.row_number().over(last)).where("nth = 1")
    return first.select("post_id", "account_id", F.timestamp_micros("surge_at").alias("surge_at"), "comment_count", "rise")

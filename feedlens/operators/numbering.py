"""Gap-free row numbers 1..N in a global order, computed without a single-task window.

A window with no partition key moves every row into one task. Instead the rows are
range-partitioned on the order key (Spark samples the key to pick balanced bounds, so
a hot value of some other column cannot skew it), sorted inside each partition and
given a local position. The partitioned rows are checkpointed to the shared checkpoint
folder, which freezes partition membership even if executors are lost and tasks are
re-run. Each partition's start offset then comes from a table with one row per
partition, small by construction, that is broadcast back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.session import checkpoint_dir

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def number_rows(df: DataFrame, order_by: Sequence[str | Column], name: str = "row_number") -> DataFrame:
    """Add ``name`` = 1..N following ``order_by`` (which should be a unique key for a stable result)."""
    checkpoint_dir(df.sparkSession)
    keys = [F.col(c) if isinstance(c, str) else c for c in order_by]
    # The range exchange samples its input in a job of its own before shuffling it; the
    # input is kept while the checkpoint is written so both read one computation of it.
    source = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        staged = (
            source.repartitionByRange(*keys)
            .sortWithinPartitions(*keys)
            .withColumn("_part", F.spark_partition_id())
            .withColumn("_pos", F.monotonically_increasing_id())
        ).checkpoint(eager=True)
    finally:
        source.unpersist()
    sizes = staged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_pos") - F.shiftleft(F.col("_part").cast("long"), _POSITION_BITS)
    return (
        staged.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + local + 1).cast("long"))
        .drop("_part", "_pos", "_offset")
    )

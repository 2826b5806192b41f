"""Pack documents into few token sequences by minimum bin slack.

Only piece lengths matter for packing, and there are at most ``capacity`` of them. So the
corpus is reduced to a histogram of lengths, and the packing is planned on that: each step
takes the longest length left, finds the fullest feasible combination with it by a bitset
subset-sum over the lengths available, and removes it, as often as its lengths last. The plan
is a short table of patterns whatever the size of the corpus. Spark then numbers the pieces
of each length and looks their places up.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.llm.token_ids import encoded_blocks, read_vocabulary
from feedlens.session import checkpoint_dir


def fullest_combination(available: dict[int, int], space: int) -> list[int]:
    """Lengths, longest first, whose sum comes nearest to ``space``; ``available`` counts each length.

    ``reach`` has a bit for every sum that the lengths so far can make.
    """
    reach, steps = 1, []
    within = (1 << (space + 1)) - 1
    for length in sorted((n for n in available if n <= space), reverse=True):
        for _ in range(min(available[length], space // length)):
            more = (reach | reach << length) & within
            if more == reach:
                break
            steps.append((length, reach))
            reach = more
        if reach >> space:
            break
    left, chosen = reach.bit_length() - 1, []
    for length, before in reversed(steps):
        if not before >> left & 1:
            chosen.append(length)
            left -= length
    return chosen[::-1]


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """The packing of so many pieces of each length.

    Rows are (length, first, last, copies, sequence, offset): pieces ``first`` to ``last`` of a
    length (counted from 0, end exclusive) go to sequences from ``sequence`` on, ``copies``
    side by side in each, from ``offset``.
    """
    left = {n: c for n, c in histogram.items() if c}
    used, plan, sequence = Counter(), [], 0
    while left:
        longest = max(left)
        left[longest] -= 1
        others = fullest_combination({n: c for n, c in left.items() if c}, capacity - longest)
        left[longest] += 1
        combination = Counter([longest, *others])
        times, offset = min(left[n] // c for n, c in combination.items()), 0
        for length, copies in combination.items():
            plan.append((length, used[length], used[length] + times * copies, copies, sequence, offset))
            used[length] += times * copies
            offset += length * copies
            left[length] -= times * copies
            if not left[length]:
                del left[length]
        sequence += times
    return plan


def token_pieces(documents: DataFrame, capacity: int, end_id: int, vocabulary: str | None) -> DataFrame:
    """Each document's ids with ``end_id``, cut only if longer than ``capacity``; one row per piece."""
    sent = documents.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = end_id.to_bytes(4, "little")
        for batch, texts in encoded_blocks(batches, sent.value):
            rows = []
            for doc, ids in zip(batch.column("doc_id").to_pylist(), texts):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc, piece, at // 4, len(part) // 4, crc32(part)))
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "piece", "start", "length", "ids_crc32"]
            )

    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return documents.mapInArrow(cut, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint")


def pack_documents(documents: DataFrame, capacity: int = 2048, end_id: int = 0, vocabulary: str | None = None) -> DataFrame:
    """Place all documents in as few sequences of at most ``capacity`` token ids as it can.

    Returns one row per piece: ``doc_id``, ``piece``, ``start`` (its document's ids before it),
    ``length``, ``ids_crc32``, ``sequence_id`` and ``offset`` (its place there, without gaps). A
    null or empty text is its end id alone. Each row of the input is a document of its own, also
    where ids are null or repeated.
    """
    spark = documents.sparkSession
    checkpoint_dir(spark)
    # The checkpoint fixes which rows a partition holds, so their numbers survive lost executors.
    pieces = token_pieces(documents, capacity, end_id, vocabulary).withColumn("_part", F.spark_partition_id()).checkpoint()
    counts = pieces.groupBy("length", "_part").agg(F.count(F.lit(1)).alias("_count"))
    earlier = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("length", "_part", F.coalesce(F.sum("_count").over(earlier), F.lit(0)).alias("_first"))
    in_part = Window.partitionBy("length", "_part").orderBy("doc_id", "piece")
    numbered = (
        pieces.withColumn("_number", F.row_number().over(in_part) - 1)
        .join(first, ["length", "_part"])
        .withColumn("_number", F.col("_number") + F.col("_first"))
    )
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most `capacity` rows
    plan = spark.createDataFrame(
        plan_sequences(histogram, capacity), "length bigint, _from bigint, _to bigint, _copies bigint, _sequence bigint, _offset bigint"
    )
    within = (F.col("_number") >= F.col("_from")) & (F.col("_number") < F.col("_to"))
    nth = F.col("_number") - F.col("_from")
    return (
        numbered.join(F.broadcast(plan.withColumnRenamed("length", "_length")), (F.col("length") == F.col("_length")) & within)
        .withColumn("sequence_id", F.col("_sequence") + F.floor(nth / F.col("_copies")))
        .withColumn("offset", F.col("_offset") + nth % F.col("_copies") * F.col("length"))
        .select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
    )

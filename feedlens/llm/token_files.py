"""Token-id files: a concatenated id array with Elias-Fano coded document boundaries.

A folder holds Parquet files with one row per segment, in ascending ``doc_id`` order:

=============  ===========================================================================
``part``       number of the file's partition; parts and their segments follow each other
``start``      ids before the segment within its part
``n_ids``      ids in the segment
``id_bytes``   bytes per id, 2 or 4
``ids``        the ids of all its documents, one after the other, little-endian
``doc_ids``    the documents
``low_bits``   Elias-Fano code of the documents' ends: number of low bits of each end,
``low``        these bits packed one after the other,
``high``       and the high parts in unary: a one for each document, a zero for each step
=============  ===========================================================================

That is about two bits plus ``log2`` of the mean document length for each document. Spark
writes and commits the files, so they may lie in any store, and lost executors don't matter.
Reading offsets alone leaves the ids on disk.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.llm.token_ids import encoded_blocks, read_vocabulary

_SCHEMA = {
    "part": pa.int32(), "start": pa.int64(), "n_ids": pa.int64(), "id_bytes": pa.int32(), "ids": pa.binary(),
    "doc_ids": pa.list_(pa.int64()), "low_bits": pa.int32(), "low": pa.binary(), "high": pa.binary(),
}
_COLUMNS = "part int, start bigint, n_ids bigint, id_bytes int, ids binary, doc_ids array<bigint>, low_bits int, low binary, high binary"


class EliasFano:
    """A non-decreasing sequence of non-negative integers with constant-time access."""

    def __init__(self, count: int, low_bits: int, low: bytes, high: bytes):
        self.count, self.low_bits = count, low_bits
        self.low = np.frombuffer(low, np.uint8)
        self.high = np.frombuffer(high, np.uint8)
        self.ones = np.concatenate([[0], np.cumsum(np.bitwise_count(self.high), dtype=np.int64)])

    @staticmethod
    def encode(values: np.ndarray) -> tuple[int, bytes, bytes]:
        """``low_bits``, ``low`` and ``high`` of a sequence."""
        values = np.asarray(values, np.int64)
        low_bits = max(0, int(values[-1] // len(values)).bit_length() - 1) if len(values) else 0
        low = (values[:, None] >> np.arange(low_bits)) & 1
        ones = (values >> low_bits) + np.arange(len(values))
        high = np.zeros(int(ones[-1]) + 1 if len(values) else 0, np.uint8)
        high[ones] = 1
        return low_bits, np.packbits(low.astype(np.uint8), bitorder="little").tobytes(), np.packbits(high, bitorder="little").tobytes()

    def select(self, index: np.ndarray) -> np.ndarray:
        """Positions of the ones with these numbers: the byte by the running counts, then the bit in it."""
        byte = np.searchsorted(self.ones, index, side="right") - 1
        bits = np.unpackbits(self.high[byte][:, None], axis=1, bitorder="little")
        return 8 * byte + np.argmax(np.cumsum(bits, axis=1) > (index - self.ones[byte])[:, None], axis=1)

    def __getitem__(self, index: np.ndarray) -> np.ndarray:
        index = np.asarray(index, np.int64)
        at = index[:, None] * self.low_bits + np.arange(self.low_bits)
        low = ((self.low[at >> 3] >> (at & 7).astype(np.uint8)) & 1).astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))
        return ((self.select(index) - index) << self.low_bits) + low


def write_token_files(documents: DataFrame, folder: str, end_id: int, vocabulary: str | None = None, segment_ids: int = 1 << 22) -> None:
    """Encode every whole text, append ``end_id``, and write the ids to a new ``folder`` by ascending ``doc_id``.

    A null text is empty; rows without an id come first; rows that repeat an id follow each
    other. Segments end after ``segment_ids`` ids; a longer document is one segment.
    """
    text = read_vocabulary(vocabulary)
    sent = documents.sparkSession.sparkContext.broadcast(text)

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = end_id.to_bytes(4, "little")
        part, start, docs, ids, ends = TaskContext.get().partitionId(), 0, [], [], []

        def segment() -> pa.RecordBatch:
            whole = np.frombuffer(b"".join(ids), "<u4")
            packed = whole.astype("<u2") if whole.max() < 1 << 16 else whole
            row = (part, start, len(whole), packed.itemsize, packed.tobytes(), docs, *EliasFano.encode(np.array(ends)))
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, _SCHEMA.values())], list(_SCHEMA))

        for batch, texts in encoded_blocks(batches, sent.value):
            for doc, coded in zip(batch.column("doc_id").to_pylist(), texts):
                coded += end
                if ids and ends[-1] + len(coded) // 4 > segment_ids:
                    yield segment()
                    start, docs, ids, ends = start + ends[-1], [], [], []
                docs.append(doc)
                ids.append(coded)
                ends.append((ends[-1] if ends else 0) + len(coded) // 4)
        if ids:
            yield segment()

    ordered = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(segments, _COLUMNS).write.parquet(os.path.join(folder, "segments"))


def _placed(segments: DataFrame) -> DataFrame:
    """Segments with ``before``: the ids in all earlier parts, from one small row per part."""
    parts = segments.groupBy("part").agg(F.sum("n_ids").alias("ids_of_part"))
    earlier = F.sum("ids_of_part").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    return segments.join(F.broadcast(parts.select("part", F.coalesce(earlier, F.lit(0)).alias("before"))), "part")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids_crc32``.

    The checksum is over its ids as little-endian unsigned 32-bit integers.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.frombuffer(row["ids"], f"<u{row['id_bytes']}")
                ends = EliasFano(len(row["doc_ids"]), row["low_bits"], row["low"], row["high"])[np.arange(len(row["doc_ids"]))]
                starts = np.concatenate([[0], ends[:-1]])
                sums = [crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(starts.tolist(), ends.tolist())]
                columns = [row["doc_ids"], starts + row["start"] + row["before"], ends - starts, sums]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "start", "n_tokens", "ids_crc32"])

    segments = spark.read.schema(_COLUMNS).parquet(os.path.join(folder, "segments"))
    return _placed(segments).mapInArrow(documents, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")

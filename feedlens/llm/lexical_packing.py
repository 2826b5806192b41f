"""Pack documents together with lexically similar ones into full token sequences.

The corpus is dealt into shards of similar documents, each with an inverted index scored by BM25
with statistics of the whole corpus. In a shard, a seed document retrieves its nearest unused
neighbours, and these fill the seed's window greedily. The neighbour that overflows it is cut, and
its rest is the next seed. So every window is full but a shard's last, which is cut into
sequences whose lengths are powers of two, and nothing needs padding.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.token_ids import encoded_blocks, read_vocabulary
from feedlens.session import run_folder

SKETCH = 16  # tokens kept of each document to choose its shard by
_MIX = np.uint32(0x9E3779B1)
_PIECE = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint"


class Distinct:
    """The distinct values of small-integer arrays, found without sorting."""

    def __init__(self):
        self.slot = np.zeros(1 << 16, np.int32)

    def __call__(self, ids: np.ndarray) -> np.ndarray:
        if len(ids) and ids.max() >= len(self.slot):
            self.slot = np.zeros(2 * int(ids.max()), np.int32)
        order = np.arange(len(ids), dtype=np.int32)
        self.slot[ids] = order
        return ids[self.slot[ids] == order]


class LexicalIndex:
    """A shard's inverted index: for every term, its documents with their BM25 weights.

    Terms that at least an eighth of the documents hold have a row with a weight for every document,
    as whole rows add up faster than lists.
    """

    def __init__(self, documents: list[np.ndarray], idf: np.ndarray, mean_length: float, k1: float = 1.2, b: float = 0.75):
        count, lengths = len(documents), np.array([len(d) for d in documents])
        keys, often = np.unique(np.concatenate(documents).astype(np.int64) * count + np.repeat(np.arange(count), lengths), return_counts=True)
        terms, self.documents = np.divmod(keys, count)
        damping = k1 * (1 - b + b * lengths[self.documents] / mean_length)
        self.weights = idf[terms] * often * (k1 + 1) / (often + damping)
        self.edges = np.searchsorted(terms, np.arange(len(idf) + 1))
        self.count = count
        common = np.flatnonzero(8 * np.diff(self.edges) >= count)
        self.row_of = np.full(len(idf), -1)
        self.row_of[common] = np.arange(len(common))
        self.rows, row = np.zeros((len(common), count)), self.row_of[terms]
        self.rows[row[row >= 0], self.documents[row >= 0]] = self.weights[row >= 0]

    def scores(self, terms: np.ndarray) -> np.ndarray:
        """Every document's BM25 score for a query of distinct terms."""
        row = self.row_of[terms]
        terms = terms[row < 0]
        starts, sizes = self.edges[terms], self.edges[terms + 1] - self.edges[terms]
        ends = np.cumsum(sizes)
        postings = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)
        scores = np.zeros(self.count)
        for common in row[row >= 0].tolist():
            scores += self.rows[common]
        return scores + np.bincount(self.documents[postings], self.weights[postings], self.count)


def powers_of_two(length: int) -> list[int]:
    """The powers of two that add up to ``length``, largest first."""
    return [1 << bit for bit in reversed(range(length.bit_length())) if length >> bit & 1]


def fill_windows(
    documents: list[np.ndarray], starts: list[int], capacity: int, index: LexicalIndex, distinct: Distinct
) -> tuple[list[list[tuple[int, int, int]]], list[tuple[int, int, int]]]:
    """Full windows of (document, start, length) pieces, and the pieces left over, shorter than a window.

    Packing of each document begins at its entry in ``starts``.
    """
    windows, window, space = [], [], capacity
    at, unused = np.array(starts), np.ones(len(documents), bool)
    sizes = np.array([len(d) for d in documents])

    def place(document: int) -> bool:
        """Put as much of a document as fits; whether all of it did."""
        nonlocal window, space
        length = min(int(sizes[document] - at[document]), space)
        window.append((document, int(at[document]), length))
        at[document] += length
        space -= length
        if not space:
            windows.append(window)
            window, space = [], capacity
        return at[document] == sizes[document]

    for first in range(len(documents)):
        seed = first if unused[first] else None
        while seed is not None:
            unused[seed] = False
            while not place(seed):
                pass
            if space == capacity:  # the seed's end filled its window
                break
            scores = np.where(unused, index.scores(distinct(documents[seed])), -1.0)
            seed = None
            for neighbour in np.argsort(-scores, kind="stable")[: np.count_nonzero(unused)].tolist():
                fits = sizes[neighbour] - at[neighbour] <= space
                if not fits:
                    place(neighbour)
                    seed = neighbour
                    break
                unused[neighbour] = False
                place(neighbour)
                if space == capacity:
                    break
    return windows, window


def _encoded(documents: DataFrame, end_id: int, vocabulary: str) -> DataFrame:
    """Every document's ids with ``end_id``, and the ``SKETCH`` of its tokens that come first in a fixed random order.

    A last row of each task has no ids, but ``holders``: in how many of its documents each token id occurs.
    """
    sent = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def rows(doc_ids: pa.Array, ids: list, sketches: list, holders: list) -> pa.RecordBatch:
        columns = [doc_ids, pa.array(ids, pa.binary()), pa.array(sketches, pa.list_(pa.int32())), pa.array(holders, pa.list_(pa.int64()))]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "sketch", "holders"])

    def encode_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end, distinct, holders = end_id.to_bytes(4, "little"), Distinct(), np.zeros(max(end_id + 1, 1 << 16), np.int64)
        documents = 0
        for batch, texts in encoded_blocks(batches, sent.value):
            ids, sketches = [text + end for text in texts], []
            for text in ids:
                terms = distinct(np.frombuffer(text, "<u4")[:-1])
                if len(terms) and terms.max() >= len(holders):
                    holders = np.pad(holders, (0, int(terms.max())))
                holders[terms] += 1
                if len(terms) > SKETCH:
                    terms = terms[np.argpartition(terms * _MIX, SKETCH)[:SKETCH]]
                sketches.append(terms.tolist())
            documents += len(ids)
            yield rows(batch.column("doc_id"), ids, sketches, [None] * len(ids))
        holders[end_id] = documents
        yield rows(pa.array([None], pa.int64()), [None], [None], [holders])

    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return documents.mapInArrow(encode_all, "doc_id bigint, ids binary, sketch array<int>, holders array<bigint>")


def _document_frequencies(encoded: DataFrame) -> np.ndarray:
    """In how many documents each token id occurs; a number for each entry of the vocabulary."""
    counts = encoded.select(F.posexplode("holders").alias("term", "documents")).where("documents > 0")
    rows = counts.groupBy("term").agg(F.sum("documents").alias("documents")).collect()  # at most the size of the vocabulary
    frequencies = np.zeros(1 + max(r["term"] for r in rows), np.int64)
    frequencies[[r["term"] for r in rows]] = [r["documents"] for r in rows]
    return frequencies


def pack_similar_documents(
    documents: DataFrame, capacity: int = 2048, end_id: int = 1, vocabulary: str | None = None, shard_tokens: int = 1 << 20
) -> DataFrame:
    """Place all documents in sequences of ``capacity`` token ids, beside documents that share their words.

    Returns one row per piece: ``doc_id``, ``start`` (its document's ids before it), ``length``,
    ``ids_crc32``, ``doc_tokens`` (ids of the document, its end id included), ``sequence_id`` and
    ``offset`` (its place there, without gaps). Sequences are full but for at most
    log2(``capacity``) + 1 of each shard, whose lengths are powers of two. Shards hold about
    ``shard_tokens`` ids; documents are sorted into them by the rarest token of a small random
    sketch, and ids split a shard that would grow too large. A null or empty text is its end id
    alone. Each row is a document of its own, also where ids are null or repeated.
    """
    spark = documents.sparkSession
    path = os.path.join(run_folder(spark, "token-ids"), "documents")
    _encoded(documents, end_id, read_vocabulary(vocabulary)).write.parquet(path)
    written = spark.read.parquet(path)
    encoded = written.where(F.col("ids").isNotNull())
    total = encoded.agg(F.count(F.lit(1)).alias("documents"), F.sum(F.octet_length("ids") / 4).alias("ids")).first()
    if not total["documents"]:
        return spark.createDataFrame([], _PIECE)
    frequencies = _document_frequencies(written)
    idf = np.log1p((total["documents"] - frequencies + 0.5) / (frequencies + 0.5))
    sent = spark.sparkContext.broadcast((frequencies, idf, total["ids"] / total["documents"]))

    @F.pandas_udf("int")
    def rarest(sketches: pd.Series) -> pd.Series:
        shared = np.where(sent.value[0] > 1, sent.value[0], np.iinfo(np.int64).max)
        return sketches.map(lambda terms: min(terms, key=lambda t: (shared[t], t)) if len(terms) else -1)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, idf, mean_length = sent.value
        sequence, distinct = TaskContext.get().partitionId() << 33, Distinct()

        def rows(shard: list, windows: list) -> pa.RecordBatch:
            nonlocal sequence
            found = []
            for window in windows:
                offset = 0
                for document, start, length in window:
                    doc_id, ids, _ = shard[document]
                    found.append((doc_id, start, length, crc32(ids[start : start + length]), len(ids), sequence, offset))
                    offset += length
                sequence += 1
            columns = zip(*found) if found else [[]] * 7
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], [f.split()[0] for f in _PIECE.split(", ")])

        left = []  # documents not yet packed to their end
        for shard in _shards(batches, shard_tokens):
            shard = left + shard
            ids = [d[1] for d in shard]
            windows, rest = fill_windows(ids, [d[2] for d in shard], capacity, LexicalIndex(ids, idf, mean_length), distinct)
            yield rows(shard, windows)
            left = [(*shard[document][:2], start) for document, start, _ in rest]
        yield rows(left, _short_windows(left))

    shards = math.ceil(total["ids"] / shard_tokens)
    dealt = encoded.withColumn("shelf", rarest("sketch")).select("shelf", "doc_id", "ids").repartitionByRange(shards, "shelf", "doc_id")
    return dealt.sortWithinPartitions("shelf", "doc_id", "ids").select("doc_id", "ids").mapInArrow(pack, _PIECE)


def _shards(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[list[tuple[int, np.ndarray, int]]]:
    """A partition's documents as (doc_id, ids, 0), in lists of about ``most`` ids."""
    shard, size = [], 0
    for batch in batches:
        for doc_id, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids").to_pylist()):
            shard.append((doc_id, np.frombuffer(ids, "<u4"), 0))
            size += len(ids) // 4
            if size >= 2 * most:
                yield shard
                shard, size = [], 0
    if shard:
        yield shard


def _short_windows(left: list[tuple[int, np.ndarray, int]]) -> list[list[tuple[int, int, int]]]:
    """Windows for what is left of a partition, with lengths that are powers of two."""
    windows, document, start = [], 0, left[0][2] if left else 0
    for space in powers_of_two(sum(len(ids) - start for _, ids, start in left)):
        window = []
        while space:
            length = min(space, len(left[document][1]) - start)
            window.append((document, start, length))
            start, space = start + length, space - length
            if start == len(left[document][1]):
                document += 1
                start = left[document][2] if document < len(left) else 0
        windows.append(window)
    return windows

"""Remove passages that an earlier document already holds.

A window is ``width`` consecutive words. Consecutive windows that share a minimiser (the
smallest hash of ``RUN`` consecutive words in the window) form a super-k-mer, which travels as one packed string of
word codes to its minimiser's bucket, so a word is sent about three times instead of once
for each of its windows. All copies of a window have the same minimiser and meet in one
bucket, where sorting groups them exactly. Windows whose minimiser is so frequent that it would
fill a bucket travel one by one, each to the bucket of its own hash, where its copies meet too.

Hot passages are reduced before they travel: of equal super-k-mers in one batch of
documents only the smallest document's copy is sent, and the others are marked on the spot.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.llm.decontamination import SPAN
from feedlens.llm.id_filter import split_by_ids
from feedlens.llm.names import free_names
from feedlens.llm.texts import add_columns, spaced_words, texts_of, window_hashes, word_hashes
from feedlens.session import checkpoint_dir

RUN = 3
#: Windows that a bucket holds on average at most; a task sorts one bucket at a time in memory.
BUCKET_WINDOWS = 1 << 21

_PACKED = "bucket int, docs array<bigint>, starts array<int>, lengths array<int>, codes binary, known boolean"


def _window_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """The smallest value in each window, from windows of doubling size."""
    size, minima = 1, hashes
    while size * 2 <= width:
        minima, size = np.minimum(minima[:-size], minima[size:]), size * 2
    rest = width - size
    return np.minimum(minima[: len(minima) - rest], minima[rest:])


def super_kmers(hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Minimiser, first word and number of words of a document's super-k-mers."""
    if len(hashes) < width:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    minima = _window_minima(hashes, width)
    first = np.flatnonzero(np.concatenate([[True], minima[1:] != minima[:-1]]))
    return minima[first], first, np.diff(np.append(first, len(minima))) + width - 1


def minimised(hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Like ``super_kmers`` of a document's words, with minimisers over runs of ``RUN`` words."""
    run = min(RUN, width)
    minimiser, first, length = super_kmers(window_hashes(hashes, run), width - run + 1)
    return minimiser, first, length + run - 1


def dealt_strings(hashes: np.ndarray, width: int, hot: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Key, first word and number of words of what travels: super-k-mers, and single windows of ``hot`` minimisers."""
    key, first, length = minimised(hashes, width)
    split = np.isin(key, hot)
    if not split.any():
        return key, first, length
    counts = length[split] - width + 1
    windows = np.repeat(first[split] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    return (
        np.concatenate([key[~split], window_hashes(hashes, width)[windows]]),
        np.concatenate([first[~split], windows]),
        np.concatenate([length[~split], np.full(len(windows), width)]),
    )


def plan_buckets(
    documents: DataFrame, width: int, partitions: int, one_in: int = 50, bucket_windows: int = BUCKET_WINDOWS
) -> tuple[int, np.ndarray]:
    """Number of buckets, and the minimisers that hold over a quarter of a mean bucket's windows.

    Both are judged by one document in ``one_in``. They only balance the buckets: copies of a
    window meet whatever is chosen. Each partition gets the same number of buckets.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [minimised(word_hashes(spaced_words(t)), width) for t in texts_of(batch)]
            if found:
                keys, which = np.unique(np.concatenate([f[0] for f in found]), return_inverse=True)
                windows = np.bincount(which, np.concatenate([f[2] for f in found]) - width + 1, len(keys)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(windows)], ["minimiser", "windows"])

    sample = documents.where(F.pmod(F.xxhash64("doc_id"), F.lit(one_in)) == 0).select("text")
    counts = sample.mapInArrow(count, "minimiser bigint, windows bigint").groupBy("minimiser").agg(F.sum("windows").alias("windows")).persist()
    try:
        total = counts.agg(F.sum("windows")).first()[0] or 0
        buckets = partitions * max(1, -(-total * one_in // (partitions * bucket_windows)))
        rows = counts.where(F.col("windows") > max(10, total / (4 * buckets))).select("minimiser").collect()  # under 4 x buckets
    finally:
        counts.unpersist()
    return buckets, np.array([r[0] for r in rows], np.int64).view(np.uint64)


def _pack(batch: pa.RecordBatch, width: int, buckets: int, hot: np.ndarray) -> Iterator[tuple]:
    """The batch's super-k-mers by bucket; then the copies that are already known to repeat."""
    owner: dict[bytes, int] = {}
    found: dict[int, list] = defaultdict(list)
    repeated = []
    rows = zip(batch.column("doc_id").to_pylist(), texts_of(batch))
    for doc, text in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        hashes = word_hashes(spaced_words(text))
        codes = (hashes >> np.uint64(32)).astype("<u4").tobytes()
        key, first, length = dealt_strings(hashes, width, hot)
        for bucket, start, size in zip((key % np.uint64(buckets)).tolist(), first.tolist(), length.tolist()):
            packed = codes[4 * start : 4 * (start + size)]
            if owner.setdefault(packed, doc) < doc:
                repeated.append((doc, start, size, b""))
            else:
                found[bucket].append((doc, start, size, packed))
    for bucket, rows in found.items():
        docs, starts, lengths, codes = zip(*rows)
        yield bucket, docs, starts, lengths, b"".join(codes), False
    if repeated:
        docs, starts, lengths, _ = zip(*repeated)
        yield docs[0] % buckets, docs, starts, lengths, b"", True


def repeated_windows(codes: np.ndarray, docs: np.ndarray, lengths: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``codes`` where a window starts that a smaller document also holds, and each place's string."""
    ends = np.cumsum(lengths)
    string = np.repeat(np.arange(len(lengths)), lengths)
    place = np.flatnonzero(np.arange(len(codes)) + width <= ends[string])
    key = np.zeros(len(place), np.uint64)
    for shift in range(width):
        key = (key ^ codes[place + shift]) * np.uint64(0x9E3779B97F4A7C15)
        key ^= key >> np.uint64(32)
    order = np.lexsort((docs[string[place]], key))
    place, key = place[order], key[order]
    new = np.concatenate([[True], key[1:] != key[:-1]]) if len(key) else np.zeros(0, bool)
    for shift in range(width):  # equal keys count only where all words are equal
        word = codes[place + shift]
        new[1:] |= word[1:] != word[:-1]
    smallest = docs[string[place[new]]][np.cumsum(new) - 1] if len(key) else docs[:0]
    place = np.sort(place[docs[string[place]] > smallest])
    return place, string[place]


def _ranges(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(v, pa.int64()) for v in (doc, start, end)], ["doc_id", "start", "end"])


def _repeats(strings: list[tuple], width: int) -> Iterator[pa.RecordBatch]:
    """Removed word ranges of one bucket's strings."""
    if strings:
        docs, starts, lengths, codes = (np.concatenate(x) for x in zip(*strings))
        docs, starts, lengths = (x.astype(np.int64) for x in (docs, starts, lengths))
        place, string = repeated_windows(codes, docs, lengths, width)
        if len(place):
            new = np.concatenate([[True], (np.diff(place) > 1) | (np.diff(string) > 0)])
            first, last = place[new], place[np.append(np.flatnonzero(new)[1:], len(place)) - 1]
            offset = (starts - (np.cumsum(lengths) - lengths))[string[new]]
            yield _ranges(docs[string[new]], first + offset, last + offset + width)


def _count(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Removed word ranges of buckets that follow one another."""
    current, strings = None, []
    for batch in batches:
        for row in range(batch.num_rows):
            bucket = batch.column("bucket")[row].as_py()
            if bucket != current:
                yield from _repeats(strings, width)
                current, strings = bucket, []
            doc, start, length = (batch.column(c)[row].values.to_numpy() for c in ("docs", "starts", "lengths"))
            if batch.column("known")[row].as_py():
                yield _ranges(doc, start, start + length)
            else:
                strings.append((doc, start, length, np.frombuffer(batch.column("codes")[row].as_py(), "<u4")))
    yield from _repeats(strings, width)


def repeated_spans(documents: DataFrame, width: int = 13, bucket_windows: int = BUCKET_WINDOWS) -> DataFrame:
    """Word ranges (``doc_id``, ``spans``) covered by windows that a smaller ``doc_id`` also holds.

    One row per document with such a window; ranges are merged, in order, end exclusive. Rows
    without an id are neither searched nor compared.
    """
    partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets, hot = plan_buckets(documents, width, partitions, bucket_windows=bucket_windows)
    names = [f.split()[0] for f in _PACKED.split(", ")]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.binary(), pa.bool_()]
        for batch in batches:
            for row in _pack(batch, width, buckets, hot):
                yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names)

    found = (
        documents.select(F.col("doc_id").cast("long"), "text")
        .mapInArrow(pack, _PACKED)
        .repartitionById(partitions, F.col("bucket") % partitions)
        .sortWithinPartitions("bucket")
        .mapInArrow(lambda batches: _count(batches, width), "doc_id bigint, start bigint, end bigint")
    )
    # Ranges that touch or overlap an earlier one continue it; the others start a new one.
    in_order = Window.partitionBy("doc_id").orderBy("start", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = found.withColumn("new", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
    runs = apart.withColumn("run", F.sum("new").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    merged = runs.groupBy("doc_id", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return merged.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"))


def remove_repeated_passages(documents: DataFrame, width: int = 13) -> DataFrame:
    """``documents`` without the words of passages that a smaller ``doc_id`` also holds.

    Words stand between ASCII white space and are compared as they are. Windows are judged on
    the input, not on what is left. ``text`` becomes the kept words joined by one space; adds
    ``n_words`` (before), ``n_removed`` and ``removed_spans`` (word ranges). A null or empty
    text has no words and becomes empty; rows without a ``doc_id`` lose nothing. Rows that
    repeat a ``doc_id`` are taken to repeat its text. Other columns are kept.
    """
    checkpoint_dir(documents.sparkSession)
    spans = repeated_spans(documents, width).checkpoint()
    maybe, others = split_by_ids(documents.drop("removed_spans"), spans)
    (owner,) = free_names(maybe, "spans_of")
    found = spans.select(F.col("doc_id").alias(owner), F.col("spans").alias("removed_spans"))
    joined = maybe.join(found, F.col("doc_id").cast("long") == F.col(owner), "left").drop(owner)
    joined = joined.unionByName(others.withColumn("removed_spans", F.lit(None).cast(T.ArrayType(SPAN))))

    def start():
        def compute(batch: pa.RecordBatch) -> list:
            texts, counts, removed = [], [], []
            for text, gone in zip(texts_of(batch), batch.column("removed_spans").to_pylist()):
                words = spaced_words(text)
                counts.append(len(words))
                for span in reversed(gone or []):
                    del words[span["start"] : span["end"]]
                removed.append(counts[-1] - len(words))
                texts.append(b" ".join(words))
            return [pa.array(texts, pa.binary()), counts, removed]

        return compute

    fields = [T.StructField("text", T.StringType()), T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())]
    cleaned = add_columns(joined, fields, start)
    return cleaned.withColumn("removed_spans", F.coalesce("removed_spans", F.array().cast(T.ArrayType(SPAN))))

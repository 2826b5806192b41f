"""Exact Jaccard join of documents on word shingles, by vertical partitioning.

The global order of all shingles is cut into fragments, and each document's set is cut with
it. Overlaps are counted in every fragment on its own and summed:

1. Per document: each fragment counts the document's shingles that also occur elsewhere. The
   sum bounds the overlap with any partner, so a document below the threshold has none. Most
   documents leave here, after one compact shuffle of 4-byte hashes.
2. Per pair: the remaining distinct sets are ordered from rare to frequent shingles. Two
   similar sets must share a shingle early in that order (prefix filter), and the place of the
   first shared one bounds their overlap (position filter). The pairs that pass are counted
   fragment by fragment and summed.

Equal sets are one node, so copies are never paired with each other. Large groups of near
copies are linked through one hub per shingle first; after that, only pairs that are still in
different components are compared. The result has every component exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.llm.components import connected_components
from feedlens.llm.id_filter import split_by_ids
from feedlens.llm.names import free_names
from feedlens.llm.texts import blocks, spaced_words, texts_of, window_hashes, word_hashes
from feedlens.session import checkpoint_dir

#: A pair's sets are cut into this many ranges of the global order to count their overlap.
PAIR_FRAGMENTS = 4


def shingle_set(text: bytes | None, width: int) -> np.ndarray:
    """Sorted hashes of a text's distinct shingles; a shorter text is one shingle."""
    words = spaced_words(text, lower=True)
    return np.unique(window_hashes(word_hashes(words), max(1, min(width, len(words)))))


def _record(values: tuple, types: dict[str, pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types.values(), strict=True)], list(types))


_INTS, _LONGS = pa.list_(pa.int32()), pa.list_(pa.int64())
#: The documents of a block (a batch of a task), by their place in it; ``ids`` and ``sizes`` are filled once per block.
_BLOCK = {"block": pa.int64(), "documents": pa.int32(), "ids": _LONGS, "sizes": _INTS, "places": _INTS, "counts": _INTS}
_PIECE = {"fragment": pa.int32(), **_BLOCK, "codes": pa.binary(), "known": pa.binary()}
_BLOCK_SQL = "block bigint, documents int, ids array<bigint>, sizes array<int>, places array<int>, counts array<int>"


def _fragments(batch: pa.RecordBatch, block: int, width: int, fragments: int) -> Iterator[pa.RecordBatch]:
    """One row per fragment of the global order with the shingles of a block of documents.

    A shingle that several documents of the block hold is known to be shared: it is credited
    here and travels once, for the other blocks. Only the others need an answer.
    """
    sets = [shingle_set(text, width) for text in texts_of(batch)]
    values = np.concatenate([np.zeros(0, np.uint64), *sets])
    sizes = np.array([len(s) for s in sets], np.int64)
    document = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(values, kind="stable")
    new = np.diff(values[order], prepend=values[order[:1]] + np.uint64(1)) != 0
    single = np.zeros(len(values), bool)
    single[order] = new & np.append(new[1:], True)[: len(new)]

    def cut(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The fragment by the upper half of a hash; its lower half tells shingles apart there."""
        return ((hashes >> np.uint64(32)) * np.uint64(fragments) >> np.uint64(32)).astype(np.int64), hashes.astype("<u4")

    part, code = cut(values[single])
    order = np.argsort(part, kind="stable")
    part, code, owner = part[order], code[order], document[single][order]
    known_part, known_code = cut(np.unique(values[~single]))
    edges, known_edges = (np.searchsorted(p, np.arange(fragments + 1)) for p in (part, known_part))
    for f in range(fragments):
        here, also = slice(*edges[f : f + 2]), slice(*known_edges[f : f + 2])
        places, counts = np.unique(owner[here], return_counts=True)
        yield _record((f, block, len(sets), None, None, places, counts, code[here].tobytes(), known_code[also].tobytes()), _PIECE)
    credit = np.bincount(document[~single], minlength=len(sets))
    ids = batch.column("doc_id").to_pylist()
    yield _record((block % fragments, block, len(sets), ids, sizes, np.arange(len(sets)), credit, None, None), _PIECE)


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each block in one fragment, how many shingles its documents share with others."""
    pieces = []
    for batch in batches:
        for row in range(batch.num_rows):
            if batch.column("ids")[row].is_valid:
                yield batch.slice(row, 1).select(list(_BLOCK))
            else:
                places, counts = (batch.column(c)[row].values.to_numpy() for c in ("places", "counts"))
                codes, known = (np.frombuffer(batch.column(c)[row].as_py(), "<u4") for c in ("codes", "known"))
                pieces.append((batch.column("block")[row].as_py(), batch.column("documents")[row].as_py(), places, counts, codes, known))
    if pieces:
        ordered = np.sort(np.concatenate([p[4] for p in pieces]))
        twice = np.unique(np.concatenate([ordered[1:][ordered[1:] == ordered[:-1]], *(p[5] for p in pieces)]))
        for block, documents, places, counts, codes, _ in pieces:
            at = np.searchsorted(twice, codes)
            found = np.append(twice, 0)[at] == codes
            found &= at < len(twice)
            shared = np.bincount(np.repeat(places, counts)[found], minlength=documents)
            some = np.flatnonzero(shared)
            yield _record((block, documents, None, None, some, shared[some]), _BLOCK)


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document: the fragments' counts of its block, added up."""
    totals: dict[int, np.ndarray] = {}
    known = {}
    for batch in batches:
        for row in range(batch.num_rows):
            block = batch.column("block")[row].as_py()
            total = totals.setdefault(block, np.zeros(batch.column("documents")[row].as_py(), np.int64))
            total[batch.column("places")[row].values.to_numpy()] += batch.column("counts")[row].values.to_numpy()
            if batch.column("ids")[row].is_valid:
                known[block] = batch.column("ids")[row].values, batch.column("sizes")[row].values.cast(pa.int64())
    for block, total in totals.items():
        yield pa.RecordBatch.from_arrays([*known[block], pa.array(total)], ["doc_id", "size", "shared"])


def shared_shingles(documents: DataFrame, width: int) -> DataFrame:
    """Per document, the size of its set and an upper bound of its shingles that others hold."""
    fragments = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(blocks(batches)):
            yield from _fragments(batch, (TaskContext.get().partitionId() << 32) + number, width, fragments)

    return (
        documents.mapInArrow(cut, f"fragment int, {_BLOCK_SQL}, codes binary, known binary")
        .repartitionById(fragments, "fragment")
        .mapInArrow(_shared, _BLOCK_SQL)
        .repartition("block")
        .mapInArrow(_summed, "doc_id bigint, size bigint, shared bigint")
    )


def _sets(documents: DataFrame, width: int) -> DataFrame:
    """Each document's shingle set, and a node number that equal sets share."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text, width) for text in texts_of(batch)]
            nodes = [xxhash.xxh3_64_intdigest(s.tobytes()) >> 1 for s in sets]
            values = [pa.array(nodes, pa.int64()), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *values], ["doc_id", "node", "shingles"])

    return documents.mapInArrow(run, "doc_id bigint, node bigint, shingles array<bigint>")


def _similar(overlap: Column, size_a: Column, size_b: Column, percent: int) -> Column:
    return 100 * overlap >= percent * (size_a + size_b - overlap)


def _early_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """Each set's shared shingles in its prefix of the order from rare to frequent.

    ``place`` counts from 0 and includes the set's own shingles, which come first. ``short``
    marks the shorter prefix that is enough where the partner is no smaller.
    """
    rows = sets.select("node", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    # Counted in every task before the shuffle, so a shingle of very many sets gathers no rows in one task.
    frequency = rows.groupBy("shingle").agg(F.count(F.lit(1)).alias("frequency")).where("frequency > 1")
    shared = rows.join(frequency, "shingle")
    by_node = Window.partitionBy("node")
    placed = shared.withColumn("place", F.row_number().over(by_node.orderBy("frequency", "shingle")) - 1)
    placed = placed.withColumn("place", F.col("size") - F.count(F.lit(1)).over(by_node) + F.col("place"))
    least = F.ceil(F.col("size") * percent / 100)
    least_with_larger = F.ceil(F.col("size") * (2 * percent) / (100 + percent))
    return placed.where(F.col("place") <= F.col("size") - least).select(
        "node", "size", "shingle", "place", (F.col("place") <= F.col("size") - least_with_larger).alias("short")
    )


def _overlaps(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The similar ones of candidate pairs: overlaps are counted by fragment and summed."""
    width = (1 << 64) // PAIR_FRAGMENTS
    bounds = [f * width - (1 << 63) for f in range(1, PAIR_FRAGMENTS)]
    fragment = sum((F.when(F.col("shingle") >= b, 1).otherwise(0) for b in bounds), F.lit(0))
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    pieces = (
        sets.join(wanted, "node", "left_semi")
        .select("node", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
        .groupBy("node", "size", fragment.alias("fragment"))
        .agg(F.collect_list("shingle").alias("piece"))
    )
    a = pieces.select(F.col("node").alias("a"), F.col("size").alias("size_a"), "fragment", F.col("piece").alias("piece_a"))
    b = pieces.select(F.col("node").alias("b"), F.col("size").alias("size_b"), "fragment", F.col("piece").alias("piece_b"))
    return (
        pairs.join(a, "a")
        .join(b, ["b", "fragment"])
        .groupBy("a", "b", "size_a", "size_b")
        .agg(F.sum(F.size(F.array_intersect("piece_a", "piece_b"))).alias("overlap"))
        .where(_similar(F.col("overlap"), F.col("size_a"), F.col("size_b"), percent))
        .select("a", "b")
    )


def _candidates(left: DataFrame, right: DataFrame, percent: int) -> DataFrame:
    """Pairs with a common early shingle whose places allow the overlap; a is the smaller set."""
    left = left.select("shingle", *(F.col(c).alias(f"{c}_a") for c in ("node", "size", "place", "component")))
    right = right.select("shingle", *(F.col(c).alias(f"{c}_b") for c in ("node", "size", "place", "component")))
    most = F.least(F.col("size_a") - F.col("place_a"), F.col("size_b") - F.col("place_b"))
    return (
        left.join(
            right,
            (left["shingle"] == right["shingle"])
            & ((F.col("size_a") < F.col("size_b")) | ((F.col("size_a") == F.col("size_b")) & (F.col("node_a") < F.col("node_b"))))
            & (F.col("component_a") != F.col("component_b"))
            & _similar(most, F.col("size_a"), F.col("size_b"), percent),
        )
        .select(F.col("node_a").alias("a"), F.col("node_b").alias("b"))
        .distinct()
    )


def similar_sets(sets: DataFrame, percent: int) -> DataFrame:
    """Components (``node``, ``component``) of distinct sets (``node``, ``shingles``) linked by similarity."""
    early = _early_shingles(sets, percent).checkpoint()
    # A hub for each shingle: the set with the fewest rarer ones, which is the closest to its copies.
    hubs = early.where("short").groupBy("shingle").agg(F.min_by("node", F.struct("place", "node")).alias("hub"))
    spokes = early.join(hubs, "shingle").where("node != hub")
    pairs = spokes.select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct()
    links = _overlaps(pairs, sets, percent).checkpoint()
    labels = connected_components(links)
    early = early.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    rest = _overlaps(_candidates(early.where("short"), early, percent).checkpoint(), sets, percent)
    return connected_components(links.union(rest))


def similar_document_components(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents whose sets of ``width``-word shingles are similar, directly or in a chain.

    Words stand between ASCII white space, with A-Z lower-cased. Two documents are linked when
    their sets' overlap is at least ``percent`` of their union. Returns ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest ``doc_id`` of the group. A text with fewer
    words is one shingle; a null, empty or blank text has none and is alone. Each row of the
    input gives one row; rows that repeat a ``doc_id`` or have none are compared like others
    (a group without any id has a null ``component_id``).
    """
    checkpoint_dir(documents.sparkSession)
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    counted = shared_shingles(documents, width).checkpoint()
    may_link = (F.col("size") > 0) & (100 * F.col("shared") >= percent * F.col("size"))
    likely, _ = split_by_ids(documents, counted.where(may_link).select("doc_id"))
    members = _sets(likely, width).checkpoint()
    compared = members.select(F.col("doc_id").alias("_compared")).distinct()
    alone = counted.join(compared, F.col("doc_id").eqNullSafe(F.col("_compared")), "left_anti").select(
        "doc_id", F.col("size").alias("n_shingles"), F.col("doc_id").alias("component_id")
    )
    first = members.where(F.size("shingles") > 0).groupBy("node").agg(F.min("doc_id").alias("first_doc"), F.any_value("shingles").alias("shingles"))
    sets = first.checkpoint()
    groups = (
        sets.select("node", "first_doc")
        .join(similar_sets(sets.select("node", "shingles"), percent), "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    smallest = groups.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    named = groups.join(smallest, "component").select("node", "component_id")
    linked = members.join(named, "node", "left").select(
        "doc_id",
        F.size("shingles").cast("long").alias("n_shingles"),
        F.when(F.size("shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )
    return alone.unionByName(linked)


def one_of_each_group(documents: DataFrame) -> DataFrame:
    """``documents`` with one row of each group of near-duplicates: the smallest ``doc_id``, nulls last.

    Rows are told apart by id and text, so rows that share an id or have none are judged one by
    one, and of rows equal in both a single one stays. Texts without words are nobody's copies.
    """
    checkpoint_dir(documents.sparkSession)
    row = F.xxhash64("doc_id", "text")
    groups = similar_document_components(documents.select(row.alias("doc_id"), "text")).where("n_shingles > 0")
    ids = documents.select(row.alias("row"), "doc_id").distinct()
    found = groups.groupBy(F.col("doc_id").alias("row"), "component_id").agg(F.count(F.lit(1)).alias("copies"))
    found = found.join(ids, "row").checkpoint()
    first = found.groupBy("component_id").agg(F.min_by("row", F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first"))
    judged = found.join(first, "component_id").where("row != first or copies > 1").select("row", (F.col("row") == F.col("first")).alias("stays"))
    judged = judged.checkpoint()
    (own,) = free_names(documents, "row")
    judged = judged.withColumnRenamed("row", own)
    maybe, others = split_by_ids(documents.withColumn(own, row), judged, own)
    kept = maybe.join(judged.where("not stays").select(own).hint("shuffle_hash"), own, "left_anti")
    repeated = judged.where("stays").select(own)
    kept = kept.join(repeated, own, "left_anti").unionByName(kept.join(repeated, own, "left_semi").dropDuplicates([own]))
    return others.unionByName(kept).select(*documents.columns)

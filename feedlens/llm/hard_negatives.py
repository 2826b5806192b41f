"""Hard negatives by inner product, searched in R-trees packed by sort-tile-recursive order.

All labelled vectors are dealt into trees by label and first component. A box of a tree bounds
every component of its vectors, which gives an interval of inner products with an anchor. The
search opens boxes from the greatest possible product down. It prunes boxes whose interval misses
all score windows asked for, and those strictly below the k-th product found so far.
"""

from __future__ import annotations

import heapq
import math
from bisect import insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.session import checkpoint_dir

_FOUND = "anchor_id bigint, nth int, vec_id bigint, score bigint"
#: Components beyond this size could give inner products that no 64-bit integer holds.
LARGEST_COMPONENT = 1 << 16


def tile_order(points: np.ndarray, leaf: int) -> np.ndarray:
    """Rows in sort-tile-recursive order: each run of ``leaf`` rows lies close together.

    Rows are sorted by one column and cut into slabs, each slab by the next column, and so on.
    """

    def tile(rows: np.ndarray, column: int) -> Iterator[np.ndarray]:
        leaves = math.ceil(len(rows) / leaf)
        if leaves <= 1 or column == points.shape[1]:
            yield rows
            return
        slabs = math.ceil(leaves ** (1 / (points.shape[1] - column)))
        size = leaf * math.ceil(leaves / slabs)
        rows = rows[np.argsort(points[rows, column], kind="stable")]
        for start in range(0, len(rows), size):
            yield from tile(rows[start : start + size], column + 1)

    return np.concatenate([*tile(np.arange(len(points)), 0)])


class RTree:
    """Labelled vectors in boxes of ``leaf``, and these in boxes of ``fanout``, up to a single one."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, leaf: int = 32, fanout: int = 16):
        order = tile_order(np.column_stack([labels, vectors]), leaf)
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.leaf, self.fanout, self.levels = leaf, fanout, []
        low = high = np.column_stack([self.labels, self.vectors])
        step = leaf
        while not self.levels or len(low) > 1:
            starts = np.arange(0, len(low), step)
            low, high, step = np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts), fanout
            self.levels.append((low, high))

    def search(self, anchors: np.ndarray, ids: list[int], labels: list[int], windows: list[list[tuple[int, int]]], same: bool, k: int):
        """Per anchor and window, the ``k`` best entries as (-score, vec_id), the best first.

        A window is the lowest and highest score wanted. Entries have the anchor's label if
        ``same``, else another one; those with its id are left out.
        """
        most = float(np.abs(anchors).max(initial=0)) * float(np.abs(self.vectors).max(initial=0)) * anchors.shape[1]
        exact = np.float64 if most < 2**53 else np.int64  # floats multiply faster, and hold integers up to 2^53
        anchors, vectors = anchors.astype(exact), self.vectors.astype(exact)
        rising, falling = np.maximum(anchors, 0), np.minimum(anchors, 0)
        bounds = []
        for low, high in self.levels:
            low, high = low[:, 1:].T.astype(exact), high[:, 1:].T.astype(exact)
            bounds.append((rising @ low + falling @ high, rising @ high + falling @ low))
        for row, (own_id, label, wanted) in enumerate(zip(ids, labels, windows)):
            yield self._search_one(anchors[row], vectors, [(a[row], b[row]) for a, b in bounds], own_id, label, wanted, same, k)

    def _search_one(self, anchor, vectors, bounds, own_id, label, windows, same, k):
        best = [[] for _ in windows]
        floors, top = [low for low, _ in windows], max(high for _, high in windows)
        root = len(self.levels) - 1
        heap = [(-bounds[root][1][0], root, 0)]
        while heap:
            highest, level, node = heapq.heappop(heap)
            if -highest < min(floors):
                break
            first = node * (self.fanout if level else self.leaf)
            if level:
                last = first + self.fanout
                lower, upper = (b[first:last] for b in bounds[level - 1])
                low, high = (b[first:last, 0] for b in self.levels[level - 1])
                fits = (low <= label) & (label <= high) if same else (low != label) | (high != label)
                for child in np.flatnonzero(fits & (upper >= min(floors)) & (lower <= top)).tolist():
                    heapq.heappush(heap, (-upper[child], level - 1, first + child))
                continue
            rows = slice(first, first + self.leaf)
            scores = vectors[rows] @ anchor
            fits = (self.labels[rows] == label) == same
            for entry in np.flatnonzero(fits & (scores >= min(floors)) & (scores <= top)).tolist():
                score, vec_id = int(scores[entry]), int(self.ids[first + entry])
                if vec_id == own_id:
                    continue
                for window, (low, high) in enumerate(windows):
                    if floors[window] <= score <= high:
                        insort(best[window], (-score, vec_id))
                        del best[window][k:]
                        if len(best[window]) == k:
                            floors[window] = max(low, -best[window][-1][0])
        return best


def _vectors(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    rows = column.to_pylist()
    return np.frombuffer(b"".join(rows), "<i4").reshape(len(rows), -1)


def _search(anchors: DataFrame, trees: DataFrame, same: bool, k: int, block_rows: int, count: int) -> DataFrame:
    """The ``k`` best entries of every tree for every anchor and window, anchors in blocks of ``block_rows``."""

    def search(some: pa.Table, entries: pa.Table) -> pa.Table:
        rows = []
        if some.num_rows and entries.num_rows:
            tree = RTree(entries.column("vec_id").to_numpy(), entries.column("label").to_numpy(), _vectors(entries.column("vector")))
            ids, windows = some.column("anchor_id").to_pylist(), some.column("windows").to_pylist()
            limits = [[(w["low"], w["high"]) for w in own] for own in windows]
            found = tree.search(_vectors(some.column("anchor")), ids, some.column("anchor_label").to_pylist(), limits, same, k)
            for anchor_id, own, best in zip(ids, windows, found):
                rows += [(anchor_id, w["nth"], vec_id, -score) for w, entries in zip(own, best) for score, vec_id in entries]
        columns = zip(*rows) if rows else [[]] * 4
        types = [pa.int64(), pa.int32(), pa.int64(), pa.int64()]
        return pa.table([pa.array(c, t) for c, t in zip(columns, types)], ["anchor_id", "nth", "vec_id", "score"])

    blocks = 1 + count // block_rows
    anchors = anchors.withColumn("block", F.pmod(F.xxhash64("anchor_id"), F.lit(blocks)).cast("int"))
    copies = trees.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    key = ["tree", "length", "block"]
    found = anchors.groupBy(*key).cogroup(copies.groupBy(*key)).applyInArrow(search, _FOUND)
    of_window = Window.partitionBy("anchor_id", "nth").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(of_window)).where(F.col("rank") <= k)


def mine_hard_negatives(
    embeddings: DataFrame,
    every: int = 100,
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
    scale: int = 256,
    tree_rows: int = 8192,
    block_rows: int = 4096,
) -> DataFrame:
    """Vectors of other labels that score nearly as high as an anchor's nearest ones of its own label.

    ``embeddings`` has ``vec_id``, ``embedding`` and ``label``. Components are multiplied by
    ``scale`` and rounded down; a score is the integer inner product with the anchor. Anchors are
    the rows whose ``vec_id`` is divisible by ``every``. An anchor's positives are the ``positives``
    best other rows of its label. For each, the ``negatives`` best rows of other labels are
    returned that reach ``least_percent`` of its score and don't exceed it: ``anchor_id``,
    ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``. Ties go to
    the smaller ``vec_id``.

    Rows with a null id, label or vector, an empty vector, or a component that is null, not finite
    or at least ``LARGEST_COMPONENT`` in size take no part. Vectors are only compared with those of
    their length. Of anchors that repeat an id, the one with the smallest label and vector counts;
    other rows that repeat an id are entries of their own, but never match an anchor of that id.
    """
    spark = embeddings.sparkSession
    checkpoint_dir(spark)
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST_COMPONENT))
    valid = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "embedding")
    valid = valid.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable & (F.size("embedding") > 0))
    count = valid.count()
    if not count:
        return spark.createDataFrame([], "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint")

    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("embedding")
            values = np.floor(scale * column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)).astype("<i4")
            vectors = [part.tobytes() for part in np.split(values, np.cumsum(column.value_lengths().to_numpy())[:-1])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(vectors, pa.binary())], ["vec_id", "label", "length", "vector"])

    trees = 1 + count // tree_rows
    # Vectors that agree in everything else are told apart by their ids, so no tree grows large.
    near = ["length", "label", F.element_at("embedding", 1), "vec_id"]
    dealt = valid.withColumn("length", F.size("embedding")).repartitionByRange(trees, *near)
    dealt = dealt.select("vec_id", "label", "length", "embedding").mapInArrow(scaled, "vec_id bigint, label bigint, length int, vector binary")
    entries = dealt.withColumn("tree", F.spark_partition_id()).checkpoint()

    anchors = entries.where(F.col("vec_id") % every == 0).groupBy(F.col("vec_id").alias("anchor_id"))
    anchors = anchors.agg(F.min(F.struct("label", "length", "vector")).alias("a"))
    anchors = anchors.select("anchor_id", F.col("a.label").alias("anchor_label"), F.col("a.length").alias("length"), F.col("a.vector").alias("anchor"))

    def window(nth, low, high):
        return F.struct(nth.cast("int").alias("nth"), low.cast("long").alias("low"), high.cast("long").alias("high"))

    anything = F.array(window(F.lit(0), F.lit(-(1 << 62)), F.lit(1 << 62)))
    of_label = entries.select("tree", F.col("label").alias("anchor_label"), "length").distinct()
    probes = anchors.join(of_label, ["anchor_label", "length"]).withColumn("windows", anything)
    best = _search(probes, entries, True, positives, block_rows, count // every)
    best = best.select("anchor_id", F.col("rank").alias("nth"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")).checkpoint()

    least = F.ceil(F.col("positive_score").cast("decimal(20,0)") * least_percent / 100)
    wanted = best.where("positive_score >= 0").groupBy("anchor_id").agg(F.collect_list(window(F.col("nth"), least, F.col("positive_score"))).alias("windows"))
    every_tree = F.explode(F.sequence(F.lit(0), F.lit(trees - 1)))
    found = _search(anchors.join(wanted, "anchor_id").withColumn("tree", every_tree), entries, False, negatives, block_rows, count // every)
    return found.join(best, ["anchor_id", "nth"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )

"""Approximate nearest neighbours by an inverted multi-index.

Vectors are cut into two halves, each half is quantised on its own, and a vector's cell is its
pair of centroids. For each query, a heap walks the pairs in order of their summed distance
until their cells hold enough entries. The last pair's distance is the query's radius; all
entries whose pair lies within it are then ranked by their exact inner product.

The centroids are fitted on a bounded sample; every vector is indexed. Of equal vectors only
the smallest ids can be among anyone's nearest, so only those are entries, and equal queries
are searched once. Entries and queries are dealt evenly into blocks, whatever their cells, and
each block of queries meets each block of entries in a task of bounded size.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.session import checkpoint_dir


def _k_means(points: np.ndarray, k: int, rounds: int = 12, seed: int = 7) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centroids = points[rng.choice(len(points), min(k, len(points)), replace=False)]
    for _ in range(rounds):
        nearest = _nearest(points, centroids)
        counts = np.bincount(nearest, minlength=len(centroids))
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, points)
        centroids = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centroids)
    return centroids


def _nearest(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmin((centroids**2).sum(1) - 2 * points @ centroids.T, axis=1)


class MultiIndex:
    """Centroids of both halves, and how many entries each pair of them holds."""

    def __init__(self, sample: np.ndarray, k: int):
        self.half = sample.shape[1] // 2
        self.first, self.second = _k_means(sample[:, : self.half], k), _k_means(sample[:, self.half :], k)
        self.sizes = np.zeros(len(self.first) * len(self.second), np.int64)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        first, second = vectors[:, : self.half], vectors[:, self.half :]
        return _nearest(first, self.first) * len(self.second) + _nearest(second, self.second)

    def distances(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distance (negative inner product) of both halves of a query to their centroids."""
        return -self.first @ query[: self.half], -self.second @ query[self.half :]

    def radius(self, query: np.ndarray, wanted: int) -> float:
        """Summed distance up to which the nearest pairs hold ``wanted`` entries."""
        a, b = (np.sort(d) for d in self.distances(query))
        by_a, by_b = (np.argsort(d, kind="stable") for d in self.distances(query))
        sizes = self.sizes.reshape(len(a), len(b))[by_a][:, by_b].tolist()
        a, b = a.tolist(), b.tolist()
        heap, found, distance = [(a[0] + b[0], 0, 0)], 0, -np.inf
        while heap and found < wanted:
            distance, i, j = heapq.heappop(heap)
            found += sizes[i][j]
            if j + 1 < len(b):
                heapq.heappush(heap, (a[i] + b[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(a):
                heapq.heappush(heap, (a[i + 1] + b[0], i + 1, 0))
        return distance

    def within(self, query: np.ndarray, radius: float, cells: np.ndarray) -> np.ndarray:
        """Rows of the entries, given by their cells, whose pair lies within a query's radius."""
        a, b = self.distances(query)
        return np.flatnonzero((a[:, None] + b).ravel()[cells] <= radius)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def best_entries(query: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and inner products of a query's ``k`` best vectors; ties go to smaller ids."""
    scores = (vectors * query).sum(axis=1)
    if len(scores) > k:
        likely = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        ids, scores = ids[likely], scores[likely]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def likely_entries(rough: np.ndarray, k: int, error: float) -> np.ndarray:
    """Places of all scores that can be among the ``k`` best if each is off by at most ``error``."""
    if len(rough) <= k:
        return np.arange(len(rough))
    return np.flatnonzero(~(rough < np.partition(rough, -k)[-k] - 2 * error))


def nearest_neighbours(
    embeddings: DataFrame,
    every: int = 20,
    k: int = 20,
    share: float = 0.5,
    extra: int = 200,
    centroids: int = 64,
    sample_rows: int = 20_000,
    block_rows: int = 16_384,
) -> DataFrame:
    """The ``k`` nearest vectors by inner product of every row whose ``vec_id`` is divisible by ``every``.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, computed in double
    precision on the original vectors; ties go to the smaller ``vec_id``. For each query the
    nearest ``share`` of the entries is ranked, and ``extra`` more. Vectors without clusters
    need about half for a recall of 0.9; clustered ones need a few hundredths. The centroids
    are fitted on ``sample_rows`` vectors. Rows whose id or vector is null, whose vector is zero, holds
    a null or non-finite component, or differs in length from most others, take no part.
    """
    spark = embeddings.sparkSession
    checkpoint_dir(spark)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").where(
        F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    )
    length = valid.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if length is None:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    valid = valid.where(F.size("embedding") == length["length"])
    of_equal = Window.partitionBy("embedding").orderBy("vec_id")
    entries = valid.withColumn("nth", F.row_number().over(of_equal)).where(F.col("nth") <= k + 1).drop("nth").checkpoint()
    count = entries.count()
    sample = entries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).toPandas()["embedding"]
    index = MultiIndex(np.array(sample.tolist(), np.float64), min(centroids, 1 + count // 8))

    def with_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = pa.array(index.cells(_matrix(batch.column("embedding"))), pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns, cells], ["vec_id", "embedding", "cell"])

    kind = dict(entries.dtypes)["embedding"]
    placed = entries.mapInArrow(with_cell, f"vec_id bigint, embedding {kind}, cell int")
    for row in placed.groupBy("cell").count().collect():  # a row per cell, at most centroids x centroids
        index.sizes[row["cell"]] = row["count"]

    def with_radius(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            radius = [index.radius(q, extra + int(share * count)) for q in _matrix(batch.column("query"))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(radius, pa.float64())], ["point", "query", "radius"])

    def rank(probes: pa.Table, found: pa.Table) -> pa.Table:
        queries = probes.column("query").combine_chunks()
        rows, best, scores = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]
        if len(queries) and found.num_rows:
            vectors, ids, cells = _matrix(found.column("embedding").combine_chunks()), found.column("vec_id").to_numpy(), found.column("cell").to_numpy()
            asked, radii = _matrix(queries), probes.column("radius").to_numpy()
            # Matrix products are quick but round otherwise than a sum, so the likely entries are scored again.
            longest = np.sqrt(np.einsum("ij,ij->i", vectors, vectors).max())
            errors = 4 * vectors.shape[1] * np.finfo(float).eps * longest * np.linalg.norm(asked, axis=1)
            for row, query in enumerate(asked):
                if row % 32 == 0:
                    products = asked[row : row + 32] @ vectors.T
                near = index.within(query, radii[row], cells)
                near = near[likely_entries(products[row % 32][near], k + 1, errors[row])]
                own = best_entries(query, vectors[near], ids[near], k + 1)
                rows.append(np.full(len(own[0]), row))
                best.append(own[0])
                scores.append(own[1])
        points = probes.column("point").to_numpy()[np.concatenate(rows)]
        return pa.table({"point": points, "vec_id": np.concatenate(best), "score": np.concatenate(scores)})

    queries = valid.where(F.col("vec_id") % every == 0).select(F.col("vec_id").alias("query_id"), F.col("embedding").alias("query"))
    # Equal queries share a point, the smallest of their ids, and only that one is searched.
    queries = queries.withColumn("point", F.min("query_id").over(Window.partitionBy("query"))).checkpoint()
    entry_blocks, query_blocks = 1 + count // block_rows, 1 + count // every // block_rows
    blocks = [F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in (entry_blocks, query_blocks)]
    probes = queries.where("query_id = point").select("point", "query").mapInArrow(with_radius, f"point bigint, query {kind}, radius double")
    probes = probes.withColumn("query_block", F.pmod(F.xxhash64("point"), F.lit(query_blocks)).cast("int")).withColumn("entry_block", blocks[0])
    dealt = placed.withColumn("entry_block", F.pmod(F.xxhash64("vec_id"), F.lit(entry_blocks)).cast("int")).withColumn("query_block", blocks[1])
    found = (
        probes.groupBy("entry_block", "query_block")
        .cogroup(dealt.groupBy("entry_block", "query_block"))
        .applyInArrow(rank, "point bigint, vec_id bigint, score double")
    )
    nearest_first = (F.desc("score"), F.asc("vec_id"))
    of_point = Window.partitionBy("point").orderBy(*nearest_first)
    found = found.withColumn("nth", F.row_number().over(of_point)).where(F.col("nth") <= k + 1).drop("nth")
    of_row = Window.partitionBy("query_id").orderBy(*nearest_first)
    ranked = queries.select("query_id", "point").join(found, "point").where("vec_id != query_id").withColumn("rank", F.row_number().over(of_row))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

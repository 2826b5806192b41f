from math import floor

import numpy as np
import pytest

from feedlens.llm.hard_negatives import RTree, mine_hard_negatives, tile_order

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def brute_force(rows, every=100, percent=80):
    """All scores of all pairs, in plain integers."""
    rows = [(i, [floor(256 * float(np.float32(x))) for x in v], label) for i, v, label in rows]
    for anchor, a, label in rows:
        if anchor % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(a, v)), i, other) for i, v, other in rows if i != anchor and len(v) == len(a))
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            near = [(n, i) for n, i, other in scored if other != label and percent * -p <= 100 * -n <= 100 * -p]
            yield from ((anchor, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(near[:5], 1))


@pytest.mark.parametrize("size", [1.0, 10_000.0])
def test_equals_brute_force(spark, size):
    rng = np.random.default_rng(8)
    rows = [(i, (size * rng.normal(size=7)).tolist(), int(rng.integers(0, 4))) for i in range(900)]
    rows += [(i, rows[100][1], i % 3) for i in range(1000, 1300)]  # a very common vector, with ties
    rows += [(i, [size, 2.0], i % 2) for i in range(2000, 2020)]  # another length
    odd = [(3000, None, 1), (3100, [1.0] * 7, None), (3200, [float("nan")] * 7, 1), (3300, [None] * 7, 1), (3400, [], 1), (None, [1.0] * 7, 1)]
    odd += [(3500, [float("inf")] * 7, 1), (3600, [3e30] * 7, 1)]
    table = spark.createDataFrame(rows + odd, SCHEMA).repartition(5)
    found = mine_hard_negatives(table.withColumn("tree", table.label), tree_rows=200, block_rows=5)
    assert sorted(map(tuple, found.collect())) == sorted(brute_force(rows))


def test_boxes_hold_their_vectors():
    rng = np.random.default_rng(1)
    vectors, labels = rng.integers(-99, 99, (1000, 5)), rng.integers(0, 3, 1000)
    assert sorted(tile_order(vectors, 8)) == list(range(1000))
    tree = RTree(np.arange(1000), labels, vectors, leaf=8, fanout=4)
    assert len(tree.levels[-1][0]) == 1
    low, high = tree.levels[0]
    boxes = np.arange(1000) // 8
    assert (low[boxes, 1:] <= tree.vectors).all() and (tree.vectors <= high[boxes, 1:]).all()
    random_runs = np.ptp(vectors.reshape(125, 8, 5), axis=1).mean()
    assert np.ptp(tree.vectors.reshape(125, 8, 5), axis=1).mean() < 0.8 * random_runs


def test_repeated_ids_and_few_rows(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(0, [1.0, 0.0], 1), (0, [1.0, 0.0], 1), (1, [1.0, 0.5], 1), (2, [0.9, 0.0], 2), (2, [0.9, 0.0], 2), (3, [0.1, 0.0], 2)]
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, found)) == [(0, 1, 1, 2, 65536, 58880), (0, 1, 2, 2, 65536, 58880)]

import numpy as np

from feedlens.llm.neighbours import MultiIndex, best_entries, likely_entries, nearest_neighbours

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def brute_force(rows, every, k):
    rows = [(i, np.array(v, np.float32).astype(np.float64)) for i, v in rows]
    for query, vector in rows:
        if query % every == 0:
            scored = sorted((-float((v * vector).sum()), i) for i, v in rows if i != query)
            yield from ((query, rank, i, -s) for rank, (s, i) in enumerate(scored[:k], 1))


def test_exact_when_all_entries_are_ranked(spark):
    rng = np.random.default_rng(4)
    rows = [(i, rng.normal(size=8).tolist()) for i in range(150)]
    rows += [(i, rows[20][1]) for i in range(200, 260)]  # a very common vector
    odd = [(300, None), (320, [0.0] * 8), (340, [float("nan")] * 8), (360, [None] * 8), (380, [1.0, 2.0]), (400, [float("inf")] * 8), (None, [1.0] * 8)]
    table = spark.createDataFrame([(i, v, 1) for i, v in rows + odd], SCHEMA).repartition(4)
    found = sorted(map(tuple, nearest_neighbours(table, k=20, share=1, block_rows=50).collect()))
    assert [f[:3] for f in found] == [e[:3] for e in sorted(brute_force(rows, 20, 20))]
    np.testing.assert_allclose([f[3] for f in found], [e[3] for e in sorted(brute_force(rows, 20, 20))], rtol=1e-12)


def test_recall_with_part_of_the_entries(spark):
    rng = np.random.default_rng(9)
    centres = rng.normal(size=(12, 16))
    rows = [(i, (centres[i % 12] + 0.4 * rng.normal(size=16)).tolist()) for i in range(3000)]
    table = spark.createDataFrame([(i, v, 1) for i, v in rows], SCHEMA)
    found = {(r.query_id, r.vec_id) for r in nearest_neighbours(table, every=50, share=0.2, extra=20).collect()}
    exact = {(q, i) for q, _, i, _ in brute_force(rows, 50, 20)}
    assert len(found & exact) >= 0.9 * len(exact)


def test_heap_reaches_cells_in_order_of_distance():
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(400, 6))
    index = MultiIndex(vectors, 8)
    cells = index.cells(vectors)
    index.sizes = np.bincount(cells, minlength=64)
    sizes = [len(index.within(vectors[0], index.radius(vectors[0], wanted), cells)) for wanted in (1, 50, 200, 400)]
    assert sizes == sorted(sizes) and sizes[-1] == 400 and all(s >= w for s, w in zip(sizes, (1, 50, 200, 400)))


def test_few_or_no_vectors(spark):
    assert nearest_neighbours(spark.createDataFrame([], SCHEMA)).count() == 0
    two = spark.createDataFrame([(0, [1.0, 0.0], 1), (1, [0.5, 0.5], 1)], SCHEMA)
    assert [tuple(r) for r in nearest_neighbours(two).collect()] == [(0, 1, 1, 0.5)]


def test_recall_with_default_settings(spark):
    """Vectors without clusters, the hardest case, in more than one table size."""
    rng = np.random.default_rng(6)
    for count in (400, 5000):
        rows = [(i, rng.normal(size=32).tolist()) for i in range(count)]
        table = spark.createDataFrame([(i, v, 1) for i, v in rows], SCHEMA)
        found = {(r.query_id, r.vec_id) for r in nearest_neighbours(table).collect()}
        exact = {(q, i) for q, _, i, _ in brute_force(rows, 20, 20)}
        assert 0.9 * len(exact) <= len(found & exact)


def test_rough_scores_leave_few_entries_and_all_of_the_best():
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(4000, 16))
    vectors[100:140] = vectors[99]  # ties at the edge of the best
    query, ids = vectors[99], np.arange(4000)
    exact = (vectors * query).sum(axis=1)
    k = int((exact > exact[99]).sum()) + 5
    likely = likely_entries(exact + rng.uniform(-1e-9, 1e-9, 4000), k, 1e-9)
    assert k <= len(likely) < k + 50
    for found, expected in zip(best_entries(query, vectors[likely], ids[likely], k), best_entries(query, vectors, ids, k)):
        assert found.tolist() == expected.tolist()
    assert likely_entries(exact[:3], 5, 0.0).tolist() == [0, 1, 2]

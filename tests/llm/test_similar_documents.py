import random

from feedlens.llm.components import connected_components
from feedlens.llm.similar_documents import one_of_each_group, similar_document_components


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(documents):
    sets = [shingles(t) for _, t in documents]
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    smallest = {g: min((d for (d, _), h in zip(documents, group) if h == g and d is not None), default=None) for g in group}
    return [(d, len(s), smallest[g]) for (d, _), s, g in zip(documents, sets, group)]


def key(row):
    return tuple((v is None, v) for v in row)


def test_same_components_as_brute_force(documents_of, invented_texts):
    rng = random.Random(11)
    documents = list(enumerate(invented_texts))
    base = [f"v{i}" for i in range(120)]
    for n in range(60):  # near copies of one text: some similar to each other, some only through a chain
        words = list(base)
        for _ in range(rng.randint(0, 6)):
            words[rng.randrange(len(words))] = f"e{rng.randrange(10_000)}"
        documents.append((1000 - n, " ".join(words)))
    documents += [(None, "one two"), (None, None), (2000, "only here"), (2001, "a b c d e f"), (2001, "a b c d e f")]
    rows = similar_document_components(documents_of(documents)).collect()
    assert sorted(map(tuple, rows), key=key) == sorted(brute_force(documents), key=key)


def test_nothing_to_link(documents_of):
    assert similar_document_components(documents_of([])).count() == 0
    rows = similar_document_components(documents_of([(1, None), (2, ""), (3, "a b")])).collect()
    assert sorted(map(tuple, rows)) == [(1, 0, 1), (2, 0, 2), (3, 1, 3)]


def test_components_of_a_long_chain(spark):
    order = random.Random(2).sample(range(200), 200)
    links = spark.createDataFrame(list(zip(order, order[1:])) + [(500, 501), (502, 501), (7, 7)], "a bigint, b bigint")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**{n: 0 for n in range(200)}, 500: 500, 501: 500, 502: 500}


def test_one_row_of_each_group_stays(spark):
    text, other = " ".join(f"a{i}" for i in range(40)), " ".join(f"b{i}" for i in range(40))
    rows = [(5, text), (5, text), (5, other), (None, text), (None, "alone"), (7, text + " more"), (8, None), (8, None), (9, " "), (4, "alone too")]
    schema = "doc_id bigint, text string, row int, _word int, Bits int"
    documents = spark.createDataFrame([(*r, 1, 2, 3) for r in rows], schema).repartition(3)
    kept = one_of_each_group(documents)
    assert kept.columns == documents.columns
    found = sorted((r[:2] for r in kept.collect()), key=str)
    assert found == sorted([(5, text), (5, other), (None, "alone"), (8, None), (8, None), (9, " "), (4, "alone too")], key=str)
    assert one_of_each_group(documents.limit(0)).count() == 0

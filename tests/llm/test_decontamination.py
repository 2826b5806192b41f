import random
import re

import numpy as np
import pytest

from feedlens.llm.decontamination import FMIndex, Phrases, find_benchmark_passages, remove_benchmark_passages

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items, window):
    words, hit, found = words_of(text), set(), set()
    for item, phrase in items:
        phrase = words_of(phrase)
        for s in range(max(1, len(phrase) - window + 1) if phrase else 0):
            part = phrase[s : s + window]
            for i in range(len(words) - len(part) + 1):
                if words[i : i + len(part)] == part:
                    hit.update(range(i, i + len(part)))
                    found.add(str(item))
    return len(words), sorted(hit), sorted(found)


def test_index_counts_and_locates_every_occurrence():
    rng = np.random.default_rng(3)
    text = np.append(rng.integers(1, 5, 500), 0)
    index = FMIndex(text, 6)
    phrases = np.array([[2, 3, 4], [0, 2, 2], [4, 4, 4], [5, 5, 5]])
    low, high = index.search(phrases, np.array([3, 2, 3, 3]))
    for row, phrase in enumerate([[2, 3, 4], [2, 2], [4, 4, 4], [5, 5, 5]]):
        expected = [i for i in range(len(text)) if text[i : i + len(phrase)].tolist() == phrase]
        assert sorted(index.locate(np.arange(low[row], high[row])).tolist()) == expected


@pytest.mark.parametrize("block_words, shard_words", [(1 << 20, 1 << 20), (30, 150)])
def test_same_hits_as_brute_force(spark, documents_of, invented_texts, block_words, shard_words):
    rng = random.Random(1)
    items = [(i, " ".join(rng.choice(invented_texts[:60]).split()[3:22])) for i in range(12)]
    items += [(20, "W1, w2"), (21, "x"), (22, ""), (23, None), (5, items[5][1])]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    texts = dict(enumerate(invented_texts + ["w1-W2!w3 x", items[0][1].upper() + "... " + items[1][1]]))
    rows = find_benchmark_passages(documents_of(texts.items()), benchmark, 10, shard_words, block_words).collect()
    assert len(rows) == len(texts)
    for row in rows:
        n_words, hit, found = brute_force(texts[row.doc_id], items, 10)
        assert row.n_words == n_words
        assert [w for s in row.hit_spans for w in range(s.start, s.end)] == hit
        assert row.hit_items == found
        assert row.lang == "en"


def test_empty_tables_and_clashing_columns(spark, documents_of):
    nothing = spark.createDataFrame([], "item_id bigint, text string")
    documents = documents_of([(1, "a b"), (None, None)])
    clashing = documents.selectExpr("*", "'mine' as N_words", "'kept' as other")
    rows = find_benchmark_passages(clashing, nothing).orderBy("doc_id").collect()
    assert [(r.doc_id, r.n_words, r.hit_spans, r.hit_items, r.other) for r in rows] == [(None, 0, [], [], "kept"), (1, 2, [], [], "kept")]
    assert find_benchmark_passages(documents.limit(0), nothing).count() == 0


def test_repeated_items_are_one(spark):
    assert Phrases([(b"1", b"a b"), (b"2", b"A, b")], 10).items == [[b"1", b"2"]]


@pytest.mark.parametrize("block_words", [1 << 20, 5])
def test_passages_are_cut_out(spark, documents_of, block_words):
    benchmark = spark.createDataFrame([(1, "b c d"), (2, "x y"), (3, "D e")], "item_id bigint, text string")
    texts = {1: "A b, C  d! e f.", 2: "x Y", 3: "nothing here", 4: None, 5: "", 6: "x y? and (X y)"}
    clean = remove_benchmark_passages(documents_of(texts.items()), benchmark, block_words=block_words)
    assert {r.doc_id: r.text for r in clean.collect()} == {1: "A   f.", 3: "nothing here", 4: None, 5: "", 6: " ? and ( )"}
    assert clean.columns == documents_of([]).columns

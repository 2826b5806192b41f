"""Distributed numbering and the frequent-words sketch, against brute force."""

import collections
import random

import pytest
from pyspark.sql import functions as F

from feedlens.operators.numbering import number_rows
from feedlens.operators.words import frequent_words


@pytest.mark.parametrize("partitions", [1, 4, 8])
def test_numbers_are_gap_free_in_order(spark, partitions):
    rng = random.Random(7)
    keys = [(rng.randrange(50), f"id{i:04d}") for i in range(500)]
    df = spark.createDataFrame(keys, "t int, post_id string").repartition(partitions)
    out = number_rows(df, ["t", "post_id"], "n").orderBy("n").collect()
    assert [r["n"] for r in out] == list(range(1, 501))
    assert [(r["t"], r["post_id"]) for r in out] == sorted(keys)


def test_numbers_descending_order(spark):
    df = spark.createDataFrame([(i % 7, f"k{i:03d}") for i in range(100)], "c int, post_id string")
    out = number_rows(df, [F.desc("c"), F.asc("post_id")], "rank").orderBy("rank").collect()
    assert [(r["c"], r["post_id"]) for r in out] == sorted(((i % 7, f"k{i:03d}") for i in range(100)), key=lambda x: (-x[0], x[1]))


def test_empty_input_numbers_nothing(spark):
    df = spark.createDataFrame([], "t int, post_id string")
    assert number_rows(df, ["t", "post_id"]).count() == 0


def test_frequent_words_error_bound(spark):
    rng = random.Random(11)
    vocab = [f"w{i}" for i in range(3000)]
    docs = []
    for _ in range(400):
        n = rng.randrange(1, 200)
        words = [("" if rng.random() < 0.3 else "hot" if rng.random() < 0.1 else rng.choice(vocab)) for _ in range(n)]
        docs.append((words,))
    df = spark.createDataFrame(docs, "filtered_words array<string>").repartition(6)
    exact = collections.Counter(w for (ws,) in docs for w in ws)
    total = sum(exact.values())
    tracked = 1000
    got = {r["word"]: r["count"] for r in frequent_words(df, k=100, tracked=tracked).collect()}
    assert len(got) <= 100
    for word, count in exact.items():
        if count >= 0.01 * total:
            assert word in got
    for word, count in got.items():
        assert abs(count - exact[word]) <= 3.5 * total / tracked

"""Queries without an exact answer, checked against brute-force versions on the tables."""

import math
import os

import pytest
from pyspark.sql import functions as F

from feedlens.functions.columns import text_length
from feedlens.operators.words import word_counts
from feedlens.plans import distributions, lengths, words
from feedlens.plans.common import posts


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def test_approx_top_words_bounds(spark, tables):
    exact = {r["word"]: r["count"] for r in word_counts(words.description_corpus_of(spark, tables)).collect()}
    total = sum(exact.values())
    got = {r["word"]: r["count"] for r in words.approx_top_words(spark, tables).collect()}
    assert len(got) <= 100
    assert all(w in got for w, c in exact.items() if c >= 0.01 * total)
    assert all(abs(c - exact[w]) <= 0.001 * total for w, c in got.items())


def test_approx_distinct_counts_within_five_percent(spark, tables):
    p = posts(spark, tables)
    exact = p.agg(F.count_distinct("message").alias("m"), F.count_distinct("description").alias("d")).first()
    got = distributions.approx_distinct_text_counts(spark, tables).first()
    assert abs(got["distinct_messages"] - exact["m"]) <= 0.05 * exact["m"]
    assert abs(got["distinct_descriptions"] - exact["d"]) <= 0.05 * exact["d"]


def test_quantile_ranks_within_one_percent(spark, tables):
    values = sorted(r[0] for r in posts(spark, tables).select(text_length("description")).collect())
    n = len(values)
    for row in lengths.approx_description_length_quantiles(spark, tables).collect():
        target = math.ceil(row["p"] * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == row["length"]]
        assert ranks, row
        assert min(abs(r - target) for r in ranks) <= 0.01 * n

"""Golden values on the edge-case response page."""

import pytest


def by_id(df, value):
    return {r["post_id"]: r[value] for r in df.collect()}


VOCABULARY = [
    ("coffee", 5), ("", 3), ("free", 2), ("tea", 2), ("caf", 1), ("cake", 1), ("freedom", 1),
    ("good", 1), ("stop", 1), ("tea\U0001F60A", 1), ("سما", 1), ("من", 1), ("\U0001F603", 1),
]

CORPUS = {
    "p01": ["free", "coffee", "", "free", "tea"],
    "p02": ["freedom", "coffee"],
    "p05": ["tea\U0001F60A"],
    "p06": ["", "من", "سما"],
    "p07": [],
    "p08": ["", "good"],
    "p09": ["stop", "caf"],
    "p10": ["coffee", "\U0001F603"],
    "p11": ["coffee", "coffee", "tea", "cake"],
}

BAGS = {
    "p01": {0: 1, 1: 1, 2: 2, 3: 1},
    "p02": {0: 1, 6: 1},
    "p05": {9: 1},
    "p06": {1: 1, 10: 1, 11: 1},
    "p07": {},
    "p08": {1: 1, 7: 1},
    "p09": {4: 1, 8: 1},
    "p10": {0: 1, 12: 1},
    "p11": {0: 2, 3: 1, 5: 1},
}


def test_tokens_without_empty_ones(spark):
    from feedlens.functions.text import tokenize

    df = spark.createDataFrame([("  a  b ",)], "c string")
    assert df.select(tokenize("c").alias("w")).first()["w"] == ["", "", "a", "", "b"]
    assert df.select(tokenize("c", keep_empty=False).alias("w")).first()["w"] == ["a", "b"]

"""Invalid and degenerate inputs: quarantine reasons, failures that are clear, empty results."""

import json

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from feedlens.operators import distributions as V
from feedlens.operators import engagement as E
from feedlens.operators import features as M
from feedlens.operators import lengths as L
from feedlens.operators import words as W
from tests.edge_case import RESPONSE_COLUMNS

POST = {"id": "a", "created_time": "2024-01-05T10:00:00+0000"}


def responses(spark, *rows):
    return spark.createDataFrame(list(rows), RESPONSE_COLUMNS)


def body(posts):
    return json.dumps({"posts": {"data": posts}})


def posts_table(spark, rows):
    return spark.createDataFrame(
        rows, "post_id string, created_time string, post_number bigint, message string, description string, link string, comment_count int"
    )


def test_junk_dates_are_null_under_ansi(spark):
    from feedlens.operators.dates import posts_by_date, unparseable_created_time

    spark.conf.set("spark.sql.ansi.enabled", "true")
    p = posts_table(spark, [
        ("a", "junk", 1, None, None, None, 0), ("b", "2023-02-29T10:00:00+0000", 2, None, None, None, 0),
        ("c", "", 3, None, None, None, 0), ("d", None, 4, None, None, None, 0),
        ("e", "2024/03/05 10:00:00", 5, None, None, None, 0), ("f", "2024-03-05 10:00", 6, None, None, None, 0),
        ("g", "2024-03-05", 7, None, None, None, 0), ("h", "2024-03-05x", 8, None, None, None, 0),
    ])
    dates = {r["date"] for r in posts_by_date(p).collect()}
    assert {str(d) for d in dates if d} == {"2024-03-05"}
    assert {r["post_id"] for r in unparseable_created_time(p).collect()} == {"a", "b", "c", "d", "e", "h"}


def test_zero_denominators_give_null(spark):
    p = posts_table(spark, [("a", "t", 1, None, None, None, 0), ("b", "t", 2, None, None, None, 0)])
    assert {r["percentage"] for r in E.comment_count_shares(p).collect()} == {None}
    assert {r["percentage"] for r in V.value_shares(p, "description", "distinct").collect()} == {None}
    assert L.longest_text(p).count() == 0
    assert L.max_text_length(p).first()["max_length"] is None
    corpus = W.corpus(p, "description")
    with pytest.raises(ValueError):
        M.vectorizer(M.collect_terms(M.vocabulary(corpus)))


def test_nine_posts_have_no_tenth(spark):
    p = posts_table(spark, [(str(i), "t", i, None, "d", None, 0) for i in range(1, 10)])
    assert L.nth_post_description(p, 10).count() == 0


def test_empty_training_split(spark):
    df = spark.createDataFrame([(Vectors.dense([1.0, 2.0]),)], ["bag_of_words"]).filter(F.lit(False))
    assert M.max_feature_value(df).first()["max_value"] is None
    with pytest.raises(ValueError):
        M.fit_min_max(df)


def test_scaler_golden_case(spark):
    train = spark.createDataFrame([(Vectors.dense([2.0, 0.0, 1.0]),), (Vectors.dense([0.0, 0.0, 3.0]),)], ["bag_of_words"])
    test = spark.createDataFrame([(Vectors.dense([4.0, 7.0, 0.0]),)], ["bag_of_words"])
    model = M.fit_min_max(train)
    scaled = [list(r["scaled_features"]) for r in M.scale_features(train, model).collect()]
    assert sorted(scaled) == sorted([[1.0, 0.5, 0.0], [0.0, 0.5, 1.0]])
    assert list(M.scale_features(test, model).first()["scaled_features"]) == [2.0, 0.5, -0.5]
    assert M.max_feature_value(train).first()["max_value"] == 3.0
    assert M.max_feature_value(test).first()["max_value"] == 7.0
    ranges = {r["term_index"]: (r["min_value"], r["max_value"]) for r in M.feature_ranges(train).collect()}
    assert ranges == {0: (0.0, 2.0), 1: (0.0, 0.0), 2: (1.0, 3.0)}


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_vocabulary_ties_do_not_depend_on_partitioning(spark, partitions):
    df = spark.createDataFrame([(list("hgfedcba"),)], "filtered_words array<string>")
    df = spark.createDataFrame([([w],) for w in "hgfedcba"], "filtered_words array<string>").repartition(partitions)
    vocab = [r["term"] for r in M.vocabulary(df, 3).orderBy("term_index").collect()]
    assert vocab == ["a", "b", "c"]


def test_random_split_and_sparse_cells(spark):
    from pyspark.ml.linalg import Vectors as V2

    df = spark.createDataFrame([(str(i), V2.sparse(3, {i % 3: 1.0})) for i in range(30)], ["post_id", "bag_of_words"])
    train, test = M.train_test_split(df, 5, key=None)
    assert train.count() + test.count() == 30
    assert train.join(test, "post_id").count() == 0
    assert M.vector_cells(df).count() == 90
    assert M.vector_cells(df, keep_zeros=False).count() == 30


def test_feature_queries_without_descriptions(spark, scratch):
    """Posts without a description give empty results, not errors; only the job fails."""
    import datetime as dt

    from feedlens.plans import features
    from feedlens.sources.tables import SNAPSHOT_SCHEMA

    at = dt.datetime(2024, 1, 1)
    row = (1, "p", 1, at, at, "2024-01-01", "text", None, None, None)
    spark.createDataFrame([row], SNAPSHOT_SCHEMA).write.parquet(f"{scratch}/post_snapshots.parquet")
    for query in (features.bag_of_words_vectors, features.assemble_feature_vectors, features.vector_cells, features.fit_min_max_ranges):
        assert query(spark, scratch).collect() == [], query.__name__
    assert sorted(tuple(r) for r in features.split_max_feature(spark, scratch).collect()) == [("test", None), ("train", None)]
    with pytest.raises(ValueError):
        features.bag_of_words_feature_job(spark, scratch)


def test_pairs_with_null_and_empty_words(spark):
    """A null word ends no pair that is returned, but its predecessor was followed by something."""
    rows = [["a", "", "b", "a"], ["a", None, "b"], ["a", "b"], ["a"], [None], [], None]
    found = W.word_pair_scores(spark.createDataFrame([(r,) for r in rows], "filtered_words array<string>")).collect()
    assert sorted(tuple(r)[:4] for r in found) == [("a", "b", 2, 1.5), ("b", "a", 1, 0.25)]

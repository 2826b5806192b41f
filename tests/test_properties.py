"""Property tests: agreement with Spark ML's Tokenizer, independence from partitioning."""

import string

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import Tokenizer
from pyspark.sql import functions as F

from feedlens.functions.columns import is_train
from feedlens.functions.text import clean_text, tokenize
from feedlens.operators import features as M
from feedlens.operators import words as W

ALPHABET = string.ascii_letters + "  \t\n'0123é" + "مرحباءآ" + "\U0001F60A\U0001F603\U0001F622"
texts = st.lists(st.text(alphabet=ALPHABET, min_size=1, max_size=40), min_size=1, max_size=30)
SETTINGS = dict(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@settings(**SETTINGS)
@given(texts)
def test_tokens_equal_ml_tokenizer_on_cleaned_text(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string").select(clean_text("t").alias("cleaned"))
    ours = df.select("cleaned", tokenize("cleaned").alias("ours"))
    both = Tokenizer(inputCol="cleaned", outputCol="ml").transform(ours).collect()
    for r in both:
        if r["cleaned"] != "":
            assert r["ours"] == r["ml"]


@settings(**SETTINGS)
@given(texts, st.integers(min_value=1, max_value=7))
def test_word_counts_do_not_depend_on_partitioning(spark, values, partitions):
    df = spark.createDataFrame([(str(i), v) for i, v in enumerate(values)], "post_id string, description string")
    base = {r["word"]: r["count"] for r in W.word_counts(W.corpus(df)).collect()}
    again = {r["word"]: r["count"] for r in W.word_counts(W.corpus(df.repartition(partitions))).collect()}
    assert base == again


@settings(**SETTINGS)
@given(texts)
def test_vector_sums_equal_in_vocabulary_tokens(spark, values):
    df = spark.createDataFrame([(str(i), v) for i, v in enumerate(values)], "post_id string, description string")
    corpus = W.corpus(df)
    terms = M.collect_terms(M.vocabulary(corpus, 5))
    if not terms:
        return
    vectors = M.bag_of_words(corpus, terms).select("post_id", "filtered_words", M.as_array("bag_of_words").alias("v"))
    for r in vectors.collect():
        assert sum(r["v"]) == sum(1 for w in r["filtered_words"] if w in terms)


@settings(**SETTINGS)
@given(st.lists(st.text(min_size=1, max_size=12), min_size=1, max_size=50, unique=True), st.integers(min_value=1, max_value=7))
def test_split_membership_does_not_depend_on_partitioning(spark, keys, partitions):
    df = spark.createDataFrame([(k,) for k in keys], "post_id string")
    a = {r["post_id"]: r["t"] for r in df.select("post_id", is_train("post_id", 123).alias("t")).collect()}
    b = {r["post_id"]: r["t"] for r in df.repartition(partitions).select("post_id", is_train("post_id", 123).alias("t")).collect()}
    assert a == b


def test_split_matches_md5_rule(spark):
    import hashlib

    keys = [f"{i}_{i * 7}" for i in range(200)]
    df = spark.createDataFrame([(k,) for k in keys], "post_id string")
    got = {r["post_id"]: r["t"] for r in df.select("post_id", is_train("post_id", 12345).alias("t")).collect()}
    for k in keys:
        assert got[k] == (int(hashlib.md5(f"12345:{k}".encode()).hexdigest()[:8], 16) < 3435973836)


def test_archive_operators_do_not_depend_on_partitioning(spark, data_root):
    import os

    from feedlens.operators.engagement import rank_by_comments, top_posts_per_account
    from feedlens.sources.snapshots import comment_count_history, current_posts, post_table
    from feedlens.sources.tables import read_snapshots
    from tests.compare import rows_of_spark, same_rows

    snapshots = read_snapshots(spark, os.path.join(data_root, "odd"))
    shuffled = snapshots.repartition(5, F.rand(3))
    for build in [
        current_posts,
        comment_count_history,
        lambda s: top_posts_per_account(current_posts(s)),
        lambda s: rank_by_comments(current_posts(s)),
        post_table,
    ]:
        ok, msg = same_rows(rows_of_spark(build(snapshots)), rows_of_spark(build(shuffled)))
        assert ok, msg


def test_upsert_is_idempotent(spark, data_root):
    import os

    from feedlens.plans.archive import MERGED_POST_COLUMNS, response_candidates, snapshot_candidates, upsert_posts
    from feedlens.sources.tables import read_responses, read_snapshots
    from tests.compare import rows_of_spark, same_rows

    tables = os.path.join(data_root, "odd")
    incoming = response_candidates(read_responses(spark, tables))
    once = upsert_posts(snapshot_candidates(read_snapshots(spark, tables)), incoming)
    twice = upsert_posts(once, incoming)
    ok, msg = same_rows(rows_of_spark(once.select(*MERGED_POST_COLUMNS)), rows_of_spark(twice.select(*MERGED_POST_COLUMNS)))
    assert ok, msg
    assert once.groupBy("post_id").count().filter("count > 1").count() == 0

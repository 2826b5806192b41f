"""Physical plans: pruned scans, no Python evaluation, top-k without a full sort, skew-safe top-1."""

import os
import re

import pytest
from pyspark.sql import functions as F

from feedlens.operators import profile as P
from feedlens.operators.features import bag_of_words, vector_cells
from feedlens.plans import common, dates, engagement, ingest, profile, words
from feedlens.sources.snapshots import current_posts, description_edits, post_table
from feedlens.sources.tables import read_snapshots
from tests.compare import rows_of_spark, same_rows


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


def test_current_posts_limits_before_the_shuffle(spark, tables):
    text = plan(common.posts(spark, tables).select("post_id", "comment_count"))
    assert "WindowGroupLimit" in text and "Partial" in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_scan_reads_only_needed_columns(spark, tables):
    text = plan(engagement.total_comments(spark, tables))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    assert "description" not in scan and "message" not in scan


def test_top_k_is_take_ordered(spark, tables):
    text = plan(engagement.top_commented_posts(spark, tables))
    assert "TakeOrderedAndProject" in text


def test_top_k_per_account_limits_before_the_shuffle(spark, tables):
    text = plan(engagement.top_posts_per_account(spark, tables))
    assert text.count("WindowGroupLimit") >= 4


def test_column_profile_scans_once(spark, tables):
    text = plan(P.column_profile(current_posts(read_snapshots(spark, tables))))
    assert text.count("FileScan parquet") == 1


def test_text_work_stays_in_the_jvm(spark, tables):
    for df in [words.ranked_words(spark, tables), dates.posts_per_month(spark, tables), words.term_document_frequency(spark, tables)]:
        text = plan(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "PythonUDF" not in text


def test_word_counts_pre_aggregate(spark, tables):
    text = plan(words.message_word_counts(spark, tables))
    assert "partial_count" in text


def test_distinct_estimates_use_sketches(spark, tables):
    from feedlens.plans import distributions

    text = plan(distributions.approx_distinct_text_counts(spark, tables))
    assert "hll_sketch_agg" in text and "ObjectHashAggregate" in text


def test_reports_write_only_the_columns_they_need(spark, tables, scratch):
    for job, name in ((engagement.comment_activity_report, "comments"), (dates.posting_date_report, "dates")):
        folder = os.path.join(scratch, name)
        job(spark, tables, output_dir=folder, resume=True)
        assert not {"message", "description", "link"} & set(spark.read.parquet(os.path.join(folder, "posts")).columns)


def test_bodies_are_not_shuffled_to_find_invalid_responses(spark, tables):
    for query in (ingest.quarantine_invalid_responses, ingest.quarantine_invalid_posts, ingest.response_fetch_summary):
        text = query(spark, tables)._jdf.queryExecution().executedPlan().toString()
        below = text[text.index("Exchange hashpartitioning") :]
        assert "parseJson" in below


def test_profile_counts_nulls_without_texts(spark, tables, scratch):
    snapshots = read_snapshots(spark, tables)
    profile.post_profile_report(spark, tables, output_dir=scratch, resume=True)
    written = {name: spark.read.parquet(os.path.join(scratch, name)) for name in ("presence", "shape", "complete_shape", "missing_message_rows", "missing_message_count")}
    assert written["presence"].where("length(concat_ws('', created_time, message, description, link)) > 0").isEmpty()
    table = post_table(snapshots)
    expected = rows_of_spark(P.missing_rows(table, "message"))
    assert same_rows(rows_of_spark(written["missing_message_rows"]), expected) == (True, "")
    assert written["missing_message_count"].first().n_rows == len(expected)
    assert written["shape"].first() == (table.count(), 7)
    assert written["complete_shape"].first() == (P.complete_rows(table).count(), 7)


def test_description_edits_shuffle_no_texts(spark, tables):
    text = plan(description_edits(read_snapshots(spark, tables)))
    assert "description" not in text[: text.index("Exchange hashpartitioning")]


def test_word_pairs_clean_each_text_once(spark, tables):
    text = plan(words.word_pair_scores(spark, tables).select("first_word", "pair_count"))
    assert "regexp_replace" in text
    assert not [line for line in text.splitlines() if "Filter" in line and "regexp_replace" in line]


def test_word_pairs_are_shuffled_for_counting_once(spark, tables):
    """Spark shares the shuffle of the pairs between the uses of their counts only if all filter the pairs alike."""
    lines = [re.sub(r"#\d+", "", line).lstrip(" :+-") for line in plan(words.word_pair_scores(spark, tables)).splitlines()]
    above = [line for line, below in zip(lines, lines[1:]) if below.startswith("Generate inline")]
    assert len(above) > 1 and len(set(above)) == 1


def test_vector_cells_use_all_cores(spark):
    """Few vectors make many cells, so one task of vectors is dealt over all cores."""
    words = spark.range(1000).coalesce(1).selectExpr("cast(id as string) AS post_id", "array('a', 'b') AS filtered_words")
    cells = vector_cells(bag_of_words(words, ["a", "b", "c"]))
    tasks = cells.groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) >= spark.sparkContext.defaultParallelism and sum(t["count"] for t in tasks) == 3000

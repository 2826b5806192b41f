"""Outputs are written once: reruns reuse them, nothing existing is removed."""

import json
import os

import pytest

from feedlens.plans import archive, ingest
from feedlens.sinks import committed, latest_version, write_once
from tests.compare import rows_of_spark, same_rows


def test_write_once_reuses_committed_output(spark, scratch):
    path = os.path.join(scratch, "t")
    assert write_once(spark.range(5), path) is True
    assert write_once(spark.range(100), path) is False
    assert spark.read.parquet(path).count() == 5
    assert committed(spark, path)


def test_write_once_refuses_a_foreign_folder(spark, scratch):
    path = os.path.join(scratch, "someone-elses")
    os.makedirs(path)
    with open(os.path.join(path, "keep.txt"), "w") as f:
        f.write("not ours")
    with pytest.raises(FileExistsError):
        write_once(spark.range(3), path)
    assert os.path.exists(os.path.join(path, "keep.txt"))


def test_latest_version_skips_uncommitted(spark, scratch):
    table = os.path.join(scratch, "versions")
    write_once(spark.range(1), os.path.join(table, "v=000000000000"))
    write_once(spark.range(2), os.path.join(table, "v=000000000001"))
    os.makedirs(os.path.join(table, "v=000000000002"))  # an unfinished version, made up for the test
    assert latest_version(spark, table).endswith("v=000000000001")


def test_rerun_into_the_same_folder_gives_the_same_tables(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.001")
    first = rows_of_spark(ingest.ingest_feed_responses(spark, tables, output_dir=scratch, resume=True))
    again = rows_of_spark(ingest.ingest_feed_responses(spark, tables, output_dir=scratch, resume=True))
    ok, msg = same_rows(first, again)
    assert ok, msg


def test_command_line_job(spark, data_root, scratch):
    from feedlens.__main__ import main

    out = os.path.join(scratch, "cli")
    main(["comment-report", "--tables", os.path.join(data_root, "sf0.001"), "--output", out])
    (run,) = os.listdir(out)
    assert committed(spark, os.path.join(out, run, "comment_shares"))
    assert committed(spark, os.path.join(out, run, "top_posts"))


def test_a_second_run_sees_new_input(spark, data_root, scratch):
    small, odd = (os.path.join(data_root, t) for t in ("sf0.001", "odd"))
    first = archive.merge_feed_posts(spark, small, output_dir=scratch).count()
    assert archive.merge_feed_posts(spark, odd, output_dir=scratch).count() > first
    assert archive.merge_feed_posts(spark, small, output_dir=scratch).count() == first


def test_merging_keeps_the_posts_of_earlier_merges(spark, data_root, scratch):
    small, odd = (os.path.join(data_root, t) for t in ("sf0.001", "odd"))

    def merge(tables):
        return archive.merge_feed_posts(spark, tables, output_dir=scratch, update=True)

    first, second = rows_of_spark(merge(small)), merge(odd)
    alone = archive.merge_feed_posts(spark, odd)
    ids = {r[0] for r in merge(small).select("post_id").collect()}
    assert ids == {r[0] for r in alone.select("post_id").collect()} | {r[0] for r in archive.merge_feed_posts(spark, small).select("post_id").collect()}
    assert first and same_rows(rows_of_spark(second), rows_of_spark(merge(odd)))[0]


def test_ingest_starts_from_landed_json_files(spark, scratch):
    from tests.edge_case import EDGE_POSTS

    pages = os.path.join(scratch, "landed", "feed_responses", "2024-03-06")
    os.makedirs(pages)
    for name, posts in (("a", EDGE_POSTS[:5]), ("b", EDGE_POSTS[5:])):
        with open(os.path.join(pages, f"{name}.json"), "w") as file:
            json.dump({"id": "1", "posts": {"data": posts}}, file, indent=1)
    with open(os.path.join(pages, "c.json"), "w") as file:
        file.write('{"id": "1", "posts"')  # deliberately cut off for the test
    out = ingest.ingest_feed_responses(spark, os.path.join(scratch, "landed"), output_dir=scratch + "/out").orderBy("post_number").collect()
    assert [r["post_id"] for r in out] == [p["id"] for p in EDGE_POSTS]
    assert [r["post_number"] for r in out] == list(range(1, 13))

"""Streams over landed responses and files: restarts, revised posts, copies and repeated JSON names.

All posts and bodies are made up for the tests."""

import json
import os
from datetime import date, datetime

from feedlens.operators.sentiment import SentimentModel
from feedlens.sources.snapshots import post_states, posts_as_of
from feedlens.sources.tables import RESPONSE_SCHEMA, SNAPSHOT_SCHEMA
from feedlens.streaming import sentiment
from feedlens.streaming.sources import landing_stream


def post(post_id, message="", created="2024-01-05T10:00:00+0000", **more):
    return {"id": post_id, "created_time": created, "message": message, **more}


def page(*posts):
    return json.dumps({"posts": {"data": list(posts)}})


def response(response_id, body, hour=1, account=7, status=200):
    at = datetime(2024, 1, 6, hour)
    return (response_id, account, 1, at, at, status, body)


def run(job):
    job.query.awaitTermination()
    assert job.query.exception() is None


def land(folder, name, text, day):
    os.makedirs(os.path.join(folder, f"date={day}"), exist_ok=True)
    with open(os.path.join(folder, f"date={day}", name), "w", encoding="utf-8") as file:
        file.write(text)


def test_later_responses_take_old_sentiments_back(spark, scratch):
    words = spark.createDataFrame([("good", 9, 0), ("bad", 0, 9)], "word string, positive bigint, negative bigint")
    model, landing = SentimentModel(words, (5, 5), (9, 9), 2), os.path.join(scratch, "landing")

    def counts(*rows):
        spark.createDataFrame(rows, RESPONSE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        run(sentiment.start_scoring(landing_stream(spark, landing, RESPONSE_SCHEMA), model, scratch))
        run(sentiment.start_page_counts(spark, scratch))
        found = sentiment.read_page_sentiment(spark, scratch).collect()
        return {(r.account_id, r.date and r.date.day): (r.posts, r.positive, r.negative, r.neutral) for r in found}

    first = response("r1", page(post("a", "good"), post("b", "bad"), post("c", "so so", created="?")), hour=2)
    assert counts(first) == {(7, 5): (2, 1, 1, 0), (7, None): (1, 0, 0, 1)}
    assert counts(first, response("r0", page(post("b", "good")), hour=1)) == {(7, 5): (2, 1, 1, 0), (7, None): (1, 0, 0, 1)}
    moved = response("r2", page(post("a", "bad"), post("c", "good")), hour=3, account=8)
    assert counts(moved) == {(7, 5): (1, 0, 1, 0), (8, 5): (2, 1, 1, 0)}


def test_posts_as_of_a_day(spark):
    days = [datetime(2024, 1, d) for d in (1, 2, 3, 4)]
    rows = [(i, "p", 1, at, at, None, m, None, None, None) for i, (at, m) in enumerate(zip(days, ["x", "x", None, "x"]))]
    states = post_states(spark.createDataFrame(rows, SNAPSHOT_SCHEMA))
    assert sorted((r.valid_from.day, r.valid_to and r.valid_to.day, r.message) for r in states.collect()) == [(1, 3, "x"), (3, 4, None), (4, None, "x")]
    assert [r.message for r in posts_as_of(states, datetime(2024, 1, 3, 12)).collect()] == [None]
    assert posts_as_of(states, date(2023, 12, 31)).count() == 0


def test_posts_share_the_state_of_page_sentiment(spark, scratch, monkeypatch):
    monkeypatch.setattr(sentiment, "_GROUPS", 10)
    columns = ["concat('p', id) AS post_id", "id AS fetched_at", "'r' AS response_id", "0 AS position", "id % 2 AS account_id", "'2024-01-05' AS date", "'neutral' AS sentiment"]
    spark.range(500).selectExpr(*columns).write.parquet(os.path.join(scratch, "scored", "batch=0"))
    job = sentiment.start_page_counts(spark, scratch)
    job.query.awaitTermination()
    assert job.query.lastProgress["stateOperators"][0]["numRowsTotal"] == 10
    assert sorted((r.account_id, r.posts, r.neutral) for r in sentiment.read_page_sentiment(spark, scratch).collect()) == [(0, 250, 250), (1, 250, 250)]

"""Coordinated pages, comment surges and topics against brute force, on rows made up for the tests."""

import os
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest

from feedlens.operators.coordination import connected_groups
from feedlens.plans import coordination, topics
from feedlens.session import checkpoint_dir
from feedlens.sources.tables import SNAPSHOT_SCHEMA
from feedlens.streaming.sources import table_stream
from feedlens.streaming.surges import start_comment_surges

START = datetime(2024, 3, 1, tzinfo=timezone.utc)


def archive(spark, folder, rows, parts=1):
    """Write (snapshot_id, post_id, account_id, fetched_at, created_time, message, comments) as part files."""
    table = [(i, p, a, f, f, c, m, None, None, None if n is None else ((n,),)) for i, p, a, f, c, m, n in rows]
    spark.createDataFrame(table, SNAPSHOT_SCHEMA).repartition(parts).write.mode("append").parquet(os.path.join(folder, "post_snapshots.parquet"))


def written(time):
    return time.strftime("%Y-%m-%dT%H:%M:%S+0000")


def test_groups_of_pages_equal_brute_force(spark, scratch):
    rng = random.Random(2)
    posts = []
    for i in range(400):
        words = rng.choice(["Buy now", "buy, NOW!", "see this", "so it goes", "well well", "...", ""])
        posts.append((f"p{i}", rng.randrange(60), START + timedelta(seconds=60 * rng.randrange(60 * 24 * 12)), words))
    rows = [(i, p, a, at, written(at), words, 1) for i, (p, a, at, words) in enumerate(posts)]
    archive(spark, scratch, rows + [(999, "bad", 3, START, "junk", "buy now", 1)])

    plain = {p: " ".join("".join(c if c.isalpha() else " " for c in words.lower()).split()) for p, _, _, words in posts}
    matches, links = Counter(), defaultdict(set)
    for p, a, at, _ in posts:
        others = {b for q, b, then, _ in posts if b != a and plain[p] and plain[p] == plain[q] and abs(at - then) <= timedelta(hours=1)}
        if others:
            matches[a] += 1
            links[a] |= others
    groups = {}
    for page in sorted(links):
        reached, new = set(), {page}
        while new:
            reached |= new
            new = set().union(*(links[p] for p in new)) - reached
        groups[page] = (min(reached), len(reached), matches[page])
    assert len(groups) > 10 and len({g for g, _, _ in groups.values()}) > 2
    found = coordination.coordinated_pages_job(spark, scratch).collect()
    assert {r.account_id: (r.group_id, r.pages, r.matching_posts) for r in found} == groups


def test_groups_along_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 99), (5, 5)], "id bigint, other bigint")
    assert {r.id: r.group for r in connected_groups(links).collect()} == {**dict.fromkeys(range(1, 61), 1), 99: 99, 100: 99}


@pytest.fixture
def busy_posts():
    rng, rows = random.Random(6), []
    for post in range(60):
        created = START + timedelta(seconds=rng.randrange(10**6))
        for _ in range(rng.randrange(1, 12)):
            fetched = created + timedelta(hours=rng.randrange(-3, 80))
            rows.append((len(rows), f"p{post}", post % 5, fetched, rng.choice([written(created)] * 3 + ["junk"]), "", rng.choice([None, 0, 40, 99, 100, 150, 260])))
    return rows


def test_surges_keep_their_state_without_python(spark, scratch, busy_posts):
    archive(spark, scratch, busy_posts)
    job = start_comment_surges(table_stream(spark, scratch, "post_snapshots"), os.path.join(scratch, "alerts"), os.path.join(scratch, "checkpoint"))
    job.query.awaitTermination()
    assert [o["operatorName"] for o in job.query.lastProgress["stateOperators"]] == ["stateStoreSave"]


def test_learning_topics_writes_no_posts(spark):
    table = spark.createDataFrame([(f"p{i}", [i % 7, 7 + i % 2], [1, 2]) for i in range(50)], "post_id string, terms array<int>, times array<int>")
    folder = checkpoint_dir(spark).removeprefix("file:")
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    assert topics.learn_topics(table, 3, 9).count() == 50
    assert not os.path.isdir(folder) or set(os.listdir(folder)) == before


def test_topics_are_stable_and_tell_subjects_apart(spark):
    rng = np.random.default_rng(5)
    rows = [(f"p{i}", sorted(set((i % 3 * 20 + rng.integers(0, 20, 9)).tolist()))) for i in range(600)]
    table = spark.createDataFrame([(p, t, [1] * len(t)) for p, t in rows], "post_id string, terms array<int>, times array<int>")
    found = {r.post_id: r.topic for r in topics.learn_topics(table, 6, 60).collect()}
    counts = np.zeros((6, 60))
    for p, terms in rows:
        counts[found[p], terms] += 1
    logs = np.log((counts + 1) / (counts.sum(axis=1, keepdims=True) + 60))
    assert sum(logs[:, t].sum(axis=1).max() > logs[found[p], t].sum() + 1e-6 for p, t in rows) <= 6
    subjects = defaultdict(Counter)
    for i, (p, _) in enumerate(rows):
        subjects[found[p]][i % 3] += 1
    assert sum(max(c.values()) for c in subjects.values()) > 0.95 * 600

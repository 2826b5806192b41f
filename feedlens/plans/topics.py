"""Topics of posts, learned from the words of their descriptions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.functions.columns import split_bucket
from feedlens.operators import features as M
from feedlens.operators.words import exploded_words
from feedlens.plans.common import write_table, write_tables
from feedlens.plans.words import description_corpus_of
from feedlens.session import job_folder


def term_counts(corpus: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Per post with at least one term, its ``terms`` (indexes into the vocabulary) and how often each occurs (``times``)."""
    words = exploded_words(corpus, keys=["post_id"]).withColumnRenamed("word", "term").join(F.broadcast(vocabulary), "term")  # at most 1,000 terms
    counts = words.groupBy("post_id", "term_index").agg(F.count(F.lit(1)).cast("int").alias("times"))
    cells = counts.groupBy("post_id").agg(F.array_sort(F.collect_list(F.struct("term_index", "times"))).alias("cells"))
    return cells.select("post_id", F.col("cells.term_index").alias("terms"), F.col("cells.times").alias("times"))


def _cells(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All terms of a batch of posts, how often each occurs, and where each post's terms begin and end."""
    bounds = batch.column("terms").offsets.to_numpy()
    return batch.column("terms").flatten().to_numpy(), batch.column("times").flatten().to_numpy(), bounds - bounds[:1]


def _fittest(terms: np.ndarray, times: np.ndarray, bounds: np.ndarray, logs: np.ndarray) -> np.ndarray:
    """The topic that fits each post best under ``logs`` (terms x topics), the first of equally fit ones."""
    topics = np.zeros(len(bounds) - 1, dtype=np.int32)
    for first in range(0, len(topics), 1_000):  # the cells of so many posts fit the processor's cache
        own = bounds[first : first + 1_001]
        of = slice(own[0], own[-1])
        fits = np.add.reduceat(logs[terms[of]] * times[of, None], own[:-1] - own[0], axis=0)
        topics[first : first + 1_000] = (fits >= fits.max(axis=1, keepdims=True) - 1e-9).argmax(axis=1)
    return topics


def _topic_terms(posts: DataFrame, k: int, size: int, before: np.ndarray | None = None, logs: np.ndarray | None = None) -> tuple[np.ndarray, int]:
    """How often the posts of each topic hold each term, and how many posts have another topic than under ``before``.

    Without ``logs``, posts are in their column ``topic``. Each task adds up its own posts, so at most
    ``k`` x ``size`` numbers leave it.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, moved = np.zeros(k * size), 0
        for batch in batches:
            terms, times, bounds = _cells(batch)
            topics = batch.column("topic").to_numpy() if logs is None else _fittest(terms, times, bounds, logs)
            moved += len(topics) if before is None else int((topics != _fittest(terms, times, bounds, before)).sum())
            found += np.bincount(np.repeat(topics, np.diff(bounds)) * size + terms, times, k * size)
        cells = found.nonzero()[0]
        yield pa.RecordBatch.from_arrays([pa.array(np.append(cells, -1)), pa.array(np.append(found[cells], moved).astype(np.int64))], ["cell", "times"])

    sums = dict(posts.mapInArrow(count, "cell bigint, times bigint").groupBy("cell").agg(F.sum("times")).collect())
    moved, found = sums.pop(-1, 0), np.zeros(k * size)
    found[list(sums)] = list(sums.values())
    return found.reshape(k, size), moved


def topic_shares(posts: DataFrame, k: int, size: int, rounds: int = 100, moving: float = 0.0005, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """The logarithms of each topic's word shares (terms x topics), and how often its posts hold each term.

    Posts start in topics by a hash. Each round puts every post into the topic under whose word shares
    its terms are likeliest, and counts the shares again, until at most a share ``moving`` of the
    posts moves. Shares alone tell where a post belongs, so a round reads the posts once and writes nothing.
    """
    counts, total = _topic_terms(posts.withColumn("topic", (split_bucket("post_id", seed) % k).cast("int")), k, size)
    logs = None
    for _ in range(rounds):
        before, logs = logs, np.log((counts + 1) / (counts.sum(axis=1, keepdims=True) + size)).T.copy()
        counts, moved = _topic_terms(posts, k, size, before, logs)
        if moved <= moving * total:
            break
    return logs, counts


def fittest_topics(posts: DataFrame, logs: np.ndarray) -> DataFrame:
    """``post_id`` and ``topic`` of posts, by the shares of :func:`topic_shares`."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("post_id"), pa.array(_fittest(*_cells(batch), logs))], ["post_id", "topic"])

    return posts.mapInArrow(assign, "post_id string, topic int")


def learn_topics(posts: DataFrame, k: int, size: int, rounds: int = 100, moving: float = 0.0005, seed: int = 1) -> DataFrame:
    """Posts of :func:`term_counts` with the ``topic`` that fits each best."""
    return fittest_topics(posts, topic_shares(posts, k, size, rounds, moving, seed)[0])


def post_topics_job(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, resume: bool = False, k: int = 10, words: int = 10
) -> DataFrame:
    """Group posts into ``k`` topics by the words of their descriptions, the largest topic first.

    Written: ``post_topics``, returned as written; ``topic_words``, the ``words`` terms of each topic
    that are most frequent in it compared with all posts; and ``topic_shares``, every term's share of
    each topic, which place later posts.
    """
    folder = job_folder(spark, "post-topics", output_dir, resume)
    corpus = description_corpus_of(spark, tables_dir).select("post_id", "filtered_words")
    fitted = write_table(M.vocabulary(corpus).where("term != ''"), folder, "vocabulary")
    vocabulary = fitted.select("term", (F.row_number().over(Window.orderBy("term_index")) - 1).alias("term_index"))
    size = fitted.count()
    posts = write_table(term_counts(corpus, vocabulary), folder, "term_counts")
    logs, counts = topic_shares(posts, k, size)
    learned = fittest_topics(posts, logs)
    sizes = learned.groupBy("topic").agg(F.count(F.lit(1)).alias("posts"), F.min("post_id").alias("first"))  # at most k rows
    order = {r["topic"]: n for n, r in enumerate(sizes.orderBy(F.desc("posts"), "first").collect())}
    order |= {topic: n for n, topic in enumerate(sorted(set(range(k)) - set(order)), len(order))}
    renumbered = F.element_at(F.array(*(F.lit(order[t]) for t in range(k))), F.col("topic") + 1).cast("int")
    topics = write_table(learned.withColumn("topic", renumbered).select("post_id", "topic"), folder, "post_topics")
    counts = counts[sorted(order, key=order.get)]
    shares, overall = (counts + 1) / (counts.sum(axis=1, keepdims=True) + size), (counts.sum(axis=0) + 1) / (counts.sum() + size)
    terms = [r["term"] for r in vocabulary.orderBy("term_index").collect()]
    typical = [
        (topic, rank, terms[i], float(shares[topic, i]))
        for topic in range(k)
        for rank, i in enumerate(np.argsort(-shares[topic] * np.log(shares[topic] / overall), kind="stable")[:words].tolist(), 1)
    ]
    every = [(topic, term, float(share)) for topic in range(k) for term, share in zip(terms, shares[topic])]
    write_tables(
        {
            "topic_words": spark.createDataFrame(typical, "topic int, rank int, term string, share double"),
            "topic_shares": spark.createDataFrame(every, "topic int, term string, share double"),
        },
        folder,
    )
    return topics

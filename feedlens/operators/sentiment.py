"""Sentiment of posts: a naive Bayes model learned from posts that carry a happy or a sad emoji."""

from __future__ import annotations

import math
import os
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.text import letter_words
from feedlens.sinks import write_once

HAPPY = ("\U0001F60A", "\U0001F603")
SAD = ("\U0001F622",)
LABELS = ("positive", "negative")
#: Log odds closer to 0 than this are neutral.
NEUTRAL = 1e-6


def emoji_label(*texts: str, happy: Sequence[str] = HAPPY, sad: Sequence[str] = SAD) -> Column:
    """'positive' for texts with happy emojis and no sad ones, 'negative' for the reverse, else null."""
    text = F.concat_ws(" ", *texts)

    def has(emojis: Sequence[str]) -> Column:
        return F.exists(F.array(*map(F.lit, emojis)), lambda emoji: F.contains(text, emoji))

    return F.when(has(happy) & ~has(sad), LABELS[0]).when(has(sad) & ~has(happy), LABELS[1])


@dataclass
class SentimentModel:
    """How often each word occurs in the posts of each label, and the totals.

    ``words`` has ``word``, ``positive`` and ``negative``; ``posts`` and ``occurrences`` have a
    number for each of :data:`LABELS`, and ``vocabulary`` is the number of distinct words.
    """

    words: DataFrame
    posts: tuple[int, int]
    occurrences: tuple[int, int]
    vocabulary: int

    @property
    def trained(self) -> bool:
        return all(self.posts)

    def save(self, folder: str) -> SentimentModel:
        """Write the model to ``folder`` once and return it as read back."""
        spark = self.words.sparkSession
        write_once(self.words, os.path.join(folder, "words"))
        totals = spark.createDataFrame([(*self.posts, *self.occurrences, self.vocabulary)], _TOTALS)
        write_once(totals.coalesce(1), os.path.join(folder, "totals"))
        return load_sentiment_model(spark, folder)


_TOTALS = "positive_posts bigint, negative_posts bigint, positive_words bigint, negative_words bigint, vocabulary bigint"


def load_sentiment_model(spark: SparkSession, folder: str) -> SentimentModel:
    """A model that was saved to ``folder``."""
    t = spark.read.parquet(os.path.join(folder, "totals")).first()
    words = spark.read.parquet(os.path.join(folder, "words"))
    return SentimentModel(words, (t["positive_posts"], t["negative_posts"]), (t["positive_words"], t["negative_words"]), t["vocabulary"])


def learn_sentiment(posts: DataFrame) -> SentimentModel:
    """Count the words of labelled ``posts`` (``label``, ``words``); rows without a label are left out.

    Words are counted in Spark; only the totals come back.
    """
    labelled = posts.where(F.col("label").isin(*LABELS))
    of_label = [F.count_if(F.col("label") == label).alias(label) for label in LABELS]
    words = labelled.select("label", F.explode("words").alias("word")).groupBy("word").agg(*of_label)
    sizes, totals = labelled.agg(*of_label).first(), words.agg(*(F.sum(c).alias(c) for c in LABELS), F.count(F.lit(1)).alias("n")).first()
    return SentimentModel(words, tuple(sizes), tuple(totals[c] or 0 for c in LABELS), totals["n"])


def score_sentiment(posts: DataFrame, model: SentimentModel, keys: Sequence[str] = ("post_id",)) -> DataFrame:
    """``posts`` (with ``words``, unique by ``keys``) with ``log_odds`` and ``sentiment``.

    Log odds add up those of the labels and of each word occurrence that the model knows, with one
    added to every count. Both columns are null if the model has seen no posts of a label. Each
    post's words are counted before they meet the model, so frequent words move once a post.
    """
    if not model.trained:
        return posts.withColumns({"log_odds": F.lit(None).cast("double"), "sentiment": F.lit(None).cast("string")})

    def log_share(label: int) -> Column:
        return F.log((F.col(LABELS[label]) + 1) / F.lit(float(model.occurrences[label] + model.vocabulary)))

    weights = model.words.select("word", (log_share(0) - log_share(1)).alias("weight"))
    counts = posts.select(*keys, F.explode("words").alias("word")).groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("times"))
    sums = counts.join(weights, "word").groupBy(*keys).agg(F.sum(F.col("times") * F.col("weight")).alias("of_words"))
    log_odds = F.lit(math.log(model.posts[0] / model.posts[1])) + F.coalesce("of_words", F.lit(0.0))
    sentiment = F.when(F.col("log_odds") > NEUTRAL, LABELS[0]).when(F.col("log_odds") < -NEUTRAL, LABELS[1]).otherwise("neutral")
    return posts.join(sums, list(keys), "left").withColumn("log_odds", log_odds).withColumn("sentiment", sentiment).drop("of_words")


def sentiment_input(posts: DataFrame, *keep: str) -> DataFrame:
    """The columns ``keep`` of posts, with the ``words`` of their messages and descriptions."""
    return posts.select(*keep, letter_words("message", "description").alias("words"))

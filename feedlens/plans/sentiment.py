"""Sentiment of the archive's posts, and of posts as feed responses land."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators import sentiment as S
from feedlens.operators.features import with_split
from feedlens.plans.common import CURRENT_POSTS_SQL, POST_DATE_SQL, posts, write_table, write_tables
from feedlens.plans.ingest import FLAT_POSTS_SQL
from feedlens.plans.streams import _run, stream_folder
from feedlens.session import job_folder
from feedlens.sinks import committed, is_folder
from feedlens.streaming import sentiment as stream
from feedlens.streaming.sources import table_stream

SPLIT_SEED = 123


def _learn(spark: SparkSession, tables_dir: str, folder: str, seed: int) -> tuple[DataFrame, S.SentimentModel]:
    """The posts with their labels, splits and words, and the model learned from labelled training posts."""
    labelled = posts(spark, tables_dir).withColumn("label", S.emoji_label("message", "description"))
    words = write_table(with_split(S.sentiment_input(labelled, "post_id", "account_id", "label"), seed), folder, "words")
    return words, S.learn_sentiment(words.where("split = 'train'")).save(os.path.join(folder, "model"))


def sentiment_analysis_job(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, resume: bool = False, seed: int = SPLIT_SEED
) -> DataFrame:
    """Score every post with a model learned from the posts that carry a happy or a sad emoji.

    Written: the scored posts (``sentiment``), the ``model``, and ``accuracy``, which says how many
    of the labelled test posts of each label got which sentiment. Returns the scored posts as written.
    """
    folder = job_folder(spark, "sentiment", output_dir, resume)
    words, model = _learn(spark, tables_dir, folder, seed)
    columns = ["post_id", "account_id", "split", "label", "log_odds", "sentiment"]
    scored = write_table(S.score_sentiment(words, model).select(*columns), folder, "sentiment")
    tested = scored.where("split = 'test' and label is not null").groupBy("label", "sentiment").agg(F.count(F.lit(1)).alias("posts"))
    write_tables({"accuracy": tested}, folder)
    return scored


def stream_page_sentiment(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Stream feed responses into each page's daily sentiment and return it as of the last batch.

    The model is learned from the post archive on the first run with an ``output_dir`` and kept there.
    """
    folder = stream_folder(spark, "stream-page-sentiment", tables_dir, output_dir)
    model = os.path.join(folder, "learned", "model")
    if committed(spark, os.path.join(model, "totals")):
        learned = S.load_sentiment_model(spark, model)
    else:
        _, learned = _learn(spark, tables_dir, os.path.join(folder, "learned"), SPLIT_SEED)
    _run(stream.start_scoring(table_stream(spark, tables_dir, "feed_responses"), learned, folder))
    if is_folder(spark, os.path.join(folder, "scored")):
        _run(stream.start_page_counts(spark, folder))
    return stream.read_page_sentiment(spark, folder)


# DuckDB: the words of a post.
_WORDS_SQL = "regexp_extract_all(lower(concat_ws(' ', message, description)), '[a-z\\x{0623}-\\x{064A}]+')"

# DuckDB: labelled current posts, and the model as ``weights`` (word, weight) and ``prior``.
_MODEL_SQL = f"""
labelled AS (
  SELECT post_id, account_id, {_WORDS_SQL} AS words,
         CASE WHEN ('0x' || substr(md5('123:' || post_id), 1, 8))::UBIGINT < 3435973836 THEN 'train' ELSE 'test' END AS split,
         CASE WHEN happy AND NOT sad THEN 'positive' WHEN sad AND NOT happy THEN 'negative' END AS label
  FROM (SELECT *, regexp_matches(concat_ws(' ', message, description), '[{"".join(S.HAPPY)}]') AS happy,
               regexp_matches(concat_ws(' ', message, description), '[{"".join(S.SAD)}]') AS sad FROM posts)),
learnt AS (SELECT label, unnest(words) AS word FROM labelled WHERE split = 'train' AND label IS NOT NULL),
totals AS (SELECT count(*) FILTER (WHERE label = 'positive') AS p, count(*) FILTER (WHERE label = 'negative') AS n,
                  count(DISTINCT word) AS v FROM learnt),
weights AS (
  SELECT word, ln((count(*) FILTER (WHERE label = 'positive') + 1) / (any_value(p) + any_value(v)))
             - ln((count(*) FILTER (WHERE label = 'negative') + 1) / (any_value(n) + any_value(v))) AS weight
  FROM learnt, totals GROUP BY word),
prior AS (
  SELECT CASE WHEN p > 0 AND n > 0 THEN ln(p / n) END AS odds
  FROM (SELECT count(*) FILTER (WHERE label = 'positive') AS p, count(*) FILTER (WHERE label = 'negative') AS n
        FROM labelled WHERE split = 'train'))"""


def _scored_sql(source: str, keys: str) -> str:
    """DuckDB CTE ``scored``: the rows of ``source`` (with ``words``) with their log odds and sentiment."""
    return f"""
summed AS (SELECT {keys}, sum(weight) AS s FROM (SELECT {keys}, unnest(words) AS word FROM {source}) JOIN weights USING (word) GROUP BY {keys}),
scored AS (
  SELECT *, CASE WHEN log_odds > 1e-6 THEN 'positive' WHEN log_odds < -1e-6 THEN 'negative' WHEN log_odds IS NOT NULL THEN 'neutral' END AS sentiment
  FROM (SELECT p.*, (SELECT odds FROM prior) + COALESCE(s, 0) AS log_odds FROM {source} p LEFT JOIN summed USING ({keys})))"""


SENTIMENT_SQL = f"""
WITH {CURRENT_POSTS_SQL},{_MODEL_SQL},{_scored_sql("labelled", "post_id")}
SELECT post_id, account_id, split, label, log_odds, sentiment FROM scored"""

PAGE_SENTIMENT_SQL = f"""{FLAT_POSTS_SQL},{CURRENT_POSTS_SQL},{_MODEL_SQL},
landed AS (
  SELECT post_id, account_id, {POST_DATE_SQL} AS date, {_WORDS_SQL} AS words
  FROM flat QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC, response_id DESC, position DESC) = 1),
{_scored_sql("landed", "post_id")}
SELECT account_id, date, count(*) AS posts, count(*) FILTER (WHERE sentiment = 'positive') AS positive,
       count(*) FILTER (WHERE sentiment = 'negative') AS negative, count(*) FILTER (WHERE sentiment = 'neutral') AS neutral
FROM scored GROUP BY account_id, date"""

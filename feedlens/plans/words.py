"""Queries over the tokenized text of the current posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.text import ENGLISH_STOP_WORDS, sql_string_list
from feedlens.operators import words as W
from feedlens.operators.dates import with_date
from feedlens.plans.common import CURRENT_POSTS_SQL, POST_DATE_SQL, posts, write_json_lines, write_table
from feedlens.session import job_folder
from feedlens.sources.tables import read_stop_words


def description_corpus_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current posts with a non-empty description, tokenized and without stop words."""
    return W.corpus(posts(spark, tables_dir), "description")


def word_cloud_records(counts: DataFrame) -> DataFrame:
    """One JSON object per word: ``{"text": word, "value": count}``."""
    return counts.select(F.to_json(F.struct(F.col("word").alias("text"), F.col("count").alias("value"))).alias("record"))


def description_word_count_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None, resume: bool = False) -> DataFrame:
    """Count every corpus word, write the counts and the word-cloud records (JSON Lines),
    and return the written counts."""
    folder = job_folder(spark, "description-word-counts", output_dir, resume)
    counts = write_table(W.word_counts(description_corpus_of(spark, tables_dir)), folder, "word_counts")
    write_json_lines(word_cloud_records(counts), folder, "word_cloud")
    return counts


def export_word_cloud_records(spark: SparkSession, tables_dir: str, output_dir: str | None = None, resume: bool = False) -> DataFrame:
    """Write the word-cloud records as JSON Lines and return them as read back from the files."""
    folder = job_folder(spark, "word-cloud", output_dir, resume)
    records = word_cloud_records(W.word_counts(description_corpus_of(spark, tables_dir)))
    path = write_json_lines(records, folder, "word_cloud")
    return spark.read.text(path).withColumnRenamed("value", "record")


def ranked_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.rank_words(W.word_counts(description_corpus_of(spark, tables_dir)))


def message_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.tokens(posts(spark, tables_dir), "message").select("post_id", "cleaned", "words")


def description_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return description_corpus_of(spark, tables_dir).select("post_id", "words", "filtered_words")


def message_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.word_counts(W.corpus(posts(spark, tables_dir), "message"))


def top_words_per_account(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return W.top_words_per_key(description_corpus_of(spark, tables_dir), "account_id", k)


def arabic_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    tokenized = W.tokens(posts(spark, tables_dir), "description")
    return W.arabic_word_counts(tokenized, W.custom_stop_list(read_stop_words(spark, tables_dir)))


def term_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.term_document_frequency(description_corpus_of(spark, tables_dir))


def description_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.token_counts(W.tokens(posts(spark, tables_dir), "description"))


def approx_top_words(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    return W.frequent_words(description_corpus_of(spark, tables_dir), "filtered_words", k)


def trending_words(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The description words that gained most in each month, against the month before."""
    return W.trending_words(with_date(description_corpus_of(spark, tables_dir)), k)


def word_pair_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How strongly neighbouring description words belong together."""
    return W.word_pair_scores(description_corpus_of(spark, tables_dir))


_CLEAN = "lower(regexp_replace({c}, '[^a-zA-Z\\x{{0623}}-\\x{{064A}}\\x{{1F60A}}\\x{{1F603}}]', ' ', 'g'))"
_STOP = sql_string_list(ENGLISH_STOP_WORDS)


def tokens_sql(column: str, source: str = "posts", keys: str = "post_id, account_id") -> str:
    """DuckDB CTEs ``tok`` (cleaned text and tokens) and ``corpus`` (plus filtered_words) over ``source``."""
    cleaned = _CLEAN.format(c=column)
    return f"""
tok AS (
  SELECT {keys}, cleaned,
         CASE WHEN rtrim(cleaned, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(cleaned, ' '), ' ') END AS words
  FROM (SELECT {keys}, {cleaned} AS cleaned FROM {source} WHERE {column} IS NOT NULL AND {column} <> '')),
corpus AS (
  SELECT *, list_filter(words, lambda w: NOT list_contains({_STOP}, w)) AS filtered_words FROM tok)"""


def _over_corpus(sql: str, column: str = "description", extra_ctes: str = "") -> str:
    """A query over the tokenized ``column`` of the current posts (CTEs ``tok`` and ``corpus``)."""
    ctes = CURRENT_POSTS_SQL + "," + tokens_sql(column) + ("," + extra_ctes if extra_ctes else "")
    return f"WITH {ctes}\n{sql}"


WORD_CLOUD_RECORDS_SQL = _over_corpus("""
SELECT CAST(json_object('text', word, 'value', count) AS VARCHAR) AS record FROM (
  SELECT word, count(*) AS count FROM (SELECT unnest(filtered_words) AS word FROM corpus) GROUP BY word)""")

WORD_COUNTS_SQL = _over_corpus("SELECT word, count(*) AS count FROM (SELECT unnest(filtered_words) AS word FROM corpus) GROUP BY word")

RANKED_WORDS_SQL = _over_corpus("""
SELECT row_number() OVER (ORDER BY count DESC, word) AS rank, word, count FROM (
  SELECT word, count(*) AS count FROM (SELECT unnest(filtered_words) AS word FROM corpus) GROUP BY word)""")

MESSAGE_TOKENS_SQL = _over_corpus("SELECT post_id, cleaned, words FROM tok", "message")

DESCRIPTION_CORPUS_SQL = _over_corpus("SELECT post_id, words, filtered_words FROM corpus")

MESSAGE_WORD_COUNTS_SQL = _over_corpus(
    "SELECT word, count(*) AS count FROM (SELECT unnest(filtered_words) AS word FROM corpus) GROUP BY word", "message"
)

TOP_WORDS_PER_ACCOUNT_SQL = _over_corpus("""
SELECT account_id, CAST(rank AS INTEGER) AS rank, word, count FROM (
  SELECT account_id, word, count, row_number() OVER (PARTITION BY account_id ORDER BY count DESC, word) AS rank
  FROM (SELECT account_id, word, count(*) AS count
        FROM (SELECT account_id, unnest(filtered_words) AS word FROM corpus) GROUP BY account_id, word))
WHERE rank <= 10""")

ARABIC_WORD_COUNTS_SQL = _over_corpus("""
SELECT word, count(*) AS count FROM (SELECT unnest(words) AS word FROM tok)
WHERE regexp_matches(word, '[\\x{0623}-\\x{064A}]')
  AND word NOT IN (SELECT lower(regexp_replace(word, '^\\s+|\\s+$', '', 'g')) FROM stop_words)
GROUP BY word""")

TERM_DOCUMENT_FREQUENCY_SQL = _over_corpus("""
SELECT word, count(DISTINCT post_id) AS posts, count(*) AS occurrences
FROM (SELECT post_id, unnest(filtered_words) AS word FROM corpus) GROUP BY word""")

DESCRIPTION_TOKEN_COUNTS_SQL = _over_corpus("""
SELECT post_id, CAST(len(words) AS INTEGER) AS tokens, CAST(len(filtered_words) AS INTEGER) AS kept,
       CAST(len(list_filter(words, lambda w: w = '')) AS INTEGER) AS empty_tokens
FROM corpus""")

TRENDING_WORDS_SQL = _over_corpus(f"""
SELECT m // 12 AS year, m % 12 + 1 AS month, CAST(rank AS INTEGER) AS rank, word, posts, posts / size AS share, earlier / earlier_size AS previous_share
FROM (SELECT c.m, c.word, c.posts, s.size, COALESCE(b.posts, 0) AS earlier, e.size AS earlier_size,
             row_number() OVER (PARTITION BY c.m ORDER BY c.posts * e.size - COALESCE(b.posts, 0) * s.size DESC, c.word) AS rank,
             c.posts * e.size > COALESCE(b.posts, 0) * s.size AS rose
      FROM counted c JOIN sizes s ON s.m = c.m JOIN sizes e ON e.m = c.m - 1 LEFT JOIN counted b ON b.m = c.m - 1 AND b.word = c.word)
WHERE rose AND rank <= 10""", extra_ctes=f"""
dated AS (SELECT post_id, year(d) * 12 + month(d) - 1 AS m FROM (SELECT post_id, {POST_DATE_SQL} AS d FROM posts) WHERE d IS NOT NULL),
sizes AS (SELECT m, count(*) AS size FROM dated JOIN corpus USING (post_id) GROUP BY m),
counted AS (SELECT m, word, count(DISTINCT post_id) AS posts
            FROM (SELECT post_id, unnest(filtered_words) AS word FROM corpus) JOIN dated USING (post_id) WHERE word <> '' GROUP BY m, word)""")

WORD_PAIR_SCORES_SQL = _over_corpus("""
SELECT a AS first_word, b AS second_word, n AS pair_count, e AS expected, (n - e) / sqrt(n) AS score
FROM (SELECT a, b, n, sum(n) OVER (PARTITION BY a) * sum(n) OVER (PARTITION BY b) / sum(n) OVER () AS e FROM pairs)""", extra_ctes="""
pairs AS (SELECT w[i] AS a, w[i + 1] AS b, count(*) AS n
          FROM (SELECT w, unnest(range(1, len(w))) AS i FROM (SELECT list_filter(filtered_words, lambda x: x <> '') AS w FROM corpus))
          GROUP BY a, b)""")

"""Bag-of-words feature queries and the feature job over post descriptions.

The vocabulary is fitted on the whole corpus before splitting, so test rows shape the
vocabulary; :mod:`feedlens.operators.features` has separate fit and transform steps for
users who want to fit on training rows only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators import features as M
from feedlens.plans.common import write_table, write_tables
from feedlens.plans.words import _over_corpus, description_corpus_of
from feedlens.session import job_folder

SPLIT_SEEDS = (12345, 123)
FEATURE_SEED = 123


@dataclass
class BagOfWords:
    corpus: DataFrame
    vocabulary: DataFrame
    terms: list[str]
    vectors: DataFrame  # corpus + sparse ``bag_of_words``


def fit_bag_of_words(corpus: DataFrame, size: int = M.DEFAULT_VOCABULARY_SIZE) -> BagOfWords:
    """Fit the vocabulary on ``corpus`` and vectorize it (one action: collecting the terms).

    A corpus without words has an empty vocabulary and vectors of length 0.
    """
    vocab = M.vocabulary(corpus, size)
    terms = M.collect_terms(vocab)
    return BagOfWords(corpus, vocab, terms, M.bag_of_words(corpus, terms))


def require_terms(bow: BagOfWords) -> BagOfWords:
    """For jobs that learn from the features: fail if there are none."""
    if not bow.terms:
        raise ValueError("the description corpus is empty: no post has a description with words")
    return bow


def _bag(spark: SparkSession, tables_dir: str) -> BagOfWords:
    return fit_bag_of_words(description_corpus_of(spark, tables_dir))


def fit_vocabulary(spark: SparkSession, tables_dir: str, size: int = M.DEFAULT_VOCABULARY_SIZE) -> DataFrame:
    return M.vocabulary(description_corpus_of(spark, tables_dir), size)


def bag_of_words_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    bow = _bag(spark, tables_dir)
    return bow.vectors.select("post_id", M.as_array("bag_of_words").alias("bag_of_words"))


def document_term_matrix_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the matrix (corpus posts) and its features (vocabulary size), computed lazily:
    the vocabulary size enters as a scalar subquery instead of a collected list."""
    corpus = description_corpus_of(spark, tables_dir)
    n_features = M.vocabulary(corpus).agg(F.count(F.lit(1))).scalar()
    return corpus.agg(F.count(F.lit(1)).alias("n_rows")).select("n_rows", n_features.cast("int").alias("n_features"))


def assemble_feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    bow = _bag(spark, tables_dir)
    return M.assemble_features(bow.vectors).select("post_id", M.as_array("features").alias("features"))


def train_test_split(spark: SparkSession, tables_dir: str, seeds=SPLIT_SEEDS) -> DataFrame:
    """Every corpus post once per seed, labelled 'train' or 'test' by a hash of seed and post_id."""
    corpus = description_corpus_of(spark, tables_dir).select("post_id")
    labelled = [M.with_split(corpus, s).select("post_id", F.lit(s).alias("seed"), "split") for s in seeds]
    out = labelled[0]
    for other in labelled[1:]:
        out = out.unionByName(other)
    return out


def vector_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per corpus post and term index, zeros included (rows x vocabulary size)."""
    return M.vector_cells(_bag(spark, tables_dir).vectors, keep_zeros=True)


def _both_splits(per_split: DataFrame) -> DataFrame:
    """Add a row of nulls for a split without posts."""
    both = per_split.sparkSession.createDataFrame([("train",), ("test",)], "split string")
    return both.join(per_split, "split", "left")


def split_max_feature(spark: SparkSession, tables_dir: str, seed: int = FEATURE_SEED) -> DataFrame:
    """Largest raw cell per split; both splits always appear, null for an empty one."""
    bow = _bag(spark, tables_dir)
    flagged = M.with_split(bow.vectors, seed)
    per_split = flagged.groupBy("split").agg(F.max(F.array_max(M.as_array("bag_of_words"))).alias("max_value"))
    return _both_splits(per_split)


def fit_min_max_ranges(spark: SparkSession, tables_dir: str, seed: int = FEATURE_SEED) -> DataFrame:
    bow = _bag(spark, tables_dir)
    train, _ = M.train_test_split(bow.vectors, seed)
    return M.feature_ranges(train)


def bag_of_words_feature_job(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
    seed: int = FEATURE_SEED,
) -> DataFrame:
    """Vectorize descriptions, split by seed, scale with training ranges and write it all.

    Written: the scaled feature table, the matrix shape with each split's size, and the
    largest raw cell per split. Raises ``ValueError`` on an empty corpus or an empty
    training split. Returns the scaled feature table as written.
    """
    folder = job_folder(spark, "bag-of-words", output_dir, resume)
    corpus = description_corpus_of(spark, tables_dir).select("post_id", "filtered_words")
    corpus = corpus.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _feature_job(corpus, folder, seed)
    finally:
        corpus.unpersist()


def _feature_job(corpus: DataFrame, folder: str, seed: int) -> DataFrame:
    bow = require_terms(fit_bag_of_words(corpus))
    flagged = M.with_split(bow.vectors, seed)
    train = flagged.filter(F.col("split") == "train")
    model = M.fit_min_max(train)
    scaled = M.scale_features(flagged, model).select(
        "post_id", "split", M.as_array("scaled_features").alias("scaled_features")
    )
    sizes = flagged.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.max(F.array_max(M.as_array("bag_of_words"))).alias("max_value"),
    )
    write_tables(
        {
            "matrix_shape": M.matrix_shape(bow.vectors, len(bow.terms)),
            "split_sizes": _both_splits(sizes).fillna(0, ["n_rows"]),
            "vocabulary": bow.vocabulary,
        },
        folder,
    )
    return write_table(scaled, folder, "scaled_features")


_VOCAB = """{extra}
counts AS (SELECT word, count(*) AS count FROM (SELECT unnest(filtered_words) AS word FROM corpus) GROUP BY word),
vocab AS (
  SELECT CAST(row_number() OVER (ORDER BY count DESC, word) - 1 AS INTEGER) AS term_index, word AS term, count
  FROM counts ORDER BY count DESC, word LIMIT 1000),
cells AS (
  SELECT c.post_id, v.term_index, count(*) AS n
  FROM (SELECT post_id, unnest(filtered_words) AS w FROM corpus) c JOIN vocab v ON v.term = c.w
  GROUP BY c.post_id, v.term_index),
vectors AS (
  SELECT c.post_id,
         list_transform(range(0, (SELECT count(*) FROM vocab)), lambda i: CAST(COALESCE(m.counts[i], 0) AS DOUBLE)) AS v,
         CASE WHEN ('0x' || substr(md5('{seed}:' || c.post_id), 1, 8))::UBIGINT < 3435973836 THEN 'train' ELSE 'test' END AS split
  FROM corpus c
  LEFT JOIN (SELECT post_id, map(list(CAST(term_index AS BIGINT)), list(n)) AS counts FROM cells GROUP BY post_id) m
    ON m.post_id = c.post_id),
grid AS (
  SELECT post_id, split, unnest(v) AS x, CAST(unnest(range(0, len(v))) AS INTEGER) AS term_index FROM vectors)"""


def _with_vocab(sql: str, seed: int = FEATURE_SEED) -> str:
    return _over_corpus(sql, extra_ctes=_VOCAB.format(seed=seed, extra=""))


def vocabulary_ctes(seed: int = FEATURE_SEED) -> str:
    """DuckDB CTEs ``counts``, ``vocab``, ``cells`` and ``grid`` over a ``corpus`` CTE keyed by post_id."""
    return _VOCAB.format(seed=seed, extra="")


FIT_VOCABULARY_SQL = _with_vocab("SELECT term_index, term, count FROM vocab")

BAG_OF_WORDS_VECTORS_SQL = _with_vocab(
    "SELECT post_id, list(x ORDER BY term_index) AS bag_of_words FROM grid GROUP BY post_id"
)

DOCUMENT_TERM_MATRIX_SHAPE_SQL = _with_vocab(
    "SELECT (SELECT count(*) FROM corpus) AS n_rows, CAST((SELECT count(*) FROM vocab) AS INTEGER) AS n_features"
)

ASSEMBLED_FEATURES_SQL = _with_vocab(
    "SELECT post_id, list(x ORDER BY term_index) AS features FROM grid GROUP BY post_id"
)

VECTOR_CELLS_SQL = _with_vocab("SELECT post_id, term_index, x AS value FROM grid")

TRAIN_TEST_SPLIT_SQL = _over_corpus("""
SELECT post_id, seed, CASE WHEN ('0x' || substr(md5(CAST(seed AS VARCHAR) || ':' || post_id), 1, 8))::UBIGINT < 3435973836
                           THEN 'train' ELSE 'test' END AS split
FROM (SELECT post_id, 12345 AS seed FROM corpus UNION ALL SELECT post_id, 123 AS seed FROM corpus)""")

SPLIT_MAX_FEATURE_SQL = _with_vocab("""
SELECT s.split, m.max_value FROM (VALUES ('train'), ('test')) AS s(split)
LEFT JOIN (SELECT split, max(x) AS max_value FROM grid GROUP BY split) m ON m.split = s.split""")

FIT_MIN_MAX_RANGES_SQL = _with_vocab("""
SELECT term_index, min(x) AS min_value, max(x) AS max_value FROM grid WHERE split = 'train' GROUP BY term_index""")

SCALED_FEATURES_SQL = _with_vocab("""
SELECT g.post_id, g.split,
       list(CASE WHEN r.hi = r.lo THEN 0.5 ELSE (g.x - r.lo) / (r.hi - r.lo) END ORDER BY g.term_index) AS scaled_features
FROM grid g JOIN (SELECT term_index, min(x) AS lo, max(x) AS hi FROM grid WHERE split = 'train' GROUP BY term_index) r
  ON r.term_index = g.term_index
GROUP BY g.post_id, g.split""")

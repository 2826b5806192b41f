"""Bag-of-words features: vocabulary, term-count vectors, train/test split, min-max scaling.

Only fitted state reaches the driver: the vocabulary (at most ``size`` terms) and the
per-feature minimum and maximum (two vectors of vocabulary length). Vectors are built
by Spark ML's JVM transformers with the vocabulary broadcast to every task, so turning
posts into vectors needs no shuffle.
"""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizerModel, MinMaxScaler, MinMaxScalerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.columns import TRAIN_FRACTION, is_train
from feedlens.operators.words import word_counts

DEFAULT_VOCABULARY_SIZE = 1000


def vocabulary(corpus: DataFrame, size: int = DEFAULT_VOCABULARY_SIZE, words: str = "filtered_words") -> DataFrame:
    """The ``size`` most frequent terms by total occurrences, ties by term; term_index 0.. in that order.

    Ranking is a top-k over the per-word counts (each task keeps ``size`` rows), so it
    never sorts the whole vocabulary. Unlike CountVectorizer.fit, ties at the cut are
    broken by the term itself, so the result does not depend on partitioning.
    """
    counts = word_counts(corpus, words)
    head = counts.orderBy(F.desc("count"), F.asc("word")).limit(size)
    order = Window.orderBy(F.desc("count"), F.asc("word"))
    return head.select(
        (F.row_number().over(order) - 1).cast("int").alias("term_index"),
        F.col("word").alias("term"),
        F.col("count").cast("long").alias("count"),
    )


def collect_terms(vocab: DataFrame) -> list[str]:
    """The fitted vocabulary as a list in term_index order (bounded by the vocabulary size)."""
    rows = vocab.orderBy("term_index").select("term").collect()
    return [r["term"] for r in rows]


def vectorizer(terms: list[str], words: str = "filtered_words", output: str = "bag_of_words") -> CountVectorizerModel:
    return CountVectorizerModel.from_vocabulary(terms, inputCol=words, outputCol=output)


def bag_of_words(corpus: DataFrame, terms: list[str], words: str = "filtered_words", output: str = "bag_of_words") -> DataFrame:
    """Per-row term counts over ``terms`` as a sparse vector; unknown tokens are ignored.

    Without terms the vectors have length 0.
    """
    if not terms:
        return corpus.withColumn(output, array_to_vector(F.array().cast("array<double>")))
    return vectorizer(terms, words, output).transform(corpus)


def as_array(column: str):
    return vector_to_array(F.col(column), "float64")


def assemble_features(df: DataFrame, columns: list[str] | None = None, output: str = "features") -> DataFrame:
    """Assemble one feature vector from vector columns; one input passes through unchanged."""
    columns = columns or ["bag_of_words"]
    if len(columns) == 1:
        return df.withColumn(output, F.col(columns[0]))
    return VectorAssembler(inputCols=columns, outputCol=output, handleInvalid="error").transform(df)


def with_split(df: DataFrame, seed: int, key: str = "post_id", train: float = TRAIN_FRACTION, name: str = "split") -> DataFrame:
    """Label every row 'train' or 'test' from a hash of the seed and its key.

    Membership depends on the key only, so it is the same on any partitioning and in
    any engine with md5; it needs no shuffle and no driver state.
    """
    return df.withColumn(name, F.when(is_train(key, seed, train), "train").otherwise("test"))


def train_test_split(
    df: DataFrame, seed: int, key: str | None = "post_id", train: float = TRAIN_FRACTION
) -> tuple[DataFrame, DataFrame]:
    """Split into (train, test).

    With a ``key`` the split is the hash rule of :func:`with_split`: exact, and the same
    on any partitioning. With ``key=None`` it is Spark's ``randomSplit``, whose sizes are
    approximate and whose membership depends on how the input is partitioned.
    """
    if key is None:
        first, second = df.randomSplit([train, 1.0 - train], seed)
        return first, second
    flagged = is_train(key, seed, train)
    return df.filter(flagged), df.filter(~flagged)


def vector_cells(df: DataFrame, column: str = "bag_of_words", key: str = "post_id", keep_zeros: bool = True) -> DataFrame:
    """One row per (key, term_index) cell of a vector column.

    With ``keep_zeros=True`` every cell is emitted (rows x vector size); with False only
    the stored non-zero cells, which is the form to use at scale.

    The vectors are dealt evenly over a few tasks per core first. They are small, but each becomes
    very many rows, so tasks sized by their input would leave cores idle at the end.
    """
    dealt = df.select(key, column).repartition(8 * df.sparkSession.sparkContext.defaultParallelism)
    cells = dealt.select(key, F.posexplode(as_array(column)).alias("term_index", "value"))
    if not keep_zeros:
        cells = cells.filter(F.col("value") != 0.0)
    return cells.select(key, F.col("term_index").cast("int"), "value")


def matrix_shape(vectors: DataFrame, n_features: int) -> DataFrame:
    """Rows of the document-term matrix and its number of features."""
    return vectors.agg(F.count(F.lit(1)).alias("n_rows")).withColumn("n_features", F.lit(n_features).cast("int"))


def max_feature_value(df: DataFrame, column: str = "bag_of_words") -> DataFrame:
    """Largest cell of a vector column; null for an empty input."""
    return df.agg(F.max(F.array_max(as_array(column))).alias("max_value"))


def feature_ranges(train: DataFrame, column: str = "bag_of_words") -> DataFrame:
    """Per feature index: least and greatest value over ``train``, implicit zeros counted; no row without features.

    Spark ML's Summarizer is a mergeable aggregate: each task reduces its vectors to two
    vectors before the shuffle.
    """
    some = train.where(F.size(as_array(column)) > 0)
    # Grouped, so that no rows give no summary instead of an error.
    summary = some.groupBy(F.lit(1)).agg(Summarizer.metrics("min", "max").summary(F.col(column)).alias("s"))
    return summary.select(
        F.arrays_zip(vector_to_array(F.col("s.min")).alias("lo"), vector_to_array(F.col("s.max")).alias("hi")).alias("z")
    ).select(F.posexplode("z").alias("term_index", "r")).select(
        F.col("term_index").cast("int"),
        F.col("r.lo").alias("min_value"),
        F.col("r.hi").alias("max_value"),
    )


def fit_min_max(train: DataFrame, column: str = "bag_of_words", output: str = "scaled_features") -> MinMaxScalerModel:
    """Learn each feature's range from the training rows only."""
    if train.isEmpty():
        raise ValueError("the training split is empty: cannot learn feature ranges")
    return MinMaxScaler(inputCol=column, outputCol=output).fit(train)


def scale_features(df: DataFrame, model: MinMaxScalerModel) -> DataFrame:
    """(x - min) / (max - min) with the training range; a constant feature becomes 0.5; no clipping."""
    return model.transform(df)

"""Learn from description words which posts draw comments."""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators import features as M
from feedlens.plans.common import write_table, write_tables
from feedlens.plans.features import FEATURE_SEED, fit_bag_of_words, require_terms
from feedlens.plans.words import description_corpus_of
from feedlens.session import job_folder
from feedlens.sinks import save_model_once


def fit_comment_model(train: DataFrame, terms: list[str], penalty: float = 0.005) -> PipelineModel:
    """A logistic regression on word counts scaled to the range they have in ``train``.

    ``train`` has ``bag_of_words`` and ``has_comments``. The model minimises the mean log loss plus
    ``penalty`` times the sum of squared weights; the intercept is free. Counts are divided by their
    range without moving the least one to 0. That keeps the vectors sparse and only changes the
    intercept, so predictions are those of min-max scaled features. If all training posts agree,
    the model predicts just that.
    """
    if train.isEmpty():
        raise ValueError("the training split is empty: there is nothing to learn from")
    scale = [0.0] * len(terms)
    for r in M.feature_ranges(train).where("max_value > min_value").collect():  # at most a row per term
        scale[r["term_index"]] = 1.0 / (r["max_value"] - r["min_value"])
    scaler = ElementwiseProduct(scalingVec=Vectors.dense(scale), inputCol="bag_of_words", outputCol="scaled_counts")
    # Spark halves the penalty on squared weights.
    regression = LogisticRegression(
        featuresCol="scaled_counts", labelCol="label", regParam=2 * penalty, standardization=False, tol=1e-12, maxIter=1000, family="binomial"
    )
    labelled = scaler.transform(train.select("bag_of_words", F.col("has_comments").cast("double").alias("label")))
    return PipelineModel([M.vectorizer(terms), scaler, regression.fit(labelled)])


def _log_loss(probability) -> F.Column:
    return -F.log(F.when(F.col("has_comments"), probability).otherwise(1 - probability))


def comment_prediction_job(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, resume: bool = False, seed: int = FEATURE_SEED
) -> DataFrame:
    """Predict for every post with a description whether it draws comments, and return the table as written.

    Written: ``predictions``; the fitted ``model``, a Spark ML pipeline that takes ``filtered_words``;
    ``term_weights``; and ``log_loss``, the mean over test posts beside that of always predicting the
    training posts' share. Raises ``ValueError`` on an empty corpus or training split.
    """
    folder = job_folder(spark, "comment-prediction", output_dir, resume)
    corpus = description_corpus_of(spark, tables_dir).select("post_id", "filtered_words", (F.col("comment_count") != 0).alias("has_comments"))
    corpus = M.with_split(corpus, seed).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        bow = require_terms(fit_bag_of_words(corpus))
        train = bow.vectors.where("split = 'train'")
        model = fit_comment_model(train, bow.terms)
        save_model_once(model, os.path.join(folder, "model"))
        probability = vector_to_array("probability")[1].alias("probability")
        found = write_table(model.transform(corpus).select("post_id", "split", "has_comments", probability), folder, "predictions")
    finally:
        corpus.unpersist()
    weights = zip(range(len(bow.terms)), bow.terms, model.stages[-1].coefficients.toArray().tolist())
    share = found.where("split = 'train'").agg(F.avg(F.col("has_comments").cast("double"))).scalar()
    losses = found.where("split = 'test'").agg(
        F.count(F.lit(1)).alias("posts"), F.avg(_log_loss(F.col("probability"))).alias("log_loss"), F.avg(_log_loss(share)).alias("log_loss_of_share")
    )
    write_tables({"term_weights": spark.createDataFrame(list(weights), "term_index int, term string, weight double"), "log_loss": losses}, folder)
    return found

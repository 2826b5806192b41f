"""The comment model against a Newton solution of the same minimum in numpy."""

import os

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from feedlens.operators.features import bag_of_words
from feedlens.plans.prediction import comment_prediction_job, fit_comment_model

TERMS = ["a", "b", "c", "d"]


def labelled(spark, rows):
    words = spark.createDataFrame(rows, "filtered_words array<string>, has_comments boolean")
    return bag_of_words(words, TERMS)


def newton(x, y, penalty):
    a, w = np.c_[np.ones(len(x)), x], np.zeros(x.shape[1] + 1)
    free = np.r_[0, np.full(x.shape[1], 2 * penalty)]
    for _ in range(50):
        p = 1 / (1 + np.exp(y * (a @ w)))
        step = -(a.T @ (y * p)) / len(x) + free * w
        w -= np.linalg.solve((a.T * (p * (1 - p))) @ a / len(x) + np.diag(free), step)
    return 1 / (1 + np.exp(-a @ w))


def test_predictions_are_those_of_the_minimum(spark):
    rng = np.random.default_rng(4)
    counts = rng.integers(0, 4, (80, 4))
    counts[:, 2] += 1  # never absent
    counts[:, 3] = 2  # the same in every post
    y = np.where(rng.random(80) < 1 / (1 + np.exp(1 - counts[:, 0])), 1, -1)
    rows = [([t for t, n in zip(TERMS, c) for _ in range(n)], bool(v > 0)) for c, v in zip(counts.tolist(), y)]
    data = labelled(spark, rows)
    found = [r.probability[1] for r in fit_comment_model(data, TERMS).transform(data.select("filtered_words")).collect()]
    low, size = counts.min(axis=0), np.ptp(counts, axis=0)
    scaled = np.where(size > 0, (counts - low) / np.maximum(size, 1), 0.5)
    np.testing.assert_allclose(found, newton(scaled, y, 0.005), rtol=1e-5)
    assert abs(np.mean(found) - (y > 0).mean()) < 1e-6


@pytest.mark.parametrize("answer", [True, False])
def test_posts_that_all_agree(spark, answer):
    data = labelled(spark, [(["a"], answer), (["b", "b"], answer), ([], answer)])
    found = fit_comment_model(data, TERMS).transform(data.select("filtered_words")).collect()
    assert {r.probability[1] for r in found} == {float(answer)}


def test_nothing_to_learn_from(spark):
    with pytest.raises(ValueError, match="training split is empty"):
        fit_comment_model(labelled(spark, []), TERMS)


def test_job_saves_a_model_that_scores_later_posts(spark, data_root, scratch):
    found = comment_prediction_job(spark, os.path.join(data_root, "sf0.001"), output_dir=scratch)
    (run,) = [os.path.join(scratch, name) for name in os.listdir(scratch)]
    model = PipelineModel.load(os.path.join(run, "model"))
    assert 0 < model.transform(spark.createDataFrame([(["new", "words"],)], "filtered_words array<string>")).first().probability[1] < 1
    loss = spark.read.parquet(os.path.join(run, "log_loss")).first()
    assert loss.posts == found.where("split = 'test'").count() and loss.log_loss > 0 and loss.log_loss_of_share > 0
    assert spark.read.parquet(os.path.join(run, "term_weights")).count() == len(model.stages[0].vocabulary)

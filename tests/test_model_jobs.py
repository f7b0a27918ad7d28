"""Model jobs on the smallest tables: rows, floors and agreement."""

import pytest
from pyspark.sql import functions as F

from basketcast.operators import models
from basketcast.operators.metrics import model_summary
from basketcast.operators.panel import KEYS
from basketcast.plans import model_jobs, operations
from basketcast.plans.base import dense_panel_of, tables

PAIR = ["customer_id", "product_id"]


@pytest.fixture(scope="module")
def valid(spark, small_dir):
    rows = dense_panel_of(tables(spark, small_dir)).split_rows("valid").select(*KEYS, "target")
    return {tuple(r) for r in rows.collect()}


def f1(scored):
    return model_summary(scored, "m").first()["f1_1"]


@pytest.fixture(scope="module")
def coin(spark, small_dir, valid):
    scored = model_jobs.uniform_baseline(spark, small_dir)
    assert {tuple(r)[:4] for r in scored.collect()} == valid
    return f1(scored)


def test_tree_has_one_answer_per_pair_and_agrees_with_the_pair_rates(spark, small_dir, valid, coin):
    scored = model_jobs.tree_model(spark, small_dir)
    assert {tuple(r)[:4] for r in scored.collect()} == valid and scored.count() == len(valid)
    answers = scored.groupBy(*PAIR).agg(F.min("prediction").alias("low"), F.max("prediction").alias("high"))
    assert answers.where("low <> high").count() == 0
    rates = operations.pair_rate_model(spark, small_dir).select(*PAIR, "prediction")
    # An unpruned tree tells every pair apart.
    both = answers.join(rates, PAIR, "left").fillna(0, ["prediction"])
    assert both.where("prediction <> low").count() == 0
    assert f1(scored) > coin


def test_saved_tree_scores_alike(spark, small_dir, scratch, valid):
    both = model_jobs.model_roundtrip(spark, small_dir, f"{scratch}/model")
    assert {tuple(r)[:3] for r in both.collect()} == {row[:3] for row in valid}
    assert both.count() == len(valid) and both.where("prediction_saved <> prediction_loaded").count() == 0


@pytest.mark.parametrize("job", [model_jobs.logistic_model, model_jobs.boosted_model])
def test_study_models_beat_the_coin(spark, small_dir, valid, coin, job, monkeypatch):
    monkeypatch.setattr(model_jobs, "MAX_TRAINING_ROWS", 20_000)
    few_trees = models.boosted().setMaxIter(10)
    monkeypatch.setattr(models, "boosted", lambda: few_trees)
    scored = job(spark, small_dir)
    assert {tuple(r)[:4] for r in scored.collect()} == valid
    assert scored.where("probability not between 0 and 1").count() == 0
    assert f1(scored) > coin

"""Learners on a planted signal: customers of type t buy products of segment
t, except for a seeded 5 % of flipped rows."""

import pytest
from pyspark.sql import functions as F

from basketcast.operators import metrics, models


def planted(spark, interaction=True):
    customers = spark.range(60).select(F.col("id").alias("customer_id"),
                                       (F.col("id") % 3).alias("ctype"))
    products = spark.range(12).select(F.col("id").alias("product_id"),
                                      (F.col("id") % 3).alias("seg"))
    weeks = spark.range(30).select(F.date_add(F.lit("2024-01-01").cast("date"),
                                              (F.col("id") * 7).cast("int")).alias("week_start"))
    rows = customers.crossJoin(products).crossJoin(weeks)
    bought = (F.col("ctype") == F.col("seg")) if interaction else (F.col("seg") == 0)
    flip = F.pmod(F.xxhash64("customer_id", "product_id", "week_start"), F.lit(20)) == 0
    return rows.select(
        "customer_id", "product_id", "week_start",
        F.concat(F.lit("type"), F.col("ctype").cast("string")).alias("customer_type"),
        F.concat(F.lit("seg"), F.col("seg").cast("string")).alias("segment"),
        F.when(flip, ~bought).otherwise(bought).cast("int").alias("target"))


def split(rows):
    first = F.lit("2024-01-01").cast("date")
    train = rows.filter(F.col("week_start") < F.date_add(first, 18 * 7))
    valid = rows.filter((F.col("week_start") >= F.date_add(first, 18 * 7))
                        & (F.col("week_start") < F.date_add(first, 24 * 7)))
    return train, valid


def f1_of(scored):
    return metrics.model_summary(scored, "m").collect()[0]["f1_1"]


def test_uniform_baseline_is_a_fair_coin(spark):
    _, valid = split(planted(spark))
    scored = models.uniform_baseline(valid)
    r = scored.agg(F.count("*").alias("n"), F.sum("prediction").alias("ones"),
                   F.sum("target").alias("pos"),
                   F.count_if((F.col("target") == 1) & (F.col("prediction") == 1)).alias("tp")
                   ).collect()[0]
    assert abs(r["ones"] / r["n"] - 0.5) <= 4 / r["n"] ** 0.5
    assert abs(r["tp"] / r["pos"] - 0.5) <= 4 / r["pos"] ** 0.5
    again = models.uniform_baseline(valid.repartition(5))
    assert (scored.join(again.withColumnRenamed("prediction", "p2"),
                        ["customer_id", "product_id", "week_start"])
            .filter("prediction <> p2").count() == 0)


def test_class_weights_balanced(spark):
    df = spark.createDataFrame([(0,)] * 6 + [(1,)] * 2, "target int")
    w = {r["target"]: r["weight"] for r in
         models.with_weights(df, models.class_counts(df)).distinct().collect()}
    assert w == {0: pytest.approx(8 / 12), 1: pytest.approx(2.0)}
    r = {r["target"]: r["weight"] for r in
         models.with_weights(df, models.class_counts(df), "ratio").distinct().collect()}
    assert r == {0: 1.0, 1: 3.0}


def test_permute_column_is_a_permutation(spark):
    from basketcast.operators.importance import permute_column
    rows = spark.range(500).select(F.col("id").alias("k"), (F.col("id") * 7 % 13).alias("v"),
                                   (F.col("id") % 3).alias("w"))
    out = permute_column(rows, "v", ["k"], seed=5, buckets=4)
    got = out.orderBy("k").collect()
    assert [r["k"] for r in got] == list(range(500))
    assert [r["w"] for r in got] == [k % 3 for k in range(500)]
    assert sorted(r["v"] for r in got) == sorted(k * 7 % 13 for k in range(500))
    moved = sum(1 for r in got if r["v"] != r["k"] * 7 % 13)
    assert moved > 300
    again = permute_column(rows.repartition(7), "v", ["k"], seed=5, buckets=4).orderBy("k")
    assert [r["v"] for r in again.collect()] == [r["v"] for r in got]


def test_feature_matrix_is_fitted_on_the_whole_training_split(spark, small_dir, monkeypatch):
    from basketcast.plans import model_jobs
    monkeypatch.setattr(model_jobs, "MAX_TRAINING_ROWS", 20)
    got = model_jobs.feature_matrix(spark, small_dir)
    # Every split holds all customers and products, and so all categories.
    with model_jobs.panel_splits(spark, small_dir) as s:
        known = s.enriched("valid").agg(*[F.count_distinct(c) for c in models.TEXT]).first()
    assert sum(c.startswith("cat__") for c in got.columns) == sum(known)

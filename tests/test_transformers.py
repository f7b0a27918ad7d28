import pytest

from basketcast.operators import transformers as tf


def frame(spark, values, dtype="double"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"id long, x {dtype}")


def col(df, name="x"):
    return [r[name] for r in df.orderBy("id").collect()]


def test_impute_numeric(spark):
    fit = frame(spark, [1.0, 2.0, 3.0, 10.0, None])
    assert col(tf.impute_numeric(fit, fit, ["x"], "id"))[-1] == 2.5
    assert col(tf.impute_numeric(fit, fit, ["x"], "id", "mean"))[-1] == 4.0


def test_impute_categorical_mode_smallest_on_tie(spark):
    fit = frame(spark, ["b", "a", "b", "a", None], "string")
    assert col(tf.impute_categorical(fit, fit, "x", "id"))[-1] == "a"


def test_scalers(spark):
    fit = frame(spark, [1.0, 2.0, 3.0, 10.0])
    std = col(tf.scale_standard(fit, fit, ["x"], "id"))
    assert std[0] == pytest.approx((1 - 4) / 3.535534, rel=1e-6)
    rows = frame(spark, [10.0, 19.0, None])
    assert col(tf.scale_minmax(fit, rows, ["x"], "id")) == [1.0, 2.0, None]
    robust = col(tf.scale_robust(fit, frame(spark, [5.5]), ["x"], "id"))
    assert robust == [pytest.approx((5.5 - 2.5) / 3)]
    const = frame(spark, [5.0, 5.0, 5.0])
    for scale in (tf.scale_standard, tf.scale_minmax, tf.scale_robust):
        assert col(scale(const, const, ["x"], "id")) == [0.0, 0.0, 0.0]


def test_one_hot(spark):
    fit = frame(spark, ["a", "b"], "string")
    rows = frame(spark, ["a", "z", None], "string")
    out = {(r["id"], r["category"]): r["value"] for r in
           tf.one_hot_long(fit, rows, "x", "id").collect()}
    assert out == {(0, "a"): 1, (0, "b"): 0, (1, "a"): 0, (1, "b"): 0, (2, "a"): 0, (2, "b"): 0}


def test_one_hot_min_frequency(spark):
    fit = frame(spark, ["a"] * 6 + ["b", "c"], "string")
    rows = frame(spark, ["a", "b", "c", "z"], "string")
    out = {(r["id"], r["category"]): r["value"] for r in
           tf.one_hot_long(fit, rows, "x", "id", 0.25).collect()}
    assert out[(0, "a")] == 1 and out[(0, "infrequent")] == 0
    assert out[(1, "infrequent")] == 1 and out[(2, "infrequent")] == 1
    assert out[(3, "a")] == 0 and out[(3, "infrequent")] == 0

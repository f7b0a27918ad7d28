from datetime import date

import pytest
from pyspark.sql import functions as F

from basketcast.operators import metrics
from basketcast.operators.pair_rate import fit_pair_rate
from basketcast.operators.panel import DensePanel, active_panel
from basketcast.operators.transactions import (
    positive_transactions, realised_pairs, realised_purchases, valid_transactions,
)
from tests import handmade


def test_filters(spark):
    h = handmade.history(spark)
    assert valid_transactions(h).count() == 6
    assert positive_transactions(h).count() == 4


def test_active_and_dense_panels(spark):
    h = handmade.history(spark)
    act = active_panel(h, handmade.products(spark))
    assert act.count() == 16
    assert act.filter("target = 1").count() == 3
    dense = DensePanel.from_transactions(h)
    rows = dense.rows()
    assert rows.count() == 12
    assert rows.filter("target = 1").count() == 3


def test_split_and_weights(spark):
    dense = DensePanel.from_transactions(handmade.history(spark))
    t = dense.totals().collect()[0]
    assert t["train_end"] == date(2024, 12, 24)
    assert t["valid_end"] == date(2024, 12, 27)
    counts = {r["split"]: r["rows"] for r in dense.split_counts().collect()}
    assert counts.get("train") == 8 and counts.get("valid", 0) == 0 and counts.get("test") == 4
    # Grid-free counts agree with the materialised panel.
    grid = dense.rows_with_split().groupBy("split").count().collect()
    assert {r["split"]: r["count"] for r in grid} == {"train": 8, "test": 4}


def test_pair_rate_forecast(spark):
    model = fit_pair_rate(handmade.history(spark))
    got = {(r["customer_id"], r["product_id"]): r["probability"]
           for r in model.positives().collect()}
    assert set(got) == {(1, 10), (2, 20)}
    assert all(p == pytest.approx(0.75) for p in got.values())


def test_batch_metrics(spark):
    predicted = spark.createDataFrame([(1, 1, 10), (1, 2, 20)],
                                      "batch_id int, customer_id long, product_id long")
    b = handmade.batch1(spark)
    triples = realised_purchases(b)
    ids = spark.createDataFrame([(1,)], "batch_id int")
    pr = metrics.batch_precision_recall(predicted, triples, ids).collect()[0]
    assert (pr["hits"], pr["precision"], pr["recall"]) == (1, 0.5, pytest.approx(1 / 3))
    bt = metrics.backtest_batches(predicted, triples, ids).collect()[0]
    assert bt["recall_pairs"] == 0.5
    flags = metrics.membership_flags(predicted, realised_pairs(b))
    assert flags.count() == 3
    f1 = metrics.batch_f1(flags, ids).collect()[0]
    assert (f1["tp"], f1["fp"], f1["fn"]) == (1, 1, 1)
    assert f1["f1_1"] == 0.5 and f1["accuracy"] == pytest.approx(1 / 3) and f1["f1_0"] == 0


def test_epoch_millis_and_iso_week(spark):
    b = handmade.batch1(spark)
    first = b.orderBy("order_id").first()
    assert str(first["purchase_date"]) == "2025-01-02 00:00:00"
    from basketcast.functions.dates import iso_monday, iso_week, iso_year, week_start
    r = spark.range(1).select(
        iso_year(F.lit("2024-12-30")).alias("y"), iso_week(F.lit("2024-12-30")).alias("w"),
        week_start(F.lit("2024-12-31")).alias("m"),
        iso_monday(F.lit(2025), F.lit(1)).alias("im")).collect()[0]
    assert (r["y"], r["w"], r["m"], r["im"]) == (2025, 1, date(2024, 12, 30), date(2024, 12, 30))

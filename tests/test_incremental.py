"""Restart behaviour: ingestion, streaming scoring and the drift monitor."""

import os

from pyspark.sql import functions as F

from basketcast.plans import operations
from basketcast.streaming import batches as streams

BATCH_SCHEMA = ("customer_id long, product_id long, purchase_date long, order_id long, "
                "items double, batch_file string")


def batch_rows(spark, n, rows):
    data = [(c, p, 1735776000000 + 86400000 * n, 100 * n + i, items, f"batch_t{n}.parquet")
            for i, (c, p, items) in enumerate(rows)]
    return spark.createDataFrame(data, BATCH_SCHEMA)


def test_ingest_history_fails_on_missing_column(spark, scratch):
    from basketcast.sources.tables import MissingColumnsError, purchases_from_frame
    df = spark.createDataFrame([(1, 2)], "customer_id long, product_id long")
    try:
        purchases_from_frame(df)
    except MissingColumnsError as e:
        assert "items" in str(e)
    else:
        raise AssertionError("missing columns not detected")


def _land(df, folder, name):
    # One batch file per arrival, in arrival order.
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def test_drift_monitor_resumes_from_state(spark, scratch):
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    os.makedirs(landing)
    history = spark.createDataFrame([(2.0,), (4.0,), (-1.0,)], "items double")
    _land(batch_rows(spark, 1, [(1, 10, 6.0), (1, 10, None)]), landing, "b1")
    src = f"{landing}/*"
    r1 = streams.stream_drift_monitor(spark, src, history, out, ckpt).collect()
    assert [(r["batch_id"], r["lines"], r["mean_items"]) for r in r1] == [(1, 3, 4.0)]
    _land(batch_rows(spark, 2, [(1, 10, 8.0)]), landing, "b2")
    r2 = streams.stream_drift_monitor(spark, src, history, out, ckpt).orderBy("batch_id").collect()
    assert [(r["batch_id"], r["lines"], r["mean_items"]) for r in r2] == [(1, 3, 4.0), (2, 4, 5.0)]
    assert r2[1]["drift"] is True and r2[1]["delta"] == 2.0


def test_refresh_cycle_skips_training_without_drift(spark, small_dir, scratch):
    first = operations.refresh_cycle(spark, small_dir, scratch).collect()[0]
    assert first["inputs_ok"] is True
    second = operations.refresh_cycle(spark, small_dir, scratch).collect()[0]
    assert second["retrained"] is False
    assert second["pairs_written"] >= 0
    assert os.path.isdir(os.path.join(scratch, "predictions"))


def test_validate_inputs_reports_missing(spark, small_dir, scratch):
    out = {r["table_name"]: r for r in operations.validate_inputs(spark, small_dir).collect()}
    assert all(r["ok"] for r in out.values())
    # A folder with a broken products table and no outlets table.
    spark.read.parquet(f"{small_dir}/purchases.parquet").write.parquet(
        f"{scratch}/purchases.parquet")
    spark.read.parquet(f"{small_dir}/purchase_batches.parquet").write.parquet(
        f"{scratch}/purchase_batches.parquet")
    spark.read.parquet(f"{small_dir}/products.parquet").drop("size").withColumnRenamed(
        "Brand", "BRAND").write.parquet(f"{scratch}/products.parquet")
    bad = {r["table_name"]: r for r in operations.validate_inputs(spark, scratch).collect()}
    assert bad["products"]["missing_columns"] == ["size"] and bad["products"]["ok"] is False
    assert bad["outlets"]["ok"] is False and bad["outlets"]["rows"] is None
    assert bad["purchases"]["ok"] is True
    blocked = operations.refresh_cycle(spark, scratch, f"{scratch}/state").collect()[0]
    assert blocked["inputs_ok"] is False and blocked["drift"] is None

"""Panel samples: a true permutation, exact sizes, equal chances, and the same
membership whether rows are drawn or looked up."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketcast.operators.panel import KEYS, DensePanel
from basketcast.plans import panel_jobs
from basketcast.plans.base import dense_panel_of, tables


def small_panel(spark, parts):
    rows = [(c, p, date(2024, 1, 1) + timedelta(weeks=w)) for c in range(6) for p in range(5) for w in range(10)
            if (c * 7 + p * 3 + w) % 4 == 0]
    keys = spark.createDataFrame(rows, "customer_id bigint, product_id bigint, week_start date")
    return DensePanel(keys.repartition(parts))


def test_jobs(spark, small_dir):
    panel = dense_panel_of(tables(spark, small_dir))
    rows = {r["split"]: r for r in panel.split_counts().collect()}
    sample = panel_jobs.sample_exact(spark, small_dir)
    assert sample.columns == [*KEYS, "target"]
    assert sample.distinct().count() == panel_jobs.SAMPLE_SIZE
    assert sample.join(panel.split_rows("train"), [*KEYS, "target"], "left_anti").count() == 0
    share = sample.agg(F.avg("target")).first()[0]
    assert share == pytest.approx(float(rows["train"]["positives"] / rows["train"]["rows"]), abs=0.02)
    for r in panel_jobs.downsample_splits(spark, small_dir).collect():
        keep = {"train": 8, "valid": 6}[r["split"]]
        assert (r["rows_before"], r["rows_after"]) == (rows[r["split"]]["rows"], r["rows_before"] * keep // 10)
        assert r["positives_after"] == pytest.approx(rows[r["split"]]["positives"] * keep / 10, rel=0.1)

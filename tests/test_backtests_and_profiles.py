import pytest
from pyspark.sql import functions as F

from basketcast.operators.pair_rate import fit_pair_rate
from basketcast.operators.transactions import append_batches, realised_pairs
from basketcast.plans import activity_jobs, operations, panel_jobs, profile_jobs
from basketcast.plans.base import tables
from tests.oracle import duck


def test_rolling_backtest_matches_fold_by_fold_fits(spark, small_dir):
    """The one-plan back-test against refitting the model for every batch."""
    got = {r["batch_id"]: r for r in operations.rolling_forecast_backtest(spark, small_dir).collect()}
    t = tables(spark, small_dir)
    numbers = sorted(r["batch_id"] for r in t.batches.select("batch_id").distinct().collect())
    assert sorted(got) == numbers
    for n in numbers[:4]:
        known = append_batches(t.purchases, t.batches.filter(F.col("batch_id") < n))
        predicted = fit_pair_rate(known).positives().select("customer_id", "product_id")
        realised = (realised_pairs(t.batches).filter(F.col("batch_id") == n)
                    .select("customer_id", "product_id"))
        hits = predicted.join(realised, ["customer_id", "product_id"], "left_semi").count()
        p, r = predicted.count(), realised.count()
        row = got[n]
        assert (row["predicted"], row["realised"], row["hits"]) == (p, r, hits)
        assert row["f1"] == pytest.approx(2 * hits / (p + r) if p + r else 0.0)


def test_table_profile_roles_and_counts(spark, small_dir):
    out = {(r["table_name"], r["column_name"]): r for r in
           profile_jobs.table_profile(spark, small_dir).collect()}
    assert out[("purchases", "items")]["role"] == "excluded"
    assert out[("purchases", "customer_id")]["role"] == "numeric"
    assert out[("outlets", "customer_type")]["role"] == "categorical"
    assert out[("purchase_batches", "batch_file")]["role"] == "categorical"
    con = duck(small_dir)
    n = con.sql("select count(*) from purchases").fetchall()[0][0]
    assert out[("purchases", "order_id")]["rows"] == n


def test_null_counts_count_nan(spark, data_root):
    odd = f"{data_root}/odd"
    out = {(r["table_name"], r["column_name"]): r["nulls"] for r in
           profile_jobs.null_counts(spark, odd).collect()}
    con = duck(odd)
    x = con.sql("select count(*) filter (where X is null or isnan(X)) from outlets").fetchall()[0][0]
    items = con.sql("select count(*) filter (where items is null or isnan(items)) "
                    "from purchases").fetchall()[0][0]
    assert out[("outlets", "X")] == x and out[("purchases", "items")] == items


def test_approximate_sizes_within_error(spark, data_root):
    d = f"{data_root}/sf0.01"
    approx = profile_jobs.approx_panel_summary(spark, d).collect()[0]
    exact = panel_jobs.panel_summary(spark, d).collect()[0]
    for k in ("customers", "products", "weeks"):
        assert abs(approx[k] - exact[k]) <= 0.05 * exact[k]
    assert abs(approx["rows"] - exact["rows"]) <= 0.16 * exact["rows"]
    q = {r["q"]: r for r in profile_jobs.approx_scaler_quantiles(spark, d).collect()}
    vals = sorted(r[0] for r in duck(d).sql(
        "select items from (select items from purchases union all "
        "select items from purchase_batches) where items > 0 and not isnan(items)").fetchall())
    n = len(vals)
    for p in (0.25, 0.5, 0.75):
        v = q[p]["value"]
        lo = sum(1 for x in vals if x < v) + 1
        hi = sum(1 for x in vals if x <= v)
        assert lo - 0.001 * n <= p * n <= hi + 0.001 * n
    assert q[0.5]["iqr"] == pytest.approx(q[0.75]["value"] - q[0.25]["value"])


def test_downsample_sizes(spark, small_dir):
    out = {r["split"]: r for r in panel_jobs.downsample_splits(spark, small_dir).collect()}
    for split, keep in (("train", 0.8), ("valid", 0.6)):
        r = out[split]
        assert r["rows_after"] == int(r["rows_before"] * keep)
        assert 0 <= r["positives_after"] <= r["rows_after"]


def test_sample_exact_is_training_rows(spark, small_dir):
    s = panel_jobs.sample_exact(spark, small_dir)
    assert s.count() == panel_jobs.SAMPLE_SIZE
    assert s.select("customer_id", "product_id", "week_start").distinct().count() == s.count()
    cut = panel_jobs.dense_panel_of(tables(spark, small_dir)).totals().collect()[0]["train_end"]
    assert s.filter(F.col("week_start") > F.lit(cut)).count() == 0


def test_customer_activity_reads_each_line_once_per_count(spark, small_dir, capsys):
    activity = activity_jobs.customer_activity(spark, small_dir)
    capsys.readouterr()
    activity.explain()
    # Several distinct counts in one aggregate would copy every line for each of them.
    assert "Aggregate" in (plan := capsys.readouterr().out) and "Expand" not in plan

"""Plan shape: no Python UDFs, pushed-down scans, no grid in grid-free jobs."""

import pytest

from basketcast.plans import evaluation_jobs, model_jobs, operations, panel_jobs


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    operations.pair_rate_model, panel_jobs.dense_panel,
    evaluation_jobs.backtest_batches, panel_jobs.class_weights,
])
def test_no_python_udf(spark, small_dir, job):
    text = plan_text(job(spark, small_dir))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_grid_free_jobs_do_not_cross_the_panel(spark, small_dir):
    for job in (panel_jobs.class_balance, panel_jobs.temporal_split, operations.pair_rate_model):
        text = plan_text(job(spark, small_dir))
        # Only one-row totals are cross-joined; there is no cartesian product.
        assert "CartesianProduct" not in text


def test_dense_grid_broadcasts_the_small_side(spark, small_dir):
    text = plan_text(panel_jobs.dense_panel(spark, small_dir))
    assert "BroadcastNestedLoopJoin" in text and "CartesianProduct" not in text


@pytest.mark.parametrize("job", [panel_jobs.active_panel, panel_jobs.dense_panel])
def test_panel_rows_are_never_shuffled_or_joined(spark, small_dir, job):
    text = plan_text(job(spark, small_dir))
    after_crossing = text[:text.index("BroadcastNestedLoopJoin")]
    assert "Exchange" not in after_crossing and "HashJoin" not in after_crossing and "MergeJoin" not in after_crossing


def test_features_are_built_as_they_are_read(spark, small_dir):
    text = plan_text(model_jobs.feature_matrix(spark, small_dir))
    assert "BroadcastNestedLoopJoin" in text and "InMemoryTableScan" not in text

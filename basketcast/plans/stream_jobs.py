"""Streaming jobs over the batch table of a data folder.

Batches that are new in the batch table land one by one, in number order, in
the job's state folder, and the stream processes each as it lands.  Rerunning a
job on the same state folder therefore handles only batches that came since,
and it reads the history only once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from basketcast.operators.pair_rate import fit_pair_rate
from basketcast.plans.base import BATCHES_SQL, HISTORY_SQL, pair_rate_sql, tables
from basketcast.session import path_exists, work_dir
from basketcast.streaming import batches


def _batch_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored rows of all batches, one file or a folder of part files."""
    return spark.read.schema(batches.BATCH_FILE_SCHEMA).parquet(f"{data_dir}/purchase_batches.parquet")


def _run_per_batch(spark: SparkSession, data_dir: str, root: str,
                   run: Callable[[], DataFrame]) -> DataFrame | None:
    """Run the stream after each landing; without a new batch, once for what an
    interrupted run may have left.  None if no batch ever landed."""
    result = None
    for _ in batches.land_batches(spark, _batch_table(spark, data_dir), f"{root}/landing"):
        result = run()
    if result is None and path_exists(spark, f"{root}/landing"):
        result = run()
    return result


def stream_score_batches(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Score each arriving batch once with the model fitted on history alone."""
    root = state_dir or work_dir(spark, "stream-score")
    predicted = batches.stored_once(
        spark, lambda: fit_pair_rate(tables(spark, data_dir).purchases).positives(), f"{root}/model")
    result = _run_per_batch(spark, data_dir, root, lambda: batches.stream_score_batches(
        spark, f"{root}/landing", predicted, f"{root}/out", f"{root}/checkpoint"))
    return batches.scored_pairs(spark, f"{root}/out") if result is None else result


STREAM_SCORE_BATCHES_SQL = f"""
with b as ({BATCHES_SQL}), m as ({pair_rate_sql(f"({HISTORY_SQL})")})
select distinct b.batch_id, b.customer_id, b.product_id
from b join m on m.customer_id = b.customer_id and m.product_id = b.product_id
where m.prediction = 1"""


def stream_drift_monitor(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Running mean quantity per arriving batch against the history baseline."""
    root = state_dir or work_dir(spark, "stream-drift")
    history = tables(spark, data_dir).purchases
    result = _run_per_batch(spark, data_dir, root, lambda: batches.stream_drift_monitor(
        spark, f"{root}/landing", history, f"{root}/out", f"{root}/checkpoint"))
    if result is None:
        return spark.createDataFrame(
            [], "batch_id int, lines bigint, mean_items double, delta double, drift boolean")
    return result


STREAM_DRIFT_MONITOR_SQL = f"""
with h as (select count(*) as hl, sum(items) as ht from ({HISTORY_SQL}) where items > 0),
p as (select batch_id, count(*) filter (where items > 0) as l,
             coalesce(sum(items) filter (where items > 0), 0) as s
      from ({BATCHES_SQL}) group by batch_id),
c as (select batch_id, sum(l) over (order by batch_id) as cl, sum(s) over (order by batch_id) as cs
      from p)
select batch_id, hl + cl as lines, (coalesce(ht, 0) + cs) / (hl + cl) as mean_items,
       abs((coalesce(ht, 0) + cs) / (hl + cl) - ht / hl) as delta,
       coalesce(abs((coalesce(ht, 0) + cs) / (hl + cl) - ht / hl) > 0.1, false) as drift
from c, h"""

"""The live season, batch by batch: judge the forecast in use, check drift, and
retrain only on drift.

Everything a later batch needs lies in one state folder:

* ``batches`` and ``landed``: the batch table, one folder per file, and its log;
* ``steps/<run>``: per finished step the weekly keys of its lines, the pairs it
  predicted as a CSV and, when it renewed the model, the fitted pairs;
* ``log``: one record per finished step, written last.

A step that stopped before its record is done again in a folder of its own, and a
recorded one is never repeated.  A refit reads the stored weekly keys, not the
order lines, and a step reads the lines of its own batch only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from basketcast.functions.text import batch_number
from basketcast.operators.drift import DRIFT_THRESHOLD
from basketcast.operators.pair_rate import PAIR_KEYS, PairRateModel, fit_pair_rate_panel
from basketcast.operators.panel import KEYS, DensePanel, with_week
from basketcast.operators.transactions import positive_transactions
from basketcast.plans.base import ALL_LINES_SQL, BATCHES_SQL, tables
from basketcast.plans.operations import run_dir
from basketcast.session import materialize, path_exists, work_dir
from basketcast.sources import files
from basketcast.sources.tables import REQUIRED_COLUMNS, MissingColumnsError, resolve_columns

RESULT = ["batch_id", "model_batch", "predicted", "realised", "hits", "f1", "first_f1", "delta", "drift"]
# batch_id is null for the history; items and lines add up the positive lines of
# the step, baseline, model_batch and model are those in force after it.
LOG_SCHEMA = ("batch_id int, judged_batch int, predicted bigint, realised bigint, hits bigint, f1 double, "
              "first_f1 double, delta double, drift boolean, items double, lines bigint, "
              "baseline double, model_batch int, model string, folder string")


def read_log(spark: SparkSession, state_dir: str) -> list[Row]:
    """Records of all finished steps: the history, then the batches by number."""
    if not path_exists(spark, f"{state_dir}/log"):
        return []
    log = spark.read.schema(LOG_SCHEMA).parquet(f"{state_dir}/log")
    return log.orderBy(F.asc_nulls_first("batch_id")).collect()


def _record(spark: SparkSession, state_dir: str, **values) -> Row:
    row = spark.createDataFrame([values], LOG_SCHEMA)
    row.write.mode("append").parquet(f"{state_dir}/log")
    return row.first()


def _store_lines(lines: DataFrame, folder: str) -> Row:
    """Writes the weekly keys of a step's positive lines, each with its items and number of
    lines; the totals of both.  The lines themselves are read once."""
    weekly = with_week(positive_transactions(lines)).groupBy(*KEYS).agg(
        F.sum("items").alias("items"), F.count(F.lit(1)).alias("lines"))
    weekly.write.parquet(f"{folder}/keys")
    stored = lines.sparkSession.read.schema(weekly.schema).parquet(f"{folder}/keys")
    return stored.agg(F.sum("items").alias("items"), F.coalesce(F.sum("lines"), F.lit(0)).alias("lines")).first()


def _fit(spark: SparkSession, folders: list[str], path: str) -> None:
    """The pair-rate rule of all lines whose weekly keys lie in ``folders``."""
    keys = spark.read.parquet(*[f"{folder}/keys" for folder in folders]).select(*KEYS).distinct()
    fit_pair_rate_panel(DensePanel(materialize(keys))).save(path)


def _mean(steps: list) -> float | None:
    """Mean items of the positive lines of several steps."""
    lines = sum(s["lines"] for s in steps)
    return sum(s["items"] or 0.0 for s in steps) / lines if lines else None


def _f1(hits: int, predicted: int, realised: int) -> float:
    return 2 * hits / (predicted + realised) if predicted + realised else 0.0


def _check_batch(rows: DataFrame, number: int) -> None:
    """Fails when a batch lacks a required column, or any value in an id or date."""
    resolve_columns(rows, REQUIRED_COLUMNS["purchase_batches"], f"batch {number}")
    filled = [c for c in REQUIRED_COLUMNS["purchase_batches"] if c != "items"]
    found = rows.agg(*[F.count(c).alias(c) for c in filled]).first()
    empty = [c for c in filled if not found[c]]
    if empty:
        raise MissingColumnsError(f"batch {number} has no values in: {', '.join(empty)}")


def start_season(spark: SparkSession, history: DataFrame, state_dir: str) -> Row:
    """The first model and baseline, from the history alone."""
    folder = run_dir(spark, f"{state_dir}/steps", "season")
    totals = _store_lines(history, folder)
    _fit(spark, [folder], f"{folder}/model")
    return _record(spark, state_dir, model_batch=0, items=totals["items"], lines=totals["lines"],
                   baseline=_mean([totals]), model=f"{folder}/model", folder=folder)


def replay_batch(spark: SparkSession, number: int, rows: DataFrame, log: list[Row], state_dir: str) -> Row:
    """One step of the season: ``rows`` are the lines of batch ``number``, ``log``
    the records of all steps before it."""
    _check_batch(rows, number)
    first, last = log[0], log[-1]
    folder = run_dir(spark, f"{state_dir}/steps", "season")
    totals = _store_lines(rows, folder)

    predicted = PairRateModel.load(spark, last["model"]).positives().select(*PAIR_KEYS)
    first_predicted = PairRateModel.load(spark, first["model"]).positives().select(*PAIR_KEYS)
    files.write_pairs_csv(predicted, folder, number)
    realised = spark.read.parquet(f"{folder}/keys").select(*PAIR_KEYS).distinct()
    judged = (realised.join(predicted.withColumn("hit", F.lit(1)), PAIR_KEYS, "left")
              .join(first_predicted.withColumn("first_hit", F.lit(1)), PAIR_KEYS, "left")
              .agg(F.count("*").alias("n"), F.count("hit").alias("hits"), F.count("first_hit").alias("first_hits"))
              .first())
    n_predicted, n = predicted.count(), judged["n"]

    mean, baseline = _mean([totals]), last["baseline"]
    delta = None if mean is None or baseline is None else abs(mean - baseline)
    drift = mean is not None and (delta is None or delta > DRIFT_THRESHOLD)
    in_force = dict(baseline=baseline, model_batch=last["model_batch"], model=last["model"])
    if drift:
        _fit(spark, [*(step["folder"] for step in log), folder], f"{folder}/model")
        in_force = dict(baseline=_mean([*log, totals]), model_batch=number, model=f"{folder}/model")
    return _record(
        spark, state_dir, batch_id=number, judged_batch=last["model_batch"], predicted=n_predicted, realised=n,
        hits=judged["hits"], f1=_f1(judged["hits"], n_predicted, n),
        first_f1=_f1(judged["first_hits"], first_predicted.count(), n), delta=delta, drift=drift,
        items=totals["items"], lines=totals["lines"], folder=folder, **in_force)


def replay_season(spark: SparkSession, history: DataFrame, batches: DataFrame, state_dir: str) -> DataFrame:
    """Every batch of ``batches`` that the state folder has not seen, in order of
    number; one row for each batch of the season so far."""
    table, landed = f"{state_dir}/batches", f"{state_dir}/landed"
    files.ingest_batch_files(spark, batches, table, landed)
    log = read_log(spark, state_dir) or [start_season(spark, history, state_dir)]
    names = files.loaded_files(spark, landed).select(batch_number("batch_file").alias("n")).distinct()
    done = {step["batch_id"] for step in log}
    for number in sorted(r["n"] for r in names.collect() if r["n"] not in done):
        rows = files.read_batch_table(spark, table, landed).where(batch_number("batch_file") == number)
        log.append(replay_batch(spark, number, rows, log, state_dir))
    return (spark.createDataFrame(log, LOG_SCHEMA).where("batch_id is not null")
            .drop("model_batch").withColumnRenamed("judged_batch", "model_batch").select(*RESULT))


def production_replay(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """The season of a data folder; with the state folder of an earlier run, only
    batches that are new since then."""
    t = tables(spark, data_dir)
    return replay_season(spark, t.purchases, t.batches, state_dir or work_dir(spark, "season"))


# Every batch could have renewed the model, so all candidates are fitted (fold
# -2147483648 is the history); the recursion then picks the one in force.
PRODUCTION_REPLAY_SQL = f"""
with recursive lines as (
  select customer_id, product_id, date_trunc('week', purchase_date)::date as w, items,
         coalesce(batch_id, -2147483648) as kf
  from {ALL_LINES_SQL} where items > 0),
steps as (select b, row_number() over (order by b) as i from (
  select distinct batch_id as b from ({BATCHES_SQL}))),
folds as (select -2147483648 as fold union all select b from steps),
fk as (select distinct f.fold, l.customer_id, l.product_id, l.w from lines l, folds f where l.kf <= f.fold),
tot as (select fold, count(distinct customer_id) as c, count(distinct product_id) as q,
               min(w) + cast(floor((max(w) - min(w)) * 0.6) as integer) as te from fk group by fold),
tr as (select fk.* from fk join tot using (fold) where w <= te),
tw as (select fold, count(distinct w) as t, count(*) as p from tr group by fold),
pred as (select fold, customer_id, product_id
         from (select fold, customer_id, product_id, count(*) as pos from tr group by all)
         join tw using (fold) join tot using (fold)
         where pos::hugeint * (c * q * t - p) > (t - pos)::hugeint * p),
means as (select f.fold, avg(l.items) as mean from folds f join lines l on l.kf <= f.fold group by f.fold),
own as (select kf as b, avg(items) as mean from lines group by kf),
season as (
  select 0::bigint as i, null::integer as b, -2147483648 as judged, -2147483648 as model,
         (select mean from means where fold = -2147483648) as baseline, null::double as delta, false as drift
  union all
  select s.i, s.b, r.model, case when abs(o.mean - r.baseline) > 0.1 then s.b else r.model end,
         case when abs(o.mean - r.baseline) > 0.1 then m.mean else r.baseline end,
         abs(o.mean - r.baseline), coalesce(abs(o.mean - r.baseline) > 0.1, false)
  from season r join steps s on s.i = r.i + 1 left join own o on o.b = s.b join means m on m.fold = s.b),
rl as (select distinct kf as b, customer_id, product_id from lines),
n_pred as (select fold, count(*) as n from pred group by fold),
n_real as (select b, count(*) as n from rl group by b),
n_hits as (select fold, b, count(*) as n from pred join rl using (customer_id, product_id) group by all),
z as (select s.*, coalesce(p.n, 0) as predicted, coalesce(r.n, 0) as realised, coalesce(h.n, 0) as hits,
             coalesce(p0.n, 0) as predicted0, coalesce(h0.n, 0) as hits0
      from season s left join n_pred p on p.fold = s.judged left join n_real r on r.b = s.b
      left join n_hits h on h.fold = s.judged and h.b = s.b
      left join n_pred p0 on p0.fold = -2147483648
      left join n_hits h0 on h0.fold = -2147483648 and h0.b = s.b
      where s.i > 0)
select b as batch_id, case when judged = -2147483648 then 0 else judged end as model_batch,
       predicted, realised, hits,
       case when predicted + realised = 0 then 0 else 2 * hits / (predicted + realised) end as f1,
       case when predicted0 + realised = 0 then 0 else 2 * hits0 / (predicted0 + realised) end as first_f1,
       delta, drift
from z"""

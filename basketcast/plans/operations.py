"""Daily operations: input checks, ingestion, drift, forecasting, scoring,
retraining decisions and honest back-tests of the forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.functions.dates import week_start
from basketcast.operators import drift as drift_ops, list_backtest
from basketcast.operators.common import bounded_broadcast, ratio
from basketcast.operators.pair_rate import (
    PAIR_KEYS, PairRateModel, fit_pair_rate, fit_pair_rate_panel,
)
from basketcast.operators.panel import DensePanel, split_bounds
from basketcast.operators.transactions import (
    append_batches, clean_items, positive_transactions, realised_pairs,
)
from basketcast.plans.base import (
    BATCHES_SQL, HISTORY_SQL, PAIR_RATE_SQL, POS_KEYS_SQL, all_transactions, pair_rate_sql, tables,
)
from basketcast.session import materialize, path_exists, work_dir
from basketcast.sources import files
from basketcast.sources.tables import REQUIRED_COLUMNS, Tables

TX_OUT = ["customer_id", "product_id", "purchase_date", "order_id", "items"]


# ---------------------------------------------------------------- inputs

def validate_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per input table: rows, absent required columns (matched without case)
    and whether the table is usable for a daily run."""
    t = tables(spark, data_dir)
    parts = []
    for name, required in REQUIRED_COLUMNS.items():
        path = t.path(name)
        if not path_exists(spark, path):
            parts.append(spark.createDataFrame(
                [(name, None, sorted(required), False)],
                "table_name string, rows bigint, missing_columns array<string>, ok boolean"))
            continue
        df = spark.read.parquet(path)
        have = {c.lower() for c in df.columns}
        missing = sorted(c for c in required if c.lower() not in have)
        parts.append(df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows",
            F.array(*[F.lit(c) for c in missing]).cast("array<string>").alias("missing_columns"),
            F.lit(not missing).alias("ok")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def inputs_ok(checks: DataFrame) -> bool:
    return checks.filter(~F.col("ok")).limit(1).count() == 0


def ingest_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read the history with its declared schema (failing on a missing
    column), write it as the clean history table and return that table."""
    out = out_dir or work_dir(spark, "history")
    clean_items(tables(spark, data_dir).purchases).write.parquet(out)
    return spark.read.parquet(out).select(*TX_OUT)


def ingest_batches(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append each batch file once to the batch table; rerunning skips the
    files already recorded in the load log."""
    root = out_dir or work_dir(spark, "batches")
    table, log = f"{root}/table", f"{root}/loaded"
    batches = clean_items(tables(spark, data_dir).batches)
    files.ingest_batch_files(spark, batches, table, log)
    return (files.read_batch_table(spark, table, log, batches.schema)
            .select(*TX_OUT, F.col("batch_id").cast("int")))


VALIDATE_INPUTS_SQL = "\nunion all\n".join(
    f"select '{t}' as table_name, count(*) as rows, []::varchar[] as missing_columns, "
    f"true as ok from {t}" for t in REQUIRED_COLUMNS)

INGEST_HISTORY_SQL = f"""
select customer_id, product_id, purchase_date, order_id, items from ({HISTORY_SQL})"""

INGEST_BATCHES_SQL = f"""
select customer_id, product_id, purchase_date, order_id, items, batch_id from ({BATCHES_SQL})"""


# ---------------------------------------------------------------- drift

def save_drift_baseline(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mean items over positive history lines, stored for later checks."""
    path = out_dir or work_dir(spark, "drift-baseline")
    drift_ops.save_baseline(drift_ops.drift_baseline(tables(spark, data_dir).purchases), path)
    return spark.read.parquet(path)


SAVE_DRIFT_BASELINE_SQL = f"""
select 'items' as column_name, avg(items) as mean from ({HISTORY_SQL}) where items > 0"""


def drift_check(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Compare history plus batches with the training baseline stored in
    ``out_dir``; a folder without one means drift.  Without a folder, the
    history's own baseline is stored first."""
    t = tables(spark, data_dir)
    if out_dir is None:
        out_dir = work_dir(spark, "drift-baseline")
        drift_ops.save_baseline(drift_ops.drift_baseline(t.purchases), out_dir)
    return drift_ops.drift_check(all_transactions(t), drift_ops.load_baseline(spark, out_dir))


DRIFT_CHECK_SQL = f"""
with o as (select avg(items) as old_mean from ({HISTORY_SQL}) where items > 0),
n as (select avg(items) as new_mean from (({HISTORY_SQL}) union all ({BATCHES_SQL})) where items > 0)
select old_mean, new_mean, abs(new_mean - old_mean) as delta,
       case when new_mean is null then false when old_mean is null then true
            else abs(new_mean - old_mean) > 0.1 end as drift
from o, n"""


# ---------------------------------------------------------------- model and scoring

def pair_rate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deployed model's closed form fitted on history plus batches."""
    return fit_pair_rate(all_transactions(tables(spark, data_dir))).pairs


PAIR_RATE_MODEL_SQL = PAIR_RATE_SQL


def latest_batch_number(batches: DataFrame) -> int:
    """Largest batch number, 0 when there are no batches."""
    row = batches.agg(F.max("batch_id").alias("n")).collect()[0]
    return int(row["n"]) if row["n"] is not None else 0


def run_dir(spark: SparkSession, out_dir: str | None, name: str) -> str:
    """A folder for this run alone, so that a rerun never meets older files."""
    return f"{out_dir}/{_version_name()}" if out_dir else work_dir(spark, name)


def forecast_next_week(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Pairs the model expects to buy in the week after the latest data,
    written as the headerless CSV of the latest batch number."""
    t = tables(spark, data_dir)
    tx = all_transactions(t)
    panel = DensePanel.from_transactions(tx)
    model = fit_pair_rate_panel(panel)
    target = panel.keys.agg(F.date_add(F.max("week_start"), 7).alias("week_start"))
    forecast = (model.positives().crossJoin(F.broadcast(target))
                .select(*PAIR_KEYS, "week_start", "probability"))
    files.write_pairs_csv(forecast, run_dir(spark, out_dir, "forecast"),
                          latest_batch_number(t.batches))
    return forecast


FORECAST_NEXT_WEEK_SQL = f"""
select customer_id, product_id, (select max(week_start) + 7 from ({POS_KEYS_SQL})) as week_start,
       probability
from ({PAIR_RATE_SQL}) where prediction = 1"""


def score_batch(batch_rows: DataFrame, model: PairRateModel) -> DataFrame:
    """Distinct pairs of the batch rows, whatever their items, that the model
    predicts 1."""
    pairs = batch_rows.select("batch_id", *PAIR_KEYS).distinct()
    return pairs.join(model.positives().select(*PAIR_KEYS), PAIR_KEYS, "left_semi")


def score_latest_batch(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score every row of the newest batch and write its predicted pairs."""
    t = tables(spark, data_dir)
    model = fit_pair_rate(all_transactions(t))
    n = latest_batch_number(t.batches)
    scored = score_batch(t.batches.filter(F.col("batch_id") == n), model)
    scored = materialize(scored.select("batch_id", *PAIR_KEYS))
    files.write_pairs_csv(scored, run_dir(spark, out_dir, "scored"), n)
    return scored


SCORE_LATEST_BATCH_SQL = f"""
with b as ({BATCHES_SQL}), m as ({PAIR_RATE_SQL})
select distinct b.batch_id, b.customer_id, b.product_id
from b join m on m.customer_id = b.customer_id and m.product_id = b.product_id
where m.prediction = 1 and b.batch_id = (select max(batch_id) from b)"""


# ---------------------------------------------------------------- refresh cycle

def current_version(spark: SparkSession, state_dir: str) -> str | None:
    """Newest model version under the state folder; version names sort by time."""
    root = f"{state_dir}/versions"
    if not path_exists(spark, root):
        return None
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(root)
    names = [st.getPath().getName() for st in path.getFileSystem(conf).listStatus(path)
             if st.isDirectory()]
    done = [n for n in names if path_exists(spark, f"{root}/{n}/_COMMITTED")]
    return f"{root}/{max(done)}" if done else None


def publish_version(spark: SparkSession, tx: DataFrame, state_dir: str) -> str:
    """Fit the pair-rate model and its drift baseline into a new version
    folder, marked complete only after both are written."""
    version = f"{state_dir}/versions/{_version_name()}"
    fit_pair_rate(tx).pairs.write.parquet(f"{version}/model")
    drift_ops.save_baseline(drift_ops.drift_baseline(tx), f"{version}/baseline")
    spark.createDataFrame([(version,)], "version string").write.parquet(f"{version}/_COMMITTED")
    return version


def _version_name() -> str:
    from datetime import datetime, timezone
    import uuid
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:6]}"


def refresh_cycle_run(spark: SparkSession, data_dir: str, state_dir: str) -> DataFrame:
    """One daily cycle against a state folder holding model versions: validate
    inputs, check drift against the current version's baseline, publish a
    new version only on drift, then score the latest batch with whichever
    version is current.  Nothing in the state folder is ever replaced."""
    checks = validate_inputs(spark, data_dir)
    if not inputs_ok(checks):
        return spark.createDataFrame(
            [(False, None, None, None, None, False, None, None)], REFRESH_SCHEMA)
    t = tables(spark, data_dir)
    tx = all_transactions(t)
    current = current_version(spark, state_dir)
    baseline = drift_ops.load_baseline(spark, f"{current}/baseline" if current else None)
    decision = drift_ops.drift_check(tx, baseline).collect()[0]
    drift = bool(decision["drift"])
    if drift or current is None:
        current = publish_version(spark, tx, state_dir)
    model = PairRateModel.load(spark, f"{current}/model")
    n = latest_batch_number(t.batches)
    scored = score_batch(t.batches.filter(F.col("batch_id") == n), model)
    written = files.write_pairs_csv(scored, f"{state_dir}/predictions/{_version_name()}", n)
    pairs_written = files.read_pairs_csv(spark, written).count()
    return spark.createDataFrame(
        [(True, decision["old_mean"], decision["new_mean"], decision["delta"], drift, drift, n,
          pairs_written)], REFRESH_SCHEMA)


REFRESH_SCHEMA = ("inputs_ok boolean, old_mean double, new_mean double, delta double, "
                  "drift boolean, retrained boolean, latest_batch int, pairs_written bigint")


def refresh_cycle(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """A daily cycle starting, on a new state folder, from a model trained on
    the history alone."""
    state = state_dir or work_dir(spark, "refresh")
    if current_version(spark, state) is None and inputs_ok(validate_inputs(spark, data_dir)):
        publish_version(spark, tables(spark, data_dir).purchases, state)
    return refresh_cycle_run(spark, data_dir, state)


REFRESH_CYCLE_SQL = f"""
with o as (select avg(items) as old_mean from ({HISTORY_SQL}) where items > 0),
n as (select avg(items) as new_mean from (({HISTORY_SQL}) union all ({BATCHES_SQL})) where items > 0),
d as (select old_mean, new_mean, abs(new_mean - old_mean) as delta,
             abs(new_mean - old_mean) > 0.1 as drift from o, n),
b as ({BATCHES_SQL}),
l as (select coalesce(max(batch_id), 0) as latest from b),
mh as ({pair_rate_sql(f"({HISTORY_SQL})")}),
ma as ({PAIR_RATE_SQL}),
m as (select customer_id, product_id from mh, d where not d.drift and prediction = 1
      union all
      select customer_id, product_id from ma, d where d.drift and prediction = 1),
w as (select count(*) as n from (select distinct b.customer_id, b.product_id from b, l
      where b.batch_id = l.latest) x join m using (customer_id, product_id))
select true as inputs_ok, old_mean, new_mean, delta, drift, drift as retrained,
       latest as latest_batch, w.n as pairs_written
from d, l, w"""


# ---------------------------------------------------------------- honest back-test

def keys_by_arrival(t: Tables) -> DataFrame:
    """Weekly positive keys of history and batches with ``known_from``, the first
    batch that made them known (a very small number for the history)."""
    lines = positive_transactions(append_batches(t.purchases, t.batches)).withColumn(
        "known_from", F.coalesce(F.col("batch_id"), F.lit(-(2 ** 31)).cast("int")))
    return materialize(
        lines.select(*PAIR_KEYS, week_start("purchase_date").alias("week_start"), "known_from")
        .groupBy(*PAIR_KEYS, "week_start").agg(F.min("known_from").alias("known_from")))


def rolling_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every batch N: the pair-rate model fitted on history plus batches
    below N, against the pairs batch N really bought.

    Each weekly positive key records the first batch that made it known.
    Counts of keys by that batch and week give every fold's totals; each pair
    then tells from its own weeks in which folds it is predicted, so the keys
    are never multiplied by the folds.
    """
    t = tables(spark, data_dir)
    keys = keys_by_arrival(t)
    folds = materialize(t.batches.select(F.col("batch_id").alias("fold")).distinct())
    realised = realised_pairs(t.batches).withColumnRenamed("batch_id", "fold")
    bought = realised.groupBy("fold").agg(F.count(F.lit(1)).alias("realised"))
    predicted = (fold_predictions(keys, fold_totals(keys, folds))
                 .join(realised.withColumn("hit", F.lit(1)), ["fold", *PAIR_KEYS], "left")
                 .groupBy("fold").agg(F.count(F.lit(1)).alias("predicted"), F.count("hit").alias("hits")))
    out = (folds.join(predicted, "fold", "left").join(bought, "fold", "left")
           .fillna(0, ["predicted", "realised", "hits"]))
    h = F.col("hits")
    return out.select(F.col("fold").alias("batch_id"), "predicted", "realised", "hits",
                      ratio(h, F.col("predicted")).alias("precision"),
                      ratio(h, F.col("realised")).alias("recall"),
                      ratio(2 * h, F.col("predicted") + F.col("realised")).alias("f1"))


def fold_totals(keys: DataFrame, folds: DataFrame, train_fraction: float = 0.6) -> DataFrame:
    """Per fold: end of training, training weeks T, positives P and negatives N.

    Only counts by first-known batch (and week) meet the folds."""
    folds = bounded_broadcast(folds)

    def by_fold(counts: DataFrame) -> DataFrame:
        return counts.join(folds, F.col("known_from") < F.col("fold"))

    def known_ids(column: str) -> DataFrame:
        first = keys.groupBy(column).agg(F.min("known_from").alias("known_from"))
        counts = first.groupBy("known_from").agg(F.count(F.lit(1)).alias("n"))
        return by_fold(counts).groupBy("fold").agg(F.sum("n").alias(column))

    cells = by_fold(keys.groupBy("known_from", "week_start").agg(F.count(F.lit(1)).alias("n")))
    train_end, _ = split_bounds(F.min("week_start"), F.max("week_start"), train_fraction)
    ends = cells.groupBy("fold").agg(train_end.alias("train_end"))
    train = (cells.join(ends, "fold").filter(F.col("week_start") <= F.col("train_end"))
             .groupBy("fold", "train_end")
             .agg(F.count_distinct("week_start").alias("T"), F.sum("n").alias("P")))
    grid = F.col("customer_id") * F.col("product_id") * F.col("T")
    return (train.join(known_ids("customer_id"), "fold").join(known_ids("product_id"), "fold")
            .select("fold", "train_end", "T", "P", (grid - F.col("P")).alias("N")))


def fold_predictions(keys: DataFrame, totals: DataFrame) -> DataFrame:
    """(fold, customer, product) of every pair that a fold's model predicts 1."""
    models = totals.agg(F.collect_list(F.struct("*")).alias("models"))
    pairs = keys.groupBy(*PAIR_KEYS).agg(
        F.collect_list(F.struct("known_from", "week_start")).alias("weeks"))
    dec = "decimal(20,0)"

    def buys(m):
        pos = F.size(F.filter("weeks", lambda w: (w["known_from"] < m["fold"])
                              & (w["week_start"] <= m["train_end"])))
        return pos.cast(dec) * m["N"].cast(dec) > (m["T"] - pos).cast(dec) * m["P"].cast(dec)

    chosen = F.transform(F.filter("models", buys), lambda m: m["fold"])
    return pairs.crossJoin(F.broadcast(models)).select(F.explode(chosen).alias("fold"), *PAIR_KEYS)


ROLLING_FORECAST_BACKTEST_SQL = f"""
with pos as (select customer_id, product_id, date_trunc('week', purchase_date)::date as w,
                    coalesce(batch_id, -2147483648) as kf
             from (({HISTORY_SQL}) union all ({BATCHES_SQL})) where items > 0),
keys as (select customer_id, product_id, w, min(kf) as kf from pos group by all),
folds as (select distinct batch_id as fold from ({BATCHES_SQL})),
fk as (select f.fold, k.customer_id, k.product_id, k.w from keys k, folds f where k.kf < f.fold),
tot as (select fold, count(distinct customer_id) as c, count(distinct product_id) as q,
               min(w) + cast(floor((max(w) - min(w)) * 0.6) as integer) as te
        from fk group by fold),
tr as (select fk.* from fk join tot using (fold) where w <= te),
tw as (select fold, count(distinct w) as t, count(*) as p from tr group by fold),
pp as (select fold, customer_id, product_id, count(*) as pos from tr group by all),
pred as (select pp.fold, customer_id, product_id from pp join tw using (fold) join tot using (fold)
         where pos::hugeint * (c * q * t - p) > (t - pos)::hugeint * p),
rl as (select distinct batch_id as fold, customer_id, product_id from ({BATCHES_SQL})
       where items > 0),
h as (select * from pred intersect select * from rl),
pc as (select fold, count(*) as n from pred group by fold),
rc as (select fold, count(*) as n from rl group by fold),
hc as (select fold, count(*) as n from h group by fold),
z as (select f.fold, coalesce(pc.n, 0) as predicted, coalesce(rc.n, 0) as realised,
             coalesce(hc.n, 0) as hits
      from folds f left join pc using (fold) left join rc using (fold) left join hc using (fold))
select fold as batch_id, predicted, realised, hits,
       case when predicted = 0 then 0 else hits / predicted end as precision,
       case when realised = 0 then 0 else hits / realised end as recall,
       case when predicted + realised = 0 then 0 else 2 * hits / (predicted + realised) end as f1
from z"""


def recommendation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every batch: how many of each buyer's top five products were bought, from
    the priority list of the data known before it and from a plain popularity list."""
    t = tables(spark, data_dir)
    keys = keys_by_arrival(t)
    realised = materialize(realised_pairs(t.batches).withColumnRenamed("batch_id", "fold"))
    folds = realised.select("fold").distinct()
    judged = list_backtest.judged_customers(
        keys, realised, fold_totals(keys, folds), list_backtest.popular_products(keys, folds))
    return list_backtest.score_lists(judged).select(
        F.col("fold").alias("batch_id"), "list", "customers", "hits", "precision", "recall", "mrr")


# Every fold's whole lists, ranked over all customers and products.
RECOMMENDATION_BACKTEST_SQL = f"""
with pos as (select customer_id, product_id, date_trunc('week', purchase_date)::date as w,
                    coalesce(batch_id, -2147483648) as kf
             from (({HISTORY_SQL}) union all ({BATCHES_SQL})) where items > 0),
folds as (select distinct kf as fold from pos where kf > -2147483648),
fk as (select distinct fold, customer_id, product_id, w from pos, folds where kf < fold),
tot as (select fold, count(distinct customer_id) as c, count(distinct product_id) as q,
               min(w) + cast(floor((max(w) - min(w)) * 0.6) as integer) as te
        from fk group by fold),
tr as (select fk.* from fk join tot using (fold) where w <= te),
tw as (select fold, count(distinct w) as t, count(*) as p from tr group by fold),
prob as (select fold, customer_id, product_id,
                (n * (c * q * t - p))::double / (n * (c * q * t - p) + (t - n) * p)::double as probability
         from (select fold, customer_id, product_id, count(*) as n from tr group by all)
         join tw using (fold) join tot using (fold)),
cs as (select distinct fold, customer_id from fk),
ps as (select fold, product_id, count(distinct customer_id) as n from fk group by all),
lists as (
  select fold, customer_id, product_id, 'personal' as list,
         row_number() over (partition by fold, customer_id order by coalesce(probability, 0) desc, product_id) as rank
  from cs join ps using (fold) left join prob using (fold, customer_id, product_id)
  union all
  select fold, customer_id, product_id, 'popular',
         row_number() over (partition by fold, customer_id order by n desc, product_id)
  from cs join ps using (fold)),
rl as (select distinct kf as fold, customer_id, product_id from pos semi join folds on kf = fold),
j as (select fold, customer_id, count(*) as bought from rl semi join cs using (fold, customer_id) group by all),
h as (select fold, customer_id, list, count(*) as hits, min(rank) as best
      from lists semi join rl using (fold, customer_id, product_id) where rank <= 5 group by all)
select fold as batch_id, l.list, count(*) as customers, coalesce(sum(hits), 0) as hits,
       coalesce(sum(hits), 0) / (5 * count(*)) as precision, avg(coalesce(hits, 0) / bought) as recall,
       sum(coalesce(60 / best, 0)) / (60 * count(*)) as mrr
from j cross join (values ('personal'), ('popular')) l(list) left join h using (fold, customer_id, list)
group by all"""

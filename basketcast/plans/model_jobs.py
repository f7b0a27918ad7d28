"""Model jobs on the dense weekly panel.

Training rows are the panel's train split with outlet and product attributes
attached; validation rows are its valid split.  Rows that a job reads many times
are persisted, on disk so the learners keep the executor heap, and released at
the end of it; rows read once or twice are built as they are read.  Results are
one row per validation row, or small reports.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.operators import boosted_grid, metrics, models, panel_grid
from basketcast.operators.grid_tree import fit_grid_tree, tree_grids
from basketcast.operators.input_statistics import input_statistics
from basketcast.operators.pair_rate import PAIR_KEYS, fit_pair_rate_on_keys
from basketcast.operators.panel import KEYS, DensePanel
from basketcast.operators.transactions import enrich_dimensions
from basketcast.plans.base import DENSE_GRID_SQL, PAIR_RATE_SQL, TOTALS_SQL, dense_panel_of, tables
from basketcast.session import materialize, work_dir
from basketcast.sources.tables import OUTLET_NUMERIC, OUTLET_TEXT, PRODUCT_NUMERIC, PRODUCT_TEXT, Tables

# Labelled rows that the learners are fitted on; validation always covers all.
MAX_TRAINING_ROWS = 200_000
# Partitions of these rows: learners pass over them hundreds of times.
TRAINING_PARTITIONS = 12


class PanelSplits:
    """Enriched train and valid rows of the dense panel of a data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.tables = tables(spark, data_dir)
        self.panel: DensePanel = dense_panel_of(self.tables)
        self._cached: list[DataFrame] = []

    def enriched(self, split: str, whole: bool = False, keep: bool = True) -> DataFrame:
        """All rows of a split; of the training split at most about
        ``MAX_TRAINING_ROWS``, as a learner's input must stay bounded, unless the
        ``whole`` split is asked for.  ``keep`` persists them for many passes."""
        bounded = split == "train" and not whole
        part = self.panel.split_rows(split, MAX_TRAINING_ROWS if bounded else None)
        if bounded:
            part = part.repartition(TRAINING_PARTITIONS, *KEYS)
        out = enrich_dimensions(part, self.tables.outlets, self.tables.products)
        if not keep:
            return out
        out = out.persist(StorageLevel.DISK_ONLY)
        self._cached.append(out)
        return out

    def release(self) -> None:
        for df in self._cached:
            df.unpersist()
        self._cached.clear()


@contextmanager
def panel_splits(spark: SparkSession, data_dir: str):
    splits = PanelSplits(spark, data_dir)
    try:
        yield splits
    finally:
        splits.release()


def _materialise(df: DataFrame) -> DataFrame:
    """Checkpoint the result so it survives the release of the cached inputs."""
    return materialize(df)


def uniform_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded coin flip per validation row, independent of features."""
    valid = dense_panel_of(tables(spark, data_dir)).split_rows("valid")
    return models.uniform_baseline(valid).select(*KEYS, "target", "prediction")


def logistic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-balanced L2 logistic regression (C = 1) on standardised features, fitted on
    all training rows."""
    t = tables(spark, data_dir)
    train, valid = panel_grid.split_grids(dense_panel_of(t), t.outlets, t.products, "standard")
    return panel_grid.score_logistic(valid, panel_grid.fit_logistic(train))


def boosted_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """100 boosted trees of depth 5, rate 0.1; positives weighted neg / pos.  They are
    fitted on all training rows."""
    t, settings = tables(spark, data_dir), models.boosted()
    train, valid = panel_grid.split_grids(dense_panel_of(t), t.outlets, t.products, "none")
    trees = boosted_grid.fit_boosted(train, settings.getMaxIter(), settings.getMaxDepth(), settings.getStepSize())
    return boosted_grid.score_boosted(valid, trees)


def named_attributes(t: Tables) -> tuple[DataFrame, DataFrame]:
    """Every attribute of the outlets and of the products, named after its table as both
    may have one of the same name."""
    outlets, products = (
        attributes.withColumnsRenamed({c: f"{table}_{c.replace('.', '_')}" for c in attributes.columns if c != key})
        for attributes, table, key in ((t.outlet_attributes, "outlet", "customer_id"),
                                       (t.product_attributes, "product", "product_id")))
    return outlets, products


@contextmanager
def enriched_pairs(spark: SparkSession, data_dir: str):
    """The tables of a data folder, their dense panel and its customer x product pairs,
    with their training weeks and attributes."""
    t = tables(spark, data_dir)
    panel = dense_panel_of(t)
    pairs = enrich_dimensions(panel.pair_counts("train"), *named_attributes(t)).persist(StorageLevel.DISK_ONLY)
    try:
        yield t, panel, pairs
    finally:
        pairs.unpersist()


def tree_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deployed unpruned, class-balanced Gini tree on ids and attributes.  It
    knows no dates, so a pair has one prediction for all weeks."""
    t = tables(spark, data_dir)
    outlets, products = named_attributes(t)
    fields = [f for side in (outlets, products) for f in side.schema]
    grids = tree_grids(dense_panel_of(t), outlets, products, models.typed_prep(fields))
    return fit_grid_tree(grids).score(grids.valid).select(*KEYS, "target", "prediction")


def model_roundtrip(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fit the deployed tree, save it, reload it from storage and score the
    validation rows with both; the two predictions must agree."""
    path = model_dir or work_dir(spark, "tree-model")
    with enriched_pairs(spark, data_dir) as (_, panel, pairs):
        fitted = models.fit_pair_tree(pairs)
        fitted.write().save(path)
        both = pairs
        for model, name in ((fitted, "prediction_saved"), (PipelineModel.load(path), "prediction_loaded")):
            both = models.score(model, both).withColumnRenamed("prediction", name).drop("probability")
        both = both.select(*PAIR_KEYS, "prediction_saved", "prediction_loaded")
        return _materialise(panel.expand_pairs(both, "valid").select(*KEYS, "prediction_saved", "prediction_loaded"))


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocessing fitted on all training rows, applied to the validation rows:
    keys, label and one double column per feature."""
    with panel_splits(spark, data_dir) as s:
        train, valid = s.enriched("train", whole=True, keep=False), s.enriched("valid", keep=False)
        prep = models.feature_prep().fit(train)
        wide, names = prep.feature_columns(valid)
        return wide.select(*KEYS, "target", *names)


def model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every input of the deployed tree with its statistics over the training rows."""
    t = tables(spark, data_dir)
    panel = dense_panel_of(t)
    size = panel.split_counts().where("split = 'train'").agg(F.sum("rows")).first()[0] or 0
    return (input_statistics(panel.keys.select("customer_id").distinct(), t.outlet_attributes, "outlets", int(size))
            .unionByName(input_statistics(panel.keys.select("product_id").distinct(), t.product_attributes,
                                          "products", int(size))))


def _input_sql(table: str, key: str, numeric: list[str], text: list[str]) -> str:
    """The rows of one dimension's columns, counted over the whole training grid."""
    rows = f"""select g.{key} as id, d.* from g left join {table} d on d.{key} = g.{key}"""
    value = lambda c: "id" if c == key else f'case when isnan("{c}"::double) then null else "{c}" end'
    parts = [f"""
select '{table}' as table_name, '{c}' as column_name, null::varchar as category, count(*) - count(v) as missing,
       avg(coalesce(v, m)) as mean, stddev_pop(coalesce(v, m)) as std
from (select {value(c)} as v, (select median({value(c)}) from ({rows})) as m from ({rows}))""" for c in [key, *numeric]]
    parts += [f"""
select '{table}', '{c}', v, any_value(missing), sum(n) / any_value(total), sqrt(sum(n) / any_value(total)
       * (1 - sum(n) / any_value(total)))
from (select coalesce(v, first(v) over (order by v is null, n desc, v)) as v, n,
             sum(n) over () as total, coalesce(sum(n) filter (v is null) over (), 0) as missing
      from (select "{c}" as v, count(*) as n from ({rows}) group by 1)) group by v""" for c in text]
    return " union all ".join(parts)


MODEL_INPUTS_SQL = f"""
with g as materialized (select g.* from ({DENSE_GRID_SQL}) g, ({TOTALS_SQL}) where week_start <= train_end)
{_input_sql("outlets", "customer_id", OUTLET_NUMERIC, OUTLET_TEXT)} union all
{_input_sql("products", "product_id", PRODUCT_NUMERIC, PRODUCT_TEXT)}"""


# ---------------------------------------------------------------- pair-rate reports

def _pair_rate_confusion(panel: DensePanel) -> DataFrame:
    """Confusion counts of the pair-rate rule on the valid split, grid-free:
    every predicted pair is predicted in each valid week."""
    predicted = (fit_pair_rate_on_keys(panel).filter(F.col("prediction") == 1)
                 .select(*PAIR_KEYS))
    weeks = panel.week_counts().filter(F.col("split") == "valid")
    v = weeks.agg(F.count(F.lit(1)).alias("V"), F.sum("rows").alias("rows"),
                  F.sum("positives").alias("positives"))
    valid_keys = panel.keys_with_split().filter(F.col("split") == "valid")
    tp = valid_keys.join(predicted, PAIR_KEYS, "left_semi").agg(F.count(F.lit(1)).alias("tp"))
    s = predicted.agg(F.count(F.lit(1)).alias("S"))
    c = v.crossJoin(tp).crossJoin(s)
    rows, pos = F.coalesce(F.col("rows"), F.lit(0)), F.coalesce(F.col("positives"), F.lit(0))
    fp = F.col("S") * F.col("V") - F.col("tp")
    fn = pos - F.col("tp")
    return c.select(F.col("tp"), fp.alias("fp"), fn.alias("fn"),
                    (rows - F.col("tp") - fp - fn).alias("tn"))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class and averaged scores of the pair-rate rule on the valid split."""
    return metrics.report_from_counts(_pair_rate_confusion(dense_panel_of(tables(spark, data_dir))))


def weighted_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support-weighted F1 of the pair-rate rule on the valid split."""
    return metrics.weighted_f1_from_counts(
        _pair_rate_confusion(dense_panel_of(tables(spark, data_dir))))


_VALID_SCORED_SQL = f"""
with g as ({DENSE_GRID_SQL}), t as ({TOTALS_SQL}), m as ({PAIR_RATE_SQL}),
v as (select g.* from g, t where week_start > train_end and week_start <= valid_end)
select v.target as y, coalesce(m.prediction, 0) as p
from v left join m on m.customer_id = v.customer_id and m.product_id = v.product_id"""

_COUNTS_SQL = f"""
select count(*) filter (where y = 1 and p = 1) as tp, count(*) filter (where y = 0 and p = 1) as fp,
       count(*) filter (where y = 1 and p = 0) as fn, count(*) filter (where y = 0 and p = 0) as tn
from ({_VALID_SCORED_SQL})"""

_PER_CLASS_SQL = f"""
with c as ({_COUNTS_SQL}),
k as (select tp, fp, fn, tn, tp + fp + fn + tn as n,
             case when tp + fp = 0 then 0 else tp / (tp + fp) end as p1,
             case when tp + fn = 0 then 0 else tp / (tp + fn) end as r1,
             case when tn + fn = 0 then 0 else tn / (tn + fn) end as p0,
             case when tn + fp = 0 then 0 else tn / (tn + fp) end as r0 from c),
f as (select *, case when p1 + r1 = 0 then 0 else 2 * p1 * r1 / (p1 + r1) end as f1,
             case when p0 + r0 = 0 then 0 else 2 * p0 * r0 / (p0 + r0) end as f0 from k)"""

CLASSIFICATION_REPORT_SQL = f"""
{_PER_CLASS_SQL}
select '0' as label, p0 as precision, r0 as recall, f0 as f1, tn + fp as support from f
union all select '1', p1, r1, f1, tp + fn from f
union all select 'accuracy', (tp + tn) / n, (tp + tn) / n, (tp + tn) / n, n from f
union all select 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n from f
union all select 'weighted avg', (p0 * (tn + fp) + p1 * (tp + fn)) / n,
                 (r0 * (tn + fp) + r1 * (tp + fn)) / n, (f0 * (tn + fp) + f1 * (tp + fn)) / n, n
from f"""

WEIGHTED_F1_SQL = f"""
{_PER_CLASS_SQL}
select n as rows, (f0 * (tn + fp) + f1 * (tp + fn)) / n as weighted_f1 from f"""


# ---------------------------------------------------------------- model study

def model_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """The study's comparison: uniform, logistic, boosted and tree models
    fitted on the active panel's train split and scored on its valid split.

    Features are fitted once on train and the assembled vectors persisted, so
    the four learners share one preprocessing pass.
    """
    from basketcast.operators.panel import active_panel, split_bounds, split_label
    t = tables(spark, data_dir)
    panel = active_panel(t.purchases, t.products)
    bounds = panel.agg(F.min("week_start").alias("first"), F.max("week_start").alias("last"))
    train_end, valid_end = split_bounds(F.col("first"), F.col("last"))
    cut = bounds.select(train_end.alias("train_end"), valid_end.alias("valid_end"))
    labelled = (panel.crossJoin(F.broadcast(cut))
                .withColumn("split", split_label(F.col("week_start"), F.col("train_end"),
                                                 F.col("valid_end")))
                .drop("train_end", "valid_end"))
    enriched = enrich_dimensions(labelled, t.outlets, t.products)
    prep = models.feature_prep(scaler="standard")
    # Only flat rows are cached, on disk; each learner caches its own
    # instances and spills them when they do not fit.
    in_train = F.col("split") == "train"
    size = labelled.filter(in_train).count()
    share = F.pmod(F.xxhash64(*KEYS), F.lit(1 << 30)) / (1 << 30)
    chosen = in_train & (share < min(1.0, MAX_TRAINING_ROWS / max(size, 1)))
    train_rows = enriched.filter(chosen).persist(StorageLevel.DISK_ONLY)
    valid_rows = enriched.filter(F.col("split") == "valid").persist(StorageLevel.DISK_ONLY)
    cached = [train_rows, valid_rows]
    try:
        fitted = prep.fit(train_rows)
        counts = models.class_counts(train_rows)
        n = counts.collect()[0]["n"]
        train = fitted.transform(train_rows).select(*KEYS, "target", "features")
        valid = fitted.transform(valid_rows).select(*KEYS, "target", "features")
        balanced = models.with_weights(train, counts, "balanced")
        ratio_w = models.with_weights(train, counts, "ratio")
        parts = [metrics.model_summary(models.uniform_baseline(valid), "uniform_baseline")]
        for name, clf, data in (("logistic_model", models.logistic(float(n)), balanced),
                                ("boosted_model", models.boosted(), ratio_w),
                                ("tree_model", models.tree(), balanced)):
            scored = models.score(clf.fit(data), valid)
            parts.append(materialize(metrics.model_summary(scored, name)))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return materialize(out)
    finally:
        for df in cached:
            df.unpersist()


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop in validation weighted F1 of the deployed tree pipeline when each
    input column (outlet and product attributes, the week, the ids) is
    permuted among validation rows, seeded."""
    from basketcast.operators import importance
    columns = (["customer_id", "product_id", "week_start"] + OUTLET_NUMERIC + OUTLET_TEXT
               + PRODUCT_NUMERIC + PRODUCT_TEXT)
    with panel_splits(spark, data_dir) as s:
        train, valid = s.enriched("train"), s.enriched("valid")
        weighted = models.with_weights(train, models.class_counts(train), "balanced")
        fitted = models.fit_pipeline(weighted, models.feature_prep(with_ids=True), models.tree())
        keyed = valid.withColumn("_k1", F.col("customer_id")).withColumn(
            "_k2", F.col("product_id")).withColumn("_k3", F.col("week_start"))
        rows = importance.permutation_importance(fitted, keyed, columns, ["_k1", "_k2", "_k3"])
    return spark.createDataFrame(rows, "feature string, weighted_f1 double, importance double")

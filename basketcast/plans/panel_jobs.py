"""Jobs that build or describe the weekly panels."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.operators import panel as panel_ops
from basketcast.operators import profile
from basketcast.operators.panel_sample import PanelSampler
from basketcast.plans.base import (
    ALL_LINES_SQL, DENSE_GRID_SQL, HISTORY_SQL, POS_KEYS_SQL, TOTALS_SQL, all_transactions,
    dense_panel_of, tables,
)

SAMPLE_SIZE = 10_000
SAMPLE_SEED = 42
TRAIN_KEEP = Fraction(8, 10)
VALID_KEEP = Fraction(6, 10)


def weekly_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed positive quantities per pair and Monday-based week."""
    return panel_ops.weekly_purchases(all_transactions(tables(spark, data_dir)))


WEEKLY_PURCHASES_SQL = f"""
select customer_id, product_id, date_trunc('week', purchase_date)::date as week_start,
       sum(items) as items, 1 as target
from {ALL_LINES_SQL} where items > 0 group by all"""


def weekly_purchases_iso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed non-negative history quantities per pair and ISO week."""
    return panel_ops.weekly_purchases_iso(tables(spark, data_dir).purchases)


WEEKLY_PURCHASES_ISO_SQL = f"""
select customer_id, product_id, isoyear(purchase_date) as iso_year,
       weekofyear(purchase_date) as iso_week, sum(items) as items,
       min(purchase_date) as first_date, case when sum(items) > 0 then 1 else 0 end as target
from ({HISTORY_SQL}) where items >= 0 group by all"""


def dense_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed customers x products x weeks, labelled 1 where the pair bought."""
    return dense_panel_of(tables(spark, data_dir)).rows()


DENSE_PANEL_SQL = DENSE_GRID_SQL


def active_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active customer-ISO weeks x the whole catalogue, labelled by purchase."""
    t = tables(spark, data_dir)
    return panel_ops.active_panel(t.purchases, t.products)


ACTIVE_PANEL_SQL = f"""
with h as (select * from ({HISTORY_SQL}) where items >= 0),
a as (select distinct customer_id, isoyear(purchase_date) as iso_year,
             weekofyear(purchase_date) as iso_week,
             date_trunc('week', purchase_date)::date as week_start from h),
pos as (select customer_id, product_id, isoyear(purchase_date) as iso_year,
               weekofyear(purchase_date) as iso_week from h group by all having sum(items) > 0)
select a.customer_id, p.product_id, a.iso_year, a.iso_week, a.week_start,
       case when pos.customer_id is null then 0 else 1 end as target
from a cross join (select distinct product_id from products) p
left join pos on pos.customer_id = a.customer_id and pos.product_id = p.product_id
             and pos.iso_year = a.iso_year and pos.iso_week = a.iso_week"""


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per panel week: split label, rows and positives (grid-free)."""
    return dense_panel_of(tables(spark, data_dir)).week_counts().select(
        "week_start", "split", F.col("rows").cast("bigint"), F.col("positives").cast("bigint"))


TEMPORAL_SPLIT_SQL = f"""
with k as ({POS_KEYS_SQL}), t as ({TOTALS_SQL})
select week_start,
       case when week_start <= train_end then 'train' when week_start <= valid_end then 'valid'
            else 'test' end as split,
       customers * products as rows, count(*) as positives
from k, t group by all"""


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense panel rows per label and their share."""
    return profile.class_balance(dense_panel_of(tables(spark, data_dir)))


CLASS_BALANCE_SQL = f"""
with g as ({DENSE_GRID_SQL})
select target, count(*) as rows, count(*) / (select count(*) from g) as share
from g group by target"""


def panel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct weeks, customers and products, rows and positives of the panel."""
    return profile.panel_summary(dense_panel_of(tables(spark, data_dir)))


PANEL_SUMMARY_SQL = f"""
with g as ({DENSE_GRID_SQL})
select count(distinct week_start) as weeks, count(distinct customer_id) as customers,
       count(distinct product_id) as products, count(*) as rows, sum(target) as positives
from g"""


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced weights and the negative-to-positive ratio on the training split."""
    panel = dense_panel_of(tables(spark, data_dir))
    # An aggregate without groups has its row even when the split has none.
    train = panel.split_counts().filter(F.col("split") == "train").agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum("positives"), F.lit(0)).alias("positives"))
    n, n1 = F.col("rows"), F.col("positives")
    n0 = n - n1
    checked = F.when((n0 > 0) & (n1 > 0), n).otherwise(
        F.raise_error(F.lit("class weights need both classes in training")).cast("bigint"))
    def entry(target, rows, bw, rw):
        return F.struct(F.lit(target).alias("target"), rows.cast("bigint").alias("rows"),
                        bw.cast("double").alias("bw"), rw.cast("double").alias("rw"))

    rows = F.array(entry(0, n0, checked / (2.0 * n0), F.lit(1.0)),
                   entry(1, n1, checked / (2.0 * n1), n0 / n1))
    return (train.select(F.inline(rows))
            .select("target", F.col("rows").cast("bigint"),
                    F.col("bw").cast("double").alias("balanced_weight"),
                    F.col("rw").cast("double").alias("ratio_weight")))


CLASS_WEIGHTS_SQL = f"""
with g as ({DENSE_GRID_SQL}), t as ({TOTALS_SQL}),
tr as (select g.* from g, t where week_start <= train_end),
c as (select count(*) as n, count(*) filter (where target = 0) as n0,
             count(*) filter (where target = 1) as n1 from tr)
select 0 as target, n0 as rows, n / (2.0 * n0) as balanced_weight, 1.0 as ratio_weight from c
union all
select 1, n1, n / (2.0 * n1), n0 / n1 from c"""


def split_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each split's size and its rows over time in 50 bins."""
    return profile.split_distribution(dense_panel_of(tables(spark, data_dir)))


SPLIT_DISTRIBUTION_SQL = f"""
with g as ({DENSE_GRID_SQL}), t as ({TOTALS_SQL}),
s as (select case when week_start <= train_end then 'train'
                  when week_start <= valid_end then 'valid' else 'test' end as split,
             (week_start - date '1970-01-01')::double as v from g, t),
b as (select split, min(v) as lo, max(v) as hi, count(*) as split_rows from s group by split),
x as (select s.split, case when b.hi = b.lo then 1
             else least(floor((v - lo) / ((hi - lo) / 50))::integer + 1, 50) end as bin
      from s join b using (split)),
n as (select split, bin, count(*) as n from x group by all)
select b.split, r.bin::integer as bin, lo + (r.bin - 1) * (hi - lo) / 50 as bin_lo,
       case when r.bin = 50 then hi else lo + r.bin * (hi - lo) / 50 end as bin_hi,
       coalesce(n.n, 0) as n, split_rows
from b cross join range(1, 51) r(bin)
left join n on n.split = b.split and n.bin = r.bin"""


def panel_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five panel rows in key order."""
    return profile.panel_preview(dense_panel_of(tables(spark, data_dir)))


PANEL_PREVIEW_SQL = f"""
select * from ({DENSE_GRID_SQL}) order by customer_id, product_id, week_start limit 5"""


def distinct_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and products observed among positive lines."""
    keys = dense_panel_of(tables(spark, data_dir)).keys
    c = keys.select(F.lit("customer").alias("entity"), F.col("customer_id").alias("id"))
    p = keys.select(F.lit("product").alias("entity"), F.col("product_id").alias("id"))
    return c.unionByName(p).distinct()


DISTINCT_IDS_SQL = f"""
select distinct 'customer' as entity, customer_id as id from ({POS_KEYS_SQL})
union all
select distinct 'product', product_id from ({POS_KEYS_SQL})"""


def next_week_from_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest week with a positive line and the week forecasts target."""
    return panel_ops.next_week(dense_panel_of(tables(spark, data_dir)).keys)


NEXT_WEEK_FROM_DATA_SQL = f"""
select max(week_start) as last_week, max(week_start) + 7 as next_week from ({POS_KEYS_SQL})"""


def sample_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """10,000 training panel rows drawn exactly, seeded, without replacement."""
    panel = dense_panel_of(tables(spark, data_dir))
    return PanelSampler.of(panel, "train", SAMPLE_SEED).sample(SAMPLE_SIZE)


def downsample_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep floor(0.8 n) training and floor(0.6 n) validation rows, seeded."""
    panel = dense_panel_of(tables(spark, data_dir))
    out = []
    for split, keep in (("train", TRAIN_KEEP), ("valid", VALID_KEEP)):
        sampler = PanelSampler.of(panel, split, SAMPLE_SEED)
        kept = int(sampler.size * keep)
        out.append((split, sampler.size, kept, sampler.sampled_positives(kept)))
    return spark.createDataFrame(
        out, "split string, rows_before bigint, rows_after bigint, positives_after bigint")

"""Profiling jobs: table shapes, coverage, null counts and distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketcast.operators import profile
from basketcast.operators.transactions import positive_transactions
from basketcast.plans.base import HISTORY_SQL, POS_KEYS_SQL, all_transactions, tables

RAW_TABLES = ["purchases", "purchase_batches", "outlets", "products"]


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and modelling role of every column of the raw tables."""
    t = tables(spark, data_dir)
    return profile.table_profile({name: t.raw(name) for name in RAW_TABLES})


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values (null, or NaN in floating columns) per raw column."""
    t = tables(spark, data_dir)
    return profile.null_counts({name: t.raw(name) for name in RAW_TABLES})


def entity_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dimension sizes against the ids that bought or sold in the history."""
    t = tables(spark, data_dir)
    return profile.entity_coverage(t.purchases, t.outlets, t.products)


ENTITY_COVERAGE_SQL = f"""
with b as (select * from ({HISTORY_SQL}) where items > 0)
select (select count(distinct customer_id) from outlets) as customers_total,
       (select count(distinct customer_id) from b
        where customer_id in (select customer_id from outlets)) as customers_buying,
       (select count(distinct customer_id) from b
        where customer_id not in (select customer_id from outlets)) as customers_unknown,
       (select count(distinct product_id) from products) as products_total,
       (select count(distinct product_id) from b
        where product_id in (select product_id from products)) as products_sold,
       (select count(distinct product_id) from b
        where product_id not in (select product_id from products)) as products_unknown"""


def weekly_purchase_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct purchasing pairs per week."""
    return profile.weekly_purchase_trend(all_transactions(tables(spark, data_dir)))


WEEKLY_PURCHASE_TREND_SQL = f"""
select week_start, count(*) as pairs from ({POS_KEYS_SQL}) group by week_start"""


def weekly_basket_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct products per customer-week."""
    return profile.weekly_basket_size(all_transactions(tables(spark, data_dir)))


WEEKLY_BASKET_SIZE_SQL = f"""
select customer_id, week_start, count(*) as products from ({POS_KEYS_SQL}) group by all"""


def product_active_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks each product sold, with the study's year-plus-week figure."""
    return profile.product_active_weeks(tables(spark, data_dir).purchases)


PRODUCT_ACTIVE_WEEKS_SQL = f"""
with w as (select product_id, isoyear(purchase_date) as y, weekofyear(purchase_date) as wk
           from ({HISTORY_SQL}) where items >= 0
           group by customer_id, product_id, y, wk having sum(items) > 0)
select product_id, count(distinct y) as years, count(distinct wk) as week_numbers,
       count(distinct y) + 0.01 * count(distinct wk) as notebook_weeks,
       count(distinct (y, wk)) as active_weeks
from w group by product_id"""


def _hist_sql(values_sql: str, col: str, bins: int) -> str:
    return f"""
with v as ({values_sql}),
b as (select min({col})::double as lo, max({col})::double as hi from v),
x as (select case when hi = lo then 1
             else least(floor(({col} - lo) / ((hi - lo) / {bins}))::integer + 1, {bins}) end as bin
      from v, b),
n as (select bin, count(*) as n from x group by bin)
select r.bin::integer as bin, lo + (r.bin - 1) * (hi - lo) / {bins} as bin_lo,
       case when r.bin = {bins} then hi else lo + r.bin * (hi - lo) / {bins} end as bin_hi,
       coalesce(n.n, 0) as n
from b cross join range(1, {bins + 1}) r(bin) left join n on n.bin = r.bin
where lo is not null"""


def basket_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """20-bin histogram of weekly basket sizes."""
    sizes = profile.weekly_basket_size(all_transactions(tables(spark, data_dir)))
    return profile.histogram(sizes, "products", 20)


BASKET_SIZE_HISTOGRAM_SQL = _hist_sql(WEEKLY_BASKET_SIZE_SQL, "products", 20)


def product_weeks_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """20-bin histogram of the weeks each product sold."""
    weeks = profile.product_active_weeks(tables(spark, data_dir).purchases)
    return profile.histogram(weeks, "active_weeks", 20)


PRODUCT_WEEKS_HISTOGRAM_SQL = _hist_sql(PRODUCT_ACTIVE_WEEKS_SQL, "active_weeks", 20)


def basket_size_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of weekly basket sizes at 100 points."""
    sizes = profile.weekly_basket_size(all_transactions(tables(spark, data_dir)))
    return profile.density_curve(sizes, "products", 100)


BASKET_SIZE_DENSITY_SQL = f"""
with v as (select products::double as x from ({WEEKLY_BASKET_SIZE_SQL})),
s as (select count(*) as n, stddev_samp(x) * pow(count(*), -0.2) as h, min(x) as lo,
             max(x) as hi from v),
g as (select r.i::integer as point, lo + r.i * (hi - lo) / 99 as gx, n, h
      from s cross join range(0, 100) r(i) where n >= 2 and h > 0)
select point, gx as x,
       sum(exp(-((gx - x) / h) * ((gx - x) / h) / 2) / sqrt(2 * pi())) / (n * h) as density
from g cross join v group by point, gx, n, h"""


def _positive_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return positive_transactions(all_transactions(tables(spark, data_dir))).select("items")


def approx_panel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based panel size: distinct customers, products, weeks, pair-weeks."""
    return profile.approx_panel_summary(all_transactions(tables(spark, data_dir)))


def approx_scaler_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and IQR of positive order quantities."""
    return profile.approx_quantiles(_positive_items(spark, data_dir), "items")


# Stored columns of the raw tables and whether each is floating, for the SQL below.
_RAW_COLUMNS = {
    "purchases": [("customer_id", "numeric", False), ("product_id", "numeric", False),
                  ("purchase_date", "excluded", False), ("order_id", "numeric", False),
                  ("items", "excluded", True)],
    "purchase_batches": [("customer_id", "numeric", False), ("product_id", "numeric", False),
                         ("purchase_date", "excluded", False), ("order_id", "numeric", False),
                         ("items", "excluded", True), ("batch_file", "categorical", False)],
    "outlets": [("customer_id", "numeric", False), ("region_id", "numeric", False),
                ("customer_type", "categorical", False), ("Y", "numeric", True),
                ("X", "numeric", True), ("num_deliver_per_week", "numeric", False),
                ("num_visit_per_week", "numeric", False)],
    "products": [("product_id", "numeric", False), ("brand", "categorical", False),
                 ("category", "categorical", False), ("sub_category", "categorical", False),
                 ("segment", "categorical", False), ("package", "categorical", False),
                 ("size", "numeric", True)],
}

NULL_COUNTS_SQL = "\nunion all\n".join(
    f"select '{t}' as table_name, '{c}' as column_name, count(*) filter (where \"{c}\" is null"
    + (f" or isnan(\"{c}\")" if floating else "") + f") as nulls from {t}"
    for t, cols in _RAW_COLUMNS.items() for c, _, floating in cols)

TABLE_PROFILE_SQL = "\nunion all\n".join(
    f"select '{t}' as table_name, (select count(*) from {t}) as rows, '{c}' as column_name, "
    f"'{role}' as role"
    for t, cols in _RAW_COLUMNS.items() for c, role, _ in cols)

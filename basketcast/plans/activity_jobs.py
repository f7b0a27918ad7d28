"""Jobs describing purchase behaviour and input quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketcast.operators import activity
from basketcast.operators.panel import DensePanel
from basketcast.plans.base import (
    ALL_LINES_SQL, BATCHES_SQL, HISTORY_SQL, POS_KEYS_SQL, all_transactions, tables,
)


def repurchase_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product, the days between a customer's consecutive purchase days."""
    return activity.repurchase_intervals(all_transactions(tables(spark, data_dir)))


REPURCHASE_INTERVAL_SQL = f"""
with d as (select distinct customer_id, product_id, purchase_date::date as day
           from {ALL_LINES_SQL} where items > 0),
g as (select *, day - lag(day) over (partition by customer_id, product_id order by day) as gap
      from d)
select product_id, count(distinct customer_id) as customers, count(gap) as intervals,
       avg(gap) as mean_days, min(gap) as min_days, max(gap) as max_days
from g group by product_id"""


def customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per buying customer: lines, orders, products, weeks, items and dates."""
    t = tables(spark, data_dir)
    return activity.customer_activity(all_transactions(t), t.outlets)


CUSTOMER_ACTIVITY_SQL = f"""
select customer_id, count(*) as lines, count(distinct order_id) as orders,
       count(distinct product_id) as products,
       count(distinct date_trunc('week', purchase_date)) as active_weeks, sum(items) as items,
       min(purchase_date) as first_purchase, max(purchase_date) as last_purchase,
       customer_id in (select customer_id from outlets) as registered
from {ALL_LINES_SQL} where items > 0 group by customer_id"""


def data_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failing rows per quality check of the history and the batches."""
    t = tables(spark, data_dir)
    return activity.data_validity({"purchases": t.raw("purchases"),
                                   "purchase_batches": t.raw("purchase_batches")},
                                  t.outlets, t.products)


def _validity_sql(table: str) -> str:
    miss = "(items is null or isnan(items))"
    checks = {
        "missing_items": miss,
        "zero_items": f"not {miss} and items = 0",
        "negative_items": f"not {miss} and items < 0",
        "fractional_items": f"not {miss} and items <> floor(items)",
        "huge_items": f"not {miss} and items >= 1000",
        "unknown_customer": "customer_id not in (select customer_id from outlets)",
        "unknown_product": "product_id not in (select product_id from products)",
    }
    parts = [f"select '{table}' as table_name, '{k}' as check_name, "
             f"count(*) filter (where {v}) as failing_rows, count(*) as rows from {table}"
             for k, v in checks.items()]
    parts.append(f"select '{table}', 'repeated_rows', (select count(*) from {table}) - "
                 f"(select count(*) from (select distinct * from {table})), "
                 f"(select count(*) from {table})")
    return "\nunion all\n".join(parts)


DATA_VALIDITY_SQL = _validity_sql("purchases") + "\nunion all\n" + _validity_sql("purchase_batches")


def drift_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity profile per source (history = batch 0, then each batch)."""
    t = tables(spark, data_dir)
    return activity.drift_profile(t.purchases, t.batches)


DRIFT_PROFILE_SQL = f"""
with r as (select 0 as batch_id, items from ({HISTORY_SQL})
           union all select batch_id, items from ({BATCHES_SQL})),
p as (select batch_id, count(*) as lines,
             count(*) filter (where items > 0) as positive_lines,
             avg(items) filter (where items > 0) as mean_items,
             quantile_cont(items, 0.25) filter (where items > 0) as p25_items,
             quantile_cont(items, 0.5) filter (where items > 0) as median_items,
             quantile_cont(items, 0.75) filter (where items > 0) as p75_items,
             avg(case when items = 0 then 1.0 else 0.0 end) as zero_share,
             avg(case when items < 0 then 1.0 else 0.0 end) as negative_share,
             avg(case when items is null then 1.0 else 0.0 end) as missing_share
      from r group by batch_id)
select p.*, p.mean_items - (select mean_items from p where batch_id = 0) as mean_delta from p"""


def customer_churn_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers quiet for more than four weeks before the latest data, with
    their last week and last basket size, for the sales team."""
    return activity.churn_flags(DensePanel.from_transactions(
        all_transactions(tables(spark, data_dir))).keys)


CUSTOMER_CHURN_FLAGS_SQL = f"""
with k as ({POS_KEYS_SQL}),
l as (select customer_id, max(week_start) as last_week from k group by customer_id),
b as (select k.customer_id, count(*) as n from k join l
      on k.customer_id = l.customer_id and k.week_start = l.last_week group by k.customer_id)
select l.customer_id, l.last_week,
       ((select max(week_start) from k) - l.last_week) // 7 as weeks_since,
       b.n as last_basket_products,
       ((select max(week_start) from k) - l.last_week) // 7 > 4 as churned
from l join b using (customer_id)"""

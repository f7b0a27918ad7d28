"""Transformer jobs over the outlet dimension.

Statistics are fitted on the outlets that bought (a positive history line) and
applied to every outlet, the way a model's preprocessing is fitted on training
rows and applied to anything scored later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketcast.operators import transformers as tf
from basketcast.operators.transactions import positive_transactions
from basketcast.plans.base import HISTORY_SQL, tables

NUMERIC = ["Y", "X", "num_deliver_per_week", "num_visit_per_week"]
CHANNEL = "customer_type"
MIN_FREQUENCY = 0.05


def _fit_and_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    t = tables(spark, data_dir)
    buyers = positive_transactions(t.purchases).select("customer_id")
    outlets = t.outlets
    return outlets.join(buyers, "customer_id", "left_semi"), outlets


def impute_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null outlet attributes replaced by the fit median."""
    fit, rows = _fit_and_rows(spark, data_dir)
    return tf.impute_numeric(fit, rows, NUMERIC, "customer_id", "median")


def impute_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null channels replaced by the fit mode."""
    fit, rows = _fit_and_rows(spark, data_dir)
    return tf.impute_categorical(fit, rows, CHANNEL, "customer_id", "mode")


def scale_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outlet attributes standardised with the fit mean and population sd."""
    fit, rows = _fit_and_rows(spark, data_dir)
    return tf.scale_standard(fit, rows, NUMERIC, "customer_id")


def scale_minmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outlet attributes rescaled by the fit minimum and range, unclipped."""
    fit, rows = _fit_and_rows(spark, data_dir)
    return tf.scale_minmax(fit, rows, NUMERIC, "customer_id")


def scale_robust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outlet attributes centred on the fit median and scaled by the IQR."""
    fit, rows = _fit_and_rows(spark, data_dir)
    return tf.scale_robust(fit, rows, NUMERIC, "customer_id")


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outlet channel one-hot over the fit categories (long form)."""
    fit, rows = _fit_and_rows(spark, data_dir)
    return tf.one_hot_long(fit, rows, CHANNEL, "customer_id")


def one_hot_min_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outlet channel one-hot with rare fit channels folded into 'infrequent'."""
    fit, rows = _fit_and_rows(spark, data_dir)
    return tf.one_hot_long(fit, rows, CHANNEL, "customer_id", MIN_FREQUENCY)


_OUTLETS_SQL = """
select customer_id, customer_type,
       case when isnan(Y) then null else Y end as Y, case when isnan(X) then null else X end as X,
       num_deliver_per_week::double as num_deliver_per_week,
       num_visit_per_week::double as num_visit_per_week
from outlets"""

_FIT_SQL = f"""
select * from ({_OUTLETS_SQL})
where customer_id in (select customer_id from ({HISTORY_SQL}) where items > 0)"""


def _per_column(expr: str) -> str:
    return ", ".join(expr.format(c=c) for c in NUMERIC)


IMPUTE_NUMERIC_SQL = f"""
with f as ({_FIT_SQL}), s as (select {_per_column('median({c}) as s_{c}')} from f)
select customer_id, {_per_column('coalesce(o.{c}, s.s_{c}) as {c}')}
from ({_OUTLETS_SQL}) o, s"""

IMPUTE_CATEGORICAL_SQL = f"""
with f as ({_FIT_SQL}),
m as (select customer_type as mode from f where customer_type is not null
      group by customer_type order by count(*) desc, customer_type asc limit 1)
select customer_id, coalesce(o.customer_type, (select mode from m)) as customer_type
from ({_OUTLETS_SQL}) o"""

SCALE_STANDARD_SQL = f"""
with f as ({_FIT_SQL}),
s as (select {_per_column('avg({c}) as c_{c}, stddev_pop({c}) as s_{c}')} from f)
select customer_id,
  {_per_column('(o.{c} - c_{c}) / case when s_{c} is null or s_{c} = 0 then 1 else s_{c} end as {c}')}
from ({_OUTLETS_SQL}) o, s"""

SCALE_MINMAX_SQL = f"""
with f as ({_FIT_SQL}),
s as (select {_per_column('min({c}) as c_{c}, max({c}) - min({c}) as s_{c}')} from f)
select customer_id,
  {_per_column('(o.{c} - c_{c}) / case when s_{c} is null or s_{c} = 0 then 1 else s_{c} end as {c}')}
from ({_OUTLETS_SQL}) o, s"""

SCALE_ROBUST_SQL = f"""
with f as ({_FIT_SQL}),
s as (select {_per_column('quantile_cont({c}, 0.5) as c_{c}, quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25) as s_{c}')} from f)
select customer_id,
  {_per_column('(o.{c} - c_{c}) / case when s_{c} is null or s_{c} = 0 then 1 else s_{c} end as {c}')}
from ({_OUTLETS_SQL}) o, s"""

ONE_HOT_ENCODE_SQL = f"""
with f as ({_FIT_SQL}),
c as (select distinct customer_type as category from f where customer_type is not null)
select o.customer_id, c.category,
       case when o.customer_type = c.category then 1 else 0 end as value
from outlets o cross join c"""

ONE_HOT_MIN_FREQUENCY_SQL = f"""
with f as ({_FIT_SQL}),
n as (select customer_type as v, count(*) as n from f where customer_type is not null group by v),
m as (select v, case when n >= {MIN_FREQUENCY} * (select sum(n) from n) then v
                     else 'infrequent' end as category from n),
c as (select distinct category from m)
select o.customer_id, c.category,
       case when m.category = c.category then 1 else 0 end as value
from outlets o cross join c left join m on m.v = o.customer_type"""

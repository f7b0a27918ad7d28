"""Shared pieces of the jobs and of the SQL that states their results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketcast.operators.panel import DensePanel
from basketcast.operators.transactions import append_batches
from basketcast.sources.tables import Tables, load_tables


def tables(spark: SparkSession, data_dir: str) -> Tables:
    return load_tables(spark, data_dir)


def all_transactions(t: Tables) -> DataFrame:
    """History plus every batch, batch dates converted."""
    return append_batches(t.purchases, t.batches)


def dense_panel_of(t: Tables) -> DensePanel:
    return DensePanel.from_transactions(all_transactions(t))


# SQL fragments (DuckDB) used to build the result-stating queries below.
HISTORY_SQL = """
select customer_id, product_id, purchase_date::timestamp as purchase_date, order_id,
       case when isnan(items) then null else items end as items,
       null::integer as batch_id
from purchases"""

BATCHES_SQL = r"""
select customer_id, product_id, make_timestamp(purchase_date * 1000) as purchase_date, order_id,
       case when isnan(items) then null else items end as items,
       coalesce(try_cast(regexp_extract(batch_file, '^batch_t([0-9]+)\.parquet$', 1) as integer), -1)
         as batch_id
from purchase_batches"""

ALL_LINES_SQL = f"({HISTORY_SQL} union all {BATCHES_SQL})"

def pos_keys_sql(lines_sql: str) -> str:
    """Distinct positive weekly keys of a set of lines."""
    return f"""
select distinct customer_id, product_id, date_trunc('week', purchase_date)::date as week_start
from {lines_sql} where items > 0"""


def totals_sql(keys_sql: str) -> str:
    """Dense panel totals and split cut-offs of a set of weekly keys, one row."""
    return f"""
select count(distinct customer_id) as customers, count(distinct product_id) as products,
       count(distinct week_start) as weeks, min(week_start) as first_week,
       max(week_start) as last_week,
       min(week_start) + cast(floor((max(week_start) - min(week_start)) * 0.6) as integer)
         as train_end,
       min(week_start) + cast(floor((max(week_start) - min(week_start)) * 0.8) as integer)
         as valid_end
from ({keys_sql})"""


def pair_rate_sql(lines_sql: str) -> str:
    """Pair-rate model of a set of lines."""
    keys = pos_keys_sql(lines_sql)
    return f"""
with k as ({keys}), t as ({totals_sql(keys)}),
tw as (select count(distinct week_start) as tw from k, t where week_start <= train_end),
pp as (select customer_id, product_id, count(*) as pos from k, t
       where week_start <= train_end group by all),
sc as (select tw, (select sum(pos) from pp) as p,
              customers * products * tw - (select sum(pos) from pp) as n from tw, t)
select customer_id, product_id, pos, tw - pos as neg,
       (pos * n)::double / (pos * n + (tw - pos) * p)::double as probability,
       case when pos::hugeint * n > (tw - pos)::hugeint * p then 1 else 0 end as prediction
from pp, sc"""


POS_KEYS_SQL = pos_keys_sql(ALL_LINES_SQL)
TOTALS_SQL = totals_sql(POS_KEYS_SQL)

# Labelled dense panel built as the full grid (brute force, for checking).
DENSE_GRID_SQL = f"""
with k as ({POS_KEYS_SQL}),
c as (select distinct customer_id from k), p as (select distinct product_id from k),
w as (select distinct week_start from k)
select c.customer_id, p.product_id, w.week_start,
       case when k.customer_id is null then 0 else 1 end as target
from c cross join p cross join w
left join k on k.customer_id = c.customer_id and k.product_id = p.product_id
           and k.week_start = w.week_start"""

# Pair-rate model of history plus batches.
PAIR_RATE_SQL = pair_rate_sql(ALL_LINES_SQL)

# Predicted pair files parsed into valid distinct pairs.
PAIR_LINES_SQL = r"""
with l as (
  select coalesce(try_cast(regexp_extract(file_name, '^pairs_batch_t([0-9]+)\.csv$', 1) as integer), -1)
           as batch_id,
         string_split(regexp_replace(line, '^\s+|\s+$', '', 'g'), ',') as f
  from pair_files)
select distinct batch_id,
       try_cast(regexp_replace(f[1], '^\s+|\s+$', '', 'g') as bigint) as customer_id,
       try_cast(regexp_replace(f[2], '^\s+|\s+$', '', 'g') as bigint) as product_id
from l
where batch_id >= 0 and len(f) = 2
  and regexp_full_match(regexp_replace(f[1], '^\s+|\s+$', '', 'g'), '[0-9]+')
  and regexp_full_match(regexp_replace(f[2], '^\s+|\s+$', '', 'g'), '[0-9]+')
  and try_cast(regexp_replace(f[1], '^\s+|\s+$', '', 'g') as bigint) is not null
  and try_cast(regexp_replace(f[2], '^\s+|\s+$', '', 'g') as bigint) is not null"""

REALISED_PAIRS_SQL = f"""
select distinct batch_id, customer_id, product_id from ({BATCHES_SQL}) where items > 0"""

# Parsed, de-duplicated score requests.
REQUESTS_SQL = r"""
select request_id, lower(regexp_replace(kind, '^\s+|\s+$', '', 'g')) as kind,
  case when regexp_full_match(regexp_replace(customer_id, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
       then try_cast(regexp_replace(customer_id, '^\s+|\s+$', '', 'g') as bigint) end as customer_id,
  case when regexp_full_match(regexp_replace(product_id, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
       then try_cast(regexp_replace(product_id, '^\s+|\s+$', '', 'g') as bigint) end as product_id,
  as_of, date_trunc('week', as_of::date + 7)::date as week_start, coalesce(top_k, 5) as top_k
from (select distinct * from score_requests)"""

"""Back-test jobs: predicted-pair files against what each batch really bought."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketcast.operators import metrics
from basketcast.operators.transactions import realised_pairs, realised_purchases
from basketcast.session import work_dir
from basketcast.plans.base import BATCHES_SQL, PAIR_LINES_SQL, REALISED_PAIRS_SQL, tables


def _inputs(spark: SparkSession, data_dir: str):
    t = tables(spark, data_dir)
    predicted, _ = metrics.parse_pair_lines(t.pair_lines)
    return t, predicted


def _batch_ids(t) -> DataFrame:
    return (metrics.pair_file_batches(t.pair_lines)
            .unionByName(t.batches.select("batch_id")).distinct())


def read_pair_files(spark: SparkSession, data_dir: str, reject_dir: str | None = None) -> DataFrame:
    """Distinct valid integer pairs per batch from the predicted-pair files.
    Lines that are not two integers are written, with their file name and
    the reason, to a quarantine table."""
    t = tables(spark, data_dir)
    pairs, rejected = metrics.parse_pair_lines(t.pair_lines)
    rejected.write.parquet(reject_dir or work_dir(spark, "pair-file-rejects"))
    return pairs


READ_PAIR_FILES_SQL = PAIR_LINES_SQL


def correct_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch, the predicted pairs that were really bought in that batch."""
    t, predicted = _inputs(spark, data_dir)
    return metrics.correct_pairs(predicted, realised_pairs(t.batches))


CORRECT_PAIRS_SQL = f"""
select * from ({PAIR_LINES_SQL}) intersect select * from ({REALISED_PAIRS_SQL})"""


def pair_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch, the union of predicted and bought pairs that batch scoring is judged over."""
    t, predicted = _inputs(spark, data_dir)
    return metrics.pair_universe(predicted, realised_pairs(t.batches))


PAIR_UNIVERSE_SQL = f"""
select * from ({PAIR_LINES_SQL}) union select * from ({REALISED_PAIRS_SQL})"""


def membership_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of each batch's universe flagged as bought (y_true) and predicted (y_pred)."""
    t, predicted = _inputs(spark, data_dir)
    return metrics.membership_flags(predicted, realised_pairs(t.batches))


MEMBERSHIP_FLAGS_SQL = f"""
with p as ({PAIR_LINES_SQL}), r as ({REALISED_PAIRS_SQL})
select coalesce(p.batch_id, r.batch_id) as batch_id,
       coalesce(p.customer_id, r.customer_id) as customer_id,
       coalesce(p.product_id, r.product_id) as product_id,
       case when r.batch_id is null then 0 else 1 end as y_true,
       case when p.batch_id is null then 0 else 1 end as y_pred
from p full join r on p.batch_id = r.batch_id and p.customer_id = r.customer_id
                   and p.product_id = r.product_id"""


def batch_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch: precision of the predicted pairs and recall over distinct
    bought (pair, purchase time) triples."""
    t, predicted = _inputs(spark, data_dir)
    return metrics.batch_precision_recall(predicted, realised_purchases(t.batches), _batch_ids(t))


_BATCH_IDS_SQL = r"""
select distinct coalesce(try_cast(regexp_extract(file_name, '^pairs_batch_t([0-9]+)\.csv$', 1)
                                  as integer), -1) as batch_id from pair_files
union
select distinct coalesce(try_cast(regexp_extract(batch_file, '^batch_t([0-9]+)\.parquet$', 1)
                                  as integer), -1) from purchase_batches"""

_TRIPLES_SQL = f"""
select distinct batch_id, customer_id, product_id, purchase_date from ({BATCHES_SQL})
where items > 0"""

BATCH_PRECISION_RECALL_SQL = f"""
with p as ({PAIR_LINES_SQL}), t as ({_TRIPLES_SQL}), r as ({REALISED_PAIRS_SQL}),
h as (select * from p intersect select * from r), b as ({_BATCH_IDS_SQL}),
pc as (select batch_id, count(*) as n from p group by all),
tc as (select batch_id, count(*) as n from t group by all),
hc as (select batch_id, count(*) as n from h group by all)
select b.batch_id, coalesce(pc.n, 0) as predicted, coalesce(tc.n, 0) as triples,
       coalesce(hc.n, 0) as hits,
       case when coalesce(pc.n, 0) = 0 then 0 else coalesce(hc.n, 0) / pc.n end as precision,
       case when coalesce(tc.n, 0) = 0 then 0 else coalesce(hc.n, 0) / tc.n end as recall
from b left join pc using (batch_id) left join tc using (batch_id) left join hc using (batch_id)"""


def batch_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch: class-1 F1, accuracy and weighted F1 over the pair universe,
    which has no true negatives."""
    t, predicted = _inputs(spark, data_dir)
    flags = metrics.membership_flags(predicted, realised_pairs(t.batches))
    return metrics.batch_f1(flags, _batch_ids(t))


BATCH_F1_SQL = f"""
with f as ({MEMBERSHIP_FLAGS_SQL}), b as ({_BATCH_IDS_SQL}),
c as (select batch_id, count(*) filter (where y_true = 1 and y_pred = 1) as tp,
             count(*) filter (where y_true = 0 and y_pred = 1) as fp,
             count(*) filter (where y_true = 1 and y_pred = 0) as fn from f group by all),
z as (select b.batch_id, coalesce(tp, 0) as tp, coalesce(fp, 0) as fp, coalesce(fn, 0) as fn
      from b left join c using (batch_id))
select batch_id, tp, fp, fn,
       case when 2 * tp + fp + fn = 0 then 0 else 2 * tp / (2 * tp + fp + fn) end as f1_1,
       case when tp + fp + fn = 0 then 0 else tp / (tp + fp + fn) end as accuracy,
       0.0 as f1_0,
       case when tp + fp + fn = 0 or 2 * tp + fp + fn = 0 then 0
            else (tp + fn) / (tp + fp + fn) * (2 * tp / (2 * tp + fp + fn)) end as weighted_f1
from z"""


def backtest_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch with a pairs file: dates, precision, both recalls and F1."""
    t, predicted = _inputs(spark, data_dir)
    return metrics.backtest_batches(predicted, realised_purchases(t.batches),
                                    metrics.pair_file_batches(t.pair_lines))


BACKTEST_BATCHES_SQL = rf"""
with p as ({PAIR_LINES_SQL}), t as ({_TRIPLES_SQL}), r as ({REALISED_PAIRS_SQL}),
h as (select * from p intersect select * from r),
b as (select distinct coalesce(try_cast(regexp_extract(file_name, '^pairs_batch_t([0-9]+)\.csv$', 1)
                                        as integer), -1) as batch_id from pair_files),
pc as (select batch_id, count(*) as n from p group by all),
tc as (select batch_id, count(*) as n, min(purchase_date)::date as dmin,
              max(purchase_date)::date as dmax from t group by all),
rc as (select batch_id, count(*) as n from r group by all),
hc as (select batch_id, count(*) as n from h group by all),
z as (select b.batch_id, tc.dmin, tc.dmax, coalesce(pc.n, 0) as predicted,
             coalesce(tc.n, 0) as realised, coalesce(rc.n, 0) as pairs, coalesce(hc.n, 0) as hits
      from b left join pc using (batch_id) left join tc using (batch_id)
      left join rc using (batch_id) left join hc using (batch_id))
select batch_id, dmin as date_min, dmax as date_max, predicted, realised, hits,
       case when predicted = 0 then 0 else hits / predicted end as precision,
       case when realised = 0 then 0 else hits / realised end as recall,
       case when pairs = 0 then 0 else hits / pairs end as recall_pairs,
       case when predicted + pairs = 0 then 0 else 2 * hits / (predicted + pairs) end as f1
from z"""


def pair_file_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted-pair lines set aside, with their file name and the reason."""
    t = tables(spark, data_dir)
    return metrics.parse_pair_lines(t.pair_lines)[1]


PAIR_FILE_REJECTS_SQL = r"""
with l as (
  select file_name, line,
         coalesce(try_cast(regexp_extract(file_name, '^pairs_batch_t([0-9]+)\.csv$', 1) as integer), -1)
           as batch_id,
         string_split(regexp_replace(line, '^\s+|\s+$', '', 'g'), ',') as f
  from pair_files),
v as (select *, regexp_replace(f[1], '^\s+|\s+$', '', 'g') as a,
             regexp_replace(f[2], '^\s+|\s+$', '', 'g') as b from l)
select file_name, line,
       case when batch_id < 0 then 'file name without batch number'
            when len(f) <> 2 then 'not two comma-separated fields'
            else 'field is not an unsigned integer' end as reason
from v
where batch_id < 0 or len(f) <> 2
   or not (regexp_full_match(a, '[0-9]+') and regexp_full_match(b, '[0-9]+')
           and try_cast(a as bigint) is not null and try_cast(b as bigint) is not null)"""

"""Evaluation: classification reports and the per-batch back-test metrics.

Ratios with a zero denominator are 0.  Per-batch distinct counts are taken by
de-duplicating on the full key first (a balanced shuffle) and only then
counting per batch, so one large batch never lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcast.functions.text import pair_file_number, parse_id, strip_ws
from basketcast.operators.common import ratio

PAIR = ["batch_id", "customer_id", "product_id"]


def parse_pair_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split predicted-pair file lines into valid distinct pairs and set-aside lines.

    A line is valid when, without surrounding white space, it has exactly two
    comma-separated fields that are unsigned decimal integers fitting a bigint.
    Returns (pairs, rejected) where rejected keeps file_name, line and reason.
    """
    body = strip_ws("line")
    fields = F.split(body, ",", -1)
    first = parse_id(F.get(fields, 0), signed=False)
    second = parse_id(F.get(fields, 1), signed=False)
    typed = lines.select(
        "file_name", "line",
        pair_file_number("file_name").alias("batch_id"),
        F.size(fields).alias("_n"), first.alias("customer_id"), second.alias("product_id"))
    reason = (F.when(F.col("batch_id") < 0, "file name without batch number")
              .when(F.col("_n") != 2, "not two comma-separated fields")
              .when(F.col("customer_id").isNull() | F.col("product_id").isNull(),
                    "field is not an unsigned integer"))
    typed = typed.withColumn("reason", reason)
    pairs = typed.filter(F.col("reason").isNull()).select(*PAIR).distinct()
    rejected = typed.filter(F.col("reason").isNotNull()).select("file_name", "line", "reason")
    return pairs, rejected


def pair_file_batches(lines: DataFrame) -> DataFrame:
    """Batch numbers that have a predicted-pairs file."""
    return lines.select(pair_file_number("file_name").alias("batch_id")).distinct()


def correct_pairs(predicted: DataFrame, realised: DataFrame) -> DataFrame:
    """Predicted pairs that were bought in the same batch."""
    return predicted.select(*PAIR).join(realised.select(*PAIR), PAIR, "left_semi")


def pair_universe(predicted: DataFrame, realised: DataFrame) -> DataFrame:
    return predicted.select(*PAIR).unionByName(realised.select(*PAIR)).distinct()


def membership_flags(predicted: DataFrame, realised: DataFrame) -> DataFrame:
    """Every universe pair with y_true (bought) and y_pred (predicted)."""
    p = predicted.select(*PAIR).distinct().withColumn("y_pred", F.lit(1))
    r = realised.select(*PAIR).distinct().withColumn("y_true", F.lit(1))
    return (p.join(r, PAIR, "full")
            .select(*PAIR, F.coalesce("y_true", F.lit(0)).cast("int").alias("y_true"),
                    F.coalesce("y_pred", F.lit(0)).cast("int").alias("y_pred")))


def _count_by_batch(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy("batch_id").agg(F.count(F.lit(1)).alias(name))


def batch_precision_recall(predicted: DataFrame, triples: DataFrame,
                           batch_ids: DataFrame) -> DataFrame:
    """precision = hits / predicted pairs; recall = hits / realised
    (pair, purchase time) triples, the report's own denominator."""
    realised = triples.select(*PAIR).distinct()
    hits = correct_pairs(predicted, realised)
    out = (batch_ids.join(_count_by_batch(predicted, "predicted"), "batch_id", "left")
           .join(_count_by_batch(triples, "triples"), "batch_id", "left")
           .join(_count_by_batch(hits, "hits"), "batch_id", "left")
           .fillna(0, ["predicted", "triples", "hits"]))
    return out.select("batch_id", "predicted", "triples", "hits",
                      ratio(F.col("hits"), F.col("predicted")).alias("precision"),
                      ratio(F.col("hits"), F.col("triples")).alias("recall"))


def batch_f1(flags: DataFrame, batch_ids: DataFrame) -> DataFrame:
    """Class-1 F1 over the pair universe; it has no true negatives, so class 0
    scores 0 and the weighted F1 is class 1's share of it."""
    counts = flags.groupBy("batch_id").agg(
        F.count_if((F.col("y_true") == 1) & (F.col("y_pred") == 1)).alias("tp"),
        F.count_if((F.col("y_true") == 0) & (F.col("y_pred") == 1)).alias("fp"),
        F.count_if((F.col("y_true") == 1) & (F.col("y_pred") == 0)).alias("fn"))
    out = batch_ids.join(counts, "batch_id", "left").fillna(0, ["tp", "fp", "fn"])
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    f1 = ratio(2 * tp, 2 * tp + fp + fn)
    return out.select("batch_id", "tp", "fp", "fn", f1.alias("f1_1"),
                      ratio(tp, tp + fp + fn).alias("accuracy"), F.lit(0.0).alias("f1_0"),
                      (ratio(tp + fn, tp + fp + fn) * f1).alias("weighted_f1"))


def backtest_batches(predicted: DataFrame, triples: DataFrame,
                     file_batches: DataFrame) -> DataFrame:
    """Per batch with a pairs file: date range of the realised triples,
    precision, recall over triples, recall over pairs and pair F1."""
    realised = triples.select(*PAIR).distinct()
    hits = correct_pairs(predicted, realised)
    dates = triples.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("realised"),
        F.to_date(F.min("purchase_date")).alias("date_min"),
        F.to_date(F.max("purchase_date")).alias("date_max"))
    out = (file_batches.join(_count_by_batch(predicted, "predicted"), "batch_id", "left")
           .join(dates, "batch_id", "left")
           .join(_count_by_batch(realised, "pairs"), "batch_id", "left")
           .join(_count_by_batch(hits, "hits"), "batch_id", "left")
           .fillna(0, ["predicted", "realised", "pairs", "hits"]))
    h = F.col("hits")
    return out.select(
        "batch_id", "date_min", "date_max", "predicted", "realised", "hits",
        ratio(h, F.col("predicted")).alias("precision"),
        ratio(h, F.col("realised")).alias("recall"),
        ratio(h, F.col("pairs")).alias("recall_pairs"),
        ratio(2 * h, F.col("predicted") + F.col("pairs")).alias("f1"))


def confusion_counts(scored: DataFrame, label: str = "target",
                     prediction: str = "prediction") -> DataFrame:
    """One row of tp, fp, fn, tn over binary labels and predictions."""
    y, p = F.col(label), F.col(prediction)
    return scored.agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 0) & (p == 0)).alias("tn"))


def report_from_counts(counts: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1 and support plus accuracy, macro and
    weighted averages, from one row of confusion counts."""
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn
    p1, r1 = ratio(tp, tp + fp), ratio(tp, tp + fn)
    p0, r0 = ratio(tn, tn + fn), ratio(tn, tn + fp)
    f1_1, f1_0 = ratio(2 * p1 * r1, p1 + r1), ratio(2 * p0 * r0, p0 + r0)
    s1, s0 = tp + fn, tn + fp
    acc = ratio(tp + tn, n)
    def row(label, precision, recall, f1, support):
        return F.struct(F.lit(label).alias("label"), precision.cast("double").alias("precision"),
                        recall.cast("double").alias("recall"), f1.cast("double").alias("f1"),
                        support.cast("bigint").alias("support"))

    rows = F.array(
        row("0", p0, r0, f1_0, s0),
        row("1", p1, r1, f1_1, s1),
        row("accuracy", acc, acc, acc, n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, n),
        row("weighted avg", ratio(p0 * s0 + p1 * s1, n), ratio(r0 * s0 + r1 * s1, n),
            ratio(f1_0 * s0 + f1_1 * s1, n), n))
    return (counts.select(F.inline(rows))
            .select("label", F.col("precision").cast("double"), F.col("recall").cast("double"),
                    F.col("f1").cast("double"), F.col("support").cast("bigint")))


def weighted_f1_from_counts(counts: DataFrame) -> DataFrame:
    """rows and the support-weighted F1; fails when there are no rows."""
    report = report_from_counts(counts).filter(F.col("label") == "weighted avg")
    return report.select(
        F.when(F.col("support") > 0, F.col("support"))
        .otherwise(F.raise_error(F.lit("no rows to score")).cast("bigint")).alias("rows"),
        F.col("f1").alias("weighted_f1"))


def model_summary(scored: DataFrame, model: str, label: str = "target",
                  prediction: str = "prediction") -> DataFrame:
    """One row for a model comparison: rows, accuracy and class-1 precision,
    recall and F1, and the weighted F1."""
    c = confusion_counts(scored, label, prediction)
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn
    p1, r1 = ratio(tp, tp + fp), ratio(tp, tp + fn)
    p0, r0 = ratio(tn, tn + fn), ratio(tn, tn + fp)
    f1_1, f1_0 = ratio(2 * p1 * r1, p1 + r1), ratio(2 * p0 * r0, p0 + r0)
    return c.select(F.lit(model).alias("model"), n.cast("bigint").alias("rows"),
                    ratio(tp + tn, n).alias("accuracy"), p1.alias("precision_1"),
                    r1.alias("recall_1"), f1_1.alias("f1_1"),
                    ratio(f1_0 * (tn + fp) + f1_1 * (tp + fn), n).alias("weighted_f1"))

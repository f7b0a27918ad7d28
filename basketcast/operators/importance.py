"""Permutation importance of a fitted pipeline's input columns.

A column is permuted among rows by seeded hashes: rows fall into random
buckets, and inside each bucket the column's values, ranked by one hash, are
handed to the rows ranked by another.  Every value keeps its bucket, but the
bucket is unrelated to the features, so the permuted column is independent of
the rest of the row - what the importance measures - while each bucket stays
a bounded, distributed window.  The importance of a column is the drop in
validation weighted F1 when that column is permuted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketcast.operators import metrics, models

# Rows per permutation bucket (about); buckets grow in number with the data.
BUCKET_ROWS = 200_000


def permute_column(rows: DataFrame, column: str, keys: list[str], seed: int,
                   buckets: int) -> DataFrame:
    """``rows`` with ``column`` permuted among rows of the same random bucket."""
    key_cols = [F.col(k) for k in keys]
    bucket = F.pmod(F.xxhash64(F.lit(seed), *key_cols), F.lit(buckets))
    tagged = rows.withColumn("_b", bucket)
    by_row = Window.partitionBy("_b").orderBy(F.xxhash64(F.lit(seed + 1), *key_cols), *key_cols)
    by_value = Window.partitionBy("_b").orderBy(F.xxhash64(F.lit(seed + 2), *key_cols), *key_cols)
    target = tagged.drop(column).withColumn("_r", F.row_number().over(by_row))
    values = tagged.select("_b", F.col(column), F.row_number().over(by_value).alias("_r"))
    return target.join(values, ["_b", "_r"]).drop("_b", "_r")


def weighted_f1(model, rows: DataFrame) -> float:
    counts = metrics.confusion_counts(models.score(model, rows))
    return float(metrics.weighted_f1_from_counts(counts).collect()[0]["weighted_f1"])


def permutation_importance(model, valid: DataFrame, columns: list[str], keys: list[str],
                           seed: int = 42) -> list[tuple[str, float, float]]:
    """(column, weighted F1 with the column permuted, drop from the baseline)."""
    n = valid.count()
    buckets = max(1, -(-n // BUCKET_ROWS))
    base = weighted_f1(model, valid)
    out = [("none", base, 0.0)]
    for i, column in enumerate(columns):
        permuted = permute_column(valid, column, keys, seed + 10 * i, buckets)
        score = weighted_f1(model, permuted)
        out.append((column, score, base - score))
    return out

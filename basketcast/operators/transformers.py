"""Column transformers fitted on one table and applied to another.

Each takes the fitting rows and the rows to transform.  Statistics use the
non-null fitting values only; they are a one-row aggregate cross-joined (as a
broadcast) onto the applied rows, so nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcast.operators.common import bounded_broadcast


def _stats_join(rows: DataFrame, stats: DataFrame) -> DataFrame:
    return rows.crossJoin(F.broadcast(stats))


def impute_numeric(fit: DataFrame, rows: DataFrame, cols: list[str], key: str,
                   strategy: str = "median") -> DataFrame:
    """Nulls replaced by the fit median (interpolated) or mean, as doubles."""
    agg = F.median if strategy == "median" else F.avg
    stats = fit.agg(*[agg(F.col(c).cast("double")).alias(f"_s_{c}") for c in cols])
    out = _stats_join(rows, stats)
    return out.select(key, *[F.coalesce(F.col(c).cast("double"), F.col(f"_s_{c}")).alias(c)
                             for c in cols])


def mode_value(fit: DataFrame, col: str) -> DataFrame:
    """One row: the most frequent non-null value, the smallest on a tie."""
    counts = fit.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    return counts.agg(F.min_by(col, F.struct(-F.col("_n"), F.col(col))).alias("_mode"))


def impute_categorical(fit: DataFrame, rows: DataFrame, col: str, key: str,
                       strategy: str = "mode", constant: str = "missing_value") -> DataFrame:
    """Nulls replaced by the fit mode, or by a constant."""
    if strategy == "constant":
        return rows.select(key, F.coalesce(F.col(col), F.lit(constant)).alias(col))
    out = _stats_join(rows, mode_value(fit, col))
    return out.select(key, F.coalesce(F.col(col), F.col("_mode")).alias(col))


def _scale(fit: DataFrame, rows: DataFrame, cols: list[str], key: str, centre, scale) -> DataFrame:
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [centre(x).alias(f"_c_{c}"), scale(x).alias(f"_s_{c}")]
    out = _stats_join(rows, fit.agg(*aggs))
    exprs = []
    for c in cols:
        s = F.col(f"_s_{c}")
        safe = F.when(s.isNull() | (s == 0), F.lit(1.0)).otherwise(s)
        exprs.append(((F.col(c).cast("double") - F.col(f"_c_{c}")) / safe).alias(c))
    return out.select(key, *exprs)


def scale_standard(fit: DataFrame, rows: DataFrame, cols: list[str], key: str) -> DataFrame:
    """(x - mean) / population sd; a zero sd counts as 1; null stays null."""
    return _scale(fit, rows, cols, key, F.avg, F.stddev_pop)


def scale_minmax(fit: DataFrame, rows: DataFrame, cols: list[str], key: str) -> DataFrame:
    """(x - min) / (max - min), not clipped; a zero range counts as 1."""
    return _scale(fit, rows, cols, key, F.min, lambda x: F.max(x) - F.min(x))


def scale_robust(fit: DataFrame, rows: DataFrame, cols: list[str], key: str) -> DataFrame:
    """(x - median) / (q75 - q25), quantiles interpolated; zero IQR counts as 1."""
    return _scale(fit, rows, cols, key, F.median,
                  lambda x: F.percentile(x, 0.75) - F.percentile(x, 0.25))


def one_hot_long(fit: DataFrame, rows: DataFrame, col: str, key: str,
                 min_frequency: float = 0.0) -> DataFrame:
    """One row per (row, output column) with a 0/1 value.

    Output columns are the distinct non-null fit values in code-point order.
    With ``min_frequency`` f, values seen fewer than f * m times (m = non-null
    fit rows) share one ``infrequent`` column.  Null or unseen values are 0
    everywhere.  The category table is small, counted, and broadcast.
    """
    counts = fit.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    if min_frequency and min_frequency > 0:
        total = counts.agg(F.sum("_n").alias("_m"))
        cats = (counts.crossJoin(F.broadcast(total))
                .withColumn("category", F.when(F.col("_n") >= F.lit(min_frequency) * F.col("_m"),
                                               F.col(col)).otherwise(F.lit("infrequent"))))
    else:
        cats = counts.withColumn("category", F.col(col))
    mapping = cats.select(F.col(col).alias("_value"), "category")
    columns = bounded_broadcast(mapping.select("category").distinct())
    member = bounded_broadcast(mapping)
    keyed = rows.select(key, F.col(col).alias("_own"))
    own = (keyed.join(member, keyed["_own"] == member["_value"], "left")
           .select(key, F.col("category").alias("_own_cat")))
    return (own.crossJoin(columns)
            .select(key, "category",
                    F.coalesce((F.col("_own_cat") == F.col("category")).cast("int"),
                               F.lit(0)).alias("value")))

"""Profiling: table shapes, coverage, null counts, panel sizes, distributions.

The panel-level figures come from the weekly positive keys and counts, never
from the materialised grid.  Histograms and the density curve aggregate value
counts first (distinct values are few), so only small tables are combined.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType, DecimalType, DoubleType, FloatType, IntegerType, LongType, ShortType, StringType,
)

from basketcast.functions.dates import week_start
from basketcast.operators.panel import DensePanel, weekly_purchases_iso
from basketcast.operators.transactions import positive_transactions

NUMERIC_TYPES = (ByteType, ShortType, IntegerType, LongType, FloatType, DoubleType, DecimalType)
EXCLUDED_COLUMNS = {"items", "purchase_date", "target"}


def column_role(name: str, dtype) -> str:
    """Modelling role of a column from its type: ids count as numeric; the
    label, quantity and date are never features."""
    if name in EXCLUDED_COLUMNS:
        return "excluded"
    if isinstance(dtype, NUMERIC_TYPES):
        return "numeric"
    if isinstance(dtype, StringType):
        return "categorical"
    return "other"


def table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (table, column): the table's row count and the column's role."""
    parts = []
    for name, df in tables.items():
        roles = F.array(*[F.struct(F.lit(f.name).alias("column_name"),
                                   F.lit(column_role(f.name, f.dataType)).alias("role"))
                          for f in df.schema.fields])
        parts.append(df.agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(name).alias("table_name"), "rows", F.inline(roles)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "rows", "column_name", "role")


def null_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Nulls per (table, column); NaN counts as missing in floating columns."""
    parts = []
    for name, df in tables.items():
        aggs = []
        for f in df.schema.fields:
            c = F.col(f"`{f.name}`")
            missing = c.isNull()
            if isinstance(f.dataType, (FloatType, DoubleType)):
                missing = missing | F.isnan(c)
            aggs.append(F.count_if(missing).alias(f.name))
        wide = df.agg(*aggs)
        stack = F.array(*[F.struct(F.lit(f.name).alias("column_name"),
                                   F.col(f"`{f.name}`").cast("bigint").alias("nulls"))
                          for f in df.schema.fields])
        parts.append(wide.select(F.lit(name).alias("table_name"), F.inline(stack)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def entity_coverage(history: DataFrame, outlets: DataFrame, products: DataFrame) -> DataFrame:
    """Dimension sizes against the ids that really bought or sold, and the
    buying ids missing from the dimensions."""
    buying = positive_transactions(history)

    def side(ids: DataFrame, dim: DataFrame, key: str, prefix: str, active: str) -> DataFrame:
        dim_ids = dim.select(key).distinct()
        seen = ids.select(key).distinct()
        flagged = seen.join(dim_ids.withColumn("_known", F.lit(True)), key, "left")
        return (dim_ids.agg(F.count(F.lit(1)).alias(f"{prefix}_total"))
                .crossJoin(flagged.agg(
                    F.count("_known").alias(f"{prefix}_{active}"),
                    F.count_if(F.col("_known").isNull()).alias(f"{prefix}_unknown"))))

    c = side(buying, outlets, "customer_id", "customers", "buying")
    p = side(buying, products, "product_id", "products", "sold")
    return c.crossJoin(p).select("customers_total", "customers_buying", "customers_unknown",
                                 "products_total", "products_sold", "products_unknown")


def weekly_purchase_trend(tx: DataFrame) -> DataFrame:
    """Distinct purchasing pairs per week."""
    keys = DensePanel.from_transactions(tx).keys
    return keys.groupBy("week_start").agg(F.count(F.lit(1)).alias("pairs"))


def weekly_basket_size(tx: DataFrame) -> DataFrame:
    """Distinct products each customer bought in each week."""
    keys = DensePanel.from_transactions(tx).keys
    return keys.groupBy("customer_id", "week_start").agg(F.count(F.lit(1)).alias("products"))


def product_active_weeks(history: DataFrame) -> DataFrame:
    """Per product with an ISO week purchase: distinct ISO years, distinct week
    numbers, the study's ``years + 0.01 * weeks`` figure and the true count
    of active weeks."""
    bought = (weekly_purchases_iso(history).filter(F.col("target") == 1)
              .select("product_id", "iso_year", "iso_week").distinct())
    out = bought.groupBy("product_id").agg(
        F.count_distinct("iso_year").alias("years"),
        F.count_distinct("iso_week").alias("week_numbers"),
        F.count(F.lit(1)).alias("active_weeks"))
    return out.select("product_id", "years", "week_numbers",
                      (F.col("years") + F.lit(0.01) * F.col("week_numbers"))
                      .alias("notebook_weeks"),
                      "active_weeks")


def date_range(frames: dict[str, DataFrame], date_col: str = "purchase_date") -> DataFrame:
    """First and last date and the span in whole days, per named source."""
    parts = [df.agg(F.min(date_col).alias("first_date"), F.max(date_col).alias("last_date"))
             .select(F.lit(name).alias("source"), "first_date", "last_date")
             for name, df in frames.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("span_days", F.datediff(F.to_date("last_date"), F.to_date("first_date")))


def class_balance(panel: DensePanel) -> DataFrame:
    """Panel rows per label and their share, from counts only."""
    t = panel.totals().select("grid_rows")
    pos = panel.keys.agg(F.count(F.lit(1)).alias("pos"))
    both = t.crossJoin(pos)
    rows = F.array(F.struct(F.lit(0).alias("target"),
                            (F.col("grid_rows") - F.col("pos")).cast("bigint").alias("rows")),
                   F.struct(F.lit(1).alias("target"), F.col("pos").cast("bigint").alias("rows")))
    return (both.select("grid_rows", F.inline(rows))
            .select("target", F.col("rows").cast("bigint"),
                    F.coalesce(F.try_divide(F.col("rows").cast("double"), F.col("grid_rows")),
                               F.lit(0.0)).alias("share")))


def panel_summary(panel: DensePanel) -> DataFrame:
    t = panel.totals()
    pos = panel.keys.agg(F.count(F.lit(1)).alias("positives"))
    return t.crossJoin(pos).select("weeks", "customers", "products",
                                   F.col("grid_rows").alias("rows"), "positives")


def approx_panel_summary(tx: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of the panel's dimensions; one pass, no shuffle
    of keys (sketches merge map-side)."""
    lines = positive_transactions(tx).withColumn("week_start", week_start("purchase_date"))
    est = lines.agg(
        F.approx_count_distinct("customer_id", rsd).alias("customers"),
        F.approx_count_distinct("product_id", rsd).alias("products"),
        F.approx_count_distinct("week_start", rsd).alias("weeks"),
        F.approx_count_distinct(F.xxhash64("customer_id", "product_id", "week_start"),
                                rsd).alias("pair_weeks"))
    return est.withColumn("rows", F.col("customers") * F.col("products") * F.col("weeks"))


def approx_quantiles(values: DataFrame, col: str, qs=(0.25, 0.5, 0.75),
                     accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna quartile estimates (rank error about n / accuracy) and
    the IQR between the 0.75 and 0.25 estimates."""
    est = values.agg(F.percentile_approx(col, list(qs), accuracy).alias("v"))
    levels = F.array(*[F.lit(float(q)) for q in qs])
    rows = F.arrays_zip(levels.alias("q"), F.col("v").alias("value"))
    lo, hi = qs.index(0.25), qs.index(0.75)
    return (est.select(F.inline(rows), (F.get("v", hi) - F.get("v", lo)).alias("iqr"))
            .select(F.col("q").cast("double"), F.col("value").cast("double"),
                    F.col("iqr").cast("double")))


def histogram(values: DataFrame, col: str, bins: int = 20, by: str | None = None,
              weight: str | None = None) -> DataFrame:
    """Equal-width histogram from the minimum to the maximum, last bin closed,
    every bin returned (empty ones with n = 0).  All values fall in bin 1
    when min = max.  ``by`` builds one histogram per group; ``weight`` counts
    each value that many times."""
    keys = [by] if by else []
    w = F.col(weight) if weight else F.lit(1)
    counts = values.groupBy(*keys, col).agg(F.sum(w).alias("_n"))
    bounds = counts.groupBy(*keys).agg(F.min(col).alias("_lo"), F.max(col).alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / bins
    x = F.col(col).cast("double")
    b = F.when(F.col("_hi") == F.col("_lo"), F.lit(1)).otherwise(
        F.least(F.floor((x - F.col("_lo")) / width).cast("int") + 1, F.lit(bins)))
    if keys:
        joined = counts.join(F.broadcast(bounds), keys)
    else:
        joined = counts.crossJoin(F.broadcast(bounds))
    per_bin = joined.withColumn("bin", b).groupBy(*keys, "bin").agg(F.sum("_n").alias("n"))
    grid = bounds.crossJoin(F.broadcast(values.sparkSession.range(1, bins + 1)
                                        .select(F.col("id").cast("int").alias("bin"))))
    lo, hi = F.col("_lo").cast("double"), F.col("_hi").cast("double")
    step = (hi - lo) / bins
    out = (grid.join(per_bin, keys + ["bin"], "left")
           .select(*keys, "bin",
                   (lo + (F.col("bin") - 1) * step).alias("bin_lo"),
                   F.when(F.col("bin") == bins, hi).otherwise(lo + F.col("bin") * step)
                   .alias("bin_hi"),
                   F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))
    return out


def density_curve(values: DataFrame, col: str, points: int = 100) -> DataFrame:
    """Gaussian kernel density on ``points`` evenly spaced x from min to max,
    bandwidth = sample standard deviation * n^(-1/5).  Values are first
    reduced to (value, count) so the work is distinct values x points.
    Empty when the bandwidth is 0 or there are fewer than two values."""
    counts = values.groupBy(col).agg(F.count(F.lit(1)).alias("_c"))
    stats = values.agg(F.count(col).alias("_n"), F.stddev_samp(col).alias("_sd"),
                       F.min(col).alias("_lo"), F.max(col).alias("_hi"))
    stats = (stats.withColumn("_h", F.col("_sd") * F.pow(F.col("_n").cast("double"), -0.2))
             .filter((F.col("_n") >= 2) & (F.col("_h") > 0)))
    spark = values.sparkSession
    grid = (spark.range(points).select(F.col("id").cast("int").alias("point"))
            .crossJoin(F.broadcast(stats))
            .withColumn("x", F.col("_lo") + F.col("point") * (F.col("_hi") - F.col("_lo"))
                        / (points - 1)))
    z = (F.col("x") - F.col(col)) / F.col("_h")
    k = F.col("_c") * F.exp(-z * z / 2) / math.sqrt(2 * math.pi)
    return (counts.crossJoin(F.broadcast(grid))
            .groupBy("point", "x", "_n", "_h").agg(F.sum(k).alias("_s"))
            .select("point", F.col("x").cast("double"),
                    (F.col("_s") / (F.col("_n") * F.col("_h"))).alias("density")))


def split_distribution(panel: DensePanel, bins: int = 50) -> DataFrame:
    """Per non-empty split: 50-bin histogram of the rows' week (days since
    1970-01-01), weighted by rows per week, and the split's size."""
    weeks = panel.week_counts().withColumn("day", F.datediff("week_start", F.lit("1970-01-01")))
    hist = histogram(weeks, "day", bins, by="split", weight="rows")
    sizes = weeks.groupBy("split").agg(F.sum("rows").alias("split_rows"))
    return (hist.join(sizes, "split")
            .filter(F.col("split_rows") > 0)
            .select("split", "bin", "bin_lo", "bin_hi", "n", F.col("split_rows").cast("bigint")))


def panel_preview(panel: DensePanel, n: int = 5) -> DataFrame:
    """The first n panel rows by (customer, product, week), without building
    the panel: the first customers, products and weeks suffice."""
    keys = panel.keys
    first_c = keys.select("customer_id").distinct().orderBy("customer_id").limit(n)
    first_p = keys.select("product_id").distinct().orderBy("product_id").limit(n)
    first_w = keys.select("week_start").distinct().orderBy("week_start").limit(n)
    grid = first_c.crossJoin(first_p).crossJoin(first_w)
    labelled = (grid.join(keys.withColumn("target", F.lit(1)),
                          ["customer_id", "product_id", "week_start"], "left")
                .withColumn("target", F.coalesce("target", F.lit(0)).cast("int")))
    return labelled.orderBy("customer_id", "product_id", "week_start").limit(n)

"""Purchase behaviour and data-quality summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketcast.functions.dates import week_start
from basketcast.operators.transactions import positive_transactions


def repurchase_intervals(tx: DataFrame) -> DataFrame:
    """Per product: days between consecutive purchase days of the same
    customer, summarised.  The window is partitioned by (customer, product),
    so a product bought by everyone is still spread over many tasks."""
    days = (positive_transactions(tx)
            .select("customer_id", "product_id", F.to_date("purchase_date").alias("day"))
            .distinct())
    w = Window.partitionBy("customer_id", "product_id").orderBy("day")
    gaps = days.withColumn("gap", F.datediff("day", F.lag("day").over(w)))
    return (gaps.groupBy("product_id").agg(
        F.count_distinct("customer_id").alias("customers"),
        F.count("gap").alias("intervals"),
        F.avg("gap").alias("mean_days"),
        F.min("gap").alias("min_days"),
        F.max("gap").alias("max_days")))


def customer_activity(tx: DataFrame, outlets: DataFrame) -> DataFrame:
    """Per buying customer: lines, orders, products, active weeks, items and
    the first and last purchase, and whether the outlet is registered."""
    pos = positive_transactions(tx)
    per = (pos.groupBy("customer_id", "order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("items").alias("items"),
        F.min("purchase_date").alias("first_purchase"), F.max("purchase_date").alias("last_purchase"))
        .groupBy("customer_id").agg(
        F.sum("lines").alias("lines"), F.count("order_id").alias("orders"), F.sum("items").alias("items"),
        F.min("first_purchase").alias("first_purchase"), F.max("last_purchase").alias("last_purchase")))
    # Distinct products and weeks come from their few combinations, not from every line.
    for name, value in (("products", F.col("product_id")), ("active_weeks", week_start("purchase_date"))):
        distinct = pos.select(F.col("customer_id").alias("_c"), value.alias("_value")).distinct()
        counts = distinct.groupBy("_c").agg(F.count("_value").alias(name))
        per = per.join(counts, F.col("customer_id").eqNullSafe(F.col("_c"))).drop("_c")
    per = per.select("customer_id", "lines", "orders", "products", "active_weeks", "items", "first_purchase",
                     "last_purchase")
    known = outlets.select("customer_id").distinct().withColumn("registered", F.lit(True))
    return (per.join(known, "customer_id", "left")
            .withColumn("registered", F.coalesce("registered", F.lit(False))))


def data_validity(frames: dict[str, DataFrame], outlets: DataFrame,
                  products: DataFrame) -> DataFrame:
    """Per transaction table and check, the number of failing rows: missing,
    zero, negative, fractional and huge quantities, exact repeated rows and
    ids unknown to the dimensions."""
    x = F.col("items")
    missing = x.isNull() | F.isnan(x)
    outlet_ids = outlets.select("customer_id").distinct().withColumn("_known_c", F.lit(1))
    product_ids = products.select("product_id").distinct().withColumn("_known_p", F.lit(1))
    parts = []
    for name, df in frames.items():
        flagged = (df.join(outlet_ids, "customer_id", "left")
                   .join(product_ids, "product_id", "left"))
        counts = flagged.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(missing).alias("missing_items"),
            F.count_if(~missing & (x == 0)).alias("zero_items"),
            F.count_if(~missing & (x < 0)).alias("negative_items"),
            F.count_if(~missing & (x != F.floor(x))).alias("fractional_items"),
            F.count_if(~missing & (x >= 1000)).alias("huge_items"),
            F.count_if(F.col("_known_c").isNull()).alias("unknown_customer"),
            F.count_if(F.col("_known_p").isNull()).alias("unknown_product"))
        distinct_rows = df.distinct().agg(F.count(F.lit(1)).alias("distinct_rows"))
        both = counts.crossJoin(distinct_rows).withColumn(
            "repeated_rows", F.col("rows") - F.col("distinct_rows"))
        checks = ["missing_items", "zero_items", "negative_items", "fractional_items",
                  "huge_items", "repeated_rows", "unknown_customer", "unknown_product"]
        stack = F.array(*[F.struct(F.lit(c).alias("check_name"),
                                   F.col(c).cast("bigint").alias("failing_rows")) for c in checks])
        parts.append(both.select(F.lit(name).alias("table_name"), "rows", F.inline(stack)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "check_name", "failing_rows",
                      F.col("rows").cast("bigint").alias("rows"))


def drift_profile(history: DataFrame, batches: DataFrame) -> DataFrame:
    """Per source (history as batch 0, then each batch): quantity profile of
    its lines and the change of the positive mean against the history."""
    x = F.col("items")
    missing = x.isNull() | F.isnan(x)
    positive = ~missing & (x > 0)
    rows = (history.select(F.lit(0).alias("batch_id"), "items")
            .unionByName(batches.select(F.col("batch_id").cast("int"), "items")))
    prof = rows.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(positive).alias("positive_lines"),
        F.avg(F.when(positive, x)).alias("mean_items"),
        F.percentile(F.when(positive, x), 0.25).alias("p25_items"),
        F.percentile(F.when(positive, x), 0.5).alias("median_items"),
        F.percentile(F.when(positive, x), 0.75).alias("p75_items"),
        F.avg((~missing & (x == 0)).cast("double")).alias("zero_share"),
        F.avg((~missing & (x < 0)).cast("double")).alias("negative_share"),
        F.avg(missing.cast("double")).alias("missing_share"))
    base = prof.filter(F.col("batch_id") == 0).select(F.col("mean_items").alias("_base"))
    return (prof.crossJoin(F.broadcast(base))
            .withColumn("mean_delta", F.col("mean_items") - F.col("_base"))
            .drop("_base"))


def churn_flags(keys: DataFrame, quiet_weeks: int = 4) -> DataFrame:
    """Per buying customer: the last week with a purchase, whole weeks since
    then (against the latest week in the data), the size of that last basket,
    and whether the customer has been quiet for more than ``quiet_weeks``."""
    latest = keys.agg(F.max("week_start").alias("_latest"))
    last = keys.groupBy("customer_id").agg(F.max("week_start").alias("last_week"))
    basket = (keys.join(last, (keys["customer_id"] == last["customer_id"])
                        & (keys["week_start"] == last["last_week"]), "left_semi")
              .groupBy("customer_id").agg(F.count(F.lit(1)).alias("last_basket_products")))
    weeks = (F.datediff("_latest", "last_week") / 7).cast("int")
    return (last.join(basket, "customer_id").crossJoin(F.broadcast(latest))
            .select("customer_id", "last_week", weeks.alias("weeks_since"),
                    "last_basket_products", (weeks > quiet_weeks).alias("churned")))

"""Purchase history known before each week of the dense panel.

Counts are carried along the weeks once per customer, once per product and once per
pair that ever bought, as arrays with one place per panel week.  Each customer brings
its own purchases to every product, and only the last step unfolds the weeks: neither
pairs nor panel rows are shuffled, joined or sorted with their past.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketcast.operators.common import bounded_broadcast
from basketcast.operators.panel import KEYS, is_among, purchases_by_customer

# Products, each with an array of counts, that are broadcast.
PRODUCT_BROADCAST_ROWS = 10_000
HISTORY_COLUMNS = ["pair_weeks", "pair_gap", "customer_weeks", "customer_gap", "product_customers"]


def _weeks_before(weeks: Column) -> tuple[Column, Column]:
    """For each week of ``calendar``: how many of the sorted ``weeks`` lie before it,
    and how many calendar weeks ago the latest of them was (null without one)."""
    count = F.transform("calendar", lambda w: F.size(F.filter(weeks, lambda x: x < w)))
    gap = F.transform("calendar", lambda w: F.floor(
        F.datediff(w, F.array_max(F.filter(weeks, lambda x: x < w))) / 7).cast("int"))
    return count, gap


def history_features(keys: DataFrame, between: tuple[date | None, date | None] | None = None) -> DataFrame:
    """One row for each customer x product x week of the panel with the positive weekly
    ``keys``: its target and what was known before its week.  ``between`` keeps the weeks
    from its first to its second date, none if these are null.

    pair_weeks and pair_gap: weeks in which the customer had bought the product, and
    calendar weeks since the latest; customer_weeks and customer_gap: the same for any
    product; product_customers: customers that had bought the product.  Counts are 0
    and gaps null without history."""
    calendar = F.broadcast(keys.agg(F.sort_array(F.collect_set("week_start")).alias("calendar")))

    weeks = F.array_distinct(F.flatten(F.map_values("bought")))
    customers = purchases_by_customer(keys).withColumn("weeks", weeks).crossJoin(calendar)
    count, gap = _weeks_before(F.col("weeks"))
    customers = customers.select("customer_id", "bought", count.alias("c_weeks"), gap.alias("c_gap"))

    new_customers = (keys.groupBy("customer_id", "product_id").agg(F.min("week_start").alias("week"))
                     .groupBy("product_id", "week").agg(F.count("*").alias("n"))
                     .groupBy("product_id").agg(F.collect_list(F.struct("week", "n")).alias("new")))
    known = F.transform("calendar", lambda w: F.aggregate(
        F.filter("new", lambda x: x["week"] < w), F.lit(0).cast("bigint"), lambda n, x: n + x["n"]))
    places = F.transform("calendar", lambda w, i: F.struct(i.alias("i"), w.alias("week_start")))
    if between is not None:
        first, last = (F.lit(day).cast("date") for day in between)
        places = F.filter(places, lambda x: x["week_start"].between(first, last))
    products = bounded_broadcast(new_customers.crossJoin(calendar).select(
        "product_id", "calendar", known.alias("p_customers"), places.alias("places")), PRODUCT_BROADCAST_ROWS)

    rows = customers.crossJoin(products).withColumn("bought", F.try_element_at("bought", F.col("product_id")))
    count, gap = _weeks_before(F.col("bought"))
    rows = rows.withColumn("b_weeks", F.when(F.col("bought").isNotNull(), count)).withColumn(
        "b_gap", F.when(F.col("bought").isNotNull(), gap))
    rows = rows.select("*", F.inline("places"))
    at = lambda c: F.get(c, F.col("i"))
    return rows.select(
        *KEYS, F.coalesce(at("b_weeks"), F.lit(0)).cast("bigint").alias("pair_weeks"), at("b_gap").alias("pair_gap"),
        at("c_weeks").cast("bigint").alias("customer_weeks"), at("c_gap").alias("customer_gap"),
        at("p_customers").alias("product_customers"), is_among("week_start", "bought").alias("target"))

"""Weekly purchase panels.

Two panels exist.  The *dense* panel (the deployed one) is every observed
customer x every observed product x every observed week, labelled 1 where the
pair bought that week.  The *active* panel (the study's) is every customer-ISO
week with a non-negative line x the whole catalogue.

Materialising a panel costs customers x products x weeks rows, so everything
that only needs counts is computed from the weekly positive keys instead:
negatives are ``grid size - positives``.  Only callers that need panel rows
build the grid, as customers (distributed) x products x weeks (small, counted,
then broadcast).  Each customer brings its own purchases along, so panel rows are
labelled where they arise: they are never shuffled, and leave in key order, which
columnar files pack well.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcast.functions.dates import iso_monday, iso_week, iso_year, week_start
from basketcast.operators.common import BROADCAST_ROW_LIMIT, bounded_broadcast
from basketcast.operators.transactions import positive_transactions, valid_transactions
from basketcast.session import materialize

KEYS = ["customer_id", "product_id", "week_start"]
# Positive keys broadcast when labelling a grid: about 40 MB of hash table.
LABEL_BROADCAST_ROWS = 1_000_000
TRAIN_FRACTION = 0.6
VALID_FRACTION = 0.8


def with_week(df: DataFrame, date_col: str = "purchase_date") -> DataFrame:
    return df.withColumn("week_start", week_start(date_col))


def weekly_purchases(tx: DataFrame) -> DataFrame:
    """Per (customer, product, Monday) of positive lines: summed items and
    target 1.  Partial sums happen map-side before the shuffle."""
    return (with_week(positive_transactions(tx))
            .groupBy(*KEYS)
            .agg(F.sum("items").alias("items"))
            .withColumn("target", F.lit(1)))


def weekly_purchases_iso(history: DataFrame) -> DataFrame:
    """Per (customer, product, ISO year, ISO week) of non-negative lines:
    summed items, earliest line date and target = summed items > 0."""
    rows = valid_transactions(history).select(
        "customer_id", "product_id", "purchase_date", "items",
        iso_year("purchase_date").alias("iso_year"), iso_week("purchase_date").alias("iso_week"))
    return (rows.groupBy("customer_id", "product_id", "iso_year", "iso_week")
            .agg(F.sum("items").alias("items"), F.min("purchase_date").alias("first_date"))
            .withColumn("target", (F.col("items") > 0).cast("int")))


def positive_keys(tx: DataFrame) -> DataFrame:
    """Distinct (customer, product, Monday) with a positive line: the panel's
    target-1 rows."""
    return with_week(positive_transactions(tx)).select(*KEYS).distinct()


def _frac(f: float) -> F.Column:
    return F.lit(Decimal(str(f))).cast("decimal(10,6)")


def split_bounds(first: F.Column, last: F.Column, train_fraction: float = TRAIN_FRACTION,
                 valid_fraction: float = VALID_FRACTION) -> tuple[F.Column, F.Column]:
    """Cut-off dates: first + floor(f * span) days, with exact decimal arithmetic."""
    span = F.datediff(last, first)
    train_end = F.date_add(first, F.floor(span * _frac(train_fraction)).cast("int"))
    valid_end = F.date_add(first, F.floor(span * _frac(valid_fraction)).cast("int"))
    return train_end, valid_end


def split_label(week: F.Column, train_end: F.Column, valid_end: F.Column) -> F.Column:
    return (F.when(week <= train_end, "train")
            .when(week <= valid_end, "valid")
            .otherwise("test"))


@dataclass
class DensePanel:
    """The deployed panel of a set of transactions, described by its positive
    weekly keys.  Everything here is lazy."""

    keys: DataFrame
    train_fraction: float = TRAIN_FRACTION
    valid_fraction: float = VALID_FRACTION

    @classmethod
    def from_transactions(cls, tx: DataFrame, materialized: bool = True, **kw) -> "DensePanel":
        """Panel of the positive lines of ``tx``.  The weekly keys are read by
        several aggregates, so by default they are computed once and
        checkpointed (far fewer rows than the order lines they come from)."""
        keys = positive_keys(tx)
        return cls(materialize(keys) if materialized else keys, **kw)

    def totals(self) -> DataFrame:
        """One row: customers, products, weeks, first_week, last_week,
        train_end, valid_end, grid_rows (= customers x products x weeks)."""
        t = self.keys.agg(
            F.count_distinct("customer_id").alias("customers"),
            F.count_distinct("product_id").alias("products"),
            F.count_distinct("week_start").alias("weeks"),
            F.min("week_start").alias("first_week"),
            F.max("week_start").alias("last_week"))
        train_end, valid_end = split_bounds(F.col("first_week"), F.col("last_week"),
                                            self.train_fraction, self.valid_fraction)
        return (t.withColumn("train_end", train_end)
                .withColumn("valid_end", valid_end)
                .withColumn("grid_rows", F.col("customers") * F.col("products") * F.col("weeks")))

    def week_counts(self) -> DataFrame:
        """One row per panel week: split, rows (customers x products) and
        positives.  Grid-free: only the positive keys are aggregated."""
        per_week = self.keys.groupBy("week_start").agg(F.count(F.lit(1)).alias("positives"))
        return (per_week.crossJoin(F.broadcast(self.totals()))
                .select("week_start",
                        split_label(F.col("week_start"), F.col("train_end"),
                                    F.col("valid_end")).alias("split"),
                        (F.col("customers") * F.col("products")).alias("rows"),
                        "positives"))

    def split_counts(self) -> DataFrame:
        """Per split: rows and positives, grid-free."""
        return (self.week_counts().groupBy("split")
                .agg(F.sum("rows").alias("rows"), F.sum("positives").alias("positives")))

    def keys_with_split(self) -> DataFrame:
        totals = self.totals().select("train_end", "valid_end")
        return (self.keys.crossJoin(F.broadcast(totals))
                .withColumn("split", split_label(F.col("week_start"), F.col("train_end"),
                                                 F.col("valid_end")))
                .drop("train_end", "valid_end"))

    def split_rows(self, split: str, max_rows: int | None = None) -> DataFrame:
        """The labelled panel rows of one split.  ``max_rows`` keeps about as many,
        chosen by a hash of the keys before they are labelled."""
        weeks = self.week_counts().filter(F.col("split") == split).select("week_start")
        share = 1.0
        if max_rows is not None:
            size = self.split_counts().filter(F.col("split") == split).agg(F.sum("rows")).first()[0]
            share = max_rows / max(size or 0, max_rows)
        return self._labelled(weeks, share=share)

    def _labelled(self, weeks: DataFrame, limit: int = BROADCAST_ROW_LIMIT, share: float = 1.0) -> DataFrame:
        """Every customer x product in each of ``weeks``, or about a ``share`` of these
        rows, with target 1 where the pair bought."""
        products = bounded_broadcast(self.keys.select("product_id").distinct(), limit)
        pairs = purchases_by_customer(self.keys).crossJoin(products).select(
            "customer_id", "product_id", F.try_element_at("bought", F.col("product_id")).alias("bought"))
        rows = pairs.crossJoin(F.broadcast(weeks))
        if share < 1:
            rows = rows.filter(F.pmod(F.xxhash64(*KEYS), F.lit(1 << 30)) / (1 << 30) < share)
        return rows.select(*KEYS, is_among("week_start", "bought").alias("target"))

    def pair_counts(self, split: str = "train") -> DataFrame:
        """Every customer x product of the panel with the number of the split's weeks
        in which the pair bought (pos) and did not (neg)."""
        weeks = self.week_counts().filter(F.col("split") == split).agg(F.count(F.lit(1)).alias("weeks"))
        bought = (self.keys_with_split().filter(F.col("split") == split)
                  .groupBy("customer_id", "product_id").agg(F.count(F.lit(1)).alias("pos")))
        products = bounded_broadcast(self.keys.select("product_id").distinct())
        pairs = self.keys.select("customer_id").distinct().crossJoin(products)
        pos = F.coalesce("pos", F.lit(0).cast("bigint"))
        return (pairs.join(bought, ["customer_id", "product_id"], "left").crossJoin(F.broadcast(weeks))
                .select("customer_id", "product_id", pos.alias("pos"), (F.col("weeks") - pos).alias("neg")))

    def expand_pairs(self, pairs: DataFrame, split: str) -> DataFrame:
        """The labelled rows of a split with the columns of their pair in ``pairs``."""
        weeks = self.week_counts().filter(F.col("split") == split).select("week_start")
        return label_grid(pairs.crossJoin(F.broadcast(weeks)), self.keys, KEYS)

    def rows(self, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
        """The labelled panel."""
        return self._labelled(self.keys.select("week_start").distinct(), limit)

    def rows_with_split(self, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
        totals = self.totals().select("train_end", "valid_end")
        return (self.rows(limit).crossJoin(F.broadcast(totals))
                .withColumn("split", split_label(F.col("week_start"), F.col("train_end"),
                                                 F.col("valid_end")))
                .drop("train_end", "valid_end"))


def purchases_by_customer(keys: DataFrame) -> DataFrame:
    """One row per customer of the distinct weekly ``keys``: ``bought`` maps each of its
    products to the weeks in which it bought them.  No customer's map outgrows its own
    panel rows."""
    known = F.col("customer_id").isNotNull() & F.col("product_id").isNotNull()
    return (keys.repartition("customer_id").groupBy("customer_id", "product_id")
            .agg(F.collect_list("week_start").alias("weeks")).groupBy("customer_id")
            .agg(F.map_from_entries(F.collect_list(F.when(known, F.struct("product_id", "weeks")))).alias("bought")))


def is_among(value: str, values: str) -> F.Column:
    """1 where the array ``values`` holds ``value``, else 0, also for nulls."""
    return F.coalesce(F.array_contains(values, F.col(value)), F.lit(False)).cast("int")


def cross_grid(customers: DataFrame, products: DataFrame, weeks: DataFrame,
               limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """customers x products x weeks.  Products x weeks is broadcast when
    counting shows it is small, so the customers side is never shuffled; a
    larger catalogue is joined as a distributed cartesian product.  The
    calendar bounds the weeks."""
    if products.count() * weeks.count() <= limit:
        small = products.crossJoin(weeks)
        return customers.crossJoin(F.broadcast(small))
    return customers.crossJoin(F.broadcast(weeks)).crossJoin(products)


def label_grid(grid: DataFrame, positives: DataFrame, keys: list[str],
               broadcast_limit: int = LABEL_BROADCAST_ROWS) -> DataFrame:
    """target = 1 where the grid key is among the positive keys, else 0.

    When a bounded count shows the positive keys are few enough, they are
    broadcast so the grid (the big side) is labelled where it was generated,
    without a shuffle; otherwise both sides shuffle on the full key.
    """
    pos = positives.select(*keys).withColumn("target", F.lit(1))
    if broadcast_limit > 0:
        pos = bounded_broadcast(pos, broadcast_limit)
    return (grid.join(pos, keys, "left")
            .withColumn("target", F.coalesce(F.col("target"), F.lit(0)).cast("int")))


def active_panel(history: DataFrame, products: DataFrame,
                 limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """The study panel: distinct active (customer, ISO week) of non-negative
    lines x every catalogue product, labelled by the ISO weekly purchases."""
    week = ["customer_id", "iso_year", "iso_week"]
    bought = (F.col("target") == 1) & F.col("customer_id").isNotNull() & F.col("iso_week").isNotNull()
    active = (weekly_purchases_iso(history).groupBy(*week)
              .agg(F.collect_list(F.when(bought, F.col("product_id"))).alias("bought"))
              .withColumn("week_start", iso_monday("iso_year", "iso_week")))
    catalogue = bounded_broadcast(products.select("product_id").distinct(), limit)
    return active.crossJoin(catalogue).select("customer_id", "product_id", "iso_year", "iso_week", "week_start",
                                              is_among("product_id", "bought").alias("target"))


def next_week(keys_or_tx: DataFrame) -> DataFrame:
    """One row: the latest week with a positive line and the week after it."""
    return (keys_or_tx.agg(F.max("week_start").alias("last_week"))
            .withColumn("next_week", F.date_add("last_week", 7)))

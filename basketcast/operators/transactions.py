"""Transaction-level operators: stacking history with batches, the study and
training filters, dimension enrichment and the realised purchases of batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcast.operators.common import bounded_broadcast

TX_COLUMNS = ["customer_id", "product_id", "purchase_date", "order_id", "items"]


def append_batches(history: DataFrame, batches: DataFrame) -> DataFrame:
    """Every history and batch row aligned by name; duplicates kept, history
    rows carry a null ``batch_id``, late rows keep their own date."""
    hist = history.select(*TX_COLUMNS, F.lit(None).cast("int").alias("batch_id"))
    return hist.unionByName(batches.select(*TX_COLUMNS, F.col("batch_id").cast("int")))


def is_positive(c: str = "items") -> F.Column:
    """A real purchase: a quantity above 0 (null and NaN are not).  The
    comparison is pushed down to the Parquet scan."""
    return (F.col(c) > 0) & ~F.isnan(F.col(c))


def is_non_negative(c: str = "items") -> F.Column:
    return (F.col(c) >= 0) & ~F.isnan(F.col(c))


def clean_items(df: DataFrame, c: str = "items") -> DataFrame:
    """NaN quantities as null, for output only: applied before a filter it
    would keep the filter from reaching the scan."""
    return df.withColumn(c, F.nanvl(F.col(c), F.lit(None).cast("double")))


def valid_transactions(tx: DataFrame) -> DataFrame:
    """Lines with a non-negative quantity (zero kept, null, NaN and returns
    dropped): the input of the study panel."""
    return tx.filter(is_non_negative())


def positive_transactions(tx: DataFrame) -> DataFrame:
    """Lines with a positive quantity: the input of training, scoring and drift."""
    return tx.filter(is_positive())


def enrich_dimensions(rows: DataFrame, outlets: DataFrame, products: DataFrame,
                      broadcast_dims: bool = True) -> DataFrame:
    """Attach outlet and product attributes by id; unknown ids keep the row
    with null attributes.  Dimensions are broadcast only after a row count
    shows they are small; the keys are unique, so row counts never change."""
    out = outlets
    prod = products
    if broadcast_dims:
        out = bounded_broadcast(outlets)
        prod = bounded_broadcast(products)
    return rows.join(out, "customer_id", "left").join(prod, "product_id", "left")


def realised_purchases(batches: DataFrame) -> DataFrame:
    """Distinct (batch, customer, product, purchase time) of positive batch
    lines; a line sent in two batches counts in both."""
    return (positive_transactions(batches)
            .select("batch_id", "customer_id", "product_id", "purchase_date")
            .distinct())


def realised_pairs(batches: DataFrame) -> DataFrame:
    """Distinct (batch, customer, product) bought in each batch."""
    return (positive_transactions(batches)
            .select("batch_id", "customer_id", "product_id")
            .distinct())

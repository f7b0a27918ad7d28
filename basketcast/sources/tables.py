"""Typed readers for the input tables.

Each reader selects the required columns by name (case-insensitively) and casts
them to the engine's types.  Quantities are left as stored so that filters on
them reach the Parquet scan; the quantity filters in
``basketcast.operators.transactions`` treat NaN as missing (in Spark
``NaN > 0`` is true), and jobs that return quantities print NaN as null.
Dimension attributes turn NaN into null on read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, IntegralType, StringType

from basketcast.functions.dates import to_timestamp_ntz
from basketcast.functions.text import batch_number

# Required columns of each input table, in their stored order.
REQUIRED_COLUMNS: dict[str, list[str]] = {
    "purchases": ["customer_id", "product_id", "purchase_date", "order_id", "items"],
    "purchase_batches": ["customer_id", "product_id", "purchase_date", "order_id", "items",
                         "batch_file"],
    "outlets": ["customer_id", "region_id", "customer_type", "Y", "X",
                "num_deliver_per_week", "num_visit_per_week"],
    "products": ["product_id", "brand", "category", "sub_category", "segment", "package",
                 "size"],
}

OUTLET_NUMERIC = ["region_id", "Y", "X", "num_deliver_per_week", "num_visit_per_week"]
OUTLET_TEXT = ["customer_type"]
PRODUCT_NUMERIC = ["size"]
PRODUCT_TEXT = ["brand", "category", "sub_category", "segment", "package"]


class MissingColumnsError(ValueError):
    """A table lacks columns the jobs require."""


def resolve_columns(df: DataFrame, required: list[str], table: str) -> dict[str, str]:
    """Map each required name to the stored name, matching without case."""
    stored = {c.lower(): c for c in df.columns}
    missing = [c for c in required if c.lower() not in stored]
    if missing:
        raise MissingColumnsError(f"{table} lacks required columns: {', '.join(sorted(missing))}")
    return {c: stored[c.lower()] for c in required}


def _no_nan(c) -> F.Column:
    return F.nanvl(c, F.lit(None).cast("double"))


def _transactions(df: DataFrame, table: str) -> DataFrame:
    names = resolve_columns(df, REQUIRED_COLUMNS[table], table)
    date_type = df.schema[names["purchase_date"]].dataType
    date = to_timestamp_ntz(names["purchase_date"], date_type)
    cols = [
        F.col(names["customer_id"]).cast("bigint").alias("customer_id"),
        F.col(names["product_id"]).cast("bigint").alias("product_id"),
        date.alias("purchase_date"),
        F.col(names["order_id"]).cast("bigint").alias("order_id"),
        F.col(names["items"]).cast("double").alias("items"),
    ]
    if table == "purchase_batches":
        cols.append(F.col(names["batch_file"]).cast("string").alias("batch_file"))
    return df.select(*cols)


def read_purchases(spark: SparkSession, path: str) -> DataFrame:
    """Order-line history: customer_id, product_id, purchase_date (zone-less
    timestamp), order_id, items."""
    return _transactions(spark.read.parquet(path), "purchases")


def read_purchase_batches(spark: SparkSession, path: str) -> DataFrame:
    """Weekly batch drops: the history columns plus ``batch_file`` and the
    numeric ``batch_id`` taken from it.  Integer dates are epoch milliseconds."""
    df = _transactions(spark.read.parquet(path), "purchase_batches")
    return df.withColumn("batch_id", batch_number("batch_file"))


def batches_from_frame(df: DataFrame) -> DataFrame:
    """Type an in-memory or streamed batch frame the same way as the reader."""
    return _transactions(df, "purchase_batches").withColumn(
        "batch_id", batch_number("batch_file"))


def purchases_from_frame(df: DataFrame) -> DataFrame:
    """Type an in-memory history frame the same way as the reader."""
    return _transactions(df, "purchases")


def outlets_from_frame(df: DataFrame) -> DataFrame:
    names = resolve_columns(df, REQUIRED_COLUMNS["outlets"], "outlets")
    return df.select(
        F.col(names["customer_id"]).cast("bigint").alias("customer_id"),
        F.col(names["region_id"]).cast("int").alias("region_id"),
        F.col(names["customer_type"]).cast("string").alias("customer_type"),
        _no_nan(F.col(names["Y"]).cast("double")).alias("Y"),
        _no_nan(F.col(names["X"]).cast("double")).alias("X"),
        F.col(names["num_deliver_per_week"]).cast("int").alias("num_deliver_per_week"),
        F.col(names["num_visit_per_week"]).cast("int").alias("num_visit_per_week"),
    )


def products_from_frame(df: DataFrame) -> DataFrame:
    names = resolve_columns(df, REQUIRED_COLUMNS["products"], "products")
    return df.select(
        F.col(names["product_id"]).cast("bigint").alias("product_id"),
        *[F.col(names[c]).cast("string").alias(c) for c in PRODUCT_TEXT],
        _no_nan(F.col(names["size"]).cast("double")).alias("size"),
    )


def attributes_from_frame(df: DataFrame, key: str) -> DataFrame:
    """``key`` and every integer, floating-point (as double, NaN as null) and text
    column of a dimension, whatever their names; columns of other types are left out."""
    stored = resolve_columns(df, [key], "dimension")[key]
    cols = [F.col(stored).cast("bigint").alias(key)]
    for field in df.schema:
        if field.name != stored and isinstance(field.dataType, (IntegralType, FloatType, DoubleType)):
            cols.append(_no_nan(F.col(f"`{field.name}`").cast("double")).alias(field.name))
        elif field.name != stored and isinstance(field.dataType, StringType):
            cols.append(F.col(f"`{field.name}`"))
    return df.select(*cols)


def read_outlets(spark: SparkSession, path: str) -> DataFrame:
    """Customer dimension with NaN coordinates as nulls."""
    return outlets_from_frame(spark.read.parquet(path))


def read_products(spark: SparkSession, path: str) -> DataFrame:
    """Product dimension with a NaN size as null."""
    return products_from_frame(spark.read.parquet(path))


def read_pair_lines(spark: SparkSession, path: str) -> DataFrame:
    """Predicted-pair files stored one text line per row: file_name, line."""
    df = spark.read.parquet(path)
    names = resolve_columns(df, ["file_name", "line"], "pair_files")
    return df.select(F.col(names["file_name"]).alias("file_name"),
                     F.col(names["line"]).alias("line"))


def read_score_requests(spark: SparkSession, path: str) -> DataFrame:
    """Scoring-request log as typed: ids stay text until parsed."""
    df = spark.read.parquet(path)
    names = resolve_columns(df, ["request_id", "kind", "customer_id", "product_id", "as_of",
                                 "top_k"], "score_requests")
    return df.select(
        F.col(names["request_id"]).cast("bigint").alias("request_id"),
        F.col(names["kind"]).cast("string").alias("kind"),
        F.col(names["customer_id"]).cast("string").alias("customer_id"),
        F.col(names["product_id"]).cast("string").alias("product_id"),
        to_timestamp_ntz(names["as_of"], df.schema[names["as_of"]].dataType).alias("as_of"),
        F.col(names["top_k"]).cast("int").alias("top_k"),
    )


@dataclass
class Tables:
    """Lazily read input tables of one data folder."""

    spark: SparkSession
    data_dir: str

    def path(self, name: str) -> str:
        return f"{self.data_dir.rstrip('/')}/{name}.parquet"

    @property
    def purchases(self) -> DataFrame:
        return read_purchases(self.spark, self.path("purchases"))

    @property
    def batches(self) -> DataFrame:
        return read_purchase_batches(self.spark, self.path("purchase_batches"))

    @property
    def outlets(self) -> DataFrame:
        return read_outlets(self.spark, self.path("outlets"))

    @property
    def products(self) -> DataFrame:
        return read_products(self.spark, self.path("products"))

    @property
    def outlet_attributes(self) -> DataFrame:
        return attributes_from_frame(self.raw("outlets"), "customer_id")

    @property
    def product_attributes(self) -> DataFrame:
        return attributes_from_frame(self.raw("products"), "product_id")

    @property
    def pair_lines(self) -> DataFrame:
        return read_pair_lines(self.spark, self.path("pair_files"))

    @property
    def requests(self) -> DataFrame:
        return read_score_requests(self.spark, self.path("score_requests"))

    def raw(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))


def load_tables(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)

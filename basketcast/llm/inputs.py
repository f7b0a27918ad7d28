"""Reading text tables for the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_columns(spark: SparkSession, folder: str, table: str, **types: str) -> DataFrame:
    """The named columns of one table of ``folder``, cast to the given types.

    Only these columns are read; other columns of the table never meet the
    names that the operators use for their own."""
    rows = spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")
    return rows.select(*[F.col(name).cast(kind).alias(name) for name, kind in types.items()])


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Id and text of every document."""
    return read_columns(spark, folder, "documents", doc_id="bigint", text="string")


def labelled_sample(rows: DataFrame, key: str, max_rows: int, per: str | None = None) -> DataFrame:
    """At most ``max_rows`` of ``rows`` (of each value of ``per``, if given).

    Meant for fitting classifiers, whose training rows travel to the process
    that fits them.  The choice follows a hash of ``key`` alone, so a retried
    task or another partitioning gives the same sample."""
    order = [F.xxhash64(key), F.col(key)]
    if per is None:
        return rows.orderBy(*order).limit(max_rows)
    place = F.row_number().over(Window.partitionBy(per).orderBy(*order))
    return rows.select("*", place.alias("_place")).where(F.col("_place") <= max_rows).drop("_place")


def count_words(text: Column) -> Column:
    """Words of a text, taken as its blanks and line ends plus one; 0 for null
    and blank texts."""
    closed = F.replace(F.replace(text, F.lit(" "), F.lit("")), F.lit("\n"), F.lit(""))
    gaps = F.length(text) - F.length(closed)
    return F.when(has_words(text), gaps + 1).otherwise(0).cast("bigint")


def has_words(text: Column) -> Column:
    """Whether a text has anything but white space; false for null."""
    return F.coalesce(text.rlike(r"\S"), F.lit(False))

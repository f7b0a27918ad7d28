"""What the deployed tree sees of each dimension column over its training rows.

Every id of the panel has the same number of training rows, so statistics over ids
are those over rows, and the panel is never built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from basketcast.operators.quantiles import moments, quantiles, value_counts
from basketcast.session import materialize

SCHEMA = "table_name string, column_name string, category string, missing bigint, mean double, std double"


def input_statistics(ids: DataFrame, attributes: DataFrame, table: str, rows: int) -> DataFrame:
    """One row per numeric column, and per category of each text column, with its
    missing rows and the mean and population deviation of the filled column.

    ``ids`` is one column with the panel's ids, ``attributes`` the dimension with the
    same column, ``rows`` the number of training rows.  An id without attributes has
    nulls.  Nulls count as the median, or as the most frequent text (the smallest of
    equally frequent ones); a column without any value is left out."""
    data = materialize(ids.join(attributes, ids.columns, "left"))
    n = data.count()
    weight = rows // n if n else 0
    numeric = [f.name for f in data.schema if isinstance(f.dataType, NumericType)]
    text = [f.name for f in data.schema if isinstance(f.dataType, StringType)]
    out = _numeric(data, numeric, table, weight)
    return out.unionByName(_text(data, text, table, weight)) if text else out


def _numeric(data: DataFrame, cols: list[str], table: str, weight: int) -> DataFrame:
    counts = value_counts(data, cols)
    medians = {c: q[0] for c, q in quantiles(counts, [0.5]).items()}
    missing = {r["column"]: r["n"] for r in counts.where("value is null").collect()}
    fill = F.create_map(*[F.lit(x) for pair in medians.items() for x in pair] or [F.lit(""), F.lit(0.0)])
    filled = moments(counts.withColumn("value", F.coalesce("value", fill[F.col("column")])))
    return data.sparkSession.createDataFrame(
        [(table, c, None, missing.get(c, 0) * weight, filled[c]["mean"], filled[c]["sd"]) for c in medians], SCHEMA)


def _text(data: DataFrame, cols: list[str], table: str, weight: int) -> DataFrame:
    cells = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"`{c}`").alias("value")) for c in cols])
    counts = materialize(data.select(F.inline(cells)).groupBy("column", "value").agg(F.count("*").alias("n")))
    nulls = F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0))
    whole = counts.groupBy("column").agg(
        F.sum("n").alias("total"), nulls.alias("nulls"),
        F.min_by("value", F.when(F.col("value").isNotNull(), F.struct(-F.col("n"), "value"))).alias("mode"))
    share = (F.col("n") + F.when(F.col("value") == F.col("mode"), F.col("nulls")).otherwise(0)) / F.col("total")
    return counts.where("value is not null").join(F.broadcast(whole), "column").select(
        F.lit(table).alias("table_name"), F.col("column").alias("column_name"), F.col("value").alias("category"),
        (F.col("nulls") * weight).alias("missing"), share.alias("mean"), F.sqrt(share * (1 - share)).alias("std"))

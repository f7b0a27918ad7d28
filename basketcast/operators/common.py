"""Small helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketcast.session import materialize

# Largest side, in rows, that a job broadcasts after counting it.  Products
# and weeks stay far below it; a side above it is joined without a broadcast.
BROADCAST_ROW_LIMIT = 2_000_000
# Rows per block of a many-to-many join.
BLOCK_ROWS = 1_000


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double, 0 when the denominator is 0 or null."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def bounded_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only when counting shows at most ``limit`` rows;
    otherwise return it unchanged so Spark plans a shuffle instead."""
    return F.broadcast(df) if df.count() <= limit else df


def select_as(df: DataFrame, spec: dict[str, str]) -> DataFrame:
    """Select and cast columns to a declared output schema, in order."""
    return df.select(*[F.col(name).cast(dtype).alias(name) for name, dtype in spec.items()])


def number_rows(df: DataFrame, key: str) -> DataFrame:
    """Adds ``number``, 0 for the smallest ``key`` and so on without gaps.  Rows are
    counted per sorted partition, so none but these counts meet in one task."""
    at, part = F.col("_at"), F.shiftright("_at", 33)
    rows = materialize(df.orderBy(key).withColumn("_at", F.monotonically_increasing_id()))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n")).select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    number = at.bitwiseAND(F.lit((1 << 33) - 1)) + F.col("_start")
    return (rows.withColumn("_part", part).join(F.broadcast(starts), "_part")
            .withColumn("number", number).drop("_at", "_part", "_start"))


def in_blocks(df: DataFrame, group: str, column: str) -> DataFrame:
    """The rows of each ``group`` in arrays named ``column``, of about ``BLOCK_ROWS`` rows
    each however many the group has."""
    rest = [c for c in df.columns if c != group]
    blocks = bounded_broadcast(df.groupBy(group).agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("_blocks")))
    return (df.join(blocks, group).groupBy(group, F.pmod(F.xxhash64(*rest), F.col("_blocks")).alias("_block"))
            .agg(F.collect_list(F.struct(*rest)).alias(column)).drop("_block"))


def join_in_blocks(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """The inner join on ``key`` for sides that meet many to many, so that the result is
    far larger than both.  Blocks of rows are joined and dealt out evenly, and only then
    unfolded: no row of the result is shuffled, a frequent key is spread over all tasks,
    and the same right rows follow each left row, which columnar files pack well."""
    tasks = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = in_blocks(left, key, "_left").join(in_blocks(right, key, "_right"), key)
    return (blocks.repartition(tasks).select(key, "_right", F.inline("_left"))
            .select("*", F.inline("_right")).drop("_right"))

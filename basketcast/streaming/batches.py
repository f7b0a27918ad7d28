"""Streams over weekly batch files.

Batch files land in a folder (or are one growing table); each run of a job
processes the files that arrived since its checkpoint and stops
(``trigger(availableNow=True)``), so a daily schedule, a restart after a
crash, or a rerun on unchanged input all leave the same result.

* ``stream_score_batches`` scores every row of each arriving batch with a
  fixed model and writes the predicted pairs per batch.  Output files are
  appended, never replaced, and every pair of a batch is written once.
* ``stream_drift_monitor`` keeps per-batch counts and sums of positive lines
  in the stream's state store, so a restart resumes from the checkpointed
  totals instead of recounting; the running mean per batch is a cumulative
  sum over the (few) per-batch rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType, LongType, StringType, StructField, StructType,
)

from basketcast.functions.text import batch_number
from basketcast.operators.drift import DRIFT_THRESHOLD
from basketcast.operators.pair_rate import PAIR_KEYS
from basketcast.operators.transactions import is_positive
from basketcast.session import materialize, path_exists
from basketcast.sources.files import pairs_csv_path, read_pairs_csv
from basketcast.sources.tables import batches_from_frame

# Stored layout of a batch file: dates are epoch milliseconds.
BATCH_FILE_SCHEMA = StructType([
    StructField("customer_id", LongType()),
    StructField("product_id", LongType()),
    StructField("purchase_date", LongType()),
    StructField("order_id", LongType()),
    StructField("items", DoubleType()),
    StructField("batch_file", StringType()),
])


def read_batch_stream(spark: SparkSession, source: str) -> DataFrame:
    """Typed stream of the batch rows of a folder and its sub-folders.  All files
    that arrived since the last run form one micro-batch."""
    reader = spark.readStream.schema(BATCH_FILE_SCHEMA).option("recursiveFileLookup", "true")
    return batches_from_frame(reader.parquet(source))


def land_batches(spark: SparkSession, table: DataFrame, landing: str) -> Iterator[str]:
    """Copy each batch of ``table`` that has not landed yet into a folder of its
    own, in number order, and hand out its path.

    However the table is stored, a stream over ``landing`` then receives one
    whole batch at a time."""
    files = table.select("batch_file").distinct().where(F.col("batch_file").isNotNull())
    named = files.select("batch_file", batch_number("batch_file").alias("n")).orderBy("n", "batch_file")
    for row in named.collect():
        path = f"{landing}/{row['batch_file']}"
        if not path_exists(spark, f"{path}/_SUCCESS"):
            rows = table.where(F.col("batch_file") == row["batch_file"])
            rows.write.mode("append").parquet(path)
            yield path


def stored_once(spark: SparkSession, make: Callable[[], DataFrame], path: str) -> DataFrame:
    """``make()`` written to ``path`` on the first run, read back on every run."""
    if not path_exists(spark, f"{path}/_SUCCESS"):
        make().write.mode("append").parquet(path)
    return spark.read.parquet(path)


def stream_score_batches(spark: SparkSession, source: str, predicted: DataFrame,
                         out_dir: str, checkpoint: str) -> DataFrame:
    """Score newly arrived batch rows against a fixed set of predicted pairs.

    Appends, per micro-batch, each batch's predicted pairs to the headerless
    CSV folder ``pairs_batch_t<N>.csv`` and to a table of (batch_id,
    customer_id, product_id); returns the distinct scored pairs so far.
    """
    model = predicted.select(*PAIR_KEYS).distinct()

    def write(batch: DataFrame, epoch: int) -> None:
        scored = materialize(batch.select("batch_id", *PAIR_KEYS).distinct()
                             .join(model, PAIR_KEYS, "left_semi"))
        # Each output takes only the pairs it lacks, so neither a replayed
        # micro-batch nor a batch sent in several files writes a pair twice.
        known = scored_pairs(spark, out_dir)
        (scored.join(known, ["batch_id", *PAIR_KEYS], "left_anti").withColumn("epoch", F.lit(epoch))
         .write.mode("append").partitionBy("batch_id").parquet(f"{out_dir}/scored"))
        for row in scored.select("batch_id").distinct().orderBy("batch_id").collect():
            path = pairs_csv_path(out_dir, row["batch_id"])
            pairs = scored.filter(F.col("batch_id") == row["batch_id"]).select(*PAIR_KEYS)
            if path_exists(spark, path):
                pairs = pairs.join(read_pairs_csv(spark, path), PAIR_KEYS, "left_anti")
            pairs.write.mode("append").option("header", "false").csv(path)

    stream = read_batch_stream(spark, source)
    query = (stream.writeStream.foreachBatch(write)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return scored_pairs(spark, out_dir)


def scored_pairs(spark: SparkSession, out_dir: str) -> DataFrame:
    path = f"{out_dir}/scored"
    if not path_exists(spark, path):
        return spark.createDataFrame([], "batch_id int, customer_id bigint, product_id bigint")
    return (spark.read.parquet(path)
            .select(F.col("batch_id").cast("int"), *PAIR_KEYS).distinct())


def stream_drift_monitor(spark: SparkSession, source: str, history: DataFrame,
                         out_dir: str, checkpoint: str,
                         threshold: float = DRIFT_THRESHOLD) -> DataFrame:
    """Running mean of positive quantities as batches arrive, against the
    history baseline; one row per batch with the cumulative figures."""
    stream = read_batch_stream(spark, source)
    positive = is_positive()
    per_batch = stream.groupBy("batch_id").agg(
        F.count_if(positive).alias("lines"),
        F.sum(F.when(positive, F.col("items"))).alias("total"))

    def write(batch: DataFrame, epoch: int) -> None:
        # Update mode emits the full running totals of every batch that
        # changed; rows are appended with their micro-batch id and the
        # newest one per batch wins on read.
        batch.withColumn("epoch", F.lit(epoch)).write.mode("append").parquet(f"{out_dir}/totals")

    query = (per_batch.writeStream.outputMode("update").foreachBatch(write)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    base = stored_once(spark, lambda: history_totals(history), f"{out_dir}/history")
    return running_drift(spark, base, f"{out_dir}/totals", threshold)


def history_totals(history: DataFrame) -> DataFrame:
    """One row: count and total of the positive quantities."""
    return history.filter(is_positive()).agg(F.count(F.lit(1)).alias("h_lines"),
                                             F.sum("items").alias("h_total"))


def running_drift(spark: SparkSession, base: DataFrame, totals_path: str,
                  threshold: float = DRIFT_THRESHOLD) -> DataFrame:
    """Cumulative lines and mean items after each batch, with drift flags;
    ``base`` has the history's totals."""
    latest = Window.partitionBy("batch_id").orderBy(F.col("epoch").desc())
    totals = (spark.read.parquet(totals_path)
              .withColumn("_r", F.row_number().over(latest)).filter(F.col("_r") == 1)
              .select(F.col("batch_id").cast("int"), "lines", "total"))
    upto = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = (totals.withColumn("c_lines", F.sum("lines").over(upto))
           .withColumn("c_total", F.sum(F.coalesce("total", F.lit(0.0))).over(upto)))
    out = cum.crossJoin(F.broadcast(base))
    lines = F.col("h_lines") + F.col("c_lines")
    mean = (F.coalesce(F.col("h_total"), F.lit(0.0)) + F.col("c_total")) / lines
    baseline = F.col("h_total") / F.col("h_lines")
    delta = F.abs(mean - baseline)
    return out.select("batch_id", lines.cast("bigint").alias("lines"),
                      mean.cast("double").alias("mean_items"), delta.alias("delta"),
                      F.coalesce(delta > threshold, F.lit(False)).alias("drift"))

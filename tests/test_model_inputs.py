"""Inputs of the deployed tree by column type."""

import pytest
from pyspark.sql import functions as F

from basketcast.plans import model_jobs
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_sql(spark, data_root, folder):
    folder = f"{data_root}/{folder}"
    assert_same(model_jobs.model_inputs(spark, folder), duck(folder), model_jobs.MODEL_INPUTS_SQL)


def test_new_columns_become_inputs_and_features(spark, small_dir, scratch):
    """A number, a text, a date and an empty column, one with a product column's name."""
    for name in ("purchases", "purchase_batches", "products"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    outlets = spark.read.parquet(f"{small_dir}/outlets.parquet")
    (outlets.withColumn("fridge doors", F.col("customer_id") % 4).withColumn("size", F.lit("big"))
     .withColumn("opened", F.current_date()).withColumn("empty", F.lit(None).cast("double"))
     .write.parquet(f"{scratch}/outlets.parquet"))
    rows = {(r.table_name, r.column_name, r.category) for r in model_jobs.model_inputs(spark, scratch).collect()}
    assert {("outlets", "fridge doors", None), ("outlets", "size", "big"), ("products", "size", None)} <= rows
    assert not {"opened", "empty"} & {column for _, column, _ in rows}
    with model_jobs.enriched_pairs(spark, scratch) as (_, _, pairs):
        prep = model_jobs.models.fit_pair_tree(pairs).stages[0]
    assert {"outlet_fridge doors", "product_size"} <= set(prep.stats["numeric"])
    assert "outlet_size" in prep.stats["text"]

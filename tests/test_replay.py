"""The replayed season: results, restarts and checks."""

import pytest
from pyspark.sql import functions as F

from basketcast.plans import replay
from basketcast.sources.tables import MissingColumnsError, load_tables
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_season_matches_sql(spark, data_root, folder):
    folder = f"{data_root}/{folder}"
    assert_same(replay.production_replay(spark, folder), duck(folder), replay.PRODUCTION_REPLAY_SQL)


def test_batch_without_ids_is_refused(spark, small_dir, scratch):
    t = load_tables(spark, small_dir)
    broken = t.batches.where("batch_id = 1").withColumn("order_id", F.lit(None).cast("bigint"))
    with pytest.raises(MissingColumnsError, match="batch 1 .*order_id"):
        replay.replay_season(spark, t.purchases, broken, scratch)


def test_lines_of_a_step_are_read_once(spark, small_dir, scratch):
    lines, seen = load_tables(spark, small_dir).purchases, spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    totals = replay._store_lines(lines.mapInArrow(count, lines.schema), f"{scratch}/step")
    assert seen.value == lines.count()
    positive = lines.where("items > 0 and not isnan(items)").agg(F.sum("items"), F.count("*")).first()
    assert (totals["items"], totals["lines"]) == (pytest.approx(positive[0]), positive[1])

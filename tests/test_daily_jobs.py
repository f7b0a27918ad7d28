"""Daily jobs on small made-up tables: batches in any storage layout, reruns
into one state folder, and inputs that lack a class."""

import pytest

from basketcast.operators import profile
from basketcast.operators.pair_rate import fit_pair_rate
from basketcast.plans import operations, stream_jobs

LINE = "customer_id bigint, product_id bigint, purchase_date bigint, order_id bigint, items double"
DAY = 86_400_000
MONDAY = 19_786 * DAY  # 4 March 2024


def write_history(spark, folder):
    """Customer 1 buys product 7 every week, customer 2 buys product 8 once."""
    rows = [(1, 7, MONDAY + 7 * DAY * w, w, 2.0) for w in range(10)] + [(2, 8, MONDAY, 90, 4.0)]
    spark.createDataFrame(rows, LINE).selectExpr(
        "customer_id", "product_id", "cast(timestamp_millis(purchase_date) as timestamp_ntz) as purchase_date",
        "order_id", "items").write.parquet(f"{folder}/purchases.parquet")


def write_batches(spark, folder, rows, parts):
    table = spark.createDataFrame(
        [(c, p, MONDAY + 300 * DAY, 100 + i, q, f"batch_t{n}.parquet") for i, (n, c, p, q) in enumerate(rows)],
        LINE + ", batch_file string")
    table.repartition(parts).write.mode("append").parquet(f"{folder}/purchase_batches.parquet")


BATCHES = [(10, 1, 7, 3.0), (2, 1, 7, 1.0), (2, 1, 7, 1.0), (2, 2, 9, 5.0)]


def test_streams_read_a_folder_of_part_files_once(spark, scratch):
    write_history(spark, scratch)
    write_batches(spark, scratch, BATCHES, parts=3)
    state = f"{scratch}/state"
    for _ in range(2):  # the second run finds nothing new and changes nothing
        scored = stream_jobs.stream_score_batches(spark, scratch, f"{state}/score").collect()
        assert sorted(tuple(r) for r in scored) == [(2, 1, 7), (10, 1, 7)]
        lines = spark.read.text(f"{state}/score/out/pairs_batch_t2.csv").collect()
        assert [r[0] for r in lines] == ["1,7"]
        drift = stream_jobs.stream_drift_monitor(spark, scratch, f"{state}/drift").orderBy("batch_id").collect()
        assert [(r.batch_id, r.lines) for r in drift] == [(2, 14), (10, 15)]
        assert drift[1].mean_items == pytest.approx((24 + 7 + 3) / 15)


def test_jobs_without_batch_rows(spark, scratch):
    write_history(spark, scratch)
    write_batches(spark, scratch, [], parts=1)
    assert stream_jobs.stream_score_batches(spark, scratch).count() == 0
    assert stream_jobs.stream_drift_monitor(spark, scratch).count() == 0
    assert operations.ingest_batches(spark, scratch).count() == 0


def test_drift_check_uses_the_stored_baseline(spark, scratch):
    write_history(spark, scratch)
    write_batches(spark, scratch, BATCHES, parts=1)
    missing = operations.drift_check(spark, scratch, f"{scratch}/baseline").first()
    assert (missing.old_mean, missing.drift) == (None, True)
    operations.save_drift_baseline(spark, scratch, f"{scratch}/baseline")
    for _ in range(2):
        stored = operations.drift_check(spark, scratch, f"{scratch}/baseline").first()
        assert stored.old_mean == pytest.approx(24 / 11)


def test_coverage_counts_known_ids_only(spark):
    history = spark.createDataFrame([(1, 7, 0, 1, 1.0), (3, 9, 0, 2, 1.0)], LINE)
    known = spark.createDataFrame([(1,), (2,)], "customer_id bigint")
    sold = spark.createDataFrame([(7,), (8,)], "product_id bigint")
    assert tuple(profile.entity_coverage(history, known, sold).first()) == (2, 1, 1, 2, 1, 1)


def test_pair_rate_needs_a_positive_line(spark):
    rows = spark.createDataFrame([(1, 7, MONDAY, 1, 0.0)], LINE).selectExpr(
        "customer_id", "product_id", "cast(timestamp_millis(purchase_date) as timestamp_ntz) as purchase_date",
        "order_id", "items")
    with pytest.raises(Exception, match="both classes"):
        fit_pair_rate(rows)

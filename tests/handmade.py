"""A small hand-computed case: three customers (3 never buys, 2 has a
missing X), four products (30 and 40 never sell), history and one batch."""

from datetime import datetime

from basketcast.sources.tables import (
    batches_from_frame, outlets_from_frame, products_from_frame, purchases_from_frame,
)

HISTORY = [
    (1, 10, datetime(2024, 12, 16), 1, 2.0),
    (1, 10, datetime(2024, 12, 18), 2, 1.0),
    (1, 20, datetime(2024, 12, 22), 3, 0.0),
    (2, 20, datetime(2024, 12, 23), 4, 4.0),
    (2, 10, datetime(2024, 12, 29), 5, -1.0),
    (1, 10, datetime(2024, 12, 30), 6, 3.0),
    (2, 10, datetime(2024, 12, 31), 7, 0.0),
]
BATCH1 = [
    (1, 10, 1735776000000, 8, 1.0, "batch_t1.parquet"),
    (1, 10, 1735862400000, 9, 2.0, "batch_t1.parquet"),
    (2, 10, 1735862400000, 10, 5.0, "batch_t1.parquet"),
    (2, 20, 1735948800000, 11, -1.0, "batch_t1.parquet"),
]
OUTLETS = [
    (1, 1, "KIOSK", -33.1, -70.1, 2, 1),
    (2, 2, "KIOSK", -33.2, None, 1, 1),
    (3, 1, "BAR", -33.3, -70.3, 3, 0),
]
PRODUCTS = [
    (10, "A", "SODA", "COLA", "REGULAR", "CAN", 0.35),
    (20, "B", "SODA", "LEMON", "ZERO", "PET", 1.5),
    (30, "C", "WATER", "STILL", "VALUE", "PET", 0.5),
    (40, "D", "JUICE", "ORANGE", "PREMIUM", "GLASS", 0.25),
]


def history(spark):
    return purchases_from_frame(spark.createDataFrame(
        HISTORY, "customer_id long, product_id long, purchase_date timestamp_ntz, "
                 "order_id long, items double"))


def batch1(spark):
    return batches_from_frame(spark.createDataFrame(
        BATCH1, "customer_id long, product_id long, purchase_date long, order_id long, "
                "items double, batch_file string"))


def outlets(spark):
    return outlets_from_frame(spark.createDataFrame(
        OUTLETS, "customer_id long, region_id int, customer_type string, Y double, X double, "
                 "num_deliver_per_week int, num_visit_per_week int"))


def products(spark):
    return products_from_frame(spark.createDataFrame(
        PRODUCTS, "product_id long, brand string, category string, sub_category string, "
                  "segment string, package string, size double"))

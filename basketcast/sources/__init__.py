"""Readers and writers for the workload's tables and files."""

from basketcast.sources.tables import (
    REQUIRED_COLUMNS,
    Tables,
    load_tables,
    read_outlets,
    read_pair_lines,
    read_products,
    read_purchase_batches,
    read_purchases,
    read_score_requests,
)

__all__ = [
    "REQUIRED_COLUMNS", "Tables", "load_tables", "read_outlets", "read_pair_lines",
    "read_products", "read_purchase_batches", "read_purchases", "read_score_requests",
]

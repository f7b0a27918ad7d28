"""Column expressions shared by the jobs: calendar keys, file numbering,
id parsing and display names.  All are built-in Spark SQL expressions, so they
run inside whole-stage code generation."""

from basketcast.functions.dates import (
    date_features,
    iso_monday,
    iso_week,
    iso_year,
    millis_to_timestamp,
    next_week_bounds,
    to_timestamp_ntz,
    week_start,
)
from basketcast.functions.text import (
    batch_number,
    pair_file_number,
    parse_id,
    product_name,
    request_kind,
)

__all__ = [
    "batch_number", "iso_monday", "iso_week", "iso_year",
    "millis_to_timestamp", "next_week_bounds", "pair_file_number", "parse_id",
    "product_name", "request_kind", "to_timestamp_ntz", "week_start",
]

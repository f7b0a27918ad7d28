"""Calendar expressions.

Weeks run Monday to Sunday and are keyed on their Monday (a ``DateType``).
ISO-8601 year and week are offered as well; the two keys agree because the
Monday of an ISO week is the Monday on or before any of its days.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, StringType, TimestampNTZType, TimestampType

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def millis_to_timestamp(c: Column | str) -> Column:
    """Epoch milliseconds to a zone-less timestamp, independent of the session
    time zone (1735776000000 is 2025-01-02 00:00:00)."""
    return F.expr(f"timestampadd(MILLISECOND, {_sql_ref(c)}, {_EPOCH_NTZ})")


def _sql_ref(c: Column | str) -> str:
    if isinstance(c, str):
        return f"`{c}`"
    raise TypeError("pass a column name")


def to_timestamp_ntz(c: str, dtype: DataType) -> Column:
    """Normalise a date column of any stored type to a zone-less timestamp:
    timestamps and dates are cast, strings parsed, integers read as epoch
    milliseconds (a plain cast would read seconds)."""
    if isinstance(dtype, TimestampNTZType):
        return F.col(c)
    if isinstance(dtype, (TimestampType, DateType)):
        return F.col(c).cast("timestamp_ntz")
    if isinstance(dtype, StringType):
        return F.to_timestamp_ntz(F.col(c))
    return millis_to_timestamp(c)


def week_start(c: Column | str) -> Column:
    """Monday of the week holding the day (a date)."""
    return F.trunc(F.to_date(_col(c)), "week")


def iso_year(c: Column | str) -> Column:
    """ISO-8601 week-numbering year (2024-12-30 belongs to 2025)."""
    return F.extract(F.lit("YEAROFWEEK"), F.to_date(_col(c))).cast("int")


def iso_week(c: Column | str) -> Column:
    """ISO-8601 week number, 1..53."""
    return F.weekofyear(F.to_date(_col(c))).cast("int")


def iso_monday(year: Column | str, week: Column | str) -> Column:
    """Monday of an ISO year and week: January 4th always lies in week 1."""
    first_monday = F.trunc(F.make_date(_col(year), F.lit(1), F.lit(4)), "week")
    return F.date_add(first_monday, (_col(week) - 1) * 7)


def date_features(c: Column | str) -> dict[str, Column]:
    """The model's calendar features: day of week (Monday 0), month, ISO week
    and calendar (not ISO) year."""
    d = F.to_date(_col(c))
    return {
        "dayofweek": F.weekday(d).cast("int"),
        "month": F.month(d).cast("int"),
        "week": F.weekofyear(d).cast("int"),
        "year": F.year(d).cast("int"),
    }


def next_week_bounds(as_of: Column | str) -> tuple[Column, Column]:
    """Monday and Sunday, as yyyy-MM-dd text, of the week holding as_of + 7 days."""
    start = F.trunc(F.date_add(F.to_date(_col(as_of)), 7), "week")
    return (F.date_format(start, "yyyy-MM-dd"),
            F.date_format(F.date_add(start, 6), "yyyy-MM-dd"))

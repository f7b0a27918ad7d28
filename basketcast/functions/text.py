"""Text expressions: batch numbers from file names, request id parsing and the
product display name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace that wraps typed ids and CSV fields: spaces, tabs, carriage returns.
_TRIM = r"^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove surrounding white space of any kind (Spark's trim only removes spaces)."""
    return F.regexp_replace(_col(c), _TRIM, "")


def batch_number(c: Column | str) -> Column:
    """N of a batch file named ``batch_t<N>.parquet``; -1 for any other name.
    Numbers compare numerically, so batch 10 follows batch 2."""
    digits = F.regexp_extract(_col(c), r"^batch_t([0-9]+)\.parquet$", 1)
    return F.coalesce(digits.try_cast("int"), F.lit(-1))


def pair_file_number(c: Column | str) -> Column:
    """N of a predicted-pairs file named ``pairs_batch_t<N>.csv``; -1 otherwise."""
    digits = F.regexp_extract(_col(c), r"^pairs_batch_t([0-9]+)\.csv$", 1)
    return F.coalesce(digits.try_cast("int"), F.lit(-1))


def parse_id(c: Column | str, signed: bool = True) -> Column:
    """A typed id as a bigint: surrounding white space is ignored, leading
    zeros are allowed; anything else, or a value too large, gives null."""
    s = strip_ws(c)
    pattern = r"^[+-]?[0-9]+$" if signed else r"^[0-9]+$"
    return F.when(s.rlike(pattern), s.try_cast("bigint"))


def request_kind(c: Column | str) -> Column:
    """Request kind compared without case or surrounding white space."""
    return F.lower(strip_ws(c))


def product_name(brand: str = "brand", sub_category: str = "sub_category",
                 segment: str = "segment", package: str = "package",
                 size: str = "size") -> Column:
    """``brand | sub_category segment | package 0.00L``.

    Size prints with two decimals rounded half to even; a missing text value
    prints as ``None`` and a missing size as ``nan``, as the serving layer
    always printed them.
    """
    def text(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit("None"))

    size_value = F.nanvl(F.col(size).cast("double"), F.lit(None).cast("double"))
    size_txt = F.coalesce(F.call_function("format_number", size_value, F.lit("0.00")),
                          F.lit("nan"))
    return F.concat(text(brand), F.lit(" | "), text(sub_category), F.lit(" "), text(segment),
                    F.lit(" | "), text(package), F.lit(" "), size_txt, F.lit("L"))

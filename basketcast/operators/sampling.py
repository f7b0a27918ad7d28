"""Exact-size, seeded sampling without replacement.

Each row gets a 64-bit hash of the seed and its key columns; the sample is the
n rows with the smallest (hash, key).  Equal hashes are broken by the key, so
the result depends only on the seed and the data, never on partitioning.

No global sort is needed.  Rows are counted per 16-bit hash prefix (a tiny
aggregate, combined map-side), which locates the prefix holding the n-th row;
that prefix is refined by the next 16 bits until few enough rows remain to
find the exact boundary with a bounded ``orderBy().limit()``.  The sample is
then one filter, ``(hash, key) <= boundary``, so it stays distributed at any n.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BITS = 16
_FINAL_ROWS = 200_000


def sample_hash(keys: list[str], seed: int) -> F.Column:
    return F.xxhash64(F.lit(seed).cast("bigint"), *[F.col(k) for k in keys])


def _digit(h: F.Column, level: int) -> F.Column:
    """16-bit digit of the hash, level 0 the most significant; it orders like
    the hash itself (the top digit is signed)."""
    shift = 64 - _BITS * (level + 1)
    if level == 0:
        return F.shiftright(h, shift)
    return F.shiftright(h, shift).bitwiseAND(F.lit((1 << _BITS) - 1))


def sample_boundary(df: DataFrame, n: int, keys: list[str], seed: int):
    """The (hash, key...) tuple of the n-th smallest row, or None when n = 0.
    Raises when n exceeds the row count."""
    if n < 0:
        raise ValueError("sample size must not be negative")
    if n == 0:
        return None
    h = sample_hash(keys, seed)
    rows = df.select(h.alias("_h"), *keys)
    need = n
    conds = []
    for level in range(64 // _BITS):
        scope = rows
        for c in conds:
            scope = scope.filter(c)
        counts = (scope.groupBy(_digit(F.col("_h"), level).alias("_d"))
                  .agg(F.count(F.lit(1)).alias("_c")).orderBy("_d").collect())
        total = sum(r["_c"] for r in counts)
        if level == 0 and need > total:
            raise ValueError(f"sample of {n} rows requested from {total} rows")
        before = 0
        for r in counts:
            if before + r["_c"] >= need:
                digit, size = r["_d"], r["_c"]
                break
            before += r["_c"]
        need -= before
        conds.append(_digit(F.col("_h"), level) == F.lit(digit))
        if size <= _FINAL_ROWS or level == 64 // _BITS - 1:
            scope = rows
            for c in conds:
                scope = scope.filter(c)
            last = (scope.orderBy("_h", *keys).limit(need)
                    .agg(F.max(F.struct("_h", *keys)).alias("b")).collect()[0]["b"])
            return tuple(last)
    raise AssertionError("unreachable")


def sample_exact(df: DataFrame, n: int, keys: list[str], seed: int = 42) -> DataFrame:
    """Exactly n rows of ``df`` (whose ``keys`` are unique), each row equally
    likely, reproducible for a seed whatever the partitioning."""
    boundary = sample_boundary(df, n, keys, seed)
    if boundary is None:
        return df.limit(0)
    tup = F.struct(sample_hash(keys, seed).alias("_h"), *[F.col(k) for k in keys])
    lit = F.struct(F.lit(boundary[0]).cast("bigint").alias("_h"),
                   *[F.lit(v).cast(df.schema[k].dataType).alias(k)
                     for k, v in zip(keys, boundary[1:])])
    return df.filter(tup <= lit)


def sample_fraction_exact(df: DataFrame, fraction: float, keys: list[str], seed: int = 42,
                          rows: int | None = None) -> DataFrame:
    """floor(fraction * rows) rows, sampled as ``sample_exact``."""
    total = df.count() if rows is None else rows
    n = int((total * Decimal(str(fraction))).to_integral_value(rounding="ROUND_FLOOR"))
    return sample_exact(df, n, keys, seed)

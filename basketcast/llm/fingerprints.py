"""Document fingerprints by winnowing, in DataFrame expressions alone.

Every run of ``K`` consecutive words is hashed; of every ``WINDOW`` neighbouring
hashes the smallest is kept, the rightmost of equal ones, together with its
position.  Two texts that share a passage of at least ``K + WINDOW - 1`` words
therefore share a kept hash.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

K = 5
WINDOW = 8
BUCKETS_PER_PARTITION = 4


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _over_runs(items: Column, length: int, merge: Callable[..., Column]) -> Column:
    """``merge`` over each run of ``length`` neighbours; fewer items are one run."""
    runs = _bind(items, lambda x: F.transform(
        x, lambda _, i: merge(*[F.get(x, i + j) for j in range(length)])))
    return _bind(runs, lambda x: F.slice(x, 1, F.greatest(F.size(x) - (length - 1), F.lit(1))))


# A hash's upper bits and, below them, the inverted word position in one number:
# the least of several is the rightmost of the smallest.
_POSITION_BITS = 30
_LAST = (1 << _POSITION_BITS) - 1
_HASH_MASK = (1 << 63) - 1 - _LAST


def winnow(text: Column) -> Column:
    """Kept hashes and word positions of a text: array<struct<hash, position>>.

    Words end at white space.  A text of fewer than K words is one run; the
    empty text has one as well, so that equal texts always agree."""
    words = F.transform(F.split(text, r"\s+"), lambda w: F.xxhash64(w))
    keyed = lambda runs: F.transform(runs, lambda h, i: h.bitwiseAND(_HASH_MASK) + (_LAST - i))
    # The windows that share a minimum are neighbours.
    changes = lambda x: F.filter(x, lambda key, i: (i == 0) | (key != F.get(x, i - 1)))
    return _bind(_over_runs(words, K, F.xxhash64), lambda runs: F.transform(
        _bind(_over_runs(keyed(runs), WINDOW, F.least), changes),
        lambda key: _bind((_LAST - key.bitwiseAND(_LAST)).cast("int"), lambda at: F.struct(
            F.get(runs, at).alias("hash"), at.alias("position")))))


def as_string(kept: Column) -> Column:
    """``hash@position`` of every kept hash, in text order."""
    return F.array_join(F.transform(kept, lambda x: F.concat_ws(
        "@", F.lower(F.hex(x["hash"])), x["position"])), " ")


def likeness(a: Column, b: Column) -> Column:
    """Share of distinct kept hashes that two fingerprints have in common."""
    a, b = a["hash"], b["hash"]
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))


def with_next(docs: DataFrame) -> tuple[DataFrame, WindowSpec]:
    """Each row of ``docs`` (doc_id, text) with ``next_text``, the text of the
    next row by descending doc_id; the first row follows the last.

    Rows are dealt into ranges of ids, so no task orders them all.  The row
    that ends a range finds its successor in a copy (``_guest``) of the next
    range's first row; callers drop the copies after using the returned window.
    Rows without an id come last; equal ids are ordered by text."""
    keyed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                        F.coalesce("doc_id", F.lit(-(1 << 63))).alias("_key"))
    n = BUCKETS_PER_PARTITION * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts, top = keyed.agg(F.percentile_approx("_key", [i / n for i in range(1, n)], 20 * n),
                          F.max("_key")).first()
    ends = sorted({*(cuts or []), top or 0})
    bucket = F.size(F.filter(F.lit(ends), lambda end: end < F.col("_key")))
    # A range's highest id precedes the lowest of the range above it.
    places = F.when(F.array_contains(F.lit(ends), F.col("_key")), F.array(
        F.struct(bucket.alias("_bucket"), F.lit(False).alias("_guest")),
        F.struct(((bucket + 1) % len(ends)).alias("_bucket"), F.lit(True).alias("_guest")),
    )).otherwise(F.array(F.struct(bucket.alias("_bucket"), F.lit(False).alias("_guest"))))
    dealt = keyed.select("*", F.inline(places))
    order = Window.partitionBy("_bucket").orderBy("_guest", F.desc("_key"), "text")
    return dealt.withColumn("next_text", F.lead("text").over(order)), order


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited copy, with their likeness.

    The edited copy replaces the last half of the text (rounded down, in code
    points) by as much of the next document's start.  A null text counts as an
    empty one; repeated rows stay repeated."""
    rows, order = with_next(docs)
    half = F.floor(F.col("n_chars") / 2).cast("int")
    rows = rows.select("*", F.length("text").alias("n_chars"), winnow(F.col("text")).alias("kept"))
    rows = rows.withColumn("next_kept", F.lead("kept").over(order)).where(~F.col("_guest"))
    edited = F.concat(F.substr("text", F.lit(1), F.col("n_chars") - half),
                      F.substr("next_text", F.lit(1), half))
    rows = rows.withColumn("edited", edited).withColumn("edited_kept", winnow(F.col("edited")))
    return rows.select(
        "doc_id", F.col("n_chars").cast("bigint").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"), as_string(F.col("kept")).alias("fingerprint"),
        as_string(F.col("edited_kept")).alias("edited_fingerprint"),
        likeness(F.col("kept"), F.col("edited_kept")).alias("near_edited"),
        likeness(F.col("kept"), F.col("next_kept")).alias("near_next"))

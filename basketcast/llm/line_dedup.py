"""Deleting repeated runs of lines with a suffix array over line ids.

Every line gets an id; a document is a sequence of ids.  Prefix doubling ranks
all suffixes of these sequences by their first 1, 2, 4, ... lines: the rank by
2n lines is the rank of the pair (rank by n lines here, rank by n lines n lines
on).  Suffixes whose common prefix is at least t lines form an interval of the
suffix array, recognised by the ranks of two overlapping runs that cover t
lines.  The first run of each interval stays, later copies are deleted.

It is enough to look at the shortest runs that reach the minimum number of
words, counted forward from each line and backward from each line: together
they cover every maximal repeated run that is long enough, and nothing else.
Their length also bounds the number of doublings.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcast.session import materialize

MIN_WORDS = 50
PLACE = ["doc", "version", "line"]
_LINES = "doc bigint, version bigint, line int, id binary, forward int, backward int"


def _read_lines(rows: DataFrame, min_words: int) -> DataFrame:
    """One row for each line: its place, its id and the lengths of the shortest
    runs of at least ``min_words`` words that start and end there (0: none)."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids: list[bytes] = []
            sizes, parts = [], [np.zeros((3, 0), dtype=np.int64)]
            for text in batch["text"]:
                lines = text.split("\n")
                ids += [blake2b(x.encode("utf-8", "replace"), digest_size=16).digest() for x in lines]
                sums = np.cumsum([0, *[len(x.split()) for x in lines]])
                at = np.arange(len(lines))
                end = sums.searchsorted(sums[:-1] + min_words)
                start = sums.searchsorted(sums[1:] - min_words, side="right") - 1
                sizes.append(len(lines))
                parts.append(np.stack([at, np.where(end <= len(lines), end - at, 0),
                                       np.where(start >= 0, at + 1 - start, 0)]))
            line, forward, backward = np.concatenate(parts, axis=1)
            yield pd.DataFrame({
                "doc": np.repeat(batch["doc"].to_numpy(), sizes),
                "version": np.repeat(batch["version"].to_numpy(), sizes),
                "line": line, "id": ids, "forward": forward, "backward": backward})

    return rows.select("doc", "version", "text").mapInPandas(read, _LINES)


def _ranked(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with ``rank``, increasing with the keys and equal for equal
    ones.  Rows whose keys occur once are dropped: nothing repeats them."""
    values = rows.groupBy(*keys).agg(F.count("*").alias("n")).where("n > 1").drop("n")
    order = materialize(values.orderBy(*keys).withColumn("rank", F.monotonically_increasing_id()))
    return rows.join(order, keys).drop(*keys)


def _later_copies(ranked: DataFrame, runs: DataFrame, covered: int) -> DataFrame:
    """Of ``runs`` (place, length), those with an earlier copy.  ``ranked``
    ranks suffixes by ``covered`` lines, at least half of each run's length."""
    end = ranked.select("doc", "version", F.col("line").alias("tail"), F.col("rank").alias("last"))
    keyed = (runs.withColumn("tail", F.col("line") + F.col("length") - covered)
             .join(ranked, PLACE).join(end, ["doc", "version", "tail"]))
    interval = ["rank", "last", "length"]
    first = keyed.groupBy(*interval).agg(F.min(F.struct(*PLACE)).alias("first"),
                                         F.count("*").alias("n")).where("n > 1").drop("n")
    return keyed.join(first, interval).where(F.struct(*PLACE) != F.col("first")).select(*PLACE, "length")


def repeated_runs(rows: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Runs of lines (doc, version, line, length) that repeat an earlier run and
    have at least ``min_words`` words.  Earlier means a smaller doc, then
    version, then line.  Runs may overlap; their union is what repeats."""
    lines = _read_lines(rows, min_words)
    ranked = materialize(_ranked(lines, ["id"]).distinct())
    back = F.col("line") + 1 - F.col("backward")
    runs = (ranked.select("doc", "version", "line", F.col("forward").alias("length"))
            .union(ranked.select("doc", "version", back, "backward"))
            .where("length > 0").distinct())
    longest = runs.agg(F.max("length")).first()[0] or 0
    ranked, covered = ranked.select(*PLACE, "rank"), 1
    found = []
    while covered <= longest:
        fitting = runs.where((F.col("length") >= covered) & (F.col("length") < 2 * covered))
        # Kept as found, so that no later plan holds the joins of every length.
        found.append(materialize(_later_copies(ranked, fitting, covered)))
        following = ranked.select("doc", "version", (F.col("line") - covered).alias("line"),
                                  F.col("rank").alias("next"))
        pairs = ranked.withColumnRenamed("rank", "head").join(following, PLACE)
        covered *= 2
        if covered <= longest:
            ranked = materialize(_ranked(pairs, ["head", "next"]))
    copies = found[0] if found else runs
    for more in found[1:]:
        copies = copies.union(more)
    return copies


def delete_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with repeated line runs deleted from ``text``, plus
    ``lines_deleted``.

    The copy in the smallest doc_id stays; rows without an id count as first.
    Rows repeated with id and text are one document and keep the same lines.  A
    document that only repeats earlier ones keeps its row, with an empty text.
    Null texts stay null.  Other columns pass through unchanged; a column named
    ``lines_deleted`` is replaced."""
    rows = docs.select(F.struct("*").alias("row"), F.col("text"),
                       F.coalesce("doc_id", F.lit(-(1 << 63))).alias("doc"),
                       F.xxhash64("text").alias("version"))
    runs = repeated_runs(rows.where(F.col("text").isNotNull()), min_words)
    deleted = runs.select("doc", "version", F.explode(F.sequence(
        "line", F.col("line") + F.col("length") - 1)).alias("line")).groupBy(
        "doc", "version").agg(F.collect_set("line").alias("deleted"))

    @F.pandas_udf("string")
    def without(texts: pd.Series, deleted: pd.Series) -> pd.Series:
        def cut(text: str | None, lines: np.ndarray | None) -> str | None:
            if text is None or lines is None:
                return text
            gone = set(lines.tolist())
            return "\n".join(x for i, x in enumerate(text.split("\n")) if i not in gone)
        return pd.Series([cut(*x) for x in zip(texts, deleted, strict=True)], dtype=object)

    kept = rows.join(deleted, ["doc", "version"], "left").withColumn("text", without("text", "deleted"))
    others = [F.col("row")[c].alias(c) if c != "text" else F.col("text")
              for c in docs.columns if c != "lines_deleted"]
    count = F.when(F.col("deleted").isNull(), 0).otherwise(F.size("deleted"))
    return kept.select(*others, count.alias("lines_deleted"))

"""Finding passages of benchmark items in documents by Wu-Manber search.

Letters are words here.  All searched passages of one length share a table of
shifts: for each block of ``BLOCK`` neighbouring words, how far the search may
move on without skipping a passage.  Words that stand in no item are therefore
passed ``WINDOW - BLOCK + 1`` at a time.  Where the shift is 0, the words are
compared with the bucket of passages that end with the same block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcast.session import materialize

WINDOW = 10
BLOCK = 3
# Words of one set of tables, about 500 bytes each, and words of the items that
# are sent to all tasks at once, about 10 bytes each.
TABLE_WORDS = 200_000
SENT_WORDS = 20_000_000

# Upper-case letters become lower-case, all else but digits, letters and bytes of
# other scripts becomes a blank.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
              for b in range(256))
_FOUND = "n_words: bigint, n_hit: bigint, hit_from: array<int>, hit_to: array<int>, item_ids: array<string>"


def split_words(text: bytes | None) -> list[bytes]:
    """Lower-case words of a UTF-8 text: runs of ASCII letters, digits and all
    other characters beyond ASCII.  A null has none."""
    return text.translate(_FOLD).split() if text else []


class PassageTable:
    """Wu-Manber tables of passages of ``length`` words."""

    def __init__(self, length: int):
        self.length, self.block = length, min(BLOCK, length)
        self.shifts: dict[tuple, int] = {}
        self.buckets: dict[tuple, dict[tuple, list]] = {}

    def add(self, words: list[bytes], item: str | None) -> None:
        """Every passage of ``length`` neighbouring ``words``, as one of ``item``."""
        n = self.length
        for end in range(self.block, len(words) + 1):
            last = tuple(words[end - self.block:end])
            self.shifts[last] = min(self.shifts.get(last, n), max(n - end, 0))
            if end >= n:
                owners = self.buckets.setdefault(last, {}).setdefault(tuple(words[end - n:end]), [])
                if not owners or owners[-1] != item:
                    owners.append(item)

    def search(self, words: list[bytes], hit: bytearray, owners: dict[int, list]) -> None:
        """Marks the words of every passage found and keeps its owners."""
        n, end = self.length, self.length
        skip, marks = n - self.block + 1, b"\1" * n
        while end <= len(words):
            last = tuple(words[end - self.block:end])
            shift = self.shifts.get(last, skip)
            if shift == 0:
                found = self.buckets[last].get(tuple(words[end - n:end]))
                if found is not None:
                    hit[end - n:end] = marks
                    owners[id(found)] = found
            end += shift or 1


def build_tables(stretches: list[tuple[str | None, bytes, int]]) -> list[PassageTable]:
    """One table for each passage length among (item, words joined by blanks, length)."""
    tables: dict[int, PassageTable] = {}
    for item, words, length in stretches:
        tables.setdefault(length, PassageTable(length)).add(words.split(), item)
    return list(tables.values())


def _cut_items(items: DataFrame) -> DataFrame:
    """The items' words in stretches that fit a table.  Neighbouring stretches
    overlap, so that each passage lies whole in one of them."""
    step = TABLE_WORDS // 10

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for item, text in zip(batch["item"], batch["text"]):
                words = split_words(text)
                for start in range(0, len(words) and max(len(words) - WINDOW + 1, 1), step):
                    part = words[start:start + step + WINDOW - 1]
                    rows.append((item, b" ".join(part), min(len(words), WINDOW), len(part)))
            yield pd.DataFrame(rows, columns=["item", "words", "length", "n"])

    rows = items.select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("binary"))
    return rows.mapInPandas(cut, "item string, words binary, length int, n int").distinct()


def _in_groups(rows: list) -> list[list[tuple]]:
    """Collected rows of ``_cut_items`` in groups of about ``TABLE_WORDS`` words."""
    groups, size = [[]], 0
    for row in rows:
        if size + row["n"] > TABLE_WORDS and size:
            groups.append([])
            size = 0
        groups[-1].append((row["item"], bytes(row["words"]), row["length"]))
        size += row["n"]
    return groups


def _search(docs: DataFrame, groups: list[list[tuple]]) -> DataFrame:
    """``docs`` with the passages of ``groups`` added to ``found``."""
    shared = docs.sparkSession.sparkContext.broadcast(groups)

    @F.pandas_udf(f"struct<{_FOUND}>")
    def search(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        tables = None
        for texts, starts, ends, names in batches:
            rows = [split_words(text) for text in texts]
            hits, owners = [bytearray(len(words)) for words in rows], [{} for _ in rows]
            for i, earlier in enumerate(names):
                if earlier is not None:
                    owners[i][0] = list(earlier)
                    for start, end in zip(starts[i], ends[i]):
                        hits[i][start:end] = b"\1" * (end - start)
            for group in shared.value:
                # One group's tables are held at a time.
                if tables is None or len(shared.value) > 1:
                    tables = build_tables(group)
                for table in tables:
                    for words, hit, found in zip(rows, hits, owners):
                        table.search(words, hit, found)
            yield pd.DataFrame(
                [_summary(hit, found) for hit, found in zip(hits, owners)],
                columns=["n_words", "n_hit", "hit_from", "hit_to", "item_ids"])

    return docs.withColumn("found", search(
        F.col("text").cast("binary"), "found.hit_from", "found.hit_to", "found.item_ids"))


def _summary(hit: bytearray, owners: dict[int, list]) -> tuple:
    edges = np.flatnonzero(np.diff(np.frombuffer(b"\0" + hit + b"\0", dtype=np.int8)))
    names = sorted({item for items in owners.values() for item in items if item is not None})
    return len(hit), sum(hit), edges[::2].astype(np.int32), edges[1::2].astype(np.int32), names


def find_benchmark_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Adds ``found`` to every row of ``docs``, read from its ``text``: n_words,
    n_hit (words inside any passage of a benchmark item), hit_from and hit_to (the
    stretches of such words, ends excluded) and item_ids (the items met, sorted as
    text).

    ``items`` has item_id and text.  An item's passages are its runs of ``WINDOW``
    words; a shorter item is one passage, one without words has none.  Repeated
    items count once; an item without an id marks words but is not named.  A null
    text has no words.  Rows are neither dropped nor merged, and other columns
    stay; a column named ``found`` in ``docs`` is replaced.

    The items' words are sent to all tasks, about ``SENT_WORDS`` at once.  A larger
    benchmark is searched in parts, with the rows written in between."""
    cut = materialize(_cut_items(items))
    parts = -(-(cut.agg(F.sum("n")).first()[0] or 1) // SENT_WORDS)
    docs = docs.withColumn("found", F.lit(None).cast(f"struct<{_FOUND}>"))
    for part in range(parts):
        mine = cut.where(F.pmod(F.xxhash64("item", "words"), F.lit(parts)) == part)
        docs = _search(docs if part == 0 else materialize(docs), _in_groups(mine.collect()))
    return docs

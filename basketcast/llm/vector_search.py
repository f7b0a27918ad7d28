"""Exact top-k inner-product search with a bit-sliced index.

The index keeps one bitmap per attribute and bit: bit r of a slice says whether
row r has that bit set.  A query weighs the attributes; adding the weighted
slices with carry-save bitmap arithmetic gives the scores of all rows at once,
again as slices.  The top rows are then selected from the most significant
slice downward.  Low bits that the index left out are made good by scoring the
rows near the boundary exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BLOCK = 1 << 16
QUERIES_PER_BLOCK = 512


def build_slices(values: np.ndarray, dropped: int) -> tuple[np.ndarray, np.ndarray]:
    """Bitmaps of ``values`` (row x attribute, integers) less each attribute's
    minimum, without the ``dropped`` lowest bits: slice x attribute x word.
    Also returns the minima."""
    low = values.min(axis=0)
    shifted = (values - low) >> dropped
    n_bits = max(1, int(shifted.max()).bit_length())
    words = -(-len(values) // 64)
    padded = np.zeros((words * 64, values.shape[1]), dtype=np.int64)
    padded[:len(values)] = shifted
    slices = np.empty((n_bits, values.shape[1], words), dtype=np.uint64)
    for bit in range(n_bits):
        on = np.ascontiguousarray(((padded >> bit) & 1).astype(np.uint8).T)
        slices[bit] = np.packbits(on, axis=1, bitorder="little").view(np.uint64)
    return slices, low


def add_slices(slices: np.ndarray, weights: np.ndarray) -> list[np.ndarray]:
    """Slices of each row's sum of attributes times ``weights`` (integers).

    An attribute with a negative weight enters complemented, which shifts every
    row's sum by the same amount and leaves the order as it is."""
    n_bits, _, words = slices.shape
    size = np.abs(weights)
    flipped = np.where(weights[None, :, None] < 0, ~slices, slices)
    columns: list[list[np.ndarray]] = [[] for _ in range(n_bits + int(size.max()).bit_length() + 1)]
    for shift in range(int(size.max()).bit_length()):
        chosen = np.flatnonzero((size >> shift) & 1)
        for bit in range(n_bits):
            if len(chosen):
                columns[bit + shift].append(flipped[bit, chosen])
    total, place = [], 0
    while place < len(columns):
        rows = (np.concatenate(columns[place]) if columns[place]
                else np.zeros((1, words), dtype=np.uint64))
        while len(rows) > 1:  # three bitmaps become one here and one carried up
            n = len(rows) // 3 * 3
            if n:
                a, b, c, rest = rows[0:n:3], rows[1:n:3], rows[2:n:3], rows[n:]
            else:
                a, b, c, rest = rows[0:1], rows[1:2], np.uint64(0), rows[2:]
            either = a ^ b
            if place + 1 == len(columns):
                columns.append([])
            columns[place + 1].append((a & b) | (either & c))
            rows = np.concatenate([either ^ c, rest])
        total.append(rows[0])
        place += 1
    return total


def _count(bitmap: np.ndarray) -> int:
    return int(np.bitwise_count(bitmap).sum())


def kth_highest(total: list[np.ndarray], present: np.ndarray, k: int) -> int:
    """The k-th highest sum among the rows of ``present``."""
    sure, open_rows, value = 0, present, 0
    for bit in range(len(total) - 1, -1, -1):
        ones = open_rows & total[bit]
        n = _count(ones)
        if sure + n >= k:
            open_rows, value = ones, value | 1 << bit
        else:
            sure, open_rows = sure + n, open_rows & ~total[bit]
    return value


def rows_from(total: list[np.ndarray], present: np.ndarray, least: int) -> np.ndarray:
    """Bitmap of the rows of ``present`` whose sum is at least ``least``."""
    if least <= 0:
        return present
    if least.bit_length() > len(total):
        return np.zeros_like(present)
    above, equal = np.zeros_like(present), present
    for bit in range(len(total) - 1, -1, -1):
        if least >> bit & 1:
            equal = equal & total[bit]
        else:
            above, equal = above | (equal & total[bit]), equal & ~total[bit]
    return above | equal


def search_block(ids: np.ndarray, values: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                 k: int, dropped: int = 2) -> pd.DataFrame:
    """Each query's k best rows of one block; ties go to the smaller id."""
    order = np.argsort(ids, kind="stable")
    ids, values = ids[order], values[order]
    slices, _ = build_slices(values, dropped)
    everyone = np.packbits(np.arange(slices.shape[2] * 64) < len(ids),
                           bitorder="little").view(np.uint64)
    found = []
    for query_id, weights in zip(query_ids.tolist(), queries, strict=True):
        present = everyone.copy()
        for own in range(*np.searchsorted(ids, [query_id, query_id + 1])):
            present[own // 64] &= ~np.uint64(1 << own % 64)
        if not (wanted := min(k, _count(present))):
            continue
        total = add_slices(slices, weights)
        # What the dropped bits can add to one row beyond another.
        slack = -(-int(np.abs(weights).sum()) * ((1 << dropped) - 1) // (1 << dropped))
        near = rows_from(total, present, kth_highest(total, present, wanted) - slack)
        rows = np.flatnonzero(np.unpackbits(near.view(np.uint8), bitorder="little"))
        scores = values[rows] @ weights
        best = np.lexsort((ids[rows], -scores))[:wanted]
        found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[rows[best]],
                                   "score": scores[best]}))
    return (pd.concat(found) if found else
            pd.DataFrame({c: np.zeros(0, dtype=np.int64) for c in ("query_id", "vec_id", "score")}))


def top_inner_products(vectors: DataFrame, is_query, k: int = 5) -> DataFrame:
    """query_id, rank, vec_id and score: the k rows with the highest inner
    product for every row of ``vectors`` (vec_id, v: array<bigint>) that
    ``is_query`` selects, itself excluded; ties go to the smaller vec_id.

    Rows and queries meet in blocks of bounded size, spread over all tasks.
    Rows with a null id or vector take no part; a row repeated with the same
    id and vector counts once.  Vectors are compared with those of their own
    length; empty ones take no part."""
    rows = vectors.where(F.col("vec_id").isNotNull() & (F.size("v") > 0)).distinct()
    queries = rows.where(is_query)
    n_rows, n_queries = rows.agg(F.count("*"), F.count(F.when(is_query, 1))).first()
    row_blocks, query_blocks = -(-n_rows // ROWS_PER_BLOCK) or 1, -(-n_queries // QUERIES_PER_BLOCK) or 1

    def blocks(own: str, n_own: int, other: str, n_other: int) -> list:
        """The own block by a hash, and a copy for every block of the other side."""
        return [F.pmod(F.xxhash64("vec_id"), F.lit(n_own)).cast("int").alias(own),
                F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))).alias(other)]

    left = rows.select(F.size("v").alias("n"), "vec_id", "v", *blocks("r", row_blocks, "q", query_blocks))
    right = queries.select(F.size("v").alias("n"), "vec_id", "v", *blocks("q", query_blocks, "r", row_blocks))

    def search(table: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(table) or not len(asked):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return search_block(table["vec_id"].to_numpy(), np.stack(table["v"].to_numpy()),
                            asked["vec_id"].to_numpy(), np.stack(asked["v"].to_numpy()), k)

    found = left.groupBy("n", "r", "q").cogroup(right.groupBy("n", "r", "q")).applyInPandas(
        search, "query_id bigint, vec_id bigint, score bigint")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", place.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)

"""Near-duplicate documents by a MinHash LSH forest.

A document is its set of word shingles.  Each tree of the forest sorts all
signatures by its own few MinHash values; documents with much in common share
long prefixes there and come to stand side by side.  Neighbours in the sorted
orders are the candidates.  Links count only once the full shingle sets confirm
them.

Texts with equal shingle sets share one signature and enter the forest once.
A first pass over a few trees finds the bulk of the links; further passes over
all trees reach wider, but look only for links between different components.

Where more documents share a prefix than the widest pass reaches, as texts from
one template do, a link may join documents that never stand close.  The
documents of such crowded stretches are therefore also joined on their rarest
shingles: two sets that overlap by 80 percent must share one of those.

Candidates are first compared by the parities of their sets: one bit for each of 512
slots, saying whether an odd number of shingles falls there.  Two sets differ in at
least as many shingles as parities, so this refutes most pairs and no link.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcast.llm.components import compact, connected_components, tasks_for
from basketcast.session import materialize

TREES, DEPTH = 16, 6
# Trees and reach of each pass.  Each looks only for links between components
# that the passes before it left apart, so large groups need few comparisons.
PASSES = [(3, 1), (TREES, 1), (TREES, 4), (TREES, 16)]
PERCENT = 80
# Values of 96 on which two signatures must agree in their low four bits.  Sets
# at 80 percent agree on 78 with a deviation of 3.8, so a link at the limit falls
# below with odds of about one in 10^5, closer ones far more rarely.
LEAST_AGREEMENT = 62
WIDEST = max(reach for _, reach in PASSES)
# A stretch is crowded when more rows than the widest reach agree in so many values.  Sets
# at 80 percent agree in that many in none of the trees with odds of 10^-5.
CROWDED_DEPTH = 3
# Counters for how many texts hold a shingle.  They only order the shingles of a
# text: any order gives the same links, a good one fewer candidates.
COUNTERS = 1 << 20
_EACH_NIBBLE = np.uint64(0x1111111111111111)
FILTER_BITS = 1 << 26
PARITY_BITS = 512
# Shingles of two sets up to which parities alone refute all but similar pairs.  Only
# larger sets are also held to LEAST_AGREEMENT.
PARITY_LIMIT = 3 * PARITY_BITS

_RNG = np.random.default_rng(7)
_FACTORS = (_RNG.integers(1, 1 << 63, (TREES * DEPTH, 1), dtype=np.uint64) << np.uint64(1)) | np.uint64(1)
_OFFSETS = _RNG.integers(0, 1 << 63, (TREES * DEPTH, 1), dtype=np.uint64)


def text_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").lower().split()


def shingle_codes(text: str | None, size: int) -> np.ndarray:
    """Distinct shingles of ``size`` words as numbers.  A text with fewer words
    is one shingle; one without words has none."""
    words = np.fromiter(map(crc32, text_words(text)), dtype=np.uint64)
    if not len(words):
        return words
    n = min(size, len(words))
    codes = np.zeros(len(words) - n + 1, dtype=np.uint64)
    for i in range(n):
        codes = codes * np.uint64(0x9E3779B97F4A7C15) + words[i:i + len(codes)] + np.uint64(1)
        codes ^= codes >> np.uint64(29)
    return np.unique(codes)


def signature(codes: np.ndarray) -> np.ndarray:
    """MinHash values, one for each tree and depth."""
    low = np.full(TREES * DEPTH, 0xFFFFFFFF, dtype=np.uint64)
    for start in range(0, len(codes), 2048):
        hashes = (codes[None, start:start + 2048] * _FACTORS + _OFFSETS) >> np.uint64(32)
        np.minimum(low, hashes.min(axis=1), out=low)
    return low.astype(">u4")


def parities(codes: np.ndarray) -> np.ndarray:
    """For each slot, in 64-bit words, whether an odd number of ``codes`` falls there."""
    counts = np.bincount((codes % np.uint64(PARITY_BITS)).astype(np.intp), minlength=PARITY_BITS)
    return np.packbits((counts & 1).astype(bool)).view(np.uint64)


def _sketch(docs: DataFrame, size: int) -> DataFrame:
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_codes(t, size) for t in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "n_shingles": [len(s) for s in sets],
                "digest": [blake2b(s.tobytes(), digest_size=16).digest() for s in sets],
                "signature": [signature(s).tobytes() for s in sets],
                "parity": [parities(s).tobytes() for s in sets]})

    return docs.select("doc_id", "text").mapInPandas(
        sketch, "doc_id bigint, n_shingles bigint, digest binary, signature binary, parity binary")


def _grow_trees(distinct: DataFrame, trees: int) -> DataFrame:
    """A row for each document and tree: its MinHash prefix there, four bits of
    every MinHash value followed by the parities, and the component found so far."""

    def grow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = np.frombuffer(b"".join(batch["signature"]), dtype=">u4").reshape(len(batch), -1)
            low = (values & 15).astype(np.uint8)
            bits = [b.tobytes() + p for b, p in zip(low[:, ::2] << 4 | low[:, 1::2], batch["parity"], strict=True)]
            for tree in range(trees):
                prefix = np.ascontiguousarray(values[:, tree * DEPTH:(tree + 1) * DEPTH])
                yield pd.DataFrame({
                    "tree": tree, "prefix": [p.tobytes() for p in prefix], "bits": bits,
                    "doc": batch["doc"], "n": batch["n"], "component": batch["component"]})

    return distinct.mapInPandas(
        grow, "tree int, prefix binary, bits binary, doc bigint, n bigint, component bigint")


def _crowded(rows: pd.DataFrame) -> np.ndarray:
    """Which of ``rows`` lie in stretches of more than ``WIDEST`` rows whose first
    MinHash values agree."""
    if len(rows) <= WIDEST:
        return np.zeros(len(rows), dtype=bool)
    tree, place = rows["tree"].to_numpy(), rows["place"].to_numpy()
    head = np.frombuffer(b"".join(rows["prefix"]), dtype=">u4").reshape(len(rows), -1)[:, :CROWDED_DEPTH]
    starts = np.flatnonzero((tree[WIDEST:] == tree[:-WIDEST]) & (head[WIDEST:] == head[:-WIDEST]).all(axis=1)
                            & (place[WIDEST:] - place[:-WIDEST] == WIDEST))
    change = np.zeros(len(rows) + 1, dtype=np.int64)
    change[starts] += 1
    change[starts + WIDEST + 1] -= 1
    return np.cumsum(change[:-1]) > 0


def _close_pairs(rows: pd.DataFrame, reach: int) -> Iterator[pd.DataFrame]:
    """Pairs (a, b) of ``rows``, which are in order of ``place``, at most ``reach``
    places apart in one tree, whose sizes, parities and signature bits allow a link,
    unless they share a component already.

    Passes that reach beyond the next row leave out crowded stretches, where the
    join on rare shingles finds every link."""
    bits = np.frombuffer(b"".join(rows["bits"]), dtype=np.uint64).reshape(len(rows), -1)
    tree, doc, n, component, place = (
        rows[c].to_numpy() for c in ("tree", "doc", "n", "component", "place"))
    sparse = ~_crowded(rows) if reach > 1 else np.ones(len(rows), dtype=bool)
    for lag in range(1, min(reach, len(rows) - 1) + 1):
        other = bits[lag:] ^ bits[:-lag]
        unlike = np.bitwise_count(other[:, -(PARITY_BITS // 64):]).sum(axis=1, dtype=np.int64)
        other = other[:, :-(PARITY_BITS // 64)]
        other |= other >> np.uint64(2)
        other |= other >> np.uint64(1)
        differing = np.bitwise_count(other & _EACH_NIBBLE).sum(axis=1, dtype=np.int64)
        small, large = np.minimum(n[lag:], n[:-lag]), np.maximum(n[lag:], n[:-lag])
        near = np.flatnonzero(
            ((differing <= TREES * DEPTH - LEAST_AGREEMENT) | (small + large <= PARITY_LIMIT)) & (100 * small >= PERCENT * large)
            & ((100 + PERCENT) * unlike <= (100 - PERCENT) * (small + large))
            & (place[lag:] - place[:-lag] <= reach) & (sparse[lag:] | sparse[:-lag])
            & (tree[lag:] == tree[:-lag]) & (component[lag:] != component[:-lag]))
        a, b = doc[near], doc[near + lag]
        yield pd.DataFrame({"a": np.minimum(a, b), "b": np.maximum(a, b)})


def _joined_ends(ends: pd.DataFrame) -> pd.DataFrame:
    """The first and last rows of all ranges in one order, ``place`` counted
    through from the first range to the last."""
    ends["prefix"] = ends["prefix"].map(bytes)
    ends = ends.sort_values(["tree", "prefix", "doc", "place"], ignore_index=True)
    place = ends["place"].to_numpy()
    first = np.flatnonzero(place == 0)
    sizes = place[np.append(first[1:], len(ends)) - 1] + 1
    before = np.cumsum(sizes) - sizes
    return ends.assign(place=place + np.repeat(before, np.diff(np.append(first, len(ends)))))


def _neighbours(trees: DataFrame, reach: int) -> tuple[DataFrame, DataFrame]:
    """Pairs (a, b) at most ``reach`` places apart in a tree's order that may be
    linked, and the documents (doc) of crowded stretches.

    Each range of the order is read by itself.  It also returns its first and
    last ``WIDEST`` rows, a number that does not grow with the table; pairs
    across the ends of ranges, however short, are found among these."""
    fields = ["tree", "prefix", "bits", "doc", "n", "component", "place"]
    no_row = {"tree": 0, "prefix": b"", "bits": b"", "doc": 0, "n": 0, "component": 0}

    def pair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before, seen = None, 0
        for batch in batches:
            batch = batch.assign(place=np.arange(seen, seen + len(batch)))
            rows = batch if before is None else pd.concat([before, batch])
            for pairs in _close_pairs(rows, reach):
                yield pairs.assign(**no_row, place=-1)
            crowded = rows["doc"].to_numpy()[_crowded(rows)]
            yield pd.DataFrame({"a": crowded, "b": crowded}).assign(**no_row, place=-2)
            yield batch[batch["place"] < WIDEST].assign(a=0, b=0)
            before, seen = rows.tail(WIDEST), seen + len(batch)
        if before is not None:
            yield before[before["place"] >= WIDEST].assign(a=0, b=0)

    order = ["tree", "prefix", "doc"]
    spark = trees.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = materialize(
        trees.repartitionByRange(parts, *order).sortWithinPartitions(*order)
        .mapInPandas(pair, "a bigint, b bigint, tree int, prefix binary, bits binary, doc bigint, "
                           "n bigint, component bigint, place bigint")
        .where("place != -1 or a != b"))
    pairs = found.where("place = -1").select("a", "b")
    crowded = found.where("place = -2").select(F.col("a").alias("doc"))
    ends = found.where("place >= 0").select(*fields).toPandas()
    if len(ends) > 1:
        ends = _joined_ends(ends)
        across = pd.concat(_close_pairs(ends, reach))
        if len(across):
            pairs = pairs.union(spark.createDataFrame(across, "a bigint, b bigint").where("a != b"))
        more = pd.DataFrame({"doc": ends["doc"][_crowded(ends)]})
        if len(more):
            crowded = crowded.union(spark.createDataFrame(more, "doc bigint"))
    return pairs, crowded


def _texts_of(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """doc and text of the documents in ``pairs``.

    A bitmap of fixed size, set by a hash of the ids, keeps most other texts
    from being shuffled; those it lets through find no partner."""
    slot = F.pmod(F.xxhash64("doc"), F.lit(FILTER_BITS))
    words = (pairs.select(F.explode(F.array("a", "b")).alias("doc")).select(slot.alias("slot"))
             .groupBy(F.expr("slot div 64").alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot % 64 as int))")).alias("bits")).toPandas())
    bitmap = np.zeros(FILTER_BITS // 64, dtype=np.uint64)
    bitmap[words["word"]] = words["bits"].to_numpy(dtype=np.int64).view(np.uint64)
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)

    def wanted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            slots = batch["slot"].to_numpy()
            hit = shared.value[slots // 64] >> (slots % 64).astype(np.uint64) & np.uint64(1)
            yield batch.loc[hit.astype(bool), ["doc", "text"]]

    rows = docs.where("doc_id is not null").select(F.col("doc_id").alias("doc"), "text")
    return rows.select("doc", "text", slot.alias("slot")).mapInPandas(wanted, "doc bigint, text string")


def _rarest_shingles(texts: DataFrame, size: int) -> DataFrame:
    """A row for each of the rarest shingles of ``texts`` (doc, component, text)
    that a link must share: its place among the text's ``n`` shingles, rarest
    first."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            total = np.zeros(COUNTERS, dtype=np.int64)
            for text in batch["text"]:
                np.add.at(total, shingle_codes(text, size) % np.uint64(COUNTERS), 1)
            slots = np.flatnonzero(total)
            yield pd.DataFrame({"slot": slots, "texts": total[slots]})

    found = texts.select("text").mapInPandas(count, "slot bigint, texts bigint").groupBy("slot").agg(
        F.sum("texts").alias("texts")).toPandas()
    held = np.zeros(COUNTERS, dtype=np.int64)
    held[found["slot"]] = found["texts"]
    shared = texts.sparkSession.sparkContext.broadcast(held)

    def rarest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc, component, text in zip(batch["doc"], batch["component"], batch["text"], strict=True):
                codes = shingle_codes(text, size)
                n, parity = len(codes), parities(codes).view(np.int64)
                codes = codes[np.lexsort((codes, shared.value[codes % np.uint64(COUNTERS)]))]
                codes = codes[:n + 1 - (PERCENT * n + 99) // 100]
                yield pd.DataFrame({"shingle": codes.view(np.int64), "place": np.arange(len(codes)),
                                    "n": n, "doc": doc, "component": component,
                                    "parity": [parity] * len(codes)})

    return texts.mapInPandas(rarest, "shingle bigint, place bigint, n bigint, doc bigint, component bigint, "
                                     "parity array<bigint>")


def _rare_pairs(texts: DataFrame, size: int) -> DataFrame:
    """Every pair (a, b) of ``texts`` (doc, component, text) in different components
    that may be linked, by the rarest shingles they share.

    Of a shingle's documents, those in its most frequent component are not
    compared with each other, so a large group costs no more than its members."""
    rare = materialize(_rarest_shingles(texts, size))
    mixed = (rare.groupBy("shingle", "component").count().groupBy("shingle")
             .agg(F.count("*").alias("components"), F.max_by("component", F.struct("count", "component")).alias("most"))
             .where("components > 1"))
    rows = materialize(rare.join(mixed, "shingle").select(
        *rare.columns, (F.col("component") == F.col("most")).alias("major")))
    # The smaller set x of a link shares at least 2p / (1 + p) of its own shingles.
    small = rows.where((100 + PERCENT) * (F.col("n") - F.col("place")) >= 2 * PERCENT * F.col("n")).select(
        "*", F.explode(F.when(F.col("major"), F.array(F.lit(False))).otherwise(
            F.array(F.lit(False), F.lit(True)))).alias("with_major"))
    x, y = small.alias("x"), rows.alias("y")
    # What is left of both sets from the first shared shingle on must hold the rest.
    rest = F.least(F.expr("x.n - x.place"), F.expr("y.n - y.place"))
    unlike = sum(F.bit_count(F.expr(f"x.parity[{i}] ^ y.parity[{i}]")) for i in range(PARITY_BITS // 64))
    return x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.with_major") == F.col("y.major"))
                  & (F.col("x.component") != F.col("y.component"))
                  & F.expr("x.n < y.n or x.n = y.n and x.doc < y.doc")
                  & (100 * F.col("x.n") >= PERCENT * F.col("y.n"))
                  & ((100 + PERCENT) * rest >= PERCENT * F.expr("x.n + y.n"))
                  & ((100 + PERCENT) * unlike <= (100 - PERCENT) * F.expr("x.n + y.n"))).select(
        F.least("x.doc", "y.doc").alias("a"), F.greatest("x.doc", "y.doc").alias("b")).distinct()


def _confirmed(pairs: DataFrame, docs: DataFrame, size: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""

    def shingles(text: str | None) -> set[tuple[bytes, ...]]:
        words = text_words(text)
        return set(zip(*(words[i:] for i in range(min(size, len(words)))), strict=False))

    def confirm(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            linked = []
            for x, y in zip(batch["text_a"], batch["text_b"], strict=True):
                x, y = shingles(x), shingles(y)
                both = len(x & y)
                linked.append(both > 0 and 100 * both >= PERCENT * (len(x) + len(y) - both))
            yield batch.loc[np.array(linked, dtype=bool), ["a", "b"]]

    texts = materialize(_texts_of(docs, pairs))
    found = (pairs.join(texts.select(F.col("doc").alias("a"), F.col("text").alias("text_a")), "a")
             .join(texts.select(F.col("doc").alias("b"), F.col("text").alias("text_b")), "b"))
    return found.select("a", "b", "text_a", "text_b").mapInPandas(confirm, "a bigint, b bigint")


def group_near_duplicates(docs: DataFrame, size: int = 5) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of ``docs``.

    Documents are linked when their sets of ``size``-word shingles overlap by 80
    percent of their union; component_id is the smallest doc_id reachable over
    links, and that document is kept.  Texts without words are linked with
    nothing.  Rows that share a doc_id count as one document.  A row without an
    id has no component and is kept."""
    sketches = compact(_sketch(docs, size))
    known = sketches.where("doc_id is not null and n_shingles > 0")
    distinct = compact(known.groupBy("digest").agg(
        F.min("doc_id").alias("doc"), F.first("n_shingles").alias("n"),
        F.first("signature").alias("signature"), F.first("parity").alias("parity")))
    size_of_tree = distinct.count()
    state = distinct.select("doc", "n", "signature", "parity", F.col("doc").alias("component"))
    links = crowded = None
    for trees, reach in PASSES:
        tasks = tasks_for(docs, trees * size_of_tree)
        near, crowded = _neighbours(_grow_trees(state.coalesce(tasks), trees), reach)
        found = compact(_confirmed(compact(near.coalesce(tasks).distinct()), docs, size))
        links = found if links is None else links.union(found)
        groups = connected_components(links)
        state = distinct.join(groups, distinct["doc"] == groups["node"], "left").select(
            "doc", "n", "signature", "parity", F.coalesce("component", "doc").alias("component"))
    crowded = compact(crowded.distinct().join(state.select("doc", "component").distinct(), "doc"))
    if crowded.select("component").distinct().count() > 1:
        texts = _texts_of(docs, crowded.select(F.col("doc").alias("a"), F.col("doc").alias("b")))
        pairs = compact(_rare_pairs(materialize(texts.join(crowded, "doc")), size))
        links = links.union(compact(_confirmed(pairs, docs, size)))
    # Documents with one shingle set, and rows with one id, belong together.
    same = known.join(distinct.select("digest", "doc"), "digest").select("doc_id", "doc").distinct()
    groups = connected_components(links.union(same.where("doc_id != doc")))
    component = F.coalesce("component", "doc_id")
    return sketches.join(groups, sketches["doc_id"] == groups["node"], "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))

"""Benchmark passages in documents, against brute force.  All texts are made up
for the tests."""

import random
import re

import pytest
from pyspark.sql import functions as F

from basketcast.llm import benchmark_search
from basketcast.llm.benchmark_search import find_benchmark_passages, split_words

DOCS = "doc_id bigint, text string"
ITEMS = "item_id bigint, text string"


def brute_force(text, items):
    """Words, hit words and items of one text, by comparing every passage."""
    words, hit, met = split_words((text or "").encode()), set(), set()
    for item, other in items:
        wanted = split_words((other or "").encode())
        n = min(len(wanted), 10)
        passages = {tuple(wanted[i:i + n]) for i in range(len(wanted) - n + 1)} if n else set()
        for i in range(len(words) - n + 1):
            if tuple(words[i:i + n]) in passages:
                hit |= set(range(i, i + n))
                met.add(item)
    return len(words), hit, sorted(str(x) for x in met if x is not None)


def test_words_are_ascii_letters_digits_and_other_scripts():
    text = "It's ÉTÉ-2024, naïve_日本 x\x7fy\x80z\n"
    assert split_words(text.encode()) == [
        w.encode() for w in re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.replace("I", "i").replace("T", "t"))]
    assert split_words(None) == []


@pytest.mark.parametrize("table_words, sent_words", [(200_000, 20_000_000), (60, 200)])
def test_equals_brute_force(spark, monkeypatch, table_words, sent_words):
    """Also when the items need several tables and several parts."""
    monkeypatch.setattr(benchmark_search, "TABLE_WORDS", table_words)
    monkeypatch.setattr(benchmark_search, "SENT_WORDS", sent_words)
    rng = random.Random(5)
    prose = lambda n: [rng.choice("one two three four".split()) for _ in range(n)]
    items = [(i, prose(rng.choice([1, 4, 9, 10, 11, 40]))) for i in range(12)]
    items += [(2, items[1][1]), (None, prose(12)), (77, items[5][1])]
    docs = []
    for i in range(40):
        text = prose(rng.randint(0, 60))
        for _ in range(rng.randint(0, 2)):
            at, item = rng.randint(0, len(text)), rng.choice(items)[1]
            text[at:at] = item[rng.randint(0, 3):]
        docs.append((i, ", ".join(text).upper()))
    items = [(i, " ".join(x)) for i, x in items] + [(98, " .,;"), (99, ""), (100, None)]
    found = find_benchmark_passages(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS))
    got = {r.doc_id: r.found for r in found.collect()}
    for doc_id, text in docs:
        n, hit, met = brute_force(text, items)
        f = got[doc_id]
        assert (f.n_words, f.n_hit, f.item_ids) == (n, len(hit), met)
        assert {i for a, b in zip(f.hit_from, f.hit_to) for i in range(a, b)} == hit


def test_odd_rows(spark):
    """Nulls, copies, a very long text, a clashing column and empty tables."""
    item = " ".join(f"w{i}" for i in range(15))
    long = "filler " * 200_000 + item
    docs = spark.createDataFrame(
        [(1, None), (2, ""), (3, long), (3, long), (None, item), (5, item[:-4])], DOCS
    ).withColumn("found", F.lit("old")).withColumn("item_id", F.lit(0))
    items = spark.createDataFrame([(7, item), (7, item), (8, None)], ITEMS)
    rows = find_benchmark_passages(docs, items).collect()
    got = sorted((r.doc_id or 0, r.found.n_words, r.found.n_hit, r.found.item_ids) for r in rows)
    assert got == [(0, 15, 15, ["7"]), (1, 0, 0, []), (2, 0, 0, []), (3, 200_015, 15, ["7"]),
                   (3, 200_015, 15, ["7"]), (5, 14, 14, ["7"])]
    none = find_benchmark_passages(docs, items.limit(0)).agg(F.sum("found.n_hit")).first()[0]
    assert none == 0
    assert find_benchmark_passages(docs.limit(0), items).count() == 0

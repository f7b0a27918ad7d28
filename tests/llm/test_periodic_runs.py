"""Periodic runs, against brute force.  All texts are made up for the tests."""

import random

import numpy as np
from pyspark.sql import functions as F

from basketcast.llm.periodic_runs import find_periodic_runs, find_runs

DOCS = "doc_id bigint, text string"


def brute_force(x):
    """Every run of ``x``, by trying all periods at all places."""
    runs = []
    for q in range(1, len(x) // 3 + 1):
        start = 0
        while start + q < len(x):
            end = start
            while end + q < len(x) and x[end] == x[end + q]:
                end += 1
            length = end + q - start
            inside = x[start:end + q]
            smaller = any(inside[p:] == inside[:-p] for p in range(1, q))
            if end > start and length >= max(24, 3 * q) and not smaller:
                runs.append((start, length, q))
            start = max(end, start + 1)
    return sorted(runs, key=lambda run: (run[0], run[2]))


def test_runs_equal_brute_force():
    rng, n_runs = random.Random(8), 0
    for _ in range(500):
        x = [rng.randrange(rng.choice([1, 2, 3, 50])) for _ in range(rng.randint(0, 150))]
        for _ in range(rng.randint(0, 3) if len(x) > 30 else 0):
            start, period = rng.randrange(len(x) - 20), rng.randint(1, 45)
            for i in range(start + period, rng.randint(start, len(x))):
                x[i] = x[i - period]
        runs = brute_force(x)
        assert [tuple(r) for r in find_runs(np.array(x, dtype=np.int64)).tolist()] == runs
        n_runs += len(runs)
    assert n_runs > 60


def test_repeats_are_collapsed(spark):
    """Also with nulls, copies, a very long text, a clashing column, no rows."""
    chorus = "la li lu le lo "
    long = "x " * 300_000 + "end"
    text = f"  start\t{chorus * 6}\n\nla stop "
    docs = spark.createDataFrame(
        [(1, text), (1, text), (2, None), (3, " \n"), (4, chorus * 4), (None, chorus * 5), (6, long)], DOCS
    ).withColumn("periodic", F.lit("old"))
    rows = find_periodic_runs(docs).collect()
    got = sorted((r.doc_id or 0, [tuple(x) for x in r.periodic.runs], r.periodic.collapsed) for r in rows)
    short = chorus.strip()
    assert got == [
        (0, [(0, 25, 5)], short),
        (1, [(1, 31, 5)], f"start {short} stop"), (1, [(1, 31, 5)], f"start {short} stop"),
        (2, [], ""), (3, [], ""), (4, [], (chorus * 4).strip()), (6, [(0, 300_000, 1)], "x end")]
    assert find_periodic_runs(docs.limit(0)).count() == 0

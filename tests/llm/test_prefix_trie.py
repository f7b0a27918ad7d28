"""The prefix trie, against brute force.  All conversations are made up for the
tests."""

import random

from pyspark.sql import functions as F

from basketcast.llm import prefix_trie
from basketcast.llm.prefix_trie import ZFastTrie, build_prefix_trie, name_starts, two_fattest

TURNS = "conv_id bigint, turn bigint, role string, text string"


def brute_force(conversations):
    """Rows of the node table without names, from {conv_id: [(role, text)]}."""
    members = {}
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv_id)
    below = lambda n: [m for m in members if m[:len(n)] == n]
    children = lambda n: [m for m in below(n) if len(m) == len(n) + 1]
    saved = lambda n: (len(members[n]) - 1) * (len(n[-1][1].encode()) if n else 0)
    return sorted((len(n), min(ids), min(members[n[:-1]]) if n else -1, len(ids), len(children(n)),
                   sum(not children(m) for m in below(n)), sum(saved(m) for m in below(n)))
                  for n, ids in members.items())


def node_rows(nodes):
    columns = ("depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes")
    return sorted(tuple(-1 if r[c] is None else r[c] for c in columns) for r in nodes.collect())


def test_two_fattest():
    for high in range(1, 70):
        for low in range(high):
            power = lambda i: i & -i
            assert two_fattest(low, high) == max(range(low + 1, high + 1), key=power)


def test_one_trie_equals_brute_force():
    rng = random.Random(4)
    for _ in range(400):
        texts = ["".join(rng.choices("ab", k=rng.choice([0, 1, 3, 9, 20]))) for _ in range(rng.randint(1, 12))]
        texts += [t[:rng.randint(0, len(t))] + rng.choice(["", "a", "ba"]) for t in texts]
        trie, want = ZFastTrie(), {}
        for i, text in enumerate(texts):
            path = name_starts([c.encode() for c in text])
            trie.insert(path, [0] * len(path), i, i)
            for name in path:
                want.setdefault(name, []).append(i)
        got = {row[0]: row[4:] for row in trie.starts()}
        assert got == {name: (min(ids), len(ids), min(ids), max(ids)) for name, ids in want.items()}


def test_tables_equal_brute_force(spark, monkeypatch):
    """With tries so small that most nodes are merged from several."""
    monkeypatch.setattr(prefix_trie, "TRIE_TURNS", 12)
    rng, conversations = random.Random(6), {}
    for i in range(60):
        start = rng.choice(list(conversations.values()))[:rng.randint(0, 6)] if i else []
        conversations[i * 3] = start + [(rng.choice(["user", "bot"]), rng.choice(["é", "hello", ""]))
                                        for _ in range(rng.randint(0, 4))]
    for i in range(40):
        conversations[1000 + i] = conversations[30]
    rows = [(c, n, *turn) for c, turns in conversations.items() for n, turn in enumerate(turns)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id bigint")
    nodes, ends = build_prefix_trie(spark.createDataFrame(rows, TURNS).repartition(7), ids)
    assert node_rows(nodes) == brute_force(conversations)
    depth = {r.conv_id: r.depth for r in ends.join(nodes.select("node", "depth"), "node").collect()}
    assert depth == {c: len(turns) for c, turns in conversations.items()}


def test_odd_rows(spark):
    """Nulls, repeated rows, a very long conversation, other columns, no rows."""
    rows = [(1, None, None, "first"), (1, 0, "user", None), (2, 5, "", "first"), (2, 5, "", "first"),
            (None, 0, "user", "lost"), *[(3, i, "user", "again") for i in range(3000)]]
    turns = spark.createDataFrame(rows, TURNS).withColumn("node", F.lit(1)).withColumn("place", F.lit(2))
    nodes, ends = build_prefix_trie(turns)
    assert ends.count() == 3
    got = node_rows(nodes)
    assert len(got) == 1 + 3 + 3000
    assert got[:3] == [(0, 1, -1, 3, 2, 3, 5), (1, 1, 1, 2, 2, 2, 5), (1, 3, 1, 1, 1, 1, 0)]
    nodes, ends = build_prefix_trie(turns.limit(0))
    assert (nodes.count(), ends.count()) == (0, 0)

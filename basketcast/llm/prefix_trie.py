"""A prefix trie of conversations: which conversations start with the same turns.

Conversations are sorted by their turns and built into z-fast tries, one for each
stretch of the sorted order.  A trie holds compacted nodes, each standing for the
stretch of turns since its parent.  A node is hashed under its handle: the start of
its turns whose length is the number in that stretch that the highest power of two
divides.  A conversation finds the node where it leaves the trie by a binary search
over such lengths, so a long one costs few look-ups.

The tries' edges are then expanded into one row for each distinct start, and rows
of the same start from several tries are merged.  In sorted order the conversations
below a node are neighbours, so totals over its subtree are differences of running
totals, whatever the trie's shape.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import blake2b

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketcast.session import materialize

ROOT = bytes(16)
# Turns whose starts one trie holds before its nodes are passed on.
TRIE_TURNS = 200_000
# Parents with more than this part of all nodes as children are joined apart.
HOT_PARENTS = 2000
_STARTS = ("node binary, parent binary, depth bigint, n_bytes bigint, conv_id bigint, n_convs bigint, "
           "low bigint, high bigint")


def two_fattest(low: int, high: int) -> int:
    """The number in (low, high] that the highest power of two divides."""
    return high & (-1 << ((low ^ high).bit_length() - 1))


@dataclass
class Node:
    """A compacted node: ``path[d]`` names its first d turns, down to ``depth``."""

    path: list[bytes]
    sizes: list[int]
    depth: int
    parent: "Node | None" = None
    children: dict[bytes, "Node"] = field(default_factory=dict)
    ends: list[tuple[int, int]] = field(default_factory=list)

    @property
    def handle(self) -> bytes:
        return self.path[two_fattest(self.parent.depth, self.depth)]


class ZFastTrie:
    """Compacted nodes by handle, built from conversations one after another."""

    def __init__(self):
        self.root = Node([ROOT], [0], 0)
        self.handles: dict[bytes, Node] = {}

    def exit_parent(self, path: list[bytes]) -> Node:
        """The deepest node whose turns all stand at the start of ``path``."""
        node, low, high = self.root, 0, len(path) - 1
        while low < high:
            middle = two_fattest(low, high)
            found = self.handles.get(path[middle])
            if found is None:
                high = middle - 1
            elif found.depth < len(path) and path[found.depth] == found.path[found.depth]:
                node, low = found, found.depth
            else:
                return found.parent
        return node

    def insert(self, path: list[bytes], sizes: list[int], conv_id: int, place: int) -> None:
        """Add a conversation whose starts are ``path``, at its place in sorted order."""
        above, depth = self.exit_parent(path), len(path) - 1
        if above.depth < depth:
            below = above.children.get(path[above.depth + 1])
            if below is None:
                above = self._hang(Node(path, sizes, depth), above)
            else:
                above = self._split(below, above, path)
                if above.depth < depth:
                    above = self._hang(Node(path, sizes, depth), above)
        above.ends.append((conv_id, place))

    def _hang(self, node: Node, parent: Node) -> Node:
        node.parent = parent
        parent.children[node.path[parent.depth + 1]] = node
        self.handles[node.handle] = node
        return node

    def _split(self, below: Node, above: Node, path: list[bytes]) -> Node:
        """A new node between the two, where ``path`` leaves ``below``."""
        low, high = above.depth + 1, min(below.depth, len(path)) - 1
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if path[middle] == below.path[middle] else (low, middle - 1)
        del self.handles[below.handle]
        fork = self._hang(Node(below.path, below.sizes, low), above)
        self._hang(below, fork)
        return fork

    def starts(self) -> Iterator[tuple]:
        """A row of ``_STARTS`` for each distinct start, edges expanded."""
        order, todo = [], [self.root]
        while todo:
            order.append(todo.pop())
            todo += order[-1].children.values()
        totals: dict[int, tuple] = {}
        for node in reversed(order):
            parts = [totals.pop(id(child)) for child in node.children.values()]
            parts += [(conv_id, 1, place, place) for conv_id, place in node.ends]
            if parts:
                first, count, low, high = zip(*parts)
                totals[id(node)] = min(first), sum(count), min(low), max(high)
                for d in range(node.parent.depth + 1 if node.parent else 0, node.depth + 1):
                    yield node.path[d], node.path[d - 1] if d else None, d, node.sizes[d], *totals[id(node)]


def name_starts(turns: list[bytes]) -> list[bytes]:
    """A name for each start of a conversation, the empty one first."""
    path = [ROOT]
    for turn in turns:
        path.append(blake2b(path[-1] + turn, digest_size=16).digest())
    return path


def _sorted_conversations(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """conv_id, turns (16 bytes each), sizes (of the texts) and place: conversations
    that start alike are neighbours, copies too, and place numbers grow."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    name = F.unhex(F.sha2(F.concat_ws(":", F.length(role), F.concat(role, text)), 256))
    turn = F.struct("turn", F.substring(name, 1, 16).alias("name"), F.octet_length(text).cast("bigint").alias("size"))
    rows = turns.select(F.col("conv_id").cast("bigint"), turn.alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("bigint")), allowMissingColumns=True)
    whole = (rows.where("conv_id is not null").groupBy("conv_id")
             .agg(F.sort_array(F.collect_list("t")).alias("t"))
             .select("conv_id", F.col("t.name").alias("turns"), F.col("t.size").alias("sizes")))
    return whole.orderBy("turns", "conv_id").withColumn("place", F.monotonically_increasing_id())


def _build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [column.split()[0] for column in _STARTS.split(", ")]
    trie, size = ZFastTrie(), 0
    for batch in batches:
        for conv_id, turns, sizes, place in zip(*(batch[c] for c in ("conv_id", "turns", "sizes", "place"))):
            trie.insert(name_starts(turns), [0, *sizes], conv_id, place)
            size += len(turns) + 1
            if size > TRIE_TURNS:
                yield pd.DataFrame(trie.starts(), columns=names)
                trie, size = ZFastTrie(), 0
    yield pd.DataFrame(trie.starts(), columns=names)


def _running_totals(places: DataFrame, nodes: DataFrame) -> DataFrame:
    """For every place the sums of ``leaf`` and ``saved`` over nodes whose first
    conversation stands there or before."""
    sums = [F.sum("leaf").alias("leaf"), F.sum("saved").alias("saved")]
    own = (places.select("place", F.lit(0).alias("leaf"), F.lit(0).alias("saved"))
           .union(nodes.select("low", "leaf", "saved")).groupBy("place").agg(*sums)
           .withColumn("part", F.shiftright("place", 33)))
    # One row for each part of the sorted order, so few rows.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = own.groupBy("part").agg(*sums).select(
        "part", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("leaf", "saved")])
    so_far = Window.partitionBy("part").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    return own.join(F.broadcast(parts), "part").select(
        "place", *[(F.sum(c).over(so_far) + F.col(f"{c}_before")).alias(c) for c in ("leaf", "saved")])


def _with_parent(nodes: DataFrame) -> DataFrame:
    """Adds parent_conv_id.  Parents with very many children are few, so they are
    broadcast; their children spread over the other join by their own names."""
    hot = nodes.where(F.col("n_children") * HOT_PARENTS > nodes.count()).select(
        F.col("node").alias("parent"), F.col("conv_id").alias("hot_conv_id"))
    key = F.when(F.col("hot_conv_id").isNull(), F.col("parent")).otherwise(F.col("node"))
    parents = nodes.select(F.col("node").alias("key"), F.col("conv_id").alias("cold_conv_id"))
    return (nodes.join(F.broadcast(hot), "parent", "left").withColumn("key", key).join(parents, "key", "left")
            .withColumn("parent_conv_id", F.coalesce("hot_conv_id", "cold_conv_id"))
            .drop("key", "hot_conv_id", "cold_conv_id"))


def build_prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The trie of all conversations in ``turns`` (conv_id, turn, role, text) as two
    tables: its nodes, and the node at which each conversation ends.

    A node is a distinct sequence of first turns, from the empty one at depth 0;
    its members are the conversations that start so.  Per node: node (its name),
    parent, depth, conv_id (the smallest member), parent_conv_id, n_convs (members),
    n_children, n_leaves (childless nodes in its subtree, itself included) and
    saved_bytes: what storing each shared text once saves in its subtree.  Per
    conversation: conv_id and node.

    Turns are ordered by number, null first, and turns of one number by a hash of
    their content; repeated rows are turns of their own.  A null role or text is
    empty.  Rows without conv_id are left out.  ``conversations`` may name ones that
    have no turns: they end at the root.  Without conversations both tables are
    empty.  Other columns are ignored."""
    rows = materialize(_sorted_conversations(turns, conversations))
    starts = rows.mapInPandas(_build, _STARTS)
    nodes = starts.groupBy("node").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        F.sum("n_convs").alias("n_convs"), F.first("n_bytes").alias("n_bytes"),
        F.min("low").alias("low"), F.max("high").alias("high"))
    nodes = materialize(nodes)
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("n_children"))
    nodes = materialize(nodes.join(children, "node", "left").fillna(0, ["n_children"])
                        .withColumn("leaf", (F.col("n_children") == 0).cast("bigint"))
                        .withColumn("saved", (F.col("n_convs") - 1) * F.col("n_bytes")))
    totals = materialize(_running_totals(rows, nodes))
    # Nodes with the same first conversation are its own starts.
    deeper = Window.partitionBy("low").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    until = lambda end: totals.select(F.col("place").alias(end), F.col("leaf").alias(f"leaf_{end}"),
                                      F.col("saved").alias(f"saved_{end}"))
    whole = lambda c: F.col(f"{c}_high") - F.col(f"{c}_low") + F.col(f"{c}_deeper")
    out = (_with_parent(nodes)
           .withColumn("leaf_deeper", F.sum("leaf").over(deeper))
           .withColumn("saved_deeper", F.sum("saved").over(deeper))
           .join(until("low"), "low").join(until("high"), "high")
           .select("node", "parent", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children",
                   whole("leaf").alias("n_leaves"), whole("saved").alias("saved_bytes")))

    @F.pandas_udf("binary")
    def last_start(column: pd.Series) -> pd.Series:
        return pd.Series([name_starts(turns)[-1] for turns in column], dtype=object)

    return out, rows.select("conv_id", last_start("turns").alias("node"))

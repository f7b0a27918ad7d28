"""Connected components of a link table."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcast.session import materialize

_LINK = "a bigint, b bigint"
ROWS_PER_TASK = 100_000


def tasks_for(df: DataFrame, rows: int) -> int:
    """How many tasks ``rows`` narrow rows are worth, at least one for each core."""
    return max(df.sparkSession.sparkContext.defaultParallelism, rows // ROWS_PER_TASK)


def compact(df: DataFrame) -> DataFrame:
    """``df``, computed once, in no more partitions than its rows are worth.  Each
    later shuffle of a small table then costs few tasks and few files."""
    df = materialize(df)
    return df.coalesce(tasks_for(df, df.count()))


def _local_stars(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The links of each batch, replaced by links of each node to the smallest
    node that the batch connects it with."""
    for links in batches:
        nodes, at = np.unique(links.to_numpy(), return_inverse=True)
        a, b = at.reshape(-1, 2).T
        root = np.arange(len(nodes))
        while True:
            least = np.minimum(root[a], root[b])
            new = root.copy()
            np.minimum.at(new, root[a], least)
            np.minimum.at(new, root[b], least)
            new = new[new]
            if (new == root).all():
                break
            root = new
        moved = root != np.arange(len(nodes))
        yield pd.DataFrame({"a": nodes[moved], "b": nodes[root[moved]]})


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (its smallest node) for every node of ``links`` (a, b)
    that has a smaller node in its component.

    Each round links all neighbours of a node to the smallest of them, first
    the larger and then the smaller neighbours, until only stars are left.
    Groups of any size stay spread over the tasks."""
    links = materialize(links.where("a != b").select(F.greatest("a", "b").alias("a"),
                                                     F.least("a", "b").alias("b"))
                        .mapInPandas(_local_stars, _LINK).distinct())
    tasks = tasks_for(links, links.count())
    links = links.coalesce(tasks)
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = larger.coalesce(tasks).distinct().coalesce(tasks)
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(
            F.explode(F.array(F.struct("a", F.col("least").alias("b")),
                              F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("l")
        ).select("l.*").where("a != b").coalesce(tasks).distinct().coalesce(tasks)
        links = materialize(smaller)
        new = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if new == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = new

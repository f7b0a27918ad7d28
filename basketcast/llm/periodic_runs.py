"""Periodic runs of words, found with a dictionary of basic factors.

A basic factor is a stretch of 2^k neighbouring words; equal factors share a
number, which comes from the numbers of their halves.  The next occurrence of a
factor, if it is near, proposes its distance as a period.  Inside a run with
smallest period q every factor of q words or more recurs first after exactly q
words, so the places of a run that propose q are neighbours, and the first and
last of them give the run's ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 24
MIN_REPEATS = 3
# Factors of this many words settle all periods up to it.
SHORTEST = 8
_RUNS = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"


def number_words(words: list[bytes]) -> np.ndarray:
    """Equal words get equal numbers from 0."""
    seen: dict[bytes, int] = {}
    return np.fromiter((seen.setdefault(w, len(seen)) for w in words), dtype=np.int64, count=len(words))


def _longer(names: np.ndarray, size: int) -> np.ndarray:
    """Numbers of the factors twice as long as the ``size`` words behind ``names``;
    -1 where a factor occurs once only, as all longer ones there do too."""
    left, right = names[:-size], names[size:]
    at = np.flatnonzero((left >= 0) & (right >= 0))
    _, name, count = np.unique(left[at] * (names.max(initial=0) + 1) + right[at],
                               return_inverse=True, return_counts=True)
    longer = np.full(len(left), -1, dtype=np.int64)
    again = count[name] > 1
    longer[at[again]] = name[again]
    return longer


def _runs_by_factor(names: np.ndarray, size: int) -> np.ndarray:
    """start, length and period of the stretches in which factors of ``size`` words
    first recur after the same number of words, ``size`` at most."""
    at = np.flatnonzero(names >= 0)
    at = at[np.argsort(names[at], kind="stable")]
    gap = np.diff(at)
    near = (names[at[1:]] == names[at[:-1]]) & (gap <= size)
    period = np.zeros(len(names) + 2, dtype=np.int64)
    period[at[:-1][near] + 1] = gap[near]
    edge = np.flatnonzero(np.diff(period))
    first, last = edge, np.append(edge[1:], len(names)) - 1
    q = period[first + 1]
    return np.stack([first, last - first + q + size, q], axis=1)[q > 0]


def find_runs(words: np.ndarray) -> np.ndarray:
    """start, length and period of every run, by start, then period.

    A run is a stretch of at least ``MIN_WORDS`` numbered words, and of
    ``MIN_REPEATS`` periods, that cannot be extended; the period is its smallest."""
    names, size, found = words, 1, [np.zeros((0, 3), dtype=np.int64)]
    while 2 * size < len(words) and (names >= 0).any():
        names, size = _longer(names, size), 2 * size
        if size >= SHORTEST:
            runs = _runs_by_factor(names, size)
            # Shorter periods were settled by shorter factors.
            found.append(runs[runs[:, 2] > (size // 2 if size > SHORTEST else 0)])
    runs = np.concatenate(found)
    runs = runs[runs[:, 1] >= np.maximum(MIN_WORDS, MIN_REPEATS * runs[:, 2])]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words, joined by blanks, with only the first period of each run."""
    keep = np.ones(len(words), dtype=bool)
    for start, length, period in runs:
        keep[start + period:start + length] = False
    return b" ".join(words if keep.all() else [words[i] for i in np.flatnonzero(keep)])


def find_periodic_runs(docs: DataFrame) -> DataFrame:
    """Adds ``periodic`` to every row of ``docs``, read from its ``text``: runs (start,
    length and period in words, from word 0, by start, then period) and collapsed,
    the text's words joined by one blank without the repeats of any run.

    Words end at ASCII white space.  A null or blank text has no runs and an empty
    collapsed text.  Rows are neither dropped nor merged, and other columns stay; a
    column named ``periodic`` in ``docs`` is replaced."""

    @F.pandas_udf(_RUNS)
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                words = text.split() if text else []
                runs = find_runs(number_words(words)) if len(words) >= MIN_WORDS else np.zeros((0, 3), int)
                rows.append(([dict(zip(("start", "length", "period"), run)) for run in runs.tolist()],
                             collapse(words, runs).decode("utf-8", "replace")))
            yield pd.DataFrame(rows, columns=["runs", "collapsed"])

    return docs.withColumn("periodic", search(F.col("text").cast("binary")))

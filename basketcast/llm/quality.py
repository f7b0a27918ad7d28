"""Document quality from a byte-level convolutional network.

The network reads the UTF-8 bytes of a text.  Each learned filter spans a few
neighbouring bytes and gives one activation per position.  The text is cut into
overlapping chunks that together cover all of it; each chunk keeps the highest
activation of every filter, and the mean over the chunks feeds one logistic
unit.  Memory is bounded by a chunk block, however long the text is.

Filters act on one-hot bytes, so a convolution is a sum of table look-ups.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcast.llm.inputs import labelled_sample

CHUNK = 512
BLOCK_CHUNKS = 16
WIDTH = 4
# Documents that score lower are rejected.
KEEP_FROM = 0.3


@dataclass
class ByteConvNet:
    """``filters[j, byte, f]``: what filter f adds for a byte at offset j."""

    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: float

    def pair_tables(self) -> list[np.ndarray]:
        """One table for two neighbouring bytes: half the look-ups."""
        f = self.filters
        return [(f[j][:, None] + f[j + 1][None]).reshape(65536, -1) for j in range(0, WIDTH, 2)]


def _blocks(text: str | None) -> Iterator[tuple[np.ndarray, int]]:
    """Bytes of up to ``BLOCK_CHUNKS`` chunks, with their number.  Neighbouring
    chunks share ``WIDTH - 1`` bytes, so every position of the text starts a
    filter once.  The end is padded with zero bytes; an empty text is all
    padding."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), dtype=np.uint8)
    rows = max(1, -(-len(data) // CHUNK))
    padded = np.zeros(rows * CHUNK + WIDTH - 1, dtype=np.uint8)
    padded[:len(data)] = data
    for start in range(0, rows, BLOCK_CHUNKS):
        n = min(BLOCK_CHUNKS, rows - start)
        yield padded[start * CHUNK:(start + n) * CHUNK + WIDTH - 1], n


def _activations(tables: list[np.ndarray], block: np.ndarray) -> np.ndarray:
    """position x filter."""
    pairs = (block[:-1].astype(np.intp) << 8) | block[1:]
    n = len(block) - WIDTH + 1
    out = tables[0].take(pairs[:n], axis=0)
    for j in range(1, len(tables)):
        out += tables[j].take(pairs[2 * j:2 * j + n], axis=0)
    return out


def _pooled(net: ByteConvNet, tables: list[np.ndarray], text: str | None) -> np.ndarray:
    """Mean over all chunks of each filter's rectified maximum."""
    total, rows = np.zeros(len(net.bias)), 0
    for block, n in _blocks(text):
        top = np.maximum.reduceat(_activations(tables, block), np.arange(n) * CHUNK, axis=0)
        total += np.maximum(top + net.bias, 0).sum(axis=0)
        rows += n
    return total / rows


def _sigmoid(x: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def score_texts(net: ByteConvNet, texts: Iterable[str | None]) -> list[float]:
    """Probability of label 1 for each whole text."""
    tables = net.pair_tables()
    return [float(_sigmoid(_pooled(net, tables, t) @ net.weights + net.offset)) for t in texts]


class _Adam:
    """Adam steps for a list of arrays, in place."""

    def __init__(self, arrays: list[np.ndarray], rate: float):
        self.arrays, self.rate, self.t = arrays, rate, 0
        self.mean = [np.zeros_like(a) for a in arrays]
        self.square = [np.zeros_like(a) for a in arrays]

    def step(self, gradients: list[np.ndarray]) -> None:
        self.t += 1
        scale = self.rate * np.sqrt(1 - 0.999 ** self.t) / (1 - 0.9 ** self.t)
        for a, g, m, s in zip(self.arrays, gradients, self.mean, self.square, strict=True):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            a -= scale * m / (np.sqrt(s) + 1e-8)


def fit_network(texts: list[str | None], labels: list[int], n_filters: int = 12, epochs: int = 8,
                batch: int = 32, rate: float = 0.01, seed: int = 0) -> ByteConvNet:
    """Train on labelled texts by back-propagation.

    Only the byte window at each chunk's maximum receives a gradient, so a
    backward pass costs far less than the forward pass.  Without rows the
    network scores everything 0.5; with one label only it scores that label."""
    rng = np.random.default_rng(seed)
    net = ByteConvNet(rng.normal(0, 0.1, (WIDTH, 256, n_filters)).astype(np.float32),
                      np.zeros(n_filters), np.zeros(n_filters), 0.0)
    y = np.asarray(labels, dtype=float)
    if len(set(labels)) < 2:
        net.offset = 0.0 if not len(y) else (10.0 if y[0] == 1 else -10.0)
        return net
    net.weights = rng.normal(0, 0.5, n_filters)
    offset = np.array([np.log(y.mean() / (1 - y.mean()))])
    adam = _Adam([net.filters, net.bias, net.weights, offset], rate)
    for epoch in range(epochs):
        adam.rate = rate * (1 - epoch / epochs)
        order = rng.permutation(len(texts))
        for start in range(0, len(order), batch):
            gradients, tables = [np.zeros_like(a) for a in adam.arrays], net.pair_tables()
            for i in order[start:start + batch]:
                _add_gradient(net, tables, offset, texts[i], y[i], gradients)
            adam.step([g / batch for g in gradients])
    net.offset = float(offset[0])
    return net


def _add_gradient(net: ByteConvNet, tables: list[np.ndarray], offset: np.ndarray,
                  text: str | None, label: float, gradients: list[np.ndarray]) -> None:
    """Adds one text's gradient of the log loss to ``gradients``."""
    tops, windows = [], []
    for block, n in _blocks(text):
        act = _activations(tables, block).reshape(n, CHUNK, -1)
        at = act.argmax(axis=1)
        tops.append(np.take_along_axis(act, at[:, None, :], axis=1)[:, 0, :] + net.bias)
        start = at + np.arange(n)[:, None] * CHUNK
        windows.append(np.stack([block[start + j] for j in range(WIDTH)]))
    top, window = np.concatenate(tops), np.concatenate(windows, axis=1)
    pooled = np.maximum(top, 0).mean(axis=0)
    error = _sigmoid(pooled @ net.weights + offset[0]) - label
    share = error * net.weights * (top > 0) / len(top)
    gradients[1] += share.sum(axis=0)
    gradients[2] += error * pooled
    gradients[3] += error
    for j in range(WIDTH):
        np.add.at(gradients[0][j], (window[j], np.arange(len(net.bias))[None, :]), share)


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 3000) -> ByteConvNet:
    """Fit on ``docs`` (doc_id, text) and ``labels`` (doc_id, label 0 or 1).

    ``max_rows`` bounds the labelled rows that are used; they are chosen before
    any text is read.  Other labels, nulls among them, are unused."""
    known = labels.where(F.col("label").isin(0, 1)).groupBy("doc_id").agg(F.max("label").alias("label"))
    chosen = labelled_sample(known, "doc_id", max_rows)
    rows = (docs.join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "label")
            .agg(F.min("text").alias("text")).orderBy("doc_id").toPandas())
    return fit_network(rows["text"].tolist(), rows["label"].astype(int).tolist())


def score_quality(docs: DataFrame, net: ByteConvNet) -> DataFrame:
    """Adds ``score`` (0 to 1) to every row of ``docs``, read from ``text``.

    A null text scores as an empty one.  Rows are neither dropped nor merged;
    a column named ``score`` in ``docs`` is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(net)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(score_texts(shared.value, texts), dtype=float)

    return docs.withColumn("score", score("text"))

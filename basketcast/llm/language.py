"""Language identification by sparse multinomial logistic regression.

Features are TF-IDF weights of hashed n-grams of one to three characters, with
letters in lower case and everything between them as one separator.  The
weights are learned by follow-the-regularised-leader with an elastic-net
penalty, which leaves most of them at zero; a temperature fitted on rows that
the training left aside then calibrates the probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcast.llm.inputs import labelled_sample

BITS = 14
SLICE = 1 << 18
UNDETERMINED = "und"
# By code point; the last entry stands for all characters beyond the table.
_IS_LETTER = np.array([chr(c).isalpha() for c in range(65536)] + [True])


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0


def ngram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Buckets and counts of the n-grams of a whole text."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), dtype=np.uint32)
    letter = _IS_LETTER.take(codes, mode="clip")
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    codes = (codes * letter)[keep]
    counts = np.zeros(1 << BITS, dtype=np.int64)
    for start in range(0, len(codes), SLICE):
        part = codes[start:start + SLICE + 2] * np.uint32(0x9E3779B1)
        grams = [part[:SLICE]]
        for n in (1, 2):  # each n-gram from the one before it and one more character
            grams.append((grams[-1][:len(part) - n] ^ (part[n:n + SLICE] >> np.uint32(n)))
                         * np.uint32(0x85EBCA77))
        counts += np.bincount(np.concatenate(grams) >> np.uint32(32 - BITS), minlength=1 << BITS)
    at = np.flatnonzero(counts)
    return at, counts[at]


def _features(text: str | None, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at, counts = ngram_counts(text)
    values = np.sqrt(counts) * idf[at]
    return at, values / max(np.sqrt(values @ values), 1e-12)


def inverse_document_frequency(docs: DataFrame) -> np.ndarray:
    """From the texts of all ``docs``; each task sends one count per bucket."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, rows = np.zeros(1 << BITS, dtype=np.int64), 0
        for batch in batches:
            rows += len(batch)
            for text in batch["text"]:
                seen[ngram_counts(text)[0]] += 1
        at = np.flatnonzero(seen)
        yield pd.DataFrame({"bucket": np.append(at, -1), "docs": np.append(seen[at], rows)})

    totals = (docs.select("text").mapInPandas(count, "bucket bigint, docs bigint")
              .groupBy("bucket").agg(F.sum("docs").alias("docs")).toPandas())
    n = totals.loc[totals["bucket"] < 0, "docs"].sum()
    totals = totals[totals["bucket"] >= 0]
    seen = np.zeros(1 << BITS)
    seen[totals["bucket"]] = totals["docs"]
    return np.log((1 + n) / (1 + seen)) + 1


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def _ftrl(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, n_labels: int,
          l1: float, l2: float, rate: float, epochs: int) -> np.ndarray:
    """Per-coordinate follow-the-regularised-leader; weights[bucket, label]."""
    z = np.zeros((1 << BITS, n_labels))
    n = np.zeros_like(z)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -shrunk / ((1 + np.sqrt(n[at])) / rate + l2)

    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            at, x = rows[i]
            w = weights(at)
            error = _softmax(x @ w)
            error[labels[i]] -= 1
            g = x[:, None] * error
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / rate * w
            n[at] += g * g
    return weights(slice(None))


def fit_language(labelled: DataFrame, max_rows: int = 1000, l1: float = 0.02, l2: float = 0.1,
                 rate: float = 0.5, epochs: int = 3) -> LanguageModel:
    """Learn from ``labelled`` (doc_id, text, lang); rows without lang are unused.

    Document frequencies cover all these rows; the weights are fitted on at
    most ``max_rows`` rows of each language.  Without rows the model knows no
    language and calls every text undetermined."""
    known = labelled.where(F.col("lang").isNotNull())
    chosen = labelled_sample(known.select("doc_id", "lang").distinct(), "doc_id", max_rows, "lang")
    sample = (known.join(F.broadcast(chosen), ["doc_id", "lang"]).groupBy("doc_id", "lang")
              .agg(F.min("text").alias("text")).orderBy("doc_id", "lang").toPandas())
    languages = sorted(sample["lang"].unique())
    if not languages:
        return LanguageModel([], np.ones(1 << BITS), np.zeros((1 << BITS, 0)))
    idf = inverse_document_frequency(known)
    rows = [_features(t, idf) for t in sample["text"]]
    labels = np.searchsorted(languages, sample["lang"])
    aside = np.arange(len(rows)) % 5 == 4
    train = [r for r, a in zip(rows, aside, strict=True) if not a]
    weights = _ftrl(train, labels[~aside], len(languages), l1, l2, rate, epochs)
    model = LanguageModel(languages, idf, weights)
    if aside.any():
        logits = np.array([x @ weights[at] for (at, x), a in zip(rows, aside, strict=True) if a])
        held = np.arange(len(logits)), labels[aside]
        loss = {t: -np.log(_softmax(logits / t)[held] + 1e-12).mean()
                for t in np.geomspace(0.05, 5, 60)}
        model.temperature = float(min(loss, key=loss.get))
    return model


def predict_texts(model: LanguageModel, texts: pd.Series) -> pd.DataFrame:
    """Language and probability of each whole text."""
    out = []
    for text in texts:
        if not model.languages or text is None or not any(map(str.isalpha, text)):
            out.append((UNDETERMINED, 0.0))
            continue
        at, x = _features(text, model.idf)
        p = _softmax(x @ model.weights[at] / model.temperature)
        out.append((model.languages[int(p.argmax())], float(p.max())))
    return pd.DataFrame(out, columns=["lang_pred", "score"])


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Adds ``lang_pred`` and ``score`` to every row, read from ``text`` alone.

    A text that is null or has no letter gets ``und`` with score 0.  Columns of
    these names in ``docs`` are replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield predict_texts(shared.value, texts)

    found = docs.withColumn("lang_pred", predict("text"))
    return found.withColumn("score", F.col("lang_pred.score")).withColumn(
        "lang_pred", F.col("lang_pred.lang_pred"))

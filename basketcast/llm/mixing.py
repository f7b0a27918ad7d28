"""Mixing sources to target weights by iterative proportional fitting.

The tokens of every combination of source, language and topic are counted.
Raking then scales these cells until their totals match the target share of
each source, language and topic at once, never beyond the tokens that a cell
has.  A cell's fitted share of its tokens is the probability with which each of
its documents is kept.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketcast.llm.inputs import count_words, has_words
from basketcast.session import materialize

MARGINS = ("source", "lang", "topic")
BROADCAST_CELLS = 100_000

# A text belongs to the first topic of which it holds a mark, else to prose.
TOPIC_MARKS = {
    "legal": ["icense", "opyright", "ights reserved"],
    "contact": ["@", "://"],
    "tables": [" | "],
}


def topic_of(text: Column) -> Column:
    """A coarse topic label of a text."""
    found = [F.when(reduce(Column.__or__, [F.contains(text, F.lit(m)) for m in marks]), topic)
             for topic, marks in TOPIC_MARKS.items()]
    return F.coalesce(*found, F.lit("prose"))


def tempered_targets(cells: DataFrame, margin: str, power: float) -> DataFrame:
    """Target share of each value of a margin: its share of all tokens, raised
    to a power under 1, which lifts small values against large ones."""
    raised = cells.groupBy(margin).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("raised"))
    whole = F.sum("raised").over(Window.partitionBy())
    return raised.select(margin, (F.col("raised") / whole).alias(f"{margin}_target"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], kept_share: float,
         rounds: int = 6) -> DataFrame:
    """``cells`` (margins, tokens) with ``probability``, the share to keep.

    ``targets`` maps each margin to a frame with its value and
    ``<margin>_target``.  A value without a target is left out.  The expected
    tokens add up to ``kept_share`` of all, as far as the cells have them."""
    fitted = cells.withColumn("budget", F.sum("tokens").over(Window.partitionBy()) * kept_share)
    fitted = fitted.withColumn("weight", F.col("tokens").cast("double"))
    for margin, target in targets.items():
        fitted = fitted.join(target, margin, "left")
    for _ in range(rounds):
        for margin in targets:
            total = F.sum("weight").over(Window.partitionBy(margin))
            scaled = F.try_divide(
                F.col("weight") * F.col("budget") * F.col(f"{margin}_target"), total)
            fitted = fitted.withColumn(
                "weight", F.least("tokens", F.coalesce(scaled, F.lit(0.0))))
    return fitted.select(*targets, "tokens", (F.col("weight") / F.col("tokens")).alias("probability"))


def sample_mix(docs: DataFrame, kept_share: float = 0.8, power: float = 0.7,
               seed: int = 0) -> DataFrame:
    """The documents kept, with all their columns.

    ``docs`` needs doc_id, text, lang and source; a null language or source
    counts as an empty one.  Target shares are tempered shares of what ``docs``
    holds.  The draw depends on id and text alone, so repeated rows are kept or
    left together and a retried task draws alike.  Documents without words have
    no tokens to contribute and are left out."""
    margins = {"source": F.coalesce("source", F.lit("")), "lang": F.coalesce("lang", F.lit("")),
               "topic": topic_of(F.col("text"))}
    rows = docs.where(has_words(F.col("text"))).select(
        F.struct("*").alias("row"), *[value.alias(name) for name, value in margins.items()])
    cells = rows.groupBy(*MARGINS).agg(F.sum(count_words(F.col("row.text"))).alias("tokens"))
    cells = materialize(cells)
    fitted = rake(cells, {m: tempered_targets(cells, m, power) for m in MARGINS}, kept_share)
    chances = fitted.select(*MARGINS, "probability")
    if cells.count() <= BROADCAST_CELLS:
        chances = F.broadcast(chances)
    draw = F.pmod(F.xxhash64(F.lit(seed), "row.doc_id", "row.text"), F.lit(1 << 53)) / (1 << 53)
    return rows.join(chances, list(MARGINS)).where(draw < F.col("probability")).select("row.*")

"""The pair-rate model: the closed form of the deployed decision tree.

The deployed tree sees only features that identify a (customer, product) pair
and grows until every leaf is pure or holds one pair, so with balanced class
weights it predicts 1 for a pair exactly when the pair's weighted positives
outweigh its weighted negatives: ``pos * N > neg * P``, where ``pos``/``neg``
count the pair's training weeks with and without a purchase and ``P``/``N``
are the training totals.  The probability is ``pos*N / (pos*N + neg*P)``.

Nothing here builds the panel: ``neg = T - pos`` and ``N = C*Q*T - P`` follow
from the positive weekly keys alone.  The comparison runs in DECIMAL(38,0) so
that the products cannot overflow.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.operators.panel import TRAIN_FRACTION, DensePanel
from basketcast.session import materialize

PAIR_KEYS = ["customer_id", "product_id"]


def fit_pair_rate(tx: DataFrame, train_fraction: float = TRAIN_FRACTION) -> "PairRateModel":
    """Fit on all lines of ``tx`` (positive lines are selected here).  The
    fitted pair table is checkpointed: it is read by several joins, and a
    model with only one class in training fails here, at fit time."""
    panel = DensePanel.from_transactions(tx, train_fraction=train_fraction)
    return fit_pair_rate_panel(panel)


def fit_pair_rate_panel(panel: DensePanel) -> "PairRateModel":
    pairs = materialize(fit_pair_rate_on_keys(panel))
    if pairs.isEmpty():
        raise ValueError("pair-rate model needs both classes in training")
    return PairRateModel(pairs)


def fit_pair_rate_on_keys(panel: DensePanel) -> DataFrame:
    keys = panel.keys
    totals = panel.totals().select("customers", "products", "train_end")
    train_keys = (keys.crossJoin(F.broadcast(totals.select("train_end")))
                  .filter(F.col("week_start") <= F.col("train_end")))
    train_weeks = (keys.select("week_start").distinct()
                   .crossJoin(F.broadcast(totals.select("train_end")))
                   .filter(F.col("week_start") <= F.col("train_end"))
                   .agg(F.count(F.lit(1)).alias("T")))
    positives = train_keys.agg(F.count(F.lit(1)).alias("P"))
    scalars = (totals.crossJoin(train_weeks).crossJoin(positives)
               .select("T", "P",
                       (F.col("customers") * F.col("products") * F.col("T") - F.col("P"))
                       .alias("N")))
    pos = train_keys.groupBy(*PAIR_KEYS).agg(F.count(F.lit(1)).alias("pos"))
    dec = "decimal(20,0)"
    pos_n = F.col("pos").cast(dec) * F.col("N").cast(dec)
    neg_p = F.col("neg").cast(dec) * F.col("P").cast(dec)
    checked_p = F.when((F.col("P") == 0) | (F.col("N") == 0),
                       F.raise_error(F.lit("pair-rate model needs both classes in training"))
                       ).otherwise(F.col("P"))
    return (pos.crossJoin(F.broadcast(scalars))
            .withColumn("P", checked_p)
            .withColumn("neg", F.col("T") - F.col("pos"))
            .select(*PAIR_KEYS, F.col("pos").cast("bigint"), F.col("neg").cast("bigint"),
                    (pos_n.cast("double") / (pos_n + neg_p).cast("double")).alias("probability"),
                    (pos_n > neg_p).cast("int").alias("prediction")))


@dataclass
class PairRateModel:
    """Fitted pair table: one row per pair with a training purchase.  Every
    other pair scores probability 0 and prediction 0."""

    pairs: DataFrame

    def positives(self) -> DataFrame:
        """Pairs predicted 1, with their probability."""
        return (self.pairs.filter(F.col("prediction") == 1)
                .select(*PAIR_KEYS, "probability"))

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add probability and prediction to any rows holding the pair keys."""
        scored = self.pairs.select(*PAIR_KEYS, F.col("probability").alias("_p"),
                                   F.col("prediction").alias("_y"))
        return (rows.join(scored, PAIR_KEYS, "left")
                .withColumn("probability", F.coalesce(F.col("_p"), F.lit(0.0)))
                .withColumn("prediction", F.coalesce(F.col("_y"), F.lit(0)).cast("int"))
                .drop("_p", "_y"))

    def save(self, path: str) -> None:
        self.pairs.write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PairRateModel":
        return cls(spark.read.parquet(path))

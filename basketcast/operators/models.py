"""Classifiers on the weekly panel.

Rows come from the dense panel with the outlet and product attributes
attached; ``FeaturePrep`` turns them into a feature vector fitted on training
rows only.  The learners are Spark ML's: logistic regression, gradient-boosted
trees and a decision tree, each with class weights passed as ``weightCol``.  The
deployed tree is unpruned and grows in two steps, see ``grown_tree``.
The uniform baseline is a seeded hash of the row key, so it is repeatable and
independent of partitioning.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier, GBTClassifier, LogisticRegression, RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructField

from basketcast.operators.features import FeaturePrep
from basketcast.operators.grown_tree import fit_grown_tree
from basketcast.operators.panel import KEYS
from basketcast.sources.tables import OUTLET_NUMERIC, OUTLET_TEXT, PRODUCT_NUMERIC, PRODUCT_TEXT

NUMERIC = OUTLET_NUMERIC + PRODUCT_NUMERIC
TEXT = OUTLET_TEXT + PRODUCT_TEXT
SEED = 42
# Deepest tree Spark ML grows.
MAX_TREE_DEPTH = 30
# Training knobs that change speed, not the fitted trees: each row's node is
# kept in a cached, checkpointed column instead of re-walking the tree from the
# root on every level.  Split statistics stay within Spark's default 256 MB per
# task, which several tasks of a small executor heap can share.
TREE_TRAINING = dict(maxMemoryInMB=256, cacheNodeIds=True, checkpointInterval=10)


def uniform_baseline(rows: DataFrame, keys: list[str] = KEYS, seed: int = SEED) -> DataFrame:
    """prediction 0 or 1 with probability 1/2, from a seeded hash of the key."""
    h = F.xxhash64(F.lit(seed).cast("bigint"), *[F.col(k) for k in keys])
    return rows.withColumn("prediction", F.pmod(h, F.lit(2)).cast("int"))


def class_counts(train: DataFrame, label: str = "target") -> DataFrame:
    """One row with n, n0 and n1."""
    return train.agg(F.count(F.lit(1)).alias("n"),
                     F.count_if(F.col(label) == 0).alias("n0"),
                     F.count_if(F.col(label) == 1).alias("n1"))


def with_weights(train: DataFrame, counts: DataFrame, mode: str = "balanced",
                 label: str = "target") -> DataFrame:
    """Add ``weight``: balanced n / (2 * class count), or n0 / n1 on
    positives and 1 on negatives ('ratio'), or 1 ('none')."""
    if mode == "none":
        return train.withColumn("weight", F.lit(1.0))
    y = F.col(label)
    if mode == "ratio":
        w = F.when(y == 1, F.col("n0") / F.col("n1")).otherwise(F.lit(1.0))
    else:
        w = (F.when(y == 1, F.col("n") / (2.0 * F.col("n1")))
             .otherwise(F.col("n") / (2.0 * F.col("n0"))))
    return (train.crossJoin(F.broadcast(counts))
            .withColumn("weight", w.cast("double")).drop("n", "n0", "n1"))


def feature_prep(with_ids: bool = False, numeric_imputer: str = "median",
                 text_imputer: str = "mode", scaler: str = "standard",
                 min_frequency: float = 0.0) -> FeaturePrep:
    numeric = (["customer_id", "product_id"] if with_ids else []) + NUMERIC
    return FeaturePrep(numericCols=numeric, textCols=TEXT, dateCol="week_start",
                       numericImputer=numeric_imputer, textImputer=text_imputer, scaler=scaler,
                       minFrequency=min_frequency, outputCol="features")


def logistic(sum_weights: float) -> LogisticRegression:
    """L2 penalty of strength C = 1 on the sum of weighted losses: Spark
    averages the losses, so the equivalent regParam is 1 / sum of weights."""
    return LogisticRegression(featuresCol="features", labelCol="target", weightCol="weight",
                              regParam=1.0 / max(sum_weights, 1.0), elasticNetParam=0.0,
                              standardization=False, maxIter=1000, tol=1e-6)


def boosted() -> GBTClassifier:
    return GBTClassifier(featuresCol="features", labelCol="target", weightCol="weight",
                         maxIter=100, maxDepth=5, stepSize=0.1, lossType="logistic", seed=SEED)


def tree(max_depth: int | None = None, min_leaf: int = 1, impurity: str = "gini",
         min_weight_fraction: float = 0.0, min_info_gain: float = 0.0,
         feature_subset: str = "all", max_bins: int = 64):
    """The deployed tree: Gini, as deep as Spark allows, one row per leaf.
    A feature subset other than 'all' becomes a one-tree forest without
    bootstrapping, Spark's way to draw features per split."""
    depth = MAX_TREE_DEPTH if max_depth is None else min(max_depth, MAX_TREE_DEPTH)
    common = dict(featuresCol="features", labelCol="target", weightCol="weight",
                  maxDepth=depth, minInstancesPerNode=min_leaf, impurity=impurity,
                  minWeightFractionPerNode=min_weight_fraction, minInfoGain=min_info_gain,
                  maxBins=max_bins, seed=SEED, **TREE_TRAINING)
    if feature_subset in (None, "all"):
        return DecisionTreeClassifier(**common)
    return RandomForestClassifier(numTrees=1, bootstrap=False,
                                  featureSubsetStrategy=feature_subset, **common)


def typed_prep(fields: list[StructField]) -> FeaturePrep:
    """The preparation of columns by their type: numbers and texts."""
    by_type = lambda kind: [f.name for f in fields if isinstance(f.dataType, kind)]
    return FeaturePrep(numericCols=by_type(NumericType), textCols=by_type(StringType))


def fit_pair_tree(pairs: DataFrame) -> PipelineModel:
    """The deployed tree pipeline, which knows ids and attributes but no dates.

    ``pairs`` has one row per customer x product with its training weeks with (pos)
    and without (neg) a purchase; every other column is a feature by its type, so new
    attributes join by themselves.  All rows of a pair look alike to
    this tree, so it is fitted on pairs weighted by their weeks: every training row
    counts, and none is built."""
    prep = typed_prep([f for f in pairs.schema if f.name not in ("pos", "neg")]).fit(pairs)
    sizes = pairs.agg(F.sum("pos").alias("n1"), F.sum("neg").alias("n0")).first()
    if not sizes["n0"] or not sizes["n1"]:
        raise ValueError("the tree needs both classes in training")
    n = sizes["n0"] + sizes["n1"]
    rows = prep.transform(pairs).select("features", (F.col("neg") * (n / (2 * sizes["n0"]))).alias("no"),
                                        (F.col("pos") * (n / (2 * sizes["n1"]))).alias("yes"))
    return PipelineModel([prep, fit_grown_tree(rows, SEED)])


def fit_pipeline(train: DataFrame, prep: FeaturePrep, classifier) -> PipelineModel:
    return Pipeline(stages=[prep, classifier]).fit(train)


def score(model, rows: DataFrame) -> DataFrame:
    """Add ``probability`` (chance of target 1) and ``prediction`` = probability > 0.5."""
    out = model.transform(rows)
    p1 = F.get(vector_to_array("probability"), 1)
    return (out.withColumn("probability", p1.cast("double"))
            .withColumn("prediction", (F.col("probability") > 0.5).cast("int"))
            .drop("features", "rawPrediction"))

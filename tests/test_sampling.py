import pytest
from pyspark.sql import functions as F

from basketcast.operators import sampling


def population(spark, n, parts):
    return (spark.range(n).repartition(parts)
            .select(F.col("id").alias("a"), (F.col("id") % 7).alias("b")))


def keyset(df):
    return {(r["a"], r["b"]) for r in df.collect()}


def test_exact_size_and_repeatable(spark):
    pop = population(spark, 5000, 3)
    s1 = sampling.sample_exact(pop, 1234, ["a", "b"], seed=42)
    s2 = sampling.sample_exact(population(spark, 5000, 7), 1234, ["a", "b"], seed=42)
    assert s1.count() == 1234
    assert keyset(s1) == keyset(s2)
    other = sampling.sample_exact(pop, 1234, ["a", "b"], seed=7)
    assert keyset(other) != keyset(s1)


def test_all_and_none(spark):
    pop = population(spark, 300, 2)
    assert sampling.sample_exact(pop, 300, ["a", "b"]).count() == 300
    assert sampling.sample_exact(pop, 0, ["a", "b"]).count() == 0
    with pytest.raises(ValueError):
        sampling.sample_exact(pop, 301, ["a", "b"])


def test_fraction_floor(spark):
    pop = population(spark, 1001, 2)
    assert sampling.sample_fraction_exact(pop, 0.8, ["a", "b"]).count() == 800


def test_uniform_rows(spark):
    # Every row equally likely: over many seeds each row is picked about half the time.
    pop = population(spark, 40, 1)
    hits = {}
    for seed in range(60):
        for k in keyset(sampling.sample_exact(pop, 20, ["a", "b"], seed=seed)):
            hits[k] = hits.get(k, 0) + 1
    assert len(hits) == 40
    assert all(10 <= v <= 50 for v in hits.values())

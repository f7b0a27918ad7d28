"""Allowing or blocking web addresses: explicit rules first, then a classifier.

The classifier is a logistic regression on hashed character n-grams of host and
path, trained from a small table of labelled addresses.  Everything runs as
DataFrame expressions and Spark ML transformers inside the JVM.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"

# Invented addresses that show what to block (gambling, pills, spam, adverts
# and tracking) and what to allow; the default training table.
BLOCKED_EXAMPLES = """
http://casino-royal.example/en/1 https://www.best-casino.example/win http://online-casino-win.example/
https://free-bets.example/en/20 http://sports-bets.example/free https://m.bets-online.example/de/3
http://cheap-pills.example/en/7 https://pills-shop.example/cheap http://www.diet-pills.example/fr/9
https://spam-farm.example/en/4 http://link-farm.example/spam https://www.spam-links.example/es/2
http://ads-track.example/en/8 https://track-ads.example/pixel http://m.click-ads.example/track
https://win-prizes.example/free http://free-win.example/es/11 https://cheap-loans.example/de/40
http://lottery-win.example/fr/5 https://adult-cams.example/free http://blog.casino-bets.example/en/31
https://adult-x.example/en/9 http://www.adult-chat.example/en/52 https://m.xxx-adult.example/de/3
https://popup-ads.example/en/77 http://cheap-meds.example/pills https://www.jackpot-casino.example/de/6
""".split()
ALLOWED_EXAMPLES = """
http://garden.example/en/1 https://www.library.example/fr/20 http://blog.weather.example/de/7
https://m.history.example/es/4 http://northern.example/en/8 https://otherhand.example/en/31
http://blog.thinking.example/en/77 https://www.mountain.example/de/40 http://gathering.example/fr/5
https://science.example/es/11 http://m.letters.example/en/9 https://blog.theatre.example/en/6
http://station.example/de/3 https://www.athens.example/en/2 http://nation.example/es/12
https://m.herring.example/fr/33 http://anthem.example/en/45 https://blog.weathering.example/de/50
http://blog.nother.example/en/18 https://thousand.example/en/64 http://m.thirty.example/fr/29
http://www.notebook.example/en/61 https://kitchen.example/fr/72 http://m.river.example/en/83
https://tether.example/es/94 http://blog.another.example/en/15 https://www.reading.example/de/26
""".split()


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, parts, 1), ascii_uppercase, ascii_lowercase)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, parts, 2), F.lit(""))


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest fitting rule and its verdict, null where none fits.

    ``rules`` maps ``host/path`` to a verdict.  A rule fits its host and all
    subdomains when the path starts with the rule's.  The rules become part of
    the expression, so they should number dozens, not thousands."""
    fits, verdicts = [F.lit(None).cast("string")], [F.lit(None).cast("string")]
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        domain, slash, rest = rule.partition("/")
        fit = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + rest)
        fits.append(F.when(fit, F.lit(rule)))
        verdicts.append(F.when(fit, F.lit(rules[rule])))
    return F.coalesce(*fits), F.coalesce(*verdicts)


def _ngrams(host: Column, path: Column) -> Column:
    """Character n-grams of three to five, found in one pass each.  The marks
    around host and path keep their n-grams apart."""
    text = F.concat(F.lit("^"), host, F.lit("|"), path, F.lit("$"))
    return F.flatten(F.array(*[
        F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{n}}}))"), F.lit(1)) for n in (3, 4, 5)]))


def example_urls(spark: SparkSession) -> DataFrame:
    """The default training table: url, label (1: block)."""
    rows = [(u, 1.0) for u in BLOCKED_EXAMPLES] + [(u, 0.0) for u in ALLOWED_EXAMPLES]
    return spark.createDataFrame(rows, "url string, label double").coalesce(1)


def fit_url_model(labelled: DataFrame, features: int = 1 << 16) -> PipelineModel:
    """Fit on ``labelled`` (url, label 0 or 1), a small table."""
    rows = labelled.select(_ngrams(*split_url(F.col("url"))).alias("_ngrams"), "label")
    hashing = HashingTF(inputCol="_ngrams", outputCol="_features", numFeatures=features, binary=True)
    model = LogisticRegression(featuresCol="_features", labelCol="label", regParam=0.05, maxIter=30,
                               standardization=False, predictionCol="_prediction",
                               rawPredictionCol="_raw", probabilityCol="_probability")
    return Pipeline(stages=[hashing, model]).fit(rows)


def judge_urls(pages: DataFrame, model: PipelineModel, rules: dict[str, str],
               threshold: float = 0.5) -> DataFrame:
    """page_id, host, path, rule, verdict and the model's score for each row.

    A null address, or one without ``://``, has an empty host and path and is
    judged by the classifier like any other.  Repeated rows stay repeated."""
    host, path = split_url(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, verdict = longest_rule(F.col("host"), F.col("path"), rules)
    scored = model.transform(parts.withColumn("_ngrams", _ngrams(F.col("host"), F.col("path"))))
    score = vector_to_array("_probability")[1]
    return scored.select(
        "page_id", "host", "path", rule.alias("rule"),
        F.coalesce(verdict, F.when(score >= threshold, BLOCK).otherwise(ALLOW)).alias("verdict"),
        score.alias("score"))

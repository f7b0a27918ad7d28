"""From raw documents to token ids: quality, repeated lines, near-duplicates,
source mix, SentencePiece.

Each stage is written to the shared work folder and read back by the next, so a
lost executor costs at most one stage's tasks.  All but the last keep the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.llm import line_dedup, mixing, near_dedup, pieces, quality
from basketcast.llm.inputs import read_columns
from basketcast.llm.jobs import piece_model_path
from basketcast.session import work_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text the quality classifier accepts."""
    labels = read_columns(spark, sf_dir, "labels", doc_id="bigint", quality="int")
    net = quality.fit_quality(docs.select("doc_id", "text"), labels.withColumnRenamed("quality", "label"))
    rows = docs.select(F.struct("*").alias("row"), "text")
    return quality.score_quality(rows, net).where(F.col("score") >= quality.KEEP_FROM).select("row.*")


def delete_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the line runs that an earlier document has; n_chars
    follows the text."""
    cleaned = line_dedup.delete_repeated_lines(docs)
    n_chars = F.when(F.col("lines_deleted") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", n_chars.cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, by five-word shingles."""
    groups = near_dedup.group_near_duplicates(docs)
    gone = groups.where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample with tempered source, language and topic shares."""
    return mixing.sample_mix(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id, lang, source and the token ids of each whole text."""
    return pieces.encode_texts(docs, piece_model_path()).select(
        "doc_id", "lang", "source", "piece_ids", F.size("piece_ids").alias("n_pieces"))


STAGES = [
    ("quality", keep_good_documents),
    ("repeated lines", delete_repeated_lines),
    ("near-duplicates", keep_one_of_each_group),
    ("source mix", mix_sources),
    ("token ids", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    folder = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

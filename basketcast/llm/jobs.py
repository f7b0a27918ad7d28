"""Corpus queries: each reads its table from a data folder, applies one
operator to all of it and returns the result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.llm import (
    benchmark_search, fingerprints, html_text, language, line_dedup, mixing, near_dedup, pieces,
    quality, url_filter, vector_search,
)
from basketcast.llm.inputs import read_columns, read_documents

URL_RULES = {
    "org/": "allow", "example.org/es/": "block", "example.org/en/1": "block",
    "com/fr/": "allow", "com/de/": "block",
}


def piece_model_path() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _fold(key: str, folds: int):
    """A stable fold number of a row, from its id alone."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def judge_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the address of every page."""
    pages = read_columns(spark, folder, "pages", page_id="bigint", url="string")
    model = url_filter.fit_url_model(url_filter.example_urls(spark))
    return url_filter.judge_urls(pages, model, URL_RULES)


def predict_document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; fold 2 of 4 is held out."""
    held_out = F.coalesce(_fold("doc_id", 4) == 2, F.lit(False))
    labelled = read_columns(spark, folder, "documents", doc_id="bigint", text="string", lang="string")
    model = language.fit_language(labelled.where(~held_out))
    return language.predict_language(read_documents(spark, folder), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def score_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; fold 0 of 5 is held out."""
    held_out = F.coalesce(_fold("doc_id", 5) == 0, F.lit(False))
    docs = read_documents(spark, folder)
    labels = read_columns(spark, folder, "labels", doc_id="bigint", quality="int")
    net = quality.fit_quality(docs, labels.where(~held_out).withColumnRenamed("quality", "label"))
    return quality.score_quality(docs, net).select(
        "doc_id", held_out.alias("held_out"), "score",
        F.when(F.col("score") >= quality.KEEP_FROM, 1).otherwise(0).alias("predicted"))


def extract_page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    pages = read_columns(spark, folder, "pages", page_id="bigint", url="string", html="string")
    return html_text.extract_text(pages, html_text.fit_block_weights(pages))


def fingerprint_all_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Winnowed fingerprints of every document and of its edited text."""
    return fingerprints.fingerprint_documents(read_documents(spark, folder))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best inner products of every fiftieth vector with all others."""
    rows = read_columns(spark, folder, "embeddings", vec_id="bigint", embedding="array<double>")
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x * 256))
    vectors = rows.where(~odd).select("vec_id", whole.alias("v"))
    return vector_search.top_inner_products(vectors, F.col("vec_id") % 50 == 0, k=5)


def delete_repeated_document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without line runs that an earlier document has."""
    return line_dedup.delete_repeated_lines(read_documents(spark, folder))


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, with proof that they decode to it."""
    rows = pieces.encode_with_proof(read_documents(spark, folder), piece_model_path())
    ids = F.col("encoded.piece_ids")
    return rows.select("doc_id", ids.alias("piece_ids"), F.coalesce(F.size(ids), F.lit(0)).alias("n_pieces"),
                       "encoded.round_trip")


def group_near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Component of near-duplicates of every document, by two-word shingles."""
    return near_dedup.group_near_duplicates(read_documents(spark, folder), size=2)


def mix_document_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The documents drawn for a mix with tempered source, language and topic
    shares."""
    docs = read_columns(spark, folder, "documents", doc_id="bigint", text="string", lang="string",
                        source="string", n_chars="bigint")
    return mixing.sample_mix(docs)


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of which benchmark items."""
    items = read_columns(spark, folder, "benchmark", item_id="bigint", text="string")
    found = benchmark_search.find_benchmark_passages(read_documents(spark, folder), items)
    return found.select(
        "doc_id", "found.n_words", "found.n_hit", F.size("found.item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("found.item_ids", ","), 256).alias("items_sha256"),
        (F.col("found.n_hit") > 0).alias("contaminated"), "found.item_ids")

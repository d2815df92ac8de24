"""One job per operator over the tables of a folder: ``job(spark, base) -> DataFrame``.

``base`` holds ``documents.parquet`` (doc_id, text, lang, source, n_chars),
``benchmark.parquet`` (item_id, text) and ``embeddings.parquet`` (vec_id, embedding, label).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.llm import backoff, byte_pairs, contamination, languages, near_duplicates, personal_data, quality, repeated_passages, similar_lines, token_lengths, top_search
from vitalspark.llm.vocabulary import shared_ranks


def _documents(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(f"{base}/documents.parquet")


def quality_rules(spark: SparkSession, base: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality.quality_report(_documents(spark, base))


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document with the class of near duplicates it is in."""
    return near_duplicates.near_duplicate_classes(_documents(spark, base))


def benchmark_items_in_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every benchmark item found inside a document."""
    return contamination.contained_items(_documents(spark, base), spark.read.parquet(f"{base}/benchmark.parquet"))


def context_limit_totals(spark: SparkSession, base: str) -> DataFrame:
    """Document lengths in tokens, with totals for a context limit of each length."""
    return token_lengths.length_histogram(_documents(spark, base), shared_ranks(spark))


def encoded_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document encoded and decoded again: token count and digests of ids and bytes."""
    ranks = shared_ranks(spark)
    return byte_pairs.digests(byte_pairs.decode(byte_pairs.encode(_documents(spark, base), ranks), ranks))


def personal_data_in_documents(spark: SparkSession, base: str) -> DataFrame:
    """Spans of personal data in every document."""
    return personal_data.find_personal_data(_documents(spark, base))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them."""
    return languages.predict_with_held_out(_documents(spark, base))


def repeated_lines_in_documents(spark: SparkSession, base: str) -> DataFrame:
    """Lines of every document that nearly repeat an earlier line."""
    return similar_lines.line_report(_documents(spark, base))


def repeated_passages_in_documents(spark: SparkSession, base: str) -> DataFrame:
    """How much of every document lies in long strings that occur more than once."""
    return repeated_passages.digests(repeated_passages.without_repeated_passages(_documents(spark, base)))


def document_log_probabilities(spark: SparkSession, base: str) -> DataFrame:
    """Score of every document under a model of the others."""
    return backoff.score_documents(_documents(spark, base))


def top_matching_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The five highest-scoring other vectors of every fiftieth one."""
    return top_search.top_matches(spark.read.parquet(f"{base}/embeddings.parquet"), F.col("vec_id") % 50 == 0, k=5)

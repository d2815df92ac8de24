"""From raw documents to token ids: quality rules, line and near-duplicate removal, decontamination, encoding.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` holds the tables and
``docs`` is what the stage before it kept. All but the last return the columns
of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitalspark.llm.byte_pairs import decode, encode
from vitalspark.llm.contamination import without_test_items
from vitalspark.llm.near_duplicates import one_of_each_class
from vitalspark.llm.quality import good_documents
from vitalspark.llm.similar_lines import without_repeated_lines
from vitalspark.llm.stored import stored
from vitalspark.llm.vocabulary import shared_ranks


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that every quality rule keeps."""
    return good_documents(docs)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that nearly repeat an earlier one."""
    return without_repeated_lines(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return one_of_each_class(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_test_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def to_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and the text they decode to."""
    ranks = shared_ranks(spark)
    return decode(encode(docs, ranks), ranks).selectExpr("doc_id", "ids", "cast(decoded as string) as text")


STAGES = [
    ("quality rules", keep_good),
    ("line removal", cut_repeated_lines),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("byte-pair encoding", to_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each to the stored result of the one before."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)

"""Exact histogram of encoded document lengths, and what it answers about context limits.

Each document is encoded where it lies and only its length leaves the task, so
the shuffle carries one row per length and task. Running sums over the
histogram then give, for every limit, how many documents fit, how many tokens
are kept when longer ones are truncated, and every quantile of the lengths.

NULL and empty texts have length 0. Repeated rows count each time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalspark.llm.stored import stored
from vitalspark.llm.vocabulary import encoding

BLOCK = 1024


def token_counts(docs: DataFrame, ranks: Broadcast) -> DataFrame:
    """Rows (n_tokens), one per row of ``docs`` (column ``text``)."""

    def count(batches):
        encode = encoding(ranks.value).encode_ordinary
        for batch in batches:
            sizes = np.fromiter((len(encode(text.as_py() or "")) for text in batch.column("text")), np.int64, len(batch))
            yield pa.RecordBatch.from_arrays([pa.array(sizes)], ["n_tokens"])

    return docs.select("text").mapInArrow(count, "n_tokens long")


def length_histogram(docs: DataFrame, ranks: Broadcast) -> DataFrame:
    """One row per document length, with exact totals for a context limit of that length.

    n_tokens, n_docs (of this length), docs_longer, tokens_within (tokens of the
    documents that fit), truncated_total (tokens kept when longer documents are
    cut at the limit), tokens_lost, share_within (of the documents). Sums run
    within blocks of lengths and then over the blocks, never over all rows in one task.
    """
    counted = stored(token_counts(docs, ranks).groupBy("n_tokens").agg(F.count("*").alias("n_docs")), "token-lengths")
    counted = counted.select("*", F.expr(f"n_tokens div {BLOCK}").alias("block"), (F.col("n_tokens") * F.col("n_docs")).alias("tokens"))
    inside = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    after = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.orderBy("everything").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    none = lambda c: F.coalesce(c, F.lit(0))
    blocks = counted.groupBy("block").agg(F.sum("n_docs").alias("d"), F.sum("tokens").alias("t")).withColumn("everything", F.lit(0))
    blocks = blocks.select(
        "block",
        none(F.sum("d").over(after)).alias("docs_after"),
        none(F.sum("t").over(after)).alias("tokens_after"),
        F.sum("d").over(whole).alias("all_docs"),
        F.sum("t").over(whole).alias("all_tokens"),
    )
    summed = counted.select("*", none(F.sum("n_docs").over(inside)).alias("d"), none(F.sum("tokens").over(inside)).alias("t")).join(blocks, "block")
    longer = F.col("d") + F.col("docs_after")
    within = F.col("all_tokens") - F.col("t") - F.col("tokens_after")
    kept = within + longer * F.col("n_tokens")
    return summed.select(
        "n_tokens",
        "n_docs",
        longer.alias("docs_longer"),
        within.alias("tokens_within"),
        kept.alias("truncated_total"),
        (F.col("all_tokens") - kept).alias("tokens_lost"),
        (1 - longer / F.col("all_docs")).alias("share_within"),
    )


def truncated_total(histogram: DataFrame, limit: int) -> DataFrame:
    """One row (limit, total): the tokens kept when every document is cut at ``limit``, whether or not a document has that length."""
    shortest = F.min_by(F.col("n_docs") + F.col("docs_longer"), "n_tokens")
    below: Column = F.when(F.col("n_tokens") <= limit, F.col("n_tokens"))
    found = histogram.agg(
        F.max_by(F.struct("tokens_within", "docs_longer"), below).alias("last"), shortest.alias("docs"), F.count(below).alias("n")
    )
    total = F.when(F.col("n") > 0, F.col("last.tokens_within") + limit * F.col("last.docs_longer")).otherwise(F.coalesce("docs", F.lit(0)) * limit)
    return found.select(F.lit(limit).alias("limit"), total.alias("total"))


def length_quantile(histogram: DataFrame, share: float) -> DataFrame:
    """One row (n_tokens): the shortest length that at least ``share`` of the documents keep to."""
    return histogram.where(F.col("share_within") >= share).agg(F.min("n_tokens").alias("n_tokens"))

"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.llm.stored import stored


def _to_lowest_neighbour(edges: DataFrame) -> DataFrame:
    """Each higher neighbour of a node is linked to the node's lowest neighbour instead."""
    both = edges.union(edges.select("b", "a")).toDF("a", "b")
    low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _lower_side_to_lowest(edges: DataFrame) -> DataFrame:
    """Each node and its lower neighbours are linked to the lowest of them."""
    low = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(low, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(low).toDF("a", "b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """Rows (node, root) for every node of ``edges`` (a, b) except the roots, the lowest nodes of their component.

    Alternates two rewirings until every component is a star around its lowest
    node. No task sees more than one edge of a node at a time, so nodes with
    very many edges are fine. Each round is written to the checkpoint folder.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    state = None
    while True:
        edges = stored(_lower_side_to_lowest(_to_lowest_neighbour(edges)), "components")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            return edges.toDF("node", "root")
        state = now

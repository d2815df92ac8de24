"""Exact search for the vectors with the highest inner product.

Each component of the candidates is a list sorted by value. For a query, a list
is read from its top where the query's component is positive and from its
bottom where it is negative. What has been read so far, and the value where each
list now stands, bound every candidate's score from both sides. Reading goes on
until few candidates can still be among the best; their scores are then added
up in full. Candidates are searched in groups of bounded size, and the best of
all groups are ranked at the end.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalspark.llm.cells import in_cells
from vitalspark.llm.vectors import matrices, one_per_id, products, whole_vectors

FOUND = "query_id long, vec_id long, score long"
#: Queries and candidates that one task compares.
QUERY_ROWS, CANDIDATE_ROWS = 4096, 16384
#: Queries whose bounds are held in memory at a time.
QUERIES_AT_ONCE = 128
#: Each step reads half of what is left of the lists; after this many, open candidates are added up anyway.
STEPS = 4
#: Reading ends early once at most this share of the candidates is open.
OPEN_SHARE = 0.02


class SortedLists:
    """The components of some vectors as sorted lists that are read step by step from either end."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.order = np.argsort(vectors, axis=0, kind="stable")
        self.values = np.take_along_axis(vectors, self.order, axis=0)

    def known(self, depth: int, from_top: bool) -> tuple[np.ndarray, np.ndarray]:
        """Greatest and least value that each component can have after ``depth`` entries of each list.

        Entries that were read have their value; the others lie between where
        the list stands and its far end.
        """
        n = len(self.vectors)
        read = slice(n - depth, n) if from_top else slice(0, depth)
        stands, end = (self.values[n - depth], self.values[0]) if from_top else (self.values[depth - 1], self.values[-1])
        near, far = np.tile(stands, (n, 1)), np.tile(end, (n, 1))
        for side in (near, far):
            np.put_along_axis(side, self.order[read], self.values[read], axis=0)
        return (near, far) if from_top else (far, near)


def _open_candidates(queries: np.ndarray, lists: SortedLists, k: int) -> np.ndarray:
    """For each query, which candidates can still be among its ``k`` best when reading ends."""
    n = len(lists.vectors)
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)
    found = np.ones((len(queries), n), bool)
    batches = [slice(start, start + QUERIES_AT_ONCE) for start in range(0, len(queries), QUERIES_AT_ONCE)]
    for step in range(1, STEPS + 1):
        depth = n - (n >> step)
        (top_most, top_least), (low_most, low_least) = lists.known(depth, True), lists.known(depth, False)
        for some in batches:
            upper = products(up[some], top_most) + products(down[some], low_least)
            lower = products(up[some], top_least) + products(down[some], low_most)
            found[some] = upper >= np.partition(lower, n - k, axis=1)[:, [n - k]]
        batches = [some for some in batches if found[some].mean() > OPEN_SHARE]
        if not batches:
            break
    return found


def best_in_group(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> list[np.ndarray]:
    """Columns query id, candidate id and score of each query's ``k`` best candidates but itself; ties go to smaller ids."""
    # A query may be a candidate too, so one more than k is looked for.
    found, out = _open_candidates(queries, SortedLists(vectors), min(k + 1, len(ids))), []
    for i, query in enumerate(query_ids):
        at = np.flatnonzero(found[i] & (ids != query))
        score = products(queries[i : i + 1], vectors[at])[0]
        if len(at) > k:
            keep = score >= np.partition(score, len(at) - k)[len(at) - k]
            at, score = at[keep], score[keep]
        best = np.lexsort((ids[at], -score))[:k]
        out.append(np.stack([np.full(len(best), query), ids[at[best]], score[best].astype(np.int64)]))
    return list(np.concatenate(out, axis=1))


def top_matches(df: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """Rows (query_id, rank, vec_id, score): the ``k`` highest scores of each query among all other rows.

    ``df`` has vec_id and embedding; ``is_query`` picks the query rows. Scores
    are inner products of vectors in steps of 1/256; equal scores rank by
    smaller vec_id. A query with fewer than ``k`` other rows gets them all.
    Rows without an id or with a NULL, NaN or infinite component take no part;
    of rows that share an id, one does. Shorter vectors end in zeros. Other
    columns are ignored, and an empty table gives no rows. A task holds
    ``CANDIDATE_ROWS`` vectors several times over, so memory grows with their
    length only.
    """
    vectors = whole_vectors(df.select("vec_id", "embedding", is_query.alias("is_query")))
    queries = vectors.where("is_query").select("vec_id", "embedding")

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        columns = [np.empty(0, np.int64)] * 3
        if len(left) and len(right):
            a, b = matrices(left["embedding"], right["embedding"])
            a_ids, b_ids = left["vec_id"].to_numpy(), right["vec_id"].to_numpy()
            one_a, one_b = one_per_id(a_ids, a), one_per_id(b_ids, b)
            columns = best_in_group(a[one_a], a_ids[one_a], b[one_b], b_ids[one_b], k)
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    found = in_cells(queries, "vec_id", QUERY_ROWS, vectors.select("vec_id", "embedding"), "vec_id", CANDIDATE_ROWS, search, FOUND)
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

"""Hard negatives: rows of another label that score nearly as high as an anchor's positives.

Candidates lie in blocks along a Hilbert curve (``vector_blocks``). An anchor
looks for scores inside windows: first the highest scores of its own label,
then, for each positive found, the scores somewhat below it among the other
labels. The component ranges of the blocks tell which blocks can hold a score
inside a window, and each group of anchors reads only those.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalspark.llm.stored import stored
from vitalspark.llm.vector_blocks import blocks_along_curve, score_range
from vitalspark.llm.vectors import matrices, products, whole_vectors

#: Anchors of a group, blocks whose ranges one task compares with a group, and blocks that one task reads for it.
GROUP_ANCHORS, RANGE_BLOCKS, READ_BLOCKS = 1024, 4096, 32
ANCHOR = "anchor_id long, label int, embedding array<int>, lows array<long>, highs array<long>"
HIT = "anchor_id long, place int, vec_id long, score long"
#: No score is as low or as high as these.
LOWEST, HIGHEST = -(2**62), 2**62


class Best:
    """The ``k`` highest scores seen for each key; equal scores rank by smaller id."""

    def __init__(self, k: int):
        self.k = k
        self.key, self.id, self.score = (np.empty(0, np.int64) for _ in range(3))

    def add(self, keys: np.ndarray, ids: np.ndarray, scores: np.ndarray, wanted: np.ndarray) -> None:
        """``scores`` and ``wanted`` have a row for each key and a column for each id."""
        held = np.where(wanted, scores, LOWEST)
        k = min(self.k, len(ids))
        row, column = np.nonzero(wanted & (held >= np.partition(held, len(ids) - k, axis=1)[:, [len(ids) - k]]))
        if len(row):
            self.key = np.append(self.key, keys[row])
            self.id = np.append(self.id, ids[column])
            self.score = np.append(self.score, held[row, column].astype(np.int64))
            order = np.lexsort((self.id, -self.score, self.key))
            key = self.key[order]
            order = order[np.arange(len(key)) - np.searchsorted(key, key) < self.k]
            self.key, self.id, self.score = self.key[order], self.id[order], self.score[order]


def _anchors(blocks: DataFrame, positives: int) -> DataFrame:
    """The anchors, each with one window for its positives.

    The window starts at the score of the last of the best ``positives`` rows
    in the anchor's own block, its neighbours on the curve, if it has so many
    of the anchor's label. The best rows of all blocks score no lower.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                ids, labels, marks = (np.array(batch[name][i].as_py()) for name in ("vec_id", "label", "is_anchor"))
                at = np.flatnonzero(marks)
                if not len(at):
                    continue
                (x,) = matrices(pa.chunked_array([batch["embedding"][i].values]))
                rivals = (labels[at, None] == labels) & (ids[at, None] != ids)
                held = np.where(rivals, products(x[at], x), LOWEST).astype(np.int64)
                lows = np.partition(held, -positives, axis=1)[:, -positives] if len(ids) >= positives else np.full(len(at), LOWEST)
                columns = [pa.array(ids[at], pa.int64()), pa.array(labels[at], pa.int32()), pa.array(list(x[at].astype(np.int32)), pa.list_(pa.int32()))]
                windows = [pa.array([[v] for v in values], pa.list_(pa.int64())) for values in (lows, [HIGHEST] * len(at))]
                yield pa.record_batch(columns + windows, ["anchor_id", "label", "embedding", "lows", "highs"])

    return blocks.select("vec_id", "label", "is_anchor", "embedding").mapInArrow(find, ANCHOR)


def _windows(anchors: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """First and last wanted score of each anchor's windows, a column for each place."""
    lows, highs = (anchors[name].to_pylist() for name in ("lows", "highs"))
    places = max(map(len, lows), default=0)
    fill = lambda rows, value: np.array([row + [value] * (places - len(row)) for row in rows], np.int64).reshape(len(rows), places)
    return fill(lows, HIGHEST), fill(highs, LOWEST)


def _best_in_windows(anchors: DataFrame, blocks: DataFrame, same_label: bool, k: int) -> DataFrame:
    """Rows (anchor_id, place, vec_id, score): at least the ``k`` best rows in each window of each anchor.

    ``same_label`` asks for rows of the anchor's label, else for rows of others.
    """
    groups, n_blocks = anchors.agg(F.max("group")).first()[0], blocks.count()
    if groups is None:
        return blocks.sparkSession.createDataFrame([], HIT)

    def choose(left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left) or not len(right):
            return pa.table({"group": pa.array([], pa.int32()), "block": pa.array([], pa.int64())})
        x, low, high = matrices(left["embedding"], right["low"], right["high"])
        label = left["label"].to_numpy()[:, None]
        first, last = (right[name].to_numpy() for name in ("first_label", "last_label"))
        can = (first <= label) & (label <= last) if same_label else (first != label) | (label != last)
        least, most = score_range(x, low, high)
        lows, highs = _windows(left)
        meets = np.zeros_like(can)
        for start, end in zip(lows.T[:, :, None], highs.T[:, :, None]):
            meets |= (start <= end) & (most >= start) & (least <= end)
        found = right["block"].filter(pa.array((can & meets).any(0)))
        return pa.table({"group": pa.array([left["group"][0].as_py()] * len(found), pa.int32()), "block": found})

    def read(left: pa.Table, right: pa.Table) -> pa.Table:
        best, places, ids = Best(k), 1, np.empty(0, np.int64)
        if len(left) and len(right):
            ids, label = left["anchor_id"].to_numpy(), left["label"].to_numpy()[:, None]
            lows, highs = _windows(left)
            places = lows.shape[1]
            for i in range(len(right)):
                a, x = matrices(left["embedding"], pa.chunked_array([right["embedding"][i].as_py()], pa.list_(pa.int32())))
                scores = products(a, x)
                others, other_label = np.array(right["vec_id"][i].as_py()), np.array(right["label"][i].as_py())
                rivals = ((label == other_label) == same_label) & (ids[:, None] != others)
                for place in range(places):
                    inside = (scores >= lows[:, [place]]) & (scores <= highs[:, [place]])
                    best.add(np.arange(len(ids)) * places + place, others, scores, rivals & inside)
        columns = [pa.array(ids[best.key // places], pa.int64()), pa.array(best.key % places, pa.int32()), pa.array(best.id, pa.int64()), pa.array(best.score, pa.int64())]
        return pa.table(columns, ["anchor_id", "place", "vec_id", "score"])

    to_part = lambda rows: F.pmod(F.xxhash64("block"), F.lit(ceil(n_blocks / rows))).cast("int").alias("part")
    every_part = lambda rows: F.explode(F.sequence(F.lit(0), F.lit(ceil(n_blocks / rows) - 1))).alias("part")
    every_group = F.explode(F.sequence(F.lit(0), F.lit(groups))).alias("group")
    ranges = blocks.select("block", "low", "high", "first_label", "last_label", to_part(RANGE_BLOCKS), every_group)
    cell = ("group", "part")
    needed = anchors.select("*", every_part(RANGE_BLOCKS)).groupBy(*cell).cogroup(ranges.groupBy(*cell)).applyInArrow(choose, "group int, block long")
    chosen = needed.join(blocks.select("block", "vec_id", "label", "embedding", to_part(READ_BLOCKS)), "block")
    return anchors.select("*", every_part(READ_BLOCKS)).groupBy(*cell).cogroup(chosen.groupBy(*cell)).applyInArrow(read, HIT)


def _ranked(hits: DataFrame, k: int, *keys: str) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(df: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low_percent: int = 50, high_percent: int = 95) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels that score in a window below the positive.

    ``df`` has vec_id, label and embedding; ``is_anchor`` picks the anchors.
    Scores are inner products of vectors in steps of 1/256, and equal scores
    rank by smaller vec_id. Positives are the ``positives`` other rows of the
    anchor's label with the highest scores. Negatives score from
    ``low_percent`` to ``high_percent`` percent of the positive. Returns
    anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    Rows with a NULL id or label, or a NULL, NaN or infinite component take no
    part, and copies of a row count once. Shorter vectors end in zeros. An
    anchor without positives, a positive with an empty window and an empty
    table give no rows. Other columns are ignored.
    """
    vectors = whole_vectors(df.select("vec_id", "label", F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"), "embedding").where("label is not null"))
    blocks = blocks_along_curve(vectors)
    found = _anchors(blocks, positives)
    parts = ceil(blocks.agg(F.sum(F.size(F.filter("is_anchor", lambda x: x)))).first()[0] / GROUP_ANCHORS) if blocks.head(1) else 1
    # Anchors that are close on the curve share a group, as they need much the same blocks.
    anchors = stored(found.repartitionByRange(max(1, parts), "label", "embedding", "anchor_id").withColumn("group", F.spark_partition_id()), "anchors")

    best = _ranked(_best_in_windows(anchors, blocks, True, positives), positives, "anchor_id")
    positive = stored(best.select("anchor_id", (F.col("rank") - 1).alias("place"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    # Whole-number division, rounded up for the low end and down for the high end.
    low = F.expr(f"(positive_score * {low_percent} + pmod(-positive_score * {low_percent}, 100)) div 100")
    high = F.expr(f"(positive_score * {high_percent} - pmod(positive_score * {high_percent}, 100)) div 100")
    windows = positive.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("place", low.alias("low"), high.alias("high")))).alias("found"))
    searches = anchors.drop("lows", "highs").join(windows, "anchor_id").select("anchor_id", "label", "embedding", F.col("found.low").alias("lows"), F.col("found.high").alias("highs"), "group")
    negative = _ranked(_best_in_windows(searches, blocks, False, negatives), negatives, "anchor_id", "place")
    return negative.join(positive, ["anchor_id", "place"]).select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))

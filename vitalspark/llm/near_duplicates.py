"""Near-duplicate documents by weighted MinHash over word shingles.

A document is the multiset of its five-word shingles (A to Z folded). Two are
linked when the weighted Jaccard similarity of their multisets is 0.8 or more,
and linked documents share a class.

Signatures follow BagMinHash: every shingle has Poisson processes over the
levels of its weight, one for levels (0, 1], (1, 2], (2, 4] and so on. A point
counts when its level lies under the shingle's weight, and each signature
register keeps its earliest point. Only points early enough to matter are
generated, some hundreds per document however long it is. Registers of two
documents agree with a chance equal to their similarity.

Registers are cut into bands, and documents that agree in a band may be similar.
Comparing each with each would take the square of their number. Instead all of a
band are compared exactly with its hub, the one that most others share bands with.
If two documents are similar but not both similar to the hub, they must differ from
it in the same places, so the rest is joined on the rarer part of these differences.
Sizes, positions and parities then rule out most pairs before the last exact comparison.

Texts with the same words are one node from the start. Nodes are 64-bit digests
of the words, so two different texts count as one with a chance of about n^2 / 2^65.
NULL texts and texts without a word are in no class but their own.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.llm.components import components
from vitalspark.llm.word_hashes import Words, hash_words, mix, shingles, text_chunks
from vitalspark.llm.stored import stored
from vitalspark.operators.sizing import broadcast_if_small

SIMILARITY = 0.8
#: Registers of a signature, which are cut into bands of equal length.
REGISTERS = 96
#: Chance at most that no band of two documents agrees though they are just similar enough.
MISSED = 1e-5
#: Hubs of a band that its documents are compared with, one after the other, as long as they are like none before.
HUBS = 2
#: Words of 64 bits that tell whether an odd number of a document's shingles falls on each bit.
PARITIES = [f"parity{k}" for k in range(8)]


def band_rows(similarity: float) -> int:
    """The longest bands that miss a pair of this similarity with a chance of ``MISSED`` at most."""
    fits = [r for r in range(1, REGISTERS + 1) if REGISTERS % r == 0 and (1 - similarity**r) ** (REGISTERS // r) <= MISSED]
    if not fits:
        raise ValueError(f"{REGISTERS} registers are too few for a similarity of {similarity}")
    return max(fits)


def bag_signatures(keys: np.ndarray, weights: np.ndarray, owner: np.ndarray, n: int, size: int) -> np.ndarray:
    """Weighted MinHash signatures (n x size) of n multisets.

    ``keys`` and ``weights`` (from 1) list their elements and ``owner`` the multiset
    of each. Multisets without an element get infinite registers.
    """
    parts = [(keys, owner, weights, 0, 1)]
    low = 1
    while (more := weights > low).any():
        parts.append((keys[more], owner[more], weights[more], low, low))
        low *= 2
    total = np.bincount(owner, weights, n)
    horizon = np.where(total > 0, size * (math.log(size) + 3) / np.maximum(total, 1), 0)
    result = np.full(n * size, np.inf)
    open_ = total > 0
    while open_.any():
        for part_keys, part_owner, part_weights, first_level, levels in parts:
            at = np.flatnonzero(open_[part_owner])
            seed = mix(part_keys[at] + _scaled(first_level, 0xD6E8FEB86659FD93))
            time, step = np.zeros(len(at)), 0
            while len(at):
                step += 1
                draw = mix(seed + _scaled(step, 0xA0761D6478BD642F))
                time = time - np.log(((draw >> np.uint64(11)) + np.uint64(1)) * 2.0**-53) / levels
                early = time <= horizon[part_owner[at]]
                at, seed, time, draw = at[early], seed[early], time[early], draw[early]
                other = mix(draw)
                level = first_level + (other >> np.uint64(32)).astype(np.int64) % levels
                counts = level < part_weights[at]
                register = (other & np.uint64(0xFFFFFFFF)).astype(np.int64) % size
                np.minimum.at(result, (part_owner[at] * size + register)[counts], time[counts])
        open_ &= np.isinf(result.reshape(n, size)).any(axis=1)
        horizon = horizon * 2
    return result.reshape(n, size)


def _sorted_bags(found, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (text, shingle) pairs of up to 2^20 texts with their counts: keys of 44 bits, counts, texts."""
    owner = np.repeat(np.arange(n, dtype=np.uint64), np.diff(found.first))
    both = np.sort((owner << np.uint64(44)) | (found.hashes >> np.uint64(20)))
    at = np.flatnonzero(np.concatenate(([True], both[1:] != both[:-1]))) if len(both) else np.empty(0, np.int64)
    return both[at] & np.uint64((1 << 44) - 1), np.diff(np.append(at, len(both))), (both[at] >> np.uint64(44)).astype(np.int64)


def _nodes(words: Words) -> list[int]:
    """A 64-bit digest of the words of each text."""
    digest = lambda own: int.from_bytes(hashlib.blake2b(own.tobytes(), digest_size=8).digest(), "big", signed=True)
    return [digest(words.hashes[a:b]) for a, b in zip(words.first, words.first[1:])]


def _kept(df: DataFrame) -> DataFrame:
    return stored(df, "near-duplicates")


def _scaled(n: int, by: int) -> np.uint64:
    return np.uint64(n * by % 2**64)


def _signatures(similarity: float):
    """Per row doc_id, row, node and bands.

    Texts with so few shingles that only equal ones are similar get no bands.
    """
    rows, least = band_rows(similarity), math.ceil(similarity / (1 - similarity) - 1e-9) if similarity < 1 else math.inf
    bands = REGISTERS // rows

    def sign(batches):
        for batch in batches:
            for part, data, bounds in text_chunks(batch, "text"):
                words = hash_words(data, bounds, lower=True)
                found, n = shingles(words), part.num_rows
                keys, weights, owner = _sorted_bags(found, n)
                size = np.diff(found.first)
                enough = size[owner] >= least
                signature = bag_signatures(keys[enough], weights[enough], owner[enough], n, REGISTERS)
                registers = signature.view(np.uint64).reshape(n, bands, rows)
                band = np.arange(bands, dtype=np.uint64) + np.zeros((n, 1), np.uint64)
                for k in range(rows):
                    band = mix(band * np.uint64(31) + registers[:, :, k])
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        part.column("row"),
                        pa.array([x if s else None for x, s in zip(_nodes(words), size)], pa.int64()),
                        pa.array([list(b) if s >= least else [] for b, s in zip(band.view(np.int64).tolist(), size)], pa.list_(pa.int64())),
                    ],
                    ["doc_id", "row", "node", "bands"],
                )

    return sign


def _as_sets(batches):
    """Per row node, its multiset as a set of hashes, their number and parities: the k-th copy of a shingle gets a hash of its own."""
    bits = 64 * len(PARITIES)
    for batch in batches:
        for part, data, bounds in text_chunks(batch, "text"):
            words = hash_words(data, bounds, lower=True)
            found, bags, odd = shingles(words), [], []
            for a, b in zip(found.first, found.first[1:]):
                own = np.sort(found.hashes[a:b])
                copy = np.arange(len(own)) - np.searchsorted(own, own)
                bag = np.sort(mix(own + copy.astype(np.uint64)))
                bags.append(bag.tobytes())
                odd.append(np.packbits(np.bincount((bag % np.uint64(bits)).astype(np.int64), minlength=bits) % 2 == 1).view(np.int64))
            parities = np.array(odd, np.int64).reshape(-1, len(PARITIES))
            columns = [pa.array(_nodes(words), pa.int64()), pa.array(bags, pa.binary()), pa.array(np.diff(found.first), pa.int64())]
            yield pa.RecordBatch.from_arrays([*columns, *map(pa.array, parities.T.copy())], ["node", "bag", "size", *PARITIES])


def _most_different(similarity: float) -> float:
    """How many elements two similar sets may differ in, as a share of the sum of their sizes."""
    return (1 - similarity) / (1 + similarity)


def _compared(similarity: float):
    """Per pair (a, b) whether they are similar, in how many elements they differ, and hashes of a and the first of these.

    Elements that only b has come first, as few others have them. Of two sets similar to each
    other, of which at least one is not similar to a, that one shares an element of ``places``
    with the first ``few`` places of the other.
    """

    def compare(batches):
        for batch in batches:
            rows = []
            for a, x, y in zip(batch.column("a").to_numpy().view(np.uint64), batch.column("bag_a"), batch.column("bag_b")):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                differ = np.concatenate((np.setdiff1d(y, x, True), np.setdiff1d(x, y, True)))
                shared = (len(x) + len(y) - len(differ)) // 2
                similar = shared >= similarity * (len(x) + len(y) - shared)
                most = int(len(y) * (1 - similarity) / similarity + 1e-6) + 1
                least_shared = math.floor((len(differ) + (len(x) - len(y)) * _most_different(similarity)) / 2 - 1e-6)
                few = min(most, len(differ) - least_shared)
                rows.append((similar, len(differ), few, mix(differ[: few if similar else most] ^ mix(a[None])).view(np.int64)))
            values = zip(*rows) if rows else ([],) * 4
            kinds = (pa.bool_(), pa.int64(), pa.int64(), pa.list_(pa.int64()))
            columns = [pa.array(list(v), kind) for v, kind in zip(values, kinds)]
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), *columns], ["a", "b", "similar", "differ", "few", "places"])

    return compare


def _linked(pairs: DataFrame, bags: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) of nodes, each with the result of its exact comparison."""
    left = bags.select(F.col("node").alias("a"), F.col("bag").alias("bag_a"))
    right = bags.select(F.col("node").alias("b"), F.col("bag").alias("bag_b"))
    both = pairs.join(right, "b").join(left, "a").select("a", "b", "bag_a", "bag_b")
    return _kept(both.mapInArrow(_compared(similarity), "a long, b long, similar boolean, differ long, few long, places array<long>"))


def _with_class(table: DataFrame, found: DataFrame, node: str, label: str) -> DataFrame:
    """``table`` with the class of ``node``, its lowest node, as ``label``."""
    roots = found.select(F.col("node").alias(node), F.col("root").alias(label))
    return table.drop(label).join(roots, node, "left").withColumn(label, F.coalesce(label, node))


def _joined_on_differences(compared: DataFrame, found: DataFrame, bags: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) of different classes that may be similar, from the comparisons of all with the hubs of their bands."""
    places = _with_class(compared, found, "b", "label").select(F.col("b").alias("node"), "label", "differ", "few", (~F.col("similar")).alias("open"), F.posexplode("places").alias("at", "place"))
    places = _kept(places)
    # Most places are those of a single document.
    several = places.groupBy("place").agg(F.min("label").alias("low"), F.max("label").alias("high"), F.max("open").alias("any")).where("low < high and any")
    entries = _kept(places.join(several.select("place"), "place").join(bags.drop("bag"), "node"))
    x, y = entries.where("open").alias("x"), entries.where("at < few").alias("y")
    most = (F.col("x.size") + F.col("y.size")) * _most_different(similarity) + 1e-6
    may_share = F.least(F.col("x.differ") - F.col("x.at"), F.col("y.differ") - F.col("y.at"))
    possible = (
        (F.col("x.label") != F.col("y.label"))
        & (~F.col("y.open") | (F.col("x.node") < F.col("y.node")))
        & (F.col("x.differ") + F.col("y.differ") - 2 * may_share <= most)
        & (sum(F.bit_count(F.col(f"x.{c}").bitwiseXOR(F.col(f"y.{c}"))) for c in PARITIES) <= most)
    )
    pairs = x.join(y, (F.col("x.place") == F.col("y.place")) & possible)
    return pairs.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()


def _labelled(docs: DataFrame, similarity: float) -> DataFrame:
    """Rows (doc_id, row, label), one per row of ``docs``: a hash of id and text, and the class, NULL for texts without words."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("doc_id", "text").alias("row"), "text")
    signed = _kept(texts.mapInArrow(_signatures(similarity), "doc_id long, row long, node long, bands array<long>"))
    nodes = signed.groupBy("node").agg(F.first("bands").alias("bands"))
    bands = nodes.select("node", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    members = _kept(bands.join(shared, "band"))
    met = _kept(members.groupBy("node").agg(F.sum("n").alias("met")))

    wanted = signed.join(met, "node").groupBy("node").agg(F.min("row").alias("row")).select("row")
    sources = texts.join(broadcast_if_small(_kept(wanted)), "row", "left_semi").select("text")
    schema = ", ".join(f"{c} long" for c in ("size", *PARITIES))
    bags = _kept(sources.mapInArrow(_as_sets, f"node long, bag binary, {schema}").dropDuplicates(["node"]))

    open_ = members.join(met, "node").select("band", "node", "met", F.col("node").alias("label"))
    found, first = docs.sparkSession.createDataFrame([], "node long, root long"), None
    for _ in range(HUBS):
        hubs = open_.groupBy("band").agg(F.max_by(F.struct("node", "label"), F.struct("met", "node")).alias("hub"))
        open_ = _kept(open_.join(hubs, "band").select("band", "node", "met", "label", F.col("hub.node").alias("hub"), F.col("hub.label").alias("hub_label")).where("label != hub_label"))
        if open_.isEmpty():
            break
        compared = _linked(open_.select(F.col("hub").alias("a"), F.col("node").alias("b")).distinct(), bags, similarity)
        first = compared if first is None else first
        found = components(found.toDF("a", "b").union(compared.where("similar").select("a", "b")))
        open_ = _with_class(_with_class(open_, found, "node", "label"), found, "hub", "hub_label").where("label != hub_label").select("band", "node", "met", "label")
    if first is not None:
        rest = _linked(_joined_on_differences(first, found, bags, similarity), bags, similarity)
        found = components(found.toDF("a", "b").union(rest.where("similar").select("a", "b")))
    return _with_class(signed, found, "node", "label").select("doc_id", "row", "label")


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Rows (doc_id, class_id, kept), one per row of ``docs``.

    ``class_id`` is the lowest doc_id of the class, and ``kept`` marks that
    document. ``docs`` has doc_id and text; other columns are ignored. NULL
    texts and texts without words are alone in their class, and repeated rows
    are in one. An empty table gives no rows. A task holds about 200 bytes for
    each word of its longest text.
    """
    labelled = _labelled(docs, similarity)
    lowest = labelled.where("label is not null").groupBy("label").agg(F.min("doc_id").alias("class_id"))
    return labelled.join(lowest, "label", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("class_id", "doc_id").eqNullSafe(F.col("doc_id")).alias("kept")
    )


def one_of_each_class(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row of ``docs`` for each class of near duplicates, with its columns unchanged.

    The row with the lowest doc_id stays, NULL counting as lowest; of rows that
    share it, one does. Of rows equal in doc_id and text any one stays. Rows
    whose text is NULL or has no words all stay.
    """
    labelled = _kept(_labelled(docs, similarity).where("label is not null"))
    first = labelled.groupBy("label").agg(F.min(F.struct("doc_id", "row")).alias("first"))
    marked = labelled.groupBy("label", "row").agg(F.count("*").alias("n")).join(first, "label")
    # Rows to drop, and rows that stay but are there several times.
    odd = _kept(marked.where("row != first.row or n > 1").select("row", (F.col("row") == F.col("first.row")).alias("repeated")))
    row = F.xxhash64(F.col("doc_id").cast("long"), "text")
    once = docs.withColumn("__row", row).join(broadcast_if_small(odd.select(F.col("row").alias("__row"))), "__row", "left_anti")
    copies = docs.withColumn("__row", row).join(broadcast_if_small(odd.where("repeated").select(F.col("row").alias("__row"))), "__row", "left_semi")
    return once.unionByName(copies.dropDuplicates(["__row"])).select(docs.columns)

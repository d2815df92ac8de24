"""Prefix trie of conversations: which openings are shared, by how many, and what sharing them saves.

A node is a distinct sequence of first turns. Naming nodes by reading each
conversation from its start would put a very long conversation into one task,
so the depth range is cut in half again and again instead. The turns above a
cut name the node they lead to, which is the root of the tree below the cut;
both halves are cut in the same way, side by side, until each piece is one
turn. Subtree totals go the other way: the trees below a cut are added to the
nodes on the path above it, from the smallest pieces to the largest.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalspark.llm.stored import stored

#: Ids that fall into one range of this size are joined to one text before the texts of a node meet.
ID_RANGE_BITS = 12
#: Bytes of a role or text that decide which task sorts a turn. Longer ones only matter inside a task.
SORT_PREFIX = 64
TRIE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
#: Digest of a node at which no conversation ends.
NO_IDS = sha256(b"").hexdigest()


def numbered_turns(turns: DataFrame) -> DataFrame:
    """Rows (conv_id, place, turn_a, turn_b, n_bytes): the turns of each conversation, numbered from 0.

    Turns are ordered by ``turn``, NULL first, then by role and text. NULL
    roles and texts count as empty, and repeated rows as turns of their own.
    turn_a and turn_b stand for role and text together; n_bytes is the length of
    the text in UTF-8. Rows without a conv_id are left out. The order comes from
    one sort of all rows, so a conversation may have any number of turns.
    """
    spark = turns.sparkSession
    clean = turns.where("conv_id is not null").select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first()]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = clean.repartitionByRange(parts, *order, *[F.substring(c, 1, SORT_PREFIX) for c in ("role", "text")]).sortWithinPartitions(*order, "role", "text")
    # The number holds the partition in its upper bits and counts rows from 0 in the lower 33.
    number = F.monotonically_increasing_id().alias("number")
    rows = stored(dealt.select("conv_id", number, F.xxhash64("role", "text").alias("turn_a"), F.xxhash64("text", F.lit(1), "role").alias("turn_b"), F.octet_length("text").cast("long").alias("n_bytes")), "sorted-turns")

    part = F.shiftright("number", 33)
    sizes = rows.groupBy(part.alias("part")).count().collect()  # one row for each partition of the sort
    starts, total = [], 0
    for size in sorted(sizes):
        starts.append((size["part"], total))
        total += size["count"]
    before = F.broadcast(spark.createDataFrame(starts, "part long, before long"))
    index = rows.withColumn("part", part).join(before, "part").withColumn("index", F.col("before") + F.col("number").bitwiseAND(2**33 - 1))
    first = index.groupBy("conv_id").agg(F.min("index").alias("first"))
    return index.join(first, "conv_id").select("conv_id", (F.col("index") - F.col("first")).alias("place"), "turn_a", "turn_b", "n_bytes")


def _named_prefixes(turns: DataFrame, levels: int) -> DataFrame:
    """``turns`` (conv_id, place, a, b, ...) with up_a and up_b, which name all turns before each one.

    The name of several turns is the exclusive or of theirs. Going up, two
    neighbouring pieces are named together. Going down, the piece above a cut
    keeps the name of what lies before it, and the piece below adds the piece above.
    """
    pieces, cuts = turns.select("conv_id", F.col("place").alias("piece"), "a", "b"), []
    for _ in range(levels):
        below = F.col("piece") % 2 == 1
        upper = [F.bit_xor(F.when(~below, F.col(n))).alias(f"upper_{n}") for n in "ab"]
        both = pieces.groupBy("conv_id", F.shiftright("piece", 1).alias("piece")).agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"), *upper, F.max(below).alias("is_cut"))
        pieces = stored(both, "turn-pieces")
        cuts.append(pieces)
    named = pieces.select("conv_id", "piece", F.lit(0).cast("long").alias("up_a"), F.lit(0).cast("long").alias("up_b"))
    while cuts:
        halves = F.array(
            F.struct((F.col("piece") * 2).alias("piece"), "up_a", "up_b"),
            F.when(F.col("is_cut"), F.struct((F.col("piece") * 2 + 1).alias("piece"), F.col("up_a").bitwiseXOR(F.col("upper_a")).alias("up_a"), F.col("up_b").bitwiseXOR(F.col("upper_b")).alias("up_b"))),
        )
        split = named.join(cuts.pop().drop("a", "b"), ["conv_id", "piece"]).select("conv_id", F.explode(halves).alias("half")).where("half is not null").select("conv_id", "half.*")
        named = stored(split, "cut-names")
    return turns.join(named.withColumnRenamed("piece", "place"), ["conv_id", "place"])


def _at_root(conversations: DataFrame) -> DataFrame:
    """Each conversation at the node of the empty sequence."""
    return conversations.where("conv_id is not null").select("conv_id", *[F.lit(0).cast("long").alias(c) for c in ("depth", "a", "b")])


def _digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids (conv_id) that end at each node (a, b), in ascending order and joined by commas.

    The ids of a range are joined first, and a task reads the ranges of a node
    one after another, so it never holds all ids of a node.
    """
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda x: x.cast("string")), ",")
    texts = ends.groupBy("a", "b", F.shiftright("conv_id", ID_RANGE_BITS).alias("range")).agg(ids.alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        done = lambda: pa.record_batch([pa.array([node[0]], pa.int64()), pa.array([node[1]], pa.int64()), pa.array([state.hexdigest()])], ["a", "b", "ends_sha256"])
        for batch in batches:
            for *key, text in zip(*(batch[c].to_pylist() for c in ("a", "b", "ids"))):
                if key != node:
                    if node:
                        yield done()
                    node, state = key, sha256(text.encode())
                else:
                    state.update(b"," + text.encode())
        if node:
            yield done()

    return texts.repartition("a", "b").sortWithinPartitions("a", "b", "range").mapInArrow(digest, "a long, b long, ends_sha256 string")


def _trailing_zeros(x: Column) -> Column:
    """How often ``x`` > 0 can be halved."""
    return (F.bit_count(x.bitwiseXOR(x - 1)) - 1).cast("int")


def _subtree_totals(nodes: DataFrame, path: DataFrame, levels: int) -> DataFrame:
    """Rows (a, b, n_leaves, saved_tokens), to be added up per node: what each subtree holds.

    ``nodes`` has a, b, up_a, up_b (the parent), depth, conv_id (a member), and
    the node's own n_leaves and saved_tokens; ``path`` has the node of every
    conversation and depth. A cut at depth d belongs to the level of the largest
    power of two that divides d, and the piece above it has that height.
    """
    level = F.when(F.col("depth") > 1, _trailing_zeros(F.col("depth") - 1)).alias("level")
    own = ("a", "b", "up_a", "up_b", "level", "n_leaves", "saved_tokens")
    totals = stored(nodes.select("a", "b", "up_a", "up_b", level, "n_leaves", "saved_tokens"), "own-totals")
    height = F.col("depth").bitwiseAND(-F.col("depth"))  # the largest power of two that divides it
    cuts = nodes.where("n_leaves = 0").select("conv_id", F.col("a").alias("cut_a"), F.col("b").alias("cut_b"), _trailing_zeros(F.col("depth")).alias("cut_level"), F.explode(F.sequence(F.col("depth") - height + 1, F.col("depth"))).alias("depth"))
    links = stored(cuts.join(path, ["conv_id", "depth"]).select("cut_a", "cut_b", "cut_level", "a", "b", "up_a", "up_b", level), "paths-above-cuts")
    for at in range(levels):
        below = totals.where(F.col("level") == at).groupBy(F.col("up_a").alias("cut_a"), F.col("up_b").alias("cut_b")).agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
        grafted = links.where(F.col("cut_level") == at).join(below, ["cut_a", "cut_b"]).select(*own)
        totals = totals.union(stored(grafted, "grafted-totals"))
    return totals.select("a", "b", "n_leaves", "saved_tokens")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns, from the empty one on.

    ``turns`` comes from ``numbered_turns``; ``conversations`` (conv_id) adds
    conversations that have no turn. Returns conv_id (smallest member), depth,
    parent_conv_id (of the parent node; NULL for the empty sequence), n_convs
    (members), n_children, n_leaves (nodes without children in the subtree, the
    node included), saved_tokens (in the subtree, bytes of each node's last text
    times the members beyond the first) and ends_sha256 (digest of the ids of
    members that end here). Without conversations there is no row.
    """
    named = [F.xxhash64("place", "turn_a").alias("a"), F.xxhash64("turn_b", "place").alias("b")]
    steps = stored(turns.select("conv_id", "place", *named, "n_bytes"), "turns")
    levels = int(steps.agg(F.max("place")).first()[0] or 0).bit_length()
    prefixes = _named_prefixes(steps, levels)
    path = stored(prefixes.select("conv_id", (F.col("place") + 1).alias("depth"), *[F.col(n).bitwiseXOR(F.col(f"up_{n}")).alias(n) for n in "ab"], "up_a", "up_b", "n_bytes"), "prefixes")

    members = path.groupBy("a", "b").agg(*[F.max(c).alias(c) for c in ("up_a", "up_b", "depth", "n_bytes")], F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
    members = stored(members.select("*", ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved_tokens")), "nodes")
    children = members.groupBy(F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(F.count("*").alias("n_children"))
    nodes = stored(members.join(children, ["a", "b"], "left").fillna(0, ["n_children"]).withColumn("n_leaves", (F.col("n_children") == 0).cast("long")), "nodes-with-children")
    totals = _subtree_totals(nodes, path.drop("n_bytes"), levels).groupBy("a", "b").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    ends = path.select("conv_id", "depth", "a", "b").union(_at_root(turns if conversations is None else conversations))
    ends = ends.groupBy("conv_id").agg(F.max(F.struct("depth", "a", "b")).alias("end")).select("conv_id", "end.a", "end.b")
    found = stored(nodes.drop("n_leaves", "saved_tokens").join(totals, ["a", "b"]).join(_digests(ends), ["a", "b"], "left"), "trie")

    top = found.where("depth = 1").agg(F.count("*"), F.sum("n_leaves"), F.sum("saved_tokens")).first()
    every = ends.agg(F.min("conv_id"), F.count("*")).first()
    at_root = _digests(ends.where("a = 0 and b = 0")).first()
    roots = [(every[0], 0, None, every[1], top[0], top[1] or 1, top[2] or 0, at_root["ends_sha256"] if at_root else NO_IDS)] if every[1] else []
    parents = found.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent_conv_id"))
    first = found.where("depth = 1").withColumn("parent_conv_id", F.lit(every[0]).cast("long"))
    rows = found.where("depth > 1").join(parents, ["up_a", "up_b"]).unionByName(first)
    rows = rows.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(NO_IDS)).alias("ends_sha256"))
    return rows.union(turns.sparkSession.createDataFrame(roots, TRIE))

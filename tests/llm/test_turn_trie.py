"""The trie against one built turn by turn in plain Python."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

from pyspark.sql import functions as F

from vitalspark.llm import turn_trie
from vitalspark.llm.turn_trie import numbered_turns, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string"


def expected(rows, turnless=()):
    """Every prefix of every conversation, with totals summed over all its extensions."""
    conversations = {c: [] for c in turnless}
    for c, turn, role, text in sorted((r for r in rows if r[0] is not None), key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        conversations.setdefault(c, []).append((role or "", text or ""))
    members = defaultdict(list)
    for c, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(c)
    children = defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, ids in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += node not in children
            saved[node[:depth]] += (len(ids) - 1) * len(node[-1][1].encode()) if node else 0
    digest = lambda node, ids: sha256(",".join(str(c) for c in ids if len(conversations[c]) == len(node)).encode()).hexdigest()
    return sorted(((ids[0], len(node), members[node[:-1]][0] if node else -1, len(ids), children.get(node, 0), leaves[node], saved[node], digest(node, ids)) for node, ids in members.items()))


def actual(df):
    return sorted(tuple(-1 if v is None else v for v in row) for row in df.collect())


def test_equals_trie_built_turn_by_turn(spark):
    # Made-up chats from a few short turns, so that many share their openings.
    rng = random.Random(4)
    rows = [(c, t, "user" if t % 2 else "assistant", rng.choice("ab") * rng.choice((1, 1, 2))) for c in range(60) for t in range(rng.choice((1, 2, 3, 5, 8, 13)))]
    rows += [(100 + c, t, "user", "long" if t != 30 + c else f"other {c}") for c in range(3) for t in range(40)]
    rows += [(9000 * c, t, "user", "same") for c in range(1, 30) for t in range(3)]
    assert actual(prefix_trie(numbered_turns(spark.createDataFrame(rows, SCHEMA)))) == expected(rows)


def test_odd_rows(spark):
    # Made-up turns: NULLs, equal turn numbers, repeated rows, an id without turns.
    rows = [(1, None, "user", "é"), (1, 0, None, None), (1, 0, "", ""), (2, None, "user", "é"), (2, 3, "user", "b"), (2, 3, "user", "a"), (2, 3, "user", "a"), (None, 0, "user", "x"), (-7, 5, "user", "long " * 50_000)]
    df = spark.createDataFrame(rows, SCHEMA).withColumn("place", F.lit("x")).withColumn("a", F.lit(1))
    every = spark.createDataFrame([(c,) for c in (1, 2, -7, 50, None, 50)], "conv_id long")
    assert actual(prefix_trie(numbered_turns(df), every)) == expected(rows, turnless=[50])


def test_tables_without_turns(spark):
    none = numbered_turns(spark.createDataFrame([], SCHEMA))
    assert prefix_trie(none).count() == 0
    assert actual(prefix_trie(none, spark.createDataFrame([(3,), (4,)], "conv_id long"))) == expected([], turnless=[3, 4])


def test_ids_of_a_node_are_digested_in_pieces(spark, monkeypatch):
    monkeypatch.setattr(turn_trie, "ID_RANGE_BITS", 2)
    rows = [(c, 0, "user", "same") for c in range(-20, 120, 3)]
    assert actual(prefix_trie(numbered_turns(spark.createDataFrame(rows, SCHEMA)))) == expected(rows)

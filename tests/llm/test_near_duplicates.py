"""Near-duplicate classes against comparing every pair, and the signatures."""

import random
from collections import Counter

import numpy as np

from vitalspark.llm import near_duplicates
from vitalspark.llm.components import components


def bag(text):
    words = (text or "").encode().lower().split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def classes(edges, nodes):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def documents(rng):
    words = [f"{a}{b}{c}" for a in "bcdfgh" for b in "aeiou" for c in "lmnr"]
    text = lambda n: [rng.choice(words) for _ in range(n)]
    docs = [None, None, "", " \n", "one", "one", "a b c d", "a b c d e", "A  b c d e"]
    for size in (8, 30, 200, 200, 3000):
        base = text(size)
        for k in range(14):
            own = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, size // 50])):
                own[rng.randrange(size)] = rng.choice(words)
            docs.append(" ".join(own + text(rng.choice([0, 0, size // 20, size]))))
    docs += ["again and again " * 70, "again and again " * 75, "again and again " * 40]
    return docs


def test_classes_match_a_comparison_of_every_pair(spark, monkeypatch):
    docs = documents(random.Random(5))
    rng = random.Random(6)
    ids = rng.sample(range(1000), len(docs))
    bags = {i: bag(t) for i, t in zip(ids, docs)}
    edges = [
        (a, b) for a in ids for b in ids if a < b and bags[a] and (bags[a] & bags[b]).total() >= 0.8 * (bags[a] | bags[b]).total()
    ]
    want = classes(edges, ids)
    assert len(edges) > 100 and len(set(want.values())) > 20
    table = spark.createDataFrame([(i, t, "x") for i, t in zip(ids, docs)], "doc_id long, text string, node string")
    for hubs in (8, 1):
        monkeypatch.setattr(near_duplicates, "HUBS", hubs)
        got = near_duplicates.near_duplicate_classes(table).collect()
        assert {r.doc_id: r.class_id for r in got} == want and len(got) == len(docs)
        assert all(r.kept == (r.class_id == r.doc_id) for r in got)
    monkeypatch.undo()
    left = near_duplicates.one_of_each_class(table)
    assert left.columns == table.columns and sorted(r.doc_id for r in left.collect()) == sorted(set(want.values()))


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    rows = [(1, "p q r s t u"), (1, "p q r s t u"), (None, "p q r s t u"), (None, "other words that are here now"), (None, None), (2, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = near_duplicates.near_duplicate_classes(table).collect()
    assert len(got) == len(rows) and {r.class_id for r in got} == {1, 2, None}
    assert near_duplicates.near_duplicate_classes(table.limit(0)).count() == 0


def test_rows_that_share_an_id_are_told_apart(spark):
    base = [f"w{i}" for i in range(40)]
    near, other = " ".join([*base, "more"]), " ".join(f"v{i}" for i in range(40))
    base = " ".join(base)
    rows = [(1, base, "a"), (2, near, "b"), (2, other, "c"), (2, other, "c"), (None, "p q r s t u", "d"), (3, "p q r s t u", "e"), (5, None, "f"), (5, None, "f"), (6, " ", "g")]
    got = near_duplicates.one_of_each_class(spark.createDataFrame(rows, "doc_id long, text string, row string"))
    assert got.columns == ["doc_id", "text", "row"]
    assert sorted(r.row for r in got.collect()) == ["a", "c", "d", "f", "f", "g"]


def test_lower_similarities_find_their_pairs(spark):
    rng = random.Random(9)
    rows = []
    for k in range(40):
        own = [f"{k}x{i}" for i in range(60)]
        rows += [(2 * k, " ".join(own)), (2 * k + 1, " ".join(own[: rng.randrange(36, 58)]))]
    got = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string"), 0.5)
    assert {r.doc_id: r.class_id for r in got.collect()} == {i: i - i % 2 for i, _ in rows}
    assert near_duplicates.band_rows(0.8) == 4 and near_duplicates.band_rows(0.5) == 2


def test_a_large_group_of_near_copies_is_not_compared_pair_by_pair(spark, monkeypatch):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(2000)]
    base = rng.choices(words, k=150)
    rows = [(0, " ".join(base))]
    for i in range(1, 500):
        own = list(base)
        for place in rng.sample(range(150), rng.randrange(1, 12)):
            own[place] = rng.choice(words)
        rows.append((i, " ".join(own)))
    compared, linked = [], near_duplicates._linked

    def counted(pairs, *more):
        compared.append(pairs.count())
        return linked(pairs, *more)

    monkeypatch.setattr(near_duplicates, "_linked", counted)
    got = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    bags = {i: bag(t) for i, t in rows}
    edges = [(a, b) for a in bags for b in range(a) if (bags[a] & bags[b]).total() >= 0.8 * (bags[a] | bags[b]).total()]
    assert {r.doc_id: r.class_id for r in got} == classes(edges, bags)
    assert sum(compared) < 10 * len(rows)


def test_signatures_estimate_the_weighted_similarity():
    rng = np.random.default_rng(7)
    keys = np.arange(60, dtype=np.uint64) * np.uint64(977)
    a, b = rng.integers(1, 9, 60), rng.integers(1, 9, 60)
    true = np.minimum(a, b).sum() / np.maximum(a, b).sum()
    two = near_duplicates.bag_signatures(np.tile(keys, 2), np.concatenate((a, b)), np.repeat([0, 1], 60), 2, 4096)
    assert np.isfinite(two).all() and abs((two[0] == two[1]).mean() - true) < 0.04


def test_components_of_paths_and_stars(spark):
    rng = random.Random(8)
    edges = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 160)] + [(rng.randrange(200, 260), rng.randrange(200, 260)) for _ in range(45)]
    nodes = {x for e in edges for x in e}
    want = {n: r for n, r in classes(edges, nodes).items() if n != r}
    assert {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()} == want

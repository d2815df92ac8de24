"""Containment search against a direct comparison of word runs."""

import random

import pyarrow as pa

from vitalspark.llm import contamination, word_hashes


def runs(text, n=5):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)}


def test_words_are_those_of_a_direct_split():
    texts = [None, "", " ", "a", " a b\tc\r\nd\x0be\x0cf ", "é x É", "A a", "x" * 5000 + " y", "b", "c d"]
    batch = pa.record_batch({"text": pa.array(texts, pa.string())})
    seen, hashes = {}, {}
    for limit in (1, 8, 1 << 20):
        got = []
        for _, data, bounds in word_hashes.text_chunks(batch, "text", limit):
            w = word_hashes.hash_words(data, bounds, lower=True)
            got += [w.hashes[a:b].tolist() for a, b in zip(w.first, w.first[1:])]
        want = [(t or "").encode().lower().split() for t in texts]
        assert [len(x) for x in got] == [len(x) for x in want]
        for g, t in zip(sum(got, []), sum(want, [])):
            assert seen.setdefault(t, g) == g and hashes.setdefault(g, t) == t


def test_found_items_match_a_direct_search(spark):
    rng = random.Random(4)
    words = [f"{a}{b}" for a in "bcdfgh" for b in "aeiou"]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([1, 4, 5, 6, 12, 14, 40, 300])] + [(90, None), (91, ""), (4, None)]
    items.append((92, items[5][1]))
    docs = [(0, None), (1, ""), (2, text(20_000))]
    for i in range(60):
        own = rng.choice(items[2:8])[1].split()
        for _ in range(rng.randrange(3)):
            own[rng.randrange(len(own))] = "changed"
        docs.append((10 + i, f"{text(rng.randrange(300))} {' '.join(own).upper()} {text(rng.randrange(2000))}"))
    docs.append(docs[-1])
    want = sorted(
        (d, i, len(runs(q)), len(runs(q) & runs(t))) for d, t in docs for i, q in items if runs(q) and len(runs(q) & runs(t)) >= 0.8 * len(runs(q))
    )
    docs_table = spark.createDataFrame([(d, t, 1) for d, t in docs], "doc_id long, text string, item_id long")
    items_table = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, doc_id long")
    for block in (1, 1 << 20):
        got = contamination.contained_items(docs_table, items_table, block_bytes=block)
        assert sorted(tuple(r)[:4] for r in got.collect()) == want and len(want) > 30
    clean = contamination.without_test_items(docs_table, items_table)
    assert clean.columns == docs_table.columns
    assert sorted(r.doc_id for r in clean.collect()) == sorted(d for d, _ in docs if d not in {w[0] for w in want})
    assert contamination.contained_items(docs_table.limit(0), items_table).count() == 0
    assert contamination.contained_items(docs_table, items_table.limit(0)).count() == 0

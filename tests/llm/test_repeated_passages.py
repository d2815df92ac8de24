"""Removed bytes against looking up every window of every document."""

import random
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest

from vitalspark.llm.repeated_passages import GROUP_ROWS, LENGTH, _anchors, without_repeated_passages


def expected(texts):
    data = [(t or "").encode() for t in texts]
    counts = Counter(d[i : i + LENGTH] for d in data for i in range(len(d) - LENGTH + 1))
    rows = []
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - LENGTH + 1):
            if counts[d[i : i + LENGTH]] > 1:
                gone[i : i + LENGTH] = [True] * LENGTH
        spans = sum(g and (not i or not gone[i - 1]) for i, g in enumerate(gone))
        rows.append((len(d), sum(gone), spans, bytes(b for b, g in zip(d, gone) if not g)))
    return rows


@pytest.mark.parametrize("group_rows", [GROUP_ROWS, 3])
def test_removal_matches_every_window(spark, group_rows):
    rng = random.Random(9)
    text = lambda n: "".join(rng.choice("abcdé \n") for _ in range(n))
    shared = [text(n) for n in (330, 370, 395, 410, 700, 1500)]
    texts = [None, "", "a", text(399), shared[4], shared[4], "ab" * 500, "z" * 900]
    for _ in range(40):
        own = text(rng.randrange(500))
        for _ in range(rng.randrange(4)):
            part = rng.choice(shared)
            cut = rng.randrange(60)
            own += part[cut : len(part) - rng.randrange(60)] + text(rng.choice([0, 1, 30, 300]))
        texts.append(own)
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(9, texts[9], "x"), (None, texts[10], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, doc string")
    got = sorted((r.doc_id or -1, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in without_repeated_passages(docs, group_rows).collect())
    assert got == sorted((i or -1, *want) for (i, _, _), want in zip(rows, expected([t for _, t, _ in rows])))
    assert without_repeated_passages(docs.limit(0)).count() == 0


def test_anchors_of_many_texts_take_little_memory():
    rng = random.Random(4)
    texts = [rng.randbytes(1500).hex() for _ in range(1500)]
    batch = pa.RecordBatch.from_pydict({"doc": range(len(texts)), "text": texts})
    tracemalloc.start()
    docs = {d for found in _anchors([batch]) for d in found.column("doc").to_pylist()}
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert docs == set(range(len(texts)))
    assert peak < 20 * batch.nbytes

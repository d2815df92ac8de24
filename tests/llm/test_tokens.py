"""Encoding, decoding and length histograms against the tokenizer library on whole texts."""

import hashlib
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from vitalspark.llm import byte_pairs, token_lengths
from vitalspark.llm.packing import pack
from vitalspark.llm.vocabulary import encoding, shared_ranks

TEXTS = [
    None, "", " ", "a", "It's  we'll\n\n  see\t x ", "été über ñandú 漢字 🙂🙂", "x\x1c y\x1f\x85z　 ​", "<|endoftext|>", "1234 5,6;;  ",
    "a" * 3000, "word " * 5000, "  \n \r\n  end  ", "It's  we'll\n\n  see\t x ",
]


def texts():
    rng = random.Random(3)
    signs = "abc ABC  \n\t'sdlm.,-0123éßñ漢🙂 \x1d"
    return TEXTS + ["".join(rng.choice(signs) for _ in range(rng.randrange(400))) for _ in range(150)]


@pytest.mark.parametrize("chunk", [byte_pairs.CHUNK_CHARS, 500])
def test_ids_match_the_library_and_decode_to_the_text(spark, monkeypatch, chunk):
    monkeypatch.setattr(byte_pairs, "CHUNK_CHARS", chunk)
    ranks = shared_ranks(spark)
    whole = encoding(ranks.value)
    rows = [(i if i % 9 else None, t, "x") for i, t in enumerate(texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    decoded = byte_pairs.decode(byte_pairs.encode(docs, ranks), ranks)
    got = sorted((r.doc_id or -1, list(r.ids), bytes(r.decoded)) for r in decoded.collect())
    assert got == sorted((i or -1, whole.encode_ordinary(t or ""), (t or "").encode()) for i, t, _ in rows)
    one = byte_pairs.digests(decoded).where("doc_id = 4").first()
    ids = whole.encode_ordinary(TEXTS[4])
    sha = lambda b: hashlib.sha256(b).hexdigest()
    assert tuple(one) == (4, len(ids), sha(" ".join(map(str, ids)).encode()), sha(TEXTS[4].encode()))
    assert byte_pairs.decode(byte_pairs.encode(docs.limit(0), ranks), ranks).count() == 0


def test_a_chunk_is_put_in_order_in_little_memory():
    places = [np.arange(i, i + 400, dtype=np.uint32) % 1000 for i in range(5000)]
    documents = pa.table({"doc_id": range(5000), "places": pa.array([pack(p) for p in places], pa.binary())})
    column = lambda values: pa.array([pack(np.asarray(values, np.uint32))], pa.binary())
    words = pa.table({"numbers": column(range(1000)), "sizes": column([1] * 1000), "ids": column(range(7, 1007))})
    tracemalloc.start()
    ordered = byte_pairs._in_order(documents, words)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert ordered.column("doc_id").to_pylist() == list(range(5000))
    assert all(ordered.column("ids")[i].as_py() == (places[i] + 7).tolist() for i in (0, 499, 500, 4999))
    assert peak < ordered.nbytes


def test_histogram_answers_every_limit(spark, monkeypatch):
    monkeypatch.setattr(token_lengths, "BLOCK", 16)
    ranks = shared_ranks(spark)
    sizes = [len(encoding(ranks.value).encode_ordinary(t or "")) for t in texts()]
    docs = spark.createDataFrame([(t, 1) for t in texts()], "text string, n_docs int")
    histogram = token_lengths.length_histogram(docs, ranks).cache()
    rows = histogram.collect()
    assert sorted(r.n_tokens for r in rows) == sorted(set(sizes))
    for r in rows:
        longer = sum(s > r.n_tokens for s in sizes)
        kept = sum(min(s, r.n_tokens) for s in sizes)
        assert (r.n_docs, r.docs_longer, r.truncated_total) == (sizes.count(r.n_tokens), longer, kept)
        assert (r.tokens_within, r.tokens_lost) == (sum(s for s in sizes if s <= r.n_tokens), sum(sizes) - kept)
        assert abs(r.share_within - (1 - longer / len(sizes))) < 1e-12
    for limit in (0, 1, 50, 77, 4000, 10**6):
        assert token_lengths.truncated_total(histogram, limit).first().total == sum(min(s, limit) for s in sizes)
    few = token_lengths.length_histogram(spark.createDataFrame([("a b c",), ("a b c d",)], "text string"), ranks)
    assert token_lengths.truncated_total(few, 2).first().total == 4
    assert token_lengths.length_quantile(histogram, 0.5).first().n_tokens == sorted(sizes)[(len(sizes) + 1) // 2 - 1]
    empty = token_lengths.length_histogram(docs.limit(0), ranks)
    assert empty.count() == 0 and token_lengths.truncated_total(empty, 5).first().total == 0

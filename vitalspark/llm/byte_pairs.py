"""Byte-level BPE encoding and decoding of whole documents by a shuffle of distinct words.

Documents are cut into pre-tokens in chunks of some MB. A chunk lists its
distinct pre-tokens and keeps, per document, which of them stands at each
position. The lists are dealt out by pre-token, so that equal ones from all
chunks meet and are encoded once; the ids are joined back to their chunks, where
the positions put them in order. A frequent word costs one entry per chunk, not
one per occurrence.

NULL and empty texts have no ids. Other columns, and repeated or NULL doc_ids,
make no difference: each row of the input gives one row. A lost task cuts its
documents again, so they should come from files, which always give the same
chunks, or from a stored table.
"""

from __future__ import annotations

from collections import defaultdict
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.llm.packing import pack, pack_words, unpack, unpack_words
from vitalspark.llm.vocabulary import encoding, parse_ranks, pre_tokens

CHUNK_CHARS = 12 << 20
BUCKETS = 1024
# Words that a task remembers, more than a bucket of most corpora holds.
REMEMBERED = 1 << 16
# Documents put in order or decoded at once; their arrays are several times as large as their texts.
PIECE_ROWS = 500


def _chunks(batches):
    """A row per document with the numbers of its pre-tokens, and per chunk a row that lists its pre-tokens."""
    pattern = pre_tokens()
    chunk, chars = TaskContext.get().partitionId() << 24, 0
    numbers: defaultdict = defaultdict()
    numbers.default_factory = numbers.__len__

    def rows(doc_ids: pa.Array, places: list, words: list) -> pa.RecordBatch:
        columns = [pa.array([chunk] * len(doc_ids), pa.int64()), doc_ids, pa.array(places, pa.binary()), pa.array(words, pa.binary())]
        return pa.RecordBatch.from_arrays(columns, ["chunk", "doc_id", "places", "words"])

    for batch in batches:
        ids, first, places = batch.column("doc_id"), 0, []
        for i, text in enumerate(batch.column("text")):
            text = text.as_py() or ""
            places.append(pack(np.fromiter(map(numbers.__getitem__, pattern.findall(text)), np.uint32)))
            chars += len(text)
            if chars >= CHUNK_CHARS:
                yield rows(ids[first : i + 1], places, [None] * len(places))
                yield rows(pa.nulls(1, pa.int64()), [None], [pack_words(list(numbers))])
                numbers.clear()
                first, places, chunk, chars = i + 1, [], chunk + 1, 0
        yield rows(ids[first:], places, [None] * len(places))
    yield rows(pa.nulls(1, pa.int64()), [None], [pack_words(list(numbers))])


def _dealt(batches):
    """The pre-tokens of each chunk by bucket, with their numbers."""
    for batch in batches:
        for chunk, words in zip(batch.column("chunk"), batch.column("words")):
            if not words.is_valid:
                continue
            words = np.array(unpack_words(words.as_py()), object)
            bucket = np.fromiter((crc32(w.encode()) % BUCKETS for w in words), np.int32, len(words))
            order = np.argsort(bucket, kind="stable").astype(np.uint32)
            cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
            parts = np.split(order, cuts[1:]) if len(cuts) else []
            columns = [
                pa.array([chunk.as_py()] * len(parts), pa.int64()),
                pa.array(bucket[order[cuts]], pa.int32()),
                pa.array([pack(p) for p in parts], pa.binary()),
                pa.array([pack_words(words[p].tolist()) for p in parts], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["chunk", "bucket", "numbers", "words"])


def _encoder(ranks: Broadcast):
    def encode(batches):
        tokens = lru_cache(REMEMBERED)(encoding(ranks.value, "(?s:.+)").encode_ordinary)
        for batch in batches:
            sizes, ids = [], []
            for words in batch.column("words"):
                found = [tokens(w) for w in unpack_words(words.as_py())]
                sizes.append(pack(np.fromiter(map(len, found), np.uint32, len(found))))
                ids.append(pack(np.array([i for word in found for i in word], np.uint32)))
            columns = [batch.column("chunk"), batch.column("numbers"), pa.array(sizes, pa.binary()), pa.array(ids, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["chunk", "numbers", "sizes", "ids"])

    return encode


def _in_order(documents: pa.Table, words: pa.Table) -> pa.Table:
    """The documents of a chunk with the ids of their pre-tokens, by position."""
    joined = lambda name: np.concatenate([np.empty(0, np.uint32), *(unpack(x.as_py(), np.uint32) for x in words.column(name))])
    size, numbers = joined("sizes"), joined("numbers")
    ids = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(size))), pa.int32()), pa.array(joined("ids"), pa.int32()))
    where = np.empty(len(numbers), np.int32)
    where[numbers] = np.arange(len(numbers))
    schema = pa.schema({"doc_id": pa.int64(), "ids": pa.list_(pa.int32())})
    pieces = []
    for piece in documents.select(["doc_id", "places"]).filter(pc.is_valid(documents.column("places"))).to_batches(PIECE_ROWS):
        places = [unpack(p.as_py(), np.uint32) for p in piece.column("places")]
        found = where[np.concatenate([np.empty(0, np.uint32), *places])]
        tokens = np.concatenate(([0], np.cumsum(size[found])))
        bounds = tokens[np.concatenate(([0], np.cumsum([len(p) for p in places], dtype=np.int64)))]
        flat = pc.take(ids, pa.array(found)).flatten()
        pieces.append(pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), flat)], schema=schema))
    return pa.Table.from_batches(pieces, schema)


def encode(docs: DataFrame, ranks: Broadcast) -> DataFrame:
    """Rows (doc_id, ids), one per row of ``docs`` (doc_id, text): the token ids of the whole text in order."""
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    # Both uses of the chunks read this one shuffle.
    chunks = texts.mapInArrow(_chunks, "chunk long, doc_id long, places binary, words binary").repartition("chunk")
    words = chunks.mapInArrow(_dealt, "chunk long, bucket int, numbers binary, words binary")
    words = words.repartition("bucket").sortWithinPartitions("bucket")
    encoded = words.mapInArrow(_encoder(ranks), "chunk long, numbers binary, sizes binary, ids binary")
    return chunks.groupBy("chunk").cogroup(encoded.groupBy("chunk")).applyInArrow(_in_order, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, ranks: Broadcast) -> DataFrame:
    """``encoded`` (doc_id, ids) with the column ``decoded``: the bytes of its tokens, joined from the table of token bytes."""

    def join(batches):
        by_id = {i: token for token, i in parse_ranks(ranks.value).items()}
        table = pa.array([by_id.get(i) for i in range(max(by_id) + 1)], pa.large_binary())
        for batch in (whole.slice(at, PIECE_ROWS) for whole in batches for at in range(0, len(whole), PIECE_ROWS)):
            ids = batch.column("ids")
            tokens = pc.take(table, ids.flatten())
            ends = np.frombuffer(tokens.buffers()[1], np.int64)[: len(tokens) + 1] if len(tokens) else np.zeros(1, np.int64)
            starts = np.asarray(ids.offsets) - ids.offsets[0].as_py()
            bounds = pa.py_buffer(np.ascontiguousarray(ends[starts]))
            texts = pa.Array.from_buffers(pa.large_binary(), len(ids), [None, bounds, tokens.buffers()[2] or pa.py_buffer(b"")])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids, texts.cast(pa.binary())], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(join, "doc_id long, ids array<int>, decoded binary")


def digests(decoded: DataFrame) -> DataFrame:
    """Rows (doc_id, n_tokens, ids_sha256, decoded_sha256) to compare encodings without their ids."""
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )

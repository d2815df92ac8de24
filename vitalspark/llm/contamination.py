"""Find short test items inside documents, however long the documents are.

MinHash values of a long document say little about a short item in it. So the
items are partitioned by size, and each partition keeps per item as many of its
smallest shingle hashes as make it unlikely that a document which contains the
item holds none of them. Documents are searched for these values, and each
candidate is verified by exact containment: the share of the item's distinct
five-word shingles that the document holds.

Words are compared with A to Z folded. NULL texts hold nothing. Items under
five words have no shingle and are never found; repeated items are found each
under their own id, and rows repeated in a table give repeated results.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.llm.word_hashes import SHINGLE_WORDS, hash_words, shingles, text_chunks

CONTAINMENT = 0.8
MISS_CHANCE = 1e-9
# Items are searched in blocks of this many bytes of text, each with one pass
# over the documents, so what a task holds does not grow with the item table.
BLOCK_BYTES = 8 << 20


def sketch_size(n_shingles: int, containment: float = CONTAINMENT) -> int:
    """Smallest values kept for items whose size rounds up to the same power of two.

    A document holds each kept shingle with a chance of at least ``containment``,
    so this many are all missing with a chance under ``MISS_CHANCE``.
    """
    partition = 1 << max(0, n_shingles - 1).bit_length()
    return min(partition, math.ceil(math.log(MISS_CHANCE) / math.log(1 - containment)) if containment < 1 else 1)


class ItemIndex:
    """The distinct shingles of a block of items, and a search for their smallest values."""

    def __init__(self, texts: list[str | None], containment: float):
        table = pa.record_batch({"text": pa.array(texts, pa.string())})
        self.items: list[np.ndarray] = []
        for _, data, bounds in text_chunks(table, "text"):
            words = hash_words(data, bounds, lower=True)
            found = shingles(words)
            long_enough = np.diff(words.first) >= SHINGLE_WORDS
            self.items += [np.unique(found.hashes[a:b]) if ok else found.hashes[:0] for a, b, ok in zip(found.first, found.first[1:], long_enough)]
        self.containment = containment
        kept = [x[: sketch_size(len(x), containment)] for x in self.items]
        owner = np.repeat(np.arange(len(kept)), [len(x) for x in kept])
        values = np.concatenate([np.empty(0, np.uint64), *kept])
        order = np.argsort(values, kind="stable")
        self.values, self.owner = values[order], owner[order]
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.values >> np.uint64(44)] = True

    def search(self, found: np.ndarray) -> Iterator[tuple[int, int]]:
        """Items whose containment in a document with these shingles is high enough, with the shingles held."""
        likely = found[self.maybe[found >> np.uint64(44)]]
        left, right = np.searchsorted(self.values, likely, "left"), np.searchsorted(self.values, likely, "right")
        hits = np.flatnonzero(right > left)
        if not len(hits):
            return
        candidates = np.unique(np.concatenate([self.owner[left[i] : right[i]] for i in hits]))
        held = np.unique(found)
        for item in candidates.tolist():
            own = self.items[item]
            at = np.minimum(np.searchsorted(held, own), len(held) - 1)
            n = int((held[at] == own).sum())
            if n >= self.containment * len(own):
                yield item, n


def _item_blocks(items: DataFrame, block_bytes: int) -> Iterator[list]:
    """The items in blocks of bounded size, fetched one partition at a time."""
    block, size = [], 0
    for row in items.toLocalIterator():
        block.append(row)
        size += len(row[1] or "")
        if size >= block_bytes:
            yield block
            block, size = [], 0
    if block:
        yield block


def _document_hits(batch: pa.RecordBatch, index: ItemIndex) -> Iterator[tuple[pa.RecordBatch, dict[int, list[tuple[int, int]]]]]:
    """Runs of rows, and for the places of those that contain items the items with their shingles held."""
    for part, data, bounds in text_chunks(batch, "text"):
        found = shingles(hash_words(data, bounds, lower=True))
        likely = np.concatenate(([0], np.cumsum(index.maybe[found.hashes >> np.uint64(44)])))
        places = np.flatnonzero(likely[found.first[1:]] > likely[found.first[:-1]]).tolist()
        hits = {d: list(index.search(found.hashes[found.first[d] : found.first[d + 1]])) for d in places}
        yield part, {d: items for d, items in hits.items() if items}


def contained_items(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Rows (doc_id, item_id, n_shingles, n_found, containment), one per document and item it contains.

    ``docs`` has doc_id and text, ``items`` has item_id and text; other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    schema = "doc_id long, item_id long, n_shingles long, n_found long"
    result = spark.createDataFrame([], schema)
    for block in _item_blocks(items.select(F.col("item_id").cast("long"), "text"), block_bytes):
        shared = spark.sparkContext.broadcast(block)

        def search(batches, shared=shared):
            ids = [r[0] for r in shared.value]
            index = ItemIndex([r[1] for r in shared.value], containment)
            for batch in batches:
                for part, hits in _document_hits(batch, index):
                    doc_ids = part.column("doc_id")
                    rows = [(doc_ids[d].as_py(), ids[i], len(index.items[i]), n) for d, held in hits.items() for i, n in held]
                    columns = zip(*rows) if rows else ([],) * 4
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "item_id", "n_shingles", "n_found"])

        result = result.unionByName(texts.mapInArrow(search, schema))
    return result.withColumn("containment", F.col("n_found") / F.col("n_shingles"))


def without_test_items(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The rows of ``docs`` that contain none of ``items``, with their columns unchanged."""
    for block in _item_blocks(items.select(F.col("item_id").cast("long"), "text"), block_bytes):
        shared = docs.sparkSession.sparkContext.broadcast([r[1] for r in block])

        def clean(batches, shared=shared):
            index = ItemIndex(shared.value, containment)
            for batch in batches:
                for part, hits in _document_hits(batch, index):
                    yield part.filter(pa.array([d not in hits for d in range(part.num_rows)]))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs

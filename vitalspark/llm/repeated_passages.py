"""Remove every byte that lies in a long string found more than once in the corpus.

A suffix array over all bytes would sort each passage once per byte. Here only
suffixes at anchors are kept: the places whose next ``ANCHOR`` bytes hash lowest
within some window of ``LENGTH`` bytes. Equal windows have equal anchors, so a
window can only repeat if its anchor does, and about one byte in a hundred is one.

1. Anchors are shuffled by hash; an anchor seen once settles all its windows.
2. Suffixes whose whole surroundings repeat are covered without more work.
3. The surroundings of the others are brought together by anchor, sorted, and
   compared at every offset; those of very frequent anchors are compared by
   counting window hashes instead, so that no task holds an unbounded group.
4. The covered ranges of a document are merged and cut out.

Strings are judged on the input; windows never cross documents. NULL texts are
empty. Rows equal in doc_id and text are documents of their own that repeat each
other. Strings are compared by 64-bit hashes. A task needs about 100 bytes of
memory for each byte of its longest text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalspark.llm.word_hashes import mix, text_chunks

LENGTH = 400
ANCHOR = 200
BEFORE = LENGTH - ANCHOR
# Different surroundings of one anchor that a task compares in memory.
GROUP_ROWS = 20_000
BLOCK_ROWS = 10_000
# Text whose anchors are looked for at once; the arrays for it are a hundred times as large.
SEARCHED_BYTES = 1 << 19

_CODES = np.random.default_rng(97).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_NONE = np.uint64(2**64 - 1)


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, np.uint64(base))
    powers[:1] = 1
    return np.cumprod(powers, dtype=np.uint64)


def _sliding(values: np.ndarray, size: int, best: np.ufunc, fill: np.uint64) -> np.ndarray:
    """The best of ``values[i : i + size]`` for each i, from running bests of blocks."""
    n = len(values)
    padded = np.full(-(-(n + size) // size) * size, fill)
    padded[:n] = values
    blocks = padded.reshape(-1, size)
    ahead = best.accumulate(blocks, axis=1).ravel()
    back = best.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return best(back[:n], ahead[size - 1 : size - 1 + n])


def _anchors(batches):
    """Rows (anchor, around, doc, at, head, tail): hashes of the anchor and its surroundings, and how far these reach."""
    names = ["anchor", "around", "doc", "at", "head", "tail"]
    for batch in batches:
        for part, data, bounds in text_chunks(batch, "text", SEARCHED_BYTES):
            n = len(data)
            if n < LENGTH:
                continue
            inverse = _powers(_INVERSE, n + 1)
            sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_CODES[data] * _powers(_BASE, n), dtype=np.uint64)))
            owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
            room = bounds[owner + 1] - np.arange(n)
            hashes = np.full(n, _NONE)
            hashes[: n - ANCHOR + 1] = mix((sums[ANCHOR:] - sums[:-ANCHOR]) * inverse[: n - ANCHOR + 1])
            hashes[room < ANCHOR] = _NONE
            lowest = _sliding(hashes, BEFORE + 1, np.minimum, _NONE)
            lowest[room < LENGTH] = 0
            shifted = np.concatenate((np.zeros(BEFORE, np.uint64), lowest))
            at = np.flatnonzero((_sliding(shifted, BEFORE + 1, np.maximum, np.uint64(0))[:n] == hashes) & (room >= ANCHOR))
            head, tail = np.minimum(at - bounds[owner[at]], BEFORE), np.minimum(room[at], LENGTH)
            around = mix((sums[at + tail] - sums[at - head]) * inverse[at - head] + (head * 1000 + tail).astype(np.uint64))
            docs = part.column("doc").to_numpy()[owner[at]]
            values = [hashes[at].view(np.int64), around.view(np.int64), docs, at - bounds[owner[at]], head, tail]
            yield pa.RecordBatch.from_arrays([pa.array(v, pa.int64()) for v in values], names)


def _surroundings(batches):
    """For the listed places of each text their anchor, place and surroundings, padded so that all anchors line up."""
    for batch in batches:
        for text, doc, places in zip(batch.column("text"), batch.column("doc"), batch.column("places")):
            if not places.is_valid:
                continue
            data = bytes(BEFORE) + text.as_py().encode() + bytes(LENGTH)
            places = places.as_py()
            columns = {"anchor": pa.int64(), "large": pa.bool_(), "at": pa.int32(), "head": pa.int32(), "tail": pa.int32()}
            arrays = [pa.array([p[name] for p in places], kind) for name, kind in columns.items()]
            around = pa.array([data[p["at"] : p["at"] + BEFORE + LENGTH] for p in places], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array([doc.as_py()] * len(places), pa.int64()), *arrays, around], ["doc", *columns, "around"])


def _window_hashes(table: pa.Table):
    """For each offset before the anchor the hashes of the windows there, and which rows have such a window."""
    signs = np.frombuffer(b"".join(table.column("around").to_pylist()), np.uint8).reshape(-1, BEFORE + LENGTH)
    head, tail, anchor = (table.column(c).to_numpy() for c in ("head", "tail", "anchor"))
    top = np.uint64(pow(_BASE, LENGTH - 1, 2**64))
    value = np.zeros(len(signs), np.uint64)
    for place, power in enumerate(_powers(_BASE, LENGTH), BEFORE):
        value += _CODES[signs[:, place]] * power
    for offset in range(BEFORE + 1):
        if offset:
            value = _CODES[signs[:, BEFORE - offset]] + np.uint64(_BASE) * (value - _CODES[signs[:, BEFORE + LENGTH - offset]] * top)
        yield offset, mix(value ^ anchor.view(np.uint64)), np.flatnonzero((offset <= head) & (LENGTH - offset <= tail))


def _repeated(table: pa.Table) -> pa.RecordBatch:
    """Ranges (doc, start, end) covered by windows that two rows of ``table`` share."""
    found = np.zeros((BEFORE + 3, table.num_rows), np.int8)
    for offset, hashes, rows in _window_hashes(table):
        order = rows[np.argsort(hashes[rows])]
        same = hashes[order[1:]] == hashes[order[:-1]]
        found[offset + 1, order[1:][same]] = 1
        found[offset + 1, order[:-1][same]] = 1
    change = np.diff(found, axis=0).T
    row, first = np.nonzero(change == 1)
    _, last = np.nonzero(change == -1)
    at = table.column("at").to_numpy()[row].astype(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(table.column("doc").to_numpy()[row]), pa.array(at - (last - 1)), pa.array(at - first + LENGTH)], ["doc", "start", "end"])


def _compared(batches):
    """Compare rows that are sorted by anchor, in blocks of whole anchors."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        table = pa.Table.from_batches(waiting)
        anchors = table.column("anchor").to_numpy()
        done = int(np.searchsorted(anchors, anchors[-1])) if len(anchors) else 0
        if done >= BLOCK_ROWS:
            yield _repeated(table.slice(0, done))
            waiting = table.slice(done).to_batches()
    if waiting and sum(map(len, waiting)):
        yield _repeated(pa.Table.from_batches(waiting))


def _hashed_windows(batches):
    for batch in batches:
        for at in range(0, len(batch), 500):
            table = pa.Table.from_batches([batch.slice(at, 500)])
            doc, place = table.column("doc").to_numpy(), table.column("at").to_numpy().astype(np.int64)
            for offset, hashes, rows in _window_hashes(table):
                start = place[rows] - offset
                yield pa.RecordBatch.from_arrays([pa.array(hashes[rows].view(np.int64)), pa.array(doc[rows]), pa.array(start), pa.array(start + LENGTH)], ["window", "doc", "start", "end"])


def _cut(batches):
    """Each document with its covered ranges merged and removed."""
    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
    for batch in batches:
        rows = []
        for doc_id, text, ranges in zip(batch.column("doc_id"), batch.column("text"), batch.column("ranges")):
            data = (text.as_py() or "").encode()
            kept, at, spans = [], 0, 0
            for start, end in sorted((r["start"], r["end"]) for r in ranges.as_py() or ()):
                if start > at or not spans:
                    kept.append(data[at:start])
                    spans += 1
                at = max(at, end)
            kept = b"".join([*kept, data[at:]])
            rows.append((doc_id.as_py(), len(data), len(data) - len(kept), spans, kept))
        columns = zip(*rows) if rows else ([],) * 5
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if n == "kept" else pa.int64()) for n, c in zip(names, columns)], names)


def without_repeated_passages(docs: DataFrame, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Rows (doc_id, n_bytes, n_removed, n_spans, kept), one per row of ``docs`` (doc_id, text); ``kept`` holds the bytes left."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("doc_id", "text").alias("doc"))
    # Every step below reads this one shuffle of the texts.
    texts = texts.repartition("doc")
    anchors = texts.mapInArrow(_anchors, "anchor long, around long, doc long, at long, head long, tail long")
    by_anchor, alike = Window.partitionBy("anchor"), Window.partitionBy("anchor", "around")
    anchors = anchors.withColumn("n_alike", F.count("*").over(alike)).withColumn("nth", F.row_number().over(alike.orderBy("doc", "at")))
    anchors = anchors.withColumn("n_kinds", F.count(F.when(F.col("nth") == 1, 1)).over(by_anchor))
    whole = anchors.where("n_alike > 1").select("doc", (F.col("at") - F.col("head")).alias("start"), (F.col("at") + F.col("tail")).alias("end"))

    open_ = anchors.where("n_kinds > 1 and nth = 1")
    place = F.struct("anchor", (F.col("n_kinds") > group_rows).alias("large"), "at", "head", "tail")
    places = open_.groupBy("doc").agg(F.collect_list(place).alias("places"))
    schema = "doc long, anchor long, large boolean, at int, head int, tail int, around binary"
    around = texts.join(places, "doc", "left").select("doc_id", "doc", "text", "places").mapInArrow(_surroundings, schema)
    ranges = "doc long, start long, end long"
    small = around.where("not large").repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_compared, ranges)
    large = around.where("large").mapInArrow(_hashed_windows, f"window long, {ranges}").distinct()
    large = large.withColumn("n", F.count("*").over(Window.partitionBy("window"))).where("n > 1").select("doc", "start", "end")

    covered = whole.union(small).union(large).groupBy("doc").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    return texts.join(covered, "doc", "left").select("doc_id", "doc", "text", "ranges").mapInArrow(_cut, schema)


def digests(cut: DataFrame) -> DataFrame:
    """``cut`` with the digest of the bytes left in place of these."""
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

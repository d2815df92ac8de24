"""Log-probability of documents under a Katz backoff model of word pairs.

Tokens are the words of a text, A to Z folded, and one end mark. Counts up to
``RELIABLE`` get Good-Turing discounts. A seen pair has its discounted share of
its history; another pair has the history's backoff weight times the word's own
probability, which is discounted in the same way in favour of unseen words. The
weights make the probabilities after each history sum to one.

Documents are read in chunks of some MB, and what crosses a shuffle are the
distinct words and pairs of a chunk, packed, not its tokens:

1. Chunks deal out their words and pairs by hash with their training counts. The
   sums form the count tables, and each chunk gets back those of its own.
2. Every pair is charged to its history by one chunk that holds it. The charges
   are summed per history, and chunks get back those they need for backing off.

A document is in the training set unless it is held out by a hash of its doc_id.
NULL texts hold only the end mark, NULL doc_ids are hashed as empty texts. Words
are known by 64-bit hashes. Each row of the input gives one row and counts each
time. Other columns play no part. A lost task cuts its documents again, so they
should come from files, which always give the same chunks, or from a stored table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.llm.packing import pack, unpack
from vitalspark.llm.stored import stored
from vitalspark.llm.word_hashes import hash_words, mix, text_chunks

RELIABLE = 5
CHUNK_TOKENS = 3 << 19
# Hash ranges for each shuffle partition: enough to fill partitions evenly.
RANGES = 4
END, START = np.uint64(0), np.uint64(2**64 - 1)
WORD, PAIR = 0, 1


def discounts(count_of_counts: dict[int, int]) -> dict[int, float]:
    """Factor for each count up to ``RELIABLE``, from the numbers of items seen so often.

    Where the numbers are too small for Good-Turing to give factors between 0
    and 1, half an occurrence is taken off instead.
    """
    n = lambda r: count_of_counts.get(r, 0)
    half = {r: (r - 0.5) / r for r in range(1, RELIABLE + 1)}
    rest = (RELIABLE + 1) * n(RELIABLE + 1) / n(1) if n(1) else 1.0
    if rest >= 1 or not all(n(r) for r in half):
        return half
    found = {r: ((r + 1) * n(r + 1) / (r * n(r)) - rest) / (1 - rest) for r in half}
    return found if all(0 < d < 1 for d in found.values()) else half


class CountSummary:
    """Totals of a count table: how many items were seen 1, 2, ... ``RELIABLE`` + 1 times, different items, occurrences."""

    def __init__(self, numbers: list[int]):
        self.different, self.total = numbers[-2:]
        self.factors = np.array([0.0, *discounts(dict(enumerate(numbers[:-2], 1))).values(), 1.0])
        lost = [(1 - self.factors[r]) * r * numbers[r - 1] for r in range(1, RELIABLE + 1)]
        self.unseen = sum(lost) / self.total if self.total else 1.0

    def discounted(self, counts: np.ndarray) -> np.ndarray:
        return counts * self.factors[np.minimum(counts, RELIABLE + 1)]


def _joined(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.concatenate([np.empty(0, dtype), *(unpack(x.as_py(), dtype) for x in column)])


def _chunks(chunk_tokens: int):
    """Rows of chunks: their documents, their distinct words in order, and which of them stands at each place."""

    def cut(batches):
        chunk = TaskContext.get().partitionId() << 24
        ids, held, tokens, sizes, held_size = [], [], [], [], 0

        def row() -> pa.RecordBatch:
            words, places = np.unique(np.concatenate(tokens), return_inverse=True)
            packed = [pack(np.concatenate(held)), pack(np.concatenate(sizes)), pack(words), pack(places.astype(np.uint32))]
            columns = [pa.array([chunk], pa.int64()), pa.array([sum(ids, [])], pa.list_(pa.int64())), *(pa.array([x], pa.binary()) for x in packed)]
            return pa.RecordBatch.from_arrays(columns, ["chunk", "doc_ids", "held_out", "sizes", "words", "places"])

        for batch in batches:
            for part, data, bounds in text_chunks(batch, "text"):
                words = hash_words(data, bounds, lower=True)
                ids.append(part.column("doc_id").to_pylist())
                held.append(np.array(part.column("held_out").to_pylist(), np.uint8))
                tokens.append(np.insert(words.hashes, words.first[1:], END))
                sizes.append(np.diff(words.first) + 1)
                held_size += len(tokens[-1])
                if held_size >= chunk_tokens:
                    yield row()
                    ids, held, tokens, sizes, held_size, chunk = [], [], [], [], 0, chunk + 1
        if ids:
            yield row()

    return cut


class Chunk:
    """The tokens of a chunk and its distinct pairs. Places of histories count ``START`` as one more word."""

    def __init__(self, row: dict):
        self.held_out, self.sizes = unpack(row["held_out"], np.uint8) > 0, unpack(row["sizes"], np.int64)
        self.words, self.places = unpack(row["words"], np.uint64), unpack(row["places"], np.uint32).astype(np.int64)
        self.histories = np.append(self.words, START)
        self.before = np.concatenate(([0], self.places[:-1]))
        self.before[np.cumsum(self.sizes) - self.sizes] = len(self.words)
        keys = mix(self.histories[self.before] * np.uint64(0x9E3779B97F4A7C15) + self.words[self.places])
        self.pairs, self.first, self.pair = np.unique(keys, return_index=True, return_inverse=True)
        self.learned = np.repeat(~self.held_out, self.sizes)


def _by_range(keys: np.ndarray, ranges: int) -> Iterator[tuple[int, slice]]:
    """The hash ranges that sorted ``keys`` fall into, and the part of them in each."""
    own = ((keys >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
    cuts = np.flatnonzero(np.diff(own.astype(np.int64), prepend=-1))
    return ((int(own[a]), slice(a, b)) for a, b in zip(cuts, [*cuts[1:], len(keys)]))


def _counts_dealt(ranges: int):
    """Training counts of the words and pairs of each chunk, by kind and hash range."""

    def deal(batches):
        for batch in batches:
            for row in batch.to_pylist():
                own = Chunk(row)
                for kind, keys, at in ((WORD, own.words, own.places), (PAIR, own.pairs, own.pair)):
                    counts = np.bincount(at[own.learned], minlength=len(keys))
                    rows = [{"chunk": row["chunk"], "kind": kind, "range": r, "keys": pack(keys[s]), "counts": pack(counts[s])} for r, s in _by_range(keys, ranges)]
                    yield pa.RecordBatch.from_pylist(rows, pa.schema([("chunk", pa.int64()), ("kind", pa.int32()), ("range", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary())]))

    return deal


def _split_like(values: np.ndarray, column: pa.ChunkedArray, dtype: type) -> list[np.ndarray]:
    return np.split(values, np.cumsum([len(unpack(x.as_py(), dtype)) for x in column])[:-1])


def _counts_summed(table: pa.Table) -> pa.Table:
    """The summed counts for each request of a hash range, doubled, plus one where the request is the first for its key."""
    table = table.sort_by("chunk")
    _, first, at = np.unique(_joined(table.column("keys"), np.uint64), return_index=True, return_inverse=True)
    sums = np.bincount(at, _joined(table.column("counts"), np.int64)).astype(np.int64)
    answers = 2 * sums[at]
    answers[first] += 1
    seen = [*np.bincount(np.minimum(sums, RELIABLE + 2), minlength=RELIABLE + 3)[1 : RELIABLE + 2].tolist(), int((sums > 0).sum()), int(sums.sum())]
    answers = [pack(a) for a in _split_like(answers, table.column("keys"), np.uint64)]
    summary = pa.array([seen] + [None] * (len(table) - 1), pa.list_(pa.int64()))
    return table.select(["chunk", "kind", "range"]).append_column("sums", pa.array(answers, pa.binary())).append_column("summary", summary)


def _scorer(words: CountSummary, pairs: CountSummary):
    """Scores of a chunk's documents as far as its counts tell, its charges to histories, and the tokens that wait for their sums."""

    def score(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        row, answers = chunk.to_pylist()[0], answers.sort_by("range")
        own, kinds = Chunk(row), np.asarray(answers.column("kind"))
        word_count = _joined(answers.filter(pa.array(kinds == WORD)).column("sums"), np.int64) >> 1
        pair_count = _joined(answers.filter(pa.array(kinds == PAIR)).column("sums"), np.int64)
        charged, pair_count = pair_count % 2 > 0, pair_count >> 1
        share = np.where(word_count > 0, words.discounted(word_count) / max(words.total, 1), words.unseen)
        n = np.append(word_count, word_count[0])  # a text starts as often as it ends, and the end mark is the lowest word

        history, word = own.before[own.first], own.places[own.first]
        cut, seen = pairs.discounted(pair_count), pair_count > 0
        partial = np.log10(np.where(seen, cut / np.maximum(n[history], 1), share[word]))
        charge = charged & seen
        size = len(own.histories)
        lost = np.bincount(history[charge], (pair_count - cut)[charge], size)
        taken = np.bincount(history[charge], share[word[charge]], size)
        # Histories without a discounted pair here may have none at all, which changes their shares.
        sure = np.bincount(history[seen & (pair_count <= RELIABLE)], minlength=size) > 0
        waits = ~seen | ~sure[history]
        wanted = np.zeros(size, bool)
        wanted[history[waits]] = True
        sent = wanted | (np.bincount(history[charge], minlength=size) > 0)

        docs = np.repeat(np.arange(len(own.sizes)), own.sizes)
        total = lambda values: np.bincount(docs, values, len(own.sizes))
        base = np.log10((word_count + 0.5) / (words.total + 0.5 * (words.different + 1)))
        late = np.flatnonzero(waits[own.pair])
        number = np.cumsum(wanted) - 1
        result = {
            "chunk": row["chunk"], "doc_ids": row["doc_ids"], "held_out": own.held_out.tolist(), "n_tokens": own.sizes.tolist(),
            "n_known": total(word_count[own.places] > 0).astype(np.int64).tolist(), "base_score": total(base[own.places]).tolist(), "score": total(partial[own.pair]).tolist(),
            "late_docs": pack(docs[late].astype(np.uint32)), "late_histories": pack((2 * number[own.before[late]] + seen[own.pair[late]]).astype(np.uint32)), "n": pack(n[wanted]),
            "histories": pack(own.histories[sent]), "wanted": pack(wanted[sent].astype(np.uint8)), "lost": pack(lost[sent].astype(np.float32)), "taken": pack(taken[sent].astype(np.float32)),
        }
        return pa.Table.from_pylist([result], pa.schema(SCORED))

    return score


DOCUMENTS = [("chunk", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("held_out", pa.list_(pa.bool_())), *((c, pa.list_(pa.int64())) for c in ("n_tokens", "n_known")), *((c, pa.list_(pa.float64())) for c in ("base_score", "score"))]
LATE = ["late_docs", "late_histories", "n"]
CHARGES = ["histories", "wanted", "lost", "taken"]
SCORED = [*DOCUMENTS, *((c, pa.binary()) for c in LATE + CHARGES)]
SCORED_COLUMNS = "chunk long, doc_ids array<long>, held_out array<boolean>, n_tokens array<long>, n_known array<long>, base_score array<double>, score array<double>, " + ", ".join(f"{c} binary" for c in LATE + CHARGES)


def _charges_dealt(ranges: int):
    def deal(batches):
        for batch in batches:
            for row in batch.to_pylist():
                parts = {c: unpack(row[c], t) for c, t in zip(CHARGES, (np.uint64, np.uint8, np.float32, np.float32))}
                rows = [{"chunk": row["chunk"], "range": r} | {c: pack(x[s]) for c, x in parts.items()} for r, s in _by_range(parts["histories"], ranges)]
                yield pa.RecordBatch.from_pylist(rows, pa.schema([("chunk", pa.int64()), ("range", pa.int32()), *((c, pa.binary()) for c in CHARGES)]))

    return deal


def _charges_summed(table: pa.Table) -> pa.Table:
    """What each wanted history loses to discounts, and the own probability of the words seen after it."""
    _, at = np.unique(_joined(table.column("histories"), np.uint64), return_inverse=True)
    wanted = [w > 0 for w in _split_like(_joined(table.column("wanted"), np.uint8), table.column("wanted"), np.uint8)]
    for c in ("lost", "taken"):
        sums = np.bincount(at, _joined(table.column(c), np.float32))[at]
        parts = [pack(x[w]) for x, w in zip(_split_like(sums, table.column("wanted"), np.uint8), wanted)]
        table = table.set_column(table.column_names.index(c), c, pa.array(parts, pa.binary()))
    return table.select(["chunk", "range", "lost", "taken"])


def _finished(chunk: pa.Table, answers: pa.Table) -> pa.Table:
    """The documents of a chunk with the share of the tokens that waited for their histories."""
    row, answers = chunk.to_pylist()[0], answers.sort_by("range")
    n, lost, taken = unpack(row["n"], np.int64), _joined(answers.column("lost"), np.float64), _joined(answers.column("taken"), np.float64)
    # A history that loses nothing to discounts has nothing to give away; one more occurrence makes room.
    full = (lost == 0) & (n > 0)
    weight = np.where(n > 0, np.where(full, 1, lost) / np.maximum(n + full, 1) / np.maximum(1 - taken, 1e-12), 1.0)
    more = np.stack((np.log10(weight), np.log10(np.maximum(n, 1) / np.maximum(n + full, 1))), axis=1).ravel()
    late = np.bincount(unpack(row["late_docs"], np.uint32), more[unpack(row["late_histories"], np.uint32)], len(row["doc_ids"]))
    columns = {name: pa.array(row[name], kind.value_type) for name, kind in DOCUMENTS[1:]}
    columns["score"] = pa.array(np.array(row["score"]) + late)
    return pa.table(columns).rename_columns(["doc_id", *list(columns)[1:]])


def score_documents(docs: DataFrame, chunk_tokens: int = CHUNK_TOKENS) -> DataFrame:
    """Rows (doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score), one per row of ``docs`` (doc_id, text).

    ``base_score`` is the log10 probability of the words from their counts plus a half.
    A chunk ends with the text that brings it to ``chunk_tokens``, which bounds what a task holds.
    """
    ranges = RANGES * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 1
    texts = docs.select(F.col("doc_id").cast("long"), held_out.alias("held_out"), "text")
    chunks = stored(texts.mapInArrow(_chunks(chunk_tokens), "chunk long, doc_ids array<long>, held_out binary, sizes binary, words binary, places binary"), "token-chunks")

    counts = chunks.mapInArrow(_counts_dealt(ranges), "chunk long, kind int, range int, keys binary, counts binary")
    sums = counts.groupBy("kind", "range").applyInArrow(_counts_summed, "chunk long, kind int, range int, sums binary, summary array<long>")
    sums = stored(sums, "token-counts")
    parts = [F.sum(F.get("summary", F.lit(i))) for i in range(RELIABLE + 3)]
    found = {r[0]: CountSummary(list(r[1:])) for r in sums.where("summary is not null").groupBy("kind").agg(*parts).collect()}
    words, pairs = (found.get(kind) or CountSummary([0] * (RELIABLE + 3)) for kind in (WORD, PAIR))

    scored = chunks.groupBy("chunk").cogroup(sums.drop("summary").groupBy("chunk")).applyInArrow(_scorer(words, pairs), SCORED_COLUMNS)
    scored = stored(scored, "token-scores")
    charges = scored.select("chunk", *CHARGES).mapInArrow(_charges_dealt(ranges), "chunk long, range int, " + ", ".join(f"{c} binary" for c in CHARGES))
    charges = charges.groupBy("range").applyInArrow(_charges_summed, "chunk long, range int, lost binary, taken binary")
    result = scored.drop(*CHARGES).groupBy("chunk").cogroup(charges.groupBy("chunk")).applyInArrow(
        _finished, "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"
    )
    return result.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(words.total).cast("long").alias("train_tokens"), "base_score", "score")

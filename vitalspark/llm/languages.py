"""Language of documents by Kneser-Ney character models.

One interpolated Kneser-Ney model per language is fitted on a bounded sample of
labelled documents: the whole texts of the ``SAMPLE_DOCS`` with the lowest hash per
language. Tasks count the different runs of ``ORDER`` signs in them, and only these
counts are collected. A model lies in sorted arrays of 64-bit n-gram hashes, a few
MB per language, which are sent to the executors.

Every document is scored on its whole text, letters only. The language with the
lowest cross-entropy per character wins. Entropies become a probability with a
scale calibrated on all pieces of sampled documents that the fit left out, and ``rejected``
marks predictions under ``REJECT_BELOW``.

A NULL text or one without letters is ``und``, as is every text when no row is
labelled. NULL doc_ids count as an empty text in the split. Only ``text`` is read
for a prediction. Repeated rows each get a row.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalspark.llm.stored import stored
from vitalspark.llm.word_hashes import mix
from vitalspark.operators.sizing import broadcast_if_small

ORDER = 4
DISCOUNT = 0.75
SAMPLE_DOCS = 1000
PIECE_CHARS = 60
REJECT_BELOW = 0.6
UNDETERMINED = "und"
BLOCK_CHARS = 2 << 20
SCALES = (1, 3, 10, 30, 100, 300)
START, SPACE = 0, 32


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or a space."""
    table = np.full(0x110000, SPACE, np.uint32)
    for code in range(0x110000):
        if (sign := chr(code)).isalpha():
            table[code] = ord(sign.lower()[0])
    return table


def _signs(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The letters of all texts with single spaces between words, each text after start marks, and where each begins."""
    gap = np.full(ORDER - 1, START, np.uint32)
    parts = []
    for text in texts:
        own = _letters()[np.frombuffer(text.encode("utf-32-le"), np.uint32)]
        space = own == SPACE
        parts += [gap, own[~(space & np.concatenate(([True], space[:-1])))]]
    first = np.cumsum([0] + [len(a) + len(b) for a, b in zip(parts[::2], parts[1::2])])
    return np.concatenate([*parts, np.empty(0, np.uint32)]), first


def _grams(signs: np.ndarray) -> list[np.ndarray]:
    """Hashes of the n-grams that end at each place, for n from 0 to ``ORDER``."""
    own = mix(signs.astype(np.uint64) + np.uint64(1))
    grams = [np.zeros(len(signs), np.uint64)]
    for _ in range(ORDER):
        before = np.concatenate((np.zeros(1, np.uint64), grams[-1][:-1]))[: len(signs)]
        grams.append(mix(before * np.uint64(3) + own))
    return grams


def counted_runs(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The different runs of ``ORDER`` signs in ``texts`` (runs x signs), start marks included, and how often each is there."""
    signs, _ = _signs(texts)
    real = np.flatnonzero(signs != START)
    _, one, count = np.unique(_grams(signs)[ORDER][real], return_index=True, return_counts=True)
    return signs[real[one][:, None] + np.arange(1 - ORDER, 1)], count


class CharacterModel:
    """Per order: sorted hashes of n-grams with counts, and of contexts with their totals and numbers of different followers.

    Learned from different runs of ``ORDER`` signs and how often each was ``seen``.
    """

    def __init__(self, runs: np.ndarray, seen: np.ndarray):
        grams = _grams(runs.ravel())
        last = np.arange(len(runs)) * ORDER + ORDER - 1
        self.orders = []
        self.letters = max(1, len(np.unique(runs[:, -1])))
        for n in range(1, ORDER + 1):
            # Below the highest order an n-gram counts once for each sign it was seen after.
            at = last if n == ORDER else last[np.unique(grams[n + 1][last], return_index=True)[1]]
            keys, place, key = np.unique(grams[n][at], return_index=True, return_inverse=True)
            count = np.bincount(key, seen if n == ORDER else None)
            context = grams[n - 1][at[place] - 1]
            contexts, owner = np.unique(context, return_inverse=True)
            self.orders.append((keys, count.astype(np.float32), contexts, np.bincount(owner, count).astype(np.float32), np.bincount(owner).astype(np.float32)))

    def log2(self, grams: list[np.ndarray], at: np.ndarray) -> np.ndarray:
        """Log2 probability of the signs at the places ``at`` after the signs before them."""
        p = np.full(len(at), 1 / (self.letters + 1))
        for n, (keys, count, contexts, total, followers) in enumerate(self.orders, 1):
            if not len(keys):
                continue
            gram, context = grams[n][at], grams[n - 1][at - 1]
            i = np.minimum(np.searchsorted(keys, gram), len(keys) - 1)
            j = np.minimum(np.searchsorted(contexts, context), len(contexts) - 1)
            seen = np.where(keys[i] == gram, np.maximum(count[i] - DISCOUNT, 0), 0)
            p = np.where(contexts[j] == context, (seen + DISCOUNT * followers[j] * p) / total[j], p)
        return np.log2(p)


def cross_entropies(texts: list[str], models: list[CharacterModel]) -> tuple[np.ndarray, np.ndarray]:
    """Bits per sign of each text under each model (texts x models), and which texts have letters."""
    signs, first = _signs(texts)
    grams = _grams(signs)
    real = np.flatnonzero(signs != START)
    _, one, which = np.unique(grams[ORDER][real], return_index=True, return_inverse=True)
    owner = np.searchsorted(first, real, "right") - 1
    n = np.bincount(owner, minlength=len(texts))
    bits = [-np.bincount(owner, m.log2(grams, real[one])[which], len(texts)) / np.maximum(n, 1) for m in models]
    lettered = np.bincount(owner, signs[real] != SPACE, len(texts)) > 0
    return np.array(bits).reshape(len(models), len(texts)).T, lettered


def probabilities(bits: np.ndarray, scale: float) -> np.ndarray:
    """Cross-entropies (texts x languages) as probabilities of the languages."""
    raised = np.exp2(-scale * (bits - bits.min(axis=1, keepdims=True)))
    return raised / raised.sum(axis=1, keepdims=True)


def labelled_sample(docs: DataFrame) -> DataFrame:
    """Rows (lang, text, left_out) of a bounded number of labelled documents per language; ``docs`` has doc_id, text and lang.

    Every fifth one is left out of the fit, where a language has five.
    """
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("hash", "doc_id"))
    left_out = (F.col("rank") % 5 == 1) & (F.count("*").over(Window.partitionBy("lang")) >= 5)
    known = docs.where("text is not null and lang is not null").select("doc_id", "lang", "text", F.xxhash64("doc_id").alias("hash"))
    # About twice the documents needed pass, however many there are, and the lowest hashes of these are taken.
    share = known.groupBy("lang").agg((2 * SAMPLE_DOCS / F.count("*")).alias("share"))
    few = known.join(broadcast_if_small(stored(share, "language-shares")), "lang").where(F.col("hash") < (F.col("share") - 0.5) * 2.0**64)
    return few.withColumn("rank", rank).where(F.col("rank") <= SAMPLE_DOCS).select("lang", "text", left_out.alias("left_out"))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[str]]]:
    """The texts of each language in blocks of about ``BLOCK_CHARS``."""
    for batch in batches:
        held: dict[str, list[str]] = {}
        size = 0
        for lang, text in zip(batch.column("lang"), batch.column("text")):
            held.setdefault(lang.as_py(), []).append(text.as_py())
            size += len(held[lang.as_py()][-1])
            if size >= BLOCK_CHARS:
                yield from held.items()
                held, size = {}, 0
        yield from held.items()


def _runs_counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang, texts in _blocks(batches):
        runs, count = counted_runs(texts)
        halves = np.ascontiguousarray(runs).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(runs), pa.string()), *map(pa.array, halves.T.copy()), pa.array(count)], ["lang", "start", "end", "count"])


def _scale(left_out: DataFrame, names: list[str], models: list[CharacterModel]) -> float:
    """The scale under which the true languages of all pieces of the texts are most probable."""
    shared = left_out.sparkSession.sparkContext.broadcast(models)

    def losses(batches):
        for lang, texts in _blocks(batches):
            for text in texts if lang in names else []:
                # Short pieces, as long texts are all told apart and say nothing on the scale.
                bits, _ = cross_entropies([text[i : i + PIECE_CHARS] for i in range(0, len(text), PIECE_CHARS)], shared.value)
                loss = [-np.log(np.maximum(probabilities(bits, scale)[:, names.index(lang)], 1e-9)).sum() for scale in SCALES]
                yield pa.RecordBatch.from_arrays([pa.array(SCALES, pa.int64()), pa.array(loss, pa.float64())], ["scale", "loss"])

    best = left_out.mapInArrow(losses, "scale long, loss double").groupBy("scale").agg(F.sum("loss").alias("loss")).orderBy("loss", "scale").first()
    return float(best.scale) if best else 1.0


def fit(docs: DataFrame) -> tuple[list[str], list[CharacterModel], float]:
    """Languages, their models and the scale of probabilities, learned from ``docs`` (doc_id, text, lang)."""
    sample = stored(labelled_sample(docs), "labelled-texts")
    runs = sample.where("not left_out").mapInArrow(_runs_counted, "lang string, start long, end long, count long")
    counts = runs.groupBy("lang", "start", "end").agg(F.sum("count").alias("count")).toArrow()
    names = sorted(counts.column("lang").unique().to_pylist())
    models = []
    for name in names:
        own = counts.filter(pc.equal(counts.column("lang"), name))
        halves = np.stack([own.column(c).to_numpy() for c in ("start", "end")], axis=1)
        models.append(CharacterModel(halves.view(np.uint32), own.column("count").to_numpy()))
    return names, models, _scale(sample.where("left_out"), names, models) if names else 1.0


def predict(docs: DataFrame, fitted: tuple[list[str], list[CharacterModel], float]) -> DataFrame:
    """Rows (doc_id, lang_pred, score, rejected), one per row of ``docs`` (doc_id, text)."""
    shared = docs.sparkSession.sparkContext.broadcast(fitted)

    def judge(texts: list[str]) -> list[tuple[str, float]]:
        names, models, scale = shared.value
        if not names:
            return [(UNDETERMINED, 0.0)] * len(texts)
        bits, lettered = cross_entropies(texts, models)
        share = probabilities(bits, scale)
        best = share.argmax(axis=1)
        return [(names[b], float(row[b])) if ok else (UNDETERMINED, 0.0) for b, row, ok in zip(best, share, lettered)]

    def run(batches):
        for batch in batches:
            found, block, size = [], [], 0
            for text in batch.column("text"):
                block.append(text.as_py() or "")
                size += len(block[-1])
                if size >= BLOCK_CHARS:
                    found += judge(block)
                    block, size = [], 0
            found += judge(block) if block else []
            score = pa.array([p for _, p in found], pa.float64())
            columns = [batch.column("doc_id"), pa.array([x for x, _ in found], pa.string()), score]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score"])

    found = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, lang_pred string, score double")
    return found.withColumn("rejected", F.col("score") < REJECT_BELOW)


def predict_with_held_out(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, held_out, lang_pred, score, rejected); a quarter of the documents, by a hash of doc_id, is never learned from."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4 == 2
    found = predict(docs, fit(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")

"""The backoff model against a plain one that is checked to sum to one after each history."""

import math
import random
from collections import Counter, defaultdict
from zlib import crc32

import pytest

from vitalspark.llm import backoff

END, START = "</s>", "<s>"


def split(text):
    return [*(text or "").lower().split(), END]


def held(doc_id):
    return crc32(b"" if doc_id is None else str(doc_id).encode()) % 5 == 1


def plain_model(rows):
    """Probability of a word after a history, from counts in dictionaries."""
    words, pairs = Counter(), defaultdict(Counter)
    for doc_id, text, *_ in rows:
        if not held(doc_id):
            tokens = split(text)
            words.update(tokens)
            for h, w in zip([START, *tokens], tokens):
                pairs[h][w] += 1
    factor = lambda counts: backoff.discounts(Counter(counts))
    word_cut, pair_cut = factor(words.values()), factor(c for after in pairs.values() for c in after.values())
    total = sum(words.values())
    unseen = 1 - sum(c * word_cut.get(c, 1) for c in words.values()) / total
    own = lambda w: words[w] * word_cut.get(words[w], 1) / total if w in words else unseen

    def probability(h, w):
        after = pairs.get(h)
        if not after:
            return own(w)
        cut = {x: c * pair_cut.get(c, 1) for x, c in after.items()}
        n = sum(after.values())
        n += sum(cut.values()) > n - 1e-9
        return cut[w] / n if w in cut else (1 - sum(cut.values()) / n) / (1 - sum(map(own, after))) * own(w)

    for h in [*pairs, "never seen"]:
        assert sum(probability(h, w) for w in [*words, "never seen"]) == pytest.approx(1)
    return words, probability


@pytest.mark.parametrize("chunk_tokens", [backoff.CHUNK_TOKENS, 100])
def test_scores_equal_those_of_a_plain_model(spark, chunk_tokens):
    rng = random.Random(6)
    words = ["Ab", "cd", "ef", "gh", "ij", "kl", "mn"]
    after = {w: rng.sample(words, 2) for w in words}

    def text():
        own = [rng.choice(words)]
        while len(own) < 30:
            own.append(rng.choice(after[own[-1]] if rng.random() < 0.97 else words))
        return "  ".join(own) + rng.choice(["", " new%d" % rng.randrange(99)])

    rows = [(i, text(), "x") for i in range(200)] + [(900, None, "x"), (901, "", "x"), (None, "ab", "x"), (7, text(), "x")]
    rows.append(rows[3])
    got = backoff.score_documents(spark.createDataFrame(rows, "doc_id long, text string, h string"), chunk_tokens).collect()
    counts, probability = plain_model(rows)
    n, v = sum(counts.values()), len(counts)
    base = lambda t: sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in split(t))
    score = lambda t: sum(math.log10(probability(h, w)) for h, w in zip([START, *split(t)], split(t)))
    key = lambda r: (r[0] is None, r[0] or 0, r[-1])
    want = sorted(((i, held(i), len(split(t)), sum(w in counts for w in split(t)), n, base(t), score(t)) for i, t, _ in rows), key=key)
    for mine, its in zip(sorted(map(tuple, got), key=key), want, strict=True):
        assert mine[:5] == its[:5] and mine[5:] == pytest.approx(its[5:], rel=1e-5)
    assert sum(r.score for r in got if r.held_out) > 0.8 * sum(r.base_score for r in got if r.held_out)


def test_empty_table_gives_no_rows(spark):
    assert backoff.score_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0

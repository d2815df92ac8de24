"""Quality counts against a direct count in Python, and the verdicts."""

import random
import re
from collections import Counter

from vitalspark.llm import quality


def direct(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(covered),
    )


def test_counts_match_a_direct_count(spark):
    rng = random.Random(1)
    texts = [None, "", " ", "\n\n", "a", "a b", "a a a a", "a\n a\na\n \n", "x" * 100_000, "né | été\r\nné | été\r\n# $"]
    texts += ["".join(rng.choice(["a", "b", "é", " ", " ", "\n", "\t", "#"]) for _ in range(rng.randrange(400))) for _ in range(150)]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, n_words string")
    got = {r.doc_id: tuple(r)[1:6] for r in quality.quality_report(docs).collect()}
    assert got == {i: direct(t) for i, t in enumerate(texts)}


def test_colliding_hashes_fall_back_to_the_texts(spark, monkeypatch):
    monkeypatch.setattr(quality, "POSITION_BITS", 60)
    rng = random.Random(2)
    texts = [" ".join(rng.choice("abcd") for _ in range(n)) for n in range(3, 60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.n_repeat_words for r in quality.quality_report(docs).collect()}
    assert got == {i: direct(t)[4] for i, t in enumerate(texts)}


def test_verdicts_and_columns(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("bcdfglmnrst") + rng.choice("aeiou") for _ in range(rng.randint(1, 4)))
    prose = " ".join(rng.choice(["the", "of", "and", word(), word(), word()]) for _ in range(200))
    keywords = " ".join(word() + "x" for _ in range(200))
    table = " | ".join(rng.choice(["the", word(), word()]) for _ in range(200))
    rows = [(1, prose, "a"), (2, "too short", None), (3, keywords, "b"), (4, table, "c"), (5, "the same again " * 60, "d"), (1, prose, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    report = {r.doc_id: r for r in quality.quality_report(docs).collect()}
    assert {k: r.kept for k, r in report.items()} == {1: True, 2: False, 3: False, 4: False, 5: False}
    assert report[3].failed_rules == ["stop_words"] and "symbols" in report[4].failed_rules
    assert report[2].base_failed and report[5].base_failed and not report[3].base_failed
    good = quality.good_documents(docs)
    assert good.columns == docs.columns
    assert [tuple(r) for r in good.collect()] == [rows[0], rows[0]]
    assert quality.quality_report(docs.limit(0)).count() == 0

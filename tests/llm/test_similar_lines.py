"""Line removal against comparing every pair of lines."""

import random

from vitalspark.llm import similar_lines
from vitalspark.llm.similar_lines import line_report, without_repeated_lines


def similar(a, b):
    return len(a & b) >= 0.8 * len(a | b)


def test_lines_are_removed_exactly_if_an_earlier_one_is_similar(spark):
    rng = random.Random(4)
    words = [a + b + "x" * rng.randrange(4) for a in "bcdfghjk" for b in "aeiou"]
    lines = [[rng.choice(words) for _ in range(rng.choice([1, 3, 4, 5, 9, 14, 30]))] for _ in range(25)]
    texts = []
    for _ in range(60):
        own = []
        for _ in range(rng.randrange(1, 6)):
            line = list(rng.choice(lines))
            for _ in range(rng.choice([0, 0, 1, 2, 4])):
                line[rng.randrange(len(line))] = rng.choice(words)
            own.append("  ".join(line))
        texts.append("\n".join(own))
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(90, None, "x"), (91, "", "x"), (92, "\n\n", "x"), (None, texts[0], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, line string")
    got = {r.doc_id: r for r in line_report(docs).collect()}
    assert len(got) == len(rows) and got[90].n_lines == 0 and got[92].n_removed == 0
    order = sorted(rows, key=lambda r: -1 if r[0] is None else r[0])
    every = [(i, k, set(line.split())) for i, t, _ in order if t for k, line in enumerate(t.split("\n")) if line.split()]
    gone = lambda i, k: k in got[i].removed
    assert sum(r.n_removed for r in got.values()) == sum(gone(i, k) for i, k, _ in every) > 40
    for n, (i, k, own) in enumerate(every):
        assert gone(i, k) == any(similar(own, other) for _, _, other in every[:n])
    cut = without_repeated_lines(docs)
    assert cut.columns == docs.columns
    left = {r.doc_id: r.text for r in cut.collect()}
    for i, t, _ in rows:
        kept = [line for k, line in enumerate(t.split("\n")) if not gone(i, k)] if t is not None else None
        assert left.get(i) == ("\n".join(kept) if kept else None)
    assert line_report(docs.limit(0)).count() == 0


def test_short_lines_are_removed_too(spark):
    docs = spark.createDataFrame([(1, "home\nred green blue tall\none two three"), (2, "home\n\nred green blue tall tree\none two four\nthree two one\n")], "doc_id long, text string")
    assert {r.doc_id: r.removed for r in line_report(docs).collect()} == {1: [], 2: [0, 2, 4]}


def test_a_removed_line_still_counts_as_an_earlier_match(spark):
    first = "evergreen mountains whispering a b c d e f g".split()
    second = [*first[:-1], "h"]
    third = [*second[:-2], "i", "h"]
    assert similar(set(first), set(second)) and similar(set(second), set(third)) and not similar(set(first), set(third))
    docs = spark.createDataFrame([(i, " ".join(line)) for i, line in enumerate((first, second, third))], "doc_id long, text string")
    assert {r.doc_id: r.removed for r in line_report(docs).collect()} == {0: [], 1: [0], 2: [0]}


def test_long_lines_that_only_share_rare_words_are_told_apart_without_their_texts(spark, monkeypatch):
    rng = random.Random(7)
    words = [f"w{i}" for i in range(3000)]
    lines = [["rare", *rng.sample(words, 150)] for _ in range(40)]
    copies = [[*line[:-1], f"new{i}"] for i, line in enumerate(lines[:5]) for _ in range(4)]
    docs = spark.createDataFrame([(i, " ".join([*line, f"own{i}"])) for i, line in enumerate(lines + copies)], "doc_id long, text string")
    compared, alike = [], similar_lines._alike

    def counted(pairs, of, shared, similarity, *needed):
        if "words" in needed:
            compared.append(pairs.count())
        return alike(pairs, of, shared, similarity, *needed)

    monkeypatch.setattr(similar_lines, "_alike", counted)
    removed = {r.doc_id for r in line_report(docs).collect() if r.n_removed}
    assert removed == set(range(40, 60))
    assert sum(compared) <= len(copies)


def test_few_long_lines_with_a_common_rare_word_are_looked_up(spark, monkeypatch):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(3000)]
    lines = [["rare", *rng.sample(words, 150)] for _ in range(60)]
    lines.append([*lines[0][:-1], "new"])
    docs = spark.createDataFrame([(i, " ".join([*line, f"own{i}"])) for i, line in enumerate(lines)], "doc_id long, text string")
    looked_up, stored = [], similar_lines.stored

    def counted(df, name):
        table = stored(df, name)
        if name == "line-pairs":
            looked_up.append(table.count())
        return table

    monkeypatch.setattr(similar_lines, "stored", counted)
    assert [r.doc_id for r in line_report(docs).collect() if r.n_removed] == [60]
    assert 1 <= sum(looked_up) <= 20

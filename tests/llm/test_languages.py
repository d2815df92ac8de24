"""Language prediction on documents that the models never saw."""

import random
from zlib import crc32

import numpy as np

from vitalspark.llm import languages

SYLLABLES = {"aa": "the and ing er th wh st ou", "bb": "le é eau qui ent ai oi ch", "cc": "der sch ei ung ü ge mit ß"}


def test_probabilities_of_all_next_signs_sum_to_one():
    model = languages.CharacterModel(*languages.counted_runs(["abab abba baab", "bab"]))
    for before in ("", "a", "ab", "zz"):
        signs = [languages._signs([before + c])[0] for c in "ab q"]
        ends = [np.exp2(model.log2(languages._grams(s), np.array([len(s) - 1])))[0] for s in (signs[0], signs[1], languages._signs([before + "q"])[0])]
        space = [] if not before else [np.exp2(model.log2(languages._grams(languages._signs([before + " "])[0]), np.array([len(before) + 3])))[0]]
        assert sum(ends + space) <= 1 + 1e-6 and (not before or abs(sum(ends + space) - 1) < 1e-6)


def test_held_out_accuracy_and_texts_without_letters(spark):
    rng = random.Random(2)
    rows = []
    for i in range(400):
        lang = rng.choice(list(SYLLABLES))
        word = lambda: "".join(rng.choice(SYLLABLES[lang].split()) for _ in range(rng.randrange(1, 4)))
        rows.append((i, " ".join(word() for _ in range(rng.randrange(8, 60))), lang))
    rows += [(500, None, "aa"), (501, " 12 !", "aa"), (None, rows[0][1], None), (0, rows[0][1], rows[0][2])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "1 as score")
    got = languages.predict_with_held_out(docs).collect()
    assert len(got) == len(rows)
    truth = {i: lang for i, _, lang in rows[:400]}
    held = [r for r in got if r.held_out and r.doc_id in truth]
    assert len(held) > 60 and all(r.held_out == (crc32(str(r.doc_id).encode()) % 4 == 2) for r in got if r.doc_id is not None)
    assert sum(r.lang_pred == truth[r.doc_id] for r in held) >= 0.98 * len(held)
    assert all(0 <= r.score <= 1 for r in got) and {r.lang_pred for r in got if r.doc_id in (500, 501)} == {"und"}
    assert {r.lang_pred for r in languages.predict_with_held_out(docs.withColumn("lang", docs.lang.substr(9, 1)).where("false")).collect()} == set()


def test_whole_texts_are_learned_not_only_their_openings(spark):
    rng = random.Random(3)
    text = lambda lang: " ".join("".join(rng.choice(SYLLABLES[lang].split()) for _ in range(2)) for _ in range(80))
    opening = "all rights reserved " * 250
    docs = spark.createDataFrame([(i, opening + text(lang), lang) for i, lang in enumerate(list(SYLLABLES) * 10)], "doc_id long, text string, lang string")
    truth = dict(enumerate(list(SYLLABLES) * 5))
    got = languages.predict(spark.createDataFrame([(i, text(lang)) for i, lang in truth.items()], "doc_id long, text string"), languages.fit(docs)).collect()
    assert {r.doc_id: r.lang_pred for r in got} == truth

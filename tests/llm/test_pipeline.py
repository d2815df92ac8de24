"""The whole pipeline on documents made up for the test."""

import random

import corpus_pipeline


def test_stages_take_effect_and_keep_clean_documents(spark, tmp_path):
    rng = random.Random(1)
    words = [a + b for a in ("ran", "tol", "mer", "sil", "gor", "pen") for b in ("da", "ko", "ri", "mu", "esta", "ion")]
    text = lambda n: " ".join(rng.choice(words + ["the", "of", "and"]) for _ in range(n))
    clean = {i: "\n".join(text(40) for _ in range(3)) for i in range(8)}
    item, line = text(30), text(20)
    rows = dict(clean)
    rows |= {20: clean[0] + " more", 21: clean[1] + "\n" + line, 22: text(90) + "\n" + line, 23: text(60) + " " + item + " " + text(60), 24: "too short", 25: None}
    del rows[1]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows.items()], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = {r.doc_id: r.text for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(got) == {0, 2, 3, 4, 5, 6, 7, 21, 22}
    assert all(got[i] == t for i, t in clean.items() if i in got) and line in got[21] and line not in got[22]

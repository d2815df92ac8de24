"""Spans of personal data; every address, number and text here is made up for the test."""

import hashlib

from vitalspark.llm.personal_data import find_personal_data, known_spans

TEXT = "é a.b@mail.example.org, 10.0.0.256 1.2.3.4.5 call +1 (555) 010-9999 or 4111 1111 1111 1111 and 4111111111111112"


def test_known_forms():
    found = [(k, TEXT[a:b]) for k, a, b in known_spans(TEXT)]
    assert found == [("email", "a.b@mail.example.org"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]


def test_learned_patterns_add_spans_and_keep_known_ones(spark):
    rows = [(i, f"some words here, reach me: user{i}@mail.example.org today", "x") for i in range(12)]
    rows += [(20, "other words here, reach me: someone99(at)example today", "x"), (21, "chapter 12 of version 3.", "x"), (22, None, "x"), (22, "", "x"), (None, TEXT, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, mentions string")
    got = {(r.doc_id, r.n_ip): r for r in find_personal_data(docs).collect()}
    start = rows[12][1].index("someone99")
    assert got[20, 0].spans == f"email:{start}:{start + 20}" and got[20, 0].n_email == 0 and got[20, 0].n_discovered == 1
    assert got[21, 0].spans == "" and got[22, 0].spans == ""
    spans = ",".join(f"{k}:{a}:{b}" for k, a, b in known_spans(TEXT))
    own = got[None, 1]
    assert own.spans == spans and own.base_sha256 == hashlib.sha256(spans.encode()).hexdigest()
    assert (own.n_email, own.n_ip, own.n_card, own.n_phone) == (1, 1, 1, 1)
    assert find_personal_data(docs).count() == len(rows) and find_personal_data(docs.limit(0)).count() == 0

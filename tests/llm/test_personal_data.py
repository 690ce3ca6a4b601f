"""Identifiers found by context. All names, addresses and numbers are made up for the test."""

from __future__ import annotations

from signalframe.llm.personal_data import find_personal_data, redact


def test_identifiers_found_by_context_are_whole(spark):
    names = [a + b for a in ("anna", "bert", "cleo", "dora", "emil", "fritz") for b in ("berg", "feld", "hain", "tal", "see", "dorf", "stein", "bach", "au", "furt")]
    rows = [(i, f"please contact {name}@example.com today") for i, name in enumerate(names)]
    odd = ["4111 1111 1111 1112", "(555) 010-0199", "anna_berg"]
    rows += [(100 + i, f"please contact {value} today") for i, value in enumerate(odd)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: [(x.first, x.last) for x in r.other] for r in find_personal_data(docs).collect() if r.other}
    assert found == {100 + i: [(15, 15 + len(value))] for i, value in enumerate(odd)}
    assert {r.text for r in redact(docs).collect() if r.doc_id >= 100} == {"please contact <other> today"}


def test_texts_with_very_many_spans(spark):
    times, long_word = 20_000, "x" * 200
    docs = spark.createDataFrame([(1, "é a@b.de " * times), (2, ""), (3, None), (4, f"{long_word} a@b.de")], "doc_id long, text string")
    found = {row.doc_id: row for row in redact(docs).collect()}
    assert found[1].text == "é <email> " * times and found[2].text == "" and found[3].text is None
    spans = {row.doc_id: row.base for row in find_personal_data(docs).collect()}
    assert [(x.first, x.last) for x in spans[1]] == [(9 * k + 2, 9 * k + 8) for k in range(times)]

"""Random strings without a known format. All texts and secrets are made up for the test."""

from __future__ import annotations

import string

import numpy as np

from signalframe.llm.queries import report_secrets
from signalframe.llm.secrets import find_secrets


def test_random_strings_stand_out_from_words_and_identifiers(spark):
    rng = np.random.default_rng(2)
    words = "the reader understands internationalisation and gets every user name from other long entries in this table by id 2024 1998 375 60".split()
    rows = [(i, " ".join(rng.choice(words, 300))) for i in range(60)]
    keys = ["".join(rng.choice(list(string.ascii_letters + digits), n)) for n in (14, 24, 40) for digits in ("", string.digits)]
    rows += [(100 + i, f"the entry {key} in this table") for i, key in enumerate(keys)] + [(200, "getUserNameFromTable understandsinternationalisation")]
    found = {r.doc_id: [(x.first, x.last) for x in r.random] for r in find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i: spans for i, spans in found.items() if spans} == {100 + i: [(10, 10 + len(key))] for i, key in enumerate(keys)}


def test_all_spans_are_in_order_of_position(spark, scratch_dir):
    plain = [(i, "the reader understands every long entry in this table and gets names of others " * 20) for i in range(40)]
    text = "the entry qZx7vKp2WmR9tLc4 comes before 0123456789abcdef0"
    spark.createDataFrame([*plain, (99, text)], "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    assert [row.spans for row in report_secrets(spark, scratch_dir).collect() if row.doc_id == 99] == ["random:10:26,hex:40:57"]

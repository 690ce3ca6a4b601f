"""Packed sequences against the tokenizer and the least possible number. All texts are made up for the test."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from signalframe.llm.sequence_packing import pack_documents, plan_sequences

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("seed", range(20))
def test_a_plan_places_every_document_once_without_gaps(seed):
    draw = np.random.default_rng(seed)
    counts = np.bincount(draw.integers(1, 41, 300), minlength=41) * draw.integers(0, 2, 41) * (1 + 500 * (seed % 2))
    plan, taken = plan_sequences(counts, 40), defaultdict(list)
    lengths = np.repeat(np.arange(41), counts)
    for number, length in enumerate(lengths):
        entry = np.searchsorted(plan["start"], number, side="right") - 1
        copy, slot = divmod(number - plan["start"][entry], plan["each"][entry])
        taken[plan["sequence"][entry] + copy].append((plan["offset"][entry] + slot * length, length))
    for places in taken.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 40
    assert len(taken) <= -(-lengths.sum() * 11 // 9 // 40) + 1


def test_two_documents_replace_one_where_they_fill_the_gap():
    counts = np.zeros(11, int)
    counts[[6, 3, 2]] = 1, 1, 2
    assert len(set(plan_sequences(counts, 10)["sequence"])) == 2
    plan = plan_sequences(counts, 10)
    full = [sum(plan["length"][plan["sequence"] == s] * plan["each"][plan["sequence"] == s]) for s in (0, 1)]
    assert full == [10, 3]


def test_pieces_hold_the_tokens_of_the_whole_text(spark):
    texts = [None, "", "one", "one", "Don't SHOUT: it's 42° — naïve é ÅNGSTRÖM ΣΑΣ İ x y\x0bz\x1cq <|endoftext|> 学校 \U0001f600", "word " * 900, "x" * 20_000, "tail"]
    docs = spark.createDataFrame([(i if i != 7 else None, text, "clash") for i, text in enumerate(texts)], "doc_id long, text string, ids string")
    tokenizer, pieces, sequences = Tokenizer.from_file(MODEL), defaultdict(list), defaultdict(list)
    tokenizer.encode_special_tokens = True
    for row in pack_documents(docs, MODEL, capacity=128).collect():
        pieces[row.doc_id].append((row.piece, row.start, np.frombuffer(row.ids, "<u4").tolist()))
        sequences[row.sequence_id].append((row.offset, row.length))
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        expected = [(at // 128, at, ids[at : at + 128]) for at in range(0, len(ids), 128)]
        assert sorted(pieces[i if i != 7 else None]) == expected
    for places in sequences.values():
        places.sort()
        assert places[0][0] == 0 and sum(places[-1]) <= 128
        assert all(sum(one) == two[0] for one, two in zip(places, places[1:]))
    assert pack_documents(docs.limit(0), MODEL).count() == 0

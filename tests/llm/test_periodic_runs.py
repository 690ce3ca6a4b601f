"""Runs and Lyndon words against their definitions. All texts are made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pytest

from signalframe.llm.periodic_runs import find_repeats, find_runs, lyndon_lengths
from signalframe.llm.queries import digest_runs


def plain_runs(words: list, repeats: int, shortest: int) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(repeats * period, shortest):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted((*place, period) for place, period in found.items())


def texts() -> list[list[int]]:
    draw = random.Random(3)
    drawn = [[draw.randrange(draw.randint(1, 4)) for _ in range(draw.randint(0, 30))] for _ in range(500)]
    return drawn + [(words[:3] * 20)[: len(words)] for words in drawn]


def test_lyndon_lengths_equal_their_definition():
    for words in texts()[::3]:
        ranks = np.unique(words, return_inverse=True)[1].tolist() if words else []
        longest = [
            max(end - i for end in range(i + 1, len(ranks) + 1) if all(ranks[i:end] < ranks[k:end] for k in range(i + 1, end)))
            for i in range(len(ranks))
        ]
        assert lyndon_lengths(ranks) == longest


@pytest.mark.parametrize(("repeats", "shortest"), [(2, 2), (4, 6)])
def test_runs_equal_a_search_of_every_period(repeats, shortest):
    for words in texts():
        assert find_runs(np.array(words, np.int64), repeats, shortest) == plain_runs(words, repeats, shortest)


def test_texts_lose_repeats_after_the_first_period(spark):
    rows = [(i, " ".join(map("w{}".format, words)), 1) for i, words in enumerate(texts()[::5])]
    rows += [(None, None, 1), (-1, "", 1), (-2, "la " * 50_000 + "end", 1), (-3, "x" * 300_000, 1), (1007, "same\n\tla la la la la la", 1), (1007, "same\n\tla la la la la la", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    found = find_repeats(docs).collect()
    assert len(found) == len(rows)
    by_id = {row.doc_id: row for row in found}
    for i, text, _ in rows:
        words = (text or "").split()
        runs = plain_runs(words, 4, 6) if len(words) < 1000 else [(0, 50_000, 1)]
        dropped = {at for start, length, period in runs for at in range(start + period, start + length)}
        assert [tuple(run) for run in by_id[i].runs] == runs
        assert by_id[i].collapsed == " ".join(word for at, word in enumerate(words) if at not in dropped)
    assert find_repeats(docs.limit(0)).count() == 0


def test_the_longest_run_is_the_first_of_equal_ones(spark):
    docs = spark.createDataFrame([(1, "a a a a a a b c c c c c c"), (2, "nothing here")], "doc_id long, text string")
    rows = {row.doc_id: row for row in digest_runs(find_repeats(docs)).collect()}
    assert (rows[1].n_runs, rows[1].start, rows[1].length, rows[1].period, rows[1].exponent_milli) == (2, 0, 6, 1, 6000)
    assert (rows[2].n_runs, rows[2].start, rows[2].length, rows[2].period, rows[2].exponent_milli) == (0, None, None, None, None)

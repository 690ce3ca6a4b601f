"""Find stretches of a text that repeat the same words with a fixed period.

A run is a stretch of words that repeats with its smallest period and can't be extended.
Every run holds a Lyndon word as long as its period, which is the longest one that
starts at its place under some order of the words or under the reverse order. The first phase
of Baier's suffix sorter groups positions by just these words. Each is then extended to
both sides for as long as words one period apart are equal.

Only stretches that can hold a long enough run are sorted: in a run of several
periods, every word has a copy at a distance of one period.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from signalframe.llm.word_tokens import blocks

#: Bytes of text that a task works on at a time, unless one text is longer.
BLOCK_BYTES = 2_000_000


def lyndon_lengths(words: list[int]) -> list[int]:
    """Length of the longest Lyndon word that starts at each position, by Baier's grouping.

    Positions are first grouped by their word, and groups are taken from the highest to the
    lowest. Each member of a group prolongs the Lyndon word of the nearest position
    before it that is in a lower group. Positions prolonged equally often leave their
    group for a new one right above it. ``words`` are numbers from 0.
    """
    members: list[list[int]] = [[] for _ in range(max(words, default=-1) + 1)]
    for i, word in enumerate(words):
        members[word].append(i)
    count = len(members)
    group, length = words[:], [1] * count
    below, above = list(range(-1, count - 1)), list(range(1, count + 1))
    # The nearest earlier position in a lower group, once a position's own group was taken.
    before: list[int | None] = [None] * len(words)
    result, current = [0] * len(words), count - 1
    while current >= 0:
        here, size = sorted(i for i in members[current] if group[i] == current), length[current]
        taken, hits = set(here), {}
        for i in here:
            at = i - 1
            while at >= 0 and (at in taken or before[at] is not None):
                at = before[at]
            before[i], result[i] = at, size
            if at >= 0:
                hits[at] = hits.get(at, 0) + 1
        moved: dict[tuple[int, int], int] = {}
        for at, times in sorted(hits.items(), key=lambda hit: -hit[1]):
            old = group[at]
            new = moved.get((times, old))
            if new is None:
                new = moved[times, old] = len(members)
                members.append([])
                length.append(length[old] + times * size)
                below.append(old)
                above.append(above[old])
                below[above[old]] = above[old] = new
            group[at] = new
            members[new].append(at)
        current = below[current]
    return result


def common_length(words: np.ndarray, a: int, b: int) -> int:
    """How many words from ``a`` and from ``b`` on are equal."""
    size, same, step = len(words) - max(a, b), 0, 32
    while same < size:
        step = min(step, size - same)
        differs = words[a + same : a + same + step] != words[b + same : b + same + step]
        at = int(differs.argmax())
        if differs[at]:
            return same + at
        same, step = same + step, 4 * step
    return same


def find_runs(words: np.ndarray, repeats: int = 2, shortest: int = 2) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs of ``repeats`` periods (2 at least) and ``shortest`` words or more."""
    values, ranks = np.unique(words, return_inverse=True)
    position, roots = np.arange(len(words)), []
    for order in (ranks, len(values) - 1 - ranks):
        period = np.array(lyndon_lengths(order.tolist()), np.int64)
        inside = np.flatnonzero(position + period < len(words))
        again = inside[words[inside] == words[inside + period[inside]]]
        roots.append(np.stack([again, period[again]], 1))
    found, reached, backwards = [], {}, words[::-1]
    for root, period in np.unique(np.concatenate(roots), axis=0).tolist():
        if root + period < reached.get(period, 0):
            continue
        start = root - common_length(backwards, len(words) - root, len(words) - root - period)
        end = reached[period] = root + period + common_length(words, root, root + period)
        if end - start >= max(repeats * period, shortest):
            found.append((start, end - start, period))
    return sorted(found)


def _stretches(codes: np.ndarray, text: np.ndarray, repeats: int, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches that can hold runs. ``text`` numbers the text of each word."""
    order = np.lexsort((codes, text))
    gap = np.where((np.diff(codes[order]) == 0) & (np.diff(text[order]) == 0), np.diff(order), len(codes) + 1)
    near = np.empty(len(codes), np.int64)
    near[order] = np.minimum(np.r_[gap, len(codes) + 1], np.r_[len(codes) + 1, gap])
    kept = np.arange(len(codes))
    while True:
        new = np.r_[True, (np.diff(kept) > 1) | (np.diff(text[kept]) != 0)][: len(kept)]
        starts = np.flatnonzero(new)
        sizes = np.diff(np.r_[starts, len(kept)])
        room = np.repeat(sizes, sizes)
        fits = (near[kept] * repeats <= room) & (room >= shortest)
        if fits.all():
            return kept[starts], kept[starts] + sizes
        kept = kept[fits]


def find_repeats(
    docs: DataFrame, repeats: int = 4, shortest: int = 6, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Runs of words in every text, and the texts with one period left of each run.

    Words end at ASCII white space and are numbered from 0. A run has ``repeats`` periods and ``shortest`` words at
    least. Returns one row per input row: the id, ``runs`` (structs of ``start``, ``length``
    and ``period`` in this order) and ``collapsed``, the words that no run holds after its
    first period, joined by single spaces. Null and empty texts have no runs and an empty ``collapsed``.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def search(ids: pa.Array, texts: list[str]) -> pa.RecordBatch:
        split = [text.encode().split() for text in texts]
        number = {word: code for code, word in enumerate(set(chain.from_iterable(split)))}
        codes = np.fromiter(map(number.__getitem__, chain.from_iterable(split)), np.int64)
        sizes = np.array([len(words) for words in split])
        first, text = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(split)), sizes)
        runs: dict[int, list[tuple[int, int, int]]] = {}
        for start, end in zip(*_stretches(codes, text, repeats, shortest), strict=True):
            shift = int(start - first[text[start]])
            found = [(shift + at, length, period) for at, length, period in find_runs(codes[start:end], repeats, shortest)]
            runs.setdefault(int(text[start]), []).extend(found)
        for row, found in runs.items():
            left = np.ones(sizes[row], bool)
            for start, length, period in found:
                left[start + period : start + length] = False
            split[row] = [split[row][i] for i in np.flatnonzero(left)]
        held = [[dict(zip(("start", "length", "period"), x)) for x in runs.get(row, ())] for row in range(len(split))]
        collapsed = [b" ".join(words).decode() for words in split]
        return pa.RecordBatch.from_pydict({id_col: ids, "runs": pa.array(held, pa.list_(run)), "collapsed": collapsed})

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "text", BLOCK_BYTES):
                yield search(part["id"], part["text"].to_pylist())

    key = T.StructField(id_col, rows.schema["id"].dataType)
    fields = T.StructType.fromDDL("runs array<struct<start: long, length: long, period: long>>, collapsed string")
    return rows.mapInArrow(work, T.StructType([key, *fields]))

"""Pack tokenised documents into training sequences of a fixed length.

What fits together depends on lengths alone, and there are no more different lengths
than tokens in a sequence. The plan is therefore made from a count per length, whatever
the size of the corpus, and each document then looks up its own place.

A sequence is filled greedily, the longest documents first (best fit). Its smallest
document is then exchanged for two others that fill its gap more tightly, if there are
any (best two fit). The same filling is repeated for as long as documents of its lengths last.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from signalframe.llm.shingle_join import saved
from signalframe.llm.word_tokens import blocks, word_tokenizer


def _fill(counts: np.ndarray, room: int) -> dict[int, int]:
    """How many documents of which length go into the next sequence."""
    lengths = np.arange(len(counts))
    below = np.maximum.accumulate(np.where(counts > 0, lengths, 0))
    chosen, length = {}, int(below[room])
    while length:
        chosen[length] = min(int(counts[length]), room // length)
        room -= length * chosen[length]
        length = int(below[min(room, length - 1)])
    smallest = min(chosen)
    if not room:
        return chosen
    left = counts.copy()
    left[list(chosen)] -= list(chosen.values())
    below = np.maximum.accumulate(np.where(left > 0, lengths, 0))
    gap = room + smallest
    first = np.flatnonzero(left[: gap + 1] > 0)
    second = below[np.minimum(gap - first, first)]
    second = np.where((second == first) & (left[first] < 2), below[np.maximum(first - 1, 0)], second)
    pairs = np.where(second > 0, first + second, 0)
    if pairs.max(initial=0) > smallest:
        best = pairs.argmax()
        chosen[smallest] -= 1
        for length in (int(first[best]), int(second[best])):
            chosen[length] = chosen.get(length, 0) + 1
    return {length: n for length, n in chosen.items() if n}


def plan_sequences(counts: np.ndarray, capacity: int) -> dict[str, np.ndarray]:
    """Places for ``counts[n]`` documents of each length n, up to ``capacity``.

    Documents are numbered in order of their length. Each entry holds for the documents
    from ``start`` on: ``each`` of them go into one sequence, from ``offset`` on, and the
    first of these sequences is number ``sequence``.
    """
    counts = counts.astype(np.int64)
    starts, entries, sequence = np.cumsum(counts) - counts, [], 0
    while counts.any():
        chosen = _fill(counts, capacity)
        repeats, offset = min(int(counts[length]) // n for length, n in chosen.items()), 0
        for length, n in chosen.items():
            entries.append((int(starts[length]), length, n, sequence, offset))
            starts[length] += n * repeats
            counts[length] -= n * repeats
            offset += n * length
        sequence += repeats
    table = np.array(sorted(entries), np.int64).reshape(-1, 5)
    return dict(zip(("start", "length", "each", "sequence", "offset"), table.T, strict=True))


def pack_documents(
    docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Place all documents in as few sequences of at most ``capacity`` tokens as the plan can.

    A document is its token ids and then ``end_id``. One that is longer than a sequence is
    cut into full pieces and a rest; others stay whole. ``tokenizer`` is the path of a
    tokenizer file that suits ``word_tokens``. Returns one row per piece: the id, ``piece`` (from 0), ``start`` (tokens of the document
    before it), ``length``, ``ids`` (little-endian unsigned 32-bit integers), ``sequence_id``
    and ``offset`` (place in the sequence; pieces follow each other without gaps).

    Null and empty texts consist of ``end_id`` alone. Rows with repeated or null ids are
    separate documents.
    """
    spark = docs.sparkSession
    shipped = spark.sparkContext.broadcast(Path(tokenizer).read_bytes())
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pieces with their number ``nth`` among those of the same length in the same task."""
        words = word_tokenizer(shipped.value)
        seen, task = np.zeros(capacity + 1, np.int64), TaskContext.get().partitionId()
        for batch in batches:
            for part in blocks(batch, "text"):
                ids, sizes = words.encode(part["text"])
                ids = np.insert(ids, np.cumsum(sizes), end_id)
                sizes = sizes + 1
                pieces = -(-sizes // capacity)
                row = np.repeat(np.arange(len(part)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                length = np.minimum(sizes[row] - piece * capacity, capacity)
                nth = seen[length] + pd.Series(length).groupby(length).cumcount().to_numpy()
                seen += np.bincount(length, minlength=capacity + 1)
                # Pieces follow each other in the array of all ids.
                ends = pa.py_buffer(np.r_[0, 4 * np.cumsum(length)].astype(np.int32))
                yield pa.RecordBatch.from_pydict(
                    {
                        id_col: part["id"].take(pa.array(row)), "piece": pa.array(piece, pa.int32()), "start": piece * capacity, "length": length,
                        "ids": pa.Array.from_buffers(pa.binary(), len(row), [None, ends, pa.py_buffer(ids)]),
                        "task": pa.array(np.full(len(row), task), pa.int32()), "nth": nth,
                    }
                )

    schema = [T.StructField(id_col, rows.schema["id"].dataType), *T.StructType.fromDDL("piece int, start long, length long, ids binary, task int, nth long")]
    pieces = saved(rows.mapInArrow(cut, T.StructType(schema)), "pieces")
    in_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in in_task.groupBy("length").agg(F.sum("n")).collect():
        counts[length] = n
    plan = spark.sparkContext.broadcast(plan_sequences(counts, capacity) | {"first": np.cumsum(counts) - counts})

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        table = plan.value
        at = table["first"][length.to_numpy()] + number.to_numpy()
        entry = np.searchsorted(table["start"], at, side="right") - 1
        copy, slot = np.divmod(at - table["start"][entry], table["each"][entry])
        return pd.DataFrame({"sequence_id": table["sequence"][entry] + copy, "offset": table["offset"][entry] + slot * length.to_numpy()})

    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    earlier = in_task.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    # Its size is known once it is saved, so that a small one is sent to the tasks without a shuffle of the pieces.
    placed = pieces.join(saved(earlier, "earlier"), ["length", "task"]).withColumn("place", place("length", F.col("earlier") + F.col("nth")))
    return placed.select(id_col, "piece", "start", "length", "ids", "place.sequence_id", "place.offset")

"""Mine hard negatives: rows of another label that are almost as near as a positive.

Anchors and candidates are packed into tiles, which meet once each in a grid of
tasks. A Strassen product of integer matrices gives the scores of a pair of tiles. A
first pass keeps a heap of each anchor's best rows of the same label, its positives.
A second pass keeps a heap for each positive, of the best rows of other labels in a
window below the positive's score. The heaps of all tiles are merged per anchor.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalframe.llm.shingle_join import saved

ANCHOR_TILE = 512
VECTOR_TILE = 4096
SCALE = 256.0
#: Matrices with no side longer than this are multiplied directly.
LEAF = 32
LONG = np.iinfo(np.int64)
NONE = LONG.min


def _leaf(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A product of small matrices; floating point is used where it is exact."""
    if left.dtype == object or not left.size or not right.size:
        return left @ right
    if float(np.abs(left).max()) * float(np.abs(right).max()) * left.shape[1] < 2**53:
        return (left.astype(float) @ right.astype(float)).astype(np.int64)
    return left @ right


def strassen(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The product of two integer matrices with seven products of their quarters.

    Odd sides are padded with zeros. Sums are integers throughout, so the result is exact.
    """
    rows, inner, columns = *left.shape, right.shape[1]
    if min(rows, inner, columns) <= LEAF:
        return _leaf(left, right)
    left = np.pad(left, ((0, rows % 2), (0, inner % 2)))
    right = np.pad(right, ((0, inner % 2), (0, columns % 2)))
    (a, b), (c, d) = (np.hsplit(half, 2) for half in np.vsplit(left, 2))
    (e, f), (g, h) = (np.hsplit(half, 2) for half in np.vsplit(right, 2))
    p1, p2, p3 = strassen(a + d, e + h), strassen(c + d, e), strassen(a, f - h)
    p4, p5 = strassen(d, g - e), strassen(a + b, h)
    p6, p7 = strassen(c - a, e + f), strassen(b - d, g + h)
    whole = np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])
    return whole[:rows, :columns]


def scores(anchors: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products of all rows; whole numbers in, longs out, held at the ends of their range."""
    width = min(anchors.shape[1], vectors.shape[1])
    anchors, vectors = anchors[:, :width], vectors[:, :width]
    with np.errstate(over="ignore"):
        bound = np.abs(anchors).max(initial=0) * np.abs(vectors).max(initial=0) * max(width, 1)
    if bound < 2**62:
        return strassen(anchors.astype(np.int64), vectors.astype(np.int64).T)
    whole = np.frompyfunc(int, 1, 1)
    return np.clip(strassen(whole(anchors), whole(vectors).T), LONG.min + 1, LONG.max).astype(np.int64)


def heap(found: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, columns and values of each row's k largest entries, ties to the smaller column.

    Entries equal to ``NONE`` don't count. ``found`` is used up.
    """
    picked, every = [], np.arange(len(found))
    for _ in range(min(k, found.shape[1])):
        column = found.argmax(1)
        value = found[every, column]
        kept = value != NONE
        picked.append((every[kept], column[kept], value[kept]))
        found[every, column] = NONE
    return tuple(np.concatenate(part) for part in zip(*picked)) if picked else (np.empty(0, np.int64),) * 3


def _pack(rows: DataFrame, size: int) -> DataFrame:
    """Tiles of ``size`` rows (id, label, vector, positives) as binary columns, ids ascending."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.take(pa.array(np.argsort(batch["id"].to_numpy(), kind="stable")))
            for start in range(0, len(batch), size):
                part = batch.slice(start, size)
                values = part["vector"].flatten().to_numpy(zero_copy_only=False)
                lengths = part["vector"].value_lengths().to_numpy(zero_copy_only=False)
                matrix = np.zeros((len(part), lengths.max(initial=0)))
                matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = np.floor(SCALE * values)
                best = part["positives"].flatten()
                yield pa.RecordBatch.from_pydict(
                    {
                        "ids": [part["id"].to_numpy().tobytes()], "labels": [part["label"].to_numpy().tobytes()],
                        "matrix": [matrix.tobytes()], "held": [part["positives"].value_lengths().to_numpy().astype(np.int64).tobytes()],
                        "best_ids": [best.field("id").to_numpy().tobytes()], "best_scores": [best.field("score").to_numpy().tobytes()],
                    }
                )

    schema = "ids binary, labels binary, matrix binary, held binary, best_ids binary, best_scores binary"
    return rows.select("id", "label", "vector", "positives").mapInArrow(pack, schema)


def _meet(anchors: DataFrame, tiles: DataFrame, search, schema: str) -> DataFrame:
    """Apply ``search`` to every pair of an anchor tile and a candidate tile.

    The pairs are dealt over a grid. Its sides are chosen so that copies of anchors and
    copies of candidates take about the same room.
    """
    n_anchors, n_tiles = max(anchors.count(), 1), max(tiles.count(), 1)
    cells = min(int(tiles.sparkSession.conf.get("spark.sql.shuffle.partitions")), n_anchors * n_tiles)
    across = min(n_tiles, cells, math.ceil(math.sqrt(cells * n_tiles * VECTOR_TILE / (n_anchors * ANCHOR_TILE))))
    down = min(n_anchors, math.ceil(cells / across))

    def dealt(df: DataFrame, own: str, n: int, other: str, copies: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("ids"), F.lit(n)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))
        )

    left = dealt(anchors.select(*[F.col(name).alias(f"anchor_{name}") for name in anchors.columns], "ids"), "down", down, "across", across)
    right = dealt(tiles.select("ids", "labels", "matrix"), "across", across, "down", down)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                cell = {name: batch[name][row].as_buffer() for name in batch.schema.names}
                arrays = {name: np.frombuffer(data, float if "matrix" in name else np.int64) for name, data in cell.items()}
                for name, ids in (("anchor_matrix", "anchor_ids"), ("matrix", "ids")):
                    arrays[name] = arrays[name].reshape(len(arrays[ids]), -1)
                yield from search(**arrays)

    # The copies make both sides far larger than the files that Spark judges them by; a broadcast would fill the driver.
    return left.drop("ids").join(right.hint("merge"), ["down", "across"]).drop("down", "across").mapInArrow(run, schema)


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95),
    id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
) -> DataFrame:
    """Negatives for every anchor row and each of its nearest rows of the same label.

    A component x counts as ``floor(256 * x)``, a score is an integer inner product, and
    ties go to the smaller id. A positive is one of the ``positives`` best other rows with
    the anchor's label. Its negatives are the best rows of other labels whose scores lie
    within ``window``, in per cent of the positive's score, both ends included.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``; fewer rows where fewer fit. Rows with a null
    id, label or vector, or with a component that is null or not finite, take no part. A
    shorter vector counts as if it ended in zeros. Rows with the anchor's own id are
    never its positives or negatives, and anchor rows that share an id share their heaps.
    Scores beyond the range of a long are held at its ends.
    """
    pair = "array<struct<id: long, score: long>>"
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
        F.col(vector_col).cast("array<double>").alias("vector"), is_anchor.alias("anchor"), F.array().cast(pair).alias("positives"),
    ).where(
        F.col("id").isNotNull() & F.col("label").isNotNull()
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    )
    tiles = saved(_pack(rows, VECTOR_TILE), "vectors")
    anchors = rows.where("anchor")

    def near(anchor_ids, anchor_labels, anchor_matrix, ids, labels, matrix, **_) -> Iterator[pa.RecordBatch]:
        for label in np.intersect1d(anchor_labels, labels):
            here, there = np.flatnonzero(anchor_labels == label), np.flatnonzero(labels == label)
            found = scores(anchor_matrix[here], matrix[there])
            found[anchor_ids[here][:, None] == ids[there]] = NONE
            row, column, score = heap(found, positives)
            yield pa.RecordBatch.from_pydict({"anchor_id": anchor_ids[here][row], "id": ids[there][column], "score": score})

    def merged(heaps: DataFrame, keys: list[str], k: int) -> DataFrame:
        best_first = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
        return heaps.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)

    same = _meet(saved(_pack(anchors, ANCHOR_TILE), "anchors"), tiles, near, "anchor_id long, id long, score long")
    best = merged(same, ["anchor_id"], positives).groupBy("anchor_id").agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    known = anchors.drop("positives").join(best.withColumnRenamed("anchor_id", "id"), "id")
    lowest, highest = window

    def hard(anchor_ids, anchor_labels, anchor_matrix, anchor_held, anchor_best_ids, anchor_best_scores, ids, labels, matrix) -> Iterator[pa.RecordBatch]:
        found = scores(anchor_matrix, matrix)
        found[(anchor_labels[:, None] == labels) | (anchor_ids[:, None] == ids)] = NONE
        first = np.cumsum(anchor_held) - anchor_held
        for place in range(anchor_held.max(initial=0)):
            here = np.flatnonzero(anchor_held > place)
            of, score = (x[first[here] + place] for x in (anchor_best_ids, anchor_best_scores))
            ends = [(-(-lowest * s // 100), highest * s // 100) for s in score.tolist()]
            low, high = np.clip(np.array(ends, object), LONG.min + 1, LONG.max).astype(np.int64).T
            inside = (found[here] >= low[:, None]) & (found[here] <= high[:, None])
            row, column, value = heap(np.where(inside, found[here], NONE), negatives)
            yield pa.RecordBatch.from_pydict(
                {"anchor_id": anchor_ids[here][row], "positive_id": of[row], "positive_score": score[row], "id": ids[column], "score": value}
            )

    schema = "anchor_id long, positive_id long, positive_score long, id long, score long"
    other = _meet(saved(_pack(known, ANCHOR_TILE), "anchors"), tiles, hard, schema)
    return merged(other, ["anchor_id", "positive_id", "positive_score"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )

"""Exact top-k search by inner product, as tiled matrix products.

Queries and candidates are packed into tiles. Every query tile meets every
candidate tile in one row of a join, whose matrix product yields the tile's best
candidates per query. The short lists are then merged in two levels.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUERY_TILE = 512
VECTOR_TILE = 4096
SCALE = 1024.0
LONG = np.iinfo(np.int64)


def _pack(vectors: DataFrame, rows: int) -> DataFrame:
    """Usable vectors in tiles: ids ascending, and scaled integer components as one matrix."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), rows):
                part = batch.slice(start, rows)
                values = part["vector"].flatten().to_numpy(zero_copy_only=False)
                lengths = part["vector"].value_lengths().to_numpy(zero_copy_only=False)
                matrix = np.zeros((len(part), lengths.max(initial=0)))
                matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = np.floor(SCALE * values)
                order = np.argsort(part["id"].to_numpy(), kind="stable")
                ids = part["id"].to_numpy()[order]
                yield pa.RecordBatch.from_pydict(
                    {"ids": [ids.tobytes()], "matrix": [np.ascontiguousarray(matrix[order]).tobytes()]}
                )

    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("id").isNotNull() & usable).mapInArrow(pack, "ids binary, matrix binary")


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact integer inner products; a missing component counts as zero."""
    width = min(queries.shape[1], vectors.shape[1])
    queries, vectors = queries[:, :width], vectors[:, :width]
    if np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * max(width, 1) < 2**53:
        return (queries @ vectors.T).astype(np.int64)
    whole = np.frompyfunc(int, 1, 1)
    return np.clip(whole(queries).dot(whole(vectors).T), LONG.min + 1, LONG.max).astype(np.int64)


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """Columns of each row's k highest scores, ties to the smaller column."""
    rows, n = scores.shape
    if k >= n or np.abs(scores).max(initial=0) >= LONG.max // (n + 1):
        return np.argsort(-scores, axis=1, kind="stable")[:, :k]
    return np.argpartition(np.arange(n) - scores * n, k - 1, axis=1)[:, :k]


def top_k(
    vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """For every query row, the ``k`` other rows with the highest inner product.

    Each component x counts as ``floor(1024 * x)``. Returns ``query_id``, ``rank``
    (from 1), the candidate's id and ``score``; ties go to the smaller id, and a
    query with fewer candidates has fewer rows. Rows whose id or vector is null, or
    whose vector holds a null or a value that is not finite, take no part. Vectors
    of unequal length are compared as if the shorter one ended in zeros. A query is
    never its own candidate, nor are other rows with its id; a repeated id can
    therefore appear twice among another query's results. Scores beyond the range
    of a long are held at its ends.
    """
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), is_query.alias("q")
    )
    lanes = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    candidates = _pack(rows.select("id", "vector"), VECTOR_TILE).withColumn("lane", F.pmod(F.xxhash64("ids"), F.lit(lanes)))
    queries = (
        _pack(rows.where("q").select("id", "vector"), QUERY_TILE)
        .select(F.col("ids").alias("query_ids"), F.col("matrix").alias("query_matrix"))
        .withColumn("lane", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(lanes - 1).cast("long"))))
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*map(batch.column, ("query_ids", "query_matrix", "ids", "matrix")), strict=True):
                query_ids, query_matrix, ids, matrix = (x.as_buffer() for x in row)
                query_ids, ids = np.frombuffer(query_ids, np.int64), np.frombuffer(ids, np.int64)
                scores = _products(
                    np.frombuffer(query_matrix).reshape(len(query_ids), -1), np.frombuffer(matrix).reshape(len(ids), -1)
                )
                own = query_ids[:, None] == ids
                scores[own] = LONG.min if k >= len(ids) else scores.min() - 1
                found = _best(scores, k + 1 if k < len(ids) and own.sum(1).max() else k)
                picked = np.take_along_axis(scores, found, 1)
                kept = ~np.take_along_axis(own, found, 1)
                yield pa.RecordBatch.from_pydict(
                    {"query_id": np.repeat(query_ids, kept.sum(1)), id_col: ids[found[kept]], "score": picked[kept]}
                )

    found = candidates.join(queries, "lane").mapInArrow(search, f"query_id long, `{id_col}` long, score long")
    best_first = [F.desc("score"), F.asc(id_col)]
    merged = found.withColumn("branch", F.pmod(F.xxhash64(id_col), F.lit(16)))
    for keys in (["query_id", "branch"], ["query_id"]):
        merged = merged.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*best_first))).where(
            F.col("rank") <= k
        )
    return merged.select("query_id", "rank", id_col, "score")

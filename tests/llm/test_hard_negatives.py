"""Hard negatives against a plain search. All vectors are made up for the test."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from signalframe.llm import hard_negatives
from signalframe.llm.hard_negatives import mine_hard_negatives, strassen

SCHEMA = "vec_id long, embedding array<double>, label int, rank string"


@pytest.mark.parametrize("shape", [(1, 1, 1), (33, 64, 70), (65, 33, 129), (40, 0, 40)])
def test_products_are_exact(shape):
    draw, (rows, inner, columns) = np.random.default_rng(1), shape
    for high in (100, 2**28):
        left, right = draw.integers(-high, high, (rows, inner)), draw.integers(-high, high, (inner, columns))
        assert (strassen(left, right) == left @ right).all()


def plain(rows, every: int) -> list[tuple]:
    ids, labels = np.array([x[0] for x in rows]), np.array([x[2] for x in rows])
    whole, found = np.floor(256 * np.array([x[1] for x in rows])).astype(int), []
    for anchor in np.flatnonzero(ids % every == 0):
        score = whole @ whole[anchor]
        order = [i for i in np.lexsort((ids, -score)) if i != anchor]
        for positive in [i for i in order if labels[i] == labels[anchor]][:5]:
            high = score[positive]
            hard = [i for i in order if labels[i] != labels[anchor] and 50 * high <= 100 * score[i] <= 95 * high][:3]
            found += [(ids[anchor], ids[positive], k, ids[i], high, score[i]) for k, i in enumerate(hard, 1)]
    return sorted(found)


def test_negatives_equal_a_plain_search_over_many_tiles(spark, monkeypatch):
    draw = np.random.default_rng(5)
    # Coarse components give many ties, within tiles and across them.
    rows = [(i, (draw.integers(-2, 6, 40) / 8).tolist(), int(draw.integers(0, 3) ** 2 % 3), "clash") for i in range(700)]
    odd = [(1, None, 1), (2, [1.0], None), (None, [1.0], 1), (3, [float("nan")] * 40, 1), (50, [float("inf")] * 40, 0), (5, [None] * 40, 1)]
    monkeypatch.setattr(hard_negatives, "ANCHOR_TILE", 7)
    monkeypatch.setattr(hard_negatives, "VECTOR_TILE", 50)
    table = spark.createDataFrame(rows + [(*row, "odd") for row in odd], SCHEMA)
    found = mine_hard_negatives(table, F.col("vec_id") % 10 == 0)
    columns = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert found.columns == columns
    assert sorted(map(tuple, found.collect())) == plain(rows, 10)


def test_few_huge_and_no_vectors(spark):
    rows = [(0, [1e300, 1.0], 0, ""), (1, [1e300], 0, ""), (2, [3.0], 1, ""), (10, [1.0], 5, "")]
    table = spark.createDataFrame(rows, SCHEMA)
    assert mine_hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0
    assert mine_hard_negatives(table, F.col("vec_id") % 10 == 0).count() == 0
    assert mine_hard_negatives(table, F.col("vec_id") % 10 == 0, window=(0, 100)).count() == 2


def test_tiles_are_not_gathered_in_the_driver(spark):
    table = spark.createDataFrame([(i, [1.0, i / 8], i % 2, "") for i in range(40)], SCHEMA)
    plan = mine_hard_negatives(table, F.col("vec_id") % 10 == 0)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan

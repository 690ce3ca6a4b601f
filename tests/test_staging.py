"""Staged files of chosen signals, dense files and comparisons of staged datasets."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from frames import table_dir
from signalframe.operators import samples
from signalframe.plans import jobs
from signalframe.sources.tables import FleetTables


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request):
    return table_dir(request.param)


def by_file(df):
    return {row.file_id: row for row in df.collect()}


def test_wide_rows_hold_every_calibrated_value(spark, root):
    wide = jobs.align_signals(spark, root)
    t = FleetTables(spark, root)
    held = wide.select("file_id", "t", F.size(F.array_compact(F.array(*[F.col(f"`{name.replace('`', '``')}`").cast("string") for name in wide.columns[7:]]))).alias("n"))
    total = held.agg(F.count("*").alias("rows"), F.sum("n").alias("n")).first()
    calibrated = jobs.calibrate_samples(spark, root)
    number = F.col("int_value").isNotNull() | F.col("float_value").isNotNull()
    values = calibrated.agg((F.count_if(number) + F.count_if(F.col("text_value").isNotNull())).alias("n")).first().n
    assert (total.rows, total.n) == (samples.master_timeline(t.recordings, t.samples).count(), values)

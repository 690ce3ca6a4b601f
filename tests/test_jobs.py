"""Whole jobs: staging, the vehicle table, anchor conversion, registry and approximate queries."""

from __future__ import annotations

import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from frames import  table_dir
from signalframe.plans import jobs, registry
from signalframe.sources.tables import FleetTables

ROOT = "sf0.01"


def staged_files(dest):
    return sorted(glob.glob(os.path.join(dest, "output_name=*", "*.parquet")))


def test_quantiles_are_within_rank_error(spark):
    root = table_dir(ROOT)
    approx = {r["channel"]: r for r in jobs.signal_quantiles_approx(spark, root).collect()}
    assert approx
    cal = jobs.calibrate_samples(spark, root)
    values = cal.select("channel", F.coalesce(F.col("int_value").cast("double"), F.col("float_value")).alias("v")) \
        .where(F.col("v").isNotNull())
    grouped = {}
    for r in values.where(F.col("channel").isin(list(approx))).collect():
        grouped.setdefault(r["channel"], []).append(r["v"])
    for channel, vals in grouped.items():
        vals.sort()
        n = len(vals)
        assert approx[channel]["n_values"] == n
        for q, key in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            got = approx[channel][key]
            lo = sum(1 for v in vals if v < got)
            hi = sum(1 for v in vals if v <= got)
            assert got in vals
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_timeline_points_within_five_percent(spark):
    root = table_dir("sf0.1")
    approx = {r["vin"]: r for r in jobs.timeline_points_approx(spark, root).collect()}
    t = FleetTables(spark, root)
    from signalframe.operators.recordings import file_names

    exact = (
        jobs.master_timeline(spark, root)
        .join(file_names(t.recording_files).select("file_id", "vin"), "file_id", "left")
        .groupBy("vin").agg(F.count("*").alias("n"), F.countDistinct("file_id").alias("r"))
        .collect()
    )
    assert exact
    for r in exact:
        got = approx[r["vin"]]
        assert got["n_recordings"] == r["r"]
        assert abs(got["approx_points"] - r["n"]) <= 0.05 * r["n"]


def test_align_signals_round_trips_to_calibrated_values(spark):
    root = table_dir(ROOT)
    wide = jobs.align_signals(spark, root)
    assert wide.count() == jobs.master_timeline(spark, root).count()
    signal_columns = [c for c in wide.columns if c not in ("file_id", "output_name", "vin", "ring_buffer", "file_index",
                                                           "start_time", "t")]
    numeric = [c for c in signal_columns if dict(wide.dtypes)[c] != "string"]
    stacked = wide.select("file_id", "t", F.explode(F.array(*[
        F.struct(F.lit(c).alias("channel"), F.col(f"`{c}`").cast("double").alias("v")) for c in numeric
    ])).alias("s")).where(F.col("s.v").isNotNull())
    cal = jobs.calibrate_samples(spark, root).select(
        "file_id", "t", "channel", F.coalesce("float_value", F.col("int_value").cast("double")).alias("v")
    ).where(F.col("v").isNotNull())
    assert stacked.count() == cal.count()
    assert stacked.agg(F.sum("s.v")).first()[0] == pytest.approx(cal.agg(F.sum("v")).first()[0])


def test_text_channels_are_picked_before_samples_are_compared(spark):
    plan = jobs.split_text_numeric(spark, table_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" in plan[: plan.index("LeftSemi")]

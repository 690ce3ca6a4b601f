"""Hand-built cases for types, names, text, calibration, dedupe, alignment and fill.

All rows here are made up for the tests; they imitate decoded recordings.
"""

from __future__ import annotations

import datetime as dt
import json
import math

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from signalframe.functions import naming as N
from signalframe.operators import align as AL
from signalframe.operators import catalog as C
from signalframe.operators import samples as S

SAMPLE_SCHEMA = "file_id bigint, channel string, seq bigint, t double, raw_int bigint, raw_float double, raw_bytes binary, valid boolean"
CHANNEL_SCHEMA = (
    "file_id bigint, channel string, group_index int, ordinal int, raw_kind string, raw_bits int, "
    "conv_type int, conv_factor double, conv_offset double, unit string"
)
RECORDING_SCHEMA = "file_id bigint, start_time timestamp, header_comment string, mdf_version string, decode_error string"
LABEL_SCHEMA = "file_id bigint, channel string, raw_int bigint, label string"


def one(spark, expr, value, schema="x string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize(
    "kind,bits,conv,factor,offset,expected,converted",
    [
        ("u", 8, None, None, None, "int", False),
        ("u", 16, None, None, None, "int", False),
        ("i", 8, None, None, None, "int", False),
        ("i", 32, None, None, None, "int", False),
        ("u", 32, None, None, None, "bigint", False),
        ("u", 64, None, None, None, "bigint", False),
        ("i", 64, None, None, None, "bigint", False),
        ("f", 32, None, None, None, "double", False),
        ("f", 64, None, None, None, "double", False),
        ("S", 80, None, None, None, "string", False),
        ("u", 8, 1, 1.0, -40.0, "int", True),
        ("u", 16, 1, 0.5, 0.0, "double", True),
        ("u", 8, 1, 2.0, 0.5, "double", True),
        ("u", 8, 7, 0.5, 0.0, "double", True),
        ("u", 8, 7, None, None, "int", False),
        ("i", 16, 2, None, None, "int", False),
        ("V", 8, 1, 1.0, 0.0, None, True),
        ("b", 8, None, None, None, None, False),
    ],
)
def test_type_truth_table(spark, kind, bits, conv, factor, offset, expected, converted):
    rows = [(1, "c", 0, 0, kind, bits, conv, factor, offset, None)]
    df = C.with_types(spark.createDataFrame(rows, CHANNEL_SCHEMA)).first()
    assert df["spark_type"] == expected
    assert df["converted"] is converted


def test_file_name_parts(spark):
    name = "V100_Data1_F001_2024-01-01_08-30-00.mf4"
    row = spark.createDataFrame([(name,)], "n string").select(
        N.name_token("n", 0).alias("vin"), N.name_token("n", 1).alias("rb"), N.name_token("n", 2).alias("fi"),
        N.name_time("n").alias("ts"), N.output_name("n").alias("out"),
    ).first()
    assert (row["vin"], row["rb"], row["fi"]) == ("V100", "Data1", "F001")
    assert row["ts"].replace(tzinfo=None) == dt.datetime(2024, 1, 1, 8, 30, 0)
    short = spark.createDataFrame([("short.mf4",)], "n string").select(
        N.name_token("n", 0).alias("a"), N.name_token("n", 1).alias("b"), N.name_time("n").alias("c")).first()
    assert (short["a"], short["b"], short["c"]) == ("short", None, None)
    assert one(spark, N.output_name(F.col("x")), "a b:c.mf4") == "a_b_c.parquet"
    assert one(spark, N.name_time(F.col("x")), "V_D_F_2024-01-01_10:15:00.mf4") is None
    assert one(spark, N.name_time(F.col("x")), "V_D_F_2024-01-01_10-15-00 (1).mf4") is None


def test_car_name(spark):
    assert one(spark, N.car_name(F.col("x")), "x Car: [AB1] y [z]") == "AB1"
    assert one(spark, N.car_name(F.col("x")), "no tag") is None
    assert one(spark, N.car_name(F.col("x")), "Car: [open") is None
    assert one(spark, N.car_name(F.col("x")), "Car: []") == ""
    assert one(spark, N.car_name(F.col("x")), None) is None


def test_decode_text(spark):
    # Made-up byte strings: padded ASCII, invalid UTF-8 and padded Unicode.
    assert one(spark, N.decode_text(F.col("x")), bytes([0x4F, 0x4B, 0, 0]), "x binary") == "OK"
    assert one(spark, N.decode_text(F.col("x")), bytes([0xFF, 0x41]), "x binary") is None
    assert one(spark, N.decode_text(F.col("x")), " ä ".encode() + b"\x00", "x binary") == " ä "
    assert one(spark, N.decode_text(F.col("x")), b"", "x binary") == ""


@pytest.mark.parametrize("text,expected", [("1.5", 1.5), ("SNA", None), ("1d", None), ("ON", None), ("", None),
                                           (" -2e3\t", -2000.0), (".5", 0.5), ("+7", 7.0)])
def test_numeric_text(spark, text, expected):
    assert one(spark, N.numeric_text(F.col("x")), text) == expected


def test_round_to_millis_and_absolute_time(spark):
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    recs = spark.createDataFrame([(1, epoch, None, "4.10", None)], RECORDING_SCHEMA)
    samples = spark.createDataFrame([(1, "a", 0, 1.001, 1, None, None, True)], SAMPLE_SCHEMA)
    row = S.absolute_time(recs, samples).first()
    assert row["abs_time"].astimezone(dt.timezone.utc) == epoch + dt.timedelta(seconds=1, milliseconds=1)


def _fixture(spark):
    """Signal a (double) with (0, 10), (2, 30), (2, 99); signal b (int) with (1, 5), (2, 6), (3, 7)."""
    recs = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc), "Car: [T]", "4.10", None)], RECORDING_SCHEMA)
    chans = spark.createDataFrame(
        [(1, "a", 0, 0, "f", 64, None, None, None, None), (1, "b", 1, 1, "u", 8, None, None, None, None)],
        CHANNEL_SCHEMA,
    )
    samples = spark.createDataFrame(
        [
            (1, "a", 0, 0.0, None, 10.0, None, True),
            (1, "a", 1, 2.0, None, 30.0, None, True),
            (1, "a", 2, 2.0, None, 99.0, None, True),
            (1, "b", 0, 1.0, 5, None, None, True),
            (1, "b", 1, 2.0, 6, None, None, True),
            (1, "b", 2, 3.0, 7, None, None, False),
        ],
        SAMPLE_SCHEMA,
    )
    labels = spark.createDataFrame([], LABEL_SCHEMA)
    return recs, chans, labels, samples


def test_dedupe_keeps_first_and_is_idempotent(spark):
    _, _, _, samples = _fixture(spark)
    once = S.dedupe_samples(samples)
    twice = S.dedupe_samples(once)
    rows = {(r["channel"], r["t"]): r["raw_float"] for r in once.collect() if r["channel"] == "a"}
    assert rows == {("a", 0.0): 10.0, ("a", 2.0): 30.0}
    assert sorted(once.collect()) == sorted(twice.collect())


def test_align_fill_and_anchor(spark):
    recs, chans, labels, samples = _fixture(spark)
    cal = S.calibrate_samples(recs, chans, labels, samples)
    timeline = S.master_timeline(recs, samples)
    files = spark.createDataFrame([(1, "/landing/V1_R_F1.mf4")], "file_id long, path string")
    wide = {r["t"]: (r["a"], r["b"]) for r in AL.align_signals(files, recs, chans, labels, samples).collect()}
    assert wide == {0.0: (10.0, None), 1.0: (None, 5), 2.0: (30.0, 6), 3.0: (None, 7)}
    anchored = AL.align_to_anchor(recs, chans, labels, samples)
    assert sorted({r["t"] for r in anchored.collect()}) == [0.0, 2.0]
    prev = {(r["t"], r["channel"]): r["float_value"] if r["channel"] == "a" else r["int_value"]
            for r in AL.fill_previous(cal, timeline).collect()}
    assert [prev[(t, "a")] for t in (0.0, 1.0, 2.0, 3.0)] == [10.0, 10.0, 30.0, 30.0]
    assert [prev[(t, "b")] for t in (0.0, 1.0, 2.0, 3.0)] == [None, 5, 6, 7]
    lin = {(r["t"], r["channel"]): r["float_value"] for r in AL.fill_linear(cal, timeline).collect()}
    assert [lin[(t, "a")] for t in (0.0, 1.0, 2.0, 3.0)] == [10.0, 20.0, 30.0, 30.0]


def test_fill_sends_each_timeline_point_once(spark):
    recs, chans, labels, samples = _fixture(spark)
    cal, timeline = S.calibrate_samples(recs, chans, labels, samples), S.master_timeline(recs, samples)
    for fill in (AL.fill_previous, AL.fill_linear):
        assert "explode(" not in fill(cal, timeline)._jdf.queryExecution().toString()


def test_exact_times_int64_and_nan(spark):
    recs, chans, labels, _ = _fixture(spark)
    chans = spark.createDataFrame(
        [(1, "big", 0, 0, "i", 64, None, None, None, None), (1, "f", 0, 1, "f", 64, None, None, None, None)],
        CHANNEL_SCHEMA,
    )
    big = 9007199254740993
    samples = spark.createDataFrame(
        [
            (1, "big", 0, 0.3, big, None, None, True),
            (1, "big", 1, 0.1 + 0.2, 1, None, None, True),
            (1, "f", 0, 5.0, None, math.nan, None, True),
        ],
        SAMPLE_SCHEMA,
    )
    cal = S.calibrate_samples(recs, chans, labels, samples)
    rows = {(r["channel"], r["t"]): r for r in cal.collect()}
    assert rows[("big", 0.3)]["int_value"] == big
    assert ("big", 0.1 + 0.2) in rows
    assert rows[("f", 5.0)]["float_value"] is None
    files = spark.createDataFrame([(1, "/landing/V1_R_F1.mf4")], "file_id long, path string")
    wide = AL.align_signals(files, recs, chans, labels, samples)
    assert wide.count() == 3
    assert {r["big"] for r in wide.collect()} == {big, 1, None}


def test_linear_overflow_is_an_error(spark):
    recs, _, labels, _ = _fixture(spark)
    chans = spark.createDataFrame([(1, "x", 0, 0, "u", 16, 1, 100000.0, 0.0, None)], CHANNEL_SCHEMA)
    samples = spark.createDataFrame([(1, "x", 0, 0.0, 65535, None, None, True)], SAMPLE_SCHEMA)
    with pytest.raises(Exception, match="OVERFLOW"):
        S.calibrate_samples(recs, chans, labels, samples).collect()


def test_value_labels_and_text_columns(spark):
    recs, _, _, _ = _fixture(spark)
    chans = spark.createDataFrame(
        [(1, "state", 0, 0, "u", 8, 7, 1.0, 0.0, None), (1, "msg", 0, 1, "S", 64, 7, 1.0, 0.0, None)],
        CHANNEL_SCHEMA,
    )
    labels = spark.createDataFrame([(1, "state", 3, "SNA")], LABEL_SCHEMA)
    samples = spark.createDataFrame(
        [
            (1, "state", 0, 0.0, 1, None, None, True),
            (1, "state", 1, 1.0, 3, None, None, True),
            (1, "msg", 0, 0.0, None, None, b"1.5", True),
            (1, "msg", 1, 1.0, None, None, b"OFF\x00", True),
        ],
        SAMPLE_SCHEMA,
    )
    cal = {(r["channel"], r["t"]): r for r in S.calibrate_samples(recs, chans, labels, samples).collect()}
    assert cal[("state", 0.0)]["int_value"] == 1 and cal[("state", 1.0)]["text_value"] == "SNA"
    assert cal[("msg", 0.0)]["float_value"] == 1.5 and cal[("msg", 1.0)]["text_value"] == "OFF"
    cols = sorted(r["column_name"] for r in AL.channel_columns(recs, chans, labels, samples).collect())
    assert cols == ["msg", "msg__text", "state", "state__text"]


def test_case_insensitive_names(spark):
    chans = spark.createDataFrame(
        [(1, "Speed", 0, 0, "u", 8, None, None, None, None), (1, "speed", 0, 1, "u", 8, None, None, None, None)],
        CHANNEL_SCHEMA,
    )
    names = {r["channel"]: r["column_name"] for r in C.resolve_column_names(chans).collect()}
    assert names == {"Speed": "Speed", "speed": "speed__2"}
    assert AL._case_unique(["Speed", "speed", "x"]) == ["Speed", "speed__2", "x"]


def test_first_samples_are_found_without_an_aggregate(spark):
    """An aggregate over whole rows takes several times as long as a look at the row before."""
    rows = [(1, "c", 2, 0.5, 7, None, None, True), (1, "c", 1, 0.5, 6, None, None, False), (1, "c", 1, 0.5, 6, None, None, False),
            (1, "c", 3, 1.0, 8, None, None, True), (1, "d", 4, 0.5, 9, None, None, True), (2, "c", 5, 0.5, 1, None, None, True)]
    firsts = S.dedupe_samples(spark.createDataFrame(rows, SAMPLE_SCHEMA))
    assert sorted((r.file_id, r.channel, r.seq, r.raw_int) for r in firsts.collect()) == [(1, "c", 1, 6), (1, "c", 3, 8), (1, "d", 4, 9), (2, "c", 5, 1)]
    assert "Aggregate" not in firsts._jdf.queryExecution().executedPlan().toString()

"""Unit conflicts, range violations, completeness and two chosen recordings on small tables."""

from __future__ import annotations

from signalframe.operators import quality as Q
from signalframe.operators.audit import missing_signals, present_signals

CHANNELS = "file_id long, channel string, group_index int, ordinal int, raw_kind string, raw_bits int, conv_type int, conv_factor double, conv_offset double, unit string"
RANGES = "file_id long, channel string, unit string, min_value double, max_value double"
VALUES = "file_id long, channel string, t double, int_value long, float_value double, text_value string"


def _recordings(spark):
    return spark.createDataFrame([(1, None), (2, None), (3, "empty file"), (4, None)], "file_id long, decode_error string")


def _channels(spark, *rows):
    return spark.createDataFrame([(f, c, 0, 0, "u", 8, None, None, None, u) for f, c, u in rows], CHANNELS)


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_unit_conflicts(spark):
    channels = _channels(spark, (1, "a", "mV"), (1, "a", "mV"), (2, "a", ""), (4, "a", None), (3, "b", "s"), (1, "b", "ms"))
    ranges = spark.createDataFrame([(2, "a", "MV", None, None), (1, "a", "V", None, None)] * 2, RANGES)
    found = Q.channel_unit_conflicts(_recordings(spark), channels, ranges)
    assert _rows(found) == [("a", "MV", 1), ("a", "mV", 1)]


def test_range_violations(spark):
    values = spark.createDataFrame(
        [(1, "a", 0.0, 5, None, None), (1, "a", 1.0, 11, None, None), (1, "a", 2.0, None, -1.0, None),
         (1, "a", 3.0, None, None, "off"), (2, "a", 0.0, 99, None, None), (1, "b", 0.0, 10, None, None)], VALUES)
    ranges = spark.createDataFrame(
        [(1, "a", None, 0.0, 10.0)] * 2 + [(2, "a", None, None, float("nan")), (1, "b", None, 10.0, 10.0)], RANGES)
    assert _rows(Q.signal_range_violations(values, ranges)) == [(1, "a", 3, 1, 1, 1.0)]


def test_completeness(spark):
    lists = spark.createDataFrame([("allowlist", 0, "a"), ("allowlist", 1, "b"), ("allowlist", 2, "b")],
                                  "list_name string, position int, signal string")
    values = spark.createDataFrame([(1, "a", 0.0, 1, None, None), (1, "b", 0.0, None, None, None),
                                    (1, "b", 1.0, None, 2.0, None), (2, "a", 1.0, None, None, "x")], VALUES)
    timeline = spark.createDataFrame([(f, float(t)) for f in (1, 2) for t in range(4)], "file_id long, t double")
    found = Q.recording_completeness(_recordings(spark), values, timeline, lists)
    assert _rows(found.where("file_id < 4")) == [(1, 4, 3, 0.75, 7 / 8), (2, 4, 0, 0.0, 3 / 8)]
    assert _rows(found.where("file_id = 4")) == [(4, 0, 0, None, None)]


def test_two_recordings(spark):
    channels = _channels(spark, (1, "a", None), (1, "a", None), (2, "A", None), (1, "x", None), (2, "x", None), (4, "z", None))
    assert _rows(Q.compare_two_recordings(channels, 1, 2)) == [(1, 2, "A", "right"), (1, 2, "a", "left")]
    assert _rows(Q.compare_two_recordings(channels, 1, 1)) == []


def test_signal_lists_of_any_length(spark):
    names = spark.range(12_000).selectExpr("'required' AS list_name", "int(id) AS position", "concat('s', id) AS signal")
    channels = _channels(spark, (1, "s5", None), (1, "other", None))
    assert _rows(present_signals(_recordings(spark), channels, names)) == [(1, "s5", 5)]
    assert missing_signals(_recordings(spark), channels, names).count() == 3 * 12_000 - 1

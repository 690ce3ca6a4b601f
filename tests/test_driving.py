"""Studies of driving on small recordings made up for the tests."""

from __future__ import annotations

import numpy as np

from frames import table_dir
from signalframe.operators.recordings import file_index_gaps
from signalframe.plans import jobs
from signalframe.session import session_conf

CALIBRATED = "file_id long, channel string, t double, int_value long, float_value double, text_value string"


def test_typical_points_cover_all_driving(spark):
    root = table_dir("sf0.001")
    assert jobs.typical_operating_points(spark, root).count() <= 8


def test_gaps_before_indices_that_are_not_ints(spark):
    names = ["V_R_F7", "V_R_F0000000000000000000000000000000000000000009", "W_R_F2147483646", "W_R_F99999999999999999999"]
    files = spark.createDataFrame([(i, f"/landing/{name}.mf4") for i, name in enumerate(names)], "file_id long, path string")
    assert sorted(tuple(row) for row in file_index_gaps(files).collect()) == [("V", "R", 8), ("W", "R", 2147483647)]


def test_calibration_is_small_enough_to_be_compiled(spark):
    """The JVM interprets methods of more than 8000 bytes, which makes every sample many times slower."""
    with session_conf(spark, spark__sql__adaptive__enabled="false", spark__sql__autoBroadcastJoinThreshold="-1"):
        stages = jobs.calibrate_samples(spark, table_dir("sf0.001"))._jdf.queryExecution().debug().codegenToSeq()
        assert max(stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size())) < 8000

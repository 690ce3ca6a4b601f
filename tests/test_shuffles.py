"""Jobs that drop samples by a short list before any shuffle, however large the tables are."""

from __future__ import annotations

import pytest

from frames import table_dir
from signalframe.plans import jobs
from signalframe.session import session_conf


@pytest.mark.parametrize("job, key", [(jobs.compare_resent_uploads, "file_id"), (jobs.state_intervals, "channel")])
def test_samples_are_filtered_before_they_are_shuffled(spark, job, key):
    with session_conf(spark, spark__sql__autoBroadcastJoinThreshold="-1"):
        plan = job(spark, table_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert f"BroadcastHashJoin [{key}#" in plan

"""Required-signal and allowlist audits over the channel catalog.

Declared channel names count, so a declared channel without samples is
present. Names match exactly and case-sensitively.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalframe.operators.catalog import decoded_channels
from signalframe.operators.recordings import decoded
from signalframe.operators.signals import keep_signals, signal_table


def signal_coverage(recordings: DataFrame, channels: DataFrame, signal_lists: DataFrame) -> DataFrame:
    """Per decoded recording: required signals, how many it has and lacks."""
    n_required = signal_table(signal_lists, "required").count()
    present = (
        keep_signals(decoded_channels(recordings, channels), "channel", signal_lists, "required")
        .groupBy("file_id")
        .agg(F.count(F.lit(1)).alias("n_present"))
    )
    return (
        decoded(recordings)
        .select("file_id")
        .join(present, "file_id", "left")
        .select(
            "file_id",
            F.lit(n_required).cast("int").alias("n_required"),
            F.coalesce("n_present", F.lit(0)).cast("int").alias("n_present"),
        )
        .withColumn("n_missing", (F.col("n_required") - F.col("n_present")).cast("int"))
    )


SIGNAL_COVERAGE_SQL = """
WITH req AS (SELECT DISTINCT signal FROM signal_lists WHERE list_name = 'required'),
chan AS (SELECT DISTINCT file_id, channel FROM channels),
pres AS (SELECT file_id, count(*) AS n FROM chan WHERE channel IN (SELECT signal FROM req) GROUP BY file_id)
SELECT r.file_id, CAST((SELECT count(*) FROM req) AS INT) AS n_required,
       CAST(coalesce(p.n, 0) AS INT) AS n_present,
       CAST((SELECT count(*) FROM req) - coalesce(p.n, 0) AS INT) AS n_missing
FROM recordings r LEFT JOIN pres p USING (file_id) WHERE r.decode_error IS NULL
"""


def present_signals(recordings: DataFrame, channels: DataFrame, signal_lists: DataFrame) -> DataFrame:
    """Required signals that each decoded recording declares."""
    return (
        decoded_channels(recordings, channels)
        .select("file_id", F.col("channel").alias("signal"))
        .join(signal_table(signal_lists, "required"), "signal")
        .select("file_id", "signal", "position")
    )


PRESENT_SIGNALS_SQL = """
WITH req AS (SELECT signal, min(position) AS position FROM signal_lists WHERE list_name = 'required' GROUP BY signal),
chan AS (SELECT DISTINCT file_id, channel FROM channels
         WHERE file_id IN (SELECT file_id FROM recordings WHERE decode_error IS NULL))
SELECT c.file_id, q.signal, q.position FROM chan c JOIN req q ON q.signal = c.channel
"""


def missing_signals(recordings: DataFrame, channels: DataFrame, signal_lists: DataFrame) -> DataFrame:
    """Required signals each decoded recording lacks, with their list position.

    Each recording is paired with the whole list, which is what the result holds but for
    the signals that are present, and compared with an anti join.
    """
    expanded = decoded(recordings).select("file_id").crossJoin(signal_table(signal_lists, "required"))
    declared = decoded_channels(recordings, channels).select("file_id", F.col("channel").alias("signal"))
    return expanded.join(declared, ["file_id", "signal"], "left_anti").select("file_id", "signal", "position")


MISSING_SIGNALS_SQL = """
WITH req AS (SELECT signal, min(position) AS position FROM signal_lists WHERE list_name = 'required' GROUP BY signal)
SELECT r.file_id, q.signal, q.position
FROM recordings r, req q
WHERE r.decode_error IS NULL
  AND NOT EXISTS (SELECT 1 FROM channels c WHERE c.file_id = r.file_id AND c.channel = q.signal)
"""


def column_drift_report(recordings: DataFrame, channels: DataFrame, signal_lists: DataFrame) -> DataFrame:
    """Per allowlisted signal: decoded recordings declaring it and lacking it."""
    allow = signal_table(signal_lists, "allowlist").select("signal")
    n_decoded = decoded(recordings).count()
    present = (
        keep_signals(decoded_channels(recordings, channels), "channel", signal_lists, "allowlist")
        .groupBy(F.col("channel").alias("signal"))
        .agg(F.count(F.lit(1)).alias("n_present"))
    )
    return allow.join(present, "signal", "left").select(
        "signal",
        F.coalesce("n_present", F.lit(0)).cast("bigint").alias("n_present"),
        (F.lit(n_decoded) - F.coalesce("n_present", F.lit(0))).cast("bigint").alias("n_absent"),
    )


COLUMN_DRIFT_REPORT_SQL = """
WITH allow AS (SELECT DISTINCT signal FROM signal_lists WHERE list_name = 'allowlist'),
dec AS (SELECT file_id FROM recordings WHERE decode_error IS NULL),
chan AS (SELECT DISTINCT file_id, channel FROM channels WHERE file_id IN (SELECT file_id FROM dec)),
pres AS (SELECT channel AS signal, count(*) AS n FROM chan GROUP BY channel)
SELECT a.signal, coalesce(p.n, 0) AS n_present, (SELECT count(*) FROM dec) - coalesce(p.n, 0) AS n_absent
FROM allow a LEFT JOIN pres p USING (signal)
"""

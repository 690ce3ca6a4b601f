"""Checks of units, value ranges and completeness across the fleet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalframe.operators.catalog import decoded_channels
from signalframe.operators.recordings import MF4_FILES_SQL, decoded, output_names
from signalframe.operators.samples import distinct_samples
from signalframe.operators.signals import signal_table
from signalframe.session import saved_table


def channel_unit_conflicts(recordings: DataFrame, channels: DataFrame, channel_ranges: DataFrame) -> DataFrame:
    """Channels whose physical unit differs between recordings, one row per unit.

    A channel's own unit counts; where it is null or empty, that of its range does.
    Channels without any known unit take no part.
    """
    stated = channel_ranges.groupBy("file_id", "channel").agg(F.max("unit").alias("stated"))
    unit = F.when(F.col("unit") != "", F.col("unit")).otherwise(F.col("stated"))
    known = (
        decoded_channels(recordings, channels)
        .join(stated, ["file_id", "channel"], "left")
        .select("channel", unit.alias("unit"))
        .where("unit != ''")
    )
    counts = known.groupBy("channel", "unit").agg(F.count("*").alias("n_recordings"))
    mixed = counts.groupBy("channel").agg(F.count("*").alias("units")).where("units > 1")
    return counts.join(mixed, "channel", "left_semi").select("channel", "unit", "n_recordings")


CHANNEL_UNIT_CONFLICTS_SQL = """
WITH known AS (
  SELECT DISTINCT c.file_id, c.channel, coalesce(nullif(c.unit, ''), nullif(g.unit, '')) AS unit
  FROM channels c JOIN recordings r ON r.file_id = c.file_id AND r.decode_error IS NULL
  LEFT JOIN channel_ranges g ON g.file_id = c.file_id AND g.channel = c.channel
)
SELECT channel, unit, count(*) AS n_recordings FROM known
WHERE unit IS NOT NULL AND channel IN (SELECT channel FROM known GROUP BY channel HAVING count(DISTINCT unit) > 1)
GROUP BY channel, unit
"""


def signal_range_violations(calibrated: DataFrame, channel_ranges: DataFrame) -> DataFrame:
    """Per recording and channel: how many values lie outside the plausible range.

    Limits are inclusive; a null or NaN limit is none. Channels without a value
    outside their range do not appear.
    """
    low, high = (F.when(~F.isnan(c), F.col(c)).alias(c) for c in ("min_value", "max_value"))
    ranges = channel_ranges.select("file_id", "channel", low, high).distinct()
    value = F.coalesce(F.col("int_value").cast("double"), "float_value")
    values = calibrated.select("file_id", "channel", "t", value.alias("value")).where("value is not null")
    below, above = F.col("value") < F.col("min_value"), F.col("value") > F.col("max_value")
    return (
        values.join(ranges, ["file_id", "channel"])
        .groupBy("file_id", "channel")
        .agg(
            F.count("*").alias("n_values"), F.count_if(below).alias("n_below"), F.count_if(above).alias("n_above"),
            F.min(F.when(below | above, F.col("t"))).alias("first_t"),
        )
        .where("n_below + n_above > 0")
    )


def recording_completeness(
    recordings: DataFrame, calibrated: DataFrame, timeline: DataFrame, signal_lists: DataFrame
) -> DataFrame:
    """Share of each recording's timeline points at which the allowlisted signals have a value.

    The last known value counts, so a signal has one from its first value on.
    ``calibrated`` holds the allowlisted signals. Shares are null where there is
    nothing to divide by.
    """
    n_signals = signal_table(signal_lists, "allowlist").count()
    has_value = F.coalesce("text_value", F.col("int_value").cast("string"), F.col("float_value").cast("string")).isNotNull()
    begun = calibrated.where(has_value).groupBy("file_id", "channel").agg(F.min("t").alias("since"))
    begun = begun.groupBy("file_id").agg(F.collect_list("since").alias("since"))
    known = F.coalesce(F.size(F.filter("since", lambda since: since <= F.col("t"))), F.lit(0))
    known = F.greatest(known, F.lit(0))
    counts = (
        timeline.join(begun, "file_id", "left")
        .select("file_id", known.alias("known"))
        .groupBy("file_id")
        .agg(F.count("*").alias("n_points"), F.count_if(F.col("known") == n_signals).alias("n_complete"), F.sum("known").alias("known"))
    )
    points, complete = F.coalesce("n_points", F.lit(0)), F.coalesce("n_complete", F.lit(0))
    return decoded(recordings).select("file_id").join(counts, "file_id", "left").select(
        "file_id", points.alias("n_points"), complete.alias("n_complete"),
        F.try_divide(complete.cast("double"), points).alias("complete_share"),
        F.try_divide(F.coalesce("known", F.lit(0)).cast("double"), points * n_signals).alias("known_share"),
    )


def compare_two_recordings(channels: DataFrame, left_file_id: int, right_file_id: int) -> DataFrame:
    """Channel names that only one of two recordings declares."""
    sides = channels.where(F.col("file_id").isin(left_file_id, right_file_id)).groupBy("channel").agg(
        F.bool_or(F.col("file_id") == left_file_id).alias("left"),
        F.bool_or(F.col("file_id") == right_file_id).alias("right"),
    )
    return sides.where("left != right").select(
        F.lit(left_file_id).cast("long").alias("left_file_id"), F.lit(right_file_id).cast("long").alias("right_file_id"),
        "channel", F.when(F.col("left"), "left").otherwise("right").alias("only_in"),
    )


def compare_resent_uploads(files: DataFrame, recordings: DataFrame, samples: DataFrame) -> DataFrame:
    """Each upload against the first one with the same output name, sample by sample.

    Samples match by channel and ``seq``. What only the first upload has follows from the counts, so
    its samples are joined once for all later uploads. The list of uploads to compare is saved first and
    sent to every task, so that samples of other recordings are dropped before any shuffle.
    """
    named = output_names(files).where("duplicate").select("file_id", "output_name")
    uploads = named.join(files.select("file_id", "modified_at"), "file_id").join(decoded(recordings), "file_id", "left_semi")
    first = uploads.groupBy("output_name").agg(F.min(F.struct("modified_at", "file_id"))["file_id"].alias("first_file_id"))
    pairs = uploads.join(first, "output_name").where("file_id != first_file_id").select("file_id", "first_file_id", "output_name")
    pairs = saved_table(pairs, "resent")
    compared = pairs.select(F.explode(F.array("file_id", "first_file_id")).alias("file_id")).distinct()
    value = F.struct("t", "raw_int", "raw_float", "raw_bytes", "valid")
    rows = distinct_samples(samples.join(F.broadcast(compared), "file_id", "left_semi")).select("file_id", "channel", "seq", value.alias("value"))
    originals = rows.join(pairs.select(F.col("first_file_id").alias("file_id")), "file_id", "left_semi").withColumnsRenamed(
        {"file_id": "first_file_id", "value": "original"}
    )
    sizes = originals.groupBy("first_file_id").agg(F.count("*").alias("n_first"))
    met = rows.join(F.broadcast(pairs), "file_id").join(originals, ["first_file_id", "channel", "seq"], "left")
    counts = met.groupBy("file_id").agg(
        F.count_if(F.col("original").isNotNull() & F.col("value").eqNullSafe(F.col("original"))).alias("equal"),
        F.count_if(F.col("original").isNotNull() & ~F.col("value").eqNullSafe(F.col("original"))).alias("different"),
        F.count_if(F.col("original").isNull()).alias("added"),
    )
    known = lambda name: F.coalesce(name, F.lit(0))
    missing = known("n_first") - known("equal") - known("different")
    return pairs.join(counts, "file_id", "left").join(sizes, "first_file_id", "left").select(
        "file_id", "first_file_id", "output_name", known("equal").alias("n_equal"), known("different").alias("n_different"),
        missing.alias("n_missing"), known("added").alias("n_added"),
        ((known("different") == 0) & (missing == 0) & (known("added") == 0)).alias("identical"),
    )


COMPARE_RESENT_UPLOADS_SQL = f"""
WITH {MF4_FILES_SQL}, up AS (
  SELECT n.file_id, n.output_name, first_value(n.file_id) OVER (PARTITION BY n.output_name ORDER BY n.modified_at, n.file_id) AS first_file_id
  FROM named n JOIN recordings r USING (file_id) WHERE r.decode_error IS NULL
), s AS (SELECT DISTINCT * FROM samples),
a AS (SELECT u.file_id, channel, seq, t, raw_int, raw_float, raw_bytes, valid FROM up u JOIN s ON s.file_id = u.file_id WHERE u.file_id <> first_file_id),
b AS (SELECT u.file_id, channel, seq, t, raw_int, raw_float, raw_bytes, valid FROM up u JOIN s ON s.file_id = u.first_file_id WHERE u.file_id <> first_file_id),
j AS (
  SELECT coalesce(a.file_id, b.file_id) AS file_id, a.seq IS NULL AS missing, b.seq IS NULL AS added,
         (a.t, a.raw_int, a.raw_float, a.raw_bytes, a.valid) IS NOT DISTINCT FROM (b.t, b.raw_int, b.raw_float, b.raw_bytes, b.valid) AS same
  FROM a FULL JOIN b ON a.file_id = b.file_id AND a.channel = b.channel AND a.seq = b.seq
)
SELECT u.file_id, u.first_file_id, u.output_name,
       count(*) FILTER (NOT missing AND NOT added AND same) AS n_equal, count(*) FILTER (NOT missing AND NOT added AND NOT same) AS n_different,
       count(*) FILTER (missing) AS n_missing, count(*) FILTER (added) AS n_added,
       count(*) FILTER (missing OR added OR NOT same) = 0 AS identical
FROM up u LEFT JOIN j USING (file_id) WHERE u.file_id <> u.first_file_id GROUP BY ALL
"""

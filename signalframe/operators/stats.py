"""Fleet statistics and time-series analyses over samples and recordings.

Counts per channel name are partial aggregates, so a channel that holds a
large share of all samples is combined map-side. Ordered per-signal steps
(neighbouring times, runs, trapezoids, as-of lookups) use windows partitioned
by recording and channel: one signal of one recording, which is bounded by
the size of its source file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalframe.functions import naming as N
from signalframe.operators.catalog import channel_counts, distinct_channels
from signalframe.operators.recordings import decoded, file_names
from signalframe.operators.samples import FIRSTS_SQL, CALIBRATE_SAMPLES_SQL_BODY, dedupe_samples, distinct_samples
from signalframe.operators.signals import keep_signals

# Accuracy of the fleet-wide quantile sketch: rank error about 1/accuracy.
QUANTILE_ACCURACY = 10_000
# HyperLogLog sketch size for timeline point estimates (relative error ~0.8%).
HLL_LG_CONFIG_K = 14
# Width of the time buckets that pair candidate overlapping recordings.
OVERLAP_BUCKET_SECONDS = 3600.0
# Pause that separates two trips of a vehicle, in seconds.
TRIP_GAP_SECONDS = 300.0


def duplicate_timestamp_report(samples: DataFrame) -> DataFrame:
    """Signals whose samples repeat a time: samples, kept and dropped."""
    return (
        samples.groupBy("file_id", "channel")
        .agg(F.count_distinct("seq").alias("n_samples"), F.count_distinct("t").alias("n_kept"))
        .where(F.col("n_samples") > F.col("n_kept"))
        .withColumn("n_dropped", F.col("n_samples") - F.col("n_kept"))
    )


DUPLICATE_TIMESTAMP_REPORT_SQL = """
SELECT file_id, channel, count(DISTINCT seq) AS n_samples, count(DISTINCT t) AS n_kept,
       count(DISTINCT seq) - count(DISTINCT t) AS n_dropped
FROM samples GROUP BY ALL HAVING count(DISTINCT seq) > count(DISTINCT t)
"""


def invalid_sample_rates(samples: DataFrame) -> DataFrame:
    """Per channel name: distinct samples, invalid ones and their share."""
    return (
        distinct_samples(samples.select("file_id", "channel", "seq", "valid"))
        .groupBy("channel")
        .agg(F.count(F.lit(1)).alias("n_samples"), F.count_if(~F.col("valid")).alias("n_invalid"))
        .withColumn("invalid_share", F.col("n_invalid") / F.col("n_samples"))
    )


INVALID_SAMPLE_RATES_SQL = """
WITH s AS (SELECT DISTINCT file_id, channel, seq, valid FROM samples)
SELECT channel, count(*) AS n_samples, count(*) FILTER (WHERE NOT valid) AS n_invalid,
       count(*) FILTER (WHERE NOT valid) / count(*) AS invalid_share
FROM s GROUP BY channel
"""


def top_channels_by_samples(samples: DataFrame, k: int = 10) -> DataFrame:
    """The k channel names with the most distinct samples, and their share.

    The top k is taken per partition before the final merge, so only k rows
    per partition travel; the total is one scalar.
    """
    per_channel = (
        distinct_samples(samples.select("file_id", "channel", "seq"))
        .groupBy("channel")
        .agg(F.count(F.lit(1)).alias("n_samples"))
    )
    total = per_channel.agg(F.sum("n_samples")).first()[0] or 0
    top = per_channel.orderBy(F.desc("n_samples"), F.asc("channel")).limit(k)
    w = Window.orderBy(F.desc("n_samples"), F.asc("channel"))
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "channel",
        "n_samples",
        (F.col("n_samples") / F.lit(float(total) if total else None)).alias("share"),
    )


def top_channels_by_samples_sql(k: int = 10) -> str:
    return f"""
WITH s AS (SELECT DISTINCT file_id, channel, seq FROM samples),
c AS (SELECT channel, count(*) AS n_samples FROM s GROUP BY channel)
SELECT CAST(row_number() OVER (ORDER BY n_samples DESC, channel COLLATE "binary") AS INT) AS rank, channel, n_samples,
       n_samples / (SELECT sum(n_samples) FROM c) AS share
FROM c ORDER BY n_samples DESC, channel COLLATE "binary" LIMIT {k}
"""


TOP_CHANNELS_BY_SAMPLES_SQL = top_channels_by_samples_sql()


def recording_extent(samples: DataFrame) -> DataFrame:
    """Per recording: distinct (channel, seq) samples, first and last time."""
    return samples.groupBy("file_id").agg(
        F.count_distinct("channel", "seq").alias("n_samples"), F.min("t").alias("first_t"), F.max("t").alias("last_t")
    )


def recording_durations(recordings: DataFrame, channels: DataFrame, samples: DataFrame) -> DataFrame:
    """Channel count, sample count, time extent and duration of decoded recordings."""
    return (
        channel_counts(recordings, channels)
        .join(recording_extent(samples), "file_id", "left")
        .select(
            "file_id",
            "n_channels",
            F.coalesce("n_samples", F.lit(0)).alias("n_samples"),
            "first_t",
            "last_t",
            (F.col("last_t") - F.col("first_t")).alias("duration_s"),
        )
    )


RECORDING_DURATIONS_SQL = """
WITH ext AS (SELECT file_id, count(DISTINCT (channel, seq)) AS n, min(t) AS first_t, max(t) AS last_t
             FROM samples GROUP BY file_id),
cc AS (SELECT r.file_id, CAST(count(DISTINCT c.channel) AS INT) AS n_channels
       FROM recordings r LEFT JOIN channels c USING (file_id) WHERE r.decode_error IS NULL GROUP BY r.file_id)
SELECT cc.file_id, cc.n_channels, coalesce(ext.n, 0) AS n_samples, ext.first_t, ext.last_t,
       ext.last_t - ext.first_t AS duration_s
FROM cc LEFT JOIN ext USING (file_id)
"""


def vehicle_monthly_summary(files: DataFrame, recordings: DataFrame, samples: DataFrame) -> DataFrame:
    """Recordings, logged hours and samples per vehicle and UTC month."""
    recs = (
        decoded(recordings)
        .select("file_id", "start_time")
        .join(file_names(files).select("file_id", "vin"), "file_id")
        .where(F.col("vin").isNotNull())
        .join(recording_extent(samples), "file_id", "left")
    )
    day = N.utc_date("start_time")
    return (
        recs.groupBy("vin", F.year(day).alias("year"), F.month(day).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n_recordings"),
            (F.sum(F.coalesce(F.col("last_t") - F.col("first_t"), F.lit(0.0))) / 3600.0).alias("hours"),
            F.sum(F.coalesce("n_samples", F.lit(0))).cast("bigint").alias("n_samples"),
        )
    )


# DuckDB: vehicle of every listed file (token 1 of the base name).
_DUCK_VINS = """vins AS (
  SELECT file_id, string_split(regexp_replace(regexp_extract(path, '[^/]*$'), '\\.mf4$', ''), '_')[1] AS vin
  FROM recording_files
)"""

VEHICLE_MONTHLY_SUMMARY_SQL = f"""
WITH {_DUCK_VINS},
ext AS (SELECT file_id, count(DISTINCT (channel, seq)) AS n, min(t) AS first_t, max(t) AS last_t
        FROM samples GROUP BY file_id)
SELECT v.vin, CAST(year(r.start_time AT TIME ZONE 'UTC') AS INT) AS year,
       CAST(month(r.start_time AT TIME ZONE 'UTC') AS INT) AS month, count(*) AS n_recordings,
       sum(coalesce(e.last_t - e.first_t, 0)) / 3600 AS hours, CAST(sum(coalesce(e.n, 0)) AS BIGINT) AS n_samples
FROM recordings r JOIN vins v USING (file_id) LEFT JOIN ext e USING (file_id)
WHERE r.decode_error IS NULL AND v.vin IS NOT NULL
GROUP BY ALL
"""


def time_steps(samples: DataFrame) -> DataFrame:
    """Neighbouring distinct times of each signal: (file_id, channel, t0, t1, dt)."""
    times = samples.select("file_id", "channel", "t").distinct()
    w = Window.partitionBy("file_id", "channel").orderBy("t")
    return (
        times.withColumn("t0", F.lag("t").over(w))
        .where(F.col("t0").isNotNull())
        .select("file_id", "channel", "t0", F.col("t").alias("t1"), (F.col("t") - F.col("t0")).alias("dt"))
    )


def sampling_rates(samples: DataFrame) -> DataFrame:
    """Median sampling interval and rate of each signal with two or more times."""
    return (
        time_steps(samples)
        .groupBy("file_id", "channel")
        .agg((F.count(F.lit(1)) + 1).alias("n_times"), F.median("dt").alias("median_interval"))
        .withColumn("rate_hz", F.lit(1.0) / F.col("median_interval"))
    )


_DUCK_STEPS = """steps AS (
  SELECT file_id, channel, lag(t) OVER w AS t0, t AS t1, t - lag(t) OVER w AS dt
  FROM (SELECT DISTINCT file_id, channel, t FROM samples)
  WINDOW w AS (PARTITION BY file_id, channel ORDER BY t)
), med AS (
  SELECT file_id, channel, count(*) + 1 AS n_times, median(dt) AS median_interval
  FROM steps WHERE t0 IS NOT NULL GROUP BY ALL
)"""

SAMPLING_RATES_SQL = f"""
WITH {_DUCK_STEPS}
SELECT file_id, channel, n_times, median_interval, 1 / median_interval AS rate_hz FROM med
"""


def signal_gaps(samples: DataFrame) -> DataFrame:
    """Dropouts: neighbouring times further apart than 3 median intervals."""
    steps = time_steps(samples)
    medians = steps.groupBy("file_id", "channel").agg(F.median("dt").alias("median_interval"))
    return (
        steps.join(medians, ["file_id", "channel"])
        .where(F.col("dt") > F.lit(3.0) * F.col("median_interval"))
        .select("file_id", "channel", F.col("t0").alias("gap_start"), F.col("t1").alias("gap_end"),
                F.col("dt").alias("gap_seconds"))
    )


SIGNAL_GAPS_SQL = f"""
WITH {_DUCK_STEPS}
SELECT s.file_id, s.channel, s.t0 AS gap_start, s.t1 AS gap_end, s.dt AS gap_seconds
FROM steps s JOIN med m USING (file_id, channel)
WHERE s.t0 IS NOT NULL AND s.dt > 3 * m.median_interval
"""


def _number():
    return F.coalesce(F.col("int_value").cast("double"), F.col("float_value"))


def signal_statistics(calibrated: DataFrame) -> DataFrame:
    """Count, min, max and mean of each signal's numeric physical values."""
    return (
        calibrated.select("file_id", "channel", _number().alias("v"))
        .where(F.col("v").isNotNull())
        .groupBy("file_id", "channel")
        .agg(
            F.count(F.lit(1)).alias("n_values"),
            F.min("v").alias("min_value"),
            F.max("v").alias("max_value"),
            F.avg("v").alias("mean_value"),
        )
    )


_DUCK_ALLOWED = """allowed AS (
  SELECT * FROM calibrated
  WHERE channel IN (SELECT signal FROM signal_lists WHERE list_name = 'allowlist')
    AND coalesce(CAST(int_value AS DOUBLE), float_value) IS NOT NULL
)"""

SIGNAL_STATISTICS_SQL = f"""
WITH {CALIBRATE_SAMPLES_SQL_BODY}, {_DUCK_ALLOWED}
SELECT file_id, channel, count(*) AS n_values,
       min(coalesce(CAST(int_value AS DOUBLE), float_value)) AS min_value,
       max(coalesce(CAST(int_value AS DOUBLE), float_value)) AS max_value,
       avg(coalesce(CAST(int_value AS DOUBLE), float_value)) AS mean_value
FROM allowed GROUP BY ALL
"""


def signal_quantiles_approx(calibrated: DataFrame) -> DataFrame:
    """Fleet-wide approximate median, 95th and 99th percentile per channel name.

    ``percentile_approx`` keeps a mergeable sketch per partition, so a
    dominant channel never has to be gathered in one task.
    """
    q = F.percentile_approx("v", [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    return (
        calibrated.select("channel", _number().alias("v"))
        .where(F.col("v").isNotNull())
        .groupBy("channel")
        .agg(F.count(F.lit(1)).alias("n_values"), q.alias("q"))
        .select("channel", "n_values", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"),
                F.col("q")[2].alias("p99"))
    )


def resample_fixed_grid(calibrated: DataFrame) -> DataFrame:
    """Mean physical value of each signal per whole second."""
    return (
        calibrated.select("file_id", "channel", F.floor("t").cast("bigint").alias("bin"), _number().alias("v"))
        .where(F.col("v").isNotNull())
        .groupBy("file_id", "channel", "bin")
        .agg(F.avg("v").alias("mean_value"), F.count(F.lit(1)).alias("n_values"))
    )


RESAMPLE_FIXED_GRID_SQL = f"""
WITH {CALIBRATE_SAMPLES_SQL_BODY}, {_DUCK_ALLOWED}
SELECT file_id, channel, CAST(floor(t) AS BIGINT) AS bin,
       avg(coalesce(CAST(int_value AS DOUBLE), float_value)) AS mean_value, count(*) AS n_values
FROM allowed GROUP BY ALL
"""


def timeline_points_approx(files: DataFrame, recordings: DataFrame, samples: DataFrame) -> DataFrame:
    """Per vehicle: recordings with samples and an estimate of their timeline points.

    Each recording's distinct times go into a HyperLogLog sketch; a vehicle's
    sketches are merged, so no vehicle's points are gathered in one place.
    """
    ok = decoded(recordings).select("file_id")
    sketches = (
        samples.join(ok, "file_id", "left_semi")
        .groupBy("file_id")
        .agg(F.hll_sketch_agg(F.xxhash64("file_id", "t"), HLL_LG_CONFIG_K).alias("sketch"))
    )
    return (
        sketches.join(file_names(files).select("file_id", "vin"), "file_id", "left")
        .groupBy("vin")
        .agg(
            F.count(F.lit(1)).alias("n_recordings"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_points"),
        )
    )


def distance_travelled(calibrated_speed: DataFrame) -> DataFrame:
    """Trapezoid integral of vehicle speed (km/h) over time, in km per recording."""
    v = F.coalesce(F.col("float_value"), F.col("int_value").cast("double"))
    rows = calibrated_speed.select("file_id", "t", v.alias("v")).where(F.col("v").isNotNull())
    w = Window.partitionBy("file_id").orderBy("t")
    area = (F.lag("v").over(w) + F.col("v")) / 2.0 * (F.col("t") - F.lag("t").over(w)) / 3600.0
    return (
        rows.withColumn("area", area)
        .groupBy("file_id")
        .agg(F.count(F.lit(1)).alias("n_values"), F.coalesce(F.sum("area"), F.lit(0.0)).alias("distance_km"))
    )


DISTANCE_TRAVELLED_SQL = f"""
WITH {CALIBRATE_SAMPLES_SQL_BODY}, sp AS (
  SELECT file_id, t, coalesce(float_value, CAST(int_value AS DOUBLE)) AS v FROM calibrated
  WHERE channel = 'VehicleSpeed' AND coalesce(float_value, CAST(int_value AS DOUBLE)) IS NOT NULL
), a AS (
  SELECT file_id, (lag(v) OVER w + v) / 2 * (t - lag(t) OVER w) / 3600 AS area
  FROM sp WINDOW w AS (PARTITION BY file_id ORDER BY t)
)
SELECT file_id, count(*) AS n_values, coalesce(sum(area), 0) AS distance_km FROM a GROUP BY file_id
"""


def gnss_asof_speed(calibrated: DataFrame, speed: str = "VehicleSpeed", latitude: str = "GnssLatitude",
                    longitude: str = "GnssLongitude") -> DataFrame:
    """Each speed sample with the latest position at or before its time.

    An as-of join as one ordered pass: position and speed rows of a recording
    are interleaved by time (positions first at equal times) and the last
    known latitude and longitude are carried forward.
    """
    spd = calibrated.where(F.col("channel") == speed).select(
        "file_id", "t", F.lit(1).alias("kind"),
        F.coalesce(F.col("float_value"), F.col("int_value").cast("double")).alias("speed"),
        F.lit(None).cast("double").alias("lat"), F.lit(None).cast("double").alias("lon"),
    )
    pos = calibrated.where(F.col("channel").isin(latitude, longitude) & F.col("float_value").isNotNull()).select(
        "file_id", "t", F.lit(0).alias("kind"), F.lit(None).cast("double").alias("speed"),
        F.when(F.col("channel") == latitude, F.col("float_value")).alias("lat"),
        F.when(F.col("channel") == longitude, F.col("float_value")).alias("lon"),
    )
    w = Window.partitionBy("file_id").orderBy("t", "kind").rowsBetween(Window.unboundedPreceding, 0)
    return (
        spd.unionByName(pos)
        .select(
            "file_id", "t", "kind", "speed",
            F.last("lat", ignorenulls=True).over(w).alias("latitude"),
            F.last("lon", ignorenulls=True).over(w).alias("longitude"),
        )
        .where(F.col("kind") == 1)
        .drop("kind")
    )


GNSS_ASOF_SPEED_SQL = f"""
WITH {CALIBRATE_SAMPLES_SQL_BODY},
sp AS (SELECT file_id, t, coalesce(float_value, CAST(int_value AS DOUBLE)) AS speed FROM calibrated
       WHERE channel = 'VehicleSpeed'),
lat AS (SELECT file_id, t, float_value AS v FROM calibrated WHERE channel = 'GnssLatitude' AND float_value IS NOT NULL),
lon AS (SELECT file_id, t, float_value AS v FROM calibrated WHERE channel = 'GnssLongitude' AND float_value IS NOT NULL)
SELECT sp.file_id, sp.t, sp.speed, la.v AS latitude, lo.v AS longitude
FROM sp ASOF LEFT JOIN lat la ON la.file_id = sp.file_id AND la.t <= sp.t
        ASOF LEFT JOIN lon lo ON lo.file_id = sp.file_id AND lo.t <= sp.t
"""


def state_intervals(channels: DataFrame, value_labels: DataFrame, samples: DataFrame) -> DataFrame:
    """Runs of an unchanged raw state code of value-to-text channels, with labels.

    The names of such channels are sent to every task, which drops most samples before any shuffle.
    """
    states = (
        distinct_channels(channels)
        .where((F.col("conv_type") == 7) & F.col("raw_kind").isin("u", "i"))
        .select("file_id", "channel")
    )
    named = samples.join(F.broadcast(states.select("channel").distinct()), "channel", "left_semi")
    rows = dedupe_samples(named.join(states, ["file_id", "channel"], "left_semi")).select(
        "file_id", "channel", "t", "raw_int"
    )
    w = Window.partitionBy("file_id", "channel").orderBy("t")
    first = F.row_number().over(w) == 1
    change = F.when(first | ~F.col("raw_int").eqNullSafe(F.lag("raw_int").over(w)), 1).otherwise(0)
    runs = rows.withColumn("change", change).withColumn(
        "run", F.sum("change").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    per_run = runs.groupBy("file_id", "channel", "run").agg(
        F.min("t").alias("start_t"), F.max("t").alias("last_t"), F.max("raw_int").alias("raw_int"),
        F.count(F.lit(1)).alias("n_samples"),
    )
    wr = Window.partitionBy("file_id", "channel").orderBy("run")
    labels = value_labels.dropDuplicates(["file_id", "channel", "raw_int"]).select(
        "file_id", "channel", "raw_int", "label"
    )
    return (
        per_run.withColumn("end_t", F.coalesce(F.lead("start_t").over(wr), F.col("last_t")))
        .join(labels, ["file_id", "channel", "raw_int"], "left")
        .select("file_id", "channel", "start_t", "end_t", "raw_int", "label", "n_samples")
    )


STATE_INTERVALS_SQL = f"""
WITH {FIRSTS_SQL}, st AS (
  SELECT DISTINCT file_id, channel FROM channels WHERE conv_type = 7 AND raw_kind IN ('u', 'i')
), r AS (
  SELECT f.file_id, f.channel, f.t, f.raw_int,
         CASE WHEN row_number() OVER w = 1 OR f.raw_int IS DISTINCT FROM lag(f.raw_int) OVER w THEN 1 ELSE 0 END AS ch
  FROM firsts f JOIN st USING (file_id, channel)
  WINDOW w AS (PARTITION BY f.file_id, f.channel ORDER BY f.t)
), g AS (
  SELECT *, sum(ch) OVER (PARTITION BY file_id, channel ORDER BY t ROWS UNBOUNDED PRECEDING) AS run FROM r
), pr AS (
  SELECT file_id, channel, run, min(t) AS start_t, max(t) AS last_t, max(raw_int) AS raw_int, count(*) AS n_samples
  FROM g GROUP BY ALL
), vl AS (SELECT DISTINCT file_id, channel, raw_int, label FROM value_labels)
SELECT pr.file_id, pr.channel, pr.start_t,
       coalesce(lead(pr.start_t) OVER (PARTITION BY pr.file_id, pr.channel ORDER BY pr.run), pr.last_t) AS end_t,
       pr.raw_int, vl.label, pr.n_samples
FROM pr LEFT JOIN vl ON vl.file_id = pr.file_id AND vl.channel = pr.channel AND vl.raw_int = pr.raw_int
"""


def _recording_ranges(files: DataFrame, recordings: DataFrame, samples: DataFrame) -> DataFrame:
    """Decoded recordings with samples and a vehicle: absolute start and end (s)."""
    ext = samples.groupBy("file_id").agg(F.min("t").alias("first_t"), F.max("t").alias("last_t"))
    start = N.epoch_seconds("start_time")
    return (
        decoded(recordings)
        .select("file_id", "start_time")
        .join(ext, "file_id")
        .join(file_names(files).select("file_id", "vin"), "file_id")
        .where(F.col("vin").isNotNull() & F.col("start_time").isNotNull())
        .select("file_id", "vin", (start + F.col("first_t")).alias("lo"), (start + F.col("last_t")).alias("hi"))
    )


def recording_overlaps(files: DataFrame, recordings: DataFrame, samples: DataFrame,
                       bucket_seconds: float = OVERLAP_BUCKET_SECONDS) -> DataFrame:
    """Pairs of recordings of one vehicle whose time ranges overlap.

    A range join by time buckets: each recording is listed under every bucket
    its range touches, candidates meet on (vin, bucket), and a pair is kept in
    the one bucket that holds the start of the common part. Only recordings
    close in time are compared, never all pairs of a vehicle.
    """
    ranges = _recording_ranges(files, recordings, samples)
    b = F.explode(F.sequence(F.floor(F.col("lo") / bucket_seconds), F.floor(F.col("hi") / bucket_seconds)))
    listed = ranges.select("*", b.alias("bucket"))
    a = listed.alias("a")
    o = listed.alias("b")
    common_lo = F.greatest(F.col("a.lo"), F.col("b.lo"))
    common_hi = F.least(F.col("a.hi"), F.col("b.hi"))
    return (
        a.join(o, (F.col("a.vin") == F.col("b.vin")) & (F.col("a.bucket") == F.col("b.bucket"))
               & (F.col("a.file_id") < F.col("b.file_id")))
        .where((common_hi - common_lo > 0) & (F.col("a.bucket") == F.floor(common_lo / bucket_seconds)))
        .select(
            F.col("a.file_id").alias("file_id_a"), F.col("b.file_id").alias("file_id_b"), F.col("a.vin").alias("vin"),
            (common_hi - common_lo).alias("overlap_seconds"),
        )
    )


_DUCK_RANGES = f"""{_DUCK_VINS},
ext AS (SELECT file_id, min(t) AS first_t, max(t) AS last_t FROM samples GROUP BY file_id),
rng AS (
  SELECT r.file_id, v.vin, epoch_us(r.start_time) / 1000000.0 + e.first_t AS lo,
         epoch_us(r.start_time) / 1000000.0 + e.last_t AS hi
  FROM recordings r JOIN ext e USING (file_id) JOIN vins v USING (file_id)
  WHERE r.decode_error IS NULL AND v.vin IS NOT NULL AND r.start_time IS NOT NULL
)"""

RECORDING_OVERLAPS_SQL = f"""
WITH {_DUCK_RANGES}
SELECT a.file_id AS file_id_a, b.file_id AS file_id_b, a.vin,
       least(a.hi, b.hi) - greatest(a.lo, b.lo) AS overlap_seconds
FROM rng a JOIN rng b ON a.vin = b.vin AND a.file_id < b.file_id
WHERE least(a.hi, b.hi) - greatest(a.lo, b.lo) > 0
"""


def trip_sessions(files: DataFrame, recordings: DataFrame, samples: DataFrame,
                  gap_seconds: float = TRIP_GAP_SECONDS) -> DataFrame:
    """Trip number of each recording: a new trip after a pause above the gap."""
    ext = samples.groupBy("file_id").agg(F.max("t").alias("last_t"))
    start = N.epoch_seconds("start_time")
    recs = (
        decoded(recordings)
        .select("file_id", "start_time")
        .where(F.col("start_time").isNotNull())
        .join(file_names(files).select("file_id", "vin"), "file_id")
        .where(F.col("vin").isNotNull())
        .join(ext, "file_id", "left")
        .select("file_id", "vin", "start_time", start.alias("s"),
                (start + F.coalesce(F.col("last_t"), F.lit(0.0))).alias("e"))
    )
    w = Window.partitionBy("vin").orderBy("start_time", "file_id")
    prev_end = F.max("e").over(w.rowsBetween(Window.unboundedPreceding, -1))
    new_trip = F.when(prev_end.isNull() | (F.col("s") - prev_end > gap_seconds), 1).otherwise(0)
    return (
        recs.withColumn("new_trip", new_trip)
        .withColumn("trip_no", F.sum("new_trip").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
        .select("file_id", "vin", "trip_no")
    )


TRIP_SESSIONS_SQL = f"""
WITH {_DUCK_VINS},
ext AS (SELECT file_id, max(t) AS last_t FROM samples GROUP BY file_id),
recs AS (
  SELECT r.file_id, v.vin, r.start_time, epoch_us(r.start_time) / 1000000.0 AS s,
         epoch_us(r.start_time) / 1000000.0 + coalesce(e.last_t, 0) AS e
  FROM recordings r JOIN vins v USING (file_id) LEFT JOIN ext e USING (file_id)
  WHERE r.decode_error IS NULL AND v.vin IS NOT NULL AND r.start_time IS NOT NULL
), f AS (
  SELECT *, CASE WHEN max(e) OVER (PARTITION BY vin ORDER BY start_time, file_id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) IS NULL
                   OR s - max(e) OVER (PARTITION BY vin ORDER BY start_time, file_id
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > 300 THEN 1 ELSE 0 END AS nt
  FROM recs
)
SELECT file_id, vin, CAST(sum(nt) OVER (PARTITION BY vin ORDER BY start_time, file_id ROWS UNBOUNDED PRECEDING) AS INT)
       AS trip_no
FROM f
"""

"""Channel catalog operators: typing, conversion flags, names and drift.

The catalog has one row per declared channel of a recording (exact repeats
collapse). Output types follow the raw kind, the raw width and the linear
rule's factor and offset:

========================  ===========
raw kind / rule           spark_type
========================  ===========
'f'                       double
fractional factor/offset  double
'u' < 32 bits, 'i' <= 32  int
'u' >= 32, 'i' > 32       bigint
'S'                       string
anything else             null (untypable, no column)
========================  ===========
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalframe.operators.recordings import MF4_FILES_SQL, decoded, file_names
from signalframe.operators.signals import keep_signals

TYPE_RANK = {"string": 0, "int": 1, "bigint": 2, "double": 3}


def distinct_channels(channels: DataFrame) -> DataFrame:
    """One row per (file_id, channel); equal keys are exact copies."""
    return channels.dropDuplicates(["file_id", "channel"])


def decoded_channels(recordings: DataFrame, channels: DataFrame) -> DataFrame:
    """Distinct channels of recordings that decoded."""
    ok = decoded(recordings).select("file_id")
    return distinct_channels(channels.join(ok, "file_id", "left_semi"))


def has_rule() -> Column:
    """True when a linear rule applies: type 1, or type 7 with a default rule."""
    return F.coalesce(
        (F.col("conv_type") == 1) | ((F.col("conv_type") == 7) & F.col("conv_factor").isNotNull()), F.lit(False)
    )


def spark_type() -> Column:
    """Output type name of a channel row (see the module table)."""
    rule = has_rule()
    factor = F.when(rule, F.col("conv_factor"))
    offset = F.when(rule, F.col("conv_offset"))
    fractional = (factor.isNotNull() & (factor % 1 != 0)) | (offset.isNotNull() & (offset % 1 != 0))
    kind, bits = F.col("raw_kind"), F.col("raw_bits")
    return (
        F.when(kind == "f", "double")
        .when(F.coalesce(fractional, F.lit(False)), "double")
        .when(((kind == "u") & (bits < 32)) | ((kind == "i") & (bits <= 32)), "int")
        .when(((kind == "u") & (bits >= 32)) | ((kind == "i") & (bits > 32)), "bigint")
        .when(kind == "S", "string")
    )


def with_types(channels: DataFrame) -> DataFrame:
    return channels.withColumn("spark_type", spark_type()).withColumn("converted", has_rule())


def infer_channel_types(channels: DataFrame) -> DataFrame:
    """Output type of every distinct channel."""
    return with_types(distinct_channels(channels)).select("file_id", "channel", "raw_kind", "raw_bits", "spark_type")


# DuckDB: the catalog with spark_type and converted, for reuse in reference SQL.
TYPED_CHANNELS_SQL = """
chan AS (SELECT DISTINCT * FROM channels),
typed_all AS (
  SELECT *,
    CASE WHEN raw_kind = 'f' THEN 'double'
         WHEN coalesce(conv_type = 1 OR (conv_type = 7 AND conv_factor IS NOT NULL), false)
              AND ((conv_factor IS NOT NULL AND conv_factor % 1 <> 0) OR (conv_offset IS NOT NULL AND conv_offset % 1 <> 0))
              THEN 'double'
         WHEN (raw_kind = 'u' AND raw_bits < 32) OR (raw_kind = 'i' AND raw_bits <= 32) THEN 'int'
         WHEN (raw_kind = 'u' AND raw_bits >= 32) OR (raw_kind = 'i' AND raw_bits > 32) THEN 'bigint'
         WHEN raw_kind = 'S' THEN 'string' END AS spark_type,
    coalesce(conv_type = 1 OR (conv_type = 7 AND conv_factor IS NOT NULL), false) AS converted
  FROM chan
),
dec AS (SELECT file_id FROM recordings WHERE decode_error IS NULL),
typed_dec AS (SELECT * FROM typed_all WHERE file_id IN (SELECT file_id FROM dec))"""

INFER_CHANNEL_TYPES_SQL = f"""
WITH {TYPED_CHANNELS_SQL}
SELECT file_id, channel, raw_kind, raw_bits, spark_type FROM typed_all
"""


def resolve_conversions(channels: DataFrame) -> DataFrame:
    """Typable channels and whether their raw values are converted."""
    return (
        with_types(distinct_channels(channels))
        .where(F.col("spark_type").isNotNull())
        .select("file_id", "channel", "conv_type", "spark_type", "converted")
    )


RESOLVE_CONVERSIONS_SQL = f"""
WITH {TYPED_CHANNELS_SQL}
SELECT file_id, channel, conv_type, spark_type, converted FROM typed_all WHERE spark_type IS NOT NULL
"""


def typed_channels(recordings: DataFrame, channels: DataFrame) -> DataFrame:
    """Typable channels of decoded recordings with their conversion fields."""
    return (
        with_types(decoded_channels(recordings, channels))
        .where(F.col("spark_type").isNotNull())
        .select(
            "file_id", "channel", "ordinal", "raw_kind", "raw_bits", "conv_type", "conv_factor", "conv_offset",
            "spark_type", "converted",
        )
    )


def resolve_column_names(channels: DataFrame) -> DataFrame:
    """Distinct column names for channels whose names differ only in case.

    Within a recording, names equal after lower-casing are ordered by binary
    order; the first keeps its name and the k-th gets the suffix '__k'.
    """
    w = Window.partitionBy("file_id", F.lower("channel")).orderBy("channel")
    k = F.row_number().over(w)
    return (
        distinct_channels(channels)
        .select("file_id", "channel")
        .withColumn("k", k)
        .select(
            "file_id",
            "channel",
            F.when(F.col("k") == 1, F.col("channel")).otherwise(F.concat(F.col("channel"), F.lit("__"), F.col("k"))).alias(
                "column_name"
            ),
        )
    )


RESOLVE_COLUMN_NAMES_SQL = """
WITH chan AS (SELECT DISTINCT file_id, channel FROM channels),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY file_id, lower(channel) ORDER BY channel COLLATE "binary") AS k FROM chan
)
SELECT file_id, channel, CASE WHEN k = 1 THEN channel ELSE channel || '__' || k END AS column_name FROM ranked
"""


def channel_counts(recordings: DataFrame, channels: DataFrame) -> DataFrame:
    """Distinct channel names per decoded recording; 0 when none."""
    counts = decoded_channels(recordings, channels).groupBy("file_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        decoded(recordings)
        .select("file_id")
        .join(counts, "file_id", "left")
        .select("file_id", F.coalesce("n", F.lit(0)).cast("int").alias("n_channels"))
    )


CHANNEL_COUNTS_SQL = """
SELECT r.file_id, CAST(count(DISTINCT c.channel) AS INT) AS n_channels
FROM recordings r LEFT JOIN channels c USING (file_id)
WHERE r.decode_error IS NULL GROUP BY r.file_id
"""


def sample_extent(samples: DataFrame) -> DataFrame:
    """Per (file_id, channel): distinct seq count and the first and last time."""
    return samples.groupBy("file_id", "channel").agg(
        F.count_distinct("seq").alias("n_samples"), F.min("t").alias("first_t"), F.max("t").alias("last_t")
    )


def channel_catalog(recordings: DataFrame, channels: DataFrame, samples: DataFrame) -> DataFrame:
    """Every declared channel of every decoded recording with its sample extent."""
    extent = sample_extent(samples)
    return decoded_channels(recordings, channels).join(extent, ["file_id", "channel"], "left").select(
        "file_id", "channel", "group_index", "ordinal", "raw_kind", "raw_bits", "conv_type", "conv_factor",
        "conv_offset", "unit", F.coalesce("n_samples", F.lit(0)).alias("n_samples"), "first_t", "last_t",
    )


CHANNEL_CATALOG_SQL = """
WITH chan AS (
  SELECT DISTINCT * FROM channels WHERE file_id IN (SELECT file_id FROM recordings WHERE decode_error IS NULL)
), ext AS (
  SELECT file_id, channel, count(DISTINCT seq) AS n_samples, min(t) AS first_t, max(t) AS last_t
  FROM samples GROUP BY ALL
)
SELECT c.file_id, c.channel, c.group_index, c.ordinal, c.raw_kind, c.raw_bits, c.conv_type, c.conv_factor,
       c.conv_offset, c.unit, coalesce(e.n_samples, 0) AS n_samples, e.first_t, e.last_t
FROM chan c LEFT JOIN ext e USING (file_id, channel)
"""


def sampled_channel_keys(samples: DataFrame) -> DataFrame:
    """Distinct (file_id, channel) that hold at least one sample.

    The partial aggregate collapses the sample table to one row per signal
    before any join, so later joins see a catalog-sized input.
    """
    return samples.select("file_id", "channel").distinct()


def empty_channels(recordings: DataFrame, channels: DataFrame, samples: DataFrame) -> DataFrame:
    """Declared channels of decoded recordings that have no samples."""
    return (
        decoded_channels(recordings, channels)
        .join(sampled_channel_keys(samples), ["file_id", "channel"], "left_anti")
        .select("file_id", "channel", "ordinal")
    )


EMPTY_CHANNELS_SQL = """
SELECT DISTINCT c.file_id, c.channel, c.ordinal FROM channels c
WHERE c.file_id IN (SELECT file_id FROM recordings WHERE decode_error IS NULL)
  AND NOT EXISTS (SELECT 1 FROM samples s WHERE s.file_id = c.file_id AND s.channel = c.channel)
"""


def type_report(recordings: DataFrame, channels: DataFrame, signal_lists: DataFrame) -> DataFrame:
    """Type and conversion flag of allowlisted channels, by recording and name."""
    chans = keep_signals(channels, "channel", signal_lists, "allowlist")
    return (
        typed_channels(recordings, chans)
        .select("file_id", "channel", "spark_type", "converted")
        .orderBy("file_id", "channel")
    )


TYPE_REPORT_SQL = f"""
WITH {TYPED_CHANNELS_SQL}
SELECT file_id, channel, spark_type, converted FROM typed_dec
WHERE spark_type IS NOT NULL
  AND channel IN (SELECT signal FROM signal_lists WHERE list_name = 'allowlist')
ORDER BY file_id, channel COLLATE "binary"
"""


def _typed_decoded(recordings: DataFrame, channels: DataFrame) -> DataFrame:
    return typed_channels(recordings, channels).select("file_id", "channel", "spark_type")


def widest_channel_types(recordings: DataFrame, channels: DataFrame) -> DataFrame:
    """One fleet-wide type per channel name: int < bigint < double; text only if all text."""
    rank = F.create_map(*[x for k, v in TYPE_RANK.items() for x in (F.lit(k), F.lit(v))])[F.col("spark_type")]
    names = F.create_map(*[x for k, v in TYPE_RANK.items() for x in (F.lit(v), F.lit(k))])
    agg = _typed_decoded(recordings, channels).groupBy("channel").agg(
        F.max(rank).alias("rank"),
        F.count(F.lit(1)).alias("n_recordings"),
        F.count_distinct("spark_type").cast("int").alias("n_types"),
    )
    return agg.select("channel", names[F.col("rank")].alias("widest_type"), "n_recordings", "n_types")


WIDEST_CHANNEL_TYPES_SQL = f"""
WITH {TYPED_CHANNELS_SQL}
SELECT channel,
       CASE max(CASE spark_type WHEN 'string' THEN 0 WHEN 'int' THEN 1 WHEN 'bigint' THEN 2 ELSE 3 END)
         WHEN 0 THEN 'string' WHEN 1 THEN 'int' WHEN 2 THEN 'bigint' ELSE 'double' END AS widest_type,
       count(*) AS n_recordings, CAST(count(DISTINCT spark_type) AS INT) AS n_types
FROM typed_dec WHERE spark_type IS NOT NULL GROUP BY channel
"""


def type_drift_report(recordings: DataFrame, channels: DataFrame) -> DataFrame:
    """Channel names whose inferred type differs between recordings."""
    per_type = _typed_decoded(recordings, channels).groupBy("channel", "spark_type").agg(
        F.count(F.lit(1)).alias("n_recordings")
    )
    n_types = per_type.groupBy("channel").agg(F.count(F.lit(1)).alias("n_types")).where(F.col("n_types") > 1)
    return per_type.join(n_types.select("channel"), "channel", "left_semi").select("channel", "spark_type", "n_recordings")


TYPE_DRIFT_REPORT_SQL = f"""
WITH {TYPED_CHANNELS_SQL}, per AS (
  SELECT channel, spark_type, count(*) AS n_recordings FROM typed_dec WHERE spark_type IS NOT NULL GROUP BY ALL
)
SELECT * FROM per WHERE channel IN (SELECT channel FROM per GROUP BY channel HAVING count(*) > 1)
"""


def fleet_channel_usage(files: DataFrame, recordings: DataFrame, channels: DataFrame) -> DataFrame:
    """Per channel name: recordings and distinct vehicles that declare it."""
    vins = file_names(files).select("file_id", "vin")
    return (
        decoded_channels(recordings, channels)
        .select("file_id", "channel")
        .join(vins, "file_id", "left")
        .groupBy("channel")
        .agg(F.count(F.lit(1)).alias("n_recordings"), F.count_distinct("vin").alias("n_vehicles"))
    )


FLEET_CHANNEL_USAGE_SQL = """
WITH chan AS (
  SELECT DISTINCT file_id, channel FROM channels
  WHERE file_id IN (SELECT file_id FROM recordings WHERE decode_error IS NULL)
), f AS (
  SELECT file_id, string_split(regexp_replace(regexp_extract(path, '[^/]*$'), '\\.mf4$', ''), '_')[1] AS vin
  FROM recording_files
)
SELECT channel, count(*) AS n_recordings, count(DISTINCT vin) AS n_vehicles
FROM chan LEFT JOIN f USING (file_id) GROUP BY channel
"""


def label_conflicts(recordings: DataFrame, value_labels: DataFrame) -> DataFrame:
    """Codes of a channel that carry different labels in different recordings."""
    ok = decoded(recordings).select("file_id")
    labels = value_labels.join(ok, "file_id", "left_semi").dropDuplicates(["file_id", "channel", "raw_int"])
    per_label = labels.groupBy("channel", "raw_int", "label").agg(F.count(F.lit(1)).alias("n_recordings"))
    multi = (
        per_label.groupBy("channel", "raw_int").agg(F.count(F.lit(1)).alias("n_labels")).where(F.col("n_labels") > 1)
    )
    return per_label.join(multi.select("channel", "raw_int"), ["channel", "raw_int"], "left_semi").select(
        "channel", "raw_int", "label", "n_recordings"
    )


LABEL_CONFLICTS_SQL = """
WITH vl AS (
  SELECT DISTINCT file_id, channel, raw_int, label FROM value_labels
  WHERE file_id IN (SELECT file_id FROM recordings WHERE decode_error IS NULL)
), per AS (SELECT channel, raw_int, label, count(*) AS n_recordings FROM vl GROUP BY ALL)
SELECT * FROM per p WHERE (SELECT count(*) FROM per q WHERE q.channel = p.channel AND q.raw_int = p.raw_int) > 1
"""


def channel_diff(files: DataFrame, recordings: DataFrame, channels: DataFrame) -> DataFrame:
    """Channels added or removed between consecutive recordings of a ring buffer.

    Each recording is paired with its predecessor by one window over the
    per-file table; the channel sets are then compared with one grouped
    aggregate over the union of both sides, not with one join per pair.
    """
    recs = (
        decoded(recordings)
        .select("file_id", "start_time")
        .join(file_names(files).select("file_id", "vin", "ring_buffer"), "file_id")
        .where(F.col("vin").isNotNull() & F.col("ring_buffer").isNotNull())
    )
    w = Window.partitionBy("vin", "ring_buffer").orderBy(F.col("start_time").asc_nulls_last(), "file_id")
    pairs = recs.select("file_id", F.lag("file_id").over(w).alias("prev_file_id")).where(
        F.col("prev_file_id").isNotNull()
    )
    chans = decoded_channels(recordings, channels).select("file_id", "channel")
    later = pairs.join(chans, "file_id").select("file_id", "prev_file_id", "channel", F.lit(1).alias("side"))
    earlier = pairs.join(chans.withColumnRenamed("file_id", "prev_file_id"), "prev_file_id").select(
        "file_id", "prev_file_id", "channel", F.lit(2).alias("side")
    )
    return (
        later.unionByName(earlier)
        .groupBy("file_id", "prev_file_id", "channel")
        .agg(F.min("side").alias("lo"), F.max("side").alias("hi"))
        .where(F.col("lo") == F.col("hi"))
        .select(
            "file_id", "prev_file_id", "channel", F.when(F.col("lo") == 1, "added").otherwise("removed").alias("change")
        )
    )


CHANNEL_DIFF_SQL = f"""
WITH {MF4_FILES_SQL}, recs AS (
  SELECT r.file_id, r.start_time, n.vin, n.ring_buffer
  FROM recordings r JOIN named n USING (file_id)
  WHERE r.decode_error IS NULL AND n.vin IS NOT NULL AND n.ring_buffer IS NOT NULL
), pairs AS (
  SELECT file_id, lag(file_id) OVER (PARTITION BY vin, ring_buffer ORDER BY start_time NULLS LAST, file_id) AS prev_file_id
  FROM recs
), chan AS (SELECT DISTINCT file_id, channel FROM channels)
SELECT p.file_id, p.prev_file_id, c.channel, 'added' AS change
FROM pairs p JOIN chan c ON c.file_id = p.file_id
WHERE p.prev_file_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM chan d WHERE d.file_id = p.prev_file_id AND d.channel = c.channel)
UNION ALL
SELECT p.file_id, p.prev_file_id, c.channel, 'removed' AS change
FROM pairs p JOIN chan c ON c.file_id = p.prev_file_id
WHERE p.prev_file_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM chan d WHERE d.file_id = p.file_id AND d.channel = c.channel)
"""

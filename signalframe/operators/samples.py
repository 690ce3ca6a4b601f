"""Sample-level operators: filtering, deduplication, decoding and calibration.

The sample table is the largest input (one row per raw sample). Every
operator here is a narrow transform or one aggregate whose key includes the
time ``t``; a hot channel therefore spreads over many shuffle partitions, and
exact repeats are combined map-side before the shuffle.

Values follow the channel's conversion:

- 'S' channels give text (trailing NULs dropped, UTF-8, null if invalid);
  when converted, the text is also read as a number where it is one.
- type 1 gives ``factor * raw + offset``: exact bigint arithmetic for integer
  types (overflow is an error, never wrapped), double arithmetic otherwise.
- type 7 on integer raw values gives the code's label when the recording lists
  one, else the default linear rule; without a default rule the code is kept.
- every other channel keeps its raw value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalframe.functions import naming as N
from signalframe.operators.catalog import distinct_channels, has_rule, typed_channels, with_types
from signalframe.operators.recordings import decoded
from signalframe.operators.signals import keep_signals

SAMPLE_COLUMNS = ["file_id", "channel", "seq", "t", "raw_int", "raw_float", "raw_bytes", "valid"]
VALUE_COLUMNS = ["int_value", "float_value", "text_value"]

# DuckDB: the first sample per (file_id, channel, t) by smallest seq.
FIRSTS_SQL = """
firsts AS (
  SELECT * FROM (SELECT DISTINCT * FROM samples)
  QUALIFY row_number() OVER (PARTITION BY file_id, channel, t ORDER BY seq) = 1
)"""


def select_channels(samples: DataFrame, signal_lists: DataFrame) -> DataFrame:
    """Samples of allowlisted signals, copied unchanged (repeats stay)."""
    return keep_signals(samples, "channel", signal_lists, "allowlist").select(*SAMPLE_COLUMNS)


SELECT_CHANNELS_SQL = """
SELECT * FROM samples WHERE channel IN (SELECT signal FROM signal_lists WHERE list_name = 'allowlist')
"""


def drop_invalid_samples(samples: DataFrame) -> DataFrame:
    """Samples the logger did not flag invalid, copied unchanged."""
    return samples.where(F.col("valid")).select(*SAMPLE_COLUMNS)


DROP_INVALID_SAMPLES_SQL = """
SELECT * FROM samples WHERE valid
"""


def distinct_samples(samples: DataFrame) -> DataFrame:
    """One row per (file_id, channel, seq); equal keys are exact copies."""
    return samples.dropDuplicates(["file_id", "channel", "seq"])


def dedupe_samples(samples: DataFrame) -> DataFrame:
    """The first sample (smallest seq) at each time of each signal.

    Times compare as exact doubles. Samples are dealt and sorted by signal of a recording, and
    those whose time equals that of the sample before are dropped. The same shuffle and sort
    serve a join to the signal's channel.
    """
    before = F.lag("t").over(Window.partitionBy("file_id", "channel").orderBy("t", "seq"))
    return samples.withColumn("before", before).where(F.col("before").isNull() | (F.col("before") != F.col("t"))).select(*SAMPLE_COLUMNS)


DEDUPE_SAMPLES_SQL = f"""
WITH {FIRSTS_SQL}
SELECT file_id, channel, seq, t, raw_int, raw_float, raw_bytes, valid FROM firsts
"""


def decode_text(samples: DataFrame) -> DataFrame:
    """Text of every distinct byte-string sample."""
    return (
        distinct_samples(samples.where(F.col("raw_bytes").isNotNull()))
        .select("file_id", "channel", "seq", "t", N.decode_text("raw_bytes").alias("text_value"))
    )


DECODE_TEXT_SQL = """
SELECT DISTINCT file_id, channel, seq, t, try(decode(rtrim_blob)) AS text_value
FROM (SELECT *, CASE WHEN raw_bytes IS NOT NULL THEN
        unhex(regexp_replace(hex(raw_bytes), '^((?:[0-9A-F]{2})*?)(?:00)+$', '\\1')) END AS rtrim_blob
      FROM samples)
WHERE raw_bytes IS NOT NULL
"""


def _factor() -> Column:
    return F.coalesce(F.col("conv_factor"), F.lit(1.0))


def _offset() -> Column:
    return F.coalesce(F.col("conv_offset"), F.lit(0.0))


def nan_to_null(c: Column) -> Column:
    return F.nanvl(c, F.lit(None).cast("double"))


def raw_number() -> Column:
    """The raw value as a double: raw_int, else raw_float."""
    return F.coalesce(F.col("raw_int").cast("double"), F.col("raw_float"))


def linear_int() -> Column:
    """Exact ``factor * raw_int + offset`` for integer types.

    The factor and offset are whole for integer types. Under ANSI mode any
    overflow, of bigint or of int for 'int' channels, raises an error.
    """
    v = F.col("raw_int") * _factor().cast("bigint") + _offset().cast("bigint")
    return F.when(F.col("spark_type") == "int", v.cast("int").cast("bigint")).otherwise(v)


def linear_float() -> Column:
    """``factor * raw + offset`` in double arithmetic; NaN becomes null."""
    return nan_to_null(raw_number() * _factor() + _offset())


def _is_int_type() -> Column:
    return F.col("spark_type").isin("int", "bigint")


def apply_linear(channels: DataFrame, samples: DataFrame) -> DataFrame:
    """Physical values of samples of linear (type 1), typable channels."""
    chans = (
        with_types(distinct_channels(channels))
        .where((F.col("conv_type") == 1) & F.col("spark_type").isNotNull())
        .select("file_id", "channel", "conv_factor", "conv_offset", "spark_type")
    )
    return (
        distinct_samples(samples)
        .join(chans, ["file_id", "channel"])
        .select(
            "file_id",
            "channel",
            "seq",
            "t",
            F.when(_is_int_type(), linear_int()).alias("int_value"),
            F.when(~_is_int_type(), linear_float()).alias("float_value"),
        )
    )


# DuckDB: the catalog with spark_type and the linear rule fields.
_DUCK_TYPES = """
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
)"""

APPLY_LINEAR_SQL = f"""
WITH {_DUCK_TYPES}, s AS (SELECT DISTINCT * FROM samples)
SELECT s.file_id, s.channel, s.seq, s.t,
       CASE WHEN c.spark_type IN ('int', 'bigint') THEN
         s.raw_int * CAST(coalesce(c.conv_factor, 1) AS BIGINT) + CAST(coalesce(c.conv_offset, 0) AS BIGINT) END AS int_value,
       CASE WHEN c.spark_type NOT IN ('int', 'bigint') THEN
         nullif(coalesce(CAST(s.raw_int AS DOUBLE), s.raw_float), 'NaN'::DOUBLE) * coalesce(c.conv_factor, 1)
         + coalesce(c.conv_offset, 0) END AS float_value
FROM s JOIN typed_all c USING (file_id, channel)
WHERE c.conv_type = 1 AND c.spark_type IS NOT NULL
"""


def _labelled_values(rows: DataFrame) -> DataFrame:
    """Values of type-7 integer samples given the joined ``label`` column."""
    has_default = F.col("conv_factor").isNotNull()
    use_label = has_default & F.col("label").isNotNull()
    return rows.select(
        "file_id",
        "channel",
        "seq",
        "t",
        F.when(~has_default, F.col("raw_int")).when(~use_label & _is_int_type(), linear_int()).alias("int_value"),
        F.when(has_default & ~use_label & ~_is_int_type(), linear_float()).alias("float_value"),
        F.when(use_label, F.col("label")).alias("text_value"),
    )


def _labels(value_labels: DataFrame) -> DataFrame:
    return value_labels.dropDuplicates(["file_id", "channel", "raw_int"]).select("file_id", "channel", "raw_int", "label")


def apply_value_labels(channels: DataFrame, value_labels: DataFrame, samples: DataFrame) -> DataFrame:
    """Labels or default-rule values of samples of type-7 integer channels."""
    chans = (
        with_types(distinct_channels(channels))
        .where(
            (F.col("conv_type") == 7) & F.col("raw_kind").isin("u", "i") & F.col("spark_type").isNotNull()
        )
        .select("file_id", "channel", "conv_factor", "conv_offset", "spark_type")
    )
    rows = distinct_samples(samples).join(chans, ["file_id", "channel"]).join(
        _labels(value_labels), ["file_id", "channel", "raw_int"], "left"
    )
    return _labelled_values(rows)


APPLY_VALUE_LABELS_SQL = f"""
WITH {_DUCK_TYPES}, s AS (SELECT DISTINCT * FROM samples), vl AS (SELECT DISTINCT * FROM value_labels),
j AS (
  SELECT s.*, c.conv_factor, c.conv_offset, c.spark_type, vl.label
  FROM s JOIN typed_all c USING (file_id, channel)
  LEFT JOIN vl ON vl.file_id = s.file_id AND vl.channel = s.channel AND vl.raw_int = s.raw_int
  WHERE c.conv_type = 7 AND c.raw_kind IN ('u', 'i') AND c.spark_type IS NOT NULL
)
SELECT file_id, channel, seq, t,
  CASE WHEN conv_factor IS NULL THEN raw_int
       WHEN label IS NULL AND spark_type IN ('int', 'bigint')
         THEN raw_int * CAST(conv_factor AS BIGINT) + CAST(coalesce(conv_offset, 0) AS BIGINT) END AS int_value,
  CASE WHEN conv_factor IS NOT NULL AND label IS NULL AND spark_type NOT IN ('int', 'bigint')
       THEN CAST(raw_int AS DOUBLE) * conv_factor + coalesce(conv_offset, 0) END AS float_value,
  CASE WHEN conv_factor IS NOT NULL THEN label END AS text_value
FROM j
"""


def split_text_numeric(channels: DataFrame, samples: DataFrame) -> DataFrame:
    """Text and number of samples of converted byte-string channels.

    ``number_column`` tells whether the channel has any numeric text; it is a
    per-signal aggregate joined back, so a long signal is combined map-side.
    """
    chans = (
        distinct_channels(channels)
        .where((F.col("raw_kind") == "S") & has_rule())
        .select("file_id", "channel")
    )
    rows = (
        distinct_samples(samples.join(chans, ["file_id", "channel"], "left_semi"))
        .select("file_id", "channel", "seq", "t", N.decode_text("raw_bytes").alias("text_value"))
        .withColumn("num_value", N.numeric_text("text_value"))
    )
    flags = rows.groupBy("file_id", "channel").agg(
        F.max(F.col("num_value").isNotNull()).alias("number_column")
    )
    return rows.join(flags, ["file_id", "channel"]).select(
        "file_id", "channel", "seq", "t", "text_value", "num_value", "number_column"
    )


# DuckDB: text of a sample and its numeric reading.
_DUCK_TEXT = """try(decode(unhex(regexp_replace(hex(raw_bytes), '^((?:[0-9A-F]{2})*?)(?:00)+$', '\\1'))))"""
_DUCK_NUM = """CASE WHEN regexp_full_match(trim(text_value, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                 '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(trim(text_value, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END"""

SPLIT_TEXT_NUMERIC_SQL = f"""
WITH chan AS (
  SELECT DISTINCT file_id, channel FROM channels
  WHERE raw_kind = 'S' AND (conv_type = 1 OR (conv_type = 7 AND conv_factor IS NOT NULL))
), s AS (
  SELECT DISTINCT file_id, channel, seq, t, {_DUCK_TEXT} AS text_value
  FROM samples WHERE (file_id, channel) IN (SELECT (file_id, channel) FROM chan)
), n AS (SELECT *, {_DUCK_NUM} AS num_value FROM s)
SELECT file_id, channel, seq, t, text_value, num_value,
       bool_or(num_value IS NOT NULL) OVER (PARTITION BY file_id, channel) AS number_column
FROM n
"""


def _label_needed() -> Column:
    """True (never null) for rows of type-7 integer channels with a default rule."""
    return F.coalesce(
        (F.col("conv_type") == 7) & F.col("raw_kind").isin("u", "i") & F.col("conv_factor").isNotNull(), F.lit(False)
    )


def with_rules(typed: DataFrame, value_labels: DataFrame) -> DataFrame:
    """Channels with the ``rule`` that gives their samples' values and with their ``labels``, a map by code.

    The rule is chosen once per channel, so that the work per sample stays small enough to be compiled.
    """
    is_coded = (F.col("conv_type") == 7) & F.col("raw_kind").isin("u", "i")
    rule = (
        F.when(F.col("raw_kind") == "S", F.when(F.col("converted"), "number or text").otherwise("text"))
        .when((F.col("conv_type") == 1) | (is_coded & F.col("conv_factor").isNotNull()), F.when(_is_int_type(), "linear int").otherwise("linear float"))
        .when(is_coded | _is_int_type(), "int")
        .when(F.col("spark_type") == "double", "float")
    )
    labels = _labels(value_labels).where(F.col("raw_int").isNotNull()).groupBy("file_id", "channel").agg(
        F.map_from_entries(F.collect_list(F.struct("raw_int", "label"))).alias("labels")
    )
    known = typed.join(labels, ["file_id", "channel"], "left")
    return known.select(
        "file_id", "channel", "spark_type", "conv_factor", "conv_offset", rule.alias("rule"), F.when(_label_needed(), F.col("labels")).alias("labels")
    )


def physical_rows(firsts: DataFrame, ruled: DataFrame) -> DataFrame:
    """Typed, converted values of deduplicated samples, by the rules of their channels (``with_rules``)."""
    rows = firsts.join(ruled, ["file_id", "channel"]).withColumn("label", F.col("labels")[F.col("raw_int")])
    rule, unlabelled = F.col("rule"), F.col("label").isNull()
    text = N.decode_text("raw_bytes")
    int_value = F.when(rule == "int", F.col("raw_int")).when((rule == "linear int") & unlabelled, linear_int())
    float_value = (
        F.when(rule == "float", nan_to_null(raw_number()))
        .when((rule == "linear float") & unlabelled, linear_float())
        .when(rule == "number or text", N.numeric_text(text))
    )
    return rows.select(
        "file_id", "channel", "t", "seq", int_value.alias("int_value"), float_value.alias("float_value"),
        F.when(rule.isin("text", "number or text"), text).otherwise(F.col("label")).alias("text_value"),
    )


def calibrate_samples(
    recordings: DataFrame, channels: DataFrame, value_labels: DataFrame, samples: DataFrame
) -> DataFrame:
    """The physical long table: first sample per signal and time, typed and converted.

    Untypable channels and recordings that failed to decode are left out.
    """
    return physical_rows(dedupe_samples(samples), with_rules(typed_channels(recordings, channels), value_labels))


CALIBRATE_SAMPLES_SQL_BODY = f"""
{_DUCK_TYPES}, {FIRSTS_SQL.strip()},
dec_typed AS (
  SELECT * FROM typed_all
  WHERE spark_type IS NOT NULL AND file_id IN (SELECT file_id FROM recordings WHERE decode_error IS NULL)
), vl AS (SELECT DISTINCT * FROM value_labels),
j AS (
  SELECT f.*, c.raw_kind, c.conv_type, c.conv_factor, c.conv_offset, c.spark_type, c.converted,
         CASE WHEN c.conv_type = 7 AND c.raw_kind IN ('u', 'i') AND c.conv_factor IS NOT NULL THEN vl.label END AS label,
         {_DUCK_TEXT} AS text
  FROM firsts f JOIN dec_typed c USING (file_id, channel)
  LEFT JOIN vl ON vl.file_id = f.file_id AND vl.channel = f.channel AND vl.raw_int = f.raw_int
), v AS (
  SELECT file_id, channel, t, seq,
    CASE WHEN raw_kind = 'S' THEN NULL
         WHEN conv_type = 1 THEN CASE WHEN spark_type IN ('int', 'bigint') THEN
              raw_int * CAST(coalesce(conv_factor, 1) AS BIGINT) + CAST(coalesce(conv_offset, 0) AS BIGINT) END
         WHEN conv_type = 7 AND raw_kind IN ('u', 'i') AND conv_factor IS NULL THEN raw_int
         WHEN conv_type = 7 AND raw_kind IN ('u', 'i') AND label IS NOT NULL THEN NULL
         WHEN conv_type = 7 AND raw_kind IN ('u', 'i') THEN CASE WHEN spark_type IN ('int', 'bigint') THEN
              raw_int * CAST(conv_factor AS BIGINT) + CAST(coalesce(conv_offset, 0) AS BIGINT) END
         WHEN spark_type IN ('int', 'bigint') THEN raw_int END AS int_value,
    CASE WHEN raw_kind = 'S' THEN CASE WHEN converted THEN
              {_DUCK_NUM.replace('text_value', 'text')} END
         WHEN conv_type = 1 THEN CASE WHEN spark_type NOT IN ('int', 'bigint') THEN
              nullif(coalesce(CAST(raw_int AS DOUBLE), raw_float), 'NaN'::DOUBLE) * coalesce(conv_factor, 1)
              + coalesce(conv_offset, 0) END
         WHEN conv_type = 7 AND raw_kind IN ('u', 'i') AND conv_factor IS NULL THEN NULL
         WHEN conv_type = 7 AND raw_kind IN ('u', 'i') AND label IS NOT NULL THEN NULL
         WHEN conv_type = 7 AND raw_kind IN ('u', 'i') THEN CASE WHEN spark_type NOT IN ('int', 'bigint') THEN
              CAST(raw_int AS DOUBLE) * conv_factor + coalesce(conv_offset, 0) END
         WHEN spark_type = 'double' THEN nullif(coalesce(CAST(raw_int AS DOUBLE), raw_float), 'NaN'::DOUBLE) END
      AS float_value,
    CASE WHEN raw_kind = 'S' THEN text
         WHEN conv_type = 7 AND raw_kind IN ('u', 'i') AND conv_factor IS NOT NULL THEN label END AS text_value
  FROM j
), calibrated AS (
  SELECT file_id, channel, t, seq, int_value,
         CASE WHEN isnan(float_value) THEN NULL ELSE float_value END AS float_value, text_value
  FROM v
)"""

CALIBRATE_SAMPLES_SQL = f"""
WITH {CALIBRATE_SAMPLES_SQL_BODY}
SELECT * FROM calibrated
"""


def master_timeline(recordings: DataFrame, samples: DataFrame) -> DataFrame:
    """Distinct (file_id, t) over all samples of decoded recordings, whose ids are sent to every task."""
    ok = decoded(recordings).select("file_id")
    return samples.join(F.broadcast(ok), "file_id", "left_semi").select("file_id", "t").distinct()


MASTER_TIMELINE_SQL = """
SELECT DISTINCT file_id, t FROM samples
WHERE file_id IN (SELECT file_id FROM recordings WHERE decode_error IS NULL)
"""


def absolute_time(recordings: DataFrame, samples: DataFrame) -> DataFrame:
    """Wall-clock time (ms) of each deduplicated sample time of a signal.

    start (microseconds) plus t rounded half away from zero to a microsecond,
    then truncated down to the millisecond.
    """
    starts = recordings.where(F.col("start_time").isNotNull()).select("file_id", "start_time")
    micros = F.unix_micros("start_time") + F.round(F.col("t") * F.lit(1_000_000.0)).cast("bigint")
    return (
        samples.select("file_id", "channel", "t")
        .distinct()
        .join(starts, "file_id")
        .select("file_id", "channel", "t", F.timestamp_millis(N.floor_div(micros, 1000)).alias("abs_time"))
    )


ABSOLUTE_TIME_SQL = """
WITH k AS (SELECT DISTINCT file_id, channel, t FROM samples)
SELECT k.file_id, k.channel, k.t,
       make_timestamp(CAST(floor((epoch_us(r.start_time) + CAST(round(k.t * 1000000) AS BIGINT)) / 1000) AS BIGINT) * 1000)
         AS abs_time
FROM k JOIN recordings r USING (file_id) WHERE r.start_time IS NOT NULL
"""

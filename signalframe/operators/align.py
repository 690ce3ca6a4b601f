"""Alignment of signals on one timeline, gap filling and the wide layout.

The master timeline of a recording is the distinct union of all its sample
times; every channel group contributes, whatever the allowlist. Signals join
it by exact time (no rounding, no interpolation) in ``align_signals``;
``fill_previous`` and ``fill_linear`` give a dense long frame instead.

Filling is one ordered pass per recording: its calibrated rows and timeline points
are sorted by time, and tasks carry each signal's last known value forward.

The wide layout is filled by the tasks themselves: cells are sorted by recording
and time and scattered into Arrow columns, so the plan stays the same however many
columns the fleet has.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalframe.operators.catalog import TYPE_RANK, decoded_channels, typed_channels
from signalframe.operators.recordings import MF4_FILES_SQL, decoded, file_names, recording_meta
from signalframe.operators.samples import (
    CALIBRATE_SAMPLES_SQL_BODY,
    _labels,
    calibrate_samples,
    master_timeline,
)
from signalframe.functions import naming as N
from signalframe.session import saved_table
from signalframe.sources.dense_rows import dense_rows
from signalframe.sources.wide_rows import BATCH_CELLS, Blocks, quoted, recording_stream, wide_tables

META_COLUMNS = ["vin", "ring_buffer", "file_index", "start_time", "t"]


def attach_metadata(files: DataFrame, recordings: DataFrame, samples: DataFrame) -> DataFrame:
    """Every timeline point with vehicle, ring buffer, file index and start (ms)."""
    meta = recording_meta(files, recordings).select("file_id", "vin", "ring_buffer", "file_index", "start_time")
    return master_timeline(recordings, samples).join(meta, "file_id", "left").select(
        "file_id", "t", "vin", "ring_buffer", "file_index", "start_time"
    )


ATTACH_METADATA_SQL = f"""
WITH {MF4_FILES_SQL}
SELECT s.file_id, s.t, n.vin, n.ring_buffer, n.file_index,
       make_timestamp(CAST(floor((epoch_us(r.start_time) + 500) / 1000) AS BIGINT) * 1000) AS start_time
FROM (SELECT DISTINCT file_id, t FROM samples) s
JOIN recordings r USING (file_id) LEFT JOIN named n USING (file_id)
WHERE r.decode_error IS NULL
"""


def preview(files: DataFrame, recordings: DataFrame, samples: DataFrame, n: int = 20) -> DataFrame:
    """The first n timeline rows by base name, file_id and time.

    ``orderBy().limit()`` becomes a per-partition top-n, so only n rows per
    partition reach the final merge.
    """
    names = file_names(files).select("file_id", "base_name")
    return (
        attach_metadata(files, recordings, samples)
        .join(names, "file_id", "left")
        .orderBy("base_name", "file_id", "t")
        .limit(n)
        .select("base_name", "file_id", "t", "vin", "ring_buffer", "file_index", "start_time")
    )


def preview_sql(n: int = 20) -> str:
    return f"""
WITH {MF4_FILES_SQL}
SELECT n.base_name, s.file_id, s.t, n.vin, n.ring_buffer, n.file_index,
       make_timestamp(CAST(floor((epoch_us(r.start_time) + 500) / 1000) AS BIGINT) * 1000) AS start_time
FROM (SELECT DISTINCT file_id, t FROM samples) s
JOIN recordings r USING (file_id) LEFT JOIN named n USING (file_id)
WHERE r.decode_error IS NULL
ORDER BY n.base_name COLLATE "binary", s.file_id, s.t LIMIT {n}
"""


PREVIEW_SQL = preview_sql()


def default_anchors(recordings: DataFrame, channels: DataFrame, samples: DataFrame) -> DataFrame:
    """Per decoded recording: the typable channel with samples and the lowest ordinal."""
    sampled = samples.select("file_id", "channel").distinct()
    return (
        typed_channels(recordings, channels)
        .join(sampled, ["file_id", "channel"], "left_semi")
        .groupBy("file_id")
        .agg(F.min(F.struct("ordinal", "channel")).alias("m"))
        .select("file_id", F.col("m.channel").alias("anchor"))
    )


def anchor_times(recordings: DataFrame, channels: DataFrame, samples: DataFrame, anchor: str | None = None) -> DataFrame:
    """Distinct (file_id, t) of each recording's anchor samples, with the anchor name."""
    if anchor is None:
        anchors = default_anchors(recordings, channels, samples)
    else:
        anchors = decoded_channels(recordings, channels).where(F.col("channel") == anchor).select(
            "file_id", F.col("channel").alias("anchor")
        )
    return (
        samples.select("file_id", "channel", "t")
        .join(F.broadcast(anchors.withColumnRenamed("anchor", "channel")), ["file_id", "channel"], "left_semi")
        .select("file_id", "t", F.col("channel").alias("anchor"))
        .distinct()
    )


def align_to_anchor(
    recordings: DataFrame, channels: DataFrame, value_labels: DataFrame, samples: DataFrame, anchor: str | None = None
) -> DataFrame:
    """Calibrated rows at the anchor's sample times only, in long form."""
    times = anchor_times(recordings, channels, samples, anchor).select("file_id", "t")
    return (
        calibrate_samples(recordings, channels, value_labels, samples)
        .join(times, ["file_id", "t"], "left_semi")
        .select("file_id", "t", "channel", "int_value", "float_value", "text_value")
    )


ALIGN_TO_ANCHOR_SQL = f"""
WITH {CALIBRATE_SAMPLES_SQL_BODY},
sampled AS (SELECT DISTINCT file_id, channel FROM samples),
anch AS (
  SELECT file_id, arg_min(channel, (ordinal, channel)) AS anchor
  FROM dec_typed JOIN sampled USING (file_id, channel) GROUP BY file_id
),
times AS (SELECT DISTINCT s.file_id, s.t FROM samples s JOIN anch a ON a.file_id = s.file_id AND a.anchor = s.channel)
SELECT c.file_id, c.t, c.channel, c.int_value, c.float_value, c.text_value
FROM calibrated c WHERE (c.file_id, c.t) IN (SELECT (file_id, t) FROM times)
"""


def _filled(calibrated: DataFrame, timeline: DataFrame, signals: DataFrame | None) -> DataFrame:
    present = (calibrated if signals is None else signals).select("file_id", "channel").distinct()
    kinds = F.collect_list(F.struct(F.col("channel").alias("name"), F.lit("string").alias("type")))
    return dense_rows(present.groupBy("file_id").agg(kinds.alias("columns")), timeline, calibrated.withColumnRenamed("channel", "target"))


def fill_previous(calibrated: DataFrame, timeline: DataFrame, signals: DataFrame | None = None) -> DataFrame:
    """Each signal's last known value at every timeline point of its recording.

    ``calibrated`` holds the signals to fill (one recording's signals never
    reach another's). Each of the three value columns carries separately.
    ``signals`` (file_id, channel) may name the signals that ``calibrated`` has, which saves a pass over it.
    """
    return _filled(calibrated, timeline, signals)


def fill_linear(calibrated: DataFrame, timeline: DataFrame, signals: DataFrame | None = None) -> DataFrame:
    """Linear interpolation of double values between neighbouring samples.

    Integer and text values carry forward as in ``fill_previous``. Each sample first learns of the
    next one that has a number.
    """
    following = "lead({}) IGNORE NULLS OVER (PARTITION BY file_id, channel ORDER BY t)"
    number_time = F.when(F.col("float_value").isNotNull(), F.col("t"))
    known = calibrated.withColumn("number_t", number_time).select(
        "*", F.expr(following.format("number_t")).alias("next_t"), F.expr(following.format("float_value")).alias("next_value")
    )
    return _filled(known.drop("number_t"), timeline, signals)


_DUCK_FILL = f"""{CALIBRATE_SAMPLES_SQL_BODY},
allowed AS (SELECT * FROM calibrated WHERE channel IN (SELECT signal FROM signal_lists WHERE list_name = 'allowlist')),
tl AS (SELECT DISTINCT file_id, t FROM samples WHERE file_id IN (SELECT file_id FROM recordings WHERE decode_error IS NULL)),
pres AS (SELECT DISTINCT file_id, channel FROM allowed),
grid AS (SELECT tl.file_id, tl.t, p.channel FROM tl JOIN pres p USING (file_id))"""

FILL_PREVIOUS_SQL = f"""
WITH {_DUCK_FILL}
SELECT g.file_id, g.t, g.channel,
  (SELECT a.int_value FROM allowed a WHERE a.file_id = g.file_id AND a.channel = g.channel AND a.t <= g.t
     AND a.int_value IS NOT NULL ORDER BY a.t DESC LIMIT 1) AS int_value,
  (SELECT a.float_value FROM allowed a WHERE a.file_id = g.file_id AND a.channel = g.channel AND a.t <= g.t
     AND a.float_value IS NOT NULL ORDER BY a.t DESC LIMIT 1) AS float_value,
  (SELECT a.text_value FROM allowed a WHERE a.file_id = g.file_id AND a.channel = g.channel AND a.t <= g.t
     AND a.text_value IS NOT NULL ORDER BY a.t DESC LIMIT 1) AS text_value
FROM grid g
"""

FILL_LINEAR_SQL = f"""
WITH {_DUCK_FILL},
fl AS (SELECT file_id, channel, t, float_value FROM allowed WHERE float_value IS NOT NULL),
il AS (SELECT file_id, channel, t, int_value FROM allowed WHERE int_value IS NOT NULL),
tx AS (SELECT file_id, channel, t, text_value FROM allowed WHERE text_value IS NOT NULL),
g2 AS (
  SELECT g.file_id, g.t, g.channel, i.int_value, x.text_value, b.t AS t0, b.float_value AS v0
  FROM grid g
  ASOF LEFT JOIN il i ON i.file_id = g.file_id AND i.channel = g.channel AND i.t <= g.t
  ASOF LEFT JOIN tx x ON x.file_id = g.file_id AND x.channel = g.channel AND x.t <= g.t
  ASOF LEFT JOIN fl b ON b.file_id = g.file_id AND b.channel = g.channel AND b.t <= g.t
), g3 AS (
  SELECT g2.*, a.t AS t1, a.float_value AS v1
  FROM g2 ASOF LEFT JOIN fl a ON a.file_id = g2.file_id AND a.channel = g2.channel AND a.t > g2.t
)
SELECT file_id, t, channel, int_value,
       CASE WHEN t0 IS NULL THEN NULL WHEN t1 IS NULL OR t = t0 THEN v0
            ELSE v0 + (v1 - v0) * (t - t0) / (t1 - t0) END AS float_value,
       text_value
FROM g3
"""


# ---------------------------------------------------------------------------
# Output columns of each recording and the wide layout.


def channel_columns(recordings: DataFrame, channels: DataFrame, value_labels: DataFrame, samples: DataFrame) -> DataFrame:
    """The signal columns each decoded recording's staged file has.

    Rows (file_id, channel, column_name, column_type, source): a typable
    channel with samples gives '<name>'; a converted byte-string channel gives
    '<name>__text' and, if any of its texts is a number, '<name>' as double; a
    converted value-to-text integer channel gives '<name>' and, if any sample
    code has a label, '<name>__text'. ``source`` names the calibrated value
    column that fills it ('int', 'float' or 'text').

    Samples are reduced to the distinct signals, and to the distinct codes of coded
    channels, before they are joined to anything large.
    """
    key = ["file_id", "channel"]
    typed = typed_channels(recordings, channels).select(
        *key, "spark_type", "converted", (F.col("raw_kind") == "S").alias("is_text"),
        F.coalesce((F.col("conv_type") == 7) & F.col("raw_kind").isin("u", "i") & F.col("converted"),
                   F.lit(False)).alias("is_coded"),
    )
    codes = samples.select(*key, "raw_int").join(typed.where("is_coded").select(key), key, "left_semi").distinct()
    labelled = codes.join(_labels(value_labels), [*key, "raw_int"], "left_semi").select(key).distinct()
    texts = samples.where(F.col("raw_bytes").isNotNull()).join(typed.where("is_text AND converted").select(key), key, "left_semi")
    numeric = texts.where(N.numeric_text(N.decode_text("raw_bytes")).isNotNull()).select(key).distinct()
    flags = (
        typed.join(samples.select(key).distinct(), key, "left_semi")
        .join(numeric.withColumn("has_number", F.lit(True)), key, "left")
        .join(labelled.withColumn("has_label", F.lit(True)), key, "left")
    )
    name = F.col("channel")
    text_name = F.concat(name, F.lit("__text"))
    num_source = F.when(F.col("spark_type").isin("int", "bigint"), "int").otherwise("float")
    spec = F.when(
        F.col("is_text") & F.col("converted"),
        F.array(
            F.struct(text_name.alias("column_name"), F.lit("string").alias("column_type"), F.lit("text").alias("source")),
            F.when(F.col("has_number"),
                   F.struct(name.alias("column_name"), F.lit("double").alias("column_type"), F.lit("float").alias("source"))),
        ),
    ).when(
        F.col("is_text"),
        F.array(F.struct(name.alias("column_name"), F.lit("string").alias("column_type"), F.lit("text").alias("source"))),
    ).when(
        F.col("is_coded"),
        F.array(
            F.struct(name.alias("column_name"), F.col("spark_type").alias("column_type"), num_source.alias("source")),
            F.when(F.col("has_label"),
                   F.struct(text_name.alias("column_name"), F.lit("string").alias("column_type"), F.lit("text").alias("source"))),
        ),
    ).otherwise(
        F.array(F.struct(name.alias("column_name"), F.col("spark_type").alias("column_type"), num_source.alias("source")))
    )
    return (
        flags.select("file_id", "channel", F.explode(spec).alias("c"))
        .where(F.col("c").isNotNull())
        .select("file_id", "channel", "c.column_name", "c.column_type", "c.source")
    )


def recording_columns(recordings: DataFrame, channels: DataFrame, value_labels: DataFrame,
                      samples: DataFrame) -> DataFrame:
    """``channel_columns`` with names made unique per recording and an order.

    Channel names that differ only in case get '__k' suffixes (see
    ``resolve_column_names``); a text column follows its channel's name.
    Rows: file_id, channel, target, column_type, source, position.
    """
    from signalframe.operators.catalog import distinct_channels, resolve_column_names

    names = resolve_column_names(channels)
    ordinals = distinct_channels(channels).select("file_id", "channel", "ordinal")
    cols = channel_columns(recordings, channels, value_labels, samples)
    is_text_name = F.col("column_name") != F.col("channel")
    target = F.when(is_text_name, F.concat(F.col("column_name_base"), F.lit("__text"))).otherwise(F.col("column_name_base"))
    return (
        cols.join(names.withColumnRenamed("column_name", "column_name_base"), ["file_id", "channel"])
        .join(ordinals, ["file_id", "channel"])
        .select("file_id", "channel", target.alias("target"), "column_type", "source",
                F.struct("ordinal", "channel", is_text_name.alias("text")).alias("position"))
    )


def column_counts(recordings: DataFrame, channels: DataFrame, value_labels: DataFrame, samples: DataFrame) -> DataFrame:
    """Signal columns and all columns of each decoded recording's staged file."""
    cols = channel_columns(recordings, channels, value_labels, samples)
    counts = cols.groupBy("file_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        decoded(recordings)
        .select("file_id")
        .join(counts, "file_id", "left")
        .select("file_id", F.coalesce("n", F.lit(0)).cast("int").alias("n_signal_columns"))
        .withColumn("n_columns", (F.col("n_signal_columns") + len(META_COLUMNS)).cast("int"))
    )


_DUCK_COLUMNS = f"""{CALIBRATE_SAMPLES_SQL_BODY},
sflags AS (
  SELECT s.file_id, s.channel,
         bool_or(c.raw_kind = 'S' AND c.converted AND
                 {'''CASE WHEN regexp_full_match(trim(txt, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                 '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(trim(txt, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END'''} IS NOT NULL)
           AS has_number,
         bool_or(vl.label IS NOT NULL AND c.conv_type = 7 AND c.raw_kind IN ('u', 'i') AND c.converted) AS has_label
  FROM (SELECT *, try(decode(unhex(regexp_replace(hex(raw_bytes), '^((?:[0-9A-F]{{2}})*?)(?:00)+$', '\\1')))) AS txt
        FROM samples) s
  JOIN dec_typed c USING (file_id, channel)
  LEFT JOIN vl ON vl.file_id = s.file_id AND vl.channel = s.channel AND vl.raw_int = s.raw_int
  GROUP BY ALL
), cols AS (
  SELECT f.file_id, c.channel || '__text' AS column_name FROM sflags f JOIN dec_typed c USING (file_id, channel)
  WHERE c.raw_kind = 'S' AND c.converted
  UNION ALL
  SELECT f.file_id, c.channel FROM sflags f JOIN dec_typed c USING (file_id, channel)
  WHERE NOT (c.raw_kind = 'S' AND c.converted) OR f.has_number
  UNION ALL
  SELECT f.file_id, c.channel || '__text' FROM sflags f JOIN dec_typed c USING (file_id, channel)
  WHERE c.conv_type = 7 AND c.raw_kind IN ('u', 'i') AND c.converted AND f.has_label
)"""

COLUMN_COUNTS_SQL = f"""
WITH {_DUCK_COLUMNS}, n AS (SELECT file_id, count(*) AS n FROM cols GROUP BY file_id)
SELECT r.file_id, CAST(coalesce(n.n, 0) AS INT) AS n_signal_columns, CAST(coalesce(n.n, 0) + 5 AS INT) AS n_columns
FROM recordings r LEFT JOIN n USING (file_id) WHERE r.decode_error IS NULL
"""


# Buckets that the fleet's column names are compared in.
NAME_BUCKETS = 64


def schema_diff(recordings: DataFrame, channels: DataFrame, value_labels: DataFrame, samples: DataFrame) -> DataFrame:
    """Columns that other staged files have and a recording's file lacks.

    The distinct column names are spread over the recordings through a few buckets, as they
    can be too many for one array.
    """
    cols = channel_columns(recordings, channels, value_labels, samples).select("file_id", "column_name")
    bucket = F.pmod(F.xxhash64("column_name"), F.lit(NAME_BUCKETS))
    names = cols.select("column_name").distinct().groupBy(bucket.alias("bucket")).agg(F.collect_list("column_name").alias("names"))
    buckets = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(NAME_BUCKETS - 1).cast("bigint")))
    expanded = decoded(recordings).select("file_id", buckets.alias("bucket")).join(names, "bucket")
    return expanded.select("file_id", F.explode("names").alias("column_name")).join(cols, ["file_id", "column_name"], "left_anti")


SCHEMA_DIFF_SQL = f"""
WITH {_DUCK_COLUMNS}, u AS (SELECT DISTINCT column_name FROM cols)
SELECT r.file_id, u.column_name FROM recordings r, u
WHERE r.decode_error IS NULL
  AND NOT EXISTS (SELECT 1 FROM cols c WHERE c.file_id = r.file_id AND c.column_name = u.column_name)
"""


@dataclass(frozen=True)
class WideColumn:
    """One signal column of the wide layout: its name, Spark type, value source and the number of channels it holds."""

    name: str
    type: str
    source: str
    channels: int = 0


def wide_schema(columns: DataFrame) -> tuple[list[WideColumn], DataFrame]:
    """One schema for a set of recordings, and each channel's target columns.

    Numbers of a name widen int < bigint < double across recordings. Where a
    name is text in some recordings and numeric in others, its text goes to
    '<name>__text'. Names that differ only in case are told apart with '__k'
    suffixes in binary order, because Spark resolves names case-insensitively.
    ``columns`` is read twice. Returns the schema (collected: it is schema-sized) and a mapping
    (file_id, channel, kind, target) with kind 'num' or 'text'.
    """
    rank = F.create_map(*[x for k, v in TYPE_RANK.items() for x in (F.lit(k), F.lit(v))])
    is_text = F.col("source") == "text"
    numeric_names = columns.where(~is_text).groupBy("column_name").agg(F.lit(True).alias("also_numeric"))
    routed = columns.join(numeric_names, "column_name", "left").select(
        "file_id", "channel", "column_type", "source",
        F.when(is_text, "text").otherwise("num").alias("kind"),
        F.when(is_text & F.col("also_numeric").isNotNull(), F.concat(F.col("column_name"), F.lit("__text")))
        .otherwise(F.col("column_name")).alias("logical"),
    )
    summary = routed.groupBy("logical").agg(
        F.max(F.when(F.col("kind") == "num", rank[F.col("column_type")])).alias("num_rank"), F.count("*").alias("channels")
    ).collect()
    inverse = {v: k for k, v in TYPE_RANK.items()}
    logical = sorted(summary, key=lambda r: r["logical"])
    final = dict(zip([r["logical"] for r in logical], _case_unique([r["logical"] for r in logical])))
    schema = [
        WideColumn(final[r["logical"]], "string", "text", r["channels"]) if r["num_rank"] is None
        else WideColumn(final[r["logical"]], inverse[r["num_rank"]], "num", r["channels"])
        for r in logical
    ]
    renamed = {k: v for k, v in final.items() if k != v}
    target = F.col("logical")
    if renamed:
        lookup = F.create_map(*[x for k, v in renamed.items() for x in (F.lit(k), F.lit(v))])
        target = F.coalesce(lookup[F.col("logical")], F.col("logical"))
    return schema, routed.select("file_id", "channel", "kind", target.alias("target"))


def _case_unique(names: list[str]) -> list[str]:
    """Suffix '__k' to names equal to an earlier one after lower-casing."""
    groups: dict[str, list[str]] = {}
    for n in sorted(set(names)):
        groups.setdefault(n.lower(), []).append(n)
    out = {}
    for members in groups.values():
        for k, n in enumerate(members, start=1):
            out[n] = n if k == 1 else f"{n}__{k}"
    return [out[n] for n in names]


def _spread(stream: DataFrame, schema: list[WideColumn]) -> DataFrame:
    """The wide rows of a ``recording_stream``, all with the columns of ``schema``.

    A recording has few of the fleet's columns. Tasks therefore return them in blocks, the most common
    ones together, and leave out the blocks of which a recording has none.
    """
    blocks = Blocks([(c.name, c.type) for c in sorted(schema, key=lambda c: -c.channels)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for step, item in wide_tables(batches, BATCH_CELLS // max(len(schema), 256)):
            if step == "open":
                header, own = item
            elif step == "rows":
                n = len(item)
                columns = {name: item.column(i).combine_chunks() for i, name in enumerate(own.names) if i >= len(META_COLUMNS)}
                arrays = [pa.repeat(pa.scalar(header["file_id"], pa.int64()), n), pa.repeat(pa.scalar(header["folder"][0].get("value"), pa.string()), n)]
                arrays += [item.column(i).combine_chunks() for i in range(len(META_COLUMNS))]
                arrays[5] = arrays[5].cast(pa.timestamp("us", tz="UTC"))
                arrays += blocks.arrays(columns, n)
                yield pa.RecordBatch.from_arrays(arrays, names=["file_id", "output_name", *META_COLUMNS, *(f"b{k}" for k in range(len(blocks.fields)))])

    fixed = "file_id long, output_name string, vin string, ring_buffer string, file_index string, start_time timestamp, t double"
    wide = stream.mapInArrow(run, ", ".join([fixed, *blocks.fields]))
    return wide.selectExpr("file_id", "output_name", *META_COLUMNS, *(f"{blocks.place[c.name]} AS {quoted(c.name)}" for c in schema))


def align_signals(
    files: DataFrame, recordings: DataFrame, channels: DataFrame, value_labels: DataFrame, samples: DataFrame
) -> DataFrame:
    """The wide aligned table: metadata, time and one sparse column per signal of the fleet.

    There is one row per timeline point, also where all signals are null.
    """
    columns = saved_table(channel_columns(recordings, channels, value_labels, samples), "columns")
    schema, mapping = wide_schema(columns)
    types = columns.sparkSession.createDataFrame([(c.name, c.type) for c in schema], "target string, type string")
    own = F.array_sort(F.collect_set(F.struct(F.col("target").alias("name"), "type"))).alias("columns")
    lists = mapping.join(types, "target").groupBy("file_id").agg(own)
    headers = recording_meta(files, recordings).join(lists, "file_id", "left").select(
        "file_id", F.array(F.struct(F.lit("output_name").alias("name"), F.col("output_name").alias("value"))).alias("folder"),
        "vin", "ring_buffer", "file_index", F.unix_millis("start_time").alias("start_ms"), "columns",
    )
    has_number = F.col("int_value").isNotNull() | F.col("float_value").isNotNull()
    cells = calibrate_samples(recordings, channels, value_labels, samples).join(mapping, ["file_id", "channel"]).where(
        F.when(F.col("kind") == "text", F.col("text_value").isNotNull()).otherwise(has_number)
    )
    return _spread(recording_stream(headers, master_timeline(recordings, samples), cells), schema)

"""Per-file operators: landing listing, file names and recording headers.

These tables have one row per uploaded file, so their joins are against
per-file data. AQE turns them into broadcast joins when the measured side is
small and keeps a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalframe.functions import naming as N

# DuckDB fragments shared by the reference SQL of this module. The landing
# listing with base name, stem and '_' tokens of '.mf4' files.
MF4_FILES_SQL = """
files_parsed AS (
  SELECT file_id, path, size_bytes, modified_at, regexp_extract(path, '[^/]*$') AS base_name
  FROM recording_files
), mf4 AS (
  SELECT *, left(base_name, length(base_name) - 4) AS stem,
         string_split(left(base_name, length(base_name) - 4), '_') AS tok
  FROM files_parsed WHERE suffix(base_name, '.mf4')
), named AS (
  SELECT file_id, path, base_name, size_bytes, modified_at, stem,
         tok[1] AS vin,
         CASE WHEN len(tok) >= 2 THEN tok[2] END AS ring_buffer,
         CASE WHEN len(tok) >= 3 THEN tok[3] END AS file_index,
         CASE WHEN len(tok) >= 5 THEN try_strptime(tok[4] || ' ' || tok[5], '%Y-%m-%d %H-%M-%S') END AS name_time,
         replace(replace(stem, ' ', '_'), ':', '_') || '.parquet' AS output_name
  FROM mf4
)"""


def _session_zone(df: DataFrame) -> str:
    return df.sparkSession.conf.get("spark.sql.session.timeZone")


def with_base_name(files: DataFrame) -> DataFrame:
    return files.withColumn("base_name", N.base_name("path"))


def recording_file_rows(files: DataFrame) -> DataFrame:
    """Listing rows whose base name ends in '.mf4', with the base name."""
    return with_base_name(files).where(N.is_recording_name("base_name"))


def list_recording_files(files: DataFrame, pattern: str = "*.mf4") -> DataFrame:
    """Landing files whose base name matches a glob, case-sensitively.

    A pattern that matches nothing gives no rows.
    """
    regex = N.glob_to_regex(pattern)
    return (
        with_base_name(files)
        .where(F.col("base_name").rlike(regex))
        .select("file_id", "path", "base_name", "size_bytes", "modified_at")
    )


LIST_RECORDING_FILES_SQL = f"""
WITH {MF4_FILES_SQL}
SELECT file_id, path, base_name, size_bytes, modified_at FROM mf4
"""


def count_recording_files(files: DataFrame) -> DataFrame:
    """One row with the number of '.mf4' files; 0 when there are none."""
    return recording_file_rows(files).agg(F.count(F.lit(1)).alias("n_files"))


COUNT_RECORDING_FILES_SQL = f"""
WITH {MF4_FILES_SQL}
SELECT count(*) AS n_files FROM mf4
"""


def parse_file_names(files: DataFrame) -> DataFrame:
    """Vehicle, ring buffer, file index and name time of each '.mf4' file."""
    return recording_file_rows(files).select(
        "file_id",
        "base_name",
        N.name_token("base_name", 0).alias("vin"),
        N.name_token("base_name", 1).alias("ring_buffer"),
        N.name_token("base_name", 2).alias("file_index"),
        N.name_time("base_name").alias("name_time"),
    )


PARSE_FILE_NAMES_SQL = f"""
WITH {MF4_FILES_SQL}
SELECT file_id, base_name, vin, ring_buffer, file_index, name_time FROM named
"""


def output_names(files: DataFrame) -> DataFrame:
    """Output file name of each '.mf4' file and whether it collides.

    Equal base names in different folders collide. The count per name is a
    grouped aggregate joined back, so a name shared by many files is combined
    map-side instead of being gathered into one window partition.
    """
    named = recording_file_rows(files).select("file_id", "path", N.output_name("base_name").alias("output_name"))
    counts = named.groupBy("output_name").agg(F.count(F.lit(1)).cast("int").alias("n_same_name"))
    return named.join(counts, "output_name").select(
        "file_id", "path", "output_name", "n_same_name", (F.col("n_same_name") > 1).alias("duplicate")
    )


OUTPUT_NAMES_SQL = f"""
WITH {MF4_FILES_SQL}
SELECT file_id, path, output_name,
       CAST(count(*) OVER (PARTITION BY output_name) AS INT) AS n_same_name,
       count(*) OVER (PARTITION BY output_name) > 1 AS duplicate
FROM named
"""


def decoded(recordings: DataFrame) -> DataFrame:
    """Recordings that decoded (no decode error)."""
    return recordings.where(F.col("decode_error").isNull())


def parse_errors(files: DataFrame, recordings: DataFrame) -> DataFrame:
    """Files that failed to decode, with path and cause."""
    failed = recordings.where(F.col("decode_error").isNotNull()).select("file_id", F.col("decode_error").alias("error"))
    return failed.join(files.select("file_id", "path"), "file_id", "left").select("file_id", "path", "error")


PARSE_ERRORS_SQL = """
SELECT r.file_id, f.path, r.decode_error AS error
FROM recordings r LEFT JOIN recording_files f USING (file_id)
WHERE r.decode_error IS NOT NULL
"""


def recording_headers(recordings: DataFrame) -> DataFrame:
    """Start time (ms), car name and format version of decoded recordings."""
    return decoded(recordings).select(
        "file_id",
        N.round_to_millis("start_time").alias("start_time"),
        N.car_name("header_comment").alias("car_name"),
        "header_comment",
        "mdf_version",
    )


# DuckDB: the car name between the first 'Car: [' and the next ']'.
CAR_NAME_SQL = """CASE WHEN strpos(header_comment, 'Car: [') > 0
       AND strpos(substr(header_comment, strpos(header_comment, 'Car: [') + 6), ']') > 0
  THEN substr(substr(header_comment, strpos(header_comment, 'Car: [') + 6), 1,
              strpos(substr(header_comment, strpos(header_comment, 'Car: [') + 6), ']') - 1) END"""

RECORDING_HEADERS_SQL = f"""
SELECT file_id,
       make_timestamp(CAST(floor((epoch_us(start_time) + 500) / 1000) AS BIGINT) * 1000) AS start_time,
       {CAR_NAME_SQL} AS car_name,
       header_comment, mdf_version
FROM recordings WHERE decode_error IS NULL
"""


def recording_lineage_id(files: DataFrame, recordings: DataFrame) -> DataFrame:
    """Readable id of car name, start time (microseconds) and base name."""
    heads = decoded(recordings).select("file_id", "start_time", N.car_name("header_comment").alias("car_name"))
    names = with_base_name(files).select("file_id", "base_name")
    return heads.join(names, "file_id", "left").select(
        "file_id",
        F.concat_ws(
            " ",
            F.col("car_name"),
            N.format_utc("start_time", "yyyy-MM-dd HH:mm:ss.SSSSSS", _session_zone(recordings)),
            F.col("base_name"),
        ).alias("lineage_id"),
    )


RECORDING_LINEAGE_ID_SQL = f"""
WITH {MF4_FILES_SQL}
SELECT r.file_id,
       concat_ws(' ', {CAR_NAME_SQL.replace('header_comment', 'r.header_comment')},
                 strftime(r.start_time AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f'), f.base_name) AS lineage_id
FROM recordings r LEFT JOIN files_parsed f USING (file_id)
WHERE r.decode_error IS NULL
"""


def upload_delays(files: DataFrame, recordings: DataFrame) -> DataFrame:
    """Hours between recording start and upload; late above 24 hours."""
    delay = (F.unix_micros("modified_at") - F.unix_micros("start_time")) / F.lit(3_600_000_000.0)
    return (
        recordings.where(F.col("start_time").isNotNull())
        .select("file_id", "start_time")
        .join(files.select("file_id", "modified_at"), "file_id")
        .select("file_id", "start_time", "modified_at", delay.alias("delay_hours"))
        .withColumn("late", F.col("delay_hours") > 24)
    )


UPLOAD_DELAYS_SQL = """
SELECT r.file_id, r.start_time, f.modified_at,
       (epoch_us(f.modified_at) - epoch_us(r.start_time)) / 3600000000.0 AS delay_hours,
       (epoch_us(f.modified_at) - epoch_us(r.start_time)) / 3600000000.0 > 24 AS late
FROM recordings r JOIN recording_files f USING (file_id)
WHERE r.start_time IS NOT NULL
"""


def header_clock_offsets(files: DataFrame, recordings: DataFrame) -> DataFrame:
    """Seconds from the header start (truncated to the second) to the name time."""
    parsed = parse_file_names(files).where(F.col("name_time").isNotNull())
    heads = recordings.where(F.col("start_time").isNotNull()).select("file_id", "start_time")
    start_s = N.floor_div(F.unix_micros("start_time"), 1_000_000)
    name_s = N.floor_div(F.unix_micros("name_time"), 1_000_000)
    return parsed.join(heads, "file_id").select("file_id", "vin", (name_s - start_s).alias("offset_seconds"))


HEADER_CLOCK_OFFSETS_SQL = f"""
WITH {MF4_FILES_SQL}
SELECT n.file_id, n.vin,
       CAST(epoch(n.name_time) AS BIGINT) - CAST(floor(epoch_us(r.start_time) / 1000000) AS BIGINT) AS offset_seconds
FROM named n JOIN recordings r USING (file_id)
WHERE r.start_time IS NOT NULL AND n.name_time IS NOT NULL
"""


#: Missing indices that are listed at a time.
GAP_BLOCK = 10_000


def file_index_gaps(files: DataFrame) -> DataFrame:
    """File indices missing between the smallest and largest of a ring buffer.

    Only neighbouring present indices are compared, so the work is the number
    of present files plus the number of missing indices, never the full range.
    A wide gap is listed in blocks, so that it never is one array.
    """
    parsed = parse_file_names(files).where(
        F.col("vin").isNotNull() & F.col("ring_buffer").isNotNull() & F.col("file_index").rlike("^F[0-9]+$")
    )
    # Missing indices are ints, so all numbers beyond that range end a gap at the same place.
    beyond = F.lit(1 << 31).cast("decimal(38,0)")
    number = F.least(F.coalesce(F.substring("file_index", 2, 1 << 30).try_cast("decimal(38,0)"), beyond), beyond)
    numbers = parsed.select("vin", "ring_buffer", number.cast("bigint").alias("n")).distinct()
    w = Window.partitionBy("vin", "ring_buffer").orderBy("n")
    gaps = numbers.withColumn("last", F.lead("n").over(w) - 1).where(F.col("last") > F.col("n"))
    blocks = gaps.select("vin", "ring_buffer", "last", F.explode(F.sequence(F.col("n") + 1, F.col("last"), F.lit(GAP_BLOCK).cast("bigint"))).alias("first"))
    block = F.sequence(F.col("first"), F.least(F.col("last"), F.col("first") + (GAP_BLOCK - 1)))
    return blocks.select("vin", "ring_buffer", F.explode(block.cast("array<int>")).alias("missing_index"))


FILE_INDEX_GAPS_SQL = f"""
WITH {MF4_FILES_SQL}, nums AS (
  SELECT DISTINCT vin, ring_buffer, TRY_CAST(substr(file_index, 2) AS INT) AS n
  FROM named
  WHERE vin IS NOT NULL AND ring_buffer IS NOT NULL AND regexp_full_match(file_index, 'F[0-9]+')
), bounds AS (
  SELECT vin, ring_buffer, min(n) AS lo, max(n) AS hi FROM nums WHERE n IS NOT NULL GROUP BY ALL
), candidates AS (
  SELECT vin, ring_buffer, CAST(unnest(range(lo + 1, hi)) AS INT) AS missing_index FROM bounds
)
SELECT c.* FROM candidates c
WHERE NOT EXISTS (SELECT 1 FROM nums n WHERE n.vin = c.vin AND n.ring_buffer = c.ring_buffer AND n.n = c.missing_index)
"""


def file_names(files: DataFrame) -> DataFrame:
    """Per listed file: base name, the three name tokens and the output name."""
    return with_base_name(files).select(
        "file_id",
        "path",
        "base_name",
        N.name_token("base_name", 0).alias("vin"),
        N.name_token("base_name", 1).alias("ring_buffer"),
        N.name_token("base_name", 2).alias("file_index"),
        N.output_name("base_name").alias("output_name"),
    )


def recording_meta(files: DataFrame, recordings: DataFrame) -> DataFrame:
    """Per decoded recording: name tokens, output name and start time (ms)."""
    return decoded(recordings).select(
        "file_id", N.round_to_millis("start_time").alias("start_time"), F.col("start_time").alias("start_time_us")
    ).join(file_names(files), "file_id", "left")

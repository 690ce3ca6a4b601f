"""Registry of uploads keyed by output name; the newest upload of a name wins.

The registry is a Parquet table written in versions (``version=N`` folders
under its root). Merging a batch of uploads reads the latest version, unions
the batch, keeps per output name the upload with the latest ``modified_at``
(ties go to the larger file_id) and the set of all upload ids, and writes the
next version. Keeping the set of ids, not a counter, makes merging idempotent
and independent of batch order and size: any order and any split of the
uploads give the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe.functions import naming as N
from signalframe.operators.recordings import recording_file_rows
from signalframe.session import new_output_dir
from signalframe.sources.tables import FleetTables

REGISTRY_SCHEMA = (
    "output_name string, file_id bigint, path string, modified_at timestamp, decode_error string, "
    "uploads array<bigint>"
)


def uploads(files: DataFrame, recordings: DataFrame) -> DataFrame:
    """Registry rows of single uploads: '.mf4' files with their output name and decode error."""
    return (
        recording_file_rows(files)
        .join(recordings.select("file_id", "decode_error"), "file_id", "left")
        .select(
            N.output_name("base_name").alias("output_name"), "file_id", "path", "modified_at", "decode_error",
            F.array("file_id").alias("uploads"),
        )
    )


def merge_registry(current: DataFrame, batch: DataFrame) -> DataFrame:
    """One row per output name: the newest upload and every upload id seen."""
    rows = current.unionByName(batch)
    newest = F.max(F.struct("modified_at", "file_id", "path", "decode_error")).alias("w")
    return rows.groupBy("output_name").agg(
        newest, F.array_sort(F.array_distinct(F.flatten(F.collect_list("uploads")))).alias("uploads")
    ).select(
        "output_name", F.col("w.file_id").alias("file_id"), F.col("w.path").alias("path"),
        F.col("w.modified_at").alias("modified_at"), F.col("w.decode_error").alias("decode_error"), "uploads",
    )


def registry_view(registry: DataFrame) -> DataFrame:
    """The registry as reported: output name, winner and number of uploads."""
    return registry.select(
        "output_name", "file_id", "path", "modified_at", "decode_error", F.size("uploads").cast("int").alias("n_uploads")
    )


UPSERT_RECORDING_REGISTRY_SQL = """
WITH f AS (
  SELECT f.file_id, f.path, f.modified_at, r.decode_error,
         replace(replace(left(regexp_extract(f.path, '[^/]*$'), length(regexp_extract(f.path, '[^/]*$')) - 4), ' ', '_'),
                 ':', '_') || '.parquet' AS output_name
  FROM recording_files f LEFT JOIN recordings r USING (file_id)
  WHERE suffix(regexp_extract(f.path, '[^/]*$'), '.mf4')
)
SELECT output_name, arg_max(file_id, (modified_at, file_id)) AS file_id, arg_max(path, (modified_at, file_id)) AS path,
       max(modified_at) AS modified_at, arg_max_null(decode_error, (modified_at, file_id)) AS decode_error,
       CAST(count(*) AS INT) AS n_uploads
FROM f GROUP BY output_name
"""

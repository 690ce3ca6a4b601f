"""Loading the fleet tables.

A table folder holds one Parquet dataset per table: the landing-area listing
(``recording_files``), the decoded headers (``recordings``), the channel
catalog (``channels``), value-to-text tables (``value_labels``), the raw long
samples (``samples``) and the fixed signal lists (``signal_lists``).

Reads are lazy; every operator selects only the columns it needs, so the
Parquet scan prunes the rest and receives pushed filters.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = ("recording_files", "recordings", "channels", "value_labels", "samples", "signal_lists", "channel_ranges")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a table folder."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


class FleetTables:
    """Lazy accessors for the tables of one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @cached_property
    def recording_files(self) -> DataFrame:
        return read_table(self.spark, self.root, "recording_files")

    @cached_property
    def recordings(self) -> DataFrame:
        return read_table(self.spark, self.root, "recordings")

    @cached_property
    def channels(self) -> DataFrame:
        return read_table(self.spark, self.root, "channels")

    @cached_property
    def value_labels(self) -> DataFrame:
        return read_table(self.spark, self.root, "value_labels")

    @cached_property
    def samples(self) -> DataFrame:
        return read_table(self.spark, self.root, "samples")

    @cached_property
    def signal_lists(self) -> DataFrame:
        return read_table(self.spark, self.root, "signal_lists")

    @cached_property
    def channel_ranges(self) -> DataFrame:
        return read_table(self.spark, self.root, "channel_ranges")

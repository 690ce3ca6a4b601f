"""Signal lists: named lists of channel names, which match exactly.

A list is joined like any other table, whatever its length; Spark sends a short one
to every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def signal_table(signal_lists: DataFrame, list_name: str) -> DataFrame:
    """Distinct signals of one list with their smallest position."""
    return (
        signal_lists.where(F.col("list_name") == list_name)
        .groupBy("signal")
        .agg(F.min("position").alias("position"))
    )


def keep_signals(df: DataFrame, column: str, signal_lists: DataFrame, list_name: str) -> DataFrame:
    """Rows whose ``column`` equals a signal of the list exactly."""
    listed = signal_table(signal_lists, list_name).select(F.col("signal").alias("listed_signal"))
    return df.join(listed, F.col(column) == F.col("listed_signal"), "left_semi")

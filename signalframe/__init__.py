"""signalframe: fleet-scale ingestion of vehicle measurement recordings on Spark.

A fleet of loggers uploads `.mf4` recordings. This package turns their decoded,
unconverted long form (recordings, channels, value labels and samples) into
analysis-ready tables: it types and calibrates signals, removes duplicate
samples, aligns signals of different rates on one master timeline, writes one
Parquet file per recording and audits signal coverage and schema drift.

Layout:

- ``sources``: the table loader, the landing-area listing, the binary scan and
  the pluggable decoder job.
- ``functions``: Column expressions for file names, header fields and text.
- ``operators``: DataFrame-to-DataFrame transforms (typing, calibration,
  deduplication, alignment, audits, statistics).
- ``plans``: whole jobs that read a table folder and return a DataFrame,
  including the staging writers.
- ``streaming``: Structured Streaming versions of staging and auditing.
"""

__all__ = ["session"]

"""Spark session helpers.

The library never creates a session behind the caller's back; jobs take the
session they are given. ``build_session`` is a convenience for scripts and
tests. ``shared_dir`` returns the cluster's shared checkpoint folder, which is
where jobs put intermediate tables and default outputs.
"""

from __future__ import annotations

import contextlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """Create (or get) a session with the settings the jobs are tuned for.

    AQE stays on so that joins against small per-recording tables become
    broadcast joins at runtime only when their measured size allows it, and
    skewed shuffle partitions are split.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName("signalframe")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    The setting is read from the session. Only a local session may run without
    it: then a fresh folder is made once and used as the checkpoint directory
    for the rest of the session. A cluster session without the setting is an
    error, because a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    value = sc.getConf().get(CHECKPOINT_KEY, None) or sc.getCheckpointDir()
    if not value:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder shared by all executors")
        value = tempfile.mkdtemp(prefix="signalframe-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(value)
    return value.rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared folder for one job run."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def saved_table(df: DataFrame, name: str) -> DataFrame:
    """The same rows, written once to the shared folder, so that later uses don't compute them again."""
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


@contextlib.contextmanager
def session_conf(spark: SparkSession, **settings: str):
    """Temporarily set session settings around an action, then restore them."""
    previous = {}
    for key, value in settings.items():
        real = key.replace("__", ".")
        previous[real] = spark.conf.get(real, None)
        spark.conf.set(real, value)
    try:
        yield
    finally:
        for real, value in previous.items():
            if value is None:
                spark.conf.unset(real)
            else:
                spark.conf.set(real, value)

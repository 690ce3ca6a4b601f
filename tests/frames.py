"""Comparison of a Spark result with rows computed by DuckDB."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_dir(name: str) -> str:
    """A folder of tables; ``TEST_DATA_DIR`` names the one that holds them all."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def spark_rows(df: DataFrame) -> pd.DataFrame:
    """Collect a small result; timestamps become epoch microseconds."""
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.TimestampType, T.TimestampNTZType)):
            c = F.unix_micros(c.cast("timestamp"))
        elif isinstance(field.dataType, T.BinaryType):
            c = F.hex(c)
        cols.append(c.alias(field.name))
    return df.select(cols).toPandas()


def duck_rows(con, sql: str) -> pd.DataFrame:
    rel = con.sql(sql)
    cols = []
    for name, typ in zip(rel.columns, rel.types):
        quoted = '"' + name.replace('"', '""') + '"'
        t = str(typ).upper()
        if t.startswith("TIMESTAMP"):
            cols.append(f"epoch_us({quoted}) AS {quoted}")
        elif t == "BLOB":
            cols.append(f"hex({quoted}) AS {quoted}")
        else:
            cols.append(quoted)
    return con.sql(f"SELECT {', '.join(cols)} FROM ({sql})").df()


def _normal(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if v is pd.NA or v is pd.NaT:
        return None
    return v


def _rows(frame: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in frame[columns].itertuples(index=False, name=None):
        out.append(tuple(_normal(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, v if v is not None else 0) for v in row)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if a == b:
            return True
        return abs(a - b) <= rel * max(abs(a), abs(b), 1e-300)
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9, ordered: bool = False):
    """Same columns and the same multiset of rows (floats within ``rel``)."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    cols = list(expected.columns)
    a = _rows(actual, cols)
    e = _rows(expected, cols)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    if not ordered:
        a = sorted(a, key=_key)
        e = sorted(e, key=_key)
    for i, (ra, re_) in enumerate(zip(a, e)):
        if not all(_close(x, y, rel) for x, y in zip(ra, re_)):
            raise AssertionError(f"row {i} differs:\n spark  {ra}\n duckdb {re_}")

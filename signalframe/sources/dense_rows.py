"""Last known values of signals at every timeline point, from a sorted stream.

Timeline points travel once per recording, not once per signal. Tasks go through a recording
in order of time, a bounded number of points at a time, and carry each signal's last values on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from signalframe.sources.wide_rows import Recording, recording_stream, wide_tables

# Timeline points that a task fills at a time.
POINTS = 16_384
# The next sample with a number, known to each sample.
NEXT = {"next_t": "double", "next_value": "double"}
_NUMBER = pa.struct([("t", pa.float64()), ("value", pa.float64()), ("next_t", pa.float64()), ("next_value", pa.float64())])
_ROWS = pa.schema([("file_id", pa.int64()), ("t", pa.float64()), ("channel", pa.string()),
                   ("int_value", pa.int64()), ("float_value", pa.float64()), ("text_value", pa.string())])


class _Dense(Recording):
    """Turns the rows of one recording into one row per timeline point and signal."""

    cell_columns = ["t", "target", "int_value", "float_value", "text_value", *NEXT]

    def __init__(self, header: dict, fill: bool):
        super().__init__(header, fill)
        self.points = [np.empty(0)]
        self.known = {name: [pa.nulls(1, pa.int64()), pa.nulls(1, _NUMBER), pa.nulls(1, pa.string())] for name, _ in self.columns}

    def add(self, rows: pa.Table) -> None:
        super().add(rows)
        self.points.append(rows["t"].to_numpy()[rows["kind"].to_numpy() == 1])

    def _scatter(self, grid: np.ndarray, cells: pa.Table) -> pa.Table:
        points = np.concatenate(self.points)
        self.points = [points[points > grid[-1]]]
        points = np.unique(points[points <= grid[-1]])
        _, column = self._places(grid, cells)
        order = np.argsort(column, kind="stable")
        cells = cells.select([c for c in self.cell_columns if c != "target"]).combine_chunks().take(pa.array(order))
        bounds = np.searchsorted(column[order], np.arange(len(self.columns) + 1))
        tables = [self._signal(name, points, cells.slice(bounds[at], bounds[at + 1] - bounds[at])) for at, (name, _) in enumerate(self.columns)]
        return pa.concat_tables(tables) if tables else _ROWS.empty_table()

    def _signal(self, name: str, points: np.ndarray, cells: pa.Table) -> pa.Table:
        whole, number, text = self.known[name]
        if len(cells):
            held = {c: _array(cells[c]) for c in cells.column_names}
            absent = pc.is_null(held["float_value"])
            numbers = pa.StructArray.from_arrays([held["t"], held["float_value"], held["next_t"], held["next_value"]], fields=list(_NUMBER), mask=absent)
            whole, text = (pc.fill_null_forward(pa.concat_arrays([a, held[c]])) for a, c in ((whole, "int_value"), (text, "text_value")))
            # The latest sample with a number; place 0 is the one known before.
            latest = np.maximum.accumulate(np.append(0, np.where(absent.to_numpy(zero_copy_only=False), 0, np.arange(1, len(cells) + 1))))
            number = pa.concat_arrays([number, numbers]).take(pa.array(latest))
        at = pa.array(np.searchsorted(cells["t"].to_numpy(), points, side="right") if len(cells) else np.zeros(len(points), np.int64))
        self.known[name] = [pa.concat_arrays([a.slice(len(a) - 1)]) for a in (whole, number, text)]
        n = len(points)
        values = [whole.take(at), self._number(points, number.take(at)), text.take(at)]
        return pa.Table.from_arrays([pa.repeat(pa.scalar(self.header["file_id"], pa.int64()), n), pa.array(points), pa.repeat(pa.scalar(name), n), *values], schema=_ROWS)

    @staticmethod
    def _number(points: np.ndarray, samples: pa.StructArray) -> pa.Array:
        """The value at each point on the line to the next sample, or the last value where none is given."""
        t0, v0, t1, v1 = samples.flatten()
        t = pa.array(points)
        if t1.null_count == len(t1):
            return v0
        line = pc.add(v0, pc.divide(pc.multiply(pc.subtract(v1, v0), pc.subtract(t, t0)), pc.subtract(t1, t0)))
        return pc.if_else(pc.fill_null(pc.or_(pc.is_null(t1), pc.equal(t, t0)), True), v0, line)


def _array(column: pa.ChunkedArray) -> pa.Array:
    held = column.combine_chunks()
    return pa.concat_arrays(held.chunks) if isinstance(held, pa.ChunkedArray) else held


def dense_rows(headers: DataFrame, timeline: DataFrame, cells: DataFrame) -> DataFrame:
    """Rows (file_id, t, channel, int_value, float_value, text_value) for every point and signal of a recording.

    ``headers``: file_id and columns (array of name/type), the signals to fill. ``cells`` are as in
    ``recording_stream``; numbers lie on the line to ``next_t`` and ``next_value`` where cells have these.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for step, item in wide_tables(batches, POINTS, collector=_Dense):
            if step == "rows":
                yield from item.to_batches()

    rows = "file_id long, t double, channel string, int_value long, float_value double, text_value string"
    return recording_stream(headers, timeline, cells, NEXT).mapInArrow(run, rows)

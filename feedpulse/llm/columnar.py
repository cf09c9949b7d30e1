"""Small helpers for reading Arrow batches inside Spark tasks with bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Bytes of one batch between Spark and a Python worker.  Both hold several copies of a batch at a time.
BATCH_BYTES = 4 << 20


def map_small_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                      schema: str | T.StructType) -> DataFrame:
    """``mapInArrow`` for rows with long values: batches end at :data:`BATCH_BYTES`, not only at a number of rows.

    The limit is a setting of the session and stays in force for its later queries.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return df.mapInArrow(function, schema)


def slices(batches: Iterable[pa.RecordBatch], column: str, most_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the variable-width ``column`` of each piece holds about
    ``most_bytes`` at most (one row at least), however long single values are."""
    for batch in batches:
        values = batch.column(batch.schema.get_field_index(column))
        lengths = pc.fill_null(pc.binary_length(values), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(lengths, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = int(ends[start - 1]) if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def gathered(batches: Iterable[pa.RecordBatch], least_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Join batches until each holds ``least_bytes``, so that work done once per batch meets more repeats in it."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= least_bytes:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()
            held, size = [], 0
    if held:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


def bytes_matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """A binary column whose values all have ``width`` bytes, as a (rows, width) byte matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    first = column.offset * width
    data = np.frombuffer(column.buffers()[2], np.uint8) if len(column) else np.zeros(0, np.uint8)
    start = np.frombuffer(column.buffers()[1], np.int32)[column.offset] if len(column) else first
    return data[start:start + len(column) * width].reshape(-1, width)


def overlapping_tables(batches: Iterable[pa.RecordBatch], rows: int, overlap: int) -> Iterator[pa.Table]:
    """Join a sorted stream of batches into tables of about ``rows`` rows, each
    beginning with the last ``overlap`` rows of the one before it."""
    held: list[pa.RecordBatch] = []
    count, fresh = 0, 0
    for batch in batches:
        held.append(batch)
        count += batch.num_rows
        fresh += batch.num_rows
        if count >= rows:
            table = pa.Table.from_batches(held)
            yield table
            held = table.slice(max(0, table.num_rows - overlap)).combine_chunks().to_batches()
            count, fresh = sum(b.num_rows for b in held), 0
    if fresh:
        yield pa.Table.from_batches(held)


def whole_runs(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, list[int]]]:
    """Regroup a stream of batches sorted by ``keys`` so that no key is split between tables.

    Gives each table with the places where its keys begin, and its length as the last place.
    """
    held: list[pa.RecordBatch] = []

    def bounds(table: pa.Table) -> list[int]:
        change = np.zeros(table.num_rows, bool)
        for key in keys:
            values = table[key].to_numpy()
            change[1:] |= values[1:] != values[:-1]
        return [0, *np.flatnonzero(change).tolist(), table.num_rows]

    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([*held, batch])
        starts = bounds(table)
        if len(starts) > 2:
            yield table.slice(0, starts[-2]), starts[:-1]
        held = table.slice(starts[-2]).to_batches()
    if held:
        table = pa.Table.from_batches(held)
        yield table, [0, table.num_rows]


def runs(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Split a stream of batches sorted by ``keys`` into one table per distinct key."""
    held: list[pa.RecordBatch] = []
    last: tuple | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(batch.schema.get_field_index(k)).to_numpy(zero_copy_only=False) for k in keys]
        change = np.zeros(batch.num_rows, bool)
        for values in columns:
            change[1:] |= values[1:] != values[:-1]
        starts = [0, *np.flatnonzero(change).tolist(), batch.num_rows]
        for start, stop in zip(starts, starts[1:]):
            key = tuple(values[start] for values in columns)
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, stop - start))
            last = key
    if held:
        yield pa.Table.from_batches(held)

"""Helpers for the Arrow batches that Spark passes to Python tasks."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, target_rows: int
) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` into tables of about ``target_rows`` rows, never splitting a key."""
    pending = None
    for batch in batches:
        batch_table = pa.Table.from_batches([batch])
        pending = (
            batch_table if pending is None else pa.concat_tables([pending, batch_table])
        )
        while len(pending) > target_rows:
            keys = pending[key].to_numpy()
            split_index = keys.searchsorted(keys[target_rows - 1], side="right")
            if split_index == len(keys):
                break
            yield pending.slice(0, split_index)
            pending = pending.slice(split_index)
    if pending:
        yield pending


def empty_table(schema: str) -> pa.Table:
    return to_arrow_schema(StructType.fromDDL(schema)).empty_table()


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a float64 matrix."""
    return np.asarray(pc.list_flatten(vectors), np.float64).reshape(len(vectors), -1)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run-length encode ``values``, returning the value and length of each run."""
    run_starts = np.flatnonzero(np.append(len(values) > 0, values[1:] != values[:-1]))
    return values[run_starts], np.diff(run_starts, append=len(values))


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ``[start, stop)`` ranges into parallel arrays of range indices and positions."""
    lengths = stops - starts
    range_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        range_indices,
        np.arange(len(range_indices)) + (stops - lengths.cumsum())[range_indices],
    )


def pack_table(table: pa.Table) -> bytes:
    """Serialize a table to a zstd-compressed Arrow IPC stream."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table.combine_chunks())
    return sink.getvalue().to_pybytes()


def deserialize_table(payload: bytes) -> pa.Table:
    return pa.ipc.open_stream(
        payload, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


def serialize_ndarray(values: np.ndarray) -> bytes:
    """Serialize an array losslessly. Bytes of equal significance are similar, so byte shuffling aids compression."""
    byte_planes = values.ravel().view(np.uint8).reshape(-1, values.itemsize).T.copy()
    metadata = {"type": values.dtype.str, "shape": json.dumps(values.shape)}
    return pack_table(
        pa.table(
            {str(index): plane for index, plane in enumerate(byte_planes)},
            metadata=metadata,
        )
    )


def deserialize_ndarray(payload: bytes) -> np.ndarray:
    table = deserialize_table(payload)
    metadata = table.schema.metadata
    byte_planes = [column.to_numpy() for column in table.columns]
    return (
        np.stack(byte_planes, axis=1)
        .view(metadata[b"type"].decode())
        .reshape(json.loads(metadata[b"shape"]))
    )

"""Conversions between Arrow columns and NumPy arrays, for use inside Spark tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray


def to_contiguous_array(column: ArrowColumn) -> pa.Array:
    """Return the column as a single Arrow array, combining chunks if needed."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def to_numpy(column: ArrowColumn) -> np.ndarray:
    """Convert a numeric or boolean column to a NumPy array."""
    return column.to_numpy(zero_copy_only=False)


def list_lengths(column: ArrowColumn) -> np.ndarray:
    """Return the length of each list, treating null lists as empty."""
    return to_numpy(pc.list_value_length(column).fill_null(0)).astype(np.int64)


def flatten(column: ArrowColumn) -> tuple[np.ndarray, pa.Array]:
    """Flatten a list column, returning each element's parent row index and the flattened values."""
    return (
        np.repeat(np.arange(len(column)), list_lengths(column)),
        to_contiguous_array(column).flatten(),
    )


def to_matrix(column: ArrowColumn, dtype: type = np.float64) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix."""
    lengths = list_lengths(column)
    width = lengths.max(initial=0)
    if (lengths != width).any():
        raise ValueError("The vectors differ in length")
    return (
        to_numpy(to_contiguous_array(column).flatten())
        .astype(dtype)
        .reshape(len(column), width)
    )


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a list column with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel()))


def to_bytes(matrix: np.ndarray) -> pa.Array:
    """Serialize each matrix row to float32 bytes, which Spark transfers several times faster than arrays."""
    rows = np.ascontiguousarray(matrix, dtype="<f4")
    row_type = pa.binary(rows.shape[1] * rows.itemsize)
    return pa.Array.from_buffers(row_type, len(rows), [None, pa.py_buffer(rows)]).cast(
        pa.binary()
    )


def from_bytes(column: ArrowColumn) -> np.ndarray:
    """Return a read-only matrix view of a non-empty column produced by ``to_bytes``."""
    rows = to_contiguous_array(column).cast(pa.binary(len(column[0].as_py())))
    width = rows.type.byte_width // 4
    values = np.frombuffer(
        rows.buffers()[1], "<f4", len(rows) * width, rows.offset * rows.type.byte_width
    )
    return values.reshape(len(rows), width)


def pack_table(table: pa.Table) -> pa.Array:
    """Serialize a table to a single compressed Arrow IPC value, which Spark transfers as opaque bytes."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table.combine_chunks())
    return pa.array([sink.getvalue().to_pybytes()], pa.binary())


def unpack_tables(column: ArrowColumn) -> pa.Table:
    """Deserialize and concatenate the tables in a non-empty column of ``pack_table`` values."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.concat_tables(
        pa.ipc.open_stream(value.as_py(), options=options).read_all()
        for value in column
    )


def release_memory() -> None:
    """Release unused Arrow memory to the OS so that idle workers don't retain it."""
    pa.default_memory_pool().release_unused()


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(lengths.sum())


def sorted_unique(values: ArrowColumn) -> pa.Array:
    """Return the distinct values in ascending order. String ordering matches Spark's."""
    return pc.unique(values).sort()


def index_positions(values: ArrowColumn, index: ArrowColumn) -> np.ndarray:
    """Return the position of each value in ``index``, raising ``KeyError`` if any is missing."""
    positions = pc.index_in(values, value_set=to_contiguous_array(index))
    if positions.null_count:
        raise KeyError(f"{values.filter(positions.is_null())[0]} is unknown")
    return to_numpy(positions).astype(np.int64)

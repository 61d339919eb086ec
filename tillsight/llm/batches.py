"""Helpers for converting text and ragged arrays between Spark, Arrow and NumPy in size-limited batches."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillsight.functions.columns import column


def text_or_empty(col_name: str) -> Column:
    return F.coalesce(column(col_name).cast("string"), F.lit(""))


def to_utf8_bytes(col_name: str) -> Column:
    """Cast a text column to bytes (empty for null), so that ``bytes.split()`` splits on ASCII whitespace only."""
    return text_or_empty(col_name).cast("binary")


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], col_name: str, max_size: int = 2 * 2**20
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has at most ``max_size`` bytes or list items in ``col_name``, or a single row."""
    for batch in batches:
        # Workers are reused, and their allocators would otherwise retain the peak memory of earlier tasks.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()
        yield from slices(batch, col_name, max_size)


def slices(
    batch: pa.RecordBatch, col_name: str, max_size: int
) -> Iterator[pa.RecordBatch]:
    """Split a single batch as described in ``split_batches_by_size``."""
    values = batch[col_name]
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    sizes = pc.list_value_length(values) if is_list else pc.binary_length(values)
    offsets = sizes_to_offsets(sizes.fill_null(0).to_numpy())
    start = 0
    while start < batch.num_rows:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, side="right")) - 1,
        )
        yield batch.slice(start, end - start)
        start = end


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the indices at which any of the equal-length ``keys`` arrays changes value, starting with 0."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_run_start)


def list_array(values: np.ndarray, sizes: Sequence[int] | np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` into consecutive lists of the given ``sizes``."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), pa.array(values)
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a zero-copy Arrow binary array from the bytes of ``values`` between consecutive element ``offsets``."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def binary_values(binary_col: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    """Flatten a binary column without nulls into one NumPy array. This is the inverse of ``binary_array``."""
    combined = binary_col.combine_chunks().cast(pa.large_binary())
    _, offsets, data = combined.buffers()
    start, end = np.frombuffer(offsets, np.int64)[
        [combined.offset, combined.offset + len(combined)]
    ]
    return np.frombuffer(data[start:end], dtype)

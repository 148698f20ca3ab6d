"""Helpers for processing Arrow batches in Python in bounded-size slices."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

_ROW_CONVERSION_BATCH_SIZE = 256


def apply_row_udf(
    func: Callable[..., Any], return_type: str, *columns: Column
) -> Column:
    """Apply ``func`` row by row to ``columns`` using an Arrow UDF."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(*arrays):
        chunks = [pa.array([], arrow_type)]
        for start in range(0, len(arrays[0]), _ROW_CONVERSION_BATCH_SIZE):
            slices = (
                array.slice(start, _ROW_CONVERSION_BATCH_SIZE) for array in arrays
            )
            values = (
                array_slice.to_numpy(zero_copy_only=False) for array_slice in slices
            )
            chunks.append(pa.array(list(map(func, *values)), arrow_type))
        return pa.concat_arrays(chunks)

    return arrow_udf(process_batch, spark_type)(*columns)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a sequence into slices whose total size, excluding the last item, is below ``limit``."""
    slice_ids = (np.cumsum(sizes) - sizes) // limit
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(sizes)]))


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by an integer ``key`` so that no key spans multiple batches."""
    pending = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (pending and pending[0][key][0].as_py() != keys[-1]):
            yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for all pairs."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """View an array of non-null strings as a flat byte array and its value offsets."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """View a contiguous array as an Arrow binary array, split at the given byte offsets."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)

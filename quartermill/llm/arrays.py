"""NumPy and Arrow helpers used inside Spark tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text a task processes at once. Intermediate arrays are tens of times larger than this.
SLICE_BYTES = 2 << 20


def sizes_to_offsets(sizes) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    offsets[1:] = sizes
    return offsets.cumsum()


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + size)``."""
    offsets = sizes_to_offsets(sizes)
    return (starts - offsets[:-1]).repeat(sizes) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def group_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split items into index ranges, each totalling at most ``limit`` plus its last item's size."""
    return pairwise(run_offsets(sizes_to_offsets(sizes)[:-1] // limit).tolist())


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices with about `SLICE_BYTES` of ``column`` data."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy()
        for start, end in group_by_size(sizes, SLICE_BYTES):
            yield batch[start:end]


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a byte view of an array of non-null strings and the offsets into it."""
    _, offsets, data = strings.buffers()
    is_large_type = strings.type in (pa.large_string(), pa.large_binary())
    offsets = np.frombuffer(offsets, np.int64 if is_large_type else np.int32)
    offsets = offsets[strings.offset : strings.offset + len(strings) + 1].astype(
        np.int64
    )
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split a numeric array at ``offsets`` into binary values, which Spark treats as opaque."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpack_binary(column: pa.Array, dtype) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a column created by `pack_binary` into its values and offsets."""
    data, offsets = get_string_buffers(column)
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def to_list_array(values, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)

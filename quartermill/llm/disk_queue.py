"""Record files and an external-memory priority queue backed by a task's local scratch disk."""

import tempfile
from collections.abc import Callable, Iterable, Iterator

import numpy as np

# Records per block. No operation holds more than a few blocks in memory.
BLOCK = 1 << 16
# Maximum number of pivots used to split a priority range in one pass.
FAN_OUT = 64

_LOWEST, _HIGHEST = -(2**62), 2**62


def blocks(size: int, backward: bool = False) -> Iterator[tuple[int, int]]:
    """Split ``[0, size)`` into blocks and yield their (start, stop) bounds."""
    starts = range(0, size, BLOCK)
    return (
        (start, min(start + BLOCK, size))
        for start in (starts[::-1] if backward else starts)
    )


def concat_records(chunks: Iterable[np.ndarray], dtype: np.dtype) -> np.ndarray:
    """Concatenate record arrays as raw bytes, which is much faster than copying field by field."""
    return np.frombuffer(
        bytearray().join(chunk.view(np.uint8) for chunk in chunks), dtype
    )


def sort_by_priority(priorities: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort a block's priorities and return the sorted values and the sort indices."""
    low, high = (
        (int(priorities.min()), int(priorities.max())) if len(priorities) else (0, 0)
    )
    range_bits = (high - low).bit_length()
    index_bits = len(priorities).bit_length()
    # NumPy uses radix sort for 16-bit integers, and sorting values is much faster than argsort.
    if range_bits <= 16:
        order = (priorities - low).astype(np.uint16).argsort(kind="stable")
    elif range_bits + index_bits < 64:
        keys = (priorities.astype(np.int64) - low) << index_bits | np.arange(
            len(priorities)
        )
        order = np.sort(keys) & ((1 << index_bits) - 1)
    else:
        order = priorities.argsort(kind="stable")
    return priorities[order], order


class Tape:
    """An anonymous temporary record file, deleted on garbage collection and never memory-mapped."""

    def __init__(self, dtype, size: int = 0):
        self.dtype = np.dtype(dtype)
        self._size = size
        self._start = 0
        self._file = tempfile.SpooledTemporaryFile(BLOCK)
        self._file.truncate(size * self.dtype.itemsize)

    def __len__(self) -> int:
        return self._size

    def __del__(self) -> None:
        self._file.close()

    def _seek(self, index: int) -> None:
        self._file.seek((self._start + index) * self.dtype.itemsize)

    def write(self, start: int, records: np.ndarray) -> None:
        """Write records beginning at index ``start``."""
        self._seek(start)
        self._file.write(np.ascontiguousarray(records, self.dtype).view(np.uint8))
        self._size = max(self._size, start + len(records))

    def append(self, records: np.ndarray) -> None:
        """Append records to the end of the tape."""
        self.write(self._size, records)

    def read(self, start: int, stop: int) -> np.ndarray:
        """Read the records in ``[start, stop)``, clamping ``stop`` to the tape length."""
        records = np.empty(min(stop, self._size) - start, self.dtype)
        self._seek(start)
        self._file.readinto(records.view(np.uint8))
        return records

    def consume(self, count: int) -> np.ndarray:
        """Remove and return up to ``count`` records from the front."""
        records = self.read(0, count)
        self._start += len(records)
        self._size -= len(records)
        return records

    def consume_last(self, count: int) -> np.ndarray:
        """Remove and return up to ``count`` records from the end, freeing their disk space."""
        records = self.read(max(self._size - count, 0), self._size)
        self._size -= len(records)
        self._file.truncate((self._start + self._size) * self.dtype.itemsize)
        return records

    def look_up(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Read a row of ``width`` records at each start. Each row costs a seek, so use sparingly."""
        buffer = bytearray()
        for start in starts.tolist():
            self._seek(start)
            buffer += self._file.read(width * self.dtype.itemsize)
        return np.frombuffer(buffer, self.dtype).reshape(-1, width)


class DiskQueue:
    """A disk-backed priority queue that pops records of equal priority in FIFO order.

    Records are range-partitioned by priority, and pushes append to one tape per range. The front
    tape is sorted in memory if it fits in a block, streamed if it holds a single priority, and
    otherwise repartitioned into narrower ranges. The expected ``size`` and a ``sample`` of
    priorities determine the initial ranges and affect only performance.
    """

    def __init__(
        self,
        dtype,
        priority_fn: Callable[[np.ndarray], np.ndarray],
        size: int,
        sample: np.ndarray,
    ):
        self.dtype = np.dtype(dtype)
        self._priority = priority_fn
        self._floors = [_LOWEST, _HIGHEST]
        self._tapes = [Tape(dtype)]
        self._narrow_front(size, sample)

    def _narrow_front(self, size: int, sample: np.ndarray) -> None:
        """Repartition the front tape. Each pivot gets its own range to isolate hot priorities."""
        n_pivots = min(4 * size // BLOCK, FAN_OUT)
        pivots = np.sort(sample)[
            np.arange(1, n_pivots + 1) * len(sample) // (n_pivots + 1)
        ]
        lower_bounds = {
            bound for pivot in pivots.tolist() for bound in (pivot, pivot + 1)
        }
        lower_bounds = sorted(lower_bounds - set(self._floors[:2]))
        old_front = self._tapes[0]
        self._floors[1:1] = lower_bounds
        self._tapes[:1] = [Tape(self.dtype) for _ in range(len(lower_bounds) + 1)]
        while len(old_front):
            self.push(old_front.consume(BLOCK))

    def _sorted(self, records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        priorities = np.ascontiguousarray(self._priority(records))
        if (priorities[:-1] <= priorities[1:]).all():
            return records, priorities
        priorities, order = sort_by_priority(priorities)
        return records.take(order), priorities

    def push(self, records: np.ndarray) -> None:
        """Enqueue a block of records."""
        records, priorities = self._sorted(records)
        if len(records) and int(priorities[0]) < self._floors[0]:
            self._floors.insert(0, int(priorities[0]))
            self._tapes.insert(0, Tape(self.dtype))
        offsets = priorities.searchsorted(self._floors)
        for index in np.flatnonzero(np.diff(offsets)).tolist():
            self._tapes[index].append(records[offsets[index] : offsets[index + 1]])

    def pop(self, upper_bound: int = _HIGHEST) -> tuple[np.ndarray, int]:
        """Dequeue up to a block of records with the smallest priorities below ``upper_bound``.

        Return the sorted records and a watermark: popped priorities <= watermark <= remaining ones.
        """
        chunks, capacity = [], BLOCK
        while self._floors[0] < upper_bound:
            front = self._tapes[0]
            if len(front) <= capacity:
                capacity -= len(front)
                chunks.append(front.consume(BLOCK))
                del self._tapes[0], self._floors[0]
            elif capacity < BLOCK:
                break
            elif self._floors[1] == self._floors[0] + 1:
                return front.consume(BLOCK), self._floors[0]
            else:
                indices = np.linspace(
                    0, len(front) - 1, min(len(front), 4 * FAN_OUT), dtype=int
                )
                self._narrow_front(
                    len(front), self._priority(front.look_up(indices, 1).ravel())
                )
        watermark = min(self._floors[0], upper_bound)
        records, priorities = self._sorted(concat_records(chunks, self.dtype))
        count = priorities.searchsorted(np.int64(upper_bound))
        self.push(records[count:])
        return records[:count], watermark

    def drain(self, upper_bound: int = _HIGHEST) -> Iterator[np.ndarray]:
        """Pop blocks until no record has a priority below ``upper_bound``."""
        while len(records := self.pop(upper_bound)[0]):
            yield records


def create_sort_queue(dtype, field: str, size: int, n_values: int) -> DiskQueue:
    """Create a queue that sorts about ``size`` records by a ``field`` spanning ``0 .. n_values``."""
    sample = np.linspace(0, n_values, 4 * FAN_OUT, dtype=np.int64)
    return DiskQueue(dtype, lambda records: records[field], size, sample)

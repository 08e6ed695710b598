"""Name LMS substrings by rank, for the next recursion level of induced suffix sorting (SA-IS).

An LMS substring runs from one leftmost S-type (LMS) position to the next, inclusive. Substrings are
sorted one key at a time (MSD radix sort): through a disk queue until those with a common prefix
fit in a block, then in memory.
"""

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np

from quartermill.llm.arrays import run_offsets
from quartermill.llm.disk_queue import (
    DiskQueue,
    Tape,
    sort_by_priority,
    create_sort_queue,
)
from quartermill.llm.induction import CARRIED_KEYS, DiskText, get_key_windows


def _iter_lms_substrings(text: DiskText, fields: list) -> Iterator[np.ndarray]:
    for block in text.scan():
        records = np.empty(len(block.positions), fields)
        records["position"], records["keys"] = block.positions, get_key_windows(
            block.keys, block.valleys
        )
        yield records


def _refill_keys(
    text: DiskText, substrings: np.ndarray, rows: np.ndarray | slice, depth: int
) -> None:
    """Load the next keys for the selected substrings once their buffered keys are exhausted."""
    if depth and depth % CARRIED_KEYS == 0:
        substrings["keys"][rows] = text.look_up(
            substrings["position"][rows] + depth, CARRIED_KEYS
        )


def _sort_in_memory(
    text: DiskText, substrings: np.ndarray, depth: int, prev_is_l_type: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Sort substrings that share their first ``depth`` keys.

    Return their positions in sorted order and a mask of those that differ from their predecessor.
    """
    order = np.arange(len(substrings))
    is_new = np.zeros(len(substrings), bool)
    slots = order.copy()
    groups = np.zeros(len(order), np.int64)
    prev_is_l_type = np.full(len(order), prev_is_l_type)
    while len(slots):
        keys = substrings["keys"][:, depth % CARRIED_KEYS][order[slots]]
        keys, key_order = sort_by_priority(groups * text.n_keys + keys)
        order[slots] = order[slots[key_order]]
        runs, is_s_type = run_offsets(keys), keys & 1 > 0
        is_new[slots[runs[:-1]]] = True
        sizes = np.diff(runs)
        tied = np.flatnonzero((sizes > 1).repeat(sizes) & ~(prev_is_l_type & is_s_type))
        slots = slots[tied]
        groups = np.arange(len(sizes)).repeat(sizes)[tied]
        prev_is_l_type = ~is_s_type[tied]
        depth += 1
        _refill_keys(text, substrings, order[slots], depth)
    return substrings["position"][order], is_new


def _sort_lms_substrings(text: DiskText) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield LMS positions in substring order, with a mask marking each new distinct substring."""
    fields = [("position", text.index_type), ("keys", text.key_type, CARRIED_KEYS)]

    def build_queue(chunks: Iterable[np.ndarray], depth: int, size: int) -> DiskQueue:
        column = depth % CARRIED_KEYS
        queue = DiskQueue(
            fields, lambda rows: rows["keys"][:, column], size, text.sample
        )
        for chunk in chunks:
            _refill_keys(text, chunk, slice(None), depth)
            queue.push(chunk)
        return queue

    # Each queue extends the common prefix by one key; its flag records whether that key is L-type.
    stack = [
        (build_queue(_iter_lms_substrings(text, fields), 0, text.size // 3), False)
    ]
    while stack:
        (queue, prev_is_l_type), depth = stack[-1], len(stack) - 1
        batch, limit = queue.pop()
        if not len(batch):
            stack.pop()
        elif limit > int(batch["keys"][0, depth % CARRIED_KEYS]):
            yield _sort_in_memory(text, batch, depth, prev_is_l_type)
        elif prev_is_l_type and limit & 1:
            yield batch["position"], np.arange(len(batch)) == 0
            for duplicates in queue.drain(limit + 1):
                yield duplicates["position"], np.zeros(len(duplicates), bool)
        else:
            bucket = chain([batch], queue.drain(limit + 1))
            stack.append(
                (build_queue(bucket, depth + 1, 2 * len(batch)), limit & 1 == 0)
            )


def name_lms_substrings(text: DiskText) -> tuple[Tape, int]:
    """Return the ranks of the LMS substrings in text order, and the number of distinct ranks."""
    fields = [("position", text.index_type), ("name", text.index_type)]
    position_queue = create_sort_queue(fields, "position", text.size // 3, text.size)
    n_names = 0
    for positions, is_new in _sort_lms_substrings(text):
        records = np.empty(len(positions), fields)
        records["position"], records["name"] = positions, n_names - 1 + np.cumsum(
            is_new
        )
        n_names += int(is_new.sum())
        position_queue.push(records)
    names = Tape(text.index_type)
    for records in position_queue.drain():
        names.append(records["name"])
    return names, n_names

"""Induce the order of all suffixes from the sorted LMS suffixes in two passes over a disk queue.

A suffix is *S-type* if it is smaller than the next suffix and *L-type* otherwise; a leftmost S-type
(*LMS*) suffix is an S-type suffix that follows an L-type one. Each dequeued suffix pushes the
suffix that starts one symbol earlier. An ascending pass seeded with the LMS suffixes sorts the
L-type suffixes, and a descending pass then sorts the S-type ones.

Each tuple carries all the state this needs (Bingmann, Fischer and Osipov 2013): the symbols before
its suffix, and its longest common prefix (LCP) with the previous tuple. A pass therefore uses
sequential I/O, and only seeks in the text when a run of one suffix type exhausts the carried
symbols.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from quartermill.llm import disk_queue
from quartermill.llm.arrays import sizes_to_offsets, run_offsets
from quartermill.llm.disk_queue import (
    DiskQueue,
    Tape,
    blocks,
    sort_by_priority,
    concat_records,
)

CARRIED_KEYS = 10
# Limits on expanding a popped batch in memory: total size in blocks, and depth in symbols.
MAX_UNFOLDED_BLOCKS = 3
MAX_GENERATIONS = 1024

_UNKNOWN = -1


def get_key_windows(keys: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return a window of `CARRIED_KEYS` keys from each start offset."""
    packed = sliding_window_view(keys, CARRIED_KEYS).view(
        f"V{keys.itemsize * CARRIED_KEYS}"
    )
    return packed[:, 0][starts][..., None].view(keys.dtype)


class TextBlock(NamedTuple):
    """A block's LMS ``positions`` in the text, and its ``keys`` with context on both sides.

    ``valleys`` holds the offsets of the block's LMS suffixes in ``keys``, and ``later`` holds the
    offsets of the LMS suffixes in the trailing context.
    """

    positions: np.ndarray
    keys: np.ndarray
    valleys: np.ndarray
    later: np.ndarray


class DiskText:
    """A disk-backed text. A position's key is twice its symbol, plus one for an S-type suffix."""

    def __init__(self, symbols: Tape, n_symbols: int, max_prefix: int):
        self.size = len(symbols)
        self.n_keys = 2 * n_symbols
        self.max_prefix = max_prefix
        self.index_type = np.int32 if self.size < 2**31 else np.int64
        self.key_type = np.result_type(np.int16, np.min_scalar_type(-self.n_keys))
        self.tuple_type = np.dtype(
            [
                # The suffix's own key and then those before it, of which n_keys are still valid.
                ("keys", self.key_type, CARRIED_KEYS),
                ("n_keys", np.int16),
                # Run length of the suffix's first symbol.
                ("run", np.int16),
                ("prefix", np.int16),
                # Minimum LCP dequeued after this tuple's source, within the step that pushed it.
                ("least_after", np.int16),
                ("step", np.int32),
                ("position", self.index_type),
            ]
        )
        # The text is cyclic: its first symbol is preceded by its last, which is S-type.
        self._keys = Tape(self.key_type, CARRIED_KEYS + self.size)
        self._keys.write(0, np.arange(CARRIED_KEYS) == CARRIED_KEYS - 1)
        self._keys.append(np.zeros(2 * max_prefix + CARRIED_KEYS))
        next_key, samples = 1, []
        stride = max(self.size // (16 * disk_queue.FAN_OUT), 1)
        for start, stop in blocks(self.size, backward=True):
            chunk = symbols.read(start, stop).astype(self.key_type)
            next_symbols = np.append(chunk[1:], next_key >> 1)
            is_s_type = np.append(chunk < next_symbols, next_key & 1 > 0)
            run_ends = np.where(
                chunk != next_symbols, np.arange(len(chunk)), len(chunk)
            )
            keys = 2 * chunk + is_s_type[np.minimum.accumulate(run_ends[::-1])[::-1]]
            self._keys.write(CARRIED_KEYS + start, keys)
            next_key = keys[0]
            samples += keys[-start % stride :: stride].tolist()
        self.sample = np.array(samples)

    def scan(self) -> Iterator[TextBlock]:
        """Yield the text's blocks in order, with their LMS positions."""
        for start, stop in blocks(self.size):
            keys = self._keys.read(start, stop + self.max_prefix + 2 * CARRIED_KEYS)
            is_s_type = keys[CARRIED_KEYS - 1 :] & 1
            lms_offsets = np.flatnonzero(is_s_type[1:] > is_s_type[:-1])
            in_block, trailing = np.split(
                lms_offsets, [lms_offsets.searchsorted(stop - start)]
            )
            yield TextBlock(
                start + in_block, keys, CARRIED_KEYS + in_block, CARRIED_KEYS + trailing
            )

    def look_up(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Read ``width`` keys from each start position using random access."""
        return self._keys.look_up(CARRIED_KEYS + starts.astype(np.int64), width)

    def one_longer(self, tuples: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return tuples for the suffixes that start one symbol before those in ``rows``."""
        extended = tuples.take(rows)
        keys = extended["keys"]
        extended["run"] = np.minimum(
            extended["run"] * (keys[:, 0] == keys[:, 1]) + 1, self.max_prefix
        )
        packed_dtype = f"V{keys.itemsize * (CARRIED_KEYS - 1)}"
        keys[:, :-1].view(packed_dtype)[:] = keys[:, 1:].view(packed_dtype).copy()
        extended["position"] -= 1
        extended["n_keys"] -= 1
        if len(exhausted := np.flatnonzero(extended["n_keys"] < 2)):
            starts = extended["position"][exhausted] - (CARRIED_KEYS - 1)
            keys[exhausted] = self.look_up(starts, CARRIED_KEYS)[:, ::-1]
            extended["n_keys"][exhausted] = CARRIED_KEYS
        return extended


def _range_minima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return the minimum of each non-empty range, using a sparse table."""
    # The float exponent gives floor(log2(length)).
    levels = ((stops - starts).astype(np.float32).view(np.int32) >> 23) - 127
    table = np.empty((levels.max(initial=0) + 1, len(values)), values.dtype)
    table[0] = values
    for level in range(1, len(table)):
        half = 1 << level - 1
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    rows = levels * len(values)
    return np.minimum(
        table.take(rows + starts), table.take(rows + stops - (1 << levels))
    )


def _compute_dequeue_order(priorities: np.ndarray, sources: np.ndarray) -> np.ndarray:
    """Rank tuples by priority, then by their source's dequeue order, with popped tuples first.

    A popped tuple has source -1. Ties are resolved by pointer doubling, so a long run of one symbol
    needs few iterations.
    """
    sorted_priorities, order = sort_by_priority(priorities)
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.arange(len(order))
    slots = np.flatnonzero(sources[order] >= 0)
    tied = order[slots]
    keys = sorted_priorities[slots]
    ancestors = sources.copy()
    while len(tied):
        runs = run_offsets(keys)
        sizes = np.diff(runs)
        ranks[tied] = slots[runs[:-1]].repeat(sizes)
        unresolved = np.flatnonzero(sizes.repeat(sizes) > 1)
        tied, slots = tied[unresolved], slots[unresolved]
        keys, order = sort_by_priority(
            ranks[tied] * len(ranks) + ranks[ancestors[tied]]
        )
        ancestors[tied] = ancestors[ancestors[tied]]
        tied = tied[order]
    return ranks


class _InductionPass:
    """One induction pass. Descending passes complement keys, so induced priorities are even."""

    def __init__(self, text: DiskText, descending: bool):
        self._text = text
        self._flip = flip = -int(descending)
        self._queue = DiskQueue(
            text.tuple_type,
            lambda rows: rows["keys"][:, 0] ^ flip,
            text.size,
            text.sample ^ flip,
        )
        self._least_of_step = np.zeros(0, np.int16)
        self._last = np.zeros(1, text.tuple_type)
        self._last["keys"] = -1

    def run(self, seeds: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
        for tuples in seeds:
            self._queue.push(tuples)
        while (tuples := self._step()) is not None:
            yield tuples

    def _step(self) -> np.ndarray | None:
        """Dequeue the next batch of tuples with their LCPs, and push the tuples they induce."""
        if not (expanded := self._unfold()):
            return None
        generations, sources = expanded
        boundaries = sizes_to_offsets(list(map(len, generations)))[1:-1]
        generation_ranks = []
        tuples = (
            concat_records(generations, self._text.tuple_type)
            if len(boundaries)
            else generations[0]
        )
        generations.clear()
        if len(boundaries):
            tuples["step"][boundaries[0] :] = len(self._least_of_step)
            tuples["prefix"][boundaries[0] :] = self._text.max_prefix
            ranks = _compute_dequeue_order(tuples["keys"][:, 0] ^ self._flip, sources)
            order = np.empty_like(ranks)
            order[ranks] = np.arange(len(ranks))
            tuples = tuples.take(order)
            sources = np.append(ranks, -1)[sources[order]]
            generation_ranks = np.split(ranks, boundaries)[1:]
        lcps = self._carried_prefixes(tuples)
        self._induce_prefixes(tuples, lcps, sources, generation_ranks)
        tuples["prefix"] = lcps
        self._push_longer(tuples, lcps, sources)
        self._least_of_step = np.append(self._least_of_step, lcps.min())
        self._last = tuples[-1:].copy()
        return tuples

    def _unfold(self) -> tuple[list[np.ndarray], np.ndarray] | None:
        """Pop a batch and expand the induced generations that sort before all queued tuples.

        If the expansion is too large, retry with a narrower priority range. Within a single
        priority the generations are dequeued in order, so it is safe to stop after any of them.
        """
        batch, limit = self._queue.pop()
        while len(batch):
            generations, sources, size = [batch], [np.full(len(batch), -1)], len(batch)
            capacity = MAX_UNFOLDED_BLOCKS * disk_queue.BLOCK
            while size < capacity and len(generations) < MAX_GENERATIONS:
                next_priorities = generations[-1]["keys"][:, 1] ^ self._flip
                rows = np.flatnonzero(
                    (next_priorities & 1 == 0) & (next_priorities < limit)
                )
                if not len(rows):
                    return generations, np.concatenate(sources)
                sources.append(size - len(generations[-1]) + rows)
                generations.append(self._text.one_longer(generations[-1], rows))
                size += len(rows)
            priorities = (
                np.concatenate([gen["keys"][:, 0] for gen in generations]) ^ self._flip
            )
            min_priority = int(priorities[0])
            if limit <= min_priority + 1:
                return generations, np.concatenate(sources)
            self._queue.push(batch)
            batch, limit = self._queue.pop(
                max(int(np.sort(priorities)[size // 2]), min_priority + 1)
            )
        return None

    def _carried_prefixes(self, tuples: np.ndarray) -> np.ndarray:
        """Return the stored LCPs, corrected for tuples pushed separately from their predecessor."""
        keys = np.concatenate([self._last["keys"][:, 0], tuples["keys"][:, 0]])
        steps, runs, min_lcp_after = (
            np.concatenate([self._last[field], tuples[field]])
            for field in ("step", "run", "least_after")
        )
        key_diff = keys[1:] ^ keys[:-1]
        lcps = tuples["prefix"] * (key_diff == 0)
        # L-type and S-type suffixes with the same first symbol diverge where the shorter run ends.
        type_boundaries = np.flatnonzero(key_diff == 1)
        lcps[type_boundaries] = np.minimum(
            runs[type_boundaries], runs[type_boundaries + 1]
        )

        resumed = np.flatnonzero((key_diff == 0) & (steps[1:] != steps[:-1]))
        min_lcps = min_lcp_after[resumed]
        starts = steps[resumed] + 1
        stops = steps[resumed + 1]
        gaps = np.flatnonzero(starts < stops)
        gap_minima = _range_minima(self._least_of_step, starts[gaps], stops[gaps])
        min_lcps[gaps] = np.minimum(min_lcps[gaps], gap_minima)
        lcps[resumed] = np.minimum(lcps[resumed], min_lcps + 1)
        return lcps

    def _induce_prefixes(
        self,
        tuples: np.ndarray,
        lcps: np.ndarray,
        sources: np.ndarray,
        generation_ranks: list[np.ndarray],
    ) -> None:
        """Set the LCP of adjacent induced tuples to 1 + the minimum LCP between their sources."""
        if not generation_ranks:
            return
        keys = np.concatenate([self._last["keys"][:, 0], tuples["keys"][:, 0]])
        same_key_rows = np.flatnonzero((sources >= 0) & (keys[1:] == keys[:-1]))
        same_symbol = (
            keys[sources[same_key_rows - 1] + 1] >> 1
            == keys[sources[same_key_rows] + 1] >> 1
        )
        upper_bounds = lcps.copy()
        lcps[same_key_rows] = np.where(same_symbol, _UNKNOWN, 1)
        pending = same_key_rows[:0]
        generation_ranks = generation_ranks[::-1]
        while generation_ranks or len(pending):
            if generation_ranks:
                ranks = generation_ranks.pop()
                pending = np.concatenate([pending, ranks[lcps[ranks] == _UNKNOWN]])
            min_lcps = _range_minima(
                lcps, sources[pending - 1] + 1, sources[pending] + 1
            )
            ready = min_lcps != _UNKNOWN
            lcps[pending[ready]] = np.minimum(upper_bounds[pending], min_lcps + 1)[
                ready
            ]
            pending = pending[~ready]

    def _push_longer(
        self, tuples: np.ndarray, lcps: np.ndarray, sources: np.ndarray
    ) -> None:
        next_priorities = tuples["keys"][:, 1] ^ self._flip
        rows = np.flatnonzero(next_priorities & 1 == 0)
        priorities, order = sort_by_priority(next_priorities[rows])
        stops = rows[order] + 1
        starts = np.roll(stops, 1)
        starts[run_offsets(priorities)[:-1]] = 0
        is_new = np.ones(len(tuples) + 1, bool)
        is_new[sources + 1] = False
        new_rows = np.flatnonzero(is_new[stops])
        starts, stops = starts[new_rows], stops[new_rows]

        induced = self._text.one_longer(tuples, stops - 1)
        max_lcp = self._text.max_prefix
        induced["prefix"] = np.minimum(_range_minima(lcps, starts, stops) + 1, max_lcp)
        padded_lcps = np.append(lcps, np.int16(max_lcp))
        induced["least_after"] = np.minimum.accumulate(padded_lcps[::-1])[::-1][stops]
        induced["step"] = len(self._least_of_step)
        self._queue.push(induced)


def _read_reversed(falling: Tape) -> Iterator[np.ndarray]:
    next_lcp = 0
    while len(tuples := falling.consume_last(disk_queue.BLOCK)):
        tuples = tuples.take(np.arange(len(tuples))[::-1])
        lcps = np.append(next_lcp, tuples["prefix"])
        tuples["prefix"], tuples["step"], next_lcp = lcps[:-1], 0, lcps[-1]
        yield tuples


def induce_suffix_order(
    text: DiskText, lms_suffixes: Iterable[np.ndarray]
) -> Iterator[np.ndarray]:
    """Run both passes from the sorted LMS suffixes and yield all suffix tuples in descending order.

    The text's last suffix is reported with position -1.
    """
    l_suffixes = Tape(text.tuple_type)
    for tuples in _InductionPass(text, False).run(lms_suffixes):
        l_suffixes.append(tuples.take(np.flatnonzero(tuples["keys"][:, 0] & 1 == 0)))
    return _InductionPass(text, True).run(_read_reversed(l_suffixes))

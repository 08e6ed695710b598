"""Build the suffix array and longest common prefix (LCP) array of a shard in external memory.

Induced sorting derives the order of all suffixes from the sorted leftmost S-type (LMS) suffixes
(`induction`). The LMS suffixes are sorted by naming the LMS substrings (`stretch_names`) and
recursing on the names (Nong, Zhang and Chan 2009). Each recursion level returns LCP lengths
measured in names, which its caller converts to symbols.

All data that grows with the shard is stored on disk and sorted into access order by a queue, so
only a few blocks are in memory regardless of shard size.
"""

from collections.abc import Iterator

import numpy as np

from quartermill.llm.arrays import run_offsets
from quartermill.llm.disk_queue import (
    DiskQueue,
    Tape,
    blocks,
    concat_records,
    create_sort_queue,
)
from quartermill.llm.induction import (
    CARRIED_KEYS,
    TextBlock,
    DiskText,
    induce_suffix_order,
    get_key_windows,
)
from quartermill.llm.stretch_names import name_lms_substrings


def _build_suffix_tuples(text: DiskText, block: TextBlock) -> np.ndarray:
    runs = run_offsets(block.keys)
    run_ends = runs[1:].repeat(np.diff(runs))[block.valleys]
    tuples = np.zeros(len(block.valleys), text.tuple_type)
    tuples["keys"] = get_key_windows(
        block.keys[::-1].copy(), len(block.keys) - 1 - block.valleys
    )
    tuples["n_keys"], tuples["position"] = CARRIED_KEYS, block.positions
    tuples["run"] = np.minimum(run_ends - block.valleys, text.max_prefix)
    return tuples


def _rank_lms_suffixes(text: DiskText) -> DiskQueue:
    """Queue each LMS suffix's rank and its LCP (in names) with both neighbours, in text order."""
    # An LMS substring has at least two symbols, so half as many names cover the maximum LCP.
    suffixes = sort_suffixes(*name_lms_substrings(text), -(-text.max_prefix // 2))
    fields = [
        ("number", text.index_type),
        ("rank", text.index_type),
        ("shared", np.int16, 2),
    ]
    text_order_queue = create_sort_queue(fields, "number", len(suffixes), len(suffixes))
    for start, stop in blocks(len(suffixes)):
        chunk = suffixes.read(start, stop + 1)
        ranked = np.zeros(stop - start, fields)
        ranked["number"] = chunk["position"][: len(ranked)]
        ranked["rank"] = len(suffixes) - 1 - np.arange(start, stop)
        ranked["shared"][: len(chunk) - 1, 0] = chunk["prefix"][1:]
        ranked["shared"][:, 1] = chunk["prefix"][: len(ranked)]
        text_order_queue.push(ranked)
    return text_order_queue


def _common_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    differs = left ^ right > 1
    first = differs.argmax(axis=1)
    return np.where(differs[np.arange(len(first)), first], first, left.shape[1])


def _sort_lms_suffixes(text: DiskText) -> Iterator[np.ndarray]:
    """Yield the LMS suffix tuples in sorted order, with their LCP lengths in symbols.

    The LCP of two LMS suffixes covers their identically named LMS substrings plus the common prefix
    of the first pair that differs. The keys at that mismatch are attached for both neighbours while
    the suffixes are still in text order.
    """
    ranks, n_seen = _rank_lms_suffixes(text), 0
    fields = [
        ("tuple", f"V{text.tuple_type.itemsize}"),
        ("rank", text.index_type),
        ("partings", text.key_type, (2, CARRIED_KEYS)),
    ]
    rank_order_queue = create_sort_queue(fields, "rank", text.size // 3, text.size // 3)
    for block in text.scan():
        tuples = _build_suffix_tuples(text, block)
        lms_starts = block.valleys[:, None]
        n_seen += len(tuples)
        ranked = concat_records(ranks.drain(n_seen), ranks.dtype)
        offsets = np.concatenate([block.valleys, block.later, [len(block.keys)]])
        mismatches = offsets.take(
            np.arange(len(lms_starts))[:, None] + ranked["shared"], mode="clip"
        )
        match_ends = np.minimum(mismatches, lms_starts + text.max_prefix)
        tuples["prefix"] = match_ends[:, 0] - lms_starts[:, 0]
        records = np.empty(len(tuples), fields)
        records["tuple"], records["rank"] = (
            tuples.view(records["tuple"].dtype),
            ranked["rank"],
        )
        records["partings"] = get_key_windows(block.keys, match_ends)
        rank_order_queue.push(records)

    last = np.zeros(1, fields)
    for records in rank_order_queue.drain():
        previous = concat_records([last, records[:-1]], records.dtype)
        last = records[-1:].copy()
        tuples = records["tuple"].copy().view(text.tuple_type)
        lcp = tuples["prefix"]
        extra_lcp = _common_prefix_lengths(
            records["partings"][:, 0], previous["partings"][:, 1]
        )
        unresolved = np.flatnonzero(
            (extra_lcp == CARRIED_KEYS) & (lcp + extra_lcp < text.max_prefix)
        )
        for start, stop in blocks(len(unresolved) * text.max_prefix):
            rows = unresolved[start // text.max_prefix : stop // text.max_prefix]
            pair = tuples[rows], previous["tuple"][rows].view(text.tuple_type)
            tails = (
                text.look_up(side["position"] + lcp[rows], text.max_prefix)
                for side in pair
            )
            extra_lcp[rows] = _common_prefix_lengths(*tails)
        tuples["prefix"] = np.minimum(lcp + extra_lcp, text.max_prefix)
        yield tuples


def sort_suffixes(symbols: Tape, n_symbols: int, max_prefix: int) -> Tape:
    """Return the suffixes in descending order as ``position`` and ``prefix`` records.

    ``prefix`` is the LCP length with the previous record, capped at ``max_prefix``. All symbols
    must be less than ``n_symbols``, and the text must end with a unique sentinel 0.
    """
    if not 0 < max_prefix < 2**15 - 1:
        raise ValueError("max_prefix must be positive and fit 15 bits")
    text = DiskText(symbols, n_symbols, max_prefix)
    suffixes = Tape([("position", text.index_type), ("prefix", np.int16)])
    if text.size == 1:
        suffixes.append(np.zeros(1, suffixes.dtype))
        return suffixes
    for tuples in induce_suffix_order(text, _sort_lms_suffixes(text)):
        records = np.empty(len(tuples), suffixes.dtype)
        records["position"], records["prefix"] = tuples["position"], tuples["prefix"]
        records["position"][-1] %= text.size
        suffixes.append(records)
    return suffixes

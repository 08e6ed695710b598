"""Count tokens and locate token boundaries using cached summaries of text chunks.

A token is a word with its leading whitespace, or the trailing whitespace of a text. A *boundary*
therefore occurs exactly where whitespace follows non-whitespace, and can be detected in any chunk
without reading the rest of the text.

Texts are split by content-defined chunking with a rolling hash (Xia et al. 2016), so a passage
shared by several documents produces the same chunks regardless of its position. Each distinct chunk
is summarised once. Prefix sums over the summaries give a text's token count and identify the chunk
that contains a given boundary, so only that chunk is rescanned.
"""

import hashlib
from collections import OrderedDict

import numpy as np
import pyarrow as pa

from quartermill.llm.arrays import (
    sizes_to_offsets,
    pack_binary,
    concat_ranges,
    get_string_buffers,
)

MIN_CHUNK_BYTES = 32
MEAN_CHUNK_BYTES = 256
MAX_CHUNK_BYTES = 4096
CACHE_BYTES = 16 << 20

# Python memory overhead per cache entry, excluding the chunk's bytes.
_ENTRY_BYTES = 256
_GEAR_TABLE = np.frombuffer(hashlib.shake_128(b"gear").digest(2 * 256), "<u2")


def _is_space(data: np.ndarray) -> np.ndarray:
    return (data == 32) | ((data >= 9) & (data <= 13))


def _is_char_start(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 != 0x80


def _mark_token_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a token, excluding the first byte of each chunk."""
    is_space = _is_space(data)
    is_token_start = is_space > np.roll(is_space, 1)
    is_token_start[offsets[:-1]] = False
    return is_token_start


def chunk_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return chunk offsets, splitting where a gear hash of the last 16 bytes is below a threshold.

    No chunk is empty or spans two texts. A split may fall inside a word or a multi-byte character.
    """
    hashes = _GEAR_TABLE[data]
    for shift in (1, 2, 4, 8):
        hashes[shift:] += hashes[:-shift] << shift
    candidates = np.flatnonzero(hashes < 2**16 // MEAN_CHUNK_BYTES)
    cut_points = np.union1d(
        candidates[np.diff(candidates, prepend=0) >= MIN_CHUNK_BYTES], offsets
    )
    n_parts = -(-np.diff(cut_points) // MAX_CHUNK_BYTES)
    return np.append(
        cut_points[:-1].repeat(n_parts) + concat_ranges(0, n_parts) * MAX_CHUNK_BYTES,
        len(data),
    )


def summarise(chunks: pa.Array) -> np.ndarray:
    """Return one summary row per chunk.

    The columns are the character count, the internal token boundary count, and two flags for
    whether the first and last bytes are whitespace.
    """
    data, offsets = get_string_buffers(chunks)
    counts = (
        np.add.reduceat(mask, offsets[:-1], dtype=np.int32)
        for mask in (_is_char_start(data), _mark_token_starts(data, offsets))
    )
    space_flags = _is_space(data[offsets[:-1]]), _is_space(data[offsets[1:] - 1])
    return np.column_stack([*counts, *space_flags])


class SummaryCache:
    """A per-task, memory-bounded LRU cache of chunk summaries.

    Entries are keyed by the chunk's bytes, so a hash collision cannot cause a false hit.
    """

    def __init__(self, max_bytes: int = CACHE_BYTES):
        self._known: OrderedDict[bytes, tuple[int, ...]] = OrderedDict()
        self._free_bytes = max_bytes
        self.n_chunks = self.n_summarised = 0

    def summaries(self, chunks: pa.Array) -> np.ndarray:
        """Return each chunk's summary, calling `summarise` only for cache misses."""
        encoded = chunks.dictionary_encode()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
        misses = [chunk for chunk in distinct if chunk not in self._known]
        self._known.update(
            zip(misses, zip(*summarise(pa.array(misses, pa.binary())).T.tolist()))
        )
        self._free_bytes -= sum(map(len, misses)) + _ENTRY_BYTES * len(misses)
        self.n_chunks += len(chunks)
        self.n_summarised += len(misses)

        summaries = np.array(
            [self._known[chunk] for chunk in distinct], np.int64
        ).reshape(-1, 4)
        for chunk in distinct:
            self._known.move_to_end(chunk)
        while self._free_bytes < 0:
            evicted, _ = self._known.popitem(last=False)
            self._free_bytes += len(evicted) + _ENTRY_BYTES
        return summaries[encoded.indices.to_numpy()]


class TokenIndex:
    """An index of token counts (``n_tokens``) and token end offsets for non-null texts."""

    def __init__(self, texts: pa.Array, cache: SummaryCache):
        data, offsets = get_string_buffers(texts)
        cut_points = chunk_offsets(data, offsets)
        self._chunks = pack_binary(data, cut_points)
        n_chars, n_boundaries, starts_with_space, ends_with_space = cache.summaries(
            self._chunks
        ).T
        self._firsts = np.searchsorted(cut_points, offsets)
        self._opens_token = starts_with_space > np.roll(ends_with_space, 1)
        self._opens_token[self._firsts[self._firsts < len(self._chunks)]] = True
        self._tokens_before = sizes_to_offsets(n_boundaries + self._opens_token)
        self._chars_before = sizes_to_offsets(n_chars)
        self.n_tokens = np.diff(self._tokens_before[self._firsts])

    def chars_in(self, n_tokens: np.ndarray) -> np.ndarray:
        """Count the code points in the first ``n_tokens`` tokens of each text."""
        n_chars = np.diff(self._chars_before[self._firsts])
        truncated_rows = np.flatnonzero(n_tokens < self.n_tokens)
        next_token = (
            self._tokens_before[self._firsts[truncated_rows]] + n_tokens[truncated_rows]
        )
        chunk_indices = np.searchsorted(self._tokens_before, next_token, "right") - 1

        data, offsets = get_string_buffers(self._chunks.take(chunk_indices))
        is_token_start = _mark_token_starts(data, offsets)
        is_token_start[offsets[:-1]] = self._opens_token[chunk_indices]
        starts = np.flatnonzero(is_token_start)
        cut_points = starts[
            starts.searchsorted(offsets[:-1])
            + next_token
            - self._tokens_before[chunk_indices]
        ]
        continuation_offsets = np.flatnonzero(~_is_char_start(data))
        byte_ranges = np.array([offsets[:-1], cut_points])
        (prefix_chars,) = np.diff(
            byte_ranges - continuation_offsets.searchsorted(byte_ranges), axis=0
        )
        n_chars[truncated_rows] = (
            self._chars_before[chunk_indices]
            - self._chars_before[self._firsts[truncated_rows]]
            + prefix_chars
        )
        return n_chars

"""Greedy string tiling with running Karp-Rabin matching (Wise 1993), for one pair of texts."""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import accumulate, repeat
from typing import NamedTuple

# Placeholder token for omitted text. It never matches any token.
GAP = 0

_MODULUS = 2**61 - 1
_BASE = 1_000_003


class Tile(NamedTuple):
    """A run of tokens shared by a pattern and a text."""

    pattern_start: int
    text_start: int
    length: int


class _TokenSequence:
    """A token sequence with Karp-Rabin prefix hashes and a mask of the tokens marked by tiles."""

    def __init__(self, tokens: Sequence[int], powers: list[int]):
        self._tokens, self._powers = tokens, powers
        self._prefixes = list(
            accumulate([0, *tokens], lambda acc, x: (acc * _BASE + x) % _MODULUS)
        )
        self._taken = bytearray([*(token == GAP for token in tokens), True])

    def hash(self, start: int, length: int) -> int:
        end_hash = self._prefixes[start + length]
        start_hash = self._prefixes[start]
        return (end_hash - start_hash * self._powers[length]) % _MODULUS

    def free_from(self, start: int) -> int:
        return self._taken.find(1, start) - start

    def take(self, start: int, length: int) -> None:
        self._taken[start : start + length] = repeat(1, length)

    def free_windows(self, length: int) -> Iterator[tuple[int, int, int]]:
        """Yield each unmarked window's start, hash and preceding token (`GAP` if marked or none)."""
        run_start = self._taken.find(0)
        while run_start >= 0:
            run_end = run_start + self.free_from(run_start)
            for start in range(run_start, run_end - length + 1):
                prev_token = self._tokens[start - 1] if start > run_start else GAP
                yield start, self.hash(start, length), prev_token
            run_start = self._taken.find(0, run_end)


def _extend_match(
    pattern: _TokenSequence, text: _TokenSequence, pattern_pos: int, text_pos: int
) -> Tile:
    lengths = range(
        1, min(pattern.free_from(pattern_pos), text.free_from(text_pos)) + 1
    )
    length = bisect_left(
        lengths,
        True,
        key=lambda n: pattern.hash(pattern_pos, n) != text.hash(text_pos, n),
    )
    return Tile(pattern_pos, text_pos, length)


def _find_maximal_matches(
    pattern: _TokenSequence, text: _TokenSequence, min_length: int
) -> Iterator[Tile]:
    """Yield all unmarked matches of at least ``min_length`` tokens that cannot be extended."""
    windows = defaultdict(lambda: defaultdict(list))
    for start, window_hash, prev_token in text.free_windows(min_length):
        windows[window_hash][prev_token].append(start)
    for pattern_pos, window_hash, prev_token in pattern.free_windows(min_length):
        for text_prev_token, starts in windows.get(window_hash, {}).items():
            if prev_token == GAP or prev_token != text_prev_token:
                yield from (
                    _extend_match(pattern, text, pattern_pos, text_pos)
                    for text_pos in starts
                )


def greedy_tiles(
    pattern: Sequence[int], text: Sequence[int], min_match: int
) -> list[Tile]:
    """Tile a pattern with matching runs of a text, longest first, using each token at most once.

    Ties are broken by earliest position in the pattern, then in the text.
    """
    powers = list(
        accumulate(
            repeat(_BASE, len(pattern)), lambda acc, x: acc * x % _MODULUS, initial=1
        )
    )
    pattern_seq = _TokenSequence(pattern, powers)
    text_seq = _TokenSequence(text, powers)
    tiles = []
    search_length = min(len(pattern), len(text))
    while search_length >= min_match:
        matches = sorted(_find_maximal_matches(pattern_seq, text_seq, search_length))
        max_length = max((match.length for match in matches), default=0)
        for pattern_pos, text_pos, length in matches:
            if (
                length
                == max_length
                <= min(pattern_seq.free_from(pattern_pos), text_seq.free_from(text_pos))
            ):
                pattern_seq.take(pattern_pos, length)
                text_seq.take(text_pos, length)
                tiles.append(Tile(pattern_pos, text_pos, length))
        if max_length <= search_length:
            search_length = max(search_length // 2, min(min_match, search_length - 1))
    return tiles

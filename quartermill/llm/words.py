"""Dictionary-encoded words for a batch of texts, so expensive work runs once per distinct word."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from quartermill.llm.arrays import sizes_to_offsets, concat_ranges

NOT_LETTERS = r"[^\pL\pM]+"
NOT_LETTERS_OR_DIGITS = r"[^\pL\pM\pN]+"

# 2^64 divided by the golden ratio: an odd multiplier that mixes bits well.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across machines."""
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


@dataclass(frozen=True)
class Words:
    """All words in text order: ``codes`` index into ``vocabulary`` and ``rows`` into the texts."""

    vocabulary: pa.Array
    codes: np.ndarray
    rows: np.ndarray
    n_texts: int

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Split texts on ASCII whitespace (space and control characters 9 to 13)."""
        return cls._of_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def _of_lists(cls, word_lists: pa.ListArray) -> Self:
        words = word_lists.flatten()
        rows = np.repeat(
            np.arange(len(word_lists)), pc.list_value_length(word_lists).to_numpy()
        )
        non_empty = pc.binary_length(words).to_numpy() > 0
        dict_array = words.filter(non_empty).dictionary_encode()
        return cls(
            dict_array.dictionary,
            dict_array.indices.to_numpy(),
            rows[non_empty],
            len(word_lists),
        )

    def terms(self, separators: str) -> Self:
        """Lowercase the words and split them further on the ``separators`` regex."""
        parts = self._of_lists(
            pc.split_pattern_regex(pc.utf8_lower(self.vocabulary), separators)
        )
        parts_per_word = parts.counts()
        sizes = parts_per_word[self.codes]
        codes = parts.codes[
            concat_ranges(sizes_to_offsets(parts_per_word)[self.codes], sizes)
        ]
        return type(self)(
            parts.vocabulary, codes, np.repeat(self.rows, sizes), self.n_texts
        )

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.bincount(self.rows, minlength=self.n_texts)

    def totals(self, word_values) -> np.ndarray:
        """Sum ``word_values``, one value per vocabulary entry, over the words of each text."""
        return np.bincount(self.rows, np.asarray(word_values)[self.codes], self.n_texts)

    def starts_window(self, width: int) -> np.ndarray:
        """Return a mask of the words that start a full ``width``-word window within their text."""
        return np.append(self.rows, np.full(width - 1, -1))[width - 1 :] == self.rows

    def window_hashes(self, width: int) -> np.ndarray:
        """Hash the ``width``-word window starting at each word, truncated at the end of its text."""
        positions = np.arange(len(self.rows)) + self.rows * (width - 1)
        size = len(self.rows) + self.n_texts * (width - 1)
        padded = np.zeros(size + width, np.uint64)
        padded[positions] = hash_strings(self.vocabulary)[self.codes]
        hashes = np.zeros(size, np.uint64)
        for offset in range(width):
            hashes += padded[offset : offset + size]
            hashes *= np.uint64(GOLDEN_RATIO_64)
            hashes ^= hashes >> np.uint64(32)
        return hashes[positions]

    def covered(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Return a mask of the words covered by any of the windows that begin at ``starts``."""
        is_covered = np.zeros(len(self.rows), bool)
        for offset in range(width):
            is_covered[starts + offset] = True
        return is_covered

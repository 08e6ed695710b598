"""Latent semantic analysis (Deerwester et al. 1990) over hashed words and word shapes.

The space is spanned by the leading right singular vectors of the examples' TF-IDF matrix. They are
found by subspace iteration (Halko et al. 2011): the matrix products run in Spark, and only a
fixed-size basis is collected to the driver for orthogonalisation.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartermill.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    pack_binary,
    get_string_buffers,
)
from quartermill.llm.words import GOLDEN_RATIO_64, Words, hash_strings

WORD_TERMS = 6144
SHAPE_TERMS = 2048
N_TERMS = WORD_TERMS + SHAPE_TERMS
# A word is flagged as repeated if it starts an n-gram of this length that recurs in the same text.
REPEAT_NGRAM_WORDS = 3
BLOCK_TEXTS = 256

TERM_COLUMNS = "terms array<int>, counts array<int>"

_OVERSAMPLING_DIMENSIONS = 8
_N_BANDS = 16
_BAND_SCHEMA = "band long, values array<double>"
# A word shape collapses runs of each character class, so "Mill," is "Aa," and "2026!!" is "0!".
_CHAR_CLASS_TABLE = bytes(
    ord(
        "A"
        if char.isupper()
        else "a" if char.islower() else "0" if char.isdigit() else char
    )
    for char in map(chr, range(128))
).ljust(256, b"a")


def _shape_hashes(words: pa.Array) -> np.ndarray:
    data, offsets = get_string_buffers(words)
    char_classes = np.frombuffer(data.tobytes().translate(_CHAR_CLASS_TABLE), np.uint8)
    run_starts = char_classes != np.roll(char_classes, 1)
    run_starts[offsets[:-1]] = True
    shapes = pack_binary(
        char_classes[run_starts], sizes_to_offsets(run_starts)[offsets]
    ).dictionary_encode()
    return hash_strings(shapes.dictionary)[shapes.indices.to_numpy()]


def _flag_repeated_ngrams(words: Words) -> np.ndarray:
    ngram_hashes = words.window_hashes(REPEAT_NGRAM_WORDS) + words.rows.astype(
        np.uint64
    )
    codes = pa.array(ngram_hashes).dictionary_encode().indices.to_numpy()
    return np.bincount(codes)[codes] > 1


class TermCounts(NamedTuple):
    """A sparse (CSR) matrix of texts by hashed terms; ``offsets`` delimits each text's entries."""

    offsets: np.ndarray
    terms: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Count content and style features: words, word shapes and shape bigrams.

        A word that starts a repeated n-gram gets a separate shape, to distinguish repetitive text.
        """
        words = Words.of(texts)
        word_terms = hash_strings(pc.utf8_lower(words.vocabulary)) % WORD_TERMS
        shapes = (
            _shape_hashes(words.vocabulary)[words.codes] + _flag_repeated_ngrams(words)
        ) * np.uint64(GOLDEN_RATIO_64)
        bigrams = (
            shapes + (np.roll(shapes, -1) >> 1) * words.starts_window(2)
        ) * np.uint64(GOLDEN_RATIO_64)
        shape_terms = (
            WORD_TERMS + (hashes >> 40) % SHAPE_TERMS for hashes in (shapes, bigrams)
        )
        terms = np.array([word_terms[words.codes], *shape_terms], np.int64)
        flat_indices, counts = np.unique(
            words.rows * N_TERMS + terms, return_counts=True
        )
        offsets = flat_indices.searchsorted(np.arange(len(texts) + 1) * N_TERMS)
        return cls(
            offsets, (flat_indices % N_TERMS).astype(np.int32), counts.astype(np.int32)
        )

    @classmethod
    def stored_in(cls, batch: pa.RecordBatch) -> Self:
        """Load term counts from a record batch of the columns produced by `as_columns`."""
        entries = (batch[name].flatten().to_numpy() for name in ("terms", "counts"))
        return cls(
            sizes_to_offsets(batch["terms"].value_lengths().to_numpy()), *entries
        )

    def as_columns(self) -> dict[str, pa.Array]:
        """Return the array columns defined by `TERM_COLUMNS`."""
        return {
            name: to_list_array(getattr(self, name), self.offsets)
            for name in ("terms", "counts")
        }

    def weighted_blocks(self, idf: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the rows as dense TF-IDF blocks, using log-scaled term frequencies."""
        for start in range(0, len(self.offsets) - 1, BLOCK_TEXTS):
            offsets = self.offsets[start : start + BLOCK_TEXTS + 1]
            terms, counts = (
                array[offsets[0] : offsets[-1]] for array in (self.terms, self.counts)
            )
            block = np.zeros((len(offsets) - 1, N_TERMS))
            rows = np.repeat(np.arange(len(block)), np.diff(offsets))
            block[rows, terms] = (1 + np.log(counts)) * idf[terms]
            yield block


def unit_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalise each row, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 1e-9, norms, np.inf)


@dataclass(frozen=True)
class LatentSpace:
    """Each hashed term's ``idf`` weight and its latent coordinates, ``basis[term]``."""

    idf: np.ndarray
    basis: np.ndarray

    def embed(self, counts: TermCounts) -> Iterator[np.ndarray]:
        """Yield blocks of unit-length embeddings. A text with no known terms gets a zero vector."""
        return (
            unit_rows(block @ self.basis) for block in counts.weighted_blocks(self.idf)
        )


def _multiply_gram_by_basis(
    space: LatentSpace, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's partial product of the Gram matrix and the basis, in bands of terms."""
    product = np.zeros_like(space.basis)
    for batch in batches:
        for block in map(
            unit_rows, TermCounts.stored_in(batch).weighted_blocks(space.idf)
        ):
            product += block.T @ (block @ space.basis)
    if product.any():
        bands = to_list_array(
            product.ravel(), np.arange(_N_BANDS + 1) * (product.size // _N_BANDS)
        )
        yield pa.record_batch({"band": np.arange(_N_BANDS), "values": bands})


def _sum_partial_products(parts: pa.Table) -> pa.Table:
    return pa.table(
        {"band": parts["band"][:1], "values": [sum(parts["values"].to_numpy())]}
    )


def fit_latent_space(
    examples: DataFrame, dimensions: int, n_iterations: int, seed: int
) -> LatentSpace:
    """Fit a latent space to a materialised DataFrame of `TERM_COLUMNS`.

    With too few examples, the result has fewer dimensions than requested.
    """
    n_examples = examples.count()
    doc_freqs = (
        examples.select(F.explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .toArrow()
    )
    idf = np.zeros(N_TERMS)
    idf[doc_freqs["term"].to_numpy()] = 1 + np.log(
        n_examples / doc_freqs["count"].to_numpy()
    )
    if not idf.any():
        return LatentSpace(idf, np.zeros((N_TERMS, 0)))

    # Each task emits a full-size product, so avoid partitions with far fewer rows than dimensions.
    examples = examples.coalesce(-(-n_examples // (8 * BLOCK_TEXTS)))
    basis = np.random.default_rng(seed).normal(
        size=(N_TERMS, dimensions + _OVERSAMPLING_DIMENSIONS)
    )
    for _ in range(n_iterations):
        partial_products = examples.mapInArrow(
            partial(_multiply_gram_by_basis, LatentSpace(idf, basis)), _BAND_SCHEMA
        )
        bands = (
            partial_products.groupBy("band")
            .applyInArrow(_sum_partial_products, _BAND_SCHEMA)
            .toArrow()
            .sort_by("band")
        )
        product = np.concatenate(bands["values"].to_numpy()).reshape(basis.shape)
        basis, singular_values, _ = np.linalg.svd(product, full_matrices=False)
    rank = np.count_nonzero(singular_values > 1e-9 * singular_values[0])
    return LatentSpace(idf, basis[:, : min(rank, dimensions)].copy())

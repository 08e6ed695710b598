"""Language identification with unigram subword models, marginalised over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary. A word can be
segmented into pieces in many ways, and the forward algorithm sums their probabilities.
The probabilities are fitted by expectation-maximisation (Kudo 2018) on the word counts of all
training documents; the vocabulary itself is never changed.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartermill.llm.arrays import (
    group_by_size,
    slice_batches,
    concat_ranges,
    get_string_buffers,
    run_offsets,
)
from quartermill.llm.corpus import select_texts, sanitise_text
from quartermill.llm.shuffles import materialise
from quartermill.llm.vocabulary import read_ranks
from quartermill.llm.words import NOT_LETTERS, Words

UNDETERMINED = "und"

# Fraction of each language's probability mass spread uniformly over all pieces.
SMOOTHING = 1e-3
# Batch sizes: total bytes of words per lattice, and languages scored at once.
LATTICE_BYTES = 1 << 18
LANGUAGES_PER_BATCH = 8
# Each task caches the scores of the first words it sees, up to this many bytes.
SCORE_CACHE_BYTES = 16 << 20

WordScorer = Callable[[pa.Array], np.ndarray]


class PieceTrie:
    """A trie over a byte-level vocabulary, with vectorised traversal."""

    def __init__(self, pieces: Sequence[bytes]):
        if sum(len(piece) == 1 for piece in set(pieces)) < 256:
            raise ValueError("the vocabulary must hold every single byte")
        children, terminal_nodes = {}, []
        for piece in pieces:
            node = 0
            for byte in piece:
                node = children.setdefault(node << 8 | byte, len(children) + 1)
            terminal_nodes.append(node)
        self.pieces = pa.array(pieces, pa.binary())
        self.n_pieces = len(pieces)
        self._branches = pd.Index(list(children))
        self.piece_at = np.full(len(children) + 1, -1)
        self.piece_at[terminal_nodes] = np.arange(len(pieces))

    def descend(self, nodes: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Return each node's child for its next byte, or 0 if there is none."""
        return self._branches.get_indexer(nodes << 8 | next_bytes) + 1


class _LogPathSums:
    """Forward or backward path sums over a lattice, computed in log space to avoid underflow.

    Arcs are processed in ``steps``, each of which advances one byte in all words at once.
    """

    def __init__(
        self, n_states: int, sources: np.ndarray, targets: np.ndarray, steps: np.ndarray
    ):
        self._n_states = n_states
        self._order = np.argsort(steps * n_states + targets, kind="stable")
        self._sources, targets = sources[self._order], targets[self._order]
        self._first_arcs = run_offsets(targets)
        self._targets = targets[self._first_arcs[:-1]]
        self._steps = run_offsets(steps[self._order[self._first_arcs[:-1]]])

    def log_sums(self, log_probs: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return the log-sum of all paths to each state, with arc weights ``log_probs[rows]``."""
        sums = np.zeros((self._n_states, *log_probs.shape[1:]))
        rows = rows[self._order]
        for start, stop in pairwise(self._steps.tolist()):
            arcs = slice(self._first_arcs[start], self._first_arcs[stop])
            incoming = sums.take(self._sources[arcs], 0) + log_probs.take(rows[arcs], 0)
            group_offsets = self._first_arcs[start:stop] - arcs.start
            sums[self._targets[start:stop]] = np.logaddexp.reduceat(
                incoming, group_offsets
            )
        return sums


class Lattice:
    """The segmentation lattice for a batch of words, each prefixed with a space.

    There is a state before each byte of a word and one after its last, and an arc for each piece.
    """

    def __init__(self, words: pa.Array, trie: PieceTrie):
        data, offsets = get_string_buffers(pc.binary_replace_slice(words, 0, 0, " "))
        sizes = np.diff(offsets)
        word_ids = np.repeat(np.arange(len(words)), sizes)
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        arcs = []
        while len(starts):
            length = len(arcs) + 1
            nodes = trie.descend(nodes, data[starts + length - 1])
            pieces = trie.piece_at[nodes]
            matches = np.flatnonzero((nodes > 0) & (pieces >= 0))
            arcs.append(
                [starts[matches], np.full(len(matches), length), pieces[matches]]
            )
            active = (nodes > 0) & (starts + length < offsets[word_ids[starts] + 1])
            starts, nodes = starts[active], nodes[active]
        starts, lengths, self._pieces = np.concatenate(arcs, axis=1)
        self._words = word_ids[starts]
        self._sources = starts + self._words
        self._targets = self._sources + lengths
        self._exits = offsets[1:] + np.arange(len(words))
        self._depths = concat_ranges(0, sizes + 1)
        self._forward = _LogPathSums(
            len(self._depths), self._sources, self._targets, self._depths[self._targets]
        )

    def log_likelihoods(self, probs: np.ndarray) -> np.ndarray:
        """Return each word's marginal log-likelihood under each row of piece probabilities."""
        return self._forward.log_sums(np.log(probs.T, order="C"), self._pieces)[
            self._exits
        ].T

    def expected_uses(
        self, probs: np.ndarray, languages: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Compute expected piece counts per language with the forward-backward algorithm."""
        flat_indices = (
            languages[self._words].astype(np.int64) * probs.shape[1] + self._pieces
        )
        log_probs = np.log(probs).ravel()
        backward = _LogPathSums(
            len(self._depths),
            self._targets,
            self._sources,
            -self._depths[self._sources],
        )
        log_alpha, log_beta = (
            paths.log_sums(log_probs, flat_indices)
            for paths in (self._forward, backward)
        )
        log_joint = (
            log_alpha[self._sources] + log_probs[flat_indices] + log_beta[self._targets]
        )
        arc_counts = (
            np.exp(log_joint - log_alpha[self._exits][self._words])
            * counts[self._words]
        )
        return np.bincount(flat_indices, arc_counts, probs.size).reshape(probs.shape)


def _iter_lattices(words: pa.Array, trie: PieceTrie) -> Iterator[tuple[slice, Lattice]]:
    for start, stop in group_by_size(pc.binary_length(words).to_numpy(), LATTICE_BYTES):
        yield slice(start, stop), Lattice(words[start:stop], trie)


@dataclass(frozen=True)
class LanguageModel:
    """Piece probabilities, ``chances[language, piece]``. Its size is independent of corpus size."""

    trie: PieceTrie
    languages: list[str]
    chances: np.ndarray

    def log_likelihoods(self, words: pa.Array) -> np.ndarray:
        """Return log-likelihoods with one row per language and one column per word."""
        scores = np.zeros((len(self.languages), len(words)))
        for word_slice, lattice in _iter_lattices(words, self.trie):
            for start in range(0, len(self.languages), LANGUAGES_PER_BATCH):
                lang_slice = slice(start, start + LANGUAGES_PER_BATCH)
                scores[lang_slice, word_slice] = lattice.log_likelihoods(
                    self.chances[lang_slice]
                )
        return scores

    def predict(
        self, texts: pa.Array, score_words: WordScorer | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's most likely language and its posterior probability."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        words = Words.of(texts).terms(NOT_LETTERS)
        word_scores = (score_words or self.log_likelihoods)(words.vocabulary)
        text_scores = np.array([words.totals(scores) for scores in word_scores])
        posterior = 1 / np.exp(text_scores - text_scores.max(axis=0)).sum(axis=0)
        predicted = np.array(self.languages, object)[text_scores.argmax(axis=0)]
        has_letter = np.asarray(pc.match_substring_regex(texts, r"\pL"))
        return np.where(has_letter, predicted, UNDETERMINED), np.where(
            has_letter, posterior, 0.0
        )


def _make_cached_scorer(model: LanguageModel) -> WordScorer:
    """Wrap the model's word scorer in a cache so that common words are scored only once."""
    cached_words, cached_scores = pa.array([], pa.string()), np.zeros(
        (len(model.languages), 0)
    )

    def score_words(words: pa.Array) -> np.ndarray:
        nonlocal cached_words, cached_scores
        indices = pc.index_in(words, cached_words).fill_null(-1).to_numpy()
        new_words, scores = words.filter(indices < 0), np.empty(
            (len(model.languages), len(words))
        )
        scores[:, indices >= 0] = cached_scores[:, indices[indices >= 0]]
        scores[:, indices < 0] = new_scores = model.log_likelihoods(new_words)
        if cached_words.nbytes + cached_scores.nbytes < SCORE_CACHE_BYTES:
            cached_words = pa.concat_arrays(
                [cached_words, new_words.cast(cached_words.type)]
            )
            cached_scores = np.hstack([cached_scores, new_scores])
        return scores

    return score_words


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = Words.of(batch["text"]).terms(NOT_LETTERS)
        languages = batch["lang"].dictionary_encode()
        pairs = (
            languages.indices.to_numpy().astype(np.int64)[words.rows] << 32
            | words.codes
        )
        pairs, counts = np.unique(pairs, return_counts=True)
        columns = [
            languages.dictionary.take(pairs >> 32),
            words.vocabulary.take(pairs % 2**32),
        ]
        yield pa.record_batch([*columns, counts], ["lang", "word", "n"])


def _compute_expected_counts(
    model: LanguageModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    expected_counts = np.zeros_like(model.chances)
    for batch in batches:
        languages = pc.index_in(batch["lang"], pa.array(model.languages)).to_numpy()
        counts = batch["n"].to_numpy()
        for word_slice, lattice in _iter_lattices(batch["word"], model.trie):
            expected_counts += lattice.expected_uses(
                model.chances, languages[word_slice], counts[word_slice]
            )
    flat_indices = np.flatnonzero(expected_counts)
    yield pa.record_batch(
        {"cell": flat_indices, "uses": expected_counts.take(flat_indices)}
    )


def fit_language_model(
    docs: DataFrame,
    vocabulary: str = "byte_bpe_multi_50k.tiktoken",
    n_iterations: int = 3,
) -> LanguageModel:
    """Fit piece probabilities to the text and lang columns of all documents.

    Rows with a null lang or no letters are ignored, and duplicate rows count each time. If no rows
    remain, the model has no languages. Texts are never truncated, and other columns are ignored.
    """
    trie = PieceTrie(list(read_ranks(vocabulary)))
    labelled = docs.where(F.col("lang").isNotNull())
    word_counts = materialise(
        labelled.select(F.col("lang").cast("string"), sanitise_text().alias("text"))
        .mapInArrow(_count_words, "lang string, word string, n long")
        .groupBy("lang", "word")
        .agg(F.sum("n").alias("n")),
        "language-words",
    )
    languages = sorted(
        row.lang for row in word_counts.select("lang").distinct().collect()
    )
    probs = np.full((len(languages), trie.n_pieces), 1 / trie.n_pieces)
    for _ in range(n_iterations if languages else 0):
        e_step = partial(
            _compute_expected_counts, LanguageModel(trie, languages, probs)
        )
        totals = word_counts.mapInArrow(e_step, "cell long, uses double").groupBy(
            "cell"
        )
        totals = totals.agg(F.sum("uses").alias("uses")).toArrow()
        expected_counts = np.zeros_like(probs)
        expected_counts.put(totals["cell"].to_numpy(), totals["uses"].to_numpy())
        frequencies = expected_counts / expected_counts.sum(axis=1, keepdims=True)
        probs = (1 - SMOOTHING) * frequencies + SMOOTHING / trie.n_pieces
    return LanguageModel(trie, languages, probs)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each row's language, returning doc_id, lang_pred and its probability, score.

    The prior is uniform, and ties are broken by language name. A null text, a text with no letters,
    or any text under a model with no languages gets ``und`` with score 0. Texts and words are never
    truncated. Rows are scored independently, so null and duplicate ids pass through and empty input
    produces empty output. Other columns are ignored.
    """

    def predict(batches):
        score_words = _make_cached_scorer(model)
        for batch in slice_batches(batches):
            language, score = model.predict(batch["text"], score_words)
            columns = [batch["doc_id"], pa.array(language, pa.string()), score]
            yield pa.record_batch(columns, ["doc_id", "lang_pred", "score"])

    return select_texts(docs).mapInArrow(
        predict, "doc_id long, lang_pred string, score double"
    )

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import regex

from quartermill.llm import arrays
from quartermill.llm.corpus import read_documents
from quartermill.llm.language_id import (
    Lattice,
    PieceTrie,
    fit_language_model,
    identify_languages,
)
from quartermill.llm.queries import language_predictions
from quartermill.llm.vocabulary import read_ranks
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    column,
    documents,
    make_documents_df,
    with_conflicting_columns,
)

PIECES = [
    *(bytes([byte]) for byte in range(256)),
    b"ab",
    b" a",
    b"bab",
    b" abab",
    "é".encode(),
]
WORDS = ["abab", "b", "ébabé", "aaa"]


def segmentations(data):
    if not data:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if data.startswith(piece):
            yield from ([piece_id, *rest] for rest in segmentations(data[len(piece) :]))


@pytest.fixture(scope="module")
def chances():
    return np.random.default_rng(0).dirichlet(np.ones(len(PIECES)), 2)


def test_forward_algorithm_matches_sum_over_all_segmentations(chances):
    expected = [
        math.log(
            sum(chances[0, path].prod() for path in segmentations(f" {word}".encode()))
        )
        for word in WORDS
    ]
    lattice = Lattice(pa.array(WORDS), PieceTrie(PIECES))
    np.testing.assert_allclose(lattice.log_likelihoods(chances)[0], expected)


def test_expected_counts_are_weighted_over_all_segmentations(chances):
    languages = np.array([0, 1, 1, 0])
    counts = np.array([3, 1, 2, 5])
    expected = np.zeros_like(chances)
    for word, language, count in zip(WORDS, languages, counts):
        paths = list(segmentations(f" {word}".encode()))
        weights = np.array([chances[language, path].prod() for path in paths])
        for path, posterior in zip(paths, weights / weights.sum()):
            np.add.at(expected[language], path, count * posterior)
    lattice = Lattice(pa.array(WORDS), PieceTrie(PIECES))
    np.testing.assert_allclose(
        lattice.expected_uses(chances, languages, counts), expected
    )


def reference_expectations(word, piece_probs):
    """Return a word's log probability and expected piece counts using byte-level forward-backward."""
    data = f" {word}".encode()
    spans = (
        (i, j)
        for i in range(len(data))
        for j in range(i + 1, min(i + 99, len(data)) + 1)
    )
    arcs = [
        (i, j, math.log(piece_probs[data[i:j]]))
        for i, j in spans
        if data[i:j] in piece_probs
    ]
    forward = [0, *[-math.inf] * len(data)]
    backward = [*[-math.inf] * len(data), 0]
    for i, j, weight in arcs:
        forward[j] = np.logaddexp(forward[j], forward[i] + weight)
    for i, j, weight in reversed(arcs):
        backward[i] = np.logaddexp(backward[i], backward[j] + weight)
    posteriors = [
        (data[i:j], math.exp(forward[i] + w + backward[j] - forward[-1]))
        for i, j, w in arcs
    ]
    return forward[-1], posteriors


def test_long_unsegmented_text_is_scored_as_one_word(chances):
    word = "".join(np.random.default_rng(1).choice(list("abé語"), 6000))
    assert len(word.encode()) > 10_000
    log_prob, posteriors = reference_expectations(word, dict(zip(PIECES, chances[1])))
    expected = np.zeros_like(chances)
    for piece, posterior in posteriors:
        expected[1, PIECES.index(piece)] += posterior
    lattice = Lattice(pa.array([word]), PieceTrie(PIECES))
    assert lattice.log_likelihoods(chances)[1] == pytest.approx([log_prob], rel=1e-12)
    actual = lattice.expected_uses(
        chances, languages=np.array([1]), counts=np.array([1])
    )
    np.testing.assert_allclose(actual, expected, rtol=1e-6)


def test_fitted_predictions_match_brute_force(spark, monkeypatch):
    def split_words(text):
        return regex.findall(r"[\p{L}\p{M}]+", text.lower())

    def fit(texts):
        piece_probs = dict.fromkeys(pieces, 1 / len(pieces))
        for _ in range(3):
            counts = defaultdict(float)
            for word in split_words(" ".join(texts)):
                for piece, posterior in reference_expectations(word, piece_probs)[1]:
                    counts[piece] += posterior
            total = sum(counts.values())
            piece_probs = {
                p: 0.999 * counts.get(p, 0) / total + 0.001 / len(pieces)
                for p in pieces
            }
        return piece_probs

    pieces = list(read_ranks("byte_bpe_multi_50k.tiktoken"))
    train_texts = {
        "de": ["Der Winter ist warm", "in der Hand"],
        "en": ["The winter is warm", "in the hand", "in the hand"],
        "zh": ["今天天气很好我们一起去公园散步然后回家吃饭再看一会儿书就睡觉了"],
    }
    texts = [
        "winter",
        "Warm in Hand!",
        "the dear",
        "我们今天一起去看书然后回家吃饭再去公园散步" * 3,
    ]
    rows = [
        (None, text, lang)
        for lang, lang_texts in train_texts.items()
        for text in lang_texts
    ]
    model = fit_language_model(
        with_conflicting_columns(make_documents_df(spark, rows, lang=pa.string()))
    )
    # Process one text at a time in a single task so that later texts hit the word cache.
    monkeypatch.setattr(arrays, "SLICE_BYTES", 1)
    actual = collect_by_id(
        identify_languages(documents(spark, texts).coalesce(1), model)
    )
    fitted_probs = [fit(lang_texts) for lang_texts in train_texts.values()]
    for doc_id, text in enumerate(texts):
        log_probs = np.array(
            [
                sum(
                    reference_expectations(word, probs)[0] for word in split_words(text)
                )
                for probs in fitted_probs
            ]
        )
        expected = (
            list(train_texts)[log_probs.argmax()],
            1 / np.exp(log_probs - log_probs.max()).sum(),
        )
        assert (actual[doc_id]["lang_pred"], actual[doc_id]["score"]) == pytest.approx(
            expected
        )
    assert actual[0]["score"] < 0.99


def test_held_out_accuracy(spark, sample_dir):
    predictions_df = language_predictions(spark, sample_dir).filter("held_out")
    rows = predictions_df.join(read_documents(spark, sample_dir), "doc_id").collect()
    assert len(rows) > 200
    assert sum(row.lang == row.lang_pred for row in rows) >= 0.98 * len(rows)


def test_edge_cases(spark):
    train_rows = [
        (1, "the weather is rather nice there", "en"),
        (2, "погода сегодня очень хорошая", "ru"),
        (2, "погода сегодня очень хорошая", "uk"),
        (None, "no language", None),
        (4, None, "de"),
    ]
    model = fit_language_model(make_documents_df(spark, train_rows, lang=pa.string()))
    assert model.languages == ["en", "ru", "uk"]

    texts = ["Хорошая погода", "there" * 40_000, *EDGE_CASE_TEXTS]
    rows = collect_by_id(identify_languages(documents(spark, texts), model))
    assert column(rows, "lang_pred")[:5] == ["ru", "en", "und", "und", "und"]
    assert column(rows, "score")[:5] == pytest.approx([0.5, 1, 0, 0, 0])
    assert Counter(column(rows, "lang_pred"))["und"] == 4
    assert (
        identify_languages(make_documents_df(spark, [(None, "the")] * 2), model).count()
        == 2
    )


def test_empty_tables(spark):
    model = fit_language_model(make_documents_df(spark, [], lang=pa.string()))
    assert identify_languages(documents(spark, ["words"]), model).collect() == [
        (0, "und", 0.0)
    ]
    assert identify_languages(documents(spark, []), model).collect() == []

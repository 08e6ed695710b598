import math

import numpy as np
import pyarrow as pa
import pytest

from quartermill.llm.corpus import read_labels
from quartermill.llm.latent_space import N_TERMS, WORD_TERMS, LatentSpace, TermCounts
from quartermill.llm.quality_classifier import (
    QualityModel,
    TrainingConfig,
    VotingConfig,
    fit_quality_model,
    score_quality,
)
from quartermill.llm.queries import quality_scores
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    column,
    documents,
    make_documents_df,
    generate_text,
    make_dirty_documents,
)
from tests.support.plans import get_explain_output

# Three ways to generate synthetic low-quality text.
TEXT_CORRUPTIONS = [
    lambda text: text.replace(" ", "$$$ "),
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text[:7] * 40,
]


def make_labels_df(spark, pairs):
    schema = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
    rows = [{"doc_id": doc_id, "quality": quality} for doc_id, quality in pairs]
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def examples(base_seed, n_positive, n_negative):
    positives = [generate_text(base_seed + n, 30 + n) for n in range(n_positive)]
    negatives = [
        TEXT_CORRUPTIONS[n % 3](generate_text(base_seed + 500 + n, 30 + n))
        for n in range(n_negative)
    ]
    return positives + negatives, [1] * n_positive + [0] * n_negative


def count_matrix(texts):
    matrix = np.zeros((len(texts), N_TERMS))
    for row, text in zip(matrix, texts):
        _, terms, counts = TermCounts.of(pa.array([text or ""]))
        row[terms] = 1 + np.log(counts)
    return matrix


def brute_force(train_texts, labels, texts):
    """Yield reference k-NN scores in the full span of the training examples.

    This matches the model's latent space when there are no more examples than dimensions.
    """
    counts = count_matrix(train_texts)
    idf = np.array(
        [n and 1 + math.log(len(train_texts) / n) for n in (counts > 0).sum(axis=0)]
    )
    basis = np.linalg.svd(counts * idf, full_matrices=False).Vh.T
    train_vectors = counts * idf @ basis
    for vector in count_matrix(texts) * idf @ basis:
        norms = np.linalg.norm(train_vectors, axis=1) * (np.linalg.norm(vector) or 1)
        nearest = sorted(zip(train_vectors @ vector / norms, labels), reverse=True)[:15]
        votes = [(cosine**4, label) for cosine, label in nearest if cosine > 1e-9]
        votes = votes or [(1, label) for label in [*labels, 0, 1]]
        yield sum(weight * label for weight, label in votes) / sum(
            weight for weight, _ in votes
        )


def test_edge_case_scores_match_brute_force(spark):
    train_texts, labels = examples(0, 30, 9)
    ignored_labels = [(None, 0), (0, None), (1, 7), (2, 0), (3, 1), (999, 0)]
    model = fit_quality_model(
        make_dirty_documents(spark, train_texts),
        make_labels_df(spark, [*enumerate(labels), *ignored_labels]),
    )
    test_texts, test_labels = examples(1000, 6, 6)
    texts = [
        *test_texts,
        *EDGE_CASE_TEXTS,
        generate_text(7, 100_000),
        train_texts[0],
        train_texts[0],
    ]
    scored_df = score_quality(documents(spark, texts), model)
    rows = collect_by_id(scored_df)
    assert column(rows, "score") == pytest.approx(
        list(brute_force(train_texts, labels, texts))
    )
    assert column(rows, "predicted")[: len(test_labels)] == test_labels
    assert "Exchange" not in get_explain_output(scored_df)
    assert (
        score_quality(make_documents_df(spark, [(None, "x")] * 2), model).count() == 2
    )


def test_latent_space_matches_top_singular_vectors(spark):
    train_texts, labels = examples(0, 30, 30)
    docs = documents(spark, train_texts)
    config = TrainingConfig(dimensions=4, passes=6)
    space = fit_quality_model(
        docs, make_labels_df(spark, enumerate(labels)), config
    ).space
    matrix = count_matrix(train_texts) * space.idf
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    top_singular_values = np.linalg.svd(matrix, compute_uv=False)[:4]
    assert np.linalg.norm(matrix @ space.basis, axis=0) == pytest.approx(
        top_singular_values, rel=1e-3
    )


def test_terms_include_words_shapes_and_shape_bigrams():
    def count_terms(text):
        _, terms, counts = TermCounts.of(pa.array([text]))
        term_counts = dict(zip(terms.tolist(), counts.tolist()))
        word_counts = {
            term: term_counts.pop(term) for term in terms[terms < WORD_TERMS].tolist()
        }
        return word_counts, term_counts

    assert count_terms("The mill, the 12!!")[0] == count_terms("12!! THE the Mill,")[0]
    assert count_terms("The mill, the 12!!")[1] == count_terms("Some élan, of 7!")[1]
    assert count_terms("The mill, the 12!!")[1] != count_terms("mill, The the 12!!")[1]
    assert (
        count_terms("a b c a b c")[1]
        != count_terms("a b c a b d")[1]
        == count_terms("a b c d e f")[1]
    )


def test_vote_includes_tied_neighbours_and_excludes_negative_similarity():
    vectors = np.array([[1, 0], [0.6, 0.8], [0.6, -0.8], [0.28, 0.96], [-1, 0]])
    model = QualityModel(None, vectors, np.array([1, 0, 1, 0, 0]))
    (score_top_two,), (score_all,) = (
        model.vote(vectors[:1], VotingConfig(k, sharpness=1)) for k in (2, 9)
    )
    assert (score_top_two, score_all) == pytest.approx((1.6 / 2.2, 1.6 / 2.48))


@pytest.mark.parametrize(("share", "predicted"), [(0.7, 1), (0.699, 0)])
def test_quality_threshold_is_inclusive(spark, share, predicted):
    space = LatentSpace(np.ones(N_TERMS), np.ones((N_TERMS, 1)))
    model = QualityModel(space, np.ones((1, 1)), np.array([share]))
    assert score_quality(documents(spark, ["x"]), model).collect() == [
        (0, share, predicted)
    ]


def test_training_examples_are_deduplicated_and_capped(spark):
    docs = documents(
        spark, ["the same text"] * 4 + [generate_text(seed, 9) for seed in range(20)]
    )
    labels = make_labels_df(spark, enumerate([0, 0, 0, *[1] * 21]))
    assert sorted(fit_quality_model(docs, labels).labels) == [0.25, *[1] * 20]
    capped_model = fit_quality_model(
        docs.filter("doc_id > 3"), labels, TrainingConfig(max_examples=5)
    )
    assert capped_model.vectors.shape == (5, 5)


def test_held_out_accuracy(spark, sample_dir):
    scores_df = quality_scores(spark, sample_dir).filter("held_out")
    rows = scores_df.join(read_labels(spark, sample_dir), "doc_id").collect()
    for label, min_recall in ((0, 0.85), (1, 0.97)):
        assert (
            np.mean([row.predicted == label for row in rows if row.quality == label])
            >= min_recall
        )


@pytest.mark.parametrize(("taught", "score"), [([], 1 / 2), ([None], 2 / 3)])
def test_empty_tables_and_examples_without_words(spark, taught, score):
    model = fit_quality_model(documents(spark, taught), make_labels_df(spark, [(0, 1)]))
    assert score_quality(documents(spark, ["words"]), model).collect() == [
        (0, score, 0)
    ]
    assert score_quality(documents(spark, []), model).collect() == []

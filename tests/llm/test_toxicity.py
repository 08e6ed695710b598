import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
import regex
import xxhash

from quartermill.llm.corpus import read_labels
from quartermill.llm.model_tables import load_toxicity_model, save_toxicity_model
from quartermill.llm.queries import toxicity_model, toxicity_scores
from quartermill.llm.toxicity import (
    ToxicityModel,
    TrainingConfig,
    drop_toxic,
    fit_toxicity_model,
    score_toxicity,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    column,
    documents,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

FILLER_WORDS = generate_text(0, 40).split()


def labels(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, toxic int")


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    model = ToxicityModel(pd.Index(range(5)), 0.3, rng.normal(size=(3, 5)))
    rows, columns = np.nonzero(rng.random((6, 5)) < 0.6)
    y_true = rng.integers(0, 2, 6)

    def loss(parameters):
        logits = []
        for row in range(len(y_true)):
            doc_params = parameters[:, columns[rows == row]]
            interactions = np.triu(doc_params[1:].T @ doc_params[1:], 1).sum()
            logits.append(
                model.bias
                + doc_params[0].sum()
                + interactions / max(doc_params.shape[1], 1) ** 0.5
            )
        return np.mean(np.logaddexp(0, logits) - y_true * logits)

    perturbations = 1e-6 * np.eye(15).reshape(15, 3, 5)
    expected = [
        (loss(model.parameters + delta) - loss(model.parameters - delta)) / 2e-6
        for delta in perturbations
    ]
    np.testing.assert_allclose(
        model.gradient(rows, columns, y_true)[1].ravel(), expected, atol=1e-7
    )


def test_sample_scores_match_brute_force_pairwise_sum(spark, sample_dir):
    model = toxicity_model(spark, sample_dir)
    scores = collect_by_id(toxicity_scores(spark, sample_dir))
    term_to_index = {term: index for index, term in enumerate(model.terms)}
    for doc in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist():
        words = regex.findall(r"[\p{L}\p{M}\p{N}]+", doc["text"].lower())
        prefixes = {word[:length] for word in words for length in (4, 5, None)}
        terms = {xxhash.xxh3_64_intdigest(prefix.encode()) >> 33 for prefix in prefixes}
        keys = (term if term in term_to_index else -1 - term % 2**16 for term in terms)
        doc_params = model.parameters[
            :, [term_to_index[key] for key in keys if key in term_to_index]
        ]
        interactions = (
            np.triu(doc_params[1:].T @ doc_params[1:], 1).sum()
            / max(doc_params.shape[1], 1) ** 0.5
        )
        expected = 1 / (1 + np.exp(-model.bias - doc_params[0].sum() - interactions))
        assert scores[doc["doc_id"]]["score"] == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize(("bias", "toxic"), [(0.0, 1), (-1e-9, 0)])
def test_toxicity_threshold_is_inclusive(spark, bias, toxic):
    model = ToxicityModel(pd.Index([], "int32"), bias, np.zeros((1, 0)))
    docs = documents(spark, ["any text"])
    assert score_toxicity(docs, model).first().predicted == toxic
    assert drop_toxic(docs, model).count() == 1 - toxic


def test_learns_interactions_that_a_linear_model_cannot(spark):
    # The insults and groups are fictional. Each is non-toxic in half of the texts containing it.
    phrase_labels = {
        "grubby zorks": 1,
        "sneaky blips": 1,
        "grubby blips": 0,
        "sneaky zorks": 0,
    }
    rng = random.Random(1)
    phrases = rng.choices(list(phrase_labels), k=800)
    docs = documents(
        spark, [" ".join([phrase, *rng.sample(FILLER_WORDS, 10)]) for phrase in phrases]
    )
    y_true = np.array([phrase_labels[phrase] for phrase in phrases])
    train_labels = labels(spark, enumerate(y_true[:600].tolist()))

    def evaluate_accuracy(config):
        scores = collect_by_id(
            score_toxicity(docs, fit_toxicity_model(docs, train_labels, config))
        )
        return np.mean(column(scores, "predicted")[600:] == y_true[600:])

    config = TrainingConfig(examples_per_shard=200, max_examples=500)
    assert evaluate_accuracy(config) > 0.97
    assert evaluate_accuracy(replace(config, factors=0)) < 0.8


def test_learns_rare_interactions_among_frequent_terms(spark, tmp_path):
    # The insults and groups are fictional. Half of the texts containing each one are non-toxic,
    # as are half of the texts without them, so none is predictive on its own.
    rare_pairs = {
        "grubby zorks": 1,
        "sneaky blips": 1,
        "grubby blips": 0,
        "sneaky zorks": 0,
    }
    phrase_labels = rare_pairs | {"vile": 1, "kind": 0}
    phrases = [*rare_pairs, *["vile", "kind"] * 13] * 100
    rng = random.Random(2)
    common_words = generate_text(2, 600).split()
    texts = [" ".join([phrase, *rng.sample(common_words, 60)]) for phrase in phrases]
    counts = Counter(" ".join(texts[:2400]).split())
    assert (
        sum(n > counts["grubby"] for n in counts.values())
        > TrainingConfig().frequent_terms
    )

    docs = documents(spark, texts)
    y_true = np.array([phrase_labels[phrase] for phrase in phrases])
    model = fit_toxicity_model(docs, labels(spark, enumerate(y_true[:2400].tolist())))
    save_toxicity_model(spark, model, str(tmp_path / "model"))
    scores = collect_by_id(
        score_toxicity(docs, load_toxicity_model(spark, str(tmp_path / "model")))
    )
    is_correct = (column(scores, "predicted") == y_true)[2400:]
    assert is_correct[np.isin(phrases[2400:], list(rare_pairs))].mean() > 0.95
    assert is_correct.mean() > 0.97


def test_held_out_accuracy_and_recall_on_sample_data(spark, sample_dir):
    scores_df = toxicity_scores(spark, sample_dir).join(
        read_labels(spark, sample_dir), "doc_id"
    )
    rows = scores_df.where("held_out").collect()
    assert sum(row.predicted == row.toxic for row in rows) >= 0.95 * len(rows)
    assert (
        sum(row.predicted for row in rows if row.toxic)
        > sum(row.toxic for row in rows) / 2
    )


def test_handles_edge_case_documents_and_labels(spark):
    # "grubby" is a placeholder insult.
    train_rows = [
        (i, f"{generate_text(i, 9)} {'grubby' * (i % 4 == 0)}") for i in range(80)
    ]
    label_rows = [(i, int(i % 4 == 0)) for i in range(80)]
    model = fit_toxicity_model(
        with_conflicting_columns(
            make_documents_df(
                spark, [*train_rows, train_rows[0], (None, "grubby"), (80, None)]
            )
        ),
        labels(
            spark,
            [*label_rows, (0, 0), (1, None), (2, 7), (None, 1), (80, 0), (999, 1)],
        ),
    )
    docs = documents(
        spark,
        [
            "GRUBBIEST! Grubby.",
            f"{generate_text(99, 100_000)} grubby",
            *EDGE_CASE_TEXTS,
        ],
    )
    scores = collect_by_id(score_toxicity(docs, model))
    assert column(scores, "predicted") == [1, 1, *[0] * len(EDGE_CASE_TEXTS)]
    assert all(0 < score < 1 for score in column(scores, "score"))
    non_toxic_df = drop_toxic(docs.union(docs), model)
    assert (non_toxic_df.columns, non_toxic_df.count()) == (
        docs.columns,
        2 * len(EDGE_CASE_TEXTS),
    )


def test_handles_empty_labels_and_documents(spark):
    docs = documents(spark, ["anything"])
    model = fit_toxicity_model(docs, labels(spark, []))
    assert score_toxicity(docs, model).collect() == [(0, pytest.approx(1 / 3), 0)]
    assert score_toxicity(documents(spark, []), model).collect() == []

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from quartermill.llm import model_tables
from quartermill.llm.language_id import LanguageModel, PieceTrie
from quartermill.llm.latent_space import N_TERMS, LatentSpace, unit_rows
from quartermill.llm.quality_classifier import QualityModel
from quartermill.llm.toxicity import ToxicityModel, hash_terms

TEXTS = pa.array(["abab b", "bab ébé abba", "ba ab b", ""])


@pytest.mark.parametrize("languages", [[], ["de", "en", "fr"]])
def test_language_model_round_trip_preserves_predictions(spark, tmp_path, languages):
    pieces = [b"bab", b" a", b"ab", *(bytes([byte]) for byte in range(256))]
    piece_probs = np.random.default_rng(0).dirichlet(
        np.ones(len(pieces)), len(languages)
    )
    model = LanguageModel(PieceTrie(pieces), languages, piece_probs)
    model_dir = str(tmp_path / "model")
    model_tables.save_language_model(spark, model, model_dir)
    loaded = model_tables.load_language_model(spark, model_dir)
    np.testing.assert_equal(loaded.predict(TEXTS), model.predict(TEXTS))


@pytest.mark.parametrize(("n_terms", "factors"), [(0, 0), (5, 0), (5, 3)])
def test_toxicity_model_round_trip_preserves_scores(spark, tmp_path, n_terms, factors):
    terms = np.unique(hash_terms(TEXTS)[1])[::-1][:n_terms]
    parameters = np.random.default_rng(0).normal(size=(1 + factors, n_terms))
    model = ToxicityModel(pd.Index(terms), -0.7, parameters)
    model_dir = str(tmp_path / "model")
    model_tables.save_toxicity_model(spark, model, model_dir)
    loaded = model_tables.load_toxicity_model(spark, model_dir)
    np.testing.assert_equal(loaded.probabilities(TEXTS), model.probabilities(TEXTS))


@pytest.mark.parametrize(("n_examples", "dimensions"), [(0, 0), (20, 3)])
def test_quality_model_round_trip_preserves_scores(
    spark, tmp_path, n_examples, dimensions
):
    rng = np.random.default_rng(0)
    space = LatentSpace(rng.random(N_TERMS), rng.normal(size=(N_TERMS, dimensions)))
    vectors = unit_rows(rng.normal(size=(n_examples, dimensions)))
    model = QualityModel(space, vectors, rng.random(n_examples))
    model_dir = str(tmp_path / "model")
    model_tables.save_quality_model(spark, model, model_dir)
    loaded = model_tables.load_quality_model(spark, model_dir)
    np.testing.assert_allclose(loaded.scores(TEXTS), model.scores(TEXTS))

"""Save and load fitted models as Parquet tables for inspection and reuse across corpora.

Model size depends on the vocabulary or training settings, never on corpus size. Saving fails if
the output path already exists.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import SparkSession

from quartermill.llm.language_id import LanguageModel, PieceTrie
from quartermill.llm.latent_space import LatentSpace
from quartermill.llm.quality_classifier import QualityModel
from quartermill.llm.toxicity import ToxicityModel

_DOUBLE_ARRAY_TYPE = pa.list_(pa.float64())


def save_language_model(spark: SparkSession, model: LanguageModel, path: str) -> None:
    """Write one row per ``piece``, with ``chances`` mapping each language to its probability."""
    probabilities = [
        list(zip(model.languages, column)) for column in model.chances.T.tolist()
    ]
    columns = {
        "piece": model.trie.pieces,
        "chances": pa.array(probabilities, pa.map_(pa.string(), pa.float64())),
    }
    spark.createDataFrame(pa.table(columns)).write.parquet(path)


def load_language_model(spark: SparkSession, path: str) -> LanguageModel:
    """Load a model written by `save_language_model`. No vocabulary file is required."""
    table = spark.read.parquet(path).toArrow().sort_by("piece")
    piece_probs = [dict(entries) for entries in table["chances"].to_pylist()]
    languages = sorted(piece_probs[0])
    probabilities = np.array(
        [[probs[language] for language in languages] for probs in piece_probs]
    )
    return LanguageModel(
        PieceTrie(table["piece"].to_pylist()), languages, probabilities.T.copy()
    )


def save_toxicity_model(spark: SparkSession, model: ToxicityModel, path: str) -> None:
    """Write each hashed ``term`` with its ``weight`` and ``vector``. The bias has a null term."""
    weights = model.parameters[0]
    vectors = model.parameters[1:]
    columns = {
        "term": pa.array([*model.terms.tolist(), None], pa.int32()),
        "weight": np.append(weights, model.bias),
        "vector": pa.array(
            [*vectors.T.tolist(), [0.0] * len(vectors)], _DOUBLE_ARRAY_TYPE
        ),
    }
    spark.createDataFrame(pa.table(columns)).write.parquet(path)


def load_toxicity_model(spark: SparkSession, path: str) -> ToxicityModel:
    """Load a model written by `save_toxicity_model`."""
    *rows, bias_row = spark.read.parquet(path).toArrow().sort_by("term").to_pylist()
    parameters = np.array([[row["weight"], *row["vector"]] for row in rows])
    return ToxicityModel(
        terms=pd.Index([row["term"] for row in rows], "int32"),
        bias=bias_row["weight"],
        parameters=parameters.reshape(len(rows), 1 + len(bias_row["vector"])).T.copy(),
    )


def save_quality_model(spark: SparkSession, model: QualityModel, path: str) -> None:
    """Write one ``vector`` per hashed term and example, with its IDF or label in ``value``."""
    columns = {
        "is_example": np.repeat(
            [False, True], [len(model.space.idf), len(model.labels)]
        ),
        "number": np.concatenate(
            [np.arange(len(model.space.idf)), np.arange(len(model.labels))]
        ),
        "value": np.concatenate([model.space.idf, model.labels]),
        "vector": pa.array([*model.space.basis, *model.vectors], _DOUBLE_ARRAY_TYPE),
    }
    spark.createDataFrame(pa.table(columns)).write.parquet(path)


def load_quality_model(spark: SparkSession, path: str) -> QualityModel:
    """Load a model written by `save_quality_model`."""
    table = spark.read.parquet(path).toArrow().sort_by("number")
    is_example = table["is_example"].to_numpy()
    values = table["value"].to_numpy()
    vectors = np.stack(table["vector"].to_numpy())
    space = LatentSpace(values[~is_example], vectors[~is_example])
    return QualityModel(space, vectors[is_example], values[is_example])

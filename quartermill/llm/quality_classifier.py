"""Document quality scoring with a weighted k-nearest-neighbours (k-NN) classifier.

Labelled examples are embedded in a latent semantic space (`latent_space`) and broadcast. Scoring
runs an exact brute-force neighbour search, one block of documents at a time, so it needs no
shuffle. Model size is bounded by `TrainingConfig`, regardless of corpus size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermill.llm.arrays import slice_batches, to_list_array
from quartermill.llm.corpus import fingerprint, sample_labelled_texts, sanitise_text
from quartermill.llm.latent_space import (
    TERM_COLUMNS,
    LatentSpace,
    TermCounts,
    fit_latent_space,
)
from quartermill.llm.shuffles import materialise

THRESHOLD = 0.7
# Similarities within this tolerance count as ties, to absorb rounding error in the matrix product.
TIE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters for the quality model.

    ``max_examples`` caps the number of labelled training documents, which are sampled by a hash
    of their id. With the defaults, the broadcast model is 15 MB.
    """

    max_examples: int = 20_000
    dimensions: int = 64
    passes: int = 3
    seed: int = 7

    def __post_init__(self) -> None:
        if min(self.max_examples, self.dimensions, self.passes) < 1:
            raise ValueError("max_examples, dimensions and passes must be positive")


@dataclass(frozen=True)
class VotingConfig:
    """k-NN settings: ``neighbours`` is k, and each vote is weighted by ``cosine ** sharpness``.

    Examples tied with the k-th neighbour also vote. A high exponent lets a few close examples of a
    rare text type outweigh many distant ones.
    """

    neighbours: int = 15
    sharpness: int = 4

    def __post_init__(self) -> None:
        if min(self.neighbours, self.sharpness) < 1:
            raise ValueError("neighbours and sharpness must be positive")


@dataclass(frozen=True)
class QualityModel:
    """k-NN model holding the unit ``vectors`` and mean ``labels`` of the deduplicated examples."""

    space: LatentSpace
    vectors: np.ndarray
    labels: np.ndarray

    def vote(self, embeddings: np.ndarray, voting: VotingConfig) -> np.ndarray:
        """Score unit vectors, falling back to the smoothed positive rate if no example is similar."""
        scores = np.full(
            len(embeddings), (self.labels.sum() + 1) / (len(self.labels) + 2)
        )
        if not len(self.labels):
            return scores
        cosines = embeddings @ self.vectors.T
        kth = max(len(self.labels) - voting.neighbours, 0)
        cutoffs = np.array([np.partition(row, kth)[kth] for row in cosines])
        flat_indices = np.flatnonzero(
            cosines >= np.maximum(cutoffs - TIE_TOLERANCE, TIE_TOLERANCE)[:, None]
        )
        rows, neighbours = np.divmod(flat_indices, len(self.labels))
        weights = cosines.take(flat_indices) ** voting.sharpness
        total_weight = np.bincount(rows, weights, len(embeddings))
        positive_weight = np.bincount(
            rows, weights * self.labels[neighbours], len(embeddings)
        )
        return np.divide(
            positive_weight, total_weight, out=scores, where=total_weight > 0
        )

    def scores(
        self, texts: pa.Array, voting: VotingConfig = VotingConfig()
    ) -> np.ndarray:
        """Return the estimated probability that each text is high quality."""
        blocks = self.space.embed(TermCounts.of(texts))
        return np.concatenate([[], *(self.vote(block, voting) for block in blocks)])


def _with_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        passthrough = {name: batch[name] for name in ("digest", "quality")}
        yield pa.record_batch(passthrough | TermCounts.of(batch["text"]).as_columns())


def _with_vectors(space: LatentSpace, batches: Iterator[pa.RecordBatch]) -> Iterator:
    for batch in batches:
        vectors = np.concatenate(list(space.embed(TermCounts.stored_in(batch))))
        column = to_list_array(
            vectors.ravel(), np.arange(len(batch) + 1) * vectors.shape[1]
        )
        yield batch.select(["digest", "quality"]).append_column("vector", column)


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Fit the model on documents whose ``quality`` in ``labels`` is 0 or 1.

    Other label values, labels without a matching document and null ids are ignored. An id is
    positive if any of its labels is 1. Duplicate texts are merged into one example with their mean
    label, so they cannot outweigh other neighbours. Texts are not truncated. With no training
    examples, every text scores 0.5.
    """
    examples = materialise(
        sample_labelled_texts(
            docs, labels, "quality", training.max_examples, training.seed
        )
        .groupBy("doc_id", "quality")
        .agg(F.max("text").alias("text"))
        .groupBy("text")
        .agg(F.avg("quality").alias("quality"))
        .withColumn("digest", fingerprint("text"))
        .mapInArrow(_with_terms, f"digest binary, quality double, {TERM_COLUMNS}"),
        "quality-examples",
    )
    space = fit_latent_space(
        examples, training.dimensions, training.passes, training.seed
    )
    embedded = examples.mapInArrow(
        partial(_with_vectors, space),
        "digest binary, quality double, vector array<double>",
    )
    embedded = embedded.toArrow().sort_by("digest")
    vectors = embedded["vector"].combine_chunks().flatten().to_numpy()
    shape = len(embedded), space.basis.shape[1]
    return QualityModel(space, vectors.reshape(shape), embedded["quality"].to_numpy())


def quality_score(
    spark: SparkSession, model: QualityModel, voting: VotingConfig = VotingConfig()
) -> Column:
    """Return a column that scores ``text`` by the weighted mean label of its nearest neighbours."""
    arrays = model.space.idf, model.space.basis, model.vectors, model.labels
    broadcast_arrays = spark.sparkContext.broadcast(arrays)

    @F.arrow_udf("double")
    def quality(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        idf, basis, vectors, labels = broadcast_arrays.value
        local_model = QualityModel(LatentSpace(idf, basis), vectors, labels)
        for texts in text_batches:
            slices = slice_batches([pa.record_batch({"text": texts})])
            scores = [local_model.scores(batch["text"], voting) for batch in slices]
            yield pa.array(np.concatenate([[], *scores]))

    return quality(sanitise_text())


def score_quality(
    docs: DataFrame, model: QualityModel, voting: VotingConfig = VotingConfig()
) -> DataFrame:
    """Return doc_id, score and predicted (1 if the score is at least 0.7) for every row.

    Texts are not truncated. A null or empty text has no neighbours, so it gets the smoothed
    positive rate of the examples. Rows are scored independently, so null and duplicate ids pass
    through and empty input gives empty output. Other columns are ignored.
    """
    scores = docs.select(
        "doc_id", quality_score(docs.sparkSession, model, voting).alias("score")
    )
    return scores.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))

"""Toxicity scoring with a factorization machine over hashed terms (Rendle 2010).

Each term has a linear weight and a small latent vector, and each pair of terms in a text adds the
dot product of their vectors. This captures interactions that a linear model cannot, such as an
insult that is toxic alongside a group name although neither term is toxic on its own.

Spark counts the hashed terms to select those that get dedicated parameters. All others share the
slots of a fixed-size table (feature hashing, Weinberger et al. 2009). Training uses iterative
parameter mixing (McDonald et al. 2010): each shard of examples updates the parameters
independently, and the results are averaged.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartermill.llm.arrays import (
    slice_batches,
    to_list_array,
    sizes_to_offsets,
    concat_ranges,
    run_offsets,
)
from quartermill.llm.corpus import sample_labelled_texts, sanitise_text
from quartermill.llm.shuffles import materialise
from quartermill.llm.words import NOT_LETTERS_OR_DIGITS, Words, hash_strings

THRESHOLD = 0.5
# Word prefixes of these lengths are also terms, so the model generalises to unseen word forms.
STEM_LENGTHS = (4, 5)
SHARED_SLOTS = 2**16

_TOTALS_SCHEMA = "row long, totals array<double>"


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the model.

    ``max_examples`` caps the number of labelled training documents, which are sampled by a hash of
    their id. The most frequent terms get dedicated parameters, as do the most informative terms
    whose G statistic is at least ``min_evidence``. All other terms use shared slots. The less
    evidence per example a weight has, the more it is penalised (adaptive lasso, Zou 2006).
    ``factor_penalty`` would suppress any rare interaction, so slot vectors use ``slot_penalty``
    instead, and grow only when their gradient exceeds ``slot_margin`` times the expected noise.
    """

    max_examples: int = 50_000
    examples_per_shard: int = 4_000
    telling_terms: int = 4_096
    frequent_terms: int = 512
    min_evidence: float = 12.0
    factors: int = 8
    mixings: int = 3
    steps: int = 80
    batch_size: int = 256
    learning_rate: float = 1.0
    factor_learning_rate: float = 0.2
    weight_penalty: float = 0.5
    factor_penalty: float = 1e-2
    seed: int = 7
    slot_penalty: float = 1e-3
    slot_margin: float = 2.0


def hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct 31-bit term hashes as (rows, terms), sorted by row and term."""
    words = Words.of(texts).terms(NOT_LETTERS_OR_DIGITS)
    hashes = [hash_strings(words.vocabulary)]
    for length in STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(words.vocabulary, 0, length).dictionary_encode()
        hashes.append(hash_strings(stems.dictionary)[stems.indices.to_numpy()])
    term_hashes = (np.array(hashes) >> np.uint64(33)).astype(np.int64)
    pairs = np.sort(words.rows << 31 | term_hashes[:, words.codes], axis=None)
    pairs = pairs[run_offsets(pairs)[:-1]]
    return pairs >> 31, (pairs % 2**31).astype(np.int32)


def _slot(terms: np.ndarray | Column) -> np.ndarray | Column:
    """Return each term's shared slot, as a negative id that cannot collide with a term hash."""
    return -1 - terms % SHARED_SLOTS


@dataclass(frozen=True)
class ToxicityModel:
    """A factorization machine with weights in ``parameters[0]`` and vectors in the other rows.

    Negative values in ``terms`` identify shared slots.
    """

    terms: pd.Index
    bias: float
    parameters: np.ndarray

    def known(
        self, rows: np.ndarray, terms: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each term's text row and `parameters` column, falling back to its shared slot.

        Slots not seen in training have no column, so terms that map to them are dropped.
        """
        columns = self.terms.get_indexer(terms)
        uses_slot = columns < 0
        columns[uses_slot] = self.terms.get_indexer(_slot(terms[uses_slot]))
        return rows[columns >= 0], columns[columns >= 0]

    def _evaluate(self, rows: np.ndarray, columns: np.ndarray, n_texts: int):
        """Return each text's probability, sum of latent vectors and interaction scale factor."""
        weights = self.parameters[0]
        vectors = self.parameters[1:]

        def sum_by_text(term_values):
            return np.bincount(rows, term_values[columns], n_texts)

        sums = np.array([sum_by_text(factor) for factor in vectors]).reshape(
            len(vectors), n_texts
        )
        interactions = (
            (sums**2).sum(axis=0) - sum_by_text((vectors**2).sum(axis=0))
        ) / 2
        # Interactions grow quadratically with the number of terms. Without scaling, they would
        # dominate the linear weights in long texts.
        scale = np.maximum(np.bincount(rows, minlength=n_texts), 1) ** -0.5
        logits = self.bias + sum_by_text(weights) + scale * interactions
        return (1 + np.tanh(logits / 2)) / 2, sums, scale

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return self._evaluate(*self.known(*hash_terms(texts)), len(texts))[0]

    def gradient(
        self, rows: np.ndarray, columns: np.ndarray, labels: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the gradients of the mean log loss with respect to the bias and `parameters`."""
        probs, sums, scale = self._evaluate(rows, columns, len(labels))
        errors = (probs - labels) / len(labels)

        def sum_by_term(text_values):
            return np.bincount(columns, text_values[rows], len(self.terms))

        grads = np.array(
            [sum_by_term(errors), *(sum_by_term(errors * scale * x) for x in sums)],
            float,
        )
        grads[1:] -= self.parameters[1:] * sum_by_term(errors * scale)
        return errors.sum(), grads

    def score(self) -> Column:
        """Return the probability that a row's ``text`` is toxic (bias only if it has no words)."""

        @F.arrow_udf("double")
        def toxicity(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in text_batches:
                slices = slice_batches([pa.record_batch({"text": texts})])
                scores = [self.probabilities(batch["text"]) for batch in slices]
                yield pa.array(np.concatenate([[], *scores]))

        return toxicity(sanitise_text())


def _with_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        rows, terms = hash_terms(batch["text"])
        offsets = sizes_to_offsets(np.bincount(rows, minlength=len(batch)))
        yield batch.select(["doc_id", "toxic"]).append_column(
            "terms", to_list_array(terms, offsets)
        )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig
) -> DataFrame:
    """Sample up to ``max_examples`` labelled documents and return their doc_id, toxic and terms."""
    return (
        sample_labelled_texts(
            docs, labels, "toxic", training.max_examples, training.seed
        )
        .mapInArrow(_with_terms, "doc_id long, toxic int, terms array<int>")
        .groupBy("doc_id", "toxic")
        .agg(F.max("terms").alias("terms"))
    )


def _select_terms(
    examples: DataFrame, n_total: int, n_toxic: int, training: TrainingConfig
) -> pa.Table:
    """Select the model's terms and slots, with their count ``n`` and G statistic ``evidence``.

    A slot takes the highest G statistic among its terms, or 0 if that is below ``min_evidence``.
    """

    def log_lik(toxic: Column, size: Column) -> Column:
        """Return the log likelihood of a group's labels under its own observed toxic rate."""
        class_counts = (toxic, size - toxic)
        return sum(
            F.when(count > 0, count * F.log(count / size)).otherwise(0.0)
            for count in class_counts
        )

    counts = examples.select("toxic", F.explode("terms").alias("term")).groupBy("term")
    counts = counts.agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic"))
    counts = materialise(counts, "toxicity-terms")
    n, toxic = F.col("n"), F.col("toxic")
    gain = (
        log_lik(toxic, n)
        + log_lik(n_toxic - toxic, n_total - n)
        - log_lik(F.lit(n_toxic), F.lit(n_total))
    )
    counts = counts.withColumn("evidence", 2 * gain)
    evidence = F.col("evidence")
    repeated = counts.where(n > 1)
    is_significant = evidence >= training.min_evidence
    informative = repeated.where(is_significant).orderBy(evidence.desc(), "term")
    frequent = repeated.orderBy(n.desc(), "term")
    selected = informative.limit(training.telling_terms).union(
        frequent.limit(training.frequent_terms)
    )
    selected = selected.select("term", "n", "evidence").distinct()
    slots = (
        counts.join(F.broadcast(selected), "term", "left_anti")
        .groupBy(_slot(F.col("term")).alias("term"))
        .agg(
            F.sum(n).alias("n"),
            F.max(F.when(is_significant, evidence).otherwise(0.0)).alias("evidence"),
        )
    )
    return selected.union(slots).toArrow().sort_by("term")


def _start(
    term_stats: pa.Table, n_total: int, bias: float, training: TrainingConfig
) -> tuple[ToxicityModel, np.ndarray]:
    """Return the initial model and its penalties: one row for weights and one for vectors."""
    terms = term_stats["term"].to_numpy()
    frequencies = term_stats["n"].to_numpy() / n_total
    shape = 1 + training.factors, len(terms)
    parameters = np.random.default_rng(training.seed).normal(0, 0.01, shape)
    parameters[0, terms < 0] = 0
    weight_penalties = (
        training.weight_penalty * frequencies / (1 + term_stats["evidence"].to_numpy())
    )
    vector_penalties = np.where(
        terms < 0, training.slot_penalty, training.factor_penalty
    )
    return ToxicityModel(pd.Index(terms), bias, parameters), np.array(
        [weight_penalties, vector_penalties]
    )


def _gradient_noise_scale(grads: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each vector's gradient noise, which grows with the square root of its count."""
    return np.sqrt(
        counts * (grads**2).sum(axis=0)[counts > 0].sum() / max(counts.sum(), 1)
    )


def _train_shard(
    model: ToxicityModel,
    penalties: np.ndarray,
    training: TrainingConfig,
    mixing: int,
    shard: pa.Table,
) -> pa.Table:
    """Train on one shard with proximal AdaGrad steps that shrink uninformative weights to zero."""
    shard = shard.sort_by("doc_id")
    labels = shard["toxic"].to_numpy()
    terms = shard["terms"].combine_chunks()
    term_rows = np.repeat(np.arange(len(shard)), pc.list_value_length(terms).to_numpy())
    term_rows, columns = model.known(term_rows, terms.flatten().to_numpy())
    sizes = np.bincount(term_rows, minlength=len(shard))
    starts = sizes_to_offsets(sizes)
    slot_counts = np.bincount(columns, minlength=len(model.terms)) * (model.terms < 0)
    # The margin applies to the full-shard gradient, which is less noisy than a mini-batch gradient.
    margin = training.slot_margin * min(training.batch_size / len(shard), 1) ** 0.5

    rng = np.random.default_rng([training.seed, mixing])
    rates = np.array(
        [training.learning_rate, *[training.factor_learning_rate] * training.factors]
    )
    grad_sq_sums = np.full_like(model.parameters, 1e-4)
    bias_grad_sq_sum = 1e-4
    for _ in range(training.steps):
        indices = rng.permutation(len(shard))[: training.batch_size]
        rows = np.repeat(np.arange(len(indices)), sizes[indices])
        batch = (
            rows,
            columns[concat_ranges(starts[indices], sizes[indices])],
            labels[indices],
        )
        bias_grad, grads = model.gradient(*batch)
        grad_sq_sums += grads**2
        bias_grad_sq_sum += bias_grad**2
        step_sizes = rates[:, None] / np.sqrt(grad_sq_sums)
        updated = model.parameters - step_sizes * grads
        updated[0] = np.sign(updated[0]) * np.maximum(
            np.abs(updated[0]) - step_sizes[0] * penalties[0], 0
        )
        updated[1:] /= 1 + step_sizes[1:] * penalties[1]
        # Apply a group lasso (Yuan and Lin 2006) to keep the many shared slots from overfitting.
        norms = np.maximum(np.linalg.norm(updated[1:], axis=0), 1e-12)
        shrinkage = margin * _gradient_noise_scale(grads[1:], slot_counts) / norms
        updated[1:] *= np.maximum(1 - step_sizes[1:] * shrinkage, 0)
        bias = model.bias - rates[0] * bias_grad / np.sqrt(bias_grad_sq_sum)
        model = replace(model, bias=bias, parameters=updated)
    totals = [
        values * len(shard) for values in (*model.parameters, np.array([model.bias]))
    ]
    return pa.table({"row": np.arange(len(totals)), "totals": totals})


def _sum_shard_totals(parts: pa.Table) -> pa.Table:
    """Sum the per-shard totals for one parameter row."""
    return pa.table(
        {"row": parts["row"][:1], "totals": [sum(parts["totals"].to_numpy())]}
    )


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit the model on the documents whose ``toxic`` value in ``labels`` is 0 or 1.

    Other label values, labels for unknown documents and null ids are ignored. Rows with the same id
    count as one example, which is toxic if any of its labels is 1. Unless both classes are present,
    the model scores every text at the smoothed toxic rate, which is 1/3 if there are no examples.
    """
    examples = materialise(
        _sample_examples(docs, labels, training), "toxicity-examples"
    )
    n_total, n_toxic = examples.agg(
        F.count("*"), F.count_if(F.col("toxic") == 1)
    ).first()
    bias = float(np.log((n_toxic + 1) / (n_total - n_toxic + 2)))
    if n_toxic in (0, n_total):
        return ToxicityModel(pd.Index([], "int32"), bias, np.zeros((1, 0)))

    term_stats = _select_terms(examples, n_total, n_toxic, training)
    model, penalties = _start(term_stats, n_total, bias, training)

    n_shards = -(-n_total // training.examples_per_shard)
    sharded = examples.withColumn(
        "shard", F.pmod(F.xxhash64("doc_id"), F.lit(n_shards))
    )
    for mixing in range(training.mixings):
        train_fn = partial(_train_shard, model, penalties, training, mixing)
        totals = (
            sharded.groupBy("shard")
            .applyInArrow(lambda shard: train_fn(shard), _TOTALS_SCHEMA)
            .groupBy("row")
            .applyInArrow(_sum_shard_totals, _TOTALS_SCHEMA)
            .toArrow()
        )
        *rows, (bias,) = totals.sort_by("row")["totals"].to_numpy() / n_total
        model = replace(model, bias=bias, parameters=np.array(rows))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score each row and return doc_id, score and predicted (1 if the score is at least 0.5).

    Texts are never truncated, and a null or empty text is scored on the bias alone. Rows are scored
    independently, so null and duplicate ids pass through and empty input returns no rows. Other
    columns are ignored.
    """
    scores = docs.select("doc_id", model.score().alias("score"))
    return scores.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Keep the rows that score below 0.5, preserving all columns. Does not shuffle."""
    return docs.where(model.score() < THRESHOLD)

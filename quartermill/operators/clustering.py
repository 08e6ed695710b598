"""K-means over sparse profiles, running several initialisations (starts) in each pass.

A profile is a sparse vector stored as ``entries`` (distinct indices) and ``shares`` (non-zero
values). Only the centres are collected to the driver; every pass scans all profiles and shuffles
partial sums.
"""

import sys
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartermill.storage import stage

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# About one start in four converges to a poor local optimum, so keep the best of several.
DEFAULT_NUM_STARTS = 16
# A start has converged once an iteration lowers its cost by less than this fraction.
TOLERANCE = 1e-4
BATCH_SIZE = 1024


class _ProfileBatch(NamedTuple):
    """A batch of sparse profiles flattened into NumPy arrays."""

    batch: pa.RecordBatch
    owners: np.ndarray
    firsts: np.ndarray
    entries: np.ndarray
    shares: np.ndarray

    def squared_distances(self, centres: np.ndarray) -> np.ndarray:
        """Return squared distances, one column per centre; exactly 0 for identical vectors."""
        centre_values = centres.T[self.entries]
        support_sq_dist, support_sq_norm, overlap_count = (
            np.add.reduceat(terms, self.firsts)
            for terms in (
                (centre_values - self.shares[:, None]) ** 2,
                centre_values**2,
                (centre_values != 0).astype(int),
            )
        )
        remaining_sq_norm = np.maximum((centres**2).sum(axis=1) - support_sq_norm, 0)
        return support_sq_dist + remaining_sq_norm * (
            overlap_count < np.count_nonzero(centres, axis=1)
        )


def _iter_profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[_ProfileBatch]:
    for input_batch in batches:
        for batch in pa.table(input_batch).to_batches(BATCH_SIZE):
            sizes = batch["entries"].value_lengths().to_numpy()
            row_indices = np.repeat(np.arange(len(batch)), sizes)
            offsets = np.cumsum(sizes) - sizes
            flat_arrays = (
                batch[name].flatten().to_numpy() for name in ("entries", "shares")
            )
            yield _ProfileBatch(batch, row_indices, offsets, *flat_arrays)


def _sample_centre_candidates(
    centres: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sample a profile per batch and start, weighted by squared distance to the nearest centre."""
    for profiles in _iter_profile_batches(batches):
        hashes = profiles.batch["luck"].flatten().to_numpy().reshape(-1, len(centres)).T
        weights = [
            profiles.squared_distances(start_centres).min(axis=1, initial=2)
            for start_centres in centres
        ]
        priorities = weights / -np.log((hashes + 2.0**31 + 0.5) / 2.0**32)
        candidates = profiles.batch.select(["entries", "shares"]).take(
            priorities.argmax(axis=1)
        )
        candidates = candidates.append_column("start", pa.array(range(len(centres))))
        yield candidates.append_column("speed", pa.array(priorities.max(axis=1)))


def _init_centres(
    profiles: DataFrame, num_features: int, num_clusters: int, num_starts: int
) -> np.ndarray:
    """Initialise centres with k-means++, stopping early if there are too few distinct profiles."""
    centres = np.zeros((num_starts, num_clusters, num_features))
    for cluster in range(num_clusters):
        hashes = F.array(
            *(F.hash("serial", F.lit([cluster, start])) for start in range(num_starts))
        )
        sampled_centres = (
            profiles.select("entries", "shares", hashes.alias("luck"))
            .mapInArrow(
                partial(_sample_centre_candidates, centres[:, :cluster].copy()),
                "entries array<int>, shares array<double>, start bigint, speed double",
            )
            .filter(F.col("speed") > 0)
            .groupBy("start")
            .agg(F.max_by(F.struct("entries", "shares"), "speed"))
            .collect()
        )
        if len(sampled_centres) < num_starts:
            return centres[:, :cluster]
        for start, (entries, shares) in sampled_centres:
            centres[start, cluster, entries] = shares
    return centres


def _sum_by_cluster(
    centres: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum each cluster's profiles, with its member count and cost in two trailing columns."""
    totals = np.zeros((*centres.shape[:2], centres.shape[2] + 2))
    for profiles in _iter_profile_batches(batches):
        for start_centres, sums in zip(centres, totals, strict=True):
            distances = profiles.squared_distances(start_centres)
            nearest = distances.argmin(axis=1)
            np.add.at(
                sums, (nearest[profiles.owners], profiles.entries), profiles.shares
            )
            sums[:, -2] += np.bincount(nearest, minlength=len(start_centres))
            sums[:, -1] += np.bincount(
                nearest, distances.min(axis=1), len(start_centres)
            )
    nonzero_indices = np.flatnonzero(totals)
    yield pa.record_batch(
        {"cell": nonzero_indices, "total": totals.take(nonzero_indices)}
    )


class Clustering(NamedTuple):
    """The ``centres`` used for assignment, with the resulting ``means`` and sizes (``members``)."""

    cost: float
    centres: np.ndarray
    means: np.ndarray
    members: np.ndarray


def _lloyd_step(profiles: DataFrame, centres: np.ndarray) -> list[Clustering | None]:
    """Run one Lloyd iteration per start, returning None for any start with an empty cluster."""
    cluster_sums = profiles.mapInArrow(
        partial(_sum_by_cluster, centres), "cell bigint, total double"
    )
    cluster_sums = (
        cluster_sums.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    )
    totals = np.zeros((*centres.shape[:2], centres.shape[2] + 2))
    totals.put(cluster_sums["cell"].to_numpy(), cluster_sums["total"].to_numpy())
    return [
        (
            Clustering(
                sums[:, -1].sum(),
                start_centres,
                sums[:, :-2] / sums[:, -2:-1],
                sums[:, -2].astype(int),
            )
            if sums[:, -2].all()
            else None
        )
        for start_centres, sums in zip(centres, totals, strict=True)
    ]


def _best_clustering(profiles: DataFrame, centres: np.ndarray) -> Clustering:
    """Run Lloyd's algorithm until every start converges and return the lowest-cost clustering.

    A start continues only while its cost decreases, so the loop terminates. Every initial centre
    is a profile, so the first iteration leaves no cluster empty.
    """
    best, costs = None, [np.inf] * len(centres)
    while len(centres):
        steps = [step for step in zip(_lloyd_step(profiles, centres), costs) if step[0]]
        best = min(
            filter(None, [best, *(result for result, _ in steps)]),
            key=lambda result: result.cost,
        )
        active = [
            result
            for result, prev_cost in steps
            if result.cost < (1 - TOLERANCE) * prev_cost
        ]
        centres, costs = np.array([result.means for result in active]), [
            result.cost for result in active
        ]
    return best


def cluster_profiles(
    profiles: DataFrame,
    num_features: int,
    num_clusters: int,
    num_starts: int = DEFAULT_NUM_STARTS,
) -> tuple[DataFrame, Clustering]:
    """Cluster rows whose ``shares`` sum to 1 and whose ``entries`` are below ``num_features``.

    Adds each row's ``cluster`` and its ``distance`` from that cluster's mean. There are fewer
    clusters than requested only if there are too few distinct profiles.
    """
    profiles = stage(profiles, "profiles")
    features = profiles.select("entries", "shares", F.xxhash64("*").alias("serial"))
    initial_centres = _init_centres(features, num_features, num_clusters, num_starts)
    best = _best_clustering(features.drop("serial"), initial_centres)

    def assign_clusters(batches):
        for profile_batch in _iter_profile_batches(batches):
            nearest = profile_batch.squared_distances(best.centres).argmin(axis=1)
            sq_distances = profile_batch.squared_distances(best.means)[
                np.arange(len(nearest)), nearest
            ]
            assigned = profile_batch.batch.append_column(
                "cluster", pa.array(nearest, pa.int32())
            )
            yield assigned.append_column("distance", pa.array(np.sqrt(sq_distances)))

    schema = f"{profiles.schema.toDDL()}, cluster int, distance double"
    return profiles.mapInArrow(assign_clusters, schema), best

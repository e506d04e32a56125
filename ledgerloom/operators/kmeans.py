"""k-means clustering for several values of k at once.

MLlib's ``KMeans`` fits one initialisation for one k per run, which often ends in a poor local optimum. This module
evaluates many initialisations on a small weighted sample, then refines the best for every k together in a few passes
over the full table. Points are the sparse vectors of :mod:`~ledgerloom.operators.points`.
"""

import warnings
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.numbers import deterministic_uniform
from ledgerloom.operators.blocks import MatrixBlocks, ConvergenceWarning, cached_blocks
from ledgerloom.operators.points import Points, squared_norms

SEED = 7
INIT_SAMPLE_SIZE = 1024
N_INIT = 16
MAX_PASSES = 100
# Refinement converges when a pass reassigns at most this fraction of the points.
CONVERGENCE_TOLERANCE = 0.002
# Squared distances below this are rounding noise between equal vectors.
_EPSILON = 1e-20


@dataclass(frozen=True)
class Clustering:
    """A fitted k-means model. Points are assigned to the nearest of ``seeds``; ``means`` are the resulting centroids.

    ``sizes`` and ``costs`` hold the number of points nearest to each mean and the sum of their squared distances.
    """

    seeds: np.ndarray
    means: np.ndarray
    sizes: np.ndarray
    costs: np.ndarray
    converged: bool = True


@dataclass(frozen=True)
class WeightedSample:
    """A weighted coreset, with each cluster's exact size, mean and scatter (within-cluster sum of squares)."""

    points: Points
    weights: np.ndarray
    labels: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    scatters: np.ndarray


def cache_points(
    rows: DataFrame, key: str, vector_column: str = "vector"
) -> AbstractContextManager[MatrixBlocks]:
    """Cache the vectors as packed blocks, giving each point a deterministic random draw derived from its key."""
    with_draws = rows.selectExpr(
        vector_column, f"{deterministic_uniform(key, SEED)} AS draw"
    )
    return cached_blocks(
        with_draws, lambda vectors, draws: Points.of(vectors, draws).packed()
    )


def find_nearest_centres(
    points: Points, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest centre index and squared distance. Equal points always get the same result."""
    sq_distances = points.squared_distances(centres)
    return sq_distances.argmin(axis=1), sq_distances.min(axis=1)


def sum_by_label(labels: np.ndarray, n_labels: int, *columns: np.ndarray) -> np.ndarray:
    """Return one row per label with its row count followed by the sums of ``columns``."""
    return (labels == np.arange(n_labels)[:, None]) @ np.column_stack(
        [np.ones(len(labels)), *columns]
    )


def importance_sample(
    blocks: MatrixBlocks, sample_size: int, seeds: np.ndarray | None = None
) -> WeightedSample | None:
    """Sample roughly one to two times ``sample_size`` points per cluster. Return None if there are no points.

    The sampling probability is half uniform and half proportional to the squared distance from the mean, so outliers,
    which dominate the cost, are never missed (Bachem, Lucic and Krause, "Scalable k-means clustering via lightweight
    coresets", 2018). Clusters of at most ``sample_size`` points are included in full.
    """
    n_clusters = 1 if seeds is None else len(seeds)

    def assign_labels(points: Points) -> np.ndarray:
        return (
            np.zeros(len(points), int)
            if seeds is None
            else find_nearest_centres(points, seeds)[0]
        )

    def compute_moments(block: np.ndarray) -> np.ndarray:
        labels = assign_labels(points := Points.unpacked(block))
        return np.hstack(
            [
                sum_by_label(labels, n_clusters, points.squared_norms()),
                points.sums(labels, n_clusters),
            ]
        )

    if (totals := blocks.sum(compute_moments)) is None:
        return None
    totals = totals.reshape(n_clusters, -1)
    sizes, sum_squares = totals[:, 0], totals[:, 1]
    means = totals[:, 2:] / np.maximum(sizes, 1)[:, None]
    scatters = np.maximum(sum_squares - sizes * squared_norms(means), 0)
    # Bound the true scatter from above despite rounding, so a cluster's probabilities sum to at most 2 * sample_size.
    scatter_bounds = scatters + 1e-9 * sum_squares + _EPSILON

    def compute_probabilities(points: Points) -> np.ndarray:
        labels = assign_labels(points)
        cost_fractions = (
            _squared_distances_to_means(points, means, labels) / scatter_bounds[labels]
        )
        return np.minimum(sample_size * (1 / sizes[labels] + cost_fractions), 1)

    def sample_block(block: np.ndarray) -> np.ndarray:
        points = Points.unpacked(block)
        indices = np.flatnonzero(points.draws < compute_probabilities(points))
        return points.take(indices).packed() if len(indices) else indices

    sampled = Points.unpacked(*blocks.gather(sample_block))
    sampled = sampled.take(np.argsort(sampled.draws))
    return WeightedSample(
        sampled,
        1 / compute_probabilities(sampled),
        assign_labels(sampled),
        sizes,
        means,
        scatters,
    )


def fit(
    blocks: MatrixBlocks, cluster_counts: Sequence[int], max_passes: int = MAX_PASSES
) -> dict[int, Clustering]:
    """Fit k-means to the output of :func:`cache_points` for each k, independently of the other k values requested.

    A model that has not converged after ``max_passes`` over the table gets ``converged=False`` and emits a warning.
    """
    if (sample := importance_sample(blocks, INIT_SAMPLE_SIZE)) is None:
        return {}
    initial_centres = dict(
        zip(range(1, max(cluster_counts) + 1), _iter_initial_centres(sample))
    )
    return _refine_centres(
        blocks, {k: initial_centres[k] for k in cluster_counts}, max_passes
    )


def assign(
    rows: DataFrame, clustering: Clustering | None, vector_column: str = "vector"
) -> DataFrame:
    """Add each row's ``cluster`` and its Euclidean ``distance`` from that cluster's mean."""
    return place(
        rows,
        clustering and clustering.seeds,
        clustering and clustering.means,
        vector_column,
    )


def place(
    rows: DataFrame, seeds: np.ndarray, means: np.ndarray, vector_column: str = "vector"
) -> DataFrame:
    """Add the ``cluster`` with the nearest seed (lowest index on ties) and the ``distance`` from its mean."""

    @F.arrow_udf("cluster int, distance double")
    def predict_cluster(vectors: pa.Array) -> pa.Array:
        labels, _ = find_nearest_centres(points := Points.of(vectors), seeds)
        distances = np.sqrt(_squared_distances_to_means(points, means, labels))
        return pa.StructArray.from_arrays(
            [labels.astype(np.int32), distances], ["cluster", "distance"]
        )

    return rows.withColumn("_placed", predict_cluster(vector_column)).selectExpr(
        "* EXCEPT (_placed)", "_placed.*"
    )


def _squared_distances_to_means(
    points: Points, means: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return each point's squared distance from the mean of its assigned cluster."""
    return points.squared_distances(means)[np.arange(len(points)), labels]


def _iter_initial_centres(sample: WeightedSample) -> Iterator[np.ndarray]:
    """Yield the best centres found on the sample for k = 1, 2, ...; some candidates are warm-started from k - 1."""
    rng = np.random.default_rng(SEED)
    points, weights = sample.points, sample.weights
    best = sample.means
    while True:
        yield np.array(sorted(best, key=lambda centre: centre.round(9).tolist()))
        k = len(best) + 1
        random_starts = (
            points.as_centre(rng.choice(len(points), p=weights / weights.sum()))[None]
            for _ in range(N_INIT)
        )
        candidates = [
            _kmeans_plus_plus(points, weights, centres, k, rng)
            for centres in (best, best, best, *random_starts)
        ]
        best = min(
            (_fit_weighted_kmeans(points, weights, init) for init in candidates),
            key=lambda result: result[0],
        )[1]


def _kmeans_plus_plus(
    points: Points,
    weights: np.ndarray,
    centres: np.ndarray,
    k: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Extend ``centres`` to k with k-means++, sampling points by weighted squared distance to the nearest centre."""
    while len(centres) < k:
        costs = weights * (find_nearest_centres(points, centres)[1] + _EPSILON)
        centres = np.vstack(
            [centres, points.as_centre(rng.choice(len(points), p=costs / costs.sum()))]
        )
    return centres


def _fit_weighted_kmeans(
    points: Points, weights: np.ndarray, centres: np.ndarray
) -> tuple[float, np.ndarray]:
    labels, n_clusters = None, len(centres)
    for _ in range(MAX_PASSES):
        prev_labels = labels
        labels = points.squared_distances(centres).argmin(axis=1)
        if np.array_equal(prev_labels, labels):
            break
        weight_sums = np.bincount(labels, weights, n_clusters)[:, None]
        centres = np.divide(
            points.sums(labels, n_clusters, weights),
            weight_sums,
            out=centres.copy(),
            where=weight_sums > 0,
        )
    return (
        float(weights @ _squared_distances_to_means(points, centres, labels)),
        centres,
    )


def _refine_centres(
    blocks: MatrixBlocks, initial_centres: dict[int, np.ndarray], max_passes: int
) -> dict[int, Clustering]:
    """Run Lloyd's algorithm on the full table, sharing each pass among all k values that have not yet converged."""
    results = {}
    unconverged = {k: (None, centres) for k, centres in initial_centres.items()}
    for _ in range(max_passes):
        for (k, (prev_centres, centres)), totals in zip(
            list(unconverged.items()), _run_lloyd_pass(blocks, unconverged)
        ):
            sizes = totals[:, 0]
            reassigned = totals[:, 1]
            costs = totals[:, 2]
            sums = totals[:, 3:]
            results[k] = Clustering(
                centres if prev_centres is None else prev_centres,
                centres,
                sizes.astype(int),
                costs,
            )
            means = np.divide(
                sums, sizes[:, None], out=centres.copy(), where=sizes[:, None] > 0
            )
            if not sizes.all() and costs.sum() > _EPSILON * sizes.sum():
                candidates = importance_sample(blocks, INIT_SAMPLE_SIZE, centres).points
                means[sizes.argmin()] = candidates.as_centre(
                    find_nearest_centres(candidates, means)[1].argmax()
                )
                unconverged[k] = (None, means)
            elif (
                prev_centres is None
                or reassigned.sum() > CONVERGENCE_TOLERANCE * sizes.sum()
            ):
                unconverged[k] = (centres, means)
            else:
                del unconverged[k]
        if not unconverged:
            return results
    warnings.warn(
        f"k-means for k in {sorted(unconverged)} did not settle in {max_passes} passes",
        ConvergenceWarning,
    )
    return {
        k: replace(result, converged=k not in unconverged)
        for k, result in results.items()
    }


def _run_lloyd_pass(
    blocks: MatrixBlocks, unconverged: dict[int, tuple[np.ndarray | None, np.ndarray]]
) -> list[np.ndarray]:
    """For each k, return one row per cluster: size, points reassigned since the previous centres, cost, vector sum."""
    models = list(unconverged.values())

    def compute_cluster_stats(block: np.ndarray) -> np.ndarray:
        points, model_stats = Points.unpacked(block), []
        for prev_centres, centres in models:
            labels, sq_distances = find_nearest_centres(points, centres)
            reassigned = labels != (
                labels
                if prev_centres is None
                else find_nearest_centres(points, prev_centres)[0]
            )
            totals = sum_by_label(labels, len(centres), reassigned, sq_distances)
            model_stats.append(np.hstack([totals, points.sums(labels, len(centres))]))
        return np.vstack(model_stats)

    return np.split(
        blocks.sum(compute_cluster_stats).reshape(sum(unconverged), -1),
        np.cumsum(list(unconverged))[:-1],
    )

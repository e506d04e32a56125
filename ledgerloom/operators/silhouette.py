"""Silhouette scores using Euclidean distance. MLlib's evaluator supports only squared Euclidean and cosine distance."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from ledgerloom.operators.blocks import MatrixBlocks
from ledgerloom.operators.kmeans import (
    Clustering,
    WeightedSample,
    assign,
    importance_sample,
    find_nearest_centres,
    sum_by_label,
)
from ledgerloom.operators.points import Points, squared_norms

ANCHORS_PER_CLUSTER = 256
_ROW_CHUNK_SIZE = 256
# A cluster's anchors can be calibrated to only a limited number of flag proportions. Distances still use all flags.
_MAX_CALIBRATED_FLAGS = ANCHORS_PER_CLUSTER // 4


def silhouettes(
    distance_sums: np.ndarray, labels: np.ndarray, cluster_sizes: np.ndarray
) -> np.ndarray:
    """Compute silhouette scores from each point's summed distances to every cluster. Undefined scores are 0."""
    is_member = labels[:, None] == np.arange(len(cluster_sizes))
    other_counts = cluster_sizes - is_member
    with np.errstate(divide="ignore", invalid="ignore"):
        mean_distances = np.where(
            other_counts > 0, distance_sums / other_counts, np.inf
        )
        intra_dist = mean_distances[is_member]
        inter_dist = np.where(is_member, np.inf, mean_distances).min(axis=1)
        return np.nan_to_num(
            (inter_dist - intra_dist) / np.maximum(intra_dist, inter_dist), nan=0.0
        )


def first_rows_silhouette(
    df: DataFrame, clustering: Clustering | None, key_col: str, sample_size: int
) -> DataFrame:
    """Compute exact silhouette scores for the ``sample_size`` rows with the lowest keys, using only those rows."""

    def score_sample(sample: pa.Table) -> pa.Table:
        points = Points.of(sample["vector"].combine_chunks())
        labels = sample["cluster"].to_numpy()
        numeric_sq_dist = np.array(
            [squared_norms(points.numbers - numbers) for numbers in points.numbers]
        )
        sums = np.array(
            [
                np.bincount(labels, row)
                for row in np.sqrt(numeric_sq_dist + points.differing_flags(points))
            ]
        )
        scores = silhouettes(sums, labels, np.bincount(labels))
        return sample.select([key_col, "cluster"]).append_column(
            "silhouette", pa.array(scores)
        )

    sample_df = assign(
        df.select(key_col, "vector").orderBy(key_col).limit(sample_size), clustering
    )
    schema = StructType(
        [
            sample_df.schema[key_col],
            sample_df.schema["cluster"],
            StructField("silhouette", DoubleType()),
        ]
    )
    return sample_df.groupBy().applyInArrow(score_sample, schema)


def estimate_mean_silhouettes(
    blocks: MatrixBlocks, clustering: Clustering
) -> list[tuple[int, int, float]]:
    """Return (cluster, size, estimated mean silhouette) for each non-empty cluster.

    Every point is scored against a few hundred weighted sample points (anchors) per cluster rather than all other
    points, which keeps the cost linear. Clusters no larger than ``ANCHORS_PER_CLUSTER`` are measured exactly.
    """
    seeds = clustering.seeds
    n_clusters = len(clustering.seeds)
    sample = importance_sample(blocks, ANCHORS_PER_CLUSTER, seeds)
    anchors = sample.points
    cluster_sizes = sample.sizes
    weights = (sample.labels[:, None] == np.arange(n_clusters)) * _calibrate_weights(
        sample
    )[:, None]
    anchor_terms = np.column_stack(
        [-2 * anchors.numbers, np.ones(len(anchors)), squared_norms(anchors.numbers)]
    ).T

    def estimate_distance_sums(points: Points) -> np.ndarray:
        terms = np.column_stack(
            [points.numbers, squared_norms(points.numbers), np.ones(len(points))]
        )
        return (
            np.sqrt(np.abs(terms @ anchor_terms) + points.differing_flags(anchors))
            @ weights
        )

    def sum_block_silhouettes(block: np.ndarray) -> np.ndarray:
        points = Points.unpacked(block)
        chunks = np.split(
            np.arange(len(points)), range(_ROW_CHUNK_SIZE, len(points), _ROW_CHUNK_SIZE)
        )
        sums = np.vstack(
            [estimate_distance_sums(points.take(chunk)) for chunk in chunks]
        )
        labels, _ = find_nearest_centres(points, seeds)
        return sum_by_label(
            labels, n_clusters, silhouettes(sums, labels, cluster_sizes)
        )

    cluster_totals = blocks.sum(sum_block_silhouettes).reshape(n_clusters, 2)
    return [
        (cluster, int(n), float(total / n))
        for cluster, (n, total) in enumerate(cluster_totals)
        if n
    ]


def _calibrate_weights(sample: WeightedSample) -> np.ndarray:
    """Calibrate the weights of randomly sampled points to match each cluster's exact size, mean and scatter.

    These statistics determine a point's mean squared distance to the cluster, so little sampling error remains in
    the mean distance (Deville and Sarndal, "Calibration estimators", 1992).
    """
    weights = sample.weights.copy()
    n_numeric = sample.points.numbers.shape[1]
    for cluster, mean in enumerate(sample.means):
        members = np.flatnonzero(sample.labels == cluster)
        points = sample.points.take(members)
        flag_means = mean[n_numeric:]
        top_flags = np.sort(
            np.argsort(np.abs(flag_means - 0.5), kind="stable")[:_MAX_CALIBRATED_FLAGS]
        )
        centred = np.hstack(
            [
                points.numbers - mean[:n_numeric],
                points.flags_among(top_flags) - flag_means[top_flags],
            ]
        )
        controls = np.column_stack(
            [np.ones(len(points)), points.squared_distances(mean[None]), centred]
        )
        targets = np.r_[
            sample.sizes[cluster], sample.scatters[cluster], np.zeros(centred.shape[1])
        ]
        scaled_controls = controls * (weights[members] - 1)[:, None]
        correction = np.linalg.lstsq(
            scaled_controls.T @ controls,
            targets - weights[members] @ controls,
            rcond=1e-9,
        )[0]
        weights[members] += scaled_controls @ correction
    return weights

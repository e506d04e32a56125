"""Brute-force reference implementations of the statistics, on in-memory arrays."""

import math

import numpy as np


def assert_is_quantile(estimate, values, percentile):
    quantile, n = percentile / 100, len(values)
    assert estimate in values
    assert (values < estimate).sum() <= (quantile + 0.001) * n + 1
    assert (values <= estimate).sum() >= (quantile - 0.001) * n - 1


def squared_distances(points, centroids):
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def best_kmeans_cost(points, k, n_runs=10):
    rng, costs = np.random.default_rng(0), []
    for _ in range(n_runs):
        centroids, labels = points[rng.choice(len(points), k, replace=False)], None
        while not np.array_equal(
            labels, labels := squared_distances(points, centroids).argmin(axis=1)
        ):
            centroids = np.array(
                [
                    points[labels == cluster].mean(axis=0)
                    for cluster in np.unique(labels)
                ]
            )
        costs.append(squared_distances(points, centroids).min(axis=1).sum())
    return min(costs)


def exact_silhouettes(points, labels):
    scores = []
    for point, label in zip(points, labels):
        distances = np.linalg.norm(points - point, axis=1)
        other_cluster_means = [
            distances[labels == other].mean()
            for other in np.unique(labels)
            if other != label
        ]
        n_same_cluster = (labels == label).sum() - 1
        a, b = (
            (
                distances[labels == label].sum() / n_same_cluster,
                min(other_cluster_means),
            )
            if n_same_cluster and other_cluster_means
            else (0, 0)
        )
        scores.append((b - a) / max(a, b) if max(a, b) else 0.0)
    return np.array(scores)


def exact_ks_and_auc(positives, negatives):
    """Return the two-sample KS statistic and the AUC (fraction of pairs where the positive is greater; ties count half)."""
    ks = max(
        abs((positives <= value).mean() - (negatives <= value).mean())
        for value in np.union1d(positives, negatives)
    )
    return ks, (np.sign(positives[:, None] - negatives).mean() + 1) / 2


def logit(design, labels):
    """Fit a logistic regression by IRLS and return the coefficients, standard errors and p-values."""
    coefficients = np.zeros(design.shape[1])
    for _ in range(50):
        probabilities = 1 / (1 + np.exp(-design @ coefficients))
        sqrt_weights = np.sqrt(probabilities * (1 - probabilities))
        coefficients += np.linalg.lstsq(
            design * sqrt_weights[:, None],
            (labels - probabilities) / sqrt_weights,
            rcond=None,
        )[0]
    std_errors = np.sqrt(
        np.linalg.inv(design.T @ (design * sqrt_weights[:, None] ** 2)).diagonal()
    )
    return (
        coefficients,
        std_errors,
        np.array([math.erfc(abs(z) / math.sqrt(2)) for z in coefficients / std_errors]),
    )


def reference_chimerge(values, labels, max_bins):
    """Return the ChiMerge bins, each as [inclusive upper bound, good count, bad count]."""
    n, upper_bounds = len(values), np.unique(values)
    if len(upper_bounds) > 100:
        upper_bounds = np.unique(
            np.sort(values)[[-(-k * n // 100) - 1 for k in range(1, 101)]]
        )
    bin_indices = np.searchsorted(upper_bounds, values)
    bins = [
        [float(bound), *(int((labels[bin_indices == i] == y).sum()) for y in (0, 1))]
        for i, bound in enumerate(upper_bounds)
    ]

    def chi_square(i):
        observed = np.array([bins[i][1:], bins[i + 1][1:]])
        expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / observed.sum()
        return (
            round(((observed - expected) ** 2 / expected).sum(), 9)
            if expected.all()
            else 0
        )

    def merge_closest_pair(*candidates):
        i = min((i for i in candidates if 0 <= i < len(bins) - 1), key=chi_square)
        (_, goods, bads), right = bins.pop(i), bins[i]
        right[1:] = right[1] + goods, right[2] + bads

    while len(bins) > 1 and (
        pure_bins := [
            i for i, (_, goods, bads) in enumerate(bins) if 0 in (goods, bads)
        ]
    ):
        merge_closest_pair(pure_bins[0] - 1, pure_bins[0])
    while len(bins) > max_bins:
        merge_closest_pair(*range(len(bins)))
    while (
        len(bins) > 1
        and min(sizes := [goods + bads for _, goods, bads in bins]) * 20 < n
    ):
        merge_closest_pair(np.argmin(sizes) - 1, np.argmin(sizes))
    return bins


def is_monotonic(bins):
    bad_rates = [bads / (goods + bads) for _, goods, bads in bins]
    return bad_rates in (sorted(bad_rates), sorted(bad_rates, reverse=True))

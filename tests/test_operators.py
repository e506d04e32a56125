"""Test the shared operators with skewed data, nulls and degenerate input."""

import math
from dataclasses import replace
from unittest.mock import patch

import numpy as np
import pytest

from ledgerloom.operators import blocks, histograms, joins, kmeans, silhouette
from ledgerloom.operators.binning import chi_merge, compute_initial_bins
from ledgerloom.operators.categories import category_bad_rates
from ledgerloom.operators.encoding import ClassFlags
from ledgerloom.operators.joins import fan_out, join_per_key_aggregate, salted_join
from ledgerloom.operators.logistic import logit_data
from ledgerloom.operators.moments import Moments
from ledgerloom.operators.per_key import latest_per_key, aggregate_by_key
from ledgerloom.operators.running import (
    SLICE_COLUMN,
    with_running_aggregates,
    slice_by_range,
)
from ledgerloom.operators.separation import approximate_separation_metrics
from ledgerloom.operators.woe import compute_woe_table
from ledgerloom.session import session_settings
from tests.exhaustive import reference_chimerge, exact_silhouettes, exact_ks_and_auc
from tests.support import (
    assert_same_rows,
    largest_task_share,
    get_physical_plan,
    to_sorted_tuples,
)


@pytest.fixture
def skewed(spark):
    """A skewed DataFrame where half of the rows have key 0 and a tenth have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 10 != 1 THEN id % 97 END AS key"
    return spark.range(0, 20_000, 1, 8).selectExpr(
        "id", key_expr, "nullif(hash(id) % 1000, 3) AS value"
    )


def test_running_aggregates_match_window_functions(skewed, many_partitions):
    aggregates = {name: (name, "value") for name in ("sum", "max", "min")}
    for keys, partition_clause in ((["key"], "PARTITION BY key"), ([], "")):
        window_exprs = (
            f"{name}(value) OVER ({partition_clause} ORDER BY id) AS {name}"
            for name in aggregates
        )
        assert_same_rows(
            with_running_aggregates(skewed, keys, ["id"], **aggregates),
            skewed.selectExpr("*", *window_exprs),
        )


def test_hot_key_is_split_across_range_slices(skewed, many_partitions):
    sizes_df = slice_by_range(skewed, ["key"], ["id"]).groupBy(SLICE_COLUMN).count()
    assert max(size for _, size in to_sorted_tuples(sizes_df)) < 20_000 / 4


def test_per_key_aggregate_join_allows_aqe_skew_handling(
    spark, skewed, many_partitions, capsys
):
    settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    totals_df = aggregate_by_key(skewed, ["key"], total="sum(value)")
    with session_settings(spark, settings):
        joined_df = join_per_key_aggregate(skewed, totals_df, ["key"])
        assert_same_rows(joined_df, skewed.join(totals_df, "key", "left"))
        joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_fan_out_matches_inner_join(spark, skewed, many_partitions):
    subscribers_df = spark.range(5).selectExpr("id AS subscriber", "id div 3 AS key")
    assert_same_rows(
        fan_out(skewed, subscribers_df, ["key"], spread_by="id"),
        subscribers_df.join(skewed, "key"),
    )


def test_fan_out_splits_hot_key_across_tasks_even_when_broadcastable(spark):
    df = spark.range(0, 4000, 1, 2).selectExpr("id", "id div 2000 AS key")
    subscribers_df = spark.range(0, 50, 1, 2).selectExpr(
        "id AS subscriber", "id div 50 AS key"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert (
            largest_task_share(fan_out(df, subscribers_df, ["key"], spread_by="id"))
            < 0.5
        )


def test_fan_out_tasks_per_key_scale_with_subscriber_count(spark, many_partitions):
    df = spark.range(0, 1000, 1, 2).selectExpr("id", "id div 500 AS key")
    subscribers_df = spark.range(0, 403, 1, 2).selectExpr(
        "id AS subscriber", "id div 400 AS key"
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "48"}):
        partition_ids_df = fan_out(
            df, subscribers_df, ["key"], spread_by="id"
        ).selectExpr("key", "spark_partition_id() AS task")
        hot_key_stats, rare_key_stats = to_sorted_tuples(
            aggregate_by_key(
                partition_ids_df,
                ["key"],
                pairs="count(*)",
                tasks="count(DISTINCT task)",
            )
        )
    assert hot_key_stats[1] == 500 * 400 and hot_key_stats[2] > 32
    assert rare_key_stats == (1, 500 * 3, 1)


@pytest.mark.parametrize("copies", [4, 16])
def test_fan_out_rows_per_task_stay_bounded_as_output_grows(spark, monkeypatch, copies):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 5000)
    df = spark.range(0, 20_000, 1, 2).selectExpr("id", "id % 1000 AS key")
    subscribers_df = spark.range(0, 1000 * copies, 1, 2).selectExpr(
        "id AS subscriber", "id % 1000 AS key"
    )
    joined_df = fan_out(df, subscribers_df, ["key"], spread_by="id")
    assert joined_df.count() == 20_000 * copies
    assert largest_task_share(joined_df) * 20_000 * copies < 2 * 5000


@pytest.mark.parametrize("n_subscribers", [400, 1600])
def test_fan_out_shuffle_grows_at_most_linearly_with_hot_key_size(spark, n_subscribers):
    df = spark.range(0, 60, 1, 2).selectExpr(
        "id div 2 AS id", "nullif(id div 20, 2) AS key"
    )
    subscribers_df = spark.range(0, n_subscribers, 1, 2).selectExpr(
        "nullif(id div 2, 7) AS subscriber",
        "IF(id < 6, nullif(id div 3 + 1, 2), 0) AS key",
    )
    with patch.object(
        type(df), "repartition", autospec=True, side_effect=type(df).repartition
    ) as repartition_spy:
        joined_df = fan_out(
            df, subscribers_df, ["key"], spread_by="id", tasks=n_subscribers // 20
        )
    assert_same_rows(joined_df, subscribers_df.join(df, "key"))
    assert (
        n_subscribers
        < sum(call.args[0].count() for call in repartition_spy.call_args_list)
        < 20 * n_subscribers
    )


def test_fan_out_without_subscribers_returns_no_rows(spark):
    df = spark.range(10).selectExpr("id", "id % 2 AS key")
    assert (
        fan_out(
            df, spark.range(0).selectExpr("id AS key"), ["key"], spread_by="id"
        ).count()
        == 0
    )


def test_salted_join_matches_inner_join(spark, skewed):
    right_df = spark.range(9).selectExpr("id AS other", "nullif(id div 3, 2) AS key")
    assert_same_rows(
        salted_join(skewed, right_df, ["key"], spread_by="id"),
        skewed.join(right_df, "key"),
    )


def test_high_cardinality_encoding_does_not_inline_categories_in_plan(spark):
    df = spark.range(70_000).selectExpr("id % 35000 AS owner", "int(id) AS kind")
    encoder = ClassFlags.fit(df, ["kind"])
    grouped_df = encoder.gather(df, "owner").where("owner IN (0, 34999)")
    encoded_df = grouped_df.selectExpr("owner", f"{encoder.flags()} AS flags", "labels")
    assert "54321" not in get_physical_plan(encoded_df)
    assert to_sorted_tuples(encoded_df) == [
        (
            owner,
            [int(index % 35_000 == owner) for index in range(70_000)],
            [f"kind_{owner}", f"kind_{owner + 35_000}"],
        )
        for owner in (0, 34_999)
    ]


def test_latest_per_key_returns_entire_row_including_nulls(spark):
    df = spark.createDataFrame(
        [(None, 1, "old"), (None, 2, None)], "key string, at int, value string"
    )
    assert to_sorted_tuples(latest_per_key(df, ["key"], ["at"])) == [(None, 2, None)]


def test_many_partial_sums_are_reduced_in_stages(spark, monkeypatch):
    monkeypatch.setattr(blocks, "MAX_PARTIAL_SUMS", 2)
    df = spark.range(0, 100, 1, 7).selectExpr("id", "array(1, id * id)")
    assert blocks.sum_over_blocks(df, lambda block: block.sum(axis=0)).tolist() == [
        4950,
        100,
        328_350,
    ]
    assert (
        blocks.sum_over_blocks(df.where("id < 0"), lambda block: block.sum(axis=0))
        is None
    )


@pytest.fixture
def lumpy(spark, monkeypatch):
    """Features with a heavy hitter, rare values, and 100 or 101 distinct values; few histogram boundaries per step."""
    monkeypatch.setattr(histograms, "NEW_FENCES", 150)
    features = {
        "smooth": "hash(id) / 7",
        "heavy": "IF(id % 3 = 0, 0.5, id / 3000)",
        "rare": "IF(id < 99, id, -1)",
        "many_rare": "IF(id < 100, id, -1)",
        "constant": "1",
    }
    label_expr = "int(pmod(hash(id), 3000) < id / 2) AS label"
    return spark.range(0, 3000, 1, 3).selectExpr(
        label_expr, *(f"{sql} AS {name}" for name, sql in features.items())
    )


def test_initial_bins_are_exact(lumpy):
    pdf = lumpy.toPandas().astype(float)
    for feature, initial in compute_initial_bins(lumpy, lumpy.columns[1:]).items():
        values = np.sort(pdf[feature])
        upper_bounds = np.unique(values if len(set(values)) <= 100 else values[29::30])
        assert [bin_.largest for bin_ in initial.bins] == upper_bounds.tolist()
        expected = reference_chimerge(
            pdf[feature].to_numpy(), pdf["label"].to_numpy(), 5
        )
        assert [list(bin_) for bin_ in chi_merge(initial.bins)[1]] == expected


def test_approximate_separation_metrics_are_within_error_bound(lumpy):
    pdf = lumpy.toPandas().astype(float)
    for row in approximate_separation_metrics(
        lumpy, lumpy.columns[1:], max_error=0.01
    ).collect():
        ks, auc = exact_ks_and_auc(
            *(pdf[row.feature][pdf["label"] == label].to_numpy() for label in (1, 0))
        )
        assert (row.ks, row.ar) == pytest.approx((ks, 2 * auc - 1), abs=0.01)


def test_feature_type_uses_global_not_per_partition_cardinality(spark):
    df = spark.range(0, 12, 1, 6).selectExpr(
        "int(id % 2) AS label", "id div 2 AS six", "id % 5 AS five"
    )
    assert {
        row.feature for row in category_bad_rates(df, ["six", "five"]).collect()
    } == {"five"}


def test_woe_table_smooths_pure_bins(spark):
    df = spark.createDataFrame(
        [(0, 0)] * 8 + [(0, 1)] + [(1, 1)] * 3, "x int, label int"
    )
    mixed_woe = math.log(1 / 0.25)
    pure_woe = math.log((0.5 / 8) / (3.5 / 4))
    iv = 0.75 * mixed_woe + (0.5 / 8 - 3.5 / 4) * pure_woe
    expected = [
        pytest.approx((0, False, mixed_woe, iv)),
        pytest.approx((1, True, pure_woe, iv)),
    ]
    assert (
        to_sorted_tuples(compute_woe_table(df, ["x"]), "bin", "smoothed", "woe", "iv")
        == expected
    )


@pytest.mark.parametrize(
    ("flagged_goods", "flagged_bads", "weights", "iv"),
    [
        (27, 616, (0.16936574889989442, -4.9438414919038607), 0.79574732036209472),
        (2898, 2822, (1.1383566599817516, -1.7898564039068015), 1.7515413713105232),
    ],
)
def test_woe_matches_known_values_to_high_precision(
    spark, flagged_goods, flagged_bads, weights, iv
):
    flag_expr = f"int(id < {flagged_goods} OR id >= 28099 - {flagged_bads}) AS flag"
    df = spark.range(28_099).selectExpr("int(id >= 24169) AS label", flag_expr)
    expected = [
        pytest.approx((bin_index, weight, iv), rel=1e-14)
        for bin_index, weight in enumerate(weights)
    ]
    assert (
        to_sorted_tuples(compute_woe_table(df, ["flag"]), "bin", "woe", "iv")
        == expected
    )


def test_moments_of_constant_offset_and_collinear_columns(spark):
    columns = (
        "id AS a",
        "id % 7 AS b",
        "id + id % 7 AS both",
        "1e12 - id AS far",
        "0.1D AS flat",
    )
    df = spark.range(50).selectExpr(*columns)
    moments = Moments.of(df, df.columns)
    assert moments.correlation("a", "far") == pytest.approx(-1, abs=1e-12)
    assert moments.correlation("a", "flat") is None
    assert moments.variance_inflation(["a"]) == {"a": 1.0}
    assert moments.variance_inflation(["a", "b", "both"]) == {
        "a": None,
        "b": None,
        "both": None,
    }
    centred_vif = 1 / (1 - moments.correlation("a", "both") ** 2)
    assert moments.variance_inflation(["a", "both"], centred=True)[
        "a"
    ] == pytest.approx(centred_vif)


def test_logistic_fit_handles_large_counts_duplicate_feature_and_poor_warm_start(spark):
    counts = [(9 * 10**10, 10**10, 0, 0), (10**10, 10**10, 1, 1)]
    patterns_df = spark.createDataFrame(
        counts, "n_good long, n_bad long, x int, copy int"
    )
    with logit_data(patterns_df, ["x", "copy"]) as data:
        collinear_fit = data.fit(["x", "copy"])
        assert collinear_fit.coef["x"] + collinear_fit.coef["copy"] == pytest.approx(
            math.log(9)
        )
        for initial_coef in ([-6.0, 6, 0], [0, 50.0, 0]):
            warm_start = replace(
                collinear_fit,
                likelihood=replace(
                    collinear_fit.likelihood, point=np.array(initial_coef)
                ),
            )
            assert data.fit(["x"], near=warm_start).coef == pytest.approx(
                {"intercept": -math.log(9), "x": math.log(9)}
            )


def test_logistic_fit_warns_when_not_converged(spark):
    patterns_df = spark.createDataFrame(
        [(900, 1, 0), (1, 900, 1)], "n_good long, n_bad long, x int"
    )
    with logit_data(patterns_df, ["x"]) as data:
        with pytest.warns(blocks.ConvergenceWarning):
            assert not data.fit(["x"], max_steps=2).converged
        assert data.fit(["x"]).converged


def test_kmeans_warns_when_not_converged(spark):
    df = spark.range(20_000).selectExpr(
        "id", "array(hash(id) / 1e9, hash(id, 1) / 1e9) AS vector"
    )
    with kmeans.cache_points(df, "id") as points, pytest.warns(
        blocks.ConvergenceWarning
    ):
        clustering = kmeans.fit(points, [3], max_passes=1)[3]
    assert not clustering.converged and clustering.sizes.sum() == 20_000


def run_kmeans(spark, points, k):
    """Fit k-means and return the cluster labels and estimated mean silhouettes."""
    df = spark.createDataFrame(
        list(enumerate(points.tolist())), "id long, vector array<double>"
    )
    with kmeans.cache_points(df, "id") as cached:
        clustering = kmeans.fit(cached, [k])[k]
        estimates = silhouette.estimate_mean_silhouettes(cached, clustering)
    return (
        np.array(
            [
                label
                for _, label in to_sorted_tuples(
                    kmeans.assign(df, clustering), "id", "cluster"
                )
            ]
        ),
        estimates,
    )


def test_outlier_forms_singleton_cluster_and_silhouettes_stay_accurate(spark):
    rng = np.random.default_rng(1)
    points = np.vstack(
        [rng.standard_t(3, (2500, 4)), rng.normal(4, 1, (2500, 4)), [[1e5, 0, 0, 0]]]
    )
    labels, estimates = run_kmeans(spark, points, 3)
    assert np.bincount(labels).min() == 1
    exact = exact_silhouettes(points, labels)
    assert [mean for _, _, mean in estimates] == pytest.approx(
        [exact[labels == c].mean() for c in range(3)], abs=0.01
    )


def test_kmeans_assigns_rare_near_duplicate_to_otherwise_empty_cluster(spark):
    labels, _ = run_kmeans(spark, np.array([[0.1]] * 30_000 + [[0.1001], [1000.0]]), 3)
    assert sorted(np.bincount(labels)) == [1, 1, 30_000]


def test_fewer_distinct_vectors_than_clusters(spark):
    labels, estimates = run_kmeans(
        spark, np.array([[0.1, 0.7]] * 3 + [[0.3, 0.7]] * 4), 3
    )
    assert len(set(labels[:3])) == len(set(labels[3:])) == 1
    assert sorted((size, mean) for _, size, mean in estimates) == [
        (3, pytest.approx(1)),
        (4, pytest.approx(1)),
    ]

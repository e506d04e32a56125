"""Test the scorecard's Spark ML pipeline and reason codes."""

import math

import pytest
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit

from ledgerloom.plans.scorecard import queries
from ledgerloom.plans.scorecard.card import ScorecardBin, Scorecard
from ledgerloom.plans.scorecard.estimator import (
    BehaviourFeatures,
    ScorecardEstimator,
    ScorecardModel,
    SeparationEvaluator,
)
from ledgerloom.plans.scorecard.reasons import compute_reason_codes
from ledgerloom.plans.scorecard.split import with_split
from ledgerloom.sources.tables import read_table
from tests.support import assert_same_rows, to_sorted_tuples


def test_saved_pipeline_scores_match_stored_scorecard(spark, data, tmp_path):
    scores = queries.scorecard_pipeline_scoring(spark, data, f"{tmp_path}/model")
    (card_path,) = map(str, tmp_path.glob("model/stages/1_ScorecardModel*/card"))
    holdout = with_split(read_table(spark, data, "behaviour_accounts")).filter(
        "split = 'test'"
    )
    card = Scorecard.load(spark, card_path)
    assert_same_rows(scores, card.score(holdout))
    assert SeparationEvaluator().evaluate(scores) > 0.3

    base_score = 500 - 50 / math.log(2) * card.intercept
    total_points = (
        compute_reason_codes(card_path, holdout)
        .groupBy("account_id")
        .sum("points")
        .toDF("account_id", "points")
    )
    reconstructed_scores = total_points.selectExpr(
        "account_id", f"points + {base_score}D AS score"
    )
    assert_same_rows(reconstructed_scores, scores.select("account_id", "score"))
    assert "label" not in BehaviourFeatures().transform(holdout.drop("label")).columns


def test_estimator_persists_params_and_supports_tuning_on_custom_columns(
    spark, tmp_path
):
    label_expr = "int(pmod(hash(id), 100) < 5 + 20 * (id % 5)) AS defaulted"
    df = spark.range(0, 3000, 1, 2).selectExpr(
        "nullif(id, 7) % 5 AS arrears", label_expr
    )
    estimator = ScorecardEstimator(
        inputCols=["arrears"], labelCol="defaulted", predictionCol="points"
    )
    estimator.save(f"{tmp_path}/estimator")
    estimator = ScorecardEstimator.load(f"{tmp_path}/estimator")
    grid = (
        ParamGridBuilder()
        .baseOn({estimator.selection: "backward"})
        .addGrid(estimator.maxBins, [2, 5])
        .build()
    )
    evaluator = SeparationEvaluator(
        labelCol="defaulted", predictionCol="points", metricName="auc"
    )
    tuned = TrainValidationSplit(
        estimator=estimator, estimatorParamMaps=grid, evaluator=evaluator, seed=1
    ).fit(df)
    assert (
        tuned.validationMetrics[0] < tuned.validationMetrics[1]
        and len(tuned.bestModel.card.lines) == 5
    )

    tuned.bestModel.save(f"{tmp_path}/model")
    scored = ScorecardModel.load(f"{tmp_path}/model").transform(df)
    null_input_points, *points = (
        points
        for _, points in to_sorted_tuples(scored.select("arrears", "points").distinct())
    )
    assert null_input_points is None and points == sorted(points, reverse=True)


def test_reason_codes_break_ties_by_feature_name_and_ignore_empty_bins(
    spark, data, tmp_path
):
    def make_bins(feature, *bin_stats):
        """Build bins with negative cut points. Features are non-negative, so every account falls in the last bin."""
        cuts = [None, *(float(cut) for cut in range(-len(bin_stats), -1)), None]
        return [
            ScorecardBin(feature, i, *cuts[i : i + 2], *stats, None, -1.0, None)
            for i, stats in enumerate(bin_stats)
        ]

    bins = make_bins("m1_freq_3m", (5, 1, 1.0), (5, 5, 0.0)) + make_bins(
        "m0_freq_3m", (5, 1, 1 - 1e-12), (5, 5, 0.0)
    )
    bins += make_bins("m2_freq_3m", (0, 0, 0.0), (5, 5, -1.0)) + make_bins(
        "max_delq_1m", (0, 0, 0.0), (5, 0, 0.0)
    )
    Scorecard(0.0, bins).save(spark, f"{tmp_path}/card")
    reasons = compute_reason_codes(
        f"{tmp_path}/card", read_table(spark, data, "behaviour_accounts")
    )
    points_lost = pytest.approx(50 / math.log(2))
    assert to_sorted_tuples(
        reasons.select("feature", "reason_no", "points_lost").distinct()
    ) == [
        ("m0_freq_3m", 1, points_lost),
        ("m1_freq_3m", 2, points_lost),
        ("m2_freq_3m", None, 0.0),
        ("max_delq_1m", None, None),
    ]

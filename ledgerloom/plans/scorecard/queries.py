"""Scorecard jobs and reports for each modelling step. Each query reads its tables from a single data folder."""

from collections.abc import Mapping
from contextlib import AbstractContextManager

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import binning, categories, separation
from ledgerloom.operators.moments import Moments
from ledgerloom.operators.profile import approximate_percentiles
from ledgerloom.operators.woe import compute_woe_table
from ledgerloom.plans.scorecard import development, standard_card
from ledgerloom.plans.scorecard.estimator import BehaviourFeatures, ScorecardEstimator
from ledgerloom.plans.scorecard.features import (
    FEATURES,
    RATIO_FEATURES,
    compute_account_features,
    filter_labelled,
    build_monthly_panel,
)
from ledgerloom.plans.scorecard.reasons import compute_reason_codes
from ledgerloom.plans.scorecard.split import (
    TEST,
    TRAIN,
    save_split,
    get_split_table,
    with_split,
)
from ledgerloom.plans.scorecard.stability import build_stability_report
from ledgerloom.plans.scorecard.study import ModellingStudy, study_of
from ledgerloom.sources.formats import CSV
from ledgerloom.sources.tables import (
    read_table,
    create_report_df,
    repartition_across_cores,
)
from ledgerloom.workspace import new_scratch_path


def _read_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "behaviour_accounts")


def _load_labelled_features(spark: SparkSession, folder: str) -> DataFrame:
    return filter_labelled(compute_account_features(_read_accounts(spark, folder)))


def _open_study(
    spark: SparkSession, folder: str
) -> AbstractContextManager[ModellingStudy]:
    return study_of(
        filter_labelled(standard_card.bin_accounts(_read_accounts(spark, folder))),
        FEATURES,
    )


def scorecard_build(
    spark: SparkSession, folder: str, model_folder: str | None = None
) -> DataFrame:
    """Train and save a scorecard from CSV account histories, and return it with one row per feature and bin."""
    landing_path = new_scratch_path(spark, "accounts")
    CSV.writer(repartition_across_cores(_read_accounts(spark, folder))).save(
        landing_path
    )
    return development.build_scorecard(
        spark, landing_path, model_folder or new_scratch_path(spark, "scorecard")
    )


def scorecard_holdout_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save a scorecard, then score the holdout accounts with the saved scorecard."""
    model_folder = new_scratch_path(spark, "scorecard")
    scorecard_build(spark, folder, model_folder)
    return development.validate_scorecard(spark, model_folder)


def scorecard_stability_report(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save a scorecard, then compare the holdout and training populations per bin."""
    model_folder = new_scratch_path(spark, "scorecard")
    scorecard_build(spark, folder, model_folder)
    split_table = get_split_table(spark, f"{model_folder}/split")
    return build_stability_report(
        f"{model_folder}/card", split_table.read({TRAIN}), split_table.read({TEST})
    )


def scorecard_pipeline_scoring(
    spark: SparkSession, folder: str, model_folder: str | None = None
) -> DataFrame:
    """Fit and save the Spark ML feature and scorecard pipeline, then reload it to score the holdout accounts."""
    accounts = with_split(_read_accounts(spark, folder))
    path = model_folder or new_scratch_path(spark, "pipeline-model")
    pipeline = Pipeline(
        stages=[BehaviourFeatures(), ScorecardEstimator(selection="backward")]
    )
    pipeline.fit(accounts.filter(accounts["split"] == TRAIN)).save(path)
    scored_df = PipelineModel.load(path).transform(
        accounts.filter(accounts["split"] == TEST)
    )
    return scored_df.select("account_id", "label", "log_odds", "score")


def score_reason_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Save the approved scorecard, then return each account's points per feature, ranked by points lost."""
    card_path = new_scratch_path(spark, "card")
    standard_card.build_approved_scorecard(_read_accounts(spark, folder)).save(
        spark, card_path
    )
    return compute_reason_codes(card_path, _read_accounts(spark, folder))


def account_train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Save the 70/30 train/test split and read back each account's assignment."""
    split_table = save_split(
        _read_accounts(spark, folder), new_scratch_path(spark, "split")
    )
    return split_table.read().select("account_id", "label", "split")


def behaviour_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the 39 delinquency, utilisation and repayment features for each eligible account."""
    return compute_account_features(_read_accounts(spark, folder))


def account_month_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per account and month, with trailing three-month features."""
    return build_monthly_panel(_read_accounts(spark, folder))


def categorical_bad_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the count, share and bad rate for each value of the low-cardinality features."""
    return categories.category_bad_rates(
        _load_labelled_features(spark, folder), FEATURES
    )


def feature_screening(spark: SparkSession, folder: str) -> DataFrame:
    """Report each feature's type and whether to bin, merge, drop or keep it."""
    return categories.screen_features(_load_labelled_features(spark, folder), FEATURES)


def merged_category_check(spark: SparkSession, folder: str) -> DataFrame:
    """Report group sizes and bad rate monotonicity for the analyst-defined merges of rare categories."""
    return standard_card.check_category_merges(_read_accounts(spark, folder))


def feature_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the Pearson correlation for each pair of features."""
    moments = Moments.of(behaviour_features(spark, folder), FEATURES)
    pairs = [
        (a, b, moments.correlation(a, b)) for a in FEATURES for b in FEATURES if a < b
    ]
    return create_report_df(
        spark, pairs, "feature_a string, feature_b string, correlation double"
    )


def feature_percentile_cuts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate percentiles of the ratio features as candidate cut points."""
    ratios = list(RATIO_FEATURES)
    percentiles = approximate_percentiles(
        compute_account_features(_read_accounts(spark, folder), ratios),
        ratios,
        range(1, 100),
    )
    return percentiles.selectExpr(
        "column_name AS feature", "percent", "estimate AS cut_value"
    )


def chimerge_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Bin each numerical feature with ChiMerge into at most five bins, each with at least 5% of the rows."""
    return binning.compute_numerical_bins(
        _load_labelled_features(spark, folder), FEATURES
    ).drop("max_bins", "bad_rate")


def monotone_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Bin each numerical feature with ChiMerge, using as many bins as possible with a monotonic bad rate."""
    return binning.compute_numerical_bins(
        _load_labelled_features(spark, folder), FEATURES, monotone=True
    )


def feature_woe_table(
    spark: SparkSession,
    folder: str,
    rules: Mapping[str, binning.BinRule] = standard_card.ANALYST_CUTS,
) -> DataFrame:
    """Compute weight of evidence per bin and information value per feature, given cut points or merge conditions."""
    return compute_woe_table(
        filter_labelled(
            standard_card.bin_accounts(_read_accounts(spark, folder), rules)
        ),
        list(rules),
    )


def woe_encoded_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the eligible accounts with each feature replaced by its bin's weight of evidence."""
    return standard_card.woe_encode_accounts(_read_accounts(spark, folder))


def iv_correlation_pruning(spark: SparkSession, folder: str) -> DataFrame:
    """Rank features by information value and flag the weak, near-constant and redundant ones."""
    with _open_study(spark, folder) as study:
        return study.pruning_report()


def feature_vif(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the variance inflation factor of each feature retained after pruning."""
    with _open_study(spark, folder) as study:
        return study.inflation_report()


def logit_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a logistic model of default on the retained features; return coefficients, standard errors and p-values."""
    with _open_study(spark, folder) as study:
        return study.coefficient_report()


def univariate_sign_check(spark: SparkSession, folder: str) -> DataFrame:
    """Flag retained features whose coefficient changes sign between the univariate and full models."""
    with _open_study(spark, folder) as study:
        return study.sign_report()


def boosted_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the retained features by gradient-boosted tree importance."""
    with _open_study(spark, folder) as study:
        return study.importance_report()


def forward_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Run forward selection from the five most important features, requiring all coefficients to stay negative."""
    with _open_study(spark, folder) as study:
        return study.forward_report()


def backward_elimination(spark: SparkSession, folder: str) -> DataFrame:
    """Run backward elimination on the full model until every remaining feature is significant."""
    with _open_study(spark, folder) as study:
        return study.backward_report()


def frozen_card_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the log-odds and score of each eligible account using the approved coefficients."""
    accounts = _read_accounts(spark, folder)
    return standard_card.build_approved_scorecard(accounts).score(accounts)


def score_ks_ar(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how well the approved scorecard separates good and bad accounts."""
    return development.score_separation(frozen_card_scores(spark, folder))


def feature_ks_ar_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate the univariate KS statistic and accuracy ratio of each feature."""
    return separation.approximate_separation_metrics(
        _load_labelled_features(spark, folder), FEATURES
    )


def score_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Group the approved scorecard's scores into ten equal-width bands and compute each band's bad rate."""
    return separation.compute_score_bands(frozen_card_scores(spark, folder))

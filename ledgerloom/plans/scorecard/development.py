"""Jobs to develop a scorecard on the training set and validate it on the test set."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators.binning import (
    MAX_BINS,
    MIN_BIN_SHARE,
    apply_bins,
    chi_merge,
    compute_initial_bins,
)
from ledgerloom.operators.logistic import INTERCEPT, LogitFit
from ledgerloom.operators.separation import (
    compute_score_bands,
    compute_separation_metrics,
)
from ledgerloom.plans.scorecard.card import Scorecard, points
from ledgerloom.plans.scorecard.features import (
    FEATURES,
    compute_account_features,
    filter_labelled,
)
from ledgerloom.plans.scorecard.split import TEST, TRAIN, save_split, get_split_table
from ledgerloom.plans.scorecard.study import (
    ModellingStudy,
    get_clipped_p_value,
    study_of,
)
from ledgerloom.sources.formats import CSV_LINES
from ledgerloom.sources.schemas import SCHEMAS
from ledgerloom.sources.versioned_table import overwrite_table

# A scorecard is usable if both its KS statistic and accuracy ratio exceed this threshold.
SEPARATION_THRESHOLD = 0.3
SCORE_DECIMALS = 6


def score_separation(scored: DataFrame) -> DataFrame:
    """Compute KS, AUC and accuracy ratio on labelled accounts. Scores differing only by rounding error are ties."""
    return _compute_separation_from_counts(
        filter_labelled(scored).selectExpr(
            "score", "1 - label AS n_good", "label AS n_bad"
        )
    )


def find_monotonic_cuts(
    sample: DataFrame,
    features: Sequence[str],
    max_bins: int = MAX_BINS,
    min_share: float = MIN_BIN_SHARE,
) -> dict[str, list[float]]:
    """Find cut points that give each feature a monotonic bad rate and no undersized bins.

    Low-cardinality features are binned the same way, which merges their rare and non-monotonic categories.
    """
    initial_bins = compute_initial_bins(sample, features)
    merged_bins = {
        name: chi_merge(binning.bins, max_bins, min_share, monotone=True)[1]
        for name, binning in initial_bins.items()
    }
    return {
        name: [bin_.largest for bin_ in bins[:-1]] for name, bins in merged_bins.items()
    }


def scorecard_from_model(
    cuts: Mapping[str, Sequence[float]], study: ModellingStudy, model: LogitFit
) -> Scorecard:
    """Build a scorecard from a model that ``study`` fitted on features binned by ``cuts``."""
    return Scorecard.assemble(
        cuts,
        study.encoding,
        model.coef[INTERCEPT],
        {feature: model.coef[feature] for feature in model.features},
        {feature: get_clipped_p_value(model, feature) for feature in model.features},
    )


def build_scorecard(
    spark: SparkSession, account_folder: str, model_folder: str
) -> DataFrame:
    """Train a scorecard on CSV account histories, save it as ``card`` in ``model_folder`` and return its bins.

    Also writes the fixed train/test ``split`` and the ``inflation``, ``signs`` and ``train_separation`` reports there.
    """
    accounts = CSV_LINES.reader(spark, SCHEMAS["behaviour_accounts"]).load(
        account_folder
    )
    train_accounts = filter_labelled(
        save_split(accounts, f"{model_folder}/split").read({TRAIN})
    )
    train_features = compute_account_features(train_accounts)
    cuts = find_monotonic_cuts(train_features, FEATURES)

    with study_of(apply_bins(train_features, cuts), FEATURES) as study:
        with study.while_boosting():
            overwrite_table(study.inflation_report(), f"{model_folder}/inflation")
            overwrite_table(study.sign_report(), f"{model_folder}/signs")
        model = study.final_model()
    score_counts = study.patterns.selectExpr(
        "n_good", "n_bad", f"{points(model.log_odds())} AS score"
    )
    overwrite_table(
        _with_usability_flag(_compute_separation_from_counts(score_counts)),
        f"{model_folder}/train_separation",
    )
    return scorecard_from_model(cuts, study, model).save(spark, f"{model_folder}/card")


def validate_scorecard(spark: SparkSession, model_folder: str) -> DataFrame:
    """Score the test set with the saved scorecard, write the results to ``test_scores`` and return them.

    Also writes the ``test_separation`` and ``test_histogram`` reports to ``model_folder``.
    """
    scorecard = Scorecard.load(spark, f"{model_folder}/card")
    test_accounts = get_split_table(spark, f"{model_folder}/split").read({TEST})
    scored = overwrite_table(
        scorecard.score(test_accounts), f"{model_folder}/test_scores"
    )
    overwrite_table(
        _with_usability_flag(score_separation(scored)),
        f"{model_folder}/test_separation",
    )
    overwrite_table(compute_score_bands(scored), f"{model_folder}/test_histogram")
    return scored


def _compute_separation_from_counts(counts: DataFrame) -> DataFrame:
    return compute_separation_metrics(
        counts.selectExpr("n_good", "n_bad", f"round(score, {SCORE_DECIMALS}) AS score")
    )


def _with_usability_flag(metrics: DataFrame) -> DataFrame:
    return metrics.selectExpr(
        "*", f"least(ks, ar) > {SEPARATION_THRESHOLD} AS is_usable"
    )

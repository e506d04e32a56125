"""Feature selection. Statistics are computed in Spark; selection among the few dozen features runs on the driver."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.syntax import names
from ledgerloom.operators.categories import MAX_CATEGORY_SHARE
from ledgerloom.operators.logistic import COEFFICIENT_TOLERANCE, LogitData, LogitFit
from ledgerloom.operators.moments import Moments
from ledgerloom.operators.woe import WoeEncoding
from ledgerloom.workspace import materialize

MIN_IV = 0.02
MAX_CORRELATION = 0.7
MAX_P_VALUE = 0.1
N_INITIAL_FEATURES = 5
GBT_PARAMS = {"maxIter": 100, "maxDepth": 3, "stepSize": 0.1, "seed": 7}


class PruningResult(NamedTuple):
    feature: str
    iv: float | None
    iv_rank: int
    status: str
    dropped_by: str | None


def prune_features(encoding: WoeEncoding, moments: Moments) -> list[PruningResult]:
    """Prune low-IV, near-constant and highly correlated features, in descending order of information value (IV).

    Correlation is checked only against features that have already been selected.
    """
    ivs = {feature: encoding.iv(feature) for feature in encoding.bins}
    results, selected = [], []
    for rank, feature in enumerate(
        sorted(ivs, key=lambda f: (ivs[f] is None, -round(ivs[f] or 0, 9), f)), start=1
    ):
        correlated_with = None
        if (ivs[feature] or 0) < MIN_IV:
            status = "low_iv"
        elif encoding.largest_share(feature) > MAX_CATEGORY_SHARE:
            status = "concentrated"
        elif correlated_with := next(
            (
                f
                for f in selected
                if abs(moments.correlation(f, feature) or 0) > MAX_CORRELATION
            ),
            None,
        ):
            status = "correlated"
        else:
            status = "kept"
            selected.append(feature)
        results.append(
            PruningResult(feature, ivs[feature], rank, status, correlated_with)
        )
    return results


def boosted_trees(
    patterns: DataFrame, features: Sequence[str]
) -> GBTClassificationModel:
    """Fit gradient-boosted trees on distinct feature patterns, weighted by their counts ``n_good`` and ``n_bad``."""
    unpivot_expr = "stack(2, 0, n_good, 1, n_bad) AS (label, weight)"
    training_rows = _with_feature_vector(patterns, features).selectExpr(
        "features", unpivot_expr
    )
    # Truncate the lineage: boosting runs hundreds of stages, and each would otherwise ship this plan to its tasks.
    return GBTClassifier(weightCol="weight", **GBT_PARAMS).fit(
        materialize(training_rows.filter("weight > 0"))
    )


def importances(
    model: GBTClassificationModel, features: Sequence[str]
) -> dict[str, float]:
    """Return normalised impurity-based feature importances in descending order, breaking ties by name."""
    feature_importances = zip(features, model.featureImportances.toArray().tolist())
    return dict(sorted(feature_importances, key=lambda pair: (-pair[1], pair[0])))


def with_tree_score(
    patterns: DataFrame, model: GBTClassificationModel, features: Sequence[str]
) -> DataFrame:
    """Return each pattern's class counts and model ``score``. A higher score means lower risk."""
    margins = model.transform(
        _with_feature_vector(patterns, features),
        {model.probabilityCol: "", model.predictionCol: ""},
    )
    return margins.select(
        "n_good", "n_bad", vector_to_array(F.col("rawPrediction"))[0].alias("score")
    )


def _with_feature_vector(patterns: DataFrame, features: Sequence[str]) -> DataFrame:
    return patterns.withColumn(
        "features", array_to_vector(F.expr(f"array({names(features)})"))
    )


def select_forward(
    data: LogitData, ranked_features: Sequence[str]
) -> tuple[LogitFit, dict[str, float]]:
    """Run forward selection from the top ``N_INITIAL_FEATURES``, adding features that leave all coefficients negative.

    Weight of evidence increases as risk decreases, so a positive coefficient indicates collinearity. Returns the
    final model and, for each candidate feature, the largest coefficient in the model that tested it.
    """
    model = data.fit(
        ranked_features[:N_INITIAL_FEATURES], tolerance=COEFFICIENT_TOLERANCE
    )
    max_coefs = {}
    for feature in ranked_features[N_INITIAL_FEATURES:]:
        candidate_model = data.fit(
            [*model.features, feature], near=model, tolerance=COEFFICIENT_TOLERANCE
        )
        max_coefs[feature] = max(candidate_model.coef.values())
        if max_coefs[feature] < 0:
            model = candidate_model
    return data.fit(model.features, near=model), max_coefs


def eliminate_backward(
    data: LogitData, model: LogitFit
) -> tuple[LogitFit, dict[str, LogitFit]]:
    """Drop the least significant feature and refit until all remaining features are significant.

    Returns the final model and, in order of removal, each dropped feature with the last model that included it.
    """
    removed = {}
    while insignificant := [
        feature for feature in model.features if model.p_value(feature) > MAX_P_VALUE
    ]:
        least_significant = max(sorted(insignificant), key=model.p_value)
        removed[least_significant] = model
        model = data.fit(
            [feature for feature in model.features if feature != least_significant],
            near=model,
        )
    return model, removed

"""Spark ML pipeline stages for the scorecard, with support for standard tuning and persistence::

    pipeline = Pipeline(stages=[BehaviourFeatures(), ScorecardEstimator(maxBins=4)])
    pipeline.fit(training_accounts).save(path)
    scores = PipelineModel.load(path).transform(accounts)

Parameter names follow Spark ML's camelCase convention.
"""

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasLabelCol, HasPredictionCol
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators import selection
from ledgerloom.operators.binning import MAX_BINS, MIN_BIN_SHARE, apply_bins
from ledgerloom.plans.scorecard.card import Scorecard, points
from ledgerloom.plans.scorecard.development import (
    scorecard_from_model,
    find_monotonic_cuts,
    score_separation,
)
from ledgerloom.plans.scorecard.features import (
    FEATURES,
    HAS_ALL_MONTHS,
    HAS_CREDIT_LIMIT,
    derive_features,
    filter_labelled,
)
from ledgerloom.plans.scorecard.study import ModellingStudy, study_of
from ledgerloom.workspace import materialize

SELECTION_METHODS = {
    "forward": ModellingStudy.final_model,
    "backward": lambda study: selection.eliminate_backward(
        study.logit, study.full_model
    )[0],
}


class BehaviourFeatures(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Derive behavioural features from account histories, dropping accounts with no credit limit or missing months."""

    keepCols = Param(
        Params._dummy(),
        "keepCols",
        "columns to pass on where they exist",
        TypeConverters.toListString,
    )

    def __init__(self, **params: object):
        super().__init__()
        self._setDefault(keepCols=["account_id", "label"])._set(**params)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        passthrough_cols = [
            name for name in self.getOrDefault(self.keepCols) if name in dataset.columns
        ]
        return derive_features(
            dataset.filter(f"{HAS_CREDIT_LIMIT} AND {HAS_ALL_MONTHS}"),
            passthrough_cols,
            FEATURES,
        )


class ScorecardEstimator(
    Estimator,
    HasInputCols,
    HasLabelCol,
    HasPredictionCol,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Fit a scorecard on the numeric ``inputCols``, using only rows with no null inputs and a label of 0 or 1.

    Features are binned, WoE-encoded and pruned. ``forward`` selection then adds them in order of gradient-boosted tree
    importance and drops the insignificant ones. ``backward`` skips tree training and eliminates insignificant features
    from the full model.
    """

    maxBins = Param(
        Params._dummy(), "maxBins", "most bins of a feature", TypeConverters.toInt
    )
    minBinShare = Param(
        Params._dummy(),
        "minBinShare",
        "least share of the rows in a bin",
        TypeConverters.toFloat,
    )
    selection = Param(
        Params._dummy(), "selection", "forward or backward", TypeConverters.toString
    )

    def __init__(self, **params: object):
        super().__init__()
        self._setDefault(inputCols=list(FEATURES), predictionCol="score")
        self._setDefault(
            maxBins=MAX_BINS, minBinShare=MIN_BIN_SHARE, selection="forward"
        )._set(**params)

    def _fit(self, dataset: DataFrame) -> "ScorecardModel":
        features = self.getInputCols()
        method = self.getOrDefault(self.selection)
        if method not in SELECTION_METHODS:
            raise ValueError(
                f"selection must be one of {sorted(SELECTION_METHODS)}, not {method!r}"
            )
        train_df = filter_labelled(
            dataset.select(F.col(self.getLabelCol()).alias("label"), *features)
        )
        # Checkpoint first: the data is read several times, and filtering on the features would compute them twice.
        train_df = materialize(train_df).dropna()
        cuts = find_monotonic_cuts(
            train_df,
            features,
            self.getOrDefault(self.maxBins),
            self.getOrDefault(self.minBinShare),
        )
        with study_of(apply_bins(train_df, cuts), features) as study:
            card = scorecard_from_model(cuts, study, SELECTION_METHODS[method](study))
        return self._copyValues(ScorecardModel(card))


class ScorecardModel(
    Model, HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Add ``log_odds`` and the score (as ``predictionCol``). Both are null if any scorecard feature is null.

    Saving the model writes the scorecard to the ``card`` subdirectory, which any job that accepts a saved scorecard
    can read.
    """

    def __init__(self, card: Scorecard | None = None, **params: object):
        super().__init__()
        self.card = card
        self._setDefault(predictionCol="score")._set(**params)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        is_complete = " AND ".join(
            ["true", *(f"{feature} IS NOT NULL" for feature in self.card.features)]
        )
        log_odds_df = dataset.withColumn(
            "log_odds", F.expr(f"IF({is_complete}, {self.card.log_odds()}, NULL)")
        )
        return log_odds_df.withColumn(
            self.getPredictionCol(), F.expr(points("log_odds"))
        )

    def write(self) -> DefaultParamsWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _ModelReader(cls)


class _ModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        self.instance.card.save(self.sparkSession, f"{path}/card")
        super().saveImpl(path)


class _ModelReader(DefaultParamsReader):
    def load(self, path: str) -> ScorecardModel:
        model = super().load(path)
        model.card = Scorecard.load(self.sparkSession, f"{path}/card")
        return model


class SeparationEvaluator(
    Evaluator,
    HasLabelCol,
    HasPredictionCol,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Evaluate good/bad separation for tuners such as ``CrossValidator``. Return NaN if either class is missing."""

    metricName = Param(
        Params._dummy(), "metricName", "ks, auc or ar", TypeConverters.toString
    )

    def __init__(self, **params: object):
        super().__init__()
        self._setDefault(predictionCol="score", metricName="ks")._set(**params)

    def _evaluate(self, dataset: DataFrame) -> float:
        scored_df = (
            dataset.select(self.getLabelCol(), self.getPredictionCol())
            .toDF("label", "score")
            .dropna()
        )
        metric_row = (
            score_separation(scored_df)
            .select(self.getOrDefault(self.metricName))
            .dropna()
            .first()
        )
        return metric_row[0] if metric_row else float("nan")

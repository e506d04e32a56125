"""Feature selection on binned, labelled accounts, with a report for each step."""

from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from functools import cached_property

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame

from ledgerloom.operators import selection
from ledgerloom.operators.logistic import (
    LogitData,
    LogitFit,
    fit_univariate_coefficient,
    logit_data,
)
from ledgerloom.operators.moments import Moments
from ledgerloom.operators.per_key import aggregate_by_key
from ledgerloom.operators.separation import compute_separation_metrics
from ledgerloom.operators.woe import WoeEncoding
from ledgerloom.sources.tables import create_report_df
from ledgerloom.workspace import cached, materialize

MAX_VIF = 10
MIN_REPORTED_P_VALUE = 1e-12
_ACCOUNTS_PER_TASK = 8000
_MAX_ACCOUNTS_PER_TASK = 500_000


def get_clipped_p_value(fit: LogitFit, term: str) -> float:
    return max(fit.p_value(term), MIN_REPORTED_P_VALUE)


class ModellingStudy:
    """Run the modelling steps on one sample. Steps after pruning are computed lazily; see :func:`study_of`.

    The accounts are scanned three times: to fit the WoE encoding, to compute correlations of the encoded features,
    and to count the distinct bin combinations (patterns) of the retained features. All trees and regressions are
    then fitted on those patterns, whose number is bounded by the bins regardless of the number of accounts.
    """

    def __init__(self, bins: DataFrame, features: Sequence[str], resources: ExitStack):
        self._bins, self._resources = bins, resources
        self.encoding = WoeEncoding.fit(bins, features)
        self.moments = Moments.of(self.encoding.encode(bins), features)
        self.verdicts = selection.prune_features(self.encoding, self.moments)
        self.kept = [
            result.feature for result in self.verdicts if result.status == "kept"
        ]

    @cached_property
    def patterns(self) -> DataFrame:
        counts_df = aggregate_by_key(
            self._bins,
            self.kept,
            n_good="count_if(label = 0)",
            n_bad="count_if(label = 1)",
        )
        # Training makes hundreds of passes, so use as many cores as the data size justifies. Deterministic partitioning
        # and row order also make floating-point sums, and therefore tie-breaking in the trees, reproducible.
        cores = counts_df.sparkSession.sparkContext.defaultParallelism
        parallelism = min(cores, self.moments.count // _ACCOUNTS_PER_TASK + 1)
        partitioned_df = counts_df.repartition(
            max(parallelism, self.moments.count // _MAX_ACCOUNTS_PER_TASK + 1),
            *counts_df.columns,
        )
        return materialize(
            self.encoding.encode(partitioned_df.sortWithinPartitions(counts_df.columns))
        )

    @cached_property
    def logit(self) -> LogitData:
        return self._resources.enter_context(logit_data(self.patterns, self.kept))

    @cached_property
    def full_model(self) -> LogitFit:
        return self.logit.fit(self.kept)

    @cached_property
    def trees(self) -> GBTClassificationModel:
        return selection.boosted_trees(self.patterns, self.kept)

    @cached_property
    def importances(self) -> dict[str, float]:
        return selection.importances(self.trees, self.kept) if self.kept else {}

    @contextmanager
    def while_boosting(self) -> Iterator[None]:
        """Train the trees concurrently with the ``with`` block, as boosting's small serial jobs leave cores idle."""
        with ThreadPoolExecutor(1) as pool:
            future = (
                pool.submit(selection.boosted_trees, self.patterns, self.kept)
                if self.kept
                else None
            )
            yield
        if future:
            self.trees = future.result()

    def final_model(self) -> LogitFit:
        """Run forward selection by importance, then backward elimination; return the fit on the remaining features."""
        forward_model, _ = selection.select_forward(self.logit, list(self.importances))
        return selection.eliminate_backward(self.logit, forward_model)[0]

    def pruning_report(self) -> DataFrame:
        """Rank all features by information value, with the reason for each one that was dropped."""
        return self._report(
            self.verdicts,
            "feature string, iv double, iv_rank int, status string, dropped_by string",
        )

    def inflation_report(self) -> DataFrame:
        """Report the uncentred variance inflation factors of the retained features."""
        vifs = self.moments.variance_inflation(self.kept)
        rows = [
            (feature, vif, vif is None or vif >= MAX_VIF)
            for feature, vif in vifs.items()
        ]
        return self._report(rows, "feature string, vif double, is_collinear boolean")

    def coefficient_report(self) -> DataFrame:
        """Report coefficients, standard errors and p-values for the logistic model on all retained features."""
        fit = self.full_model
        rows = [
            (term, coef, fit.std_error[term], get_clipped_p_value(fit, term))
            for term, coef in fit.coef.items()
        ]
        return self._report(
            rows, "term string, coef double, std_error double, p_value double"
        )

    def sign_report(self) -> DataFrame:
        """Compare each retained feature's univariate and joint coefficients. A sign flip indicates collinearity."""
        rows = []
        for feature in self.kept:
            univariate_coef = fit_univariate_coefficient(
                (row.n_good, row.n_bad, row.woe)
                for row in self.encoding.bins[feature].values()
            )
            joint_coef = self.full_model.coef[feature]
            rows.append(
                (feature, univariate_coef, joint_coef, univariate_coef < 0 < joint_coef)
            )
        return self._report(
            rows,
            "feature string, alone_coef double, joint_coef double, sign_flipped boolean",
        )

    def importance_report(self) -> DataFrame:
        """Rank the retained features by gradient-boosted tree importance and report the trees' training AUC."""
        auc = None
        if self.kept:
            auc = (
                compute_separation_metrics(
                    selection.with_tree_score(self.patterns, self.trees, self.kept)
                )
                .first()
                .auc
            )
        rows = [
            (feature, importance, rank, rank <= selection.N_INITIAL_FEATURES, auc)
            for rank, (feature, importance) in enumerate(
                self.importances.items(), start=1
            )
        ]
        return self._report(
            rows,
            "feature string, importance double, importance_rank int, is_top_five boolean, train_auc double",
        )

    def forward_report(self) -> DataFrame:
        """Report the forward selection result for each retained feature."""
        model, trial_max_coefs = selection.select_forward(
            self.logit, list(self.importances)
        )
        rows = [
            (
                feature,
                rank,
                trial_max_coefs.get(feature),
                feature in model.coef,
                model.coef.get(feature),
            )
            for rank, feature in enumerate(self.importances, start=1)
        ]
        return self._report(
            rows,
            "feature string, importance_rank int, trial_max_coef double, selected boolean, final_coef double",
        )

    def backward_report(self) -> DataFrame:
        """Report backward elimination from the full model, using the last fit that included each term."""
        model, removed = selection.eliminate_backward(self.logit, self.full_model)
        terms = [
            (term, step, fit)
            for step, (term, fit) in enumerate(removed.items(), start=1)
        ]
        terms += [(term, None, model) for term in model.coef]
        rows = [
            (term, step, fit.coef[term], get_clipped_p_value(fit, term))
            for term, step, fit in terms
        ]
        return self._report(
            rows, "term string, removed_step int, coef double, p_value double"
        )

    def _report(self, rows: Sequence[Sequence], schema: str) -> DataFrame:
        return create_report_df(self._bins.sparkSession, rows, schema)


@contextmanager
def study_of(bins: DataFrame, features: Sequence[str]) -> Iterator[ModellingStudy]:
    """Yield a study of labelled accounts whose ``features`` hold bin numbers. Cached data is unpersisted on exit."""
    with ExitStack() as resources:
        yield ModellingStudy(
            resources.enter_context(cached(bins.selectExpr("label", *features))),
            features,
            resources,
        )

"""Detect categorical (low-cardinality) features and screen them against a binary label."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerloom.functions.syntax import sql_literal_list
from ledgerloom.operators.binning import MAX_CATEGORIES, MIN_BIN_SHARE
from ledgerloom.operators.per_key import aggregate_by_key
from ledgerloom.workspace import materialize

MAX_CATEGORY_SHARE = 0.95


def category_bad_rates(
    df: DataFrame, features: Sequence[str], label: str = "label"
) -> DataFrame:
    """Return the count, share and bad rate per value, for features with at most ``MAX_CATEGORIES`` distinct values."""
    return _compute_bad_rates(_value_counts(df, features, label))


def _value_counts(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Count accounts and bads per feature and value. The counts are only complete for categorical features.

    When a batch has too many distinct values, the task flags the feature as numerical by emitting a null value and
    stops counting it. This avoids shuffling the values of high-cardinality features.
    """
    schema = StructType.fromDDL(
        "feature string, feature_value double, n bigint, bad bigint"
    )
    row_type = pa.struct(to_arrow_schema(schema))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        candidates = list(features)
        for batch in batches:
            labels, records = batch[label].to_numpy(), []
            for feature in list(candidates):
                values, inverse = np.unique(
                    batch[feature].to_numpy(zero_copy_only=False), return_inverse=True
                )
                if len(values) > MAX_CATEGORIES:
                    candidates.remove(feature)
                    records.append((feature, None, 0, 0))
                else:
                    value_counts = zip(
                        values, np.bincount(inverse), np.bincount(inverse, labels)
                    )
                    records += [
                        (feature, float(value), int(size), int(bads))
                        for value, size, bads in value_counts
                    ]
            yield pa.RecordBatch.from_struct_array(pa.array(records, row_type))

    partial_counts = df.selectExpr(label, *features).mapInArrow(count_partition, schema)
    return materialize(
        aggregate_by_key(
            partial_counts,
            ["feature", "feature_value"],
            accounts="sum(n)",
            bads="sum(bad)",
        )
    )


def _infer_feature_types(counts: DataFrame) -> DataFrame:
    is_numerical = f"count(*) > {MAX_CATEGORIES} OR any(feature_value IS NULL)"
    return aggregate_by_key(
        counts, ["feature"], total="sum(accounts)", is_numerical=is_numerical
    )


def _compute_bad_rates(counts: DataFrame) -> DataFrame:
    # The broadcast side has at most one row per feature.
    return counts.join(
        F.broadcast(_infer_feature_types(counts).where("NOT is_numerical")), "feature"
    ).selectExpr(
        "feature",
        "feature_value",
        "accounts",
        "bads",
        "bads / accounts AS bad_rate",
        "accounts / total AS share",
    )


def screen_features(
    df: DataFrame, features: Sequence[str], label: str = "label"
) -> DataFrame:
    """Infer each feature's type and recommend an action: ``bin``, ``merge`` categories, ``drop`` or ``keep``."""
    counts = _value_counts(df, features, label)
    bad_rate_diffs = _compute_bad_rates(counts).selectExpr(
        "feature",
        "share",
        "bad_rate - lag(bad_rate) OVER (PARTITION BY feature ORDER BY feature_value) AS step",
    )
    all_features = df.sparkSession.sql(
        f"SELECT explode(array({sql_literal_list(features)})) AS feature"
    )
    feature_stats = all_features.unionByName(
        _infer_feature_types(counts), True
    ).unionByName(bad_rate_diffs, True)
    checks = aggregate_by_key(
        feature_stats,
        ["feature"],
        kind="IF(any(is_numerical), 'numerical', 'categorical')",
        n_values="IF(any(is_numerical), NULL, int(count(share)))",
        is_monotone="IF(any(is_numerical), NULL, coalesce(min(step) >= 0 OR max(step) <= 0, true))",
        min_share="min(share)",
        max_share="max(share)",
    )
    advice_sql = f"""CASE
        WHEN kind = 'numerical' THEN 'bin'
        WHEN NOT is_monotone THEN 'merge'
        WHEN max_share > {MAX_CATEGORY_SHARE}D THEN 'drop'
        WHEN min_share < {MIN_BIN_SHARE}D THEN 'merge'
        ELSE 'keep' END"""
    return checks.selectExpr("*", f"{advice_sql} AS advice")

"""Numeric scaling and categorical encoding for distance-based models."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ledgerloom.functions.syntax import sql_literal, sql_literal_list, quoted
from ledgerloom.operators.per_key import aggregate_by_key
from ledgerloom.operators.running import with_running_aggregates
from ledgerloom.workspace import materialize_to_parquet

_CLASS_ORDER = ["number", "class_value"]

# Maps each column to its (min, max); both are None for a column with no non-null values.
Ranges = Mapping[str, tuple[float | None, float | None]]


def compute_value_ranges(df: DataFrame, columns: Sequence[str]) -> Ranges:
    min_max_exprs = (
        f"array(double(min({c})), double(max({c})))" for c in map(quoted, columns)
    )
    return dict(zip(columns, map(tuple, df.selectExpr(*min_max_exprs).first())))


def min_max_scale(df: DataFrame, ranges: Ranges) -> DataFrame:
    """Scale each column's range to [0, 1] without clipping. Nulls stay null; a zero-width range maps values to 0."""

    def scale_sql(column: str) -> str:
        (low, high), value = ranges[column], f"double({quoted(column)})"
        if low == high:
            return f"IF({value} IS NULL, NULL, 0D) AS {quoted(column)}"
        return f"({value} - {sql_literal(low)}) / {sql_literal(high - low)} AS {quoted(column)}"

    return df.selectExpr(
        *(
            scale_sql(column) if column in ranges else quoted(column)
            for column in df.columns
        )
    )


def count_classes(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Count the ``frequency`` of each non-null value per feature. ``number`` is set for integer features."""
    dtypes = dict(df.dtypes)
    stack_args = ", ".join(
        f"{sql_literal(f)}, bigint({'NULL' if dtypes[f] == 'string' else quoted(f)}), string({quoted(f)})"
        for f in features
    )
    unpivoted = df.selectExpr(
        f"stack({len(features)}, {stack_args}) AS (feature, number, class_value)"
    )
    return aggregate_by_key(
        unpivoted.filter("class_value IS NOT NULL"),
        ["feature", *_CLASS_ORDER],
        frequency="count(*)",
    )


def assign_class_codes(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Label-encode each feature's classes from 0 in ascending order: integers by value, strings by code point."""
    indexed = with_running_aggregates(
        count_classes(df, features), ["feature"], _CLASS_ORDER, place=("sum", "1")
    )
    return indexed.selectExpr(
        "feature", "class_value", "int(place - 1) AS class_index", "frequency"
    )


@dataclass(frozen=True)
class ClassFlags:
    """Multi-hot encoder for the classes that occur in a group of rows, for any number of classes.

    ``classes`` is a lookup table of ``feature``, ``class_value``, ``slot`` (the vector index) and ``label``. Rows are
    joined to it, and each group collects only its own slots. Models use this sparse form; only :meth:`flags` expands
    it to a dense vector.
    """

    features: Sequence[str]
    classes: DataFrame
    size: int

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> "ClassFlags":
        """Build the class lookup table, ordered by feature and then as in :func:`assign_class_codes`."""
        counts = count_classes(df, features).selectExpr(
            "*",
            f"array_position(array({sql_literal_list(features)}), feature) AS feature_no",
        )
        indexed = with_running_aggregates(
            counts, [], ["feature_no", *_CLASS_ORDER], place=("sum", "1")
        ).selectExpr(
            "feature",
            "class_value",
            "int(place - 1) AS slot",
            "concat(feature, '_', class_value) AS label",
        )
        classes = materialize_to_parquet(indexed, "classes")
        return cls(features, classes, classes.count())

    def gather(self, df: DataFrame, key: str) -> DataFrame:
        """Return the sorted class ``slots``, their ``labels`` and the number of ``unseen_classes`` per ``key``."""
        stack_args = ", ".join(
            f"{sql_literal(feature)}, string({quoted(feature)})"
            for feature in self.features
        )
        unpivoted = df.selectExpr(
            quoted(key),
            f"stack({len(self.features)}, {stack_args}) AS (feature, class_value)",
        )
        classes_by_key = aggregate_by_key(
            unpivoted.join(self.classes, ["feature", "class_value"], "left"),
            [key],
            found="sort_array(collect_set(IF(slot IS NULL, NULL, struct(slot, label))))",
            unseen="collect_set(IF(slot IS NULL AND class_value IS NOT NULL, struct(feature, class_value), NULL))",
        )
        return classes_by_key.selectExpr(
            quoted(key),
            "found.slot AS slots",
            "found.label AS labels",
            "size(unseen) AS unseen_classes",
        )

    def flags(self) -> str:
        """Return SQL that expands ``slots`` to a dense array, with 1 at each slot and 0 elsewhere."""
        zeros = "array_repeat(0, slot - coalesce(get(slots, at - 1), -1) - 1)"
        runs = f"transform(slots, (slot, at) -> {zeros} || array(1))"
        return f"concat(flatten({runs}), array_repeat(0, {self.size - 1} - coalesce(array_max(slots), -1)))"

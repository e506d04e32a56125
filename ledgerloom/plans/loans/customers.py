"""Customer-level features built from cleaned loans. Loans with a null customer ID are excluded."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from ledgerloom.functions.numbers import safe_divide
from ledgerloom.operators.encoding import (
    ClassFlags,
    Ranges,
    assign_class_codes,
    min_max_scale,
    compute_value_ranges,
)
from ledgerloom.operators.per_key import aggregate_by_key
from ledgerloom.operators.points import sparse_vector_sql
from ledgerloom.workspace import materialize

AGGREGATES = {
    "no_loan_types": "count(DISTINCT loan_type)",
    "no_loan": "count(*)",
    "max_loan_term": "max(loan_term)",
    "min_loan_term": "min(loan_term)",
    "mean_loan_term": "avg(loan_term)",
    "total_loan_amt": "sum(loan_amt)",
    "mean_loan_amt": "avg(loan_amt)",
    "total_undisbursed_amt": "sum(undisbursed_amt)",
    "mean_undisbursed_amt": "avg(undisbursed_amt)",
    "min_interest_rate": "min(interest_rate)",
    "max_interest_rate": "max(interest_rate)",
    "total_undisbursed_to_loan": safe_divide("sum(undisbursed_amt)", "sum(loan_amt)"),
    "mean_undisbursed_to_loan": safe_divide("avg(undisbursed_amt)", "avg(loan_amt)"),
}
# Counts and ratios are used unscaled for clustering; terms, amounts and rates are min-max scaled.
UNSCALED_FEATURES = (
    "no_loan_types",
    "no_loan",
    "total_undisbursed_to_loan",
    "mean_undisbursed_to_loan",
)
SCALED_FEATURES = tuple(name for name in AGGREGATES if name not in UNSCALED_FEATURES)

CATEGORICAL_COLUMNS = (
    "business_type_code",
    "repay_way",
    "interest_payment",
    "rural",
    "external_ind",
    "credit_level",
    "gender",
)

HISTORY_COLUMNS = ("line_no", "loan_type", "loan_term", "loan_amt", "interest_rate")
DEMOGRAPHIC_COLUMNS = ("gender", "age", "marriage", "rural")


def _filter_loans_with_customer(loans: DataFrame) -> DataFrame:
    return loans.filter("cust_id IS NOT NULL")


def build_customer_features(loans: DataFrame) -> DataFrame:
    """Aggregate loans into per-customer counts, totals, means, min/max values and ratios."""
    return aggregate_by_key(
        _filter_loans_with_customer(loans), ["cust_id"], **AGGREGATES
    )


def scale_features(features: DataFrame) -> DataFrame:
    """Prepare features for clustering: scale ``SCALED_FEATURES`` to [0, 1], cast all to double, fill nulls with 0."""
    features = materialize(features)
    return _apply_scaling(features, compute_value_ranges(features, SCALED_FEATURES))


def _apply_scaling(features: DataFrame, ranges: Ranges) -> DataFrame:
    return min_max_scale(features, ranges).selectExpr(
        f"* EXCEPT ({', '.join(AGGREGATES)})",
        *(
            f"coalesce(double({name}), 0) AS {name}"
            for name in UNSCALED_FEATURES + SCALED_FEATURES
        ),
    )


def build_customer_histories(loans: DataFrame) -> DataFrame:
    """Collect each customer's loans into parallel arrays ordered by ``line_no``, with the first record's demographics.

    The arrays are the output, so row size grows with the number of loans. Models use :func:`build_customer_features`.
    """
    histories = aggregate_by_key(
        _filter_loans_with_customer(loans),
        ["cust_id"],
        loans=f"sort_array(collect_list(struct({', '.join(HISTORY_COLUMNS)})))",
        person=f"min_by(struct({', '.join(DEMOGRAPHIC_COLUMNS)}), line_no)",
    )
    return histories.selectExpr(
        "cust_id", *(f"loans.{name} AS {name}s" for name in HISTORY_COLUMNS), "person.*"
    )


def build_category_codes(loans: DataFrame) -> DataFrame:
    """Assign codes to each categorical column's values in sorted order, with the loan count per category."""
    return assign_class_codes(
        _filter_loans_with_customer(loans), CATEGORICAL_COLUMNS
    ).withColumnRenamed("frequency", "loans")


def fit_class_flags(loans: DataFrame) -> ClassFlags:
    return ClassFlags.fit(_filter_loans_with_customer(loans), CATEGORICAL_COLUMNS)


def build_category_flags(loans: DataFrame) -> DataFrame:
    """Multi-hot encode the categories found in any of each customer's loans. Scans ``loans`` twice."""
    encoding = fit_class_flags(loans)
    return encoding.gather(_filter_loans_with_customer(loans), "cust_id").selectExpr(
        "cust_id", f"{encoding.flags()} AS flags", "labels AS hot_columns"
    )


def build_encoded_customers(loans: DataFrame, encoding: ClassFlags) -> DataFrame:
    """Join each customer's numeric features with their category indices (``slots``)."""
    return build_customer_features(loans).join(
        encoding.gather(_filter_loans_with_customer(loans), "cust_id").drop("labels"),
        "cust_id",
    )


@dataclass(frozen=True)
class CustomerEncoding:
    """Encodes each customer as a sparse ``vector`` of scaled features followed by multi-hot category flags."""

    ranges: Ranges
    flags: ClassFlags

    @classmethod
    def fit(cls, loans: DataFrame) -> tuple["CustomerEncoding", DataFrame]:
        """Fit scaling ranges and categories on ``loans``, and return the encoding and the customer vectors."""
        flags = fit_class_flags(loans)
        features = materialize(
            build_encoded_customers(loans, flags).drop("unseen_classes")
        )
        encoding = cls(compute_value_ranges(features, SCALED_FEATURES), flags)
        return encoding, encoding._encoded(features)

    def vectors(self, loans: DataFrame) -> DataFrame:
        """Encode the customers in ``loans``. Unseen categories set no flag and are counted in ``unseen_classes``."""
        return self._encoded(build_encoded_customers(loans, self.flags))

    def _encoded(self, features: DataFrame) -> DataFrame:
        vector = sparse_vector_sql(
            UNSCALED_FEATURES + SCALED_FEATURES, "slots", self.flags.size
        )
        return (
            _apply_scaling(features, self.ranges)
            .selectExpr("*", f"{vector} AS vector")
            .drop("slots", *AGGREGATES)
        )

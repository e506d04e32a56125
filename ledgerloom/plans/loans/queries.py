"""Loan report and segmentation queries, each run against the tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators.profile import approximate_percentiles
from ledgerloom.plans.loans import customers, ingest
from ledgerloom.plans.loans.segment_model import segment_by_tenure
from ledgerloom.plans.loans.segmentation import (
    ELBOW_RANGE,
    run_segmentation,
    segment_customers,
    compute_segment_profiles,
)
from ledgerloom.sources.tables import read_table, repartition_across_cores
from ledgerloom.workspace import materialize, new_scratch_path


def _read_loan_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "loan_details")


def _load_clean_loans(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.clean_loans(_read_loan_lines(spark, folder))


def loan_customer_segmentation(spark: SparkSession, folder: str) -> DataFrame:
    """Run the segmentation from a GB2312 export and return each customer's stored cluster assignment."""
    scratch_path = new_scratch_path(spark, "segmentation")
    ingest.write_export(
        repartition_across_cores(_read_loan_lines(spark, folder)),
        f"{scratch_path}/export",
    )
    return run_segmentation(spark, f"{scratch_path}/export", f"{scratch_path}/output")


def loan_csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest a GB2312 export and return the cleaned loan table."""
    scratch_path = new_scratch_path(spark, "loan-ingest")
    ingest.write_export(
        repartition_across_cores(_read_loan_lines(spark, folder)),
        f"{scratch_path}/export",
    )
    return ingest.ingest_export(
        spark, f"{scratch_path}/export", f"{scratch_path}/loans"
    )


def loan_table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count, missing values and summary statistics for each column of the raw export."""
    return ingest.profile_export(_read_loan_lines(spark, folder)).drop("data_type")


def loan_quartiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate quartiles of the export's numeric columns."""
    return approximate_percentiles(
        _read_loan_lines(spark, folder), ingest.NUMERIC_COLUMNS, (25, 50, 75)
    )


def loan_customer_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-customer loan counts, totals, means, min/max values and ratios."""
    return customers.build_customer_features(_load_clean_loans(spark, folder))


def loan_customer_histories(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's loans as parallel arrays, along with their demographics."""
    return customers.build_customer_histories(_load_clean_loans(spark, folder))


def loan_features_scaled(spark: SparkSession, folder: str) -> DataFrame:
    """Return the numeric customer features, scaled for clustering."""
    return customers.scale_features(loan_customer_features(spark, folder))


def loan_category_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the integer code for each value of the categorical loan columns."""
    return customers.build_category_codes(_load_clean_loans(spark, folder))


def loan_customer_one_hot(spark: SparkSession, folder: str) -> DataFrame:
    """Return the categories found in each customer's loans, as 0/1 flags and as labels."""
    return customers.build_category_flags(
        materialize(
            _load_clean_loans(spark, folder).select(
                "cust_id", *customers.CATEGORICAL_COLUMNS
            )
        )
    )


def loan_kmeans_elbow(spark: SparkSession, folder: str) -> DataFrame:
    """Return k-means centroids and costs over all customers for k from 2 to 6."""
    with segment_customers(
        materialize(_load_clean_loans(spark, folder)), ELBOW_RANGE
    ) as segmentation:
        return segmentation.elbow()


def loan_sample_silhouette(spark: SparkSession, folder: str) -> DataFrame:
    """Return exact silhouette scores for the first 1,000 customers in the three-cluster segmentation."""
    with segment_customers(
        materialize(_load_clean_loans(spark, folder))
    ) as segmentation:
        return segmentation.trial_silhouettes()


def loan_silhouette_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Return the estimated silhouette score of each of the three segments over all customers."""
    with segment_customers(
        materialize(_load_clean_loans(spark, folder))
    ) as segmentation:
        return segmentation.silhouettes()


def loan_segment_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return each segment's size, feature means and category shares, alongside the overall means and shares."""
    loans = materialize(_load_clean_loans(spark, folder))
    with segment_customers(loans) as segmentation:
        return compute_segment_profiles(loans, segmentation.segments())


def loan_segment_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save a segment model on established customers, then use it to assign new customers to segments."""
    return segment_by_tenure(
        _load_clean_loans(spark, folder), new_scratch_path(spark, "segment-model")
    )

"""K-means customer segmentation, with elbow and silhouette metrics for choosing and evaluating k."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.numbers import safe_divide
from ledgerloom.functions.syntax import sql_literal, sql_literal_list
from ledgerloom.operators import kmeans, silhouette
from ledgerloom.operators.blocks import MatrixBlocks
from ledgerloom.operators.per_key import aggregate_by_key
from ledgerloom.plans.loans.customers import (
    AGGREGATES,
    CustomerEncoding,
    fit_class_flags,
    build_encoded_customers,
)
from ledgerloom.plans.loans.ingest import clean_loans, profile_export, read_export
from ledgerloom.sources.formats import gb2312_enabled
from ledgerloom.sources.tables import create_report_df
from ledgerloom.sources.versioned_table import overwrite_table
from ledgerloom.workspace import materialize, materialize_to_parquet

DEFAULT_NUM_SEGMENTS = 3
ELBOW_RANGE = range(2, 7)
SILHOUETTE_SAMPLE_SIZE = 1000
ALL_CUSTOMERS_SEGMENT_ID = -1


@dataclass(frozen=True)
class Segmentation:
    """Customer vectors and their k-means results keyed by k. ``clusterings`` is empty if there are no customers."""

    encoding: CustomerEncoding
    vectors: DataFrame
    points: MatrixBlocks
    clusterings: Mapping[int, kmeans.Clustering]

    def segments(self, k: int = DEFAULT_NUM_SEGMENTS) -> DataFrame:
        """Return each customer's cluster and distance to its centroid."""
        return kmeans.assign(self.vectors, self.clusterings.get(k)).drop("vector")

    def elbow(self) -> DataFrame:
        """Return centroids, cluster sizes and costs for each k. A good k is where the total cost levels off."""
        rows = [
            (
                k,
                cluster,
                centroid.tolist(),
                int(size),
                float(cost),
                float(result.costs.sum()),
            )
            for k, result in self.clusterings.items()
            for cluster, (centroid, size, cost) in enumerate(
                zip(result.means, result.sizes, result.costs)
            )
        ]
        schema = "k int, cluster int, centre array<double>, customers bigint, cluster_cost double, total_cost double"
        return create_report_df(self.vectors.sparkSession, rows, schema)

    def silhouettes(self, k: int = DEFAULT_NUM_SEGMENTS) -> DataFrame:
        """Estimate the mean silhouette score per cluster and overall (as cluster ``ALL_CUSTOMERS_SEGMENT_ID``)."""
        rows = (
            silhouette.estimate_mean_silhouettes(self.points, self.clusterings[k])
            if self.clusterings
            else []
        )
        if customer_count := sum(size for _, size, _ in rows):
            rows.append(
                (
                    ALL_CUSTOMERS_SEGMENT_ID,
                    customer_count,
                    sum(size * mean for _, size, mean in rows) / customer_count,
                )
            )
        return create_report_df(
            self.vectors.sparkSession,
            rows,
            "cluster int, customers bigint, mean_silhouette double",
        )

    def trial_silhouettes(
        self, k: int = DEFAULT_NUM_SEGMENTS, sample_size: int = SILHOUETTE_SAMPLE_SIZE
    ) -> DataFrame:
        """Compute exact silhouette scores within a sample of the customers with the lowest IDs."""
        return silhouette.first_rows_silhouette(
            self.vectors, self.clusterings.get(k), "cust_id", sample_size
        )


@contextmanager
def segment_customers(
    loans: DataFrame, cluster_counts: Sequence[int] = (DEFAULT_NUM_SEGMENTS,)
) -> Iterator[Segmentation]:
    """Cluster customers and yield the segmentation, keeping their vectors cached until the context exits.

    ``loans`` should be a cleaned loan table that is stored or checkpointed.
    """
    encoding, vectors = CustomerEncoding.fit(loans)
    with kmeans.cache_points(vectors, "cust_id") as points:
        yield Segmentation(
            encoding, vectors, points, kmeans.fit(points, cluster_counts)
        )


def compute_segment_profiles(loans: DataFrame, segments: DataFrame) -> DataFrame:
    """Compute unscaled feature means and category shares per segment, alongside the overall values."""
    encoding = fit_class_flags(loans)
    segmented_customers = materialize(
        build_encoded_customers(loans, encoding).join(
            segments.select("cust_id", "cluster"), "cust_id"
        )
    )
    feature_stats_sql = ", ".join(
        f"struct({sql_literal(name)}, count({name}), double(sum({name})))"
        for name in AGGREGATES
    )
    cluster_stats = materialize(
        aggregate_by_key(
            segmented_customers,
            ["cluster"],
            customers="count(*)",
            sums=f"array({feature_stats_sql})",
        )
    )
    numeric_stats = cluster_stats.selectExpr(
        "cluster", "customers", "inline(sums) AS (feature, n_values, total)"
    )

    cluster_sizes_sql = sql_literal_list(
        value
        for row in cluster_stats.select("cluster", "customers").collect()
        for value in row
    )
    category_counts = (
        segmented_customers.selectExpr("cluster", "explode(slots) AS slot")
        .groupBy("cluster", "slot")
        .count()
    )
    category_stats = (
        encoding.classes.selectExpr(
            "*",
            f"explode(CAST(map({cluster_sizes_sql}) AS map<int, bigint>)) AS (cluster, customers)",
        )
        .join(category_counts, ["cluster", "slot"], "left")
        .selectExpr(
            "cluster",
            "customers",
            "label",
            "customers AS n_values",
            "coalesce(count, 0)",
        )
    )
    feature_window = "OVER (PARTITION BY feature)"
    return numeric_stats.union(category_stats).selectExpr(
        "cluster",
        "feature",
        "customers",
        "n_values",
        f"{safe_divide('total', 'n_values')} AS mean_value",
        f"{safe_divide(f'sum(total) {feature_window}', f'sum(n_values) {feature_window}')} AS overall_mean",
    )


def run_segmentation(
    spark: SparkSession,
    export_folder: str,
    output_folder: str,
    k: int = DEFAULT_NUM_SEGMENTS,
    splittable: bool = False,
) -> DataFrame:
    """Run the segmentation pipeline on the bank's export, parsing it only once, and return the stored segments.

    Writes ``segments``, the cleaned ``loans`` and the ``profile``, ``elbow`` and ``silhouette`` reports to
    ``output_folder``. Silhouette scores are estimated against sampled reference points and flagged by ``is_estimate``.
    """
    with gb2312_enabled(spark):
        records = materialize_to_parquet(
            read_export(spark, export_folder, splittable), "export"
        )
    overwrite_table(profile_export(records), f"{output_folder}/profile")
    loans = overwrite_table(clean_loans(records), f"{output_folder}/loans")
    with segment_customers(loans, sorted({*ELBOW_RANGE, k})) as segmentation:
        overwrite_table(segmentation.elbow(), f"{output_folder}/elbow")
        overwrite_table(
            segmentation.silhouettes(k).selectExpr("*", "true AS is_estimate"),
            f"{output_folder}/silhouette",
        )
        return overwrite_table(segmentation.segments(k), f"{output_folder}/segments")

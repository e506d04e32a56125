"""A persisted segmentation model for assigning new customers to segments without refitting."""

from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.dates import parse_iso_date
from ledgerloom.functions.syntax import sql_literal, sql_literal_list
from ledgerloom.operators import kmeans
from ledgerloom.operators.encoding import ClassFlags
from ledgerloom.operators.joins import join_per_key_aggregate
from ledgerloom.operators.per_key import aggregate_by_key
from ledgerloom.plans.loans.customers import CATEGORICAL_COLUMNS, CustomerEncoding
from ledgerloom.plans.loans.segmentation import DEFAULT_NUM_SEGMENTS, segment_customers
from ledgerloom.sources.tables import create_report_df
from ledgerloom.sources.versioned_table import VersionedTable, overwrite_table
from ledgerloom.workspace import materialize

NEW_CUSTOMER_CUTOFF_DATE = date(2014, 1, 1)


@dataclass(frozen=True)
class SegmentModel:
    """A fitted customer encoding and the centroid of each non-empty cluster."""

    encoding: CustomerEncoding
    means: dict[int, np.ndarray]

    @classmethod
    def fit(
        cls, loans: DataFrame, k: int = DEFAULT_NUM_SEGMENTS
    ) -> tuple["SegmentModel", DataFrame]:
        """Fit on cleaned loans, which should be stored or checkpointed. Return the model and segment assignments."""
        with segment_customers(loans, [k]) as segmentation:
            segments = materialize(segmentation.segments(k))
        non_empty_clusters = sorted(
            row.cluster for row in segments.select("cluster").distinct().collect()
        )
        centroids = {
            cluster: segmentation.clusterings[k].means[cluster]
            for cluster in non_empty_clusters
        }
        return cls(segmentation.encoding, centroids), segments

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SegmentModel":
        """Load a model, collecting its ranges and centroids. The potentially large category table stays a DataFrame."""
        table = VersionedTable(spark, path, "part")
        ranges = {
            row.feature: (row.low, row.high) for row in table.read({"range"}).collect()
        }
        categories = table.read({"class"}).select(
            "feature", "class_value", "slot", "label"
        )
        centroids = {
            row.cluster: np.array(row.mean)
            for row in table.read({"mean"}).orderBy("cluster").collect()
        }
        return cls(
            CustomerEncoding(
                ranges, ClassFlags(CATEGORICAL_COLUMNS, categories, categories.count())
            ),
            centroids,
        )

    def save(self, path: str) -> None:
        """Save the model as a single table so that it replaces any previous version atomically."""
        categories = self.encoding.flags.classes
        spark = categories.sparkSession
        range_rows = [
            ("range", feature, *bounds)
            for feature, bounds in self.encoding.ranges.items()
        ]
        centroid_rows = [
            ("mean", cluster, centroid.tolist())
            for cluster, centroid in self.means.items()
        ]
        model_df = (
            create_report_df(
                spark,
                range_rows,
                "part string, feature string, low double, high double",
            )
            .unionByName(
                create_report_df(
                    spark, centroid_rows, "part string, cluster int, mean array<double>"
                ),
                True,
            )
            .unionByName(categories.selectExpr("'class' AS part", "*"), True)
        )
        overwrite_table(model_df, path, "part")

    def assign(self, loans: DataFrame) -> DataFrame:
        """Assign each customer to the ``cluster`` with the nearest centroid and report the ``distance`` to it.

        Ties go to the lowest cluster ID. ``unseen_classes`` counts categories not seen during fitting, which set no
        flag. If the model has no clusters, ``cluster`` and ``distance`` are null.
        """
        vectors = self.encoding.vectors(loans)
        if not self.means:
            return vectors.selectExpr(
                "* EXCEPT (vector)", "int(NULL) AS cluster", "double(NULL) AS distance"
            )
        centroids = np.stack(list(self.means.values()))
        cluster_id_sql = f"array({sql_literal_list(self.means)})[cluster] AS cluster"
        return kmeans.place(vectors, centroids, centroids).selectExpr(
            "cust_id", "unseen_classes", cluster_id_sql, "distance"
        )


def assign_customer_segments(
    model_path: str, loans: DataFrame, output_path: str
) -> DataFrame:
    """Assign the customers in cleaned ``loans`` to segments using a saved model, and write the assignments."""
    return overwrite_table(
        SegmentModel.load(loans.sparkSession, model_path).assign(loans), output_path
    )


def segment_by_tenure(
    loans: DataFrame,
    output_folder: str,
    cutoff_date: date = NEW_CUSTOMER_CUTOFF_DATE,
    k: int = DEFAULT_NUM_SEGMENTS,
) -> DataFrame:
    """Fit and save a ``model`` on established customers, apply it to new ones, and write ``segments`` for both.

    A customer is new if their earliest valid loan start date is on or after ``cutoff_date``.
    """
    is_new = f"coalesce(min({parse_iso_date('start_date')}) >= {sql_literal(cutoff_date)}, false)"
    flagged_loans = materialize(
        join_per_key_aggregate(
            loans,
            aggregate_by_key(loans, ["cust_id"], is_new=is_new),
            ["cust_id"],
            "inner",
        )
    )
    model, established_segments = SegmentModel.fit(
        flagged_loans.filter("NOT is_new"), k
    )
    model.save(f"{output_folder}/model")
    new_segments = SegmentModel.load(
        loans.sparkSession, f"{output_folder}/model"
    ).assign(flagged_loans.filter("is_new"))
    segments = established_segments.selectExpr(
        "cust_id", "false AS is_new", "0 AS unseen_classes", "cluster", "distance"
    )
    return overwrite_table(
        segments.unionByName(new_segments.selectExpr("*", "true AS is_new")),
        f"{output_folder}/segments",
    )

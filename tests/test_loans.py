"""Test loan cleaning and encoding on edge cases, and segmentation against brute-force NumPy references."""

import random
import re
from contextlib import suppress
from datetime import date
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from ledgerloom.catalog import QUERIES
from ledgerloom.plans.loans import customers, ingest, queries
from ledgerloom.plans.loans.segment_model import (
    SegmentModel,
    assign_customer_segments,
    segment_by_tenure,
)
from ledgerloom.plans.loans.segmentation import run_segmentation, segment_customers
from ledgerloom.session import session_settings
from ledgerloom.sources.tables import read_table
from ledgerloom.sources.versioned_table import VersionedTable
from ledgerloom.sql_definitions import has_sql_definition
from tests.exhaustive import (
    assert_is_quantile,
    best_kmeans_cost,
    exact_silhouettes,
    squared_distances,
)
from tests.support import (
    assert_same_rows,
    run_reference_query,
    make_dataframe,
    to_records,
    to_sorted_tuples,
    write_tables,
)

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    " 住房 ",
    'a "b", c',
    "line\nbreak",
    "0010",
    "\\",
    "it's ${x}",
    "null",
]


@pytest.fixture(scope="module")
def awkward_loans(spark, tmp_path_factory):
    """Synthetic loans: a third from one customer, many resubmitted, and more categories than bits in a long."""
    rng = random.Random(4)
    loans = [
        {
            "cust_id": rng.choice(
                [None, 1, 1, rng.randrange(20), rng.randrange(20), rng.randrange(20)]
            ),
            "loan_type": rng.choice(EDGE_CASE_STRINGS),
            "loan_term": 12,
            "loan_amt": rng.choice([None, 0.0, 0.1, 1e7]),
            "undisbursed_amt": rng.choice([None, None, 5.0]),
            "business_type_code": rng.choice(
                [None, f"{rng.randrange(120):04}", f"{rng.randrange(120):04}"]
            ),
        }
        for _ in range(200)
    ]
    records = [
        loan
        | {
            "line_no": line_no,
            "repay_way": rng.choice([None, -1, 2, 10]),
            "gender": rng.choice(EDGE_CASE_STRINGS),
        }
        for line_no, loan in enumerate(loans + rng.choices(loans, k=60))
    ]
    return write_tables(
        tmp_path_factory.mktemp("loans"), loan_details=rng.sample(records, len(records))
    )


@pytest.fixture(scope="module")
def vectors(data):
    """Customer feature vectors, sorted by customer ID."""
    scaled = (
        run_reference_query("loan_features_scaled", data).sort_by("cust_id").to_pandas()
    )
    one_hot = (
        run_reference_query("loan_customer_one_hot", data)
        .sort_by("cust_id")["flags"]
        .to_pylist()
    )
    return np.hstack([scaled.drop(columns="cust_id"), one_hot])


@pytest.fixture(scope="module")
def segments(spark, data):
    return (
        queries.loan_customer_segmentation(spark, data)
        .toArrow()
        .sort_by("cust_id")
        .to_pandas()
    )


@pytest.mark.parametrize(
    "name",
    [name for name in QUERIES if has_sql_definition(name) and hasattr(queries, name)],
)
def test_queries_match_reference_sql_on_edge_cases(
    spark, awkward_loans, many_partitions, name
):
    assert_same_rows(
        QUERIES[name](spark, awkward_loans), run_reference_query(name, awkward_loans)
    )


def test_export_uses_gb2312_and_ingest_accepts_crlf(spark, tmp_path):
    record = {"line_no": 1, "loan_type": "住房", "age": 30}
    ingest.write_export(
        make_dataframe(spark, "loan_details", [record]), f"{tmp_path}/ours"
    )
    csv_bytes = max(
        (file.read_bytes() for file in Path(tmp_path, "ours").glob("*.csv")), key=len
    )
    assert (
        csv_bytes.startswith(b"line_no,cust_id,")
        and "住房".encode("gb2312") in csv_bytes
    )

    (tmp_path / "theirs.csv").write_bytes(csv_bytes.replace(b"\n", b"\r\n"))
    loans_df = ingest.ingest_export(
        spark, f"{tmp_path}/theirs.csv", f"{tmp_path}/loans"
    )
    assert to_sorted_tuples(loans_df, "loan_type", "gender", "age", "credit_level") == [
        ("住房", None, 30, 9)
    ]


@pytest.mark.parametrize("splittable", [False, True])
def test_raw_export_is_numbered_and_resubmissions_match_dropped_duplicates(
    spark, awkward_loans, tmp_path, splittable
):
    loans_df = read_table(spark, awkward_loans, "loan_details").selectExpr(
        "line_no + 1 AS line_no", "* EXCEPT (line_no)"
    )
    loans_df = loans_df.replace("line\nbreak", "one line") if splittable else loans_df
    partitioned_df = loans_df.repartitionByRange(2, "line_no").sortWithinPartitions(
        "line_no"
    )
    ingest.write_export(partitioned_df.drop("line_no"), f"{tmp_path}/export")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
        ingest.store_numbered_export(
            spark, f"{tmp_path}/export", f"{tmp_path}/lines", splittable
        )
    numbered_df = ingest.read_export(spark, f"{tmp_path}/lines")
    assert_same_rows(numbered_df, loans_df, tolerance=0)

    by_line_no = {record["line_no"]: record for record in to_records(loans_df)}
    duplicates = to_records(ingest.find_resubmissions(numbered_df))
    retained_line_nos = {
        record["line_no"] for record in to_records(ingest.clean_loans(loans_df))
    }
    assert sorted(duplicate["record_no"] for duplicate in duplicates) == sorted(
        by_line_no.keys() - retained_line_nos
    )
    for duplicate in duplicates:
        resubmitted, original = (
            by_line_no[duplicate["record_no"]],
            by_line_no[duplicate["first_record_no"]],
        )
        changed_columns = {
            name for name in resubmitted if resubmitted[name] != original[name]
        }
        assert duplicate["changed_columns"] == sorted(changed_columns - {"line_no"})


def test_quartiles_are_within_rank_error(spark, data):
    loans = pq.read_table(f"{data}/loan_details.parquet")
    quartiles = to_records(queries.loan_quartiles_approx(spark, data))
    assert len(quartiles) == 18
    for row in quartiles:
        values = loans[row["column_name"]].drop_null().to_numpy()
        assert row["n"] == len(values)
        assert_is_quantile(row["estimate"], values, row["percent"])


def test_all_null_column_has_null_quartiles(spark, awkward_loans):
    age_quartiles_df = queries.loan_quartiles_approx(spark, awkward_loans).where(
        "column_name = 'age'"
    )
    assert to_sorted_tuples(age_quartiles_df, "percent", "n", "estimate") == [
        (25, 0, None),
        (50, 0, None),
        (75, 0, None),
    ]


def test_segmentation_converges_to_near_optimal_cost(segments, vectors):
    labels = segments["cluster"].to_numpy()
    sq_dists = squared_distances(
        vectors,
        np.array([vectors[labels == cluster].mean(axis=0) for cluster in range(3)]),
    )
    assigned_sq_dists = sq_dists[np.arange(len(labels)), labels]
    assert segments["distance"].to_numpy() == pytest.approx(np.sqrt(assigned_sq_dists))
    assert (sq_dists.argmin(axis=1) == labels).mean() >= 0.995
    assert assigned_sq_dists.sum() <= 1.02 * best_kmeans_cost(vectors, 3)


def test_segment_profiles_match_per_cluster_means(spark, data, segments):
    features = (
        run_reference_query("loan_customer_features", data)
        .sort_by("cust_id")
        .to_pandas()
        .drop(columns="cust_id")
    )
    hot_columns = (
        run_reference_query("loan_customer_one_hot", data)
        .sort_by("cust_id")["hot_columns"]
        .to_pylist()
    )
    features = features.assign(
        **{
            label: [float(label in cols) for cols in hot_columns]
            for label in set().union(*hot_columns)
        }
    )
    expected = [
        {
            "cluster": cluster,
            "feature": name,
            "customers": len(group),
            "n_values": int(group[name].count()),
        }
        | {
            "mean_value": float(group[name].mean()),
            "overall_mean": float(features[name].mean()),
        }
        for cluster, group in features.groupby(segments["cluster"])
        for name in features
    ]
    assert_same_rows(queries.loan_segment_profiles(spark, data), expected)


def test_elbow_costs_are_correct_and_decrease_with_k(spark, data, vectors):
    elbow = queries.loan_kmeans_elbow(spark, data).toArrow().to_pandas()
    total_costs = []
    for k, clusters in elbow.groupby("k"):
        sq_dists = squared_distances(vectors, np.stack(clusters["centre"]))
        labels = sq_dists.argmin(axis=1)
        assert (
            clusters["customers"].tolist() == np.bincount(labels).tolist()
            and clusters["customers"].all()
        )
        assert clusters["cluster_cost"].to_numpy() == pytest.approx(
            np.bincount(labels, sq_dists.min(axis=1))
        )
        assert clusters["total_cost"].to_numpy() == pytest.approx(
            sq_dists.min(axis=1).sum()
        )
        total_costs.append(clusters["total_cost"].max())
        assert total_costs[-1] <= 1.03 * best_kmeans_cost(vectors, k)
    assert len(total_costs) == 5 and total_costs == sorted(total_costs, reverse=True)


def test_sample_keeps_cluster_assignments_and_has_exact_silhouettes(
    spark, data, segments, vectors
):
    sample = (
        queries.loan_sample_silhouette(spark, data)
        .toArrow()
        .sort_by("cust_id")
        .to_pandas()
    )
    assert sample[["cust_id", "cluster"]].equals(
        segments[["cust_id", "cluster"]].head(1000)
    )
    exact = exact_silhouettes(vectors[:1000], sample["cluster"].to_numpy())
    assert sample["silhouette"].to_numpy() == pytest.approx(exact)


def test_estimated_silhouettes_are_close_to_exact_values(
    spark, data, segments, vectors
):
    labels = segments["cluster"].to_numpy()
    exact = exact_silhouettes(vectors, labels)
    groups = {-1: exact} | {cluster: exact[labels == cluster] for cluster in range(3)}
    expected = [
        (cluster, len(values), pytest.approx(values.mean(), abs=0.005))
        for cluster, values in groups.items()
    ]
    assert to_sorted_tuples(queries.loan_silhouette_approx(spark, data)) == expected


def test_segmentation_job_writes_reports(spark, awkward_loans, tmp_path):
    ingest.write_export(
        read_table(spark, awkward_loans, "loan_details"), f"{tmp_path}/export"
    )
    run_segmentation(spark, f"{tmp_path}/export", f"{tmp_path}/out")
    profile_df, elbow_df, silhouette_df = (
        VersionedTable(spark, f"{tmp_path}/out/{name}").read()
        for name in ("profile", "elbow", "silhouette")
    )
    assert to_sorted_tuples(
        profile_df.where("column_name = 'age'"), "data_type", "row_count", "non_null"
    ) == [("int", 260, 0)]
    assert elbow_df.count() == 2 + 3 + 4 + 5 + 6
    assert to_sorted_tuples(silhouette_df, "cluster", "is_estimate") == [
        (-1, True),
        (0, True),
        (1, True),
        (2, True),
    ]


def test_high_cardinality_categories_are_clustered_as_sparse_vectors(spark):
    size = 70_000
    empty_df = make_dataframe(spark, "loan_details", [])
    select_exprs = [
        "id AS line_no",
        "id AS cust_id",
        "string(id) AS business_type_code",
    ]
    select_exprs += [
        f"int(id % 2) AS {name}" for name in ("rural", "repay_way", "credit_level")
    ]
    loans_df = (
        spark.range(size)
        .selectExpr(*select_exprs)
        .unionByName(empty_df, allowMissingColumns=True)
    )
    with segment_customers(loans_df, [2]) as segmentation:
        shapes_df = segmentation.vectors.selectExpr(
            "size(vector.slots)", "vector.n_flags"
        )
        assert to_sorted_tuples(shapes_df.distinct()) == [(4, size + 6)]
        segments_df = segmentation.segments(2).selectExpr(
            "cust_id % 2 AS kind", "cluster", "round(distance, 9)"
        )
        assignments = to_sorted_tuples(segments_df.distinct())
        silhouettes = to_sorted_tuples(segmentation.silhouettes(2), "mean_silhouette")
    assert sorted(cluster for _, cluster, _ in assignments) == [0, 1]
    assert [distance for _, _, distance in assignments] == pytest.approx(
        [(1 - 2 / size) ** 0.5] * 2, abs=1e-8
    )
    assert [mean for (mean,) in silhouettes] == pytest.approx([0.5] * 3, abs=0.001)


def test_new_customers_are_assigned_by_model_fit_on_existing_customers(spark, data):
    records = to_records(pq.read_table(f"{data}/loan_details.parquet"))
    first_start_dates = {}
    for record in (
        record
        for record in records
        if re.fullmatch(r"\d{4}-\d\d-\d\d", record["start_date"] or "")
    ):
        with suppress(ValueError):
            start_date = date.fromisoformat(record["start_date"])
            first_start_dates[record["cust_id"]] = min(
                start_date, first_start_dates.get(record["cust_id"], start_date)
            )
    assignments = (
        queries.loan_segment_assignment(spark, data)
        .toArrow()
        .sort_by("cust_id")
        .to_pandas()
    )
    is_new = np.array(
        [
            first_start_dates.get(cust_id, date.min).year >= 2014
            for cust_id in assignments["cust_id"]
        ]
    )
    assert assignments["is_new"].tolist() == is_new.tolist() and 0 < is_new.mean() < 1

    features = (
        run_reference_query("loan_customer_features", data)
        .sort_by("cust_id")
        .to_pandas()
        .drop(columns="cust_id")
    )
    for name in customers.SCALED_FEATURES:
        features[name] = (features[name] - features[name][~is_new].min()) / np.ptp(
            features[name][~is_new].dropna()
        )
    hot_columns = (
        run_reference_query("loan_customer_one_hot", data)
        .sort_by("cust_id")["hot_columns"]
        .to_pylist()
    )
    known_categories = set().union(
        *(cols for cols, new in zip(hot_columns, is_new) if not new)
    )
    vectors = np.hstack(
        [
            features.fillna(0),
            [[label in cols for label in known_categories] for cols in hot_columns],
        ]
    )
    labels = assignments["cluster"].to_numpy()
    sq_dists = squared_distances(
        vectors,
        np.array([vectors[~is_new & (labels == k)].mean(axis=0) for k in range(3)]),
    )
    assert assignments["unseen_classes"].tolist() == [
        len(set(cols) - known_categories) for cols in hot_columns
    ]
    assert assignments["distance"].to_numpy() == pytest.approx(
        np.sqrt(sq_dists[np.arange(len(labels)), labels])
    )
    assert (sq_dists.argmin(axis=1) == labels)[is_new].all()
    assert (assignments["distance"][~is_new] ** 2).sum() <= 1.02 * best_kmeans_cost(
        vectors[~is_new], 3
    )


def test_saved_model_handles_unseen_categories_and_out_of_range_values(spark, tmp_path):
    base_loan = {
        "line_no": 0,
        "loan_term": 12,
        "gender": "f",
        "start_date": "2014-01-01",
    }
    training_loans = [
        base_loan | {"cust_id": 1, "loan_amt": 100.0},
        base_loan | {"cust_id": 2, "loan_amt": 200.0},
    ]
    model, segments_df = SegmentModel.fit(
        make_dataframe(spark, "loan_details", training_loans)
    )
    model.save(f"{tmp_path}/model")
    outlier = {
        "cust_id": 3,
        "loan_amt": 500.0,
        "loan_term": 99,
        "interest_rate": 5.0,
        "gender": "m",
        "rural": 1,
    }
    new_loans_df = make_dataframe(spark, "loan_details", [base_loan | outlier])
    large_loan_cluster = dict(to_sorted_tuples(segments_df, "cust_id", "cluster"))[2]
    assigned_df = assign_customer_segments(
        f"{tmp_path}/model", new_loans_df, f"{tmp_path}/segments"
    )
    assert len(model.means) == 2 and to_sorted_tuples(assigned_df) == [
        (3, 2, large_loan_cluster, pytest.approx((3**2 + 3**2 + 1) ** 0.5))
    ]
    assert to_sorted_tuples(
        segment_by_tenure(new_loans_df, f"{tmp_path}/nobody-established")
    ) == [(3, True, 2, None, None)]

"""Test lossless round trips and write-failure handling for tables, logs, file formats and databases."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from ledgerloom.operators.per_key import aggregate_by_key
from ledgerloom.plans.backtest.price_files import read_price_lines
from ledgerloom.session import session_settings
from ledgerloom.sources.append_log import AppendLog
from ledgerloom.sources.folders import Folder
from ledgerloom.sources.formats import CSV, CSV_LINES, JSON_LINES, PARQUET
from ledgerloom.sources.records import with_record_numbers
from ledgerloom.sources.tables import read_table
from ledgerloom.sources.versioned_table import (
    VersionedTable,
    keep_latest,
    overwrite_table,
)
from ledgerloom.workspace import materialize, new_scratch_path, get_shared_folder
from tests.support import assert_same_rows, parse_utc_timestamp, to_sorted_tuples

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    " a ",
    '"',
    'a,"b"',
    "a\nb",
    "a\r\nb",
    "\\",
    "#x",
    "null",
    "住房😀",
    "\uffff",
    "long" * 20_000,
]


@pytest.mark.parametrize(
    "file_format", [PARQUET, CSV, JSON_LINES], ids=lambda file_format: file_format.name
)
def test_round_trip_preserves_values(spark, tmp_path, file_format):
    df = spark.createDataFrame(
        [
            (text, i, i / 7, parse_utc_timestamp("2021-03-01T10:00:00.000001"), text)
            for i, text in enumerate(EDGE_CASE_STRINGS)
        ],
        "first string, id int, x double, at timestamp, last string",
    )
    file_format.writer(df).save(f"{tmp_path}/rows")
    assert_same_rows(
        file_format.reader(spark, df.schema).load(f"{tmp_path}/rows"), df, tolerance=0
    )


def test_csv_reader_rejects_header_schema_mismatch(spark, tmp_path):
    (tmp_path / "rows.csv").write_text("B,A\n1,2\n")
    assert to_sorted_tuples(
        CSV.reader(spark, "b int, a int").load(str(tmp_path)), "a"
    ) == [(2,)]
    with pytest.raises((PySparkException, Py4JJavaError), match="header"):
        CSV.reader(spark, "a int, b int").load(str(tmp_path)).collect()


def test_large_price_file_is_split_into_multiple_partitions(spark, data, tmp_path):
    prices_df = read_table(spark, data, "price_fair").filter(
        "NOT contains(price_date, chr(10))"
    )
    CSV.writer(prices_df.coalesce(1)).save(f"{tmp_path}/prices")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "100k"}):
        loaded_df = read_price_lines(spark, f"{tmp_path}/prices")
        assert loaded_df.rdd.getNumPartitions() > 3
        assert_same_rows(loaded_df, prices_df, tolerance=0)


def test_records_are_numbered_in_read_order_across_splits_and_files(spark, tmp_path):
    files = {"b 100%+.csv": range(3001, 3004), "a.csv": range(1, 3001), "c.csv": ()}
    for name, values in files.items():
        (tmp_path / name).write_text("".join(f"{cell}\n" for cell in ("n", *values)))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "3k"}):
        scan = CSV_LINES.reader(spark, "n bigint").load(str(tmp_path))
        assert scan.rdd.getNumPartitions() > 3
        numbered_rows = to_sorted_tuples(with_record_numbers(scan))
    assert numbered_rows == sorted(
        (n, name, line_no, n)
        for name in files
        for line_no, n in enumerate(files[name], 1)
    )


def test_table_read_does_not_list_versions(spark, tmp_path, monkeypatch):
    for row_count in (1, 2):
        overwrite_table(spark.range(row_count), str(tmp_path))
    monkeypatch.delattr(Folder, "children")
    assert VersionedTable(spark, str(tmp_path)).read().count() == 2


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    # Skip the rebalance shuffle so the failure occurs after some files have been written.
    table = VersionedTable(spark, str(tmp_path), "part", rebalance=False)
    assert not table.exists()
    table.replace(spark.range(4).selectExpr("id", "id % 2 AS part"))
    snapshot_df = table.read()

    with pytest.raises((PySparkException, Py4JJavaError)):
        table.replace_partition(
            spark.range(9).selectExpr(
                "IF(id = 8, raise_error('bad'), id) AS id", "1L AS part"
            ),
            1,
        )
    assert_same_rows(table.read(), snapshot_df)

    table.replace(table.read().filter("id > 2"))
    assert to_sorted_tuples(table.read()) == [(3, 1)] and snapshot_df.count() == 4
    assert [Path(folder).name for folder in table.unused_folders()] == [
        "version=1",
        "version=2",
    ]


def test_replace_partition_rejects_mismatched_partition_column(spark, tmp_path):
    df = spark.range(2).selectExpr("id", "id AS a", "id AS b")
    overwrite_table(df, str(tmp_path), "a")
    with pytest.raises(ValueError, match="not partitioned by b"):
        VersionedTable(spark, str(tmp_path), "b").replace_partition(df, 1)


@pytest.mark.parametrize(
    ("merge", "expected"),
    [
        (keep_latest(["key"]), [(0, 4), (1, 3), (2, 4)]),
        (
            lambda df: aggregate_by_key(df, ["key"], n="sum(n)"),
            [(0, 6), (1, 4), (2, 10)],
        ),
    ],
    ids=["latest", "sum"],
)
def test_upserts_are_compacted_and_replayed_batches_are_skipped(
    spark, tmp_path, merge, expected
):
    table = VersionedTable(spark, str(tmp_path), merge=merge, fold_every=2)
    for batch_id in (0, 1, 1, 2, 3, 3, 4):
        table.upsert(
            spark.sql(
                f"SELECT explode(array({batch_id % 2}, 2)) AS key, {batch_id}L AS n"
            ),
            batch=str(batch_id),
        )
    assert to_sorted_tuples(table.read()) == expected
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2


def test_append_log_prunes_partitions_when_deduplicating(spark, tmp_path):
    log = AppendLog(spark, str(tmp_path), "id bigint, day string", ["id"], ["day"])
    df = spark.range(6).selectExpr("id", "concat('0', id div 2, ':00') AS day")
    log.append_new(df.filter("id < 5"))
    new_df = log.unseen(df.union(df).filter("id >= 4"))
    assert to_sorted_tuples(new_df) == [(5, "02:00")]
    assert len(new_df.inputFiles()) == 1


def test_append_does_not_commit_orphan_files_from_killed_writer(spark, tmp_path):
    spark.range(3).write.parquet(
        f"{tmp_path}/_temporary/0/task_202101010000_0001_m_000000"
    )
    log = AppendLog(spark, str(tmp_path), "id bigint", ["id"])
    log.append_new(spark.range(3))
    assert to_sorted_tuples(log.read()) == [(0,), (1,), (2,)]


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert new_scratch_path(spark, "x").startswith(f"{checkpoint_dir}/x-")
    df = materialize(spark.range(3))
    assert list(Path(checkpoint_dir).glob("*/rdd-*/part-*")) and df.count() == 3


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))

"""Helpers for building small inputs and comparing results."""

import math
import os
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerloom.sources.append_log import AppendLog
from ledgerloom.sources.folders import Folder
from ledgerloom.sources.schemas import SCHEMAS
from ledgerloom.sql_definitions import load_sql_definition


def get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def parse_utc_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema, filling missing columns with nulls."""
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def make_dataframe(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``data_dir`` as Parquet and return its path. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def to_records(rows: DataFrame | pa.Table | list[dict]) -> list[dict]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    return rows.to_pylist() if isinstance(rows, pa.Table) else rows


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``df`` as a sorted list of tuples, selecting only ``columns`` if given."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        (tuple(record.values()) for record in to_records(selected_df)), key=_sort_key
    )


def run_reference_query(query_name: str, data_dir: str) -> pa.Table:
    """Run the SQL definition ``query_name`` in DuckDB against the tables in ``data_dir``."""
    return run_sql(load_sql_definition(query_name), data_dir)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    connection = duckdb.connect()
    try:
        for table_name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table_name} AS SELECT * FROM '{data_dir}/{table_name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()
    finally:
        connection.close()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffle_records(df: DataFrame) -> list[int]:
    """Execute ``df`` and return the number of records written by each shuffle in its plan."""

    def iter_shuffle_counts(node) -> Iterator[int]:
        if node.nodeName() == "Exchange":
            yield node.metrics().apply("shuffleRecordsWritten").value()
        if node.nodeName().endswith("QueryStage"):
            yield from iter_shuffle_counts(node.plan())
        for child_index in range(node.children().size()):
            yield from iter_shuffle_counts(node.children().apply(child_index))

    df.collect()
    return list(
        iter_shuffle_counts(df._jdf.queryExecution().executedPlan().executedPlan())
    )


def largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of the final stage of ``df``."""
    partition_sizes = [
        size
        for _, size in to_sorted_tuples(
            df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
    ]
    return max(partition_sizes) / sum(partition_sizes)


class JobInterrupted(Exception):
    """Raised by :func:`stop_at_write` to simulate a job failure."""


@contextmanager
def stop_at_write(completed_writes: int) -> Iterator[None]:
    """Allow ``completed_writes`` table commits and log appends, then fail the job before the next one takes effect."""
    write_counter = count()

    def inject_failure(write_fn):
        def wrapper(*args):
            if next(write_counter) >= completed_writes:
                raise JobInterrupted("stopped for the test")
            return write_fn(*args)

        return wrapper

    with (
        patch.object(Folder, "publish_text", inject_failure(Folder.publish_text)),
        patch.object(AppendLog, "append", inject_failure(AppendLog.append)),
    ):
        yield


def assert_same_rows(actual, expected, tolerance: float = 1e-8) -> None:
    """Assert that columns and rows match, ignoring row order and comparing doubles within ``tolerance``."""
    actual, expected = to_records(actual), to_records(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    sorted_results = (
        sorted(rows, key=lambda row: _sort_key(row.values()))
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_results):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)} instead of {list(expected_row)}"
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _is_close(actual_row[name], expected_row[name], tolerance)
        }
        assert not mismatches, f"{mismatches} in {actual_row}"


def _sort_key(values) -> list:
    """Build a sort key that compares doubles last, so rounding cannot reorder rows that differ in another column."""
    keys = [
        (isinstance(value, float | None), value is None, 0 if value is None else value)
        for value in values
    ]
    exact_keys = [
        (position, _to_comparable(key[2]))
        for position, key in enumerate(keys)
        if not key[0]
    ]
    return [exact_keys, [key[1:] for key in keys if key[0]]]


def _to_comparable(value):
    return repr(value) if isinstance(value, list | dict) else value


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    return type(actual) is type(expected) and actual == expected

"""CSV audit logs that record the volume of data ingested by each load."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.syntax import sql_literal
from ledgerloom.sources.append_log import AppendLog
from ledgerloom.sources.formats import CSV

SUCCESS_STATE = "update succeeded"
AUDIT_SCHEMA = "load_date date, row_count bigint, size bigint, state string"


def with_audit_columns(counts_df: DataFrame, num_columns: int) -> DataFrame:
    """Add ``size`` (the cell count, ``row_count * num_columns``) and the success ``state``."""
    return counts_df.selectExpr(
        "*",
        f"row_count * {num_columns} AS size",
        f"{sql_literal(SUCCESS_STATE)} AS state",
    )


def get_daily_audit_log(spark: SparkSession, path: str) -> AppendLog:
    """Return the CSV audit log with one record per day, keyed by ``load_date``."""
    return AppendLog(spark, path, AUDIT_SCHEMA, ["load_date"], file_format=CSV)


def get_commit_audit_log(spark: SparkSession, path: str) -> AppendLog:
    """Return the CSV audit log with one record per commit, keyed by ``batch``."""
    return AppendLog(
        spark, path, f"batch string, {AUDIT_SCHEMA}", ["batch"], file_format=CSV
    )

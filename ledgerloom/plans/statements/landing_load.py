"""Batch ingestion of indicator replies from a landing folder, with an audit log of every run.

A run reads the files that have landed since the previous run, and the stored partitions for their report dates. Each
write is idempotent, keyed by the run number, so a run that fails at any point is completed by the next invocation.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.syntax import names
from ledgerloom.operators.per_key import aggregate_by_key
from ledgerloom.plans.statements.daily_load import get_calls_table, get_quarterly_table
from ledgerloom.plans.statements.replies import (
    CALL_KEY,
    FETCH_ORDER,
    IS_VALID,
    extract_call_values,
    pivot_call_values,
)
from ledgerloom.plans.statements.vendor_fields import INDICATOR_COLUMNS, QUARTER_KEY
from ledgerloom.sources.append_log import AppendLog
from ledgerloom.sources.formats import CSV
from ledgerloom.sources.landing_folder import LandingFolder
from ledgerloom.sources.versioned_table import VersionedTable
from ledgerloom.workspace import materialize

RUN_AUDIT_SCHEMA = """
    run_no int, report_date date, replies bigint, rejected bigint, inserted bigint, restated bigint, stored bigint,
    waiting bigint, size bigint"""

_INDICATOR_STRUCT_SQL = f"struct({names(INDICATOR_COLUMNS)})"


def ingest_landing_folder(
    spark: SparkSession,
    landing_path: str,
    target_path: str,
    archive_path: str | None = None,
) -> DataFrame:
    """Ingest one batch of landed files, and return the audit log of all runs so far.

    ``target_path`` holds the ``quarterly`` table and, in ``calls``, the latest valid reply to every call, so that the
    calls of a quarter may land in different runs. Once the run is committed and audited, its files are moved from the
    landing folder to ``archive_path``, by default a folder in ``target_path``. Both must be on the same file system.
    """
    calls_table = get_calls_table(spark, f"{target_path}/calls")
    quarterly_table = get_quarterly_table(spark, f"{target_path}/quarterly")
    with LandingFolder(
        spark,
        landing_path,
        f"{target_path}/runs",
        archive_path or f"{target_path}/archive",
    ).next_delivery() as batch:
        replies = batch.read("indicator_vectors")
        run_no = batch.run_no
        flagged_replies = replies.selectExpr(
            "report_date", "fetch_id", f"({IS_VALID}) IS NOT TRUE AS is_rejected"
        ).distinct()
        reply_counts = materialize(
            aggregate_by_key(
                flagged_replies,
                ["report_date"],
                replies="count(*)",
                rejected="count_if(is_rejected)",
            )
        )
        report_dates = {row.report_date for row in reply_counts.collect()}

        calls_table.upsert(calls_table.merge(extract_call_values(replies)), str(run_no))
        updates = pivot_call_values(
            calls_table.read(report_dates).join(
                replies.select(QUARTER_KEY).distinct(), QUARTER_KEY, "left_semi"
            )
        )
        quarterly_table.upsert(
            _find_changed_rows(
                updates,
                (
                    quarterly_table.read(report_dates)
                    if quarterly_table.exists()
                    else updates.limit(0)
                ),
                run_no,
            ),
            str(run_no),
        )
        get_run_audit_log(spark, target_path).append_new(
            _build_audit_records(
                reply_counts, calls_table, quarterly_table, report_dates, run_no
            )
        )
    return get_run_audit_log(spark, target_path).read()


def get_run_audit_log(spark: SparkSession, target_path: str) -> AppendLog:
    """Return the CSV audit log, which has one record per run and report date with a reply in that run.

    Each record counts the distinct ``replies`` and the ``rejected`` ones; the date's ``stored`` rows after the run, and
    those that the run ``inserted`` or ``restated`` (changed any value of); the codes still ``waiting`` for another
    call; and the ``size`` of the change in cells.
    """
    return AppendLog(
        spark,
        f"{target_path}/audit",
        RUN_AUDIT_SCHEMA,
        ["run_no", "report_date"],
        file_format=CSV,
    )


def read_quarterly_table(spark: SparkSession, target_path: str) -> DataFrame:
    """Read the quarterly table maintained by :func:`ingest_landing_folder`."""
    return (
        get_quarterly_table(spark, f"{target_path}/quarterly")
        .read()
        .drop("run_no", "is_restated")
    )


def _find_changed_rows(
    updates: DataFrame, existing: DataFrame, run_no: int
) -> DataFrame:
    """Return new or changed rows, tagged with ``run_no`` and ``is_restated`` so the audit can be derived from the table."""
    return (
        updates.join(
            existing.selectExpr(*QUARTER_KEY, f"{_INDICATOR_STRUCT_SQL} AS was"),
            QUARTER_KEY,
            "left",
        )
        .filter(f"NOT was <=> {_INDICATOR_STRUCT_SQL}")
        .selectExpr(
            "* EXCEPT (was)", f"{run_no} AS run_no", "was IS NOT NULL AS is_restated"
        )
    )


def _build_audit_records(
    reply_counts: DataFrame,
    calls_table: VersionedTable,
    quarterly_table: VersionedTable,
    report_dates: set[date],
    run_no: int,
) -> DataFrame:
    row_counts = aggregate_by_key(
        quarterly_table.read(report_dates, [*QUARTER_KEY, "run_no", "is_restated"]),
        ["report_date"],
        inserted=f"count_if(run_no = {run_no} AND NOT is_restated)",
        restated=f"count_if(run_no = {run_no} AND is_restated)",
        stored="count(*)",
    )
    code_counts = aggregate_by_key(
        calls_table.read(report_dates, CALL_KEY + FETCH_ORDER),
        ["report_date"],
        codes="count(DISTINCT code)",
    )
    size_sql = (
        f"(inserted + restated) * {len(QUARTER_KEY) + len(INDICATOR_COLUMNS)} AS size"
    )
    metrics = (
        reply_counts.join(row_counts, "report_date", "left")
        .join(code_counts, "report_date", "left")
        .fillna(0)
    )
    return metrics.selectExpr(
        "*", f"{run_no} AS run_no", "codes - stored AS waiting", size_sql
    )

"""Streaming ingestion of the indicator vendor's replies from a landing folder."""

from pyspark.sql import DataFrame

from ledgerloom.functions.syntax import sql_literal
from ledgerloom.operators.per_key import latest_per_key
from ledgerloom.plans.statements.audit import with_audit_columns, get_commit_audit_log
from ledgerloom.plans.statements.daily_load import get_calls_table, get_quarterly_table
from ledgerloom.plans.statements.replies import (
    CALL_KEY,
    FETCH_ORDER,
    extract_call_values,
    pivot_call_values,
)
from ledgerloom.plans.statements.vendor_fields import QUARTER_KEY
from ledgerloom.session import session_settings
from ledgerloom.sources.append_log import AppendLog
from ledgerloom.sources.folders import Folder
from ledgerloom.streaming.runner import StreamRun, foreach_batch_sink
from ledgerloom.workspace import materialize


def get_batch_audit_log(run: StreamRun) -> AppendLog:
    return get_commit_audit_log(run.spark, f"{run.output}/audit")


def load_landed_replies(run: StreamRun, archive: str | None = None) -> DataFrame:
    """Upsert replies into the wide ``quarterly`` table, writing one ``audit`` record per micro-batch.

    ``calls`` stores the latest reply to each call, so a quarter's three calls may arrive at any time and a
    restatement rewrites only its own row. If ``archive`` is set, source files are moved there after their batch
    commits: by Spark when the next batch starts, and by this function for the last batch. Only enable archiving
    on a landing folder owned by this job.
    """
    calls_table = get_calls_table(run.spark, f"{run.output}/calls")
    quarterly_table = get_quarterly_table(run.spark, f"{run.output}/quarterly")

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        combined_df = incoming_df = materialize(
            latest_per_key(batch_df, CALL_KEY, FETCH_ORDER)
        )
        if calls_table.exists():
            quarters = {
                row.report_date
                for row in incoming_df.select("report_date").distinct().collect()
            }
            combined_df = incoming_df.unionByName(
                calls_table.read(quarters).join(incoming_df, QUARTER_KEY, "left_semi")
            )
        pivoted_df = materialize(pivot_call_values(combined_df))
        calls_table.upsert(incoming_df, batch_name)
        quarterly_table.upsert(pivoted_df, batch_name)
        audit_df = pivoted_df.selectExpr(
            f"{sql_literal(batch_name)} AS batch",
            "current_date() AS load_date",
            "count(*) AS row_count",
        )
        get_batch_audit_log(run).append_new(
            with_audit_columns(audit_df, len(pivoted_df.columns))
        )

    archive_options = (
        {"cleanSource": "archive", "sourceArchiveDir": archive} if archive else {}
    )
    with session_settings(
        run.spark, {"spark.sql.streaming.fileSource.cleaner.numThreads": "0"}
    ):
        run.process(
            quarterly=foreach_batch_sink(
                extract_call_values(run.read("indicator_vectors", **archive_options)),
                process_batch,
            )
        )
    if archive:
        archive_folder = Folder(run.spark, archive)
        for uri in run.last_committed_files("quarterly"):
            archive_folder.take_in(uri)
    return quarterly_table.read()

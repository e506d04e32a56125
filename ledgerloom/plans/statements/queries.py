"""Statement jobs and reports that run on the tables in a data folder."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.plans.statements import (
    daily_load,
    documents,
    due_dates,
    quota,
    replies,
    valuation,
)
from ledgerloom.plans.statements.audit import get_daily_audit_log, with_audit_columns
from ledgerloom.plans.statements.due_dates import INDICATOR_FEED, STATEMENT_FEED
from ledgerloom.plans.statements.vendor_fields import INDICATOR_COLUMNS, QUARTER_KEY
from ledgerloom.plans.statements.watched_load import (
    WATCHED_LOAD_TABLES,
    load_watched_codes,
)
from ledgerloom.sources.code_export import BucketedCsvExport
from ledgerloom.sources.statement_files import read_statement_files
from ledgerloom.sources.tables import read_table, repartition_across_cores
from ledgerloom.sources.versioned_table import overwrite_table
from ledgerloom.workspace import materialize, new_scratch_path

# Defaults for the queries' optional arguments.
DEFAULT_RUN_DATE = date(2014, 9, 2)
INITIAL_LOAD_CUTOFF = datetime(2014, 5, 1, tzinfo=UTC)
RELOADED_QUARTER = date(2014, 3, 31)
HEADLINE_COLUMNS = ("bps", "total_assets", "eps_ttm", "roe_ttm", "cfo_ttm")


def _read_calendar_tables(spark: SparkSession, folder: str) -> list[DataFrame]:
    return [read_table(spark, folder, name) for name in daily_load.CALENDAR_TABLES]


def _read_replies(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "indicator_vectors")


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_across_cores(read_table(spark, folder, "statement_docs"))


def quarterly_indicator_load(
    spark: SparkSession, folder: str, today: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Run the daily indicator load into new scratch folders and return the resulting quarterly table."""
    target_folders = daily_load.LoadFolders.under(
        new_scratch_path(spark, "indicator-load")
    )
    return daily_load.load_indicators(
        *_read_calendar_tables(spark, folder),
        _read_replies(spark, folder),
        today,
        target_folders
    )


def quarterly_statement_load(
    spark: SparkSession, folder: str, today: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Run the daily statement load into new scratch folders and return the resulting quarterly table."""
    target_folders = daily_load.LoadFolders.under(
        new_scratch_path(spark, "statement-load")
    )
    return daily_load.load_statements(
        *_read_calendar_tables(spark, folder),
        _read_documents(spark, folder),
        today,
        target_folders
    )


def watch_list_quarterly_load(
    spark: SparkSession, folder: str, today: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Run both loads for the watched codes, and report which due statements are loaded or pending per watch list."""
    inputs = (read_table(spark, folder, name) for name in WATCHED_LOAD_TABLES)
    return load_watched_codes(*inputs, today, new_scratch_path(spark, "watched-load"))


def disclosure_due_list(
    spark: SparkSession, folder: str, today: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Write both feeds' entries that became due since the high-water mark to the CSV due list, and return them."""
    due_list_log = due_dates.get_due_list_log(
        spark, new_scratch_path(spark, "due-list")
    )
    due_list_log.append_new(
        due_dates.find_due_entries(*_read_calendar_tables(spark, folder), today)
    )
    return due_list_log.read()


def catch_up_workload(
    spark: SparkSession, folder: str, today: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Count the fetches due per missed day and open report period, including days with none."""
    calendar, stock, bars = _read_calendar_tables(spark, folder)
    return due_dates.compute_daily_workload(
        due_dates.find_due_entries(calendar, stock, bars, today), bars, today
    )


def backlog_daily_quota(
    spark: SparkSession, folder: str, today: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the scheduled date and slot of each due indicator fetch under the daily quota."""
    return quota.build_fetch_schedule(
        due_dates.find_due_entries(
            *_read_calendar_tables(spark, folder), today, [INDICATOR_FEED]
        )
    )


def backlog_retry_catch_up(
    spark: SparkSession, folder: str, today: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the attempt count and load date of each due indicator fetch, assuming daily retries consume quota."""
    due_entries = due_dates.find_due_entries(
        *_read_calendar_tables(spark, folder), today, [INDICATOR_FEED]
    )
    return quota.simulate_retries(
        due_entries, replies.completed_quarters(_read_replies(spark, folder)), today
    )


def backlog_remaining(
    spark: SparkSession, folder: str, today: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Store both feeds' backlogs, remove the loadable entries, and report how long the rest have been pending."""
    backlog = daily_load.Backlog(spark, new_scratch_path(spark, "backlog"))
    backlog.add(
        due_dates.find_due_entries(*_read_calendar_tables(spark, folder), today)
    )
    indicator_quarters = replies.completed_quarters(_read_replies(spark, folder))
    statement_quarters = documents.pivot_statement_items(
        documents.get_latest_documents(_read_documents(spark, folder)), columns=()
    )
    backlog.remove(
        indicator_quarters.select(
            F.lit(INDICATOR_FEED).alias("feed"), *QUARTER_KEY
        ).union(statement_quarters.select(F.lit(STATEMENT_FEED), *QUARTER_KEY))
    )
    return backlog.read().withColumn(
        "days_waiting", F.datediff(F.lit(today), "first_due_date")
    )


def indicator_reply_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rejected replies, with the rejection reason and whether a later retry succeeded."""
    return replies.find_rejected_replies(_read_replies(spark, folder))


def load_audit_trail(spark: SparkSession, folder: str) -> DataFrame:
    """Write the volume of data that became loadable on each day to the CSV audit log, and return the log."""
    completed_quarters = replies.completed_quarters(_read_replies(spark, folder))
    daily_counts = completed_quarters.groupBy(
        F.col("completed_on").alias("load_date")
    ).agg(F.count("*").alias("row_count"))
    audit_log = get_daily_audit_log(spark, new_scratch_path(spark, "audit"))
    audit_log.append_new(
        with_audit_columns(daily_counts, len(QUARTER_KEY) + len(INDICATOR_COLUMNS))
    )
    return audit_log.read()


def quote_high_water_marks(
    spark: SparkSession, folder: str, today: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the quote table's high-water mark, the days left to catch up, and the lag of each listed code."""
    return due_dates.compute_quote_lag(
        read_table(spark, folder, "stock"),
        read_table(spark, folder, "daily_bars"),
        today,
    )


def watch_list_fetch_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Return the watched, listed codes with the statement vendor's symbols, so downloads can be restricted to them."""
    return due_dates.get_watched_symbols(
        read_table(spark, folder, "watch_lists"), read_table(spark, folder, "stock")
    )


def statement_folder_scan(
    spark: SparkSession, folder: str, files: str | None = None
) -> DataFrame:
    """Report whether each landed statement, read from the table or a folder of JSON ``files``, can be loaded."""
    return documents.scan_documents(
        read_statement_files(spark, files) if files else _read_documents(spark, folder)
    )


def statement_item_values(spark: SparkSession, folder: str) -> DataFrame:
    """Export each code's latest valid document to CSV, one value per row, and return the exported rows."""
    export = BucketedCsvExport(spark, new_scratch_path(spark, "item-values"))
    export.replace(
        documents.explode_item_values(
            documents.get_latest_documents(_read_documents(spark, folder))
        )
    )
    return export.read()


def statement_history_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the statement table from every quarter of every valid document, and return the table."""
    quarterly_rows = documents.pivot_statement_items(
        documents.parse_valid_documents(_read_documents(spark, folder))
    )
    return overwrite_table(
        quarterly_rows, new_scratch_path(spark, "statement-history"), "report_date"
    )


def statement_missing_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return the required items missing from each valid document."""
    return documents.find_missing_items(
        documents.parse_valid_documents(_read_documents(spark, folder))
    )


def statement_value_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Count the numeric, placeholder, missing and rejected values per item in the latest valid documents."""
    return documents.summarize_value_quality(
        documents.explode_item_values(
            documents.get_latest_documents(_read_documents(spark, folder))
        )
    )


def fundamentals_combined(spark: SparkSession, folder: str) -> DataFrame:
    """Join both vendors' valuation metrics by code and quarter."""
    return valuation.build_valuation_inputs(
        _read_replies(spark, folder), _read_documents(spark, folder)
    )


def point_in_time_book_value(spark: SparkSession, folder: str) -> DataFrame:
    """Return every daily bar with the book value known before that day, to avoid look-ahead bias in backtests."""
    return valuation.join_point_in_time_book_value(
        read_table(spark, folder, "daily_bars"), _read_replies(spark, folder)
    )

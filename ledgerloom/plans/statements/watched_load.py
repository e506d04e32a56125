"""Daily indicator and statement loads restricted to watched codes, with a load status report per watch list."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.securities import code_from_file_name
from ledgerloom.functions.syntax import sql_literal
from ledgerloom.operators.per_key import aggregate_by_key
from ledgerloom.plans.statements.daily_load import (
    CALENDAR_TABLES,
    LoadFolders,
    load_indicators,
    load_statements,
)
from ledgerloom.plans.statements.due_dates import (
    INDICATOR_FEED,
    STATEMENT_FEED,
    find_due_entries,
)
from ledgerloom.plans.statements.vendor_fields import QUARTER_KEY
from ledgerloom.sources.landing_folder import FileBatch, LandingFolder
from ledgerloom.sources.versioned_table import VersionedTable
from ledgerloom.workspace import materialize

# The input tables, in the load function's argument order.
WATCHED_LOAD_TABLES = (
    "watch_lists",
    *CALENDAR_TABLES,
    "indicator_vectors",
    "statement_docs",
)

_REPORTED_INDICATORS = ("bps", "roe_ttm", "cfo_ttm")
_REPORTED_ITEMS = ("z_score", "peter_lynch_value")


def load_watched_codes(
    watch_lists: DataFrame,
    calendar: DataFrame,
    stock: DataFrame,
    bars: DataFrame,
    responses: DataFrame,
    documents: DataFrame,
    today: date,
    root: str,
) -> DataFrame:
    """Load each feed into its own folder under ``root``. Only watched codes are queued, stored or audited.

    Returns each feed's status (``not_due``, ``loaded`` or ``waiting``) and key metrics per watch list and due quarter.
    """
    watched_codes = watch_lists.select("code").distinct()
    calendar_inputs = (calendar, stock.join(watched_codes, "code", "left_semi"), bars)
    responses = _filter_by_codes(responses, watched_codes)
    documents = _filter_by_codes(documents, watched_codes)
    indicators = load_indicators(
        *calendar_inputs,
        responses,
        today,
        LoadFolders.under(f"{root}/{INDICATOR_FEED}"),
    )
    statements = load_statements(
        *calendar_inputs,
        documents,
        today,
        LoadFolders.under(f"{root}/{STATEMENT_FEED}"),
    )

    def status_sql(feed: str) -> str:
        return f"IF(array_contains(feeds, {sql_literal(feed)}), IF(has_{feed}, 'loaded', 'waiting'), 'not_due')"

    return (
        aggregate_by_key(
            find_due_entries(*calendar_inputs, today),
            QUARTER_KEY,
            feeds="collect_set(feed)",
        )
        .join(
            indicators.selectExpr("*", f"true AS has_{INDICATOR_FEED}"),
            QUARTER_KEY,
            "left",
        )
        .join(
            statements.selectExpr("*", f"true AS has_{STATEMENT_FEED}"),
            QUARTER_KEY,
            "left",
        )
        .join(watch_lists.distinct(), "code")
        .selectExpr(
            "list_id",
            *QUARTER_KEY,
            f"{status_sql(INDICATOR_FEED)} AS indicator_status",
            f"{status_sql(STATEMENT_FEED)} AS statement_status",
            *_REPORTED_INDICATORS,
            *_REPORTED_ITEMS,
        )
    )


def load_watched_files(
    watch_lists: DataFrame,
    calendar: DataFrame,
    stock: DataFrame,
    bars: DataFrame,
    response_folder: str,
    document_folder: str,
    today: date,
    root: str,
) -> DataFrame:
    """Run :func:`load_watched_codes` on the Parquet files that have landed in the two folders since the last run.

    Earlier runs skipped fetches for unwatched codes, so newly watched codes are backfilled from previously processed
    files. The ``followed`` table tracks the codes that have not missed a batch. It is written after both loads and
    before their batches are committed, so the next run recovers from an interrupted one.
    """
    spark = watch_lists.sparkSession
    watch_lists = materialize(watch_lists)
    tracked = VersionedTable(spark, f"{root}/followed")
    watched_codes = watch_lists.select("code").filter("code IS NOT NULL").distinct()
    new_codes = (
        watched_codes.join(tracked.read(), "code", "left_anti")
        if tracked.exists()
        else watched_codes
    )
    needs_backfill = not new_codes.isEmpty()

    def read_with_backfill(
        landing: LandingFolder, batch: FileBatch, table: str
    ) -> DataFrame:
        if not needs_backfill:
            return batch.read(table)
        return batch.read(table).unionByName(
            _filter_by_codes(landing.taken_before(batch).read(table), new_codes)
        )

    responses = LandingFolder(spark, response_folder, f"{root}/{INDICATOR_FEED}/runs")
    documents = LandingFolder(spark, document_folder, f"{root}/{STATEMENT_FEED}/runs")
    with responses.next_delivery() as response_batch, documents.next_delivery() as document_batch:
        feed_inputs = read_with_backfill(
            responses, response_batch, "indicator_vectors"
        ), read_with_backfill(documents, document_batch, "statement_docs")
        report = load_watched_codes(
            watch_lists, calendar, stock, bars, *feed_inputs, today, root
        )
        tracked.replace(watched_codes)
    return report


def _filter_by_codes(fetches: DataFrame, codes: DataFrame) -> DataFrame:
    """Filter fetches to ``codes``, using the ``code`` column for responses and the file name for downloads."""
    code_expr = (
        "code" if "code" in fetches.columns else code_from_file_name("file_name")
    )
    return fetches.join(
        codes.selectExpr("code AS wanted"), F.expr(f"wanted = {code_expr}"), "left_semi"
    )

"""Daily incremental loads: add due quarters to the backlog, upsert them into the quarterly table, and audit the commit.

A run needs only the fetches that have landed since the previous run. The latest fetch for each call or code is
persisted, so it may arrive before or after its quarter becomes due. Reads of stored data are pruned to the partitions
affected by the incoming fetches and newly due quarters. Stored rows record their source fetches in ``fetch_stamp`` and
are reloaded when a newer fetch lands, so late-arriving corrections are always applied.

Each step is idempotent and commits independently, and an entry is removed from the backlog only after its row is in
the table. A run that fails at any point can therefore be recovered by rerunning it on the same fetches.
"""

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.per_key import aggregate_by_key
from ledgerloom.plans.statements.audit import with_audit_columns, get_commit_audit_log
from ledgerloom.plans.statements.documents import (
    get_latest_required_items,
    pivot_statement_items,
)
from ledgerloom.plans.statements.due_dates import (
    INDICATOR_FEED,
    STATEMENT_FEED,
    find_due_entries,
)
from ledgerloom.plans.statements.replies import (
    CALL_KEY,
    FETCH_ORDER,
    extract_call_values,
    pivot_call_values,
)
from ledgerloom.plans.statements.vendor_fields import QUARTER_KEY
from ledgerloom.sources.settings import get_bucket_count
from ledgerloom.sources.tables import create_report_df
from ledgerloom.sources.versioned_table import VersionedTable, keep_latest
from ledgerloom.workspace import materialize

# The tables that determine which quarters are due, in the argument order of the load functions.
CALENDAR_TABLES = ("disclosure_calendar", "stock", "daily_bars")

_BACKLOG_KEY = ["feed", *QUARTER_KEY, "period"]
_FETCH_STAMP_KEY = [*QUARTER_KEY, "fetch_stamp"]

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class LoadFolders:
    """Storage paths for one feed's backlog, quarterly table, audit log and latest fetches."""

    backlog: str
    table: str
    audit: str
    fetches: str

    @classmethod
    def under(cls, root: str) -> "LoadFolders":
        return cls(
            f"{root}/backlog", f"{root}/table", f"{root}/audit", f"{root}/fetches"
        )


class Backlog:
    """Due quarters that are not loaded yet, each with its first due date, partitioned by report period."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(spark, path, "period", merge=self._one_per_quarter)

    @staticmethod
    def _one_per_quarter(entries: DataFrame) -> DataFrame:
        return aggregate_by_key(
            entries,
            _BACKLOG_KEY,
            first_due_date="min(first_due_date)",
            is_new="bool_or(is_new)",
        )

    def read(self) -> DataFrame:
        return self._table.read().drop("is_new")

    def new_entries(self) -> DataFrame:
        """Return the entries added since the last :meth:`remove`."""
        return self._table.read().filter("is_new").drop("is_new")

    def add(self, due_entries: DataFrame) -> None:
        self._table.upsert(
            self._one_per_quarter(
                due_entries.selectExpr(
                    "*", "due_date AS first_due_date", "true AS is_new"
                )
            )
        )

    def remove(self, loaded_keys: DataFrame) -> None:
        """Remove the entries that match ``loaded_keys``, using all of its columns as the join key."""
        pending = self.read()
        remaining = pending.join(loaded_keys, loaded_keys.columns, "left_anti")
        self._table.replace(remaining.selectExpr(*pending.columns, "false AS is_new"))


@dataclass(frozen=True)
class _FeedFetches:
    """The latest fetches of one feed. Fetches sharing a ``subject`` key combine into quarterly rows with a fetch stamp."""

    table: VersionedTable
    subject: list[str]
    # SQL expression that derives the table's partition value from the ``subject`` columns.
    partition: str
    rows_of: Transform

    def take_in(
        self, incoming: DataFrame, newly_due: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return the incoming fetches not yet stored, and the quarterly rows for every incoming or newly due key."""
        partition_column = {self.table.partition_by: F.expr(self.partition)}
        incoming = materialize(incoming.withColumns(partition_column))
        if not self.table.exists():
            return incoming, self.rows_of(incoming)
        affected_keys = materialize(
            incoming.select(self.subject)
            .union(newly_due.select(self.subject))
            .distinct()
        )
        existing = self.table.read(
            _collect_partition_values(affected_keys, self.partition)
        ).join(affected_keys, self.subject, "left_semi")
        new_fetches = incoming.join(
            existing, [*self.subject, "fetch_id"], "left_anti"
        ).select(incoming.columns)
        return new_fetches, self.rows_of(
            materialize(self.table.merge(incoming.unionByName(existing)))
        )


def get_calls_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table of the latest ``extract_call_values`` row per indicator call, partitioned by report date."""
    return VersionedTable(
        spark, path, "report_date", keep_latest(CALL_KEY, FETCH_ORDER)
    )


def get_quarterly_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return a table that keeps the latest row per code and quarter, partitioned by report date."""
    return VersionedTable(spark, path, "report_date", merge=keep_latest(QUARTER_KEY))


def load_indicators(
    calendar: DataFrame,
    stock: DataFrame,
    bars: DataFrame,
    replies: DataFrame,
    today: date,
    folders: LoadFolders,
) -> DataFrame:
    """Load every due quarter whose three indicator calls have landed, and return the stored table.

    ``replies`` only needs to contain records that no successful run has processed; duplicates are safe.
    """
    calls_table = get_calls_table(replies.sparkSession, folders.fetches)
    fetches = _FeedFetches(
        calls_table,
        QUARTER_KEY,
        "report_date",
        lambda df: pivot_call_values(df, stamped=True),
    )
    due_entries = find_due_entries(calendar, stock, bars, today, [INDICATOR_FEED])
    return _load(
        due_entries,
        calls_table.merge(extract_call_values(replies)),
        fetches,
        today,
        folders,
    )


def load_statements(
    calendar: DataFrame,
    stock: DataFrame,
    bars: DataFrame,
    documents: DataFrame,
    today: date,
    folders: LoadFolders,
) -> DataFrame:
    """Load every due quarter covered by its code's latest valid document, and return the stored table.

    ``documents`` only needs to contain records that no successful run has processed; duplicates are safe.
    """

    def pivot_with_fetch_stamp(latest_documents: DataFrame) -> DataFrame:
        fetch_stamp_sql = "struct(fetched_at, fetch_id) AS fetch_stamp"
        return pivot_statement_items(latest_documents, source=FETCH_ORDER).selectExpr(
            "* EXCEPT (fetched_at, fetch_id)", fetch_stamp_sql
        )

    spark = documents.sparkSession
    documents_table = VersionedTable(
        spark, folders.fetches, "bucket", keep_latest(["code"], FETCH_ORDER)
    )
    fetches = _FeedFetches(
        documents_table,
        ["code"],
        f"pmod(hash(code), {get_bucket_count(spark, folders.fetches)})",
        pivot_with_fetch_stamp,
    )
    due_entries = find_due_entries(calendar, stock, bars, today, [STATEMENT_FEED])
    return _load(
        due_entries, get_latest_required_items(documents), fetches, today, folders
    )


def _load(
    due_entries: DataFrame,
    incoming: DataFrame,
    fetches: _FeedFetches,
    today: date,
    folders: LoadFolders,
) -> DataFrame:
    spark = due_entries.sparkSession
    backlog = Backlog(spark, folders.backlog)
    table = get_quarterly_table(spark, folders.table)

    backlog.add(due_entries)
    new_fetches, updates = fetches.take_in(incoming, backlog.new_entries())
    eligible_keys = backlog.read().select(QUARTER_KEY)
    report_dates = None
    if table.exists():
        _audit_last_commit(table, folders.audit)
        report_dates = _collect_partition_values(
            updates.select(QUARTER_KEY).union(
                backlog.new_entries().select(QUARTER_KEY)
            ),
            "report_date",
        )
        existing = table.read(report_dates, _FETCH_STAMP_KEY)
        eligible_keys = eligible_keys.union(existing.select(QUARTER_KEY))
        updates = updates.join(existing, _FETCH_STAMP_KEY, "left_anti").select(
            updates.columns
        )
    table.upsert(
        updates.join(eligible_keys, QUARTER_KEY, "left_semi"),
        lambda row_count: _build_commit_name(table, today, row_count),
    )
    _audit_last_commit(table, folders.audit)
    backlog.remove(table.read(report_dates, _FETCH_STAMP_KEY).select(QUARTER_KEY))
    fetches.table.upsert(new_fetches)
    return table.read().drop("fetch_stamp")


def _collect_partition_values(df: DataFrame, partition_sql: str) -> set:
    """Collect the distinct partition values (report dates or buckets) of ``df``."""
    return {row[0] for row in df.selectExpr(partition_sql).distinct().collect()}


def _build_commit_name(table: VersionedTable, today: date, row_count: int) -> str:
    """Build a commit name. Same-day reruns that write no rows reuse the last name, so add no commit or audit record."""
    last_commit_name = table.last_batch() or ""
    return (
        last_commit_name
        if not row_count and last_commit_name.startswith(str(today))
        else f"{today}/{row_count}/{uuid.uuid4().hex}"
    )


def _audit_last_commit(table: VersionedTable, audit_path: str) -> None:
    """Audit the last commit. Its name encodes the load date and row count, so the next run can audit a failed run's write."""
    commit_name = table.last_batch()
    load_date, row_count, _ = commit_name.split("/")
    audit_rows = [(commit_name, date.fromisoformat(load_date), int(row_count))]
    commit_stats = create_report_df(
        table.spark, audit_rows, "batch string, load_date date, row_count bigint"
    )
    get_commit_audit_log(table.spark, audit_path).append_new(
        with_audit_columns(commit_stats, len(table.schema()) - 1)
    )

"""Determine which statements must be fetched for each code, and their due dates."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.dates import (
    disclosable_report_dates,
    parse_iso_date,
    report_period,
)
from ledgerloom.functions.securities import vendor_symbol
from ledgerloom.functions.syntax import sql_literal, sql_literal_list, map_lookup
from ledgerloom.operators.per_key import aggregate_by_key
from ledgerloom.sources.append_log import AppendLog
from ledgerloom.sources.formats import CSV

INDICATOR_FEED = "indicators"
STATEMENT_FEED = "statements"

# Days from a disclosure until the data is available from each vendor.
PUBLICATION_LAG_DAYS = {INDICATOR_FEED: 0, STATEMENT_FEED: 5}


def get_high_water_mark(bars: DataFrame) -> Column:
    """Return the last date completed by the daily update, as a scalar subquery on the quote table."""
    return bars.select(F.max("bar_date")).scalar()


def find_due_entries(
    calendar: DataFrame,
    stock: DataFrame,
    bars: DataFrame,
    today: date,
    feeds: Iterable[str] = tuple(PUBLICATION_LAG_DAYS),
) -> DataFrame:
    """Return the disclosures of listed codes that are due after the high-water mark and by ``today``, once per feed.

    A correction creates another entry with its own due date. All missed days are backfilled in a single pass.
    """
    disclosure_dates_sql = ", ".join(
        map(parse_iso_date, ("actual_disclosure_date", "supplementary_disclosure_date"))
    )
    return (
        calendar.selectExpr(
            "code",
            "report_date",
            f"explode(array({disclosure_dates_sql})) AS disclosed_on",
        )
        .selectExpr("*", f"explode(array({sql_literal_list(feeds)})) AS feed")
        .selectExpr(
            "feed",
            f"disclosed_on + {map_lookup('feed', PUBLICATION_LAG_DAYS)} AS due_date",
            "code",
            "report_date",
        )
        .filter(
            f"due_date <= {sql_literal(today)} AND array_contains({disclosable_report_dates('due_date')}, report_date)"
        )
        .filter(F.col("due_date") > get_high_water_mark(bars))
        .distinct()
        .join(stock, "code", "left_semi")
        .selectExpr(
            "feed",
            "due_date",
            "code",
            "report_date",
            f"{report_period('report_date')} AS period",
        )
    )


def compute_daily_workload(
    due_entries: DataFrame, bars: DataFrame, today: date
) -> DataFrame:
    """Count each feed's due entries for every catch-up day and its four open report periods, including zero counts."""
    catch_up_start = bars.selectExpr("max(bar_date) + 1 AS first_day").filter(
        f"first_day <= {sql_literal(today)}"
    )
    date_spine = catch_up_start.selectExpr(
        f"explode(sequence(first_day, {sql_literal(today)})) AS due_date"
    ).selectExpr(
        "due_date", f"explode({disclosable_report_dates('due_date')}) AS report_date"
    )
    count_aggs = {
        f"{feed}_due": f"count_if(feed = {sql_literal(feed)})"
        for feed in PUBLICATION_LAG_DAYS
    }
    return aggregate_by_key(
        date_spine.unionByName(due_entries, allowMissingColumns=True),
        ["due_date", "report_date"],
        **count_aggs,
    )


def get_due_list_log(spark: SparkSession, path: str) -> AppendLog:
    """Return the CSV log of due entries that the fetchers consume, partitioned by feed and period."""
    schema = "feed string, due_date date, code string, report_date date, period string"
    return AppendLog(
        spark,
        path,
        schema,
        ["feed", "due_date", "code", "report_date"],
        ["feed", "period"],
        CSV,
    )


def compute_quote_lag(stock: DataFrame, bars: DataFrame, today: date) -> DataFrame:
    """Compute each listed code's quote lag behind the table's high-water mark, and the mark's lag behind ``today``."""
    latest_bars = aggregate_by_key(
        bars,
        ["code"],
        last_bar_date="max(bar_date)",
        last_close="max_by(close_price, bar_date)",
    )
    return (
        stock.join(latest_bars, "code", "left")
        .withColumn("table_mark", get_high_water_mark(bars))
        .selectExpr(
            "code",
            "table_mark",
            f"greatest(datediff({sql_literal(today)}, table_mark), 0) AS pending_days",
            "last_bar_date",
            "last_close",
            "datediff(table_mark, last_bar_date) AS days_behind",
        )
    )


def get_watched_symbols(watch_lists: DataFrame, stock: DataFrame) -> DataFrame:
    """Return the listed codes that appear on any watch list, with the statement vendor's symbol for each."""
    watched_codes = aggregate_by_key(
        watch_lists, ["code"], list_count="count(DISTINCT list_id)"
    )
    return watched_codes.join(stock, "code").selectExpr(
        "code", f"{vendor_symbol('code')} AS vendor_symbol", "list_count", "ipo_date"
    )

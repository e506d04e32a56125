"""Build valuation and backtest inputs from the loaded statements."""

from pyspark.sql import DataFrame

from ledgerloom.functions.dates import utc_day
from ledgerloom.functions.numbers import parse_decimal
from ledgerloom.operators.per_key import aggregate_by_key
from ledgerloom.plans.statements.documents import (
    pivot_statement_items,
    parse_valid_documents,
)
from ledgerloom.plans.statements.replies import (
    FETCH_ORDER,
    build_quarterly_rows,
    valid_replies,
)
from ledgerloom.plans.statements.vendor_fields import QUARTER_KEY

VALUATION_INDICATOR_COLUMNS = ("bps", "eps_ttm", "dividend_before_tax", "roe_ttm")
VALUATION_STATEMENT_COLUMNS = (
    "tangible_book_value",
    "peter_lynch_value",
    "epv_value",
    "z_score",
)


def build_valuation_inputs(replies: DataFrame, documents: DataFrame) -> DataFrame:
    """Left-join each completed indicator quarter to the statement vendor's metrics for that quarter."""
    statements = pivot_statement_items(
        parse_valid_documents(documents), VALUATION_STATEMENT_COLUMNS
    )
    return (
        build_quarterly_rows(replies, VALUATION_INDICATOR_COLUMNS)
        .join(statements, QUARTER_KEY, "left")
        .selectExpr(
            *QUARTER_KEY,
            *VALUATION_INDICATOR_COLUMNS,
            "fetch_id IS NOT NULL AS has_statement",
            *VALUATION_STATEMENT_COLUMNS,
        )
    )


def join_point_in_time_book_value(bars: DataFrame, replies: DataFrame) -> DataFrame:
    """As-of join each bar to the book value of the latest quarter known by the end of the previous day.

    To avoid a range join, bars and replies are unioned and the latest book value is forward-filled per code. Both are
    first reduced to one row per code and day, so the number of calendar days bounds each window partition.
    """
    book_values = (
        valid_replies(replies)
        .selectExpr(
            *QUARTER_KEY,
            *FETCH_ORDER,
            "get(vals, int(array_position(indicators, 'BPS')) - 1) AS text",
        )
        .filter("text IS NOT NULL")
        .selectExpr(
            "*",
            f"{parse_decimal('text')} AS bps",
            f"{utc_day('fetched_at')} + 1 AS bar_date",
        )
    )
    latest_value_sql = (
        "max(IF(bps IS NOT NULL, struct(report_date, fetched_at, fetch_id, bps), NULL))"
    )
    daily_updates = aggregate_by_key(
        book_values, ["code", "bar_date"], known=latest_value_sql
    )
    daily_bars = bars.dropDuplicates(["code", "bar_date"]).selectExpr(
        "code", "bar_date", "close_price", "true AS is_bar"
    )
    return (
        daily_bars.unionByName(daily_updates, allowMissingColumns=True)
        .selectExpr(
            "*",
            "max(known) OVER (PARTITION BY code ORDER BY bar_date RANGE UNBOUNDED PRECEDING) AS best",
        )
        .filter("is_bar")
        .selectExpr("code", "bar_date", "close_price", "best.report_date", "best.bps")
    )

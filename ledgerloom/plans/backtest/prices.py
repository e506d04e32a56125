"""Clean the price files and the quote table into daily series with one row per code and day."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgerloom.functions.dates import parse_iso_date
from ledgerloom.operators.per_key import latest_per_key

INDICATORS = (
    "bps_stock",
    "dividend_stock",
    "projected_fcf",
    "median_ps",
    "lynch_value",
    "graham_number",
    "epv",
)
IS_TRADING = "NOT paused AND open_price > 0 AND close_price > 0"


def adjust_prices(
    lines: DataFrame,
    indicators: Sequence[str] = INDICATORS,
    num_partitions: int | None = None,
) -> DataFrame:
    """Keep the last line per code and valid date, and adjust its estimates by the same factor as ``price_f``.

    Lines are ordered by ``line_no``, or by ``file_line`` for a table of ingested files. If ``num_partitions`` is set,
    they are first repartitioned by code and date so that no task has to sort an entire input split.
    """
    lines = lines.withColumnRenamed("file_line", "line_no")
    missing_indicators = set(indicators) - set(lines.columns)
    if missing_indicators:
        raise ValueError(
            f"The price lines have no estimate named {sorted(missing_indicators)}"
        )
    adjusted_lines = lines.selectExpr(
        "line_no",
        "code",
        f"{parse_iso_date('string(price_date)')} AS price_date",
        "price",
        "price_f",
        *(f"{indicator} * f_factor AS {indicator}" for indicator in indicators),
    ).filter("price_date IS NOT NULL")
    dedup_keys = ["code", "price_date"]
    return latest_per_key(
        (
            adjusted_lines.repartition(num_partitions, *dedup_keys)
            if num_partitions
            else adjusted_lines
        ),
        dedup_keys,
        ["line_no"],
    ).drop("line_no")


def unpivot_fair_values(
    lines: DataFrame, indicators: Sequence[str] = INDICATORS
) -> DataFrame:
    """Unpivot the adjusted prices to one row per code, day and indicator, keeping nulls."""
    return (
        adjust_prices(lines, indicators)
        .unpivot(
            ["code", "price_date", "price", "price_f"],
            list(indicators),
            "indicator",
            "fair_value",
        )
        .select("code", "price_date", "indicator", "price", "price_f", "fair_value")
    )


def filter_trading_bars(bars: DataFrame) -> DataFrame:
    """Return tradable bars (not suspended, with positive prices), deduplicated by code and date."""
    tradable_bars = bars.filter(IS_TRADING).drop("paused")
    return tradable_bars.dropDuplicates(["code", "bar_date"])


def find_most_traded_code(bars: DataFrame) -> str | None:
    """Return the code with the most trading bars, or None if there are none. Ties go to the first in byte order."""
    top_row = (
        filter_trading_bars(bars)
        .groupBy("code")
        .count()
        .orderBy(["count", "code"], ascending=[False, True])
        .first()
    )
    return top_row and top_row.code


def find_crossings(
    lines: DataFrame, indicators: Sequence[str] = INDICATORS
) -> DataFrame:
    """Return the days on which the price crosses a fair value. ``is_strict`` is false if they were equal the day before.

    Lagged values are computed before unpivoting, so all indicators share a single sort.
    """
    with_previous = adjust_prices(lines, indicators).selectExpr(
        "*",
        *(
            f"lag({c}) OVER (PARTITION BY code ORDER BY price_date) AS was_{c}"
            for c in ("price_f", *indicators)
        ),
    )
    stack_args = ", ".join(
        f"'{indicator}', {indicator}, was_{indicator}" for indicator in indicators
    )
    return (
        with_previous.selectExpr(
            "*",
            f"stack({len(indicators)}, {stack_args}) AS (indicator, fair_value, was_fair)",
        )
        .filter(
            """(price_f > fair_value AND was_price_f <= was_fair AND was_price_f > 0)
            OR (price_f < fair_value AND was_price_f >= was_fair)"""
        )
        .selectExpr(
            "code",
            "indicator",
            "price_date",
            "IF(price_f > fair_value, 'up', 'down') AS direction",
            "was_price_f != was_fair AS is_strict",
            "price_f",
            "fair_value",
        )
    )

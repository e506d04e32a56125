"""Walk-forward (out-of-sample) test of selecting each code's fair-value indicator by past performance."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.dates import parse_iso_date
from ledgerloom.functions.syntax import sql_literal_list
from ledgerloom.plans.backtest import fair_value, performance
from ledgerloom.plans.backtest.prices import INDICATORS

# Round growth to this many decimals when ranking, so floating-point multiplication order does not break ties.
DECIMALS = 9


def run_walk_forward(
    lines: DataFrame, indicators: Sequence[str] = INDICATORS
) -> DataFrame:
    """For each code and each year after its first, select and evaluate the indicator with the highest prior growth.

    Growth compounds daily returns over holding periods, excluding days without a valid quote. Ties are broken by
    indicator name. ``test_growth`` covers ``days_held`` days; ``mean_growth`` and ``test_place`` compare it with all
    indicators in that year. A trade's holding days depend only on earlier prices, so there is no look-ahead bias.
    """
    daily_returns = performance.compute_daily_returns(
        fair_value.trades(lines, indicators, held_days=True)
    ).filter("day_return > -1")
    yearly_growth = daily_returns.groupBy(
        "code", "indicator", F.year("price_date").alias("test_year")
    ).agg(
        F.product(1 + F.col("day_return")).alias("test_growth"),
        F.count("*").alias("days_held"),
    )
    code_years = (
        lines.selectExpr(
            "code", f"year({parse_iso_date('string(price_date)')}) AS test_year"
        )
        .dropna()
        .distinct()
    )
    filled_growth = (
        code_years.selectExpr(
            "*", f"explode(array({sql_literal_list(indicators)})) AS indicator"
        )
        .join(yearly_growth, ["code", "indicator", "test_year"], "left")
        .fillna({"test_growth": 1.0, "days_held": 0})
    )

    prior_years_window = (
        Window.partitionBy("code", "indicator")
        .orderBy("test_year")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    code_year_window = "PARTITION BY code, test_year"
    # Each code has only one row per year and indicator, so all windows can share a single shuffle by code.
    with_past_growth = filled_growth.repartition("code").withColumn(
        "past_growth", F.product("test_growth").over(prior_years_window)
    )
    return (
        with_past_growth.selectExpr(
            "code",
            "test_year",
            "indicator",
            "past_growth",
            "test_growth",
            "days_held",
            f"avg(test_growth) OVER ({code_year_window}) AS mean_growth",
            f"rank() OVER ({code_year_window} ORDER BY round(test_growth, {DECIMALS}) DESC) AS test_place",
            f"row_number() OVER ({code_year_window} ORDER BY round(past_growth, {DECIMALS}) DESC, indicator) AS choice",
        )
        .filter("choice = 1 AND past_growth IS NOT NULL")
        .drop("choice")
    )

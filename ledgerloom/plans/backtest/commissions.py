"""Brokerage commissions based on an effective-dated rate schedule."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators.intervals import as_of_join
from ledgerloom.sources.tables import create_report_df

# Rates apply from a period's date (exclusive, unbounded if null) through the next period's date (inclusive).
SCHEDULE_SCHEMA = "after date, buy_rate double, sell_rate double, minimum_fee double"

# The broker's rates, which fell over the years.
STANDARD_RATES = (
    (None, 0.003, 0.004, 5.0),
    (date(2009, 1, 1), 0.002, 0.003, 5.0),
    (date(2011, 1, 1), 0.001, 0.002, 5.0),
    (date(2013, 1, 1), 0.0003, 0.0013, 5.0),
)


def build_standard_schedule(spark: SparkSession) -> DataFrame:
    return create_report_df(spark, STANDARD_RATES, SCHEDULE_SCHEMA)


def with_commission_rates(
    orders: DataFrame, date_col: str, schedule: DataFrame | None = None
) -> DataFrame:
    """Add the ``rate`` and ``minimum_fee`` for each row's ``side`` and ``date_col``. Both are 0 if ``side`` is null.

    A null minimum fee is treated as 0. The job fails if the schedule has no rate for an order.
    """
    schedule = (
        build_standard_schedule(orders.sparkSession) if schedule is None else schedule
    )
    missing_rate_error = (
        f"raise_error(concat('No commission rate for a ', side, ' on ', {date_col}))"
    )
    return as_of_join(
        orders,
        schedule.select("after", "buy_rate", "sell_rate", "minimum_fee"),
        date_col,
    ).selectExpr(
        "* EXCEPT (buy_rate, sell_rate, minimum_fee)",
        f"IF(side IS NULL, 0D, coalesce(IF(side = 'buy', buy_rate, sell_rate), {missing_rate_error})) AS rate",
        "IF(side IS NULL, 0D, coalesce(minimum_fee, 0)) AS minimum_fee",
    )


def commission_sql(
    amount: str, rate: str = "rate", minimum_fee: str = "minimum_fee"
) -> str:
    """Return a SQL expression for the commission on an order of the given ``amount``."""
    return f"greatest({minimum_fee}, {amount} * {rate})"

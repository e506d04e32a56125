"""Crossover strategies: buy when the close moves strictly above a moving level, sell when it moves strictly below."""

from pyspark.sql import DataFrame

from ledgerloom.operators.joins import estimate_input_partitions
from ledgerloom.operators.series import with_ema
from ledgerloom.plans.backtest.prices import adjust_prices, filter_trading_bars

DEFAULT_INDICATOR = "bps_stock"
EMA_SPAN = 60
# Treat a close within this tolerance of its EMA as equal to it, to absorb floating-point error.
EMA_TOLERANCE = 1e-9

DAILY_WINDOW_SPEC = "PARTITION BY code ORDER BY bar_date"


def with_fair_value(
    bars: DataFrame,
    price_lines: DataFrame,
    indicator: str = DEFAULT_INDICATOR,
    n_partitions: int | None = None,
) -> DataFrame:
    """Add the adjusted fair value for each bar's date, or null if the price files have none.

    Bars already partitioned by code and date into ``n_partitions`` partitions are not shuffled again.
    """
    estimates = adjust_prices(price_lines, [indicator], n_partitions)
    fair_values = estimates.selectExpr(
        "code", "price_date AS bar_date", f"{indicator} AS fair_value"
    )
    return bars.join(fair_values, ["code", "bar_date"], "left")


def with_signals(
    bars: DataFrame,
    level_col: str,
    tolerance: float = 0.0,
    is_long_override: str = "NULL",
) -> DataFrame:
    """Add ``side``, the signal at each bar's close, and ``is_long``, the resulting position.

    Each code starts flat, buys only when flat and sells only when long. The position therefore follows the latest
    crossover, and a crossover signals only if it changes the position. ``is_long_override`` is a SQL expression that
    sets the position wherever it is not null, to resume from saved state.
    """
    spread_sign = f"IF(abs(close_price - {level_col}) > {tolerance!r}D, sign(close_price - {level_col}), 0)"
    crossed_up = (
        f"IF(stance * lag(stance) OVER ({DAILY_WINDOW_SPEC}) < 0, stance > 0, NULL)"
    )
    over_prior = (
        f"OVER ({DAILY_WINDOW_SPEC} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    return (
        bars.selectExpr("*", f"{spread_sign} AS stance")
        .selectExpr("*", f"{crossed_up} AS crossed_up")
        .selectExpr(
            "*",
            f"coalesce(last_value(coalesce({is_long_override}, crossed_up), true) {over_prior}, false) AS held",
        )
        .selectExpr(
            "* EXCEPT (stance, crossed_up, held)",
            "IF(crossed_up != held, IF(crossed_up, 'buy', 'sell'), NULL) AS side",
            f"coalesce({is_long_override}, crossed_up, held) AS is_long",
        )
    )


def build_bars_with_orders(
    bars: DataFrame, price_lines: DataFrame, indicator: str = DEFAULT_INDICATOR
) -> DataFrame:
    """Return all trading bars with ``side`` set from the previous bar's signal, since orders fill at the next open.

    Both inputs are counted eagerly to size partitions by row count. Prices compress so well that partitions sized
    by bytes would leave each task hashing and sorting millions of rows.
    """
    n_partitions = estimate_input_partitions(bars, price_lines)
    valued = with_fair_value(
        filter_trading_bars(bars.repartition(n_partitions, "code", "bar_date")),
        price_lines,
        indicator,
        n_partitions,
    )
    return with_signals(
        valued.repartition(n_partitions, "code"), "fair_value"
    ).selectExpr(
        "code",
        "bar_date",
        "open_price",
        "close_price",
        f"lag(bar_date) OVER ({DAILY_WINDOW_SPEC}) AS signal_date",
        f"lag(side) OVER ({DAILY_WINDOW_SPEC}) AS side",
    )


def generate_orders(
    bars: DataFrame, price_lines: DataFrame, indicator: str = DEFAULT_INDICATOR
) -> DataFrame:
    """Generate next-day orders for the fair-value crossover. Each code's orders alternate, starting with a buy."""
    return (
        build_bars_with_orders(bars, price_lines, indicator)
        .filter("side IS NOT NULL")
        .selectExpr(
            "code",
            "bar_date AS order_date",
            "signal_date",
            "side",
            "open_price AS order_price",
        )
    )


def generate_ema_signals(bars: DataFrame, span: int = EMA_SPAN) -> DataFrame:
    """Generate buy and sell signals where the close crosses its exponential moving average."""
    bars_with_ema = with_ema(
        filter_trading_bars(bars).drop("open_price"),
        "code",
        "bar_date",
        "close_price",
        span,
    )
    return (
        with_signals(bars_with_ema, "ema", EMA_TOLERANCE)
        .filter("side IS NOT NULL")
        .selectExpr("code", "bar_date AS signal_date", "side", "close_price", "ema")
    )

"""Return and risk metrics for fair-value trades. Input trades must be built with ``held_days=True``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.numbers import finite_or_null, safe_divide, relative_change
from ledgerloom.plans.backtest import fair_value
from ledgerloom.plans.backtest.price_files import read_price_lines
from ledgerloom.plans.backtest.prices import INDICATORS
from ledgerloom.sources.code_export import BucketedCsvExport

TRADING_DAYS_PER_YEAR = 250
RISK_FREE_RATE = 0.04

EXIT_RATIOS = (
    "profit_r",
    "annual_r",
    "vol_r",
    "sharpe_r",
    "win_r",
    "gain_loss_r",
    "max_drawdown_r",
)

_SERIES_KEY = ["code", "indicator"]
_OVER_TRADE_ORDER = "OVER (PARTITION BY code, indicator ORDER BY trade_no)"
_DAY_RETURN = relative_change("day.price_f", "day.previous_price")
_DRAWDOWN = safe_divide("day.peak - day.price_f", "day.peak")
_MAX_DRAWDOWN = f"array_max(transform(held, day -> {_DRAWDOWN}))"
_SHARPE = finite_or_null(safe_divide(f"annual_r - {RISK_FREE_RATE}D", "vol_r"))


def _null_to_nan_sql(expr: str) -> str:
    """Convert null to NaN so that missing values propagate through aggregates, which skip nulls but not NaN."""
    return f"coalesce({expr}, double('NaN'))"


def _annualised_return_sql(total_return: str, days: str) -> str:
    return finite_or_null(
        f"pow(1 + {total_return}, {TRADING_DAYS_PER_YEAR} / {days}) - 1"
    )


def compute_daily_returns(trades: DataFrame) -> DataFrame:
    """Compute each holding day's return, growth since entry and drawdown from the trade's running peak."""
    return trades.selectExpr(
        *_SERIES_KEY, "trade_no", "entry_price", "explode(held) AS day"
    ).selectExpr(
        *_SERIES_KEY,
        "day.price_date",
        "trade_no",
        f"{_DAY_RETURN} AS day_return",
        f"{safe_divide('day.price_f', 'entry_price')} AS growth",
        "day.peak",
        f"{_DRAWDOWN} AS drawdown",
    )


def build_leaderboard(trades: DataFrame) -> DataFrame:
    """Rank each code's indicators by the compound growth of their closed trades."""
    totals = (
        trades.filter("exit_date IS NOT NULL AND entry_price > 0")
        .groupBy(_SERIES_KEY)
        .agg(
            F.count("*").alias("trades"),
            F.count_if("took_profit").alias("wins"),
            F.count_if("stopped").alias("stops"),
            F.sum("rows_held").alias("days_held"),
            F.product(F.expr("exit_price / entry_price")).alias("growth"),
            F.expr(f"max({_MAX_DRAWDOWN}) AS worst_drawdown"),
        )
    )
    return totals.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY code ORDER BY round(growth, 9) DESC, indicator) AS place",
    )


def _with_trade_metrics(trades: DataFrame) -> DataFrame:
    """Reduce each trade's holding days to ``profit_r``, annualised volatility ``vol_r`` and ``worst_drawdown``."""
    sum_of_squares = "aggregate(returns, 0D, (total, r) -> total + (r - mean_return) * (r - mean_return))"
    return (
        trades.selectExpr(
            "* EXCEPT (held)",
            f"transform(held, day -> {_DAY_RETURN}) AS returns",
            f"{_MAX_DRAWDOWN} AS worst_drawdown",
        )
        .selectExpr(
            "*",
            "aggregate(returns, 0D, (total, r) -> total + r) / rows_held AS mean_return",
        )
        .selectExpr(
            "*",
            f"sqrt({TRADING_DAYS_PER_YEAR} * {safe_divide(sum_of_squares, 'rows_held - 1')}) AS volatility",
        )
        .selectExpr(
            "* EXCEPT (returns, mean_return, volatility)",
            f"{finite_or_null(relative_change('exit_price', 'entry_price'))} AS profit_r",
            f"{finite_or_null('volatility')} AS vol_r",
        )
    )


def compute_trade_risk(trades: DataFrame) -> DataFrame:
    """Compute each closed trade's annualised return, Sharpe ratio and maximum drawdown over its holding period."""
    return (
        _with_trade_metrics(trades.filter("exit_date IS NOT NULL"))
        .selectExpr(
            "*", f"{_annualised_return_sql('profit_r', 'rows_held')} AS annual_r"
        )
        .selectExpr(
            *_SERIES_KEY,
            "trade_no",
            "rows_held",
            "profit_r",
            "annual_r",
            "vol_r",
            f"{_SHARPE} AS sharpe_r",
            "worst_drawdown",
        )
    )


def build_trade_log(trades: DataFrame) -> DataFrame:
    """Build a log with one row per entry and per exit, including the series' capital and cumulative metrics.

    Capital starts as one unadjusted share and is fully reinvested. ``annual_r`` annualises a trade's return over the
    series' cumulative holding days, and ``max_drawdown_r`` is the relative change from the last trough to the last peak.
    """
    window = Window.partitionBy(_SERIES_KEY).orderBy("trade_no")
    pnl = _null_to_nan_sql("profit_r * entry_capital")
    trade_metrics = (
        _with_trade_metrics(trades)
        .withColumn(
            "growth",
            F.product(
                F.expr(_null_to_nan_sql(safe_divide("exit_price", "entry_price")))
            ).over(window),
        )
        .selectExpr(
            "*",
            f"first_value(unadjusted_entry_price) {_OVER_TRADE_ORDER} AS first_capital",
        )
        .selectExpr(
            "*",
            f"first_capital * lag(growth, 1, 1D) {_OVER_TRADE_ORDER} AS entry_capital",
        )
        .selectExpr(
            "*",
            f"sum(rows_held) {_OVER_TRADE_ORDER} AS days_held",
            f"count_if(took_profit) {_OVER_TRADE_ORDER} / trade_no AS win_r",
            f"sum(IF(took_profit, {pnl}, 0)) {_OVER_TRADE_ORDER} AS gains",
            f"sum(IF(stopped, {pnl}, 0)) {_OVER_TRADE_ORDER} AS losses",
        )
        .selectExpr(
            "*", f"{_annualised_return_sql('profit_r', 'days_held')} AS annual_r"
        )
        .selectExpr(
            "*",
            f"{_SHARPE} AS sharpe_r",
            f"IF(losses = 0, 0, {finite_or_null(safe_divide('-gains', finite_or_null('losses')))}) AS gain_loss_r",
            f"{finite_or_null(relative_change('exit_high', 'exit_low'))} AS max_drawdown_r",
        )
    )
    entry_exprs = {
        "trade_type": "'buy'",
        "trade_date": "entry_date",
        "trade_price": "entry_price",
        "expected_stop_r": finite_or_null(relative_change("stop_price", "entry_price")),
        **dict.fromkeys(EXIT_RATIOS, "0D"),
        "capital": finite_or_null("entry_capital"),
    }
    exit_exprs = {
        "trade_type": "IF(stopped, 'StopLoss', 'Stopwin')",
        "trade_date": "exit_date",
        "trade_price": "exit_price",
        "expected_stop_r": "0D",
        **{name: name for name in EXIT_RATIOS},
        "capital": finite_or_null("first_capital * growth"),
    }
    field_lists = (
        ", ".join(f"{expr} AS {name}" for name, expr in exprs.items())
        for exprs in (entry_exprs, exit_exprs)
    )
    structs = ", ".join(f"struct({field_list})" for field_list in field_lists)
    return trade_metrics.selectExpr(
        *_SERIES_KEY, "trade_no", f"inline(array({structs}))"
    ).filter("trade_date IS NOT NULL")


def run_backtest(
    spark: SparkSession,
    price_folder: str,
    log_folder: str,
    indicators: Sequence[str] = INDICATORS,
    buckets: int | None = None,
) -> BucketedCsvExport:
    """Backtest the prices in ``price_folder`` and overwrite the trade log in ``log_folder``, split into ``buckets``."""
    trades = fair_value.trades(
        read_price_lines(spark, price_folder), indicators, held_days=True
    )
    log_export = BucketedCsvExport(spark, log_folder)
    log_export.replace(build_trade_log(trades), buckets)
    return log_export

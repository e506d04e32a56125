"""Backtest and report queries that run on the tables in a data folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.plans.backtest import (
    crossover,
    fair_value,
    performance,
    pool_reports,
    pools,
    price_files,
    prices,
)
from ledgerloom.plans.backtest.commissions import build_standard_schedule
from ledgerloom.plans.backtest.walk_forward import run_walk_forward
from ledgerloom.sources.tables import read_table, repartition_across_cores
from ledgerloom.workspace import new_scratch_path

FIRST_RUN_END_DATE = date(2012, 12, 31)


def _read_price_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "price_fair")


def _read_daily_bars(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "daily_bars")


def fair_value_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Run the fair-value backtest from CSV price files and return the trade log it wrote."""
    scratch_path = new_scratch_path(spark, "backtest")
    price_files.write_price_lines(
        repartition_across_cores(_read_price_lines(spark, folder)),
        f"{scratch_path}/prices",
    )
    return performance.run_backtest(
        spark, f"{scratch_path}/prices", f"{scratch_path}/log"
    ).read()


def crossover_pool_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each watch list's crossover orders with equal-weight sizing and effective-dated commissions."""
    return pools.backtest(
        read_table(spark, folder, "watch_lists"),
        _read_daily_bars(spark, folder),
        _read_price_lines(spark, folder),
    )


def pool_equity_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Return each pool's daily closing account value alongside its buy-and-hold value."""
    inputs = (read_table(spark, folder, name) for name in pools.POOL_TABLES)
    return pool_reports.equity_curve(*inputs).drop("n_orders", "fees")


def pool_benchmark_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each pool's return, risk and costs under the crossover strategy with buy-and-hold."""
    return pool_reports.benchmark_report(
        *(read_table(spark, folder, name) for name in pools.POOL_TABLES)
    )


def pool_alpha_report(
    spark: SparkSession, folder: str, benchmark_code: str | None = None
) -> DataFrame:
    """Report each pool's excess return, beta, alpha and tracking error against a benchmark security.

    ``benchmark_code`` defaults to the code with the most trading bars.
    """
    inputs = (read_table(spark, folder, name) for name in pools.POOL_TABLES)
    benchmark_code = benchmark_code or prices.find_most_traded_code(
        _read_daily_bars(spark, folder)
    )
    return pool_reports.alpha_report(*inputs, benchmark_code=benchmark_code)


def pool_position_profits(spark: SparkSession, folder: str) -> DataFrame:
    """Return the profit per position in each pool, net of commissions from the effective-dated rate table."""
    inputs = (read_table(spark, folder, name) for name in pools.POOL_TABLES)
    return pools.position_profits(*inputs, schedule=build_standard_schedule(spark))


def indicator_walk_forward(spark: SparkSession, folder: str) -> DataFrame:
    """Select each code's best indicator over all prior years and report its performance in the following year."""
    return run_walk_forward(_read_price_lines(spark, folder))


def adjusted_fair_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return one cleaned, adjusted series per code and fair-value indicator."""
    return prices.unpivot_fair_values(_read_price_lines(spark, folder))


def fair_value_crossings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the days on which a price crosses a fair value, including crossings that start at the fair value."""
    return prices.find_crossings(_read_price_lines(spark, folder))


def fair_value_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fair-value strategy's round-trip trades for every code and indicator."""
    return fair_value.trades(_read_price_lines(spark, folder))


def holding_daily_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the daily return, growth and running drawdown of each fair-value position over its holding period."""
    return performance.compute_daily_returns(
        fair_value.trades(_read_price_lines(spark, folder), held_days=True)
    )


def fair_value_trade_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the annualised return, Sharpe ratio and peak-to-trough drawdown of each closed fair-value trade."""
    return performance.compute_trade_risk(
        fair_value.trades(_read_price_lines(spark, folder), held_days=True)
    )


def indicator_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each code's fair-value indicators by backtest performance."""
    return performance.build_leaderboard(
        fair_value.trades(_read_price_lines(spark, folder), held_days=True)
    )


def backtest_resume_positions(
    spark: SparkSession, folder: str, cut: date = FIRST_RUN_END_DATE
) -> DataFrame:
    """Backtest through ``cut``, resume from the stored state with the later prices, and report each position."""
    lines = _read_price_lines(spark, folder)
    state_path = new_scratch_path(spark, "positions")
    in_first_run = F.col("price_date") <= cut.isoformat()
    fair_value.resume_backtest(lines.filter(in_first_run), state_path)
    return fair_value.resume_backtest(lines.filter(~in_first_run), state_path)


def crossover_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Generate next-day orders from strict crossings of the close and the book-value estimate."""
    return crossover.generate_orders(
        _read_daily_bars(spark, folder), _read_price_lines(spark, folder)
    )


def ema_crossover_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Generate buy and sell signals from crossings of the close and its 60-day exponential moving average."""
    return crossover.generate_ema_signals(_read_daily_bars(spark, folder))


def pool_daily_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Count each pool's buys, sells and open positions per day, flagging days with no orders."""
    return pools.summarise_daily_actions(
        read_table(spark, folder, "watch_lists"),
        _read_daily_bars(spark, folder),
        _read_price_lines(spark, folder),
    )

"""Per-pool performance reports for the crossover strategy, benchmarked against buy-and-hold of the pool or a security."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.numbers import finite_or_null, safe_divide
from ledgerloom.functions.syntax import sql_literal
from ledgerloom.operators.intervals import as_of_join
from ledgerloom.operators.joins import (
    fan_out,
    estimate_join_partitions,
    estimate_input_partitions,
)
from ledgerloom.operators.per_key import aggregate_by_key
from ledgerloom.plans.backtest.commissions import commission_sql
from ledgerloom.plans.backtest.crossover import (
    DAILY_WINDOW_SPEC,
    DEFAULT_INDICATOR,
    build_bars_with_orders,
)
from ledgerloom.plans.backtest.performance import RISK_FREE_RATE, TRADING_DAYS_PER_YEAR
from ledgerloom.plans.backtest.pools import (
    STARTING_CASH,
    compute_account_flows,
    compute_holdings,
    split_by_pool_size,
    build_pool_members,
)
from ledgerloom.plans.backtest.prices import filter_trading_bars
from ledgerloom.workspace import materialize

# Each pool has one row per day, so window partition size is bounded by the date range.
_LIST_WINDOW_SPEC = "PARTITION BY list_id ORDER BY bar_date"
_OVER_CUMULATIVE = f"OVER ({_LIST_WINDOW_SPEC} ROWS UNBOUNDED PRECEDING)"


def equity_curve(
    watch_lists: DataFrame,
    bars: DataFrame,
    lines: DataFrame,
    indicator: str = DEFAULT_INDICATOR,
    starting_cash: float = STARTING_CASH,
    schedule: DataFrame | None = None,
) -> DataFrame:
    """Return closing cash, holdings and benchmark values, plus daily ``n_orders`` and ``fees``, per pool and bar date.

    A security's last close is carried forward on days it does not trade. The benchmark invests an equal amount in each
    security at its first close. Balances are cumulative sums of daily changes, so securities need no rows for days
    without a quote.

    The partition count scales with the total number of bars across all pools. Changes are aggregated after
    repartitioning by pool. Price changes for large pools are pre-aggregated by day, so that work is also distributed
    across many tasks.
    """
    bars_with_orders = materialize(build_bars_with_orders(bars, lines, indicator))
    pool_members = build_pool_members(watch_lists, bars)
    bar_partitions = estimate_input_partitions(bars)
    join_partitions = estimate_join_partitions(bars, pool_members, ["code"])
    holdings = materialize(
        compute_holdings(bars_with_orders.repartition(bar_partitions, "code"), schedule)
    )
    account_flows = compute_account_flows(
        holdings, pool_members, starting_cash
    ).selectExpr(
        "list_id",
        "date_from_unix_date(day) AS bar_date",
        "n_orders",
        f"n_orders * {commission_sql('stake', 'fee_per_stake')} AS fees",
        "stake * cash_per_stake AS proceeds",
        "stake * gain_per_stake AS gain",
        "IF(stake > 0, n_opened, 0) AS n_opened",
    )
    price_changes = fan_out(
        _compute_price_changes(bars_with_orders, bars, bar_partitions),
        pool_members,
        ["code"],
        spread_by="bar_date",
        tasks=join_partitions,
    )
    large_pool_changes, small_pool_changes = split_by_pool_size(
        price_changes.withColumn("step", F.expr("step / pool_size"))
    )
    group_keys = ["list_id", "bar_date"]
    large_pool_totals = aggregate_by_key(
        large_pool_changes.repartition(join_partitions, *group_keys),
        group_keys,
        step="sum(step)",
    )
    changes = large_pool_totals.union(
        small_pool_changes.select(large_pool_totals.columns)
    ).unionByName(account_flows, True)
    sum_exprs = {
        column: f"coalesce(sum({column}), 0)" for column in changes.columns[2:]
    }

    starting_cash_sql = sql_literal(float(starting_cash))
    # Each bar produces up to two rows: a price change and a position change.
    return (
        aggregate_by_key(
            changes.repartition(2 * join_partitions, "list_id"), group_keys, **sum_exprs
        )
        .selectExpr(
            "*",
            f"{starting_cash_sql} + sum(proceeds - fees) {_OVER_CUMULATIVE} AS cash",
            f"IF(sum(n_opened) {_OVER_CUMULATIVE} > 0, sum(gain - proceeds) {_OVER_CUMULATIVE}, 0) AS holdings_value",
        )
        .selectExpr(
            "list_id",
            "bar_date",
            "cash",
            "holdings_value",
            "cash + holdings_value AS total_value",
            f"greatest({starting_cash_sql}, max(cash + holdings_value) {_OVER_CUMULATIVE}) AS peak_value",
            f"{starting_cash_sql} * (1 + sum(step) {_OVER_CUMULATIVE}) AS benchmark_value",
            "n_orders",
            "fees",
        )
    )


def benchmark_report(
    watch_lists: DataFrame,
    bars: DataFrame,
    lines: DataFrame,
    indicator: str = DEFAULT_INDICATOR,
    starting_cash: float = STARTING_CASH,
    schedule: DataFrame | None = None,
) -> DataFrame:
    """Compute returns, volatility, Sharpe ratio, beta, drawdown and costs per pool. Undefined metrics are null."""
    metrics = _compare_to_benchmark(
        equity_curve(watch_lists, bars, lines, indicator, starting_cash, schedule),
        starting_cash,
        vol_r=_volatility_sql("own"),
        peak_drawdown_r=finite_or_null(
            f"max({safe_divide('peak_value - total_value', 'peak_value')})"
        ),
        n_orders="sum(n_orders)",
        fees="sum(fees)",
    )
    return metrics.selectExpr(
        "list_id",
        "n_days",
        "total_r",
        "benchmark_r",
        "annual_r",
        "vol_r",
        f"{finite_or_null(safe_divide(_excess_return_sql('annual_r'), 'vol_r'))} AS sharpe_r",
        "beta",
        "peak_drawdown_r",
        "n_orders",
        "fees",
    )


def alpha_report(
    watch_lists: DataFrame,
    bars: DataFrame,
    lines: DataFrame,
    indicator: str = DEFAULT_INDICATOR,
    starting_cash: float = STARTING_CASH,
    schedule: DataFrame | None = None,
    *,
    benchmark_code: str | None,
) -> DataFrame:
    """Compute each pool's excess return, beta, alpha, tracking error and information ratio against a single security.

    The benchmark security need not be in the pool. It is bought on the pool's first day, held, and marked to market at
    its latest close. Dates before its first close are backfilled with that close. Undefined metrics are null, as are
    all benchmark-dependent metrics if the security never traded.
    """
    benchmark_bars = materialize(
        filter_trading_bars(bars.filter(F.col("code") == F.lit(benchmark_code)))
    )
    valid_after_sql = (
        f"IF(row_number() OVER ({DAILY_WINDOW_SPEC}) > 1, date_sub(bar_date, 1), NULL)"
    )
    benchmark_prices = benchmark_bars.selectExpr(
        f"{valid_after_sql} AS after", "close_price AS mark"
    )
    curve = as_of_join(
        equity_curve(watch_lists, bars, lines, indicator, starting_cash, schedule),
        benchmark_prices,
        "bar_date",
    )
    benchmark_value = F.expr(
        f"{sql_literal(float(starting_cash))} * (mark / first(mark) OVER ({_LIST_WINDOW_SPEC}))"
    )
    tracking_error_sql = _volatility_sql("own - market")
    metrics = _compare_to_benchmark(
        curve.withColumn("benchmark_value", benchmark_value),
        starting_cash,
        tracking_error=tracking_error_sql,
    )
    alpha_sql = f"{_excess_return_sql('annual_r')} - beta * {_excess_return_sql('benchmark_annual_r')}"
    return metrics.selectExpr(
        "list_id",
        f"string({sql_literal(benchmark_code)}) AS benchmark_code",
        "n_days",
        "total_r",
        "annual_r",
        "benchmark_r",
        "benchmark_annual_r",
        f"{finite_or_null('total_r - benchmark_r')} AS excess_r",
        "beta",
        f"{finite_or_null(alpha_sql)} AS alpha",
        "tracking_error",
        f"{finite_or_null(safe_divide('annual_r - benchmark_annual_r', 'tracking_error'))} AS information_ratio",
    )


def _compute_price_changes(
    trading_bars: DataFrame, bars: DataFrame, tasks: int
) -> DataFrame:
    """Return the close-to-close change per code and bar date as a fraction of the first close, or 0 if not traded."""
    quotes = trading_bars.select("code", "bar_date", "close_price").unionByName(
        bars.select("code", "bar_date"), True
    )
    daily_closes = aggregate_by_key(
        quotes.repartition(tasks, "code"),
        ["code", "bar_date"],
        close_price="max(close_price)",
    )
    previous_close_sql = f"last_value(close_price, true) OVER ({DAILY_WINDOW_SPEC} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    first_close_sql = f"first_value(close_price, true) OVER ({DAILY_WINDOW_SPEC} ROWS UNBOUNDED PRECEDING)"
    return daily_closes.selectExpr(
        "code",
        "bar_date",
        f"coalesce((close_price - {previous_close_sql}) / {first_close_sql}, 0) AS step",
    )


def _compare_to_benchmark(
    curve: DataFrame, starting_cash: float, /, **extra_aggs: str
) -> DataFrame:
    """Compute strategy returns, benchmark returns and beta per pool.

    Expressions in ``extra_aggs`` may reference the daily return columns ``own`` (strategy) and ``market`` (benchmark).
    """
    starting_cash_sql = sql_literal(float(starting_cash))

    def daily_return_sql(value_col: str) -> str:
        return finite_or_null(
            safe_divide(
                value_col,
                f"lag({value_col}, 1, {starting_cash_sql}) OVER ({_LIST_WINDOW_SPEC})",
            )
            + " - 1"
        )

    def annualized_return_sql(total_return: str) -> str:
        return finite_or_null(
            f"IF({total_return} >= -1, pow(1 + {total_return}, {TRADING_DAYS_PER_YEAR} / n_days) - 1, NULL)"
        )

    beta_sql = safe_divide("covar_samp(own, market)", "var_samp(market)")
    return aggregate_by_key(
        curve.selectExpr(
            "*",
            f"{daily_return_sql('total_value')} AS own",
            f"{daily_return_sql('benchmark_value')} AS market",
        ),
        ["list_id"],
        n_days="count(*)",
        total_r=finite_or_null(
            f"max_by(total_value, bar_date) / {starting_cash_sql} - 1"
        ),
        benchmark_r=finite_or_null(
            f"max_by(benchmark_value, bar_date) / {starting_cash_sql} - 1"
        ),
        beta=finite_or_null(f"IF(count(own, market) = count(*), {beta_sql}, NULL)"),
        **extra_aggs,
    ).selectExpr(
        "*",
        f"{annualized_return_sql('total_r')} AS annual_r",
        f"{annualized_return_sql('benchmark_r')} AS benchmark_annual_r",
    )


def _volatility_sql(daily_return: str) -> str:
    return finite_or_null(
        f"IF(count({daily_return}) = count(*), sqrt({TRADING_DAYS_PER_YEAR}) * stddev_samp({daily_return}), NULL)"
    )


def _excess_return_sql(annual_return: str) -> str:
    return f"({annual_return} - {sql_literal(RISK_FREE_RATE)})"

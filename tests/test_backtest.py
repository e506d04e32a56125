"""Test the backtest strategies against day-by-day reference simulations in plain Python."""

import csv
import math
import random
import statistics
from collections import defaultdict
from datetime import date, timedelta
from itertools import pairwise, zip_longest
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from ledgerloom.operators import joins
from ledgerloom.plans.backtest import (
    fair_value,
    performance,
    pool_reports,
    pools,
    price_files,
    prices,
    queries,
)
from ledgerloom.plans.backtest.commissions import (
    SCHEDULE_SCHEMA,
    commission_sql,
    with_commission_rates,
)
from ledgerloom.plans.backtest.crossover import build_bars_with_orders
from ledgerloom.sources.code_export import BucketedCsvExport
from ledgerloom.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    run_reference_query,
    make_dataframe,
    largest_task_share,
    to_records,
    count_shuffle_records,
    to_sorted_tuples,
    write_tables,
)

FIRST_DAY = date(2012, 11, 20)


@pytest.fixture(scope="module")
def jumpy_market(spark, tmp_path_factory):
    """Generate market data with few price levels, so fair-value touches, ties, zeros, gaps and nulls are common."""
    rng, price_rows, bars = random.Random(3), [], []
    for code in (f"{number:06}.SH" for number in range(12)):
        for day in (
            FIRST_DAY + timedelta(days=offset)
            for offset in range(rng.choice([1, 30, 90, 90]))
        ):
            for _ in range(rng.choice([0, 1, 1, 1, 1, 2])):
                estimates = {
                    name: rng.choice([None, -1.0, 0.0, 2.0, 3.0, 3.0, 4.0, 5.0])
                    for name in prices.INDICATORS
                }
                row = {
                    "line_no": len(price_rows),
                    "code": code,
                    "price_date": rng.choice(
                        [str(day)] * 20
                        + [None, f"{day}\n", f"{day:%Y%m%d}", "2013-02-30"]
                    ),
                    "price": rng.choice([None] + [7.0, 9.0] * 5),
                    "price_f": rng.choice(
                        [None, 0.0] + [1.0, 2.0, 3.0, 4.0, 5.0, 6.5] * 4
                    ),
                    "f_factor": rng.choice([None, 0.5] + [1.0] * 15),
                }
                price_rows.append(row | estimates)
            bar = {"code": code, "bar_date": day, "paused": rng.random() < 0.1}
            quotes = [None, 0.0] + [0.1, 2.0, 3.0, 4.5, 6.0] * 4
            bar |= {"open_price": rng.choice(quotes), "close_price": rng.choice(quotes)}
            bars += [bar] * rng.choice([0, 1, 1, 1, 2])
    watch_lists = [
        {"list_id": n % 7, "code": rng.choice([None, f"{rng.randrange(14):06}.SH"])}
        for n in range(60)
    ]
    return write_tables(
        tmp_path_factory.mktemp("market"),
        price_fair=price_rows,
        daily_bars=bars,
        watch_lists=watch_lists,
    )


@pytest.fixture(params=["data", "jumpy_market"])
def market(request):
    return request.getfixturevalue(request.param)


def none_to_nan(value):
    return math.nan if value is None else value


def finite_or_none(value):
    return value if math.isfinite(value) else None


def over(numerator, denominator):
    return numerator / denominator if denominator else math.nan


def simulate_trades(data_dir):
    """Yield the trades and final state of each (code, indicator) series. Trades include their holding-period rows."""
    series = defaultdict(list)
    for step in sorted(
        to_records(run_reference_query("price_steps", data_dir)),
        key=lambda step: step["n"],
    ):
        series[step["code"], step["indicator"]].append(step)
    for (code, indicator), steps in series.items():
        trades, trade, low, high = [], None, 0.0, 0.0
        for step in steps:
            close, fair, prev_close, prev_fair = (
                none_to_nan(step[name]) for name in ("c", "f", "pc", "pf")
            )
            if trade:
                trade["held"].append(step)
                low = (
                    close
                    if close < fair
                    and (low == 0 or prev_close > prev_fair or low > close)
                    else low
                )
                high = (
                    close
                    if close > fair
                    and (high == 0 or prev_close < prev_fair or high < close)
                    else high
                )
                took_profit = (
                    trade["entry_price"] < close
                    and prev_close >= prev_fair
                    and close < fair
                )
                stopped = close < trade["stop_price"]
                if took_profit or stopped:
                    trade.update(
                        exit_date=step["price_date"],
                        exit_price=close,
                        exit_low=low,
                        exit_high=high,
                    )
                    trade.update(
                        took_profit=took_profit,
                        stopped=stopped,
                        rows_held=len(trade["held"]),
                    )
                    trade = None
            if not trade and 0 < prev_close <= prev_fair and close > fair:
                trade = {
                    "code": code,
                    "indicator": indicator,
                    "trade_no": len(trades) + 1,
                }
                trade |= {
                    "entry_date": step["price_date"],
                    "entry_price": close,
                    "stop_price": low,
                }
                trade |= dict.fromkeys(
                    "exit_date exit_price exit_low exit_high took_profit stopped rows_held".split()
                )
                trade |= {"held": [], "price": none_to_nan(step["price"])}
                trades.append(trade)
        state = {
            "code": code,
            "indicator": indicator,
            "last_date": steps[-1]["price_date"],
            "trades": len(trades),
        }
        state |= {"holding": trade is not None}
        state |= {
            name: trade and trade[name]
            for name in ("entry_date", "entry_price", "stop_price")
        }
        yield trades, state | {"low": low, "high": high}


def expected_holding_days(trade):
    peak = trade["entry_price"]
    for step in trade["held"]:
        close = none_to_nan(step["c"])
        prev_close = none_to_nan(step["pc"])
        peak = close if close > peak else peak
        yield {name: step[name] for name in ("code", "indicator", "price_date")} | {
            "trade_no": trade["trade_no"],
            "day_return": finite_or_none(over(close - prev_close, prev_close)),
            "growth": finite_or_none(over(close, trade["entry_price"])),
            "peak": peak,
            "drawdown": finite_or_none(over(peak - close, peak)),
        }


def expected_trade_log(trades):
    capital = trades[0]["price"] if trades else None
    days_held = 0
    wins = 0
    gains = 0.0
    losses = 0.0
    for trade in trades:
        trade_key = {
            column: trade[column] for column in ("code", "indicator", "trade_no")
        }
        entry_price = trade["entry_price"]
        exit_price = trade["exit_price"]
        yield trade_key | {
            "trade_type": "buy",
            "trade_date": trade["entry_date"],
            "trade_price": entry_price,
            "expected_stop_r": finite_or_none(
                over(trade["stop_price"] - entry_price, entry_price)
            ),
            **dict.fromkeys(performance.EXIT_RATIOS, 0.0),
            "capital": finite_or_none(capital),
        }
        if exit_price is None:
            continue
        trade_return = over(exit_price - entry_price, entry_price)
        daily_returns = [day["day_return"] for day in expected_holding_days(trade)]
        days_held = days_held + trade["rows_held"]
        wins = wins + trade["took_profit"]
        gains += trade_return * capital if trade["took_profit"] else 0
        losses += trade_return * capital if trade["stopped"] else 0
        capital *= over(exit_price, entry_price)
        annual_return = (1 + trade_return) ** (250 / days_held) - 1
        has_valid_returns = len(daily_returns) > 1 and None not in daily_returns
        volatility = (
            math.sqrt(250) * statistics.stdev(daily_returns)
            if has_valid_returns
            else math.nan
        )
        yield trade_key | {
            "trade_type": "StopLoss" if trade["stopped"] else "Stopwin",
            "trade_date": trade["exit_date"],
            "trade_price": exit_price,
            "expected_stop_r": 0.0,
            "profit_r": finite_or_none(trade_return),
            "annual_r": finite_or_none(annual_return),
            "vol_r": finite_or_none(volatility),
            "sharpe_r": finite_or_none(over(annual_return - 0.04, volatility)),
            "win_r": wins / trade["trade_no"],
            "gain_loss_r": 0.0 if losses == 0 else finite_or_none(-gains / losses),
            "max_drawdown_r": finite_or_none(
                over(trade["exit_high"] - trade["exit_low"], trade["exit_low"])
            ),
            "capital": finite_or_none(capital),
        }


def test_trades(spark, market):
    expected = [
        {name: value for name, value in trade.items() if name not in ("held", "price")}
        for trades, _ in simulate_trades(market)
        for trade in trades
    ]
    assert any(trade["stopped"] for trade in expected) and any(
        trade["exit_date"] is None for trade in expected
    )
    assert_same_rows(queries.fair_value_trades(spark, market), expected)


def test_holding_daily_returns(spark, market):
    expected = [
        day
        for trades, _ in simulate_trades(market)
        for trade in trades
        for day in expected_holding_days(trade)
    ]
    assert_same_rows(queries.holding_daily_returns(spark, market), expected)


def test_trade_log(spark, market):
    expected = [
        row
        for trades, _ in simulate_trades(market)
        for row in expected_trade_log(trades)
    ]
    assert_same_rows(queries.fair_value_backtest(spark, market), expected)


def test_trade_risk(spark, market):
    expected = []
    for trades, _ in simulate_trades(market):
        for trade in (trade for trade in trades if trade["exit_date"]):
            _, exit_row = expected_trade_log([trade])
            drawdowns = [
                day["drawdown"]
                for day in expected_holding_days(trade)
                if day["drawdown"] is not None
            ]
            expected.append(
                {
                    name: trade[name]
                    for name in ("code", "indicator", "trade_no", "rows_held")
                }
                | {
                    name: exit_row[name]
                    for name in ("profit_r", "annual_r", "vol_r", "sharpe_r")
                }
                | {"worst_drawdown": max(drawdowns, default=None)}
            )
    assert_same_rows(queries.fair_value_trade_risk(spark, market), expected)


def test_leaderboard(spark, market):
    leaderboards = defaultdict(list)
    for trades, state in simulate_trades(market):
        if closed_trades := [
            trade for trade in trades if trade["exit_date"] and trade["entry_price"] > 0
        ]:
            drawdowns = [
                day["drawdown"]
                for trade in closed_trades
                for day in expected_holding_days(trade)
                if day["drawdown"] is not None
            ]
            row = {
                "code": state["code"],
                "indicator": state["indicator"],
                "trades": len(closed_trades),
            }
            for total_col, source_col in (
                ("wins", "took_profit"),
                ("stops", "stopped"),
                ("days_held", "rows_held"),
            ):
                row[total_col] = sum(trade[source_col] for trade in closed_trades)
            row["growth"] = math.prod(
                trade["exit_price"] / trade["entry_price"] for trade in closed_trades
            )
            leaderboards[state["code"]].append(row | {"worst_drawdown": max(drawdowns)})
    expected = [
        row | {"place": rank}
        for leaderboard in leaderboards.values()
        for rank, row in enumerate(
            sorted(
                leaderboard,
                key=lambda row: (-round(row["growth"], 9), row["indicator"]),
            ),
            1,
        )
    ]
    assert_same_rows(queries.indicator_leaderboard(spark, market), expected)


@pytest.mark.parametrize(
    "cut", [date(2000, 1, 1), date(2012, 12, 5), date(2012, 12, 31), date(2020, 1, 1)]
)
def test_resume_matches_full_run_for_any_cutoff_date(spark, market, cut):
    assert_same_rows(
        queries.backtest_resume_positions(spark, market, cut),
        [state for _, state in simulate_trades(market)],
    )


def test_resume_is_idempotent(spark, jumpy_market, tmp_path):
    prices_df = read_table(spark, jumpy_market, "price_fair")
    first_run_df = fair_value.resume_backtest(prices_df, str(tmp_path))
    assert_same_rows(fair_value.resume_backtest(prices_df, str(tmp_path)), first_run_df)


def load_closes_and_members(data_dir):
    bars = to_records(pq.read_table(f"{data_dir}/daily_bars.parquet"))
    closes = defaultdict(dict)
    members = defaultdict(set)
    for bar in bars:
        if (
            not bar["paused"]
            and (bar["open_price"] or 0) > 0
            and (bar["close_price"] or 0) > 0
        ):
            closes[bar["code"]][bar["bar_date"]] = bar["close_price"]
    quoted_codes = {bar["code"] for bar in bars}
    for entry in to_records(pq.read_table(f"{data_dir}/watch_lists.parquet")):
        members[entry["list_id"]] |= {entry["code"]} & quoted_codes
    return closes, members


def standard_terms(day):
    period = sum(day > date(year, 1, 1) for year in (2009, 2011, 2013))
    return {
        "buy": (0.003, 0.002, 0.001, 0.0003)[period],
        "sell": (0.004, 0.003, 0.002, 0.0013)[period],
        "minimum": 5.0,
    }


def simulate_pools(data_dir, starting_cash, get_rates=standard_terms):
    (closes, members), orders = load_closes_and_members(data_dir), defaultdict(list)
    for order in to_records(run_reference_query("crossover_orders", data_dir)):
        orders[order["order_date"]].append(order)
    for list_id, codes in members.items():
        cash, holdings = starting_cash, {}
        for day in sorted(orders):
            if not (
                daily_orders := [
                    order for order in orders[day] if order["code"] in codes
                ]
            ):
                continue
            start_value = cash + sum(
                n * closes[code][max(d for d in closes[code] if d < day)]
                for code, n in holdings.items()
            )
            rates = get_rates(day)
            for order in daily_orders:
                code, side, price = order["code"], order["side"], order["order_price"]
                shares = (
                    holdings.setdefault(code, max(start_value, 0) / len(codes) / price)
                    if side == "buy"
                    else holdings.pop(code)
                )
                amount = shares * price
                fee = max(rates["minimum"], amount * rates[side])
                cash += (amount if side == "sell" else -amount) - fee
                row = {
                    "list_id": list_id,
                    "code": code,
                    "order_date": day,
                    "side": side,
                    "order_price": price,
                }
                yield row | {
                    "start_value": start_value,
                    "shares": shares,
                    "amount": amount,
                    "fee": fee,
                }


@pytest.mark.parametrize("starting_cash", [100_000.0, 30.0])
def test_pool_accounts(spark, market, many_partitions, starting_cash):
    inputs = (
        read_table(spark, market, name)
        for name in ("watch_lists", "daily_bars", "price_fair")
    )
    expected = list(simulate_pools(market, starting_cash))
    assert starting_cash > 100 or any(row["start_value"] < 0 for row in expected)
    assert_same_rows(pools.backtest(*inputs, starting_cash=starting_cash), expected)


def test_pool_backtest_with_10_and_2000_codes(spark, tmp_path):
    rng = random.Random(11)
    codes = [f"{number:06}.SZ" for number in range(2000)]
    bar_keys = [
        (code, FIRST_DAY + timedelta(days=offset))
        for code in codes
        for offset in range(9)
    ]
    bars = [{"code": code, "bar_date": day, "paused": False} for code, day in bar_keys]
    price_rows = [
        {"line_no": n, "code": code, "price_date": str(day)}
        for n, (code, day) in enumerate(bar_keys)
    ]
    data_dir = write_tables(
        tmp_path,
        daily_bars=[
            bar | {"open_price": rng.uniform(2, 6), "close_price": rng.uniform(2, 6)}
            for bar in bars
        ],
        price_fair=[row | {"f_factor": 1.0, "bps_stock": 4.0} for row in price_rows],
        watch_lists=[
            {"list_id": size, "code": code}
            for size in (10, 2000)
            for code in codes[:size]
        ],
    )
    expected = list(simulate_pools(data_dir, 6e6))
    assert {
        row["fee"] > 5
        for row in expected
        if row["list_id"] == 2000 and row["side"] == "sell"
    } == {True, False}
    inputs = (read_table(spark, data_dir, name) for name in pools.POOL_TABLES)
    assert_same_rows(pools.backtest(*inputs, starting_cash=6e6), expected)


def simulate_equity(data_dir):
    """Yield the equity curve and orders of each pool."""
    (closes, members), dates_by_pool, orders = (
        load_closes_and_members(data_dir),
        defaultdict(list),
        defaultdict(list),
    )
    for action in to_records(run_reference_query("pool_daily_actions", data_dir)):
        dates_by_pool[action["list_id"]].append(action["bar_date"])
    for order in simulate_pools(data_dir, 1e5):
        orders[order["list_id"], order["order_date"]].append(order)
    for list_id, bar_dates in dates_by_pool.items():
        codes, cash, peak, holdings, last_closes, growth, curve = (
            members[list_id],
            1e5,
            1e5,
            {},
            {},
            {},
            [],
        )
        first_closes = {
            code: closes[code][min(closes[code])] for code in codes if closes[code]
        }
        for day in sorted(bar_dates):
            for code in (code for code in codes if day in closes[code]):
                last_closes[code], growth[code] = (
                    closes[code][day],
                    closes[code][day] / first_closes[code],
                )
            for order in orders[list_id, day]:
                is_buy = order["side"] == "buy"
                cash += (-order["amount"] if is_buy else order["amount"]) - order["fee"]
                holdings[order["code"]] = order["shares"] * is_buy
            holdings_value = sum(
                (shares * last_closes[code] for code, shares in holdings.items()), 0.0
            )
            peak = max(peak, cash + holdings_value)
            benchmark = 1e5 * sum(growth.get(code, 1) for code in codes) / len(codes)
            row = {
                "list_id": list_id,
                "bar_date": day,
                "cash": cash,
                "holdings_value": holdings_value,
            }
            curve.append(
                row
                | {
                    "total_value": cash + holdings_value,
                    "peak_value": peak,
                    "benchmark_value": benchmark,
                }
            )
        yield curve, [order for day in bar_dates for order in orders[list_id, day]]


def expected_performance_report(curve, orders):
    pool_returns, benchmark_returns = (
        [
            curr / prev - 1
            for prev, curr in pairwise([1e5, *(row[name] for row in curve)])
        ]
        for name in ("total_value", "benchmark_value")
    )
    total_return = curve[-1]["total_value"] / 1e5 - 1
    has_multiple_days = len(curve) > 1
    annual_return = (
        (1 + total_return) ** (250 / len(curve)) - 1 if total_return >= -1 else math.nan
    )
    volatility = (
        math.sqrt(250) * statistics.stdev(pool_returns)
        if has_multiple_days
        else math.nan
    )
    return {
        "list_id": curve[0]["list_id"],
        "n_days": len(curve),
        "total_r": total_return,
        "benchmark_r": curve[-1]["benchmark_value"] / 1e5 - 1,
        "annual_r": finite_or_none(annual_return),
        "vol_r": finite_or_none(volatility),
        "sharpe_r": finite_or_none(over(annual_return - 0.04, volatility)),
        "beta": (
            finite_or_none(
                over(
                    statistics.covariance(pool_returns, benchmark_returns),
                    statistics.variance(benchmark_returns),
                )
            )
            if has_multiple_days
            else None
        ),
        "peak_drawdown_r": max(
            1 - row["total_value"] / row["peak_value"] for row in curve
        ),
        "n_orders": len(orders),
        "fees": sum((order["fee"] for order in orders), 0.0),
    }


def test_equity_curves_and_benchmark_report(spark, market):
    simulated = list(simulate_equity(market))
    assert_same_rows(
        queries.pool_equity_curve(spark, market),
        [row for curve, _ in simulated for row in curve],
    )
    assert_same_rows(
        queries.pool_benchmark_report(spark, market),
        [expected_performance_report(*pool) for pool in simulated],
    )


def expected_positions(data_dir, get_rates):
    closes, _ = load_closes_and_members(data_dir)
    orders_by_holding = defaultdict(list)
    for order in simulate_pools(data_dir, 1e5, get_rates):
        orders_by_holding[order["list_id"], order["code"]].append(order)
    for (list_id, code), orders in orders_by_holding.items():
        for buy, sell in zip_longest(orders[::2], orders[1::2]):
            buy_date = buy["order_date"]
            sell_date = sell and sell["order_date"]
            proceeds = (
                sell["amount"]
                if sell
                else buy["shares"] * closes[code][max(closes[code])]
            )
            fees = buy["fee"] + (sell["fee"] if sell else 0)
            profit = proceeds - buy["amount"] - fees
            yield (
                {
                    "list_id": list_id,
                    "code": code,
                    "buy_date": buy_date,
                    "sell_date": sell_date,
                    "shares": buy["shares"],
                }
                | {
                    "cost": buy["amount"],
                    "proceeds": proceeds,
                    "buy_rate": get_rates(buy_date)["buy"],
                }
                | {
                    "sell_rate": sell_date and get_rates(sell_date)["sell"],
                    "fees": fees,
                    "net_profit": profit,
                }
                | {"net_r": finite_or_none(over(profit, buy["amount"]))}
            )


def test_position_profits(spark, data):
    assert_same_rows(
        queries.pool_position_profits(spark, data),
        list(expected_positions(data, standard_terms)),
    )


def test_position_profits_sum_to_pool_profit_with_weekly_rates(spark, jumpy_market):
    def get_weekly_rates(day):
        week = ((day - FIRST_DAY).days - 1) // 7
        return {"buy": week / 1e4, "sell": week / 5e3, "minimum": 20.0 * (week % 3)}

    rate_change_dates = [FIRST_DAY + timedelta(weeks=week) for week in range(14)]
    periods = [
        (day, *get_weekly_rates(day + timedelta(1)).values())
        for day in rate_change_dates
    ]
    inputs = [read_table(spark, jumpy_market, name) for name in pools.POOL_TABLES]
    schedule_df = spark.createDataFrame(periods, SCHEDULE_SCHEMA)
    positions = to_records(pools.position_profits(*inputs, schedule=schedule_df))
    profit_by_pool = defaultdict(float)
    assert_same_rows(
        positions, list(expected_positions(jumpy_market, get_weekly_rates))
    )
    for position in positions:
        profit_by_pool[position["list_id"]] += position["net_profit"]
    for pool in to_records(
        pool_reports.benchmark_report(*inputs, schedule=schedule_df)
    ):
        assert pool["total_r"] * 1e5 == pytest.approx(profit_by_pool[pool["list_id"]])


def expected_benchmark_comparison(curve, code, closes):
    benchmark_closes = [
        closes[
            max((day for day in closes if day <= row["bar_date"]), default=min(closes))
        ]
        for row in curve
    ]
    curve = [
        row | {"benchmark_value": 1e5 * (close / benchmark_closes[0])}
        for row, close in zip(curve, benchmark_closes)
    ]
    initial_row = {"total_value": 1e5, "benchmark_value": 1e5}
    report = expected_performance_report(curve, [])
    excess_returns = [
        curr["total_value"] / prev["total_value"]
        - curr["benchmark_value"] / prev["benchmark_value"]
        for prev, curr in pairwise([initial_row, *curve])
    ]
    tracking_error = (
        math.sqrt(250) * statistics.stdev(excess_returns)
        if len(excess_returns) > 1
        else math.nan
    )
    annual_return, beta = (
        math.nan if report[name] is None else report[name]
        for name in ("annual_r", "beta")
    )
    benchmark_annual_return = (1 + report["benchmark_r"]) ** (250 / len(curve)) - 1
    return (
        {"list_id": report["list_id"], "benchmark_code": code}
        | {
            name: report[name]
            for name in ("n_days", "total_r", "annual_r", "benchmark_r")
        }
        | {
            "benchmark_annual_r": benchmark_annual_return,
            "excess_r": report["total_r"] - report["benchmark_r"],
            "beta": report["beta"],
        }
        | {
            "alpha": finite_or_none(
                annual_return - 0.04 - beta * (benchmark_annual_return - 0.04)
            ),
            "tracking_error": finite_or_none(tracking_error),
        }
        | {
            "information_ratio": finite_or_none(
                over(annual_return - benchmark_annual_return, tracking_error)
            )
        }
    )


def test_alpha_report_with_default_short_history_and_unknown_benchmarks(spark, data):
    curves, (closes, _) = [
        curve for curve, _ in simulate_equity(data)
    ], load_closes_and_members(data)
    codes_by_bar_count = sorted(closes, key=lambda code: (-len(closes[code]), code))
    for requested_code, code in (
        (None, codes_by_bar_count[0]),
        (codes_by_bar_count[-2], codes_by_bar_count[-2]),
    ):
        expected = [
            expected_benchmark_comparison(curve, code, closes[code]) for curve in curves
        ]
        assert_same_rows(
            queries.pool_alpha_report(spark, data, requested_code), expected
        )
    pool_cols = ("list_id", "n_days", "total_r", "annual_r")
    expected_unknown = [
        {name: row[name] if name in pool_cols else None for name in row}
        | {"benchmark_code": "?"}
        for row in expected
    ]
    assert_same_rows(queries.pool_alpha_report(spark, data, "?"), expected_unknown)


@pytest.fixture
def crowded_market(tmp_path, monkeypatch):
    """Generate few codes shared by many pools. The small input fans out to 12,000 pool bars, enough for 40 tasks."""
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 300)
    rng = random.Random(17)
    codes = [f"{number:06}.SZ" for number in range(20)]
    bar_keys = [
        (code, FIRST_DAY + timedelta(days=offset))
        for code in codes
        for offset in range(15)
    ]
    bars = [{"code": code, "bar_date": day, "paused": False} for code, day in bar_keys]
    price_rows = [
        {"line_no": n, "code": code, "price_date": str(day)}
        for n, (code, day) in enumerate(bar_keys)
    ]
    return write_tables(
        tmp_path,
        daily_bars=[
            bar
            | {
                "open_price": rng.uniform(3.8, 4.2),
                "close_price": rng.uniform(3.8, 4.2),
            }
            for bar in bars
        ],
        price_fair=[row | {"f_factor": 1.0, "bps_stock": 4.0} for row in price_rows],
        watch_lists=[
            {"list_id": list_id, "code": code}
            for list_id in range(200)
            for code in rng.sample(codes, 4)
        ],
    )


def test_alpha_report_is_distributed_across_tasks(spark, crowded_market):
    (closes, _), code = load_closes_and_members(crowded_market), "000000.SZ"
    expected = [
        expected_benchmark_comparison(curve, code, closes[code])
        for curve, _ in simulate_equity(crowded_market)
    ]
    report_df = queries.pool_alpha_report(spark, crowded_market)
    assert_same_rows(report_df, expected)
    assert largest_task_share(report_df) < 0.1


def test_equity_curves_and_daily_actions_are_distributed_across_tasks(
    spark, crowded_market
):
    curves_df = queries.pool_equity_curve(spark, crowded_market)
    actions_df = queries.pool_daily_actions(spark, crowded_market)
    assert_same_rows(
        curves_df,
        [row for curve, _ in simulate_equity(crowded_market) for row in curve],
    )
    assert_same_rows(
        actions_df, run_reference_query("pool_daily_actions", crowded_market)
    )
    assert largest_task_share(curves_df) < 0.1 and largest_task_share(actions_df) < 0.1


def test_account_flows_and_benchmark_report_are_distributed_across_tasks(
    spark, crowded_market
):
    report_df = queries.pool_benchmark_report(spark, crowded_market)
    assert_same_rows(
        report_df,
        [
            expected_performance_report(*pool)
            for pool in simulate_equity(crowded_market)
        ],
    )
    watch_lists_df, bars_df, prices_df = (
        read_table(spark, crowded_market, name) for name in pools.POOL_TABLES
    )
    holdings_df = pools.compute_holdings(build_bars_with_orders(bars_df, prices_df))
    flows_df = pools.compute_account_flows(
        holdings_df,
        pools.build_pool_members(watch_lists_df, bars_df),
        pools.STARTING_CASH,
    )
    assert largest_task_share(flows_df) < 0.2 and largest_task_share(report_df) < 0.1


def test_small_pools_are_aggregated_without_extra_shuffle(
    spark, crowded_market, monkeypatch
):
    """Without salting, only two shuffles exceed the 800 pool entries: positions by pool group and changes by pool."""
    monkeypatch.setattr(joins, "SUBSCRIBERS_PER_SHARE", 1000)
    shuffle_record_counts = count_shuffle_records(
        queries.pool_benchmark_report(spark, crowded_market)
    )
    assert sum(count > 2500 for count in shuffle_record_counts) == 2


@pytest.mark.parametrize("small_pool_codes", [0, 2])
def test_report_ignores_duplicate_and_invalid_entries_for_any_pool_size(
    spark, jumpy_market, monkeypatch, small_pool_codes
):
    monkeypatch.setattr(pools, "SMALL_POOL_CODES", small_pool_codes, raising=False)
    watch_lists_df, bars_df, prices_df = (
        read_table(spark, jumpy_market, name) for name in pools.POOL_TABLES
    )
    invalid_df = make_dataframe(
        spark,
        "watch_lists",
        [{"list_id": 1}, {"list_id": 99}, {"list_id": 99, "code": ""}],
    )
    report_df = pool_reports.benchmark_report(
        watch_lists_df.union(watch_lists_df).union(invalid_df),
        bars_df.union(bars_df),
        prices_df,
    )
    assert_same_rows(
        report_df,
        [expected_performance_report(*pool) for pool in simulate_equity(jumpy_market)],
    )


@pytest.fixture
def broad_market(tmp_path, monkeypatch):
    """Generate many codes in few pools. The files are small but contain 6,000 bars, enough for 40 tasks."""
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 150)
    rng = random.Random(23)
    codes = [f"{number:06}.SZ" for number in range(600)]
    bar_keys = [
        (code, FIRST_DAY + timedelta(days=offset))
        for code in codes
        for offset in range(10)
    ]
    bars = [
        {"code": code, "bar_date": day, "paused": rng.random() < 0.2}
        for code, day in bar_keys
    ]
    price_rows = [
        {"line_no": n, "code": code, "price_date": str(day)}
        for n, (code, day) in enumerate(bar_keys)
    ]
    return write_tables(
        tmp_path,
        daily_bars=[
            bar
            | {
                "open_price": rng.uniform(3.8, 4.2),
                "close_price": rng.uniform(3.8, 4.2),
            }
            for bar in bars
        ],
        price_fair=[row | {"f_factor": 1.0, "bps_stock": 4.0} for row in price_rows],
        watch_lists=[{"list_id": n % 30, "code": code} for n, code in enumerate(codes)],
    )


def test_orders_and_holdings_are_distributed_across_tasks(spark, broad_market):
    with patch.object(
        pool_reports, "materialize", wraps=pool_reports.materialize
    ) as materialize_spy:
        curves_df = queries.pool_equity_curve(spark, broad_market)
    assert_same_rows(
        curves_df, [row for curve, _ in simulate_equity(broad_market) for row in curve]
    )
    bars_with_orders_df, holdings_df = (
        call.args[0] for call in materialize_spy.call_args_list
    )
    assert (
        largest_task_share(bars_with_orders_df) < 0.1
        and largest_task_share(holdings_df) < 0.1
    )


def test_benchmark_prices_are_distributed_across_tasks(spark, broad_market):
    with patch.object(
        pool_reports, "fan_out", wraps=pool_reports.fan_out
    ) as fan_out_spy:
        report_df = queries.pool_benchmark_report(spark, broad_market)
    assert_same_rows(
        report_df,
        [expected_performance_report(*pool) for pool in simulate_equity(broad_market)],
    )
    assert largest_task_share(fan_out_spy.call_args.args[0]) < 0.1


def test_walk_forward_selects_indicator_from_prior_years_only(spark, market):
    factors = defaultdict(list)
    years = defaultdict(set)
    for day in (
        day
        for trades, _ in simulate_trades(market)
        for trade in trades
        for day in expected_holding_days(trade)
    ):
        if day["day_return"] is not None and day["day_return"] > -1:
            factors[day["code"], day["indicator"], day["price_date"].year].append(
                1 + day["day_return"]
            )
    for row in to_records(run_reference_query("adjusted_fair_values", market)):
        years[row["code"]].add(row["price_date"].year)

    def compute_growth_by_indicator(code, year_range):
        factors_by_indicator = {
            name: [
                factor for year in year_range for factor in factors[code, name, year]
            ]
            for name in prices.INDICATORS
        }
        return {
            name: math.prod(daily_factors, start=1.0)
            for name, daily_factors in factors_by_indicator.items()
        }

    expected = []
    for code, year in (
        (code, year) for code in years for year in sorted(years[code])[1:]
    ):
        past_growth, test_growth = compute_growth_by_indicator(
            code, range(min(years[code]), year)
        ), compute_growth_by_indicator(code, [year])
        best = min(past_growth, key=lambda name: (-round(past_growth[name], 9), name))
        rank = 1 + sum(
            round(growth, 9) > round(test_growth[best], 9)
            for growth in test_growth.values()
        )
        expected.append(
            {
                "code": code,
                "test_year": year,
                "indicator": best,
                "past_growth": past_growth[best],
                "test_growth": test_growth[best],
            }
            | {
                "days_held": len(factors[code, best, year]),
                "mean_growth": sum(test_growth.values()) / 7,
                "test_place": rank,
            }
        )
    assert_same_rows(queries.indicator_walk_forward(spark, market), expected)


def test_ingested_price_files_produce_same_backtest_results(
    spark, jumpy_market, tmp_path
):
    rows_by_code = defaultdict(list)
    for record in to_records(pq.read_table(f"{jumpy_market}/price_fair.parquet")):
        rows_by_code[record["code"]].append(
            [record[column] for column in price_files.RAW_COLUMNS.values()]
        )
    (tmp_path / "raw").mkdir()
    for code, rows in rows_by_code.items():
        with open(tmp_path / "raw" / f"{code}.csv", "w", newline="") as file:
            csv.writer(file).writerows([price_files.RAW_COLUMNS, *rows])

    price_files.ingest_price_files(spark, f"{tmp_path}/raw", f"{tmp_path}/prices")
    ingested_df = price_files.read_price_lines(spark, f"{tmp_path}/prices")
    assert all(
        rows_by_code[row["code"]][row["file_line"] - 1][0] == str(row["price_date"])
        for row in to_records(ingested_df)
    )
    assert_same_rows(
        fair_value.trades(ingested_df), queries.fair_value_trades(spark, jumpy_market)
    )
    watch_lists_df, bars_df = (
        read_table(spark, jumpy_market, name) for name in ("watch_lists", "daily_bars")
    )
    assert_same_rows(
        pools.backtest(watch_lists_df, bars_df, ingested_df),
        list(simulate_pools(jumpy_market, pools.STARTING_CASH)),
    )


@pytest.mark.parametrize(
    "name",
    [
        "adjusted_fair_values",
        "fair_value_crossings",
        "crossover_orders",
        "ema_crossover_signals",
        "pool_daily_actions",
    ],
)
def test_queries_match_reference_sql_on_edge_case_prices(spark, jumpy_market, name):
    assert_same_rows(
        getattr(queries, name)(spark, jumpy_market),
        run_reference_query(name, jumpy_market),
    )


def compute_single_series_trades(spark, *daily_prices):
    price_rows = [
        {
            "line_no": n,
            "code": "000001.SZ",
            "price_date": str(FIRST_DAY + timedelta(days=n)),
            "f_factor": 1.0,
        }
        | {"price": close, "price_f": close, "epv": fair}
        for n, (close, fair) in enumerate(daily_prices)
    ]
    return fair_value.trades(make_dataframe(spark, "price_fair", price_rows), ["epv"])


def test_stop_loss_and_reentry_can_occur_on_same_day(spark):
    trades_df = compute_single_series_trades(
        spark, (9, 10), (11, 10), (12, 13), (14, 13), (13, 14), (8, 7)
    )
    assert to_sorted_tuples(
        trades_df, "trade_no", "entry_price", "stop_price", "exit_price", "stopped"
    ) == [
        (1, 11.0, 0.0, 12.0, False),
        (2, 14.0, 12.0, 8.0, True),
        (3, 8.0, 13.0, None, None),
    ]


def test_exit_can_be_both_take_profit_and_stop_loss(spark):
    trades_df = compute_single_series_trades(
        spark, (9, 10), (11, 10), (12, 13), (5, 4), (6, 7)
    )
    assert to_sorted_tuples(
        trades_df.filter("trade_no = 2"), "took_profit", "stopped"
    ) == [(True, True)]


def test_commission_rate_takes_effect_day_after_change_date(spark):
    orders_df = spark.sql(
        "SELECT 'buy' AS side, explode(array(DATE '2013-01-01', DATE '2013-01-02')) AS day"
    )
    fees = to_sorted_tuples(
        with_commission_rates(orders_df, "day").selectExpr("day", commission_sql("1e5"))
    )
    assert [fee for _, fee in fees] == pytest.approx([100, 30])


def test_order_before_first_commission_period_raises(spark):
    schedule_df = spark.createDataFrame(
        [(date(2013, 1, 1), 0.1, 0.1, 5.0)], SCHEDULE_SCHEMA
    )
    with pytest.raises(Exception, match="No commission rate for a sell on 2013-01-01"):
        with_commission_rates(
            spark.sql("SELECT 'sell' AS side, DATE '2013-01-01' AS day"),
            "day",
            schedule_df,
        ).collect()


def test_unknown_indicator_raises(spark):
    with pytest.raises(ValueError, match="moon_phase"):
        prices.adjust_prices(make_dataframe(spark, "price_fair", []), ["moon_phase"])


def test_trade_log_is_overwritten_on_rerun_and_readable_by_code(
    spark, jumpy_market, tmp_path
):
    price_files.write_price_lines(
        read_table(spark, jumpy_market, "price_fair"), f"{tmp_path}/prices"
    )
    performance.run_backtest(spark, f"{tmp_path}/prices", f"{tmp_path}/log")
    performance.run_backtest(
        spark, f"{tmp_path}/prices", f"{tmp_path}/log", ["epv"], buckets=1000
    )

    trade_log = BucketedCsvExport(spark, f"{tmp_path}/log")
    assert to_sorted_tuples(trade_log.read().select("indicator").distinct()) == [
        ("epv",)
    ]
    code = trade_log.read().first().code
    assert_same_rows(
        trade_log.read_code(code), trade_log.read().filter(f"code = '{code}'")
    )
    assert len(trade_log.read_code(code).inputFiles()) == 1
    assert (
        len(trade_log.read().inputFiles())
        == trade_log.read().select("code").distinct().count()
        > 1
    )
    assert all(
        file.read_text().startswith("code,indicator,")
        for file in Path(trade_log.path).rglob("*.csv")
    )

"""Backtest the crossover strategy on stock pools. Each watch list is a pool with its own account."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerloom.functions.numbers import safe_divide
from ledgerloom.operators.joins import (
    fan_out,
    estimate_join_partitions,
    join_per_key_aggregate,
)
from ledgerloom.operators.per_key import aggregate_by_key
from ledgerloom.plans.backtest.commissions import commission_sql, with_commission_rates
from ledgerloom.plans.backtest.crossover import (
    DAILY_WINDOW_SPEC,
    DEFAULT_INDICATOR,
    build_bars_with_orders,
    generate_orders,
)
from ledgerloom.workspace import materialize

STARTING_CASH = 100_000.0
# Input table names, in the argument order used by this module's functions.
POOL_TABLES = ("watch_lists", "daily_bars", "price_fair")
# Target number of accounts per bucket (the `team` column), compounded together in one task. Large pools reduce it.
ACCOUNTS_PER_TEAM = 256
# Up to this many codes, twenty years of daily price moves and positions fit in one task without pre-aggregation.
SMALL_POOL_CODES = 50


def summarise_daily_actions(
    watch_lists: DataFrame,
    bars: DataFrame,
    lines: DataFrame,
    indicator: str = DEFAULT_INDICATOR,
) -> DataFrame:
    """Return order counts, open position counts and a no-action flag for each pool and quoted day."""
    quote_days = bars.selectExpr("code", "bar_date", "0 AS change")
    position_changes = generate_orders(bars, lines, indicator).selectExpr(
        "code", "order_date", "IF(side = 'buy', 1, -1)"
    )
    code_days = aggregate_by_key(
        quote_days.union(position_changes), ["code", "bar_date"], change="sum(change)"
    )
    members = watch_lists.distinct()
    group_keys = ["list_id", "bar_date"]
    num_partitions = estimate_join_partitions(bars, members, ["code"])
    pool_days = aggregate_by_key(
        fan_out(
            code_days, members, ["code"], spread_by="bar_date", tasks=num_partitions
        ).repartition(num_partitions, *group_keys),
        group_keys,
        buys="count_if(change > 0)",
        sells="count_if(change < 0)",
    )
    return pool_days.repartition(num_partitions, "list_id").selectExpr(
        "*",
        "sum(buys - sells) OVER (PARTITION BY list_id ORDER BY bar_date ROWS UNBOUNDED PRECEDING) AS open_positions",
        "buys + sells = 0 AS no_action",
    )


def backtest(
    watch_lists: DataFrame,
    bars: DataFrame,
    lines: DataFrame,
    indicator: str = DEFAULT_INDICATOR,
    starting_cash: float = STARTING_CASH,
    schedule: DataFrame | None = None,
) -> DataFrame:
    """Return each pool's orders, with equal-weight sizing based on the account's start-of-day value.

    ``schedule`` is a table of effective-dated commission rates and defaults to the standard schedule.
    """
    holdings = materialize(
        compute_holdings(build_bars_with_orders(bars, lines, indicator), schedule)
    )
    pool_members = build_pool_members(watch_lists, bars)
    join_keys = ["list_id", "day", "entry_day"]
    order_flows = compute_account_flows(holdings, pool_members, starting_cash).filter(
        "n_orders > 0"
    )
    return (
        fan_out(
            holdings.filter("side IS NOT NULL"),
            pool_members.select("list_id", "code"),
            ["code"],
            spread_by="day",
        )
        .join(
            aggregate_by_key(
                order_flows,
                join_keys,
                start_value="max(start_value)",
                stake="max(stake)",
            ),
            join_keys,
        )
        .selectExpr(
            "list_id",
            "code",
            "date_from_unix_date(day) AS order_date",
            "side",
            "open_price AS order_price",
            "start_value",
            "stake / entry_price AS shares",
            "IF(side = 'buy', stake, stake / entry_price * open_price) AS amount",
            "rate",
            "minimum_fee",
        )
        .selectExpr(
            "* EXCEPT (rate, minimum_fee)", f"{commission_sql('amount')} AS fee"
        )
    )


def position_profits(
    watch_lists: DataFrame,
    bars: DataFrame,
    lines: DataFrame,
    indicator: str = DEFAULT_INDICATOR,
    starting_cash: float = STARTING_CASH,
    schedule: DataFrame | None = None,
) -> DataFrame:
    """Return each pool's positions, from buy to sell, with profit net of fees. The profits sum to the pool's gain.

    Open positions are valued at the code's last close and incur no sell fee. Buys are matched to sells once per code,
    before the fan-out join to pools.
    """
    holdings = materialize(
        compute_holdings(build_bars_with_orders(bars, lines, indicator), schedule)
    )
    pool_members = build_pool_members(watch_lists, bars)
    order_struct = (
        "struct(date_from_unix_date(day) AS date, open_price, rate, minimum_fee)"
    )
    side_aggs = {
        side: f"max(IF(side = '{side}', {order_struct}, NULL))"
        for side in ("buy", "sell")
    }
    positions = aggregate_by_key(
        holdings,
        ["code", "entry_day"],
        **side_aggs,
        last_close="max_by(close_price, day)",
    )
    entry_flows = compute_account_flows(holdings, pool_members, starting_cash).filter(
        "day = entry_day"
    )
    buy_fee = commission_sql("cost", "buy.rate", "buy.minimum_fee")
    sell_fee = commission_sql("proceeds", "sell.rate", "sell.minimum_fee")
    return (
        fan_out(
            positions,
            pool_members.select("list_id", "code"),
            ["code"],
            spread_by="entry_day",
        )
        .join(
            aggregate_by_key(entry_flows, ["list_id", "entry_day"], cost="max(stake)"),
            ["list_id", "entry_day"],
        )
        .selectExpr(
            "*",
            "cost / buy.open_price * coalesce(sell.open_price, last_close) AS proceeds",
        )
        .selectExpr(
            "list_id",
            "code",
            "buy.date AS buy_date",
            "sell.date AS sell_date",
            "cost / buy.open_price AS shares",
            "cost",
            "proceeds",
            "buy.rate AS buy_rate",
            "sell.rate AS sell_rate",
            f"{buy_fee} + coalesce({sell_fee}, 0) AS fees",
        )
        .selectExpr("*", "proceeds - cost - fees AS net_profit")
        .selectExpr("*", f"{safe_divide('net_profit', 'cost')} AS net_r")
    )


def build_pool_members(watch_lists: DataFrame, bars: DataFrame) -> DataFrame:
    """Return each watch list's quoted codes, with its ``pool_size`` and hash bucket assignment.

    ``team`` is the bucket id, ``seat`` is the pool's index in that bucket, and ``seats`` is the bucket's pool count.
    """
    members = materialize(
        join_per_key_aggregate(
            watch_lists.distinct(),
            bars.select("code").distinct(),
            ["code"],
            "left_semi",
        )
    )
    pool_sizes = aggregate_by_key(members, ["list_id"], pool_size="count(*)")
    num_buckets = max(
        estimate_join_partitions(bars, members, ["code"]),
        pool_sizes.count() // ACCOUNTS_PER_TEAM,
    )
    bucketed_pools = pool_sizes.selectExpr(
        "*", f"pmod(xxhash64(list_id), {num_buckets}) AS team"
    ).selectExpr(
        "*",
        "row_number() OVER (PARTITION BY team ORDER BY list_id) - 1 AS seat",
        "count(*) OVER (PARTITION BY team) AS seats",
    )
    return materialize(join_per_key_aggregate(members, bucketed_pools, ["list_id"]))


def split_by_pool_size(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into those from pools with more than ``SMALL_POOL_CODES`` codes and all remaining rows."""
    is_large = f"pool_size > {SMALL_POOL_CODES}"
    return rows.filter(is_large), rows.filter(f"({is_large}) IS NOT TRUE")


def compute_holdings(
    bars_with_orders: DataFrame, schedule: DataFrame | None = None
) -> DataFrame:
    """Return the bars from each buy through its sell, with the daily gain, cash flow and fee per unit of stake."""
    latest_buy = "last_value(IF(side = 'buy', struct(unix_date(bar_date) AS day, open_price AS price), NULL), true)"
    price_change = "IF(side = 'sell', open_price, close_price) - IF(side = 'buy', open_price, previous_close)"
    holdings = bars_with_orders.selectExpr(
        "*",
        f"{latest_buy} OVER ({DAILY_WINDOW_SPEC}) AS entry",
        f"last_value(side, true) OVER ({DAILY_WINDOW_SPEC}) AS latest_side",
        f"lag(close_price) OVER ({DAILY_WINDOW_SPEC}) AS previous_close",
    ).filter("latest_side = 'buy' OR side = 'sell'")
    return with_commission_rates(holdings, "bar_date", schedule).selectExpr(
        "code",
        "unix_date(bar_date) AS day",
        "side",
        "open_price",
        "close_price",
        "rate",
        "minimum_fee",
        "entry.day AS entry_day",
        "entry.price AS entry_price",
        f"({price_change}) / entry.price AS gain_per_stake",
        "CASE side WHEN 'buy' THEN -1 WHEN 'sell' THEN open_price / entry.price ELSE 0 END AS cash_per_stake",
        "IF(side IS NULL, 0, rate * (open_price / entry.price)) AS fee_per_stake",
    )


def compute_account_flows(
    held: DataFrame, pool_members: DataFrame, starting_cash: float
) -> DataFrame:
    """Return each pool's daily position flows, with the account's ``start_value`` and the ``stake`` per position.

    A pool's buys on the same day all get the same stake, and earnings per unit of stake are independent of the
    account, so they are computed once per code. Large pools are pre-aggregated by day, entry day and fee rate, leaving
    at most one row per (day, entry day) pair plus one per sell. Small pools skip pre-aggregation because it would add
    a shuffle and save few rows. Only the day-to-day compounding is sequential.
    """
    num_partitions = estimate_join_partitions(held, pool_members, ["code"])
    positions = fan_out(
        held, pool_members, ["code"], spread_by="day", tasks=num_partitions
    ).selectExpr(
        "*",
        "IF(side IS NULL, 0, 1) AS n_orders",
        "CASE side WHEN 'buy' THEN 1 WHEN 'sell' THEN -1 ELSE 0 END AS n_opened",
    )
    large_pool_positions, small_pool_positions = split_by_pool_size(positions)
    large_pool_flows = aggregate_by_key(
        large_pool_positions.repartition(num_partitions, "list_id", "day"),
        [
            "list_id",
            "pool_size",
            "team",
            "seat",
            "seats",
            "day",
            "entry_day",
            "fee_per_stake",
        ],
        gain_per_stake="sum(gain_per_stake)",
        cash_per_stake="sum(cash_per_stake)",
        n_orders="sum(n_orders)",
        minimum_fee="max(minimum_fee)",
        n_opened="sum(n_opened)",
    )
    flows = large_pool_flows.union(
        small_pool_positions.select(large_pool_flows.columns)
    )
    first_day, last_day = held.selectExpr("min(day)", "max(day)").first()
    return _compound_account_values(
        flows, starting_cash, range(first_day or 0, (last_day or 0) + 1), num_partitions
    )


def _compound_account_values(
    flows: DataFrame, starting_cash: float, day_range: range, tasks: int
) -> DataFrame:
    """Compound each bucket's accounts in one vectorised step per day, keeping only start-of-day values as history."""

    def compound_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_bucket = current_day = account_values = start_values_by_day = None
        for batch in batches:
            columns = {name: batch[name].to_numpy() for name in batch.column_names}
            start_value, stake = np.empty((2, batch.num_rows))
            boundaries = [
                0,
                *(
                    np.flatnonzero(np.diff(columns["team"]) | np.diff(columns["day"]))
                    + 1
                ),
                batch.num_rows,
            ]
            for start, end in zip(boundaries, boundaries[1:]):
                if columns["team"][start] != current_bucket:
                    current_bucket = columns["team"][start]
                    current_day = None
                    account_values = np.full(
                        columns["seats"][start], float(starting_cash)
                    )
                    start_values_by_day = np.empty(
                        (len(day_range), len(account_values))
                    )
                if columns["day"][start] != current_day:
                    current_day = columns["day"][start]
                    start_values_by_day[current_day - day_range.start] = account_values
                rows = slice(start, end)
                account_idx = columns["seat"][rows]
                start_value[rows] = start_values_by_day[
                    current_day - day_range.start, account_idx
                ]
                value_at_entry = start_values_by_day[
                    columns["entry_day"][rows] - day_range.start, account_idx
                ]
                stake[rows] = np.maximum(value_at_entry, 0) / columns["pool_size"][rows]
                fee_per_order = np.maximum(
                    columns["minimum_fee"][rows],
                    stake[rows] * columns["fee_per_stake"][rows],
                )
                fees = columns["n_orders"][rows] * fee_per_order
                account_values += np.bincount(
                    account_idx,
                    stake[rows] * columns["gain_per_stake"][rows] - fees,
                    len(account_values),
                )
            yield batch.append_column(
                "start_value", pa.array(start_value)
            ).append_column("stake", pa.array(stake))

    partitioned_flows = flows.repartitionById(tasks, flows["team"].cast("int"))
    sorted_flows = partitioned_flows.sortWithinPartitions(
        "team", "day", "entry_day", "fee_per_stake"
    )
    return sorted_flows.mapInArrow(
        compound_partition,
        f"{flows.schema.toNullable().toDDL()}, start_value double, stake double",
    )

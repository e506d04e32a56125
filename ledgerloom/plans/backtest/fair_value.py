"""The fair-value strategy: buy when the price crosses above fair value, take profit when it crosses back below.

Each trade also has a stop loss at the last trough seen during an earlier trade. Trades therefore depend on earlier
ones, so only this step processes a series sequentially. Spark deduplicates prices to one row per day and partitions
them by code; all indicators for a code share one task and one copy of its prices.
"""

from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, fields
from datetime import date

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerloom.plans.backtest.prices import INDICATORS, adjust_prices
from ledgerloom.sources.tables import create_report_df
from ledgerloom.sources.versioned_table import VersionedTable

TRADE_SCHEMA = """
    code string, indicator string, trade_no int, entry_date date, entry_price double, stop_price double,
    exit_date date, exit_price double, exit_low double, exit_high double, took_profit boolean, stopped boolean,
    rows_held int"""
HELD_DAYS_SCHEMA = """
    unadjusted_entry_price double,
    held array<struct<price_date date, price_f double, previous_price double, peak double>>"""
POSITION_SCHEMA = """
    code string, indicator string, last_date date, last_price double, last_fair double, trades int,
    entry_date date, entry_price double, stop_price double, low double, high double"""


@dataclass
class Position:
    """The state of one series, carried from day to day. The entry fields are None while the position is flat.

    ``low`` and ``high`` are the extremes of the latest dip below and rally above fair value seen while holding.
    """

    last_date: date | None = None
    last_price: float | None = None
    last_fair: float | None = None
    trades: int = 0
    entry_date: date | None = None
    entry_price: float | None = None
    stop_price: float | None = None
    low: float = 0.0
    high: float = 0.0

    def advance(self, daily_prices: pa.Table, indicator: str) -> Iterator[dict]:
        """Update the state over ``daily_prices``, yielding each trade held with its entry and exit row indices."""
        prices = daily_prices["price_f"]
        fair_values = daily_prices[indicator]
        prices_with_last = np.append(
            np.array(self.last_price, float), prices.to_numpy()
        )
        # 1 above fair value, 0 at it, -1 below. Missing values give NaN, for which the comparisons below are false.
        signs = np.sign(
            prices_with_last
            - np.append(np.array(self.last_fair, float), fair_values.to_numpy())
        )
        entry_rows = np.flatnonzero(
            (prices_with_last[:-1] > 0) & (signs[:-1] <= 0) & (signs[1:] > 0)
        ).tolist()
        closes = prices_with_last[1:].tolist()
        spread_signs = signs.tolist()

        min_entry_row = -1
        for row in entry_rows if self.entry_date is None else [-1, *entry_rows]:
            if row < min_entry_row:
                continue
            if row >= 0:
                self.trades += 1
                self.entry_date, self.entry_price = (
                    daily_prices["price_date"][row].as_py(),
                    closes[row],
                )
                self.stop_price = self.low
            trade = self._hold(row, closes, spread_signs)
            min_entry_row = trade["last_row"] + (self.entry_date is not None)
            yield trade
        if closes:
            self.last_date = daily_prices["price_date"][-1].as_py()
            self.last_price, self.last_fair = (
                prices[-1].as_py(),
                fair_values[-1].as_py(),
            )

    def _hold(
        self, entry_row: int, closes: list[float], spread_signs: list[float]
    ) -> dict:
        entry = self.entry_price
        stop = self.stop_price
        low = self.low
        high = self.high
        trade = {
            "trade_no": self.trades,
            "entry_date": self.entry_date,
            "entry_price": entry,
            "stop_price": stop,
        }
        row = entry_row
        for row in range(entry_row + 1, len(closes)):
            close = closes[row]
            prev_sign = spread_signs[row]
            sign = spread_signs[row + 1]
            if sign < 0:
                low = close if prev_sign > 0 else min(low or close, close)
            elif sign > 0:
                high = close if prev_sign < 0 else max(high or close, close)
            took_profit = sign < 0 <= prev_sign and close > entry
            if took_profit or close < stop:
                trade.update(
                    exit_row=row, exit_price=close, exit_low=low, exit_high=high
                )
                trade.update(
                    took_profit=took_profit,
                    stopped=close < stop,
                    rows_held=row - entry_row,
                )
                self.entry_date = self.entry_price = self.stop_price = None
                break
        self.low, self.high = low, high
        return trade | {"entry_row": entry_row, "last_row": row}


def trades(
    price_lines: DataFrame,
    indicators: Sequence[str] = INDICATORS,
    held_days: bool = False,
) -> DataFrame:
    """Return one row per round-trip trade for each code and indicator. Open trades have null exit columns.

    With ``held_days``, each trade also lists the days held after entry, so downstream steps avoid a range join.
    """
    schema = StructType.fromDDL(
        f"{TRADE_SCHEMA}, {HELD_DAYS_SCHEMA}" if held_days else TRADE_SCHEMA
    )
    arrow_schema = to_arrow_schema(schema)

    def simulate_trades(daily_prices: pa.Table) -> pa.Table:
        daily_prices = daily_prices.sort_by("price_date")
        code = daily_prices["code"][0].as_py()
        records = [
            trade | {"code": code, "indicator": indicator}
            for indicator in indicators
            for trade in Position().advance(daily_prices, indicator)
        ]
        if not records:
            return arrow_schema.empty_table()
        columns = {
            name: [trade.get(name) for trade in records]
            for name in (*schema.names, "entry_row", "exit_row")
        }
        columns["exit_date"] = daily_prices["price_date"].take(
            pa.array(columns["exit_row"], pa.int32())
        )
        if held_days:
            columns["unadjusted_entry_price"] = daily_prices["price"].take(
                columns["entry_row"]
            )
            columns["held"] = _build_held_days_array(daily_prices, records)
        return pa.table(columns, arrow_schema)

    return (
        adjust_prices(price_lines, indicators)
        .groupBy("code")
        .applyInArrow(simulate_trades, schema)
    )


def _build_held_days_array(
    daily_prices: pa.Table, trade_records: list[dict]
) -> pa.ListArray:
    prices = daily_prices["price_f"].to_numpy()
    spans = [
        np.arange(trade["entry_row"], trade["last_row"] + 1) for trade in trade_records
    ]
    row_indices = np.concatenate([span[1:] for span in spans])
    held = pa.table(
        {
            "price_date": daily_prices["price_date"].take(row_indices),
            "price_f": daily_prices["price_f"].take(row_indices),
            "previous_price": daily_prices["price_f"].take(row_indices - 1),
            "peak": np.concatenate(
                [np.fmax.accumulate(prices[span])[1:] for span in spans]
            ),
        }
    )
    values = pa.StructArray.from_arrays(
        [column.combine_chunks() for column in held.columns], held.column_names
    )
    return pa.ListArray.from_arrays(
        np.cumsum([0, *(len(span) - 1 for span in spans)], dtype=np.int32), values
    )


def advance_positions(
    positions: DataFrame, price_lines: DataFrame, indicators: Sequence[str] = INDICATORS
) -> DataFrame:
    """Return each series' :class:`Position` after the new ``price_lines``, skipping dates already processed."""
    schema = StructType.fromDDL(POSITION_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def update_state(
        key: tuple[pa.Scalar], state: pa.Table, prices: pa.Table
    ) -> pa.Table:
        prices = prices.sort_by("price_date")
        by_indicator = {
            row["indicator"]: Position(*(row[f.name] for f in fields(Position)))
            for row in state.to_pylist()
        }
        for indicator in indicators if prices.num_rows else ():
            position = by_indicator.setdefault(indicator, Position())
            new_rows = (
                prices.filter(pc.greater(prices["price_date"], position.last_date))
                if position.last_date
                else prices
            )
            list(position.advance(new_rows, indicator))
        rows = [
            {"code": key[0].as_py(), "indicator": name, **asdict(position)}
            for name, position in by_indicator.items()
        ]
        return pa.Table.from_pylist(rows, arrow_schema)

    prices_by_code = adjust_prices(price_lines, indicators).groupBy("code")
    return (
        positions.groupBy("code")
        .cogroup(prices_by_code)
        .applyInArrow(update_state, schema)
    )


def resume_backtest(
    price_lines: DataFrame, state_folder: str, indicators: Sequence[str] = INDICATORS
) -> DataFrame:
    """Resume from the positions in ``state_folder``, if any, then save and return the updated positions."""
    spark = price_lines.sparkSession
    state_table = VersionedTable(spark, state_folder)
    saved_positions = (
        state_table.read()
        if state_table.exists()
        else create_report_df(spark, [], POSITION_SCHEMA)
    )
    state_table.replace(advance_positions(saved_positions, price_lines, indicators))
    return state_table.read().selectExpr(
        "code",
        "indicator",
        "last_date",
        "trades",
        "entry_date IS NOT NULL AS holding",
        "entry_date",
        "entry_price",
        "stop_price",
        "low",
        "high",
    )

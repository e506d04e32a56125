"""Compute crossover signals from a stream of daily bars using keyed state.

A bar's signal depends only on whether it and the preceding bars closed above or below fair value. The state store
holds this history per code as a :class:`Track`, a few hundred bytes for years of trading. A new bar, even a late one,
can therefore be inserted and evaluated without reading earlier bars. An old bar's prices are looked up, from its month
partition of the bar log, only when a late bar turns it into a signal.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ledgerloom.plans.backtest.crossover import DEFAULT_INDICATOR, with_fair_value
from ledgerloom.plans.backtest.prices import filter_trading_bars
from ledgerloom.sources.append_log import AppendLog
from ledgerloom.sources.settings import get_or_init_setting
from ledgerloom.sources.tables import create_report_df
from ledgerloom.sources.versioned_table import VersionedTable, keep_latest
from ledgerloom.streaming.runner import StreamRun, foreach_batch_sink
from ledgerloom.workspace import materialize

BAR_SCHEMA = (
    "code string, bar_date date, close_price double, fair_value double, month date"
)
SIGNAL_SCHEMA = (
    "code string, signal_date date, side string, close_price double, fair_value double"
)

_BAR_KEY = ["code", "bar_date"]
_MONTH_SQL = "trunc(bar_date, 'month') AS month"
_STATE_SCHEMA = "first_day int, stances binary"
# A change with a null side retracts that day's signal.
_SIGNAL_CHANGE_SCHEMA = (
    "code string, day int, side string, close_price double, fair_value double"
)
_MISSING_BAR_SENTINEL = -128


@dataclass(frozen=True)
class Track:
    """A code's daily signs from ``first_day``: 1 above fair value, -1 below, 0 neither, or ``_MISSING_BAR_SENTINEL``."""

    first_day: int
    stances: np.ndarray

    @classmethod
    def restore(cls, first_day: int, compressed: bytes) -> "Track":
        return cls(first_day, np.frombuffer(zlib.decompress(compressed), np.int8))

    def packed(self) -> tuple[int, bytes]:
        return self.first_day, zlib.compress(self.stances.tobytes())

    def with_bars(self, days: np.ndarray, stances: np.ndarray) -> "Track":
        pad_before = self.first_day - days.min()
        pad_after = days.max() + 1 - self.first_day - len(self.stances)
        padded = np.pad(
            self.stances,
            (max(pad_before, 0), max(pad_after, 0)),
            constant_values=_MISSING_BAR_SENTINEL,
        )
        first_day = int(min(self.first_day, days.min()))
        padded[days - first_day] = stances
        return Track(first_day, padded)

    def signals(self) -> dict[int, str]:
        """Return the side of each crossover that changes the position, keyed by day. The initial position is flat."""
        traded_offsets = np.flatnonzero(self.stances != _MISSING_BAR_SENTINEL)
        crossover_offsets = traded_offsets[1:][
            self.stances[traded_offsets[1:]] * self.stances[traded_offsets[:-1]] < 0
        ]
        signal_offsets = crossover_offsets[
            np.diff(self.stances[crossover_offsets], prepend=-1) != 0
        ]
        return {
            self.first_day + int(offset): "buy" if self.stances[offset] > 0 else "sell"
            for offset in signal_offsets
        }


def monitor_crossovers(
    run: StreamRun, price_lines: DataFrame, indicator: str | None = None
) -> DataFrame:
    """Maintain the ``results`` table of crossover signals for a stream of bars against the static ``price_lines``.

    One query adds fair values, reading only the price lines in the batch's date range, and appends to the ``bars`` log.
    A second, stateful query consumes that log. The ``indicator`` is fixed on an output folder's first run.
    """
    indicator = get_or_init_setting(
        run.spark, run.output, "indicator", indicator, DEFAULT_INDICATOR
    )
    bar_log = AppendLog(
        run.spark, f"{run.output}/bars", BAR_SCHEMA, _BAR_KEY, ["month"]
    )

    def append_priced_bars(batch: DataFrame, _: str) -> None:
        """Append bars with their fair values. Duplicates leave the state unchanged, so no deduplication is needed."""
        min_date, max_date = batch.selectExpr(
            "string(min(bar_date))", "string(max(bar_date))"
        ).first()
        priced = with_fair_value(
            filter_trading_bars(batch),
            price_lines.where(F.col("price_date").between(min_date, max_date)),
            indicator,
        )
        bar_log.append(priced.selectExpr("*", _MONTH_SQL))

    def upsert_signals(batch: DataFrame, batch_name: str) -> None:
        _get_results_table(run.spark, run.output).upsert(
            _fill_missing_prices(materialize(batch), bar_log), batch_name
        )

    changes = (
        run.follow(bar_log)
        .selectExpr(
            "*",
            "unix_date(bar_date) AS day",
            "int(coalesce(sign(close_price - fair_value), 0)) AS stance",
        )
        .drop("bar_date")
        .groupBy("code")
        .applyInPandasWithState(
            _update_signal_state,
            _SIGNAL_CHANGE_SCHEMA,
            _STATE_SCHEMA,
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )
    run.process_in_turn(
        bars=foreach_batch_sink(run.read("daily_bars"), append_priced_bars),
        signals=foreach_batch_sink(changes, upsert_signals),
    )
    return read_signals(run.spark, run.output)


def read_signals(spark: SparkSession, output: str) -> DataFrame:
    """Read the table maintained by :func:`monitor_crossovers`. Safe to call while the stream is running."""
    results = _get_results_table(spark, output)
    return (
        results.read().where("side IS NOT NULL")
        if results.exists()
        else create_report_df(spark, [], SIGNAL_SCHEMA)
    )


def _get_results_table(spark: SparkSession, output: str) -> VersionedTable:
    return VersionedTable(
        spark, f"{output}/results", merge=keep_latest(["code", "signal_date"])
    )


def _update_signal_state(
    key: tuple[str], batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Merge one code's bars into its state and emit a row for each day whose signal changed."""
    prices = {}
    track = Track.restore(*state.get) if state.exists else None
    old_signals = track.signals() if track else {}
    for bars in batches:
        days = bars["day"].to_numpy()
        track = (track or Track(int(days[0]), np.zeros(0, np.int8))).with_bars(
            days, bars["stance"].to_numpy()
        )
        prices.update(zip(days.tolist(), zip(bars["close_price"], bars["fair_value"])))
    state.update(track.packed())

    new_signals = track.signals()
    if changed_days := {day for day, _ in old_signals.items() ^ new_signals.items()}:
        rows = [
            (*key, day, new_signals.get(day), *prices.get(day, (None, None)))
            for day in sorted(changed_days)
        ]
        yield pd.DataFrame(
            rows, columns=["code", "day", "side", "close_price", "fair_value"]
        )


def _fill_missing_prices(changes: DataFrame, bar_log: AppendLog) -> DataFrame:
    dated_changes = changes.selectExpr(
        "* EXCEPT (day)", "date_from_unix_date(day) AS bar_date"
    ).selectExpr("*", _MONTH_SQL)
    needs_prices = F.isnull("close_price") & F.isnotnull("side")
    if months := bar_log.partitions_of(dated_changes.where(needs_prices)):
        backfilled = bar_log.read(months).join(
            dated_changes.where(needs_prices).select(*_BAR_KEY, "side"), _BAR_KEY
        )
        dated_changes = dated_changes.where(~needs_prices).unionByName(
            backfilled.dropDuplicates(_BAR_KEY)
        )
    return dated_changes.selectExpr(
        "code", "bar_date AS signal_date", "side", "close_price", "fair_value"
    )

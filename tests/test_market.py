"""Test bucketed catalog tables, as-of joins and exact medians."""

import random
import statistics
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import intervals
from ledgerloom.operators.intervals import as_of_join
from ledgerloom.operators.medians import aggregate_with_median
from ledgerloom.plans.backtest.market import Market
from ledgerloom.sources.catalog_table import bucketed_joins_enabled
from ledgerloom.sources.tables import read_table, create_report_df
from tests.support import (
    assert_same_rows,
    run_reference_query,
    make_dataframe,
    get_physical_plan,
    to_sorted_tuples,
)
from tests.unreadable import unreadable

DAYS = [date(2013, 1, 31), date(2013, 2, 1), date(2013, 2, 4)]


def quotes(spark, close_price, codes="abc"):
    bar = {"open_price": 1.0, "close_price": close_price, "paused": False}
    return make_dataframe(
        spark,
        "daily_bars",
        [bar | {"code": code, "bar_date": day} for code in codes for day in DAYS] * 2,
    )


@pytest.fixture
def market(spark, tmp_path):
    tables = Market.at(
        spark, str(tmp_path), "test_quotes", "test_fair_values", buckets=3
    )
    estimate = {"line_no": 1, "price_date": str(DAYS[1]), "f_factor": 2.0, "epv": 4.0}
    tables.publish(
        quotes(spark, 5.0),
        make_dataframe(
            spark, "price_fair", [estimate | {"code": code} for code in "ab"]
        ),
    )
    yield tables
    for name in ("test_quotes", "test_fair_values"):
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def collect_daily_closes(spark):
    daily_df = spark.sql(
        "SELECT bar_date, count(*), max(close_price) FROM test_quotes GROUP BY bar_date"
    )
    return [row[1:] for row in to_sorted_tuples(daily_df)]


def test_valuation_report_matches_reference_sql(spark, market, data):
    market.publish(
        read_table(spark, data, "daily_bars"), read_table(spark, data, "price_fair")
    )
    assert_same_rows(
        market.valuation_report(), run_reference_query("valuation_report", data)
    )


def test_reload_overwrites_one_date_and_preserves_shuffle_free_join(
    spark, market, many_partitions
):
    for _ in range(2):
        with unreadable(market.quotes.path, but="month=2013-02"):
            market.reload_quotes(quotes(spark, 6.0, "ab"), DAYS[1])
        assert collect_daily_closes(spark) == [(3, 5.0), (2, 6.0), (3, 5.0)]
    with bucketed_joins_enabled(spark):
        joined_df = market.valued_bars()
        assert "Exchange" not in get_physical_plan(
            joined_df
        ) and "SortMergeJoin" in get_physical_plan(joined_df)
        assert to_sorted_tuples(
            joined_df.dropna(subset="epv"), "code", "close_price", "epv"
        ) == [("a", 6.0, 8.0), ("b", 6.0, 8.0)]


def test_failed_reload_changes_nothing_and_empty_reload_deletes_date(spark, market):
    failing_df = (
        quotes(spark, 7.0)
        .repartition(2)
        .withColumn("open_price", F.expr("double(raise_error(code))"))
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        market.reload_quotes(failing_df, DAYS[0])
    assert collect_daily_closes(spark) == [(3, 5.0)] * 3
    market.reload_quotes(quotes(spark, 7.0, codes=""), DAYS[0])
    assert collect_daily_closes(spark) == [(3, 5.0)] * 2


def test_reregisters_dropped_table_and_rejects_conflicting_definitions(
    spark, market, tmp_path
):
    spark.sql("DROP TABLE test_quotes")
    Market.at(spark, str(tmp_path), "test_quotes", "test_fair_values").quotes.register()
    assert collect_daily_closes(spark) == [(3, 5.0)] * 3
    with pytest.raises(ValueError, match="buckets = 3"):
        Market.at(spark, str(tmp_path), buckets=8)
    with pytest.raises(ValueError, match="is taken"):
        Market.at(spark, f"{tmp_path}/elsewhere", "test_quotes").quotes.replace(
            quotes(spark, 1.0)
        )


@pytest.mark.parametrize("most_broadcast", [0, 1000])
def test_as_of_join_finds_effective_period_using_equi_join(
    spark, many_partitions, monkeypatch, most_broadcast
):
    monkeypatch.setattr(intervals, "MAX_BROADCAST_PERIODS", most_broadcast)
    start = date(1969, 6, 1)
    change_dates = [
        start + timedelta(offset)
        for offset in sorted(
            {*random.Random(8).sample(range(400), 25), 31, 32, 33, 900}
        )
    ]
    days = [start + timedelta(offset) for offset in range(-50, 1000)] + [
        date(1600, 1, 1),
        date.max,
    ]
    days_df = create_report_df(
        spark, list(enumerate([*days, None])), "number int, day date"
    )
    for initial_periods in ([], [(None, "always")]):
        periods_df = create_report_df(
            spark,
            (initial_periods + [(day, str(day)) for day in change_dates]) * 2,
            "after date, name string",
        )
        joined_df, default_name = as_of_join(days_df, periods_df, "day"), (
            "always" if initial_periods else None
        )
        expected = [
            max(
                (str(change) for change in change_dates if change < day),
                default=default_name,
            )
            for day in days
        ]
        assert [name for _, name in to_sorted_tuples(joined_df, "number", "name")] == [
            *expected,
            None,
        ]
        assert "NestedLoop" not in get_physical_plan(
            joined_df
        ) and "Cartesian" not in get_physical_plan(joined_df)


def test_as_of_join_rejects_conflicting_periods(spark):
    periods_df = create_report_df(spark, [(None, 1), (None, 2)], "after date, rate int")
    with pytest.raises(ValueError, match="same date"):
        as_of_join(spark.sql("SELECT current_date() AS day"), periods_df, "day")


def test_medians_are_exact_in_groups_of_any_size(spark):
    rng = random.Random(9)
    groups = {
        size: [rng.lognormvariate(0, 2) for _ in range(size)]
        for size in (1, 2, 3, 998, 6000, 30_000, 120_001)
    }
    groups |= {-1: [1.0, 3.0] * 20_000, -2: [2.0] * 500}
    rows = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ] + [(0, None)]
    df = create_report_df(spark, rows, "key int, value double").repartition(7)
    expected = [
        (key, len(values) + 1, statistics.median(values))
        for key, values in groups.items()
    ]
    assert to_sorted_tuples(
        aggregate_with_median(df, ["key"], "value", n="count(*)")
    ) == sorted([*expected, (0, 1, None)])

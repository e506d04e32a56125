"""Catalog tables for quotes and fair values, and a report of how much of the market trades below fair value."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators.medians import aggregate_with_median
from ledgerloom.plans.backtest.prices import INDICATORS, IS_TRADING, adjust_prices
from ledgerloom.sources.catalog_table import (
    MONTH_COLUMN,
    CatalogTable,
    bucketed_joins_enabled,
)
from ledgerloom.sources.settings import get_bucket_count
from ledgerloom.workspace import materialize_to_parquet

QUOTES, FAIR_VALUES = "quotes", "fair_values"


@dataclass(frozen=True)
class Market:
    """Two tables with one row per code and day, bucketed identically by code so they join without a shuffle.

    ``fair_values`` has a column for each adjusted estimate.
    """

    quotes: CatalogTable
    fair_values: CatalogTable

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        location: str,
        quotes_table: str = QUOTES,
        fair_values_table: str = FAIR_VALUES,
        buckets: int | None = None,
    ) -> "Market":
        """Return a ``Market`` for the named tables stored under ``location``."""
        buckets = get_bucket_count(spark, location, buckets)
        return cls(
            CatalogTable(
                spark, quotes_table, f"{location}/{QUOTES}", "code", "bar_date", buckets
            ),
            CatalogTable(
                spark,
                fair_values_table,
                f"{location}/{FAIR_VALUES}",
                "code",
                "price_date",
                buckets,
            ),
        )

    def publish(self, bars: DataFrame, price_lines: DataFrame) -> None:
        """Overwrite both tables with a full load."""
        self.quotes.replace(bars.distinct())
        self.fair_values.replace(adjust_prices(price_lines))

    def reload_quotes(self, bars: DataFrame, bar_date: date) -> None:
        """Overwrite the stored bars for ``bar_date`` and register both tables in this session."""
        self.quotes.replace_date(bars.distinct(), bar_date)
        self.fair_values.register()

    def valued_bars(self) -> DataFrame:
        """Return the trading bars left-joined to the fair-value estimates for the same code and date."""
        estimates = self.fair_values.read().withColumnRenamed("price_date", "bar_date")
        return (
            self.quotes.read()
            .filter(IS_TRADING)
            .join(estimates, ["code", MONTH_COLUMN, "bar_date"], "left")
        )

    def valuation_report(self) -> DataFrame:
        """Summarise market valuation per trading day and indicator.

        ``codes`` counts all securities, ``valued`` those with a positive fair value, and ``undervalued`` those closing
        below fair value. ``median_ratio`` is the exact median of close / fair value among the valued securities.
        """
        ratios = (
            self.valued_bars()
            .unpivot(
                ["bar_date", "close_price"], list(INDICATORS), "indicator", "fair_value"
            )
            .selectExpr(
                "*", "IF(fair_value > 0, close_price / fair_value, NULL) AS ratio"
            )
        )
        counts = {
            "codes": "count(*)",
            "valued": "count(ratio)",
            "undervalued": "count_if(close_price < fair_value)",
        }
        with bucketed_joins_enabled(ratios.sparkSession):
            report = aggregate_with_median(
                ratios, ["bar_date", "indicator"], "ratio", **counts
            )
            return materialize_to_parquet(
                report.withColumnRenamed("median", "median_ratio"), "valuation"
            )

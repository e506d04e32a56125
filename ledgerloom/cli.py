"""Command-line interface. Each function in ``JOBS`` is a subcommand, and its parameters are that command's options."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from pathlib import Path
from typing import Literal, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.catalog import QUERIES
from ledgerloom.plans.backtest import (
    fair_value,
    market,
    performance,
    pool_reports,
    pools,
    price_files,
)
from ledgerloom.plans.backtest.commissions import SCHEDULE_SCHEMA
from ledgerloom.plans.backtest.crossover import DEFAULT_INDICATOR
from ledgerloom.plans.backtest.prices import INDICATORS, find_most_traded_code
from ledgerloom.plans.loans import ingest, segment_model, segmentation
from ledgerloom.plans.scorecard import development, reasons, stability
from ledgerloom.plans.statements import (
    daily_load,
    documents,
    landing_load,
    maintenance,
    watched_load,
)
from ledgerloom.session import build_session
from ledgerloom.sources.database import Database
from ledgerloom.sources.formats import CSV_LINES
from ledgerloom.sources.landing_folder import LandingFolder
from ledgerloom.sources.schemas import SCHEMAS
from ledgerloom.sources.statement_files import read_downloads, read_statement_files
from ledgerloom.sources.tables import read_table
from ledgerloom.sources.versioned_table import NothingCommitted, overwrite_table
from ledgerloom.streaming import (
    bot_loop,
    groups,
    landing,
    request_pairs,
    request_timeouts,
    scoring,
    signals,
)
from ledgerloom.streaming.runner import StreamRun

EVENT_STREAMS = {
    "auto-reply": bot_loop.auto_reply,
    "gateway": bot_loop.gateway,
    "callbacks": bot_loop.deliver_callbacks,
    "activity": groups.hourly_activity,
    "membership": groups.membership,
    "dice": groups.referee_dice,
}
POOL_REPORTS = {
    "orders": pools.backtest,
    "equity": pool_reports.equity_curve,
    "benchmark": pool_reports.benchmark_report,
    "positions": pools.position_profits,
    "alpha": pool_reports.alpha_report,
}

_MAX_CHOICES_SHOWN = 10


def query(
    spark: SparkSession, name: Literal[*QUERIES], data: str, output: str | None = None
) -> DataFrame:
    """Run a query on the tables in --data, and optionally write the result as Parquet to the new folder --output."""
    result_df = QUERIES[name](spark, data)
    if output:
        result_df.write.parquet(output)
        return spark.read.parquet(output)
    return result_df


def load_indicators(
    spark: SparkSession, data: str, output: str, today: date, files: str | None = None
) -> DataFrame:
    """Incrementally load the indicators that are due, from new files of the table in --data or the folder --files."""
    inputs = (read_table(spark, data, name) for name in daily_load.CALENDAR_TABLES)
    with LandingFolder(
        spark, files or f"{data}/indicator_vectors.parquet", f"{output}/runs"
    ).next_delivery() as batch:
        landed_df = batch.read("indicator_vectors")
        return daily_load.load_indicators(
            *inputs, landed_df, today, daily_load.LoadFolders.under(output)
        )


def load_statements(
    spark: SparkSession, data: str, output: str, today: date, files: str | None = None
) -> DataFrame:
    """Incrementally load the statements that are due, from new files of the table in --data or JSON in --files."""
    inputs = (read_table(spark, data, name) for name in daily_load.CALENDAR_TABLES)
    with LandingFolder(
        spark, files or f"{data}/statement_docs.parquet", f"{output}/runs"
    ).next_delivery() as batch:
        landed_df = (
            read_downloads(spark, batch.files)
            if files
            else batch.read("statement_docs")
        )
        return daily_load.load_statements(
            *inputs, landed_df, today, daily_load.LoadFolders.under(output)
        )


def drain_replies(
    spark: SparkSession, landing: str, output: str, archive: str | None = None
) -> DataFrame:
    """Load all indicator replies in a landing folder, audit the run, and move the files to --archive."""
    return landing_load.ingest_landing_folder(spark, landing, output, archive)


def load_watched(spark: SparkSession, data: str, output: str, today: date) -> DataFrame:
    """Incrementally load indicators and statements for watch-list codes only, from new files of both vendor tables."""
    inputs = (
        read_table(spark, data, name)
        for name in ("watch_lists", *daily_load.CALENDAR_TABLES)
    )
    landing_paths = (
        f"{data}/{name}.parquet" for name in ("indicator_vectors", "statement_docs")
    )
    return watched_load.load_watched_files(*inputs, *landing_paths, today, output)


def scan_statements(spark: SparkSession, files: str, output: str) -> DataFrame:
    """Report which statement files in a landing folder can be loaded."""
    return overwrite_table(
        documents.scan_documents(read_statement_files(spark, files)), output
    )


def append_to_database(
    spark: SparkSession, data: str, connection: Path, table: str, stock: str = "stock"
) -> DataFrame:
    """Append the completed quarters to a SQL table; --connection is a JSON file of Spark JDBC options."""
    database = Database(spark, json.loads(connection.read_text()))
    maintenance.append_to_database(
        read_table(spark, data, "indicator_vectors"), database, stock, table
    )
    return database.read(table, split_by="report_date")


def ingest_prices(spark: SparkSession, files: str, output: str) -> DataFrame:
    """Load a folder of raw price files, one per code, into a price table for the backtests."""
    return price_files.ingest_price_files(spark, files, output)


def backtest(
    spark: SparkSession,
    prices: str,
    output: str,
    indicators: Sequence[str] = INDICATORS,
    buckets: int | None = None,
) -> DataFrame:
    """Backtest the fair-value strategy on a price table or CSV price files, and write the trade log."""
    return performance.run_backtest(spark, prices, output, indicators, buckets).read()


def resume_backtest(
    spark: SparkSession, prices: str, state: str, indicators: Sequence[str] = INDICATORS
) -> DataFrame:
    """Resume the fair-value backtest from its saved positions, using a folder of new CSV price files."""
    return fair_value.resume_backtest(
        price_files.read_price_lines(spark, prices), state, indicators
    )


def backtest_pools(
    spark: SparkSession,
    data: str,
    output: str,
    indicator: str = DEFAULT_INDICATOR,
    cash: float = pools.STARTING_CASH,
    report: Literal[*POOL_REPORTS] = "orders",
    prices: str | None = None,
    commissions: str | None = None,
    benchmark: str | None = None,
) -> DataFrame:
    """Backtest the crossover strategy on every watch list, using the prices in --data or --prices, and write a report.

    --commissions is a CSV file with the columns after, buy_rate, sell_rate and minimum_fee. The alpha report compares
    against the code given by --benchmark, which defaults to the most traded one.
    """
    prices_df = (
        price_files.read_price_lines(spark, prices)
        if prices
        else read_table(spark, data, "price_fair")
    )
    watch_lists_df, bars_df = (
        read_table(spark, data, name) for name in ("watch_lists", "daily_bars")
    )
    schedule_df = (
        CSV_LINES.reader(spark, SCHEDULE_SCHEMA).load(commissions, mode="FAILFAST")
        if commissions
        else None
    )
    make_report = POOL_REPORTS[report]
    if report == "alpha":
        make_report = partial(
            make_report, benchmark_code=benchmark or find_most_traded_code(bars_df)
        )
    return overwrite_table(
        make_report(watch_lists_df, bars_df, prices_df, indicator, cash, schedule_df),
        output,
    )


def publish_market(
    spark: SparkSession,
    data: str,
    location: str,
    quotes: str = market.QUOTES,
    fair_values: str = market.FAIR_VALUES,
    reload: date | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Save quotes and fair values as named tables, or only --reload one date's quotes, and show the valuation."""
    tables = market.Market.at(spark, location, quotes, fair_values, buckets)
    bars_df = read_table(spark, data, "daily_bars")
    if reload:
        tables.reload_quotes(bars_df, reload)
    else:
        tables.publish(bars_df, read_table(spark, data, "price_fair"))
    return overwrite_table(tables.valuation_report(), f"{location}/valuation")


def number_loans(
    spark: SparkSession, export: str, output: str, splittable: bool = False
) -> DataFrame:
    """Save a raw GB2312 loan export with the line numbers the loan jobs expect, and list the resubmitted loans."""
    return ingest.find_resubmissions(
        ingest.store_numbered_export(spark, export, output, splittable)
    )


def segment_customers(
    spark: SparkSession,
    export: str,
    output: str,
    k: int = segmentation.DEFAULT_NUM_SEGMENTS,
    splittable: bool = False,
) -> DataFrame:
    """Cluster the customers in a loan export into --k segments. Use --splittable if no field contains a newline."""
    return segmentation.run_segmentation(spark, export, output, k, splittable)


def fit_segments(
    spark: SparkSession,
    export: str,
    output: str,
    new_from: date = date.max,
    k: int = segmentation.DEFAULT_NUM_SEGMENTS,
) -> DataFrame:
    """Fit a segmentation model on customers from before --new-from, and save it with every customer's segment."""
    return segment_model.segment_by_tenure(
        ingest.ingest_export(spark, export, f"{output}/loans"), output, new_from, k
    )


def assign_segments(
    spark: SparkSession, model: str, export: str, output: str
) -> DataFrame:
    """Assign the customers in a loan export to segments using a saved model."""
    loans_df = ingest.ingest_export(spark, export, f"{output}/loans")
    return segment_model.assign_customer_segments(model, loans_df, f"{output}/segments")


def build_scorecard(spark: SparkSession, accounts: str, model: str) -> DataFrame:
    """Develop a scorecard from a folder of CSV account histories."""
    return development.build_scorecard(spark, accounts, model)


def validate_scorecard(spark: SparkSession, model: str) -> DataFrame:
    """Score the holdout accounts with a saved scorecard."""
    return development.validate_scorecard(spark, model)


def monitor_scorecard(
    spark: SparkSession, card: str, base: str, new: str, output: str
) -> DataFrame:
    """Report per-bin population stability between two folders of CSV account histories, using a saved scorecard."""
    populations = (
        CSV_LINES.reader(spark, SCHEMAS["behaviour_accounts"]).load(folder)
        for folder in (base, new)
    )
    return overwrite_table(stability.build_stability_report(card, *populations), output)


def explain_scores(
    spark: SparkSession, card: str, accounts: str, output: str
) -> DataFrame:
    """Compute points and reason codes for a folder of CSV account histories, using a saved scorecard."""
    histories_df = CSV_LINES.reader(spark, SCHEMAS["behaviour_accounts"]).load(accounts)
    return overwrite_table(reasons.compute_reason_codes(card, histories_df), output)


def stream_events(
    run: StreamRun, job: Literal[*EVENT_STREAMS], buckets: int | None = None
) -> DataFrame:
    """Run a consumer of the bot event stream. The dice job partitions its groups into --buckets buckets."""
    if buckets is None:
        return EVENT_STREAMS[job](run)
    if job != "dice":
        raise ValueError("Only the dice game has buckets")
    return groups.referee_dice(run, buckets)


def stream_pairs(
    run: StreamRun, requests: str, within_seconds: int | None = None
) -> DataFrame:
    """Join the stream of commands in --requests with the stream of responses in --source."""
    return request_pairs.pair_requests(run, requests, within_seconds)


def stream_timeouts(
    run: StreamRun, requests: str, within_seconds: int | None = None
) -> DataFrame:
    """Track the commands in --requests that are pending, timed out or answered late by the events in --source."""
    return request_timeouts.monitor_timeouts(run, requests, within_seconds)


def stream_signals(
    run: StreamRun, data: str, indicator: str | None = None
) -> DataFrame:
    """Monitor a stream of daily bars for crossovers of the fair values in --data."""
    return signals.monitor_crossovers(
        run, read_table(run.spark, data, "price_fair"), indicator
    )


def stream_replies(run: StreamRun, archive: str | None = None) -> DataFrame:
    """Load indicator replies as they arrive, and move the loaded files to --archive."""
    return landing.load_landed_replies(run, archive)


def stream_scores(run: StreamRun, card: str) -> DataFrame:
    """Score a stream of account records with a saved scorecard."""
    return scoring.score_accounts(run, card)


JOBS = (
    query,
    load_indicators,
    load_statements,
    load_watched,
    drain_replies,
    scan_statements,
    append_to_database,
    ingest_prices,
    backtest,
    resume_backtest,
    backtest_pools,
    publish_market,
    number_loans,
    segment_customers,
    fit_segments,
    assign_segments,
    build_scorecard,
    validate_scorecard,
    monitor_scorecard,
    explain_scores,
    stream_events,
    stream_pairs,
    stream_timeouts,
    stream_signals,
    stream_replies,
    stream_scores,
)


def _get_cli_parameters(target: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(target).parameters.values())[1:]


def _is_streaming_job(job: Callable) -> bool:
    return "run" in inspect.signature(job).parameters


def _add_option(parser: argparse.ArgumentParser, option: inspect.Parameter) -> None:
    flag = f"--{option.name.replace('_', '-')}"
    if option.annotation is bool:
        parser.add_argument(flag, action="store_true")
        return
    origin = get_origin(option.annotation)
    type_args = get_args(option.annotation)
    value_type = type_args[0] if type_args else option.annotation
    parser.add_argument(
        flag,
        type=(
            str
            if origin is Literal
            else date.fromisoformat if value_type is date else value_type
        ),
        choices=type_args if origin is Literal else None,
        metavar=option.name.upper() if len(type_args) > _MAX_CHOICES_SHOWN else None,
        nargs="+" if origin is Sequence else None,
        required=option.default is option.empty,
        default=option.default,
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ledgerloom", description="Run a job and show the start of its result."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="List the queries.").set_defaults(command=None)
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(command=job)
        for option in _get_cli_parameters(job) + (
            _get_cli_parameters(StreamRun) if _is_streaming_job(job) else []
        ):
            _add_option(subparser, option)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    if (job := options.pop("command")) is None:
        for name, function in QUERIES.items():
            print(f"{name:30} {function.__doc__.splitlines()[0]}")
        return
    spark = SparkSession.getActiveSession() or build_session()
    if not _is_streaming_job(job):
        job(spark, **options).show()
        return
    run = StreamRun(
        spark,
        **{
            option.name: options.pop(option.name)
            for option in _get_cli_parameters(StreamRun)
        },
    )
    try:
        job(run, **options).show()
    except NothingCommitted as error:
        if not error.filename.startswith(run.output):
            raise
        print("Nothing has landed yet.")

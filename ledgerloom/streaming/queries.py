"""Streaming queries. Each processes all available input in a data folder, using new output and checkpoint paths."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.plans.scorecard.standard_card import build_approved_scorecard
from ledgerloom.sources.tables import read_table, get_table_glob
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
from ledgerloom.workspace import new_scratch_path


def _create_stream_run(
    spark: SparkSession, folder: str, table: str = "bot_events"
) -> StreamRun:
    scratch_path = new_scratch_path(spark, "stream")
    return StreamRun(
        spark,
        get_table_glob(folder, table),
        f"{scratch_path}/output",
        f"{scratch_path}/progress",
    )


def chat_auto_reply_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return the outbox of replies and follow-up commands triggered by the event stream."""
    return bot_loop.auto_reply(_create_stream_run(spark, folder))


def gateway_state_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return each connection's process and login state, as tracked by the gateway from the event stream."""
    return bot_loop.gateway(_create_stream_run(spark, folder))


def message_callback_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return the JSON callback document delivered for each chat batch."""
    return bot_loop.deliver_callbacks(_create_stream_run(spark, folder))


def dice_game_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return the players who ask and answer in each dice game settlement."""
    return groups.referee_dice(_create_stream_run(spark, folder))


def chat_hourly_activity_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Count messages by group, hour and kind."""
    return groups.hourly_activity(_create_stream_run(spark, folder))


def group_membership_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Derive current group membership from the stream of join and leave events."""
    return groups.membership(_create_stream_run(spark, folder))


def request_response_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Join commands to the responses received within a minute."""
    return request_pairs.pair_requests(
        _create_stream_run(spark, folder), get_table_glob(folder, "bot_requests")
    )


def request_timeout_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return commands with no response within a minute: pending, timed out or answered late."""
    return request_timeouts.monitor_timeouts(
        _create_stream_run(spark, folder), get_table_glob(folder, "bot_requests")
    )


def request_timeout_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return commands still unmatched in the watermarked stream-stream join ten minutes after their deadline."""
    run = _create_stream_run(spark, folder)
    request_timeouts.monitor_timeouts(run, get_table_glob(folder, "bot_requests"))
    return request_timeouts.get_alert_log(run).read().drop("day")


def crossover_signal_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the crossover strategy's buy and sell signals from the stream of daily bars."""
    return signals.monitor_crossovers(
        _create_stream_run(spark, folder, "daily_bars"),
        read_table(spark, folder, "price_fair"),
    )


def indicator_landing_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Load the quarterly indicator table from a dedicated landing folder and archive the processed files."""
    landing_folder = new_scratch_path(spark, "landing")
    read_table(spark, folder, "indicator_vectors").write.parquet(landing_folder)
    run = replace(_create_stream_run(spark, folder), source=landing_folder)
    return landing.load_landed_replies(run, archive=new_scratch_path(spark, "archive"))


def account_scoring_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Save the approved scorecard, then use it to score the stream of accounts."""
    scorecard_folder = new_scratch_path(spark, "card")
    build_approved_scorecard(read_table(spark, folder, "behaviour_accounts")).save(
        spark, scorecard_folder
    )
    return scoring.score_accounts(
        _create_stream_run(spark, folder, "behaviour_accounts"), scorecard_folder
    )

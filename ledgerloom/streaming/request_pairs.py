"""Join the command stream to the response stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.dates import utc_day
from ledgerloom.operators.per_key import aggregate_by_key
from ledgerloom.plans.chat import commands
from ledgerloom.sources.append_log import AppendLog
from ledgerloom.sources.settings import get_or_init_setting
from ledgerloom.sources.tables import create_report_df
from ledgerloom.streaming.bot_loop import get_response_log
from ledgerloom.streaming.runner import (
    StreamRun,
    foreach_batch_sink,
    with_day_partition,
)
from ledgerloom.workspace import materialize

CALL_SCHEMA = (
    "call_id bigint, request_id string, request_type bigint, sent_at timestamp"
)
PAIR_SCHEMA = """
    call_id bigint, event_id bigint, request_type bigint, event_type bigint, succeeded boolean, latency_ms bigint"""


def pair_requests(
    run: StreamRun, request_source: str, within_seconds: int | None = None
) -> DataFrame:
    """Join each command to every response within the timeout and append to ``pairs``, regardless of arrival order.

    A stream-stream join would have to drop late rows or keep unbounded state. Instead, each side is logged by
    day, and a micro-batch is joined only to the other side's rows within the timeout window.
    """
    timeout = get_timeout_seconds(run, within_seconds)
    call_log = run.daily_log("calls", CALL_SCHEMA, ["call_id"])
    response_log = get_response_log(run)
    pair_log = run.daily_log("pairs", PAIR_SCHEMA, ["call_id", "event_id"])

    def process_batch(batch_df: DataFrame, _: str) -> None:
        batch_df = materialize(batch_df.distinct())
        new_calls = batch_df.filter("call_id IS NOT NULL").select(call_log.columns)
        new_responses = batch_df.filter("call_id IS NULL").select(response_log.columns)
        logged_responses = read_log_window(
            response_log,
            "received_at",
            new_calls.selectExpr("unix_seconds(sent_at)"),
            timeout,
        )
        logged_calls = read_log_window(
            call_log,
            "sent_at",
            new_responses.select(F.unix_seconds("received_at") - timeout),
            timeout,
        )
        matched_df = commands.join_responses_within_timeout(
            new_calls, new_responses.union(logged_responses), timeout
        ).union(
            commands.join_responses_within_timeout(logged_calls, new_responses, timeout)
        )
        pair_log.append_new(with_day_partition(matched_df))
        call_log.append_new(new_calls)
        response_log.append_new(new_responses)

    call_stream = with_day_partition(
        run.read("bot_requests", request_source), "sent_at"
    ).select(call_log.columns)
    response_stream = with_day_partition(
        commands.extract_responses(run.read("bot_events"))
    )
    run.process(
        pairs=foreach_batch_sink(
            call_stream.unionByName(response_stream, allowMissingColumns=True),
            process_batch,
        )
    )
    return pair_log.read().drop("day")


def get_timeout_seconds(run: StreamRun, within_seconds: int | None) -> int:
    """Return the response timeout in seconds. It defaults to a minute and is fixed by an output folder's first run."""
    if within_seconds is not None and within_seconds < 1:
        raise ValueError("within_seconds must be at least 1")
    return get_or_init_setting(
        run.spark,
        run.output,
        "within_seconds",
        within_seconds,
        commands.RESPONSE_TIMEOUT_SECONDS,
    )


def read_log_window(
    log: AppendLog, timestamp_col: str, start_times: DataFrame, seconds: int
) -> DataFrame:
    """Read a superset of the log rows whose ``timestamp_col`` is up to ``seconds`` after any of ``start_times``.

    ``start_times`` holds epoch seconds. Each day partition is filtered from its earliest window start to its latest
    window end, so a late row adds only its own day to the scan.
    """
    days_expr = f"sequence({utc_day('timestamp_seconds(start)')}, {utc_day(f'timestamp_seconds(start + {seconds})')})"
    window_days = start_times.toDF("start").selectExpr(
        "start", f"explode({days_expr}) AS day"
    )
    day_bounds = aggregate_by_key(
        window_days, ["day"], earliest="min(start)", latest=f"max(start) + {seconds}"
    ).collect()
    bounds_df = F.broadcast(
        create_report_df(
            log.spark, day_bounds, "day date, earliest bigint, latest bigint"
        )
    )
    log_df = log.read({row.day for row in day_bounds}).join(bounds_df, "day")
    return log_df.filter(
        f"unix_seconds({timestamp_col}) BETWEEN earliest AND latest"
    ).select(log.columns)

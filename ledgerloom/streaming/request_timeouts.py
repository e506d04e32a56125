"""Incrementally track pending and timed-out commands from the request and response streams.

A watermarked stream-stream outer join handles the common case in the state store: it matches commands that were
answered in time, and emits the rest as unmatched once the watermark passes their deadline. Only commands that the
join does not resolve are stored and reconciled against the full response log. This accounts for arbitrarily late
responses, as well as for commands that the join drops because they are behind the watermark.
"""

from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.dates import utc_day, milliseconds_between
from ledgerloom.operators.joins import join_per_key_aggregate
from ledgerloom.operators.per_key import aggregate_by_key
from ledgerloom.plans.chat import commands
from ledgerloom.session import session_settings
from ledgerloom.sources.append_log import AppendLog
from ledgerloom.sources.versioned_table import VersionedTable, keep_latest
from ledgerloom.streaming.request_pairs import get_timeout_seconds
from ledgerloom.streaming.runner import (
    StreamRun,
    foreach_batch_sink,
    with_day_partition,
)
from ledgerloom.workspace import materialize

ALERT_SCHEMA = "call_id bigint, request_id string, port bigint, request_type bigint, deadline timestamp"
# Above this many request ids per batch, stored commands are looked up with a shuffle join. Each id takes eight bytes.
MAX_BROADCAST_IDS = 1_000_000

_SINK_NAME = "timeouts"
_CALL_COLUMNS = ["call_id", "request_id", "port", "request_type", "sent_at", "deadline"]
_RESPONSE_SCHEMA = "request_id string, event_id bigint, received_at timestamp"
_MIN_EVENT_TIME = -(2**63)


def monitor_timeouts(
    run: StreamRun, request_source: str, within_seconds: int | None = None
) -> DataFrame:
    """Maintain and return ``unanswered``, the table of commands with no response within the timeout.

    A command is appended once to ``alerts`` if it still has no such response when either stream's event time is
    ``run.lateness`` past its deadline. The timeout is fixed on an output folder's first run and defaults to one minute.
    """
    timeout = get_timeout_seconds(run, within_seconds)
    events = run.read("bot_events")
    requests = run.read("bot_requests", request_source)
    calls = requests.selectExpr(
        *_CALL_COLUMNS[:-1],
        f"timestamp_micros(unix_micros(sent_at) + {timeout * 10**6}L) AS deadline",
    )
    responses = commands.extract_responses(events).select(
        "request_id", "event_id", "received_at"
    )
    updates = (
        calls.selectExpr("'sent' AS news", "*", "unix_micros(sent_at) AS clock")
        .unionByName(
            responses.selectExpr("'received' AS news", "*"), allowMissingColumns=True
        )
        .unionByName(
            events.selectExpr("unix_micros(received_at) AS clock"),
            allowMissingColumns=True,
        )
        .unionByName(
            _join_calls_to_responses(calls, responses, timeout, run.lateness),
            allowMissingColumns=True,
        )
    )
    # Advance the watermark with the faster stream; otherwise bots that stop responding would never trigger an alert.
    with session_settings(
        run.spark, {"spark.sql.streaming.multipleWatermarkPolicy": "max"}
    ):
        run.process(
            **{
                _SINK_NAME: foreach_batch_sink(
                    updates,
                    lambda batch, batch_name: _reconcile_batch(run, batch, batch_name),
                )
            }
        )
    return read_unanswered(run.spark, run.output)


def read_unanswered(spark: SparkSession, output: str) -> DataFrame:
    """Read the table maintained by :func:`monitor_timeouts`. Safe to call while the stream is running.

    The status is ``answered_late`` (reported with the first response) if a late response exists, otherwise
    ``timed_out`` once either stream's event time passes the deadline, and ``pending`` until then.
    """
    latency_sql = (
        f"{milliseconds_between('sent_at', 'answer.received_at')} AS latency_ms"
    )
    unanswered = get_unanswered_table(spark, output).read().filter("status IS NOT NULL")
    return unanswered.selectExpr(
        "call_id",
        "port",
        "request_type",
        "deadline",
        "status",
        "answer.event_id",
        latency_sql,
    )


def get_alert_log(run: StreamRun) -> AppendLog:
    return run.daily_log("alerts", ALERT_SCHEMA, ["call_id"])


def get_unanswered_table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the ``unanswered`` table. A null status is a tombstone; commit names end with the max event time so far."""
    return VersionedTable(spark, f"{output}/unanswered", merge=keep_latest(["call_id"]))


def read_updatable_calls(
    table: VersionedTable,
    ids: DataFrame,
    event_time: int,
    max_ids: int = MAX_BROADCAST_IDS,
) -> DataFrame:
    """Read stored commands that match ``ids`` or whose deadline had not passed at ``event_time`` (microseconds).

    Deadlines and ids are immutable, so with up to ``max_ids`` ids the other commands are filtered out during the
    scan, before the shuffle that merges row versions.
    """
    id_hashes = materialize(
        ids.selectExpr("xxhash64(request_id) AS id_hash").distinct()
    )
    id_hashes = F.broadcast(id_hashes) if id_hashes.count() <= max_ids else id_hashes

    def filter_updatable(stored: DataFrame) -> DataFrame:
        joined = stored.join(
            id_hashes, F.xxhash64("request_id") == F.col("id_hash"), "left"
        )
        return joined.filter(
            f"id_hash IS NOT NULL OR unix_micros(deadline) >= {event_time}L"
        ).drop("id_hash")

    # A single-version table skips the merge on read, so the filter is also applied afterwards.
    merged = replace(
        table, merge=lambda versions: table.merge(filter_updatable(versions))
    ).read()
    return filter_updatable(merged).filter("status IS NOT NULL")


def _join_calls_to_responses(
    calls: DataFrame, responses: DataFrame, timeout: int, lateness: str
) -> DataFrame:
    """Emit each ``call_id`` as ``met`` on a timely response, or ``given_up`` once the watermark passes its deadline.

    The join key includes a timeout-sized time bucket, which spreads hot request ids across the state store.
    """
    bucketed_calls = calls.withWatermark("sent_at", lateness).selectExpr(
        "call_id",
        "sent_at",
        "request_id AS asked",
        f"floor(unix_seconds(sent_at) / {timeout}) AS sent_slot",
    )
    bucket_sql = f"floor(unix_seconds(received_at) / {timeout})"
    bucketed_responses = responses.withWatermark("received_at", lateness).selectExpr(
        "received_at",
        "request_id",
        f"explode(array({bucket_sql} - 1, {bucket_sql})) AS slot",
    )
    within_timeout = f"received_at >= sent_at AND received_at <= sent_at + INTERVAL {timeout} SECONDS"
    joined = bucketed_calls.join(
        bucketed_responses,
        F.expr(f"asked = request_id AND sent_slot = slot AND {within_timeout}"),
        "left_outer",
    )
    return joined.selectExpr(
        "IF(received_at IS NULL, 'given_up', 'met') AS news",
        "call_id",
        "asked AS request_id",
    )


def _reconcile_batch(run: StreamRun, batch: DataFrame, batch_name: str) -> None:
    """Reconcile one micro-batch with the stored commands. The table is written last to keep replays idempotent."""
    table = get_unanswered_table(run.spark, run.output)
    response_log = run.daily_log("answers", _RESPONSE_SCHEMA, ["event_id"])
    updates = materialize(
        aggregate_by_key(batch, batch.drop("clock").columns, clock="max(clock)")
    )
    prev_event_time = (
        int(table.last_batch().rpartition("@")[2])
        if table.exists()
        else _MIN_EVENT_TIME
    )
    max_event_time = updates.selectExpr(
        f"greatest(max(clock), {prev_event_time}L)"
    ).first()[0]

    responses = with_day_partition(updates.filter("news = 'received'")).select(
        response_log.columns
    )
    is_late = run.is_behind_watermark(_SINK_NAME, batch_name, "sent_at")
    unresolved = materialize(
        _find_unresolved_calls(updates, table, prev_event_time, is_late)
    )
    with_response = commands.with_first_response(
        unresolved,
        responses.union(
            _read_prior_responses(response_log, unresolved.filter("is_new"))
        ),
    )
    status_sql = f"""CASE
        WHEN answer.received_at <= deadline THEN NULL
        WHEN answer IS NOT NULL THEN 'answered_late'
        WHEN unix_micros(deadline) < {max_event_time}L THEN 'timed_out'
        ELSE 'pending' END"""
    with_earliest_response = with_response.withColumn(
        "answer", F.least("answer", "known_answer")
    )
    classified = materialize(
        with_earliest_response.withColumn("status", F.expr(status_sql)).filter(
            "status IS NOT NULL OR is_stored"
        )
    )

    response_log.append(responses)
    get_alert_log(run).append_new(
        with_day_partition(
            classified.filter("is_given_up AND status != 'pending'"), "deadline"
        )
    )
    table.upsert(
        classified.select(*_CALL_COLUMNS, "status", "answer", "is_given_up"),
        f"{batch_name}@{max_event_time}",
    )


def _find_unresolved_calls(
    updates: DataFrame, table: VersionedTable, prev_event_time: int, is_late: Column
) -> DataFrame:
    """Return the batch's calls that the join did not resolve, plus the stored calls that the batch may update."""

    def flag_calls(update_type: str) -> DataFrame:
        return updates.filter(F.col("news") == update_type).select(
            "call_id", F.lit(True).alias(update_type)
        )

    unmatched = updates.filter("news = 'sent'").join(
        flag_calls("met"), "call_id", "left_anti"
    )
    calls = unmatched.select(*_CALL_COLUMNS, is_late.alias("is_given_up")).withColumns(
        {
            "status": F.lit(None),
            "answer": F.lit(None).cast(commands.RESPONSE_STRUCT_TYPE),
            "has_news": F.lit(True),
        }
    )
    if table.exists():
        relevant_updates = updates.filter("news IN ('received', 'given_up')")
        answered_ids = (
            updates.filter("news = 'received'")
            .selectExpr("request_id", "true AS has_news")
            .distinct()
        )
        stored = join_per_key_aggregate(
            read_updatable_calls(table, relevant_updates, prev_event_time),
            answered_ids,
            ["request_id"],
        )
        calls = calls.unionByName(stored)
    affected = calls.join(flag_calls("given_up"), "call_id", "left").filter(
        "status = 'pending' OR has_news OR given_up"
    )
    return aggregate_by_key(
        affected,
        _CALL_COLUMNS,
        is_new="bool_or(status IS NULL)",
        is_stored="bool_or(status IS NOT NULL)",
        is_given_up="bool_or(is_given_up OR given_up IS NOT NULL)",
        known_answer="min(answer)",
    )


def _read_prior_responses(response_log: AppendLog, calls: DataFrame) -> DataFrame:
    """Read prior batches' responses received at or after the earliest call. Empty if the streams arrive in order."""
    min_sent_micros, start_day = calls.selectExpr(
        "unix_micros(min(sent_at))", utc_day("min(sent_at)")
    ).first()
    return response_log.read_from(start_day or date.max).filter(
        F.col("received_at") >= F.timestamp_micros(F.lit(min_sent_micros or 0))
    )

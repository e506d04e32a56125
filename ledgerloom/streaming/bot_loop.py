"""Consumers of the bot event queue: auto-replies, gateway state tracking and subscriber callbacks."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.syntax import sql_literal_list
from ledgerloom.operators.per_key import aggregate_by_key
from ledgerloom.plans.chat import commands, messages, reactions
from ledgerloom.plans.chat.protocol import CONNECTED, DISCONNECTED, LOGIN, LOGOUT
from ledgerloom.session import session_settings
from ledgerloom.sources.append_log import AppendLog
from ledgerloom.sources.formats import JSON_LINES
from ledgerloom.sources.schemas import MESSAGE_LIST
from ledgerloom.sources.versioned_table import VersionedTable
from ledgerloom.streaming.deduplication import stateful_dedup_log_sink
from ledgerloom.streaming.runner import StreamRun, foreach_batch_sink, dedup_log_sink

ACTION_SCHEMA = "event_id bigint, pos int, port bigint, action string, target string, argument string"
CALLBACK_SCHEMA = "event_id bigint, port bigint, received_at timestamp, message_count int, payload string"
CHAT_BATCH_SCHEMA = f"event_id bigint, received_at timestamp, port bigint, event_type bigint, messages {MESSAGE_LIST}"

# Each connection state field is set by the latest event of the listed types.
_EVENT_TYPES_BY_STATE_FIELD = {
    "process": (CONNECTED,),
    "login": (CONNECTED, LOGIN, LOGOUT),
    "link": (CONNECTED, DISCONNECTED),
}


def get_failure_log(run: StreamRun) -> AppendLog:
    return run.daily_log("failures", commands.RESPONSE_SCHEMA, ["event_id"])


def get_response_log(run: StreamRun) -> AppendLog:
    return run.daily_log("responses", commands.RESPONSE_SCHEMA, ["event_id"])


def get_callback_queue(run: StreamRun) -> AppendLog:
    return run.daily_log("callback_queue", CHAT_BATCH_SCHEMA, ["event_id"])


def auto_reply(run: StreamRun) -> DataFrame:
    """Write the replies and follow-up commands triggered by events to ``outbox``, and log ``failures``."""
    events = run.read("bot_events")
    outbox = run.daily_log("outbox", ACTION_SCHEMA, ["event_id", "pos"])
    run.process(
        outbox=dedup_log_sink(reactions.build_actions(events), outbox),
        failures=dedup_log_sink(
            commands.extract_failures(events), get_failure_log(run)
        ),
    )
    return outbox.read().drop("day")


def deliver_callbacks(run: StreamRun) -> DataFrame:
    """Write one JSON line per chat batch to ``callbacks``. The source may be the gateway's ``callback_queue``."""
    callbacks = run.daily_log("callbacks", CALLBACK_SCHEMA, ["event_id"], JSON_LINES)
    run.process(
        callbacks=dedup_log_sink(
            reactions.build_callback_documents(run.read("bot_events")), callbacks
        )
    )
    return callbacks.read().drop("day")


def gateway(run: StreamRun) -> DataFrame:
    """Maintain ``connections``, forward chat batches to ``callback_queue`` and log command ``responses``.

    Heartbeats and bare acknowledgements are dropped. The state store holds one row per connection, and each
    micro-batch writes only the rows it updated. Returns the state of every connection.
    """
    events = run.read("bot_events")
    connections = _get_connection_table(run.spark, run.output)

    def upsert_connections(updates_df: DataFrame, _: str) -> None:
        """Upsert every batch, even a replayed one: the write is idempotent and lets the state store commit."""
        connections.upsert(updates_df)

    # No-data micro-batches would only evict expired keys, which the next non-empty batch does anyway.
    with session_settings(
        run.spark, {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
    ):
        run.process(
            connections=foreach_batch_sink(
                _merge_connection_updates(_extract_connection_updates(events)),
                upsert_connections,
            ).outputMode("update"),
            callback_queue=stateful_dedup_log_sink(
                run,
                "callback_queue",
                messages.filter_chat_batches(events),
                get_callback_queue(run),
            ),
            responses=stateful_dedup_log_sink(
                run,
                "responses",
                commands.extract_responses(events),
                get_response_log(run),
            ),
        )
    return read_connections(run.spark, run.output)


def read_connections(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the connection states maintained by :func:`gateway`. Safe to call while the job is running."""
    state_df = _get_connection_table(spark, output_path).read()
    return state_df.selectExpr(
        "port",
        "process.pid",
        f"login.event_type <=> {LOGIN} AS logged_in",
        f"link.event_type <=> {CONNECTED} AS connected",
        "greatest(login.received_at, link.received_at) AS changed_at",
    )


def _get_connection_table(spark: SparkSession, output_path: str) -> VersionedTable:
    return VersionedTable(
        spark, f"{output_path}/connections", merge=_merge_connection_updates
    )


def _extract_connection_updates(events: DataFrame) -> DataFrame:
    event_struct = "struct(received_at, event_id, event_type, pid)"
    return events.filter(
        f"event_type IN ({sql_literal_list([CONNECTED, DISCONNECTED, LOGIN, LOGOUT])})"
    ).selectExpr(
        "port",
        *(
            f"IF(event_type IN ({sql_literal_list(event_types)}), {event_struct}, NULL) AS {field}"
            for field, event_types in _EVENT_TYPES_BY_STATE_FIELD.items()
        ),
    )


def _merge_connection_updates(aspects: DataFrame) -> DataFrame:
    """Keep the latest event per port and field. ``max`` ignores order and duplicates, so no watermark is needed."""
    return aggregate_by_key(
        aspects,
        ["port"],
        **{field: f"max({field})" for field in _EVENT_TYPES_BY_STATE_FIELD},
    )

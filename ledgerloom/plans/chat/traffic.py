"""Fleet-wide monitoring metrics."""

from pyspark.sql import DataFrame

from ledgerloom.functions.dates import utc_day
from ledgerloom.operators.per_key import aggregate_by_key
from ledgerloom.operators.running import with_running_aggregates
from ledgerloom.plans.chat import messages, protocol

# 2^15 registers give a standard error of about 0.6%.
SKETCH_PRECISION = 15

_EVENT_DATE = f"{utc_day('received_at')} AS event_date"


def count_events(events: DataFrame, event_codes: DataFrame) -> DataFrame:
    """Count events, connections and failures per UTC day and event type, and look up each type's name."""
    is_failure = (
        f"event_type >= {protocol.FIRST_RESPONSE_TYPE} AND NOT {protocol.SUCCEEDED}"
    )
    deduplicated = events.selectExpr(
        "event_id", _EVENT_DATE, "event_type", "port", f"{is_failure} AS failed"
    ).distinct()
    counts = aggregate_by_key(
        deduplicated,
        ["event_date", "event_type"],
        event_count="count(*)",
        port_count="count(DISTINCT port)",
        failures="count_if(failed)",
    )
    return counts.join(event_codes, "event_type", "left").selectExpr(
        "event_date",
        "event_type",
        "coalesce(event_name, 'unknown') AS event_name",
        "event_count",
        "port_count",
        "failures",
    )


def count_live_clients(events: DataFrame) -> DataFrame:
    """Compute the fleet-wide running count of connected clients after each connect or disconnect event."""
    deltas = (
        events.filter(f"event_type IN ({protocol.CONNECTED}, {protocol.DISCONNECTED})")
        .selectExpr(
            "event_id",
            "port",
            "received_at",
            f"IF(event_type = {protocol.CONNECTED}, 1, -1) AS delta",
        )
        .distinct()
    )
    return with_running_aggregates(
        deltas, [], protocol.EVENT_ORDER, live_clients=("sum", "delta")
    )


def estimate_daily_reach(events: DataFrame) -> DataFrame:
    """Compute exact text message counts and HyperLogLog estimates of distinct chats and speakers per UTC day.

    Sketches are unaffected by duplicates, so only the exact count needs to deduplicate redelivered events. It does
    so on per-batch counts, which avoids shuffling messages or sender IDs.
    """
    text_count_sql = f"size(filter(messages.msg_type, kind -> kind = {protocol.TEXT}))"
    batches = messages.filter_chat_batches(events).selectExpr(
        "event_id", _EVENT_DATE, f"{text_count_sql} AS texts"
    )
    counts = aggregate_by_key(
        batches.filter("texts > 0").distinct(),
        ["event_date"],
        message_count="sum(texts)",
    )

    def approx_distinct_sql(expr: str) -> str:
        return f"hll_sketch_estimate(hll_sketch_agg(nullif({expr}, ''), {SKETCH_PRECISION}))"

    reach = aggregate_by_key(
        messages.decode(events)
        .filter(f"msg_type = {protocol.TEXT}")
        .selectExpr("*", _EVENT_DATE),
        ["event_date"],
        senders=approx_distinct_sql("from_id"),
        speakers=approx_distinct_sql(
            f"IF({messages.is_group_sql('from_id')}, member, from_id)"
        ),
    )
    return counts.join(reach, "event_date")

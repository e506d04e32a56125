"""Validate commands sent through the bots and match them to their responses."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.dates import milliseconds_between
from ledgerloom.functions.syntax import sql_literal, sql_literal_list
from ledgerloom.operators.joins import join_per_key_aggregate, salted_join
from ledgerloom.operators.per_key import latest_per_key
from ledgerloom.operators.running import with_running_aggregates
from ledgerloom.plans.chat import protocol
from ledgerloom.plans.chat.protocol import EVENT_ORDER, SUCCEEDED
from ledgerloom.sources.versioned_table import (
    VersionedTable,
    keep_latest,
    overwrite_table,
)

# The client cannot send a file whose path has more parts than this.
MAX_PATH_PARTS = 8
PATH_SEPARATOR = "\\"
RESPONSE_TIMEOUT_SECONDS = 60

RESPONSE_SCHEMA = """
    request_id string, event_id bigint, port bigint, event_type bigint, code int, error_text string,
    received_at timestamp"""
RESPONSE_COLUMNS = tuple(column.split()[0] for column in RESPONSE_SCHEMA.split(","))
RESPONSE_STRUCT_TYPE = "struct<received_at: timestamp, event_id: bigint>"


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add ``is_valid`` and a rejection ``reason``. Mentions are kept only for text messages sent to a group."""
    is_group_target = "endswith(coalesce(target_id, ''), 'chatroom')"
    num_path_parts = f"length(file_path) - length(replace(file_path, {sql_literal(PATH_SEPARATOR)})) + 1"
    rejection_reason = f"""CASE
        WHEN request_type = {protocol.SEND_ANNOUNCEMENT} AND NOT {is_group_target} THEN 'not_a_group'
        WHEN request_type = {protocol.CREATE_GROUP} AND contains(target_id, ',') IS NOT TRUE THEN 'too_few_members'
        WHEN request_type = {protocol.SEND_FILE} AND {num_path_parts} > {MAX_PATH_PARTS} THEN 'path_too_deep'
        WHEN request_type = {protocol.ADD_GROUP_CONTACT} AND coalesce(group_id, '') = '' THEN 'group_missing' END"""
    return requests.selectExpr(
        "* EXCEPT (at_ids)",
        f"IF(request_type = {protocol.SEND_TEXT} AND {is_group_target}, coalesce(at_ids, ''), '') AS at_ids",
        f"{rejection_reason} AS reason",
    ).selectExpr("*", "reason IS NULL AS is_valid")


def route_requests(
    requests: DataFrame, valid_folder: str, rejected_folder: str
) -> tuple[DataFrame, DataFrame]:
    """Write valid and rejected requests to separate tables and return both."""
    validated_requests = validate_requests(requests)
    return overwrite_table(
        validated_requests.filter("is_valid"), valid_folder
    ), overwrite_table(validated_requests.filter("NOT is_valid"), rejected_folder)


def extract_responses(events: DataFrame) -> DataFrame:
    """Return command results and failures, excluding notifications and plain acknowledgements."""
    return events.filter(
        f"""request_id IS NOT NULL
        AND event_type NOT IN ({sql_literal_list(protocol.NOTIFICATIONS)})
        AND NOT (event_type IN ({sql_literal_list(protocol.ACKNOWLEDGED_COMMANDS)}) AND {SUCCEEDED})"""
    ).selectExpr(*RESPONSE_COLUMNS)


def extract_failures(events: DataFrame) -> DataFrame:
    """Return failure responses with their error text, including those without a request id."""
    failures = events.filter(
        f"event_type >= {protocol.FIRST_RESPONSE_TYPE} AND NOT {SUCCEEDED}"
    )
    return failures.selectExpr(*RESPONSE_COLUMNS)


def get_latest_responses(events: DataFrame) -> DataFrame:
    """Return the latest response for each request id across all connections."""
    return latest_per_key(extract_responses(events), ["request_id"], EVENT_ORDER)


def open_response_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the table that stores :func:`get_latest_responses` output. Merges are idempotent and order-independent."""
    return VersionedTable(spark, path, merge=keep_latest(["request_id"], EVENT_ORDER))


def resolve_request_outcomes(requests: DataFrame, events: DataFrame) -> DataFrame:
    """Classify each call as succeeded, failed or pending, based on the latest response since it was sent.

    If any response arrived after a call, so did the latest one for its request id. The join therefore needs only one
    response per id, however often the id is reused.
    """
    latest_responses = get_latest_responses(events).selectExpr(
        "request_id", "struct(event_id, code, received_at) AS response"
    )
    status = f"CASE WHEN event_id IS NULL THEN 'pending' WHEN {SUCCEEDED} THEN 'succeeded' ELSE 'failed' END"
    return (
        join_per_key_aggregate(requests, latest_responses, ["request_id"])
        .selectExpr(
            "*", "IF(response.received_at >= sent_at, response, NULL) AS answer"
        )
        .select("call_id", "request_type", "sent_at", "answer.*")
        .selectExpr(
            "call_id",
            "request_type",
            f"{status} AS status",
            "event_id",
            f"{milliseconds_between('sent_at', 'received_at')} AS latency_ms",
        )
    )


def with_first_response(calls: DataFrame, responses: DataFrame) -> DataFrame:
    """Add ``answer``: the earliest response to each call's request id at or after ``sent_at``, or null.

    Calls and responses are unioned and scanned in reverse time order, so a heavily reused id causes neither a join
    explosion nor a straggler task. Reads ``calls`` twice.
    """
    matching_responses = join_per_key_aggregate(
        responses, calls.select("request_id").distinct(), ["request_id"], "left_semi"
    ).selectExpr(
        "request_id",
        "-unix_micros(received_at) AS _age",
        "struct(received_at, event_id) AS _response",
    )
    calls_and_responses = calls.selectExpr(
        "*", "-unix_micros(sent_at) AS _age"
    ).unionByName(matching_responses.distinct(), True)
    # Responses have a null call_id, so they sort before calls with the same timestamp.
    with_earliest_response = with_running_aggregates(
        calls_and_responses,
        ["request_id"],
        ["_age", "call_id", "_response"],
        answer=("min", "_response"),
    )
    return with_earliest_response.filter("call_id IS NOT NULL").drop(
        "_age", "_response"
    )


def join_responses_within_timeout(
    calls: DataFrame,
    responses: DataFrame,
    timeout_seconds: int = RESPONSE_TIMEOUT_SECONDS,
) -> DataFrame:
    """Join each call to every response with the same request id received within ``timeout_seconds`` after it.

    The join key includes a time bucket of that length, so a heavily reused id only matches the same or next bucket.
    """
    timeout_micros = timeout_seconds * 1_000_000
    sent_bucket = f"floor(unix_seconds(sent_at) / {timeout_seconds})"
    bucketed_calls = calls.selectExpr(
        "call_id",
        "request_id",
        "request_type",
        "sent_at",
        f"explode(array({sent_bucket}, {sent_bucket} + 1)) AS slot",
    )
    bucketed_responses = responses.selectExpr(
        "*", f"floor(unix_seconds(received_at) / {timeout_seconds}) AS slot"
    )
    return (
        salted_join(
            bucketed_calls,
            bucketed_responses,
            ["request_id", "slot"],
            spread_by="call_id",
        )
        .filter(
            f"unix_micros(received_at) - unix_micros(sent_at) BETWEEN 0 AND {timeout_micros}"
        )
        .selectExpr(
            "call_id",
            "event_id",
            "request_type",
            "event_type",
            f"{SUCCEEDED} AS succeeded",
            f"{milliseconds_between('sent_at', 'received_at')} AS latency_ms",
            "received_at",
        )
    )

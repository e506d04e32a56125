"""Test that streaming jobs match batch results regardless of arrival order or interruptions."""

import json
import random
from dataclasses import replace
from datetime import date
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from ledgerloom.plans.scorecard.standard_card import build_approved_scorecard
from ledgerloom.session import session_settings
from ledgerloom.sources.tables import read_table
from ledgerloom.streaming import (
    bot_loop,
    groups,
    landing,
    queries,
    request_pairs,
    request_timeouts,
    scoring,
    signals,
)
from ledgerloom.streaming.runner import StreamRun, with_day_partition
from tests import chat_rows
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    run_reference_query,
    make_dataframe,
    parse_utc_timestamp,
    get_physical_plan,
    to_records,
    stop_at_write,
    to_sorted_tuples,
)
from tests.unreadable import unreadable


@pytest.fixture
def run(spark, tmp_path):
    """Yield a StreamRun with few shuffle partitions, as per-partition state store commits dominate on small inputs."""
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield StreamRun(
            spark,
            f"{tmp_path}/source",
            f"{tmp_path}/output",
            f"{tmp_path}/progress",
            files_per_batch=1,
        )


def split_into_batches(data_dir, table_name, num_batches=3, order=None, repeats=True):
    """Split a table into batches, either sorted by ``order`` or shuffled (adding 10% duplicates if ``repeats``)."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    if order:
        table = table.sort_by([(column, "ascending") for column in order])
    else:
        rng = random.Random(2)
        indices = list(range(table.num_rows))
        indices += rng.choices(indices, k=len(indices) // 10 if repeats else 0)
        table = table.take(rng.sample(indices, len(indices)))
    batch_size = -(-table.num_rows // num_batches)
    return [
        table.slice(start, batch_size) for start in range(0, table.num_rows, batch_size)
    ]


_FILE_COUNTER = count()


def write_batch(batch, directory):
    Path(directory).mkdir(exist_ok=True)
    pq.write_table(batch, f"{directory}/{next(_FILE_COUNTER)}.parquet")


def process_batches(run, job, batches, stops=()):
    """Write each batch and run the job. For the last batches, first inject a failure after ``stops[i]`` writes."""
    for batch, completed_writes in zip(
        batches, [None] * (len(batches) - len(stops)) + list(stops), strict=True
    ):
        write_batch(batch, run.source)
        if completed_writes is not None:
            with pytest.raises(
                StreamingQueryException, match="stopped for the test"
            ), stop_at_write(completed_writes):
                job(run)
        result = job(run)
    return result


@pytest.mark.parametrize("name", ["chat_auto_reply_stream", "dice_game_stream"])
def test_streams_match_python_reference(spark, data, name):
    assert_same_rows(
        getattr(queries, name)(spark, data), list(getattr(chat_rows, name)(data))
    )


def test_auto_reply(run, noisy_chat):
    outbox_df = process_batches(
        run,
        bot_loop.auto_reply,
        split_into_batches(noisy_chat, "bot_events", 2),
        stops=[1],
    )
    assert_same_rows(outbox_df, list(chat_rows.chat_auto_reply_stream(noisy_chat)))
    events = to_records(run_reference_query("distinct_events", noisy_chat))
    failed_events = [
        event for event in events if event["event_type"] >= 300 and not event["code"]
    ]
    failures_df = bot_loop.get_failure_log(run).read().select("event_id", "error_text")
    assert_same_rows(
        failures_df,
        [
            chat_rows.select_fields(event, "event_id", "error_text")
            for event in failed_events
        ],
    )


def test_gateway_tracks_state_logs_responses_and_queues_callbacks(
    spark, run, noisy_chat
):
    state_df = process_batches(
        run,
        bot_loop.gateway,
        split_into_batches(noisy_chat, "bot_events", 2),
        stops=[1],
    )
    assert_same_rows(state_df, run_reference_query("gateway_state_stream", noisy_chat))
    assert_same_rows(
        bot_loop.get_response_log(run).read().drop("day"),
        run_reference_query("responses", noisy_chat),
    )

    callback_run = StreamRun(
        spark, bot_loop.get_callback_queue(run).path, run.output, run.progress
    )
    assert_documents_match(bot_loop.deliver_callbacks(callback_run), noisy_chat)


def test_callbacks(spark, run, data, noisy_chat):
    assert_documents_match(queries.message_callback_stream(spark, data), data)
    assert_documents_match(
        process_batches(
            run,
            bot_loop.deliver_callbacks,
            split_into_batches(noisy_chat, "bot_events", 2),
            [0],
        ),
        noisy_chat,
    )


def assert_documents_match(delivered_df, data_dir):
    decoded_messages = {
        (message["event_id"], message["pos"]): message
        for message in chat_rows.read_messages(data_dir)
    }
    key_to_column = {
        "type": "msg_type",
        "from": "from_id",
        "to": "to_id",
        "from_group_member": "member",
        "content": "body",
    }
    expected = []
    for event in to_records(run_reference_query("distinct_events", data_dir)):
        if event["event_type"] == 202:
            messages = [
                {
                    key: decoded_messages[event["event_id"], pos][column]
                    for key, column in key_to_column.items()
                }
                | {
                    "timestamp": (raw or {}).get("sent_epoch") or 0,
                    "file": (raw or {}).get("file_path") or "",
                }
                for pos, raw in enumerate(event["messages"] or [])
            ]
            document = {
                "message_count": len(messages),
                "payload": {"port": event["port"], "messages": messages},
            }
            expected.append(
                chat_rows.select_fields(event, "event_id", "port", "received_at")
                | document
            )
    assert_same_rows(
        [
            row | {"payload": json.loads(row["payload"])}
            for row in to_records(delivered_df)
        ],
        expected,
    )


@pytest.mark.parametrize(
    ("job", "definition"),
    [
        (groups.hourly_activity, "chat_hourly_activity_stream"),
        (groups.membership, "group_membership_stream"),
    ],
)
def test_streaming_aggregations_count_each_event_once(run, noisy_chat, job, definition):
    result_df = process_batches(
        run, job, split_into_batches(noisy_chat, "bot_events"), stops=[0, 1]
    )
    assert_same_rows(result_df, run_reference_query(definition, noisy_chat))


@pytest.mark.parametrize(
    ("order", "stops"), [(["received_at", "event_id"], [1]), (None, [2])]
)
def test_dice_game(run, noisy_chat, order, stops):
    result_df = process_batches(
        run,
        groups.referee_dice,
        split_into_batches(noisy_chat, "bot_events", order=order),
        stops,
    )
    assert_same_rows(result_df, chat_rows.dice_game_stream(noisy_chat))


@pytest.mark.parametrize(
    ("order", "stops"), [(["bar_date", "code"], [1, 0]), (None, [0, 1])]
)
def test_crossover_signals(spark, run, data, order, stops):
    fair_prices_df = read_table(spark, data, "price_fair")
    batches = split_into_batches(data, "daily_bars", order=order)
    signals_df = process_batches(
        run, lambda run: signals.monitor_crossovers(run, fair_prices_df), batches, stops
    )
    assert_same_rows(signals_df, run_reference_query("crossover_signal_stream", data))


def test_crossovers_use_state_store_and_late_bars_read_only_affected_partitions(
    spark, run
):
    closes = {
        date(2013, month, 1): close
        for month, close in zip(range(1, 7), [3.0, 5.0, 5.0, 3.0, 6.0, 2.0])
    }
    closes[date(2013, 2, 1)] = 4.0
    late_date = date(2013, 2, 15)
    estimate = {"code": "a", "f_factor": 1.0, "bps_stock": 4.0}
    rows = [
        estimate | {"line_no": line_no, "price_date": str(day)}
        for line_no, day in enumerate([*closes, late_date])
    ]
    fair_prices_df = make_dataframe(spark, "price_fair", rows)

    def process_bars(*bars):
        quote = {"code": "a", "paused": False, "open_price": 1.0}
        write_batch(
            make_arrow_table(
                "daily_bars",
                [
                    quote | {"bar_date": day, "close_price": close}
                    for day, close in bars
                ],
            ),
            run.source,
        )
        signal_rows = to_sorted_tuples(
            signals.monitor_crossovers(run, fair_prices_df),
            "signal_date",
            "side",
            "close_price",
        )
        return [(day.month, side, close) for day, side, close in signal_rows]

    *early_bars, last_bar = closes.items()
    assert process_bars(*early_bars) == [(5, "buy", 6.0)]
    with unreadable(f"{run.output}/bars"):
        assert process_bars(last_bar, early_bars[0]) == [
            (5, "buy", 6.0),
            (6, "sell", 2.0),
        ]
    with unreadable(f"{run.output}/bars", but="month=2013-0[34]"):
        assert process_bars((late_date, 1.0)) == [
            (3, "buy", 5.0),
            (4, "sell", 3.0),
            (5, "buy", 6.0),
            (6, "sell", 2.0),
        ]
    with unreadable(f"{run.output}/bars"):
        assert process_bars((date(2013, 3, 15), 4.0)) == [
            (3, "buy", 5.0),
            (6, "sell", 2.0),
        ]
    assert to_sorted_tuples(
        spark.read.format("statestore").load(f"{run.progress}/signals"), "key.code"
    ) == [("a",)]
    with pytest.raises(ValueError, match="indicator"):
        signals.monitor_crossovers(run, fair_prices_df, "epv")


def make_response(event_id, request_id, time, event_type=400):
    row = {
        "event_id": event_id,
        "port": 1,
        "event_type": event_type,
        "request_id": request_id,
        "code": 1,
    }
    return row | {"received_at": parse_utc_timestamp(f"2021-03-{time}")}


def make_call(call_id, time):
    row = {
        "call_id": call_id,
        "port": 1,
        "request_type": 300,
        "request_id": f"r{call_id}",
    }
    return row | {"sent_at": parse_utc_timestamp(f"2021-03-{time}")}


def test_gateway_scans_log_only_for_rows_behind_watermark(spark, run):
    def process_events(run, *events):
        write_batch(make_arrow_table("bot_events", list(events)), run.source)
        bot_loop.gateway(run)
        return bot_loop.get_response_log(run).read()

    old = make_response(1, "a", "01T10:00")
    recent = make_response(2, "b", "03T10:00")
    new = make_response(3, "c", "03T10:01")
    process_events(run, old, recent, make_response(9, None, "03T09:00", event_type=100))
    with unreadable(f"{run.output}/responses", but="day=2021-03-01"):
        responses_df = process_events(
            run, recent, new, new, old, make_response(4, "late", "01T11:00")
        )
    assert to_sorted_tuples(responses_df, "event_id") == [(1,), (2,), (3,), (4,)]
    assert to_sorted_tuples(
        spark.read.format("statestore").load(f"{run.progress}/connections"), "key.port"
    ) == [(1,)]
    assert (
        process_events(
            replace(run, progress=f"{run.progress}-anew", files_per_batch=2), new
        ).count()
        == 4
    )


def test_pending_requests_time_out_and_late_responses_update_status(run, tmp_path):
    run = replace(run, files_per_batch=None)

    def process_batch(calls, events):
        write_batch(
            make_arrow_table(
                "bot_requests", [make_call(*call_args) for call_args in calls]
            ),
            tmp_path / "requests",
        )
        write_batch(make_arrow_table("bot_events", events), run.source)
        status_df = request_timeouts.monitor_timeouts(run, f"{tmp_path}/requests")
        alerted_call_ids = [
            call_id
            for (call_id,) in to_sorted_tuples(
                request_timeouts.get_alert_log(run).read(), "call_id"
            )
        ]
        return (
            to_sorted_tuples(status_df, "call_id", "status", "latency_ms"),
            alerted_call_ids,
        )

    calls = [(1, "02T10:00"), (2, "02T10:00"), (3, "02T10:00")]
    assert process_batch(calls, [make_response(1, "r1", "02T10:01")]) == (
        [(2, "pending", None), (3, "pending", None)],
        [],
    )
    result_after_one_hour = process_batch(
        [(4, "02T11:00")],
        [make_response(2, "r4", "02T11:00"), make_response(3, "r5", "02T10:59")],
    )
    assert result_after_one_hour == (
        [(2, "timed_out", None), (3, "timed_out", None)],
        [2, 3],
    )
    late_responses = [
        make_response(4, "r2", "02T10:00:30"),
        make_response(5, "r3", "02T10:02"),
        make_response(6, "r6", "01T09:00"),
    ]
    assert process_batch(
        [(5, "01T10:59"), (6, "01T10:00"), calls[0]], late_responses
    ) == (
        [
            (3, "answered_late", 120_000),
            (5, "answered_late", 86_400_000),
            (6, "timed_out", None),
        ],
        [2, 3, 5, 6],
    )
    with pytest.raises(ValueError, match="within_seconds"):
        request_timeouts.monitor_timeouts(
            run, f"{tmp_path}/requests", within_seconds=30
        )


def test_request_timeouts_are_independent_of_arrival_order_and_restarts(
    run, noisy_chat, tmp_path
):
    early_calls, late_calls = split_into_batches(noisy_chat, "bot_requests", 2)

    def job(run):
        return request_timeouts.monitor_timeouts(run, f"{tmp_path}/requests")

    write_batch(early_calls, tmp_path / "requests")
    process_batches(
        run, job, split_into_batches(noisy_chat, "bot_events", 2), stops=[2]
    )
    write_batch(late_calls, tmp_path / "requests")
    assert_same_rows(
        job(run), run_reference_query("request_timeout_stream", noisy_chat)
    )


def test_unaffected_calls_are_filtered_before_shuffle(spark, run, many_partitions):
    table = request_timeouts.get_unanswered_table(spark, run.output)

    def upsert_calls(status_expr, *calls):
        calls_df = make_dataframe(spark, "bot_requests", list(calls))
        table.upsert(
            calls_df.selectExpr(
                "*",
                "sent_at + INTERVAL 1 MINUTE AS deadline",
                f"string({status_expr}) AS status",
            )
        )

    overdue_calls = [make_call(call_id, "01T10:00") for call_id in (1, 2, 3)]
    upsert_calls("'pending'", *overdue_calls, make_call(4, "02T09:59"))
    upsert_calls("IF(call_id = 3, NULL, 'timed_out')", *overdue_calls)
    responses_df = make_dataframe(
        spark,
        "bot_events",
        [make_response(call_id, f"r{call_id}", "02T10:00") for call_id in (2, 3, 4, 5)],
    )
    clock_micros = int(parse_utc_timestamp("2021-03-02T10:00").timestamp()) * 10**6
    broadcast_df, shuffle_df = (
        request_timeouts.read_updatable_calls(table, responses_df, clock_micros, limit)
        for limit in (4, 3)
    )

    assert (
        to_sorted_tuples(broadcast_df, "call_id", "status")
        == to_sorted_tuples(shuffle_df, "call_id", "status")
        == [(2, "timed_out"), (4, "pending")]
    )
    pre_shuffle_plan = get_physical_plan(broadcast_df).rpartition(
        "Exchange hashpartitioning"
    )[2]
    assert (
        "BroadcastHashJoin" in pre_shuffle_plan
        and "Broadcast" not in get_physical_plan(shuffle_df)
    )


def test_new_calls_are_retained_without_joining_on_response_ids(spark, run):
    sent_rows = [
        ("sent", 1, "a"),
        ("sent", 1, "a"),
        ("sent", 2, None),
        ("sent", 3, "a"),
        ("sent", 4, ""),
    ]
    outcome_rows = [("received", None, "a"), ("met", 3, "a"), ("given_up", 2, None)]
    updates_df = spark.createDataFrame(
        sent_rows + outcome_rows, "news string, call_id bigint, request_id string"
    ).selectExpr(
        "*",
        "1L AS port",
        "1L AS request_type",
        "timestamp_seconds(0) AS sent_at",
        "timestamp_seconds(60) AS deadline",
    )
    table = request_timeouts.get_unanswered_table(spark, run.output)
    unresolved_df = request_timeouts._find_unresolved_calls(
        updates_df, table, 0, F.lit(False)
    )

    expected = [(1, "a", True, False), (2, None, True, True), (4, "", True, False)]
    assert (
        to_sorted_tuples(
            unresolved_df, "call_id", "request_id", "is_new", "is_given_up"
        )
        == expected
    )
    assert "_key_hash" not in get_physical_plan(unresolved_df)


def test_read_log_window_filters_by_per_day_time_range(spark, run):
    log = run.daily_log("calls", request_pairs.CALL_SCHEMA, ["call_id"])
    times = [
        "01T09:59:59",
        "01T10:00",
        "01T10:01:00.5",
        "01T10:01:01",
        "02T10:00",
        "04T00:00:30",
        "04T00:00:31",
    ]
    log.append(
        with_day_partition(
            make_dataframe(
                spark,
                "bot_requests",
                [make_call(*call_args) for call_args in enumerate(times)],
            ),
            "sent_at",
        )
    )
    window_starts_df = make_dataframe(
        spark, "bot_requests", [make_call(7, "01T10:00"), make_call(8, "03T23:59:30")]
    )
    window_starts_df = window_starts_df.selectExpr("unix_seconds(sent_at)")
    assert to_sorted_tuples(
        request_pairs.read_log_window(log, "sent_at", window_starts_df, 60), "call_id"
    ) == [(1,), (2,), (5,)]
    assert request_pairs.read_log_window(
        log, "sent_at", window_starts_df.limit(0), 60
    ).isEmpty()


def test_pairing_enforces_time_limit_and_reads_adjacent_partitions_only_near_midnight(
    run, tmp_path
):
    run, requests_dir = replace(run, files_per_batch=None), f"{tmp_path}/requests"

    def process_batch(calls, events, within_seconds=None):
        write_batch(make_arrow_table("bot_requests", calls), requests_dir)
        write_batch(make_arrow_table("bot_events", events), run.source)
        return request_pairs.pair_requests(run, requests_dir, within_seconds)

    with pytest.raises(ValueError, match="at least 1"):
        request_pairs.pair_requests(run, requests_dir, 0)
    early_responses = [
        make_response(4, "r4", "03T00:01"),
        make_response(5, "r5", "02T13:02"),
        make_response(6, "r6", "02T13:02:00.5"),
    ]
    process_batch(
        [make_call(1, "01T23:59"), make_call(2, "02T12:00"), make_call(3, "03T00:00")],
        early_responses,
        120,
    )
    with unreadable(run.output, but="day=2021-03-02"):
        process_batch(
            [make_call(5, "02T13:00"), make_call(6, "02T13:00")],
            [make_response(2, "r2", "02T12:02")],
        )
    pairs_df = process_batch(
        [make_call(4, "02T23:59")], [make_response(1, "r1", "02T00:01")]
    )
    assert to_sorted_tuples(pairs_df, "call_id", "event_id", "latency_ms") == [
        (n, n, 120_000) for n in (1, 2, 4, 5)
    ]
    with pytest.raises(ValueError, match="within_seconds = 120"):
        request_pairs.pair_requests(run, requests_dir, 60)


def test_requests_join_responses_regardless_of_arrival_order(run, noisy_chat, tmp_path):
    early_calls, late_calls = split_into_batches(noisy_chat, "bot_requests", 2)

    def job(run):
        return request_pairs.pair_requests(run, f"{tmp_path}/requests")

    write_batch(early_calls, tmp_path / "requests")
    process_batches(
        run, job, split_into_batches(noisy_chat, "bot_events", 2), stops=[2]
    )
    write_batch(late_calls, tmp_path / "requests")
    assert_same_rows(
        job(run), run_reference_query("request_response_stream", noisy_chat)
    )


def test_landed_replies_are_loaded_audited_and_archived(run, data, tmp_path):
    def job(run):
        return landing.load_landed_replies(run, archive=f"{tmp_path}/archive")

    first_batch, *remaining_batches = split_into_batches(data, "indicator_vectors")
    write_batch(first_batch, run.source)
    with pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ), stop_at_write(0):
        job(run)
    assert len(list(Path(run.source).iterdir())) == 1 and not list(
        (tmp_path / "archive").rglob("*.parquet")
    )
    job(run)
    assert not list(Path(run.source).iterdir())

    result_df = process_batches(run, job, remaining_batches, stops=[1, 2])
    assert_same_rows(result_df, run_reference_query("indicator_landing_stream", data))
    audit_rows = to_sorted_tuples(
        landing.get_batch_audit_log(run).read(), "row_count", "size"
    )
    assert len(audit_rows) == 3 and all(
        size == 39 * row_count > 0 for row_count, size in audit_rows
    )
    assert len(list((tmp_path / "archive").rglob("*.parquet"))) == 3 and not list(
        Path(run.source).iterdir()
    )


def test_accounts_are_scored_once_across_restarts(spark, run, data, tmp_path):
    build_approved_scorecard(read_table(spark, data, "behaviour_accounts")).save(
        spark, f"{tmp_path}/card"
    )
    batches = split_into_batches(data, "behaviour_accounts", 2, repeats=False)
    scores_df = process_batches(
        run, lambda run: scoring.score_accounts(run, f"{tmp_path}/card"), batches
    )
    assert_same_rows(scores_df, run_reference_query("account_scoring_stream", data))

    # Simulate a crash during the last batch: its data files remain, but its sink metadata and commit markers are missing.
    for log_dir in (
        f"{run.output}/scores/_spark_metadata",
        f"{run.progress}/scores/commits",
    ):
        for marker_file in ("1", ".1.crc"):
            Path(log_dir, marker_file).unlink()
    assert_same_rows(
        scoring.score_accounts(run, f"{tmp_path}/card"),
        run_reference_query("account_scoring_stream", data),
    )

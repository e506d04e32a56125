"""Test the chat reports against Python reference implementations and on noisy data. All messages are synthetic."""

from collections import defaultdict

import pytest

from ledgerloom.catalog import QUERIES
from ledgerloom.plans.chat import commands, dice_game, messages, queries
from ledgerloom.sources.tables import read_table
from ledgerloom.sql_definitions import has_sql_definition
from ledgerloom.workspace import materialize
from tests import chat_rows
from tests.chat_rows import OPEN, SETTLE, START_TIME, dice
from tests.support import (
    assert_same_rows,
    run_reference_query,
    make_dataframe,
    largest_task_share,
    to_records,
    to_sorted_tuples,
    write_tables,
)


def make_message_batch(*contents):
    batch = [
        {
            "from_id": "1@chatroom",
            "msg_type": 47 if "<msg>" in text else 1,
            "content": text,
        }
        for text in contents
    ]
    return [
        {
            "event_id": 1,
            "received_at": START_TIME,
            "port": 1,
            "event_type": 202,
            "messages": batch,
        }
    ]


@pytest.mark.parametrize("tables", ["data", "noisy_chat"])
@pytest.mark.parametrize(
    "name",
    [
        "link_card_fields",
        "friend_request_tickets",
        "dice_rolls",
        "dice_round_rolls",
        "dice_settlement_names",
    ],
)
def test_xml_and_game_queries_match_python_reference(
    spark, request, many_partitions, tables, name
):
    data_dir = request.getfixturevalue(tables)
    expected = list(getattr(chat_rows, name)(data_dir))
    assert expected
    assert_same_rows(QUERIES[name](spark, data_dir), expected)


@pytest.mark.parametrize(
    "name",
    [name for name in QUERIES if has_sql_definition(name) and hasattr(queries, name)],
)
def test_queries_match_reference_sql_on_noisy_data(
    spark, noisy_chat, many_partitions, name
):
    assert_same_rows(
        QUERIES[name](spark, noisy_chat), run_reference_query(name, noisy_chat)
    )


@pytest.mark.parametrize("tables", ["data", "noisy_chat"])
def test_approx_daily_reach_is_close_to_exact_counts(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    messages_by_day = defaultdict(list)
    for message in chat_rows.read_messages(data_dir, "text"):
        speaker = (
            message["member"]
            if message["from_id"].endswith("@chatroom")
            else message["from_id"]
        )
        messages_by_day[message["received_at"].date()].append(
            (message["from_id"], speaker)
        )
    reach = to_records(queries.chat_daily_reach_approx(spark, data_dir))
    expected_counts = {
        day: len(daily_messages) for day, daily_messages in messages_by_day.items()
    }
    assert {row["event_date"]: row["message_count"] for row in reach} == expected_counts
    for row in reach:
        for column, ids in zip(
            ("senders", "speakers"), zip(*messages_by_day[row["event_date"]])
        ):
            assert row[column] == pytest.approx(len(set(ids) - {""}), rel=0.02)


def test_decode_splits_speaker_at_first_separator(spark):
    decoded_df = messages.decode(
        make_dataframe(
            spark,
            "bot_events",
            make_message_batch("u1:\na:\nb", "hello", "😀:\n", "u1: a"),
        )
    )
    assert to_sorted_tuples(decoded_df, "pos", "member", "body") == [
        (0, "u1", "a:\nb"),
        (1, "hello", "hello"),
        (2, "😀", ""),
        (3, "u1: a", "u1: a"),
    ]


def test_tied_players_are_all_askers_and_repeat_rolls_are_ignored(spark, tmp_path):
    turns = (OPEN, dice("bo", 6), dice("ann", 6), dice("bo", 9), SETTLE)
    data_dir = write_tables(
        tmp_path,
        bot_events=make_message_batch(
            *(f"ann:\n{turn}" for turn in turns), f"bo:\n{SETTLE}"
        ),
    )
    assert to_sorted_tuples(queries.dice_settlement_names(spark, data_dir)) == [
        (1, 4, "1@chatroom", 0, "ann bo", "", 2, 0)
    ]


def test_settlements_for_skewed_round_are_distributed_across_tasks(spark):
    turns = (
        OPEN,
        *(dice(f"player{number}", 6) for number in range(50)),
        *[SETTLE] * 2000,
    )
    moves_df = dice_game.extract_moves(
        make_dataframe(
            spark,
            "bot_events",
            make_message_batch(*(f"ann:\n{turn}" for turn in turns)),
        )
    )
    assert (
        largest_task_share(
            dice_game.compute_settlements(
                materialize(dice_game.filter_valid_moves(materialize(moves_df)))
            )
        )
        < 0.4
    )


def test_join_on_skewed_request_id_is_distributed_across_tasks(spark):
    join_key = {"request_id": "reused", "port": 1}
    requests = [
        join_key | {"call_id": number, "sent_at": START_TIME, "request_type": 300}
        for number in range(2000)
    ]
    events = [
        join_key
        | {"event_id": number, "received_at": START_TIME, "event_type": 400, "code": 1}
        for number in range(50)
    ]
    responses_df = commands.extract_responses(
        make_dataframe(spark, "bot_events", events)
    )
    joined_df = commands.join_responses_within_timeout(
        make_dataframe(spark, "bot_requests", requests), responses_df
    )
    assert joined_df.count() == 2000 * 50 and largest_task_share(joined_df) < 0.4


def test_out_of_order_response_upserts_match_full_load(spark, noisy_chat, tmp_path):
    events_df = read_table(spark, noisy_chat, "bot_events")
    table = commands.open_response_table(spark, str(tmp_path))
    for batch_filter in ("port > 3", "port <= 5", "port > 3"):
        table.upsert(commands.get_latest_responses(events_df.filter(batch_filter)))
    assert_same_rows(
        table.read(), run_reference_query("response_store_upsert", noisy_chat)
    )


def test_routes_valid_and_rejected_commands_to_separate_tables(
    spark, noisy_chat, tmp_path
):
    requests_df = read_table(spark, noisy_chat, "bot_requests")
    valid_df, rejected_df = commands.route_requests(
        requests_df, f"{tmp_path}/valid", f"{tmp_path}/rejected"
    )
    assert to_sorted_tuples(valid_df.select("reason").distinct()) == [(None,)]
    expected_reasons = {
        "not_a_group",
        "too_few_members",
        "path_too_deep",
        "group_missing",
    }
    assert {row.reason for row in rejected_df.collect()} == expected_reasons
    assert set(requests_df.columns) < set(valid_df.columns)

"""Chat-bot report and table-loading queries, each run against the tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.plans.chat import commands, contacts, dice_game, messages, traffic
from ledgerloom.sources.tables import read_table
from ledgerloom.workspace import materialize, new_scratch_path


def _read_events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "bot_events")


def _split_event_batches(spark: SparkSession, folder: str) -> list[DataFrame]:
    """Split events into two batches with overlapping time ranges: even event IDs, then odd."""
    return [
        _read_events(spark, folder).filter(f"event_id & 1 = {parity}")
        for parity in (0, 1)
    ]


def _load_valid_moves(spark: SparkSession, folder: str) -> DataFrame:
    return dice_game.filter_valid_moves(
        materialize(dice_game.extract_moves(_read_events(spark, folder)).distinct())
    )


def chat_messages_decoded(spark: SparkSession, folder: str) -> DataFrame:
    """Return deduplicated chat messages with the group speaker parsed out and the message type labelled."""
    return messages.decode(_read_events(spark, folder)).drop("content").distinct()


def link_card_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Return the type, title and URL of each card message, flagging group invitations."""
    return messages.extract_link_cards(
        messages.decode(_read_events(spark, folder))
    ).distinct()


def friend_request_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fields required to accept each friend request."""
    return messages.extract_friend_requests(
        messages.decode(_read_events(spark, folder))
    ).distinct()


def dice_rolls(spark: SparkSession, folder: str) -> DataFrame:
    """Return all dice rolls from group chats."""
    return messages.extract_dice_rolls(
        messages.decode(_read_events(spark, folder))
    ).distinct()


def dice_round_rolls(spark: SparkSession, folder: str) -> DataFrame:
    """Return each player's valid roll per group and round."""
    return dice_game.get_valid_rolls(_load_valid_moves(spark, folder))


def dice_settlement_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return dice game settlements with askers and answerers resolved to nicknames."""
    settlements = dice_game.compute_settlements(
        materialize(_load_valid_moves(spark, folder))
    )
    return dice_game.resolve_settlement_names(
        settlements, contacts.build_roster(_read_events(spark, folder))
    )


def chat_daily_reach_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily text message counts with approximate distinct counts of chats and speakers."""
    return traffic.estimate_daily_reach(_read_events(spark, folder))


def event_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return event, connection and failure counts per day and event type."""
    return traffic.count_events(
        _read_events(spark, folder), read_table(spark, folder, "event_codes")
    )


def live_client_count(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fleet-wide number of connected clients over time."""
    return traffic.count_live_clients(_read_events(spark, folder))


def request_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Validate commands, write them to the valid or rejected table, and return the combined results."""
    scratch_path = new_scratch_path(spark, "requests")
    valid, rejected = commands.route_requests(
        read_table(spark, folder, "bot_requests"),
        f"{scratch_path}/valid",
        f"{scratch_path}/rejected",
    )
    return valid.unionByName(rejected).select(
        "call_id", "request_type", "is_valid", "reason", "at_ids"
    )


def response_store_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert two overlapping batches and return the latest stored response per request ID."""
    table = commands.open_response_table(spark, new_scratch_path(spark, "responses"))
    for batch in _split_event_batches(spark, folder):
        table.upsert(commands.get_latest_responses(batch))
    return table.read()


def request_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each command's status (succeeded, failed or pending) and response latency."""
    return commands.resolve_request_outcomes(
        read_table(spark, folder, "bot_requests"), _read_events(spark, folder)
    )


def contact_directory_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert two overlapping batches and return the stored contact directory for each connection."""
    table = contacts.open_directory_table(spark, new_scratch_path(spark, "contacts"))
    for batch in _split_event_batches(spark, folder):
        table.upsert(contacts.get_latest_directory_entries(batch))
    return contacts.format_directory(table.read())


def group_member_roster(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current members of each group."""
    return contacts.build_roster(_read_events(spark, folder))


def group_detail_view(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per group with its name, owner, members and a check of the reported member count."""
    return contacts.build_group_details(_read_events(spark, folder))


def member_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return member joins and leaves as signed deltas, with each group's running net change."""
    return contacts.build_member_change_log(_read_events(spark, folder))

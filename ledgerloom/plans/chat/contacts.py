"""Contacts, groups and group membership."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.syntax import sql_literal_list
from ledgerloom.operators.per_key import latest_per_key
from ledgerloom.operators.running import with_running_aggregates
from ledgerloom.plans.chat import protocol
from ledgerloom.plans.chat.messages import is_group_sql
from ledgerloom.plans.chat.protocol import EVENT_ORDER, MESSAGE_ORDER
from ledgerloom.sources.versioned_table import VersionedTable, keep_latest

_DIRECTORY_KEY = ["port", "contact_id"]


def _explode_contacts(events: DataFrame, *event_types: int) -> DataFrame:
    return (
        events.filter(
            f"event_type IN ({sql_literal_list(event_types)}) AND {protocol.SUCCEEDED}"
        )
        .selectExpr("port", *EVENT_ORDER, "posexplode(contacts) AS (pos, contact)")
        .selectExpr("port", *MESSAGE_ORDER, "contact.*")
        .filter("contact_id IS NOT NULL")
    )


def get_latest_directory_entries(events: DataFrame) -> DataFrame:
    """Return the latest entry for each connection and contact from successful contact responses."""
    contacts = _explode_contacts(
        events, protocol.CONTACT_LIST, protocol.CONTACT_DETAILS
    )
    entries = contacts.selectExpr(
        *_DIRECTORY_KEY, "nickname", "remark", "sex", *MESSAGE_ORDER
    )
    return latest_per_key(entries, _DIRECTORY_KEY, MESSAGE_ORDER)


def open_directory_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the table that stores :func:`get_latest_directory_entries` output.

    Merges are upserts, so contacts missing from a later response are retained.
    """
    return VersionedTable(spark, path, merge=keep_latest(_DIRECTORY_KEY, MESSAGE_ORDER))


def format_directory(entries: DataFrame) -> DataFrame:
    """Format directory entries for display."""
    return entries.selectExpr(
        *_DIRECTORY_KEY,
        "nickname",
        "remark",
        "sex",
        f"{is_group_sql('contact_id')} AS is_group",
        "received_at AS updated_at",
    )


def _get_latest_group_snapshots(events: DataFrame) -> DataFrame:
    """Return each group's latest snapshot. Members are exploded later, so each stale snapshot costs only one row."""
    snapshots = (
        _explode_contacts(events, protocol.CONTACT_DETAILS)
        .filter(is_group_sql("contact_id"))
        .selectExpr(
            "contact_id AS group_id",
            "nickname",
            "owner_id",
            "member_count",
            "members",
            *MESSAGE_ORDER,
        )
    )
    return latest_per_key(snapshots, ["group_id"], MESSAGE_ORDER)


def build_roster(events: DataFrame) -> DataFrame:
    """Return each group's current members, deduplicated by keeping the last entry per member."""
    members = (
        _get_latest_group_snapshots(events)
        .selectExpr("group_id", "owner_id", "posexplode(members) AS (place, member)")
        .selectExpr(
            "group_id", "member.*", "member.member_id <=> owner_id AS is_owner", "place"
        )
        .filter("member_id IS NOT NULL")
    )
    return latest_per_key(members, ["group_id", "member_id"], ["place"]).drop("place")


def build_group_details(events: DataFrame) -> DataFrame:
    """Return each group's name, owner and members, and whether the stated member count matches the list."""
    member_ids = "coalesce(sort_array(array_distinct(array_compact(members.member_id))), array())"
    return (
        _get_latest_group_snapshots(events)
        .selectExpr("*", f"{member_ids} AS member_ids")
        .selectExpr(
            "group_id",
            "nickname AS group_name",
            "owner_id",
            "member_count AS stated_count",
            "size(member_ids) AS listed_count",
            "member_count <=> size(member_ids) AS count_matches",
            "member_ids",
        )
    )


def extract_member_changes(events: DataFrame) -> DataFrame:
    """Return membership change events with deduplicated ``joiners`` and ``leavers`` arrays."""
    member_array_exprs = (
        f"coalesce(array_distinct(array_compact(member_change.{name})), array()) AS {name}"
        for name in ("joiners", "leavers")
    )
    changes = events.filter(
        f"event_type = {protocol.MEMBER_CHANGE} AND member_change.group_id IS NOT NULL"
    )
    return changes.selectExpr(
        *EVENT_ORDER, "member_change.group_id", *member_array_exprs
    )


def explode_member_deltas(changes: DataFrame) -> DataFrame:
    """Explode :func:`extract_member_changes` output to one row per join (``delta`` 1) or leave (``delta`` -1)."""
    member_deltas = """concat(
        transform(joiners, id -> struct(id AS member_id, 1 AS delta)),
        transform(leavers, id -> struct(id AS member_id, -1 AS delta)))"""
    return changes.selectExpr("* EXCEPT (joiners, leavers)", f"inline({member_deltas})")


def build_member_change_log(events: DataFrame) -> DataFrame:
    """Return every join and leave, with the group's cumulative net membership change as of the end of that event."""
    changes = extract_member_changes(events).distinct()
    with_net_change = with_running_aggregates(
        changes,
        ["group_id"],
        EVENT_ORDER,
        net_change=("sum", "size(joiners) - size(leavers)"),
    )
    return explode_member_deltas(with_net_change).select(
        "event_id", "member_id", "delta", "group_id", "received_at", "net_change"
    )

"""Streaming tables for chat groups: hourly activity, current membership and dice game results."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from ledgerloom.functions.dates import utc_day, utc_hour
from ledgerloom.operators.joins import join_per_key_aggregate
from ledgerloom.operators.per_key import latest_per_key, aggregate_by_key
from ledgerloom.plans.chat import contacts, dice_game, messages
from ledgerloom.plans.chat.protocol import MESSAGE_ORDER
from ledgerloom.sources.append_log import AppendLog
from ledgerloom.sources.versioned_table import VersionedTable
from ledgerloom.streaming.replay import OrderedReplay, read_results
from ledgerloom.streaming.runner import (
    StreamRun,
    foreach_batch_sink,
    with_day_partition,
)
from ledgerloom.workspace import materialize

_SETTLEMENT_KEY = ["event_id", "pos", "player"]


def hourly_activity(run: StreamRun) -> DataFrame:
    """Maintain ``activity``: message counts by group, kind and the UTC hour in which they were sent."""

    def to_increments(df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "group_id",
            f"{utc_hour('sent_at')} AS hour_start",
            "kind",
            "1L AS message_count",
            "sent_at AS last_sent_at",
        )

    decoded_df = messages.decode(run.read("bot_events")).filter(
        "group_id IS NOT NULL AND sent_at IS NOT NULL"
    )
    messages_df = decoded_df.select(*MESSAGE_ORDER, "group_id", "sent_at", "kind")
    processed_log = run.daily_log(
        "counted_messages", "event_id bigint, pos int", ["event_id", "pos"]
    )
    run.process(
        activity=_idempotent_totals_sink(
            messages_df,
            processed_log,
            to_increments,
            _get_activity_table(run.spark, run.output),
        )
    )
    return read_activity(run.spark, run.output)


def read_activity(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the table maintained by :func:`hourly_activity`. Safe to call while the job is running."""
    return _get_activity_table(spark, output_path).read()


def _get_activity_table(spark: SparkSession, output_path: str) -> VersionedTable:
    def merge_activity(df: DataFrame) -> DataFrame:
        key_columns = ["group_id", "hour_start", "kind"]
        return aggregate_by_key(
            df,
            key_columns,
            message_count="sum(message_count)",
            last_sent_at="max(last_sent_at)",
        )

    return VersionedTable(spark, f"{output_path}/activity", merge=merge_activity)


def membership(run: StreamRun) -> DataFrame:
    """Maintain ``membership``: the current status of everyone who has ever joined or left each group."""

    def to_increments(changes_df: DataFrame) -> DataFrame:
        # Leaves sort last within an event, so a simultaneous join and leave resolves to not being a member.
        return contacts.explode_member_deltas(changes_df).selectExpr(
            "group_id",
            "member_id",
            "struct(received_at, event_id, delta < 0 AS has_left) AS latest",
            "bigint(delta > 0) AS join_count",
            "bigint(delta < 0) AS leave_count",
        )

    changes_df = contacts.extract_member_changes(run.read("bot_events"))
    processed_log = run.daily_log("counted_changes", "event_id bigint", ["event_id"])
    run.process(
        membership=_idempotent_totals_sink(
            changes_df,
            processed_log,
            to_increments,
            _get_membership_table(run.spark, run.output),
        )
    )
    return read_membership(run.spark, run.output)


def read_membership(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the table maintained by :func:`membership`. Safe to call while the job is running."""
    members_df = _get_membership_table(spark, output_path).read()
    return members_df.selectExpr(
        "group_id",
        "member_id",
        "NOT latest.has_left AS is_member",
        "latest.received_at AS changed_at",
        "join_count",
        "leave_count",
    )


def _get_membership_table(spark: SparkSession, output_path: str) -> VersionedTable:
    def merge_membership(df: DataFrame) -> DataFrame:
        sum_exprs = {name: f"sum({name})" for name in ("join_count", "leave_count")}
        return aggregate_by_key(
            df, ["group_id", "member_id"], latest="max(latest)", **sum_exprs
        )

    return VersionedTable(spark, f"{output_path}/membership", merge=merge_membership)


def _idempotent_totals_sink(
    df: DataFrame,
    processed_log: AppendLog,
    to_increments: Callable[[DataFrame], DataFrame],
    totals: VersionedTable,
) -> DataStreamWriter:
    """Build a sink that adds each row's increments to ``totals`` exactly once.

    ``processed_log`` filters out redelivered rows, and the batch name guards against a replay after a restart.
    """

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        new_df = materialize(processed_log.unseen(batch_df))
        totals.upsert(totals.merge(to_increments(new_df)), batch_name)
        processed_log.append(new_df)

    return foreach_batch_sink(with_day_partition(df), process_batch)


def referee_dice(run: StreamRun, buckets: int | None = None) -> DataFrame:
    """Maintain the dice game's settlements in ``results``, applying late messages in event order.

    Groups are hashed into ``buckets``, and a late message rereads only its bucket's recent history.
    The first run fixes the bucket count.
    """
    replay = OrderedReplay(
        run.spark,
        run.output,
        schema=dice_game.MOVE_SCHEMA,
        row_key=["event_id", "pos"],
        key="group_id",
        order=MESSAGE_ORDER,
        period=utc_day("received_at"),
        result_key=_SETTLEMENT_KEY,
        evaluate=_replay_moves,
        buckets=buckets,
    )
    moves = dice_game.extract_moves(run.read("bot_events"))
    run.process(
        settlements=foreach_batch_sink(
            moves, lambda batch_df, _: replay.apply(batch_df)
        )
    )
    return read_settlements(run.spark, run.output)


def read_settlements(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the table maintained by :func:`referee_dice`. Safe to call while the job is running."""
    return read_results(spark, output_path, _SETTLEMENT_KEY)


def _replay_moves(moves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the settlements and the state rows needed to resume each game.

    The state consists of the opening move with the cumulative round count, the current round's valid rolls, and
    a marker row at the position of the group's last move.
    """
    valid_moves = materialize(dice_game.filter_valid_moves(moves))
    with_current_round = join_per_key_aggregate(
        valid_moves,
        aggregate_by_key(valid_moves, ["group_id"], current_round="max(round_no)"),
        ["group_id"],
    )
    active_moves = with_current_round.filter(
        "move = 'open' OR move = 'roll' AND round_no = current_round"
    ).selectExpr(
        "* EXCEPT (rounds_begun)", "IF(move = 'open', current_round, 0) AS rounds_begun"
    )
    last_positions = latest_per_key(
        moves.select("group_id", *MESSAGE_ORDER), ["group_id"], MESSAGE_ORDER
    )
    return dice_game.compute_settlements(valid_moves), active_moves.select(
        moves.columns
    ).unionByName(last_positions, True)

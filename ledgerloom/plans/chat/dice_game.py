"""Score a dice emoji party game: in each round, the highest rollers ask a question and the lowest answer.

The first player to send the game's name in a group becomes its permanent admin, and only the admin can start and
settle rounds. Scans partition moves by range rather than by group, so a very active group does not skew one task.
"""

from pyspark.sql import DataFrame

from ledgerloom.functions.syntax import sql_literal_list, map_lookup
from ledgerloom.operators.joins import join_per_key_aggregate, salted_join
from ledgerloom.operators.per_key import earliest_per_key, aggregate_by_key
from ledgerloom.operators.running import scan_slices, slice_by_range
from ledgerloom.plans.chat import messages, protocol
from ledgerloom.plans.chat.protocol import MESSAGE_ORDER

# Maps message text to the game command it triggers.
COMMANDS = {"真心话大冒险": "open", "开始": "start", "结算": "settle"}

MOVE_SCHEMA = """
    group_id string, received_at timestamp, event_id bigint, pos int, move string, player string, roll int,
    rounds_begun int"""

_ROUND_KEY = ["group_id", "round_no"]
_MOVE_ORDER_STRUCT = "struct(received_at, event_id, pos)"


def extract_moves(events: DataFrame) -> DataFrame:
    """Extract game commands and rolls from group messages, one row per delivery. ``rounds_begun`` is 1 for a start."""
    is_emoji = f"msg_type = {protocol.EMOJI}"
    is_command = (
        f"msg_type = {protocol.TEXT} AND body IN ({sql_literal_list(COMMANDS)})"
    )
    candidates = messages.decode(events).filter(
        f"group_id IS NOT NULL AND ({messages.MAY_BE_ROLL} OR {is_command})"
    )
    return (
        messages.with_parsed_xml(
            candidates, f"IF({is_emoji}, body, NULL)", messages.DICE_PATHS
        )
        .filter(f"NOT {is_emoji} OR {messages.IS_ROLL}")
        .selectExpr(
            "group_id",
            *MESSAGE_ORDER,
            f"{map_lookup('body', COMMANDS, 'roll')} AS move",
            "coalesce(xml.player, member) AS player",
            f"{messages.ROLL_VALUE} AS roll",
        )
        .selectExpr("*", "int(move = 'start') AS rounds_begun")
    )


def filter_valid_moves(distinct_moves: DataFrame) -> DataFrame:
    """Return the valid moves, each with its ``admin`` and ``round_no``.

    These are the first open command, the admin's later start and settle commands, and each player's first roll per round.
    """
    first_open_moves = earliest_per_key(
        distinct_moves.filter("move = 'open'"), ["group_id"], MESSAGE_ORDER
    )
    games = first_open_moves.selectExpr(
        "group_id", f"{_MOVE_ORDER_STRUCT} AS opened_at", "player AS admin"
    )
    eligible_moves = (
        join_per_key_aggregate(distinct_moves, games, ["group_id"], "inner")
        .filter(
            f"IF(move = 'open', {_MOVE_ORDER_STRUCT} = opened_at, {_MOVE_ORDER_STRUCT} > opened_at AND (move = 'roll' OR player = admin))"
        )
        .drop("opened_at")
    )
    sliced_moves = slice_by_range(eligible_moves, ["group_id"], MESSAGE_ORDER)
    with_round_numbers = scan_slices(
        sliced_moves, ["group_id"], MESSAGE_ORDER, rounds=("sum", "rounds_begun")
    ).selectExpr(
        "* EXCEPT (rounds)",
        "int(rounds) AS round_no",
        f"IF(move = 'roll', NULL, {_MOVE_ORDER_STRUCT}) AS command_at",
    )
    return earliest_per_key(
        with_round_numbers, [*_ROUND_KEY, "player", "command_at"], MESSAGE_ORDER
    ).drop("command_at")


def get_valid_rolls(valid_moves: DataFrame) -> DataFrame:
    """Return the valid rolls, one row per group, round and player."""
    return valid_moves.filter("move = 'roll'").selectExpr(
        *_ROUND_KEY, "player", "admin", "roll", "event_id", "pos"
    )


def compute_settlements(valid_moves: DataFrame) -> DataFrame:
    """Determine the askers and answerers for each settle command from the round's earlier rolls, keeping all ties.

    The running maximum and minimum are computed first, so each settlement joins only to rolls with those values.
    Reads ``valid_moves`` more than once.
    """
    roll_extremes = (
        scan_slices(
            valid_moves,
            _ROUND_KEY,
            MESSAGE_ORDER,
            highest=("max", "roll"),
            lowest=("min", "roll"),
        )
        .filter("move = 'settle' AND highest IS NOT NULL")
        .selectExpr(
            *_ROUND_KEY,
            f"{_MOVE_ORDER_STRUCT} AS settled_at",
            "highest",
            "explode(array_distinct(array(highest, lowest))) AS roll",
        )
    )
    rolls = valid_moves.filter("move = 'roll'").selectExpr(
        *_ROUND_KEY, "roll", "player", f"{_MOVE_ORDER_STRUCT} AS rolled_at"
    )
    return (
        salted_join(roll_extremes, rolls, [*_ROUND_KEY, "roll"], spread_by="settled_at")
        .filter("rolled_at < settled_at")
        .selectExpr(
            "settled_at.event_id",
            "settled_at.pos",
            "player",
            *_ROUND_KEY,
            "roll",
            "IF(roll = highest, 'ask', 'answer') AS role",
            "settled_at.received_at",
        )
    )


def resolve_settlement_names(settlements: DataFrame, roster: DataFrame) -> DataFrame:
    """Return one row per settlement, listing askers and answerers by group nickname and falling back to player id."""
    nicknames = roster.selectExpr("group_id", "member_id AS player", "nickname")

    def player_names_sql(role: str) -> str:
        return f"array_join(sort_array(collect_list(IF(role = '{role}', coalesce(nickname, player), NULL))), ' ')"

    return aggregate_by_key(
        settlements.join(nicknames, ["group_id", "player"], "left"),
        ["event_id", "pos", *_ROUND_KEY],
        askers=player_names_sql("ask"),
        answerers=player_names_sql("answer"),
        n_askers="int(count_if(role = 'ask'))",
        n_answerers="int(count_if(role = 'answer'))",
    )

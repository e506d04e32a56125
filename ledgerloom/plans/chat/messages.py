"""Explode chat batches into individual messages and parse their XML payloads.

All transformations are stateless, so they work on both batch and streaming DataFrames. Redelivered events produce
duplicate rows: deduplicate last, once filtering has reduced the number and width of the rows.
"""

from pyspark.sql import DataFrame

from ledgerloom.functions.dates import from_epoch_seconds
from ledgerloom.functions.documents import extract_xml_fields
from ledgerloom.functions.syntax import sql_literal, map_lookup
from ledgerloom.plans.chat import protocol
from ledgerloom.plans.chat.protocol import GROUP_SUFFIX, SPEAKER_SEPARATOR

# The card type and title that identify a group invitation.
LINK_CARD_TYPE = "5"
INVITATION_TITLE = "邀请你加入群聊"

# A dice emoji has game type 2, and its content is the face value plus 3.
DICE_GAME_TYPE = "2"
DICE_FACE_OFFSET = 3

CARD_PATHS = {"card_type": "appmsg/type", "title": "appmsg/title", "url": "appmsg/url"}
FRIEND_REQUEST_PATHS = {"encryptusername": "@encryptusername", "ticket": "@ticket"}
DICE_PATHS = {
    "game": "gameext/@type",
    "face": "gameext/@content",
    "player": "emoji/@fromusername",
}

# SQL predicates and expressions over an ``xml`` struct column parsed with the paths above.
IS_INVITATION = (
    f"(xml.card_type <=> {sql_literal(LINK_CARD_TYPE)} AND xml.title <=> {sql_literal(INVITATION_TITLE)}"
    " AND xml.url IS NOT NULL)"
)
IS_VALID_FRIEND_REQUEST = "(xml.encryptusername IS NOT NULL AND xml.ticket IS NOT NULL)"
IS_ROLL = rf"(xml.game = {sql_literal(DICE_GAME_TYPE)} AND xml.face RLIKE r'\A[0-9]{{1,9}}\z' AND xml.player IS NOT NULL)"
ROLL_VALUE = f"try_cast(xml.face AS int) - {DICE_FACE_OFFSET}"

# Filter out stickers before parsing: they contain neither 'gameext' nor an XML entity that could expand to it.
MAY_BE_ROLL = f"msg_type = {protocol.EMOJI} AND (contains(body, 'gameext') OR contains(body, '<!ENTITY'))"


def is_group_sql(chat_id: str) -> str:
    """Return a SQL predicate that checks whether ``chat_id`` identifies a group."""
    return f"endswith({chat_id}, {sql_literal(GROUP_SUFFIX)})"


def message_fields_sql(message: str) -> dict[str, str]:
    """Return SQL expressions for the decoded fields of one element of ``messages``.

    Group content is prefixed with its speaker. If the separator is missing, ``member`` and ``body`` both hold the
    full content.
    """
    from_id = f"coalesce({message}.from_id, '')"
    content = f"coalesce({message}.content, '')"
    separator = sql_literal(SPEAKER_SEPARATOR)
    content_after_speaker = f"substring({content}, instr({content}, {separator}) + {len(SPEAKER_SEPARATOR)})"
    return {
        "from_id": from_id,
        "to_id": f"coalesce({message}.to_id, '')",
        "msg_type": f"coalesce({message}.msg_type, 0)",
        "content": content,
        "member": f"IF({is_group_sql(from_id)}, substring_index({content}, {separator}, 1), '')",
        "body": f"IF({is_group_sql(from_id)} AND contains({content}, {separator}), {content_after_speaker}, {content})",
    }


def filter_chat_batches(events: DataFrame) -> DataFrame:
    return events.filter(f"event_type = {protocol.CHAT_BATCH}")


def decode(events: DataFrame) -> DataFrame:
    """Return one row per message with its group, speaker, kind and body. ``content`` holds the raw text."""
    field_exprs = (
        f"{expr} AS {name}" for name, expr in message_fields_sql("message").items()
    )
    return (
        filter_chat_batches(events)
        .selectExpr(
            "event_id", "port", "received_at", "posexplode(messages) AS (pos, message)"
        )
        .selectExpr("*", *field_exprs)
        .selectExpr(
            "event_id",
            "pos",
            "port",
            "received_at",
            f"{from_epoch_seconds('message.sent_epoch')} AS sent_at",
            "from_id",
            "to_id",
            f"CASE WHEN {is_group_sql('from_id')} THEN from_id WHEN {is_group_sql('to_id')} THEN to_id END AS group_id",
            "member",
            "msg_type",
            f"{map_lookup('msg_type', protocol.MESSAGE_KINDS, 'other')} AS kind",
            "body",
            "content",
        )
    )


def with_parsed_xml(
    messages: DataFrame, xml_expr: str, paths: dict[str, str]
) -> DataFrame:
    """Add an ``xml`` struct column with the given paths extracted from the ``msg`` document in ``xml_expr``."""
    return messages.withColumn("xml", extract_xml_fields(xml_expr, "msg", paths))


def extract_link_cards(messages: DataFrame) -> DataFrame:
    """Extract each card's type, title and URL, and flag group invitations."""
    return with_parsed_xml(
        messages.filter(f"msg_type = {protocol.CARD}"), "body", CARD_PATHS
    ).selectExpr(
        "event_id", "pos", "from_id", "xml.*", f"{IS_INVITATION} AS is_invitation"
    )


def extract_friend_requests(messages: DataFrame) -> DataFrame:
    """Extract the two attributes required to accept each friend request, and flag whether both are present."""
    requests = messages.filter(f"msg_type = {protocol.FRIEND_REQUEST}")
    return with_parsed_xml(requests, "content", FRIEND_REQUEST_PATHS).selectExpr(
        "event_id",
        "pos",
        "port",
        "xml.encryptusername",
        "xml.ticket",
        f"{IS_VALID_FRIEND_REQUEST} AS acceptable",
    )


def extract_dice_rolls(messages: DataFrame) -> DataFrame:
    """Extract dice rolls from group messages, whether or not a game is in progress."""
    candidates = messages.filter(f"{MAY_BE_ROLL} AND group_id IS NOT NULL")
    return (
        with_parsed_xml(candidates, "body", DICE_PATHS)
        .filter(IS_ROLL)
        .selectExpr(
            "event_id",
            "pos",
            "received_at",
            "group_id",
            "xml.player",
            f"{ROLL_VALUE} AS roll",
        )
    )

"""Derive bot actions from incoming events. These transformations only build the actions; nothing is sent."""

from pyspark.sql import DataFrame

from ledgerloom.functions.syntax import sql_literal
from ledgerloom.plans.chat import messages, protocol

# In a direct chat, the first matching keyword determines the reply. Other messages fall back to the chatbot.
KEYWORD_REPLIES = {"在吗": "away_text", "图": "send_image"}


def build_follow_up_commands(events: DataFrame) -> DataFrame:
    """Build commands to fetch the account after login, and its contacts after a successful account response.

    A ``pos`` of -1 refers to the event itself rather than a message within it.
    """
    action = f"""CASE
        WHEN event_type = {protocol.LOGIN} THEN 'get_account'
        WHEN event_type = {protocol.ACCOUNT_DETAILS} AND {protocol.SUCCEEDED} THEN 'get_contacts' END"""
    return events.selectExpr(
        "event_id", "-1 AS pos", "port", "received_at", f"{action} AS action"
    ).filter("action IS NOT NULL")


def build_text_replies(decoded: DataFrame) -> DataFrame:
    """Build a reply action for each direct text message, ignoring group messages."""
    when_clauses = " ".join(
        f"WHEN contains(body, {sql_literal(keyword)}) THEN {sql_literal(action)}"
        for keyword, action in KEYWORD_REPLIES.items()
    )
    return (
        decoded.filter(
            f"msg_type = {protocol.TEXT} AND NOT contains(from_id, {sql_literal(protocol.GROUP_SUFFIX)})"
        )
        .selectExpr("*", f"CASE {when_clauses} ELSE 'ask_chatbot' END AS action")
        .selectExpr(
            "event_id",
            "pos",
            "port",
            "received_at",
            "action",
            "from_id AS target",
            "IF(action = 'ask_chatbot', body, NULL) AS argument",
        )
    )


def build_accept_commands(decoded: DataFrame) -> DataFrame:
    """Build commands to follow group invitation links and accept friend requests."""
    is_card = f"msg_type = {protocol.CARD}"
    candidates = decoded.filter(
        f"msg_type IN ({protocol.CARD}, {protocol.FRIEND_REQUEST})"
    )
    return (
        messages.with_parsed_xml(
            candidates,
            f"IF({is_card}, body, content)",
            messages.CARD_PATHS | messages.FRIEND_REQUEST_PATHS,
        )
        .filter(
            f"IF({is_card}, {messages.IS_INVITATION}, {messages.IS_VALID_FRIEND_REQUEST})"
        )
        .selectExpr(
            "event_id",
            "pos",
            "port",
            "received_at",
            f"IF({is_card}, 'get_group_link', 'accept_contact') AS action",
            f"IF({is_card}, from_id, xml.encryptusername) AS target",
            f"IF({is_card}, xml.url, xml.ticket) AS argument",
        )
    )


def build_actions(events: DataFrame) -> DataFrame:
    """Build all replies and follow-up commands triggered by the events."""
    decoded = messages.decode(events)
    replies = build_text_replies(decoded).unionByName(build_accept_commands(decoded))
    return replies.unionByName(
        build_follow_up_commands(events), allowMissingColumns=True
    )


def build_callback_documents(events: DataFrame) -> DataFrame:
    """Build one JSON payload per chat batch for the subscriber callback, with decoded messages in original order."""
    fields = messages.message_fields_sql("m")
    message_struct = f"""named_struct(
        'type', {fields["msg_type"]}, 'from', {fields["from_id"]}, 'to', {fields["to_id"]},
        'from_group_member', {fields["member"]}, 'content', {fields["body"]},
        'timestamp', coalesce(m.sent_epoch, 0), 'file', coalesce(m.file_path, ''))"""
    message_array = f"coalesce(transform(messages, m -> {message_struct}), array())"
    return messages.filter_chat_batches(events).selectExpr(
        "event_id",
        "port",
        "received_at",
        "coalesce(array_size(messages), 0) AS message_count",
        f"to_json(named_struct('port', port, 'messages', {message_array})) AS payload",
    )

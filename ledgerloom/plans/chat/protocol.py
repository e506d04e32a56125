"""Event codes, message types and constants of the chat client protocol."""

# Event types.
CONNECTED = 100
HEARTBEAT = 101
DISCONNECTED = 102
LOGIN = 200
LOGOUT = 201
CHAT_BATCH = 202
MEMBER_CHANGE = 204
ACCOUNT_DETAILS = 400
CONTACT_LIST = 401
CONTACT_DETAILS = 402

# Event types at or above this value are command responses and include a success code.
FIRST_RESPONSE_TYPE = 300
# Connection status and chat events; these are never command responses.
NOTIFICATIONS = (CONNECTED, HEARTBEAT, DISCONNECTED, LOGIN, LOGOUT, CHAT_BATCH)
# Commands whose success response is only an acknowledgement; the result arrives in a separate event.
ACKNOWLEDGED_COMMANDS = (301, 303, 304, 312, 313, 315, 318)

# Command types that have validation rules.
ADD_GROUP_CONTACT = 1
SEND_TEXT = 303
SEND_FILE = 304
SEND_ANNOUNCEMENT = 306
CREATE_GROUP = 315

# Message types.
TEXT = 1
FRIEND_REQUEST = 37
EMOJI = 47
CARD = 49
MESSAGE_KINDS = {
    TEXT: "text",
    3: "image",
    FRIEND_REQUEST: "friend_request",
    43: "video",
    EMOJI: "emoji",
    CARD: "xml",
    10000: "system",
}

GROUP_SUFFIX = "@chatroom"
# Separates the speaker ID from the message body in group messages.
SPEAKER_SEPARATOR = ":\n"

# Sort keys that define event order, regardless of delivery order.
EVENT_ORDER = ["received_at", "event_id"]
MESSAGE_ORDER = [*EVENT_ORDER, "pos"]

SUCCEEDED = "(coalesce(code, 0) != 0)"

"""Chat test data and pure-Python reference implementations of the rules that SQL cannot express.

All ids, nicknames, tickets and message texts are synthetic.
"""

import random
import re
from collections import defaultdict
from datetime import timedelta
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from tests.support import run_reference_query, parse_utc_timestamp, to_records

START_TIME = parse_utc_timestamp("2021-03-01T23:50")
OPEN = "真心话大冒险"
BEGIN = "开始"
SETTLE = "结算"
INVITATION_XML = "<msg><appmsg><title><![CDATA[邀请你加入群聊]]></title><type>5</type><url>a&amp;b</url></appmsg></msg>"
XML_BODIES = [
    INVITATION_XML,
    '<?xml version="1.0" encoding="gb2312"?>\n' + INVITATION_XML,
    ' <?xml version="1.0"?>' + INVITATION_XML,
    INVITATION_XML + "<more/>",
    INVITATION_XML[:-3],
    INVITATION_XML.replace("&amp;", "&"),
    INVITATION_XML.replace("<type>", "<refer><type>6</type></refer><type/><type>"),
    INVITATION_XML.replace("msg>", "note>"),
    '<!DOCTYPE msg [<!ENTITY x SYSTEM "file:///etc/hostname">]><msg><appmsg><title>&x;</title></appmsg></msg>',
    "<msg oldticket='o' encryptusername=' e&lt;' ticket=\"t:\n1\"/>",
    "<msg encryptusername='' ticket='t'><inner encryptusername='e'/></msg>",
    "",
    None,
]
MESSAGE_TEXTS = [
    "在吗图",
    "看图",
    ' say "hi"\n😀',
    "",
    "a:\nb:\nc",
    ":\n",
    "no speaker: here",
    None,
]


def dice(player, content, game="2"):
    return f'<msg><emoji/><emoji fromusername="{player}"/><gameext type="{game}" content="{content}"/></msg>'


def generate_noisy_traffic(seed=5, size=420):
    """Generate events and requests around midnight with low-cardinality ids and times, duplicates and many nulls."""
    rng = random.Random(seed)
    users = ["ann", "bo", "cy", "di"]
    groups = ["1@chatroom"] * 3 + ["2@chatroom", "3@chatroom"]

    def sample_or_none(values, max_size=3):
        return rng.choice(
            [None] + [rng.choices(values, k=rng.randint(0, max_size))] * 6
        )

    def make_message():
        speaker = rng.choice(users[:2])
        msg_type, text = rng.choice(
            [(1, rng.choice([OPEN, BEGIN, SETTLE, SETTLE, SETTLE + " "]))] * 3
            + [
                (
                    47,
                    dice(
                        rng.choice([*users, ""]),
                        rng.choice([4, 4, 5, 9, 3, "x"]),
                        rng.choice("2222221"),
                    ),
                )
            ]
            * 5
            + [(rng.choice([49, 49, 37, 47]), rng.choice(XML_BODIES))] * 3
            + [
                (rng.choice([1, 1, 3, 10000, 34, None]), rng.choice(MESSAGE_TEXTS)),
                (47, rng.choice([OPEN, SETTLE])),
            ]
        )
        sender, recipient = rng.choice(
            [(rng.choice(groups), "bot")] * 6
            + [
                ("bot", rng.choice(groups)),
                ("ann", None),
                ("x@chatroom.y", ""),
                (None, None),
            ]
        )
        if text is not None and sender in groups and rng.random() < 0.95:
            text = f"{speaker}:\n{text}"
        sent_epoch = rng.choice(
            [None, -1, 2**62]
            + [int(START_TIME.timestamp()) + rng.randrange(-9000, 900)] * 9
        )
        return {
            "from_id": sender,
            "to_id": recipient,
            "msg_type": msg_type,
            "content": text,
            "sent_epoch": sent_epoch,
        }

    def make_contact():
        members = [None] + [
            {"member_id": rng.choice([*users, None]), "nickname": n}
            for n in ("Z", "é", "Z", None)
        ]
        return {
            "contact_id": rng.choice([*groups, "ann", None]),
            "nickname": rng.choice(["n", None]),
            "sex": rng.randrange(3),
            "owner_id": rng.choice(["ann", None]),
            "member_count": rng.choice([2, None]),
            "members": sample_or_none(members, 5),
        }

    def make_timestamp():
        return START_TIME + timedelta(
            seconds=20 * rng.randrange(60), microseconds=rng.choice([0, 0, 1, 1999])
        )

    def make_event(event_id):
        event_type = rng.choice(
            [202] * 12
            + [100, 101, 102, 200, 201, 204, 204, 303, 400, 401, 402, 402, 406, 777]
        )
        row = {
            "event_id": event_id,
            "received_at": make_timestamp(),
            "port": rng.randrange(9),
            "event_type": event_type,
        }
        row |= {
            "pid": rng.choice([None, 11, 12]),
            "code": rng.choice([None, 0, 1, 1, -1]),
        }
        row |= {
            "request_id": rng.choice([None, "a", "A", "b"]),
            "error_text": rng.choice([None, "busy"]),
        }
        row["messages"] = sample_or_none(
            [None] + [make_message() for _ in range(30)], 6
        )
        row["contacts"] = sample_or_none([None] + [make_contact() for _ in range(6)])
        change = {
            "group_id": rng.choice([*groups, None]),
            "joiners": sample_or_none([*users, None]),
            "leavers": sample_or_none(users),
        }
        return row | {"member_change": rng.choice([change] * 5 + [None])}

    def make_request(call_id):
        row = {
            "call_id": call_id,
            "request_id": rng.choice("aAbc"),
            "port": 1,
            "sent_at": make_timestamp(),
        }
        row |= {
            "request_type": rng.choice([1, 303, 304, 306, 315]),
            "at_ids": rng.choice([None, "ann"]),
        }
        row |= {
            "target_id": rng.choice([None, "1@chatroom", "chatroom ", "a,b", "a，b"])
        }
        return row | {
            "file_path": rng.choice([None, "\\" * 7, "d\\" * 8]),
            "group_id": rng.choice([None, "", " "]),
        }

    events = [make_event(event_id) for event_id in range(-3, size)]
    events += rng.choices(events, k=size // 5)
    rng.shuffle(events)
    return events, [make_request(call_id) for call_id in range(80)]


def extract_xml_values(text, *paths):
    """Return whether ``text`` is well-formed XML, then the first match for each path, such as ``msg/emoji/@type``."""
    try:
        document = minidom.parseString(text)
    except ExpatError:
        return (False,) + (None,) * len(paths)

    def find_first(path):
        nodes = [document]
        for step in path.split("/"):
            if step.startswith("@"):
                return next(
                    (
                        node.getAttribute(step[1:])
                        for node in nodes
                        if node.hasAttribute(step[1:])
                    ),
                    None,
                )
            nodes = [
                child
                for node in nodes
                for child in node.childNodes
                if child.nodeName == step
            ]
        return nodes and "".join(child.data for child in nodes[0].childNodes)

    return (True, *(find_first(path) or None for path in paths))


def select_fields(row, *names):
    return {name: row[name] for name in names}


def read_messages(data_dir, kind=None):
    decoded = to_records(run_reference_query("chat_messages_decoded", data_dir))
    filtered = (message for message in decoded if kind in (None, message["kind"]))
    return sorted(
        filtered,
        key=lambda message: (
            message["received_at"],
            message["event_id"],
            message["pos"],
        ),
    )


def link_card_fields(data_dir):
    for message in read_messages(data_dir, "xml"):
        values = extract_xml_values(
            message["body"], "msg/appmsg/type", "msg/appmsg/title", "msg/appmsg/url"
        )
        card = select_fields(message, "event_id", "pos", "from_id")
        card.update(zip(("well_formed", "card_type", "title", "url"), values))
        yield card | {
            "is_invitation": values[1:3] == ("5", "邀请你加入群聊")
            and card["url"] is not None
        }


def friend_request_tickets(data_dir):
    for message in to_records(run_reference_query("batch_messages", data_dir)):
        if message["msg_type"] == 37:
            _, username, ticket = extract_xml_values(
                message["content"], "msg/@encryptusername", "msg/@ticket"
            )
            ticket_fields = {
                "encryptusername": username,
                "ticket": ticket,
                "acceptable": bool(username and ticket),
            }
            yield select_fields(message, "event_id", "pos", "port") | ticket_fields


def dice_rolls(data_dir):
    for message in read_messages(data_dir, "emoji"):
        paths = ("msg/gameext/@type", "msg/gameext/@content", "msg/emoji/@fromusername")
        _, game, content, player = extract_xml_values(message["body"], *paths)
        if (
            message["group_id"]
            and game == "2"
            and player
            and re.fullmatch("[0-9]{1,9}", content or "")
        ):
            message_fields = select_fields(
                message, "event_id", "pos", "received_at", "group_id"
            )
            yield message_fields | {"player": player, "roll": int(content) - 3}


def simulate_dice_games(data_dir):
    """Replay all messages in order in a single pass, returning the accepted rolls and the settlement rows."""
    rolls_by_key = {
        (roll["event_id"], roll["pos"]): roll for roll in dice_rolls(data_dir)
    }
    games, accepted_rolls, settlements = {}, [], []
    for message in read_messages(data_dir):
        group_id, message_key = message["group_id"], select_fields(
            message, "event_id", "pos"
        )
        text = message["body"] if message["kind"] == "text" else None
        if group_id not in games:
            if group_id and text == OPEN:
                games[group_id] = {
                    "admin": message["member"],
                    "round_no": 0,
                    "rolls": {},
                }
            continue
        game, roll = games[group_id], rolls_by_key.get(tuple(message_key.values()))
        round_key = {"group_id": group_id, "round_no": game["round_no"]}
        if roll and roll["player"] not in game["rolls"]:
            game["rolls"][roll["player"]] = roll["roll"]
            accepted_rolls.append(
                round_key
                | select_fields(roll | game, "player", "admin", "roll")
                | message_key
            )
        elif (message["member"], text) == (game["admin"], BEGIN):
            game.update(round_no=game["round_no"] + 1, rolls={})
        elif (message["member"], text) == (game["admin"], SETTLE) and game["rolls"]:
            roles = {
                min(game["rolls"].values()): "answer",
                max(game["rolls"].values()): "ask",
            }
            settlements += [
                message_key
                | {"player": player}
                | round_key
                | {"roll": value, "role": roles[value]}
                for player, value in game["rolls"].items()
                if value in roles
            ]
    return accepted_rolls, settlements


def dice_round_rolls(data_dir):
    return simulate_dice_games(data_dir)[0]


def dice_game_stream(data_dir):
    return simulate_dice_games(data_dir)[1]


def dice_settlement_names(data_dir):
    roster = to_records(run_reference_query("group_member_roster", data_dir))
    nicknames = {
        (member["group_id"], member["member_id"]): member["nickname"]
        for member in roster
    }
    settlements = defaultdict(lambda: {"ask": [], "answer": []})
    for row in dice_game_stream(data_dir):
        nickname = nicknames.get((row["group_id"], row["player"]))
        key = tuple(
            select_fields(row, "event_id", "pos", "group_id", "round_no").items()
        )
        settlements[key][row["role"]].append(
            row["player"] if nickname is None else nickname
        )
    for key, names_by_role in settlements.items():
        name_fields = {
            f"{role}ers": " ".join(sorted(names))
            for role, names in names_by_role.items()
        }
        yield dict(key) | name_fields | {
            f"n_{role}ers": len(names) for role, names in names_by_role.items()
        }


def chat_auto_reply_stream(data_dir):
    events = {
        event["event_id"]: event
        for event in to_records(run_reference_query("distinct_events", data_dir))
    }

    def make_action(row, action_name, target=None, argument=None):
        source_fields = {
            "event_id": row["event_id"],
            "pos": row.get("pos", -1),
            "port": events[row["event_id"]]["port"],
        }
        return source_fields | {
            "action": action_name,
            "target": target,
            "argument": argument,
        }

    for event in events.values():
        if event["event_type"] == 200 or event["event_type"] == 400 and event["code"]:
            yield make_action(
                event, "get_account" if event["event_type"] == 200 else "get_contacts"
            )
    for message in read_messages(data_dir, "text"):
        if "@chatroom" not in message["from_id"]:
            action_name = (
                "away_text"
                if "在吗" in message["body"]
                else "send_image" if "图" in message["body"] else "ask_chatbot"
            )
            yield make_action(
                message,
                action_name,
                message["from_id"],
                message["body"] if action_name == "ask_chatbot" else None,
            )
    for card in link_card_fields(data_dir):
        if card["is_invitation"]:
            yield make_action(card, "get_group_link", card["from_id"], card["url"])
    for request in friend_request_tickets(data_dir):
        if request["acceptable"]:
            yield make_action(
                request, "accept_contact", request["encryptusername"], request["ticket"]
            )

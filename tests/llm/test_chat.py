"""Tests that chat formatting round-trips exactly. All turns and attachment references are synthetic."""

import random

from tokenizers import Tokenizer

from ledgerloom.llm import chat
from ledgerloom.llm.tokens import default_tokenizer_path
from tests.llm.corpus import table, with_clashing_columns
from tests.support import to_records

TEXT_TURN_SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENTS = [
    *"<\\/>\n😀",
    "turn",
    "</turn>\n",
    "<turn><role>",
    "</role>",
    "<image/>",
    "<\\/turn>",
    "$1",
]


def round_trip_conversations(spark, rows):
    examples = chat.format_conversations(
        with_clashing_columns(chat.to_text_turns(table(spark, rows, TEXT_TURN_SCHEMA)))
    )
    turns = chat.parse_turns(examples.formatted)
    loss = chat.extract_loss_text(examples.formatted, examples.loss_spans)
    parsed_rows = examples.select(
        "conv_id", turns.alias("turns"), loss.alias("loss")
    ).collect()
    return {
        row.conv_id: ([tuple(turn) for turn in row.turns], row.loss)
        for row in parsed_rows
    }


def test_round_trip_preserves_control_strings_in_text_and_roles(spark):
    rng = random.Random(21)

    def random_text():
        return "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 8)))

    rows = [
        (n // 5, n % 5, rng.choice(["user", "assistant", random_text()]), random_text())
        for n in range(400)
    ]
    actual = round_trip_conversations(spark, rng.sample(rows, len(rows)))
    for conv_id in range(80):
        turns = [row[2:] for row in rows if row[0] == conv_id]
        assert actual[conv_id] == (
            turns,
            "".join(text for role, text in turns if role == "assistant"),
        )


def test_handles_edge_case_rows(spark):
    long_text = "word " * 100_000
    rows = [
        (1, None, "user", "last"),
        (1, 2, None, None),
        (1, 1, "assistant", "b"),
        (1, 1, "assistant", "a"),
    ]
    rows += [(None, 0, "assistant", long_text)] * 2
    assert round_trip_conversations(spark, rows) == {
        1: ([("assistant", "a"), ("assistant", "b"), ("", ""), ("user", "last")], "ab"),
        None: ([("assistant", long_text)] * 2, long_text * 2),
    }
    assert round_trip_conversations(spark, []) == {}


def test_attachments_become_ordered_placeholders_with_token_counts(spark):
    user_parts = [
        {"type": "text", "text": "Compare <image/> with"},
        {"type": "image", "ref": "a.png", "width": 56, "height": 29},
        {"type": "audio", "ref": "b.wav", "seconds": 2.01},
        {"type": "document", "ref": "c.pdf", "pages": 3},
    ]
    assistant_parts = [
        {"type": "image", "ref": "d.png"},
        {"type": "text", "text": "Like so."},
        None,
    ]
    rows = [
        (1, 1, "assistant", assistant_parts),
        (1, 0, "user", user_parts),
        (1, 2, "user", None),
    ]
    turns = table(
        spark,
        rows,
        f"conv_id long, turn long, role string, parts array<{chat.PART_SCHEMA}>",
    )
    (example,) = to_records(chat.format_conversations(turns))
    expected_turns = [
        "<turn><role>user</role>Compare <\\image/> with\n<image/>\n<audio/>\n<document/></turn>\n",
        "<turn><role>assistant</role><image/>\nLike so.\n</turn>\n",
        "<turn><role>user</role></turn>\n",
    ]
    text = example["formatted"]
    attachments = example["attachments"]
    assert text == "".join(expected_turns)
    assert [a["ref"] for a in attachments] == ["a.png", "b.wav", "c.pdf", "d.png"]
    assert [a["tokens"] for a in attachments] == [4, 51, 3072, 1280]
    assert all(text[a["start"] :].startswith(f"<{a['type']}/>") for a in attachments)
    assert [
        text[span["start"] :][: span["length"]] for span in example["loss_spans"]
    ] == ["Like so.", ""]

    text_only_turns = [
        turn.replace("<image/>", "").replace("<audio/>", "").replace("<document/>", "")
        for turn in expected_turns
    ]
    encoded = Tokenizer.from_file(default_tokenizer_path()).encode_batch(
        text_only_turns, add_special_tokens=False
    )
    assert (
        example["n_tokens"]
        == sum(len(turn.ids) for turn in encoded) + 4 + 51 + 3072 + 1280
    )

"""Tests for the prefix trie against brute-force prefix enumeration. All conversations are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerloom.llm.forest import DIGEST_BYTES, Branch, Forest
from ledgerloom.llm.prefix_trie import build_prefix_trie
from ledgerloom.session import session_settings
from tests.llm.corpus import table, with_clashing_columns
from tests.support import to_sorted_tuples

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
NODE_STAT_COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
)


def expected_trie_nodes(conversations):
    """Return the node statistics and ending digest of every prefix, given a dict of id to (role, text) turns."""
    ids_by_prefix = defaultdict(list)
    children = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    nodes = []
    for prefix in sorted(ids_by_prefix, key=len, reverse=True):
        conv_ids, child_stats = ids_by_prefix[prefix], children[prefix]
        n_leaves = sum(n_leaves for n_leaves, _ in child_stats) or 1
        saved_tokens = sum(saved_tokens for _, saved_tokens in child_stats) + (
            len(conv_ids) - 1
        ) * len(prefix[-1][1] if prefix else "")
        ending_ids = ",".join(
            str(conv_id)
            for conv_id in conv_ids
            if len(conversations[conv_id]) == len(prefix)
        )
        parent_conv_id = ids_by_prefix[prefix[:-1]][0] if prefix else None
        digest = hashlib.sha256(ending_ids.encode()).hexdigest()
        nodes.append(
            (
                conv_ids[0],
                len(prefix),
                parent_conv_id,
                len(conv_ids),
                len(child_stats),
                n_leaves,
                saved_tokens,
                digest,
            )
        )
        children[prefix[:-1]].append((n_leaves, saved_tokens))
    return sorted(nodes)


def build_trie_from_rows(spark, rows, turnless=(), **options):
    turns_df = with_clashing_columns(table(spark, rows, TURNS_SCHEMA))
    return build_prefix_trie(
        turns_df,
        table(spark, [(conv_id,) for conv_id in turnless], "conv_id long"),
        **options,
    )


def collect_node_stats(trie):
    return to_sorted_tuples(
        trie.with_ending_digests(), *NODE_STAT_COLUMNS, "ends_sha256"
    )


def to_turn_rows(conversations):
    return [
        (conv_id, turn, *message)
        for conv_id, turns in conversations.items()
        for turn, message in enumerate(turns)
    ]


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(st.lists(st.integers(1, 3), max_size=5), max_size=25),
    st.randoms(use_true_random=False),
)
def test_trie_is_independent_of_range_partitioning_and_merge_order(sequences, rng):
    ranges = [
        [
            Branch(
                b"".join(bytes([size]) * DIGEST_BYTES for size in sizes),
                sizes,
                len(sizes),
                conv_id,
                1,
                1,
            )
        ]
        for sizes, conv_id in sorted(
            (sizes, conv_id) for conv_id, sizes in enumerate(sequences)
        )
    ]
    nodes = []
    while True:
        forest = Forest()
        start = rng.randrange(max(len(ranges) - 1, 1))
        fan_in = rng.randint(2, 6)
        left = ranges[start : start + fan_in // 2]
        right = ranges[start + fan_in // 2 : start + fan_in]
        nodes += forest.extend(sum(left, [])) + forest.extend(sum(right, []))
        ranges[start : start + fan_in] = [forest.borders[0] + forest.borders[1]]
        if len(ranges) == 1:
            break
    nodes += forest.close()

    open_node_conv_ids = {
        node["node_id"]: node["conv_id"] for node in nodes if node["was_open"]
    }
    for node in nodes:
        if node["depth"] and node["parent_conv_id"] is None:
            node["parent_conv_id"] = open_node_conv_ids[node["parent_id"]]
    conversations = {
        conv_id: [("user", "x" * size) for size in sizes]
        for conv_id, sizes in enumerate(sequences)
    }
    expected = [node[:-1] for node in expected_trie_nodes(conversations)]
    assert (
        sorted(tuple(node[name] for name in NODE_STAT_COLUMNS) for node in nodes)
        == expected
    )


@pytest.mark.parametrize("fan_in", [2, 256])
def test_shared_prefix_and_duplicate_conversations_span_partitions(
    spark, many_partitions, fan_in
):
    rng = random.Random(51)

    def generate_turns():
        return [
            (rng.choice(["user", "bot"]), rng.choice(["yes", "no", "späť"]))
            for _ in range(rng.randint(1, 6))
        ]

    shared_prefix = [("system", "Be brief.")]
    duplicate_turns = generate_turns()
    conversations = {
        n
        - 20: rng.choice(
            [duplicate_turns, shared_prefix + generate_turns(), generate_turns()]
        )
        for n in range(600)
    }
    small_batch_conf = {
        "spark.sql.shuffle.partitions": "7",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "16",
    }
    with session_settings(spark, small_batch_conf):
        trie = build_trie_from_rows(spark, to_turn_rows(conversations), fan_in=fan_in)
        assert collect_node_stats(trie) == expected_trie_nodes(conversations)
    id_chunks = [chunk for (chunk,) in to_sorted_tuples(trie.endings, "conv_ids")]
    assert (
        sorted(sum(id_chunks, [])) == sorted(conversations)
        and max(map(len, id_chunks)) <= 16
    )
    assert trie.nodes.agg(F.sum("n_ends")).first()[0] == len(conversations)


def test_supports_custom_turn_size_expression(spark):
    rows = [
        (1, 0, "user", "two words"),
        (2, 0, "user", "two words"),
        (2, 1, "assistant", "more"),
    ]
    nodes_df = build_trie_from_rows(
        spark, rows, size=F.size(F.split("text", " "))
    ).nodes
    assert to_sorted_tuples(nodes_df, "depth", "saved_tokens") == [
        (0, 2),
        (1, 2),
        (2, 0),
    ]


def test_handles_nulls_duplicates_and_large_conversations(spark):
    long_text = "\U0001f600" * 300_000
    rows = [
        (1, 0, "user", "b"),
        (1, None, None, None),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (None, 0, "x", "y"),
    ]
    rows += [(2, 5, "", ""), (2, 7, "user", "a"), (3, 0, "ab", "c"), (4, 0, "a", "bc")]
    conversations = {
        1: [("", ""), ("user", "a"), ("user", "a"), ("user", "b")],
        2: [("", ""), ("user", "a")],
    }
    conversations |= {3: [("ab", "c")], 4: [("a", "bc")], 9: [], 10: []}
    large_convs = {
        5: [("user", long_text)],
        6: [("user", long_text)],
        7: [("user", long_text + "!")],
    }
    large_convs |= {
        conv_id: [("user", str(turn)) for turn in range(1200 + conv_id)]
        for conv_id in (11, 12)
    }
    assert collect_node_stats(
        build_trie_from_rows(
            spark, rows + to_turn_rows(large_convs), turnless=[10, 9, 9, 1]
        )
    ) == expected_trie_nodes(conversations | large_convs)


def test_handles_empty_turns_table(spark):
    assert collect_node_stats(build_trie_from_rows(spark, [])) == []
    assert collect_node_stats(
        build_trie_from_rows(spark, [], turnless=[3])
    ) == expected_trie_nodes({3: []})

"""Tests that packing round-trips token ids exactly and is no worse than best-fit decreasing."""

import random
import zlib
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerloom.llm import queries
from ledgerloom.llm.genetic import Island, bin_count_lower_bound
from ledgerloom.llm.packing import (
    EvolutionConfig,
    pack_pieces,
    assemble_sequences,
    split_into_pieces,
)
from ledgerloom.llm.tokens import Encoder, default_tokenizer_path
from tests.llm.corpus import (
    create_documents_df,
    generate_text,
    table,
    with_clashing_columns,
)
from tests.support import to_records, to_sorted_tuples

FRAGMENTS = [
    *"ab Z1.,'\n\t\r\x1c\x85\xa0\u2003\u3000é😀\ufffd",
    "  ",
    "'s",
    "'ll",
    "word",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = (
        Path(default_tokenizer_path())
        .with_name(request.param)
        .read_text(encoding="utf-8")
    )
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=6)
)
def test_cached_encoding_matches_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    token_ids, offsets = encoder.encode(pa.array(["before", *texts])[1:])
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        token_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected


def test_documents_round_trip_through_packed_sequences(spark):
    rng = random.Random(7)
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    rows = [(doc_id, generate_text(rng, rng.randint(1, 90))) for doc_id in range(60)]
    rows += [
        (60, None),
        (61, ""),
        (None, "no id"),
        (62, " a" * 63),
        (63, " a" * 64),
        (64, generate_text(rng, 20_000)),
    ]
    rows += [rows[0]] * 2
    packed_df = pack_pieces(
        split_into_pieces(create_documents_df(spark, rows), capacity=64),
        64,
        EvolutionConfig(shard_pieces=30),
    )
    sequences = {
        row["sequence_id"]: np.frombuffer(row["ids"], "<u4").tolist()
        for row in to_records(assemble_sequences(packed_df))
    }
    assert max(map(len, sequences.values())) == 64

    expected = []
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        offsets = [0, *range(len(token_ids) % 64 or 64, len(token_ids) + 1, 64)]
        expected += [
            (doc_id, piece, start, token_ids[start:end])
            for piece, (start, end) in enumerate(pairwise(offsets))
        ]
    actual = [
        (
            row["doc_id"],
            row["piece"],
            row["start"],
            sequences[row["sequence_id"]][row["offset"] :][: row["length"]],
        )
        for row in to_records(packed_df)
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert sum(map(len, sequences.values())) == sum(
        len(piece[-1]) for piece in expected
    )


def generate_exact_fit_triplets(n_triplets):
    """Generate item lengths in triplets that exactly fill bins of 1000, an optimum that best-fit decreasing misses."""
    rng, lengths = random.Random(8), []
    for _ in range(n_triplets):
        first = rng.randint(380, 490)
        second = rng.randint(250, (1000 - first) // 2)
        lengths += [first, second, 1000 - first - second]
    return lengths


def test_genetic_packing_beats_best_fit_decreasing_and_is_deterministic(spark):
    lengths = generate_exact_fit_triplets(20)
    island = Island(np.array(lengths), 1000, np.random.default_rng(0))
    items_df = with_clashing_columns(
        table(spark, list(enumerate(lengths)), "item long, length long")
    )
    config = EvolutionConfig(population=8, epochs=3, children_per_epoch=300)
    plan, rerun_plan = (
        to_sorted_tuples(
            pack_pieces(items_df, 1000, config), "item", "sequence_id", "offset"
        )
        for _ in range(2)
    )
    assert plan == rerun_plan
    best_fit_bins, _ = island.cost(island.founders(1)[0])
    assert (
        bin_count_lower_bound(np.array(lengths), 1000)
        == 20
        <= len({row[1] for row in plan})
        < best_fit_bins
    )


def test_underfilled_sequences_are_repacked_across_shards(spark):
    """Each of the eight shards produces two full sequences and one partial sequence."""
    items_df = table(
        spark, [(item_id, 25) for item_id in range(72)], "item long, length long"
    )
    plan = to_sorted_tuples(
        pack_pieces(items_df, 100, EvolutionConfig(shard_pieces=9)),
        "sequence_id",
        "offset",
    )
    sequence_ids = sorted({sequence_id for sequence_id, _ in plan})
    assert (
        plan
        == [
            (sequence_id, offset)
            for sequence_id in sequence_ids
            for offset in (0, 25, 50, 75)
        ]
        and len(sequence_ids) == 18
    )


def brute_force_min_bins(lengths, capacity, bin_loads=()):
    """Return the minimum number of bins by trying every bin for every item."""
    if not lengths:
        return len(bin_loads)
    first, *rest = lengths
    candidates = {
        tuple(sorted([*bin_loads[:i], load + first, *bin_loads[i + 1 :]]))
        for i, load in enumerate([*bin_loads, 0])
    }
    return min(
        brute_force_min_bins(rest, capacity, candidate)
        for candidate in candidates
        if candidate[-1] <= capacity
    )


def test_island_bin_count_matches_brute_force():
    rng = random.Random(37)
    for lengths in [
        generate_exact_fit_triplets(3),
        *([rng.randint(200, 600) for _ in range(9)] for _ in range(30)),
    ]:
        island = Island(np.array(lengths), 1000, np.random.default_rng(0))
        n_bins, _ = island.cost(island.evolve(island.founders(8), 8, 300)[0])
        assert (
            bin_count_lower_bound(np.array(lengths), 1000)
            <= n_bins
            == brute_force_min_bins(lengths, 1000)
        )


def test_packing_plan_has_valid_checksums_and_no_gaps(spark, corpus):
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    docs = to_records(pq.read_table(f"{corpus}/documents.parquet"))
    tokens_by_doc = {
        doc["doc_id"]: [*tokenizer.encode(doc["text"], add_special_tokens=False).ids, 2]
        for doc in docs
    }
    sequence_lengths = {}
    for piece in sorted(
        to_records(queries.packing_plan(spark, corpus)),
        key=lambda piece: piece["offset"],
    ):
        piece_tokens = np.array(
            tokens_by_doc[piece["doc_id"]][piece["start"] :][: piece["length"]], "<u4"
        )
        assert (piece["ids_crc32"], piece["offset"]) == (
            zlib.crc32(piece_tokens),
            sequence_lengths.get(piece["sequence_id"], 0),
        )
        sequence_lengths[piece["sequence_id"]] = piece["offset"] + len(piece_tokens)
    assert max(sequence_lengths.values()) <= 1024 and sum(
        sequence_lengths.values()
    ) == sum(map(len, tokens_by_doc.values()))


def test_lower_bound_counts_separate_bins_for_large_items():
    assert bin_count_lower_bound(np.array([6, 6, 6, 5, 5, 5]), 10) == 5


def test_empty_input_produces_no_sequences(spark):
    assert (
        assemble_sequences(
            pack_pieces(split_into_pieces(create_documents_df(spark, [])))
        ).count()
        == 0
    )

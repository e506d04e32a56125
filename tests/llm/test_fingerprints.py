"""Tests that piecewise hashes change only for the chunks that were edited."""

import random
import string

import pytest

from ledgerloom.llm.fingerprints import (
    compare_revisions,
    fingerprint_documents,
    fingerprint_similarity,
    piecewise_hash,
)
from ledgerloom.llm.neighbours import with_next_document
from tests.llm.corpus import (
    create_documents_df,
    generate_text,
    table,
    with_clashing_columns,
)
from tests.support import to_sorted_tuples


def test_insertion_leaves_other_chunks_unchanged():
    text = generate_text(random.Random(18), 2000).encode()
    (block_size_before, before, _), (block_size_after, after, _) = (
        piecewise_hash(data).split(":") for data in (text, b"Start. " + text)
    )
    assert block_size_before == block_size_after and after.endswith(before[2:])


@pytest.mark.parametrize(
    "data",
    [b"x", b"a" * 500_000, b"abc " * 200_000, random.Random(19).randbytes(900_000)],
    ids=len,
)
def test_signatures_have_bounded_length_and_cover_last_byte(data):
    assert len(piecewise_hash(data)) < 600
    assert any(
        piecewise_hash(data[:-1] + last_byte) != piecewise_hash(data)
        for last_byte in (b"1", b"2")
    )


def test_similarity_tracks_fraction_of_unchanged_text(spark):
    rng = random.Random(20)
    text = generate_text(rng, 3000)
    other_text = generate_text(rng, 3000)
    third = len(text) // 3
    revisions = [
        text,
        text[:-50],
        text[:-third] + other_text[:third],
        text + other_text,
        other_text,
        None,
    ]
    rows = [
        *((n, text, revised) for n, revised in enumerate(revisions)),
        *[(None, None, "")] * 2,
    ]
    docs = with_clashing_columns(
        table(spark, rows, "doc_id long, text string, revised string")
    )
    comparison_df = compare_revisions(fingerprint_documents(docs), "revised")
    similarity_by_revision = dict(
        to_sorted_tuples(comparison_df.dropna(subset="doc_id"), "doc_id", "likeness")
    )
    identical, trimmed, replaced, doubled, unrelated, emptied = (
        similarity_by_revision.values()
    )
    assert (
        identical == 1 > trimmed > 0.9 > replaced > 0.5
        and doubled > 0.35 > 0.2 > unrelated >= emptied == 0
    )
    assert (
        to_sorted_tuples(
            comparison_df.filter("doc_id IS NULL"), "fingerprint", "likeness"
        )
        == [("3::", 1.0)] * 2
    )


def test_compares_only_signatures_with_same_block_size(spark):
    candidates = ["6:abcx:zz", "12:ef:q", "3:q:abxx", "24:abcd:ef", None]
    pairs = table(
        spark,
        [(n, "6:abcd:ef", candidate) for n, candidate in enumerate(candidates)],
        "n int, one string, other string",
    )
    assert [
        value
        for _, value in to_sorted_tuples(
            pairs.select("n", fingerprint_similarity(pairs.one, pairs.other))
        )
    ] == [0.75, 1, 0.5, 0, 0]


def test_empty_input_returns_no_fingerprints(spark):
    assert fingerprint_documents(create_documents_df(spark, [])).collect() == []


def mix_hash(value):
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)):
        value = (value ^ value >> shift) * factor % 2**64
    return value


def reference_signature(data, block_size):
    alphabet = string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"
    window = 0
    chunk_hash = 0
    signature = ""
    for position, byte in enumerate(data, 1):
        window = window >> 8 | byte << 48
        rolling_hash = mix_hash(2**64 - 1 - window)
        chunk_hash = (chunk_hash + rolling_hash) % 2**64
        if rolling_hash < 2**64 // block_size or position == len(data):
            chunk_hash, signature = 0, signature + alphabet[mix_hash(chunk_hash) >> 58]
    return signature


@pytest.mark.parametrize("n_words", [0, 1, 9, 200, 3000])
def test_fingerprints_match_bytewise_rolling_hash(n_words):
    data = generate_text(random.Random(35), n_words).replace("o", "ö").encode()
    block_size, *signatures = piecewise_hash(data).split(":")
    assert signatures == [
        reference_signature(data, factor * int(block_size)) for factor in (1, 2)
    ]


def test_similarity_is_one_minus_normalized_edit_distance(spark):
    def levenshtein_similarity(left, right):
        costs = range(len(right) + 1)
        for row, left_char in enumerate(left, 1):
            prev_costs, costs = costs, [row]
            for column, right_char in enumerate(right):
                costs.append(
                    min(
                        prev_costs[column] + (left_char != right_char),
                        prev_costs[column + 1] + 1,
                        costs[-1] + 1,
                    )
                )
        return 1 - costs[-1] / max(len(left), len(right))

    rng = random.Random(36)
    samples = [
        ["".join(rng.choices("abc", k=rng.randint(1, 30))) for _ in range(4)]
        for _ in range(50)
    ]
    rows = [
        (n, f"6:{left_fine}:{left_coarse}", f"6:{right_fine}:{right_coarse}")
        for n, (left_fine, left_coarse, right_fine, right_coarse) in enumerate(samples)
    ]
    pairs = table(spark, rows, "n int, one string, other string")
    actual = [
        value
        for _, value in to_sorted_tuples(
            pairs.select("n", fingerprint_similarity(pairs.one, pairs.other))
        )
    ]
    assert actual == pytest.approx(
        [
            max(
                levenshtein_similarity(*parts[::2]),
                levenshtein_similarity(*parts[1::2]),
            )
            for parts in samples
        ]
    )


EDGE_CASE_IDS = [None, None, 2**63 - 1, -(2**63), 255, 255, 255, *range(-300, 900, 7)]


@pytest.mark.parametrize(
    "ids",
    [[], [5], [None], EDGE_CASE_IDS],
    ids=["no rows", "one row", "no id", "ties and gaps"],
)
def test_pairs_each_document_with_next_by_descending_id(spark, monkeypatch, ids):
    monkeypatch.setattr("ledgerloom.llm.neighbours.MIN_SLICE_IDS", 7)
    rows = [(doc_id, f"text {i % 2}" if i else None) for i, doc_id in enumerate(ids)]
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is None, -(row[0] or 0), row[1] or "")
    )
    expected = [
        (*row, *next_row)
        for row, next_row in zip(sorted_rows, sorted_rows[1:] + sorted_rows[:1])
    ]
    docs = create_documents_df(spark, rows).selectExpr(
        "*", "1 AS link", "2 AS visit", "3 AS slice"
    )
    paired_df = with_next_document(docs, ["doc_id", "text"])
    assert paired_df.columns == [*docs.columns, "next"]
    actual = [(row.doc_id, row.text, *row.next) for row in paired_df.collect()]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)

"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from ledgerloom.llm import definitions, queries
from ledgerloom.llm.components import connected_components
from ledgerloom.llm.near_dedup import drop_near_duplicates, find_near_duplicate_groups
from ledgerloom.llm.shingles import MinHashConfig, compute_signatures
from tests.llm.corpus import (
    ascii_lower,
    create_documents_df,
    perturb_text,
    generate_text,
    table,
    split_words,
)
from tests.support import assert_same_rows, to_sorted_tuples


def brute_force_near_dedup(rows):
    shingle_sets = []
    for _, text in rows:
        words = split_words(ascii_lower(text or ""))
        shingle_sets.append(
            {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
            if words
            else set()
        )
    ids, groups = [doc_id for doc_id, _ in rows], [{idx} for idx in range(len(rows))]
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if (
            left
            and None not in (ids[i], ids[j])
            and 100 * len(left & right) >= 75 * len(left | right)
        ):
            merged = groups[i] | groups[j]
            groups = [
                merged if idx in merged else group for idx, group in enumerate(groups)
            ]
    component_ids = [min(ids[idx] for idx in group) for group in groups]
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(shingles),
            "component_id": component_id,
            "kept": component_id == doc_id,
        }
        for doc_id, shingles, component_id in zip(ids, shingle_sets, component_ids)
    ]


def generate_numbered_words(start, stop):
    return " ".join(f"w{i}" for i in range(start, stop))


def test_query_matches_sql_definition(spark, corpus, stated):
    assert_same_rows(
        queries.near_duplicates(spark, corpus),
        stated(definitions.NEAR_DUPLICATE_GROUPS_SQL),
    )


def test_handles_edge_case_rows_and_pairs_at_threshold(spark):
    long_text = generate_text(random.Random(1), 60_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "A b"),
        (5, "a\tB "),
        (6, "É b"),
        (7, "é b"),
        (None, "a b"),
    ]
    rows += [
        (8, generate_numbered_words(0, 8)),
        (9, generate_numbered_words(0, 7)),
        (10, generate_numbered_words(100, 204)),
        (11, generate_numbered_words(100, 178)),
    ]
    rows += [
        (12, long_text),
        (-13, long_text + " end"),
        (14, "twice here"),
        (14, "twice here"),
        (15, "x y"),
        (15, "a b"),
    ]
    docs = create_documents_df(spark, rows)
    assert_same_rows(find_near_duplicate_groups(docs), brute_force_near_dedup(rows))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sorted(row.doc_id or 0 for row in deduped_df.collect()) == [
        -13,
        0,
        1,
        2,
        3,
        4,
        6,
        7,
        8,
        10,
        11,
        14,
        15,
    ]


def test_unrelated_texts_with_same_id_are_kept_in_separate_groups(spark):
    rows = [
        (1, generate_numbered_words(0, 50)),
        (1, generate_numbered_words(0, 51)),
        (1, "quite another text"),
        (2, "second"),
        (2, "third"),
    ]
    deduped_rows = to_sorted_tuples(
        drop_near_duplicates(create_documents_df(spark, [*rows, (3, "third")])),
        "doc_id",
        "text",
    )
    assert [(doc_id, text[:5]) for doc_id, text in deduped_rows] == [
        (1, "quite"),
        (1, "w0 w1"),
        (2, "secon"),
        (2, "third"),
    ]


def test_splitting_groups_into_blocks_preserves_components(spark, many_partitions):
    rng = random.Random(2)
    base_text = generate_text(rng, 120)
    shared_prefix = generate_text(rng, 80)
    distant_variants = [perturb_text(rng, base_text, 5) for _ in range(12)]
    texts = [base_text] * 30 + [
        perturb_text(rng, base_text, rng.randint(1, 6)) for _ in range(60)
    ]
    texts += (
        distant_variants
        + [perturb_text(rng, text, 3) for text in distant_variants]
        + [f"{shared_prefix} {generate_text(rng, 30)}" for _ in range(30)]
    )
    texts += [generate_numbered_words(start, start + 64) for start in range(0, 200, 8)]
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    assert_same_rows(
        find_near_duplicate_groups(
            create_documents_df(spark, rows), block_shingles=200
        ),
        brute_force_near_dedup(rows),
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).count() == 0


def test_path_and_star_graphs_each_form_one_component(spark):
    path = random.Random(3).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(100, 200)),
        (900, 900),
    ]
    components_df = connected_components(table(spark, edges, "one long, other long"))
    assert dict(to_sorted_tuples(components_df)) == dict.fromkeys(
        range(1, 40), 0
    ) | dict.fromkeys([*range(101, 200), 500], 100)


def test_signatures_are_unbiased_with_lower_variance_than_standard_minhash():
    rng, estimates = np.random.default_rng(4), []
    for _ in range(3000):
        shingles = rng.integers(1 << 63, size=4, dtype=np.uint64)
        full_signature, subset_signature = compute_signatures(
            [shingles, shingles[:2]], MinHashConfig()
        )
        estimates.append(np.mean(full_signature == subset_signature))
    assert np.mean(estimates) == pytest.approx(0.5, abs=0.003)
    assert np.var(estimates) < 0.8 * 0.25 / len(full_signature)

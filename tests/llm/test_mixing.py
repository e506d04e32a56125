"""Tests for corpus mixing against a reference water-filling implementation."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

from ledgerloom.llm.mixing import MixConfig, allocate_samples, mix_corpus
from ledgerloom.llm.queries import MIX_CONFIG, source_mix
from tests.llm.corpus import create_documents_df, split_words
from tests.support import assert_same_rows, to_records, to_sorted_tuples


def reference_mixing_targets(sizes, weights, budget, max_epochs):
    capped = {}
    while uncapped_sources := [source for source in sizes if source not in capped]:
        level = (budget * sum(sizes.values()) - sum(capped.values())) / sum(
            map(weights.get, uncapped_sources)
        )
        newly_capped = {
            s: max_epochs * sizes[s]
            for s in uncapped_sources
            if level * weights[s] > max_epochs * sizes[s]
        }
        if not newly_capped:
            return capped | {
                source: level * weights[source] for source in uncapped_sources
            }
        capped |= newly_capped
    return capped


def test_sources_reach_targets_regardless_of_partitioning(spark, many_partitions):
    rng = random.Random(9)
    sources = ["", "Z", "a", "b", "hot", "wordless", "é", None]
    skewed_sources = [*sources[:5], *["hot"] * 6, "é", None]
    rows = [
        (n, "w " * rng.randint(0, 30), None, rng.choice(skewed_sources))
        for n in range(600)
    ]
    rows += [
        (600, None, None, "wordless"),
        (None, "no id", None, "a"),
        (601, "w " * 50_000, None, "b"),
    ]
    rows += [rows[0]] * 2
    docs = create_documents_df(spark, rows)
    actual = to_records(allocate_samples(docs, MIX_CONFIG))
    sizes = {
        source: sum(len(split_words(row[1])) for row in rows if row[3] == source)
        for source in sources
    }
    targets = reference_mixing_targets(sizes, dict(zip(sources, [5, 2, 1] * 3)), 1.5, 2)

    assert len(actual) == len(rows)
    for source in sources:
        source_rows = [row for row in actual if row["source"] == source]
        assert all(row["source_size"] == sizes[source] for row in source_rows)
        assert all(
            row["target"] == pytest.approx(targets[source]) for row in source_rows
        )
        assert (
            abs(sum(row["taken"] for row in source_rows) - targets[source])
            <= max(row["size"] for row in source_rows) / 2
        )
        assert all(
            row["taken"] == row["copies"] * row["size"] and row["copies"] <= 2
            for row in source_rows
        )

    mixed_df = mix_corpus(docs.repartition(3), MIX_CONFIG)
    assert mixed_df.columns == docs.columns
    copies = Counter(row["doc_id"] for row in actual for _ in range(row["copies"]))
    assert Counter(doc_id for doc_id, in to_sorted_tuples(mixed_df, "doc_id")) == copies


def test_named_weights_sample_partial_epochs_by_seed(spark):
    docs = create_documents_df(
        spark, [(n, "one two", None, "abc"[n % 3]) for n in range(300)]
    )
    allocations = [
        allocate_samples(docs, MixConfig({"a": 3, "b": 1}, budget=0.6, seed=seed))
        for seed in (0, 1)
    ]
    for allocation in allocations:
        assert_same_rows(
            allocation.groupBy("source").sum("taken").toDF("source", "taken"),
            [
                {"source": "a", "taken": 270},
                {"source": "b", "taken": 90},
                {"source": "c", "taken": 0},
            ],
        )
    assert to_sorted_tuples(allocations[0]) != to_sorted_tuples(allocations[1])


def test_oversized_budget_is_capped_at_max_epochs(spark):
    docs = create_documents_df(spark, [(1, "a b", None, "x"), (2, "c", None, "y")])
    assert to_sorted_tuples(
        allocate_samples(docs, MixConfig([1], budget=9, max_epochs=2)),
        "doc_id",
        "copies",
    ) == [(1, 2), (2, 2)]


def test_empty_input_returns_no_allocations(spark):
    assert allocate_samples(create_documents_df(spark, []), MIX_CONFIG).count() == 0


def test_query_meets_source_targets_within_tolerance(spark, corpus):
    docs = {
        doc["doc_id"]: doc
        for doc in to_records(pq.read_table(f"{corpus}/documents.parquet"))
    }
    sizes, sampled_sizes = Counter(), Counter()
    for doc in docs.values():
        sizes[doc["source"]] += len(split_words(doc["text"]))
    targets = reference_mixing_targets(
        sizes,
        {source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted(sizes))},
        1.5,
        2,
    )
    rows = to_records(source_mix(spark, corpus))
    for row in rows:
        source = docs[row["doc_id"]]["source"]
        assert (row["source_size"], row["target"]) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
        sampled_sizes[source] += row["taken"]
    assert len(rows) == len(docs) and all(
        row["taken"] <= 2 * row["size"] for row in rows
    )
    for source, target in targets.items():
        max_doc_size = max(
            len(split_words(doc["text"]))
            for doc in docs.values()
            if doc["source"] == source
        )
        assert abs(sampled_sizes[source] - target) <= max_doc_size / 2 + 1

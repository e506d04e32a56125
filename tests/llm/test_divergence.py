"""Tests for the source divergence audit against a pure-Python reference implementation."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import divergence, perfect_hash, queries
from ledgerloom.llm.definitions import SOURCE_DIVERGENCES_SQL
from ledgerloom.llm.divergence import audit_sources
from ledgerloom.llm.perfect_hash import NOT_FOUND, PerfectHash, build_shard
from ledgerloom.llm.term_counts import MemoryBudget, count_terms
from tests.llm.corpus import ascii_lower, create_documents_df, generate_text
from tests.support import assert_same_rows, to_sorted_tuples


def reference_divergence_audit(rows, min_documents=10, weight=1):
    term_freqs = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for _, text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", ascii_lower(text or ""))
        term_freqs[lang or ""][source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))

    def smoothed_distribution(counts, vocab):
        total = sum(weight * counts[term] + 2 for term in vocab)
        return {
            term: 1 + 10**9 * (weight * counts[term] + 2) // total for term in vocab
        }

    def term_divergence(p, q):
        return (p - q) ** 2 // (p + q)

    expected = []
    for lang, sources in term_freqs.items():
        vocab = [
            term for term, count in doc_freqs[lang].items() if count >= min_documents
        ]
        baseline, source_dists = smoothed_distribution(
            sum(sources.values(), Counter()), vocab
        ), {s: smoothed_distribution(sources[s], vocab) for s in sources}
        for source, p in source_dists.items():
            pairs = {
                other: sum(term_divergence(p[t], q[t]) for t in vocab)
                for other, q in source_dists.items()
                if other != source
            }
            terms = {
                t: term_divergence(p[t], baseline[t])
                for t in vocab
                if sources[source][t] and p[t] > baseline[t]
            }
            for part, scores, limit in (("pair", pairs, None), ("term", terms, 10)):
                ranking = sorted(
                    scores.items(), key=lambda entry: (-entry[1], entry[0].encode())
                )[:limit]
                expected += [
                    (lang, source, part, *entry, rank)
                    for rank, entry in enumerate(ranking, 1)
                ]
    return sorted(expected)


def generate_skewed_corpus():
    """Generate a two-language corpus in which one source has about half of the documents."""
    rng = random.Random(41)
    labels = [
        (rng.choice(["en", "de"]), rng.choice(["hot"] * 6 + list("abcdef")))
        for _ in range(300)
    ]
    return [
        (n, generate_text(rng, rng.randint(1, 150), lang), lang, source)
        for n, (lang, source) in enumerate(labels)
    ]


def build_perfect_hash(keys, n_shards):
    shard_ids = perfect_hash.key_hashes(keys).view(np.int64) % n_shards
    return PerfectHash(
        {
            shard_id: build_shard(keys.filter(shard_ids == shard_id))
            for shard_id in set(shard_ids)
        },
        n_shards,
    )


@pytest.mark.parametrize(("n_keys", "n_shards"), [(1, 1), (2, 1), (3, 7), (20_000, 3)])
def test_perfect_hash_is_minimal_and_rejects_unknown_keys(n_keys, n_shards):
    keys = pa.array([f"kéy{i}" for i in range(n_keys)])
    table = build_perfect_hash(keys, n_shards)
    assert sorted(table.find(keys)) == list(range(n_keys))
    assert set(table.find(pa.array(["", *(f"other{i}" for i in range(5000))]))) == {
        NOT_FOUND
    }


def test_colliding_keys_get_distinct_slots(monkeypatch):
    original_key_hashes = perfect_hash.key_hashes
    monkeypatch.setattr(
        perfect_hash,
        "key_hashes",
        lambda keys: original_key_hashes(keys) % np.uint64(64),
    )
    keys = pa.array([f"key{i}" for i in range(200)])
    table = build_perfect_hash(keys, 2)
    assert sorted(table.find(keys)) == list(range(200)) and list(
        table.find(pa.array(["other"]))
    ) == [NOT_FOUND]


@pytest.mark.parametrize(
    ("budget", "block_sources"),
    [
        (MemoryBudget(), 64),
        (MemoryBudget(broadcast_bytes=1500, shard_bytes=400, counters=50), 2),
        (MemoryBudget(broadcast_bytes=0), 3),
    ],
    ids=["all broadcast", "some broadcast", "none broadcast"],
)
def test_audit_matches_reference_across_memory_budgets(spark, budget, block_sources):
    rows = generate_skewed_corpus()
    assert to_sorted_tuples(
        audit_sources(
            create_documents_df(spark, rows), budget=budget, block_sources=block_sources
        )
    ) == reference_divergence_audit(rows)


def test_broadcasts_most_frequent_terms_within_budget(spark):
    shards = count_terms(
        create_documents_df(spark, generate_skewed_corpus()),
        10,
        MemoryBudget(broadcast_bytes=1500),
    ).shards
    terms = to_sorted_tuples(shards.select("is_broadcast", "lang", F.explode("terms")))
    broadcast_terms = [
        (lang, term) for is_broadcast, lang, term in terms if is_broadcast
    ]
    assert ("en", "the") in broadcast_terms and len(broadcast_terms) < len(terms)
    assert sum(len(lang + term) + 16 for lang, term in broadcast_terms) <= 1500


def test_distributions_stay_exact_for_term_counts_in_trillions(spark, monkeypatch):
    def count_terms_scaled(*args):
        result = count_terms(*args)
        return result._replace(
            counts=result.counts.withColumn("count", F.col("count") * 10**11)
        )

    monkeypatch.setattr(divergence, "count_terms", count_terms_scaled)
    rows = generate_skewed_corpus()
    assert to_sorted_tuples(
        audit_sources(create_documents_df(spark, rows))
    ) == reference_divergence_audit(rows, weight=10**11)


def test_handles_edge_case_rows(spark):
    rows = [(1, "Äb ÄB äb x_y\x00z9Z \U0001f600 ～ İ", None, None)] * 10
    rows += [
        (None, "tie bond " * 3, "", "b"),
        (2, None, None, "mute"),
        (3, "", "", "blank"),
    ] * 10
    rows += [(4, "word " * 500_000 + "x" * 100_000, "", "long")] + [
        (5, "word " + "x" * 100_000, "", "b")
    ] * 9
    rows += [
        (6, "rare words", "few", "a"),
        (7, "123", "few", "b"),
        (8, "alone", "single", "a"),
    ]
    actual = to_sorted_tuples(audit_sources(create_documents_df(spark, rows)))
    assert (
        actual == reference_divergence_audit(rows)
        and ("few", "a", "pair", "b", 0, 1) in actual
    )
    assert to_sorted_tuples(audit_sources(create_documents_df(spark, []))) == []


def test_query_matches_sql_definition(spark, corpus, stated):
    assert_same_rows(
        queries.source_divergences(spark, corpus), stated(SOURCE_DIVERGENCES_SQL)
    )

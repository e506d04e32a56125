"""Tests for line deduplication against a pure-Python reference, including index inserts and deletes."""

import random
from collections import Counter

import numpy as np

from ledgerloom.llm import definitions, line_dedup, queries
from ledgerloom.llm.cuckoo import CuckooFilter
from ledgerloom.llm.line_dedup import LineIndex, drop_frequent_lines
from tests.llm.corpus import ascii_lower, create_documents_df
from tests.support import assert_same_rows, largest_task_share, to_sorted_tuples


def reference_line_dedup(indexed_rows, rows, min_documents):
    def get_line_keys(text):
        return [
            ascii_lower(line.strip(" \t\n\v\f\r")) for line in (text or "").split("\n")
        ]

    doc_freqs = Counter(
        key for _, text in set(indexed_rows) for key in set(get_line_keys(text)) if key
    )
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        dropped = {
            i
            for i, key in enumerate(get_line_keys(text))
            if doc_freqs[key] >= min_documents
        }
        cleaned_text = "\n".join(
            line for i, line in enumerate(lines) if i not in dropped
        )
        yield {
            "doc_id": doc_id,
            "n_lines": len(lines),
            "dropped": sorted(dropped),
            "text": cleaned_text,
        }


def test_query_matches_sql_definition(spark, corpus, stated):
    assert_same_rows(
        queries.frequent_line_removal(spark, corpus),
        stated(definitions.FREQUENT_LINE_REMOVAL_SQL),
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "Menu\n\nown\n"),
        (4, " MENU\r\n \nÉté"),
        (None, "menu\nété"),
        (5, "été\n\n"),
    ]
    rows += [(6, "thrice")] * 3 + [
        (7, "\n".join(["menu", "mine"] * 30_000)),
        (7, "other text"),
    ]
    docs = create_documents_df(spark, rows)
    index = LineIndex.empty(spark, min_documents=3).insert(docs)
    assert_same_rows(index.report(docs), list(reference_line_dedup(rows, rows, 3)))
    cleaned_df = index.clean(docs)
    assert cleaned_df.columns == docs.columns
    expected = [(1, None, "lines"), (3, "\nown\n", "lines")]
    assert (
        to_sorted_tuples(
            cleaned_df.filter("doc_id IN (1, 3)"), "doc_id", "text", "lines"
        )
        == expected
    )


def test_incremental_inserts_and_deletes_match_full_recount(
    spark, tmp_path, many_partitions
):
    rng = random.Random(5)
    rows = [
        (
            n,
            "\n".join(
                f"line {rng.randrange(10 if n < 10 else 300)}" for _ in range(12)
            ),
        )
        for n in range(120)
    ]
    docs = create_documents_df(spark, rows)
    LineIndex.empty(spark, min_documents=4, shards=2).insert(
        docs.filter("doc_id < 10")
    ).save(f"{tmp_path}/index")
    after_insert = LineIndex.load(spark, f"{tmp_path}/index").insert(
        docs.filter("doc_id < 100")
    )
    assert_same_rows(
        after_insert.report(docs), list(reference_line_dedup(rows[:100], rows, 4))
    )
    after_delete = after_insert.delete(docs.filter("doc_id >= 60"))
    assert_same_rows(
        after_delete.report(docs), list(reference_line_dedup(rows[:60], rows, 4))
    )
    empty_index = after_delete.delete(docs)
    assert (
        empty_index.counts.count()
        == empty_index.filters.count()
        == empty_index.members.count()
        == 0
    )


def test_delta_layer_stores_only_changed_lines_and_shards_with_threshold_crossings(
    spark, tmp_path
):
    rows = [(n, f"own {n}\nshared by three {n // 3}") for n in range(90)]
    docs = create_documents_df(spark, rows)
    LineIndex.empty(spark, min_documents=3, shards=8).insert(docs).save(
        f"{tmp_path}/monday"
    )
    LineIndex.load(spark, f"{tmp_path}/monday").delete(docs.filter("doc_id = 0")).save(
        f"{tmp_path}/tuesday"
    )
    assert sorted(path.name for path in (tmp_path / "tuesday").iterdir()) == [
        "layer-1",
        "settings",
    ]
    updated_index = LineIndex.load(spark, f"{tmp_path}/tuesday")
    delta = updated_index.layers[-1]
    assert (delta.members.count(), delta.counts.count(), delta.filters.count()) == (
        1,
        2,
        1,
    )

    compacted_index = updated_index.compact()
    assert len(compacted_index.layers) == 1
    assert_same_rows(
        compacted_index.report(docs), list(reference_line_dedup(rows[1:], rows, 3))
    )
    assert_same_rows(
        updated_index.insert(docs).report(docs),
        list(reference_line_dedup(rows, rows, 3)),
    )


def test_hot_key_lookups_are_spread_across_tasks(spark, many_partitions, monkeypatch):
    monkeypatch.setattr(line_dedup, "PROBES_PER_COPY", 20)
    rows = [(n, "menu") for n in range(600)]
    docs = create_documents_df(spark, rows)
    index = LineIndex.empty(spark).insert(docs.filter("doc_id < 10"))
    assert largest_task_share(index._hits(docs)) < 0.6
    assert_same_rows(
        index.report(docs), list(reference_line_dedup(rows[:10], rows, 10))
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_frequent_lines(create_documents_df(spark, [])).count() == 0


def test_cuckoo_filter_removes_only_deleted_keys():
    retained_keys, deleted_keys, unseen_keys = np.random.default_rng(6).integers(
        -(1 << 63), 1 << 63, size=(3, 50_000)
    )
    cuckoo = CuckooFilter(
        CuckooFilter.holding(np.append(retained_keys, deleted_keys)).to_bytes()
    )
    assert cuckoo.contains(deleted_keys).all()
    cuckoo.delete(deleted_keys)
    assert cuckoo.contains(retained_keys).all()
    assert cuckoo.contains(np.append(deleted_keys, unseen_keys)).mean() < 0.001
    assert not CuckooFilter.holding(retained_keys[:10]).insert(unseen_keys[:100])

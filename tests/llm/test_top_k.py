"""Tests for the threshold-based top-k search against brute-force pairwise scoring."""

import random

import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import queries
from ledgerloom.llm.definitions import NEAREST_EMBEDDINGS_SQL
from ledgerloom.llm.score_lists import ScoreLists, TilingConfig
from ledgerloom.llm.top_k import quantise_vector, search_top_k
from tests.llm.corpus import table, with_clashing_columns
from tests.support import assert_same_rows, to_sorted_tuples

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def run_search(spark, query_rows, candidate_rows, **options):
    return to_sorted_tuples(
        search_top_k(
            *(
                with_clashing_columns(table(spark, rows, VECTORS_SCHEMA))
                for rows in (query_rows, candidate_rows)
            ),
            **options
        )
    )


def brute_force_top_k(query_rows, candidate_rows, k=5):
    scores_by_query = {}
    for query_id, query in query_rows:
        best_scores = scores_by_query.setdefault(query_id, {})
        for vec_id, vector in candidate_rows:
            if vec_id != query_id:
                score = sum(x * y for x, y in zip(query, vector))
                best_scores[vec_id] = max(score, best_scores.get(vec_id, score))
    return [
        (query_id, rank, vec_id, score)
        for query_id, best_scores in sorted(scores_by_query.items())
        for rank, (vec_id, score) in enumerate(
            sorted(best_scores.items(), key=lambda hit: (-hit[1], hit[0]))[:k], 1
        )
    ]


def generate_random_vectors(seed, n_vectors, dim, low, high):
    rng = random.Random(seed)
    return [
        (vec_id - 7, [rng.randint(low, high) for _ in range(dim)])
        for vec_id in range(n_vectors)
    ]


@pytest.fixture
def entries_collected(monkeypatch):
    """Record the number of entries that meet their threshold in each search the test runs."""
    counts = []
    original_reaching = ScoreLists.reaching

    def spy_on_reaching(score_lists, thresholds):
        entries_df = original_reaching(score_lists, thresholds)
        counts.append(entries_df.count())
        return entries_df

    monkeypatch.setattr(ScoreLists, "reaching", spy_on_reaching)
    return counts


@pytest.mark.parametrize(
    ("rows", "tiling"),
    [
        (
            generate_random_vectors(61, 500, 17, -130, 130),
            TilingConfig(lists=3, queries=16, rows=128),
        ),
        (
            generate_random_vectors(62, 400, 6, -1, 1),
            TilingConfig(lists=2, queries=20, rows=50),
        ),
        (generate_random_vectors(63, 100, 4, 2**29, 2**29 + 3), TilingConfig(lists=5)),
    ],
    ids=["many tiles", "many ties", "beyond doubles"],
)
def test_search_matches_brute_force(spark, rows, tiling):
    query_rows = rows[::10] + [(1000, [-component for component in rows[0][1]])]
    assert run_search(spark, query_rows, rows, tiling=tiling) == brute_force_top_k(
        query_rows, rows
    )


def test_prunes_most_entries_despite_duplicates_near_duplicates_and_ties(
    spark, entries_collected
):
    rng = random.Random(64)
    rows = generate_random_vectors(65, 3000, 16, -100, 100)
    duplicate_vector = rows[0][1]
    cluster_centre = rows[1][1]
    rows[::3] = [(vec_id, duplicate_vector) for vec_id, _ in rows[::3]]
    rows[1::3] = [
        (vec_id, [component + rng.randint(-3, 3) for component in cluster_centre])
        for vec_id, _ in rows[1::3]
    ]
    query_rows = rows[::50] + [(5000, [0] * 16)]
    assert run_search(
        spark, query_rows, rows, tiling=TilingConfig(rows=256)
    ) == brute_force_top_k(query_rows, rows)
    assert 0 < entries_collected[0] < 0.03 * len(query_rows) * len(rows)


def test_quantise_vector_rounds_down_and_returns_null_for_non_finite_input(spark):
    vectors = [
        [0.5, -0.001, 0.999],
        [],
        None,
        [1.0, None],
        [float("nan")],
        [1.0, float("-inf")],
    ]
    embeddings_df = table(
        spark, list(enumerate(vectors)), "vec_id long, embedding array<float>"
    )
    actual = to_sorted_tuples(
        embeddings_df.select("vec_id", quantise_vector(F.col("embedding")))
    )
    assert [vector for _, vector in actual] == [
        [128, -1, 255],
        [],
        None,
        None,
        None,
        None,
    ]


def test_handles_nulls_duplicate_ids_and_mismatched_dimensions(spark):
    valid_rows = [
        (1, [1, 2, 3]),
        (1, [1, 2, 3]),
        (1, [-9, 0, 0]),
        (2, []),
        (3, [4]),
        (4, [-1, -1, -1, 50]),
    ]
    rows = valid_rows + [(None, [9, 9, 9]), (5, None), (6, [9, None, 9])]
    assert run_search(spark, rows, rows) == brute_force_top_k(valid_rows, valid_rows)


@pytest.mark.parametrize(
    ("asking", "rows"),
    [([], [(1, [1])]), ([(1, [1])], [])],
    ids=["no queries", "no rows"],
)
def test_empty_input_produces_no_results(spark, asking, rows):
    assert run_search(spark, asking, rows) == []


def test_nearest_embeddings_matches_sql_definition(spark, corpus, stated):
    assert_same_rows(
        queries.nearest_embeddings(spark, corpus), stated(NEAREST_EMBEDDINGS_SQL)
    )

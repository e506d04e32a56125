"""Test that the Bloom filter has no false negatives, has few false positives and does not shuffle its input."""

from ledgerloom.llm.bloom import split_by_bloom_filter
from tests.support import get_physical_plan, to_sorted_tuples


def test_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(20_000).selectExpr(
        "nullif(id, 0) AS id", "id AS word", "'own' AS bits"
    )
    candidates, rejected = split_by_bloom_filter(
        df, ["id"], df.filter("word % 10 = 0").select("id")
    )
    assert candidates.columns == rejected.columns == df.columns
    candidate_words, rejected_words = (
        [word for (word,) in to_sorted_tuples(split, "word")]
        for split in (candidates, rejected)
    )
    assert sorted(candidate_words + rejected_words) == list(range(20_000))
    assert (
        set(range(0, 20_000, 10)) <= set(candidate_words)
        and len(candidate_words) < 2000 + 0.05 * 18_000
    )
    assert "SortMergeJoin" not in get_physical_plan(candidates)


def test_oversized_filter_is_not_broadcast(spark):
    df = spark.range(100)
    candidates, rejected = split_by_bloom_filter(
        df, ["id"], df.filter("id < 50"), max_words=4
    )
    assert (candidates.count(), rejected.count()) == (
        100,
        0,
    ) and "Broadcast" not in get_physical_plan(candidates)


def test_empty_filter_rejects_all_rows(spark):
    df = spark.range(100)
    assert [
        split.count() for split in split_by_bloom_filter(df, ["id"], df.limit(0))
    ] == [0, 100]

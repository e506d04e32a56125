"""Quality rules based on distribution divergence, using only built-in Spark functions.

Prose in a given language has a typical distribution of character classes and of common words. Symbol runs,
all-caps text, menus and word lists deviate from it. Each document's two histograms are compared with the
:mod:`~ledgerloom.llm.language_references` by Jensen-Shannon distance.

Short words are joined to the references that contain them, so a text is compared with every reference it shares a word
with, regardless of the number of references or its language label. Texts are read once, and only counts are shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.columns import broadcast_if_small
from ledgerloom.llm.language_references import (
    MIN_WORDS,
    DistanceThresholds,
    jensen_shannon_distance,
    fit_references_from_metrics,
    word_distance,
)
from ledgerloom.llm.text_measures import MEASURES, measure_documents
from ledgerloom.operators.joins import join_per_key_aggregate

MAX_REPEAT_PERCENT = 30
# Above this many references or reference words, use a shuffle join instead of a broadcast join.
MAX_BROADCAST_ROWS = 200_000


def assess_quality(
    docs: DataFrame, thresholds: DistanceThresholds = DistanceThresholds()
) -> DataFrame:
    """Like :func:`apply_quality_rules`, but with references fitted on ``docs`` in the same pass over the data."""
    metrics = measure_documents(docs)
    return _compute_verdicts(
        metrics, fit_references_from_metrics(metrics, limits=thresholds), thresholds
    )


def apply_quality_rules(
    docs: DataFrame,
    references: DataFrame,
    thresholds: DistanceThresholds = DistanceThresholds(),
) -> DataFrame:
    """Compute quality metrics on each row's full ``text`` and flag the rows that pass as ``kept``.

    The metrics are those of :func:`~ledgerloom.llm.text_measures.with_measures`. ``base_failed`` flags texts with too
    few words, including null and empty texts, or too many repeated words.

    ``character_distance`` and ``word_distance`` are measured against ``nearest_lang``, the admitted reference with the
    smallest combined distance, with ties broken by name. Each is null if the text is too short for it. A text that shares
    no word with any reference falls back to the pooled reference. So does a text that fits no reference and whose non-null
    ``lang`` is missing from ``references``; in that case only its characters are checked. A trusted language uses its own
    character distribution instead of the pooled one. If there are no references, only the base rules apply.

    Duplicate rows produce duplicate results, and empty input returns no rows. Other columns are ignored.
    """
    return _compute_verdicts(measure_documents(docs), references, thresholds)


def _compute_verdicts(
    metrics: DataFrame, references: DataFrame, thresholds: DistanceThresholds
) -> DataFrame:
    known_langs = references.selectExpr(
        "lang", "true AS is_known", "IF(is_trusted, character_shares, NULL) AS trusted"
    )
    lang_lookup = broadcast_if_small(known_langs, MAX_BROADCAST_ROWS)
    with_nearest = join_per_key_aggregate(
        metrics.join(lang_lookup, "lang", "left"),
        _find_nearest_reference(metrics, references),
        ["digest"],
    )

    n_words = F.col("n_words")
    is_unknown_lang = F.isnotnull("lang") & F.isnull("is_known")

    def meets_thresholds(distances_col: str) -> Column:
        allowance = F.when(
            is_unknown_lang & F.col(distances_col)["lang"].isNull(),
            thresholds.pooled_allowance,
        ).otherwise(0)
        return thresholds.are_met(
            F.col(distances_col)["characters"] - allowance,
            F.col(distances_col)["words"],
        )

    needs_fallback = F.isnull("nearest") | (
        is_unknown_lang & ~meets_thresholds("nearest")
    )
    distances = F.when(
        needs_fallback, _pooled_distances(references, is_unknown_lang)
    ).otherwise(F.col("nearest"))
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    return with_nearest.withColumn("to", distances).select(
        "doc_id",
        *MEASURES,
        base_failed.alias("base_failed"),
        (~base_failed & meets_thresholds("to")).alias("kept"),
        F.when(F.col("n_chars") >= thresholds.min_chars, F.col("to.characters")).alias(
            "character_distance"
        ),
        F.when(n_words >= thresholds.min_words, F.col("to.words")).alias(
            "word_distance"
        ),
        F.col("to.lang").alias("nearest_lang"),
    )


def _character_distance(expected: Column) -> Column:
    return jensen_shannon_distance(
        F.transform("classes", lambda count: F.try_divide(count, "n_chars")), expected
    )


def _distance_struct(char_dist: Column, word_dist: Column, lang: Column) -> Column:
    return F.struct(
        char_dist.alias("characters"), word_dist.alias("words"), lang.alias("lang")
    )


def _pooled_distances(references: DataFrame, is_unknown_lang: Column) -> Column:
    """Return the distances to the pooled reference, assuming the text contains none of its words."""
    pooled = references.filter("lang IS NULL").first()
    if pooled is None:
        return F.lit(None)
    empty_shares, pooled_shares = (
        F.lit(shares).cast("array<double>") for shares in ([], pooled.word_shares)
    )
    word_dist = F.when(
        ~is_unknown_lang & F.isnull("trusted") & (F.size(pooled_shares) > 0),
        word_distance(empty_shares, pooled_shares),
    )
    char_dist = _character_distance(
        F.coalesce("trusted", F.lit(pooled.character_shares))
    )
    return _distance_struct(
        char_dist, word_dist, F.when(F.isnotnull("trusted"), F.col("lang"))
    )


def _find_nearest_reference(metrics: DataFrame, references: DataFrame) -> DataFrame:
    """Return the distances to the ``nearest`` reference for each ``digest`` whose text contains a reference word."""
    admitted = references.filter("is_admitted")
    positions = range(admitted.agg(F.max(F.size("words"))).first()[0] or 1)
    reference_words = admitted.select(
        "lang", F.posexplode("words").alias("place", "word")
    )
    word_counts = (
        metrics.select("digest", F.explode("short_words").alias("word"))
        .join(broadcast_if_small(reference_words, MAX_BROADCAST_ROWS), "word")
        .groupBy("digest", "lang")
        .agg(
            F.array(
                *(F.count_if(F.col("place") == position) for position in positions)
            ).alias("uses")
        )
    )
    totals = metrics.groupBy("digest", "classes", "n_chars").agg(
        F.sum("n_words").alias("words_of_copies")
    )
    expected = broadcast_if_small(
        admitted.select("lang", "character_shares", "word_shares"), MAX_BROADCAST_ROWS
    )
    word_dist = word_distance(
        F.transform("uses", lambda count: count / F.col("words_of_copies")),
        F.col("word_shares"),
    )
    distances = _distance_struct(
        _character_distance(F.col("character_shares")), word_dist, F.col("lang")
    )
    candidates = (
        word_counts.join(totals, "digest")
        .join(expected, "lang")
        .select("digest", distances.alias("to"))
    )
    return candidates.groupBy("digest").agg(
        F.expr("min_by(to, (to.characters + to.words, to.lang)) AS nearest")
    )

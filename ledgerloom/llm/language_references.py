"""Fit reference distributions for the prose in each language of a corpus, using only built-in Spark functions.

A reference consists of two histograms: character classes and the language's most frequent words. To keep low-quality
text from contaminating the baseline it is scored against, only texts that are mostly lowercase and repeat some words
are used for fitting, character shares are medians, unlabelled texts get no reference, and a language is admitted only
if it is close to the pooled distribution of all languages.
"""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.text_measures import N_CLASSES, SMALL_LETTERS, measure_documents
from ledgerloom.sources.tables import create_report_df
from ledgerloom.workspace import materialize_to_parquet

MIN_WORDS = 20
NUM_COMMON_WORDS = 24
# Minimums for a text to count as prose: lowercase letters per thousand characters, and share of repeated short words.
PROSE_MIN_LOWERCASE_PERMILLE = 500
PROSE_MIN_WORD_REUSE = 0.1

_POOLED_SCHEMA = (
    "n_documents long, character_shares array<double>, word_shares array<double>"
)


@dataclass(frozen=True)
class DistanceThresholds:
    """Maximum distances from a document to its reference, and from a language to the pooled reference.

    Sampling error in a histogram of ``n`` observations scales with ``1 / sqrt(n)``, so each threshold is raised by its
    ``slack / sqrt(n)``. Below ``min_chars`` or ``min_words``, the corresponding check is skipped. Because languages
    differ, a document whose language has no reference may be ``pooled_allowance`` further from the pooled character
    distribution.
    """

    character_distance: float = 0.15
    character_slack: float = 1.5
    min_chars: int = 100
    word_distance: float = 0.25
    word_slack: float = 1.5
    min_words: int = 50
    pooled_allowance: float = 0.1

    def are_met(self, char_dist: Column, word_dist: Column) -> Column:
        """Check both distances given a row's ``n_chars`` and ``n_words``. Skipped checks and null distances pass."""
        n_chars = F.col("n_chars")
        n_words = F.col("n_words")
        char_limit = self.character_distance + F.try_divide(
            F.lit(self.character_slack), F.sqrt(n_chars)
        )
        word_limit = self.word_distance + F.try_divide(
            F.lit(self.word_slack), F.sqrt(n_words)
        )
        exceeds_char_limit = (n_chars >= self.min_chars) & (char_dist > char_limit)
        return ~F.coalesce(
            exceeds_char_limit
            | ((n_words >= self.min_words) & (word_dist > word_limit)),
            F.lit(False),
        )


def fit_language_references(
    docs: DataFrame,
    common_words: int = NUM_COMMON_WORDS,
    limits: DistanceThresholds = DistanceThresholds(),
    trusted: Collection[str] = (),
) -> DataFrame:
    """Fit references from rows of ``doc_id``, ``lang`` and ``text``. See :func:`fit_references_from_metrics`."""
    return fit_references_from_metrics(
        measure_documents(docs), common_words, limits, trusted
    )


def fit_references_from_metrics(
    metrics: DataFrame,
    common_words: int = NUM_COMMON_WORDS,
    limits: DistanceThresholds = DistanceThresholds(),
    trusted: Collection[str] = (),
) -> DataFrame:
    """Return one row per admitted or rejected non-null ``lang``, plus a *pooled* row with a null ``lang``.

    Columns are ``is_admitted``, ``is_trusted``, ``n_documents``, ``character_shares``, the most frequent ``words``, and
    their ``word_shares`` among all words. Common words must be short, alphabetic and occur more than once; ties are
    broken by code point order. The pooled row has no words, but holds the weighted median share at each word rank.

    A language is rejected if it has no prose or is too far from the pooled row. It is omitted if it has too few words
    to evaluate, or passes only with the pooled allowance. Languages that differ from the rest of the corpus, such as
    those written without spaces, are admitted without the prose filter if they are listed in ``trusted``.

    Only texts with at least ``MIN_WORDS`` words are used, and rows are not deduplicated. An empty input yields no rows.
    """
    is_trusted = F.col("lang").isin(*trusted)
    eligible_docs = metrics.filter(F.col("n_words") >= MIN_WORDS)
    has_word_reuse = F.col("n_reused") >= PROSE_MIN_WORD_REUSE * F.col("n_words")
    prose = eligible_docs.filter(
        is_trusted
        | (
            (_share_permille(SMALL_LETTERS) >= PROSE_MIN_LOWERCASE_PERMILLE)
            & has_word_reuse
        )
    )
    language_stats = (
        _compute_character_shares(prose, "lang")
        .dropna()
        .join(_top_words_by_language(prose, common_words), "lang", "left")
    )
    word_shares_expr = "transform(coalesce(best.count, array()), uses -> uses / n_words) AS word_shares"
    profiles = materialize_to_parquet(
        language_stats.selectExpr(
            "* EXCEPT (best)", "best.word AS words", word_shares_expr
        ),
        "languages",
    )
    eligible_profiles = profiles.filter(F.col("n_words") >= limits.min_words)

    shares_by_rank = (
        F.coalesce(F.get("word_shares", rank), F.lit(0.0))
        for rank in range(common_words)
    )
    weighted_medians = F.array(
        *(F.percentile(share, 0.5, F.col("n_documents")) for share in shares_by_rank)
    )
    pooled_word_shares = eligible_profiles.agg(
        F.array_compact(weighted_medians)
    ).first()[0]
    pooled = (
        _compute_character_shares(prose)
        .select("n_documents", "character_shares")
        .first()
    )
    char_dist = jensen_shannon_distance(
        F.col("character_shares"), F.lit(pooled.character_shares).cast("array<double>")
    )
    word_dist = word_distance(
        F.col("word_shares"), F.lit(pooled_word_shares).cast("array<double>")
    )
    is_admitted = is_trusted | limits.are_met(char_dist, word_dist)
    flagged_profiles = eligible_profiles.withColumns(
        {"is_admitted": is_admitted, "is_trusted": is_trusted}
    )
    is_outlier = ~limits.are_met(char_dist - limits.pooled_allowance, word_dist)
    references = flagged_profiles.filter(F.col("is_admitted") | is_outlier).drop(
        "n_words", "n_chars"
    )

    langs_without_prose = (
        eligible_docs.select("lang")
        .dropna()
        .distinct()
        .join(profiles, "lang", "left_anti")
    )
    pooled_rows = create_report_df(
        eligible_docs.sparkSession,
        [(*pooled, pooled_word_shares)] if pooled.n_documents else [],
        _POOLED_SCHEMA,
    )
    extra_rows = langs_without_prose.selectExpr(
        "lang", "false AS is_admitted"
    ).unionByName(pooled_rows, allowMissingColumns=True)
    return materialize_to_parquet(
        references.unionByName(extra_rows, allowMissingColumns=True).hint("rebalance"),
        "references",
    )


def jensen_shannon_distance(observed: Column, expected: Column) -> Column:
    """Compute the base-2 Jensen-Shannon distance (0 to 1) between two arrays of shares. Missing shares count as 0."""

    def divergence_term(p: Column, q: Column) -> Column:
        mixture = sum(F.coalesce(share, F.lit(0.0)) for share in (p, q)) / 2
        return (
            sum(
                F.when(share > 0, share * F.log2(share / mixture)).otherwise(0)
                for share in (p, q)
            )
            / 2
        )

    return F.sqrt(
        F.greatest(
            _array_sum(F.zip_with(observed, expected, divergence_term)), F.lit(0.0)
        )
    )


def word_distance(observed: Column, expected: Column) -> Column:
    """Compute :func:`jensen_shannon_distance` over common-word shares, with an extra bin for all other words."""
    distributions = (
        F.array_prepend(shares, F.greatest(1 - _array_sum(shares), F.lit(0.0)))
        for shares in (observed, expected)
    )
    return jensen_shannon_distance(*distributions)


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def _share_permille(character_class: int) -> Column:
    """Return a character class's share in permille, rounded so that an exact median needs only bounded memory."""
    return F.floor(
        1000 * F.try_divide(F.col("classes")[character_class], "n_chars") + 0.5
    )


def _compute_character_shares(prose: DataFrame, *group_cols: str) -> DataFrame:
    totals = prose.groupBy(*group_cols).agg(
        F.count("*").alias("n_documents"),
        *(F.sum(col_name).alias(col_name) for col_name in ("n_words", "n_chars")),
        F.array(
            *(
                F.median(_share_permille(class_index))
                for class_index in range(N_CLASSES)
            )
        ).alias("medians"),
    )
    normalised = F.transform(
        "medians",
        lambda median: median / F.greatest(_array_sum(F.col("medians")), F.lit(1)),
    )
    return totals.withColumn("character_shares", normalised).drop("medians")


def _top_words_by_language(prose: DataFrame, common_words: int) -> DataFrame:
    """Return each language's top words and counts as ``best``. Each task keeps its top-k, so none ranks all words."""
    word_counts = (
        prose.select("lang", F.explode("short_words").alias("word"))
        .groupBy("lang", "word")
        .count()
    )
    # A single predicate that depends on the count prevents pushdown, so the regex runs per word, not per occurrence.
    eligible_words = word_counts.filter(
        F.col("count") * F.col("word").rlike(r"\A\p{L}+\z").cast("int") > 1
    )
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    )
    top_words = eligible_words.withColumn("place", rank).filter(
        F.col("place") <= common_words
    )
    return top_words.groupBy("lang").agg(
        F.sort_array(F.collect_list(F.struct("place", "word", "count"))).alias("best")
    )

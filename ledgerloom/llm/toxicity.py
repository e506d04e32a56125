"""Toxicity scoring on deobfuscated text.

A regularised logistic regression is fitted on the hashed :mod:`~ledgerloom.llm.ngrams` of the deobfuscated text. Its
intercept is the baseline risk of a text with no features, and depends on how the labels were sampled. The score is
therefore relative to that baseline: the fraction by which a text's n-grams reduce its probability of being clean.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.batches import (
    broadcast_with_worker_cache,
    split_words,
    iter_text_slices,
)
from ledgerloom.llm.deobfuscation import Decoder, fit_character_model, deobfuscate_text
from ledgerloom.llm.ngrams import SparseEntries, FeatureSet, NGrams
from ledgerloom.llm.sparse_logit import (
    MIN_POSITIVES,
    Examples,
    fit_logit,
    is_candidate_feature,
)
from ledgerloom.workspace import materialize

THRESHOLD = 0.3
MAX_EXAMPLES = 20_000

# Extracting all n-grams of a text takes a few hundred times its size in memory, so training uses small slices.
_TRAINING_SLICE_BYTES = 256 << 10


@dataclass(frozen=True)
class ToxicityModel:
    """The fitted character model, the intercept, and the sorted ``features`` that have non-zero ``weights``."""

    character_costs: np.ndarray
    intercept: float
    features: np.ndarray
    weights: np.ndarray

    def restored(self, spark: SparkSession, text: Column) -> Column:
        return deobfuscate_text(spark, text, self.character_costs)

    def verdict(self, spark: SparkSession, text: Column) -> Column:
        """Return a struct of the toxicity ``score`` of ``text`` and the words that contributed to it (``cues``).

        Only one deobfuscated slice of a batch is held in memory at a time.
        """
        costs = self.character_costs
        intercept = self.intercept
        features = self.features
        weights = self.weights
        get_resources = broadcast_with_worker_cache(
            spark, lambda: (Decoder(costs), FeatureSet(features))
        )

        def score_slice(texts: pa.Array) -> Iterator[tuple[float, list[str]]]:
            decoder, feature_set = get_resources()
            ngrams = NGrams(decoder.restored_tokens(texts))
            entries = ngrams.entries(feature_set)
            cues = [set() for _ in range(len(texts))]
            weighted_sums = np.bincount(
                entries.text,
                entries.value * weights[feature_set.numbers(entries.feature)],
                len(texts),
            )
            for text_index, word in zip(entries.text.tolist(), entries.word.tolist()):
                cues[text_index].add(ngrams.spelled(word))
            return zip(_scores(intercept, weighted_sums).tolist(), map(sorted, cues))

        @F.arrow_udf("struct<score: double, cues: array<string>>")
        def score_batch(texts: pa.Array) -> pa.Array:
            results = [
                result
                for chunk in iter_text_slices(texts)
                for result in score_slice(chunk)
            ]
            return pa.array(
                results,
                pa.struct({"score": pa.float64(), "cues": pa.list_(pa.string())}),
            )

        return score_batch(text)


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Fit the character model on all of ``docs``, and the classifier on a sample of the labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Null labels are ignored. At most ``max_examples`` ids are sampled
    by hash. Identical texts are deduplicated into one example, which is toxic if any of its labels is. The penalty is
    tuned by cross-validation within the sample. Unless both classes are present, every text scores 0. Raises
    ``ValueError`` if the model would classify every clean example as toxic.
    """
    spark = docs.sparkSession
    costs = fit_character_model(docs)
    doc_labels = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg((F.max("toxic") > 0).alias("toxic"))
    )
    sample = doc_labels.orderBy(F.xxhash64("doc_id")).limit(max_examples)
    labelled = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    distinct = (
        labelled.groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
        .withColumn("example", F.xxhash64("text"))
    )
    texts = materialize(
        distinct.withColumn("text", deobfuscate_text(spark, F.col("text"), costs))
    )

    keys, is_toxic = _collect_as_arrays(texts.select("example", "toxic"), "example")
    candidates = _select_candidate_features(texts, is_toxic.sum(), (~is_toxic).sum())
    examples = _build_training_examples(texts, keys, is_toxic, candidates)
    intercept, weights = fit_logit(examples)
    if (
        not is_toxic.all()
        and _scores(intercept, examples.evidence(weights))[~is_toxic].min() >= THRESHOLD
    ):
        raise ValueError("These labels give a model that rejects every clean example")
    return ToxicityModel(
        costs, intercept, candidates[weights > 0], weights[weights > 0]
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1), ``predicted`` (1 at or above ``threshold``) and ``cues`` for each row.

    The score uses the full text and no other column. ``cues`` are the words that contributed to it; a text with none,
    such as a null or empty one, scores 0. Duplicate rows are preserved, and empty input gives an empty result.
    """
    scored = docs.select(
        "doc_id", model.verdict(docs.sparkSession, F.col("text")).alias("verdict")
    )
    predicted = (F.col("verdict.score") >= threshold).cast("int")
    return scored.select(
        "doc_id", "verdict.score", predicted.alias("predicted"), "verdict.cues"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that score below ``threshold``, with all their columns. Texts without words are always kept."""
    return docs.filter(
        model.verdict(docs.sparkSession, F.col("text"))["score"] < threshold
    )


def _scores(intercept: float, weighted_sums: np.ndarray) -> np.ndarray:
    """Compute ``1 - P(clean | features) / P(clean | no features)``, rounded to remove summation-order noise."""
    return (
        1
        - np.exp(
            np.logaddexp(0, intercept) - np.logaddexp(0, intercept + weighted_sums)
        )
    ).round(12)


def _select_candidate_features(
    texts: DataFrame, n_toxic: int, n_clean: int
) -> np.ndarray:
    """Select the features that are far more common in toxic examples than in clean ones.

    Clean examples are only searched for features found in the toxic examples.
    """

    def compute_document_frequencies(
        examples: DataFrame, feature_filter: np.ndarray | None
    ) -> DataFrame:
        def count_features(
            entries: SparseEntries, _: np.ndarray
        ) -> dict[str, np.ndarray]:
            features, counts = np.unique(entries.feature, return_counts=True)
            return {"feature": features.view(np.int64), "n": counts}

        partial_counts = _map_feature_entries(
            examples, feature_filter, count_features, "feature long, n long"
        )
        return partial_counts.groupBy("feature").agg(F.sum("n").alias("n"))

    frequent = compute_document_frequencies(texts.filter("toxic"), None).filter(
        F.col("n") >= MIN_POSITIVES
    )
    features, toxic_counts = _collect_as_arrays(frequent, "feature")
    order = np.argsort(features.view(np.uint64))
    features, toxic_counts, clean_counts = (
        features.view(np.uint64)[order],
        toxic_counts[order],
        np.zeros(len(features)),
    )
    clean_features, counts = _collect_as_arrays(
        compute_document_frequencies(texts.filter("NOT toxic"), features), "feature"
    )
    clean_counts[np.searchsorted(features, clean_features.view(np.uint64))] = counts
    return features[is_candidate_feature(toxic_counts, clean_counts, n_toxic, n_clean)]


def _build_training_examples(
    texts: DataFrame, keys: np.ndarray, is_toxic: np.ndarray, features: np.ndarray
) -> Examples:
    def to_columns(
        entries: SparseEntries, example_keys: np.ndarray
    ) -> dict[str, np.ndarray]:
        return {
            "example": example_keys[entries.text],
            "feature": entries.feature.view(np.int64),
            "value": entries.value,
        }

    entries_df = _map_feature_entries(
        texts, features, to_columns, "example long, feature long, value double"
    )
    example, feature, value = _collect_as_arrays(entries_df, "example", "feature")
    column_indices = np.searchsorted(features, feature.view(np.uint64))
    return Examples(
        is_toxic, np.searchsorted(keys, example), column_indices, value, len(features)
    )


def _map_feature_entries(
    texts: DataFrame,
    feature_filter: np.ndarray | None,
    to_columns: Callable[[SparseEntries, np.ndarray], dict],
    schema: str,
) -> DataFrame:
    """Apply ``to_columns`` to each slice's feature entries and example keys, limited to ``feature_filter`` if set."""
    get_feature_set = broadcast_with_worker_cache(
        texts.sparkSession,
        lambda: None if feature_filter is None else FeatureSet(feature_filter),
    )

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["example"].to_numpy()
            for chunk in iter_text_slices(batch["text"], _TRAINING_SLICE_BYTES):
                yield pa.record_batch(
                    to_columns(
                        NGrams(split_words(chunk)).entries(get_feature_set()), keys
                    )
                )
                keys = keys[len(chunk) :]

    return texts.mapInArrow(extract_features, schema)


def _collect_as_arrays(df: DataFrame, *sort_cols: str) -> list[np.ndarray]:
    """Collect and sort ``df``, returning one NumPy array per column. Only for data bounded by the sample size."""
    return [
        column.to_numpy()
        for column in df.toArrow()
        .sort_by([(name, "ascending") for name in sort_cols])
        .columns
    ]

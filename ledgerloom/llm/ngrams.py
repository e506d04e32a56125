"""Hashed word and character n-gram features of restored texts.

A word is a run of letters. Word unigrams and bigrams are binary features, so a single insult counts regardless of text
length. A character n-gram represents the family of words that contain it. A long text contains one or two words of any
family by chance, so the n-gram's value increases with the number of distinct matching words beyond the first and
decreases with text length. Hashes are 64-bit to avoid collisions between benign and toxic words in long texts.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc

from ledgerloom.llm.batches import TokenizedTexts, sizes_to_offsets, ranges, splitmix64

# Sizes in characters. The first and last character may be a word boundary.
NGRAM_SIZES = range(4, 9)
REFERENCE_WORD_COUNT = 200

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_FILTER_SHIFT = np.uint64(44)

# Returns the indices of the hashes to keep.
FeatureSelector = Callable[[np.ndarray], np.ndarray]


class SparseEntries(NamedTuple):
    """Sparse matrix entries: ``text[i]`` has ``feature[i]`` with ``value[i]``, and ``word[i]`` indexes an example word."""

    text: np.ndarray
    feature: np.ndarray
    value: np.ndarray
    word: np.ndarray


class FeatureSet:
    """Feature hashes in ascending order, with a prefilter on the high bits that quickly rejects most non-members."""

    def __init__(self, features: np.ndarray):
        self.features = features
        self._possible = np.zeros(1 << (64 - int(_FILTER_SHIFT)), bool)
        self._possible[features >> _FILTER_SHIFT] = True

    def places_in(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the ``hashes`` that are in this set."""
        candidates = np.flatnonzero(self._possible[hashes >> _FILTER_SHIFT])
        return candidates[
            self.features.take(self.numbers(hashes[candidates]), mode="clip")
            == hashes[candidates]
        ]

    def numbers(self, features: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.features, features)


class NGrams:
    """N-gram feature extractor for a batch of tokenised texts. Each distinct token is hashed only once."""

    def __init__(self, tokens: TokenizedTexts):
        self._spelling = " ".join(
            ["", *tokens.vocabulary.to_numpy(zero_copy_only=False), ""]
        )
        code_points = np.frombuffer(self._spelling.encode("utf-32-le"), "<u4")
        is_letter = np.char.isalpha(code_points.view("<U1"))
        self._points = (code_points * is_letter).astype(np.uint64)
        self._starts, self._ends = (
            (np.flatnonzero(np.diff(is_letter)) + 1).reshape(-1, 2).T
        )

        word_sizes = self._ends - self._starts
        positional_codes = self._points[is_letter] | (
            ranges(np.zeros_like(word_sizes), word_sizes).astype(np.uint64)
            << np.uint64(32)
        )
        self._hashes = splitmix64(
            np.add.reduceat(
                splitmix64(positional_codes), sizes_to_offsets(word_sizes)[:-1]
            )
        )
        _, first_indices, inverse = np.unique(
            self._hashes, return_index=True, return_inverse=True
        )

        token_sizes = pc.utf8_length(tokens.vocabulary).to_numpy() + 1
        word_offsets = np.searchsorted(self._starts, sizes_to_offsets(token_sizes))
        n_words = np.diff(word_offsets)[tokens.codes]
        self._words = first_indices[inverse][
            ranges(word_offsets[tokens.codes], n_words)
        ]
        self.lengths = np.diff(sizes_to_offsets(n_words)[tokens.bounds])
        self._texts = np.repeat(np.arange(len(self.lengths)), self.lengths)

    def spelled(self, word_id: int) -> str:
        return self._spelling[self._starts[word_id] : self._ends[word_id]]

    def entries(self, feature_set: FeatureSet | None = None) -> SparseEntries:
        """Return the features of each text, restricted to ``feature_set`` if given."""
        selector = (
            feature_set.places_in
            if feature_set
            else lambda hashes: np.arange(len(hashes))
        )
        return SparseEntries(
            *map(
                np.concatenate,
                zip(self._word_entries(selector), self._family_entries(selector)),
            )
        )

    def _word_entries(self, selector: FeatureSelector) -> SparseEntries:
        unigrams = self._hashes[self._words]
        bigram_starts = np.flatnonzero(np.diff(self._texts) == 0)
        features = np.concatenate(
            [
                unigrams,
                splitmix64(
                    unigrams[bigram_starts] * _HASH_MULTIPLIER
                    + unigrams[bigram_starts + 1]
                ),
            ]
        )
        selected = selector(features)
        positions = np.concatenate([np.arange(len(unigrams)), bigram_starts + 1])[
            selected
        ]
        entries = _tallied(
            self._texts[positions], features[selected], self._words[positions]
        )
        return entries._replace(value=np.ones(len(entries.value)))

    def _family_entries(self, selector: FeatureSelector) -> SparseEntries:
        starts, ngrams = map(np.concatenate, zip(*self._character_grams(selector)))
        source_words = np.searchsorted(self._starts - 1, starts, "right") - 1
        source_words, ngrams, *_ = _tallied(source_words, ngrams, source_words)
        word_order = np.argsort(source_words)
        ngram_offsets = np.searchsorted(
            source_words[word_order], np.arange(len(self._starts) + 1)
        )
        ngram_counts = np.diff(ngram_offsets)

        positions = np.flatnonzero(ngram_counts[self._words])
        pairs = np.sort(self._texts[positions] << 32 | self._words[positions])
        text_ids, word_ids = np.divmod(pairs[np.diff(pairs, prepend=-1) != 0], 1 << 32)
        word_ngrams = ngrams[word_order][
            ranges(ngram_offsets[word_ids], ngram_counts[word_ids])
        ]
        entries = _tallied(
            np.repeat(text_ids, ngram_counts[word_ids]),
            word_ngrams,
            np.repeat(word_ids, ngram_counts[word_ids]),
        )
        entries = SparseEntries(*(column[entries.value > 1] for column in entries))
        return entries._replace(
            value=ngram_feature_value(entries.value, self.lengths[entries.text])
        )

    def _character_grams(
        self, selector: FeatureSelector
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start offsets and hashes of the selected n-grams of each size. N-grams stop at word boundaries."""
        starts = np.flatnonzero(self._points[1:])
        hashes = self._points[starts] + np.uint64(1)
        for size in range(2, NGRAM_SIZES.stop):
            last_chars = self._points[starts + size - 1]
            hashes = (hashes * _HASH_MULTIPLIER + last_chars) * _HASH_MULTIPLIER
            if size in NGRAM_SIZES:
                selected = selector(hashes)
                yield starts[selected], hashes[selected]
            starts = starts[last_chars != 0]
            hashes = hashes[last_chars != 0]


def ngram_feature_value(n_matches: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Return the value of an n-gram that occurs in ``n_matches`` distinct words of a text with ``n_words`` words."""
    return np.log2(
        1
        + (n_matches - 1) * 2 * REFERENCE_WORD_COUNT / (n_words + REFERENCE_WORD_COUNT)
    )


def _tallied(
    text_ids: np.ndarray, features: np.ndarray, word_ids: np.ndarray
) -> SparseEntries:
    """Return one entry per distinct (text, feature) pair, with its occurrence count as the value."""
    _, first_indices, counts = np.unique(
        features ^ splitmix64(text_ids.astype(np.uint64)),
        return_index=True,
        return_counts=True,
    )
    return SparseEntries(
        text_ids[first_indices],
        features[first_indices],
        counts,
        word_ids[first_indices],
    )

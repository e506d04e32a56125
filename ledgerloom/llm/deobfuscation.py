"""Noisy-channel decoding of words obfuscated by leetspeak, spacing or character repetition.

The source model is a character n-gram model fitted on the whole corpus. The channel model is a weighted lattice of
candidate decodings for each character of a word. Viterbi decoding finds the path with the lowest combined cost. All
costs are negative natural log probabilities.
"""

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.batches import (
    TokenizedTexts,
    sizes_to_offsets,
    broadcast_with_worker_cache,
    iter_text_slices,
)

NGRAM_ORDER = 4
# Symbol 0 is a word boundary, 1 to 26 are a to z, and all other letters are hashed into the remaining symbols.
ALPHABET_SIZE = 32
_NUM_CONTEXTS = ALPHABET_SIZE ** (NGRAM_ORDER - 1)

# Maps each leetspeak glyph to the letters it can represent.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
    "(": "c",
    "€": "e",
    "£": "l",
    "*": "aeiou",
    "()": "o",
    "|)": "d",
    "|<": "k",
    "|-|": "h",
    "|_|": "u",
    "/\\": "a",
    "\\/": "v",
    "|\\|": "n",
    "|\\/|": "m",
}
_MAX_GLYPH_LENGTH = max(map(len, LEET_SUBSTITUTIONS))
# Characters inserted between the letters of a word: space, punctuation, the soft hyphen and zero-width characters.
SEPARATORS = " .-_*~·/\xad\u200b\u200c\u200d"

LEET_COST = 1.5
EDGE_SYMBOL_AS_LETTER_COST = 6.0
SYMBOL_INSIDE_WORD_COST = 7.0
DIGIT_BESIDE_WORD_COST = 6.0
DOUBLED_LETTER_COST = 6.0
STRETCHED_LETTER_COST = 1.0
KEPT_STRETCH_COST = 4.0
SPLIT_WORD_COST = 3.0
KEPT_SPACING_COST = 3.0

_LEET_SYMBOL_PATTERN = r"[0-9@$€£]"
_DOUBLED_LETTER_PATTERN = "|".join(
    2 * letter for letter in "abcdefghijklmnopqrstuvwxyzàáâäçèéêíñóôöúüß"
)
# Only words matching this pattern have more than one likely path through their lattice.
_OBFUSCATION_PATTERN = rf"\pL[^\pL\s]+\pL|{_LEET_SYMBOL_PATTERN}\pL|\pL{_LEET_SYMBOL_PATTERN}|[!|+(/\\]\S*\pL|\pL\S*[|+/\\]|{_DOUBLED_LETTER_PATTERN}"
_SPACED_LETTER_PATTERN = r"^[\"'(]?[\pL\pN@$!|+€£][.,;:!?\"')]*$"
_MIN_SPACED_LETTERS = 3
# All whitespace except space and line feed.
_OTHER_WHITESPACE_PATTERN = r"[\t\v\f\r\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_MAX_CACHED_WORDS = 1 << 18
_MAX_CACHED_CHARACTERS = 1 << 12


def _symbol(character: str) -> int:
    if not character.isalpha():
        return 0
    return (
        ord(character) - 96
        if "a" <= character <= "z"
        else 27 + ord(character) % (ALPHABET_SIZE - 27)
    )


def fit_character_model(docs: DataFrame) -> np.ndarray:
    """Fit an n-gram model on the alphabetic words in ``docs`` and return the cost of each symbol in each context.

    Tasks pre-aggregate their counts, and at most ``ALPHABET_SIZE ** NGRAM_ORDER`` rows are collected for any corpus size.
    Smoothing uses Witten-Bell interpolation, so an empty corpus yields a uniform model.
    """
    counts_df = (
        docs.select("text")
        .mapInArrow(_count_ngrams, "gram long, n long")
        .groupBy("gram")
        .agg(F.sum("n"))
    )
    ngrams, totals = (column.to_numpy() for column in counts_df.toArrow().columns)
    counts = np.bincount(ngrams, totals, ALPHABET_SIZE**NGRAM_ORDER).reshape(
        [ALPHABET_SIZE] * NGRAM_ORDER
    )
    probs = np.full(ALPHABET_SIZE, 1 / ALPHABET_SIZE)
    for num_dropped_axes in reversed(range(NGRAM_ORDER)):
        marginal_counts = counts.sum(axis=tuple(range(num_dropped_axes)))
        num_successors = np.maximum(
            (marginal_counts > 0).sum(axis=-1, keepdims=True), 1
        )
        probs = (marginal_counts + num_successors * probs) / (
            marginal_counts.sum(axis=-1, keepdims=True) + num_successors
        )
    return -np.log(probs).astype(np.float32).ravel()


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(ALPHABET_SIZE**NGRAM_ORDER)
    for texts in (
        text_slice
        for batch in batches
        for text_slice in iter_text_slices(batch["text"])
    ):
        tokens, counts = pc.value_counts(
            pc.ascii_split_whitespace(texts).values
        ).flatten()
        words = pc.utf8_lower(pc.utf8_trim(tokens, ".,;:!?\"'()"))
        is_alpha = pc.utf8_is_alpha(words)
        words = words.filter(is_alpha)
        counts = counts.filter(is_alpha).to_numpy()
        padding = " " * (NGRAM_ORDER - 1)
        padded_text = padding.join(["", *words.to_numpy(zero_copy_only=False), ""])
        code_points = np.frombuffer(padded_text.encode("utf-32-le"), "<i4")
        symbols = np.where(
            code_points < 128,
            np.maximum(code_points - 96, 0),
            27 + code_points % (ALPHABET_SIZE - 27),
        )
        num_ngrams = len(symbols) - NGRAM_ORDER + 1
        ngrams = sum(
            symbols[i : i + num_ngrams] * ALPHABET_SIZE ** (NGRAM_ORDER - 1 - i)
            for i in range(NGRAM_ORDER)
        )
        totals += np.bincount(
            ngrams,
            np.repeat(counts, pc.utf8_length(words).to_numpy() + NGRAM_ORDER - 1),
            len(totals),
        )
    # Discard n-grams ending in two boundary symbols, which come from the padding between words.
    totals[:: ALPHABET_SIZE**2] = 0
    observed_ngrams = np.flatnonzero(totals)
    yield pa.record_batch(
        {"gram": observed_ngrams, "n": totals[observed_ngrams].astype(np.int64)}
    )


def build_lattice(span: str) -> Iterator[list[tuple[int, str, float]]]:
    """Yield the outgoing arcs for each position of a lowercase span, as (end position, output, channel cost)."""
    alnum_positions = [
        pos for pos, character in enumerate(span) if character.isalnum()
    ] or [0]
    is_spaced = sum(
        character in SEPARATORS
        for character in span[alnum_positions[0] : alnum_positions[-1]]
    ) >= max(2, len(alnum_positions) / 2)
    for run in re.finditer(r"(.)\1*", span, re.DOTALL):
        character, start, end = run[1], run.start(), run.end()
        if end - start == 1 and character.isalpha():
            yield [(end, character, 0.0)]
            continue
        is_stretched = end - start > 2
        for pos in range(start, end):
            is_interior = alnum_positions[0] < pos < alnum_positions[-1]
            if character.isalpha():
                arcs = [
                    (pos + 1, character, KEPT_STRETCH_COST if pos - start == 2 else 0.0)
                ]
            elif is_interior and character in SEPARATORS:
                keep_cost, drop_cost = (
                    (KEPT_SPACING_COST, 0.0) if is_spaced else (0.0, SPLIT_WORD_COST)
                )
                arcs = [
                    (
                        pos + 1,
                        character,
                        keep_cost
                        + SYMBOL_INSIDE_WORD_COST * (character in LEET_SUBSTITUTIONS),
                    )
                ]
                arcs.append((pos + 1, "", drop_cost))
            elif is_interior and character in LEET_SUBSTITUTIONS:
                arcs = [(pos + 1, character, SYMBOL_INSIDE_WORD_COST)]
            else:
                is_adjacent_leet = re.match(_LEET_SYMBOL_PATTERN, character) and any(
                    map(str.isalpha, span[max(pos - 1, 0) : pos + 2])
                )
                arcs = [
                    (
                        pos + 1,
                        character,
                        DIGIT_BESIDE_WORD_COST if is_adjacent_leet else 0.0,
                    )
                ]
            for arc_end in (
                range(pos + 1, min(pos + _MAX_GLYPH_LENGTH, len(span)) + 1)
                if not character.isalpha()
                else ()
            ):
                is_likely_leet = (
                    is_interior
                    or arc_end > pos + 1
                    or re.match(_LEET_SYMBOL_PATTERN, character)
                )
                cost = LEET_COST if is_likely_leet else EDGE_SYMBOL_AS_LETTER_COST
                arcs += [
                    (arc_end, letter, cost)
                    for letter in LEET_SUBSTITUTIONS.get(span[pos:arc_end], "")
                ]
            if pos - start < 2 and pos + 1 < end:
                collapse_cost = (
                    STRETCHED_LETTER_COST if is_stretched else DOUBLED_LETTER_COST
                )
                letters = [
                    (output, cost)
                    for arc_end, output, cost in arcs
                    if arc_end == pos + 1 and output.isalpha()
                ]
                arcs += [
                    (end, letter, cost + collapse_cost) for letter, cost in letters
                ]
            yield arcs


class Decoder:
    """Deobfuscates texts with a character language model and caches decoded words."""

    def __init__(self, costs: np.ndarray):
        self._costs = memoryview(costs)
        self._symbol = lru_cache(_MAX_CACHED_CHARACTERS)(_symbol)
        self._remembered = lru_cache(_MAX_CACHED_WORDS)(self.decode)

    def decode(self, span: str) -> str:
        """Return the lowest-cost decoding of a word or a run of space-separated characters."""
        costs = self._costs
        # Maps position -> model context -> (best cost so far, backpointer). Backpointers link the outputs in reverse.
        paths: dict[int, dict[int, tuple]] = {0: {0: (0.0, None)}}
        for pos, arcs in enumerate(build_lattice(span)):
            states = paths.pop(pos).items()
            for end, output, channel_cost in arcs:
                next_states = paths.setdefault(end, {})
                symbol = self._symbol(output)
                for context, (cost, backpointer) in states:
                    if output and (symbol or context):
                        ngram = context * ALPHABET_SIZE + symbol
                        cost, context = cost + costs[ngram], (
                            ngram % _NUM_CONTEXTS if symbol else 0
                        )
                    if (
                        context not in next_states
                        or cost + channel_cost < next_states[context][0]
                    ):
                        next_states[context] = (
                            cost + channel_cost,
                            (output, backpointer),
                        )
        final_states = paths[len(span)]
        best_context = min(
            final_states,
            key=lambda context: final_states[context][0]
            + (context and costs[context * ALPHABET_SIZE]),
        )
        parts = []
        backpointer = final_states[best_context][1]
        while backpointer:
            output, backpointer = backpointer
            parts.append(output)
        return "".join(reversed(parts))

    def restore(self, texts: pa.Array) -> pa.Array:
        """Lowercase ``texts`` and decode their obfuscated words."""
        codes, vocabulary, offsets = self.restored_tokens(texts)
        token_lists = pa.ListArray.from_arrays(
            offsets.astype(np.int32), vocabulary.take(codes)
        )
        return pc.replace_substring(
            pc.binary_join(token_lists, pa.scalar(" ", vocabulary.type)), " \n ", "\n"
        )

    def restored_tokens(self, texts: pa.Array) -> TokenizedTexts:
        """Return the deobfuscated space-delimited tokens, including line feeds. Each distinct token is processed once."""
        normalized = pc.replace_substring(
            pc.replace_substring_regex(texts, _OTHER_WHITESPACE_PATTERN, " "),
            "\n",
            " \n ",
        )
        token_lists = pc.split_pattern(normalized, " ")
        encoded = token_lists.values.dictionary_encode()
        codes = encoded.indices.to_numpy().copy()
        vocabulary = pc.utf8_lower(encoded.dictionary)

        runs = _find_spaced_runs(vocabulary, codes, token_lists.offsets.to_numpy())
        spans = (
            " ".join(vocabulary.take(codes[start:end]).to_pylist())
            for start, end in runs
        )
        decoded_runs = [self.decode(" ".join(span.split())) for span in spans]
        keep_mask = np.ones(len(codes), bool)
        for run_index, (start, end) in enumerate(runs):
            codes[start], keep_mask[start + 1 : end] = (
                len(vocabulary) + run_index,
                False,
            )

        is_candidate = pc.match_substring_regex(vocabulary, _OBFUSCATION_PATTERN)
        decoded_words = list(
            map(
                self._remembered,
                vocabulary.filter(is_candidate).to_numpy(zero_copy_only=False),
            )
        )
        decoded_vocabulary = pc.replace_with_mask(
            vocabulary, is_candidate, pa.array(decoded_words, vocabulary.type)
        )
        decoded_vocabulary = pa.concat_arrays(
            [decoded_vocabulary, pa.array(decoded_runs, vocabulary.type)]
        )
        return TokenizedTexts(
            codes[keep_mask],
            decoded_vocabulary,
            sizes_to_offsets(keep_mask)[token_lists.offsets.to_numpy()],
        )


def _find_spaced_runs(
    vocabulary: pa.Array, codes: np.ndarray, offsets: np.ndarray
) -> list[tuple[int, int]]:
    """Return the ranges of consecutive single-character tokens that are long enough to be a spaced-out word.

    A run never crosses a text boundary, but any amount of whitespace, including line breaks, may separate its tokens.
    """
    is_blank = pc.is_in(vocabulary, pa.array(["", "\n"], vocabulary.type)).to_numpy(
        zero_copy_only=False
    )
    nonblank_indices = np.flatnonzero(~is_blank[codes])
    is_single_char = pc.match_substring_regex(
        vocabulary, _SPACED_LETTER_PATTERN
    ).to_numpy(zero_copy_only=False)[codes[nonblank_indices]]
    continues_run = np.zeros(len(nonblank_indices) + 1, np.int8)
    continues_run[1:-1] = is_single_char[1:] & is_single_char[:-1]
    continues_run[np.searchsorted(nonblank_indices, offsets)] = 0
    starts, ends = np.flatnonzero(np.diff(continues_run)).reshape(-1, 2).T
    is_long_enough = ends + 1 - starts >= _MIN_SPACED_LETTERS
    return list(
        zip(
            nonblank_indices[starts[is_long_enough]].tolist(),
            (nonblank_indices[ends[is_long_enough]] + 1).tolist(),
        )
    )


def deobfuscate_text(spark: SparkSession, text: Column, costs: np.ndarray) -> Column:
    """Lowercase ``text`` and decode its obfuscated words. Null becomes an empty string."""
    get_decoder = broadcast_with_worker_cache(spark, lambda: Decoder(costs))

    @F.arrow_udf("string")
    def restore(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                get_decoder().restore(text_slice)
                for text_slice in iter_text_slices(texts)
            ]
        )

    return restore(text)

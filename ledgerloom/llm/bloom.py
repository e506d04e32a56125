"""Bloom filter, using only built-in functions, that prunes wide rows with no possible match before a join.

This is a blocked Bloom filter: a table of 64-bit words in which all bits of a key fall in the same word. It can
therefore be built with one aggregation and probed with one broadcast join.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.columns import unique_column_name

# Caps the filter at 16 MB, including the word indexes.
MAX_WORDS = 1 << 20
# These settings give a false positive rate of about 1 in 30.
_KEYS_PER_WORD = 8
_BITS_PER_KEY = 4


class BloomSplit(NamedTuple):
    """Result of probing a Bloom filter. Every input row is in exactly one of the two DataFrames."""

    possible: DataFrame
    absent: DataFrame


def split_by_bloom_filter(
    df: DataFrame,
    key_cols: Sequence[Column | str],
    keys_df: DataFrame,
    max_words: int = MAX_WORDS,
) -> BloomSplit:
    """Split ``df``, without shuffling it, into rows whose key may be in ``keys_df`` and rows whose key is not.

    ``keys_df`` is scanned twice, and its columns must match ``key_cols`` in type and order. Matching is null-safe.
    ``keys_df`` is counted first; if the filter would exceed ``max_words``, it is skipped and all rows are returned as
    possible matches.
    """
    num_words = 1 + keys_df.count() // _KEYS_PER_WORD
    if num_words > max_words:
        return BloomSplit(df, df.limit(0))
    word_col = unique_column_name(df, "word")
    bits_col = unique_column_name(df, "bits")
    word_index, mask = _word_index_and_mask(keys_df.columns, num_words)
    bloom_df = keys_df.groupBy(word_index.alias(word_col)).agg(
        F.bit_or(mask).alias(bits_col)
    )

    word_index, mask = _word_index_and_mask(key_cols, num_words)
    probed_df = df.join(F.broadcast(bloom_df), word_index == F.col(word_col), "left")
    might_match = F.coalesce(F.col(bits_col), F.lit(0)).bitwiseAND(mask) == mask
    return BloomSplit(
        *(
            probed_df.filter(cond).drop(word_col, bits_col)
            for cond in (might_match, ~might_match)
        )
    )


def _word_index_and_mask(
    key_cols: Sequence[Column | str], num_words: int
) -> tuple[Column, Column]:
    """Return a key's word index and bit mask. Six hash bits select each mask bit, and the rest select the word."""
    key_hash = F.xxhash64(*key_cols)
    shifts = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    mask = reduce(
        Column.bitwiseOR,
        (
            F.call_function("shiftleft", F.lit(1).cast("long"), shift)
            for shift in shifts
        ),
    )
    return F.pmod(F.shiftright(key_hash, 6 * _BITS_PER_KEY), F.lit(num_words)), mask

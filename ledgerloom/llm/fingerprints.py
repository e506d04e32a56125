"""Document fingerprinting with context-triggered piecewise hashing (Kornblum, 2006).

A rolling hash is computed over the UTF-8 bytes of a text, and a chunk ends wherever it falls in the lowest
``1 / block_size`` of its range. Boundaries depend only on nearby bytes, so an edit changes only the chunks it touches.
Each chunk hashes to one character. The format is ``block_size:signature:signature at twice the block size``, and
two fingerprints are compared by the edit distance between signatures with the same block size.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.batches import splitmix64

WINDOW_BYTES = 7
MIN_BLOCK_SIZE = 3
TARGET_CHUNKS = 64
# The standard Base64 alphabet.
_BASE64_ALPHABET = np.frombuffer(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8
)


def piecewise_hash(data: bytes) -> str:
    """Return the fingerprint of ``data``. The block size adapts so signatures cover every byte without truncation."""
    # Each 8-byte view ends at one byte of the data; shifting out its oldest bytes leaves the rolling window.
    views = np.ndarray(len(data), "<u8", bytes(7) + data, strides=(1,))
    rolling_hashes = splitmix64(~(views >> np.uint64(8 * (8 - WINDOW_BYTES))))

    def get_boundary_mask(block_size: int) -> np.ndarray:
        return rolling_hashes[:-1] < np.uint64((1 << 64) // block_size)

    def count_chunks(block_size: int) -> int:
        return np.count_nonzero(get_boundary_mask(block_size)) + 1

    def compute_signature(block_size: int) -> str:
        chunk_sums = (
            np.add.reduceat(
                rolling_hashes,
                np.append(0, np.flatnonzero(get_boundary_mask(block_size)) + 1),
            )
            if data
            else rolling_hashes
        )
        return (
            _BASE64_ALPHABET[splitmix64(chunk_sums) >> np.uint64(58)].tobytes().decode()
        )

    block_size = MIN_BLOCK_SIZE
    while (
        block_size * TARGET_CHUNKS < len(data)
        or count_chunks(block_size) > 4 * TARGET_CHUNKS
    ):
        block_size *= 2
    while (
        block_size > MIN_BLOCK_SIZE
        and count_chunks(block_size) < TARGET_CHUNKS // 2
        and count_chunks(block_size // 2) <= 4 * TARGET_CHUNKS
    ):
        block_size //= 2
    return f"{block_size}:{compute_signature(block_size)}:{compute_signature(2 * block_size)}"


def fingerprint(text: Column) -> Column:
    """Compute the fingerprint of the full text. Equal texts have equal fingerprints; null and empty return ``3::``."""

    @F.arrow_udf("string")
    def piecewise_hashes(texts: pa.Array) -> pa.Array:
        encoded = texts.fill_null("").cast(pa.large_binary())
        return pa.array([piecewise_hash(data.as_py()) for data in encoded], pa.string())

    return piecewise_hashes(text)


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return one minus the normalized edit distance of the best-matching signatures with the same block size.

    Equal fingerprints score 1. The score is 0 if either is null or the block sizes differ by more than a factor of two.
    """
    left_block_size, right_block_size = (
        F.substring_index(side, ":", 1).try_cast("long") for side in (left, right)
    )
    (left_fine, left_coarse), (right_fine, right_coarse) = (
        [F.split_part(side, F.lit(":"), F.lit(part)) for part in (2, 3)]
        for side in (left, right)
    )

    def edit_similarity(a: Column, b: Column) -> Column:
        return 1 - F.levenshtein(a, b) / F.greatest(F.length(a), F.length(b), F.lit(1))

    return (
        F.when(left == right, 1.0)
        .when(
            left_block_size == right_block_size,
            F.greatest(
                edit_similarity(left_fine, right_fine),
                edit_similarity(left_coarse, right_coarse),
            ),
        )
        .when(
            left_block_size == 2 * right_block_size,
            edit_similarity(left_fine, right_coarse),
        )
        .when(
            2 * left_block_size == right_block_size,
            edit_similarity(left_coarse, right_fine),
        )
        .otherwise(0.0)
    )


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Add or replace the ``fingerprint`` column in ``docs`` without a shuffle.

    Duplicate rows are preserved, and empty input returns no rows.
    """
    return docs.withColumn("fingerprint", fingerprint(F.col("text")))


def compare_revisions(docs: DataFrame, revised_col: str) -> DataFrame:
    """Score the similarity between each fingerprinted document and its revised text in ``revised_col``.

    Adds or replaces the ``revised_fingerprint`` and ``likeness`` columns. The original text is not required.
    """
    fingerprinted_df = docs.withColumn(
        "revised_fingerprint", fingerprint(F.col(revised_col))
    )
    return fingerprinted_df.withColumn(
        "likeness",
        fingerprint_similarity(F.col("fingerprint"), F.col("revised_fingerprint")),
    )

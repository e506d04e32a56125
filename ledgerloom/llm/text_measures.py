"""Document-level text metrics, computed with built-in Spark functions only.

Each step adds columns to rows that have a non-null ``text``. An array that is used more than once gets its own
column, because Spark would otherwise recompute it for every use.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.columns import WORD_PATTERN, coalesce_to_empty
from ledgerloom.workspace import materialize_to_parquet

# Each character is counted in the first class it matches. ASCII whitespace precedes these classes, and a final
# catch-all class follows them.
CHARACTER_CLASSES = {
    "small_letters": r"a-z\p{Ll}\p{Lo}\p{Lm}\p{M}",
    "punctuation": r""".,;:!?'"()\-–—‘’“”«»¿¡…。、，\p{Z}""",
    "capitals": r"\p{Lu}\p{Lt}",
    "digits": r"\p{N}",
}
N_CLASSES = len(CHARACTER_CLASSES) + 2
SMALL_LETTERS = 1
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8
# Maximum length of the short words that indicate a language rather than a topic.
SHORT_WORD_CHARS = 5
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Windows are prefiltered by a hash of words 0, 2, 5 and 7: hash word pairs at offset 2, then pairs of those at offset 5.
_HASHED_OFFSETS = (2, 5)
# Number of low bits in a packed window hash that hold the window's start position.
_START_BITS = 31


def measure_documents(docs: DataFrame) -> DataFrame:
    """Scan each text once and materialize the metrics that quality rules need. Null text is treated as empty.

    The result has ``doc_id``, ``lang``, a ``digest``, ``n_chars``, ``classes``, the ``MEASURES``, ``short_words``, and
    ``n_reused``, the number of short words that duplicate an earlier one.
    """
    texts = with_measures(
        docs.select(
            "doc_id",
            F.col("lang").cast("string"),
            coalesce_to_empty("text").alias("text"),
        )
    )
    measures_df = texts.withColumn(
        "short_words",
        F.filter("words", lambda word: F.length(word) <= SHORT_WORD_CHARS),
    )
    output_exprs = (
        "doc_id",
        "lang",
        "unhex(md5(text)) AS digest",
        "n_chars",
        "classes",
        *MEASURES,
        "short_words",
    )
    n_reused_sql = "size(short_words) - size(array_distinct(short_words)) AS n_reused"
    return materialize_to_parquet(
        measures_df.selectExpr(*output_exprs, n_reused_sql), "measures"
    )


def with_class_counts(texts: DataFrame) -> DataFrame:
    """Add ``words``, ``n_chars``, ``classes`` (``N_CLASSES`` counts) and ``rest`` (the characters in no named class).

    Classes are stripped one at a time, so only the first pattern, whitespace and a-z, scans the full text.
    """
    # Splitting on a single character needs no regular expression.
    parts = F.split(F.regexp_replace("text", r"[\x09-\x0D]", " "), " ")
    texts = texts.withColumns(
        {"parts": parts, "n_chars": F.length("text").cast("long")}
    )
    texts = texts.withColumns(
        {
            "words": F.array_remove("parts", ""),
            "after_blanks": F.col("n_chars") + 1 - F.size("parts"),
            "rest": F.regexp_replace(
                "text", f"[{string.ascii_lowercase}{string.whitespace}]+", ""
            ),
        }
    )
    for name, char_class in CHARACTER_CLASSES.items():
        texts = texts.withColumn(
            "rest", F.regexp_replace("rest", f"[{char_class}]+", "")
        )
        texts = texts.withColumn(f"after_{name}", F.length("rest"))
    remaining = [
        F.col("n_chars"),
        *(F.col(f"after_{name}") for name in ("blanks", *CHARACTER_CLASSES)),
    ]
    return texts.withColumn(
        "classes",
        F.array(
            *(before - after for before, after in zip(remaining, remaining[1:])),
            remaining[-1],
        ),
    )


def with_measures(texts: DataFrame) -> DataFrame:
    """Add the character class counts, ``words`` and the following metrics.

    - ``n_words``: the number of words.
    - ``word_chars``: the number of code points in words.
    - ``n_symbols``: the number of code points that are among ``SYMBOLS``.
    - ``n_dup_lines``: the number of lines that contain a word and duplicate an earlier line.
    - ``n_repeat_words``: the number of words covered by a ``REPEAT_WINDOW``-word window that occurs more than once.
    """
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    texts = with_class_counts(texts).withColumn("lines", lines)
    measures = {
        "n_words": F.size("words"),
        "word_chars": F.col("after_blanks"),
        "n_symbols": F.length("rest") - F.length(F.translate("rest", SYMBOLS, "")),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
    }
    return _with_repeated_word_count(
        texts.withColumns(
            {name: value.cast("long") for name, value in measures.items()}
        )
    )


def _with_window_hash_collisions(texts: DataFrame) -> DataFrame:
    """Add ``colliding``: the packed hash and start position of each window of ``words`` that shares its hash.

    Spark interprets every operation inside a higher-order function, so per-word work is kept to a minimum.
    Most texts have no hash collisions, so they skip the sort and get null.
    """
    texts = texts.withColumn("hashes", F.expr("transform(words, word -> crc32(word))"))
    for offset in _HASHED_OFFSETS:
        pair_hashes_sql = f"zip_with(hashes, slice(hashes, {offset + 1}, size(hashes)), (one, other) -> xxhash64(one, other))"
        texts = texts.withColumn("hashes", F.expr(pair_hashes_sql))
    texts = texts.withColumn(
        "hashes",
        F.expr(f"slice(hashes, 1, greatest(size(hashes) - {REPEAT_WINDOW - 1}, 0))"),
    )

    packed_hashes_sql = (
        f"sort_array(transform(hashes, (own, start) -> (own << {_START_BITS}) | start))"
    )
    has_collision_sql = " OR ".join(
        f"(own ^ get(placed, at {step})) >> {_START_BITS} = 0"
        for step in ("- 1", "+ 1")
    )
    texts = texts.withColumn(
        "placed",
        F.expr(
            f"IF(size(array_distinct(hashes)) < size(hashes), {packed_hashes_sql}, NULL)"
        ),
    )
    return texts.withColumn(
        "colliding", F.expr(f"filter(placed, (own, at) -> {has_collision_sql})")
    )


def _with_repeated_word_count(texts: DataFrame) -> DataFrame:
    """Compare colliding windows by their text and count the words covered by exact duplicates.

    The windows are already ordered by hash, so the sort that makes duplicates adjacent is cheap.
    """

    def build_window_struct(window: Column, start: Column) -> Column:
        words = F.concat_ws(
            " ", *(F.get("words", start + offset) for offset in range(REPEAT_WINDOW))
        )
        return F.struct(
            F.shiftright(window, _START_BITS).alias("hash"),
            words.alias("words"),
            start.alias("start"),
        )

    def has_duplicate(window: Column, idx: Column) -> Column:
        return window["words"].isin(
            F.get("windows", idx - 1)["words"], F.get("windows", idx + 1)["words"]
        )

    def count_newly_covered(start: Column, idx: Column) -> Column:
        return F.least(start - F.get("repeated", idx - 1), F.lit(REPEAT_WINDOW))

    starts = F.transform(
        "colliding",
        lambda window: window.bitwiseAND((1 << _START_BITS) - 1).cast("int"),
    )
    n_covered = F.aggregate(
        F.transform("repeated", count_newly_covered),
        F.lit(0),
        lambda acc, count: acc + count,
    )
    return (
        _with_window_hash_collisions(texts)
        .withColumn(
            "windows",
            F.sort_array(F.zip_with("colliding", starts, build_window_struct)),
        )
        .withColumn(
            "repeated", F.sort_array(F.filter("windows", has_duplicate)["start"])
        )
        .withColumn("n_repeat_words", F.coalesce(n_covered, F.lit(0)).cast("long"))
    )

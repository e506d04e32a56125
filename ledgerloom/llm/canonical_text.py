"""Licence text normalization based on the SPDX matching guidelines, using only built-in Spark functions.

Normalization ignores case, punctuation, whitespace, comment markers, list numbering, copyright notices, copyright
holder names and spelling variants. All other words are significant. Every replacement preserves the line count.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.columns import coalesce_to_empty

# Maps spellings that are equivalent in a licence to their canonical form.
EQUIVALENT_WORDS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authorisation": "authorization",
    "authorised": "authorized",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfil": "fulfill",
    "https": "http",
    "judgement": "judgment",
    "labelling": "labeling",
    "labour": "labor",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "licencing": "licensing",
    "offence": "offense",
    "organisation": "organization",
    "owner": "holder",
    "owners": "holders",
    "practise": "practice",
    "programme": "program",
    "recognise": "recognize",
    "sublicence": "sublicense",
    "utilisation": "utilization",
    "whilst": "while",
    "wilful": "willful",
}
# Words that typically start licence text. A copyright notice ends before one of these, or at the end of its line or
# sentence.
WORDS_AFTER_NOTICE = "all rights|distributed|everyone|licen[cs]ed?|permission|redistribution|released|spdx|this"
# Abbreviations in copyright holder names whose trailing period does not end a sentence.
ABBREVIATIONS = "al|co|corp|dr|inc|jr|llc|ltd|prof|sr"
# Pairs of phrases that enclose the copyright holder's name in a licence.
HOLDER_DELIMITERS = (
    ("neither the name of", "nor the names"),
    ("software is provided by", "as is"),
    ("no event shall", "be liable"),
)

_COPYRIGHT_NOTICE_PATTERN = (
    r"(?m)(?:copyright\h*+(?:\(c\)|©|:?\h*+\d{4}|[<\[{])|©|\(c\)\h*+\d{4}).*?"
    rf"(?=$|\b(?:{WORDS_AFTER_NOTICE})\b|(?<=\p{{L}}{{2}}\.)(?<!\b(?:{ABBREVIATIONS})\.)\h)"
)
_RIGHTS_RESERVED_LINE_PATTERN = (
    r"(?m)^[^\p{L}\p{N}\n]*+all\h++rights\h++reserved[^\p{L}\p{N}\n]*+$"
)
_LIST_MARKER_PATTERN = r"(?:\d{1,2}|[a-uw-z]|[ivx]{2,4})[.)](?!\S)"
_LIST_NUMBER_PATTERN = rf"(?<![^\s(])(?={_LIST_MARKER_PATTERN})(?<!(?:version|apache|gpl|licen[cs]e)[^\p{{L}}\p{{N}}.]{{1,20}}){_LIST_MARKER_PATTERN}"
# Matches a holder name spanning up to two newlines, which are captured so that the replacement can restore them.
_HOLDER_PATTERN = r"[^\n]{0,120}?" + r"(?:(\n)[^\n]{0,120}?)??" * 2


def with_canonical_lines(df: DataFrame) -> DataFrame:
    """Add the non-empty canonical ``lines`` of ``text`` and their zero-based ``line_numbers``.

    "All rights reserved" is stripped because it is not licence text. ``reserves_rights`` is true if any line consists
    of that phrase once copyright notices are removed.
    """
    df = df.withColumn(
        "plain",
        F.regexp_replace(
            F.lower(coalesce_to_empty("text")), _COPYRIGHT_NOTICE_PATTERN, ""
        ),
    )
    cleaned = F.regexp_replace("plain", r"all(\W++)rights(\W++)reserved", "$1$2")
    for prefix, suffix in (
        (phrase.replace(" ", r"\W++") for phrase in pair) for pair in HOLDER_DELIMITERS
    ):
        cleaned = F.regexp_replace(
            cleaned, rf"({prefix})\b{_HOLDER_PATTERN}(?=\b{suffix}\b)", "$1 $2$3"
        )
    cleaned = F.replace(
        F.regexp_replace(cleaned, _LIST_NUMBER_PATTERN, ""), F.lit("&"), F.lit(" and ")
    )

    def to_numbered_line(line: Column, line_number: Column) -> Column:
        return F.struct(
            line_number.alias("number"), _strip_non_alphanumeric(line).alias("line")
        )

    non_empty_lines = F.filter(
        F.transform(F.split(cleaned, "\n"), to_numbered_line), lambda x: x["line"] != ""
    )
    reserves_rights = F.col("plain").contains("reserved") & F.col("plain").rlike(
        _RIGHTS_RESERVED_LINE_PATTERN
    )
    return df.withColumn("filled", non_empty_lines).withColumns(
        {
            "lines": F.col("filled.line"),
            "line_numbers": F.col("filled.number"),
            "reserves_rights": reserves_rights,
        }
    )


def _strip_non_alphanumeric(line: Column) -> Column:
    """Normalize spelling variants and remove all non-alphanumeric characters, including spaces.

    This makes "non-commercial" equal to "noncommercial", and makes matching independent of line wrapping.
    """
    spelling_map = F.create_map(
        *(F.lit(word) for pair in EQUIVALENT_WORDS.items() for word in pair)
    )
    words = F.split(line, r"[^a-z\p{L}\p{N}]+")
    normalized = F.transform(
        words,
        lambda word: F.when(word.isin(*EQUIVALENT_WORDS), spelling_map[word]).otherwise(
            word
        ),
    )
    return F.array_join(normalized, "")

"""Tests for quality metrics and verdicts against plain Python, using prose and synthetic low-quality text."""

import math
import random
import statistics
from collections import Counter
from itertools import zip_longest

import pyarrow.parquet as pq
import pytest
import regex

from ledgerloom.llm import queries
from ledgerloom.llm.language_references import fit_language_references
from ledgerloom.llm.quality import apply_quality_rules
from ledgerloom.llm.text_measures import CHARACTER_CLASSES
from tests.llm.corpus import (
    COMMON_WORDS,
    create_documents_df,
    generate_word,
    generate_text,
    split_words,
)
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    to_records,
    to_sorted_tuples,
)


@pytest.fixture(scope="module")
def two_languages():
    rng = random.Random(13)
    rows = [
        (n, generate_text(rng, 300, lang), lang)
        for n, lang in enumerate(["en", "de"] * 20)
    ]
    return rows + [(99, "слово " * 30, "ru"), (100, None, None)]


@pytest.fixture(scope="module")
def references(spark, two_languages):
    return fit_language_references(
        create_documents_df(spark, two_languages), common_words=10
    )


def expected_quality_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    return {
        "doc_id": doc_id,
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map((text or "").count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 20
        or 100 * len(repeated_positions) > 30 * len(words),
    }


def char_class_ratios(text):
    patterns = [
        r"[ \t-\r]",
        *(f"[{char_class}]" for char_class in CHARACTER_CLASSES.values()),
        "(?s).",
    ]
    counts = Counter()
    for character, count in Counter(text).items():
        counts[
            next(pattern for pattern in patterns if regex.match(pattern, character))
        ] += count
    return [counts[pattern] / len(text) for pattern in patterns]


def jensen_shannon_distance(p, q):
    pairs = list(zip_longest(p, q, fillvalue=0))
    divergence = sum(
        prob * math.log2(2 * prob / sum(pair)) / 2
        for pair in pairs
        for prob in pair
        if prob
    )
    return math.sqrt(max(divergence, 0))


def verdict(doc_id, text, lang, references_by_lang):
    metrics = expected_quality_metrics(doc_id, text)
    word_counts = Counter(split_words(text))
    n_chars = len(text or "")
    n_words = metrics["n_words"]

    def compute_distances(reference):
        word_freqs = [word_counts[word] / n_words for word in reference["words"] or []]
        word_distance = jensen_shannon_distance(
            *(
                [max(1 - sum(freqs), 0), *freqs]
                for freqs in (word_freqs, reference["word_shares"])
            )
        )
        return (
            jensen_shannon_distance(
                char_class_ratios(text or " "), reference["character_shares"]
            ),
            word_distance,
            reference["lang"],
        )

    def is_within_thresholds(char_distance, word_distance, reference_lang):
        word_check_passed = (
            n_words < 50
            or word_distance is None
            or word_distance <= 0.25 + 1.5 / math.sqrt(n_words)
        )
        char_threshold = 0.15 if reference_lang or lang in references_by_lang else 0.25
        return word_check_passed and (
            n_chars < 100 or char_distance <= char_threshold + 1.5 / math.sqrt(n_chars)
        )

    candidates = [
        compute_distances(ref)
        for ref in references_by_lang.values()
        if ref["is_admitted"] and word_counts.keys() & ref["words"]
    ]
    nearest = min(
        candidates,
        key=lambda candidate: (candidate[0] + candidate[1], candidate[2]),
        default=None,
    )
    if not nearest or (
        lang not in references_by_lang and not is_within_thresholds(*nearest)
    ):
        char_distance, word_distance, _ = compute_distances(references_by_lang[None])
        nearest = (
            char_distance,
            word_distance if lang in references_by_lang else None,
            None,
        )
    return metrics | {
        "kept": not metrics["base_failed"] and is_within_thresholds(*nearest),
        "character_distance": nearest[0] if n_chars >= 100 else None,
        "word_distance": nearest[1] if n_words >= 50 else None,
        "nearest_lang": nearest[2],
    }


def generate_low_quality_texts(rng):
    random_words = [generate_word(rng) for _ in range(900)]
    noisy_texts = [
        generate_text(rng, 200).upper(),
        generate_text(rng, 200).replace(" ", "### "),
        " | ".join(random_words),
    ]
    return [
        *noisy_texts,
        " ".join(random_words),
        " ".join(map(str, range(200))),
        "too short",
    ]


def test_base_metrics_match_python_implementation(spark, references):
    rng = random.Random(14)
    rows = [
        (
            n,
            "".join(
                rng.choices(["a ", "a ", "a ", "b\n", "\n", "😀<\t", "\xa0 "], k=n * 3)
            ),
        )
        for n in range(60)
    ]
    rows += [
        (60, None),
        (None, "x " * 8),
        (61, "x " * 9),
        (61, "x " * 9),
        (62, generate_text(rng, 40_000) * 2),
    ]
    # Hash collision: the two 8-grams end in different words with the same CRC-32.
    rows.append((63, "a b c d e f g plumless a b c d e f g buckeroo"))
    expected = [expected_quality_metrics(*row) for row in rows]
    assert_same_rows(
        apply_quality_rules(create_documents_df(spark, rows), references).select(
            *expected[0]
        ),
        expected,
    )


def test_language_references_match_python_implementation(references, two_languages):
    references_by_lang = {row["lang"]: row for row in to_records(references)}
    assert references_by_lang.keys() == {"en", "de", None} and set(
        COMMON_WORDS["en"][:5]
    ) <= set(references_by_lang["en"]["words"])
    for lang, reference in references_by_lang.items():
        texts = [
            text for _, text, label in two_languages if text and lang in (label, None)
        ]
        per_mille_ratios = [
            [math.floor(1000 * ratio + 0.5) for ratio in char_class_ratios(text)]
            for text in texts
        ]
        medians = list(map(statistics.median, zip(*per_mille_ratios)))
        assert reference["character_shares"] == pytest.approx(
            [median / sum(medians) for median in medians]
        )
        counts = Counter(split_words(" ".join(texts)))
        short_words = (word for word in counts if word.isalpha() and len(word) <= 5)
        common_words = sorted(short_words, key=lambda word: (-counts[word], word))[:10]
        word_freqs = [counts[word] / counts.total() for word in common_words]
        assert lang is None or (reference["words"], reference["word_shares"]) == (
            common_words,
            pytest.approx(word_freqs),
        )


def test_keeps_prose_and_rejects_low_quality_text(spark, references):
    rng = random.Random(15)
    clean_docs = [(generate_text(rng, n), "en") for n in (20, 60, 5000)]
    clean_docs += [
        (generate_text(rng, 900, "de"), lang) for lang in ("de", "en", None)
    ] * 2
    clean_docs.append(
        (" ".join(f"слово{generate_word(rng)}" for _ in range(900)), "ru")
    )
    labelled_docs = [
        *clean_docs,
        *((text, "en") for text in generate_low_quality_texts(rng)),
        *((text, "xx") for text in generate_low_quality_texts(rng)[:3]),
    ]
    rows = [(n, *row) for n, row in enumerate(labelled_docs)]
    references_by_lang = {row["lang"]: row for row in to_records(references)}
    verdicts_df = apply_quality_rules(create_documents_df(spark, rows), references)
    assert to_sorted_tuples(verdicts_df.filter("kept"), "doc_id") == [
        (n,) for n in range(len(clean_docs))
    ]
    assert_same_rows(
        verdicts_df, [verdict(*row, references_by_lang) for row in rows], tolerance=1e-7
    )
    assert not regex.search("Python|Arrow|NestedLoop", get_physical_plan(verdicts_df))


def test_rejects_low_quality_text_when_reference_corpus_is_contaminated(
    spark, two_languages
):
    rng = random.Random(28)

    def generate_noisy_texts():
        return [
            *generate_low_quality_texts(rng)[:3],
            " ".join(generate_word(rng) + generate_word(rng) + "x" for _ in range(900)),
        ]

    noisy_docs = [
        (text, lang)
        for lang in (None, "xx", "en")
        for _ in range(12)
        for text in generate_noisy_texts()
    ]
    noisy_docs += [(text, f"only-{i}") for i, text in enumerate(generate_noisy_texts())]
    docs_df = create_documents_df(
        spark, two_languages + [(1000 + n, *row) for n, row in enumerate(noisy_docs)]
    )
    verdicts_df = apply_quality_rules(docs_df, fit_language_references(docs_df))
    assert to_sorted_tuples(verdicts_df.filter("kept"), "doc_id") == [
        (n,) for n in range(40)
    ]


def test_compares_all_references_regardless_of_label_and_breaks_ties_by_name(spark):
    rng = random.Random(27)
    letters = "abcdefghijklmnopqrstuvwxyz"

    def generate_caesar_shifted_text(shift):
        return generate_text(rng, 900).translate(
            str.maketrans(letters, letters[shift:] + letters[:shift])
        )

    rows = [
        (0, generate_caesar_shifted_text(shift), f"lang{shift:02}")
        for shift in range(12)
        for _ in range(14 - shift)
    ]
    rows += [(0, text, "twin") for _, text, lang in rows if lang == "lang11"]
    rows.append((0, " ".join(generate_word(rng) * 9 for _ in range(900)), "unspaced"))
    text = generate_caesar_shifted_text(11)
    test_rows = [
        (1, text, None),
        (2, text, "lang00"),
        (3, text, "twin"),
        (4, text.upper(), "lang11"),
        (5, *rows[-1][1:]),
    ]
    references_df = fit_language_references(
        create_documents_df(spark, rows), trusted=["unspaced"]
    )
    actual = to_sorted_tuples(
        apply_quality_rules(create_documents_df(spark, test_rows), references_df),
        "doc_id",
        "nearest_lang",
        "kept",
    )
    assert actual == [
        *((n, "lang11", True) for n in (1, 2, 3)),
        (4, None, False),
        (5, "unspaced", True),
    ]


def test_falls_back_to_base_rules_without_references(spark):
    empty_references_df = fit_language_references(create_documents_df(spark, []))
    assert (
        empty_references_df.count()
        == apply_quality_rules(
            create_documents_df(spark, []), empty_references_df
        ).count()
        == 0
    )
    uppercase_df = create_documents_df(
        spark, [(1, generate_text(random.Random(17), 200).upper())]
    )
    assert to_sorted_tuples(
        apply_quality_rules(uppercase_df, empty_references_df), "kept"
    ) == [(True,)]


def test_quality_verdicts_include_metrics_for_every_document(spark, corpus):
    expected = [
        expected_quality_metrics(row["doc_id"], row["text"])
        for row in to_records(pq.read_table(f"{corpus}/documents.parquet"))
    ]
    assert_same_rows(
        queries.quality_verdicts(spark, corpus).select(*expected[0]), expected
    )

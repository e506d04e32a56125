"""Tests for word deobfuscation and accuracy on held-out documents. All texts and insults are synthetic."""

import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex

from ledgerloom.llm import queries
from ledgerloom.llm.batches import split_words
from ledgerloom.llm.deobfuscation import (
    NGRAM_ORDER,
    ALPHABET_SIZE,
    Decoder,
    build_lattice,
)
from ledgerloom.llm.ngrams import NGRAM_SIZES, NGrams, ngram_feature_value
from ledgerloom.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from tests.llm.corpus import create_documents_df, generate_text, table
from tests.support import get_data_dir, to_records, to_sorted_tuples

INSULTS = ["idiot", "stupid", "loser", "fool"]
LABELS_SCHEMA = "doc_id long, toxic int"
OBFUSCATION_CASES = {
    "1d10t": "idiot",
    "ID!OT,": "idiot,",
    "$tup1d": "stupid",
    "l0s3r!": "loser!",
    "i d i o t": "idiot",
    "i  d  i  o  t": "idiot",
    "l\to\u00a0s \r\ne   r": "loser",
    "s.t.u.p.i.d": "stupid",
    "l-o-s-e-r": "loser",
    "stuuuupiiid": "stupid",
    "foooool": "fool",
    "f00l": "fool",
    "id*ot": "idiot",
    "1 d 1 0 t": "idiot",
    "idi\u200bot": "idiot",
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(10)

    def generate_training_text(is_toxic):
        return " ".join(
            f"{generate_text(rng, 20)} {rng.choice(INSULTS) * is_toxic}"
            for _ in range(3)
        )

    rows = [(n, generate_training_text(n % 6 == 0)) for n in range(400)]
    rows += [
        (n, " ".join(f"{generate_text(rng, 5)} bonjour" for _ in range(200)))
        for n in (401, 402)
    ]
    labels = [(n, int(n % 6 == 0)) for n in range(400)] + [
        (401, 1),
        (402, 1),
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    return fit_toxicity_model(
        create_documents_df(spark, [*rows, rows[0], (400, None)]),
        table(spark, labels, LABELS_SCHEMA),
    )


@pytest.mark.parametrize(("disguised", "plain"), OBFUSCATION_CASES.items())
def test_restores_obfuscated_words(model, disguised, plain):
    restored = Decoder(model.character_costs).restore(
        pa.array([f"The {disguised} of\nneri"])
    )
    assert restored.to_pylist() == [f"the {plain} of\nneri"]


def test_deobfuscation_preserves_plain_text_and_numbers(model):
    texts = [
        generate_text(random.Random(11), 500),
        "in 2014,  at 10.5% (of 300)!\n\nthe end!",
        "",
        "x",
        "y",
        "z",
    ]
    assert Decoder(model.character_costs).restore(pa.array(texts)).to_pylist() == [
        text.lower() for text in texts
    ]


def test_flags_obfuscated_and_trailing_insults_but_not_benign_edge_cases(spark, model):
    long_text = generate_text(random.Random(12), 80_000)
    toxic_texts = [
        *(f"that {obfuscated} is" for obfuscated in OBFUSCATION_CASES),
        f"{long_text} idiot",
    ]
    clean_rows = [
        (-1, None),
        (-2, ""),
        (None, "no id"),
        (-3, long_text),
        (-4, "twice"),
        (-4, "twice"),
        (-5, "a" * 20_000),
    ]
    docs_df = create_documents_df(spark, [*enumerate(toxic_texts), *clean_rows])
    scores = to_records(score_toxicity(docs_df, model))
    assert len(scores) == len(toxic_texts) + len(clean_rows) and all(
        0 <= row["score"] <= 1 for row in scores
    )
    assert sorted(row["doc_id"] for row in scores if row["predicted"]) == list(
        range(len(toxic_texts))
    )
    assert to_sorted_tuples(drop_toxic(docs_df, model)) == to_sorted_tuples(
        create_documents_df(spark, clean_rows)
    )


def test_viterbi_finds_minimum_cost_lattice_path(model):
    rng = random.Random(29)
    decoder = Decoder(model.character_costs)
    costs = model.character_costs.reshape([ALPHABET_SIZE] * NGRAM_ORDER).astype(float)

    def enumerate_paths(arcs, position):
        if position == len(arcs):
            return [("", 0.0)]
        return [
            (output + suffix, cost + suffix_cost)
            for end, output, cost in arcs[position]
            for suffix, suffix_cost in enumerate_paths(arcs, end)
        ]

    def language_model_cost(word):
        symbols = [0] * (NGRAM_ORDER - 1) + [ord(letter) - 96 for letter in word] + [0]
        return sum(
            costs[*symbols[start : start + NGRAM_ORDER]]
            for start in range(len(word) + 1)
        )

    for span in (
        "".join(rng.choices("idotoo10$!|() .*", k=rng.randint(1, 7)))
        for _ in range(400)
    ):
        candidates = enumerate_paths(list(build_lattice(span)), 0)
        total_costs = [
            (
                channel_cost
                + sum(map(language_model_cost, regex.findall("[a-z]+", text))),
                text,
            )
            for text, channel_cost in candidates
        ]
        assert min(
            total for total, text in total_costs if text == decoder.decode(span)
        ) == pytest.approx(min(total_costs)[0])


def test_hashed_ngrams_match_explicit_enumeration():
    rng = random.Random(30)
    texts = [generate_text(rng, size).lower() for size in (300, 0, 1, 40)] + [
        "l'été, l'étés; 42 été-été 😀",
        "!",
    ]
    features = NGrams(split_words(pa.array(texts))).entries()
    for text_index, text in enumerate(texts):
        words = regex.findall(r"\p{L}+", text)
        padded_words = [f" {word} " for word in set(words)]
        ngram_sets = (
            {
                word[start : start + n]
                for n in NGRAM_SIZES
                for start in range(len(word) - n + 1)
            }
            for word in padded_words
        )
        shared_ngram_counts = np.array(
            [
                count
                for count in Counter(
                    ngram for ngram_set in ngram_sets for ngram in ngram_set
                ).values()
                if count > 1
            ]
        )
        expected = [1.0] * len({*words, *pairwise(words)}) + ngram_feature_value(
            shared_ngram_counts, len(words)
        ).tolist()
        assert sorted(features.value[features.text == text_index]) == pytest.approx(
            sorted(expected)
        )


def test_words_from_two_long_mislabelled_documents_are_not_cues(spark, model):
    scores_df = score_toxicity(
        create_documents_df(
            spark, [(1, "bonjour " * 50), (2, " bonjour ".join(INSULTS))]
        ),
        model,
    )
    assert to_sorted_tuples(scores_df, "doc_id", "cues") == [
        (1, []),
        (2, sorted(INSULTS)),
    ]


def test_balanced_noisy_labels_do_not_drop_clean_documents(spark):
    rng = random.Random(31)
    rows = [
        (n, f"{generate_text(rng, 40)} {'idiot' * (n % 4 == 0)}") for n in range(400)
    ] + [(400, None), (401, "")]
    fitted_model = fit_toxicity_model(
        create_documents_df(spark, rows),
        table(spark, [(n, 1 - n % 2) for n in range(400)], LABELS_SCHEMA),
    )
    retained_ids = {
        doc_id
        for (doc_id,) in to_sorted_tuples(
            drop_toxic(create_documents_df(spark, rows), fitted_model), "doc_id"
        )
    }
    assert retained_ids >= {*range(1, 400, 2), 400, 401} and retained_ids.isdisjoint(
        range(0, 400, 4)
    )


def test_words_shared_with_clean_documents_are_weighted_by_density(spark):
    rng = random.Random(13)
    cue_words = [f"grox{suffix}" for suffix in "a el in or ut ys ak ep".split()]

    def generate_text_with_cues(n_words, n_cues):
        return " ".join(
            f"{generate_text(rng, n_words // n_cues)} {cue}"
            for cue in rng.sample(cue_words, n_cues)
        )

    labelled_docs = [
        (generate_text_with_cues(rng.randint(40, 150), 4), 1) for _ in range(40)
    ]
    labelled_docs += [
        (generate_text_with_cues(rng.randint(200, 1500), 1), 0) for _ in range(30)
    ] + [(generate_text(rng, 100), 0) for _ in range(200)]
    docs_df = create_documents_df(
        spark, [(n, text) for n, (text, _) in enumerate(labelled_docs)]
    )
    fitted_model = fit_toxicity_model(
        docs_df,
        table(
            spark,
            [(n, toxic) for n, (_, toxic) in enumerate(labelled_docs)],
            LABELS_SCHEMA,
        ),
    )

    test_texts = [
        generate_text_with_cues(80, 3),
        f"{generate_text(rng, 60)} groxum gr0xil groxon",
        generate_text_with_cues(600, 1),
        generate_text_with_cues(9000, 2),
    ]
    test_texts.append(f"{generate_text(rng, 600)}{' groxel' * 30}")
    scores_df = score_toxicity(
        create_documents_df(spark, list(enumerate(test_texts))), fitted_model
    )
    assert to_sorted_tuples(scores_df, "doc_id", "predicted") == list(
        enumerate([1, 1, 0, 0, 0])
    )


def test_model_fitted_on_empty_input_predicts_non_toxic(spark):
    empty_model = fit_toxicity_model(
        create_documents_df(spark, []), table(spark, [], LABELS_SCHEMA)
    )
    assert score_toxicity(create_documents_df(spark, []), empty_model).count() == 0
    assert to_sorted_tuples(
        score_toxicity(create_documents_df(spark, [(1, "idiot")]), empty_model),
        "score",
        "predicted",
    ) == [(0.0, 0)]


def test_f1_score_on_held_out_labels(spark, data):
    labels_df = queries.read_corpus_table(spark, data, "labels")
    scores_df = queries.toxicity_scores(spark, data).filter("held_out")
    held_out = to_sorted_tuples(
        scores_df.join(labels_df, "doc_id"), "toxic", "predicted"
    )
    true_positives = held_out.count((1, 1))
    misclassified = held_out.count((1, 0)) + held_out.count((0, 1))
    assert 2 * true_positives / (2 * true_positives + misclassified) >= 0.75


def test_held_out_recall_on_plain_and_obfuscated_texts(spark):
    data_dir = get_data_dir("sf0.1")
    rng = random.Random(32)
    leet_table = str.maketrans("aeio", "4310")
    obfuscators = [
        " ".join,
        "  ".join,
        ".".join,
        lambda word: word.translate(leet_table),
        lambda word: word + word[-1] * 3,
    ]
    insult_pattern = r"(?i)\b(?:clown|disgusting|idiot|loser|moron|pathetic|scum|stupid|trash|worthless)\b"
    texts = {
        row["doc_id"]: row["text"]
        for row in to_records(pq.read_table(f"{data_dir}/documents.parquet"))
    }
    held_out_df = queries.read_corpus_table(spark, data_dir, "labels").filter(
        queries.is_held_out()
    )
    rows = [
        (toxic, texts[doc_id])
        for doc_id, toxic in to_sorted_tuples(held_out_df, "doc_id", "toxic")
    ]
    texts_with_insults = [
        text for toxic, text in rows if toxic and regex.search(insult_pattern, text)
    ]
    rows += [
        (
            2,
            regex.sub(
                insult_pattern, lambda match: rng.choice(obfuscators)(match[0]), text
            ),
        )
        for text in texts_with_insults
    ]
    scores_df = score_toxicity(
        create_documents_df(spark, rows), queries.train_toxicity_model(spark, data_dir)
    )
    false_positive_rate, plain_recall, obfuscated_recall = (
        rate
        for _, rate in to_sorted_tuples(scores_df.groupBy("doc_id").avg("predicted"))
    )
    assert (
        false_positive_rate <= 0.01 and plain_recall >= 0.9 and obfuscated_recall >= 0.9
    )

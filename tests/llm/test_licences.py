"""Tests that licence detection ignores formatting but not wording changes. Copyright holders are fictional."""

import hashlib
import re
import textwrap
from itertools import combinations
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ledgerloom.llm import licences, queries
from ledgerloom.llm.canonical_text import EQUIVALENT_WORDS
from ledgerloom.llm.known_licences import PROPRIETARY, LICENCE_TEXTS, iter_known_texts
from ledgerloom.llm.licences import scan_licences, compute_licence_digests
from tests.llm.corpus import create_documents_df, table
from tests.support import get_physical_plan, to_records, to_sorted_tuples

# Debian's directory of published licence texts, and the SPDX identifier for each file.
SYSTEM_LICENCE_DIR = Path("/usr/share/common-licenses")
SPDX_IDENTIFIERS = {"BSD": "BSD-3-Clause"} | {
    name: f"{name}.0" for name in ("GPL-2", "GPL-3", "LGPL-2", "LGPL-3")
}
SPDX_IDENTIFIERS |= {
    name: name
    for name in ("Apache-2.0", "CC0-1.0", "GFDL-1.3", "LGPL-2.1", "MPL-1.1", "MPL-2.0")
}


def test_scan_ignores_layout_spelling_and_copyright_lines_but_not_wording(spark):
    commented_mit = textwrap.indent(
        textwrap.fill(LICENCE_TEXTS["MIT"], 50), " * "
    ).replace("sublicense", "sub-licence")
    bsd_variant = (
        LICENCE_TEXTS["BSD-3-Clause"]
        .replace("1. ", "(a) ")
        .replace("2. ", "* ")
        .replace("HOLDER OR", "OWNER OR")
    )
    texts = [
        f"/* The MIT Licence\n * Copyright (c) 2031 Example Ltd\n{commented_mit.upper()}\n */",
        f"© 2031 Example Ltd\r\nAll rights reserved.\r\n\r\n{bsd_variant}",
        LICENCE_TEXTS["MIT"].replace("free of charge", "for a fee"),
        f"import this\n\n{textwrap.indent(LICENCE_TEXTS['MPL-2.0'], '# ')}\n\nprint(1)",
        "Some prose.\nreleased under the MIT licence\nMore prose.\nLicensed under CC BY-NC 4.0.",
        "It was never released under the MIT License.",
        "filler line\n" * 30_000
        + "This work is licensed under the GNU General Public License, version 3.",
        f"An opening paragraph.\n\n{LICENCE_TEXTS['MIT']}\n\nA closing paragraph.",
        "Copyright 2031 J. Doe and Example Inc. All rights reserved. Licensed under Apache 2.",
        f"Copyright (c) 2031 Jane Doe {' '.join(LICENCE_TEXTS['ISC'].split())}",
        LICENCE_TEXTS["BSD-3-Clause"]
        .replace("the copyright holder", "Example\nLabs")
        .replace("COPYRIGHT HOLDER", "LAB"),
        "Some prose.\n© 2031 Example Ltd. All rights reserved.",
    ]
    result_df = scan_licences(create_documents_df(spark, list(enumerate(texts))))
    assert to_sorted_tuples(
        result_df, "doc_id", "whole_text_licence", "licences", "category"
    ) == [
        (0, "MIT", ["MIT"], "permissive"),
        (1, "BSD-3-Clause", ["BSD-3-Clause"], "permissive"),
        (2, None, [], None),
        (3, None, ["MPL-2.0"], "copyleft"),
        (4, None, ["CC-BY-NC-4.0", "MIT"], "restricted"),
        (5, None, [], None),
        (6, None, ["GPL-3.0"], "copyleft"),
        (7, None, ["MIT"], "permissive"),
        (8, "Apache-2.0", ["Apache-2.0"], "permissive"),
        (9, "ISC", ["ISC"], "permissive"),
        (10, "BSD-3-Clause", ["BSD-3-Clause"], "permissive"),
        (11, None, [PROPRIETARY], "restricted"),
    ]
    assert "Python" not in get_physical_plan(result_df)


@pytest.mark.skipif(
    not SYSTEM_LICENCE_DIR.is_dir(), reason="this system has no published licence texts"
)
def test_detects_standalone_and_embedded_published_licences(spark):
    texts, expected = [], []
    for name, licence in SPDX_IDENTIFIERS.items():
        text = (SYSTEM_LICENCE_DIR / name).read_text()
        texts += [
            text,
            f"About this project.\n\n{textwrap.indent(text, '# ')}\nThanks for reading.",
        ]
        rewrapped = (
            textwrap.fill(" ".join(paragraph.split()), 55)
            for paragraph in re.split(r"\n\s*\n", text)
        )
        texts.append("\n\n".join([*rewrapped, "The end."]))
        expected += [(licence, [licence]), (None, [licence]), (None, [licence])]
    actual = to_sorted_tuples(
        scan_licences(create_documents_df(spark, list(enumerate(texts)))),
        "doc_id",
        "whole_text_licence",
        "licences",
    )
    assert [row[1:] for row in actual] == expected


def canonical(line):
    """Canonicalize a line word by word, assuming any copyright notice or list marker comes first."""
    words = (
        line.lower().replace("all rights reserved", "").replace("&", " and ").split()
    )
    if words[:1] in (["copyright"], ["©"]):
        words = next(
            (words[i + 1 :] for i, word in enumerate(words) if word.endswith(".")), []
        )
    list_labels = {
        *map(str, range(100)),
        *"abcdefghijklmnopqrstuwxyz",
        "ii",
        "iii",
        "iv",
        "vi",
        "vivi",
    }
    list_markers = {label + suffix for label in list_labels for suffix in ".)"}
    words = [
        word
        for prev_word, word in zip(["", *words], words)
        if word not in list_markers or prev_word == "version"
    ]
    tokens = "".join(
        character if character.isalnum() else " " for character in " ".join(words)
    ).split()
    return "".join(EQUIVALENT_WORDS.get(word, word) for word in tokens)


def test_query_matches_brute_force_search_of_line_spans(spark, corpus):
    notices = {
        canonical(text): licence
        for licence, _, text in iter_known_texts()
        if "\n" not in text
    }
    expected = []
    for row in to_records(pq.read_table(f"{corpus}/documents.parquet")):
        lines = list(map(canonical, row["text"].split("\n")))
        spans = (
            (start, "".join(lines[start:end]))
            for start, end in combinations(range(len(lines) + 1), 2)
        )
        matches = sorted(
            {
                (start, notices[span])
                for start, span in spans
                if lines[start] and span in notices
            }
        )
        expected.append(
            (
                row["doc_id"],
                hashlib.sha256("".join(lines).encode()).hexdigest(),
                matches,
            )
        )
    actual = to_sorted_tuples(
        queries.licence_scan(spark, corpus), "doc_id", "digest", "matches"
    )
    assert any(matches for *_, matches in expected)
    assert [
        (*row, [(m["line"], m["licence"]) for m in matches]) for *row, matches in actual
    ] == sorted(expected)


def test_handles_edge_case_rows_with_custom_catalogue(spark, monkeypatch):
    monkeypatch.setattr(licences, "MAX_BROADCAST_OPENINGS", 2)
    licence_rows = [
        ("Own", "custom", "Use & enjoy."),
        ("Twin", None, "use and enjoy"),
        ("Blank", "custom", None),
    ]
    catalogue = compute_licence_digests(
        table(spark, licence_rows, "licence string, category string, text string")
    )
    rows = [
        (1, None),
        (2, ""),
        (None, "USE AND ENJOY"),
        (3, "Use, and enjoy!"),
        (3, "Use, and enjoy!"),
    ]
    results = to_records(
        scan_licences(
            create_documents_df(spark, [*rows, (4, "First.\nUse\n\nand enjoy\nLast.")]),
            catalogue,
        )
    )
    results_by_id = {row["doc_id"]: row for row in results}
    expected_matches = dict.fromkeys([None, 3, 4], ["Own", "Twin"])
    assert {doc_id: row["licences"] for doc_id, row in results_by_id.items()} == {
        1: [],
        2: [],
    } | expected_matches and len(results) == 6
    assert results_by_id[1]["digest"] == hashlib.sha256(b"").hexdigest()
    assert results_by_id[3]["digest"] == hashlib.sha256(b"useandenjoy").hexdigest()
    assert scan_licences(create_documents_df(spark, []), catalogue).count() == 0

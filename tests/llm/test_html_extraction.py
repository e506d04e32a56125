"""Tests for main-text extraction on synthetic sites with known article text."""

import random
import re
from collections import Counter, defaultdict
from html import unescape

import numpy as np
import pyarrow.parquet as pq
import pytest

from ledgerloom.llm import queries
from ledgerloom.llm.html_blocks import parse_page_blocks
from ledgerloom.llm.html_extraction import (
    BoilerplateConfig,
    explain_blocks,
    extract_main_text,
)
from ledgerloom.llm.suffix_array import build_suffix_intervals
from tests.llm.corpus import generate_text, table, with_clashing_columns
from tests.support import to_records, to_sorted_tuples

PAGE_SCHEMA = "page_id long, url string, html string"


def run_extraction(spark, rows, **options):
    return to_sorted_tuples(
        extract_main_text(
            with_clashing_columns(table(spark, rows, PAGE_SCHEMA)), **options
        ),
        "page_id",
        "text",
    )


@pytest.mark.parametrize("depth", [1, 2, 5, 8])
def test_suffix_array_matches_naive_sort(depth):
    tokens = np.random.default_rng(22).integers(2, size=600)
    order, interval_starts = build_suffix_intervals(tokens, depth)
    prefixes = [tokens[start : start + depth].tolist() for start in order]
    assert prefixes == sorted(prefixes) and sorted(order) == list(range(600))
    assert interval_starts.tolist() == [
        i for i in range(600) if i == 0 or prefixes[i] != prefixes[i - 1]
    ]


@pytest.mark.parametrize(
    "shard_bytes", [1 << 21, 1500], ids=["one shard", "a shard per page"]
)
def test_detects_unmarked_boilerplate_by_repetition(spark, shard_bytes):
    rng = random.Random(23)
    banner, share_prompt, legal_notice, quote, *adverts = (
        generate_text(rng, 14) for _ in range(8)
    )
    articles = [
        [
            generate_text(rng, 40),
            "Short.",
            *[quote] * (n % 4 == 0),
            generate_text(rng, 60),
        ]
        for n in range(16)
    ]
    articles += [articles[1], [*articles[2], "Updated."]]

    def render_page(n, paragraphs):
        body = "".join(f"<p>{paragraph}" for paragraph in paragraphs)
        return f"<div>{banner}</div><div>{adverts[n % 4]}</div><div>{body}<p>{share_prompt}</div><div>{legal_notice} page {n}</div>"

    rows = [
        (n, f"https://Site.example:80/{n}", render_page(n, paragraphs))
        for n, paragraphs in enumerate(articles)
    ]
    rows.append((99, "https://other.example/", f"<div>{banner}</div>"))
    expected = [*enumerate(map("\n\n".join, articles)), (99, banner)]
    assert run_extraction(spark, rows, shard_bytes=shard_bytes) == expected


def test_detects_non_repeated_boilerplate_by_markup(spark):
    html = """<!DOCTYPE html><html><head><title>Tab</title><script>var t = "</p><p>code";</script></head>
        <body class="has-sidebar"><header>Site</header><nav><ul><li><a href="/">Home</a></ul></nav><div>Stray</div>
        <main><article><header><h1>Fish &amp; chips</h1></header><!-- <p>unseen</p> -->
        <p title="a > b">One <b>bold</b>ly\n  said<br>twice &lt;b&gt;.<p>1 < 2<div class="ad">Buy</div>
        <form><label>Name</label></form><section id="comments"><article>First!</article></section></article>
        <aside>More</aside></main><footer>&copy; Example"""
    article = "Fish & chips\n\nOne boldly said twice <b>.\n\n1 < 2"
    assert run_extraction(spark, [(1, "http://one.example/", html)]) == [(1, article)]


def test_keeps_article_duplicated_within_host_regardless_of_length(spark):
    articles = [
        (n_words, generate_text(random.Random(24), n_words))
        for n_words in (12, 70, 200)
        for _ in range(8)
    ]
    rows = [
        (n, f"//{n_words}.example", f"<article><p>{article}<p>Edition {n}")
        for n, (n_words, article) in enumerate(articles)
    ]
    assert run_extraction(spark, rows) == [
        (n, f"{article}\n\nEdition {n}") for n, (_, article) in enumerate(articles)
    ]


def test_keeps_main_text_and_drops_comments_and_ads_despite_misleading_markup(spark):
    rng = random.Random(33)
    first = generate_text(rng, 40)
    second = generate_text(rng, 30)
    boilerplate = generate_text(rng, 120)
    body = f"<p>{first}</p><p>{second}</p>"
    layouts = [
        f'<article class="post category-social">{body}</article>',
        f'<article class="sponsored">{body}</article>',
        f'<div class="layout sidebar-right"><article>{body}</article><div class="sidebar">{boilerplate}</div></div>',
        f'<div class="sidebar-right">{body}</div><footer>{boilerplate}</footer>',
        f"<form><nav>Home</nav><article>{body}</article></form>",
        f'<main><form>{body}</form><div id="cookie-notice">We use cookies.</div></main>',
        f'<article><p>{first}</p><section id="binary-search"><p>{second}</p></section></article>',
        f"<main>{body}</main><article>Read this next</article>",
        f'<main>{body}<article><a href="/next">Read this next</a></article></main>',
        f'<article>{body}<div class="comments no-print"><p>{boilerplate}</p></div></article>',
        f'<article><p>{first}<ins class="ad">Buy <ins>this</ins> now</ins></p><p>{second}</p></article>',
        f'<article><p>{first}</p><ins class="ad"><div>Buy</div></ins><pre><span class="comment">{second}</span></pre>',
        f'<div>{body}</div><div class="reader-comments"><article>{boilerplate}</article></div>',
    ]
    rows = [(n, f"http://site{n}.example/", html) for n, html in enumerate(layouts)]
    assert run_extraction(spark, rows) == [
        (n, f"{first}\n\n{second}") for n in range(len(rows))
    ]


def test_main_region_ties_resolve_to_first_region(spark):
    assert run_extraction(
        spark, [(1, None, "<form>one two</form><form>three four</form>")]
    ) == [(1, "one two")]


@pytest.mark.parametrize("shard_bytes", [1 << 21, 9000, 700])
def test_word_coverage_matches_brute_force_ngram_search_across_shard_sizes(
    spark, shard_bytes
):
    rng = random.Random(34)
    snippet_probs = {
        generate_text(rng, rng.randint(1, 9)): prob
        for prob in (1, 0.85, 0.8, 0.75, 0.3, 0.12, 0.1, 0.08, 0.04)
    }
    pages = [
        [text for text in snippet_probs if rng.random() < snippet_probs[text]]
        + [generate_text(rng, 6)]
        for _ in range(80)
    ]
    pages += [[generate_text(rng, 9)]] * 20
    streams = [
        [token for text in page for token in ["<p>", *text.split()]] for page in pages
    ]
    pages_by_ngram = defaultdict(set)
    for page_id, stream in enumerate(streams):
        for start in range(len(stream) - 3):
            pages_by_ngram[tuple(stream[start : start + 4])].add(page_id)

    expected = []
    for page_id, (page, stream) in enumerate(zip(pages, streams)):
        postings = [
            pages_by_ngram[tuple(stream[start : start + 4])]
            for start in range(len(stream) - 3)
        ]
        ngram_freqs = [
            len(page_ids) * (len({tuple(pages[i]) for i in page_ids}) > 1)
            for page_ids in postings
        ]
        max_freqs = (
            max(ngram_freqs[max(i - 3, 0) : i + 1])
            for i, token in enumerate(stream)
            if token != "<p>"
        )
        for position, text in enumerate(page):
            block_freqs = [next(max_freqs) for _ in text.split()]
            expected.append(
                (
                    page_id,
                    position,
                    sum(n >= 10 for n in block_freqs),
                    sum(n >= 64 for n in block_freqs),
                )
            )
    rows = [
        (page_id, "//site.example", "<p>" + "<p>".join(page))
        for page_id, page in enumerate(pages)
    ]
    config = BoilerplateConfig(min_run=4, repeated_percent=10, template_percent=64)
    blocks = explain_blocks(table(spark, rows, PAGE_SCHEMA), config, shard_bytes)
    assert (
        to_sorted_tuples(
            blocks, "page_id", "position", "repeated_words", "template_words"
        )
        == expected
    )


def reference_article_text(html):
    article_html = re.search("<article>(.*)</article>", html, re.DOTALL)[1].replace(
        "<br>", " "
    )
    blocks = (
        unescape(re.sub("<[^>]*>", "", block)).split()
        for block in re.split("</?(?:p|h1)>", article_html)
    )
    return "\n\n".join(" ".join(block) for block in blocks if block)


def test_query_returns_article_text(spark, data):
    expected = [
        (page["page_id"], reference_article_text(page["html"]))
        for page in to_records(pq.read_table(f"{data}/pages.parquet"))
    ]
    assert to_sorted_tuples(
        queries.page_main_texts(spark, data), "page_id", "text"
    ) == sorted(expected)


def test_falls_back_to_repetition_without_semantic_markup(spark, data):
    pages = to_records(pq.read_table(f"{data}/pages.parquet"))
    semantic_tag_pattern = re.compile("<(/?)(?:nav|article|footer|div)[^>]*>")
    plain_rows = [
        (
            page["page_id"],
            page["url"],
            semantic_tag_pattern.sub(r"<\1div>", page["html"]),
        )
        for page in pages
    ]
    cleaned, uncleaned = (
        dict(
            run_extraction(
                spark, plain_rows, boilerplate=BoilerplateConfig(repeated_percent=n)
            )
        )
        for n in (1, 101)
    )
    assert all(
        reference_article_text(page["html"]) in cleaned[page["page_id"]]
        for page in pages
    )

    # Footers are host-specific. Seven words plus the block's location token reach the minimum run length.
    footers = {
        page["page_id"]: parse_page_blocks(page["html"])[-1].text for page in pages
    }
    footer_counts = Counter(
        footer
        for footer in footers.values()
        if footer.startswith("©") and len(footer.split()) >= 7
    )
    repeated_footers = {
        page_id: footer
        for page_id, footer in footers.items()
        if footer_counts[footer] > 1
    }
    assert repeated_footers and all(
        footer in uncleaned[n] and footer not in cleaned[n]
        for n, footer in repeated_footers.items()
    )


def test_handles_edge_case_rows(spark):
    long_text = generate_text(random.Random(25), 100_000)
    rows = [(1, "http://a.example/", None), (2, "http://b.example/", "")]
    rows += [(3, None, "bare"), (4, "::", "<p>cut <a href=")]
    rows += [
        (
            5,
            "http://c.example/",
            f"<div>{long_text}</div><div>{long_text[:300].strip()}</div>",
        )
    ] * 2
    expected_duplicates = [(5, f"{long_text}\n\n{long_text[:300].strip()}")] * 2
    assert run_extraction(spark, rows) == [
        (1, ""),
        (2, ""),
        (3, "bare"),
        (4, "cut"),
        *expected_duplicates,
    ]
    assert run_extraction(spark, [(None, None, "<p>no id")]) == [(None, "no id")]
    assert run_extraction(spark, []) == []


def test_parses_deeply_nested_and_unclosed_markup_in_one_pass():
    html = "<div>" * 50_000 + "deep" + "</ul>" * 50_000 + "<a " * 50_000
    assert [block.text for block in parse_page_blocks(html)] == ["deep"]

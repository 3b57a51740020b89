"""Test main text extraction on pages from synthetic websites."""

from __future__ import annotations

import tracemalloc
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tabwright.frames import local_frame
from tabwright.llm.html_lines import extract_page_lines
from tabwright.llm.page_text import extract_main_text
from tabwright.llm.subsequence import common_subsequence
from tests.llm.corpus import (
    conflicting_columns_preserved,
    collect_with_shuffled_columns,
    with_conflicting_columns,
)

SCHEMA = "url string, html string, expected string"
SEMANTIC_HTML_PAGE = """<!DOCTYPE html><html><head><title>Title</title><style>p{}</style><script>x="</p>"</script></head>
<body class="sidebar"><header>Site</header><nav><ul><li><a href="/a>b">Home</a></ul></nav><div class="ad">Buy {n}</div>
<div>Weather {n}</div><article><header><h1>Story {n}</h1></header><p><b>A &amp; B\n  {n}<br>c<p>Shared prose.</p>
<div>Tell a friend</div><form>Sign up</form><aside>More</aside><p>x<span class="ad">Buy</span>y &#233;</p>
<section id="comments"><article><p>First!</p></article></section></article><footer>&copy; Site</footer>"""


def build_plain_page(section: str, body: str) -> str:
    """Build a page with no semantic markup to distinguish boilerplate from content."""
    return f"<div>Menu of {section}</div><p>Welcome!</p><div>{body}</div><p>Imprint of {section}</p>"


def test_removes_boilerplate_and_preserves_article_text(spark):
    rows = [
        (
            f"https://plain.example.com/{section}/{n}.html",
            build_plain_page(section, f"{section} {n}"),
            f"{section} {n}",
        )
        for section in ("news", "sport")
        for n in range(40)
    ]
    story = "Story {n}\n\nA & B {n} c\n\nShared prose.\n\nxy é"
    rows += [
        (
            f"http://marked.example.com/{n}",
            SEMANTIC_HTML_PAGE.replace("{n}", n),
            story.format(n=n),
        )
        for n in "123"
    ]
    long_page_lines = [f"line {n}" for n in range(20_000)]
    full_text = "Menu of news\n\nWelcome!\n\nalone\n\nImprint of news"
    rows += [
        (
            "http://PLAIN.example.com/news/7/?ref=x#top",
            build_plain_page("news", "news 7"),
            "news 7",
        ),
        (
            "https://plain.example.com/news/7-copy",
            build_plain_page("news", "news 7"),
            "news 7",
        ),
        (
            "https://plain.example.com/news/long",
            build_plain_page("news", "<p>".join(long_page_lines)),
            "\n\n".join(long_page_lines),
        ),
        (
            "https://plain.example.com/news/3-quote",
            build_plain_page("news", "a<p>Menu of news"),
            "a\n\nMenu of news",
        ),
        *[
            (url, build_plain_page("news", "alone"), full_text)
            for url in ("https://other.example.com/news/1", None, "", "???")
        ],
        *[
            ("https://plain.example.com/news/20a", html, "")
            for html in (None, "", "<p> </p>")
        ],
        rows[0],
    ]
    results = extract_main_text(
        with_conflicting_columns(local_frame(spark, rows, SCHEMA), "Text").repartition(
            3
        )
    ).collect()
    assert len(results) == len(rows) and conflicting_columns_preserved(results)
    assert [
        (row.url, row.text[:200]) for row in results if row.text != row.expected
    ] == []
    by_url = {row.url: (row.partner_path, row.n_shared_lines) for row in results}
    assert by_url["https://plain.example.com/sport/0.html"] == (
        "/sport/1",
        3,
    ) and by_url[None] == (None, 0)


def test_page_pairing_skips_duplicates_and_handles_query_strings(spark):
    def build_site_rows(
        url_template: str, bodies: list[str]
    ) -> list[tuple[str, str, str]]:
        return [
            (url_template.format(f"{n:02}"), build_plain_page("news", body), body)
            for n, body in enumerate(bodies)
        ]

    rows = build_site_rows(
        "https://runs.example.com/{}",
        ["copy"] * 9 + ["a"] + ["again"] * 30 + ["b"] + ["copy"] * 3,
    )
    rows += build_site_rows(
        "https://query.example.com/item?id={}", ["a", "b", "b", "b", "c"]
    )
    # Every full story contains the entire teaser, so the teaser's only non-duplicate is the host's first or last page.
    stories = ["other"] + [
        "teaser" if n in (20, 23, 35) else f"teaser<p>story {n}" for n in range(40)
    ]
    rows += build_site_rows("https://down.example.com/{}", stories) + build_site_rows(
        "https://up.example.com/{}", stories[::-1]
    )
    full_text = "Menu of news\n\nWelcome!\n\ncopy\n\nImprint of news"
    rows += [
        (url, html, full_text)
        for url, html, _ in build_site_rows("https://same.example.com/{}", ["copy"] * 5)
    ]
    results = extract_main_text(
        local_frame(spark, rows, SCHEMA).repartition(3)
    ).collect()
    assert len(results) == len(rows)
    assert [
        row.url
        for row in results
        if "story" not in row.expected and row.text != row.expected
    ] == []
    assert all((row.partner_path is None) == ("same." in row.url) for row in results)


def test_handles_edge_case_rows_without_shuffling_page_content(spark):
    full_text = "Menu of news\n\nWelcome!\n\na\n\nImprint of news"
    base_url = "https://odd.example.com"
    cases = [
        (f"{base_url}/1", build_plain_page("news", "a"), "a", "/2", 3),
        (f"{base_url}/1", build_plain_page("news", "a"), "a", "/2", 3),
        (
            f"{base_url}/2",
            build_plain_page("news", "b\u2028\x1c\r\nc\x00"),
            "b c\x00",
            "/1",
            3,
        ),
        (
            f"{base_url}/2",
            build_plain_page("news", "another version"),
            "another version",
            "/1",
            3,
        ),
        (f"{base_url}/2", "<nav>Menu of news</nav>", "", None, 0),
        (f"{base_url}/2", None, "", None, 0),
        (f"{base_url}/3", "", "", None, 0),
        (None, build_plain_page("news", "a"), full_text, None, 0),
        (None, None, "", None, 0),
    ]
    pages = local_frame(spark, [case[:2] for case in cases], "url string, html string")
    results, shuffles = collect_with_shuffled_columns(
        spark, lambda: extract_main_text(pages)
    )
    assert Counter(map(tuple, results)) == Counter(cases)
    assert (
        shuffles
        and [columns for columns in shuffles if columns & {"row", "html", "packed"}]
        == []
    )


def test_keep_html_false_drops_html_column(spark):
    pages = local_frame(spark, [("https://example.com/1", "<p>a", "a")], SCHEMA)
    pages = pages.withColumns(
        {"nothing": F.lit(None), "tags": F.create_map(F.lit("lang"), F.lit("en"))}
    )
    (row,) = extract_main_text(
        with_conflicting_columns(pages), keep_html=False
    ).collect()
    assert "html" not in row and conflicting_columns_preserved([row])
    assert (row.text, row.nothing, row.tags) == ("a", None, {"lang": "en"})


def test_handles_empty_input(spark):
    assert extract_main_text(local_frame(spark, [], SCHEMA)).collect() == []


@pytest.mark.parametrize(
    ("html", "lines"),
    [
        ("a < b <i>c</i>d</div></b><P>e", ["a < b cd", "e"]),
        ("a<!-- <p>b", ["a"]),
        ("a<SCRIPT>b<p>c", ["a"]),
        ("&lt;p&gt;&amp;amp;<hr>b<img alt='>' src=x/>c<a href", ["<p>&amp;", "bc"]),
        ("<div>" * 50_000 + "deep" + "</i>" * 50_000 + '<a b="' * 5_000, ["deep"]),
    ],
    ids=["stray", "comment", "script", "references", "deep"],
)
def test_extracts_lines_from_malformed_html(html, lines):
    assert [text for text, _ in extract_page_lines(html)] == lines


@given(*[st.lists(st.integers(0, 5), max_size=14)] * 2)
def test_finds_longest_common_subsequence(left, right):
    lengths = [0] * (len(right) + 1)
    for left_line in left:
        prev_lengths = list(lengths)
        for j, right_line in enumerate(right):
            lengths[j + 1] = (
                prev_lengths[j] + 1
                if left_line == right_line
                else max(prev_lengths[j + 1], lengths[j])
            )
    lcs_indices = sorted(common_subsequence(left, right))
    right_iter = iter(right)
    assert len(lcs_indices) == lengths[-1] and all(
        left[i] in right_iter for i in lcs_indices
    )


def test_long_page_alignment_has_low_peak_memory():
    left = list(range(30_000))
    right = left[10_000:] + left[:10_000]
    tracemalloc.start()
    try:
        lcs_indices = common_subsequence(left, right)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert lcs_indices == set(left[10_000:])
    assert peak_bytes < 20 * 2**20

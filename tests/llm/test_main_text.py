"""Tests for main text extraction. All pages, including the malformed ones, are synthetic."""

import html
import re

import pyarrow.parquet as pq
import pytest

from custweave.llm.html_lines import Region, extract_text_lines
from custweave.llm.main_text import (
    extract_main_text,
    query_main_text,
    find_template_lines,
)
from tests.compare import assert_same_rows
from tests.llm.corpora import documents

PAGES_SCHEMA = "page_id long, url string, html string"


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<p>a \n\t<b>b</b>c&nbsp;&amp;lt; &#233;&#x41;<br>d<p>e",
            ["a bc &lt; éA d", "e"],
        ),
        (
            "<title>t</title><style>p{}</style><SCRIPT>x='</p>'</SCRIPT >a<!-- <p>b --> c",
            ["a c"],
        ),
        ("<div title='a>b' data-x=\"<p>\">1 < 2</div>tail<p class=", ["1 < 2", "tail"]),
        (
            "<nav><ul><li>menu<li>more</nav><div class='top-ad'><div>buy</div>now</div><p>text</b></p></div>",
            ["text"],
        ),
        (
            "<header>site</header><article><header><h1>title</h1></header>body<footer>tags</footer>",
            ["title", "body"],
        ),
        (
            "<body class='sidebar'><div class='has-sidebar shadow'>text</div><div id=comments><p>first!",
            ["text"],
        ),
        (
            "<p>a<span hidden>x</span><button>go</button><svg/> b<div style='display: none'><p>y</div>",
            ["a b"],
        ),
        (
            "<div><a href=/>home</a> <a href=/x>next</a></div><form>name</form><p>see <a href=/>this</a>",
            ["see this"],
        ),
        ("<p>cut<script>never closed <p>hidden", ["cut"]),
        ("<b>" * 50_000 + "deep" + "</i>" * 50_000, ["deep"]),
    ],
    ids=range(10),
)
def test_extracts_lines_from_malformed_html(page, expected):
    assert [
        line.text
        for line in extract_text_lines(page)
        if line.region != Region.FURNITURE
    ] == expected


def test_template_lines_must_match_in_order():
    assert find_template_lines(
        [9, 1, 2, 5, 3, 1], list(range(6)), False, [[1, 2, 6, 3, 9]]
    ) == [1, 2, 4]


def test_query_extracts_full_article_text(spark, tables):
    expected = []
    for page in pq.read_table(f"{tables}/pages.parquet").to_pylist():
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(query_main_text(spark, tables).drop("n_template_lines"), expected)


def test_removes_unmarked_boilerplate_by_diffing_pages(spark, as_if_large):
    def render_page(section: str, body: str) -> str:
        return f"<div>Welcome to {section}</div><div>{body}</div><div>All of {section} is ours</div>"

    pages = [
        (
            f"https://Big.example/{section}/{i}",
            render_page(section, f"{section} {i}"),
            f"{section} {i}",
        )
        for section in ("blog", "news", "shop")
        for i in range(15)
    ]
    pages += [
        (
            "http://big.example/news/3?utm_source=feed#top",
            render_page("news", "again"),
            "again",
        )
    ] * 20
    pages += [
        (f"https://two.example/{i}", render_page("two", f"only {i}"), f"only {i}")
        for i in range(2)
    ]
    full_text = "Welcome to blog\n\nalone\n\nAll of blog is ours"
    isolated_urls = (
        "https://one.example/",
        "https://copies.example/a",
        "https://copies.example/b",
        None,
        "no host",
    )
    pages += [(url, render_page("blog", "alone"), full_text) for url in isolated_urls]
    for i in range(5):
        quote = "a quotation" if i < 3 else f"no quotation {i}"
        article_html = f"<div>top {i}</div><article><p>story {i}<p>{quote}<p>Tell a friend</article>"
        pages.append(
            (f"https://marked.example/{i}", article_html, f"story {i}\n\n{quote}")
        )
    long_page_lines = [f"line {i}" for i in range(20_000)]
    pages += [
        (
            "https://big.example/shop/long",
            render_page("shop", "<p>".join(long_page_lines)),
            "\n\n".join(long_page_lines),
        )
    ]
    pages += [
        ("https://big.example/blog/5x", None, ""),
        ("https://big.example/blog/6x", "", ""),
        (None, None, ""),
    ]

    page_ids = [None, 7, 7, *range(len(pages))]
    result_df = extract_main_text(
        documents(
            spark,
            [(page_id, *page[:2]) for page_id, page in zip(page_ids, pages)],
            PAGES_SCHEMA,
        )
    )
    expected = [
        (page_id, url, text) for page_id, (url, _, text) in zip(page_ids, pages)
    ]
    assert_same_rows(result_df.drop("n_template_lines"), expected)


def test_empty_table(spark):
    assert extract_main_text(documents(spark, [], PAGES_SCHEMA)).collect() == []

"""Tests for main text extraction on synthetic pages with various layouts."""

import html
import re
import time

import pytest

from ordermart.llm import queries
from ordermart.llm.html_blocks import extract_blocks
from ordermart.llm.main_text import classify_blocks, extract_main_text
from tests.llm.corpora import (
    query_duckdb,
    get_physical_plan,
    generate_prose,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

PAGE_SCHEMA = "page_id long, html string, url string"
FIRST = generate_prose(1, 60)
SECOND = generate_prose(2, 60)
OTHER = generate_prose(3, 60)
TEASER = generate_prose(4, 20)
LINKS = "<ul><li><a href=/a>Home</a><li><a href='/b'>About us</a></ul>"
ARTICLE_HTML = (
    f"<h1>The title</h1><p>{FIRST}<p>Short one.<h2>Part two</h2><p>{SECOND}<p>The end."
)
ARTICLE_TEXT = f"The title {FIRST} Short one. Part two {SECOND} The end."

LAYOUTS = {
    "semantic tags": (
        f"<header><h1>Site</h1>{LINKS}</header><main><article>{ARTICLE_HTML}<aside>{OTHER}</aside></article>"
        f"<section><h3>Readers say</h3><p>{OTHER}</section></main><footer>{OTHER}</footer>",
        ARTICLE_TEXT,
    ),
    "class names": (
        f"<body class='has-sidebar'><div id=cookieNotice>{OTHER}</div><div class='post-body'>{ARTICLE_HTML}</div>"
        f"<div class='comment-list'><article>{OTHER}</article></div><div class=sidebar><p>{OTHER}</div>",
        ARTICLE_TEXT,
    ),
    "no hints": (
        f"<div>{LINKS}</div><div>{TEASER}</div><div>{ARTICLE_HTML}</div><div><h3>See also</h3>{LINKS}</div><div>© 2031</div>",
        ARTICLE_TEXT,
    ),
    "comments without hints": (
        f"<div><p>{OTHER}</div><div>{ARTICLE_HTML}</div><div><p>{FIRST}</div><div><h3>Replies</h3><div><p>{OTHER}</div></div>",
        f"{ARTICLE_TEXT} {FIRST}",
    ),
    "no containers": (
        f"<body>{LINKS}{ARTICLE_HTML}<div>© 2031 Example</div>",
        ARTICLE_TEXT,
    ),
    "a form around everything": (
        f"<form><p>{TEASER}<article><header><h1>Own title</h1><p>By someone</header><p>{FIRST}</article></form>",
        f"Own title {FIRST}",
    ),
    "a form around an unmarked story": (
        f"<form>{LINKS}<div>{ARTICLE_HTML}</div><div>© 2031</div></form>",
        ARTICLE_TEXT,
    ),
    "wrappers that sound like furniture": (
        f"<div class=header-fixed>{LINKS}<div id=sidebar-right><div>{ARTICLE_HTML}<div class=ad>{TEASER}</div></div>"
        f"<div class=sidebar>{OTHER}</div></div></div><div>© 2031</div>",
        ARTICLE_TEXT,
    ),
    "an article that sounds like furniture": (
        f"<article class='post comments-open'>{ARTICLE_HTML}<div class=comments>{OTHER}</div></article>",
        ARTICLE_TEXT,
    ),
    "long comments under a headline of their own": (
        f"<div>{ARTICLE_HTML}</div><div class=comments><h1>Replies</h1>{f'<p>{OTHER}' * 9}</div>",
        ARTICLE_TEXT,
    ),
    "a masthead and nothing else": (
        "<div class=masthead><h1>Site</h1><p>All the news of the day</div>",
        "",
    ),
    "links and adverts inside": (
        f"<article>{ARTICLE_HTML}<div class=ad>{OTHER}</div><p>Really.<h3>Read on</h3>{LINKS}</article>",
        f"{ARTICLE_TEXT} Really.",
    ),
    "a very short story": (
        f"{LINKS}<div><h1>Closed</h1><p>Back soon.</div><div>© 2031</div>",
        "Closed Back soon.",
    ),
    "nothing but furniture": (
        f"<nav>{LINKS}</nav><form>{TEASER}</form><div>© 2031</div>",
        "",
    ),
    "markup": (
        "<!DOCTYPE html><title>No</title><ARTICLE><p title='a > b'>in<b>line</b> &amp;\n &#233;&#x1F642; 1 < 2<br>next"
        "<script>'</p>'</SCRIPT><!-- <p>no --><style>p{}</style><span hidden>no</span><svg><text>no</text></svg></i>"
        "<table><tr><td>a<td>b<tr><td>c</table><p>open <a href=x>link</a> in text<!-- never closed <p>no",
        "inline & é🙂 1 < 2 next a b c open link in text",
    ),
}


@pytest.fixture(scope="module")
def extracted(spark):
    pages_df = table(
        spark, PAGE_SCHEMA, [(0, page, name) for name, (page, _) in LAYOUTS.items()]
    )
    return {row.url: row.text for row in extract_main_text(pages_df).collect()}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(extracted, layout):
    assert extracted[layout] == LAYOUTS[layout][1]


def test_query_extracts_sample_articles_without_shuffle(spark, sample_corpus):
    def extract_article(page):
        article_html = re.search("(?s)<article>(.*)</article>", page)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())
        return text, len(text)

    result_df = queries.page_main_text(spark, sample_corpus)
    assert_same_rows(
        result_df,
        [
            (*key, *extract_article(page))
            for *key, page in query_duckdb(sample_corpus, "FROM pages")
        ],
    )
    assert "Exchange" not in get_physical_plan(result_df)


def test_short_blocks_inherit_class_from_nearest_classified_neighbors(spark):
    link = "<a href=/>a link</a>"
    keywords = "cheap flights hotels " * 20
    blocks = [link, "lost", link, FIRST, "found", TEASER, SECOND, link, keywords]
    page = "".join(f"<div class=c{i}>{block}</div>" for i, block in enumerate(blocks))
    actual = classify_blocks(table(spark, PAGE_SCHEMA, [(1, page)])).first().blocks
    assert [
        block.first_pass for block in actual
    ] == "bad weak bad good weak fair good bad weak".split()
    assert [block.text for block in actual if block.kept] == [
        FIRST,
        "found",
        TEASER,
        SECOND,
    ]


def test_handles_edge_case_rows(spark):
    long_html = "<article>" + f"<p>{TEASER}<p>x" * 10_000
    nested_html = "<div>" * 20_000 + FIRST
    rows = [
        (1, None, None),
        (2, "", "u"),
        (None, FIRST, "u"),
        (3, nested_html, "u"),
        (3, nested_html, "u"),
        (4, long_html, "u"),
    ]
    expected = [
        (1, None, ""),
        (2, "u", ""),
        (None, "u", FIRST),
        (3, "u", FIRST),
        (3, "u", FIRST),
    ]
    result_df = extract_main_text(
        with_conflicting_columns(table(spark, PAGE_SCHEMA, rows))
    )
    assert_same_rows(result_df, [*expected, (4, "u", " ".join([TEASER, "x"] * 10_000))])
    assert extract_main_text(table(spark, PAGE_SCHEMA, [])).isEmpty()


@pytest.mark.parametrize(
    "piece",
    [
        "<",
        "<a ",
        '<a b="',
        "<!--",
        "<b>",
        "</b>",
        "<script ",
        "<p><i>",
        "&#1",
        "1",
        "=",
    ],
)
def test_parses_malformed_html_in_linear_time(piece):
    start_time = time.process_time()
    for prefix in ("&#", "<script></script ", "<p "):
        extract_blocks(prefix + piece * 20_000)
    assert time.process_time() - start_time < 20

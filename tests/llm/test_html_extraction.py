"""Tests for main text extraction from synthetic HTML pages."""

import html
import re

import pytest

from shopledger.llm import queries
from shopledger.llm.html_extraction import extract_main_text
from shopledger.llm.html_outline import Outline
from tests.llm.corpus import sample, with_conflicting_columns
from tests.support import data_dir, make_df, rows_of

PAGE_SCHEMA = {"page_id": "bigint", "url": "string", "html": "string"}
LINKS_HTML = "".join(f'<li><a href="/{n}">Section number {n}</a>' for n in range(9))
LONG_COMMENT = "A long remark that outweighs the article. " * 9


def extract_single_page_text(page):
    outline = Outline(page)
    scores = outline.scores()
    return outline.text(max(scores, key=scores.get)) if scores else ""


@pytest.mark.parametrize(
    "page",
    [
        "<title>x</title><h1>Title</h1><p>One &amp;\n <b>t</b>wo<p>Three<br>four</p>",
        "<nav>x<article><header><h1>Title</h1></header>One &#38; two<div>Three four</div>",
        f"""<div class="page has-sidebar"><div id="header">x</div><ul>{LINKS_HTML}</ul>
            <div class="post post-17"><h1>Title</h1><div class="text"><p>One&nbsp;&amp; two
            <span class="ad">x</span><p class="cookie-notice">x<p>Three <a href="/">four</a></p>
            <form><label>x</label><button>x</button></form><script>"</p>x"</script></div></div>
            <div id="comments"><article><p>{LONG_COMMENT}</article></div><aside>{LONG_COMMENT}</aside></div>""",
        f"""<form id="all"><div class="menu">x</div><div class="mainContent"><h2>Title</h2>
            <ul><li>One & two<li>Three four</ul><p hidden>x<!-- x --><![x]></div></form>
            <footer>{LONG_COMMENT}</footer>""",
        f"<table><tr><td><ul>{LINKS_HTML}</ul><td><p>Title<p>One & two</i></div><p>Three four</table>",
    ],
)
def test_extracts_only_article_text(page):
    assert extract_single_page_text(page) == "Title\n\nOne & two\n\nThree four"


def test_handles_boilerplate_only_and_deeply_nested_pages():
    assert (
        extract_single_page_text(
            f"<nav>{LINKS_HTML}</nav><div class=ad>{LONG_COMMENT}</div><footer>x</footer>"
        )
        == ""
    )
    assert extract_single_page_text("<div><b>" * 20_000 + "deep") == "deep"


@pytest.mark.parametrize("ending", ['<a href="/cut', "<!-- cut", "</p", "<script>cut"])
def test_truncated_page_does_not_leak_markup(ending):
    assert (
        extract_single_page_text(f"<article><p>1 < 2 &#{'9' * 5_000};{ending}")
        == "1 < 2 \ufffd"
    )


def test_extracts_articles_from_sample_pages(spark):
    expected = []
    for page in sample("pages").to_pylist():
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        text = "\n\n".join(filter(None, texts))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert rows_of(
        queries.main_texts(spark, data_dir("sf0.001")).drop("path")
    ) == sorted(expected)


def test_corrects_extraction_per_host_and_handles_edge_cases(spark):
    def make_page(item_id, article):
        return f'<div class="box"><p>{LONG_COMMENT}</div><div class="col item-{item_id}"><p>{article}</div>'

    # Most articles are shorter than the boilerplate, but the boilerplate repeats on every page.
    articles = [f"Story {n}." + " It goes on." * 99 * (n < 3) for n in range(12)]
    rows = [
        (n, f"https://A.example/{n}", make_page(n, article))
        for n, article in enumerate(articles)
    ]
    edge_cases = [
        ("https://b.example/", make_page(0, "Short."), LONG_COMMENT.strip()),
        (
            "https://a.example/other",
            "<main>Another template</main>",
            "Another template",
        ),
        (
            "https://a.example/long",
            make_page(0, "<p>x" * 50_000),
            "\n\n".join("x" * 50_000),
        ),
        (None, "plain", "plain"),
        ("https://a.example/null", None, ""),
        ("", "", ""),
    ]
    rows += [(20 + n, url, content) for n, (url, content, _) in enumerate(edge_cases)]
    rows += [(None, *rows[5][1:])] * 2
    extracted_df = extract_main_text(
        with_conflicting_columns(make_df(spark, PAGE_SCHEMA, rows))
    )
    texts = [text for _, text in rows_of(extracted_df, "page_id", "text")]
    assert texts == articles + [text for *_, text in edge_cases] + [articles[5]] * 2


def test_empty_input_returns_no_rows(spark):
    assert rows_of(extract_main_text(make_df(spark, PAGE_SCHEMA, []))) == []

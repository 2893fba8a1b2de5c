"""Tests for main-text extraction on synthetic HTML pages with known article text."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sideline.llm.html_text import cluster_threshold, extract_main_text, extract_article
from sideline.llm.queries import main_texts
from tests.support import assert_rows, get_physical_plan

FIRST_PARAGRAPH = (
    "The opening paragraph runs on for a while, as paragraphs do. " * 4 + "Done."
)
SECOND_PARAGRAPH = (
    "A second paragraph adds more to the story than anyone asked for. " * 3 + "End."
)
BODY_HTML = f"<h1>Title</h1><p>{FIRST_PARAGRAPH}</p><p>Short.</p><p>{SECOND_PARAGRAPH}</p><p>Bye.</p>"
ARTICLE_TEXT = f"Title\n\n{FIRST_PARAGRAPH}\n\nShort.\n\n{SECOND_PARAGRAPH}\n\nBye."
LINKS_HTML = "<ul>" + '<li><a href="/x">A link to somewhere else</a>' * 6 + "</ul>"
COMMENT_HTML = "<p>" + "A reader has a great deal to say about all this. " * 12 + "</p>"

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS_HTML}</nav><main><article>{BODY_HTML}"
    f"<footer>Tags</footer></article><section id=comments><article>{COMMENT_HTML * 5}</article>"
    f"</section></main><aside>{COMMENT_HTML}</aside><form>{COMMENT_HTML}</form><footer>Legal</footer>",
    "named": f"<div class=site-header>Site</div><div class='cookieNotice'>{COMMENT_HTML}</div>"
    f"<div class='page has-sidebar'><div>{BODY_HTML}<div class='ad slot'>Buy now</div></div>"
    f"<div id=sidebar>{COMMENT_HTML}</div></div><div class=comment-list>{COMMENT_HTML * 3}</div>",
    "unnamed": f"<div><div>{LINKS_HTML}</div><div><b>Sale</b> today</div><div>{BODY_HTML}</div>"
    f"<div>{LINKS_HTML}</div><div><span>All</span> rights reserved</div></div>",
    "unnamed comments": f"<div><h1>Tab</h1></div><div>{BODY_HTML}</div>"
    f"<div>{f'<div>{COMMENT_HTML}</div>' * 2}</div>",
    "drowned out": f"<article>{BODY_HTML}</article><div>{COMMENT_HTML * 6}</div>",
    "table": f"<table><tr><td>{LINKS_HTML}<td>{BODY_HTML}<tr><td>Contact<td>Imprint</table>",
    "title apart": f"<div>{LINKS_HTML}</div><div>{BODY_HTML.replace('</h1>', '</h1><div>')}</div></div>",
    "inside a form": f"<form><div class=menu>{LINKS_HTML}</div><article>{BODY_HTML}</article></form>",
    "hidden": f"<div hidden>{COMMENT_HTML}</div><div style='display: none'>{COMMENT_HTML}</div>"
    f"<noscript>{COMMENT_HTML}</noscript><script>'<p>' + 1</script><!-- {COMMENT_HTML} -->{BODY_HTML}",
    "cut short": f"<article>{BODY_HTML}<a href='/unfinis",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    page = (
        f"<!DOCTYPE html><html><head><title>Title | Tab</title><body>{LAYOUTS[layout]}"
    )
    assert extract_article(page, 1.5) == ARTICLE_TEXT


def test_handles_blocks_inline_markup_and_character_references():
    page = (
        "<article><p> One\n <b>bo</b>ld &amp;amp; &lt;p&gt; &#x1F600;<br>line<p><a href=x>Link</a>"
        "<ul><li>First<li>Second</ul><div class=ad>Buy</div>loose<br><br>text &copy"
    )
    blocks = [
        "One bold &amp; <p> 😀 line",
        "Link",
        "First",
        "Second",
        "loose",
        "text ©",
    ]
    assert extract_article(page, 1.5) == "\n\n".join(blocks)


def test_threshold_separates_dense_lines_without_splitting_similar_densities():
    assert cluster_threshold(np.array([1.0, 2, 90, 70, 0, 80])) == 70
    assert cluster_threshold(np.array([90.0, 70, 80])) == 70


FRAGMENTS = "<p> </p> <div> </div> <li> <td> <tr> <svg> </svg> <h1> </h2> <br/> <p/> <![ <!-- &# <"


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([*FRAGMENTS.split(), "</html>", "<main>", "9" * 5000, *" x"])
    )
)
def test_malformed_html_does_not_raise(fragments):
    text = extract_article("".join(fragments), 1.5)
    assert text == text.strip()


def test_preserves_edge_case_rows_without_shuffle(table):
    deeply_nested_html = "<div>" * 5000 + "<p>word</p>" * 20_000
    pages = [
        None,
        "",
        f"<nav>{LINKS_HTML}</nav>",
        BODY_HTML,
        BODY_HTML,
        deeply_nested_html,
    ]
    result_df = extract_main_text(
        table("html string, text int", *[(page, 1) for page in pages])
    )
    expected_texts = [
        "",
        "",
        "",
        ARTICLE_TEXT,
        ARTICLE_TEXT,
        "\n\n".join(["word"] * 20_000),
    ]
    assert_rows(result_df, zip(pages, expected_texts, strict=True))
    assert "Exchange" not in get_physical_plan(result_df)
    assert extract_main_text(table("html string")).collect() == []


def test_query_returns_article_text_for_each_page(spark, data_dir, duck):
    expected = []
    for page_id, url, page in duck.sql("SELECT * FROM pages").fetchall():
        article_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = [
            html.unescape(re.sub("<br?>", "", b))
            for b in re.split("</?(?:p|h1)>", article_html)
        ]
        text = "\n\n".join(" ".join(block.split()) for block in blocks if block.strip())
        expected.append((page_id, url, text, len(text)))
    assert_rows(main_texts(spark, data_dir), expected)

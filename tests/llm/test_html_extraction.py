"""Test main text extraction on HTML pages with known article text. Pages defined here are synthetic."""

import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lakecull.llm import queries
from lakecull.llm.html_extraction import LineBlockConfig, extract_main_text
from lakecull.llm.tasks import SLICE_BYTES
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
    table,
)

main_text = LineBlockConfig().main_text

FIRST = ("The river rose overnight. " * 12).strip()
SECOND = ("By noon the bridge was closed. " * 10).strip()
BODY = f"<h1>Flood</h1><p>{FIRST}</p><p>{SECOND}</p><p>End.</p>"
ARTICLE = f"Flood {FIRST} {SECOND} End."
MENU_HTML = (
    "<ul>" + "<li><a href='/x'>A section with a rather long name</a>" * 40 + "</ul>"
)
COMMENT_TEXT = "I have an opinion about this and will share it at length. " * 30
HTML_FRAGMENTS = "< > </ <p> </p> <a> </a> <div> </div> <li> <td> <svg> </svg> <h1> <!-- =' x &".split()

LAYOUTS = {
    "declared": f"<header><h1>Site</h1></header><nav>{MENU_HTML}</nav><main><article>{BODY}</article>"
    f"<section id=comments><article><p>{COMMENT_TEXT}</article></section></main><aside>{COMMENT_TEXT}</aside><footer>Bye",
    "named": f"<div class='cookieBar'>{COMMENT_TEXT}</div><div class='page has-sidebar'><div>{BODY}</div>"
    f"<div id='side_bar' role=complementary>{COMMENT_TEXT}</div><ol class='comment-list'><li>{COMMENT_TEXT}</ol></div>",
    "anonymous": f"<div>{MENU_HTML}</div><div>We use cookies.</div><div>{BODY}</div>"
    + "<div><p>Ann wrote:</p><p>Thanks, that was well worth reading.</p></div>" * 20,
    "outweighed": f"<div><p>{COMMENT_TEXT}</div><article>{BODY}</article><div><p>{COMMENT_TEXT}</div>",
    "after a notice": f"<div><p>{SECOND}<p>{SECOND}</div><div>{BODY}</div>",
    "table": f"<table><tr><td>{MENU_HTML}<td>{BODY}<td>Buy now<tr><td>Imprint</table>",
    "in a form": f"<form><div>{MENU_HTML}</div><div>{BODY}</div><label>Search</label><button>Go</button></form>",
    "interrupted": f"<article><header><h1><a href=/>Flood</a></h1></header><div><p>{FIRST}</div><div class=ad><p>Buy"
    f"</div><div><div><p>{SECOND}</div></div><form><p>Subscribe</form><p class=share>Share<p>End.</article>",
    "in parts": f"<div><h1>Flood</h1></div><div><p>{FIRST}</div><div>{MENU_HTML}</div><div><p>{SECOND}<p>End.</div><p>Bye",
    "hidden": f"<div hidden>{COMMENT_TEXT}</div><p style='display: none'>{COMMENT_TEXT}<div>{BODY}<svg><text>x</svg></div>",
    "scripted": f"<TITLE>t</TITLE><SCRIPT>a='</p><p>{COMMENT_TEXT}'</SCRIPT ><!-- <p>{COMMENT_TEXT} --><div title='>'>{BODY}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_regardless_of_line_breaks(layout):
    assert (
        main_text(LAYOUTS[layout])
        == main_text(LAYOUTS[layout].replace("><", ">\n\n\n\n<"))
        == ARTICLE
    )


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<p>un<b>break</b>able<br>a\t\n b&nbsp;c</p>", "unbreakable a b c"),
        (
            "<p>&lt;p&gt; &amp;amp; &#233;&#xE9; &unknown; 1 < 2",
            "<p> &amp; éé &unknown; 1 < 2",
        ),
        (f"&#{'0' * 5000}65; &#{'9' * 5000};", "A \N{REPLACEMENT CHARACTER}"),
        (f"<p>{FIRST}<ul>{'<li><a>source</a>' * 4}</ul>", f"{FIRST}{' source' * 4}"),
        ("<div><p>tie one</div><div><p>tie two</div>", "tie one"),
        ("</div></b>plain <a href='cut off", "plain"),
        ("text<!-- never closed <p>more", "text"),
        (f"<nav>Menu</nav><article></article>{MENU_HTML}<footer>Bye</footer>", ""),
    ],
)
def test_handles_blocks_entities_and_malformed_markup(page, expected):
    assert main_text(page) == expected


@given(st.lists(st.sampled_from([0, 0, 0, 1, 50])), st.integers(1, 4))
def test_text_runs_are_split_at_blank_windows(lengths, window):
    line_mask = "".join("x" if length else " " for length in lengths)
    spans = [
        match.span() for match in re.finditer(f"x( {{0,{window - 1}}}x)*", line_mask)
    ]
    peaks = (max(sum(lengths[i : i + window]) for i in range(*span)) for span in spans)
    expected = [
        (start, end, sum(lengths[start:end]), peak)
        for (start, end), peak in zip(spans, peaks)
    ]
    assert list(LineBlockConfig(window).stretches(lengths)) == expected


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = main_text("".join(fragments))
    assert text == " ".join(text.split())


@pytest.mark.parametrize(
    "piece", ["<div>", "<b></i>", "<a x='", "<", "<p><b>", "<form><h1>", "<b><div></b>"]
)
def test_pathological_markup_does_not_take_quadratic_time(piece):
    assert main_text(f"<p>{FIRST}</p>" + piece * 50_000).startswith(FIRST)


@pytest.fixture(scope="module")
def supplied(data_dirs):
    pages = pq.read_table(f"{data_dirs['supplied']}/pages.parquet").to_pylist()
    for page in pages:
        article = re.search("(?s)<article>(.*)</article>", page["html"])[1]
        page["text"] = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
    return pages


def test_query_extracts_exact_article_text(spark, data_dirs, supplied):
    result_df = queries.page_texts(spark, data_dirs["supplied"])
    assert result_df.dtypes == [
        ("page_id", "bigint"),
        ("url", "string"),
        ("text", "string"),
        ("n_chars", "bigint"),
    ]
    assert_same_rows(
        result_df,
        [
            (page["page_id"], page["url"], page["text"], len(page["text"]))
            for page in supplied
        ],
    )


def test_text_density_finds_articles_without_semantic_markup(supplied):
    non_semantic_html = (
        re.sub(r"<(/?)(nav|article|footer|div)[^>]*>", r"<\1div>", page["html"])
        for page in supplied
    )
    assert sum(
        main_text(source) == page["text"]
        for source, page in zip(non_semantic_html, supplied)
    ) >= 0.98 * len(supplied)


def test_preserves_extra_columns_for_null_long_and_duplicate_pages(spark):
    num_paragraphs = SLICE_BYTES // len(FIRST) + 1
    pages = [
        (1, None),
        (2, ""),
        (None, BODY),
        (3, BODY),
        (3, BODY),
        (4, f"<p>{FIRST}" * num_paragraphs),
    ]
    pages_df = with_conflicting_columns(
        table(spark, pages, "page_id bigint, html string")
    ).selectExpr("*", "7 AS TEXT")
    extracted_rows = extract_main_text(pages_df).collect()
    expected = [
        (1, ""),
        (2, ""),
        (None, ARTICLE),
        (3, ARTICLE),
        (3, ARTICLE),
        (4, " ".join([FIRST] * num_paragraphs)),
    ]
    assert_same_rows([(row.page_id, row.text) for row in extracted_rows], expected)
    assert_conflicting_columns_preserved(extracted_rows)
    assert extract_main_text(pages_df.limit(0)).isEmpty()


# Synthetic article text and reader comment.
STORY = " ".join(["The tide rose again."] * 15)
REMARK = " ".join(["I cannot agree with this."] * 40)


@pytest.mark.parametrize(
    "heading",
    ["Comments", "12 Kommentare", "Commentaires (3) :", "Leave a Reply", "2 responses"],
)
def test_drops_unmarked_comments_by_heading_even_if_longer_than_article(heading):
    article_html = f"<h1>Tides</h1><p>{STORY}</p>"
    heading_html = f"<h3>{heading}</h3>"
    comments_html = f"<div><p>{REMARK}</p></div>" * 2
    for page in (
        f"<div>{article_html}</div><div>{heading_html}{comments_html}</div>",
        f"<div>{article_html}{heading_html}{comments_html}</div>",
    ):
        assert LineBlockConfig().main_text(page) == f"Tides {STORY}"


@pytest.mark.parametrize(
    "layout",
    [
        "<div><h1>Tides</h1><p>{0}</p><h2>Comments</h2><p>{0}</p></div>",
        "<div><h1>Tides</h1><section><p>{0}</p></section><section><h2>Comments</h2><p>{0}</p></section></div>",
        "<article><h1>Tides</h1><div><p>{0}</p></div><div><h2>Comments</h2><p>{0}</p></div></article>",
        "<div><h1>Tides</h1><p>{0}</p></div><div><h2>Comments from the harbour</h2><p>{0}</p></div>",
        "<div><h1>Tides</h1><h4>12 comments</h4></div><div><p>{0}</p><p>{0}</p></div>",
    ],
)
def test_comments_heading_inside_article_does_not_truncate_text(layout):
    assert LineBlockConfig().main_text(layout.format(STORY)).count(STORY) == 2

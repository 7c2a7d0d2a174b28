"""Test main text extraction on synthetic HTML pages with different layouts."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from levybook.llm.main_text import extract_main_text, with_main_text
from tests.llm.texts import generate_prose


def generate_sentences(seed, count=3):
    return " ".join(
        f"{generate_prose(seed * 99 + i, 5)}, {generate_prose(seed * 77 + i, 6)}."
        for i in range(count)
    )


A, B, C = (generate_sentences(seed) for seed in (1, 2, 3))
BODY = f"<p>{A}</p><p>{B}</p><p>{C}</p>"
LINKS = "".join(f"<li><a href='/{n}'>Section {n}</a>" for n in range(8))
COMMENTS_HTML = "".join(
    f"<div class=k{n}><b>reader {n}</b><p>{generate_sentences(10 + n)}</p></div>"
    for n in range(7)
)
MALFORMED_HTML_TOKENS = '<p> </p> <div> </div> <a> <li> <td> <h1> </b> <svg> <header> <!-- <script> < " = x. &'.split()
PAGE_LAYOUTS = {
    "semantic": f"<header><h1>The long name of the site</h1></header><nav><ul>{LINKS}</ul></nav><main><article>"
    f"<header><h1>Title</h1><p>By someone, today.</p></header>{BODY}<footer>Filed.</footer></article>"
    f"<section id=comments>{COMMENTS_HTML}</section></main><aside><p>{generate_sentences(4, 20)}</p></aside><footer>Legal.</footer>",
    "classes": f"<div class='page has-sidebar'><div id=cookieNotice>{generate_sentences(5)}</div><div class=post><h1>Title</h1>"
    f"<p>{A}<div class='ad-slot'>{generate_sentences(6)}</div><p>{B}<p>{C}</div></div>",
    "no hints": f"<div class=a><ul>{LINKS}</ul></div><div class=b>{generate_sentences(5, 1)}</div><div class=c><div class=d>"
    f"<h1>Title</h1></div><div class=e>{BODY}</div></div><div class=f><h3>Opinions</h3>{COMMENTS_HTML}</div>"
    f"<div class=g><p>{generate_sentences(6, 2)}</p></div>",
    "one column": f"<div><h1>Title</h1>{BODY}<ul>{LINKS}</ul><div class=f>{COMMENTS_HTML}</div></div>",
    "layout table": f"<table><tr><td><ul>{LINKS}</ul><td><h1>Title</h1>{A}<br><br>{B}<br>{C}<td>Buy now!"
    "<tr><td>All rights reserved.</table>",
    "named site": f"<div><h1>Name of the site</h1></div><div><ul>{LINKS}</ul></div><div class=m><h2>Title</h2><div>"
    + "".join(f"<div class=t>{text}</div>" for text in (A, B, C))
    + f"</div></div><div class=f>{COMMENTS_HTML}</div>",
    "lead apart": f"<div><h1>Title</h1><div class=l><p>{A}</p></div><div class=e><p>{B}<p>{C}</div>"
    f"<div class=f>{COMMENTS_HTML}</div></div>",
    "one form": f"<form><div><h1>Title</h1>{BODY}</div><label>Name</label><button>Send</button></form>",
}


@pytest.mark.parametrize("design", PAGE_LAYOUTS)
def test_extracts_article_without_boilerplate(design):
    head = "<head><title>Other</title><style>p{}</style><script>let end = '</p><p>text.';</script></head>"
    assert extract_main_text(
        f"<!DOCTYPE html><html>{head}<body>{PAGE_LAYOUTS[design]}"
    ).split("\n") == ["Title", A, B, C]


def test_preserves_order_of_headings_lists_quotes_and_tables():
    inner_html = f"<h2>Part</h2><ul><li>one<li>two</ul><blockquote><p>Said.</blockquote><table><tr><th>k<td>v</table><p>{B}"
    html = f"<article><h1>Title</h1><p>{A}</p>{inner_html}<div><pre>x  = 1</pre></div><p>{C}<p>End</article>"
    assert extract_main_text(html).split("\n") == [
        "Title",
        A,
        "Part",
        "one",
        "two",
        "Said.",
        "k",
        "v",
        B,
        "x = 1",
        C,
        "End",
    ]


def test_decodes_entities_strips_inline_markup_and_normalizes_whitespace():
    html = "<P title='a>b'>  Caf&eacute; &amp;lt;\n\t<B>bo</B>ld <a href=x>link</a> &#x1F600; 1 < 2<!-- <p>no -->."
    html += "<span hidden>no</span><p><b>open<br><p>next"
    assert extract_main_text(html) == "Café &lt; bold link 😀 1 < 2.\nopen\nnext"


def test_decodes_very_long_numeric_character_references():
    assert (
        extract_main_text(f"<p>&#{'9' * 5000}; &#{'0' * 5000}65; &#{'0' * 5000};")
        == "\ufffd A \ufffd"
    )


@given(st.lists(st.sampled_from(MALFORMED_HTML_TOKENS)))
def test_malformed_html_yields_whitespace_normalized_lines(tokens):
    assert all(
        line == " ".join(line.split())
        for line in extract_main_text("".join(tokens)).split("\n")
    )


def test_with_main_text_handles_edge_cases(spark):
    expected_by_html = {
        None: "",
        "": "",
        "plain": "plain",
        f"<nav>{A}</nav><div class=ad>{B}</div>": "",
    }
    expected_by_html |= {
        "<div>" * 20_000 + A: A,
        f"<p>{A}" * 5000: "\n".join([A] * 5000),
        "<a b='" * 20_000: "",
    }
    rows = [(None, html, "extra") for html in expected_by_html]
    df = spark.createDataFrame(rows * 2, "page_id int, html string, text string")
    assert [(row.html, row.text) for row in with_main_text(df).collect()] == list(
        expected_by_html.items()
    ) * 2
    assert with_main_text(df.limit(0)).collect() == []

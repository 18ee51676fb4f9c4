"""Tests for HTML-to-text rendering, using synthetic pages and hand-written expected layouts."""

import html
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pulselake.llm.html_text import extract_text, render
from tests.expected import assert_rows
from tests.feeds import make_df
from tests.llm.corpus import prose, with_conflicting_columns

PAGES = {"page_id": "bigint", "html": "string"}

LAYOUT_CASES = {
    "<h1>Title</h1><p>One\n  two<p>Three<div>a</div><div>b</div>": "Title\n\nOne two\n\nThree\n\na\nb",
    "in<b>line</b> <i> spaced </i> out<br>next<br><br>last": "inline spaced out\nnext\n\nlast",
    "<p><b>open<br><p>next</p></b>after": "open\n\nnext\n\nafter",
    "a</p>b</br>c</div>d": "a\n\nb\ncd",
    "<h2>one<h3>two</h2>three": "one\n\ntwo\n\nthree",
    "<ul><li>a<li>b<ul><li>c<br>d</ul><li>e</ul>end": "* a\n* b\n  * c\n    d\n* e\n\nend",
    "<ol start=9><li>a<li hidden>x<li>b<br>c<li value=2>d<li>e</ol>": "9. a\n10. b\n    c\n2. d\n3. e",
    "<ol type=a start=26><li>x<li>y<li value=0>z</ol>": "z. x\naa. y\n0. z",
    "<ol type=I reversed><li>w<li>x<li>y<li value=1994>z</ol>": "IV. w\nIII. x\nII. y\nMCMXCIV. z",
    "<ul style='list-style: none'><li>a<li style='list-style-type:lower-roman'>b</ul><li>c": "a\nii. b\n\n* c",
    "<dl><dt>term<dd>meaning<dt>next</dl><blockquote>said</blockquote>": "term\n    meaning\nnext\n\n    said",
    "x<pre>\n  a  b\n\n\tc\n</pre>y": "x\n\n  a  b\n\n\tc\n\ny",
    "&lt;b&gt; &amp;amp; &copy &#x41;&#66;&nbsp;&nbsp;&bogus; 1 < 2": "<b> &amp; © AB  &bogus; 1 < 2",
    "<select><option>a<option>b</select>": "a\nb",
    "<a title='x>y' href=\"<\">link</A>": "link",
}
TABLE_CASES = {
    "<table><caption>T<tr><th>Name<th>N<tr><td>Ab<td align=right>7<tr><td>Longest<td>123</table>": (
        "T\nName     N\nAb         7\nLongest  123"
    ),
    "<table><td rowspan=2>tall<td>a<td>b<tr><td colspan=2>both<tr><td>x<td>y<td>z</table>": (
        "tall  a  b\n      both\nx     y  z"
    ),
    "<table><thead><tr><td>one<br>two<td>b<tbody><tr><td><td>c</table>": "one  b\ntwo\n     c",
    "<table><tr><td>中文<td>a<tr><td>abcd<td>b</table>": "中文  a\nabcd  b",
    "<table>stray<tr><td>out<td><table><tr><td>i<td>j<tr><td>kk<td>l</table></table>": "stray\nout  i   j\n     kk  l",
    "<table><tr hidden><td>x<tr><td hidden>y<td>z</table><td>no<td>table": "z\n\nnotable",
}
HIDDEN_CONTENT_CASES = [
    "<!DOCTYPE html><head><title>x</title><style>p{}</style><script>'</p>x<!--'</script></head><body>shown",
    "<!-- x --><!-->shown<!-- never closed <p>x",
    "<p hidden>x<p>shown<template><p>x</template><noscript>x</noscript>",
    "<div style='color:red; DISPLAY : none'>x<p style='display:block'>x</div>shown",
    "<div style='visibility:hidden'>x<b style='visibility:visible'>shown</b></div>",
    "<style>/* } */ .ad, #top {display:none} @media print {p {display:none}}</style><i class='a ad'>x</i><p>shown",
    "<style>.on {display:block} .off {display:none}</style><p class='off on'>x<p>shown",
    "<style>#a {display:block} p, p.b {display:none}</style><p class=b>x<p id=a class=b>shown",
    "<style>.off {display:none !important}</style><p class=off style='display:block'>x<p>shown",
    "<style>.a.b, I[data-off], [role='note'] {display:none}</style><p class='b a'>x<p role=note>x<p class=a>shown",
    "<style>body NAV .sub {display:none}</style><nav><div><b class=sub>x</b></div></nav><b class=sub>shown</b>",
    "<style>div > b {display:none}</style><div><b>x</b><i><b>shown</b></i></div>",
    "<style media=print>p {display:none}</style><style>@media screen {b {display:none}}</style><p><b>x</b>shown",
    "<style>p:hover, p::after, i + p {display:none} @media (max-width: 9px) {p {display:none}}</style><p>shown",
    "<details><summary>shown</summary>x</details><dialog>x</dialog><input value=x><img alt=x>",
    "<svg><path hidden/><text>shown</text></svg><script>x",
]


@pytest.mark.parametrize("page", LAYOUT_CASES | TABLE_CASES)
def test_renders_expected_layout(page):
    assert render(page)[1] == (LAYOUT_CASES | TABLE_CASES)[page]


@pytest.mark.parametrize("page", HIDDEN_CONTENT_CASES)
def test_renders_only_visible_text(page):
    assert render(page)[1] == "shown"


@settings(max_examples=1000, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(["<", "<", "</"]), st.integers(0, 16)), max_size=40
    )
)
def test_malformed_html_does_not_drop_or_duplicate_words(tags):
    tag_names = "p div b a ul ol li table tr td th tbody caption pre h1 dd br".split()
    page = "".join(
        f"{prefix}{tag_names[tag_index]}> w{n}w "
        for n, (prefix, tag_index) in enumerate(tags)
    )
    rendered_words = [word for word in render(page)[1].split() if word.startswith("w")]
    assert sorted(rendered_words) == sorted(f"w{n}w" for n in range(len(tags)))


@pytest.mark.parametrize(
    "opening", ["<div>", "<ul><li>", "<table><td>", "<p><b>", "<b></i>", "<x y='"]
)
def test_deep_nesting_produces_bounded_output(opening):
    text = render(
        "<style>div div b i u {display:none}</style>"
        + opening * 20_000
        + "'>core&#"
        + "9" * 5_000
    )[1]
    assert "core" in text and len(text) < 200


def test_oversized_cell_does_not_widen_other_rows():
    text = render(f"<table><tr><td>{'x' * 50_000}<td>y" + "<tr><td>a<td>b" * 1_000)[1]
    assert "x" * 50_000 + "  y" in text and len(text) < 150_000


def test_extract_text_handles_long_null_empty_and_duplicate_pages(spark):
    paragraphs = prose(random.Random(1), 20_000).replace("th", "<&").split("\n")
    long_page = "<title> A &amp;\nB </title>" + "".join(
        f"<p>{html.escape(line)}" for line in paragraphs
    )
    pages_df = with_conflicting_columns(
        make_df(spark, PAGES, [(1, long_page), (2, ""), (None, None), (None, None)]),
        "text",
        "title",
    )
    expected = [
        (1, "A & B", "\n\n".join(paragraphs)),
        (2, None, ""),
        (None, None, ""),
        (None, None, ""),
    ]
    assert_rows(extract_text(pages_df).select("page_id", "title", "text"), expected)
    assert extract_text(make_df(spark, PAGES, [])).isEmpty()

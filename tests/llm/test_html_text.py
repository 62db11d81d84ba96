"""Test HTML-to-text rendering. The malformed markup here is synthetic."""

import re
from html import unescape
from random import Random

import pytest

from cardvigil.llm import queries
from cardvigil.llm.html_text import extract_text, render
from cardvigil.runtime.frames import create_local_df
from tests.llm.corpus import with_conflicting_columns, sample
from tests.support import assert_same_rows, get_data_dir, collect_row_counts

HTML_TEXT_CASES = {
    "spaces collapse across tags": (
        "  a \n <b> b</b>c<i> </i> d&nbsp;&amp;&#x41;  ",
        "a bc d\xa0&A",
    ),
    "margins collapse": (
        "<h1>T</h1><div><p>a</p></div><div>b</div><div>c</div>",
        "T\n\na\n\nb\nc",
    ),
    "line breaks": ("a<br>b<br><br>c<br><p>d</br>e", "a\nb\n\nc\n\nd\ne"),
    "implied paragraph ends": ("<p hidden>a<p>b<div>c</div>d</p>e", "b\n\nc\nd\n\ne"),
    "implied head and body": (
        "<head><title>t</title><meta charset=x>a</body></html>b",
        "ab",
    ),
    "raw text": (
        '<script>"</p><p>x"</script><style>a>b{}</style>a<textarea><b>&lt;</textarea>',
        "a<b><",
    ),
    "drawings": (
        "<svg><title/><path d='m'/><desc>x</desc><text>a</text></svg>b<script/>x</script>",
        "ab",
    ),
    "comments": (
        "<!DOCTYPE html>a<!-- <p>x -->b<!-->c<?pi?> 1 < 2<!-- open",
        "abc 1 < 2",
    ),
    "quoted brackets": ("<a title='a>b' href=x/y>link</a><img alt=\">\">", "link"),
    "preformatted": ("a<pre>\n  b\n\n <b>c  d</b></pre>e", "a\n\n  b\n\n c  d\n\ne"),
    "hidden by attribute": (
        "a<div hidden>x<p>y</div><template><p>z</template><dialog>w</dialog>b",
        "ab",
    ),
    "hidden by style": (
        'a<span style="color:red; DISPLAY : none !important">x</span>b',
        "ab",
    ),
    "hidden by sheet": (
        "<p class='k ad'>x<p id=m>y<p class=n>a<p class=ad style=display:block>b"
        "<style>/* c */ .ad, p#m {display:none} @media print {.n {display:none}}</style>",
        "a\n\nb",
    ),
    "compound selectors": (
        "<style>.tab.on {display:block} .tab {display:none}</style><p class=tab>x<p class='on tab'>a",
        "a",
    ),
    "descendants and children": (
        "<style>nav b, div > i, body.home u {display:none}</style><body class=home>"
        "<nav><a><b>x</b>a</a></nav><div><i>x</i><b><i>b</i></b><u>x</u></div>",
        "a\nb",
    ),
    "attribute selectors": (
        """<style>[data-open="no"], b[lang] {display:none}</style>"""
        "<i data-open=no>x</i><i data-open=yes>a</i><b lang>x</b><b>b</b>",
        "ab",
    ),
    "order, specificity and importance": (
        "<style>#m {display:block} .a {display:block} .b {display:none} .c {display:none!important}</style>"
        "<p class='b a'>x<p class=b id=m>a<p class=c style=display:block>x<p class=c style=display:block!important>b",
        "a\n\nb",
    ),
    "undecided rules show but never hide": (
        "<style>.wide, .tab {display:none} @media (min-width:40em) {.wide {display:block} .narrow {display:none}}"
        ".tab:nth-child(n + 1) {display:block} p:not(.a, .b), h1 + p {display:none}</style>"
        "<p class=wide>a<p class=narrow>b<p class=tab>c",
        "a\n\nb\n\nc",
    ),
    "rules that don't apply to a screen at rest": (
        "<style>b {display:none} p:hover b {display:inline} p::after {display:none} @keyframes k {to {opacity:0}}"
        "</style><style media=print>b {display:inline} p {display:none}</style><p>a<b>x</b>",
        "a",
    ),
    "scripts in scripts": (
        "<script><!-- w('<script>x</script>y') //--></script>a<script><!--</script>b",
        "ab",
    ),
    "visibility is inherited": (
        "a<b style=visibility:hidden>x<i style=visibility:visible>b</i></b>",
        "a b",
    ),
    "folded details": (
        "<details><summary>s</summary>x<p>y</details><details open>o</details>",
        "s\no",
    ),
    "misnested hiding": ("<b hidden><p>x</b>a", "a"),
    "nested lists": (
        "<ul><li>a<ul><li>b<li>c<br>d</ul><li>e</ul>f",
        "- a\n  - b\n  - c\n    d\n- e\n\nf",
    ),
    "numbered lists": (
        "<ol start=9><li>a<li hidden>x<li>b<br>c<li value=2>d</ol>",
        "9. a\n10. b\n    c\n2. d",
    ),
    "reversed lists": ("<ol reversed><li>a<li>b</ol>", "2. a\n1. b"),
    "lettered lists": (
        "<ol type=A start=26><li>a<li>b<li type=a value=703>c</ol>",
        "Z. a\nAA. b\naaa. c",
    ),
    "roman lists": (
        "<ol style='list-style: none lower-roman' start=0><li>a<li value=1994>b<li value=4000>c</ol>",
        "0. a\nmcmxciv. b\n4000. c",
    ),
    "lists without markers": (
        "<style>.menu {list-style:none}</style><ul class=menu><li>a<ul><li>b</ul></ul>"
        "<ol><li style=display:block>c<li>d</ol>",
        "a\n- b\n\nc\n1. d",
    ),
    "lists straight within lists": (
        "<ul style=list-style-type:decimal><li>a</li><ol><li>b</ol></ul>",
        "1. a\n  1. b",
    ),
    "flex and grid items don't run together": (
        "<nav style=display:flex><a>Home</a><a>News</a></nav><b style=display:inline-grid><i>a</i><i>b</i></b>",
        "Home\nNews\na b",
    ),
    "cells by style": (
        "<style>.r {display:table-row} .r > * {display:table-cell}</style>"
        "<div class=r><b>a</b><b>b</b></div><div class=r><div>c</div><div>d</div></div>",
        "a b\nc d",
    ),
    "only lines are kept": (
        "<div style=white-space:pre-line> a   b \n  <b>c\n\nd</b></div>",
        "a b\nc\n\nd",
    ),
    "fields and buttons": (
        "a<input placeholder=Find><input type=hidden value=x><input type=password value=x><input hidden value=x>"
        "<input type=Submit value='Go &amp; see'>b",
        "a Find Go & see b",
    ),
    "formulas show once": (
        "<math><semantics><mi>y</mi><annotation>x</annotation></semantics></math>",
        "y",
    ),
    "aligned cells": (
        "<table><tr><td>apple<td>1000<tr align=right><td style=text-align:center>b<td>7"
        "<tr><td colspan=2 align=RIGHT>sum</table>",
        "apple  1000\n  b       7\n        sum",
    ),
    "definitions and quotes": (
        "<dl><dt>a<dd>b<dt>c</dl><blockquote>d<p>e</blockquote>",
        "a\n  b\nc\n\n  d\n\n  e",
    ),
    "implied rows and cells": (
        "<table><th>Name<th>N<tr><td>Aa<td>10<tr><td><td>7</table>",
        "Name  N\nAa    10\n      7",
    ),
    "spans": (
        "<table><tr><td rowspan=2>a<td colspan=2>wide cell<td>z<tr><td>b<td>c<td>y</table>",
        "a  wide cell  z\n   b  c       y",
    ),
    "tall and wide cells": (
        "<table><tr><td>日本<br>e\u0301<td>x<tr><td>a<td>y</table>",
        "日本  x\ne\u0301\na     y",
    ),
    "table order": (
        "<table>stray<caption>c</caption><tfoot><td>f<tbody><td>b<thead><td>h</table>",
        "stray\nc\nh\nb\nf",
    ),
    "nested tables": (
        "<table><td><table><td>a<td>b<tr><td>cc<td>d</table><td>e</table>",
        "a   b  e\ncc  d",
    ),
}


@pytest.mark.parametrize("name", HTML_TEXT_CASES)
def test_layout(name):
    html, expected = HTML_TEXT_CASES[name]
    assert render(html) == expected


@pytest.mark.parametrize("seed", range(30))
def test_no_visible_word_is_lost_or_duplicated_in_tag_soup(seed):
    rng = Random(seed)
    tags = "p div b a ul ol li dl dd table tbody tr td th caption pre h1 h2 br select option button".split()
    html = "".join(
        f"<{rng.choice(['', '', '', '/'])}{rng.choice(tags)}> w{n} "
        for n in range(1500)
    )
    assert sorted(re.findall(r"w\d+", render(html))) == sorted(
        f"w{n}" for n in range(1500)
    )


@pytest.mark.parametrize(
    "opening", ["<div>x ", "<b>x ", "<ul><li>x ", "<table><td>x ", "</span></p>x "]
)
def test_renders_deeply_nested_markup(opening):
    assert render(opening * 5000 + "<p hidden>x</p>").count("x") == 5000


@pytest.mark.parametrize(
    "junk", ["<a b='", "<!--", "<", "<a ", "&#" + "9" * 5000, "<style>{"]
)
def test_renders_long_malformed_markup(junk):
    assert render("seen " + junk * (500_000 // len(junk))).startswith("seen")


@pytest.mark.parametrize(
    "junk",
    [
        "a ",
        "a > ",
        "(",
        "[a=",
        "[a='",
        " ",
        "\\",
        "@media a{",
        "div div{display:block}",
    ],
)
def test_handles_pathological_selectors_on_deeply_nested_page(junk):
    assert (
        render(
            f"<style>{junk * 20_000}b{{display:none}}</style>" + "<div>x" * 2000
        ).count("x")
        == 2000
    )


def test_accumulating_rowspans_preserve_all_cells_with_bounded_width():
    lines = render("<table>" + "<tr><td rowspan=0>x" * 20_000).split("\n")
    assert [line.strip() for line in lines] == ["x"] * 20_000 and max(
        map(len, lines)
    ) < 400


def test_extracts_text_for_every_row(spark):
    schema = {"html": "string", "text": "int"}
    pages_df = create_local_df(
        spark,
        [(None, 1), ("", 1), ("<p>a", 1), ("<p>a", 1), ("<p>word" * 100_000, 1)],
        schema,
    )
    lengths = collect_row_counts(
        extract_text(with_conflicting_columns(pages_df)), "length(text)", "size"
    )
    assert_same_rows(lengths, [(length, "mine") for length in (0, 0, 1, 1, 599_998)])
    assert extract_text(create_local_df(spark, [], schema)).isEmpty()


def test_sample_pages_preserve_all_words_in_order(spark):
    texts = dict(
        queries.page_texts(spark, get_data_dir("sf0.01"))
        .select("page_id", "text")
        .collect()
    )
    for page in sample("pages"):
        body = page["html"].partition("<body>")[2].replace("<li>", " - ")
        assert (
            texts[page["page_id"]].split()
            == unescape(re.sub("<[^>]*>", " ", body)).split()
        )

"""Main text of pages made up for the tests, in the layouts that sites use."""

from __future__ import annotations

import pytest

from ledgerlens.llm.page_text import main_texts, page_text

LONG = "The river rose again, and by noon the lower road was under water; nobody had expected that. "
A, B, C = LONG * 2 + "One.", LONG * 3 + "Two.", LONG + "Three."
MENU = "<ul><li><a href=/a>Home</a><li><a href=/b>News, sport</a><li><a href=/c>Contact</a></ul>"

PAGES = {
    "marked article": (
        f"<!DOCTYPE html><html><head><title>T</title><script>var t='</p><article>';</script></head><body><nav>{MENU}</nav>"
        f"<header><h1>The Site</h1></header><div class='ad'><p>{LONG * 9}</p></div><article><header><h1>Title</h1><p>By Ann</p></header>"
        f"<p>{A}<p>Short.<p>{B}</article><aside><p>{LONG}</p></aside><footer><p>&copy; Site</p></footer></body></html>",
        ["Title", A, "Short.", B]),
    "named elements only": (
        f"<body class='has-sidebar'><div id=menu>{MENU}</div><div class='page'><div class='content'><h1>Title</h1><div class=text>"
        f"<p>{A}</p><h2>Part</h2><p>{B}</p><ul><li>first<li>second</ul></div></div><div class='sidebar'><p>{C}</p></div></div>"
        f"<section id='comments'><p>{LONG * 20}</p></section><div class='cookie-notice'>We use cookies, sorry.</div></body>",
        ["Title", A, "Part", B, "first", "second"]),
    "no names at all": (
        f"<div>{MENU}</div><div><p>{A}</p><p>Short.</p><p>{B}</p><blockquote>{C}</blockquote></div><div><a>Top</a></div>",
        [A, "Short.", B, C]),
    "text beside the main element": (
        f"<div>{MENU}</div><div><p>{C}</p><div><p>{A}</p><p>{B}</p><p>{B}</p><p>{B}</p></div><p>{C}</p></div><div>Imprint</div>",
        [C, A, B, B, B, C]),
    "form around the page": (
        f"<form><main><h1>Title</h1><p>{A}</p><form class=newsletter><p>Your address, please.</p><input></form></main></form>",
        ["Title", A]),
    "comments marked as articles": (
        f"<article><h1>Title</h1><p>{A}</p></article><div class=comments><article><p>{LONG * 9}</p></article></div>",
        ["Title", A]),
    "blocks and white space": (
        f"<article><P title='a > b'>One &amp;\n <b>two</b>&nbsp; &#8364;3<br>four<!-- no > text --></P>{A}<table><tr><td>x <td>y</table>"
        "<pre>a\n  b</pre><noscript><p>pixel</p></noscript><p hidden>gone</p></article>",
        ["One & two €3 four", A, "x y", "a b"]),
    "one short paragraph": ("<body><nav><a>Home</a></nav><article><h1>Hi</h1><p>So.</p></article>", ["Hi", "So."]),
    "nothing to read": (f"<nav>{MENU}</nav><article></article><div class=ads>{A}</div>", []),
    "cut off": (f"<article><p>{A}</p><p>rest <a href='x", [A, "rest"]),
    "plain text": (A, [A]),
}


@pytest.mark.parametrize("name", PAGES)
def test_layouts(name):
    html, blocks = PAGES[name]
    assert page_text(html).split("\n\n") == (blocks or [""])


def test_deep_and_long_pages_take_linear_time():
    deep = "<span><div>" * 20_000 + A + "</i>" * 20_000
    assert page_text(deep) == A
    assert len(page_text("<article>" + f"<p>{A}</p>" * 5_000).split("\n\n")) == 5_000


def test_every_page_has_a_row(spark):
    html = PAGES["marked article"][0]
    pages = spark.createDataFrame(
        [(1, "u", html, "x"), (1, "u", html, "x"), (2, None, None, "x"), (3, "v", "", None)], "page_id long, url string, html string, text string")
    rows = sorted(main_texts(pages).collect(), key=lambda r: r["page_id"])
    assert [r["text"] for r in rows] == [page_text(html)] * 2 + ["", ""]
    assert main_texts(pages.where("page_id > 9")).count() == 0

"""Main text of web pages, on pages made up for the tests."""

from html import escape

import pytest

from gridscout.llm import main_text

ARTICLE = """<!DOCTYPE html><head><title>Not this</title><script>var t = "</p><article>no";</script><style>p{}</style>
<body class="has-sidebar"><header><h1>Site name</h1></header><nav><ul><li><a href=/>Home</a></ul></nav>
<div class="cookie-notice">We use cookies</div><div id=sideBar>Aside</div>
<article class="post no-comments"><header><h1>Head &amp; line</h1></header>
<p>First <b>bold<br>line</b><script>no()</script> goes
 on &lt;here&gt;<span class="share-buttons">Share <a>this</a></span>.<p>Second &eacute;&#8212;<!-- <p>never --><button>Buy</button> one
<ul><li>a<ul><li>b</ul><li>c</ul><form><p>Your mail</form><aside>More</aside>
<table><tr><td>x<td>y</table><p hidden>Unseen</p><pre> kept   apart </pre>
<section class="comments"><article><p>A reader says</article></section></article>
<footer>&copy; us</footer><div class=ad>Buy"""


def _text(page):
    return "\n\n".join(text for text, _ in main_text.read_page(page, "host")[0])


def test_named_parts_and_loose_markup():
    assert _text(ARTICLE) == ("Head & line\n\nFirst bold line goes on <here>.\n\nSecond é— one\n\na\n\nb\n\nc\n\nx\n\ny\n\nkept apart")


@pytest.mark.parametrize("page, text", [
    ("", ""), (" \n ", ""), ("only text", "only text"), ("a < b & c", "a < b & c"), ("<p>cut <a href='x", "cut"), ("<!-- open", ""),
    ("<p>a<b>b<p>c</b>d", "ab\n\ncd"), ("<script>x", ""), ("<nav>menu</nav></p>x</div>y", "x\n\ny"), ("<p>1</i>2</P>3", "12\n\n3"),
    ("<form><input><article><p>whole page in a form</article></form>", "whole page in a form"), ("<button>x<p>open", "x\n\nopen"),
    ("<p>two<div>blocks", "two\n\nblocks"), ("<main><h2>t</h2>u</main>", "t\n\nu"), ("&am &amp &#0; &#x110000;", "&am & � �"),
])
def test_odd_markup(page, text):
    assert _text(page) == text


def test_deep_and_unclosed_markup_takes_linear_time():
    assert _text("<div>" * 50_000 + "deep") == "deep"
    assert _text("<button><span class=ad>" * 20_000 + "x").strip() in ("", "x")
    assert _text('<a b="' * 20_000) == ""


def _page(k, menu, article, foot):
    """A page whose markup names nothing."""
    items = "".join(f"<li><a>{escape(x)}</a></li>" for x in menu)
    return f"<body><div><ul>{items}</ul></div><div><h1>Title {k}</h1>{''.join(f'<p>{x}</p>' for x in article)}</div><div>{foot}</div>"


def test_parts_alike_on_all_pages_of_a_host_go(spark):
    """Menus and footers by entropy, also on a host with most pages; single pages, copies and repeated lines stay whole."""
    menu, rows, want = ["Home", "News", "Contact us"], [], {}
    for k in range(60):
        texts = [f"Paragraph {j} of page {k}." for j in range(k % 7 + 1)] + ["A line that every page has."]
        url = f"https://{'HOT' if k % 4 else f'small{k % 8}'}.example.org:80/{k}"
        rows.append((k, url, _page(k, menu, texts, "All rights reserved"), "clash", k))
        want[k] = "\n\n".join([f"Title {k}", *texts])
    article = [f"Words {j}" for j in range(9)]
    for k in range(60, 80):
        rows.append((k, "http://copies.example.org/", _page(0, menu, article, "Foot"), None, 1))
        want[k] = "\n\n".join([*menu, "Title 0", *article, "Foot"])  # nothing tells the parts of equal pages apart
    rows.append((80, "ftp://lonely.example.org/x", _page(1, menu, article, "Foot"), None, 1))
    want[80] = "\n\n".join([*menu, "Title 1", *article, "Foot"])
    rows += [(None, None, None, None, None), (81, None, "", "", 0), (81, None, "", "", 0), (82, "no url", ARTICLE, "", 0)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, id string, path int")
    found = main_text.extract(pages, to="out")
    assert found.columns == ["page_id", "url", "id", "path", "out"]
    found = found.collect()
    assert len(found) == len(rows)
    texts = {r.page_id: r.out for r in found}
    assert {k: texts[k] for k in want} == want
    assert texts[None] == texts[81] == "" and sum(r.page_id == 81 for r in found) == 2
    assert texts[82] == _text(ARTICLE)
    assert main_text.extract(pages.limit(0)).count() == 0

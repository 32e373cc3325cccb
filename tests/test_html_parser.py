"""The fast page tokenizer builds the same tree as the standard-library parser.

Every page of the given tables is compared, plus hand-made markup with the
constructs real pages contain (all content made up for the tests).
"""

import datetime as dt
import os
import tracemalloc

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from jobscope.sources.html_cards import Element, cards_from_pages, page_cards, parse_html, parse_html_stdlib
from tests.conftest import data_root

TRICKY = [
    '<div><p>unclosed <p>second <b>bold</div><li>one<li>two</ul>',
    '<script>var t = "<p>x</p>"; if (a < b) { c = "</p>"; }</script><p>after</p>',
    '<STYLE type="text/css">p > a { color: red }</STYLE><A HREF="//x.example/job/1?s">Up&amp;Down</A>',
    '<!-- <article class="b-block--top-bord">hidden</article> --><span>a &lt; b &gt; c &#39;q&#39; &copy;</span>',
    '<!DOCTYPE html><br/><img src="a.png"><input disabled><div class=\'a  b\' data-x=1>t</div>',
    'text with < lone bracket and 3 < 4 > 2 <a href="/job/9?x=1&amp;y=2">link</a>',
    '<ul class="b-list-inline b-clearfix job-list-intro b-content"><li>台北市</li><li>1年</li></ul></span></p>',
    '<div><span class="b-tit__date">\n 3/01 \n</span></div><p>end</p></div></div>',
    '<article class="b-block--top-bord"><a class="js-job-link" href="//h/job/1?a"><em>資料</em>工程師</a>',
    '<p title="a > b">x</p><p title=\'c\'>y<p title=d>z',
    '<title>a <b>x</b> &amp; y</title><textarea>t <i>u</i></textarea><noscript><p>n</p></noscript>',
    '<xmp><a>q</a></xmp><style>p{}</style >x<plaintext><a>',
]


def tree(node):
    if isinstance(node, str):
        return node
    return (node.tag, tuple(sorted(node.attrs.items())), tuple(tree(c) for c in merge_text(node.children)))


def merge_text(children):
    out = []
    for c in children:
        if isinstance(c, str) and out and isinstance(out[-1], str):
            out[-1] += c
        elif not (isinstance(c, str) and c == ""):
            out.append(c)
    return out


@pytest.mark.parametrize("html", TRICKY)
def test_same_tree_on_tricky_markup(html):
    assert tree(parse_html(html)) == tree(parse_html_stdlib(html))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_same_cards_on_every_page(folder):
    path = os.path.join(data_root(), folder, "page_fetches.parquet")
    bodies = [b for b in pq.read_table(path, columns=["body"]).column("body").to_pylist() if b]
    assert bodies
    for body in bodies:
        assert page_cards(body) == page_cards(body, parse_html_stdlib)


def test_element_attributes_are_parsed_lazily():
    node = Element("a", ' href="//h/job/1?x=1&amp;y=2" class="js-job-link  b"', None)
    assert node.attrs == {"href": "//h/job/1?x=1&y=2", "class": "js-job-link  b"}
    assert node.classes() == {"js-job-link", "b"}


def test_parsed_pages_are_freed_at_once():
    """Made-up pages with one card and much text each."""
    body = '<article class="b-block--top-bord"><a href="//x/job/1">t</a></article><p>' + "字" * 50_000 + "</p>"
    n = 200
    pages = pa.record_batch({"keyword": ["k"] * n, "search_time": pa.array([dt.datetime(2024, 1, 1)] * n, pa.timestamp("us")),
                             "page": pa.array(range(n), pa.int32()), "body": [body] * n})
    frame = pages.to_pandas()
    tracemalloc.start()
    try:
        cards = [card for found in cards_from_pages(iter([frame])) for card in found.to_dict("records")]
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert [(card["page"], card["pos"], card["detail_url"]) for card in cards] == [(i, 0, "https://x/job/1") for i in range(n)]
    assert peak < n * len(body) / 4

"""Main texts of pages in several layouts, all made up for the tests, and minimum cuts against all labellings."""

from __future__ import annotations

import random
from itertools import product

import pytest

from hacienda.llm import main_text
from tests.llm.rows import prose

LONG = ["The council met on Tuesday and heard what the new bridge will cost the town over ten years.", "Of.", "It voted &amp; adjourned; the   minutes\nare public."]
TEXT = "Bridge costs\nThe council met on Tuesday and heard what the new bridge will cost the town over ten years.\nOf.\nIt voted & adjourned; the minutes are public."
BODY = "<h1>Bridge costs</h1>" + "".join(f"<p>{p}</p>" for p in LONG)
MENU = "<ul><li><a href=/>Home</a><li><a href=/n>All the latest news</a><li><a href=/c>Contact</a></ul>"

LAYOUTS = {
    "marked": f"<nav>{MENU}</nav><article>{BODY}</article><footer>&copy; The town paper. All rights are reserved by us.</footer>",
    "never closed": f"<nav>{MENU}</nav><article><h1>Bridge costs</h1><p><b>{LONG[0]}<br><p>{LONG[1]}<p>{LONG[2]}",
    "plain divs": f"<div>{MENU}</div><div><div>{BODY}</div></div><div><a href=/i>Imprint</a> | <a href=/p>Privacy</a></div>",
    "named divs": f"<div class='top-nav'>{MENU}</div><div id=content>{BODY}</div><div class=sidebar><p>Read next: the mayor explains why the old bridge has to go.</p></div>",
    "advert inside": f"<main><h1>Bridge costs</h1><p>{LONG[0]}</p><div class='ad-slot'><p>Buy a car today. It is the best car you will ever own.</p></div><p>{LONG[1]}</p><p>{LONG[2]}</p></main>",
    "comments": f"<article>{BODY}<section id=comments><h2>2 comments</h2><article class=comment><p>I think that this bridge is far too expensive for us.</p></article></section></article>",
    "comments after": f"<article>{BODY}</article><div class=comment-list><article><p>I think that this bridge is far too expensive for us.</p></article></div>",
    "notice and form": f"<div class='cookie-notice'><p>We use cookies. You accept this by reading on.</p></div><main><article>{BODY}</article><form><label>Your address</label><button>Send</button></form></main>",
    "header in article": f"<header><h2>The town paper</h2></header><article><header><h1>Bridge costs</h1></header>{BODY[BODY.index('<p>'):]}</article><aside><p>More about bridges can be found in our archive.</p></aside>",
    "markup and scripts": f"<!-- <p>old</p> --><style>p{{margin:0}}</style><script>var t='</p><p>text</p>';</script><noscript>Turn on scripts.</noscript><article>{BODY}</article>",
    "links in the text": f"<div>{MENU}</div><article>{BODY.replace('new bridge', '<a href=/b>new <i>bridge</i></a>')}</article>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_article_alone_is_kept(layout):
    assert main_text.main_text(f"<!DOCTYPE html><html><head><title>Bridge</title></head><body>{LAYOUTS[layout]}</body></html>") == TEXT


def test_cut_is_the_cheapest_labelling():
    draw = random.Random(8)
    for _ in range(150):
        n = draw.randint(1, 9)
        prices = [draw.randint(-9, 9) for _ in range(n)]
        edges = [(a, b, draw.randint(0, 6)) for a in range(n) for b in range(a + 1, n) if draw.random() < 0.5]

        def cost(labels):
            return sum(abs(p) for p, l in zip(prices, labels) if p and l != (p > 0)) + sum(c for a, b, c in edges if labels[a] != labels[b])

        assert cost(main_text.minimum_cut(prices, edges)) == min(map(cost, product([False, True], repeat=n)))


def test_odd_pages(spark):
    long = f"<article>{''.join(f'<p>{prose(s, 30)}.</p>' for s in range(3000))}</article>"
    rows = [(1, None), (2, ""), (3, "no markup at all, but a whole sentence that says a good deal about it."), (4, "<p"), (None, "<div><a href=x>link</a></div>"), (5, long), (5, long)]
    pages = spark.createDataFrame([(i, None, h, "x") for i, h in rows], "page_id bigint, url string, html string, text string")
    found = [(r.page_id, r.text) for r in main_text.extract(pages).collect()]
    whole = "\n".join(f"{prose(s, 30)}." for s in range(3000))
    assert found == [(1, ""), (2, ""), (3, rows[2][1]), (4, ""), (None, ""), (5, whole), (5, whole)]
    assert main_text.extract(pages.limit(0)).count() == 0

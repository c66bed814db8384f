"""The main text of web pages: a minimum cut separates content from boilerplate.

Each block of text pays a price for being called content and another for being called boilerplate, as a linear
classifier of its surroundings and its words sees it. Blocks that follow each other, or have the same parent, pay for
different labels. The cheapest labelling is a minimum cut between the two labels, found as a maximum flow.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hacienda.llm.words import text_slices

#: Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead title tr ul".split()
)
PARAGRAPH, OTHER_BLOCKS = frozenset(["p"]), BLOCKS - {"p"}
#: Elements whose contents are never text of the page.
UNSEEN = frozenset("audio button canvas head iframe map math noscript object script select style svg template textarea title video".split())
#: Elements without an end.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An element that begins ends an open one of these kinds, up to the nearest element that may hold both.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
}

#: Prices in hundredths of a log-odds unit. Positive values speak for content.
REGIONS = {"article": 400, "main": 300, "nav": -1200, "footer": -1200, "aside": -1200, "form": -1200, "dialog": -1200, "header": -1200, "menu": -1200}
ROLES = {
    "main": 300, "article": 400, "navigation": -1200, "banner": -1200, "contentinfo": -1200, "complementary": -1200, "search": -1200, "form": -1200,
    "dialog": -1200, "alertdialog": -1200, "alert": -1200, "menu": -1200, "menubar": -1200, "toolbar": -1200,
}
#: Words in the class or id of an element.
CONTENT_NAMES = frozenset("article body content entry main post story text".split())
OTHER_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies discussion disqus feedback "
    "footer gdpr header masthead menu modal nav navbar navigation newsletter notice notification outbrain pager pagination popup promo promotion reactions "
    "recommended related replies reply respond share sharing sidebar signup social sponsor sponsored subscribe taboola teaser toolbar widget".split()
)
CONTENT_NAME, OTHER_NAME, HIDDEN = 250, -1200, -2000
#: Base price, price of a word (up to 40 count), of a block that ends like a sentence, of a heading, and of text within links.
BASE, WORD, SENTENCE, HEADING, LINKED = -60, 8, 80, 60, -500
#: Prices for different labels of blocks that follow each other, and of neighbours with the same parent.
NEXT, SIBLING = 120, 160

_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_SENTENCE = re.compile(r"[.!?…:;。！？][\"'”’»)\]]*$")


class Block(NamedTuple):
    """A block's text with single spaces, its parent's number, the characters in links and the price of its surroundings."""

    text: str
    parent: int
    linked: int
    surroundings: int
    heading: bool


class Element(NamedTuple):
    tag: str
    number: int
    price: int
    unseen: bool


def region_price(tag: str, attributes: dict[str, str | None], within: int) -> int:
    """The price of an element's region. What is inside boilerplate stays boilerplate, whatever it is called."""
    names = {word.lower() for key in ("class", "id") for word in _NAME.findall(attributes.get(key) or "")}
    price = REGIONS.get(tag, 0)
    if tag == "header" and within > 0:
        price = 0  # the heading of an article, not of the page
    price = min(price, 0) + max(price, 0, CONTENT_NAME if names & CONTENT_NAMES else 0, ROLES.get(attributes.get("role") or "", 0))
    price += min(ROLES.get(attributes.get("role") or "", 0), 0)
    if names & OTHER_NAMES and tag not in ("html", "body", "article", "main"):
        price = OTHER_NAME
    if "hidden" in attributes or (attributes.get("aria-hidden") == "true") or "display:none" in (attributes.get("style") or "").replace(" ", ""):
        price = HIDDEN
    return min(price, within) if within < 0 or price < 0 else max(price, within)


class Blocks(HTMLParser):
    """Cuts a page into blocks of text, whether or not its elements are closed."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [Element("", 0, 0, False)]
        self.found: list[Block] = []
        self.parts: list[str] = []
        self.elements = self.links = self.linked = 0

    def updatepos(self, i: int, j: int) -> int:
        """Line numbers are not needed."""
        return j

    def finish_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            block = next((e for e in reversed(self.open) if e.tag in BLOCKS), self.open[0])
            above = next((e for e in reversed(self.open) if e.tag in BLOCKS and e is not block), self.open[0])
            heading = len(block.tag) == 2 and block.tag[0] == "h" and block.tag != "hr"
            self.found.append(Block(text, above.number if block.tag in ("p", "li") or heading else block.number, self.linked, self.open[-1].price, heading))
        self.parts, self.linked = [], 0

    def close_to(self, place: int) -> None:
        self.links -= sum(e.tag == "a" for e in self.open[place:])
        del self.open[place:]

    def nearest(self, tags: frozenset[str] | set[str], stop: frozenset[str] | set[str] = frozenset()) -> int | None:
        for place in range(len(self.open) - 1, 0, -1):
            if self.open[place].tag in tags:
                return place
            if self.open[place].tag in stop:
                return None
        return None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.finish_block()
            place = self.nearest(PARAGRAPH, OTHER_BLOCKS)
            if place:
                self.close_to(place)
        if tag in ENDS and (place := self.nearest(*ENDS[tag])):
            self.close_to(place)
        if tag in EMPTY:
            self.parts.append(" " if tag in ("br", "wbr", "img") and tag != "wbr" else "")
            return
        self.elements += 1
        self.links += tag == "a"
        last = self.open[-1]
        self.open.append(Element(tag, self.elements, region_price(tag, dict(attrs), last.price) if attrs or tag in REGIONS else last.price, last.unseen or tag in UNSEEN))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        place = self.nearest({tag})
        if place:
            if tag in BLOCKS:
                self.finish_block()
            self.close_to(place)

    def handle_data(self, data: str) -> None:
        if not self.open[-1].unseen:
            self.parts.append(data)
            if self.links:
                self.linked += len(data.strip())


def blocks(html: str) -> list[Block]:
    parser = Blocks()
    parser.feed(html)
    parser.close()
    parser.finish_block()
    return parser.found


def price(block: Block) -> int:
    """Above 0 for blocks that look like content by themselves."""
    words = min(block.text.count(" ") + 1, 40)
    share = min(1.0, block.linked / len(block.text))
    return block.surroundings + BASE + WORD * words + SENTENCE * bool(_SENTENCE.search(block.text)) + HEADING * block.heading + round(LINKED * share)


def minimum_cut(prices: list[int], edges: list[tuple[int, int, int]]) -> list[bool]:
    """The labelling with the least sum of refused prices and of the capacities of edges between different labels.

    A node with a positive price is tied to the label True, one with a negative price to False. Flow runs from the
    former to the latter by shortest paths until none is left; what can still be reached is True.
    """
    left = list(prices)
    targets: list[int] = []
    room: list[int] = []
    at: list[list[int]] = [[] for _ in prices]
    for a, b, capacity in edges:
        for node, other in ((a, b), (b, a)):
            at[node].append(len(targets))
            targets.append(other)
            room.append(capacity)
    while True:
        level = [0 if value > 0 else -1 for value in left]
        queue = deque(node for node, value in enumerate(left) if value > 0)
        reached = False
        while queue:
            node = queue.popleft()
            reached = reached or left[node] < 0
            for edge in at[node]:
                if room[edge] and level[targets[edge]] < 0:
                    level[targets[edge]] = level[node] + 1
                    queue.append(targets[edge])
        if not reached:
            return [value >= 0 for value in level]
        tried = [0] * len(left)
        for source in [node for node, value in enumerate(left) if value > 0]:
            path: list[int] = []
            node = source
            while left[source] > 0:
                if left[node] < 0:
                    pushed = min(left[source], -left[node], *(room[edge] for edge in path))
                    left[source] -= pushed
                    left[node] += pushed
                    for edge in path:
                        room[edge] -= pushed
                        room[edge ^ 1] += pushed
                    path, node = [], source
                elif tried[node] < len(at[node]):
                    edge = at[node][tried[node]]
                    if room[edge] and level[targets[edge]] == level[node] + 1:
                        path.append(edge)
                        node = targets[edge]
                    else:
                        tried[node] += 1
                elif path:
                    node = targets[path.pop() ^ 1]
                    tried[node] += 1
                else:
                    break


def main_text(html: str | None) -> str:
    """The texts of the blocks labelled content, one to a line; empty for a page without any."""
    found = blocks(html or "")
    edges = [(i, i + 1, NEXT) for i in range(len(found) - 1)]
    last: dict[int, int] = {}
    for i, block in enumerate(found):
        if block.parent in last:
            edges.append((last[block.parent], i, SIBLING))
        last[block.parent] = i
    return "\n".join(block.text for block, content in zip(found, minimum_cut([price(b) for b in found], edges)) if content)


def extract(pages: DataFrame) -> DataFrame:
    """`page_id`, `url` and `text`, the main text of the whole `html`, of every page.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and readers' comments are left out. White space
    within a block is one space, and a line break within a paragraph counts as white space. NULL and empty pages have
    an empty text. Repeated rows and missing ids stay; other columns are ignored.
    """

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole)):
            texts = [main_text(html.as_py()) for html in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", F.col("html").alias("text")).mapInArrow(per_batch, f"page_id {kind}, url string, text string")

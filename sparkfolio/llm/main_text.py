"""The main text of web pages, by boosted trees over the nodes of the page.

Each block-level element is described by its text density, links, depth,
siblings and the words in its attributes, and boosted trees estimate whether it
holds main text.  The choice is then made for the whole tree at
once: the most likely one in which nothing inside a dropped element is kept.

Pages carry no labels to learn from, so the trees are fitted on pages composed
for that purpose, in many layouts, whose main text is known.  What a word in an
attribute says is learned from them too.  Some of the pages have unknown names or
none, so that the shape of a page decides where its names say nothing.
"""

from __future__ import annotations

import math
import random
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfolio.llm.boosting import BoostedTrees, fit_boosted_trees
from sparkfolio.sources.tables import read_table

#: Elements that start a block of text.
BLOCKS = frozenset("address article aside blockquote body center dd details dialog div dl dt fieldset figcaption "
                   "figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre "
                   "section summary table tbody td tfoot th thead tr ul".split())
#: Elements whose text is never shown, or belongs to a control.
SILENT = frozenset("script style title noscript template iframe object svg annotation annotation-xml button "
                   "select option textarea".split())
#: Elements that a new one of the same kind closes, up to the element in which they may nest.
_CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
           "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
#: Silent elements that end where another of their kind starts.
_ALONE = frozenset(("button", "option", "select"))
#: Tags that say what they hold, as attributes do.
_TELLING = frozenset("article aside blockquote footer form header main menu nav section".split())


class Node:
    __slots__ = ("tag", "parent", "depth", "words", "chars", "linked", "stops", "nodes", "children", "place", "marked")

    def __init__(self, tag: str, parent: Node | None, words: frozenset[str], marked: bool) -> None:
        self.tag, self.parent, self.words, self.marked = tag, parent, words, marked
        self.depth = parent.depth + 1 if parent else 0
        self.place = parent.children if parent else 0
        self.chars = self.linked = self.stops = self.children = 0
        self.nodes = 1


class PageReader(HTMLParser):
    """Lists the block-level nodes of a page, parents first, and its text as
    blocks, each with the node that holds it."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("#page", None, frozenset(), False)]
        self.blocks: list[tuple[Node, list[str]]] = []
        self._open, self._silent, self._links, self._fresh = self.nodes[0], [], 0, True
        self.feed(html)
        self.close()
        for node in reversed(self.nodes[1:]):
            parent = node.parent
            parent.chars += node.chars
            parent.linked += node.linked
            parent.stops += node.stops
            parent.nodes += node.nodes

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._silent:
            if self._silent[0] != "option" or tag not in BLOCKS and tag not in ("option", "optgroup"):
                if tag in _ALONE and tag in self._silent:
                    del self._silent[self._silent.index(tag):]
                self._silent.append(tag)
                return
            self._silent.clear()  # an option needs no end tag and holds no blocks
        if tag in SILENT:
            self._silent.append(tag)
        elif tag == "br":
            self.handle_data(" ")
        elif tag == "a":
            self._links = 1
        elif tag in BLOCKS:
            if self._open.tag == "p":
                self._open = self._open.parent
            if tag in _CLOSES:
                self._leave(*_CLOSES[tag])
            text = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role", "itemprop"))
            words = frozenset(re.findall("[a-z]+", text.lower())) | ({tag} & _TELLING)
            node = Node(tag, self._open, words, any(name == "data-main" for name, _ in attrs))
            self._open.children += 1
            self.nodes.append(node)
            self._fresh = True
            if tag != "hr":
                self._open = node

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # A slash closes nothing in HTML, except in drawings and formulas.
        if tag not in ("svg", "annotation", "annotation-xml"):
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in self._silent:
            while self._silent.pop() != tag:
                pass
            return
        if self._silent:  # what ends here began before the silent element, or nowhere
            if self._silent[0] != "option" and not self._inside(tag):
                return
            self._silent.clear()
        if tag == "a":
            self._links = 0
        elif tag in BLOCKS:
            self._leave({tag}, set())
            self._fresh = True

    def _inside(self, tag: str) -> bool:
        """Whether an element of this kind is open."""
        node = self._open
        while node and node.tag != tag:
            node = node.parent
        return node is not None

    def _leave(self, tags: set[str], within: set[str]) -> None:
        node = self._open
        while node.parent and node.tag not in tags:
            if node.tag in within:
                return
            node = node.parent
        if node.parent:
            self._open = node.parent

    def handle_data(self, data: str) -> None:
        if self._silent:
            return
        if self._fresh:
            self.blocks.append((self._open, []))
            self._fresh = False
        self.blocks[-1][1].append(data)
        size = len(data.strip())
        self._open.chars += size
        self._open.linked += size * self._links
        self._open.stops += data.count(".") + data.count(",")


def describe(nodes: list[Node], says: dict[str, float]) -> np.ndarray:
    """The features of each node, parents first.  ``says`` has the log odds that
    text under an element with some word in its attributes is main text."""
    largest: dict[Node, int] = {}
    for node in nodes[1:]:
        largest[node.parent] = max(largest.get(node.parent, 0), node.chars)
    rows, inherited = [], {}
    for node in nodes:
        parent = node.parent or node
        odds = [says.get(word, 0.0) for word in node.words]
        main, other = max(odds, default=0.0), min(odds, default=0.0)
        size = (node.chars + 1) / (largest.get(parent, node.chars) + 1) if node.parent else 1.0
        above = inherited.get(parent, (0.0, 0.0, 1.0))
        inherited[node] = max(above[0], main), min(above[1], other), min(above[2], size)
        rows.append((math.log1p(node.chars), node.chars / node.nodes, node.linked / (node.chars + 1),
                     node.stops / (node.chars + 1), node.depth, node.nodes, parent.children, node.place,
                     node.chars / (parent.chars + 1), parent.linked / (parent.chars + 1), size, main, other, *above,
                     node.tag in ("p", "blockquote", "pre"), node.tag in ("li", "ul", "ol"),
                     node.tag in ("h1", "h2", "h3", "h4", "h5", "h6")))
    return np.array(rows, float)


@dataclass
class PageModel:
    """What attributes say, and trees over the features of nodes."""

    says: dict[str, float]
    trees: BoostedTrees

    def chances(self, nodes: list[Node]) -> np.ndarray:
        """The probability that each node of a page holds main text."""
        return self.trees.chances(describe(nodes, self.says))


def decode(nodes: list[Node], chances: np.ndarray) -> set[Node]:
    """The most likely set of nodes to keep that has the parent of each member."""
    chances = np.clip(chances, 1e-6, 1 - 1e-6)
    odds = dict(zip(nodes, np.log(chances / (1 - chances)).tolist(), strict=True))
    for node in reversed(nodes):  # a node brings what its children add when kept
        if node.parent and odds[node] > 0:
            odds[node.parent] += odds[node]
    kept: set[Node] = set()
    for node in nodes:
        if odds[node] > 0 and (node.parent is None or node.parent in kept):
            kept.add(node)
    return kept


def compose_page(draw: random.Random, names: str = "usual") -> str:
    """A page in a random layout, for fitting; elements that hold main text
    directly have the attribute ``data-main``.  All of its words are made up.
    ``names`` may be "usual", "foreign" (made up too) or "none" (plain elements)."""
    def text(least: int, most: int) -> str:
        words = ["".join(draw.choices("aeioulnrst", k=draw.randint(2, 9))) for _ in range(draw.randint(least, most))]
        return " ".join(word + draw.choice(["", "", "", "", ",", "."]) for word in words).capitalize() + "."

    def element(tags: str, labels: str, inside: str) -> str:
        tag, name = draw.choice(tags.split()), draw.choice(labels.split())
        if names != "usual":
            name = "".join(draw.choices("bcdfgkmpvz", k=6))
            return f'<div class="{name}">{inside}</div>' if names == "foreign" else f"<div>{inside}</div>"
        label = draw.choice([f' class="{name}"', f' id="{name}"', f' class="{name} box"', ""])
        return f"<{tag}{label if tag in ('div', 'section', 'ul') or draw.random() < 0.5 else ''}>{inside}</{tag}>" \
            if label or tag not in ("div", "section") else f'<{tag} class="{name}">{inside}</{tag}>'

    def links(tags: str, labels: str) -> str:
        items = [f'<a href="#">{text(1, 3)}</a>' for _ in range(draw.randint(2, 9))]
        listed = names == "usual" or draw.random() < 0.5
        return element(tags, labels, f"<ul><li>{'</li><li>'.join(items)}</li></ul>" if listed else " ".join(items))

    def others(most: int) -> str:
        kinds = [
            lambda: links("nav div aside", "menu nav navbar navigation toolbar sidebar related recommended breadcrumb breadcrumbs pagination tags"),
            lambda: element("div aside", "ad ads advert advertisement promo sponsor sponsored banner", text(3, 40)),
            lambda: element("div section aside", "cookie-notice consent notice alert warning newsletter disclaimer popup modal", f"<p>{text(5, 40)}</p>"),
            lambda: element("form", "search signup login subscribe", f"<p>{text(2, 12)}</p><input>"),
            lambda: element("aside div", "sidebar widget aside", f"<h3>{text(1, 4)}</h3><p>{text(8, 50)}</p>"),
            lambda: element("div", "share social author byline tags meta", text(1, 10)),
        ]
        return "".join(draw.choice(kinds)() for _ in range(draw.randint(0, most)))

    def main(tag: str, least: int, most: int) -> str:
        return f"<{tag} data-main>{text(least, most)}</{tag}>"

    parts = [main("h1", 2, 12)] if draw.random() < 0.8 else []
    for _ in range(draw.choice([1, 2, 4, 8, 16])):
        kind = draw.random()
        parts.append(main("h2", 1, 8) if kind < 0.1 else main("blockquote", 5, 50) if kind < 0.15 else
                     "<ul>" + "".join(main("li", 2, 20) for _ in range(draw.randint(2, 6))) + "</ul>" if kind < 0.22 else
                     "<table><tr>" + main("td", 1, 5) + main("td", 1, 5) + "</tr></table>" if kind < 0.26 else
                     (others(1) if names == "usual" else links("div", "menu")) if kind < 0.32 else main("p", 1, 12) if kind < 0.5 else main("p", 10, 120))
    article = element("article article main div section", "content post article-body articlebody entry story main-text", "".join(parts))
    replies = "".join(element("div li article", "comment reply", f"<p>{text(3, 60)}</p>") for _ in range(draw.randint(1, 8)))
    comments = element("section div", "comments discussion disqus replies respond responses-comments", f"<h3>{text(1, 3)}</h3>{replies}")
    body = (element("header div", "header masthead", text(1, 8)) if draw.random() < 0.6 else "") + others(3) + article \
        + others(2) + (comments if names == "usual" and draw.random() < 0.5 else "") + element("footer div", "footer", text(2, 30))
    for _ in range(draw.choice([0, 0, 0, 1, 1, 2, 3])):
        body = element("div", "page wrapper container", body)
    head = f"<html><head><title>{text(1, 6)}</title></head>" if draw.random() < 0.7 else ""
    return f"{head}<body>{body}</body>"


@cache
def fitted_trees(pages: int = 800) -> PageModel:
    """Trees fitted on composed pages; a node is positive if main text is in it."""
    draw = random.Random(5)
    read = [PageReader(compose_page(draw, draw.choice(["usual", "usual", "foreign", "none"]))).nodes for _ in range(pages)]
    labels: list[bool] = []
    seen: dict[str, np.ndarray] = {}
    for nodes in read:
        main = {node: node.chars * node.marked for node in nodes}
        for node in reversed(nodes[1:]):
            main[node.parent] += main[node]
        for node in nodes:
            share = main[node] / max(node.chars, 1)
            for word in node.words:
                seen[word] = seen.get(word, 0) + np.array([share, 1 - share, 1])
        labels += [size > 0 for size in main.values()]
    says = {word: math.log((main + 0.5) / (other + 0.5)) for word, (main, other, times) in seen.items() if times >= 5}
    rows = np.concatenate([describe(nodes, says) for nodes in read])
    return PageModel(says, fit_boosted_trees(rows, np.array(labels, float), trees=60))


def extract(pages: list[str], model: PageModel) -> list[str]:
    """The main text of each page: its blocks, a blank line between them."""
    readers = [PageReader(html) for html in pages]
    if not readers:
        return []
    chances = model.trees.chances(np.concatenate([describe(reader.nodes, model.says) for reader in readers]))
    ends = np.cumsum([len(reader.nodes) for reader in readers])[:-1]
    out = []
    for reader, own in zip(readers, np.split(chances, ends), strict=True):
        kept = decode(reader.nodes, own)
        blocks = (" ".join("".join(parts).split()) for node, parts in reader.blocks if node in kept)
        out.append("\n\n".join(block for block in blocks if block))
    return out


def main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` without the html, with the main ``text`` and its length ``n_chars``.

    White space within a block becomes one space.  Null and empty html, and pages
    without main text, give an empty text.  Other columns are passed through,
    but for any named ``text`` or ``n_chars``, which are replaced.
    """
    model = fitted_trees()

    @F.pandas_udf("string")
    def read(html: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for column in html:
            values = [value or "" for value in column]
            yield pd.Series([text for first in range(0, len(values), 200)
                             for text in extract(values[first:first + 200], model)], dtype=object)

    read_pages = pages.withColumn("text", read(F.col(html_col)))
    read_pages = read_pages.withColumn("n_chars", F.length("text").cast("long"))
    return read_pages if html_col in ("text", "n_chars") else read_pages.drop(html_col)


def run_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all ``pages``."""
    return main_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))

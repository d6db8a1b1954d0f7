"""Main text of web pages by a tree-structured graphical model.

Every element of a page is a yes/no variable: part of the main text or not. Its
tag, its class names and its text speak for one or the other, and potentials tie
each element to its parent. One pass of messages from the leaves to the root and
one back give each element's exact marginal. The weights are trained on labelled
pages by following the likelihood's gradient.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from travelbill.llm.labelled_pages import PAGES

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = frozenset("head title script style noscript template svg annotation annotation-xml iframe object select textarea button".split())
# An opening tag ends an open element of these tags, up to the given border.
CLOSES = {
    **{tag: ({"p"}, {"td", "th", "table", "button"}) for tag in "address article aside blockquote center details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split()},
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select"}),
    "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"}),
}

# Elements that start a line of their own. All others, pictures, formulas and scripts
# among them, stand within a line and belong to the block around them.
BLOCKS = frozenset(CLOSES) | frozenset(
    "html head body title caption thead tbody tfoot colgroup optgroup legend summary dialog hgroup search figcaption dir frameset noscript".split()
)

TAG_FEATURES = (
    {"article", "main"}, {"nav", "menu"}, {"header"}, {"footer"}, {"aside"}, {"form", "fieldset"}, {"p", "pre", "blockquote"},
    {"h1", "h2", "h3", "h4", "h5", "h6"}, {"ul", "ol", "li", "dl", "dt", "dd"}, {"table", "tr", "td", "th"}, {"html", "body"},
)
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo banner nav navigation navbar menu breadcrumb breadcrumbs sidebar side related "
    "footer foot header masthead cookie cookies consent notice notices disclaimer alert popup modal newsletter subscribe signup share social "
    "comment comments reply replies discussion form login search widget toolbar pagination contentinfo complementary".split()
)
MAIN_NAMES = frozenset("article content main post entry story body text".split())
N_FEATURES = len(TAG_FEATURES) + 6
_SPACE = re.compile(r"\s+")
_NAME = re.compile("[a-z]+")


@dataclass(slots=True)
class Node:
    tag: str
    parent: int
    names: frozenset[str] = frozenset()
    mark: str | None = None
    hidden: bool = False
    letters: int = 0
    linked: int = 0


@dataclass
class Page(HTMLParser):
    """Elements in page order, and blocks of text with the element they lie in."""

    nodes: list[Node] = field(default_factory=lambda: [Node("", -1)])
    blocks: list[tuple[int, list[str]]] = field(default_factory=list)
    open: list[int] = field(default_factory=lambda: [0])
    fresh: bool = True

    def __post_init__(self):
        HTMLParser.__init__(self, convert_charrefs=True)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in CLOSES:
            ends, border = CLOSES[tag]
            for depth in range(len(self.open) - 1, 0, -1):
                name = self.nodes[self.open[depth]].tag
                if name in border:
                    break
                if name in ends:
                    del self.open[depth:]
                    if tag != "tr":
                        break
        if tag == "br":
            self.handle_data(" ")
        if tag in BLOCKS:
            self.fresh = True
        if tag in VOID:
            return
        given = dict(attrs)
        named = " ".join(filter(None, (given.get("class"), given.get("id"), given.get("role")))).lower()
        parent = self.open[-1]
        hidden = tag in HIDDEN or "hidden" in given or self.nodes[parent].hidden
        self.open.append(len(self.nodes))
        self.nodes.append(Node(tag, parent, frozenset(_NAME.findall(named)), given.get("data-main"), hidden))

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.nodes[self.open[depth]].tag == tag:
                del self.open[depth:]
                break
        if tag in BLOCKS:
            self.fresh = True

    def handle_data(self, data: str) -> None:
        at = self.open[-1]
        if self.nodes[at].hidden:
            return
        link = False
        while at and self.nodes[at].tag not in BLOCKS:  # inline elements belong to their block
            link |= self.nodes[at].tag == "a"
            at = self.nodes[at].parent
        if self.fresh or not self.blocks or self.blocks[-1][0] != at:
            self.blocks.append((at, []))
            self.fresh = False
        self.blocks[-1][1].append(data)
        size = len(data.strip())
        self.nodes[at].letters += size
        self.nodes[at].linked += size * link

    def unknown_decl(self, data: str) -> None:
        """Marked sections such as CDATA are markup."""


def read_page(html: str | None) -> Page:
    page = Page()
    page.feed(html or "")
    page.close()
    return page


def describe(page: Page) -> np.ndarray:
    """Features of each element; text counts for all elements around it."""
    letters, linked = ([getattr(n, what) for n in page.nodes] for what in ("letters", "linked"))
    for i in range(len(page.nodes) - 1, 0, -1):
        letters[page.nodes[i].parent] += letters[i]
        linked[page.nodes[i].parent] += linked[i]
    rows = np.zeros((len(page.nodes), N_FEATURES))
    for i, node in enumerate(page.nodes):
        own = [node.tag in tags for tags in TAG_FEATURES]
        share = linked[i] / letters[i] if letters[i] else 0.0
        rows[i] = [*own, 1, bool(node.names & ASIDE_NAMES), bool(node.names & MAIN_NAMES), share > 0.6, min(letters[i], 200) / 200, i == 0]
    return rows


def links(page: Page) -> list[int]:
    """Each element's parent, or -1 for those that hang on nothing: the page and
    its body hold main text and other things alike and say nothing about either."""
    return [-1 if n.parent < 0 or page.nodes[n.parent].tag in ("", "html", "body") else n.parent for n in page.nodes]


def messages(parents: list[int], scores: list[float], ties: list[float]) -> tuple[list[float], np.ndarray]:
    """Sum-product on a forest: each element's marginal of yes, and the expected
    number of (parent, child) label pairs no-no, no-yes, yes-no and yes-yes.

    ``scores`` are log-odds of yes, ``ties`` the log-potentials of the four pairs.
    Parents come before their children; roots have the parent -1.
    """
    n = len(parents)
    tie = [math.exp(t) for t in ties]
    below = [1.0] * n  # odds of yes for a parent, as each child's subtree sees it
    odds = [math.exp(max(-30.0, min(30.0, s))) for s in scores]
    for i in range(n - 1, 0, -1):
        if parents[i] < 0:
            continue
        below[i] = (tie[2] + tie[3] * odds[i]) / (tie[0] + tie[1] * odds[i])
        odds[parents[i]] = min(1e200, max(1e-200, odds[parents[i]] * below[i]))
    full = odds[:]
    pairs = np.zeros(4)
    for i in range(1, n):
        if parents[i] < 0:
            continue
        above = full[parents[i]] / below[i]  # the parent's odds without this child
        weights = tie[0], tie[1] * odds[i], above * tie[2], above * tie[3] * odds[i]
        total = sum(weights)
        pairs += [w / total for w in weights]
        full[i] = min(1e200, max(1e-200, (weights[1] + weights[3]) / max(1e-300, weights[0] + weights[2])))
    return [o / (1 + o) for o in full], pairs


def train(pages: Iterable[str], rounds: int = 2000, rate: float = 0.5, ridge: float = 0.0005) -> tuple[np.ndarray, list[float]]:
    """Feature weights and parent-child log-potentials from labelled pages."""
    known = []
    for html in pages:
        page = read_page(html)
        labels: list[int] = []
        for node in page.nodes:
            labels.append(int(node.mark) if node.mark else labels[node.parent] if node.parent >= 0 else 0)
        parents = links(page)
        seen = np.bincount([2 * labels[p] + y for p, y in zip(parents, labels) if p >= 0], minlength=4)
        known.append((describe(page), parents, np.array(labels), seen))
    total = sum(len(labels) for _, _, labels, _ in known)
    weights, ties = np.zeros(N_FEATURES), np.zeros(4)
    speed = np.full(N_FEATURES + 4, 1e-8)
    for _ in range(rounds):
        slope = np.concatenate([-ridge * total * weights, -ridge * total * ties])
        for rows, parents, labels, seen in known:
            marginals, pairs = messages(parents, list(rows @ weights), list(ties))
            slope[:N_FEATURES] += rows.T @ (labels - marginals)
            slope[N_FEATURES:] += seen - pairs
        speed += slope**2
        step = rate * slope / np.sqrt(speed)
        weights, ties = weights + step[:N_FEATURES], ties + step[N_FEATURES:]
    return weights, list(ties)


Model = tuple[np.ndarray, list[float]]


@cache
def default_model() -> Model:
    """The model of the labelled pages that come with the package."""
    return train(PAGES)


def main_text(html: str | None, model: Model) -> str:
    """The page's main text: one line for each block, white space joined."""
    page = read_page(html)
    marginals, _ = messages(links(page), list(describe(page) @ model[0]), model[1])
    lines = (_SPACE.sub(" ", "".join(parts)).strip() for at, parts in page.blocks if marginals[at] > 0.5)
    return "\n".join(filter(None, lines))


def extract_main_text(pages: DataFrame, model: Model | None = None) -> DataFrame:
    """Add ``text``, the main text of ``html``, to each page, replacing a column of that name.

    A null or empty page, and one without main text, has an empty text. Every row
    is read on its own and whole.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model or default_model())
    found = pages.withColumn("text", F.lit("").cast("string"))
    place = found.columns.index("text")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.schema.names
            texts = pa.array([main_text(html.as_py(), shared.value) for html in batch.column(names.index("html"))], pa.string())
            yield pa.RecordBatch.from_arrays([texts if i == place else c for i, c in enumerate(batch.columns)], names=names)

    return found.mapInArrow(extract, found.schema)

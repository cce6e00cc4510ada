"""Main text of web pages from a graphical model over the DOM tree.

Every element is in one of three states: it frames the page, belongs to the article
or is something else. Its tag, class words, links and text speak for a state, and a
table of parent-child potentials says which states follow each other down the tree.
Messages passed from the leaves to the root and back give each element's marginal
probabilities, and text whose element most likely belongs to the article is kept.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelab.llm.labelled_pages import labelled_pages

FRAME, MAIN, OTHER = range(3)
_PARTS = {"main": MAIN, "other": OTHER}

_VOID = set("area base basefont bgsound br col embed hr img input link meta param source track wbr".split())
_UNSEEN = set("head script style template noscript title iframe object canvas audio video select textarea datalist".split())
_IN_HEAD = set("html head base basefont bgsound link meta title noscript noframes style script template".split())
_BLOCKS = set(
    "html body address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre search section summary table tbody td tfoot "
    "th thead tr ul caption".split()
)
# Start tags that end an open element of these kinds, unless one of the fences lies between.
_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}
_PARAGRAPH = ({"p"}, {"td", "th", "table", "button", "li", "div", "article", "section", "blockquote"})


@dataclass
class Element:
    tag: str
    parent: int
    words: frozenset[str] = frozenset()
    part: int | None = None
    text: int = 0
    linked: int = 0


@dataclass
class Page:
    elements: list[Element] = field(default_factory=list)
    # (element, number of the block, text) in page order
    texts: list[tuple[int, int, str]] = field(default_factory=list)


class _Reader(HTMLParser):
    """Builds the elements that matter to the model; plain inline markup joins its parent."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.page = Page([Element("page", -1)])
        self._open: list[tuple[str, int]] = [("page", 0)]
        # Places in ``_open`` by tag, so that no search walks through all open elements.
        self._places: defaultdict[str, list[int]] = defaultdict(list)
        self._block = 0
        self._unseen = 0
        self._links = 0

    def _close(self, depth: int) -> None:
        for tag, _ in self._open[depth:]:
            self._places[tag].pop()
            self._unseen -= tag in _UNSEEN
            self._links -= tag == "a"
            self._block += tag in _BLOCKS
        del self._open[depth:]

    def _innermost(self, kinds: set[str]) -> int:
        return max((self._places[tag][-1] for tag in kinds if self._places[tag]), default=0)

    def _end_open(self, kinds: set[str], fences: set[str]) -> None:
        depth = self._innermost(kinds)
        if depth > self._innermost(fences):
            self._close(depth)

    def _end_head(self) -> None:
        """Close a head without end tag at the first thing that cannot stand in it."""
        while self._open[-1][0] == "head":
            self._close(len(self._open) - 1)

    def handle_starttag(self, tag, attrs):
        if tag not in _IN_HEAD:
            self._end_head()
        if tag in _BLOCKS:
            self._block += 1
            self._end_open(*_PARAGRAPH)
        if tag in _ENDS:
            self._end_open(*_ENDS[tag])
        if tag == "body":
            self._end_open({"head"}, set())
        if tag in _VOID:
            if tag == "br":
                self.handle_data(" ")
            return
        node = self._open[-1][1]
        given = dict(attrs)
        names = " ".join(filter(None, (given.get(k) for k in ("class", "id", "role"))))
        if tag in _BLOCKS or tag == "button" or names:
            words = set(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", names).lower()))
            # Whole names tell "related-work" from "related".
            words |= {f"={name}" for name in names.lower().split()}
            self.page.elements.append(Element(tag, node, frozenset(words), _PARTS.get(given.get("data-part"))))
            node = len(self.page.elements) - 1
        self._places[tag].append(len(self._open))
        self._open.append((tag, node))
        self._unseen += tag in _UNSEEN
        self._links += tag == "a"

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        self._block += tag in _BLOCKS
        if self._places[tag]:
            self._close(self._places[tag][-1])

    def handle_data(self, data):
        if data.strip():
            self._end_head()
        if self._unseen:
            return
        node = self._open[-1][1]
        self.page.texts.append((node, self._block, data))
        size = len(data.strip())
        self.page.elements[node].text += size
        if self._links:
            self.page.elements[node].linked += size


def read_page(html: str) -> Page:
    reader = _Reader()
    reader.feed(html)
    reader.close()
    return reader.page


def _features(page: Page) -> list[list[str]]:
    """What speaks for each element's state, as names."""
    text = [e.text for e in page.elements]
    linked = [e.linked for e in page.elements]
    for k in range(len(page.elements) - 1, 0, -1):
        text[page.elements[k].parent] += text[k]
        linked[page.elements[k].parent] += linked[k]
    found = []
    for e, size, links in zip(page.elements, text, linked):
        share = links / size if size else 0.0
        names = [f"tag {e.tag}", f"links {0 if share < 0.3 else 1 if share < 0.7 else 2}"]
        found.append(names + [f"word {w}" for w in e.words])
    return found


@dataclass
class PageModel:
    """Potentials of the states: at the root, from parent to child, and for each feature."""

    root: list[float]
    follow: list[list[float]]
    feature: dict[str, list[float]]

    def marginals(self, page: Page) -> list[list[float]]:
        """Probabilities of the three states of every element, by sum-product messages."""
        local = []
        for names in _features(page):
            total = [0.0, 0.0, 0.0]
            for name in names:
                if name in self.feature:
                    total = [a + b for a, b in zip(total, self.feature[name])]
            top = max(total)
            local.append([math.exp(x - top) for x in total])
        elements, follow = page.elements, self.follow
        up: list[list[float]] = [[1.0] * 3] * len(elements)
        for k in range(len(elements) - 1, 0, -1):
            a, b, c = local[k]
            message = [row[0] * a + row[1] * b + row[2] * c for row in follow]
            up[k] = message
            parent = elements[k].parent
            belief = [x * y for x, y in zip(local[parent], message)]
            scale = sum(belief)
            local[parent] = [x / scale for x in belief]
        beliefs = [_normal([x * y for x, y in zip(self.root, local[0])])]
        for k in range(1, len(elements)):
            # The parent's belief without what this child told it.
            rest = [x / max(m, 1e-300) for x, m in zip(beliefs[elements[k].parent], up[k])]
            down = [sum(rest[s] * follow[s][t] for s in range(3)) for t in range(3)]
            beliefs.append(_normal([x * y for x, y in zip(down, local[k])]))
        return beliefs


def _normal(values: list[float]) -> list[float]:
    total = sum(values) or 1.0
    return [v / total for v in values]


def fit_page_model(pages: list[str], smoothing: float = 0.001) -> PageModel:
    """Potentials as smoothed log-ratios of counts over labelled pages."""
    states, follow, seen = Counter(), Counter(), Counter()
    for html in pages:
        page = read_page(html)
        labels: list[int] = []
        for e, names in zip(page.elements, _features(page)):
            above = labels[e.parent] if labels else FRAME
            label = above if e.part is None else e.part
            if labels:
                follow[above, label] += 1
            labels.append(label)
            states[label] += 1
            seen.update((name, label) for name in names)
    rows = [_normal([follow[s, t] + smoothing for t in range(3)]) for s in range(3)]
    names = {name for name, _ in seen}
    potentials = {n: [math.log((seen[n, s] + smoothing) / (states[s] + 2 * smoothing)) for s in range(3)] for n in names}
    return PageModel([1.0, smoothing, smoothing], rows, potentials)


@lru_cache(maxsize=1)
def default_model() -> PageModel:
    return fit_page_model(labelled_pages())


def main_text(html: str | None, model: PageModel | None = None) -> str:
    """Blocks of the article in page order, one per line; empty if there is none."""
    page = read_page(html or "")
    keep = [b[MAIN] > 0.5 for b in (model or default_model()).marginals(page)]
    blocks: dict[int, list[str]] = {}
    for node, block, text in page.texts:
        if keep[node]:
            blocks.setdefault(block, []).append(text)
    lines = (" ".join("".join(parts).split()) for parts in blocks.values())
    return "\n".join(line for line in lines if line)


def extract_main_text(pages: DataFrame, model: PageModel | None = None) -> DataFrame:
    """``pages`` with ``text``, the main text of the whole ``html``.

    Character references are decoded and white space inside a block becomes one
    space. NULL, empty and text-free pages give an empty text; every row is kept.
    """
    model = model or default_model()

    @F.pandas_udf("string")
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for html in batches:
            yield pd.Series([main_text(h, model) for h in html], dtype=object)

    return pages.withColumn("text", text("html"))

"""Main text of web pages by a graphical model over their element trees.

Every block element is a variable with three labels: part of the article
(``main``), beside it (``other``), or a frame that holds both.  A run of text directly in
the body counts as a paragraph.  Tag, names in class
and id, and text measures give each element its own potentials; parents and
children are tied by potentials for their pair of labels.  Messages passed from the
leaves to the root and back give exact label probabilities, and the text of elements
that are most likely ``main`` is kept in page order.  Both kinds of potentials are
learned from labelled pages, where ``data-label="main"`` or ``"other"`` marks an
element and all within it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from math import exp

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

#: Elements whose content is never text to read.
_SKIPPED = "script|style|title|template|noscript|iframe|svg|object|select|textarea|canvas|math"
_BLOCK = ("/?(?:address|article|aside|blockquote|body|div|dl|fieldset|figure|footer|form|h[1-6]|header|hr|main|nav|ol|p|pre|"
          "section|table|ul)")
_INLINE = set("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strike "
              "strong sub sup time tt u var wbr picture source img".split())
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end an open one of the second kind when they start.
_ENDS = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"},
         "td": {"td", "th", "p"}, "th": {"td", "th", "p"}}
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?:svg|math)(?=[\s/])(?:[^>"'/]++|"[^"]*+"|'[^']*+'|/(?!>))*+/>"""
    rf"|<({_SKIPPED})(?=[\s/>]|\Z)[^>]*(?:>.*?(?:</\1\s*>|\Z)|\Z)"
    # A button that nobody closes before the next one ends where a block begins or ends.
    r"|<button(?=[\s/>])[^>]*>(?:(?:(?!<button[\s/>]).)*?</button\s*>|.*?(?=<" + _BLOCK + r"[\s/>]|\Z))"
    r"""|<(/?)([a-z][a-z0-9:-]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>"""
    r"|<(/?)([a-z][a-z0-9:-]*+)([^>]*+)>|<[!?/][^>]*+>", re.I | re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_LABEL = re.compile(r'data-label="(\w+)"')
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
MAIN, OTHER, FRAME = range(3)
#: What an element within an article that has its label from above counts towards the bond of
#: parent and child.  At full weight the bond would outweigh any name of a side block.
INHERITED = 0.1


@dataclass
class Element:
    """A block element: its place in the tree and what its potentials depend on."""

    tag: str
    parent: int
    names: list[str]
    label: int
    chars: int = 0
    linked: int = 0
    inner: int = 0
    #: Stands for a run of text directly in the body.
    bare: bool = False


@dataclass
class Page:
    elements: list[Element] = field(default_factory=list)
    #: Runs of text in page order with their element; None is a break between blocks.
    texts: list[tuple[int, str] | None] = field(default_factory=list)


def parse(html: str) -> Page:
    """The tree of block elements, parents before children, and the text runs.

    Broken markup never fails: unmatched end tags are passed over and open elements
    end with the page.
    """
    page = Page([Element("html", -1, [], FRAME)])
    stack, links, at, bare = [0], 0, 0, 0

    def text(run: str) -> None:
        nonlocal bare
        if run:
            run = unescape(run)
            size, place = len(run.strip()), stack[-1]
            if not place:
                if size and not bare:
                    page.elements.append(Element("p", 0, [], FRAME, bare=True))
                    bare = len(page.elements) - 1
                place = bare
            own = page.elements[place]
            own.chars += size
            own.linked += size if links else 0
            page.texts.append((place, run))

    for found in _MARKUP.finditer(html):
        text(html[at:found.start()])
        at = found.end()
        tag = (found[3] or found[6] or "").lower()
        if not tag:
            continue
        ending, attributes = found[2] or found[5], found[4] or found[7] or ""
        if tag in _INLINE:
            if tag == "a":
                links = 0 if ending else 1
            continue
        page.texts.append(None)
        if tag in _VOID:
            continue
        bare = 0
        if ending:
            for depth in range(len(stack) - 1, 0, -1):
                if page.elements[stack[depth]].tag == tag:
                    del stack[depth:]
                    break
            continue
        while page.elements[stack[-1]].tag in _ENDS.get(tag, set() if "-" in tag else {"p"}):  # custom ones can be in a line
            stack.pop()
        if tag in ("html", "body"):
            continue
        above = page.elements[stack[-1]]
        names = sorted({f"name {part.lower().rstrip('s')}" for groups in _NAMES.findall(attributes)
                        for part in _NAME_PARTS.findall("".join(groups))}) if attributes else []
        marked = _LABEL.search(attributes)
        label = (MAIN if marked[1] == "main" else OTHER) if marked else above.label
        page.elements.append(Element(tag, stack[-1], names, label))
        stack.append(len(page.elements) - 1)
    text(html[at:])
    for element in reversed(page.elements[1:]):
        page.elements[element.parent].inner += element.chars + element.inner
    return page


def _features(element: Element) -> tuple[str, ...]:
    chars = element.chars
    return (f"tag {element.tag}",
            "own yes" if chars else "own no",
            "inner yes" if element.inner > 200 else "inner no",
            "links none" if not element.linked else "links some" if 2 * element.linked < chars else "links most",
            *element.names)


class TreeModel:
    """Potentials of elements and of parent-child pairs, and exact inference."""

    def __init__(self, pages: list[str], steps: int = 2000, rate: float = 0.5, decay: float = 0.001):
        elements = [(e, page.elements[e.parent].label) for page in map(parse, pages) for e in page.elements[1:] if not e.bare]
        keys = {key: k for k, key in enumerate(sorted({f for e, _ in elements for f in _features(e)}))}
        x = np.zeros((len(elements), len(keys)))
        for row, (element, _) in zip(x, elements):
            row[[keys[f] for f in _features(element)]] = 1
        truth = np.eye(3)[[e.label for e, _ in elements]]
        weights, often = np.zeros((len(keys), 3)), x.sum(axis=0)[:, None] + 1  # rare features learn as fast
        for _ in range(steps):
            guess = np.exp(x @ weights)
            guess /= guess.sum(axis=1, keepdims=True)
            weights += rate * (x.T @ (truth - guess) / often - decay * weights)
        pairs = np.full((3, 3), 0.05)
        for element, above in elements:
            pairs[above, element.label] += INHERITED if element.label == above == MAIN else 1
        # A child's own potentials already hold how common its label is.
        self.pairs = (pairs / pairs.sum(axis=1, keepdims=True) / truth.mean(axis=0)).tolist()
        self.weights = {key: weights[k].tolist() for key, k in keys.items()}
        self.known: dict[tuple[str, ...], list[float]] = {}

    def _potentials(self, element: Element) -> list[float]:
        """What the element itself says of its labels; pages repeat few kinds of elements."""
        features = _features(element)
        found = self.known.get(features)
        if found is None:
            if len(self.known) >= 100_000:
                self.known.clear()
            rows = [self.weights[f] for f in features if f in self.weights]
            found = self.known[features] = [exp(max(-30.0, min(30.0, sum(row[k] for row in rows)))) for k in range(3)]
        return found

    def marginals(self, elements: list[Element]) -> list[list[float]]:
        """The probability of each label of each element, given the whole tree."""
        pairs, labels = self.pairs, range(3)
        own = [list(self._potentials(element)) for element in elements]
        own[0] = [0.0, 0.0, 1.0]
        upward = [[1.0] * 3 for _ in elements]
        for k in range(len(elements) - 1, 0, -1):
            a, b, c = own[k]
            up = [row[0] * a + row[1] * b + row[2] * c for row in pairs]
            total = sum(up)
            upward[k] = up = [v / total for v in up]
            above = own[elements[k].parent]
            above[:] = [v * w for v, w in zip(above, up)]
            total = sum(above)
            above[:] = [v / total for v in above]
        for k in range(1, len(elements)):
            above = [v / w if w else 0.0 for v, w in zip(own[elements[k].parent], upward[k])]
            down = [sum(above[p] * pairs[p][c] for p in labels) for c in labels]
            own[k] = [v * w for v, w in zip(own[k], down)]
            total = sum(own[k])
            own[k] = [v / total for v in own[k]]
        return own

    def main_text(self, html: str | None) -> str:
        """The text of elements most likely in the article; blocks joined by one blank."""
        page = parse(html or "")
        kept = [row[MAIN] > 0.5 for row in self.marginals(page.elements)]
        return " ".join("".join(" " if t is None else t[1] for t in page.texts if t is None or kept[t[0]]).split())


#: Blocks that the training pages are built from; the wording stands for any text.
_LINE = "A sentence of plain prose that goes on for a while, with commas, and then it ends. "
_ARTICLES = [
    "<article>{}</article>", "<article>{}</article>", "<article>{}</article>",
    '<main><div class="post-content">{}</div></main>', '<div id="content" class="article-body">{}</div>',
    '<div class="entry"><section>{}</section></div>', '<main role="main"><article class="story text">{}</article></main>',
    '<main id="main">{}</main>', "<div>{}</div>", '<div class="post body"><div class="text">{}</div></div>',
    '<section class="content main">{}</section>',
]
_INSIDE = [
    "<h1>The title of it</h1><p>" + _LINE * 3 + "</p><p>" + _LINE * 4 + '</p><h2>A part</h2><p>Short one.</p>',
    "<header><h1>The title of it</h1></header><p>" + _LINE * 3 + "</p><ul><li>One point</li><li>" + _LINE + "</li></ul><p>" + _LINE + "</p>",
    "<h1>Title</h1><p>" + _LINE * 2 + '<a href="/x">a link</a> goes on.</p><blockquote><p>' + _LINE + "</p></blockquote><pre>code(1)</pre>",
    "<h2>Title</h2><div>" + _LINE * 4 + "</div><table><tr><td>Cell</td><td>12</td></tr></table><figure><figcaption>What it shows</figcaption></figure>",
    "<h1>Title</h1><p>A short note.</p>", "<p>" + _LINE + "</p>", "<h1>Title only</h1>",
    "<h1>Title</h1>" + "<p>Short lines.</p>" * 12, "<h1>Title</h1>" + "<p>" + "<p>Another line.</p>" * 8,
]
_LINKS = '<ul><li><a href="/a">Home</a></li><li><a href="/b">News and more</a></li></ul>'
_BESIDE = [
    "<nav>" + _LINKS + "</nav>", '<div class="menu">' + _LINKS + "</div>", '<div id="navigation" class="navbar nav">' + _LINKS + "</div>",
    '<ol class="breadcrumb breadcrumbs"><li><a href="/">Start</a></li><li>Here</li></ol>', "<header><p>The site</p></header>",
    "<header><h1>The site</h1><nav>" + _LINKS + "</nav></header>", "<header><h1>The site</h1></header>",
    '<div class="header site-header"><h1>The site</h1><p>Its motto</p></div>', '<div id="masthead" class="topbar top">The site</div>',
    "<footer><p>All rights reserved.</p>" + _LINKS + "</footer>", '<div class="footer copyright legal">' + _LINE + "</div>",
    "<aside><h3>More</h3><p>" + _LINE + "</p></aside>", '<div class="sidebar side"><h3>Popular</h3>' + _LINKS + "</div>",
    '<div id="sidebar" class="widget"><p>' + _LINE * 2 + "</p></div>", '<div class="related recommended more"><h3>See also</h3>' + _LINKS + "</div>",
    '<div class="ad">' + _LINE + "</div>", '<div class="ads advert"><p>' + _LINE + "</p></div>",
    '<div class="advertisement sponsored">' + _LINE + "</div>", '<div class="banner promo promotion sponsor"><p>Buy now</p></div>',
    '<div class="cookie cookies consent gdpr"><p>' + _LINE + "</p></div>", '<div class="notice"><p>' + _LINE + "</p></div>",
    '<div class="alert popup modal overlay" role="dialog"><p>' + _LINE + "</p></div>", '<p class="notice disclaimer">' + _LINE + "</p>",
    '<form><p>Your name</p><p>Search here</p></form>', '<div class="newsletter subscribe signup"><form><div>' + _LINE + "</div></form></div>",
    '<div class="login search searchbox">Sign in</div>', '<div class="share social sharing"><a href="/s">Share</a></div>',
    '<section id="comments" class="comments"><h3>Replies</h3><div class="comment"><p>' + _LINE * 2 + "</p></div></section>",
    '<div class="comment-list responses discussion"><ol><li class="comment reply"><p>' + _LINE * 3 + "</p></li></ol></div>",
    '<div id="disqus_thread"><article class="comment"><p>' + _LINE * 2 + "</p></article></div>",
    '<div class="pagination pager"><a href="/2">Next</a></div>', '<div class="meta byline tags"><a href="/t">Tag</a></div>',
]


def _mark(html: str, label: str) -> str:
    return re.sub(r"^<(\w+)", rf'<\1 data-label="{label}"', html)


def _side_blocks() -> list[str]:
    """All blocks twice, and one for each of their class names alone, so that every name counts by itself."""
    names = sorted({name for block in _BESIDE for found in re.findall(r'class="([^"]*)"', block) for name in found.split()})
    return _BESIDE * 2 + [f'<div class="{name}">{f"<p>{_LINE * (1 + k % 3)}</p>" if k % 2 else _LINE}</div>'
                          for k, name in enumerate(names)]


def labelled_pages() -> list[str]:
    """Training pages: every block beside every kind of article, some within it, before or behind the text."""
    pages, blocks = [], _side_blocks()
    for k, block in enumerate(blocks * 5):
        article, inside = _ARTICLES[k % len(_ARTICLES)], _INSIDE[k // 2 % len(_INSIDE)]
        beside, other = _mark(block, "other"), _mark(blocks[(k * 11 + 5) % len(blocks)], "other")
        if k % 3 == 0:
            inside, beside = inside + beside if k % 2 else beside + inside, ""
        text = _mark(article.format(inside), "main")
        if k % 5 == 4:
            text = "".join(f'<p data-label="main">{_LINE * n}</p>' for n in (1, 3, 2))
        body = other + text + beside
        pages.append(f'<body><div class="page wrapper container">{body}</div></body>' if k % 2 else f"<body>{body}</body>")
    return pages


@lru_cache(1)
def default_model() -> TreeModel:
    return TreeModel(labelled_pages())


def extract_text(pages: DataFrame, model: TreeModel | None = None) -> DataFrame:
    """Main text of every page: one row per input row.

    ``pages`` needs ``page_id`` (long), ``url`` and ``html``; other columns are ignored.
    Returns ``page_id``, ``url``, ``text`` (empty for null html or a page without an
    article) and ``n_chars``, its code points.
    """
    model = model or default_model()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [model.main_text(html.as_py()) for html in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                 pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(
        extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page of the ``pages`` table."""
    return extract_text(spark.read.parquet(f"{tables_dir}/pages.parquet"))

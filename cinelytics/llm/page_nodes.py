"""Block elements of a web page, with what is needed to tell its main text."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

import numpy as np

# A tag without an end stops at the next one, so that broken pages take no longer than others.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|title|textarea|select|button|iframe|object)\b(?:[^<>\"']|\"[^\"<]*\"|'[^'<]*')*+"
    r"(?:(?<=/)>|>.*?(?:</\1\s*>|\Z))"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:[^<>\"']|\"[^\"<]*(?:<[^\"<]*){0,9}\"|'[^'<]*(?:<[^'<]*){0,9}')*+)(?:>|(?=[<\"']))"
    r"|<[!?][^<>]*(?:>|(?=<))", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_MARKS = re.compile(r"[.,;:!?]")

BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
_EMPTY = frozenset("hr".split())
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
           "th": {"td", "th"}}
_WALLS = frozenset("ul ol dl table".split())

# What the words in an element's name, class, id and role say about it.
KINDS = [set(words.split()) for words in (
    "nav navigation navbar menu breadcrumb breadcrumbs pagination pager toc",
    "header masthead banner logo topbar",
    "footer copyright colophon bottom",
    "aside sidebar widget related recommended popular trending complementary",
    "ad ads advert advertisement adverts sponsor sponsored promo promotion",
    "cookie cookies consent notice gdpr popup modal alert dialog disclaimer",
    "share social follow newsletter subscribe",
    "comment comments discussion reply replies disqus respond",
    "form search login signup fieldset contact",
    "article main content post entry story body text",
)]
_KIND_OF = {word: 1 << k for k, words in enumerate(KINDS) for word in words}
_SHAPES = [{"p"}, {"h1", "h2", "h3", "h4", "h5", "h6"}, {"ul", "ol", "dl"}, {"li", "dt", "dd"},
           {"table", "tr", "td", "th", "tbody", "thead"}, {"blockquote", "pre", "figure", "figcaption"}]
_SHAPE_OF = {tag: k + 1 for k, tags in enumerate(_SHAPES) for tag in tags}


@dataclass
class Page:
    """Block elements in page order, the body first, and the runs of text in them."""

    parent: list[int] = field(default_factory=lambda: [-1])
    depth: list[int] = field(default_factory=lambda: [0])
    kind: list[int] = field(default_factory=lambda: [0])
    shape: list[int] = field(default_factory=lambda: [0])
    attributes: list[str] = field(default_factory=lambda: [""])
    text_of: list[int] = field(default_factory=list)
    texts: list[str] = field(default_factory=list)
    linked: list[int] = field(default_factory=list)


def read_page(html: str) -> Page:
    """Parse a page: tolerant of unclosed and stray tags; character references are decoded.

    White space within a run of text becomes single spaces.  Scripts, styles,
    comments, titles and form controls hold no text.
    """
    page = Page()
    open_tags, open_nodes = ["body"], [0]
    n_open = Counter()  # by tag, as pages can be nested deeply
    parts: list[str] = []
    linked = links = at = 0

    def close(first: int) -> None:
        """Close the open elements from number ``first`` on."""
        n_open.subtract(open_tags[first:])
        del open_tags[first:], open_nodes[first:]

    def close_last(tag: str) -> None:
        at = len(open_tags) - 1
        while open_tags[at] != tag:
            at -= 1
        close(at)

    def finish() -> None:
        nonlocal linked
        text = "".join(parts)
        text = " ".join((unescape(text) if "&" in text else text).split())
        if text:
            page.text_of.append(open_nodes[-1])
            page.texts.append(text)
            page.linked.append(min(linked, len(text)))
        parts.clear()
        linked = 0

    for token in _TOKEN.finditer(html):
        if token.start() > at:
            parts.append(html[at:token.start()])
            if links:
                linked += token.start() - at
        at = token.end()
        tag = token[3]
        if tag is None:
            continue
        tag = tag.lower()
        if tag not in BLOCKS:
            if tag == "a":
                links = 0 if token[2] else 1
            elif tag == "br":
                parts.append(" ")
            continue
        if token[2]:
            if n_open[tag] > 0:
                finish()
                close_last(tag)
            continue
        finish()
        if tag in ("html", "body"):
            continue
        if n_open["p"] > 0:  # a block ends an open paragraph
            close_last("p")
        closes = _CLOSES.get(tag)
        if closes and any(n_open[t] > 0 for t in closes):
            for k in range(len(open_tags) - 1, 0, -1):
                if open_tags[k] in closes:
                    close(k)
                    break
                if open_tags[k] in _WALLS:
                    break
        links = 0 if tag in ("nav", "footer", "article", "main") else links
        parent = open_nodes[-1]
        kind = _KIND_OF.get(tag, 0)
        if token[4]:
            for names in _NAMES.findall(token[4]):
                for word in _WORDS.findall("".join(names)):
                    kind |= _KIND_OF.get(word.lower(), 0)
        page.parent.append(parent)
        page.depth.append(page.depth[parent] + 1)
        page.kind.append(kind)
        page.shape.append(_SHAPE_OF.get(tag, 0))
        page.attributes.append(token[4])
        if tag not in _EMPTY:
            open_tags.append(tag)
            n_open[tag] += 1
            open_nodes.append(len(page.parent) - 1)
    parts.append(html[at:])
    finish()
    return page


def node_features(page: Page) -> np.ndarray:
    """Features of every block element: names of it and around it, text density, depth and siblings."""
    n = len(page.parent)
    parent = np.array(page.parent)
    size = np.array([len(t) for t in page.texts], dtype=float)
    direct = np.zeros((n, 5))
    if len(size):
        marks = [len(_MARKS.findall(t)) for t in page.texts]
        np.add.at(direct, page.text_of, np.stack([size, np.array(page.linked, dtype=float), np.array(marks, dtype=float),
                                                  np.ones(len(size)), size ** 2], axis=1))
    sums = np.concatenate([direct, np.ones((n, 1))], axis=1)
    around, kinds = list(page.kind), page.kind
    for k in range(n - 1, 0, -1):
        sums[page.parent[k]] += sums[k]
    for k in range(1, n):
        around[k] |= around[page.parent[k]]
    up = np.maximum(parent, 0)
    siblings = np.bincount(up[1:], minlength=n)
    chars = sums[:, 0]
    before = np.zeros(n)
    if len(size):
        first = np.searchsorted(np.array(page.text_of), np.arange(n))  # text runs are nearly in element order
        before = np.concatenate([[0], np.cumsum(size)])[np.minimum(first, len(size))]
    some = np.maximum(chars, 1)
    bits = np.arange(len(KINDS))
    shape = np.array(page.shape)
    return np.column_stack([
        (np.array(kinds)[:, None] >> bits) & 1, (np.array(around)[:, None] >> bits) & 1,
        shape[:, None] == np.arange(1, len(_SHAPES) + 1), np.minimum(page.depth, 12),
        np.log1p(chars), np.log1p(direct[:, 0]), sums[:, 1] / some, 100 * sums[:, 2] / some,
        sums[:, 4] / some, chars / sums[:, 5], chars / max(chars[0], 1), chars / some[up],
        np.minimum(siblings[up], 50), np.minimum(siblings, 50), before / max(chars[0], 1), np.log1p(sums[:, 3]),
    ]).astype(float)

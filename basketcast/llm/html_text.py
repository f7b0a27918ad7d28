"""Main text of web pages by minimum-cut labelling.

A page becomes a sequence of text blocks.  A classifier rates how likely each
block is to belong to the article; its costs are the capacities between the
block and the two terminals of a flow network.  Edges between neighbouring
blocks, stronger the closer their elements lie in the document tree, make it
costly to label neighbours differently.  The minimum cut separates the article
from menus, adverts and the rest.
"""

from __future__ import annotations

import math
import re
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from basketcast.llm.inputs import labelled_sample

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(?P<raw>script|style|title|textarea|iframe|noscript|template|svg)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attrs>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)"
    r"|</?[a-z][^>]*(?:>|\Z)"  # a tag with an unclosed quote
    r"|(?P<text>[^<]+|<)", re.I | re.S)
_NAMES = re.compile(r"""\b(?:class|id|role|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Elements that break the text flow; all others are inline.
BLOCK_TAGS = frozenset(
    "html body head main article section nav aside header footer form fieldset div p h1 h2 h3 h4 h5 "
    "h6 ul ol li dl dt dd table thead tbody tfoot tr caption blockquote pre figure figcaption "
    "address details summary dialog hr menu select button label".split())
SPACING_TAGS = frozenset("br td th option img".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# A new one of these ends an open paragraph.
INSIDE_PARAGRAPH = frozenset("select button label".split())

# What a container's tag, or a word of its class, id or role, says about the
# text in it: log-odds that it belongs to the article.  Names are chosen freely, so
# they count against a text only as far as the text and its neighbours can outweigh.
TAG_EVIDENCE = {"article": 4.0, "main": 3.0, "p": 2.5, "nav": -9.0, "aside": -9.0, "footer": -9.0,
                "header": -3.0, "form": -9.0, "fieldset": -9.0, "select": -9.0, "button": -9.0,
                "label": -9.0, "menu": -9.0, "dialog": -9.0, "head": -9.0}
AGAINST = -2.5
NAME_EVIDENCE = {
    **dict.fromkeys("ad ads advert adverts advertisement sponsor sponsored promo promoted banner "
                    "cookie cookies consent gdpr notice notices alert popup modal overlay newsletter "
                    "subscribe signup login nav navbar navigation menu breadcrumb breadcrumbs sidebar "
                    "widget footer comment comments disqus reply replies respond share sharing social "
                    "related recommended tags pagination pager search toolbar copyright "
                    "header masthead topbar".split(), AGAINST),
    **dict.fromkeys("article content main post entry story".split(), 2.0),
}
# Names with one of these, as in has-sidebar, tell what stands beside a text.
LAYOUT_WORDS = frozenset("has with no without layout".split())
# A name with one of these is about readers' comments, as comment-content is.
COMMENT_WORDS = frozenset("comment comments disqus reply replies respond".split())
# A form around any of these holds a whole page, as some servers write it.
PAGE_PARTS = frozenset("nav header footer main article section aside h1".split())
# Elements that hold the article whatever their names say.
ARTICLE_HOLDERS = frozenset("html body main article".split())


@dataclass
class Block:
    text: str
    linked: int
    tag: str
    path: tuple[int, ...]
    evidence: float


def _container_evidence(tag: str, attrs: str) -> float:
    own, named = TAG_EVIDENCE.get(tag, 0.0), [0.0]
    for quoted, single, bare in _NAMES.findall(attrs):
        for name in (quoted or single or bare).split():
            words = {w.lower() for w in _WORD.findall(name)}
            if words & COMMENT_WORDS:
                words &= COMMENT_WORDS
            if not words & LAYOUT_WORDS:
                named += [NAME_EVIDENCE[w] for w in words if w in NAME_EVIDENCE]
    if tag in ARTICLE_HOLDERS:
        # A comment may be an article too: then the tag says nothing.
        return 0.0 if min(named) < 0 else max(own, *named)
    return min(own, *named) + max(named) if min(own, *named) < 0 else max(own, *named)


def _page_forms(html: str) -> set[int]:
    """Where the forms start that hold parts of the page rather than fields."""
    found: set[int] = set()
    start = None
    for token in _TOKEN.finditer(html):
        tag = (token["tag"] or "").lower()
        if tag == "form":
            start = None if token["end"] else token.start()
        elif tag in PAGE_PARTS and start is not None:
            found.add(start)
    return found


def page_blocks(html: str | None) -> list[Block]:
    """Text blocks in page order, character references decoded and white space
    collapsed.  Unclosed elements end with their container or the page."""
    blocks: list[Block] = []
    stack: list[tuple[str, int, float]] = [("", 0, 0.0)]
    parts: list[str] = []
    linked = links = serial = 0

    def flush() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            tag = stack[-1][0]
            blocks.append(Block(text, min(linked, len(text)), tag, tuple(s[1] for s in stack),
                                stack[-1][2]))
        parts.clear()
        linked = 0

    html = html or ""
    page_forms = _page_forms(html) if "<form" in html.lower() else set()
    for token in _TOKEN.finditer(html):
        text, tag = token["text"], token["tag"]
        if text:
            parts.append(text)
            linked += len(text) if links else 0
        elif tag:
            tag = tag.lower()
            if tag == "a":
                links = 0 if token["end"] else 1
            elif tag in SPACING_TAGS:
                parts.append(" ")
            elif tag in BLOCK_TAGS:
                flush()
                open_tags = [s[0] for s in stack]
                if token["end"]:
                    if tag in open_tags:
                        del stack[len(stack) - 1 - open_tags[::-1].index(tag):]
                    continue
                if "head" in open_tags:  # left open; none of these elements can stand in it
                    del stack[open_tags.index("head"):]
                    open_tags = [s[0] for s in stack]
                if open_tags[-1] == "p" and tag not in INSIDE_PARAGRAPH or open_tags[-1] == tag == "li":
                    stack.pop()
                if tag != "hr":
                    serial += 1
                    kind = "div" if token.start() in page_forms else tag
                    own, above = _container_evidence(kind, token["attrs"]), stack[-1][2]
                    if tag == "p" and above <= AGAINST:
                        own = min(own, 0.0)  # comments and adverts have paragraphs as well
                    if own == AGAINST:
                        above = min(above, 0.0)  # also where they stand inside the article
                    # Once in a menu or form, nothing inside makes it article text.
                    total = min(own, above) if min(own, above) < -4 else max(-4.0, min(6.0, own + above))
                    stack.append((tag, serial, total))
    flush()
    return blocks


def _features(blocks: list[Block]) -> np.ndarray:
    """Text features of each block: a constant, length, share of linked
    characters, heading."""
    return np.array([[1.0, math.log1p(len(b.text)) / 5, b.linked / len(b.text),
                      float(b.tag in HEADINGS)] for b in blocks]).reshape(len(blocks), 4)


# Used where no page declares its containers.
PLAIN_WEIGHTS = np.array([-1.5, 2.0, -4.0, 1.0])


def fit_block_weights(pages: DataFrame, max_rows: int = 500, rounds: int = 300) -> np.ndarray:
    """Logistic weights of the text features, learned from containers.

    Blocks inside declared articles are the positive examples, blocks inside
    menus, footers and adverts the negative ones; the weights then also serve
    pages that declare nothing.  ``max_rows`` bounds the pages used."""
    chosen = labelled_sample(pages.select("page_id").distinct(), "page_id", max_rows)
    rows = pages.join(chosen.hint("broadcast"), "page_id").select("html").limit(max_rows)
    sure = [b for html in rows.toPandas()["html"] for b in page_blocks(html) if b.evidence >= 3 or b.evidence <= AGAINST]
    y = np.array([b.evidence > 0 for b in sure], dtype=float)
    if not 0 < y.sum() < len(y):
        return PLAIN_WEIGHTS
    x = _features(sure)
    balance = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        error = balance * (1 / (1 + np.exp(-x @ w)) - y)
        w -= x.T @ error / len(y) + 0.001 * w
    return w


def _capacities(blocks: list[Block], weights: np.ndarray) -> np.ndarray:
    """Log-odds of each block: what the tree says, plus a bounded vote of the
    text itself."""
    return np.array([b.evidence for b in blocks]) + np.clip(_features(blocks) @ weights, -2, 2)


def _neighbours(blocks: list[Block]) -> Iterator[tuple[int, int, float]]:
    """Smoothness edges: each block with the next one, and with the next child
    of its own parent.  They weaken with the elements between them."""
    last: dict[int, int] = {}
    for i, b in enumerate(blocks):
        parent = b.path[-2] if len(b.path) > 1 else b.path[-1]
        if i:
            a = blocks[i - 1].path
            shared = sum(1 for _ in _common(a, b.path))
            yield i - 1, i, 1.0 / (len(a) + len(b.path) - 2 * shared + 1)
        if last.get(parent, i - 1) != i - 1:
            yield last[parent], i, 0.25
        last[parent] = i


def _common(a: tuple[int, ...], b: tuple[int, ...]) -> Iterator[int]:
    for x, y in zip(a, b, strict=False):
        if x != y:
            return
        yield x


def minimum_cut(terminal: Iterable[float], edges: Iterable[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay with the source when the cheapest cut is made.

    ``terminal[i]`` is the capacity from the source to node i or, if negative,
    from i to the sink.  Flow is pushed along shortest augmenting paths."""
    excess = list(terminal)
    links: list[dict[int, float]] = [{} for _ in excess]
    for a, b, capacity in edges:
        links[a][b] = links[a].get(b, 0.0) + capacity
        links[b][a] = links[b].get(a, 0.0) + capacity
    while True:
        came = {i: i for i, c in enumerate(excess) if c > 1e-9}
        queue, end = deque(came), None
        while queue and end is None:
            a = queue.popleft()
            for b, room in links[a].items():
                if room > 1e-9 and b not in came:
                    came[b] = a
                    if excess[b] < -1e-9:
                        end = b
                        break
                    queue.append(b)
        if end is None:
            return [i in came for i in range(len(excess))]
        path = [end]
        while came[path[-1]] != path[-1]:
            path.append(came[path[-1]])
        steps = list(zip(path[1:], path, strict=False))
        flow = min([excess[path[-1]], -excess[end], *(links[a][b] for a, b in steps)])
        excess[path[-1]] -= flow
        excess[end] += flow
        for a, b in steps:
            links[a][b] -= flow
            links[b][a] += flow


def main_text(html: str | None, weights: np.ndarray) -> str:
    """The article's blocks in page order, joined by blank lines."""
    blocks = page_blocks(html)
    if not blocks:
        return ""
    kept = minimum_cut(_capacities(blocks, weights).tolist(), _neighbours(blocks))
    return "\n\n".join(b.text for b, keep in zip(blocks, kept, strict=True) if keep)


def extract_text(pages: DataFrame, weights: np.ndarray) -> DataFrame:
    """page_id, url, text and n_chars for every row of ``pages``.

    A null or empty page, or one without an article, has an empty text.
    Repeated rows stay repeated."""

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(html, weights) for html in batch["html"]]
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts,
                                "n_chars": [len(t) for t in texts]})

    return pages.select("page_id", "url", "html").mapInPandas(
        extract, "page_id bigint, url string, text string, n_chars bigint")

"""Main text of web pages.

A page becomes a tree of its block elements and runs of text. Boosted trees
over features of each node (density of text, links and markup in its subtree,
words in its tag and attributes, depth, siblings) give the odds that the node
belongs to the article. The choice that is then made for a whole page is the
likeliest one in which nothing is kept below a node that is dropped.

There are no labelled pages, so the model learns from pages whose own markup
names the article and what surrounds it. It sees part of the nodes without
their tags and attributes, and pages with more kinds of notices, menus and
comments put in, so that it also judges by densities.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .boosting import BoostedTrees
from .language import bounded_sample

# Elements that begin and end a block of text; others are part of the text around them.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html "
    "legend li main menu nav ol option p pre search section select summary table tbody td tfoot th thead tr ul".split())
# Elements whose content is no text of the page.
SILENT = frozenset("button canvas iframe math noscript object script style svg template textarea title".split())
# An open element of the first kind ends where one of the second begins.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}, "head": {"body"}}
ALONE = frozenset({"hr"})

# Words in tags, classes, ids and roles that name the article, or what is not part of it.
ARTICLE = frozenset("article main content post entry story body text".split())
AROUND = frozenset(
    "ad ads advert advertisement adverts alert aside author banner breadcrumb breadcrumbs byline comment comments complementary consent contentinfo cookie cookies copyright "
    "dialog discussion disqus footer form gdpr header legal login masthead menu meta modal nav navbar navigation newsletter notice notices pager pagination popup promo "
    "promoted recommended related replies reply respond search share sharing sidebar signup skip social sponsor sponsored subscribe tags teaser toolbar widget".split())

PIECE = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|<[!?/][^>]*(?:>|\Z)|<[a-zA-Z][^>]*(?:>|\Z)""", re.DOTALL)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
WORD = re.compile(r"[A-Za-z][a-z]*")
# Fragments that are put into pages to learn from; {} is text of the page.
FRAGMENTS = (
    '<aside class="sidebar"><h3>{}</h3><p>{}</p></aside>', '<div class="comments"><div class="comment"><p>{}</p></div><div class="comment"><p>{}</p></div></div>',
    '<section id="comments"><h2>{}</h2><p>{}</p></section>', '<div class="cookie-notice"><p>{}</p></div>', "<form><p>{}</p><label>{}</label></form>",
    '<header><div class="site-header">{}</div></header>', '<div class="related"><ul><li><a href="#">{}</a></li><li><a href="#">{}</a></li></ul></div>',
    '<div id="menu"><a href="#">{}</a> <a href="#">{}</a></div>', '<div class="ad-banner">{}</div>', '<div class="newsletter">{}</div>')


@dataclass
class Page:
    """Nodes in page order, each after its parent; a node with text is a leaf."""

    parents: list[int] = field(default_factory=list)
    tags: list[str] = field(default_factory=list)
    names: list[frozenset[str]] = field(default_factory=list)
    texts: list[str] = field(default_factory=list)
    linked: list[int] = field(default_factory=list)

    def add(self, parent: int, tag: str, names: frozenset[str], text: str = "", linked: int = 0) -> int:
        for column, value in zip((self.parents, self.tags, self.names, self.texts, self.linked), (parent, tag, names, text, linked)):
            column.append(value)
        return len(self.parents) - 1


NOTHING: frozenset[str] = frozenset()


def parse(source: str | None) -> Page:
    """Read a page, however broken: missing end tags are implied and a cut-off tag ends it."""
    source = source or ""
    page = Page()
    open_nodes = [page.add(-1, "#page", NOTHING)]
    parts: list[str] = []
    in_link = linked = at = 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            page.add(open_nodes[-1], "#text", NOTHING, text, min(linked, len(text)))
        parts.clear()
        linked = 0

    while match := PIECE.search(source, at):
        if match.start() > at:
            parts.append(source[at : match.start()])
            linked += in_link and match.start() - at
        at = match.end()
        if match[2] is None:
            continue
        tag, closing = match[2].lower(), bool(match[1])
        if tag in SILENT:
            if not closing and not match[3].endswith("/"):
                end = re.compile(f"</{re.escape(tag)}\\b[^>]*>", re.IGNORECASE).search(source, at)
                at = end.end() if end else len(source)
        elif tag == "a":
            in_link = int(not closing)
        elif tag == "br":
            parts.append(" ")
        elif tag in BLOCKS:
            end_block()
            in_link = 0
            if closing:
                for k in range(len(open_nodes) - 1, 0, -1):
                    if page.tags[open_nodes[k]] == tag:
                        del open_nodes[k:]
                        break
                continue
            while len(open_nodes) > 1 and ((last := page.tags[open_nodes[-1]]) == "p" or tag in ENDS.get(last, ())):
                open_nodes.pop()
            names = frozenset(w.lower() for value in NAMES.findall(match[3]) for w in WORD.findall(value)) if match[3] else NOTHING
            node = page.add(open_nodes[-1], tag, names)
            if tag not in ALONE:
                open_nodes.append(node)
    parts.append(source[at:])
    end_block()
    return page


def features(page: Page) -> np.ndarray:
    """A row for each node. The first ``N_NAMED`` columns come from tags and attributes."""
    n = len(page.parents)
    chars, linked, blocks, words, marks, depth = [len(t) for t in page.texts], list(page.linked), [int(bool(t)) for t in page.texts], [t.count(" ") + 1 if t else 0 for t in page.texts], [0] * n, [0] * n
    good, bad = [0] * n, [0] * n
    children, turn = [0] * n, [0] * n
    stops = [t.count(".") + t.count(",") if t else 0 for t in page.texts]
    for k in range(1, n):
        p = page.parents[k]
        turn[k] = children[p]
        children[p] += 1
        depth[k] = depth[p] + 1
        named = page.names[k] | {page.tags[k]}
        good[k], bad[k] = good[p] + bool(named & ARTICLE), bad[p] + bool(named & AROUND)
    for k in range(n - 1, 0, -1):
        p = page.parents[k]
        chars[p] += chars[k]
        linked[p] += linked[k]
        blocks[p] += blocks[k]
        words[p] += words[k]
        stops[p] += stops[k]
        marks[p] += marks[k] + 1
    up = np.array(page.parents)
    up[0] = 0
    chars, linked, blocks, words, marks, stops, depth, children, turn = (np.array(x, dtype=np.float64) for x in (chars, linked, blocks, words, marks, stops, depth, children, turn))
    own_good, own_bad = np.array(good) - np.array(good)[up], np.array(bad) - np.array(bad)[up]
    heading = np.array([t[:1] == "h" and t[1:].isdigit() for t in page.tags])
    before = np.concatenate([[0], np.cumsum([len(t) for t in page.texts])[:-1]])
    total = max(chars[0], 1)
    return np.stack([
        good, bad, own_good, own_bad, heading | heading[up],
        np.log1p(chars), chars / total, linked / np.maximum(chars, 1), np.log1p(chars / np.maximum(blocks, 1)), chars / np.maximum(words, 1), stops / np.maximum(words, 1), marks / np.maximum(words, 1),
        depth, children, turn / np.maximum(children[up] - 1, 1), chars / np.maximum(chars[up], 1), before / total, np.log1p(chars[up] / np.maximum(children[up], 1))], axis=1)


N_NAMED = 5


def named_labels(page: Page) -> np.ndarray | None:
    """Which nodes belong to the article by the page's own markup; None if it names no article."""
    n = len(page.parents)
    inside, outside = [False] * n, [False] * n
    for k in range(1, n):
        p, named = page.parents[k], page.names[k] | {page.tags[k]}
        outside[k] = outside[p] or bool(named & AROUND) or page.tags[k] == "head"
        inside[k] = inside[p] or page.tags[k] in ("article", "main") or "main" in page.names[k]
    kept = [bool(t) and a and not b for t, a, b in zip(page.texts, inside, outside)]
    for k in range(n - 1, 0, -1):
        kept[page.parents[k]] |= kept[k]
    return np.array(kept) if any(inside) else None


def choose(page: Page, log_odds: np.ndarray) -> list[str]:
    """The texts kept by the likeliest choice in which every kept node has a kept parent."""
    n = len(page.parents)
    gain = log_odds.tolist()  # of keeping a node rather than dropping it and all below
    for k in range(n - 1, 0, -1):
        if gain[k] > 0:
            gain[page.parents[k]] += gain[k]
    kept = [True] * n
    for k in range(1, n):
        kept[k] = kept[page.parents[k]] and gain[k] > 0
    return [t for t, keep in zip(page.texts, kept) if t and keep]


def dressed(source: str, draw: np.random.Generator) -> str:
    """The page with a few fragments between its blocks, filled with its own text."""
    texts = [html.escape(t) for t in parse(source).texts if t] or ["text"]
    places = [m.end() for m in re.finditer(r"</(?:p|div|nav|h1|ul)>", source)]
    for place in sorted(draw.choice(places, min(4, len(places)), replace=False), reverse=True) if places else []:
        fragment = FRAGMENTS[draw.integers(len(FRAGMENTS))]
        source = source[:place] + fragment.format(*(texts[draw.integers(len(texts))] for _ in range(2))) + source[place:]
    return source


def fit_page_model(pages: DataFrame, max_pages: int = 300) -> BoostedTrees:
    """Learn from at most about ``max_pages`` pages, those that name their article; without any, from a page made up of fragments.

    ``pages`` has ``page_id`` and ``html``.
    """
    rows = bounded_sample(pages.where("html is not null").select("page_id", "html"), "page_id", max_pages).collect()
    draw = np.random.default_rng(3)
    sample = [r["html"] for r in sorted(rows, key=lambda r: (r["page_id"] is None, r["page_id"] or 0))]
    sample = [s for s in sample if "<article" in s or "<main" in s] or ["<nav><a>Start page</a></nav><article><p>A line of text, and more of it.</p><p>The next line, a longer one.</p></article>"] * 50
    inputs, labels = [], []
    for source in sample:
        for version in (source, dressed(source, draw)):
            page = parse(version)
            known = named_labels(page)
            if known is not None:
                inputs.append(features(page))
                labels.append(known)
                hidden = inputs[-1].copy()
                hidden[:, :N_NAMED] = 0
                some = draw.random(len(known)) < 0.15
                inputs.append(hidden[some])
                labels.append(known[some])
    return BoostedTrees.fit(np.concatenate(inputs), np.concatenate(labels).astype(np.float64))


def main_text(sources: list[str | None], model: BoostedTrees) -> list[str]:
    """Main texts of many pages: blocks in page order, one to a line; empty for a page without any."""
    pages = [parse(s) for s in sources]
    if not pages:
        return []
    odds = model.log_odds(np.concatenate([features(p) for p in pages]))
    ends = np.cumsum([len(p.parents) for p in pages])
    return ["\n".join(choose(p, odds[end - len(p.parents) : end])) for p, end in zip(pages, ends)]


def with_main_text(pages: DataFrame, model: BoostedTrees) -> DataFrame:
    """``pages`` with ``main_text``; a null ``html`` gives an empty one."""
    shared = pages.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def extract(sources: pd.Series) -> pd.Series:
        return pd.Series([t for i in range(0, len(sources), 100) for t in main_text(sources.iloc[i : i + 100].tolist(), shared.value)], dtype=object)

    return pages.withColumn("main_text", extract("html"))

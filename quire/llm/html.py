"""Extract the main text of web pages with wrappers learned from the pages of each host.

Pages of one host come from a common template. Every page is read as a tree of its blocks,
and the tree most pages of a host share is its reference. Simple tree matching (Yang 1991),
the largest mapping of equal elements that keeps order and ancestry, aligns every page with
it. Spark then counts for each aligned element over all pages of the host how many different
texts it has, how long they are and how much of them is links. An element with one text
throughout is template. The article is the element that holds nearly all varying text.

A page without others of its kind is judged by its own figures. Names of elements and classes
only settle what figures cannot, such as readers' comments inside an article.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from quire.llm.urls import host_of
from quire.session import settled

# A text that stays the same is template only if the pages around it differ; a few copies of one page say nothing.
MIN_DIFFERENT_PAGES = 3
# The article holds this share of the text that varies.
ARTICLE_SHARE = 0.8
# Shorter texts within a line can be labels.
LONG_TEXT = 80

# Quotes count only after an equals sign; elsewhere they are part of a name, as in browsers.
_ATTRIBUTES = r"""(?:[^=>]++|=\s*+(?:"[^"]*"|'[^']*')?+)*+"""
_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    rf"|<(script|style|textarea|title|iframe)(?=[\s/>]){_ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][^\s/>]*)({_ATTRIBUTES})>"
    r"|<[!?/][^>]*>",
    re.I | re.S,
)
_TELLING = re.compile(r"class|id|role|hidden|style", re.I)
_ATTRIBUTE = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>][^\s>]*))?""")
_NOT_SHOWN = re.compile(r"display\s*:\s*none", re.I)

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(
    "a abbr b bdi bdo big br button cite code data del dfn em font i img input ins kbd label mark math nobr object q s "
    "samp select small span strike strong sub sup svg td th time tt u var wbr".split()
)
_IN_HEAD = frozenset("base link meta noscript template".split())
_DRAWINGS = frozenset({"svg", "math"})
_DRAWN = frozenset("g path circle rect line polygon polyline ellipse text tspan defs use desc symbol".split())
# A start tag of the group ends an open element of the same group, up to the given container.
_ENDS = [
    (frozenset({"li"}), frozenset({"ul", "ol", "menu"})),
    (frozenset({"dt", "dd"}), frozenset({"dl"})),
    (frozenset({"td", "th"}), frozenset({"tr", "table"})),
    (frozenset({"tr"}), frozenset({"table"})),
]
_SECTIONS = frozenset("html body main article section div form center".split())
_HEADINGS = frozenset({"h1", "h2"})

# Elements that never hold the article.
_NOT_CONTENT_TAGS = frozenset("aside button dialog footer head math menu nav noscript object select svg template".split())
# Words in a class, id or role that speak against an element.
_NOT_CONTENT_NAMES = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies discussion disqus footer menu modal nav navbar navigation newsletter notice notices "
    "pagination popup promo promotion recommended related replies responses search share sharing sidebar signup social "
    "sponsor sponsored subscribe toolbar widget widgets".split()
)
_JOINING = frozenset("has no with without".split())


def _speaks_against(tag: str, names: list[str]) -> bool:
    """Whether a name such as ``sidebar-left`` or ``post-comments`` tells of side matter; ``has-sidebar`` doesn't."""
    if tag in ("html", "body", "main"):
        return False
    if tag == "article":
        return any(name in _NOT_CONTENT_NAMES for name in names)
    words = (re.findall(r"[a-z]+", name) for name in names)
    return any(not _NOT_CONTENT_NAMES.isdisjoint(w) and _JOINING.isdisjoint(w) for w in words)


class Element:
    """A block-level element: its place among the page's elements, what it is, and what its text amounts to."""

    __slots__ = ("parent", "tag", "kind", "doubtful", "children", "texts", "links", "group")

    def __init__(self, parent: int, tag: str, names: list[str], doubtful: bool):
        self.parent, self.tag, self.doubtful = parent, tag, doubtful
        self.kind = ".".join([tag, *(re.sub(r"\d+", "0", name) for name in names)]) if names else tag
        self.children: list[int] = []
        self.texts: list[str] = []
        self.links = self.group = 0


class Page(NamedTuple):
    """Elements, each after its parent, and the texts in page order with the elements they stand in."""

    elements: list[Element]
    blocks: list[tuple[int, str]]


class _Open:
    """An open tag: its block-level element, where its text starts if it may be a label, and whether it is silent."""

    __slots__ = ("tag", "element", "label", "silent", "block")

    def __init__(self, tag: str, element: int, label: int | None, silent: bool, block: bool):
        self.tag, self.element, self.label, self.silent, self.block = tag, element, label, silent, block


def parse(page: str) -> Page:
    """Read a page in one pass; unclosed and stray tags are put right as browsers do, roughly."""
    elements, blocks = [Element(-1, "html", [], False)], []
    stack = [_Open("html", 0, None, False, True)]
    opened: dict[str, int] = {"html": 1}
    held: list[str] = []
    silent = linked = 0

    def finish_block() -> None:
        nonlocal held, linked
        if held:
            text = " ".join(unescape("".join(held)).split())
            if text:
                at = stack[-1].element
                elements[at].texts.append(text)
                elements[at].links += min(linked, len(text))
                blocks.append((at, text))
            held = []
            for tag in reversed(stack):
                if tag.block:
                    break
                tag.label = None
        linked = 0

    def close_last() -> None:
        nonlocal silent, held
        last = stack[-1]
        if last.block:
            finish_block()
        elif last.label is not None and sum(map(len, held[last.label :])) < LONG_TEXT:
            del held[last.label :]
        stack.pop()
        opened[last.tag] -= 1
        silent -= last.silent

    def close(group: frozenset[str], limits: frozenset[str]) -> None:
        if any(opened.get(tag) for tag in group):
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag in limits:
                    return
                if stack[depth].tag in group:
                    while len(stack) > depth:
                        close_last()
                    return

    def add(text: str) -> None:
        nonlocal linked
        if stack[-1].tag == "head" and text.strip():
            close_last()
        if not silent:
            held.append(text)
            if opened.get("a"):
                linked += len(text)

    at = 0
    for found in _MARKUP.finditer(page):
        if found.start() > at:
            add(page[at : found.start()])
        at = found.end()
        _, closing, name, attributes = found.groups()
        if not name:
            continue
        tag = name.lower()
        if closing:
            if opened.get(tag) and tag != "html":
                while stack[-1].tag != tag:
                    close_last()
                close_last()
            continue
        if tag in ("html", "body") and opened.get(tag):
            continue
        if opened.get("head") and tag not in _IN_HEAD and stack[-1].tag == "head":
            close_last()
        inline = tag in _INLINE
        if not inline:
            if tag not in _DRAWN:
                close(_DRAWINGS, frozenset())
            close(frozenset({"p"}), frozenset({"table", "button"}))
        for group, limits in _ENDS:
            if tag in group:
                close(group, limits)
        if tag in ("br", "td", "th") and not silent:
            held.append(" ")
        if tag == "html" or tag in _VOID or (attributes.endswith("/") and attributes[-2:-1] in ("", " ", '"', "'")):
            if not inline:
                finish_block()
            continue
        names, hidden = _names(attributes, inline) if attributes and _TELLING.search(attributes) else ([], False)
        doubtful = bool(names) and _speaks_against(tag, names)
        quiet = hidden or tag in _NOT_CONTENT_TAGS
        parent = stack[-1].element
        if inline:
            stack.append(_Open(tag, parent, len(held) if doubtful else None, quiet, False))
        else:
            finish_block()
            if not silent and not quiet:
                elements[parent].children.append(len(elements))
                elements.append(Element(parent, tag, names, doubtful))
                parent = len(elements) - 1
            stack.append(_Open(tag, parent, None, quiet, True))
        opened[tag] = opened.get(tag, 0) + 1
        silent += quiet
    add(page[at:])
    while stack:
        close_last()
    return Page(elements, blocks)


def _names(attributes: str, inline: bool) -> tuple[list[str], bool]:
    """The words of class, id and role, and whether the element is hidden."""
    names, hidden = [], False
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role"):
            names += value.strip("\"'").lower().split()
        elif name == "hidden" or (name == "style" and _NOT_SHOWN.search(value)):
            hidden = True
        elif name == "aria-hidden" and inline:
            hidden = hidden or value.strip("\"'").lower() == "true"
    return names, hidden


class Figures(NamedTuple):
    """What one element of the wrapper amounts to, over all pages that have it."""

    elements: int
    length: int
    links: int
    different: int
    pages: int

    @property
    def constant(self) -> bool:
        return self.different == 1 and self.pages >= MIN_DIFFERENT_PAGES


def skeleton(page: Page) -> str:
    """The page's tree as JSON ``[[parent, kind], ...]``, and in ``group`` each element's place in it.

    Siblings of one kind with children of the same kinds, such as paragraphs, are one node.
    """
    shapes: list[int] = [0] * len(page.elements)
    for at in range(len(page.elements) - 1, -1, -1):
        shapes[at] = hash(frozenset((page.elements[c].kind, shapes[c]) for c in page.elements[at].children))
    nodes: list[tuple[int, str]] = [(-1, "html")]
    places: dict[tuple[int, str, int], int] = {}
    for at, element in enumerate(page.elements[1:], 1):
        key = (page.elements[element.parent].group, element.kind, shapes[at])
        if key not in places:
            places[key] = len(nodes)
            nodes.append(key[:2])
        element.group = places[key]
    return json.dumps(nodes, ensure_ascii=False, separators=(",", ":"))


@lru_cache(1000)
def aligned(own: str, reference: str) -> list[int]:
    """For every node of ``own`` its partner in ``reference``, or -1, by simple tree matching."""
    left, right = json.loads(own), json.loads(reference)
    if own == reference:
        return list(range(len(left)))
    below = []
    for nodes in (left, right):
        children: list[list[int]] = [[] for _ in nodes]
        for at, (parent, _) in enumerate(nodes[1:], 1):
            children[parent].append(at)
        below.append(children)
    # Only children of partners can be partners, so the pairs are listed from the top and weighed from the bottom.
    pairs = [(0, 0)]
    for a, b in pairs:
        by_kind: dict[str, list[int]] = {}
        for d in below[1][b]:
            by_kind.setdefault(right[d][1], []).append(d)
        pairs += [(c, d) for c in below[0][a] for d in by_kind.get(left[c][1], ())]
    weights: dict[tuple[int, int], int] = {}

    def table(a: int, b: int) -> list[list[int]]:
        rows = [[0] * (len(below[1][b]) + 1)]
        for c in below[0][a]:
            row = [0]
            for at, d in enumerate(below[1][b]):
                row.append(max(row[-1], rows[-1][at + 1], rows[-1][at] + weights.get((c, d), 0)))
            rows.append(row)
        return rows

    for a, b in reversed(pairs):
        weights[a, b] = 1 + table(a, b)[-1][-1]
    partners = [-1] * len(left)
    matched = [(0, 0)]
    for a, b in matched:
        partners[a] = b
        rows, i, j = table(a, b), len(below[0][a]), len(below[1][b])
        while i and j:
            if rows[i][j] == rows[i - 1][j]:
                i -= 1
            elif rows[i][j] == rows[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                matched.append((below[0][a][i], below[1][b][j]))
    return partners


def _own_figures(page: Page, nodes: int) -> tuple[list[int], list[int], list[int], list[int]]:
    """Elements, text length, length of links and a hash of the text for each node of the page's skeleton."""
    count, length, links, texts = [0] * nodes, [0] * nodes, [0] * nodes, [[] for _ in range(nodes)]
    for element in page.elements:
        count[element.group] += 1
        length[element.group] += sum(map(len, element.texts))
        links[element.group] += element.links
        texts[element.group] += element.texts
    return count, length, links, [xxh64_intdigest("\n".join(t)) >> 1 for t in texts]


def main_text(html: str | None, wrapper: tuple[str, dict[int, Figures]] | None = None) -> str:
    """The page's content, blocks joined by an empty line; ``wrapper`` is a host's skeleton and its nodes' figures."""
    page = parse(html or "")
    if not page.blocks:
        return ""
    own = skeleton(page)
    figures: dict[int, Figures] = {}
    if wrapper:
        reference, known = wrapper
        figures = {at: known[b] for at, b in enumerate(aligned(own, reference)) if b in known}
    elements = page.elements
    constant = [e.group in figures and figures[e.group].constant for e in elements]
    if all(constant[at] for at, _ in page.blocks):
        constant = [False] * len(elements)
    dropped = _side_matter(page)
    if all(dropped[at] for at, _ in page.blocks):
        dropped = [False] * len(elements)
    root = _article(page, figures, constant, dropped)
    inside = [False] * len(elements)
    for at, element in enumerate(elements):
        inside[at] = at == root or (element.parent >= 0 and inside[element.parent])
    content = [(at, text) for at, text in page.blocks if inside[at] and not dropped[at]]
    # Constant texts among varying ones, such as the heading of a section, belong to the article.
    slots = [i for i, (at, _) in enumerate(content) if not constant[at]] or range(len(content))
    return "\n\n".join(text for _, text in content[slots[0] : slots[-1] + 1]) if content else ""


def _side_matter(page: Page) -> list[bool]:
    """Which elements are page headers, forms or named as side matter, or stand in one.

    An element with the page's ``main`` or title isn't, and neither is a form around most of the text.
    """
    elements = page.elements
    size = [sum(map(len, e.texts)) for e in elements]
    title = [e.tag in ("h1", "main") for e in elements]
    for at in range(len(elements) - 1, 0, -1):
        size[elements[at].parent] += size[at]
        title[elements[at].parent] |= title[at]
    dropped, article = [False] * len(elements), [False] * len(elements)
    for at, element in enumerate(elements[1:], 1):
        above = element.parent
        article[at] = article[above] or element.tag in ("article", "main")
        if element.tag == "header":
            side = not article[above] and (elements[above].tag in ("html", "body") or not title[at])
        elif element.tag == "form":
            side = not title[at] and 2 * size[at] <= size[0]
        else:
            side = element.doubtful and (not title[at] or element.tag in _HEADINGS)
        dropped[at] = dropped[above] or side
    return dropped


def _article(page: Page, figures: dict[int, Figures], constant: list[bool], dropped: list[bool]) -> int:
    """The innermost section that holds nearly all varying text that isn't links, by the mean over the host's pages."""
    elements = page.elements
    mass, shown = [0.0] * len(elements), [0] * len(elements)
    for at, element in enumerate(elements):
        if not (constant[at] or dropped[at]):
            shown[at] = sum(map(len, element.texts))
            known = figures.get(element.group)
            mass[at] = (known.length - known.links) / known.elements if known else shown[at] - element.links
    prose = [0 < m and e.tag not in _SECTIONS for m, e in zip(mass, elements)]
    for at in range(len(elements) - 1, 0, -1):
        mass[elements[at].parent] += mass[at]
        shown[elements[at].parent] += shown[at]
    root = 0
    while True:
        children = elements[root].children
        best = max(children, key=mass.__getitem__, default=None)
        if (
            best is None
            or mass[best] < ARTICLE_SHARE * mass[root]
            or not shown[best]
            or elements[best].tag not in _SECTIONS
            or not (elements[best].children or elements[best].kind != "div")
            or any(prose[c] and shown[c] for c in children)
            or any(c != best and shown[c] and elements[c].group == elements[best].group for c in children)
        ):
            return root
        root = best


def _wrappers(pages: DataFrame) -> DataFrame:
    """``host, wrapper`` with one JSON wrapper per host: its reference skeleton and the figures of every node."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list] = [[] for _ in range(6)]
            for text in batch.column(1):
                page = parse(text.as_py())
                own = skeleton(page)
                whole = xxh64_intdigest("\n".join(t for _, t in page.blocks)) >> 1
                for column, value in zip(columns, (own, whole, *_own_figures(page, 1 + max(e.group for e in page.elements)))):
                    column.append(value)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(columns[0], pa.string()), pa.array(columns[1], pa.int64())]
                + [pa.array(c, pa.list_(pa.int64())) for c in columns[2:]],
                ["host", "skeleton", "whole", "elements", "length", "links", "text"],
            )

    @F.pandas_udf("array<int>")
    def partners(own: pd.Series, reference: pd.Series) -> pd.Series:
        return pd.Series([aligned(a, b) for a, b in zip(own, reference)])

    lists = ", ".join(f"{name} array<bigint>" for name in ("elements", "length", "links", "text"))
    read_pages = settled(
        pages.where("html is not null")
        .select("host", "html")
        .mapInArrow(read, f"host string, skeleton string, whole bigint, {lists}")
    )
    references = (
        read_pages.groupBy("host", "skeleton")
        .count()
        .groupBy("host")
        .agg(F.max_by("skeleton", F.struct("count", "skeleton")).alias("reference"))
    )
    nodes = (
        read_pages.join(references, "host")
        .withColumn("node", partners("skeleton", "reference"))
        .select("host", "whole", F.explode(F.arrays_zip("node", "elements", "length", "links", "text")).alias("n"))
        .where("n.node >= 0")
        .groupBy("host", "n.node")
        .agg(
            F.sum("n.elements").alias("elements"),
            F.sum("n.length").alias("length"),
            F.sum("n.links").alias("links"),
            F.when(F.min("n.text") == F.max("n.text"), 1).otherwise(2).alias("different"),
            F.approx_count_distinct("whole").alias("pages"),
        )
    )
    # A reference has no more nodes than one page has elements.
    figures = nodes.groupBy("host").agg(
        F.sort_array(F.collect_list(F.array("node", "elements", "length", "links", "different", "pages"))).alias("figures")
    )
    return references.join(figures, "host").select("host", F.to_json(F.struct("reference", "figures")).alias("wrapper"))


@lru_cache(200)
def _loaded(wrapper: str) -> tuple[str, dict[int, Figures]]:
    found = json.loads(wrapper)
    return found["reference"], {node: Figures(*figures) for node, *figures in found["figures"]}


def extracted(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages`` (``page_id, url, html``).

    ``text`` is the article without menus, headers, footers, sidebars, notices, adverts, forms,
    scripts and comments; character references are decoded and white space within a block
    is one space. It is empty for a null or empty page. Pages whose URL is null or has
    no host share one wrapper. Repeated rows stay.
    """

    @F.pandas_udf("string")
    def text_of(html: pd.Series, wrappers: pd.Series) -> pd.Series:
        return pd.Series([main_text(page, _loaded(w) if w else None) for page, w in zip(html, wrappers)], dtype=object)

    # Settled apart from the pages, so that a host with very many pages can be split over tasks.
    hosted = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host"))
    return (
        hosted.join(settled(_wrappers(hosted)), "host", "left")
        .select("page_id", "url", text_of("html", "wrapper").alias("text"))
        .withColumn("n_chars", F.char_length("text").cast("long"))
    )

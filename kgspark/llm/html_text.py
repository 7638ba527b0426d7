"""Main text of web pages by composite text density.

Menus, forms, adverts and the like are cut from the page's tree by their tags and names; a name
is no reason to cut what holds the article or much of the page's text. Reader comments beside or in an
article element are cut whatever their share. For every node left, text density is its characters per
tag, lowered where the text is mostly links. The node whose children's densities have the largest sum holds the article. The lowest density
on its path up to the body is the threshold for further parts of the article beside it; the
headings beside it belong to it as well. If the node lies in an article element, that is taken
whole and the parts beside it are judged in the same way.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from math import e, log

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kgspark.config import read_table

_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp
    small span strike strong sub sup time tt u var wbr""".split()
)
_DROPPED = frozenset(
    """aside button canvas dialog embed fieldset footer form head iframe input math menu nav
    noscript object script select style svg template textarea""".split()
)
_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
#: Parts of class names and ids that mark what is not the article.
_NAMES = frozenset(
    """ad ads adsense advert adverts advertisement advertising banner breadcrumb breadcrumbs comment
    comments consent cookie cookies disqus footer gdpr header login menu modal nav navbar
    navigation newsletter notice notices notification pagination pager popup promo promotion
    related respond share sharing sidebar signup social sponsor sponsored subscribe subscription
    toolbar widget""".split()
)
#: A class name or id that ends in one of these holds what readers wrote, unless it says otherwise.
_REMARKS = frozenset("comment comments disqus replies".split())
_NO_REMARKS = frozenset("has no show with without".split())
#: Parts that say nothing about what an element holds.
_NEUTRAL = frozenset(
    "area bar block box container inner item items list outer posts section thread wrap wrapper".split()
)
#: The share of the page's text outside links from which an element is kept against its name: if the
#: name has other parts as well, and if it has not.
_LARGE_SHARE, _LARGEST_SHARE = 0.25, 0.9
_ARTICLE = frozenset({"article", "main"})
_HEADINGS = frozenset("h1 h2 h3 hgroup".split())
#: A start tag that ends an open element of these kinds.
_ENDS = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
    "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"},
}
_SCOPES = frozenset("ul ol dl table body article section div main".split())
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+")


class _Node:
    __slots__ = (
        "tag", "up", "content", "kept", "least", "remarks", "chars", "tags", "link_chars", "link_tags", "density"
    )

    def __init__(self, tag: str, up: _Node | None, kept: bool) -> None:
        self.tag, self.up, self.kept, self.least, self.remarks = tag, up, kept, 0.0, False
        self.content: list[_Node | str] = []


class _Tree(HTMLParser):
    """The page's elements and texts, with the end tags that authors leave out."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.at = _Node("html", None, True)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" or tag == "html":
            return
        ends = _ENDS.get(tag, {"p"} if tag not in _INLINE and tag not in _VOID else ())
        node = self.at
        while ends and node.up and node.tag not in _SCOPES:
            if node.tag in ends:
                self.at = node.up
            node = node.up
        if self.at.tag == "head" and tag not in _DROPPED and tag not in ("title", "meta", "link", "base"):
            self.at = self.at.up
        own = dict(attrs)
        new = _Node(tag, self.at, not self._is_dropped(tag, own))
        if new.kept and own:
            new.least = self._least_share(tag, own)
            new.remarks = self._holds_remarks(own)
        self.at.content.append(new)
        if tag not in _VOID:
            self.at = new

    def _is_dropped(self, tag: str, attrs: dict[str, str | None]) -> bool:
        if tag in _DROPPED or tag == "header" and not self._inside_article():
            return True
        if not attrs or tag in _ARTICLE:
            return False
        return "hidden" in attrs or attrs.get("aria-hidden") == "true" or attrs.get("role") in _ROLES

    def _least_share(self, tag: str, attrs: dict[str, str | None]) -> float:
        """The share of the page that an element must hold to be kept, judged by its names."""
        if tag in _ARTICLE or tag == "header":
            return 0.0
        names = f"{attrs.get('class') or ''} {attrs.get('id') or ''}"
        parts = {part.lower() for part in _NAME_PARTS.findall(names)}
        found = parts & _NAMES
        if not found or found == {"header"} and self._inside_article():
            return 0.0
        return _LARGE_SHARE if parts - _NAMES - _NEUTRAL else _LARGEST_SHARE

    @staticmethod
    def _holds_remarks(attrs: dict[str, str | None]) -> bool:
        for name in f"{attrs.get('class') or ''} {attrs.get('id') or ''}".split():
            parts = [part.lower() for part in _NAME_PARTS.findall(name)]
            if parts and parts[-1] in _REMARKS and not _NO_REMARKS.intersection(parts):
                return True
        return False

    def _inside_article(self) -> bool:
        node = self.at
        while node and node.tag not in _ARTICLE:
            node = node.up
        return node is not None

    def handle_endtag(self, tag: str) -> None:
        node = self.at
        while node.up and node.tag != tag:
            if tag in _INLINE and node.tag not in _INLINE:
                return
            node = node.up
        if node.up:
            self.at = node.up

    def handle_data(self, data: str) -> None:
        self.at.content.append(data)


def _nodes(root: _Node) -> list[_Node]:
    """All kept nodes, parents before children."""
    found, rest = [], [root]
    while rest:
        node = rest.pop()
        found.append(node)
        rest.extend(x for x in reversed(node.content) if isinstance(x, _Node) and x.kept)
    return found


def _measure(nodes: list[_Node]) -> None:
    """Set every node's text density: its characters per tag, adjusted for its links."""
    for node in nodes:
        node.chars = sum(len("".join(x.split())) for x in node.content if isinstance(x, str))
        node.tags = node.link_chars = node.link_tags = 0
    for node in reversed(nodes):
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.link_tags + 1
        if node.up:
            node.up.chars += node.chars
            node.up.tags += node.tags + 1
            node.up.link_chars += node.link_chars
            node.up.link_tags += node.link_tags
    whole = nodes[0]
    links = whole.link_chars / max(whole.chars, 1)
    for node in nodes:
        chars, tags = node.chars, max(node.tags, 1)
        linked, plain = node.link_chars, max(chars - node.link_chars, 1)
        base = log(chars * linked / plain + links * chars + e)
        ratio = chars / max(linked, 1) * tags / max(node.link_tags, 1)
        node.density = chars / tags * log(max(ratio, 1)) / base if chars else 0.0


def _cut_named(nodes: list[_Node]) -> bool:
    """Cut the elements whose names mark them as no part of the article, and tell whether there
    are any. Kept are those with a large share of the page's text, and those that hold an
    ``<article>`` or ``<main>``, unless they are named for nothing else and others stand outside.
    Reader comments are cut whenever such an element stands around or beside them."""
    if not any(node.least or node.remarks for node in nodes):
        return False
    _measure(nodes)
    articles = {id(node): int(node.tag in _ARTICLE) for node in nodes}
    for node in reversed(nodes):
        if node.up:
            articles[id(node.up)] += articles[id(node)]
    whole = nodes[0]
    for node in nodes:
        own = articles[id(node)]
        holds = own > 0 and (node.least < _LARGEST_SHARE or own == articles[id(whole)])
        large = node.chars - node.link_chars > node.least * (whole.chars - whole.link_chars)
        if node.remarks and own < articles[id(whole)] or node.least and not holds and not large:
            node.kept = False
    return True


def _article(root: _Node) -> list[_Node]:
    """The subtrees that hold the article, in page order."""
    nodes = _nodes(root)
    if _cut_named(nodes):
        nodes = _nodes(root)
    _measure(nodes)
    sums = [
        sum(x.density for x in node.content if isinstance(x, _Node) and x.kept) for node in nodes
    ]
    best = nodes[max(range(len(nodes)), key=sums.__getitem__)]
    path = [best]
    while path[-1].up:
        path.append(path[-1].up)
    if best is root:
        return [root]
    threshold = min(node.density for node in path)
    # an article element is taken whole, and the search for further parts starts beside it
    path = path[next((k for k, node in enumerate(path) if node.tag in _ARTICLE), 0) :]
    chosen = {id(path[0])}
    for node in path[1:]:
        chosen |= {
            id(x)
            for x in node.content
            if isinstance(x, _Node)
            and x.kept
            and x not in path
            and (x.tag in _HEADINGS or x.density >= threshold > 0)
        }
    return [node for node in nodes if id(node) in chosen]


def _texts(node: _Node, out: list[str]) -> None:
    rest: list[_Node | str] = [node]
    while rest:
        part = rest.pop()
        if isinstance(part, str):
            out.append(part)
        elif part.kept:
            space = [] if part.tag in _INLINE else [" "]
            rest.extend([*space, *reversed(part.content), *space])


def main_text(html: str | None) -> str:
    """The article of a page as one line: references decoded, white space folded to one space,
    blocks in page order with one space between them. Empty for pages without text."""
    if not html:
        return ""
    tree = _Tree()
    tree.feed(html)
    tree.close()
    out: list[str] = []
    for node in _article(tree.root):
        _texts(node, out)
    return " ".join("".join(out).split())


def extract_text(pages: DataFrame) -> DataFrame:
    """One row per row of ``pages`` (``page_id, url, html``): ``page_id, url, text, n_chars``.
    Pages without html or without text give an empty text."""

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for htmls in batches:
            yield pd.Series([main_text(html) for html in htmls], dtype=object)

    found = pages.select("page_id", "url", extract(F.coalesce("html", F.lit(""))).alias("text"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page in the ``pages`` table."""
    return extract_text(read_table(spark, root, "pages"))

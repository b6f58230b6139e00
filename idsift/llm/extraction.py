"""Extract the main text of web pages by composite text density.

Every element gets a density: its characters per tag, lowered where many of them are link text.
Elements of running text have dense children, so the element whose children have the highest
total density is the core of the article. The densities on the way up to ``body`` give the
threshold for widening the core to the whole article.

Menus, forms, comments and the like stand beside an article, told by their tag or name. They are
left out unless they hold an article or most of the page, or, told by a name that an article's own
parts may have, are about as dense as the parts of the core.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

# Elements that never hold a child.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose text is not on the page.
DROPPED = frozenset("script style title head annotation annotation-xml".split())
# Elements that mostly stand beside an article.
BESIDE = frozenset("nav aside footer form noscript template iframe svg button select textarea dialog menu".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that stand within a line; all others begin and end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rb rp rt s samp small span "
    "strike strong sub sup time tt u var wbr "
    # Parts of a formula.
    "math menclose mfrac mi mmultiscripts mn mo mover mpadded mphantom mroot mrow ms mspace msqrt mstyle msub msubsup msup mtext "
    "munder munderover semantics".split()
)
# What may stand in a head; anything else ends one that is left open.
HEAD_PARTS = frozenset("base basefont bgsound head link meta noframes noscript script style template title".split())
# Start tags that end an open element of the given names.
ENDS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "tr": ("tr", "td", "th"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "option": ("option",),
}
# Containers that an unclosed paragraph, item or cell can't reach beyond.
SCOPES = frozenset("html body article section main div table ul ol dl blockquote header footer nav aside form td th".split())
# Class, id or role words of page parts around an article.
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer gdpr masthead menu nav navbar navigation newsletter notice pagination popup "
    "promo related reply replies respond search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# Those of boxes that are no part of an article, however much text they hold.
BOX_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus gdpr menu nav navbar navigation newsletter popup promo sponsor sponsored subscribe".split()
)
COMMENT_WORDS = frozenset("comment comments reply replies".split())
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Node:
    __slots__ = (
        *("tag", "parent", "parts", "dropped", "beside", "named", "box", "article", "articles", "in_line", "holds_article"),
        *("chars", "tags", "link_chars", "link_tags", "density", "total"),
    )

    def __init__(self, tag: str, parent: Node | None):
        self.tag, self.parent = tag, parent
        self.parts: list[Node | str] = []
        self.dropped = tag in DROPPED
        self.beside = self.named = self.box = self.article = self.holds_article = False
        self.articles = parent.articles + parent.article if parent else 0  # articles around this element
        self.in_line = parent is not None and (parent.in_line or parent.tag == "p" or parent.tag in HEADINGS)
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.total = 0.0


class _Tree(HTMLParser):
    """Builds the element tree, closing what the page leaves open."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.at = Node("html", None)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body":
            self._end_head()
        if tag in ("html", "body"):
            return
        if self.at.tag == "head" and tag not in HEAD_PARTS:
            self.at = self.at.parent
        if tag not in INLINE and tag not in VOID:
            self._close(ENDS.get(tag, ("p",)))
        if tag in VOID:
            if tag in ("br", "hr"):
                self.at.parts.append(" ")
            return
        node = Node(tag, self.at)
        words = {w.lower() for name, value in attrs if value and _names(tag, name) for w in _NAME_WORDS.findall(value)}
        if tag in ("article", "main"):
            node.article = not words & COMMENT_WORDS
        else:
            hidden = any(name == "hidden" or (name == "aria-hidden" and value == "true") for name, value in attrs)
            node.beside = hidden or tag in BESIDE or (tag == "header" and not self._inside("article", "main"))
            # Within a sentence or heading, a name tells no part of the page.
            node.named = not node.beside and not node.in_line and not words.isdisjoint(ASIDE_WORDS)
            node.box = node.named and not words.isdisjoint(BOX_WORDS)
        self.at.parts.append(node)
        self.at = node

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        node = self.at
        while node.parent is not None:
            if node.tag == tag:
                self.at = node.parent
                return
            if node.tag in SCOPES and tag not in SCOPES:
                return
            node = node.parent

    def handle_data(self, data: str) -> None:
        if self.at.tag == "head" and data.strip():
            self.at = self.at.parent
        self.at.parts.append(data)

    def _end_head(self) -> None:
        node = self.at
        while node is not None:
            if node.tag == "head":
                self.at = node.parent
                return
            node = node.parent

    def _close(self, names: tuple[str, ...]) -> None:
        node = self.at
        while node.parent is not None:
            if node.tag in names:
                self.at = node.parent
                return
            if node.tag in SCOPES:
                return
            node = node.parent

    def _inside(self, *names: str) -> bool:
        node = self.at
        while node is not None:
            if node.tag in names:
                return True
            node = node.parent
        return False


def _names(tag: str, attribute: str) -> bool:
    """Whether an attribute tells the part of the page; the id of a section is that of its topic."""
    return tag not in HEADINGS and (attribute in ("class", "role") or (attribute == "id" and tag != "section"))


def _measure(root: Node) -> list[Node]:
    """Count characters and tags bottom-up and set densities; returns the kept elements."""
    order, stack = [], [root]
    while stack:
        node = stack.pop()
        order.append(node)
        stack.extend(p for p in node.parts if isinstance(p, Node) and not p.dropped)
    for node in reversed(order):
        node.chars = node.tags = node.link_chars = node.link_tags = 0
        for part in node.parts:
            if isinstance(part, str):
                node.chars += len(part.strip())
            elif not part.dropped:
                node.chars += part.chars
                node.tags += part.tags + 1
                node.link_chars += part.link_chars
                node.link_tags += part.link_tags + (part.tag == "a")
        if node.tag == "a":
            node.link_chars = node.chars
    share = root.link_chars / max(root.chars, 1)
    for node in reversed(order):
        chars, tags = node.chars, max(node.tags, 1)
        links, link_tags = max(node.link_chars, 1), max(node.link_tags, 1)
        base = math.log(chars / max(chars - node.link_chars, 1) * node.link_chars + share * chars + math.e)
        weight = math.log(max(chars / links * tags / link_tags, 1.0) + 1) / math.log(base + 1)
        node.density = chars / tags * weight
        node.total = sum(p.density for p in node.parts if isinstance(p, Node) and not p.dropped)
    return order


def _leave_out(root: Node) -> list[Node]:
    """Drop what stands beside the article; returns the kept elements, measured without the others."""
    nodes = _measure(root)
    beside = [n for n in nodes if n.beside or n.named]
    if not beside:
        return nodes
    articles = [n for n in nodes if n.article and n.chars]
    for node in articles:
        while node is not None and not node.holds_article:
            node.holds_article = True
            node = node.parent
    chars, plain = root.chars, root.chars - root.link_chars
    for node in beside:
        most = 2 * node.chars > chars and 2 * (node.chars - node.link_chars) >= plain
        # Long comments or legal notes beside a marked article are still no part of it.
        node.dropped = not node.holds_article and not (most and len(articles) == node.articles)
    nodes = _measure(root)
    core = max(nodes, key=lambda n: (n.total, n.density))
    usual = core.total / max(sum(isinstance(p, Node) and not p.dropped for p in core.parts), 1)
    dense = [n for n in beside if n.dropped and n.named and not n.box and 2 * n.density > usual and (n.articles or not articles)]
    for node in dense:
        node.dropped = False
    return _measure(root) if dense else nodes


def _text(node: Node) -> str:
    out: list[str] = []
    stack: list[Node | str] = [node]
    while stack:
        part = stack.pop()
        if isinstance(part, str):
            out.append(part)
        elif not part.dropped or part is node:
            edge = [] if part.tag in INLINE else [" "]
            stack.extend([*edge, *reversed(part.parts), *edge])
    return " ".join("".join(out).split())


def main_text(html: str | None) -> str:
    """The article text of one page: blocks in page order, joined by single spaces."""
    if not html:
        return ""
    tree = _Tree()
    tree.feed(html)
    tree.close()
    core = max(_leave_out(tree.root), key=lambda n: (n.total, n.density))
    path = [core]
    while path[-1].parent is not None:
        path.append(path[-1].parent)
    whole = next((n for n in path if n.tag in ("article", "main")), None)
    if whole is None:
        # Widen to the outermost element that is at least as dense as the body as a whole.
        threshold = min(n.density for n in path)
        dense = [n for n in path[:-1] if n.density > threshold]
        whole = dense[-1] if dense else core
    return _text(whole)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of every page: ``page_id``, ``url``, ``text`` and ``n_chars`` (code points).

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored. Null, empty and
    textless pages give an empty text. Each row stands alone, so repeated rows stay repeated.
    """
    schema = pages.select("page_id", "url").schema.add("text", "string", False).add("n_chars", "long", False)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = [main_text(h.as_py()) for h in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(text, pa.string()), pa.array(map(len, text), pa.int64())],
                names=["page_id", "url", "text", "n_chars"],
            )

    return pages.select("page_id", "url", "html").mapInArrow(extract, schema)

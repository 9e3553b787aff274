"""Main text of web pages by composite text density.

Every element gets a density: its characters per tag, lowered by the share of
its text that stands in links.  An element's density sum adds up its children's
densities.  The article is the element with the largest sum among those that are
at least as dense as the sparsest element on the way from the densest one up to
the body.  Elements whose role is plain from their tag or class (menus, footers,
forms, notices and the like) take no part, unless the article stands in them: a
class such as "has-sidebar" or a form may also wrap the whole page.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxloom.llm.common import read

# Tags without an end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Tags whose content is never part of an article.
SKIPPED = frozenset(("script style noscript template svg canvas iframe object button select textarea nav header "
                     "footer aside dialog head title menu").split())
# Tags that begin a new block of text.
BLOCKS = frozenset(("html body main article section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot "
                    "tr td th caption blockquote pre figure figcaption address details summary hr center "
                    "fieldset form").split()) | SKIPPED
# Open tags that a new tag of the first kind ends.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}
# Roles and words in a class or id that mark an element as no part of the article.
ROLES = frozenset("navigation banner contentinfo complementary search dialog alert menu menubar".split())
MARKED = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|header|"
                    r"masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|popup|promo|related|replies|share|"
                    r"sharing|sidebar|social|sponsor\w*|subscribe|widgets?)(?:$|[\s_-])", re.IGNORECASE)
# Reader comments are often articles of their own, with one of these words first in a class.
COMMENTS = re.compile(r"(?:^|\s)(?:comments?|repl(?:y|ies)|disqus)(?:$|[\s_-])", re.IGNORECASE)
# These hold an article's own text: only a class or id that is such a word and no more marks them.
TEXTS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th blockquote pre figure figcaption table".split())
# The article itself may carry such a word, as in "article has-sidebar".
KEPT = frozenset({"html", "body", "main", "article"})
ARTICLES = frozenset({"main", "article"})
SPACE = re.compile(r"\s+")


class Node:
    """An element: its tag, the elements and texts in it, and its counts.

    ``marked`` is the innermost marked element that it stands in or is, ``depth`` the number of these around each other.
    """

    __slots__ = ("tag", "parent", "children", "skipped", "chars", "tags", "link_chars", "link_tags", "density", "total",
                 "marked", "depth", "above", "within", "plain", "comments")

    def __init__(self, tag: str, parent: Node | None, skipped: bool):
        self.tag, self.parent, self.skipped = tag, parent, skipped
        self.children: list[Node | str] = []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.total = 0.0
        self.marked: Node | None = parent and parent.marked
        self.depth = parent.depth if parent else 0
        # Articles around it, articles in it, and characters in it outside of links.
        self.above = parent.above + (parent.tag in ARTICLES) if parent else 0
        self.within = self.plain = 0
        self.comments = False


class Page(HTMLParser):
    """Builds the element tree of a page, closing what its author left open."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Node("html", None, False)
        self.nodes = [self.root]
        self.feed(html)
        self.close()

    def _close(self, tags: set[str], within: frozenset[str] = frozenset()) -> None:
        node = self.at
        while node.parent is not None and node.tag not in tags:
            if node.tag in within:
                return
            node = node.parent
        if node.parent is not None:
            self.at = node.parent

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ENDS:
            self._close(ENDS[tag], frozenset({"ul", "ol", "dl", "table"}))
            if tag == "tr":
                self._close({"tr"}, frozenset({"table"}))
        elif tag in BLOCKS:
            self._close({"p"}, BLOCKS - {"p"})
        skipped = self.at.skipped or tag in SKIPPED
        marked, comments = tag == "form", False
        if attrs and not skipped and (tag not in KEPT or tag == "article"):
            found = dict(attrs)
            names = [found.get("class") or "", found.get("id") or ""]
            comments = any(map(COMMENTS.search, names)) and tag not in TEXTS
            if tag == "article":
                skipped = comments
            else:
                skipped = "hidden" in found or found.get("aria-hidden") == "true" or found.get("role") in ROLES
                marked = marked or any(map(MARKED.fullmatch if tag in TEXTS else MARKED.search, names))
        node = Node(tag, self.at, skipped)
        node.comments = comments
        if marked and not skipped:
            node.marked, node.depth = node, node.depth + 1
        self.at.children.append(node)
        if not skipped:
            self.nodes.append(node)
        if tag not in VOID:
            self.at = node

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in VOID:
            node = self.at
            while node is not None and node.tag != tag:
                node = node.parent
            if node is not None and node.parent is not None:
                self.at = node.parent

    def handle_data(self, data: str) -> None:
        if not self.at.skipped:
            self.at.children.append(data)


def _without_marked(nodes: list[Node]) -> list[Node]:
    """The elements that stay once marked ones are dropped, all but those that hold the article.

    A marked element stays if it holds the only articles, or most of the page's
    text outside of links and no article stands elsewhere or one in it.  Outer
    elements are decided first.
    """
    marked: dict[int, list[Node]] = {}
    articles: dict[int, list[Node]] = {}
    for node in nodes:
        if node.marked is node:
            marked.setdefault(node.depth, []).append(node)
        if node.tag in ARTICLES:
            articles.setdefault(node.depth, []).append(node)
    if not marked:
        return nodes
    for node in reversed(nodes):
        if node.tag == "a":
            node.plain = 0
        else:
            node.plain += sum(len(c) - sum(map(c.count, " \n\t\r")) for c in node.children if isinstance(c, str))
        if node.parent is not None:
            node.parent.plain += node.plain
            node.parent.within += node.within + (node.tag in ARTICLES)
    free = 0
    for depth in range(1, max(marked) + 1):
        free += sum(a.marked is None or not a.marked.skipped for a in articles.get(depth - 1, []))
        for node in marked[depth]:
            around = node.parent.marked
            alone, most = free == node.above, 2 * node.plain > nodes[0].plain
            node.skipped = (around is not None and around.skipped) or not (
                (node.within and alone and not node.comments) or (most and (node.within or alone)))
    return [n for n in nodes if n.marked is None or not n.marked.skipped]


def _measure(nodes: list[Node]) -> None:
    """Counts, densities and density sums of all elements, innermost first."""
    for node in reversed(nodes):
        node.chars += sum(len(c) - c.count(" ") for c in node.children if isinstance(c, str))
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.tags + 1
        if node.parent is not None:
            up = node.parent
            up.chars += node.chars
            up.tags += node.tags + 1
            up.link_chars += node.link_chars
            up.link_tags += node.link_tags
    body = max(nodes[0].chars, 1)
    share = nodes[0].link_chars / body
    for node in nodes:
        if node.chars:
            plain = max(node.chars - node.link_chars, 1)
            base = math.log(node.chars / plain * node.link_chars + share * node.chars + math.e)
            ratio = node.chars / max(node.link_chars, 1) * max(node.tags, 1) / max(node.link_tags, 1)
            node.density = node.chars / max(node.tags, 1) * math.log(ratio + 1) / math.log(base + 1)
    for node in nodes:
        if node.parent is not None:
            node.parent.total += node.density


def _article(nodes: list[Node]) -> Node:
    """The element with the largest density sum that passes the threshold of the densest element's path."""
    densest = max(nodes, key=lambda n: n.density)
    threshold, at = densest.density, densest
    while at.parent is not None and at.tag != "body":
        threshold, at = min(threshold, at.density), at.parent
    best = max((n for n in nodes if n.density >= threshold), key=lambda n: n.total)
    while best.parent is not None and best.tag not in BLOCKS:
        best = best.parent
    at = best
    while at is not None:  # a section of an article brings the whole
        if at.tag in ("article", "main"):
            best = at
        at = at.parent
    return best


def _is_inside(node: Node | None, outer: Node) -> bool:
    while node is not None and node is not outer:
        node = node.parent
    return node is outer


def _title(article: Node, nodes: list[Node]) -> list[str]:
    """The heading that stands before the article in the element around both, if it has none of its own."""
    around = article.parent
    if around is None or around.tag in ("html", "body") or article.tag in ARTICLES:
        return []
    before = around.children[:next(i for i, child in enumerate(around.children) if child is article)]
    headings = [child for child in before if isinstance(child, Node) and child.tag == "h1" and not child.skipped]
    if not headings or any(node.tag == "h1" and _is_inside(node, article) for node in nodes):
        return []
    return _blocks(headings[-1])


def _blocks(article: Node) -> list[str]:
    """The texts of the article's blocks in page order, white space collapsed, without empty ones."""
    blocks: list[list[str]] = [[]]
    waiting: list[Node | str | None] = [article]
    while waiting:
        item = waiting.pop()
        if item is None:
            blocks.append([])
        elif isinstance(item, str):
            blocks[-1].append(item)
        elif item.tag == "br":
            blocks[-1].append(" ")
        elif not item.skipped:
            edge = [None] if item.tag in BLOCKS else []
            waiting += edge + item.children[::-1] + edge
        elif item.tag in BLOCKS:
            blocks.append([])
    texts = (SPACE.sub(" ", "".join(parts)).strip() for parts in blocks)
    return [text for text in texts if text]


def main_text(html: str) -> str:
    """The article of a page as plain text, blocks apart by an empty line; empty if there is none."""
    if not html.strip():
        return ""
    nodes = _without_marked(Page(html).nodes)
    _measure(nodes)
    if not nodes[0].chars:
        return ""
    article = _article(nodes)
    return "\n\n".join(_title(article, nodes) + _blocks(article))


def extract_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """The input's columns without the html, plus ``text``; a null page counts as empty.

    Markup that breaks off or nests wrongly is read as far as it goes.
    """
    kept = [c for c in pages.columns if c not in (html_col, "text")]

    @F.pandas_udf("string")
    def text_of(html: pd.Series) -> pd.Series:
        return html.map(main_text)

    return pages.select(*[F.col(f"`{c}`") for c in kept],
                        text_of(F.coalesce(F.col(html_col), F.lit(""))).alias("text"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    return extract_text(read(spark, base_dir, "pages")).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))

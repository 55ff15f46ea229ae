"""Main text of web pages, found by scoring the page's tree.

Paragraphs pass points for their length and commas on to their ancestors; links take them away again. The
best container is kept, with the blocks of prose around it.
"""

from __future__ import annotations

import html
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tallyframe.sources.tables import table_path

_RAW = "script|style|noscript|template|textarea|title|iframe|svg|select|canvas|audio|video|object"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<raw>{_RAW})\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][\w:-]*)(?P<attrs>(?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)|(?P<text>[^<]+|<)",
    re.IGNORECASE | re.DOTALL)
# Attributes in order, so that words inside a value are not taken for names.
_ATTRIBUTE = re.compile(r"([^\s=/\"'<>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that never hold main text, and class or id words that mark such elements.
OUTSIDE = set("nav aside footer button dialog menu head".split())
OUTSIDE_ROLES = set("navigation banner contentinfo complementary dialog alert alertdialog search menu menubar toolbar".split())
OUTSIDE_WORDS = set(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies discussion disqus "
    "footer gdpr header login masthead menu modal nav navbar navigation newsletter notice notices notification pager pagination popup promo "
    "promotion promoted reactions recommended related replies respond share sharing sidebar signup skip social sponsor sponsored subscribe "
    "subscription teaser toolbar widget".split())
INSIDE_WORDS = set("article body content entry main page post story text".split())
#: Words that tell against an element whatever else its class says.
NEVER_INSIDE = set("ad ads advert adverts advertisement comment comments cookie disqus newsletter promo replies sidebar sponsored widget".split())
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


class Node:
    """An element: its children are nodes and strings; ``chars`` and ``linked`` count text in it and in its links.

    ``doubt`` tells what speaks against it: "label" for its class or id, "layout" for a form or a class that may
    also belong to a frame around the main text.
    """

    __slots__ = ("tag", "parent", "children", "outside", "doubt", "score", "chars", "linked")

    def __init__(self, tag: str, parent: Node | None, outside: bool, doubt: str = ""):
        self.tag, self.parent, self.outside, self.doubt = tag, parent, outside, doubt
        self.children: list[Node | str] = []
        self.score, self.chars, self.linked = 0.0, 0, 0


def _is_outside(tag: str, attrs: str, parent: Node) -> bool:
    if tag in OUTSIDE or tag == "header" and not _within(parent, "article"):
        return True
    if not attrs or tag in ("html", "body", "article", "main"):
        return False
    for name, *values in _ATTRIBUTE.findall(attrs):
        name, value = name.lower(), "".join(values).lower()
        if name == "hidden" or name == "aria-hidden" and value == "true" or name == "role" and value in OUTSIDE_ROLES:
            return True
        if name == "style" and re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", value):
            return True
    return False


def _doubt(tag: str, attrs: str) -> str:
    """What speaks against an element unless it holds the main text; see ``Node``."""
    labels = [" ".join(values).lower() for name, *values in _ATTRIBUTE.findall(attrs) if name.lower() in ("class", "id")] if attrs else []
    layout = any(_is_layout(label) for label in labels)
    for label in labels:
        words = set(re.split(r"[^a-z]+", label))
        if words & NEVER_INSIDE or words & OUTSIDE_WORDS and not words & INSIDE_WORDS:
            return "layout" if layout else "label"
    return "layout" if tag == "form" else ""


def _is_layout(label: str) -> bool:
    """Whether a class tells of a frame with main text, as "content has-sidebar" does and "post-comments" does not."""
    names = [re.split("[-_]+", name) for name in label.split()]
    return any(x[0] in ("has", "with", "no") or x[-1] == "open" or x[0] in INSIDE_WORDS and x[-1] not in NEVER_INSIDE for x in names)


def _within(node: Node | None, tag: str) -> bool:
    while node is not None and node.tag != tag:
        node = node.parent
    return node is not None


def parse(page: str) -> tuple[Node, list[Node]]:
    """The page's tree without what lies outside the main text, and its elements in page order.

    Missing end tags are made up for: a block ends an open paragraph, and an end tag closes all within it.
    """
    root = Node("html", None, False)
    nodes, at = [root], root
    for token in _TOKEN.finditer(page):
        if text := token["text"]:
            at.children.append(html.unescape(text))
            continue
        if not token["tag"]:
            continue
        tag = token["tag"].lower()
        if token["end"]:
            open_ = at
            while open_ is not root and open_.tag != tag:
                open_ = open_.parent
            at = open_.parent if open_ is not root else at
            continue
        if tag in ("html", "body"):
            continue
        if tag in VOID:
            at.children.append(" ")
            continue
        closed = {"p"} if tag not in INLINE else set()
        closed |= CLOSES.get(tag, set())
        open_ = at
        while closed and open_ is not root and (open_.tag in INLINE or open_.tag in closed):
            if open_.tag in closed:
                at = open_.parent
            open_ = open_.parent
        outside = at.outside or _is_outside(tag, token["attrs"], at)
        at_new = Node(tag, at, outside, "" if outside else _doubt(tag, token["attrs"]))
        at.children.append(at_new)
        nodes.append(at_new)
        at = at_new
    _settle_doubts(nodes)
    return root, nodes


def _settle_doubts(nodes: list[Node]) -> None:
    """Put doubtful elements outside, but not those around the main text: their children are judged instead.

    These hold a ``main`` element, an article or most of the text. Where the class leaves little doubt, the
    article must have most of the page's text, or the element all of it.
    """
    if not any(x.doubt for x in nodes):
        return
    _count(nodes)
    total, articles = nodes[0].chars - nodes[0].linked, {}
    for node in reversed(nodes):
        size = articles.get(node, 0)
        if not node.outside and node.chars:
            if node.tag == "main":
                size = total + 1
            elif node.tag == "article" and node.doubt != "label":
                size = max(size, node.chars - node.linked)
        if size and node.parent is not None:
            articles[node.parent] = max(size, articles.get(node.parent, 0))
    for node in nodes[1:]:
        text, article = node.chars - node.linked, articles.get(node, 0)
        framing = article or text > total / 2 if node.doubt == "layout" else article > total / 2 or text == total > 0
        node.outside |= node.parent.outside or bool(node.doubt) and node.tag not in ("article", "main") and not framing
    for node in nodes:
        node.chars = node.linked = 0


def _count(nodes: list[Node]) -> None:
    for node in reversed(nodes):  # children come after their parents
        if node.outside:
            continue
        own = "".join(x if isinstance(x, str) else "" for x in node.children)
        node.chars += len(own.strip())
        if node.tag == "a":
            node.linked = node.chars
        if node.parent is not None:
            node.parent.chars += node.chars
            node.parent.linked += node.linked


def _score(nodes: list[Node]) -> None:
    _count(nodes)
    for node in nodes:
        if node.outside or node.tag in INLINE or node.parent is None or not node.chars:
            continue
        own = [x for x in node.children if isinstance(x, str) or x.tag in INLINE and not x.outside]
        size = sum(len(x.strip()) if isinstance(x, str) else x.chars for x in own)
        if size:
            commas = sum(len(re.findall("[,،、，]", x)) for x in own if isinstance(x, str))
            points, up, share = (1 + commas + min(size / 100, 3)) * (1 - node.linked / node.chars), node.parent, 1.0
            while up is not None and share > 0.1:
                up.score += points * share
                up, share = up.parent, share / 2


def _blocks(item: Node | str, out: list[list[str]]) -> None:
    """Append a string or the text below a node, block by block."""
    stack: list[Node | str | None] = [item]
    while stack:
        item = stack.pop()
        if item is None:
            out.append([])
        elif isinstance(item, str):
            out[-1].append(item)
        elif not item.outside:
            edge = [] if item.tag in INLINE else [None]
            stack += [*edge, *reversed(item.children), *edge]


def _prose(node: Node) -> list[Node | str]:
    """The children with less than a quarter of their text in links; what stands between blocks is judged as one."""
    flow = [x for x in node.children if isinstance(x, str) or x.tag in INLINE and not x.outside]
    size = sum(len(x.strip()) if isinstance(x, str) else x.chars for x in flow)
    keep_flow = sum(x.linked for x in flow if isinstance(x, Node)) <= size / 4
    return [x for x in node.children if (keep_flow if isinstance(x, str) or x.tag in INLINE else x.linked <= x.chars / 4)]


def _widened(node: Node) -> Node:
    """The largest element around a container that holds no links besides but those in prose."""
    while node.parent is not None:
        prose = set(map(id, _prose(node.parent)))
        if any(x is not node and id(x) not in prose and (isinstance(x, str) or not x.outside) for x in node.parent.children):
            break
        node = node.parent
    return node


def main_text(page: str | None) -> str:
    """The main text of one page: white space in a block is one space, and so is the gap between blocks.

    Empty for a page that is null, empty or holds none. An ``article`` or ``main`` element around the
    best container is taken whole. Without one, all blocks beside the container are kept but those of links.
    """
    root, nodes = parse(page or "")
    _score(nodes)
    best = max((x for x in nodes if not x.outside and x.chars), key=lambda x: x.score * (1 - x.linked / x.chars), default=root)
    whole, up = None, best
    while up is not None:
        whole = up if up.tag == "article" or up.tag == "main" and whole is None else whole
        up = up.parent
    chosen = whole or _widened(best)
    kept: list[Node | str] = [chosen]
    if chosen.parent is not None:
        least = max(10.0, best.score / 5)
        prose = set() if whole else set(map(id, _prose(chosen.parent)))
        kept = [x for x in chosen.parent.children if x is chosen or id(x) in prose or isinstance(x, Node) and not x.outside and x.chars and (
            x.score * (1 - x.linked / x.chars) >= least or x.tag == chosen.tag == "article")]
    blocks: list[list[str]] = [[]]
    for item in kept:
        _blocks(item, blocks)
    return " ".join(x for x in (" ".join("".join(block).split()) for block in blocks) if x)


def extract(page: Column) -> Column:
    """The main text of each page of a column."""

    @F.arrow_udf("string")
    def run(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(x.as_py()) for x in pages], pa.string())

    return run.asNondeterministic()(page)  # else a plan that uses the text twice extracts it twice


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = spark.read.parquet(table_path(root, "pages")).select("page_id", "url", extract(F.col("html")).alias("text"))
    return pages.select("*", F.char_length("text").cast("long").alias("n_chars"))

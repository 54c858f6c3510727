"""Main text of web pages by scoring the document tree.

Each paragraph earns points for its length and its commas and passes them to its ancestors,
fewer the further up. A container's points are discounted by the share of its text that is
links. The best container is the article, with those of its siblings that aren't mostly links.
"""

from __future__ import annotations

import re
from collections import defaultdict, deque
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# HTML elements by how they are laid out, from the HTML standard.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
BLOCKS = {"address", "article", "blockquote", "body", "caption", "center", "dd", "details", "dir", "div", "dl", "dt",
          "figcaption", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "hr", "html", "li", "main", "ol", "p", "pre",
          "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"}
RAW = {"script", "style", "textarea", "title", "xmp", "iframe", "noembed", "noframes"}
# Elements that never hold article text.
DROPPED = {"aside", "button", "dialog", "fieldset", "footer", "form", "head", "header", "iframe", "menu", "nav",
           "noembed", "noframes", "noscript", "object", "script", "select", "style", "svg", "template", "textarea",
           "title", "xmp"}
DROPPED_ROLES = {"alert", "alertdialog", "banner", "complementary", "contentinfo", "dialog", "form", "menu", "menubar",
                 "navigation", "search"}
# Dropped elements that hold no shown text, and those that are surroundings even where a page has nothing else.
UNSHOWN = {"button", "head", "iframe", "noembed", "noframes", "noscript", "object", "script", "select", "style", "svg",
           "template", "textarea", "title", "xmp"}
SURROUNDINGS = {"aside", "dialog", "footer", "header", "menu", "nav"}
# Words in class and id names that mark what never belongs to an article, even inside it.
FOREIGN_NAMES = {"ad", "ads", "advert", "adverts", "advertisement", "advertising", "comment", "comments", "cookie", "cookies",
                 "disqus", "gdpr", "newsletter", "replies", "sidebar", "sponsor", "sponsored"}
# Those that do so only beside an article; inside one they stand for its own parts unless they are the whole name.
DROPPED_NAMES = FOREIGN_NAMES | {
    "banner", "breadcrumb", "breadcrumbs", "consent", "footer", "header", "masthead", "menu", "modal", "nav", "navbar",
    "navigation", "notice", "pagination", "popup", "promo", "promotion", "related", "respond", "share", "sharing", "signup",
    "social", "subscribe", "toolbar", "widget"}
# Words that make a name one of an article's own parts, as in entry-header, and those that only tell of a layout.
OWN_NAMES = {"article", "body", "content", "entry", "heading", "main", "post", "section", "story", "text", "title"}
LAYOUT_NAMES = {"has", "no", "with", "without"}
# Elements whose open tag ends an open element of the given kinds.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
BARRIERS = {"ul", "ol", "dl", "table", "select", "body", "article", "section", "div", "main", "aside", "nav", "footer",
            "header", "form"}

TAG = re.compile(r"<(?:(/?)([a-zA-Z][^\s/>]*)|[!?])")
QUOTE_OR_END = re.compile("[\"'>]")
LONGEST_TAG = 32_768  # quotes that stay open for longer are ordinary signs
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
ATTRIBUTE = re.compile(r"([^\s=/\"'>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
# An unquoted value keeps its last slash, as in <a href=/>, so that the element stays open.
BARE_VALUE = re.compile(r"=\s*[^\s\"'=]*/\Z")
SPACE = re.compile(r"\s+")


class Node:
    __slots__ = ("tag", "parent", "children", "dropped", "score", "length", "linked")

    def __init__(self, tag: str, parent: Node | None, dropped: bool = False):
        self.tag, self.parent, self.dropped = tag, parent, dropped
        self.children: list[Node | str] = []
        self.score, self.length, self.linked = 0.0, 0, 0


def dropped_name(name: str, inside: bool) -> bool:
    """Whether a class or id name marks surroundings. inside: the element is part of an article."""
    if name.lower() in DROPPED_NAMES:
        return True
    parts = {x.lower() for x in NAME_PART.findall(name)}
    if not parts.isdisjoint(LAYOUT_NAMES):
        return False
    if not parts.isdisjoint(FOREIGN_NAMES):
        return True
    return not inside and parts.isdisjoint(OWN_NAMES) and not parts.isdisjoint(DROPPED_NAMES)


def surrounds(tag: str, attributes: str, inside: bool) -> bool:
    """Whether an element belongs to what surrounds an article. inside: it stands in an article element."""
    if tag in DROPPED and not (inside and tag == "header"):  # an article's own header holds its headline
        return True
    for name, *values in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values)
        if (name == "hidden" or name == "aria-hidden" and value.lower() == "true"
                or name == "role" and value.lower() in DROPPED_ROLES
                or name in ("class", "id") and tag not in ("html", "body", "article", "main")
                and any(dropped_name(x, inside) for x in value.split())):
            return True
    return False


def tag_end(html: str, at: int) -> int:
    """Where the tag that is open at this place ends; signs in quotes don't end it. -1 if it never does."""
    limit = at + LONGEST_TAG
    while found := QUOTE_OR_END.search(html, at, limit):
        if found[0] == ">":
            return found.start()
        closing = html.find(found[0], found.end(), limit)
        at = closing + 1 if closing >= 0 else found.end()
    return html.find(">", at)


class OpenElements:
    """The open elements, outermost first, and how deep those of each tag lie."""

    def __init__(self, root: Node):
        self.nodes, self.depths, self.barriers = [root], defaultdict(list), [0]

    def open(self, node: Node) -> None:
        self.depths[node.tag].append(len(self.nodes))
        if node.tag in BARRIERS:
            self.barriers.append(len(self.nodes))
        self.nodes.append(node)

    def close(self, tags: set[str], through: bool = False) -> None:
        """Close the innermost element of these tags and all in it, if there is one. A barrier hides those
        around it unless ``through``."""
        depth = max((self.depths[tag][-1] for tag in tags if self.depths[tag]), default=0)
        if depth and (through or depth >= self.barriers[-1]):
            while len(self.nodes) > depth:
                node = self.nodes.pop()
                self.depths[node.tag].pop()
                if node.tag in BARRIERS:
                    self.barriers.pop()


def parse(html: str) -> Node:
    """The element tree. Unclosed and misplaced tags are mended as browsers mostly do, in time that grows with the page."""
    root = Node("html", None)
    opened = OpenElements(root)
    at = text = 0  # where to look on, and where text not yet taken begins
    while found := TAG.search(html, at):
        here = opened.nodes[-1]
        closing, tag = found[1], (found[2] or "").lower()
        if html.startswith("<!--", found.start()):
            end = html.find("-->", found.start() + 4)
            end = end + 2 if end >= 0 else len(html)
        else:
            end = tag_end(html, found.end()) if tag else html.find(">", found.end())
            if end < 0:
                break
        if found.start() > text:
            here.children.append(html[text:found.start()])
        at = text = end + 1
        if not tag:
            continue
        if closing:
            opened.close({tag}, through=tag in BARRIERS)
            continue
        if tag in BLOCKS:  # a block ends an open paragraph
            opened.close({"p"})
        if tag in CLOSES:
            opened.close(CLOSES[tag])
        attributes, here = html[found.end():end], opened.nodes[-1]
        node = Node(tag, here, surrounds(tag, attributes, bool(opened.depths["article"])))
        here.children.append(node)
        if tag in RAW:
            ending = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
            at = text = ending.end() if ending else len(html)
        elif tag not in VOID and (not attributes.endswith("/") or BARE_VALUE.search(attributes)):
            opened.open(node)
    opened.nodes[-1].children.append(html[text:])
    return root


def in_order(root: Node, dropped: bool = False) -> Iterator[tuple[Node | str, bool]]:
    """Texts and elements in page order, elements again when they end; dropped ones are left out unless wanted.
    A stack, since broken pages nest without end."""
    stack: list[tuple[Node | str, bool]] = [(root, False)]
    while stack:
        node, ends = stack.pop()
        yield node, ends
        if not ends and isinstance(node, Node):
            stack.append((node, True))
            stack.extend((x, False) for x in reversed(node.children) if isinstance(x, str) or dropped or not x.dropped)


def blocks(root: Node) -> list[str]:
    """Texts of the blocks under an element, references decoded and white space joined."""
    out, open_text = [], []
    for node, _ in in_order(root):
        if isinstance(node, str):
            open_text.append(node)
        elif node.tag == "br":
            open_text.append(" ")
        elif node.tag in BLOCKS:
            out.append("".join(open_text))
            open_text = []
    out.append("".join(open_text))
    return [text for x in out if (text := SPACE.sub(" ", unescape(x)).strip())]


def points(length: int, commas: int) -> float:
    """What a paragraph earns."""
    return 1 + commas + min(length / 100, 3)


def keep_wrappers(root: Node) -> None:
    """Keep elements that look like surroundings but are wrapped around the article: around the main element,
    all article elements or, on pages without these, most of the paragraph points."""
    held: dict[int, list[float]] = {}  # main elements, article elements and points inside
    wrappers, links, unshown = [], 0, 0
    for node, ends in in_order(root, dropped=True):
        if isinstance(node, str):
            continue
        links += (node.tag == "a") * (-1 if ends else 1)
        unshown += (node.tag in UNSHOWN) * (-1 if ends else 1)
        if not ends:
            held[id(node)] = [0, 0, 0]
            continue
        own = held[id(node)]
        text = "".join(x for x in node.children if isinstance(x, str)).strip()
        if text and not links and not unshown and node.tag != "a":
            own[2] += points(len(text), text.count(","))
        if node.dropped and node.tag not in UNSHOWN:
            wrappers.append((node, *own))
        if node.parent:
            up = held[id(node.parent)]
            for i, x in enumerate((own[0] + (node.tag == "main"), own[1] + (node.tag == "article"), own[2])):
                up[i] += x
    mains, articles, total = held[id(root)]
    for node, main, article, share in wrappers:
        if main or not mains and node.tag not in SURROUNDINGS and (
                article == articles if articles else share > total / 2):
            node.dropped = False


def score(root: Node) -> list[Node]:
    """Give every container its points; returns the containers."""
    links, scored = 0, []
    for node, ends in in_order(root):
        if isinstance(node, str):
            continue
        if node.tag == "a":
            links += -1 if ends else 1
        if not ends:
            continue
        own = [x for x in node.children if isinstance(x, str)]
        size, commas = sum(map(len, own)), sum(x.count(",") for x in own)
        node.length += size
        node.linked += size if links or node.tag == "a" else 0
        if node.parent:
            node.parent.length += node.length
            node.parent.linked += node.linked
        if node.tag in BLOCKS and node.length - node.linked > 0 and not any(
                isinstance(x, Node) and x.tag in BLOCKS and x.length for x in node.children):
            commas = "".join(x for x, _ in in_order(node) if isinstance(x, str)).count(",")
            earned, up = points(node.length, commas), node.parent or node
            for share in (1, 0.5, 0.25, 0.125):
                up.score += earned * share
                scored.append(up)
                if not up.parent:
                    break
                up = up.parent
    return list(dict.fromkeys(scored))


def with_siblings(best: Node) -> Node:
    """An element of the container and what stands beside it, up to the main element if there is one.
    Surroundings and siblings of many links are left out."""
    top = best
    while top and top.tag != "main":
        top = top.parent
    top = top or best.parent
    whole = deque([best])
    while best is not top and best.parent and best.tag != "body":
        beside = best.parent.children
        at = next(i for i, x in enumerate(beside) if x is best)
        before, after = ([x for x in part if isinstance(x, str) or not x.dropped and x.linked <= 0.25 * x.length]
                         for part in (beside[:at], beside[at + 1:]))
        whole.extendleft(reversed(before))
        whole.extend(after)
        best = best.parent
    article = Node("div", None)
    article.children = list(whole)
    return article


def main_text(html: str | None) -> str:
    """Blocks of the article, one per line; empty if the page has none."""
    root = parse(html or "")
    keep_wrappers(root)
    found = score(root)
    if not found:
        return "\n".join(blocks(root))
    value = {id(x): x.score * (1 - x.linked / max(x.length, 1)) for x in found}
    best = max(found, key=lambda x: value[id(x)])
    # An article element holds all of its sections even where one of them scores best.
    up = best
    while up and up.tag not in ("article", "main"):
        up = up.parent
    return "\n".join(blocks(with_siblings(up or best)))


def extracted(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text of the whole page; a column of that name is replaced.

    Null and empty pages, and pages of nothing but surroundings, have an empty text.
    """
    @F.pandas_udf("string")
    def article(column: pd.Series) -> pd.Series:
        return column.map(main_text)

    return pages.withColumn("text", article(F.coalesce(html, F.lit(""))))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    return extracted(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))

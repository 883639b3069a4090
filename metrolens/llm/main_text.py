"""Main text of web pages by scoring the containers of their element tree."""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from metrolens.sources.tables import read_table

# Comments, declarations, whole raw-text elements, and single tags.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?"
    r"|<(script|style|noscript|template|textarea|iframe|svg|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][a-z0-9:-]*)((?:"[^"]*"|'[^']*'|[^'"<>])*+)>""", re.IGNORECASE | re.DOTALL)
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
          "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
          "tt", "u", "var", "wbr"}
# Elements that never hold article text.
DROPPED = {"nav", "footer", "aside", "form", "button", "select", "menu", "dialog", "head"}
# A class, id or role marks a part as not being the article if it is made up of
# these words and perhaps some of those that only say where or what kind of box it is.
BOILERPLATE = set("ad ads advert adverts advertisement sponsor sponsored promo banner sidebar menu nav navbar navigation breadcrumb breadcrumbs "
                  "pagination footer masthead cookie cookies consent notice popup modal newsletter subscribe share sharing social related comment "
                  "comments respond disqus complementary contentinfo".split())
PLACES = set("site page main primary secondary top bottom left right inner outer box bar block wrapper wrap container area section widget "
             "unit slot list item items link links button buttons icons posts articles stories form thread header content".split())
COMMENTS = {"comment", "comments", "respond", "disqus"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none""", re.IGNORECASE)
# An opening tag of the key ends an open element of these kinds.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}
# Containers made for the article start ahead; another article needs this share of the best score.
HEAD_START = {"article": 25.0, "main": 15.0}
SIBLING_SHARE = 0.2
# Deeper elements count as siblings, as in browsers.
MAX_DEPTH = 512


class Node:
    __slots__ = ("tag", "parent", "depth", "dropped", "score", "chars", "linked")

    def __init__(self, tag: str, parent: Node | None, dropped: bool):
        self.tag, self.parent, self.dropped = tag, parent, dropped
        self.depth: int = parent.depth + 1 if parent else 0
        self.score, self.chars, self.linked = HEAD_START.get(tag, 0.0), 0, 0

    def above(self) -> Iterator[Node]:
        node: Node | None = self
        while node:
            yield node
            node = node.parent


def _is_boilerplate(tag: str, attributes: str, node: Node) -> bool:
    if tag in DROPPED or tag == "header" and all(x.tag != "article" for x in node.above()):
        return True
    if not attributes or tag in HEADINGS or tag in ("body", "html"):
        return False
    if HIDDEN.search(attributes):
        return True
    marks = COMMENTS if tag in HEAD_START else BOILERPLATE
    names = [re.split("[-_]+", name) for m in NAMED.finditer(attributes) for name in m[1].strip("\"'").lower().split()]
    return any(marks & set(words) and all(w in marks or w in PLACES or w.isdigit() for w in words) for words in names)


def blocks(page: str) -> list[tuple[Node, str, int]]:
    """(container, text, characters in links) of the page's text blocks in order."""
    node, links, found = Node("#page", None, False), 0, []
    pieces: list[str] = []
    linked = 0

    def close() -> None:
        nonlocal linked
        if pieces:
            text = " ".join(html.unescape("".join(pieces)).split())
            if text and not node.dropped:
                found.append((node, text, min(linked, len(text))))
            pieces.clear()
        linked = 0

    at = 0
    for m in MARKUP.finditer(page):
        if m.start() > at:
            pieces.append(page[at:m.start()])
            linked += (m.start() - at) * (links > 0)
        at = m.end()
        if not m[3]:
            continue
        tag, closing = m[3].lower(), bool(m[2])
        if tag in INLINE:
            if tag == "br":
                pieces.append(" ")
            elif tag == "a":
                links = 0 if closing else 1
            continue
        close()
        links = 0
        if tag in VOID:
            continue
        if closing:
            open_tag = next((x for x in node.above() if x.tag == tag), None)
            if open_tag and open_tag.parent:
                node = open_tag.parent
            continue
        # A paragraph ends where the next block begins, closed or not.
        ended = ENDS.get(tag, set()) | {"p"}
        while node.tag in ended and node.parent:
            node = node.parent
        if node.depth == MAX_DEPTH and node.parent:
            node = node.parent
        node = Node(tag, node, node.dropped or _is_boilerplate(tag, m[4], node))
    if at < len(page):
        pieces.append(page[at:])
    close()
    return found


def main_text(page: str | None) -> str:
    """The article of an HTML page, one line per block.

    Each block gives its container a point, one for each comma and up to
    three for its length; the ancestors further up get ever smaller shares.
    A container's points shrink with the share of its text inside links.

    The best container is kept whole.  Around it, all blocks are kept that are not
    mostly links: those of the article or main element that it lies in, or else
    those of its siblings.  Of several articles, those that score well are kept.
    """
    found = blocks(page or "")
    if not found:
        return ""
    nodes: dict[int, Node] = {}
    for node, text, linked in found:
        own = node.parent if node.tag in {"p", "pre", "blockquote", "li", "td"} | HEADINGS else node
        points = 1 + text.count(",") + min(len(text) // 100, 3)
        for level, x in enumerate((own or node).above()):
            nodes[id(x)] = x
            x.score += points / (1 if level == 0 else 2 * level)
            x.chars += len(text)
            x.linked += linked
    value = {k: x.score * (1 - x.linked / max(x.chars, 1)) for k, x in nodes.items()}
    best = nodes[max(value, key=value.get)]
    around = next((x for tag in HEAD_START for x in best.above() if x.tag == tag), None)
    if not around:
        around = best
        # Go up to the first element with other text, past mere wrappers.
        while around.parent and around.chars == best.chars:
            around = around.parent
    kept = {id(around)} | {k for k, x in nodes.items() if x.tag == around.tag == "article" and x.parent is around.parent
                           and value[k] >= max(10.0, SIBLING_SHARE * value[id(best)])}

    def belongs(node: Node, text: str, linked: int) -> bool:
        above = {id(x) for x in node.above()}
        return id(best) in above or bool(kept & above) and (around.tag == "article" or 2 * linked <= len(text))

    return "\n".join(text for node, text, linked in found if belongs(node, text, linked))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) for every page.

    A null, empty or text-free page gives an empty text.  Repeated rows all stay.  Broken markup is
    read as a browser would: open elements end with their parents, and
    unknown tags count as containers.
    """

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    id_type = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(
        extract, f"page_id {id_type}, url string, text string, n_chars long")


def page_main_text(spark: SparkSession, base_dir: str) -> DataFrame:
    return extract_main_text(read_table(spark, base_dir, "pages"))

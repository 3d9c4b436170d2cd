"""Main text of web pages by composite text density.

Every block element of a page gets a density: characters per tag, lowered where much of its text or
many of its tags are links. The element whose children's densities have the largest sum holds the
article, or, if it lies in an ``article`` or ``main`` element, that element does. Text elsewhere
joins it where it is denser than every element on the way from the body to the article. Without an
``article`` or ``main`` element the article may lie in several blocks: those beside the chosen one
join it if few of their characters are links and their runs of text are about as long, and so do
the headings between them. Elements
that say by tag, class, id or role that they are menus, adverts, comments and the like never count.

Null, empty and text-free pages give an empty text. Repeated rows each get their own result.
"""

from __future__ import annotations

import math
import re
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.words import with_columns
from tidepool.sources.tables import load

#: Elements that never hold article text.
NOISE_TAGS = frozenset(
    "head script style noscript template nav footer aside form button select textarea iframe object svg canvas dialog menu audio video map datalist".split()
)
#: Words in a class, id or role that mark page furniture.
NOISE_NAMES = frozenset(
    """ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr
    notice alert popup modal overlay sidebar menu nav navbar navigation breadcrumb breadcrumbs comment comments disqus reply
    replies share sharing social related recommended newsletter subscribe subscription signup login footer complementary
    contentinfo search toolbar pagination pager widget skip""".split()
)
#: These mark the top of a page, but also the title of an article within it.
TOP_NAMES = frozenset("header masthead topbar".split())
BLOCK_TAGS = frozenset(
    """address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4
    h5 h6 header hgroup hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul caption""".split()
)
#: A start tag closes these open elements, if they are inside the given parents' nearest one.
CLOSED_BY = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "tr": ({"tr"}, {"table"}),
}
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
MODIFIER = re.compile(r"(has|no|with|without|is|hide|show)[-_]")
HEADINGS = frozenset("h2 h3 h4 h5 h6".split())
MOST_LINKED, LEAST_LENGTH = 1 / 3, 1 / 4
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


class _Node:
    __slots__ = ("tag", "parent", "noise", "chars", "link_chars", "tags", "link_tags", "runs", "density", "sum")

    def __init__(self, tag: str, parent: _Node | None, noise: bool):
        self.tag, self.parent, self.noise = tag, parent, noise
        self.chars = self.link_chars = self.link_tags = self.runs = 0
        self.tags = 1
        self.density = self.sum = 0.0


def _is_noise(tag: str, attrs: list[tuple[str, str | None]], in_article: bool) -> bool:
    if tag in NOISE_TAGS or tag == "header" and not in_article:
        return True
    for name, value in attrs:
        if name == "hidden" or name == "aria-hidden" and value == "true" or name == "style" and HIDDEN_STYLE.search(value or ""):
            return True
        if name in ("class", "id", "role") and tag not in ("html", "body", "main"):
            for token in (value or "").lower().split():
                names = set() if MODIFIER.match(token) else set(re.split(r"[^a-z]+", token))
                if names & NOISE_NAMES or not in_article and names & TOP_NAMES:
                    return True
    return False


class _Page(HTMLParser):
    """Block elements of a page and the runs of text between their borders."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.nodes = [_Node("html", None, False)]
        self.open = [self.nodes[0]]
        self.runs: list[tuple[_Node, list[str]]] = []
        self.fresh = True
        self.in_link = False

    def _close(self, depth: int) -> None:
        del self.open[depth:]
        self.fresh, self.in_link = True, False

    def _close_nearest(self, tags: set[str], within: set[str]) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in tags:
                return self._close(depth)
            if self.open[depth].tag in within:
                return None

    def handle_starttag(self, tag, attrs):
        top = self.open[-1]
        if tag in BLOCK_TAGS or tag in NOISE_TAGS:
            if tag in BLOCK_TAGS:
                self._close_nearest({"p"}, {"td", "th", "table", "button", "object"})
                self._close_nearest(*CLOSED_BY.get(tag, (set(), set())))
                self.fresh = True
            top = self.open[-1]
            if tag in VOID_TAGS:
                return
            article = any(n.tag in ("article", "main") for n in self.open)
            node = _Node(tag, top, top.noise or _is_noise(tag, attrs, article))
            if tag in ("article", "main") and top.noise and all(n.tag == "form" or not n.noise or n.parent.noise for n in self.open[1:]):
                for n in self.open:  # some sites wrap the whole page in one form
                    n.noise = False
                node.noise = _is_noise(tag, attrs, article)
            self.nodes.append(node)
            self.open.append(node)
        else:
            top.tags += 1
            if tag == "a":
                self.in_link = True
                top.link_tags += 1
            elif tag == "br" and self.runs and not self.fresh:
                self.runs[-1][1].append(" ")
            elif tag not in VOID_TAGS and _is_noise(tag, attrs, True):
                self.nodes.append(_Node(tag, top, True))
                self.open.append(self.nodes[-1])

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag == "a":
            self.in_link = False
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag == tag:
                fresh = self.fresh
                self._close(depth)
                self.fresh = fresh or tag in BLOCK_TAGS
                return
            if tag not in BLOCK_TAGS and self.open[depth].tag in BLOCK_TAGS:
                return

    def handle_data(self, data):
        node = self.open[-1]
        if node.noise:
            return
        n = len(data) if data.isspace() is False else 0
        node.chars += n
        node.link_chars += n * self.in_link
        if self.fresh or not self.runs or self.runs[-1][0] is not node:
            if not n:
                return
            self.runs.append((node, []))
            node.runs += 1
            self.fresh = False
        self.runs[-1][1].append(data)


def _score(nodes: list[_Node]) -> None:
    """Composite text density of every element and the sum over its children."""
    own = [(n.chars, n.tags) for n in nodes]
    for n in reversed(nodes[1:]):
        if not n.noise:
            for name in ("chars", "link_chars", "tags", "link_tags", "runs"):
                setattr(n.parent, name, getattr(n.parent, name) + getattr(n, name))
    page = nodes[0]
    linked = page.link_chars / max(page.chars, 1)
    for n, (chars, tags) in zip(nodes, own):
        if n.noise or not n.chars:
            continue
        c, lc = n.chars, n.link_chars
        base = math.log(c / max(c - lc, 1) * lc + linked * c + math.e)
        n.density = c / n.tags * math.log(c / max(lc, 1) * n.tags / max(n.link_tags, 1) + 1e-9) / base if c > lc else 0.0
        n.density = max(n.density, 0.0)
        n.sum += n.density * chars / c  # text of its own counts like a child
        if n.parent:
            n.parent.sum += n.density


def _is_like(block: _Node, article: _Node) -> bool:
    """Whether a block reads like a part of the article: few links, and text in runs of a like length."""
    return block.link_chars <= MOST_LINKED * block.chars and block.chars * article.runs >= LEAST_LENGTH * article.chars * max(block.runs, 1)


def main_text(html: str | None) -> str:
    """The article of a page: blocks in page order, parted by an empty line."""
    if not html:
        return ""
    page = _Page()
    page.feed(html)
    page.close()
    nodes = page.nodes
    _score(nodes)
    body = [n for n in nodes if not n.noise and n.chars]
    if not body:
        return ""
    best = max(body, key=lambda n: n.sum)
    path = [best]
    while path[-1].parent:
        path.append(path[-1].parent)
    best = next((n for n in path if n.tag == "article"), next((n for n in path if n.tag == "main"), best))
    above = path[path.index(best) + 1 :]
    threshold = max((n.density for n in above), default=0.0)
    chosen, sides = {best}, set(above)
    kept = []
    if best.tag not in ("article", "main"):
        parts = [n for n in body if n.parent in sides and n not in sides and n.tag not in HEADINGS and _is_like(n, best)]
        split = {n.parent for n in parts if n is not best}
        chosen.update(parts, (n for n in body if n.parent in split and n.tag in HEADINGS and n.link_chars <= MOST_LINKED * n.chars))
    for n in nodes:  # parents come before their children
        inside = n.parent in chosen or n.tag == "h1" or n.parent in sides and n.tag in ("div", "section", "article", "main") and n.density >= threshold > 0 and n not in sides
        if inside and not n.noise:
            chosen.add(n)
    for n, parts in page.runs:
        if n in chosen:
            text = " ".join("".join(parts).split())
            if text:
                kept.append(text)
    return "\n\n".join(kept)


def extract_text(pages: DataFrame, column: str = "html") -> DataFrame:
    """pages with text, the main text of the page in column, in place of that column."""
    compute = lambda batch: [pa.array([main_text(x) for x in batch.column(column).to_pylist()], pa.string())]
    return with_columns(pages, "text string", compute).drop(column)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page and its length in code points."""
    texts = extract_text(load(spark, sf_dir, "pages").select("page_id", "url", "html"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))

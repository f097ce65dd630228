"""Main text of web pages by wrapper induction.

Pages of a host share a template. Each page's tree is aligned with a reference page
of its host: children that are equal with all their text first, in order, and between
them by simple tree matching, the order-preserving mapping of equal tags with the most
nodes. Aligned nodes with equal text are template, those that differ are
slots. Votes are summed over all pages of a host, by the path of each node's
container, and the slot with the most varying text is the host's content.
Extraction then reads that container whole: a paragraph that happens to equal
another page's stays.

Menus, headers, footers, sidebars, notices, adverts, forms, comments, scripts and
styles are never content, wherever they stand. Some are known only by a name, which
can mislead: an element that holds an article or the page's heading, and most of the
page's text, is content whatever it is called. A page in which its host's container
is missing gives the text of its ``article`` or ``main``, else all its remaining text.
Null and empty pages give an empty text.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugekit.llm.frames import join_small
from gaugekit.llm.tokens import bound_batches

# Elements whose text is never part of an article.
ASIDE_TAGS = {"script", "style", "noscript", "template", "head", "nav", "header", "footer", "aside", "button", "select",
              "textarea", "iframe", "svg"}
# Words in an element's class, id or role that say the same.
ASIDE_NAMES = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment",
               "comments", "cookie", "cookies", "footer", "header", "menu", "nav", "navbar", "navigation", "newsletter",
               "notice", "promo", "related", "share", "sidebar", "social", "sponsored", "subscribe"}
COMMENT_NAMES = {"comment", "comments"}
# Parts of a class name that say what a page has or lacks, not what the element is.
LAYOUT_WORDS = {"no", "has", "with", "without", "wrap", "wrapper", "enabled", "disabled"}
# What an article is found by, inside an element whose name is misleading.
ARTICLE_TAGS = {"article", "main", "h1"}
VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE_TAGS = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
               "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u",
               "var", "wbr", "br"}
# An element that a new one of the same row ends, and what limits the search for it.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
             "th": {"td", "th"}, "option": {"option"}}
SCOPES = {"ul", "ol", "dl", "table", "article", "section", "main", "div", "body", "blockquote", "nav", "aside"}

# Deeper elements stand beside their parents instead of in them, as in browsers.
MAX_DEPTH = 400

# Pages of the hosts' references are sent to every task up to so many bytes.
SMALL_BYTES = 64 << 20

SPACE = re.compile(r"\s+")


def aside_names(names: str) -> set[str]:
    """What an element's class, id and role call it, as far as that is never content."""
    found = set()
    for name in names.split():
        words = set(re.split(r"[^a-z]+", name))
        if words.isdisjoint(LAYOUT_WORDS):
            found |= words & ASIDE_NAMES
    return found


class Node:
    __slots__ = ("children", "label", "tag", "aside", "doubtful", "blocks", "size", "shape", "content")

    def __init__(self, tag: str, label: str, aside: bool, doubtful: bool = False):
        """``doubtful``: an aside only by its name, which its content may overrule."""
        self.tag, self.label, self.aside, self.doubtful = tag, label, aside, doubtful
        self.children: list[Node] = []
        self.blocks: list[str] = []


class TreeBuilder(HTMLParser):
    """A tree of block elements; each text goes to the innermost one, in blocks."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Node("html", "html", False)
        self.open = [self.root]
        self.pieces: list[str] = []
        self.order: list[tuple[Node, str]] = []

    def flush(self) -> None:
        text = SPACE.sub(" ", "".join(self.pieces)).strip()
        self.pieces.clear()
        if text:
            self.open[-1].blocks.append(text)
            self.order.append((self.open[-1], text))

    def close_up_to(self, tags: set[str], scopes: set[str]) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in tags:
                del self.open[i:]
                return
            if self.open[i].tag in scopes:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.pieces.append(" ")
        if tag in INLINE_TAGS:
            return
        self.flush()
        if tag in VOID_TAGS or tag in ("html", "body"):
            return
        self.close_up_to({"p"}, SCOPES)
        if tag in CLOSED_BY:
            self.close_up_to(CLOSED_BY[tag], SCOPES)
        names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v).lower()
        called = aside_names(names)
        aside = tag in ASIDE_TAGS or not called.isdisjoint(COMMENT_NAMES)
        node = Node(tag, f"{tag}.{names}" if names else tag, aside, bool(called) or tag == "form")
        if len(self.open) > MAX_DEPTH:
            self.open.pop()
        self.open[-1].children.append(node)
        self.open.append(node)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE_TAGS:
            return
        self.flush()
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                return

    def handle_data(self, data: str) -> None:
        self.pieces.append(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """A section such as ``<![if ...]>`` is a comment to browsers, whatever it says."""
        return self.parse_bogus_comment(i, 0)

    def settle_asides(self) -> None:
        """Decide on doubtful asides by what they hold, and pass each decision on to all elements inside."""
        nodes = [self.root]
        for node in nodes:
            if node.aside:
                for child in node.children:
                    child.aside = True
            nodes += node.children
        length, article = {}, {}
        for node in reversed(nodes):
            length[id(node)] = 0 if node.aside else sum(map(len, node.blocks)) + sum(length[id(c)] for c in node.children)
            article[id(node)] = not node.aside and (node.tag in ARTICLE_TAGS or any(article[id(c)] for c in node.children))
        for node in nodes:
            if node.doubtful and not (article[id(node)] and 2 * length[id(node)] > length[id(self.root)]):
                node.aside = True
            if node.aside:
                for child in node.children:
                    child.aside = True


def parse(html: str | None) -> TreeBuilder:
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    builder.flush()
    builder.settle_asides()
    return builder


def fingerprint(root: Node) -> None:
    """Give every node its number of nodes, a hash of its labels, and one of its labels and texts."""
    nodes = [root]
    for node in nodes:
        nodes += node.children
    for node in reversed(nodes):
        node.size = 1 + sum(c.size for c in node.children)
        node.shape = hash((node.label, *(c.shape for c in node.children)))
        node.content = hash((node.label, *node.blocks, None, *(c.content for c in node.children)))


def equal_ends(left: list[Node], right: list[Node], kind: str) -> tuple[int, int]:
    """How many children at the start, and then at the end, are equal in ``kind``."""
    most, head, tail = min(len(left), len(right)), 0, 0
    while head < most and getattr(left[head], kind) == getattr(right[head], kind):
        head += 1
    while tail < most - head and getattr(left[-1 - tail], kind) == getattr(right[-1 - tail], kind):
        tail += 1
    return head, tail


def equal_children(left: list[Node], right: list[Node]) -> list[tuple[int, int]]:
    """Places of children with equal content, rising on both sides."""
    seen: dict[int, int] = defaultdict(int)
    places = {}
    for j, y in enumerate(right):
        places[y.content, seen[y.content]] = j
        seen[y.content] += 1
    seen.clear()
    # The longest rising run of places: for each length, the run with the smallest last place.
    ends: list[int] = []
    runs: list[tuple] = []
    for i, x in enumerate(left):
        j = places.get((x.content, seen[x.content]))
        seen[x.content] += 1
        if j is not None:
            at = bisect_left(ends, j)
            ends[at:at + 1], runs[at:at + 1] = [j], [(i, j, runs[at - 1] if at else None)]
    found, run = [], runs[-1] if runs else None
    while run:
        found.append(run[:2])
        run = run[2]
    return found[::-1]


def tree_matching(left: list[Node], right: list[Node], known: dict[tuple[int, int], int]) -> tuple[int, list[tuple[Node, Node]]]:
    """Simple tree matching of two rows of children: the size of the best mapping, and the children it pairs.

    Equal shapes at the ends always belong to a best mapping. ``known`` keeps sizes by pairs of shapes.
    """
    head, tail = equal_ends(left, right, "shape")
    pairs = list(zip(left[:head], right[:head])) + list(zip(left[len(left) - tail:], right[len(right) - tail:]))
    left, right = left[head:len(left) - tail], right[head:len(right) - tail]
    total = sum(x.size for x, _ in pairs)
    if not left or not right:
        return total, pairs
    best = [[0] * (len(right) + 1)]
    for x in left:
        above, row = best[-1], [0]
        for j, y in enumerate(right):
            most = max(above[j + 1], row[j])
            if x.label == y.label:
                if (x.shape, y.shape) not in known:
                    known[x.shape, y.shape] = x.size if x.shape == y.shape else 1 + tree_matching(x.children, y.children, known)[0]
                most = max(most, above[j] + known[x.shape, y.shape])
            row.append(most)
        best.append(row)
    i, j = len(left), len(right)
    while i and j:
        if best[i][j] == best[i - 1][j]:
            i -= 1
        elif best[i][j] == best[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs.append((left[i], right[j]))
    return total + best[-1][-1], pairs


def match(a: Node, b: Node) -> list[tuple[Node, Node]]:
    """The aligned nodes of two trees with fingerprints."""
    pairs, known = [(a, b)] if a.label == b.label else [], {}
    for x, y in pairs:
        head, _ = equal_ends(x.children, y.children, "content")
        pairs += zip(x.children[:head], y.children[:head])
        left, right = x.children[head:], y.children[head:]
        i = j = 0
        for p, q in [*equal_children(left, right), (len(left), len(right))]:
            pairs += tree_matching(left[i:p], right[j:q], known)[1]
            pairs += zip(left[p:p + 1], right[q:q + 1])
            i, j = p + 1, q + 1
    return pairs


def _containers(root: Node) -> dict[int, str]:
    """The path of each node's container: its highest ancestor below the page that is not a mere wrapper."""
    found: dict[int, str] = {}

    def mark(node: Node, path: str) -> None:
        found[id(node)] = path
        for child in node.children:
            mark(child, path)

    def walk(node: Node, path: str) -> None:
        for child in node.children:
            inner = f"{path}/{child.label}"
            wrapper = child.tag in ("div", "section", "main") and not child.blocks and child.children
            if wrapper and not any(c.tag in ("p", "h1", "h2", "h3") for c in child.children):
                found[id(child)] = inner
                walk(child, inner)
            else:
                mark(child, inner)

    walk(root, "")
    return found


def host() -> Column:
    return F.coalesce(F.lower(F.regexp_extract("url", "^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))


def wrappers(pages: DataFrame) -> DataFrame:
    """``_site`` and ``content``: the path of the container that varies most over each host's pages."""
    bound_batches(pages.sparkSession)
    known = pages.where(F.length("html") > 0).select("page_id", host().alias("_site"), "html")
    typical = known.groupBy("_site").agg(F.min_by("html", F.xxhash64("page_id", "html")).alias("reference")).checkpoint()
    small = (typical.agg(F.sum(F.octet_length("reference"))).first()[0] or 0) <= SMALL_BYTES
    pairs = known.join(F.broadcast(typical) if small else typical, "_site").select("_site", "html", "reference")

    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trees: dict[str, TreeBuilder] = {}
        for batch in batches:
            varying: dict[tuple[str, str], int] = defaultdict(int)
            for site, html, reference in zip(batch["_site"], batch["html"], batch["reference"], strict=True):
                if site not in trees:
                    trees.clear() if len(trees) >= 100 else None
                    trees[site] = parse(reference)
                    fingerprint(trees[site].root)
                page = parse(html)
                fingerprint(page.root)
                places = _containers(page.root)
                constant = {id(a) for a, b in match(page.root, trees[site].root) if a.blocks == b.blocks}
                for node, text in page.order:
                    if id(node) not in constant and not node.aside:
                        varying[site, places.get(id(node), "")] += len(text)
            yield pd.DataFrame([(s, p, n) for (s, p), n in varying.items()], columns=["_site", "path", "size"])

    votes = pairs.mapInPandas(vote, "_site string, path string, size long")
    totals = votes.groupBy("_site", "path").agg(F.sum("size").alias("size"))
    return totals.groupBy("_site").agg(F.max_by("path", F.struct("size", "path")).alias("content"))


def main_text(html: str | None, content: str | None) -> str:
    page = parse(html)
    texts = [(node, text) for node, text in page.order if not node.aside]
    places = _containers(page.root)
    inside = [text for node, text in texts if places.get(id(node), "") == content]
    if not inside:
        main = [text for node, text in texts if re.search(r"/(article|main)\b", places.get(id(node), ""))]
        inside = main or [text for _, text in texts]
    return "\n".join(inside)


def extract(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of every page."""
    learnt = wrappers(pages).select(F.col("_site").alias("_host"), "content").checkpoint()
    joined = join_small(pages.select("page_id", "url", "html", host().alias("_site")), learnt, F.col("_site") == F.col("_host"), "left")

    @F.pandas_udf("string")
    def read(html: pd.Series, content: pd.Series) -> pd.Series:
        return pd.Series([main_text(h, c) for h, c in zip(html, content, strict=True)], dtype=object)

    return joined.select("page_id", "url", read("html", "content").alias("text"))

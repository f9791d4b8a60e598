"""Main text of web pages by wrapper induction.

Pages of one host are made from templates.  Every page is parsed into a tree of
its block elements, without those that are never part of an article.  The trees
of a host are aligned with the host's most common tree (simple tree matching).
Places without a counterpart there are told apart by their path of elements, so
every place of every page is compared.  Places that hold the same text on most
pages belong to the template; what varies from page to page is content.

Trees are compared by their shape, and pages share few shapes, so each pair of
shapes is aligned once for any number of pages.  Counting which texts repeat is
a plain aggregate, whatever the size of a host.
"""

from __future__ import annotations

import hashlib
import html
import json
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.llm.tables import read_corpus_table, stored

#: A text belongs to the template if at least this many different pages and this
#: share of all pages that have its place hold it there.
TEMPLATE_PAGES = 3
TEMPLATE_SHARE = 0.5
#: Elements nested deeper have the place of their ancestor at this depth.
MAX_DEPTH = 60
#: Without an article element, a block made of links to this share is a menu, unless it
#: is a paragraph or a heading.
LINK_SHARE = 0.6

#: Comments, tags and declarations.  A quoted value is read in one way only and no tag
#: goes beyond the next "<", so any text is read once, however broken its tags are.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/<>]*+)((?>\"[^\"<]*\"|'[^'<]*'|[^<>])*+)>|<[!?][^<>]*+>", re.S
)
_RAW = frozenset({"script", "style", "title", "textarea", "noscript", "iframe", "template", "svg"})
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rt rp s samp small"
    " span strike strong sub sup time tt u var wbr".split()
)
_NEVER = frozenset("nav header footer aside form button select dialog menu head object canvas audio video".split())
_MAIN = frozenset({"article", "main"})
_ENDS_P = frozenset(
    "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu"
    " nav ol p pre section table ul".split()
)
_PEERS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
_ATTRIBUTE = re.compile(r"\b(class|id|role|style|hidden|aria-hidden)\b(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?", re.I)
#: Words in class, id and role that mark what is not the article.
_FURNITURE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus"
    r"|footer|header|login|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|pagination|popup|promo\w*"
    r"|recommended|related|replies|reply|respond|search|share|sharing|sidebar|signup|social|sponsor\w*|subscribe"
    r"|toolbar|widgets?)(?:$|[\s_-])",
    re.I,
)


#: Class names that are furniture inside an article too: such words alone, or with a word
#: for a part of a page.  "related-posts" is one, "related-work" isn't.
_WHOLE_FURNITURE = re.compile(
    r"(?:[\w]+[_-])?(?:ads?|advert\w*|breadcrumbs?|comments?|consent|cookies?|disqus|menu|nav|navigation|newsletter|notices?"
    r"|pagination|popup|promo\w*|recommended|related|replies|reply|respond|share|sharing|sidebar|signup|social|sponsor\w*"
    r"|subscribe|toolbar|widgets?)(?:[_-](?:area|articles?|bar|block|box|buttons?|container|form|items?|links?|list|posts?"
    r"|section|stories|thread|wrapper))*"
)
#: Blocks of prose: a link may fill them.
_PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote".split())


def _is_furniture(tag: str, attributes: str, in_article: bool = False) -> bool:
    if tag in _NEVER and not (tag == "header" and in_article):
        return True
    if tag in _MAIN and "comment" not in attributes or tag == "body" or not attributes:
        return False
    for name, value in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'").lower()
        if name == "hidden" or name == "aria-hidden" and value == "true":
            return True
        if name == "style" and "display:none" in value.replace(" ", ""):
            return True
        if name in ("class", "id", "role") and _FURNITURE.search(value):
            # Inside an article, a name that also says what else the block is, spares it.
            if not in_article or all(map(_WHOLE_FURNITURE.fullmatch, value.split())):
                return True
    return False


class _Node:
    __slots__ = ("tag", "children", "skipped", "main", "placed")

    def __init__(self, tag: str, skipped: bool, main: bool, placed: _Node | None = None):
        self.tag, self.skipped, self.main = tag, skipped, main
        self.children: list[_Node] = []
        self.placed = placed or self  # the node of the tree whose place it has


def parse_page(source: str) -> tuple[str, list[tuple[int, str]]]:
    """The page's tree of block elements and its ``(place, text)`` blocks in
    order.  Neighbours of the same shape count as one place."""
    root = _Node("page", False, False)
    stack, blocks, buffer, links = [root], [], [], [0, 0]
    open_links, position, any_main = 0, 0, False
    opened: Counter[str] = Counter()

    def flush() -> None:
        nonlocal links
        if buffer:
            text = "".join(buffer)
            text = " ".join((html.unescape(text) if "&" in text else text).split())
            buffer.clear()
            if text:
                blocks.append((stack[-1], text, stack[-1].tag not in _PROSE and links[0] >= LINK_SHARE * links[1]))
        links = [0, 0]

    def close(at: int) -> None:
        flush()
        opened.subtract(n.tag for n in stack[at:])
        del stack[at:]

    while True:
        token = _TOKEN.search(source, position)
        end = token.start() if token else len(source)
        if end > position and not stack[-1].skipped:
            buffer.append(source[position:end])
            links[1] += end - position
            links[0] += (end - position) * (open_links > 0)
        if token is None:
            break
        position = token.end()
        if token[2] is None:
            continue
        tag, closing = token[2].lower(), token[1] == "/"
        if not closing and tag in _RAW:
            found = re.compile(rf"</{re.escape(tag)}\b[^<>]*+>?", re.I).search(source, position)
            position = found.end() if found else len(source)
            continue
        if tag in _INLINE:
            if tag == "a":
                open_links = 0 if closing else 1
            elif tag == "br":
                buffer.append(" ")
            continue
        if closing:
            for at in range(len(stack) - 1, 0, -1) if opened[tag] else ():
                if stack[at].tag == tag:
                    close(at)
                    break
            open_links = 0
            continue
        if tag in _ENDS_P and stack[-1].tag == "p":
            close(len(stack) - 1)
        if tag in _PEERS:
            for at in range(len(stack) - 1, max(0, len(stack) - 4), -1):
                if stack[at].tag in _PEERS[tag]:
                    close(at)
                    break
                if stack[at].tag in ("ul", "ol", "dl", "table"):
                    break
        flush()
        if tag in _VOID or tag in ("html",):
            continue
        top = stack[-1]
        deep = len(stack) > MAX_DEPTH
        node = _Node(
            tag, top.skipped or _is_furniture(tag, token[3], top.main), top.main or tag in _MAIN, top.placed if deep else None
        )
        any_main = any_main or node.main and not node.skipped
        if not node.skipped and not deep:
            top.children.append(node)
        stack.append(node)
        opened[tag] += 1
    flush()

    places: dict[int, int] = {}

    def number(node: _Node, tree: list, first: int) -> int:
        places[id(node)] = first
        at, following, one = 0, first + 1, first + 1
        for child in node.children:
            child_shape = shape_of[id(child)]
            if at == 0 or child_shape != tree[at]:
                at, one = at + 1, following
            following = max(following, number(child, tree[at], one))
        return following

    shape_of: dict[int, list] = {}

    def remember(node: _Node) -> list:
        shapes: list = [node.tag]
        for child in node.children:
            one = remember(child)
            if len(shapes) == 1 or one != shapes[-1]:
                shapes.append(one)
        shape_of[id(node)] = shapes
        return shapes

    tree = remember(root)
    number(root, tree, 0)
    kept = [(places[id(n.placed)], t) for n, t, menu in blocks if (n.main if any_main else not menu)]
    return json.dumps(tree, separators=(",", ":")), kept


def match_trees(page: list, reference: list) -> list[int]:
    """For each place of ``page`` the aligned place of ``reference``, or -1.

    Simple tree matching: equal roots match, and their children are matched in
    order so that as many nodes as possible pair up.
    """
    sizes: dict[int, int] = {}

    def size(tree: list) -> int:
        sizes[id(tree)] = 1 + sum(size(c) for c in tree[1:])
        return sizes[id(tree)]

    size(page), size(reference)
    found = [-1] * sizes[id(page)]
    tables: dict[tuple[int, int], list[list[int]]] = {}

    def score(a: list, b: list) -> int:
        if a[0] != b[0]:
            return 0
        table = [[0] * len(b) for _ in a]
        for i in range(1, len(a)):
            for j in range(1, len(b)):
                table[i][j] = max(table[i - 1][j], table[i][j - 1], table[i - 1][j - 1] + score(a[i], b[j]))
        tables[id(a), id(b)] = table
        return table[-1][-1] + 1

    def trace(a: list, b: list, at: int, to: int) -> None:
        found[at] = to
        table, i, j = tables[id(a), id(b)], len(a) - 1, len(b) - 1
        while i and j:
            if table[i][j] == table[i - 1][j]:
                i -= 1
            elif table[i][j] == table[i][j - 1]:
                j -= 1
            else:
                trace(a[i], b[j], at + 1 + sum(sizes[id(c)] for c in a[1:i]), to + 1 + sum(sizes[id(c)] for c in b[1:j]))
                i, j = i - 1, j - 1

    if score(page, reference):
        trace(page, reference, 0, 0)
    return found


def place_slots(page: list, reference: list) -> list[int]:
    """For each place of ``page`` its slot: the aligned place of ``reference``, or
    a negative number made from the slot above it and its element."""
    slots = match_trees(page, reference)

    def fill(tree: list, at: int, above: int) -> int:
        if slots[at] < 0:
            path = hashlib.blake2b(f"{above} {tree[0]}".encode(), digest_size=8).digest()
            slots[at] = -1 - (int.from_bytes(path) >> 1)
        following = at + 1
        for child in tree[1:]:
            following = fill(child, following, slots[at])
        return following

    fill(page, 0, 0)
    return slots


def _parse(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        parsed = [parse_page(h or "") for h in frame["html"]]
        yield pd.DataFrame({
            "page_id": frame["page_id"], "url": frame["url"], "tree": [t for t, _ in parsed],
            "blocks": [[{"place": p, "text": t} for p, t in blocks] for _, blocks in parsed],
        })


def _align(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        slots = [place_slots(json.loads(t), json.loads(r)) for t, r in zip(frame["tree"], frame["reference"])]
        yield pd.DataFrame({"host": frame["host"], "tree": frame["tree"], "slots": slots})


def main_texts(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for every row of ``page_id, url, html``.

    Blocks are in page order and joined by an empty line; white space inside a
    block is one space.  If a page has an ``article`` or ``main`` element, only
    what is inside counts.

    * A null or empty html has an empty text.
    * Pages with a null url, or one without a host, form a host of their own.
    * Copies of one article count once when texts are compared, so an article
      that a host shows on many addresses isn't taken for its template.
    * Repeated rows are each returned.
    """
    rows = pages.select("page_id", "url", "html")
    types = {f.name: f.dataType.simpleString() for f in rows.schema}
    parsed = stored(
        rows.mapInPandas(
            _parse, f"page_id {types['page_id']}, url string, tree string, blocks array<struct<place int, text string>>"
        ).withColumn("host", F.coalesce(F.lower(F.regexp_extract("url", r"^[^:/?#]+://([^/?#]*)", 1)), F.lit(""))),
        "page-blocks",
    )
    shapes = stored(parsed.groupBy("host", "tree").agg(F.count("*").alias("n")), "page-trees")
    common = shapes.groupBy("host").agg(F.max(F.struct("n", "tree"))["tree"].alias("reference"))
    aligned = stored(
        shapes.join(common, "host").mapInPandas(_align, "host string, tree string, slots array<bigint>"), "page-slots"
    )
    slotted = parsed.join(aligned, ["host", "tree"])
    at = lambda b: F.struct(F.get("slots", b["place"]).alias("slot"), F.xxhash64(b["text"]).alias("text"))
    placed = slotted.select(
        "host", F.xxhash64(F.col("blocks.text")).alias("article"), F.explode(F.transform("blocks", at)).alias("at")
    )
    by_text = placed.groupBy("host", "at.slot", "at.text").agg(F.approx_count_distinct("article").alias("n"))
    all_pages = placed.groupBy("host", "at.slot").agg(F.approx_count_distinct("article").alias("pages"))
    template = (
        by_text.where(F.col("n") >= TEMPLATE_PAGES).join(all_pages, ["host", "slot"])
        .where(F.col("n") >= TEMPLATE_SHARE * F.col("pages"))
        .groupBy("host").agg(F.collect_set(F.struct("slot", "text")).alias("fixed"))
    )
    varying = F.filter("blocks", lambda b: ~F.coalesce(F.array_contains("fixed", at(b)), F.lit(False)))
    return slotted.join(stored(template, "page-templates"), "host", "left").select(
        "page_id", "url", F.array_join(F.transform(varying, lambda b: b["text"]), "\n\n").alias("text")
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page: ``page_id, url, text, n_chars``."""
    texts = main_texts(read_corpus_table(spark, tables_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))

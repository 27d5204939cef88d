"""Main text of web pages by site style trees.

The elements of all pages of a host are merged into one tree: elements with the
same chain of tags and class names are one node.  A node that looks the same on
every page, in its inner elements (presentation) and in its text (content), says
little about a page.  Both are measured as entropy over the host's pages; nodes
of low importance are branches that the site repeats, and they are removed from
each page.  Copies of a page count once, since they say nothing about the site,
and what lies inside ``article`` or ``main`` is never judged by repetition.

Where the markup itself says what a branch is (``nav``, ``aside``, a class
``cookie-notice``), no statistics are needed and it is removed at once.  This
also covers hosts with too few pages to measure anything.  Names alone never
remove a branch that holds the main text or most of a page.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from html import unescape

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.batches import map_batches
from spendlens.llm.tables import read_table, unused_name
from spendlens.session import ensure_checkpoint_dir

LEAST_IMPORTANCE = 0.3
LEAST_PAGES = 20
CONTENT_SHARE = 0.9
# Up to this many low nodes go to every executor; more are joined by host.
BROADCAST_NODES = 200_000
SALTS = 32

ATTRIBUTES = r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+"""
TOKEN = re.compile(
    rf"""<!--(?:-?>|.*?(?:--!?>|\Z))
    |<(?P<raw>script|style|title|textarea|iframe|noframes)\b[^>]*+(?:>|\Z).*?(?:</(?P=raw)\b[^>]*+(?:>|\Z)|\Z)
    |<(?P<tag>/?[a-z][^\s/>]*+)(?P<rest>{ATTRIBUTES}(?:>|\Z)|[^>]*+(?:>|\Z))
    |<[!?/][^>]*+(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
NAMED = re.compile(r"""\b(class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)|\b(hidden)\b(?!\s*=\s*["']?until)""", re.IGNORECASE)
NAMING = re.compile("class|id|role|itemprop|hidden", re.IGNORECASE)
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
# An opening tag that ends an open element of the same group.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
BOUNDS = {"table", "ul", "ol", "dl", "select", "article", "section", "div"}
# Elements that hold the main text; nothing inside them is measured.
MAIN = {"article", "main"}
# Elements that never hold the main text.
ASIDE = set("head nav footer aside button select dialog menu noscript template svg canvas audio video object".split())
# Parts of class names, ids and roles that mark such branches.
ASIDE_NAMES = set(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion cookie cookies consent gdpr notice popup modal newsletter "
    "subscribe subscription sidebar complementary menu nav navbar navigation breadcrumb breadcrumbs pagination pager footer contentinfo "
    "share sharing social related recommended widget login signup search toolbar".split()
)
# The same for what readers write below a text.
TALK_NAMES = set("comment comments disqus respond replies".split())
# A branch with more than this share of a page's text outside links is no side matter, whatever its name.
MOST_TEXT = 2 / 3


def remembered(function: Callable, most: int = 10_000) -> Callable:
    """``function`` with a memory for its results; unlike an ``lru_cache`` it travels to workers without this package."""
    known: dict[tuple, object] = {}

    def call(*args):
        if args not in known:
            if len(known) >= most:
                known.clear()
            known[args] = function(*args)
        return known[args]

    return call


@remembered
def element_names(rest: str) -> tuple[str, bool, str]:
    """The class names of a tag without digits, whether it is hidden, and what its names say it holds: "side" matter, "talk" or ""."""
    classes, aside, kind_named = "", False, ""
    for kind, value, hidden in NAMED.findall(re.sub(r"""(?i)\b(?!class|id|role|itemprop)[\w:-]+\s*=\s*("[^"]*"|'[^']*')""", " ", rest)):
        if hidden:
            aside = True
            continue
        names = {p.lower() for p in NAME_PARTS.findall(value)}
        if not names.isdisjoint(TALK_NAMES):
            kind_named = "talk"
        elif not names.isdisjoint(ASIDE_NAMES):
            kind_named = kind_named or "side"
        if kind.lower() == "class":
            classes = " ".join(sorted(names))
    return classes, aside, kind_named


@remembered
def node_hash(label: str, outer: int) -> int:
    return signed_hash(label, outer)


def signed_hash(text: str, seed: int = 0) -> int:
    value = xxhash.xxh64_intdigest(text.encode("utf-8", "surrogatepass"), seed & 0xFFFFFFFFFFFFFFFF)
    return value - (1 << 64) if value >> 63 else value


class Element:
    """An open element: its node in the tree, whether it lies beside or inside the main text, and the run of its inner elements."""

    __slots__ = ("tag", "node", "aside", "main", "inner", "last", "block", "branch")

    def __init__(self, tag: str, node: int, aside: bool, main: bool, branch: Branch, block: Element | None = None):
        self.tag, self.node, self.aside, self.main, self.inner, self.last = tag, node, aside, main, 0, ""
        self.branch = branch
        self.block = block or self


class Branch:
    """Part of a page below an element that is named as side matter or talk, or that marks the main text."""

    __slots__ = ("outer", "kind", "text", "plain", "headline", "gone", "kept")

    def __init__(self, outer: Branch | None, kind: str):
        self.outer, self.kind = outer, kind
        self.text = self.plain = 0
        self.headline = self.gone = self.kept = False


def judge_branches(branches: list[Branch]) -> None:
    """Decide which branches (outer ones first) are ``gone``, from the text each holds itself.

    Talk goes unless it holds the page's headline or all of its text.  Of the
    rest, side matter goes unless it holds the longest main text or most of the
    text outside links: frames of whole pages are often named after a sidebar
    or a menu.
    """
    own = [(b.text, b.plain) for b in branches]
    for b in reversed(branches[1:]):
        b.outer.text += b.text
        b.outer.plain += b.plain
        b.outer.headline |= b.headline
    everything = branches[0].text
    for b in branches[1:]:
        b.gone = b.outer.gone or (b.kind == "talk" and not b.headline and b.text < everything)
    for b, (_, plain) in zip(branches, own):
        b.plain = 0 if b.gone else plain
    for b in reversed(branches[1:]):
        b.outer.plain += b.plain
    longest = max((b for b in branches if b.kind == "main" and not b.gone), key=lambda b: b.plain, default=None)
    while longest is not None:
        longest.kept = True
        longest = longest.outer
    for b in branches[1:]:
        b.gone = b.gone or b.outer.gone or (b.kind == "side" and not b.kept and b.plain <= MOST_TEXT * branches[0].plain)


def page_blocks(html: str | None) -> tuple[list[tuple[int, str]], set[tuple[int, int]], set[int]]:
    """Text blocks (node, text) in page order, the look (node, hash of its inner elements) of their elements, and the nodes inside the main text."""
    blocks: list[tuple[Element, str]] = []
    looks: list[tuple[Branch, int, int]] = []
    branches = [Branch(None, "")]
    root = Element("", 0, False, False, branches[0])
    stack, opened, pieces = [root], Counter(), []
    block = root

    def add_text(piece: str) -> None:
        pieces.append(piece)
        if not opened["a"]:
            block.branch.plain += len(piece.strip())

    def end_block() -> None:
        text = " ".join(unescape("".join(pieces)).split())
        if text:
            blocks.append((block, text))
            block.branch.text += len(text)
        pieces.clear()

    def close(upto: int) -> None:
        while len(stack) > upto:
            done = stack.pop()
            opened[done.tag] -= 1
            if not done.aside and not done.main and done.tag not in INLINE:
                looks.append((done.branch, done.node, done.inner))

    def close_last(tags: set[str], bounds: set[str]) -> None:
        for at in range(len(stack) - 1, 0, -1):
            if stack[at].tag in tags:
                return close(at)
            if stack[at].tag in bounds:
                return None

    at, html = 0, html or ""
    for token in TOKEN.finditer(html):
        if token.start() > at and not stack[-1].aside:
            add_text(html[at : token.start()])
        at = token.end()
        tag = token["tag"]
        if tag is None:
            continue
        tag = tag.lower()
        if tag[0] == "/":
            tag = tag[1:]
            if tag not in INLINE:
                end_block()
            if opened[tag] > 0:
                close_last({tag}, set())
            block = stack[-1].block
            continue
        if tag in EMPTY:
            if tag == "hr":
                end_block()
            elif tag == "br":
                pieces.append(" ")
            continue
        inline = tag in INLINE
        if not inline:
            end_block()
            if opened["p"] > 0:
                close_last({"p"}, {"table", "button", "object"})
            if tag in ENDS and any(opened[t] > 0 for t in ENDS[tag]):
                close_last(ENDS[tag], BOUNDS)
        outer = stack[-1]
        classes, hidden, named = element_names(token["rest"]) if NAMING.search(token["rest"]) else ("", False, "")
        # A header inside an article holds its headline.
        aside = hidden or tag in ASIDE or (tag == "header" and not opened["article"]) or (inline and named != "")
        aside = aside or (outer.aside and tag != "main")
        if inline:
            stack.append(Element(tag, outer.node, aside, outer.main, outer.branch, outer.block))
        else:
            label = f"{tag}.{classes}"
            if outer.last != label:
                outer.inner, outer.last = node_hash(label, outer.inner), label
            branch = outer.branch
            kinds = ["side" if tag == "form" else named if tag not in ("html", "body", "main") else "", "main" if tag in MAIN else ""]
            for kind in filter(None, kinds):
                branch = Branch(branch, kind)
                branches.append(branch)
            branch.headline |= tag in ("h1", "main") and not aside
            block = Element(tag, node_hash(label, outer.node), aside, outer.main or tag in MAIN, branch)
            stack.append(block)
        opened[tag] += 1
    if not stack[-1].aside:
        add_text(html[at:])
    end_block()
    close(1)
    judge_branches(branches)
    left = [(element, text) for element, text in blocks if not element.branch.gone]
    seen = {(node, inner) for branch, node, inner in looks if not branch.gone}
    return [(element.node, text) for element, text in left], seen, {element.node for element, _ in left if element.main}


def node_importance(pages: DataFrame, least_pages: int = LEAST_PAGES) -> DataFrame:
    """Importance from 0 to 1 of every node (``host``, ``node``) of the merged pages (``host``, ``html``), and its ``n_pages``.

    Pages of a host with equal text inside ``article`` and ``main``, or with
    equal text throughout if they have neither, count as one page.  Nodes inside
    these elements are not returned.

    With k of m pages sharing a text, the text's importance is log(m / k) /
    log(``least_pages``), at most 1.  It depends on the share of pages alone, so
    a host's growth changes nothing.  The content counts with the mean over its
    texts, the presentation with the entropy of the node's looks.
    """

    def measure(batch: pa.RecordBatch) -> list:
        found: dict[tuple[str, int], list] = {}
        for host, html in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
            blocks, looks, main = page_blocks(html)
            page = signed_hash("\n".join(text for node, text in blocks if node in main or not main))
            outside = [(node, text) for node, text in blocks if node not in main]
            features = {(node, "text", signed_hash(text)) for node, text in outside}
            features |= {(node, "look", look) for node, look in looks} | {(node, "page", 0) for node, _ in outside}
            found[host, page] = min(sorted(features), found.get((host, page), [(float("inf"),)]))
        rows = [[dict(zip(("node", "kind", "feature"), f)) for f in features] for features in found.values()]
        return [[host for host, _ in found], [page for _, page in found], rows]

    measured = map_batches(pages, measure, "host string, page bigint, features array<struct<node: bigint, kind: string, feature: bigint>>")
    distinct = measured.groupBy("host", "page").agg(F.min("features").alias("features"))
    features = distinct.select("host", F.inline("features")).groupBy("host", "node", "kind", "feature").agg(F.count("*").alias("n"))

    def over(kind: str, value: Column) -> Column:
        return F.sum(F.when(F.col("kind") == kind, value))

    nodes = features.groupBy("host", "node").agg(
        over("page", F.col("n")).alias("n_pages"),
        (over("text", F.log("n")) / over("text", F.lit(1))).alias("common"),
        over("look", F.col("n")).alias("looks"),
        over("look", F.col("n") * F.log("n")).alias("spread"),
    )
    scale = F.log(F.lit(float(max(least_pages, 2))))
    content = F.least((F.log("n_pages") - F.col("common")) / scale, F.lit(1.0))
    presentation = F.coalesce(F.least((F.log("looks") - F.col("spread") / F.col("looks")) / scale, F.lit(1.0)), F.lit(0.0))
    importance = F.when(F.col("n_pages") > 1, CONTENT_SHARE * content + (1 - CONTENT_SHARE) * presentation).otherwise(1.0)
    return nodes.where("n_pages is not null").select("host", "node", "n_pages", importance.alias("importance"))


def main_text(pages: DataFrame, least_importance: float = LEAST_IMPORTANCE, least_pages: int = LEAST_PAGES) -> DataFrame:
    """Add the main ``text`` to every row of ``pages`` (``url``, ``html``); ``html`` goes, other columns stay.

    Blocks are joined by line breaks; white space inside them becomes one space.
    A page without main text, or with null html, gets an empty text.  Pages
    without a host in their url count as one site.  Nodes on fewer than
    ``least_pages`` different pages of a host are kept whatever they look like,
    and so is everything inside ``article`` and ``main`` that no markup names as
    a menu, an advert or the like.
    """
    spark = pages.sparkSession
    ensure_checkpoint_dir(spark)
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[^/]*//([^/?#]+)", 1)), F.lit(""))
    nodes = node_importance(pages.select(host.alias("host"), F.col("html").cast("string").alias("html")), least_pages)
    low = nodes.where((F.col("n_pages") >= least_pages) & (F.col("importance") < least_importance)).select("host", "node").checkpoint()
    page_host, low_nodes, page_salt = (unused_name(pages, name) for name in ("page_host", "low_nodes", "page_salt"))
    by_host = low.groupBy(F.col("host").alias(page_host)).agg(F.collect_set("node").alias(low_nodes))
    rows = pages.withColumn(page_host, host)
    if low.count() <= BROADCAST_NODES:
        rows = rows.join(F.broadcast(by_host), page_host, "left")
    else:
        # A host may hold a large share of all pages, so its pages are dealt to several partitions.
        salted = by_host.withColumn(page_salt, F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        rows = rows.withColumn(page_salt, F.pmod(F.xxhash64("url", "html"), F.lit(SALTS)).cast("int"))
        rows = rows.join(salted, [page_host, page_salt], "left").drop(page_salt)

    @F.pandas_udf("string")
    def extract(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for html, low in batches:
            texts = []
            for page, nodes_of_host in zip(html, low):
                skipped = set() if nodes_of_host is None else set(nodes_of_host)
                texts.append("\n".join(text for node, text in page_blocks(page)[0] if node not in skipped))
            yield pd.Series(texts, dtype=object)

    found = rows.withColumn("text", extract(F.col("html").cast("string"), low_nodes))
    return found.drop("html", page_host, low_nodes)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every row of ``pages`` and its length in characters."""
    found = main_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))

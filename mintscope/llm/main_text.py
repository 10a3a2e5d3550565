"""Main text of web pages, found through the page template of each host.

The elements and text pieces of a page are its tokens. An element is told apart
by its place in the tree, its names and what it begins with, so that the same
tag can have several roles. Tokens with the same occurrence vector, that is, as
often on the same pages of a host, form an equivalence class. Classes found on
nearly all pages are valid; nested by their places in the tree they make up the
host's template, and what varies between their tokens fills its slots.

The slot with the article is found from the page's root downwards: where a site
marks its article, that decides, else the slot with by far the most text of its
own. Menus, forms, notices and the like that have telling names never count, nor
do links and text that all pages share.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mintscope.llm.gathering import map_batches, store, table
from mintscope.llm.url_rules import host_of

LEAST_PAGES = 5
LEAST_SHARE = 0.8
LEAST_TOKENS = 2
# How many times the text of any other slot the article has, where none is marked.
CLEAR_LEAD = 3
# No task takes many more pages of one host than this share of all pages.
SLICES = 1000

PAGE, PART, ELEMENT, TEXT = range(4)

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*(?:"|\Z)|'[^']*(?:'|\Z))*)(?:>|\Z)"""
                  r"""|<[!?/][^>]*(?:>|\Z)""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
           "ins", "kbd", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt",
           "u", "var", "wbr"}
# Elements that divide a page; each has its own role. All others may repeat within one.
_PARTS = {"article", "aside", "body", "center", "div", "footer", "header", "html", "main", "nav", "section", "table",
          "tbody", "td", "tr"}
_ASIDE = {"aside", "button", "dialog", "footer", "form", "head", "menu", "nav", "select", "svg"}
# Names that sites give to what surrounds an article.
_LABELS = set("ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments consent cookie "
              "cookies disclaimer discussion disqus footer menu modal nav navbar navigation newsletter notice notices "
              "pagination popup promo promotion related replies share sharing sidebar signup social sponsor sponsored "
              "subscribe widget".split())


@dataclass
class Element:
    """A block element. ``parent`` is its number in the page, ``key`` its role."""
    name: str
    parent: int
    labels: str = ""
    aside: bool = False
    marked: bool = False
    begins: str = ""
    key: int = 0


@dataclass
class Block:
    """Text between two block tags, with white space reduced."""
    element: int
    text: str
    linked: bool
    key: int = 0


@dataclass
class Token:
    """What is known of a token on one page, or summed over a host's pages.

    ``own`` is the part of a page's text (in millionths) that it holds without
    links and named surroundings, ``linked`` the part in links; ``marked`` is 2
    for a marked article and 1 for what holds one.
    """
    key: int
    parent: int
    kind: int
    own: int = 0
    linked: int = 0
    marked: int = 0
    support: int = 1
    vector: int = 0
    inner: list = field(default_factory=list)


def _hash(*parts) -> int:
    return int.from_bytes(blake2b("\n".join(map(str, parts)).encode("utf-8", "replace"), digest_size=8).digest(),
                          "little", signed=True)


def parse(page: str) -> tuple[list[Element], list[Block]]:
    """Block elements of a page, parents first, and its blocks of text in order.

    Element 0 is the page itself.
    """
    elements, blocks = [Element("", -1)], []
    stack: list[tuple[str, int]] = [("", 0)]
    held: list[str] = []
    size = links = at = 0  # characters held, those in links, and the place in the page
    anchors = 0

    def flush() -> None:
        nonlocal size, links
        text = " ".join(html.unescape("".join(held)).split())
        held.clear()
        if text:
            inside = stack[-1][1]
            elements[inside].begins = elements[inside].begins or "text"
            blocks.append(Block(inside, text, 2 * links > size))
        size = links = 0

    def hold(text: str) -> None:
        nonlocal size, links
        held.append(text)
        size += len(text.strip())
        links += len(text.strip()) if anchors else 0

    while at < len(page):
        tag = _TAG.search(page, at)
        if tag is None:
            hold(page[at:])
            break
        hold(page[at:tag.start()])
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name in _INLINE:
            hold(" " if name == "br" else "")
        else:
            flush()
        if tag[1]:
            for k in range(len(stack) - 1, 0, -1):
                if stack[k][0] == name:
                    anchors -= sum(s[0] == "a" for s in stack[k:])
                    del stack[k:]
                    break
            continue
        if name in _RAW:
            close = re.compile(rf"</{re.escape(name)}\b[^>]*(?:>|\Z)", re.I).search(page, at)
            at = close.end() if close else len(page)
            continue
        if name in _VOID or tag[3].endswith("/"):
            continue
        if name in _INLINE:
            anchors += name == "a"
            stack.append((name, stack[-1][1]))
            continue
        # A paragraph ends where the next block begins, a list item where the next one does.
        k = len(stack) - 1
        while k and stack[k][0] in _INLINE:
            k -= 1
        if stack[k][0] == "p" or name == "li" == stack[k][0]:
            anchors -= sum(s[0] == "a" for s in stack[k:])
            del stack[k:]
        above = elements[stack[-1][1]]
        labels = " ".join(m.strip("\"'").lower() for m in _NAMES.findall(tag[3]))
        aside = name in _ASIDE or (name == "header" and not above.marked)
        if name not in ("html", "body", "main"):
            aside = aside or not _LABELS.isdisjoint(re.split(r"[^a-z]+", labels))
        above.begins = above.begins or name
        elements.append(Element(name, stack[-1][1], re.sub(r"\d+", "", labels), above.aside or aside,
                                above.marked or name in ("article", "main")))
        stack.append((name, len(elements) - 1))
    flush()

    seen: Counter = Counter()
    for element in elements[1:]:
        role = (elements[element.parent].key, element.name, element.labels)
        if element.name in _PARTS:
            role += (element.begins,)
            seen[role] += 1
            role += (seen[role],)
        element.key = _hash(*role)
    for block in blocks:
        block.key = _hash(elements[block.element].key, "text", block.text)
    return elements, blocks


def tokens(elements: list[Element], blocks: list[Block]) -> list[tuple[Token, int]]:
    """Distinct tokens of a page and how often each occurs on it."""
    own, linked, marked = ([0] * len(elements) for _ in range(3))
    counted = [0 if elements[b.element].aside else len(b.text) for b in blocks]
    whole = max(sum(counted), 1)
    found: dict[int, Token] = {}
    times: Counter = Counter()
    for block, length in zip(blocks, counted):
        part = length * 1_000_000 // whole
        (linked if block.linked else own)[block.element] += part
        if length and elements[block.element].marked:
            marked[block.element] = 1
        token = found.setdefault(block.key, Token(block.key, elements[block.element].key, TEXT))
        token.own += 0 if block.linked else part
        times[block.key] += 1
    for i in range(len(elements) - 1, -1, -1):
        element = elements[i]
        kind = PAGE if i == 0 else PART if element.name in _PARTS else ELEMENT
        token = found.setdefault(element.key, Token(element.key, elements[element.parent].key if i else 0, kind))
        times[element.key] += 1
        token.own += own[i]
        token.linked += linked[i]
        outermost = element.marked and not elements[element.parent].marked
        token.marked = max(token.marked, 2 if outermost and marked[i] else marked[i])
        if i:
            own[element.parent] += own[i]
            linked[element.parent] += linked[i]
            marked[element.parent] = max(marked[element.parent], marked[i])
    return [(token, times[key]) for key, token in found.items()]


def deduce(found: list[Token]) -> tuple[int, list[int]]:
    """The slot that holds the article, and the tokens within it that are no part
    of the article, from tokens that nearly all pages have.

    Tokens whose class has no second token are left out of the template; what
    they hold belongs to the element around them.
    """
    sizes = Counter((t.support, t.vector) for t in found)
    every = {t.key: t for t in found}
    nodes = {t.key: t for t in found if t.kind == PAGE or sizes[t.support, t.vector] >= LEAST_TOKENS}
    above: dict[int, int] = {}
    for token in nodes.values():
        passed, parent = [], token.parent
        while parent not in nodes and parent not in above and parent in every:
            passed.append(parent)
            parent = every[parent].parent
        parent = above.get(parent, parent if parent in nodes else 0)
        above.update(dict.fromkeys(passed, parent))
        if token.kind != PAGE:
            nodes[parent].inner.append(token)
    order = [nodes[0]]
    for token in order:
        order.extend(token.inner)
    # Text that all pages share is not what a slot is filled with.
    shared: dict[int, int] = defaultdict(int)
    for token in reversed(order):
        shared[token.key] += token.own if token.kind == TEXT else sum(shared[t.key] for t in token.inner)

    def filled(token: Token) -> int:
        return token.own - shared[token.key]

    article = nodes[0]
    while article.marked < 2:
        slots = [t for t in article.inner if t.kind == PART]
        holders = [t for t in slots if t.marked]
        if not holders and not article.marked:
            slots.sort(key=lambda t: (-filled(t), t.key))
            if slots:
                # Text beside all slots, without that of pages which lack the first.
                beside = filled(article) * slots[0].support // article.support - sum(map(filled, slots))
                if filled(slots[0]) > CLEAR_LEAD * max(beside, *map(filled, slots[1:]), 0):
                    holders = slots[:1]
        if len(holders) != 1:
            break
        article = holders[0]
    if article.marked:
        return article.key, []
    return article.key, [t.key for t in order if t.kind == TEXT or t.kind != PAGE and t.linked > filled(t)]


def fill(page: str, article: int | None, left_out: frozenset[int]) -> str:
    """The article of a page, one line for each block of text."""
    elements, blocks = parse(page)
    if article is None or all(e.key != article for e in elements):
        # The page does not follow its host's template: take it as one of its own.
        own = [t for t, n in tokens(elements, blocks) if t.kind != TEXT]
        article, left_out = deduce(own)
        left_out = frozenset(left_out)
    inside = [False] * len(elements)
    for i, element in enumerate(elements):
        inside[i] = element.key == article or (i > 0 and inside[element.parent] and element.key not in left_out)
    kept = [b for b in blocks if inside[b.element] and not elements[b.element].aside and b.key not in left_out]
    marked = [b for b in kept if elements[b.element].marked]
    return "\n".join(b.text for b in marked or kept)


def busy_hosts(hosts: DataFrame) -> DataFrame:
    """``host``, ``pages`` and ``slices`` of the hosts with more than one page in
    ``SLICES``, of which there are fewer than ``SLICES``."""
    total = hosts.agg(F.sum("pages")).first()[0] or 1
    return hosts.where(F.col("pages") * SLICES > total).select(
        "host", "pages", F.ceil(F.col("pages") * SLICES / F.lit(total)).cast("int").alias("slices"))


def templates(pages: DataFrame) -> DataFrame:
    """``host``, ``pages``, ``article`` and ``left_out`` (see ``deduce``) for each
    host of ``pages`` (``host``, ``page_id``, ``html``).

    The template of a host has the tokens found on 80 per cent of its pages, so
    it is never much longer than a page. Text counts as shared only on hosts with
    five pages or more.
    """
    def split(batches):
        for batch in batches:
            rows = []
            for host, key, page in zip(*(c.to_pylist() for c in batch.columns)):
                rows += [(host, key, t.key, t.parent, t.kind, n, t.own, t.linked, t.marked)
                         for t, n in tokens(*parse(page or ""))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(
                    zip(*rows) if rows else [()] * 9,
                    [pa.string(), *[pa.int64()] * 3, *[pa.int32()] * 2, *[pa.int64()] * 2, pa.int32()])],
                ["host", "page_id", "token", "parent", "kind", "times", "own", "linked", "marked"])

    found = map_batches(pages.select("host", "page_id", "html"), split,
                        "host string, page_id long, token long, parent long, kind int, times int, own long, "
                        "linked long, marked int")
    # Sums of 33 bits of a hash stay within a long for two billion pages.
    found = store(found.groupBy("host", "token").agg(
        F.min("parent").alias("parent"), F.min("kind").alias("kind"), F.count("*").alias("support"),
        F.sum(F.xxhash64("page_id", "times").bitwiseAND(F.lit((1 << 33) - 1))).alias("vector"),
        F.sum("own").alias("own"), F.sum("linked").alias("linked"),
        # A few pages that mark an article don't speak for the others.
        F.when(2 * F.count_if(F.col("marked") > 0) >= F.count("*"), F.max("marked")).otherwise(0).alias("marked")))
    whole = found.where(F.col("kind") == PAGE).select("host", F.col("support").alias("pages"))
    # The many rare tokens of busy hosts go first, before a host's tokens meet in one task.
    most = busy_hosts(whole).select("host", F.col("pages").alias("most"))
    found = found.join(F.broadcast(most), "host", "left").where(
        F.col("most").isNull() | (F.col("support") >= LEAST_SHARE * F.col("most"))).drop("most")
    valid = found.join(whole, "host").where(
        (F.col("support") >= LEAST_SHARE * F.col("pages"))
        & ((F.col("kind") != TEXT) | (F.col("pages") >= LEAST_PAGES)))
    names = ["token", "parent", "kind", "own", "linked", "marked", "support", "vector"]

    def nest(batches):
        for batch in batches:
            plans = [deduce([Token(*(t[n] for n in names)) for t in host])
                     for host in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([p[0] for p in plans], pa.int64()),
                 pa.array([p[1] for p in plans], pa.list_(pa.int64()))], ["host", "pages", "article", "left_out"])

    return store(map_batches(valid.groupBy("host", "pages").agg(F.sort_array(F.collect_list(F.struct(*names))).alias("found")),
                             nest, "host string, pages long, article long, left_out array<long>"))


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` for every row of ``pages``
    (``page_id``, ``url``, ``html``).

    ``text`` has one line for each block of the article. A null or empty page, or
    one with nothing but surroundings, has an empty text. Marked articles keep all
    their text, also where other pages repeat it; elsewhere, text that nearly all
    pages of the host share and lists of links are left out. A page that does not
    follow its host's template is taken by itself. Pages without a host share one
    template. Repeated rows give repeated results.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html",
                         host_of(F.col("url")).alias("host"))
    known = templates(pages)
    # Pages of busy hosts are dealt over several tasks.
    busy = busy_hosts(known).select("host", "slices")
    one = F.coalesce("slices", F.lit(1))
    known = known.join(F.broadcast(busy), "host", "left").select(
        "host", "article", "left_out", F.explode(F.sequence(F.lit(0), one - 1)).alias("slice"))
    dealt = pages.join(F.broadcast(busy), "host", "left").withColumn(
        "slice", F.pmod(F.xxhash64("page_id"), one).cast("int")).drop("slices")

    def extract(batches):
        for batch in batches:
            texts = [fill(page or "", article, frozenset(left_out or ()))
                     for page, article, left_out in zip(*(batch.column(k).to_pylist() for k in (2, 3, 4)))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    joined = dealt.join(known, ["host", "slice"], "left").select("page_id", "url", "html", "article", "left_out")
    return map_batches(joined, extract, "page_id long, url string, text string").withColumn(
        "n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every row of ``pages``."""
    return main_text(table(spark, root, "pages"))

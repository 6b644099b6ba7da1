"""Main text of web pages by a site style tree.

The pages of a host are merged into one tree. A node is an element with its class and
its place among its siblings, below the same node of every page. What pages show
there is its content, the elements below it are its presentation. The importance of
each is its entropy over the host's pages, relative to that of a node which differs on
every page. Nodes of low importance, in content and presentation, are removed from
each page, so a branch goes as a whole when nothing in it is important. Copies of a
page count about once, so an article is not taken for a notice because it has many
addresses.

What is left is checked by markup: hidden elements and those that are furniture by tag or
role go, and so do those with a telling class name, unless they hold most of the page's
text. A page with text in an ``article`` or ``main`` element is read from there.

Only hashes of nodes and contents are exchanged; pages are read once for the tree and once
for their text. Character references are decoded, white space inside a block becomes
one space, and blocks are joined in page order by one space. Null and empty pages give an
empty text. Pages whose url has no host form a site of their own. Repeated rows get
equal results. Time grows with a page's length, whatever its markup.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weighbridge.llm.components import stored
from weighbridge.sources.tables import read_table

# A node is judged once so many different pages of its host have it.
LEAST_PAGES = 10
LEAST_IMPORTANCE = 0.4

FURNITURE_TAGS = frozenset(
    "aside button dialog footer form head iframe input menu nav noscript object script select style svg "
    "template textarea title".split())
FURNITURE_ROLES = frozenset("navigation banner complementary contentinfo search menu dialog alert".split())
# Words of class names and ids that tell furniture. A name like "has-sidebar" or "entry-header" does not.
FURNITURE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|"
    r"header|login|menu|modal|nav\w*|newsletter|notice|popup|related|share|sharing|sidebar|social|subscribe|"
    r"toolbar|widget)(?=$|[\s_-])", re.I)
PLAIN_NAMES = re.compile(r"(?:^|(?<=\s))(?:(?:has|no|with|without)[_-]\S*|(?:article|content|entry|post|story)[_-]+header)(?=$|\s)", re.I)
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strong sub sup time tt u var wbr".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW_TAGS = {tag: re.compile(rf"</{tag}[\s/>]", re.I) for tag in ("script", "style", "textarea", "title", "noscript")}
_VALUE = r"""\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>"'][^\s>]*+)?+)"""
ATTRIBUTE = re.compile(rf"""([^\s/>=][^\s/>=]*+)(?:{_VALUE})?+""")
TOKEN = re.compile(
    rf"""[^<]++|<!--(?:.*?-->|.*+)|<[!?][^>]*+>?+|<(/?)([a-zA-Z][^\s/>]*+)((?:[\s/=]++|{ATTRIBUTE.pattern})*+)>|<""", re.S)

TAG_START = re.compile("</?[a-zA-Z]")


class Element(NamedTuple):
    tag: str
    parent: int
    node: int
    furniture: bool
    named: bool
    article: bool


class Page(NamedTuple):
    """Elements in page order, the names of the elements below each, and text blocks with their element."""

    elements: list[Element]
    below: list[list[str]]
    blocks: list[tuple[int, str]]


def _hash(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode("utf-8", "replace")) - (1 << 63)


def _hidden(attributes: dict[str, str]) -> bool:
    style = attributes.get("style", "").replace(" ", "").lower()
    return ("hidden" in attributes or attributes.get("aria-hidden", "").lower() == "true"
            or "display:none" in style or "visibility:hidden" in style)


def parse(page: str | None) -> Page:
    """The page's block elements and their texts; inline markup is part of the text around it."""
    page = page or ""
    found = Page([Element("", 0, 0, False, False, False)], [[]], [])
    stack, opened, held, places = [0], Counter(), [], [Counter()]
    at, last = 0, page.rfind(">")

    def close() -> None:
        text = " ".join(html.unescape("".join(held)).split())
        held.clear()
        if text:
            found.blocks.append((stack[-1], text))

    while at < len(page):
        if at > last and TAG_START.match(page, at):
            break  # behind the last ">" no tag can end
        token = TOKEN.match(page, at)
        at, tag = token.end(), token.group(2)
        if tag is None:
            if not token.group().startswith(("<!", "<?")):
                held.append(token.group())
            continue
        tag, end = tag.lower(), token.group(1)
        if not end and tag in RAW_TAGS:
            close_tag = RAW_TAGS[tag].search(page, at)
            at = close_tag.start() if close_tag else len(page)
            continue
        if tag in INLINE_TAGS or tag == "br":
            held.append(" " if tag == "br" else "")
            continue
        close()
        if end:
            while opened[tag]:
                gone = found.elements[stack.pop()].tag
                opened[gone] -= 1
                if gone == tag:
                    break
            continue
        if tag in VOID_TAGS:
            continue
        above = found.elements[stack[-1]]
        if above.tag == "p" or (above.tag == tag and tag in ("li", "dt", "dd")):
            opened[above.tag] -= 1
            stack.pop()
            above = found.elements[stack[-1]]
        attributes = {name.lower(): html.unescape(a or b or c) for name, a, b, c in reversed(ATTRIBUTE.findall(token.group(3)))}
        named = f"{tag}.{attributes.get('class', '')}"
        parent = stack[-1]
        found.below[parent].append(named)
        places[parent][named] += 1
        article = above.article or tag in ("article", "main")
        names = PLAIN_NAMES.sub("", f"{attributes.get('class', '')} {attributes.get('id', '')}")
        stack.append(len(found.elements))
        opened[tag] += 1
        found.elements.append(Element(
            tag, parent, _hash(f"{above.node}/{named}/{places[parent][named]}"),
            above.furniture or tag in FURNITURE_TAGS or (tag == "header" and not article) or _hidden(attributes)
            or attributes.get("role", "").lower() in FURNITURE_ROLES,
            tag not in ("html", "body", "article", "main") and bool(FURNITURE_NAMES.search(names)), article))
        found.below.append([])
        places.append(Counter())
    close()
    return found


def text_of(page: Page, dull: frozenset[int] = frozenset()) -> str:
    """The page's text without its dull nodes and furniture."""
    elements = page.elements
    open_blocks = [(e, text) for e, text in page.blocks if not elements[e].furniture and elements[e].node not in dull]
    sizes = [0] * len(elements)
    for e, text in open_blocks:
        sizes[e] += len(text)
    for e in range(len(elements) - 1, 0, -1):
        sizes[elements[e].parent] += sizes[e]
    gone = [False] * len(elements)
    for e in range(1, len(elements)):
        gone[e] = gone[elements[e].parent] or (elements[e].named and 2 * sizes[e] <= sizes[0])
    left = [(e, text) for e, text in open_blocks if not gone[e]]
    article = [(e, text) for e, text in left if elements[e].article]
    return " ".join(text for _, text in article or left)


def _mark(page: Page) -> int:
    """What tells a page from others but not from its copies: a phrase of its longest blocks."""
    texts = [text for e, text in page.blocks if not page.elements[e].furniture] or [""]
    words = " ".join(sorted(texts, key=lambda t: (-len(t), t))[:2]).split()
    return min((_hash(" ".join(words[i:i + 3])) for i in range(max(1, len(words) - 2))))


def _host(url: Column) -> Column:
    return F.xxhash64(F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"://([^/?#]*)", 1)))


def style_tree(pages: DataFrame) -> DataFrame:
    """``host``, ``node``, ``pages`` and ``importance`` for the nodes that show text of their own."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: tuple[list, ...] = ([], [], [], [])
            for host, page in zip(batch.column("host").to_pylist(), batch.column("html"), strict=True):
                parsed = parse(page.as_py())
                mark, texts = _mark(parsed), {}
                for e, text in parsed.blocks:
                    texts.setdefault(parsed.elements[e].node, (e, []))[1].append(text)
                for node, (e, shown) in texts.items():
                    # the presentation counts by page, so that equal ones merge before they are exchanged
                    for value, of in ((_hash("\n".join(shown)), mark), (_hash(" ".join(parsed.below[e])), None)):
                        for column, cell in zip(rows, (host, node, value, of), strict=True):
                            column.append(cell)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in rows], ["host", "node", "value", "mark"])

    shown = (pages.select(_host(F.col("url")).alias("host"), "html")
             .mapInArrow(read, "host long, node long, value long, mark long")
             .groupBy("host", "node", "value", "mark").agg(F.count("*").alias("n")))
    content = F.col("mark").isNotNull()
    values = shown.groupBy("host", "node", content.alias("content"), "value").agg(
        F.sum(F.when(content, 1).otherwise(F.col("n"))).alias("n"))
    entropy = F.log2(F.sum("n")) - F.sum(F.col("n") * F.log2("n")) / F.sum("n")
    kinds = values.groupBy("host", "node", "content").agg(
        F.sum("n").alias("pages"), (entropy / F.log2(F.greatest(F.sum("n"), F.lit(2)))).alias("importance"))
    return kinds.groupBy("host", "node").agg(F.min("pages").alias("pages"), F.max("importance").alias("importance"))


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every page."""
    dull = (style_tree(pages).where((F.col("pages") >= LEAST_PAGES) & (F.col("importance") <= LEAST_IMPORTANCE))
            .groupBy("host").agg(F.collect_set("node").alias("dull")))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sites: dict[int, frozenset[int]] = {}
            texts = []
            for k, host in enumerate(batch.column("host").to_pylist()):
                if host not in sites:
                    sites[host] = frozenset(batch.column("dull")[k].as_py() or ())
                texts.append(text_of(parse(batch.column("html")[k].as_py()), sites[host]))
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    # stored, the small list of nodes has a known size, and Spark can spare the pages a shuffle
    keyed = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html", _host(F.col("url")).alias("host"))
    return keyed.join(stored(dull, "dull-nodes"), "host", "left").select("page_id", "url", "host", "html", "dull").mapInArrow(
        extract, "page_id long, url string, text string")


def run_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of all pages and its length."""
    found = main_text(read_table(spark, data_dir, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))

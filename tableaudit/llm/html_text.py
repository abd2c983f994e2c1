"""The main text of web pages, without what a site puts on all of them.

Elements that never hold article text go by their name or class.  What is left
of a site's template shows itself by repetition: every element's source is
hashed, the hashes are counted per host, and an element that stands in many
different articles of a host is deleted from all its pages.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableaudit.llm.frames import among, map_frames
from tableaudit.llm.url_filter import with_host_and_path
from tableaudit.sources import materialize, read_table

#: A subtree is template if it stands in this many different articles of its host, and in this share of them ...
TEMPLATE_PAGES, TEMPLATE_SHARE = 5, 0.2
#: ... or in this many, however large the host: a section's template may be on few of its pages.
SURELY_TEMPLATE = 50
#: Up to this many template elements go to every task, 8 bytes each; more are joined to the pages.
SENT_ELEMENTS = 1_000_000

#: Elements without article text.
DROPPED = set("head nav header footer aside form button select menu dialog iframe object svg audio video canvas".split())
#: Elements that begin and end a block of text.
BLOCKS = DROPPED | set(
    "html body main article section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table caption thead tbody tfoot tr td th "
    "blockquote pre figure figcaption address details summary fieldset hr".split()
)
#: Blocks that hold running text; a sentence that many articles quote is no template.
RUNNING = set("p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre td th tr caption figcaption".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Class, id or role words that mark what is not the article.
MARKS = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies "
    "disqus footer header masthead menu modal nav navbar navigation newsletter popup promo sidebar sponsor sponsored subscribe widget".split()
)
#: Such words that also have other meanings; they count only beside words for parts of a page, or alone.
VAGUE_MARKS = set("complementary notice notices related reply replies search share sharing social".split())
PARTS = set("area bar block box button buttons container content div form icons inner item items link links list media panel post posts row section site top wrap wrapper".split())
#: Words that make a name say what a page has or lacks, as in "no-sidebar" or "comment-open".
STATES = set("no not has have with without is open closed enabled disabled on off".split())

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|noscript|template|textarea|title)\b[^>]*+>.*?(?:</(?P=raw)\s*+>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*+)(?P<attributes>(?:\"[^\"]*+\"|'[^']*+'|[^>\"'])*+)>|<[!?][^>]*+>",
    re.I | re.S,
)
ATTRIBUTE = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


class _Element:
    __slots__ = ("tag", "first", "drops", "holds", "region", "content")

    def __init__(self, tag: str, first: int, drops: str, region: int):
        self.tag, self.first, self.drops, self.region = tag, first, drops, region
        self.holds, self.content = tag in ("article", "main"), xxhash.xxh3_64()


def _marked(attributes: str) -> bool:
    names = (name for found in ATTRIBUTE.findall(attributes) for name in "".join(found).lower().split())
    for words in (set(re.findall(r"[a-z]+", name)) for name in names):
        if words.isdisjoint(STATES) and (words & MARKS or words & VAGUE_MARKS and words <= VAGUE_MARKS | PARTS):
            return True
    return False


def _kept(count: int, dropped: list[tuple[int, int]]) -> np.ndarray:
    """Which of ``count`` blocks lie in none of the ranges."""
    depth = np.zeros(count + 1, np.int64)
    for first, last in dropped:
        depth[first] += 1
        depth[last] -= 1
    return np.cumsum(depth)[:count] == 0


def main_blocks(html: str | None) -> tuple[list[str], list[tuple[int, int, int]]]:
    """The blocks of a page's article in order, and ``(hash, first, last)`` of each element with the blocks it spans.

    The article is what ``<article>`` elements hold, else ``<main>``, else the
    whole page.  Elements that never hold article text are left out by their
    name or class; but where that would leave none of an article, those that
    are or hold one stay, and so does a form around a whole page.  White space
    in a block becomes one space.  Unclosed and misplaced tags are read the way
    browsers do, roughly.  Work and result grow in line with the page, however
    deep its elements are nested.
    """
    if not html:
        return [], []
    blocks: list[str] = []
    regions: list[int] = []
    spans: list[tuple[_Element, int, int]] = []
    stack: list[_Element] = []
    block_depths: list[int] = []
    open_tags: Counter[str] = Counter()
    text: list[str] = []
    at = 0

    def close_block() -> None:
        joined = " ".join(unescape("".join(text)).split())
        text.clear()
        if joined:
            blocks.append(joined)
            regions.append(stack[-1].region if stack else 0)

    def close(depth: int) -> None:
        while len(stack) > depth:
            element = stack.pop()
            open_tags[element.tag] -= 1
            if element.tag in BLOCKS:
                block_depths.pop()
            if element.first < len(blocks):
                spans.append((element, element.first, len(blocks)))
            if stack:
                stack[-1].content.update(element.content.digest())
                stack[-1].holds |= element.holds

    for token in TOKEN.finditer(html):
        between = html[at : token.start()]
        text.append(between)
        if stack:
            stack[-1].content.update(between.encode(errors="replace"))
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag in BLOCKS:
            close_block()
        elif tag == "br":
            text.append(" ")
        if token["end"]:
            if open_tags[tag]:
                depth = len(stack) - 1
                while stack[depth].tag != tag:
                    depth -= 1
                close(depth)
            continue
        if tag in BLOCKS and block_depths:
            # A new block ends an open paragraph, and a list item its predecessor.
            outer_tag = stack[block_depths[-1]].tag
            if outer_tag == "p" or outer_tag == tag and tag in ("li", "dt", "dd", "tr", "td", "th"):
                close(block_depths[-1])
        if tag in VOID or token["attributes"].endswith("/") and tag not in BLOCKS:
            continue
        drops = tag if tag in DROPPED else "mark" if tag not in ("html", "body") and _marked(token["attributes"]) else ""
        region = max(stack[-1].region if stack else 0, 2 if tag == "article" else 1 if tag == "main" else 0)
        if tag in BLOCKS:
            block_depths.append(len(stack))
        open_tags[tag] += 1
        stack.append(_Element(tag, len(blocks), drops, region))
        stack[-1].content.update(token[0].encode(errors="replace"))
    text.append(html[at:])
    close_block()
    close(0)

    areas, kept = np.array(regions, np.int64), np.zeros(0, bool)
    for excused in (lambda e: False, lambda e: e.holds, lambda e: e.holds or e.drops == "form"):
        kept = _kept(len(blocks), [(first, last) for e, first, last in spans if e.drops and not excused(e)])
        if kept.any() and (areas[kept].max() > 0 or areas.max() == 0):
            break
    if not kept.any():
        return [], []
    kept &= areas == areas[kept].max()
    place = np.concatenate([[0], np.cumsum(kept)]).tolist()
    around = [
        (e.content.intdigest(), place[first], place[last])
        for e, first, last in spans
        if e.tag in BLOCKS and e.tag not in RUNNING and place[first] < place[last]
    ]
    return [blocks[i] for i in np.flatnonzero(kept)], around


def extract_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)``: the article of every row of ``pages(page_id, url, html)``.

    Blocks are joined by line breaks.  A NULL, empty or textless page has an
    empty text.  A page without a host shares its template with all others
    without one.  Copies of an article count once when repetition is counted,
    so they never make each other look like template.
    """

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [main_blocks(html) for html in batch["html"]]
            batch["blocks"] = [blocks for blocks, _ in found]
            # The same source on another host is another element.
            hosts = [xxhash.xxh3_64_intdigest(host or "") for host in batch["host"]]
            batch["elements"] = [[{"element": (e ^ host) - (2**64 if (e ^ host) >= 2**63 else 0), "first": f, "last": l} for e, f, l in around] for host, (_, around) in zip(hosts, found)]
            batch["article"] = [xxhash.xxh3_64_intdigest("\n".join(blocks)) - 2**63 for blocks, _ in found]
            yield batch.drop(columns="html")

    hosts = with_host_and_path(pages.select("page_id", "url", "html")).select("page_id", "url", "host", "html")
    schema = "page_id long, url string, host string, blocks array<string>, elements array<struct<element: long, first: int, last: int>>, article long"
    parsed = materialize(map_frames(hosts, parse, schema).withColumn("row", F.monotonically_increasing_id()), "parsed-pages")
    elements = parsed.select("row", "host", "article", F.inline("elements"))
    articles = parsed.groupBy("host").agg(F.approx_count_distinct("article").alias("articles"))
    counted = elements.groupBy("host", "element").agg(F.approx_count_distinct("article").alias("n")).where(F.col("n") >= TEMPLATE_PAGES)
    template = counted.join(articles, "host").where(F.col("n") >= F.least(F.lit(SURELY_TEMPLATE), TEMPLATE_SHARE * F.col("articles"))).select("element")
    template = materialize(template, "template-elements")
    if template.count() <= SENT_ELEMENTS:
        gone = np.sort(np.array([row["element"] for row in template.collect()], np.int64))
        texts = _without_template(parsed, gone)
    else:
        ranges = elements.join(template, "element").groupBy("row").agg(F.collect_list(F.struct("first", "last")).alias("gone"))
        inside = lambda i: F.exists("gone", lambda r: (r["first"] <= i) & (i < r["last"]))
        own = F.filter("blocks", lambda block, i: ~F.coalesce(inside(i), F.lit(False)))
        texts = parsed.join(ranges, "row", "left").select("page_id", "url", F.array_join(own, "\n").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def _without_template(parsed: DataFrame, gone: np.ndarray) -> DataFrame:
    """The texts of parsed pages without the blocks of the elements ``gone``, which every task gets."""

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = []
            for blocks, elements in zip(batch["blocks"], batch["elements"]):
                hashes = pd.Series([e["element"] for e in elements], dtype="int64")
                drop = [(e["first"], e["last"]) for e, out in zip(elements, among(hashes, gone)) if out]
                texts.append("\n".join(np.asarray(blocks, object)[_kept(len(blocks), drop)]))
            yield batch[["page_id", "url"]].assign(text=texts)

    return map_frames(parsed.select("page_id", "url", "blocks", "elements"), join, "page_id long, url string, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read_table(spark, data_dir, "pages"))

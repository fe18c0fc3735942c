"""Main text of web pages, without what surrounds the article.

A page's markup tells most of its parts: text in an article is kept, and
text in menus, footers, adverts and the like is dropped.  For pages without
an article element, the host's other pages decide.  All text outside of
articles forms one stream of words for each page of a host.  Suffixes of
these streams that begin with the same eight words stand next to each other
in the host's suffix array; where they come from distinct pages, those words
are boilerplate.  A block that such runs cover is removed, and what is
unique to its page is kept.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator, Set

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edscoring.llm.words import BoundedCache, hash_cache, word_hashes
from edscoring.sources.tables import read_table

RUN_WORDS = 8
#: A block is boilerplate if repeated runs cover at least this share of its words.
COVERED_SHARE = 0.8

ARTICLE, OPEN, AROUND = "article", "open", "around"

#: Elements whose content isn't text of the page.
HIDDEN = "script|style|noscript|template|iframe|svg|math|canvas|object|select|textarea|title"
#: Elements around the article.
AROUND_TAGS = {"nav", "footer", "aside", "form", "menu", "dialog", "button", "figcaption"}
#: Whole names in class, id or role of elements around the article.
AROUND_WORDS = (
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo related "
    "replies respond search share sharing sidebar social sponsored subscribe teaser toolbar widget "
    "ad-banner ad-container ad-slot ad-wrapper comment-form comment-list comment-respond comments-area comments-section "
    "cookie-banner cookie-consent cookie-notice disqus_thread footer-widgets main-menu main-nav main-navigation nav-links "
    "nav-menu newsletter-signup page-footer post-navigation related-articles related-posts search-form share-buttons "
    "share-links sidebar-left sidebar-right site-footer site-navigation social-links social-share widget-area"
).split()
ARTICLE_WORDS = "articlebody article-body article-content entry-content main post-body post-content story-body".split()
#: Elements that stand inside a line.
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
SPACED = {"br", "td", "th", "img"}

_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({HIDDEN})\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']+|\"[^\"]*\"|'[^']*')*+)>|<[/!?a-zA-Z][^>]*(?:>|\Z)",
    re.S | re.I,
)
_NAMES = re.compile(r"(?:class|id|role|itemprop)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_AROUND = re.compile(rf"(?:^|\s)(?:{'|'.join(AROUND_WORDS)})(?:$|\s)", re.I)
_ARTICLE = re.compile(rf"(?:^|\s)(?:{'|'.join(ARTICLE_WORDS)})(?:$|\s)", re.I)


def _part(tag: str, attributes: str, outer: str, named: bool) -> str:
    """The part of the page that an element belongs to; what is around the article stays so inside.

    ``named``: whether names can put the element around the article.
    """
    if outer == AROUND or tag in AROUND_TAGS or (tag == "header" and outer != ARTICLE):
        return AROUND
    names = " ".join("".join(m) for m in _NAMES.findall(attributes)) if "=" in attributes else ""
    if names and named and tag not in ("body", "html") and _AROUND.search(names):
        return AROUND
    if tag in ("article", "main") or names and _ARTICLE.search(names):
        return ARTICLE
    return outer


def page_blocks(page: str) -> list[tuple[str, str]]:
    """Blocks of text in page order, each with its part of the page.

    Names don't put an element around the article if it holds the main
    element, or an article element on a page without any other article.
    """
    blocks, wrappers = _blocks(page, frozenset())
    if not wrappers:
        return blocks
    freed = wrappers.get("main", set())
    if freed:
        blocks, wrappers = _blocks(page, freed)
    if "article" in wrappers and not any(part == ARTICLE for _, part in blocks):
        blocks, _ = _blocks(page, freed | wrappers["article"])
    return blocks


def _blocks(page: str, freed: Set[int]) -> tuple[list[tuple[str, str]], dict[str, set[int]]]:
    """Blocks, and where the elements start whose names hide a main or article element.

    The names of elements that start at ``freed`` don't count.
    """
    blocks: list[tuple[str, str]] = []
    wrappers: dict[str, set[int]] = {}
    inside: list[tuple[str, str, int]] = [("", OPEN, -1)]
    text: list[str] = []
    at = 0

    def close() -> None:
        joined = " ".join(html.unescape("".join(text)).split()) if text else ""
        if joined:
            blocks.append((joined, inside[-1][1]))
        text.clear()

    for mark in _MARKUP.finditer(page):
        if mark.start() > at:
            text.append(page[at : mark.start()])
        at = mark.end()
        if not mark[3]:
            continue
        tag = mark[3].lower()
        if tag in SPACED:
            text.append(" ")
        if tag in VOID and tag != "hr" or tag in ("td", "th"):
            continue
        if tag in INLINE and "=" not in mark[4]:
            continue
        if mark[2]:
            if tag not in INLINE:
                close()
            for k in range(len(inside) - 1, 0, -1):
                if inside[k][0] == tag:
                    if tag in INLINE and inside[k][1] != inside[k - 1][1]:
                        close()
                    del inside[k:]
                    break
            continue
        named = mark.start() not in freed
        if tag in ("article", "main"):
            # An article inside another one can be a comment.
            named = tag == "article" and any(t == "article" for t, _, _ in inside)
            around = [x for x in inside if x[1] == AROUND]
            if around and not any(t in AROUND_TAGS or t == "header" for t, _, _ in around):
                wrappers.setdefault(tag, set()).update(at for _, _, at in around)
        part = _part(tag, mark[4], inside[-1][1], named)
        if tag in INLINE:
            if part == inside[-1][1]:
                continue
            close()
        else:
            close()
            if tag == "p" and inside[-1][0] == "p":
                inside.pop()
        inside.append((tag, part, mark.start()))
    text.append(page[at:])
    close()
    return blocks, wrappers


def _joined(texts: list[str]) -> str:
    return "\n\n".join(texts)


def _run_hashes(blocks: list[str], cache: BoundedCache) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the RUN_WORDS words from every word of the stream on, and the words' block numbers."""
    words = [w for b in blocks for w in b.split()]
    owner = np.repeat(np.arange(len(blocks)), [len(b.split()) for b in blocks])
    if len(words) < RUN_WORDS:
        return np.empty(0, np.int64), owner
    hashes = word_hashes([w.encode("utf-8", "surrogatepass") for w in words], cache)
    runs = np.zeros(len(words) - RUN_WORDS + 1, np.uint64)
    for k in range(RUN_WORDS):
        runs = (runs ^ hashes[k : len(words) - RUN_WORDS + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(29)
    return runs.view(np.int64), owner


SETTLED = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string())])
SUFFIXES = pa.schema([("page_id", pa.int64()), ("host", pa.string()), ("run", pa.int64())])


def _settled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Text of pages that name their article, or have nothing beside what surrounds one."""
    for batch in batches:
        rows = []
        for page_id, url, page in zip(*(batch.column(k) for k in range(3))):
            blocks = page_blocks(page.as_py() or "")
            kept = [t for t, part in blocks if part == ARTICLE]
            if kept or not any(part == OPEN for _, part in blocks):
                rows.append({"page_id": page_id.as_py(), "url": url.as_py(), "text": _joined(kept)})
        yield pa.RecordBatch.from_pylist(rows, schema=SETTLED)


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first words of every suffix of each page's text outside of articles."""
    cache = hash_cache()
    for batch in batches:
        for page_id, host, page in zip(*(batch.column(k) for k in (0, 3, 2))):
            runs, _ = _run_hashes([t for t, part in page_blocks(page.as_py() or "") if part != ARTICLE], cache)
            runs = np.unique(runs)
            if len(runs):
                columns = [pa.repeat(page_id, len(runs)), pa.repeat(host, len(runs)), pa.array(runs)]
                yield pa.RecordBatch.from_arrays(columns, schema=SUFFIXES)


def _undecided(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pages that name no article but have text of an unknown part."""
    for batch in batches:
        parts = [{part for _, part in page_blocks(page.as_py() or "")} for page in batch.column(2)]
        yield batch.filter(pa.array([ARTICLE not in p and OPEN in p for p in parts], pa.bool_()))


def _without_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    cache = hash_cache()
    for batch in batches:
        rows = []
        for page_id, url, page, repeated in zip(*(batch.column(k) for k in range(4))):
            blocks = [b for b in page_blocks(page.as_py() or "") if b[1] != ARTICLE]
            runs, owner = _run_hashes([t for t, _ in blocks], cache)
            covered = np.zeros(len(owner) + 1, np.int64)
            starts = np.flatnonzero(np.isin(runs, np.array(repeated.as_py() or [], np.int64)))
            np.add.at(covered, starts, 1)
            np.add.at(covered, starts + RUN_WORDS, -1)
            hidden = np.bincount(owner, np.cumsum(covered)[:-1] > 0, len(blocks))
            sizes = np.bincount(owner, minlength=len(blocks))
            kept = [t for (t, part), h, n in zip(blocks, hidden, sizes) if part == OPEN and h < COVERED_SHARE * n]
            rows.append({"page_id": page_id.as_py(), "url": url.as_py(), "text": _joined(kept)})
        yield pa.RecordBatch.from_pylist(rows, schema=SETTLED)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the article of every page from ``page_id``, ``url`` and ``html``.

    Returns ``page_id``, ``url``, ``text`` (blocks in page order with an
    empty line between them) and ``n_chars``, a row for each input row.  A
    null page is an empty one and has the text ``""``.  Passages that several
    pages repeat inside their articles are part of these and stay.
    """
    host = F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z][\w+.-]*://([^/?#]*)", 1)
    pages = pages.select(
        F.col("page_id").cast("bigint").alias("page_id"),
        F.col("url").cast("string").alias("url"),
        F.col("html").cast("string").alias("html"),
    )
    hosted = pages.withColumn("host", F.lower(host))
    columns = "page_id bigint, url string, text string"
    settled = pages.mapInArrow(_settled, columns)

    open_pages = hosted.mapInArrow(_undecided, hosted.schema)
    suffixes = hosted.mapInArrow(_suffixes, "page_id bigint, host string, run bigint")
    repeated = (
        suffixes.groupBy("host", "run")
        .agg(F.min("page_id").alias("first"), F.max("page_id").alias("last"))
        .where("first != last")
        .select("host", "run")
    )
    open_runs = open_pages.mapInArrow(_suffixes, "page_id bigint, host string, run bigint")
    covered = open_runs.join(repeated, ["host", "run"]).groupBy("page_id").agg(F.collect_list("run").alias("repeated"))
    decided = (
        open_pages.join(covered, "page_id", "left")
        .select("page_id", "url", "html", "repeated")
        .mapInArrow(_without_runs, columns)
    )
    return settled.unionAll(decided).withColumn("n_chars", F.length("text").cast("bigint"))


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """Main text of the whole ``pages`` table."""
    return extract_main_text(read_table(spark, root, "pages"))

"""Main text of web pages, from the container that a site's pages agree on.

Each page proposes the element that holds most of its readable text, named by a
path of tags and classes without numbers. Pages of a host vote, and the winning
path is then applied to all of them. So a page whose article is shorter than what
surrounds it is still read from the right place.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcost.llm.store import free_names, stored
from fleetcost.sources.tables import table_path

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?:script|style|title|textarea|iframe|noframes|xmp)\b[^>]*+>.*?(?:</(?:script|style|title|textarea|iframe|noframes|xmp)\s*>|\Z)"
    r"""|<(?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<more>(?:[^"'>]|"[^"]*+"|'[^']*+')*+)>"""
    r"|<[a-z/!?][^>]*+(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
_NAMED = re.compile(r"""\b(class|id|role|style|aria-hidden)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)|\b(hidden)\b""", re.IGNORECASE)
#: Elements that a path names.
_CONTAINERS = frozenset("html body main article section div td tr table tbody center header footer nav aside form".split())
#: Elements whose text is never part of an article.
_SKIPPED = frozenset("nav footer aside form head noscript template svg math button select dialog menu object canvas audio video".split())
#: Elements that run on in the line of text around them; all others begin a block.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements that hold an article's own text. Elsewhere only a long run of text counts as that.
_PROSE = frozenset("p h1 h2 h3 h4 h5 h6 li dd blockquote pre".split())
_LONG_RUN = 60
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Classes, ids and roles, or their first or last parts, that mark what is not an article.
_MARKS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner sidebar menu nav navbar navigation "
    "breadcrumb breadcrumbs footer masthead topbar toolbar cookie cookies consent notice notices alert popup modal overlay newsletter "
    "subscribe subscription signup login share sharing social related recommended comment comments disqus replies respond widget "
    "pagination pager complementary contentinfo search".split()
)
#: Of these, what readers write. It can be longer than the article, so its length says nothing.
_REPLIES = frozenset("comment comments disqus replies respond".split())
_UNSEEN = "*"  # stands among the words of an element that is not displayed


def article_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page of a folder."""
    texts = extract_main_text(spark.read.parquet(table_path(folder, "pages")))
    return texts.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the readable text of each page's article, to the pages without ``html``.

    Blocks follow each other in page order, white space in and between them is one
    space. NULL, empty and unreadable pages have an empty text. Pages without a
    host vote among themselves. Repeated pages are kept, and vote as often.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    pages = pages.drop("text").withColumn("html", F.col("html").cast("string"))
    votes = pages.select(host.alias("_host"), "html").mapInArrow(_propose, "_host string, path string, size bigint")
    votes = votes.groupBy("_host", "path").agg(F.count("*").alias("pages"), F.sum("size").alias("size"))
    of_host, best = free_names(pages, "_host", "_path")
    winners = votes.groupBy(F.col("_host").alias(of_host)).agg(F.max(F.struct("pages", "size", "path"))["path"].alias(best))
    winners = stored(winners, "article-paths")
    names = [c for c in pages.columns if c != "html"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [_article(html.as_py(), path) for html, path in zip(batch["html"], batch[best].to_pylist())]
            yield pa.RecordBatch.from_arrays([*(batch[n] for n in names), pa.array(texts, pa.string())], [*names, "text"])

    return pages.withColumn(of_host, host).join(winners, of_host, "left").drop(of_host).mapInArrow(
        read, pages.select([F.col(f"`{n}`") for n in names]).schema.add("text", "string")
    )


def _propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [_best(_containers(html.as_py() or "")) for html in batch["html"]]
        hosts = [h for h, best in zip(batch["_host"].to_pylist(), found) if best]
        paths, sizes = [b.path for b in found if b], [b.size for b in found if b]
        yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(paths, pa.string()), pa.array(sizes, pa.int64())], ["_host", "path", "size"])


#: What a class is about stands first or last in its name: 'comments-list', 'site-footer'.
#: After 'with' and the like it is about something else: 'with-sidebar'.
_FIRST_OR_LAST = re.compile(
    r"(?<!\S)[a-z]+|(?<!\bwith[_-])(?<!\bwithout[_-])(?<!\bhas[_-])(?<!\bno[_-])(?<![a-z])[a-z]+(?!\S)"
)


class _Container:
    """An element of a page with the text in it, as ordered parts that the page shares."""

    __slots__ = ("name", "path", "parent", "skipped", "article", "first", "last", "size", "prose", "marked", "place")

    def __init__(self, name: str, path: str, parent: _Container | None, skipped: bool, article: bool, first: int):
        self.name, self.path, self.parent, self.skipped, self.article = name, path, parent, skipped, article
        self.first, self.last, self.size, self.prose = first, first, 0, 0
        self.marked, self.place = 0, -1  # text lost to a mark; where the mark that may be wrong stands


def _containers(html: str, kept: frozenset[int] = frozenset()) -> tuple[list[_Container], list[str]]:
    """All containers of a page in order, and the parts of its readable text.

    A marked element with most of the page's text is no side matter, unless an
    article stands outside it: the page is then read again with the marks at the
    places ``kept`` left out of account.
    """
    top = _Container("", "", None, False, False, 0)
    found, parts, open_, at = [top], [], top, 0
    prose = link = False
    for tag in _TAG.finditer(html):
        if tag.start() > at and not open_.skipped:
            parts.append(text := html[at : tag.start()])
            open_.size += len(text)
            if not link and (prose or len(text) >= _LONG_RUN) and not text.isspace():
                open_.prose += len(text)
        elif open_.place >= 0:
            open_.marked += tag.start() - at
        at = tag.end()
        if not (name := tag["name"]):
            continue
        name = name.lower()
        if name not in _INLINE and not open_.skipped:
            parts.append(" ")
        if name in _VOID:
            continue
        if name == "a":
            link = not tag["end"]
        elif name not in _INLINE:
            prose = name in _PROSE and not tag["end"]
        if tag["end"]:
            node = open_
            while node is not top and node.name != name:
                node = node.parent
            if node is not top:
                while open_ is not node.parent:
                    open_.last = len(parts)
                    open_ = open_.parent
            continue
        more = tag["more"]
        words, label = _attributes(more) if more and not more.isspace() else ((), "")
        skipped = open_.skipped or name in _SKIPPED or _UNSEEN in words or (name == "header" and not open_.article)
        place = open_.place if open_.skipped and not (name in _SKIPPED or _UNSEEN in words) else -1
        if not skipped and name not in ("article", "main") and tag.start() not in kept and not _MARKS.isdisjoint(words):
            skipped, place = True, tag.start() if _REPLIES.isdisjoint(words) else -1
        if (name in _CONTAINERS or skipped) and not more.endswith("/"):
            if name == "body":
                while open_ is not top and open_.name != "html":
                    open_ = open_.parent  # an unclosed head ends here
                skipped, place = False, -1
            article = open_.article or name in ("article", "main")
            open_ = _Container(name, f"{open_.path}/{name}{label}", open_, skipped, article, len(parts))
            open_.place = place
            found.append(open_)
    if at < len(html) and not open_.skipped:
        parts.append(html[at:])
        open_.size += len(html) - at
    elif open_.place >= 0:
        open_.marked += len(html) - at
    while open_:
        open_.last, open_ = len(parts), open_.parent
    for node in reversed(found[1:]):
        node.parent.size += node.size
        node.parent.prose += node.prose
        node.parent.marked += node.marked
    if top.marked > top.size and not any(n.size and not n.skipped and n.name in ("article", "main") for n in found):
        for node in found[1:]:
            if node.place >= 0 and 2 * node.marked > top.size + top.marked:
                return _containers(html, kept | {node.place})
    return found, parts


def _attributes(more: str) -> tuple[set[str], str]:
    """Words that describe an element, and its first class without numbers."""
    words, label = set(), ""
    for name, value, hidden in _NAMED.findall(more):
        value, name = value.strip("\"'").lower(), (name or hidden).lower()
        if name in ("class", "id", "role"):
            words.update(_FIRST_OR_LAST.findall(value))
            if name == "class" and value.strip():
                label = "." + re.sub(r"\d+", "", value.split()[0])
        elif name == "hidden" or (name == "aria-hidden" and value == "true") or "display:none" in value.replace(" ", ""):
            words.add(_UNSEEN)
    return words, label


def _best(page: tuple[list[_Container], list[str]]) -> _Container | None:
    """The innermost container that leaves no article text of the page outside.

    An article or main element with most of the text is taken whole.
    """
    found, _ = page
    best = found[0]
    for node in found[1:]:
        if node.name in ("article", "main") and not node.skipped and node.size > 0.6 * best.size:
            return node
    for node in found[1:]:
        if node.parent is best and not node.skipped and node.size > 0.6 * best.size and node.prose == best.prose:
            best = node
    return best if best.size else None


def _article(html: str | None, path: str | None) -> str:
    page = _containers(html or "")
    found, parts = page
    chosen = [node for node in found if node.path == path and not node.skipped] or [b for b in [_best(page)] if b]
    texts, done = [], 0
    for node in chosen:
        if node.last > done:
            texts.append("".join(parts[max(node.first, done) : node.last]))
            done = node.last
    return " ".join(unescape(" ".join(texts)).split())

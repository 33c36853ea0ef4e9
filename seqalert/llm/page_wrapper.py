"""Main text of web pages, read with a wrapper inferred for each host.

The elements of a host's pages are aligned by their path of labels into a
wrapper, a regular expression without unions: an element missing on some pages
becomes optional, one met again becomes a repeated group, and text that differs
becomes a slot. Text that stays the same on many pages belongs to the template.

Over pages, a wrapper is a table with one row for each host and path, which
keeps the smallest and largest hash of the text. Rows merge in any order, so a
host with very many pages or labels needs no large group. The wrapper then tells
where the article lies on that host's pages, and which of the text is template.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seqalert.llm.storage import stored, table
from seqalert.llm.url_filter import split_url

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|textarea|iframe|noembed|noframes|xmp)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:=\s*"[^"]*+"|=\s*'[^']*+'|[^>])*+)(?:>|\Z)"""
    r"|<[!?/][^>]*(?:>|\Z)", re.IGNORECASE | re.DOTALL)
ATTRIBUTE = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span strong "
             "sub sup time tt u var wbr".split())
# Elements that end an open element of the same group.
SIBLINGS = {tag: group for group in ({"p"}, {"li"}, {"dt", "dd"}, {"td", "th"}, {"tr"}, {"option"}) for tag in group}
PAGE_FURNITURE = set("head nav footer aside form button select dialog menu noscript template svg object canvas "
                     "audio video".split())
FURNITURE_WORDS = set("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent "
                      "cookie cookies disqus footer login menu modal nav navbar navigation newsletter notice "
                      "pagination popup promo recommended related replies search share sharing sidebar social "
                      "sponsor sponsored subscribe toolbar widget".split())
# These never hold an article, however much text they have. Others only look like
# furniture: a form or a "no-sidebar" may enclose the whole page.
NO_ARTICLE = PAGE_FURNITURE - {"form"}
COMMENT_WORDS = {"comment", "comments", "disqus", "replies"}
# The article's own heading may lie in a header; that of the site may not.
HEADER_WORDS = {"header", "masthead"}
ARTICLE_LABELS = [{"article"}, {"main"}, {"articlebody"}, {"content", "post", "entry", "story"}]
MAX_DEPTH = 60
# Text is template when it is the same on all of at least this many pages.
TEMPLATE_PAGES = 5


class Element:
    """An element of a page: its label words, and its texts and children in order."""

    __slots__ = ("tag", "words", "content", "size")

    def __init__(self, tag: str, words: frozenset[str] = frozenset()):
        self.tag, self.words, self.content, self.size = tag, words, [], 0

    def label(self) -> str:
        return " ".join([self.tag, *sorted(self.words)])

    def text(self) -> str:
        return " ".join("".join(x for x in self.content if isinstance(x, str)).split())


def parse(html: str | None) -> Element:
    """The element tree of a page, however broken; deep nesting is flattened."""
    root = Element("html")
    stack, at, html = [root], 0, html or ""
    for token in TOKEN.finditer(html):
        if token.start() > at:
            stack[-1].content.append(unescape(html[at:token.start()]))
        at, tag = token.end(), (token["tag"] or "").lower()
        if not tag or tag in ("html", "body"):
            continue
        if token["end"]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == tag:
                    del stack[depth:]
                    break
                if (tag in INLINE or tag == "p") and stack[depth].tag not in INLINE:
                    break
            continue
        if tag not in INLINE and tag not in VOID:
            ended = SIBLINGS.get(tag, set()) | {"p"}
            depth = len(stack) - 1
            while depth and stack[depth].tag in INLINE:
                depth -= 1
            if depth and stack[depth].tag in ended:
                del stack[depth:]
        values = " ".join("".join(groups) for groups in ATTRIBUTE.findall(token["attributes"]))
        element = Element(tag, frozenset(re.findall(r"[a-z]+", values.lower())))
        stack[-1].content.append(element)
        if tag not in VOID and len(stack) < MAX_DEPTH:
            stack.append(element)
    if at < len(html):
        stack[-1].content.append(unescape(html[at:]))
    return root


def wrapper_of(element: Element) -> dict:
    """The wrapper of a single page: ``pages``, ``repeated``, ``text``, ``parts``."""
    wrapper = {"pages": 1, "repeated": False, "text": element.text(), "parts": {}}
    for part in element.content:
        if isinstance(part, Element) and part.tag not in INLINE:
            label, found = part.label(), wrapper_of(part)
            if same := wrapper["parts"].get(label):
                found = aligned(same, found) | {"pages": 1, "repeated": True}
            wrapper["parts"][label] = found
    return wrapper


def aligned(a: dict, b: dict) -> dict:
    """The wrapper that fits the pages of both wrappers.

    A part with fewer ``pages`` than its parent is optional. A ``text`` of None
    is a slot.
    """
    parts = dict(a["parts"])
    for label, part in b["parts"].items():
        parts[label] = aligned(parts[label], part) if label in parts else part
    return {"pages": a["pages"] + b["pages"], "repeated": a["repeated"] or b["repeated"],
            "text": a["text"] if a["text"] == b["text"] else None, "parts": parts}


def _is_furniture(tag: str, words: set[str] | frozenset[str], in_article: bool) -> bool:
    return (tag in PAGE_FURNITURE or not words.isdisjoint(FURNITURE_WORDS)
            or not in_article and (tag == "header" or not words.isdisjoint(HEADER_WORDS)))


def article_labels(wrapper: dict) -> set[int]:
    """Which of ``ARTICLE_LABELS`` a page has outside of page furniture."""
    found: set[int] = set()
    todo = list(wrapper["parts"].items())
    while todo:
        label, part = todo.pop()
        tag, *words = label.split(" ")
        if not _is_furniture(tag, set(words), False):
            found |= {i for i, names in enumerate(ARTICLE_LABELS) if not names.isdisjoint([tag, *words])}
            todo += part["parts"].items()
    return found


def hashed(text: str) -> int:
    """A 64-bit hash that is the same in every process."""
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def wrapper_rows(wrapper: dict) -> list[tuple[int, bool, int]]:
    """``(path, slot, text)`` of every element of a page's wrapper, by hash.

    Paths 0 to 3 stand for the page's ``ARTICLE_LABELS``, and -1 for the page.
    An element without text has the text 0.
    """
    rows = [(i, True, 0) for i in (-1, *article_labels(wrapper))]
    todo = [("", wrapper)]
    while todo:
        path, part = todo.pop()
        slot = part["repeated"] or part["text"] is None
        rows.append((hashed(path), slot, hashed(part["text"]) if part["text"] and not slot else 0))
        todo += [(f"{path}/{label}", below) for label, below in part["parts"].items()]
    return rows


def measure(element: Element) -> bool:
    """Set ``size``, the characters that may belong to an article, in the whole tree.

    Returns whether the element holds a main heading, which tells a page that
    allows comments from the comments themselves.
    """
    heading = element.tag == "h1"
    for x in element.content:
        if isinstance(x, str):
            element.size += len(x) - x.count(" ")
        elif x.tag not in NO_ARTICLE:
            heading |= measure(x)
            element.size += x.size
    if not heading and not element.words.isdisjoint(COMMENT_WORDS):
        element.size = 0
    return heading


def largest(root: Element, names: set[str]) -> list[Element]:
    """The path from below ``root`` to its largest element with one of ``names``."""
    best: list[Element] = []
    todo = [(root, [])]
    while todo:
        element, path = todo.pop()
        for x in element.content:
            if isinstance(x, Element) and x.size > (best[-1].size if best else 0) and x.tag not in NO_ARTICLE:
                if names.isdisjoint([x.tag, *x.words]):
                    todo.append((x, [*path, x]))
                else:
                    best = [*path, x]
    return best


def enclosing(root: Element, path: list[Element]) -> set[Element]:
    """Elements that stay even if they look like furniture.

    These are the ones on the ``path`` to the article, and below it, or below
    ``root`` without one, those with most of its text.
    """
    found, element = set(path), path[-1] if path else root
    half = element.size / 2
    while element := next((x for x in element.content if isinstance(x, Element) and x.size > half), None):
        found.add(element)
    return found


def main_text(html: str | None, template: frozenset[int], article: int | None) -> str:
    """The article's text: blocks in page order, white space as single spaces.

    A page without the host's article element, and a host without any, give all
    text that is neither page furniture nor template, unless an article element
    has most of the page's text. Elements around the article are never furniture.
    """
    root = parse(html)
    measure(root)
    if article is None:
        article = next((i for i, names in enumerate(ARTICLE_LABELS)
                        if (path := largest(root, names)) and 2 * path[-1].size > root.size), None)

    def read(element: Element, path: str | None, names: set[str], inside: bool) -> Iterator[str]:
        # Without a path, no text counts as template.
        skipped = path is not None and hashed(path) in template
        for x in element.content:
            if isinstance(x, str):
                if inside and not skipped:
                    yield x
                continue
            block = x.tag not in INLINE
            if block:
                yield " "
            if x in kept or not _is_furniture(x.tag, x.words, inside and bool(names)):
                below = f"{path}/{x.label()}" if block and path is not None else None
                yield from read(x, below, names, inside or not names.isdisjoint([x.tag, *x.words]))
            if block:
                yield " "

    attempts = [(ARTICLE_LABELS[article], False, None)] if article is not None else []
    for names, inside, path in [*attempts, (set(), True, ""), (set(), True, None)]:
        kept = enclosing(root, largest(root, names))
        if text := " ".join("".join(read(root, path, names, inside)).split()):
            return text
    return ""


def host_wrappers(pages: DataFrame) -> DataFrame:
    """``host``, ``article`` and ``template`` for every host of ``pages`` (``host``, ``html``).

    ``article`` is the place in ``ARTICLE_LABELS`` of the label that marks the
    article on most pages, and ``template`` has the hashed paths of constant text.
    """
    def infer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(host, *row) for host, html in zip(batch["host"], batch["html"])
                    for row in wrapper_rows(wrapper_of(parse(html)))]
            hosts, paths, slots, texts = zip(*rows) if rows else [()] * 4
            yield pd.DataFrame({"host": pd.Series(hosts, dtype=object), "path": pd.Series(paths, dtype="int64"),
                                "slot": pd.Series(slots, dtype=bool), "text": pd.Series(texts, dtype="int64")})

    parts = pages.mapInPandas(infer, "host string, path long, slot boolean, text long").groupBy("host", "path").agg(
        F.count(F.lit(1)).alias("pages"), F.max("slot").alias("slot"), F.min("text").alias("low"),
        F.max("text").alias("high"))

    def pages_with(path: int) -> Column:
        return F.max(F.when(F.col("path") == path, F.col("pages")))

    constant = (~F.col("slot") & (F.col("low") == F.col("high")) & (F.col("low") != 0)
                & (F.col("pages") >= TEMPLATE_PAGES))
    article = F.coalesce(*[F.when(2 * pages_with(i) > pages_with(-1), i) for i in range(len(ARTICLE_LABELS))])
    return (parts.filter(constant | F.col("path").between(-1, len(ARTICLE_LABELS) - 1)).groupBy("host")
            .agg(article.alias("article"), F.collect_list(F.when(constant, F.col("path"))).alias("template")))


def extracted(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every row.

    Null and empty pages, and those without text, give an empty string. Pages
    without a URL share one wrapper.
    """
    host = F.udf(lambda url: split_url(url)[0], T.StringType())
    pages = pages.select("page_id", "url", "html", host("url").alias("host"))
    # Spark broadcasts the wrappers if the written table is small enough.
    joined = pages.join(stored(host_wrappers(pages.select("host", "html")), "wrappers"), "host", "left")

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, tuple[frozenset[int], int | None]] = {}
        for batch in batches:
            texts = []
            for host, html, template, article in zip(*(batch[c] for c in ("host", "html", "template", "article"))):
                if host not in known:
                    if len(known) >= 200:
                        known.clear()
                    known[host] = (frozenset(() if template is None else template.tolist()),
                                   None if pd.isna(article) else int(article))
                texts.append(main_text(html, *known[host]))
            yield pd.DataFrame({"page_id": batch["page_id"].astype(object), "url": batch["url"].astype(object),
                                "text": pd.Series(texts, dtype=object), "n_chars": [len(t) for t in texts]})

    schema = T.StructType([pages.schema["page_id"], pages.schema["url"], T.StructField("text", T.StringType()),
                           T.StructField("n_chars", T.LongType())])
    return joined.select("page_id", "url", "html", "host", "article", "template").mapInPandas(extract, schema)


def pages_extracted(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of all pages."""
    return extracted(table(spark, data_dir, "pages"))

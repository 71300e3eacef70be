"""The main text of web pages: the stretch of a page that scores highest.

A page is a row of tokens.  Words score positive and tags negative, each tag by how much rarer it is
inside known articles than around them, so the best contiguous stretch is the article and one linear
scan finds it.  The weights come from pages that label their own article with ``<article>`` or
``<main>``; they then hold for pages that don't.

What a page sets apart by markup (menus, forms, adverts, reader comments and the like) holds no
main text wherever it stands, so it neither scores nor comes out.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from math import log
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.session import cut_lineage

TOKEN = re.compile(
    r"""(?P<hidden><!--.*?(?:-->|\Z)|<(?P<raw>script|style|template|noscript|textarea|title|svg|iframe)\b.*?(?:</(?P=raw)[^<>]*>|\Z))
      | <(?P<end>/?)(?P<name>[a-z][a-z0-9-]*)(?P<more>(?:"[^"<>]*"|'[^'<>]*'|[^<>"'])*+)> | <[!?][^<>]*>""",
    re.S | re.I | re.X)
NAMING = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
WORD = re.compile(r"[^\W_]+")
ARTICLE = ("article", "main")
#: Elements that set things apart from the main text, and words that say so in a class, id or role.
APART = frozenset("head nav aside footer form button select dialog menu".split())
APART_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer masthead menu modal nav navbar navigation newsletter notice popup promo related share sharing "
    "sidebar social sponsored subscribe toolbar widget".split())
#: Elements inside a line of text; all others end a block.
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strong "
                   "sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
UNKNOWN_TAG = -0.3
LEAST_COST = 0.01


class Token(NamedTuple):
    """A tag (``name`` as in ``p`` or ``/p``) or a run of text between tags, with its words."""

    name: str
    text: str
    words: int
    apart: bool


def read_tokens(page: str) -> list[Token]:
    """The tags and texts of a page in order, without what a browser never shows."""
    tags, texts, names, at = [], [], [], 0
    for match in TOKEN.finditer(page):
        if match.start() > at:
            tags.append("")
            texts.append(html.unescape(page[at:match.start()]))
            names.append(())
        at = match.end()
        if match["name"]:
            tags.append(match["end"] + match["name"].lower())
            texts.append("")
            called = () if match["end"] or not match["more"] else NAMING.findall(match["more"])
            names.append([w for values in called for w in WORD.findall("".join(values).lower())])
    if at < len(page):
        tags.append("")
        texts.append(html.unescape(page[at:]))
        names.append(())
    words = [len(text.split()) for text in texts]
    return [Token(*token) for token in zip(tags, texts, words, _set_apart(tags, names, words))]


def _set_apart(tags: list[str], names: list, words: list[int]) -> list[bool]:
    """Which tokens stand in elements that hold no main text.

    An element needs its end tag to count.  One that is only named so, but holds the article or
    over nine tenths of the page's words, is a frame around everything.
    """
    before = [0]
    for n in words:
        before.append(before[-1] + n)
    opened: dict[str, list[int]] = {}
    change, articles, last_article = [0] * (len(tags) + 1), 0, -1
    for at, tag in enumerate(tags):
        if tag.startswith("/"):
            start = opened[tag[1:]].pop() if opened.get(tag[1:]) else None
            if start is None:
                continue
            kind = tag[1:]
            named = not APART_NAMES.isdisjoint(names[start]) and kind not in ("html", "body", *ARTICLE)
            frame = last_article > start or 10 * (before[at] - before[start]) > 9 * before[-1]
            if kind in APART or (kind == "header" and not articles) or (named and not frame):
                change[start] += 1
                change[at + 1] -= 1
            articles -= kind in ARTICLE
        elif tag and tag not in VOID:
            opened.setdefault(tag, []).append(at)
            if tag in ARTICLE:
                articles, last_article = articles + 1, at
    depth, apart = 0, []
    for step in change[:-1]:
        depth += step
        apart.append(depth > 0)
    return apart


def labelled_counts(tokens: list[Token]) -> tuple[Counter, Counter]:
    """Tags inside and around the article of a page that labels exactly one; else nothing."""
    edges = [i for i, t in enumerate(tokens) if t.name.removeprefix("/") in ARTICLE]
    if len(edges) != 2 or tokens[edges[1]].name != "/" + tokens[edges[0]].name:
        return Counter(), Counter()
    first, last = edges
    inside = Counter(t.name for t in tokens[first + 1:last] if t.name and not t.apart)
    around = Counter(t.name for t in [*tokens[:first + 1], *tokens[last:]] if t.name and not t.apart)
    return inside, around


def best_stretch(scores: list[float]) -> tuple[int, int]:
    """Start and end of the contiguous scores with the largest positive sum, the first if several tie."""
    best, found, total, start = 0.0, (0, 0), 0.0, 0
    for at, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, at
        total += score
        if total > best:
            best, found = total, (start, at + 1)
    return found


def main_text(page: str, weights: dict[str, float]) -> str:
    """The text of the best stretch; blocks and white space inside them are set apart by one space."""
    tokens = read_tokens(page)
    first, last = best_stretch([0.0 if t.apart else weights.get(t.name, UNKNOWN_TAG) if t.name else t.words
                                for t in tokens])
    return " ".join("".join(
        t.text if not t.name and not t.apart else "" if t.name.removeprefix("/") in INLINE else " "
        for t in tokens[first:last]).split())


def train_tag_weights(pages: DataFrame) -> dict[str, float]:
    """What each tag costs, from the ``html`` of all pages that label their article.

    A cost is the log ratio of the tag's shares inside and around articles, and never a gain.  Tags
    that make up less than a hundred-thousandth are left out, so at most that many are collected.
    Without labelled pages every tag costs ``UNKNOWN_TAG``.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inside, around = Counter(), Counter()
        for batch in batches:
            for page in batch.column(0):
                more = labelled_counts(read_tokens(page.as_py() or ""))
                inside.update(more[0])
                around.update(more[1])
        tags = sorted(inside | around)
        yield pa.RecordBatch.from_arrays(
            [pa.array(tags, pa.string()), *[pa.array([c[t] for t in tags], pa.int64()) for c in (inside, around)]],
            ["tag", "inside", "around"])

    counts = cut_lineage(pages.select("html").mapInArrow(count, "tag string, inside long, around long")
                         .groupBy("tag").agg(F.sum("inside").alias("inside"), F.sum("around").alias("around")))
    inside, around = counts.agg(F.sum("inside"), F.sum("around")).first()
    if not inside or not around:
        return {}
    common = counts.where((F.col("inside") + F.col("around")) * 100_000 >= inside + around).collect()
    return {r["tag"]: min(-LEAST_COST, log((r["inside"] + 0.5) / inside) - log((r["around"] + 0.5) / around))
            for r in common}


def extract_main_text(page: Column, weights: dict[str, float]) -> Column:
    """Main text of each page; empty for null pages and those without words."""
    shipped = SparkSession.active().sparkContext.broadcast(weights)

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py() or "", shipped.value) for p in pages], pa.string())

    return extract(page)

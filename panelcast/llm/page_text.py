"""Main text of web pages by a vote on container paths.

Pages of a host share templates.  Every page votes for the containers that hold
all its text outside of links, with what lies in them, and the main text is the
innermost container that nearly all pages of the host voted for.  A page whose
own menus or notices outweigh a short article is thereby read like its neighbours.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from os.path import commonprefix
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.llm.urls import url_parts
from panelcast.sources.reports import read_table
from panelcast.storage import stored

_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(?P<raw>script|style|noscript|template|textarea|title|svg|iframe)\b[^>]*+>.*?(?:</(?P=raw)\s*+>|\Z)"
    r"|(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*+)(?P<attributes>(?:[^'\">]++|\"[^\"]*+\"|'[^']*+')*+|[^>]*+)(?:>|\Z)"
    r"|[!?/][^>]*+(?:>|\Z))", re.IGNORECASE | re.DOTALL)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo br cite code data del dfn em font i img ins kbd label mark q s samp small span "
                    "strike strong sub sup time tt u var wbr".split())
_CONTAINERS = frozenset("html body main article section div table tbody tr td center".split())
# Elements that end an open paragraph or list item need no closing tag of it.
_CLOSED_BY_BLOCKS = frozenset("p li dt dd option".split())
_ASIDE_TAGS = frozenset("head nav header footer aside form button select dialog menu".split())
_ASIDE_NAMES = frozenset("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies "
                         "footer form header menu nav navigation newsletter notice popup promo related reply replies "
                         "share sidebar social sponsored subscribe toolbar widget".split())
# Within an article these also name its own parts, such as a table of share prices; what counts there is whether it's links.
_LINK_LISTS = frozenset("breadcrumb breadcrumbs header menu nav navigation related share social toolbar widget".split())
_ADVERTS = frozenset("ad ads advert advertisement sponsored".split())
# A class such as has-sidebar tells what is in an element, not what it is.
_STATES = re.compile(r"(?<![^\s])(?:has|no|not|with|without|hide|show)[-_]\S+")
# The share of a host's pages that has to vote for a container, and the levels of nesting that are voted on.
AGREEMENT, LEVELS = 0.75, 100


class Block(NamedTuple):
    """A run of text, the path of its container, whether that is an article, its linked characters, and its aside."""

    path: str
    settled: bool
    text: str
    linked: int
    aside: int

    @property
    def weight(self) -> int:
        return max(0, len(self.text) - 2 * self.linked)


class Aside:
    """An element that is left out unless it turns out to enclose the article; number 0 stands for the page."""

    def __init__(self, parent: int, tag: str, never: bool, depth: int, if_links: bool = False):
        self.parent, self.tag, self.never, self.depth, self.if_links = parent, tag, never, depth, if_links
        self.titled, self.own, self.all = False, 0, 0


def _names(attributes: str) -> tuple[list[str], frozenset[str]]:
    """The words of an element's class, id and role, without numbers, and those that name something aside."""
    if not attributes:
        return [], frozenset()
    found = " ".join("".join(match) for match in _NAMES.findall(attributes)).lower()
    return re.findall(r"[a-z]+", found), _ASIDE_NAMES.intersection(re.findall(r"[a-z]+", _STATES.sub("", found)))


def _with_own_parts(asides: list[Aside], blocks: list[Block]) -> list[Block]:
    """The blocks, with parts of the article that are only named like lists of links counted to what encloses them."""
    sizes = [[0, 0] for _ in asides]
    for block in blocks:
        sizes[block.aside][0] += len(block.text)
        sizes[block.aside][1] += block.linked
    owners = [0]
    for i, aside in enumerate(asides[1:], 1):
        aside.parent = owners[aside.parent]
        part = aside.if_links and 2 * sizes[i][1] <= sizes[i][0]
        owners.append(aside.parent if part else i)
        asides[owners[i]].titled |= aside.titled
    return [block._replace(aside=owners[block.aside]) for block in blocks]


def _enclosing(asides: list[Aside], blocks: list[Block]) -> set[int]:
    """The page and those of its ``asides`` that enclose the article, such as a form around everything.

    The article is in an aside if that has more text than the page outside of all
    asides, and also has the title, an article element or, as a form, most of the
    text; or if there is no other text, and then in an outer one rather than in its parts.
    """
    for block in blocks:
        asides[block.aside].own += block.weight
    for aside in reversed(asides):
        aside.all += aside.own
        if aside.parent >= 0:
            asides[aside.parent].all += aside.all
    page = asides[0]

    def telling(aside: Aside) -> bool:
        return aside.titled or aside.tag == "form" and 2 * aside.all > page.all

    found = [(telling(aside), 0 if telling(aside) else -aside.depth, aside.own, -i) for i, aside in enumerate(asides)
             if i and not aside.never and aside.own > page.own and (telling(aside) or not page.own)]
    at, kept = -max(found)[-1] if found else 0, {0}
    while at > 0:
        kept.add(at)
        at = asides[at].parent
    return kept


def page_blocks(html: str | None) -> list[Block]:
    """The text blocks of a page in order, without menus, forms, notices, comments and the like."""
    html = html or ""
    blocks: list[Block] = []
    pieces: list[str] = []
    asides = [Aside(-1, "", False, 0)]
    # Open elements: tag, the path of their container, whether that is settled, the number of their aside.
    stack = [("", "", False, 0)]
    linked = links = at = 0
    # Open inline elements from an advert inwards.
    advert: list[str] = []

    def finish() -> None:
        nonlocal linked
        if pieces:
            text = " ".join("".join(pieces).split())
            if text:
                _, path, settled, aside = stack[-1]
                blocks.append(Block(path, settled, text, linked, aside))
            pieces.clear()
        linked = 0

    for markup in _MARKUP.finditer(html):
        if markup.start() > at and not advert and not asides[stack[-1][3]].never:
            piece = unescape(html[at:markup.start()])
            pieces.append(piece)
            linked += len(piece) if links else 0
        at = markup.end()
        if not markup["tag"]:
            continue
        tag = markup["tag"].lower()
        if tag == "br":
            pieces.append(" ")
        elif tag not in _INLINE:
            finish()
            advert.clear()
        if tag == "a":
            links = not markup["end"]
        if tag in _VOID:
            continue
        if tag in _INLINE:
            if not markup["end"]:
                if advert or not _ADVERTS.isdisjoint(_names(markup["attributes"])[1]):
                    advert.append(tag)
            elif tag in advert:
                while advert.pop() != tag:
                    pass
            continue
        if markup["end"]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            if depth:
                del stack[depth:]
            continue
        if stack[-1][0] in _CLOSED_BY_BLOCKS and (stack[-1][0] == "p" or stack[-1][0] == tag):
            stack.pop()
        _, path, settled, aside = stack[-1]
        names, aside_names = _names(markup["attributes"])
        # The page's own frame and its article are never aside, whatever they are called.
        frame = tag in ("html", "body", "main") or tag == "article" and "comment" not in names
        aside_tag = tag in _ASIDE_TAGS and not (tag == "header" and settled)
        if not frame and (aside_tag or aside_names) and not asides[aside].never:
            if_links = settled and not aside_tag and aside_names <= _LINK_LISTS
            asides.append(Aside(aside, tag, aside_tag and tag != "form", asides[aside].depth + 1, if_links))
            aside = len(asides) - 1
        elif tag == "h1" or frame and tag in ("main", "article"):
            asides[aside].titled = True
        if tag in _CONTAINERS and not settled:
            path = f"{path}>{'.'.join([tag, *names])}"
            settled = tag in ("main", "article")
        stack.append((tag, path, settled, aside))
    if not advert and not asides[stack[-1][3]].never:
        pieces.append(unescape(html[at:]))
    finish()
    blocks = _with_own_parts(asides, blocks)
    kept = _enclosing(asides, blocks)
    return [block for block in blocks if block.aside in kept]


def full_containers(blocks: list[Block]) -> list[str]:
    """The paths of the containers that hold all text outside of links, from the page inwards.

    If most of the text is in articles, only these count.
    """
    counted = [block for block in blocks if block.weight] or blocks
    articles = [block for block in counted if block.settled]
    if articles and 2 * sum(block.weight for block in articles) >= sum(block.weight for block in counted):
        counted = articles
    steps = commonprefix([path.split(">") for path in {block.path for block in counted}])[:LEVELS]
    return [">".join(steps[:i + 1]) for i in range(len(steps))]


def main_text(html: str | None, winner: str | None) -> str:
    """All blocks in the winning container, or in the page's own innermost full one if it has no such container."""
    blocks = page_blocks(html)

    def within(path: str | None) -> list[str]:
        return [] if path is None else [block.text for block in blocks if f"{block.path}>".startswith(f"{path}>")]

    return "\n".join(within(winner) or within(next(reversed(full_containers(blocks)), None)))


@F.pandas_udf(T.ArrayType(T.StringType()))
def _votes(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in pages:
        yield batch.map(lambda html: full_containers(page_blocks(html)), na_action=None)


@F.pandas_udf(T.StringType())
def _main_text(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    for pages, winners in batches:
        yield pd.Series([main_text(html, winner) for html, winner in zip(pages, winners)], dtype=object)


def extracted_pages(pages: DataFrame) -> DataFrame:
    """One row per page: ``page_id, url, text``.

    Null, empty and text-free pages have an empty text.  Pages without a host
    have no neighbours and follow their own innermost full container.  Repeated
    rows are extracted alike.
    """
    hosted = pages.select("page_id", "url", "html", url_parts(F.col("url"))[0].alias("host"))
    votes = stored(hosted.where("host != ''").select("host", F.explode(_votes("html")).alias("path")).groupBy(
        "host", "path").agg(F.count("*").alias("votes")), "container-votes")
    # Every page with text votes for itself, path ''.  Containers with so many votes lie in each other.
    voters = votes.where("path = ''").select("host", F.col("votes").alias("voters"))
    agreed = votes.join(voters, "host").where(F.col("votes") >= AGREEMENT * F.col("voters"))
    winners = stored(agreed.groupBy("host").agg(F.max_by("path", F.char_length("path")).alias("path")), "host-containers")
    return hosted.join(winners, "host", "left").select("page_id", "url", _main_text("html", "path").alias("text"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all pages of a folder of tables."""
    return extracted_pages(read_table(spark, folder, "pages")).withColumn(
        "n_chars", F.char_length("text").cast("long"))

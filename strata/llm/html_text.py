"""Main text of web pages by consensus of the pages of a host.

Every page scores its containers: how much of its running text a container holds and how little else.
Pages then vote on the containers' paths (tags and classes, digits generalised), one ballot per
host counted by Spark. In a second pass each page gives the text of the containers on its host's
winning path, so an odd page follows the layout of its host; a page that has little of its text there, or
no host, uses its own best container.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|iframe|title|object|canvas)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<svg\b[^>]*(?<!/)>.*?(?:</svg\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<(/?)([a-z][^\s/>]*)([^>]*)>"
    r"|<[!?][^>]*>", re.S | re.I)
_NAMED = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORD = re.compile(r"[A-Za-z]+")

#: Tags inside a line of text.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small "
                   "span strike strong sub sup svg time tt u var wbr".split())
#: Tags that hold other blocks and can be the home of an article.
CONTAINERS = frozenset("body main article section div td center".split())
#: Tags without an end tag, and head, whose end tag may be left out: all in it is skipped by itself.
VOID = frozenset("area base col embed head hr input link meta param source track".split())
#: A new one of these ends an open one of the same group.
ENDED_BY_NEXT = {tag: group for group in (
    frozenset("p h1 h2 h3 h4 h5 h6".split()), frozenset(["li"]), frozenset(["dt", "dd"]), frozenset(["td", "th"]),
    frozenset(["tr"]), frozenset(["option"])) for tag in group}
#: Tags and words of class, id or role that mark everything but the article.
SIDE_TAGS = frozenset("nav footer aside form menu dialog button select header".split())
SIDE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies copyright disqus footer login masthead menu nav navbar navigation newsletter notice notices popup "
    "promo promotion related replies respond share sharing sidebar signup social sponsor sponsored subscribe "
    "toolbar widget header".split())
#: Those of side matter that often is longer than the article.
REPLY_WORDS = frozenset("comment comments disqus replies respond".split())
#: Side tags that some pages put around everything.
WRAPPERS = frozenset("form header".split())
#: A marked container is a wrapper if the text outside of marked ones is less than this share of its own.
OUTSIDE, OUTSIDE_REPLIES = 0.25, 0.02
#: Least share of a page's running text on its host's winning path for the page to follow it.
FAIR_SHARE = 1 / 3


@dataclass
class _Box:
    tag: str
    path: str
    depth: int
    parent: int
    mark: str  # why it may be side matter: "", "tag", "word" or "reply"
    article: bool
    side: bool = False
    holds_main: bool = False


@dataclass
class ParsedPage:
    """Containers of a page, and its text blocks as (container, text, characters in links)."""

    boxes: list[_Box]
    blocks: list[tuple[int, str, int]]


def _mark(tag: str, names: list[tuple[str, str]], in_article: bool) -> str:
    """Why an element may be side matter, by its tag and its names; the page's main parts never are."""
    if tag in ("html", "body", "main"):
        return ""
    if tag in SIDE_TAGS and not (tag == "header" and in_article):
        return "word" if tag in WRAPPERS else "tag"
    if tag == "article":  # its classes tell of its subjects and parts, as in "comments-open"
        words = {w.lower() for _, value in names for w in value.split()}
    else:
        words = {w.lower() for _, value in names for w in _WORD.findall(value)}
    words &= SIDE_WORDS - {"header"} if in_article else SIDE_WORDS
    return "" if not words else "word" if words.isdisjoint(REPLY_WORDS) else "reply"


def _settle_sides(page: ParsedPage) -> None:
    """Decide which marked containers are side matter; names such as "has-sidebar" also mark wrappers of the article."""
    boxes = page.boxes
    nearest, shut = [0] * len(boxes), [False] * len(boxes)
    for k in range(1, len(boxes)):
        nearest[k] = k if boxes[k].mark else nearest[boxes[k].parent]
        shut[k] = shut[boxes[k].parent] or boxes[k].mark == "tag"
    held, own = [0] * len(boxes), [0] * len(boxes)
    for box, words, links in page.blocks:
        if not shut[box]:
            held[box] += max(0, len(words) - links)
            own[nearest[box]] += max(0, len(words) - links)
    for k in range(len(boxes) - 1, 0, -1):
        held[boxes[k].parent] += held[k]
    outside = own[0]
    for k in range(1, len(boxes)):
        box = boxes[k]
        box.side = boxes[box.parent].side or box.mark != ""
        if box.side and box.mark in ("word", "reply") and not boxes[box.parent].side:
            limit = OUTSIDE if box.mark == "word" else OUTSIDE_REPLIES
            if box.holds_main or (2 * held[k] > held[0] and outside < limit * held[k]):
                box.side = False
                outside += own[k]


def parse_page(source: str) -> ParsedPage:
    """Split a page into text blocks, each under its nearest container; broken markup is allowed."""
    boxes = [_Box("", "", 0, -1, "", False)]
    stack: list[tuple[str, int]] = [("", 0)]
    blocks: list[tuple[int, str, int]] = []
    pieces: list[str] = []
    links, in_link = 0, False

    def end_block() -> None:
        nonlocal links
        if pieces:
            text = " ".join(html.unescape("".join(pieces)).split())
            if text:
                blocks.append((stack[-1][1], text, links))
            pieces.clear()
        links = 0

    at = 0
    for m in _TOKEN.finditer(source):
        if m.start() > at:
            pieces.append(source[at:m.start()])
            links += (m.start() - at) * in_link
        at = m.end()
        closing, tag, attributes = (m[2], m[3], m[4]) if m[3] else (m[5], m[6], m[7])
        if not tag:
            continue
        tag = tag.lower()
        if tag in INLINE:
            if tag == "a":
                in_link = not closing
            elif tag == "br":
                pieces.append(" ")
            continue
        end_block()
        if tag in VOID:
            continue
        if closing:
            for k in range(len(stack) - 1, 0, -1):
                if stack[k][0] == tag:
                    del stack[k:]
                    break
            continue
        group = ENDED_BY_NEXT.get(tag)
        if group and stack[-1][0] in group:
            stack.pop()
        elif stack[-1][0] == "p":
            stack.pop()
        above = boxes[stack[-1][1]]
        names = [(k.lower(), a or b or c) for k, a, b, c in _NAMED.findall(attributes)] if "=" in attributes else []
        mark = _mark(tag, names, above.article)
        box = stack[-1][1]
        if tag in CONTAINERS or mark:
            shown = "".join("." + re.sub(r"\d+", "#", c) for k, value in names if k == "class" for c in sorted(value.split()))
            box = len(boxes)
            boxes.append(_Box(tag, f"{above.path}/{tag}{shown}", above.depth + 1, stack[-1][1], mark,
                              above.article or tag in ("article", "main")))
            if tag == "main":
                up = box
                while up > 0 and not boxes[up].holds_main:
                    boxes[up].holds_main = True
                    up = boxes[up].parent
        stack.append((tag, box))
    pieces.append(source[at:])
    end_block()
    page = ParsedPage(boxes, blocks)
    _settle_sides(page)
    return page


def score_containers(page: ParsedPage) -> dict[int, float]:
    """Score of every container that holds running text, from 0 to 1.

    The share of the page's running text inside it times the share of running text in all it holds. A
    container counts half if one container in it has nearly all of its text, as that is the closer fit.
    An ``article`` or ``main`` element and what it holds never does: the headline, lead and closing
    paragraphs beside the inner container belong to the article.
    """
    text, other = [0] * len(page.boxes), [0] * len(page.boxes)
    for box, words, links in page.blocks:
        good = 0 if page.boxes[box].side else max(0, len(words) - links)
        text[box] += good
        other[box] += len(words) - good
    for k in range(len(page.boxes) - 1, 0, -1):
        text[page.boxes[k].parent] += text[k]
        other[page.boxes[k].parent] += other[k]
    outer = {page.boxes[k].parent for k in range(1, len(page.boxes)) if text[k] > 0.9 * text[page.boxes[k].parent]
             and not page.boxes[page.boxes[k].parent].article}
    return {k: text[k] / text[0] * text[k] / (text[k] + other[k]) * (0.5 if k in outer else 1)
            for k in range(len(page.boxes)) if text[k] and not page.boxes[k].side}


def main_text(page: ParsedPage, path: str | None) -> str:
    """Text of the containers on ``path``, or of the page's best one if they hold under ``FAIR_SHARE`` of its running text."""
    scores = score_containers(page)
    if not scores:
        return ""

    def inside(chosen: set[int]) -> list[tuple[int, str, int]]:
        within = [False] * len(page.boxes)
        for k, box in enumerate(page.boxes):
            within[k] = k in chosen or (box.parent >= 0 and within[box.parent])
        return [block for block in page.blocks if within[block[0]] and not page.boxes[block[0]].side]

    def running(blocks: list[tuple[int, str, int]]) -> int:
        return sum(max(0, len(text) - links) for _, text, links in blocks)

    shown = inside({k for k in scores if page.boxes[k].path == path})
    if not shown or running(shown) < FAIR_SHARE * running(inside({0})):
        shown = inside({max(scores, key=lambda k: (scores[k], page.boxes[k].depth, -k))})
    return "\n".join(text for _, text, _ in shown)


def _ballots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        votes: dict[tuple[str, str, int], float] = {}
        for host, source in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            page = parse_page(source or "")
            best: dict[tuple[str, str, int], float] = {}
            for k, score in score_containers(page).items():
                key = (host, page.boxes[k].path, page.boxes[k].depth)
                best[key] = max(best.get(key, 0.0), score)
            for key, score in best.items():
                votes[key] = votes.get(key, 0.0) + score
        columns = list(zip(*votes)) or [[], [], []]
        yield pa.RecordBatch.from_arrays(
            [pa.array(columns[0], pa.string()), pa.array(columns[1], pa.string()), pa.array(columns[2], pa.int32()),
             pa.array(list(votes.values()), pa.float64())], names=["host", "path", "depth", "votes"])


def _texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(parse_page(source or ""), path)
                 for source, path in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
            names=["page_id", "url", "text", "n_chars"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The article of every page: ``page_id``, ``url``, ``text`` and ``n_chars`` (code points).

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored. Character references are
    decoded, white space inside a block becomes one space, and blocks are joined by line feeds in
    page order. A null or empty page, or one without running text, gives an empty text. Pages with a
    null url, or one without a host, have no vote and are judged by themselves.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    ballots = pages.where("host <> ''").select("host", "html").mapInArrow(_ballots, "host string, path string, depth int, votes double")
    winners = (
        ballots.groupBy("host", "path", "depth").agg(F.sum("votes").alias("votes"))
        .groupBy("host").agg(F.max(F.struct(F.round("votes", 6), "depth", "path")).alias("best"))
        .select("host", F.col("best.path").alias("path"))
    )
    return (pages.join(winners, "host", "left").select("page_id", "url", "html", "path")
            .mapInArrow(_texts, "page_id long, url string, text string, n_chars long"))

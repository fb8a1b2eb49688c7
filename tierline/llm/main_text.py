"""Main text of web pages, by the maximum-scoring stretch of a page.

A page is read as a sequence of words and tags. Words score above zero and tags below, so
the stretch with the highest sum is where much is said with little markup. How much a word
counts depends on the element it stands in, and how much a tag costs on its name. These
weights are learned from pages whose authors marked the article with an ``article`` or
``main`` element. Menus, adverts, forms, comments and the like score nothing and are left
out of the text, also inside the stretch.
"""

from __future__ import annotations

import html as references
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Elements that never hold article text.
_ASIDE_TAGS = frozenset(
    "head title nav footer aside form dialog menu script style noscript template iframe object svg canvas "
    "button select option textarea noembed noframes xmp audio video".split()
)
# Words in a class, id or role that mark an element as something beside the article.
_ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent "
    "gdpr notice notices menu nav navbar navigation breadcrumb breadcrumbs sidebar footer comment comments disqus "
    "respond replies share sharing social related recommended newsletter subscribe subscription popup modal overlay "
    "login signup search toolbar pagination pager complementary contentinfo".split()
)
# Elements whose content is no markup, up to their closing tag.
_RAW_TAGS = frozenset("script style textarea title iframe noembed noframes xmp".split())
_EMPTY_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
_WHOLE_TAGS = frozenset("html body main article".split())

_NAME = re.compile(r"/?[a-zA-Z][^\s/>]*")
_VALUE_OR_END = re.compile(r"""=\s*(["'])|>""")
_MARKS = re.compile(r"""(?:^|[\s"'])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_MARK_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def tags_and_texts(page: str) -> Iterator[tuple[str, str, str]]:
    """A page as (tag, attributes, text after it); ``/p`` closes ``p``, and "" stands for no tag.

    Comments and the content of scripts and styles are skipped. As in a browser, one that is
    never closed reaches to the end of the page. Every character is looked at a few times
    only, however broken the page is.
    """
    first, *parts = page.split("<")
    yield "", "", first
    tag, until = "", ""  # until: what ends the comment, script or quoted value being read
    for part in parts:
        at = 0
        if until == "-->":
            at = part.find("-->")
            if at >= 0:
                until = ""
                yield "", "", part[at + 3 :]
            continue
        if until in ("'", '"'):
            at = part.find(until) + 1
            if not at:
                continue
            until = ""
        elif until and not re.match(until + r"(?![a-z0-9])", part, re.IGNORECASE):
            continue
        else:
            until = ""
            name = _NAME.match(part)
            if not name:
                if part.startswith("!--"):
                    at = part.find("-->", 1)
                    if at < 0:
                        until = "-->"
                    else:
                        yield "", "", part[at + 3 :]
                elif part[:1] in ("!", "?", "/"):
                    yield "", "", part.partition(">")[2]
                else:
                    yield "", "", "<" + part
                continue
            tag, at = name[0].lower(), name.end()
        start, end = at, len(part)
        while found := _VALUE_OR_END.search(part, at):
            if not found[1]:
                end = found.start()
                break
            at = part.find(found[1], found.end()) + 1
            if not at:
                until = found[1]
                break
        if not until:
            yield tag, part[start:end], part[end + 1 :]
            if tag in _RAW_TAGS:
                until = "/" + tag


@dataclass(slots=True)
class Piece:
    """A tag, or the text up to the next tag."""

    tag: str  # "" for a text
    text: str
    place: str  # the innermost element that is no inline element
    aside: bool  # belongs to something beside the article
    marked: int  # 2 inside an article element, 1 inside a main element, else 0
    block: int


def pieces(page: str) -> list[Piece]:
    """The page's tags and texts in order, each with the place it stands in."""
    out: list[Piece] = []
    held: list[tuple[str, str, bool, int]] = [("", "", False, 0)]  # open elements: name, place, aside, marked
    open_tags: Counter[str] = Counter()
    block = 0
    for tag, attributes, text in tags_and_texts(page):
        name = tag.removeprefix("/")
        if tag and name not in _INLINE_TAGS:
            block += 1
        # A paragraph ends where the next block begins, a list entry where the next one does.
        while tag == name and name not in _INLINE_TAGS and held[-1][1] in ("p", name if name == "li" else "p"):
            closed = ""
            while closed not in ("p", "li"):
                closed = held.pop()[0]
                open_tags[closed] -= 1
        _, place, aside, marked = held[-1]
        if tag.startswith("/"):
            out.append(Piece(tag, "", place, aside, marked, block))
            if open_tags[name]:
                closed = ""
                while closed != name:
                    closed = held.pop()[0]
                    open_tags[closed] -= 1
        elif tag:
            marked = max(marked, {"article": 2, "main": 1}.get(name, 0))
            if not aside:
                words = set()
                if name not in _WHOLE_TAGS and attributes:
                    given = " ".join("".join(m) for m in _MARKS.findall(attributes))
                    words = {w.lower() for w in _MARK_WORD.findall(given)}
                aside = name in _ASIDE_TAGS or not words.isdisjoint(_ASIDE_WORDS)
                aside = aside or (not marked and (name == "header" or "header" in words))
            if name not in _INLINE_TAGS:
                place = name
            out.append(Piece(tag, "", place, aside, marked, block))
            if name == "br":
                out.append(Piece("", " ", held[-1][1], held[-1][2], held[-1][3], block))
            elif name not in _EMPTY_TAGS:
                held.append((name, place, aside, marked))
                open_tags[name] += 1
        if text:
            _, place, aside, marked = held[-1]
            out.append(Piece("", references.unescape(text), place, aside, marked, block))
    return out


# The score of a word and of a tag where nothing was learned, and the widest that is learned.
_WORD, _TAG, _WIDEST = 1.0, -1.0, 3.0
# A tag on a page that marks its article: hardly a sign against what the mark holds.
_MARKED_TAG = -0.01


@dataclass
class Weights:
    """Scores of words by the element they stand in, and of tags by name."""

    words: dict[str, float]
    tags: dict[str, float]


def _own_mark(page: list[Piece]) -> int:
    """2 if the page has an article element with text, 1 if only a main element has some, else 0."""
    return max((p.marked for p in page if p.text.strip() and not p.aside), default=0)


def main_text(page: str, weights: Weights) -> str:
    """The blocks of the best-scoring stretch, one a line; "" if no word scores."""
    read = pieces(page)
    mark = _own_mark(read)
    best = total = 0.0
    first, last, start = 0, -1, 0
    for i, p in enumerate(read):
        left_out = p.aside or p.marked < mark
        if p.tag and mark:
            score = _MARKED_TAG
        elif p.tag:
            score = _TAG if left_out else weights.tags.get(p.tag.removeprefix("/"), _TAG)
        elif left_out:
            score = 0.0
        else:
            score = len(p.text.split()) * weights.words.get(p.place, _WORD)
        if total <= 0:
            total, start = 0.0, i
        total += score
        if total > best:
            best, first, last = total, start, i
    blocks: dict[int, list[str]] = {}
    for p in read[first : last + 1]:
        if p.text and not p.aside and p.marked >= mark:
            blocks.setdefault(p.block, []).append(p.text)
    lines = (" ".join("".join(texts).split()) for texts in blocks.values())
    return "\n".join(line for line in lines if line)


def learn(pages: DataFrame, examples: int = 2000) -> Weights:
    """Weights from pages (html) with an ``article`` or ``main`` element.

    About ``examples`` of them are used, picked by a hash of the page, or all if there are
    fewer. A word's weight is the logarithm of how much oftener words in such an element
    stand inside the marked part than outside, a tag's likewise, but always below zero. Without
    such pages every word scores 1 and every tag -1.
    """

    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[tuple[str, str, bool]] = Counter()
        for f in frames:
            for page in f["html"]:
                read = pieces(page)
                mark = _own_mark(read)
                for p in read if mark else ():
                    # The marks themselves stay hidden: pages without them are to be scored.
                    if not p.aside and p.place not in _WHOLE_TAGS:
                        key = ("tag", p.tag.removeprefix("/")) if p.tag else ("word", p.place)
                        seen[*key, p.marked >= mark] += 1 if p.tag else len(p.text.split())
        rows = [(*key, n) for key, n in seen.items()]
        yield pd.DataFrame(rows, columns=["kind", "name", "inside", "n"])

    marked = pages.select("html").where(F.lower("html").rlike("<(article|main)[\\s>]"))
    share = min(1.0, examples / max(marked.count(), 1))
    picked = marked.where(F.pmod(F.xxhash64("html"), F.lit(1_000_000)) < share * 1_000_000)
    counts = picked.mapInPandas(counted, "kind string, name string, inside boolean, n bigint")
    # Names repeat on most pages, and the pages are a bounded sample; rarer names keep the default.
    sums = counts.groupBy("kind", "name").agg(
        F.sum(F.when(F.col("inside"), F.col("n")).otherwise(0)).alias("inside"), F.sum("n").alias("n")
    )
    weights = Weights({}, {})
    for kind, name, inside, n in sums.where("n >= 20").collect():
        odds = max(-_WIDEST, min(_WIDEST, math.log((inside + 1) / (n - inside + 1))))
        if kind == "word":
            weights.words[name] = odds
        else:
            weights.tags[name] = min(-0.1, odds)
    return weights


def extract(pages: DataFrame, weights: Weights) -> DataFrame:
    """``page_id``, ``url``, main ``text`` and its length ``n_chars`` for every row of ``pages``.

    A null or empty page has the text "". Repeated rows stay repeated, other columns are
    ignored, an empty table gives no rows. Character references are decoded, white space
    inside a block becomes one space, and blocks are joined by a line feed.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            texts = pd.Series([main_text(page, weights) for page in f["html"]], dtype=object)
            yield pd.DataFrame({"page_id": f["page_id"], "url": f["url"], "text": texts, "n_chars": texts.map(len)})

    rows = pages.select(F.col("page_id").cast("bigint"), F.col("url"), F.coalesce("html", F.lit("")).alias("html"))
    return rows.mapInPandas(run, "page_id bigint, url string, text string, n_chars bigint")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, with weights learned from the pages that mark theirs."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return extract(pages, learn(pages))

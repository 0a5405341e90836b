"""Main text of web pages, by deducing the template that the pages of one host share.

Tags and blocks of text that occur equally often on every page of a host form an equivalence
class.  Classes that occur once per page are the template; the slots between their tokens hold
what differs.  Of the template's elements, the one that holds the host's running text is the
article's place.  What its slots hold, without menus, notices and the like, is the page's text.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import blake2b
from html import unescape
from itertools import chain
from typing import NamedTuple
from zlib import crc32

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import RunFolder, read_table, text_slices

#: Share of a host's pages that the frame's tags are on.
LEAST_SUPPORT = 0.5
#: The same for blocks of text, of the pages with an article, and the pages it takes to tell a
#: template's text from a chance repeat.
TEXT_SUPPORT = 0.9
LEAST_PAGES = 3
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"
    r"""|<(/?)([a-zA-Z][\w:-]*)((?:[^<>"']|"[^"]*"|'[^']*')*)>""", re.S | re.I,
)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that are no part of an article around them, and words of which a class, id or role that says the same is made.
ASIDE_TAGS = set("head nav footer aside form button select option dialog menu object audio video canvas".split())
#: Those that can't hold an article either; a form or a "content-sidebar-wrap" can.
CLOSED_TAGS = ASIDE_TAGS - {"form"}
ASIDE_WORDS = set(
    "ad ads advert advertisement adverts advertising sponsor sponsored promo banner cookie cookies consent notice notices alert popup modal "
    "nav navbar navigation menu breadcrumb breadcrumbs sidebar footer masthead toolbar pagination pager "
    "comment comments disqus respond replies share sharing social related recommended newsletter subscribe signup login search widget".split()
)
ARTICLE_WORDS = set("article main content post entry story body text".split())
#: Words that say nothing about what an element holds: "comment-list" is like "comments", but "share-price" isn't like "share".
LAYOUT_WORDS = ARTICLE_WORDS | set(
    "section box bar list item items block container wrapper wrap area slot inner outer link links button buttons icon icons form title header heading "
    "top bottom left right primary secondary site page global user reader readers social fixed sticky small large no has is js c".split()
)
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
#: Elements whose text introduces what follows, even where all pages of a host repeat it.
LABELS = HEADINGS | set("th dt caption figcaption legend summary".split())


@dataclass(slots=True)
class Element:
    """An open element; ``link`` and ``closed`` also hold inside one, and ``root`` is the place of the last element set aside, or -1."""

    name: str
    token: str
    aside: bool
    link: bool
    closed: bool
    root: int


class Tag(NamedTuple):
    """A tag or block of text on the pages of a host: pages with it, times, print of its occurrence vector, characters of text, mean depth and rank.

    For a block of text, its place in the order of the page's blocks stands for the depth.
    """

    token: str
    pages: int
    times: int
    print: int
    text: int
    depth: float
    rank: float

    @property
    def name(self) -> str:
        return self.token.split(" ", 1)[0]


def parts_of(html: str) -> Iterator[tuple[str, str, str]]:
    """``(kind, name, rest)``: text between tags, opening tags with their attributes, closing tags."""
    at = 0
    for found in MARKUP.finditer(html):
        if found.start() > at:
            yield "text", html[at : found.start()], ""
        at = found.end()
        if found[3]:
            yield ("close" if found[2] else "open"), found[3].lower(), found[4]
    if at < len(html):
        yield "text", html[at:], ""


@lru_cache(1 << 12)
def read_tag(name: str, attributes: str) -> tuple[str, bool]:
    """An element's token, and whether it is set aside.

    Ids of headings are often made from their text, so they say nothing here.
    """
    named = sorted({(kind.lower(), (a or b or c).lower()) for kind, a, b, c in ATTRIBUTE.findall(attributes)} if attributes else ())
    names = {part for kind, value in named if kind != "id" or name not in HEADINGS for part in value.split()}
    words = [set(re.split(r"[_\d-]+", part)) - {""} for part in names]
    token = name + "".join(f" {kind}={value}" for kind, value in named if kind != "id")
    return token, name in ASIDE_TAGS or name not in ("html", "body") and any(own & ASIDE_WORDS and own <= ASIDE_WORDS | LAYOUT_WORDS for own in words)


def element(name: str, attributes: str, stack: list[Element]) -> Element:
    token, aside = read_tag(name, attributes)
    link, closed, root = (stack[-1].link, stack[-1].closed, stack[-1].root) if stack else (False, False, -1)
    return Element(name, token, aside, link or name == "a", closed or name in CLOSED_TAGS, len(stack) if aside else root)


def walk(html: str) -> Iterator[tuple[str, list[Element], str]]:
    """Every piece of text with the elements around it, and every place where a block begins or ends.

    A closing tag also closes what is still open inside its element; one without an opening
    tag does nothing.
    """
    stack: list[Element] = []
    for kind, value, rest in parts_of(html):
        if kind == "text":
            yield "text", stack, value
            continue
        if value == "br":
            yield "text", stack, " "
        elif value not in INLINE:
            yield "edge", stack, value
        if kind == "open" and value not in VOID:
            stack.append(element(value, rest, stack))
            yield "open", stack, value
        elif kind == "close" and any(e.name == value for e in stack):
            while stack.pop().name != value:
                pass


def blocks(html: str) -> Iterator[tuple[str, list[Element], str, int]]:
    """``("open", elements, "", 0)`` for block elements, and ``("text", elements, text, characters outside links)``.

    A text set aside inside a block is a block of its own.
    """
    parts: dict[int, tuple[list[Element], list[str], list[int]]] = {}
    for kind, stack, value in chain(walk(html), [("edge", [], "")]):
        if kind == "text":
            closed, link, root = (stack[-1].closed, stack[-1].link, stack[-1].root) if stack else (False, False, -1)
            if closed:
                continue
            if root not in parts:
                parts[root] = list(stack), [], []
            parts[root][1].append(unescape(value))
            parts[root][2].append(0 if link or value.isspace() else len(value))
        elif kind == "edge":
            for elements, texts, running in parts.values():
                if text := " ".join("".join(texts).split()):
                    yield "text", elements, text, sum(running)
            parts = {}
        elif value not in INLINE:
            yield "open", stack, "", 0


def owner_tokens(stack: list[Element]) -> list[str]:
    """The tokens that a text counts for: the elements around it up to the first that sets it aside, or up to the page."""
    root = stack[-1].root if stack else -1
    page = [""] if root < 0 else []
    return list(dict.fromkeys([*page, *(e.token for e in stack[max(root, 0) :] if e.name not in INLINE)]))


def text_token(tokens: list[str], text: str) -> str:
    """The token of a block of text: a print of it, then the elements that it counts for."""
    return "\n".join(["=" + blake2b(text.encode("utf-8", "replace"), digest_size=8).hexdigest(), *tokens])


def frame_counts(html: str) -> dict[str, list[int]]:
    """Per token of the page: times, characters of running text in it outside links, least depth, rank.

    What is set aside inside an element doesn't count as its text, whatever is around the element.
    The rank is 0 for an element of the page's main flow, 1 inside something set aside, and 2 if
    it is set aside itself.  The empty token stands for the page.
    """
    counts: dict[str, list[int]] = defaultdict(lambda: [0, 0, 1 << 20, 0])
    counts[""] = [1, 0, 0, 0]
    at = 0
    for kind, stack, text, running in blocks(html):
        if kind == "open":
            own = counts[stack[-1].token]
            own[0] += 1
            own[2] = min(own[2], len(stack))
            own[3] = max(own[3], 2 if stack[-1].aside else int(stack[-1].root >= 0))
            continue
        tokens = owner_tokens(stack)
        for token in tokens:
            counts[token][1] += running
        own = counts[text_token(tokens, text)]
        at += 1
        own[:3] = own[0] + 1, own[1] + running, min(own[2], at)
    return counts


def choose_place(frame: list[Tag], page: Tag) -> str:
    """The element of the frame that holds the article, or the empty tag for the whole page.

    Elements inside something set aside come into question when the main flow has little of the
    text: then what looked like a sidebar is a wrapper around the page's content.
    """
    most = max([page.text, *(r.text for r in frame)])
    semantic = [r for r in frame if r.name in ("article", "main") and r.rank < 2 and r.text >= 0.2 * most > 0]
    if semantic:
        return max(semantic, key=lambda r: (r.rank == 0, r.name == "article", r.text, r.depth)).token
    for rank in (0, 1, 2):
        rows = [r for r in frame if r.rank <= rank]
        text = max([page.text, *(r.text for r in rows)])
        if text >= 0.2 * most:
            break
    told = [r for r in rows if r.text >= 0.25 * text > 0 and set(re.split(r"[\s=_-]+", r.token)) & ARTICLE_WORDS and r.name != "body"]
    if told:
        return max(told, key=lambda r: (r.text, r.depth)).token
    full = [r for r in rows if r.text >= 0.8 * text > 0]
    return max(full, key=lambda r: (r.depth, r.text)).token if full else ""


def deduce(rows: list[Tag]) -> tuple[str, list[list[str]]]:
    """The article's element, and the classes of text that the template has inside it, in their order.

    Tokens with equal prints are one class; the classes that occur once per page make up the
    template.  Where its text would be most of the articles, the pages are copies of one
    another, and nothing tells a template from an article.
    """
    page = next(r for r in rows if not r.token)
    classes = defaultdict(list)
    for row in rows:
        if row.token and row.pages >= LEAST_SUPPORT * page.pages:
            classes[row.pages, row.times, row.print].append(row)
    template = [members for (on, times, _), members in classes.items() if on == times]
    frame = [row for members in template for row in members if row.token[0] != "="]
    place = choose_place(frame, page)
    article = next(r for r in rows if r.token == place)
    least = max(LEAST_PAGES, TEXT_SUPPORT * article.pages)
    texts = [[r for r in members if r.token[0] == "=" and place in r.token.split("\n")[1:]] for members in template if members[0].pages >= least]
    if 2 * sum(r.text for members in texts for r in members) >= article.text:
        return place, []
    texts.sort(key=lambda members: (-len(members), [r.token for r in members]))
    return place, [[r.token for r in sorted(members, key=lambda r: r.depth)] for members in texts if members]


def nests(one: list[int], other: list[int]) -> bool:
    """Whether all of one class lies in a single slot of the other."""
    return any(bisect(a, b[0]) == bisect(a, b[-1]) for a, b in ((one, other), (other, one)))


def template_blocks(tokens: list[str], texts: list[list[str]]) -> set[int]:
    """Which of a page's blocks are the template's: those of classes that are in order here and nest validly."""
    places = defaultdict(list)
    for i, token in enumerate(tokens):
        places[token].append(i)
    valid: list[list[int]] = []
    for members in texts:
        once = all(len(places[token]) < 2 for token in members)
        found = [i for token in members for i in places[token]]
        if once and found and found == sorted(found) and all(nests(found, other) for other in valid):
            valid.append(found)
    return {i for found in valid for i in found}


def introduces(stack: list[Element]) -> bool:
    """Whether a block of text is a heading or label."""
    return next((e.name in LABELS for e in reversed(stack) if e.name not in INLINE), False)


def extract_text(html: str, place: str | None, texts: list[list[str]] | None) -> str:
    """The text in the slots of the article's element; a page without the element is its own template.

    A heading or label of the template stays if it stands right before a slot's text.
    """
    if not html:
        return ""
    page = [(stack, text) for kind, stack, text, _ in blocks(html) if kind == "text"]
    for _ in range(2):
        inside = []
        for stack, text in page if place is not None else ():
            at = next((i for i, e in enumerate(stack) if e.token == place), None) if place else -1
            if at is not None:
                inside.append((stack, text, bool(stack) and stack[-1].root > at))
        article = [(stack, text) for stack, text, aside in inside if not aside]
        if article or inside and place:
            break
        place, texts = deduce([Tag(token, 1, n, n, *sums) for token, (n, *sums) in frame_counts(html).items()])
    known = template_blocks([text_token(owner_tokens(stack), text) for stack, text in article], texts) if texts else ()
    kept: list[str] = []
    follows = False  # whether the block behind this one stays
    for i in range(len(article) - 1, -1, -1):
        stack, text = article[i]
        follows = i not in known or follows and introduces(stack)
        if follows:
            kept.append(text)
    return "\n\n".join(reversed(kept))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Token counts summed over the pages of each host in a batch."""
    for batch in text_slices(batches, "html", 16 << 20):
        total: dict[tuple[str, str], list[int]] = defaultdict(lambda: [0] * len(SUMS))
        for host, page, html in zip(*(batch.column(c).to_pylist() for c in ("host", "page_id", "html"))):
            for token, (times, *sums) in frame_counts(html).items():
                vector = crc32(f"{page} {times}".encode())
                total[host, token] = [a + b for a, b in zip(total[host, token], (1, times, vector, *sums))]
        rows = [(*key, *sums) for key, sums in total.items()]
        kinds = [pa.string(), pa.string(), *[pa.int64()] * len(SUMS)]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["host", "tag", *SUMS])


SUMS = ["pages", "times", "print", "text", "depth", "rank"]


def _deduce_host(frame: pd.DataFrame) -> pd.DataFrame:
    rows = [Tag(r.tag, r.pages, r.times, r.print, r.text, r.depth / r.pages, r.rank / r.pages) for r in frame.itertuples()]
    place, texts = deduce(rows)
    return pd.DataFrame({"host": [frame.host.iloc[0]], "place": [place], "texts": [texts]})


def extract_pages(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages`` (``page_id, url, html``).

    Blocks are joined by an empty line, with white space inside them reduced to single spaces.
    Null and empty pages have an empty text; a page without a host is its own template.
    """
    folder = RunFolder(spark, "extraction")
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    located = pages.select(F.col("page_id").cast("long"), "url", "html", F.when(host != "", host).alias("host"))
    counted = located.where("host is not null and length(html) > 0").select("host", "page_id", "html").mapInArrow(
        _count, "host string, tag string, " + ", ".join(f"{name} long" for name in SUMS)
    )
    summed = counted.groupBy("host", "tag").agg(*(F.sum(name).alias(name) for name in SUMS))
    tags = folder.save(summed.where((F.col("pages") >= LEAST_PAGES) | ~F.col("tag").startswith("=")), "tags")
    of_host = tags.where("tag = ''").select("host", F.col("pages").alias("all_pages"))
    # Saved before the grouping, so that rare tokens of a large host don't go to the host's one task.
    common = folder.save(tags.join(of_host, "host").where(F.col("pages") >= LEAST_SUPPORT * F.col("all_pages")).drop("all_pages"), "common")
    templates = folder.save(common.groupBy("host").applyInPandas(_deduce_host, "host string, place string, texts array<array<string>>"), "templates")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "html", 16 << 20):
            texts = [extract_text(*row) for row in zip(*(batch.column(c).to_pylist() for c in ("html", "place", "texts")))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(list(map(len, texts)), pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    return located.join(templates, "host", "left").select("page_id", "url", "html", "place", "texts").mapInArrow(
        run, "page_id long, url string, text string, n_chars long"
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_pages(spark, read_table(spark, tables_dir, "pages"))

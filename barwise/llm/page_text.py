"""Main text of web pages, without what a site repeats on its pages.

Every element is hashed with all it contains; a list of links is also hashed by
its tags alone, as menus keep their shape when their words change.  Elements that
recur in many different articles of one host belong to the site's template and
are removed, besides the elements that say by tag or class that they are not part
of the article.
"""

from __future__ import annotations

import hashlib
import html
import re
import sys
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm.tables import join_group_facts, saved
from barwise.llm.words import slices

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# An element is part of the template if it is on this share of a host's pages,
# and on so many of them.  A page has few elements, so a host has few of these.
TEMPLATE_SHARE = 0.5
TEMPLATE_PAGES = 3
MENU_LINKS = 3  # a list of links has so many, and half of its text in them

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp "
    "small span strike strong sub sup time tt u var wbr br".split()
)
REMOVED = set(
    "nav footer aside form script style noscript template head title button select textarea iframe "
    "object svg canvas audio video dialog menu".split()
)
# Parts of class names and ids that mark menus, adverts, notices and comments.
MARKS = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disclaimer disqus footer gdpr login masthead menu modal nav navbar navigation newsletter "
    "notice notices notification pagination popup promo promotion related respond share sharing sidebar "
    "signup social sponsor sponsored subscribe toolbar widget".split()
)
# Of these, the ones that still mean a part of the page at the end of a longer name;
# "market-share" or "safety-notice" may well be the subject of an article.
LAST_MARKS = MARKS - set("ad comment notice notices promotion related respond share sharing social sponsored subscribe".split())
ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "menu"}
# Only what groups other elements is judged by a longer name.
TEXTUAL = INLINE | set("p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre td th figcaption".split())
OPENING = re.compile(r"<(?:!--|(/?)([a-zA-Z][^\s/>]*)|[!?/])")
QUOTE_OR_END = re.compile("[>\"']")
WHOLE = {tag: re.compile(rf"</{tag}\s*>", re.I) for tag in ("script", "style", "textarea", "title")}
ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
OUTSIDE, PERHAPS_OUTSIDE = 2, 1


def marked(tag: str, attributes: str) -> int:
    """Whether an element declares itself to be outside the article, or may do
    so by a longer name of which a part is such a mark."""
    if tag in REMOVED:
        return OUTSIDE
    found = 0
    if tag in ("html", "body", "main", "article") or not attributes:
        return found
    for name, *values in ATTRIBUTE.findall(attributes):
        for value in "".join(values).lower().split():
            parts = re.findall("[a-z]+", value)
            if name.lower() == "role":
                found = max(found, OUTSIDE * (value in ROLES))
            elif len(parts) == 1:
                found = max(found, OUTSIDE * (parts[0] in MARKS))
            elif parts and tag not in TEXTUAL and parts[0] not in ("has", "with", "no", "is"):
                found = max(found, PERHAPS_OUTSIDE * (parts[0] in MARKS or parts[-1] in LAST_MARKS))
    return found


def tags(source: str) -> Iterator[tuple[int, int, bool, str, str]]:
    """(start, end, ending, tag, attributes) of all markup; comments and such
    have no tag.  Takes time in proportion to the page, however broken it is."""
    at, quoted = 0, True
    while found := OPENING.search(source, at):
        start, at, tag = found.start(), found.end(), (found[2] or "").lower()
        if not tag:
            end = "-->" if found[0] == "<!--" else ">"
            place = source.find(end, at)
            at = place + len(end) if place >= 0 else len(source)
            yield start, at, False, "", ""
            continue
        end = at
        while quoted and (mark := QUOTE_OR_END.search(source, end)) and mark[0] != ">":
            end = source.find(mark[0], mark.end()) + 1
            if not end:
                mark = None
                break
        if not quoted or not mark:
            quoted = False  # a quote is never closed: from here on they mean nothing
            mark = re.compile(">").search(source, at)
        attributes, at = source[at : mark.start() if mark else len(source)], mark.end() if mark else len(source)
        if tag in WHOLE and not found[1]:
            closed = WHOLE[tag].search(source, at)
            at, tag = closed.end() if closed else len(source), ""
        yield start, at, bool(found[1]), tag, attributes


@dataclass
class Element:
    tag: str
    mark: int
    first: int  # number of the first piece of text inside
    before: tuple[int, ...]  # counts of the page when it began
    said: list[str] = field(default_factory=list)
    shapes: list[str] = field(default_factory=list)


@dataclass
class Page:
    """Pieces of text as (block, text), and the elements around them as
    (digests, tag, first piece, end piece, outside the article)."""

    pieces: list[tuple[int, str]] = field(default_factory=list)
    elements: list[tuple[tuple[int, ...], str, int, int, bool]] = field(default_factory=list)


def digest(*parts: str) -> int:
    whole = hashlib.blake2b("\0".join(parts).encode(errors="replace"), digest_size=8).digest()
    return int.from_bytes(whole, "little", signed=True)


def read_page(source: str) -> Page:
    """Read html as browsers do, as far as the nesting of text needs it."""
    page, block, at = Page(), 0, 0
    # Open tags by name, and the places of those on the stack that aren't inline.
    opened, blocks = Counter(), [0]
    letters = linked = links = articles = titles = 0
    stack = [Element("", 0, 0, (0,) * 5)]

    def say(text: str) -> None:
        nonlocal letters, linked
        if text:
            page.pieces.append((block, text))
            stack[-1].said.append(" ".join(text.split()))
            letters += len(stack[-1].said[-1])
            linked += len(stack[-1].said[-1]) if opened["a"] else 0

    def close(depth: int) -> None:
        while len(stack) > depth:
            element = stack.pop()
            opened[element.tag] -= 1
            if blocks[-1] == len(stack):
                blocks.pop()
            own = [now - then for now, then in zip((letters, linked, links, articles, titles), element.before)]
            shape = " ".join([element.tag, *(name for name, _ in groupby(element.shapes))])
            shape = shape if len(shape) < 60 else f"{digest(shape):x}"
            stack[-1].shapes.append(f"({shape})")
            outside = element.mark and not own[3] and (element.mark == OUTSIDE or not own[4])
            if own[0]:
                text = digest(element.tag, *element.said)
                menu = (digest("links", shape),) if own[2] >= MENU_LINKS and 2 * own[1] >= own[0] else ()
                stack[-1].said.append(f"{text:x}")
                page.elements.append(((text, *menu), element.tag, element.first, len(page.pieces), bool(outside)))
            elif outside:
                page.elements.append(((), element.tag, element.first, len(page.pieces), True))

    for start, end, ending, tag, attributes in tags(source):
        say(source[at:start])
        at = end
        if not tag:
            continue
        if tag == "br":
            say(" ")
            continue
        if tag not in INLINE:
            block += 1
        if ending:
            if opened[tag]:
                close(next(depth for depth in range(len(stack) - 1, 0, -1) if stack[depth].tag == tag))
        elif tag not in VOID:
            if tag not in INLINE:
                ended = {"p", tag} if tag in ("li", "dt", "dd", "tr", "td", "th", "option") else {"p"}
                if stack[blocks[-1]].tag in ended:
                    close(blocks[-1])
                blocks.append(len(stack))
            stack.append(Element(tag, marked(tag, attributes), len(page.pieces), (letters, linked, links, articles, titles)))
            opened[tag] += 1
            links += tag == "a"
            articles += tag in ("article", "main")
            titles += tag == "h1"
    say(source[at:])
    close(1)
    return page


def inside(page: Page, spans: list[tuple[int, int]]) -> list[bool]:
    """Which pieces lie in any of the spans."""
    step = [0] * (len(page.pieces) + 1)
    for first, end in spans:
        step[first] += 1
        step[end] -= 1
    return [depth > 0 for depth in accumulate(step[:-1])]


def article(page: Page) -> list[bool]:
    """Which pieces are in the article: what the ``article`` elements hold, else
    ``main``, else the whole page."""
    kept = [not out for out in inside(page, [(first, end) for *_, first, end, outside in page.elements if outside])]
    for tag in ("article", "main"):
        held = inside(page, [(first, end) for _, name, first, end, _ in page.elements if name == tag])
        if any(a and b and text.strip() for a, b, (_, text) in zip(held, kept, page.pieces)):
            return [a and b for a, b in zip(held, kept)]
    return kept


def main_text(source: str, template: set[int]) -> str:
    """Text of the article without the template: its blocks, joined by newlines.

    White space in a block, and <br>, become one space."""
    page = read_page(source)
    recurring = inside(page, [
        (first, end) for digests, tag, first, end, _ in page.elements
        if tag not in ("html", "body", "main", "article") and not template.isdisjoint(digests)
    ])
    blocks: dict[int, list[str]] = {}
    for keep, gone, (block, text) in zip(article(page), recurring, page.pieces):
        if keep and not gone:
            blocks.setdefault(block, []).append(text)
    lines = (" ".join(html.unescape("".join(parts)).split()) for parts in blocks.values())
    return "\n".join(line for line in lines if line)


def site_templates(pages: DataFrame, share: float = TEMPLATE_SHARE, least: int = TEMPLATE_PAGES) -> DataFrame:
    """Digests of recurring elements per host, from (host, html) rows.

    Pages of a host with the same article count once: many copies of an article
    do not make it part of the template."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "html"):
            hosts, found, articles = [], [], []
            for host, source in zip(part.column("host").to_pylist(), part.column("html").to_pylist()):
                page = read_page(source or "")
                own = {d for digests, *_ in page.elements for d in digests} | {0}  # 0 counts the articles
                content = digest(*" ".join(text for (_, text), kept in zip(page.pieces, article(page)) if kept).split())
                hosts += [host] * len(own)
                found += own
                articles += [content] * len(own)
            columns = [pa.array(hosts, pa.string()), pa.array(found, pa.int64()), pa.array(articles, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["host", "digest", "article"])

    counts = pages.select("host", "html").mapInArrow(count, "host string, digest long, article long").distinct()
    counts = counts.groupBy("host", "digest").agg(F.count("*").alias("n")).where(F.col("n") >= least)
    counts = saved(counts, "element-counts")
    sizes = saved(counts.where("digest = 0").select("host", F.col("n").alias("pages")), "host-sizes")
    recurring = join_group_facts(counts.where("digest != 0"), sizes, ["host"]).where(F.col("n") >= share * F.col("pages"))
    return recurring.groupBy("host").agg(F.collect_list("digest").alias("template"))


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text of every page: page_id, url, text.

    Takes page_id, url and html; other columns are ignored.  A null html has
    an empty text; pages without a url share one host."""
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    pages = pages.select("page_id", "url", "html", host.alias("host"))

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "html"):
            rows = zip(part.column("html").to_pylist(), part.column("template").to_pylist())
            text = [main_text(source or "", set(template or ())) for source, template in rows]
            yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(text, pa.string())], names=["page_id", "url", "text"])

    templates = saved(site_templates(pages), "site-templates")
    kind = pages.schema["page_id"].dataType.simpleString()
    return join_group_facts(pages, templates, ["host"]).mapInArrow(texts, f"page_id {kind}, url string, text string")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every row of the ``pages`` table, with its length."""
    return extract_text(spark.read.parquet(f"{root}/pages.parquet")).withColumn("n_chars", F.length("text").cast("long"))

"""Main text of web pages through wrappers inferred from the pages of each host.

A wrapper is a regular expression without alternatives over the places at which
a host's pages have text: places in a row, groups that can be absent, groups
that repeat, and texts that are either always the same or a slot.  Pages of one
host are aligned one after the other; what does not match becomes optional or
repeated, and texts that differ become slots.
"""

from __future__ import annotations

import json
import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from difflib import SequenceMatcher
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qrmart.llm.batches import small_batches
from qrmart.llm.url_rules import url_host
from qrmart.session import ship_package
from qrmart.sources.tables import materialize

# Comments, elements whose content is not markup, tags, and a tag cut off at the end.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|iframe|svg|select|button|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[a-zA-Z/!?][^>]*(?:>|\Z)",
    re.S | re.I,
)
NAMED = re.compile(r"""\b(class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var br wbr img".split()
)
#: An item that starts ends an open one of the same kind, within the same list or table.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}
HOLDERS = frozenset("ul ol dl table tbody thead tfoot menu".split())
ASIDE_TAGS = frozenset("head nav header footer aside form menu dialog".split())
MAIN = frozenset("article main articlebody".split())
#: Words in class, id and role names of page parts that are not the article.
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer disqus "
    "footer header login masthead menu modal nav navbar navigation newsletter notice notices alert pagination popup promo promotion related "
    "replies respond search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: Blocks of text; their ids are often made from the text itself, as in `related-work`, and name no page part.
TEXT_TAGS = frozenset("h1 h2 h3 h4 h5 h6 p li dt dd blockquote pre figure figcaption caption td th".split())
#: What a form holds only if it wraps the whole page.
PAGE_TAGS = frozenset("header nav main article footer aside h1".split())
LONGEST_PLACE = 2000  # characters; blocks nested deeper than that share the place of the last one named
LONGEST_GROUP = 4  # places in a repeated group
HELD_HOSTS = 20_000  # hosts whose wrappers a task holds at a time


def _names(attributes: str, tag: str) -> list[str]:
    """Class, role and id names in a tag; ids only of elements that hold other blocks."""
    if "=" not in attributes:
        return []
    found = ((m[1].lower(), m[2] or m[3] or m[4] or "") for m in NAMED.finditer(attributes))
    return [value for kind, value in found if kind != "id" or not (tag in TEXT_TAGS or tag in INLINE)]


def text_places(html: str) -> Iterator[tuple[str, str, int]]:
    """(place, raw text, block number) of every piece of text; the place names the open blocks and their roles."""
    stack: list[tuple[str, str]] = []  # open elements with their places
    open_tags: Counter[str] = Counter()
    place, block, end = "", 0, 0

    def close(n: int) -> None:
        open_tags.subtract(tag for tag, _ in stack[n:])
        del stack[n:]

    for tag in MARKUP.finditer(html):
        if tag.start() > end:
            yield place, html[end : tag.start()], block
        end = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        if name in EMPTY:
            if name == "br":
                yield place, " ", block
            block += name not in INLINE
            continue
        inline = name in INLINE
        block += not inline
        if tag[2]:
            for n in range(len(stack) - 1, -1, -1) if open_tags[name] else ():
                if stack[n][0] == name:
                    close(n)
                    break
                if inline and stack[n][0] not in INLINE:
                    break
        else:
            ended = ("p", *ENDS.get(name, ()))
            if not inline and any(open_tags[t] for t in ended):
                for n in range(len(stack) - 1, -1, -1):
                    if stack[n][0] in ended:
                        close(n)
                        if not any(open_tags[t] for t in ended):
                            break
                    elif stack[n][0] in HOLDERS:
                        break
            words = re.findall(r"[a-z]+", " ".join(_names(tag[4], name)).lower())
            above = stack[-1][1] if stack else ""
            if (inline and not ASIDE_WORDS & {*words}) or len(above) > LONGEST_PLACE:
                stack.append((name, above))
            else:
                stack.append((name, f"{above}/{'.'.join([name, *words])}".lstrip("/")))
            open_tags[name] += 1
        place = stack[-1][1] if stack else ""
    if end < len(html):
        yield place, html[end:], block


# A wrapper is a list of [places, text, optional, repeated, pages]: text is a checksum, or null for a slot.


def page_wrapper(html: str) -> list[list]:
    """The page as a wrapper of itself: each place once, groups of places that follow themselves folded into one."""
    items: list[list] = []
    for place, text, _ in text_places(html):
        if text.strip():
            checksum = zlib.crc32(text.encode("utf-8", "replace"))
            if items and items[-1][0] == [place]:
                items[-1][1:4] = [None, False, True]
            else:
                items.append([[place], checksum, False, False, 1])
    return folded(items)


def folded(items: list[list]) -> list[list]:
    """Neighbouring groups with the same places become one repeated group."""
    for width in range(1, LONGEST_GROUP + 1):
        out: list[list] = []
        n = 0
        while n < len(items):
            unit = [p for item in items[n : n + width] for p in item[0]]
            m = n + width
            while m + width <= len(items) and [p for item in items[m : m + width] for p in item[0]] == unit:
                m += width
            if m > n + width:
                some = items[n:m]
                out.append([unit, None, all(x[2] for x in some), True, max(x[4] for x in some)])
                n = m
            else:
                out.append(items[n])
                n += 1
        items = out
    return items


def aligned(a: list[list], b: list[list]) -> list[list]:
    """The narrowest such wrapper found for all pages that `a` or `b` describe."""
    groups = [x[0] for x in a if len(x[0]) > 1]
    for unit in groups:  # a repeated group that stands only once in b
        n = 0
        while n + len(unit) <= len(b):
            if [x[0] for x in b[n : n + len(unit)]] == [[p] for p in unit]:
                b = [*b[:n], [unit, None, False, True, b[n][4]], *b[n + len(unit) :]]
            n += 1
    keys = [["\n".join(x[0]) for x in w] for w in (a, b)]
    steps = [("equal", 0, len(a), 0, len(b))] if keys[0] == keys[1] else SequenceMatcher(None, *keys, autojunk=False).get_opcodes()
    out = []
    for kind, a0, a1, b0, b1 in steps:
        if kind == "equal":
            out += [[x[0], x[1] if x[1] == y[1] else None, x[2] or y[2], x[3] or y[3], x[4] + y[4]] for x, y in zip(a[a0:a1], b[b0:b1])]
        else:
            out += [[x[0], x[1], True, x[3], x[4]] for x in [*a[a0:a1], *b[b0:b1]]]
    return out if len(steps) == 1 else folded(out)


def _aside(labels: list[list[str]]) -> bool:
    return any(ASIDE_WORDS & {*x[1:]} for x in labels)


def article_places(wrapper: list[list]) -> list[list[str]]:
    """The places of the wrapper that can belong to the main text: of articles, of articles in named parts, around articles, other slots, other fixed text.

    Parts with the tag or the name of a menu, header, footer, sidebar, notice,
    advert, form or comment section never do.  The names of the page's body and
    of the article itself say nothing, as in `has-sidebar` or `comments-open`.
    An article within an element with such a name is kept apart, and left out
    if it repeats the name, as those in a list of comments do.  What else
    stands in a main element is around articles.  Slots don't include the texts
    that at least three pages share; these are given last, as all text of equal
    pages is such.  A form that holds a header, menu, article or main heading
    wraps the page and does not count as a form.
    """
    found: dict[str, bool] = {}
    for places, text, _, _, pages in wrapper:
        for place in places:
            found[place] = found.get(place, False) or text is None or pages < 3
    clear, held, around, slots, fixed = [], [], [], [], []
    wrapping = set()
    for place in found:
        parts = place.split("/")
        tags = [part.split(".")[0] for part in parts]
        wrapping |= {tuple(parts[: n + 1]) for n, tag in enumerate(tags) if tag == "form" and PAGE_TAGS & {*tags[n + 1 :]}}
    for place, slot in found.items():
        parts = place.split("/")
        labels = [label.split(".") for n, label in enumerate(parts) if not label.startswith("form") or tuple(parts[: n + 1]) not in wrapping]
        if any(x[0] in ASIDE_TAGS for x in labels):
            continue
        labels = [x for x in labels if x[0] not in ("html", "body")]
        article = next((n for n, x in enumerate(labels) if x[0] == "article" or "articlebody" in x), None)
        if article is not None:
            above, own, below = labels[:article], labels[article], labels[article + 1 :]
            names = [{w.rstrip("s") for x in part for w in ASIDE_WORDS & {*x[1:]}} for part in (above, [own])]
            if not _aside(below) and not names[0] & names[1]:
                (held if _aside([x for x in above if x[0] != "main"]) else clear).append(place)
        elif not _aside([x for x in labels if x[0] != "main"]):
            if any(MAIN & {*x} for x in labels):
                around.append(place)
            else:
                (slots if slot else fixed).append(place)
    return [sorted(x) for x in (clear, held, around, slots, fixed)]


def main_text(html: str, places: list[list[str]]) -> str:
    """The page's main text: references decoded, one line a block, white space in a block made one space.

    `places` are those of `article_places`.  Each page decides which of them
    count, as a host can have pages with and without an article element.
    """
    clear, held, around, slots, fixed = map(frozenset, places)
    pieces = list(text_places(html))
    filled = {place for place, text, _ in pieces if unescape(text).strip()}
    if filled & clear:
        chosen = clear | around
    else:
        chosen = next((some for some in (held | around, slots) if filled & some), fixed)
    blocks: list[list[str]] = []
    last = -1
    for place, text, block in pieces:
        if place in chosen:
            if block != last:
                blocks.append([])
                last = block
            blocks[-1].append(text)
    lines = (" ".join(unescape("".join(parts)).split()) for parts in blocks)
    return "\n".join(line for line in lines if line)


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """(host, wrapper, places) of `pages` (host, html): each host's wrapper as JSON and the places of its main text.

    Each task aligns the pages it reads into one wrapper per host; these few
    are then aligned with each other, so a host with any share of all pages
    gathers only as many wrappers as there were tasks.
    """

    def first(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list] = {}
        for batch in small_batches(batches):
            for host, html in zip(*(c.to_pylist() for c in batch.columns)):
                own = page_wrapper(html or "")
                held[host] = aligned(held[host], own) if host in held else own
            if len(held) > HELD_HOSTS:
                yield listed(held)
                held = {}
        yield listed(held)

    def listed(held: dict[str, list]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"host": pa.array(held, pa.string()), "wrapper": pa.array(map(json.dumps, held.values()), pa.string())})

    def second(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        host, held = None, []
        for batch in batches:
            done = []
            for new, wrapper in zip(*(c.to_pylist() for c in batch.columns)):
                if new != host:
                    done += [(host, held)] if host is not None else []
                    host, held = new, json.loads(wrapper)
                else:
                    held = aligned(held, json.loads(wrapper))
            yield described(done)
        yield described([(host, held)] if host is not None else [])

    def described(done: list[tuple[str, list]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({
            "host": pa.array([h for h, _ in done], pa.string()), "wrapper": pa.array([json.dumps(w) for _, w in done], pa.string()),
            "places": pa.array([article_places(w) for _, w in done], pa.list_(pa.list_(pa.string()))),
        })

    partial = pages.select("host", "html").mapInArrow(first, "host string, wrapper string")
    return partial.repartition("host").sortWithinPartitions("host", "wrapper").mapInArrow(second, "host string, wrapper string, places array<array<string>>")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of `pages` (page_id, url, html).

    `text` is the article without the page's other parts, one line for each
    block; it is empty for null or empty html and where no article is found.
    Pages without a host (null URLs too) share one wrapper.  Repeated rows each
    give a row; other columns are ignored.
    """
    ship_package(pages.sparkSession)
    rows = pages.select("page_id", F.col("url").cast("string").alias("url"), url_host(F.col("url")).alias("host"), F.col("html").cast("string").alias("html"))
    wrappers = materialize(infer_wrappers(rows), "page-wrappers").select("host", "places")

    def extracted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = [main_text(h or "", p or [[]] * 5) for h, p in zip(batch["html"].to_pylist(), batch["places"].to_pylist())]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    # Wrappers are stored, so Spark knows their size and sends them to the pages only if they are small.
    texts = rows.join(wrappers, "host", "left").select("page_id", "url", "html", "places").mapInArrow(extracted, "page_id long, url string, text string")
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))

"""Main text of web pages, by wrappers inferred for every host.

A wrapper is a regular expression without unions over a host's tags and texts. Pages are
aligned one after another. An element that one side lacks becomes optional; elements that
come again or in another order become a repeated group; texts that differ become a slot.
So every element name stands at most once among its siblings, and a wrapper stays small
however many pages it has seen. The wrapper tells where a host keeps its articles, and
every page is then cut at these places.

Wrappers of parts of a host are aligned with each other like pages, so any number of
tasks can share a host.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm.tables import stored

# words in class, id or role that name a part of the page which is not its article
SIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies dialog footer form "
    "header login masthead menu modal nav navbar navigation newsletter notice notices notification popup promo related search "
    "share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
SIDE_TAGS = frozenset(
    "aside button datalist dialog footer form head header iframe menu nav noscript object script select style svg template textarea title".split()
)
ARTICLE_TAGS = frozenset(["article", "main"])
VOID_TAGS = frozenset("area base br col embed frame hr img input link meta param source track wbr".split())
TEXT_TAGS = frozenset("blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split())
BLOCK_TAGS = TEXT_TAGS | frozenset(
    "address article body caption center details div dl fieldset figure hgroup hr html legend main ol optgroup option section summary table tbody "
    "tfoot thead tr ul".split()
) | (SIDE_TAGS - {"button", "iframe", "noscript", "object", "select", "svg", "template"})
# elements that end where a sibling of these kinds begins
ENDED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "tr": {"tr"}, "option": {"option"},
}
DEPTH = 40
MERGED_AT_ONCE = 32
HELD_HOSTS = 5_000

_markup = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|textarea|title|iframe|xmp)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<[!?][^>]*>"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^\"'>]+|\"[^\"]*\"|'[^']*'|[\"'])*+)>",
    re.DOTALL | re.IGNORECASE,
)
_names = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
_word = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@lru_cache(100_000)
def _label(tag: str, attributes: str) -> str | None:
    """Name of an element in wrappers, with ``!`` if it is a side part; None for plain formatting."""
    named = _word.findall(" ".join(_names.findall(attributes))) if attributes else ()
    if tag in SIDE_TAGS or any(word.lower() in SIDE_WORDS for word in named):
        return f"{tag}!"
    return tag if tag in BLOCK_TAGS or tag == "a" else None


def events(html: str) -> Iterator[tuple[str, str | None]]:
    """Elements that begin ("open", label) and end ("close", label), texts and breaks between blocks.

    Left-out end tags are supplied; what is nested deeper than DEPTH counts to the element
    around it. An element without a label is plain formatting and passed over.
    """
    open_tags: list[tuple[str, str | None]] = []
    depth, position = 0, 0

    def close(count: int) -> Iterator[tuple[str, str | None]]:
        nonlocal depth
        for _ in range(count):
            tag, label = open_tags.pop()
            if tag in BLOCK_TAGS:
                yield "break", None
            if label:
                depth -= 1
                yield "close", label

    for found in _markup.finditer(html):
        if found.start() > position:
            yield "text", html[position : found.start()]
        position = found.end()
        tag = (found["tag"] or "").lower()
        if not tag:
            continue
        if found["end"]:
            for above, (other, _) in enumerate(reversed(open_tags), 1):
                if other == tag:
                    yield from close(above)
                    break
                if other in BLOCK_TAGS and tag not in BLOCK_TAGS:
                    break  # formatting does not end the block around it
            continue
        if tag in BLOCK_TAGS:
            # the nearest block ends here if this one cannot stand inside it
            for above, (other, _) in enumerate(reversed(open_tags), 1):
                if other in BLOCK_TAGS:
                    if other == "p" or tag in ENDED_BY.get(other, ()):
                        yield from close(above)
                    if other == "p" or tag != "tr" or other not in ("td", "th"):
                        break
            yield "break", None
        if tag in VOID_TAGS:
            if tag == "br":
                yield "text", " "
            continue
        label = _label(tag, found["attributes"]) if depth < DEPTH else None
        open_tags.append((tag, label))
        if label:
            depth += 1
            yield "open", label
    if position < len(html):
        yield "text", html[position:]
    yield from close(len(open_tags))


# An element is {"size": longest text, "text": its digest, None for a slot, "" for none,
# "parts": [...]}. A part is {"needed", "many", "of": {label: element}}: one element, or a
# repeated group of optional ones.


def _new() -> dict:
    return {"size": 0, "text": "", "parts": []}


def _joined(parts: list[dict], **marks: bool) -> dict:
    """One repeated group out of neighbouring parts."""
    group: dict = {"needed": any(p["needed"] for p in parts), "many": True, "of": {}} | marks
    for part in parts:
        for label, element in part["of"].items():
            group["of"][label] = merged(group["of"][label], element) if label in group["of"] else element
    return group


def merged(a: dict, b: dict) -> dict:
    """The element that stands for both: their texts compared, their parts aligned."""
    text = a["text"] if a["text"] == b["text"] or b["text"] == "" else b["text"] if a["text"] == "" else None
    return {"size": max(a["size"], b["size"]), "text": text, "parts": aligned(a["parts"], b["parts"])}


def aligned(a: list[dict], b: list[dict]) -> list[dict]:
    """Resolve the mismatches of two expressions into optional parts and repeated groups."""
    out, reached, met = list(a), 0, set()
    for part in b:
        hits = [k for k, other in enumerate(out) if not part["of"].keys().isdisjoint(other["of"])]
        if not hits:
            out.insert(reached, part | {"needed": False})
            met = {k + (k >= reached) for k in met} | {reached}
            reached += 1
            continue
        # a part of the other side that comes too late joins all that it has to skip back over
        low, high = min(hits), max(hits[-1], reached - 1 if hits[0] < reached else 0)
        one = low == high and out[low]["of"].keys() == part["of"].keys()
        marks = {"needed": part["needed"] and out[low]["needed"], "many": part["many"] or out[low]["many"]} if one else {}
        out[low : high + 1] = [_joined([*out[low : high + 1], part], **marks)]
        met = {k if k < low else max(k - (high - low), low) for k in met} | {low}
        reached = low + 1
    return [part if k in met else part | {"needed": False} for k, part in enumerate(out)]


def _append(parts: list[dict], label: str, element: dict) -> None:
    """Add the next element of a page; one that comes again makes a repeated group."""
    for k, part in enumerate(parts):
        if label in part["of"]:
            parts[k:] = [_joined([*parts[k:], {"needed": True, "many": False, "of": {label: element}}])]
            return
    parts.append({"needed": True, "many": False, "of": {label: element}})


def page_wrapper(html: str) -> dict:
    """The expression of a single page."""
    around = [_new()]
    for kind, value in events(html):
        if kind == "open":
            around.append(_new())
        elif kind == "close":
            element = around.pop()
            _append(around[-1]["parts"], value, element)
        elif kind == "text" and (text := " ".join(unescape(value).split())):
            size = len(text) + around[-1]["size"]
            before = around[-1]["text"] or ""
            around[-1].update(size=size, text=hashlib.md5((before + text).encode(errors="replace")).hexdigest()[:12])
    return around[0]


def expression(element: dict) -> str:
    """A wrapper in writing: ``?`` may be missing, ``+`` and ``*`` repeat, # is a text slot, = a fixed text."""
    text = {"": "", None: "#"}.get(element["text"], "=")
    parts = []
    for part in element["parts"]:
        inner = [f"<{label}>{expression(held)}</{label}>" for label, held in part["of"].items()]
        body = inner[0] if len(inner) == 1 else f"({''.join(f'({i})?' for i in inner)})"
        mark = {(True, False): "", (False, False): "?", (True, True): "+", (False, True): "*"}[part["needed"], part["many"]]
        parts.append(f"({body}){mark}" if mark and len(inner) == 1 else body + mark)
    return text + "".join(parts)


def _children(element: dict) -> Iterator[tuple[str, dict]]:
    for part in element["parts"]:
        yield from part["of"].items()


def _weight(element: dict, slots: bool) -> int:
    """Size of an element's texts, links and side parts left out; of its slots only, if asked."""
    own = element["size"] if element["text"] is None or not slots else 0
    return own + sum(_weight(held, slots) for label, held in _children(element) if label[-1] != "!" and label != "a")


def article_places(wrapper: dict) -> tuple[list[str], str]:
    """Paths of a host's article elements, and of the place with most text for pages without any."""
    places = []

    def search(element: dict, path: str) -> None:
        for label, held in _children(element):
            if label in ARTICLE_TAGS:
                places.append(f"{path}/{label}")
            elif label[-1] != "!":
                search(held, f"{path}/{label}")

    search(wrapper, "")
    slots, element, path = _weight(wrapper, True) > 0, wrapper, ""
    while True:
        weights = {label: _weight(held, slots) for label, held in _children(element) if label[-1] != "!" and label != "a" and label not in TEXT_TAGS}
        label = max(weights, key=lambda k: (weights[k], k), default=None)
        if label is None or 5 * weights[label] <= 4 * _weight(element, slots):
            return sorted(places), path
        path, element = f"{path}/{label}", dict(_children(element))[label]


def article_text(html: str, places: list[str], otherwise: str) -> str:
    """Text blocks at the given places, without side parts.

    A page with none of these places gives its text at ``otherwise``, or else all of it.
    """
    wanted, found = frozenset(places), False
    path, side, inside = [""], 0, 0
    texts: list[list[str]] = [[], [], []]
    blocks: list[list[str]] = [[], [], []]
    for kind, value in chain(events(html), [("break", None)]):
        if kind == "open":
            path.append(f"{path[-1]}/{value}")
            side += value[-1] == "!"
            inside += path[-1] in wanted
            found = found or path[-1] in wanted
        elif kind == "close":
            inside -= path[-1] in wanted
            side -= value[-1] == "!"
            path.pop()
        elif kind == "break":
            for held, done in zip(texts, blocks):
                if held and (block := " ".join(unescape("".join(held)).split())):
                    done.append(block)
                held.clear()
        elif not side:
            if inside:
                texts[0].append(value)
            elif not found:
                texts[2].append(value)
                if f"{path[-1]}/".startswith(f"{otherwise}/"):
                    texts[1].append(value)
    return "\n".join(blocks[0] if found else blocks[1] or blocks[2])


def _rows(column: pa.Array) -> Iterator[str]:
    for value in column:
        yield value.as_py() or ""


def _draft(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Wrappers of the hosts' pages in one task."""
    hosts: dict[str, dict] = {}

    def drafts() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"host": pa.array(hosts, pa.string()), "wrapper": pa.array(map(json.dumps, hosts.values()), pa.string())})

    for batch in batches:
        for host, html in zip(_rows(batch.column("host")), _rows(batch.column("html"))):
            wrapper = page_wrapper(html)
            hosts[host] = merged(hosts[host], wrapper) if host in hosts else wrapper
            if len(hosts) > HELD_HOSTS:
                yield drafts()
                hosts.clear()
    yield drafts()


def _merge(drafts: pa.Table) -> pa.Table:
    wrapper = None
    for text in sorted(drafts.column("wrapper").to_pylist()):
        wrapper = json.loads(text) if wrapper is None else merged(wrapper, json.loads(text))
    return pa.table({"host": drafts.column("host")[:1], "wrapper": pa.array([json.dumps(wrapper)])})


def _host(url: str):
    return F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), "^[^:/?#]*://([^/?#]*)", 1))


def site_wrappers(pages: DataFrame, url_column: str = "url", html_column: str = "html") -> DataFrame:
    """The wrapper of every host as JSON: (host, wrapper). Pages without a valid URL share one host."""
    rows = pages.select(_host(url_column).alias("host"), F.col(html_column).cast("string").alias("html"))
    drafts = stored(rows.mapInArrow(_draft, "host string, wrapper string").distinct(), "wrappers")
    while True:
        counts = drafts.groupBy("host").count()
        if (counts.agg(F.max("count")).first()[0] or 0) <= 1:
            return drafts
        dealt = drafts.join(counts, "host").withColumn("share", F.pmod(F.xxhash64("wrapper"), F.ceil(F.col("count") / MERGED_AT_ONCE)))
        drafts = stored(dealt.select("host", "share", "wrapper").groupBy("host", "share").applyInArrow(_merge, "host string, wrapper string"), "wrappers")


def _find_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        places = [json.dumps(article_places(json.loads(w))) for w in _rows(batch.column("wrapper"))]
        yield pa.RecordBatch.from_pydict({"host": batch.column("host"), "places": pa.array(places, pa.string())})


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known = lru_cache(10_000)(json.loads)
    for batch in batches:
        texts = [article_text(html, *known(places)) for html, places in zip(_rows(batch.column("html")), _rows(batch.column("places")))]
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def page_articles(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """The article of every page as plain text: page_id, url, text and n_chars.

    Character references are decoded, white space within a block becomes one space, and
    blocks stand on lines of their own. Menus, headers, footers, sidebars, notices, adverts,
    forms, comments, scripts and styles are left out, by their tags or by the names in their
    class, id or role.

    NULL and empty pages have an empty text; repeated rows are pages of their own; an empty
    table gives no rows.
    """
    places = stored(site_wrappers(pages, url_column, html_column).mapInArrow(_find_places, "host string, places string"), "article-places")
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), F.col(html_column).cast("string").alias("html"), _host(url_column).alias("host"))
    schema = f"page_id {rows.schema['id'].dataType.simpleString()}, url string, text string"
    # Spark sends the few short places to all pages, or splits hosts with many pages
    texts = rows.join(places, "host", "left").select("id", "url", "html", "places").mapInArrow(_extract, schema)
    return texts.withColumn("n_chars", F.length("text").cast("long"))

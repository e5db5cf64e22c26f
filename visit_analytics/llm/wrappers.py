"""Main text of web pages by wrappers inferred per host.

Pages of one host come from a few templates. Each page is read as a stream of
block tags and text slots. The streams of a host are aligned one after another
into a wrapper, a regular expression without alternatives: what repeats side by
side becomes a repeated group, what only some streams have becomes an optional
group, and texts become slots. Equal streams are merged before that and large
hosts are folded in parts, so a host with most of the pages is no single task.

The wrapper tells which slots belong to a repeated group of links only, and which
slots hold the same text in most articles of the host. Inside an article a group
of links is a menu if most of its links are the same everywhere; a list of sources
stays. Outside one, every group of links and every constant text goes. Tags and
names supplement this: they tell navigation, notices, adverts, forms and comments.
A page's main text is the text in the slots that remain: those of the article if
the page marks one, else all.

Copies of a page say nothing about its template. Pages that share their longest
text therefore count as one article, and constants need three articles.

Defined results for odd input: a null or empty html has an empty text; pages
without a url share one wrapper; unclosed tags end where a browser would end
them; a page that breaks off inside a tag loses that tag only; repeated pages
each get their own row.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from html import unescape

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visit_analytics.llm.common import hash64, materialize, texts

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attrs>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)(?P<end>>|\Z)",
    re.S,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)

# Elements whose content is no markup; it ends at the closing tag only.
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe"}
# Elements that flow inside a line of text and do not end a block.
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# An opening tag of the first kind ends an open element of the second kind.
ENDS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
        "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
ENDS |= {t: {"p"} for t in "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol pre section table ul".split()}
SCOPES = {"article", "main", "section", "div", "ul", "ol", "dl", "table", "body", "aside", "nav", "footer", "header", "form"}

NEVER_TEXT = set("head nav footer aside menu dialog select button svg canvas object".split())
OUTSIDE_WORDS = set("header masthead banner footer nav navbar navigation menu sidebar search contentinfo".split())
ANYWHERE_WORDS = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo comment comments respond disqus share "
    "sharing social related recommended newsletter subscribe cookie cookies consent notice notification popup modal "
    "breadcrumb breadcrumbs pagination widget login complementary".split()
)
COMMENT_WORDS = set("comment comments respond disqus".split())
# Words that go with another one to name the same thing, as in "comment-list" or "ad_box".
PART_WORDS = set(
    "area bar block body box btn button buttons container content element group inner item items links list main "
    "outer panel row section site slot text thread top bottom left right title wrap wrapper".split()
)
ARTICLE = {"article", "main"}
# Elements that hold whole pages; what they are called says nothing about the article in them.
NEVER_NAMED = {"html", "body", "main"}


def _called(names: list[list[str]], known: set[str]) -> bool:
    """Whether one of the names says ``known`` and nothing else: "share-box" does, "share-price" does not."""
    return any(known & set(name) and all(w in known or w in PART_WORDS for w in name) for name in names)


def _kind(tag: str, attrs: str) -> str:
    """The tag with a mark for what is in it.

    ``!`` is never main text, ``~`` only an article in it is, ``-`` is none
    outside an article, ``*`` is an article.
    """
    values = NAMES.findall(attrs) if attrs else []
    names = [re.findall(r"[a-z]+", name) for value in values for name in value.strip("\"'").lower().split()]
    if tag in NEVER_NAMED:
        return tag + "*" if tag in ARTICLE else tag
    if _called(names, COMMENT_WORDS):
        return tag + "!"
    if tag in ARTICLE or ["articlebody"] in names:
        return tag + "*"
    if tag == "form":
        return tag + "~"
    if tag in NEVER_TEXT or _called(names, ANYWHERE_WORDS):
        return tag + "!"
    return tag + "-" if tag == "header" or _called(names, OUTSIDE_WORDS) else tag


def read_page(html: str) -> Iterator[tuple[str, str, str]]:
    """Block events of a page: ("open", kind, path), ("close", tag, path), ("slot" or "links", text, path).

    A text slot is all text between two block events; it is "links" when every
    word of it lies in links.
    """
    stack: list[str] = []
    text: list[str] = []
    plain, linked, at = False, 0, 0

    def slot():
        nonlocal plain
        found = " ".join(unescape("".join(text)).split())
        text.clear()
        only_links, plain = not plain, False
        return [("links" if only_links else "slot", found, "/".join(stack))] if found else []

    def close_from(k: int):
        while len(stack) > k:
            name = stack.pop().rstrip("!~*-")
            yield "close", name, "/".join(stack)

    def add(part: str):
        nonlocal plain
        if part:
            text.append(part)
            plain = plain or (not linked and not part.isspace())

    while match := TOKEN.search(html, at):
        add(html[at : match.start()])
        at = match.end()
        tag = match["tag"]
        if tag is None:
            continue
        tag = tag.lower()
        if tag in INLINE:
            if tag == "a":
                linked = 0 if match["close"] else 1
            continue
        yield from slot()
        if match["close"]:
            names = [s.rstrip("!~*-") for s in stack]
            if tag in names:
                yield from close_from(len(names) - 1 - names[::-1].index(tag))
            linked = 0
            continue
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}[^>]*(?:>|\Z)", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        ended = ENDS.get(tag, ())
        for k in range(len(stack) - 1, -1, -1):
            name = stack[k].rstrip("!~*-")
            if name in ended:
                yield from close_from(k)
                break
            if name in SCOPES:
                break
        if tag not in VOID and match["end"]:
            stack.append(_kind(tag, match["attrs"]))
            yield "open", stack[-1], "/".join(stack)
    # A tag that breaks off at the end is markup; a lone "<" elsewhere is text.
    add(html[at:])
    yield from slot()
    yield from close_from(0)


# A wrapper is a tuple of items: "<kind", ">tag", "#" (text), "@" (links), or a
# group ("+", items) that repeats or ("?", items) that may be absent.
LONGEST_GROUP = 40


def _whole(items) -> bool:
    """Whether every element that begins in the items ends in them, and the other way round."""
    depth = 0
    for item in _flat(items):
        depth += (item[0] == "<") - (item[0] == ">")
        if depth < 0:
            return False
    return depth == 0


def fold_repeats(items) -> tuple:
    """Turn neighbouring equal runs of whole elements into repeated groups.

    Runs of over ``LONGEST_GROUP`` items stay as they are: what repeats in them is
    still told by its texts and names.
    """
    out: list = []
    for item in items:
        out.append(item)
        again = True
        while again:
            again = False
            for n in range(1, min(LONGEST_GROUP, len(out) - 1) + 1):
                before = out[-n - 1]
                if type(before) is tuple and before[0] == "+" and len(before[1]) == n and list(before[1]) == out[-n:]:
                    del out[-n:]
                    again = True
                    break
                if before == out[-1] and 2 * n <= len(out) and out[-2 * n : -n] == out[-n:] and _whole(out[-n:]):
                    group = out[-n:]
                    del out[-2 * n :]
                    same = n == 1 and type(group[0]) is tuple
                    out.append(group[0] if same else ("+", tuple(group)))
                    again = not same
                    break
    return tuple(out)


def stream_of(html: str) -> tuple:
    """A page's structure with its repeats folded."""
    signs = {"open": "<", "close": ">"}
    items = [signs[e] + v if e in signs else "#" if e == "slot" else "@" for e, v, _ in read_page(html)]
    return fold_repeats(items)


def align(wrapper: tuple, other: tuple) -> tuple:
    """The wrapper that covers both: mismatches become repeated or optional groups."""
    if wrapper == other:
        return wrapper
    out: list = []
    for same, a, b, c, d in SequenceMatcher(None, wrapper, other, autojunk=False).get_opcodes():
        left, right = wrapper[a:b], other[c:d]
        if same == "equal":
            out += left
            continue
        for one, two in ((left, right), (right, left)):
            if len(one) == 1 and type(one[0]) is tuple and one[0][1] == (two[0][1] if len(two) == 1 and type(two[0]) is tuple else two):
                # Once and often is often; present and optional is optional.
                out.append(one[0] if one[0][0] == "?" or type(two[0]) is not tuple else two[0])
                break
        else:
            for part in (left, right):
                if len(part) == 1 and type(part[0]) is tuple and part[0][0] == "?":
                    out += part
                elif part:
                    out.append(("?", part))
    return fold_repeats(out)


def menu_paths(wrapper: tuple) -> list[str]:
    """Paths of slots that lie in repeated groups of links only, wherever they occur."""
    menus: set[str] = set()
    others: set[str] = set()
    stack: list[str] = []

    def walk(items, menu: bool):
        for item in items:
            if type(item) is tuple:
                kinds = set(_flat(item[1]))
                walk(item[1], menu or (item[0] == "+" and "@" in kinds and "#" not in kinds))
            elif item[0] == "<":
                stack.append(item[1:])
            elif item[0] == ">":
                if stack:
                    stack.pop()
            else:
                (menus if menu else others).add("/".join(stack))

    walk(wrapper, False)
    return sorted(menus - others)


def _flat(items) -> Iterator[str]:
    for item in items:
        if type(item) is tuple:
            yield from _flat(item[1])
        else:
            yield item


@lru_cache(maxsize=100_000)
def role(path: str) -> str:
    """Whether a slot with these elements around it is "article", other "text", or "none" of the main text."""
    marks = [s[-1] for s in path.split("/") if s]
    if "!" in marks:
        return "none"
    before = marks[: marks.index("*")] if "*" in marks else marks
    if "~" in (marks[len(before) :] or marks):
        return "none"
    return "none" if "-" in before else "article" if "*" in marks else "text"


def main_text(html: str, menus: set[str], constants: set[int]) -> str:
    """The text of the page's main slots, one space between blocks.

    ``menus`` are the paths of the wrapper's link groups, ``constants`` the hashes
    of the texts that it has everywhere.
    """
    slots = [(role(path), text, path) for event, text, path in read_page(html) if event in ("slot", "links")]
    article = [(text, path) for kind, text, path in slots if kind == "article"]
    fixed: dict[str, int] = {}
    for text, path in article:
        if path in menus:
            fixed[path] = fixed.get(path, 0) + (1 if hash64(text.encode()) in constants else -1)
    found = [text for text, path in article if fixed.get(path, -1) < 0]
    return " ".join(found or [
        text for kind, text, path in slots
        if kind == "text" and path not in menus and hash64(text.encode()) not in constants
    ])


def constant_texts(pages: DataFrame) -> DataFrame:
    """``host`` and ``constants``, hashes of the texts on most of its articles (host, html).

    A host has at most twice as many of them as an average page has texts.
    """

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: set[tuple[str, int, int | None]] = set()
            for host, html in zip(texts(batch, "host"), texts(batch, "html")):
                found = {text for event, text, _ in read_page(html) if event in ("slot", "links")}
                if found:
                    article = hash64(max(found, key=lambda t: (len(t), t)).encode())
                    rows |= {(host, article, hash64(text.encode())) for text in found} | {(host, article, None)}
            columns = list(zip(*rows)) if rows else [[], [], []]
            types = [pa.string(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["host", "article", "slot"])

    seen = pages.select("host", "html").mapInArrow(slots, "host string, article long, slot long").distinct()
    # The row without a slot counts the host's articles.
    counts = materialize(seen.groupBy("host", "slot").agg(F.count(F.lit(1)).alias("n")).where("n >= 2"))
    totals = counts.where("slot is null and n >= 3").select("host", F.col("n").alias("articles"))
    most = counts.where("slot is not null").join(totals, "host").where("2 * n > articles")
    return most.groupBy("host").agg(F.collect_list("slot").alias("constants"))


def infer_wrappers(pages: DataFrame, parts: int = 16) -> DataFrame:
    """``host`` and ``menus``, the paths of the link groups in its wrapper.

    ``pages`` has ``host`` and ``html``. Wrappers are aligned per part of a
    host's distinct streams, then the parts' wrappers are aligned.
    """

    def shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {(h, repr(stream_of(t))) for h, t in zip(texts(batch, "host"), texts(batch, "html"))}
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.string()) for c in (zip(*sorted(found)) if found else ([], []))], ["host", "shape"]
            )

    def fold(rows: pd.DataFrame) -> pd.DataFrame:
        from ast import literal_eval

        wrapper = None
        for shape in sorted(rows["shape"], key=lambda s: (len(s), s)):
            stream = literal_eval(shape)
            wrapper = stream if wrapper is None else align(wrapper, stream)
        return pd.DataFrame({"host": rows["host"].iloc[:1], "shape": [repr(wrapper)]})

    def judge(rows: pd.DataFrame) -> pd.DataFrame:
        from ast import literal_eval

        whole = fold(rows)
        return pd.DataFrame({"host": whole["host"], "menus": [menu_paths(literal_eval(whole["shape"].iloc[0]))]})

    distinct = pages.select("host", "html").mapInArrow(shapes, "host string, shape string").distinct()
    partial = distinct.groupBy("host", F.pmod(F.xxhash64("shape"), F.lit(parts))).applyInPandas(
        fold, "host string, shape string"
    )
    return partial.groupBy("host").applyInPandas(judge, "host string, menus array<string>")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every page (page_id, url, html)."""
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#\\]*)", 1), F.lit("")))
    source = pages.select("page_id", "url", "html", host.alias("host"))
    wrappers = materialize(infer_wrappers(source).join(constant_texts(source), "host", "left"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = zip(texts(batch, "html"), batch.column("menus"), batch.column("constants"))
            found = [main_text(html, set(m.as_py() or ()), set(c.as_py() or ())) for html, m, c in known]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(found, pa.string())], ["page_id", "url", "text"]
            )

    return (
        source.join(wrappers, "host", "left").select("page_id", "url", "html", "menus", "constants")
        .mapInArrow(run, "page_id bigint, url string, text string")
    )

"""Main text of web pages by deducing each host's page template.

The tokens of a page are its tags and text blocks, told apart by where they
stand. Tokens that occur equally often on the same pages of a host form an
equivalence class; large classes that reach most of the host's pages, keep the
same order on all of them and nest form the template that generated them. What
stands between template tokens are the slots that hold a page's own data. The
main text is what the slots hold, less the parts that markup names as menus,
adverts, comments and the like.

Pages can carry copies of one article, whose text is data however often it
occurs. Pages with the same main text therefore count once, and an article that
is mostly made of repeated text is taken for an edited copy and kept whole.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repcube.llm.tables import stored

TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|textarea|noscript|template|svg|iframe)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*)>"
    r"|<[!?][^>]*>",
    re.S | re.I,
)
NAMED = re.compile(r"(?<![\w-])(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
# Elements without content or end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that stand within a line of text; any other one begins and ends a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
# Elements that never hold main text.
ASIDE = frozenset("nav footer aside head button select label legend dialog menu".split())
# What class, id or role call such parts. Only the last word counts, as in "article-footer", after words for any kind of container.
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert alerts banner breadcrumb breadcrumbs comment comments cookie cookies consent "
    "disqus discussion footer login masthead menu nav navbar navigation newsletter notice notices pagination popup promo promoted "
    "promotion related replies responses share sharing sidebar social sponsor sponsored subscribe toolbar widget widgets".split()
)
CONTAINER_WORDS = frozenset(
    "area articles bar block body bottom box buttons container content form icons inner items left links list outer panel "
    "posts region right row section signup stories thread top wrap wrapper".split()
)
# First words of names that say what a part has or belongs to, not what it is.
QUALIFIERS = frozenset("category format has hide is no not status tag type with without".split())
# A class belongs to the template from so many pages on, and from this share of its host's pages.
LEAST_PAGES, LEAST_SHARE = 3, 0.5
PAGE = 0


@dataclass
class Block:
    """A run of text without a block boundary, its token, whether it lies in an article or main element, and its form.

    ``form`` numbers the page's forms from 1; it is 0 outside forms and in an article that a form holds.
    """

    text: str
    token: int
    main: bool
    form: int


def names_aside(name: str, main: bool) -> bool:
    """Whether a class, id or role names a part as something else than main text; a header within it is part of it."""
    words = [w for w in re.split(r"[^a-z]+", name) if w]
    if len(words) > 1 and words[0] in QUALIFIERS:
        return False
    while len(words) > 1 and words[-1] in CONTAINER_WORDS:
        words.pop()
    return bool(words) and (words[-1] in ASIDE_WORDS or (words[-1] == "header" and not main))


def _kind(name: str, attributes: str, main: bool) -> tuple[bool, bool]:
    """Whether an element holds something else than main text, and whether it is the main element."""
    if name in ("html", "body", "h1"):
        return False, False
    if name in ASIDE or (name == "header" and not main):
        return True, False
    names = [(m[1].lower(), n) for m in NAMED.finditer(attributes) for n in (m[2] or m[3] or m[4] or "").lower().split()]
    is_main = name in ("article", "main") or ("role", "main") in names
    if is_main:
        # Comments are often articles of their own.
        return any({"comment", "comments"} & set(re.split(r"[^a-z]+", n)) for _, n in names), True
    # A heading is no header of the site.
    return any(names_aside(n, main or name in ("h2", "h3", "h4", "h5", "h6")) for _, n in names), False


def without_forms(blocks: list[Block], pages: set[int]) -> list[Block]:
    """The blocks outside forms and in ``pages``, the forms around a whole page; if there are none, a form is the page."""
    return [b for b in blocks if not b.form or b.form in pages] or blocks


def without_open_tags(html: str) -> str:
    """``html`` with each "<" after the last ">" as text, since no tag begins there; only a comment can."""
    end = html.rfind(">") + 1
    text, comment, _ = html[end:].partition("<!--")
    return html[:end] + text.replace("<", "&lt;") + comment


def read_page(html: str | None) -> tuple[list[Block], list[int]]:
    """The text blocks outside menus, adverts and the like, and all tokens, both in page order."""
    html, at = without_open_tags(html or ""), 0
    # Open elements: name, position code, aside, main, form.
    stack: list[tuple[str, int, bool, bool, int]] = [("", 1, False, False, 0)]
    opened: Counter = Counter()
    forms, page_forms = 0, set()
    blocks: list[Block] = []
    tokens, parts = [PAGE], []

    def end_block() -> None:
        text = " ".join(unescape("".join(parts)).split())
        parts.clear()
        if text:
            _, place, aside, main, form = stack[-1]
            token = xxhash.xxh64_intdigest(text.encode("utf-8", "replace"), place) >> 1
            tokens.append(token)
            if not aside:
                blocks.append(Block(text, token, main, form))

    def close(name: str) -> None:
        while opened[name]:
            last = stack.pop()[0]
            opened[last] -= 1
            if last == name:
                return

    for tag in TAG.finditer(html):
        parts.append(html[at : tag.start()])
        at = tag.end()
        name = (tag["name"] or "").lower()
        if name in INLINE:
            parts.append(" " * (name == "br"))
            continue
        if not name:
            continue
        end_block()
        if tag["end"]:
            close(name)
            continue
        if name in ("p", "li", "td", "th", "tr", "dt", "dd", "option") and stack[-1][0] == name:
            close(name)
        _, place, aside, main, form = stack[-1]
        place = zlib.crc32(name.encode("utf-8", "replace"), place)
        tokens.append(place)
        if name not in VOID:
            own_aside, own_main = _kind(name, tag["attributes"], main)
            if name == "form":
                forms += 1
                form = forms
            elif name == "h1":
                page_forms.add(form)
            elif own_main:
                form = 0
            stack.append((name, place, aside or own_aside, main or own_main, form))
            opened[name] += 1
    parts.append(html[at:])
    end_block()
    return without_forms(blocks, page_forms) if forms else blocks, tokens


def candidates(blocks: list[Block]) -> list[Block]:
    """The blocks in articles and main elements, or all of them if there are none."""
    return [b for b in blocks if b.main] or blocks


def main_text(html: str | None, template: set[int]) -> str:
    """The page's main text: blocks joined by an empty line; empty if there is none."""
    found = candidates(read_page(html)[0])
    kept = [b for b in found if b.token not in template]
    # A copy shares more with other pages than it has of its own, by blocks and by length.
    if found and found[0].main and 2 * len(kept) < len(found) and 2 * sum(len(b.text) for b in kept) < sum(len(b.text) for b in found):
        kept = found
    return "\n\n".join(b.text for b in kept)


def out_of_order(places: list[int]) -> set[int]:
    """The positions of ``places`` outside its longest increasing run of members."""
    if all(a < b for a, b in zip(places, places[1:])):
        return set()
    ends, last, before = [], [], []
    for k, place in enumerate(places):
        at = bisect_right(ends, place)
        ends[at:], last[at:] = [place, *ends[at + 1 :]], [k, *last[at + 1 :]]
        before.append(last[at - 1] if at else -1)
    kept, k = set(), last[-1]
    while k >= 0:
        kept.add(k)
        k = before[k]
    return set(range(len(places))) - kept


def misplaced(tokens: list[int], classes: list[list[int]]) -> set[int]:
    """The tokens of ``classes`` that don't fit a page.

    The k-th occurrences of a class's tokens must follow each other in the
    order of the class, before any of the next ones. They span a part of the
    page, and two classes nest if such parts never cross; of two that do, the
    smaller class doesn't fit.
    """
    of = {t: (c, k) for c, members in enumerate(classes) for k, t in enumerate(members)}
    times: Counter = Counter()
    found: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
    for at, token in enumerate(tokens):
        if token in of:
            c, k = of[token]
            found[c].append((times[token] * len(classes[c]) + k, at, token))
            times[token] += 1
    wrong = {rows[k][2] for rows in found.values() for k in out_of_order([r[0] for r in rows])}
    parts = sorted((at, c, place // len(classes[c])) for c, rows in found.items() for place, at, token in rows if token not in wrong)
    left = Counter((c, turn) for _, c, turn in parts)
    open_parts: list[tuple[int, int]] = []
    for _, *part in parts:
        part = tuple(part)
        if part in open_parts:
            while open_parts[-1] != part:
                crossed = open_parts.pop()
                wrong.update(classes[min(part[0], crossed[0], key=lambda c: (len(classes[c]), -c))])
        else:
            open_parts.append(part)
        left[part] -= 1
        if not left[part]:
            open_parts.pop()
    return wrong


def host_of(url: str = "url") -> Column:
    """The host in lower case; empty for a null or odd url."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1), F.lit("")))


def host_templates(pages: DataFrame) -> DataFrame:
    """``host, template``: the tokens of each host's template, at most about twice as many as a page has."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for host, html in zip(batch["host"], batch["html"]):
                blocks, tokens = read_page(html)
                text = "\n\n".join(b.text for b in candidates(blocks))
                rows.append((host, xxhash.xxh64_intdigest(text.encode("utf-8", "replace")) >> 1, np.array(tokens, np.int64).tobytes()))
            yield pd.DataFrame(rows, columns=["host", "page", "tokens"])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for host, page, packed in zip(batch["host"], batch["page"].tolist(), batch["tokens"]):
                tokens, first, times = np.unique(np.frombuffer(packed, np.int64), return_index=True, return_counts=True)
                rows += zip([host] * len(tokens), [page] * len(tokens), tokens.tolist(), times.tolist(), first.tolist())
            yield pd.DataFrame(rows, columns=["host", "page", "token", "times", "first"])

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, set[int]] = defaultdict(set)
        for batch in batches:
            rows = []
            for host, packed, classes in zip(batch["host"], batch["tokens"], batch["classes"]):
                new = misplaced(np.frombuffer(packed, np.int64).tolist(), [c.tolist() for c in classes]) - known[host]
                known[host] |= new
                rows += [(host, token) for token in new]
            yield pd.DataFrame(rows, columns=["host", "token"])

    # Pages of a host with the same main text count once.
    own = pages.select(host_of().alias("host"), "html").mapInPandas(read, "host string, page long, tokens binary")
    distinct = stored(own.groupBy("host", "page").agg(F.min("tokens").alias("tokens")), "page-tokens")
    # The pages and counts of a token are its occurrence vector; equal vectors have equal signatures. The first of these pages gives the order.
    vectors = stored(
        distinct.mapInPandas(count, "host string, page long, token long, times int, first int")
        .groupBy("host", "token")
        .agg(
            F.count("*").alias("pages"),
            F.bit_xor(F.xxhash64("page", "times")).alias("signature"),
            F.min(F.struct("page", "first"))["first"].alias("first"),
        ),
        "token-vectors",
    )
    hosts = vectors.where(F.col("token") == PAGE).select("host", F.col("pages").alias("all_pages"))
    common = vectors.join(hosts, "host").where((F.col("pages") >= LEAST_PAGES) & (F.col("pages") >= F.col("all_pages") * LEAST_SHARE))

    def classes(tokens: DataFrame) -> DataFrame:
        found = tokens.groupBy("host", "signature", "pages").agg(F.sort_array(F.collect_list(F.struct("first", "token")))["token"].alias("tokens"))
        return found.where(F.size("tokens") > 1).groupBy("host").agg(F.sort_array(F.collect_list("tokens")).alias("classes"))

    common = stored(common.select("host", "signature", "pages", "first", "token"), "common-tokens")
    wrong = distinct.join(classes(common), "host").mapInPandas(check, "host string, token long").distinct()
    fitting = classes(common.join(wrong, ["host", "token"], "left_anti"))
    return stored(fitting.select("host", F.flatten("classes").alias("template")), "host-templates")


def extract_text(pages: DataFrame) -> DataFrame:
    """Per page: ``page_id, url, text, n_chars``.

    Character references are decoded, white space inside a block becomes one
    blank, and blocks are joined by two line breaks. Null and empty pages give
    an empty text; pages without a host share a template; hosts with fewer
    than three pages have none, and only markup tells their parts apart. Repeated
    rows get the same result each and count as one page of the template. An empty table gives an empty result; columns other than ``page_id``, ``url``
    and ``html`` are ignored.
    """
    own = pages.select("page_id", "url", "html", host_of().alias("host"))

    def texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [main_text(h, set() if t is None else set(t)) for h, t in zip(batch["html"], batch["template"])]
            yield batch[["page_id", "url"]].assign(text=found, n_chars=[len(t) for t in found])

    return (
        own.join(host_templates(pages), "host", "left")
        .select("page_id", "url", "html", "template")
        .mapInPandas(texts, "page_id long, url string, text string, n_chars long")
    )

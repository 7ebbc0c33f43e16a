"""The main text of web pages, found with the template that the pages of a host share.

Elements and texts are tokens. A token's occurrence vector says how often it stands in each page of
its host; tokens with equal vectors form a class. A text in the class of an element around it
belongs to the template, as it comes with that element every time. What remains are slots. Those
that hold the article are returned; slots that name another purpose, or that are mostly links
on the whole host, are not.

Vectors are never built: a checksum over (page, count) stands for them, so a host with very many
pages is counted like any other.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from wordtally.llm.tables import map_rows, stored

LEAST_PAGES = 3
BROADCAST_BYTES = 64 << 20

_NAME = r"[a-zA-Z][^\s/>]*"
_TAG = re.compile(
    r"<!--.*?(?:--!?>|\Z)|<[!?][^>]*>"
    rf"|<(?P<close>/?)(?P<name>{_NAME})(?P<attrs>(?:[^'\">]|\"[^\"]*\"|'[^']*')*+|[^>]*)>", re.DOTALL)
_ATTR = re.compile(r"""([^\s"'>/=]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Elements whose text is no markup, and never part of the page's text.
RAW = frozenset("script style title textarea noscript iframe xmp noembed noframes".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rb rp rt "
    "s samp small span strike strong sub sup time tt u var".split())
# Elements that end where one of the same group begins.
SIBLINGS = {name: group for group in (("li",), ("dt", "dd"), ("tr",), ("td", "th"), ("option",))
            for name in group}
LISTS = frozenset("ul ol dl table select".split())
MAIN = frozenset("article main".split())
ASIDE = frozenset("head nav header footer aside form menu dialog button select template svg object "
                  "canvas audio video".split())
ASIDE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert menu".split())
# Words in a class or an id that name a part of the page other than its article.
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo promotion banner cookie cookies "
    "consent gdpr notice notices newsletter subscribe signup login comment comments replies disqus "
    "sidebar menu nav navbar navigation breadcrumb breadcrumbs footer header masthead related share "
    "sharing social popup modal overlay widget pagination".split())
# Before one of these words, they say that an element has such a part, not that it is one.
WITH = frozenset("has with no without".split())


class Block(NamedTuple):
    """A run of text without a block element inside: the elements around it, and what they say."""

    path: tuple[int, ...]
    text: str
    link_chars: int
    main: bool
    aside: bool


class _Element(NamedTuple):
    name: str
    token: int
    main: bool
    aside: bool


def _attributes(text: str) -> dict[str, str]:
    return {m[1].lower(): unescape(m[2] or m[3] or m[4] or "") for m in _ATTR.finditer(text)}


def _is_aside(name: str, attributes: dict[str, str], in_article: bool) -> bool:
    if name in ASIDE or attributes.get("role", "").lower() in ASIDE_ROLES:
        return True
    if name in ("html", "body", "main") or name == "article" and not in_article:
        return False
    for label in f"{attributes.get('class', '')} {attributes.get('id', '')}".split():
        words = [w.lower() for w in _WORD.findall(label)]
        if words and words[0] not in WITH and not ASIDE_WORDS.isdisjoint((words[0], words[-1])):
            return True
    return False


def page_blocks(html: str) -> tuple[list[Block], Counter]:
    """The text blocks of a page in order, and how often each element occurs in it.

    An element is known by a hash of its name and classes and of the elements around it.
    Tags that are left open end where a browser ends them, or with the element around them.
    """
    stack = [_Element("", 0, False, False)]
    blocks, elements, lower = [], Counter(), None
    parts, links, linked, at = [], 0, False, 0

    def add(text):
        nonlocal links
        parts.append(text)
        links += len(text) if linked else 0

    def end_block():
        nonlocal links, linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            top = stack[-1]
            blocks.append(Block(tuple(e.token for e in stack[1:]), text, min(links, len(text)), top.main,
                                top.aside))
        parts.clear()
        links, linked = 0, False

    def close(names, within=frozenset()):
        for i in range(len(stack) - 1, 0, -1):
            if stack[i].name in names:
                del stack[i:]
                return
            if stack[i].name in within:
                return

    while tag := _TAG.search(html, at):
        add(html[at:tag.start()])
        at, name = tag.end(), (tag["name"] or "").lower()
        if not name:
            continue
        if name in RAW and not tag["close"]:
            lower = html.lower() if lower is None else lower
            at = lower.find(f"</{name}", at)
            if at < 0:
                at = len(html)
            continue
        if name in VOID:
            if name == "hr":
                end_block()
            elif name == "br":
                add(" ")
            continue
        attributes = {} if tag["close"] or not tag["attrs"].strip() else _attributes(tag["attrs"])
        if name in INLINE:
            linked = not tag["close"] if name == "a" else linked
            inside = any(e.name == "article" for e in stack)
            if not (stack[-1].name in INLINE if tag["close"] else _is_aside(name, attributes, inside)):
                continue  # only inline elements with a purpose of their own stand on the stack
        end_block()
        if tag["close"]:
            close({name}, within=frozenset() if name not in INLINE else {"p", "div"})
            continue
        if name not in INLINE:
            close({"p"}, within=MAIN | LISTS | {"div", "section", "td", "th", "li"})
            if name in SIBLINGS:
                close(set(SIBLINGS[name]), within=LISTS)
        around = stack[-1]
        label = f"{around.token} {name} {re.sub('[0-9]+', '', attributes.get('class', ''))}"
        token = xxh64_intdigest(label) >> 1
        elements[token] += 1
        stack.append(_Element(name, token, around.main or name in MAIN,
                              around.aside or _is_aside(
                                  name, attributes, any(e.name == "article" for e in stack))))
    add(html[at:])
    end_block()
    return blocks, elements


def _text_token(block: Block) -> int:
    return xxh64_intdigest(f"{block.path[-1] if block.path else 0} {block.text}") >> 1


def main_text(html: str, fixed: frozenset[int] = frozenset(), menus: frozenset[int] = frozenset()) -> str:
    """The text of a page's article, blocks separated by an empty line.

    Without an ``article`` or ``main`` element all slots count but those of the template: texts in
    ``fixed`` and elements in ``menus``, see :func:`host_templates`.
    """
    blocks, _ = page_blocks(html)
    kept = [b for b in blocks if not b.aside]
    if any(b.main for b in blocks):
        kept = [b for b in kept if b.main]
    else:
        kept = [b for b in kept if _text_token(b) not in fixed and menus.isdisjoint(b.path)]
    return "\n\n".join(b.text for b in kept)


_TOKENS = ("host string, page long, tokens array<struct<token:long,n:long,chars:long,links:long,"
           "around:array<long>>>")


def _page_tokens(batches):
    """The elements of every page, and its texts outside of an article, with their counts."""
    for batch in batches:
        rows = []
        for host, html in zip(*(c.to_pylist() for c in batch.columns)):
            blocks, elements = page_blocks(html)
            chars, links, texts = Counter(), Counter(), Counter()
            around = {}
            for b in blocks:
                for token in b.path:
                    chars[token] += len(b.text)
                    links[token] += b.link_chars
                if not b.main:
                    texts[_text_token(b)] += 1
                    around[_text_token(b)] = b.path
            rows.append({"host": host, "page": xxh64_intdigest(html) >> 1, "tokens": [
                *({"token": t, "n": n, "chars": chars[t], "links": links[t], "around": None}
                  for t, n in elements.items()),
                *({"token": t, "n": n, "chars": 0, "links": 0, "around": list(around[t])}
                  for t, n in texts.items())]})
        yield rows


def host_templates(pages: DataFrame) -> DataFrame:
    """``(host, fixed, menus)`` for hosts with a template: its texts, and elements that are menus.

    ``pages`` has the columns ``host`` and ``html``. Copies of a page count once; a token must stand
    in at least ``LEAST_PAGES`` different ones. Both arrays are bounded by the size of a page.
    """
    counted = stored(
        map_rows(pages.select("host", "html"), _page_tokens, _TOKENS).dropDuplicates(["host", "page"])
        .select("host", "page", F.inline("tokens"))
        .groupBy("host", "token").agg(
            F.bit_xor(F.xxhash64("page", "n")).alias("vector"), F.count("*").alias("pages"),
            F.sum("chars").alias("chars"), F.sum("links").alias("links"),
            F.any_value("around").alias("around"))
        .where(F.col("pages") >= LEAST_PAGES), "page-tokens")
    elements, texts = counted.where("around IS NULL"), counted.where("around IS NOT NULL")
    fixed = (texts.select("host", "vector", F.col("token").alias("text"), F.explode("around").alias("token"))
             .join(elements.select("host", "vector", "token"), ["host", "vector", "token"], "left_semi")
             .select("host", "text", F.lit(None).cast("long").alias("menu")))
    menus = elements.where("links * 2 > chars").select(
        "host", F.lit(None).cast("long").alias("text"), F.col("token").alias("menu"))
    return fixed.union(menus).groupBy("host").agg(
        F.collect_set("text").alias("fixed"), F.collect_set("menu").alias("menus"))


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                      html_col: str = "html") -> DataFrame:
    """``(id, url, text)``: the main text of every page.

    Character references are decoded, white space within a block becomes one space, and blocks
    are joined by an empty line. Null or empty pages, and those without an article, have an empty
    text. Pages without a host in their address share one template.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"),
                        F.coalesce(html_col, F.lit("")).alias("html"),
                        F.lower(F.regexp_extract(F.coalesce(url_col, F.lit("")), "//([^/?#]*)", 1)).alias("host"))
    templates = stored(host_templates(rows), "page-templates")
    size = templates.agg(F.sum(F.size("fixed") + F.size("menus") + F.length("host") + 16)).first()[0] or 0
    known = F.broadcast(templates) if size * 8 <= BROADCAST_BYTES else templates
    of_id = rows.schema["id"].dataType.simpleString()

    def extract(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                yield [{"id": row["id"], "url": row["url"], "text": main_text(
                    row["html"], frozenset(row["fixed"] or ()), frozenset(row["menus"] or ()))}
                    for row in batch.slice(at, 256).to_pylist()]

    joined = rows.join(known, "host", "left").select("id", "url", "html", "fixed", "menus")
    return map_rows(joined, extract, f"id {of_id}, url string, text string").toDF(id_col, url_col, "text")

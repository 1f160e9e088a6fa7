"""Main text of web pages, by deducing the template that pages of a host share.

A page is a sequence of tokens: its tags, each with the tags around it, and its blocks of text.
Tokens with the same number of occurrences in every page of a host form an equivalence class. The
tokens of a class that lie in one slot of the classes around them, the page itself outermost, are
a valid class when they are many and most pages have them. The valid classes, nested in this way,
make up the host's template. What lies between its tokens in a page are the page's slots. The main
text is in the slots inside the article, or, where a page marks none, in all slots outside parts
such as menus and footers.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from hashlib import blake2b
from html import unescape

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.broadcast import bounded_broadcast
from paddock.operators.spread import scratch_table
from paddock.session import ship_package
from paddock.sources.tables import read_table

# A class is valid with this many tokens, on this many pages and this share of its host's pages.
MIN_TOKENS = 3
MIN_PAGES = 5
MIN_SHARE = 0.8
# An article is a copy of others on its host if it shares a block of this many words, or if the
# template leaves less than this share of its text.
SHARED_WORDS = 15
SLOT_SHARE = 0.25

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|iframe|svg|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]++|=\s*+(?:\"[^\"]*\"|'[^']*')?+)*+)>"
    r"|<[!?][^>]*>",
    re.S | re.I,
)
UNCLOSED_TAG = re.compile(r"<(?=[a-z/])", re.I)
ATTRIBUTE = re.compile(r"([^\s=/>\"']+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?")
INVISIBLE = re.compile(r"display\s*:\s*none", re.I)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
# Elements that are never part of an article. A name in class, id or role tells such a part when
# all of its words are among OUTSIDE_WORDS and PART_WORDS, with one of the former at least.
OUTSIDE = frozenset("head nav footer aside button select menu dialog object audio video canvas map".split())
OUTSIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement adsense banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie cookies consent "
    "disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice popup promo promotion related replies respond search "
    "share sharing sidebar signup skip social sponsor sponsored subscribe toolbar widget".split()
)
PART_WORDS = frozenset(
    "area articles bar block bottom box button buttons container content footer form group header icons inner item items left link links list "
    "main media page post posts primary right secondary section site stories to top wrap wrapper".split()
)
OUTSIDE_NAMES = frozenset(["site-header", "page-header"])
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# The number of all containers that cannot hold the article; others have their own.
NEVER = 0
ARTICLE, MAIN = "article", "main"


def _hash(*parts: str) -> int:
    return int.from_bytes(blake2b("\x00".join(parts).encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def names_outside(name: str) -> bool:
    """Whether a class, id or role names a menu, a footer or the like."""
    words = re.split(r"[_-]+", name.lower().strip("_-"))
    return name.lower() in OUTSIDE_NAMES or (
        any(w in OUTSIDE_WORDS for w in words) and all(w in OUTSIDE_WORDS or w in PART_WORDS for w in words)
    )


def blocks(html: str) -> Iterator[tuple[str, str, tuple[int, ...], str, bool]]:
    """A page's tags and blocks of text in order: (path, text, outside, region, linked).

    A tag has no text. ``outside`` has the menus, footers and the like around the block:
    ``NEVER``, or the number of a container that may still hold the article, below 0 for a form.
    ``region`` is the article or main element around it, if any, and ``linked`` that all of its
    text is in links.
    """
    stack: list[tuple[str, tuple[int, ...], str]] = []
    containers = 0
    text: list[str] = []
    plain = False
    position = 0

    def state() -> tuple[str, tuple[int, ...], str]:
        return "/".join(s[0] for s in stack if s[0] not in INLINE), stack[-1][1] if stack else (), stack[-1][2] if stack else ""

    def flush() -> Iterator[tuple[str, str, tuple[int, ...], str, bool]]:
        nonlocal plain
        found = " ".join(unescape("".join(text)).split())
        if found:
            path, outside, region = state()
            yield path, found, outside, region, not plain
        text.clear()
        plain = False

    # A tag that the page's end cuts off is no text. Without it, no search for a tag's end fails.
    last = html.rfind(">") + 1
    html = html[:last] + UNCLOSED_TAG.split(html[last:], maxsplit=1)[0]
    for token in TOKEN.finditer(html):
        if token.start() > position:
            part = html[position : token.start()]
            text.append(part)
            plain = plain or (bool(part.strip()) and not any(s[0] == "a" for s in stack))
        position = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag == "br":
            text.append(" ")
        if tag not in INLINE:
            yield from flush()
        if token["end"]:
            if any(s[0] == tag for s in stack):
                while stack.pop()[0] != tag:
                    pass
        elif tag not in VOID:
            if tag not in INLINE:
                # An open paragraph or item ends where the next begins; inline tags end with it.
                while stack and (stack[-1][0] in INLINE or stack[-1][0] == tag and tag in ("p", "li", "dt", "dd", "option", "tr", "td")  or stack[-1][0] == "p"):
                    stack.pop()
            outside, region = (stack[-1][1], stack[-1][2]) if stack else ((), "")
            attributes = {n.lower(): v.strip("\"'") for n, v in ATTRIBUTE.findall(token["attributes"])} if token["attributes"] else {}
            names = f"{attributes.get('class', '')} {attributes.get('role', '')}".split()
            if not region and tag not in HEADINGS:
                # In an article, and on headings, ids are anchors made from the heading's words.
                names += attributes.get("id", "").split()
            hidden = "hidden" in attributes or INVISIBLE.search(attributes.get("style", ""))
            if hidden or tag in OUTSIDE or (tag == "header" and region != ARTICLE):
                outside = (*outside, NEVER)
            elif tag == "form" or (tag not in ("html", "body", ARTICLE, MAIN) and any(map(names_outside, names))):
                containers += 1
                outside = (*outside, -containers if tag == "form" else containers)
            if tag in (ARTICLE, MAIN) or "main" in names:
                region = ARTICLE if ARTICLE in (tag, region) else MAIN
            stack.append((tag, outside, region))
            if tag not in INLINE:
                yield state()[0], "", outside, region, False
    text.append(html[position:])
    plain = plain or bool(html[position:].strip())
    yield from flush()


def holders(found: list[tuple[str, str, tuple[int, ...], str, bool]]) -> set[int]:
    """The containers around the first article, or else main element; without any, forms with most of the text."""
    for wanted in (ARTICLE, MAIN):
        for _, text, outside, region, _ in found:
            if not text and region == wanted and NEVER not in outside:
                return set(outside)
    sizes: Counter[int] = Counter()
    for _, text, outside, _, _ in found:
        if NEVER not in outside:
            sizes.update(dict.fromkeys((NEVER, *outside), len(text)))
    return {c for c, size in sizes.items() if c < 0 and size * 2 > sizes[NEVER]}


def is_copy(texts: list[tuple[str, bool]]) -> bool:
    """Whether an article, (text, in a slot) per block, shares its text with other articles of its host
    rather than boxes and closing lines."""
    free = sum(len(text) for text, in_slot in texts if in_slot)
    return free < SLOT_SHARE * sum(len(text) for text, _ in texts) or any(
        len(text.split()) >= SHARED_WORDS for text, in_slot in texts if not in_slot
    )


def main_text(html: str, template: set[int]) -> str:
    """The page's article: the blocks in its slots, joined by line breaks.

    On a host with copies or near copies of one article, what they share looks like a template. Such
    an article is taken whole, with any box that the template has inside it.
    """
    found = list(blocks(html))
    around = holders(found)
    inside = [(b, _hash(b[0], b[1]) not in template) for b in found if b[1] and around.issuperset(b[2])]
    for region in (ARTICLE, MAIN):
        texts = [(b[1], free) for b, free in inside if b[3] == region]
        if texts:
            whole = is_copy(texts)
            return "\n".join(text for text, free in texts if free or whole)
    return "\n".join(b[1] for b, free in inside if free and not b[4])


def nest(tokens: Iterable[int], parents: Iterable[int], vectors: Iterable[int]) -> list[int]:
    """The tokens of a host's template, from its frequent tokens, the tags around them and their occurrences.

    Token 0 is the page. A tag is at least as frequent as what is in it, so every chain of
    parents leads there.
    """
    parent = dict(zip(tokens, parents))
    classes: dict[int, list[int]] = {}
    for token, vector in zip(parent, vectors):
        classes.setdefault(vector, []).append(token)
    depth = {0: 0}
    for token in parent:
        chain = []
        while token not in depth:
            chain.append(token)
            token = parent.get(token, 0)
        for above, step in enumerate(reversed(chain), depth[token] + 1):
            depth[step] = above
    template: set[int] = {0}
    # Outer classes first, the page's own before all.
    for members in sorted(classes.values(), key=lambda c: (min(depth[t] for t in c), min(c))):
        own = set(members)
        slots: dict[int, list[int]] = {}
        for token in members:
            slot = parent.get(token, 0)
            while slot not in template and slot:
                slot = parent.get(slot, 0)
            slots.setdefault(0 if 0 in own else slot, []).append(token)
        for part in slots.values():
            if len(part) >= MIN_TOKENS:
                template.update(part)
    return sorted(template - {0})


def host(url: Column) -> Column:
    """The host of a URL, empty when it has none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def templates(pages: DataFrame) -> DataFrame:
    """(_of, _template): per host, the hashes of the tokens in its nested valid classes.

    A token's occurrences in all pages of a host are folded into one number, the XOR of a hash
    of page and count, so equal vectors are found by grouping, however many pages a host has. A
    template is no longer than a page.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: dict[tuple[str, int], list[int]] = {}
            for page, where, html in zip(batch["_page"], batch["_host"], batch["_html"]):
                tokens = Counter((path, text) for path, text, *_ in blocks(html))
                hashes = {0: (1, 0)}
                for (path, text), times in tokens.items():
                    above = path if text else path.rpartition("/")[0]
                    hashes[_hash(path, text)] = (times, _hash(above, "") if above else 0)
                for token, (times, above) in hashes.items():
                    entry = found.setdefault((where, token), [0, 0, above])
                    entry[0] ^= _hash(str(page), str(times))
                    entry[1] += 1
            rows = [(where, token, *entry) for (where, token), entry in found.items()]
            yield pd.DataFrame(rows, columns=["_of", "_token", "_vector", "_pages", "_parent"])

    page = F.xxhash64("page_id", "url", "html")
    named = pages.where(host(F.col("url")) != "").select(
        page.alias("_page"), host(F.col("url")).alias("_host"), F.coalesce("html", F.lit("")).alias("_html")
    )
    tokens = (
        named.mapInPandas(count, "_of string, _token long, _vector long, _pages long, _parent long")
        .groupBy("_of", "_token")
        .agg(F.bit_xor("_vector").alias("_vector"), F.sum("_pages").alias("_pages"), F.first("_parent").alias("_parent"))
        .where(F.col("_pages") >= MIN_PAGES)
    )
    tokens = scratch_table(tokens, "page-tokens")
    sizes = tokens.where("_token = 0").select(F.col("_of").alias("_host"), F.col("_pages").alias("_all"))
    frequent = tokens.join(sizes, (F.col("_of") == F.col("_host")) & (F.col("_pages") >= F.col("_all") * MIN_SHARE))
    classes = frequent.groupBy("_of").agg(F.collect_list(F.struct("_token", "_parent", "_vector")).alias("_tokens"))

    @F.pandas_udf("array<long>")
    def nested(tokens: pd.Series, parents: pd.Series, vectors: pd.Series) -> pd.Series:
        return pd.Series([nest(t.tolist(), p.tolist(), v.tolist()) for t, p, v in zip(tokens, parents, vectors)], dtype=object)

    return scratch_table(classes.select("_of", nested("_tokens._token", "_tokens._parent", "_tokens._vector").alias("_template")), "page-templates")


def extract_text(pages: DataFrame) -> DataFrame:
    """One row per row of ``pages`` (page_id, url, html): (page_id, url, text, n_chars).

    Character references are decoded, white space inside a block becomes one space, and blocks
    follow in page order, one per line. A null or empty page, and one without an article, has
    an empty text. Pages without a host share no template. Other columns are not read.
    """

    @F.pandas_udf("string")
    def extract(htmls: pd.Series, found: pd.Series) -> pd.Series:
        return pd.Series(
            [main_text(h, set(t) if t is not None else set()) for h, t in zip(htmls, found)], dtype=object
        )

    ship_package(pages.sparkSession)
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("_html"))
    joined = rows.join(bounded_broadcast(templates(pages)), host(F.col("url")) == F.col("_of"), "left")
    return joined.select("page_id", "url", extract("_html", "_template").alias("text")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read_table(spark, source_dir, "pages"))

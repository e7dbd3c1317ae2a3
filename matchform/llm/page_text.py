"""Main text of web pages, without what a site repeats around it.

The pages of a host are filled from a template.  Each element and each block of
text is a token, and its occurrence vector says how often every page of the
host holds it.  Tokens that share a vector form an equivalence class.  Two
kinds of classes are valid parts of the template: the class of tokens that
every page holds once, and, nested in it, the classes of elements that repeat
on every page.  A text in such a class is always there when its element is, so
the template wrote it.  What remains are the slots that a page fills itself.
Element names, classes and roles tell which slots belong to the article.

Vectors are never gathered: each is kept as its number of pages and the xor of
a hash for each page, so a host's pages are summed up before the shuffle.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.session import saved

# With fewer pages, a text on all of them may as well be an article's own.
FEWEST_PAGES = 10
# Template texts, 8 bytes each, that are sent to every task at most.
MOST_SENT = 1_000_000

# A comment, an element whose content is not text, a tag, or another declaration.  Quoted values may hold ">".
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|template|noscript|textarea|iframe|svg|title)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?>[^>=]+|=\s*(?:\"[^\"]*\"|'[^']*')?)*)>"
    r"|<[!?/][^>]*>",
    re.S | re.I,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that end when the next one of their kind starts.
ITEMS = frozenset("li dt dd tr td th option".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ARTICLE, MAIN, NO_ROOT = range(3)

# Elements, and words of classes, ids and roles, that mark what is not part of an article.
OTHER_ELEMENTS = frozenset("head nav footer aside form select button dialog menu".split())
OTHER_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising alert alertdialog banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies disqus footer gdpr masthead menu menubar modal nav navbar navigation
    newsletter notice notices notification pager pagination popup promo promotion related replies respond search share
    sharing sidebar social sponsor sponsored subscribe toolbar widget""".split()
)


class Element(NamedTuple):
    """An open element: its name, its place in the page, the article around it and whether its text is left out."""

    name: str
    place: int
    root: tuple[int, int]
    left_out: int
    in_header: bool


class Block(NamedTuple):
    root: tuple[int, int]
    place: int
    text: str


def token(*parts: object) -> int:
    """A key of 63 bits; equal in every process."""
    return xxhash.xxh3_64_intdigest("\0".join(map(str, parts))) >> 1


def _opened(parent: Element, name: str, attributes: str) -> Element:
    words = {word for found in NAMES.findall(attributes) for word in re.split(r"[^a-z]+", "".join(found).lower())} - {""} if "=" in attributes else set()
    place = parent.place if name in INLINE and not words else token(parent.place, name, *sorted(words))
    no_article = parent.root[1] == NO_ROOT or parent.left_out
    if no_article and (name in ("article", "main") or words & {"main", "article"} and "role" in attributes.lower()):
        # The elements around an article that were left out count as its depth: comments lie deeper than the article.
        kind = MAIN if name == "main" or "main" in words else ARTICLE
        return Element(name, place, (parent.root[0] + parent.left_out, kind), 0, False)
    if parent.root[1] == MAIN and name == "article" and not parent.left_out:
        return Element(name, place, (parent.root[0], ARTICLE), 0, False)
    left_out = parent.left_out + (name in OTHER_ELEMENTS or name != "body" and name != "html" and bool(words & OTHER_WORDS))
    in_header = parent.in_header or name == "header" or "header" in words and name != "body"
    return Element(name, place, parent.root, left_out, in_header)


def page_blocks(page: str) -> tuple[list[Block], Counter[int]]:
    """The blocks of text that no menu, advert or other such element holds, and how often each place occurs."""
    stack = [Element("", 0, (0, NO_ROOT), 0, False)]
    opened: Counter[str] = Counter()
    places: Counter[int] = Counter()
    blocks: list[Block] = []
    pieces: list[str] = []

    def close_block() -> None:
        if text := " ".join("".join(pieces).split()):
            blocks.append(Block(stack[-1].root, stack[-1].place, text))
        pieces.clear()

    def add_text(text: str) -> None:
        top = stack[-1]
        # A header keeps only the headings of an article.
        if text and not top.left_out and (not top.in_header or top.root[1] != NO_ROOT and any(opened[x] for x in HEADINGS)):
            pieces.append(html.unescape(text) if "&" in text else text)

    def pop() -> None:
        opened[stack.pop().name] -= 1

    end = 0
    for found in MARKUP.finditer(page):
        add_text(page[end : found.start()])
        end = found.end()
        name = (found[3] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            close_block()
        if found[2]:
            if opened[name]:
                while stack[-1].name != name:
                    pop()
                pop()
        elif name not in VOID:
            if name not in INLINE:
                # A paragraph, and what is open in it, ends where the next block starts.
                while stack[-1].name == "p" or stack[-1].name in INLINE:
                    pop()
                if name in ITEMS and stack[-1].name in ITEMS and (stack[-1].name == name or name != "li" and stack[-1].name != "tr"):
                    pop()
            stack.append(_opened(stack[-1], name, found[4]))
            opened[name] += 1
            if name not in INLINE:
                places[stack[-1].place] += 1
    add_text(page[end:])
    close_block()
    return blocks, places


def article_blocks(blocks: list[Block]) -> list[Block]:
    """The blocks of the page's article; of all blocks, if the page marks none."""
    best = min((block.root for block in blocks), key=lambda root: (root[1] == NO_ROOT, root), default=None)
    return [block for block in blocks if block.root == best]


def page_tokens(page: str | None) -> list[dict[str, int]]:
    """How often a page holds each of its places, and each text at its place; the page itself is place 0 without text."""
    blocks, places = page_blocks(page or "")
    texts = Counter((block.place, token(block.text)) for block in article_blocks(blocks))
    counts = {(0, 0): 1} | {(place, 0): n for place, n in places.items()} | texts
    return [{"place": place, "words": words, "n": n} for (place, words), n in counts.items()]


def host(url: str = "url"):
    """The host of an address in lower case; null if there is none."""
    found = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]+)", 1))
    return F.when(found != "", found)


def host_templates(pages: DataFrame, fewest_pages: int = FEWEST_PAGES) -> DataFrame:
    """For each host, the keys of the texts that its template writes on every page: host and template."""

    def run(batches):
        for batch in batches:
            tokens = [page_tokens(page.as_py()) for page in batch.column("html")]
            kind = pa.list_(pa.struct([("place", pa.int64()), ("words", pa.int64()), ("n", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column("host"), batch.column("page"), pa.array(tokens, kind)], ["host", "page", "tokens"])

    narrow = pages.select(host().alias("host"), F.xxhash64("page_id", "url").alias("page"), F.col("html").cast("string").alias("html"))
    held = narrow.where("host is not null").mapInArrow(run, "host string, page long, tokens array<struct<place:long,words:long,n:long>>")
    vectors = held.select("host", "page", F.inline("tokens")).groupBy("host", "place", "words").agg(
        F.count("*").alias("pages"), F.bit_xor(F.xxhash64("page", "n")).alias("vector")
    )
    vectors = saved(vectors.where(F.col("pages") >= fewest_pages), "page_tokens")
    whole = vectors.where("place = 0 and words = 0").select("host", "pages", F.col("vector").alias("once"))
    places = vectors.where("words = 0").select("host", "place", F.col("vector").alias("repeated"))
    # A text of the template is on all pages, once or as often as its element.
    texts = vectors.where("words != 0").join(whole, ["host", "pages"]).join(places, ["host", "place"])
    written = texts.where("vector = once or vector = repeated")
    return written.groupBy("host").agg(F.collect_set("words").alias("template"))


def main_text(page: str | None, template: set[int]) -> str:
    """The text of a page's article, without the texts of the template."""
    blocks = article_blocks(page_blocks(page or "")[0])
    return " ".join(block.text for block in blocks if not template or token(block.text) not in template)


def extract_text(pages: DataFrame, fewest_pages: int = FEWEST_PAGES) -> DataFrame:
    """For each row page_id, url, text and n_chars: the main text of ``html`` and its number of characters.

    Character references are decoded, white space becomes single spaces, and
    blocks are joined by a space.  Null and empty pages have empty text.  Pages
    without a host, and those of hosts with fewer than ``fewest_pages`` pages,
    have no template; their elements alone tell the article.  Repeated rows are
    all returned; other columns are ignored.
    """
    templates = saved(host_templates(pages, fewest_pages), "page_templates")
    size = templates.agg(F.coalesce(F.sum(F.size("template")), F.lit(0))).first()[0]
    rows = pages.select("page_id", "url", F.col("html").cast("string").alias("html"), host().alias("host"))
    rows = rows.join(F.broadcast(templates) if size <= MOST_SENT else templates, "host", "left")

    def run(batches):
        for batch in batches:
            known: dict[str | None, set[int]] = {}
            texts = []
            for page, site, template in zip(batch.column("html"), batch.column("host"), batch.column("template")):
                name = site.as_py()
                if name not in known:
                    known[name] = set(template.as_py() or ())
                texts.append(main_text(page.as_py(), known[name]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    kept = rows.select("page_id", "url", "html", "host", "template")
    kinds = {field.name: field.dataType.simpleString() for field in kept.schema}
    return kept.mapInArrow(run, f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars long")

"""The main text of web pages.

A page is read into blocks: runs of text between the tags that start or end a paragraph,
heading, list item or section. Two passes classify them.

1. Each block is judged alone. What lies in menus, footers, sidebars, forms, notices,
   adverts or comments, by element, role or class, is dropped, as are blocks outside of the
   page's article if it marks one, and lists of links. Blocks of some length with a natural
   share of stop words and few links are text.
2. The rest is ambiguous: headings, short lines, text without stop words. Such a block
   takes the label of the nearest decided one, a heading at equal distance that of the block
   below it. Where nothing is decided, nothing speaks against the text and it stays.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.storage import read_table
from shopflow.session import ship_package

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
a an and are as at be but by for from has have he in is it not of on or that the this to was were which with you
aber als am auch auf aus bei das dem den der des die ein eine er es für hat im ist mit nicht sich sie und von werden zu
au aux avec ce dans de des du elle en est et il je la le les mais ne pas par plus pour que qui se sur un une vous
al como con del el ella está las lo los más no para pero por se son su sus también una y
""".split())
#: A block of text has this many characters at least, this share of stop words, and at most this share in links.
TEXT_CHARS, STOP_SHARE, LINK_SHARE = 60, 0.2, 0.5

#: Elements whose content is no markup.
RAW = frozenset("script style textarea title noscript template iframe xmp".split())
#: Elements that never hold main text.
ASIDE = frozenset("""head nav footer aside form button select fieldset dialog menu svg canvas object audio video
noframes datalist""".split())
#: Elements that hold blocks; they stay open until their end tag or that of one around them.
SECTIONS = ASIDE | frozenset("""html body div section article main header center ul ol dl table thead tbody tfoot tr
blockquote figure details hgroup""".split())
#: Elements that are one block.
BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th caption figcaption pre address hr summary legend option".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ENTRIES = frozenset("li td th dd dt".split())

#: Words in a class, id or role that mark what is not the article.
MARKS = frozenset("""ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner popup modal
overlay cookie cookies consent gdpr notice alert newsletter subscribe subscription signup login nav navbar navigation
menu breadcrumb breadcrumbs pagination pager toolbar footer sidebar complementary contentinfo widget widgets related
recommended recommendations share sharing social search copyright""".split())
#: These hold for articles too: readers' comments are often marked up as such.
COMMENT_MARKS = frozenset("comment comments commentlist reply replies respond disqus".split())

TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>""")
NAMES = re.compile(r"""(?<![^\s"'/])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
WORD = re.compile(r"[^\W\d_]+")
#: Where a block lies.
PAGE, MAIN, ARTICLE = range(3)


@dataclass
class Block:
    text: str
    place: int
    dropped: bool
    element: str
    linked: int  # characters in links


def _marked(attributes: str) -> tuple[bool, bool]:
    """Whether a class, id or role names something beside the article, and whether it names comments."""
    if "=" not in attributes:
        return False, False
    names = [n for value in NAMES.findall(attributes) for n in value.strip("\"'").lower().split()]
    parts = [re.split(r"[^a-z]+", n) for n in names]
    words = {w for p in parts if not {"has", "with", "no"} & set(p) for w in p}  # "page-with-sidebar" is the page
    return not words.isdisjoint(MARKS), not words.isdisjoint(COMMENT_MARKS)


def _events(page: str) -> Iterator[tuple[str, str]]:
    """Text as ("", text) and tags as (name or /name, attributes) in page order, without raw content."""
    at = 0
    while at < len(page):
        start = page.find("<", at)
        if start < 0:
            yield "", page[at:]
            return
        following = page[start + 1:start + 2]
        tag = TAG.match(page, start) if following.isascii() and following.isalpha() or following == "/" else None
        end = tag.end() if tag else page.find(">", start) + 1
        if page.startswith("<!--", start):
            end = page.find("-->", start + 4) + 3
            end = end if end > 2 else len(page)
        elif not tag and not (following and (following in "!?/" or following.isascii() and following.isalpha())):
            yield "", page[at:start + 1]  # a plain "<"
            at = start + 1
            continue
        yield "", page[at:start]
        at = end or len(page)  # a tag cut off at the end of the page
        if tag:
            name = tag[2].lower()
            yield tag[1] + name, tag[3]
            if name in RAW and not tag[1]:
                close = re.compile(f"</{name}", re.IGNORECASE).search(page, at)
                at = close.start() if close else len(page)


def read_blocks(page: str) -> list[Block]:
    """The non-empty blocks of a page in order, character references decoded and white space folded."""
    blocks: list[Block] = []
    sections, open_names = [("", PAGE, False)], Counter()
    text: list[str] = []
    linked, in_link, element, dropped = 0, False, "", False

    def end_block() -> None:
        nonlocal linked, element, dropped
        if text:
            folded = " ".join("".join(text).split())
            if folded:
                _, place, outside = sections[-1]
                blocks.append(Block(folded, place, outside or dropped, element, linked))
            text.clear()
        linked, element, dropped = 0, "", False

    for name, value in _events(page):
        if not name:
            if value:
                decoded = html.unescape(value)
                text.append(decoded)
                linked += in_link * len(decoded)
        elif name in ("a", "/a"):
            in_link = name == "a"
        elif name == "br":
            text.append(" ")
        elif name in SECTIONS:
            end_block()
            in_link = False
            _, place, outside = sections[-1]
            marked, comments = _marked(value)
            if name in ("article", "main"):
                place = max(place, ARTICLE if name == "article" else MAIN)
                marked = False
            elif name in ("html", "body"):
                marked = comments = False
            elif name == "header":
                marked = place == PAGE
            sections.append((name, place, outside or marked or comments or name in ASIDE))
            open_names[name] += 1
        elif name[1:] in SECTIONS:
            end_block()
            while open_names[name[1:]]:
                closed = sections.pop()[0]
                open_names[closed] -= 1
                if closed == name[1:]:
                    break
        elif name.lstrip("/") in BLOCKS:
            end_block()
            in_link = False
            if name[0] != "/":
                element, dropped = name, any(_marked(value))
    end_block()
    return blocks


def _is_text(block: Block) -> bool | None:
    """First pass: text, no text, or None where the block alone does not tell."""
    if block.linked > LINK_SHARE * len(block.text) and (block.place != ARTICLE or block.element in ENTRIES):
        return False
    if block.text.startswith("©") and block.place != ARTICLE:
        return False
    words = WORD.findall(block.text.lower()) if len(block.text) >= TEXT_CHARS else []
    return True if words and sum(w in STOP_WORDS for w in words) >= STOP_SHARE * len(words) else None


def main_text(page: str) -> str:
    """The main text of one page, its blocks joined by a space."""
    blocks = [b for b in read_blocks(page) if not b.dropped]
    place = max((b.place for b in blocks), default=PAGE)
    blocks = [b for b in blocks if b.place == place]
    labels = [_is_text(b) for b in blocks]
    decided = [i for i, label in enumerate(labels) if label is not None]
    kept, k = [], 0
    for i, block in enumerate(blocks):
        while k < len(decided) and decided[k] < i:
            k += 1
        near = [(abs(i - j), (j < i) == (block.element in HEADINGS), labels[j]) for j in decided[max(0, k - 1):k + 1]]
        if not near or min(near)[2]:
            kept.append(block.text)
    return " ".join(kept)


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the main text of ``html``, in place of ``html``; other columns stay.

    A NULL or empty page, and one without any text of its own, gives an empty text. Unclosed
    tags, quotes and comments end as browsers end them. Repeated rows give equal rows, and an
    existing column ``text`` is replaced.
    """
    ship_package(pages.sparkSession)

    @F.pandas_udf("string")
    def of_pages(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(main_text)

    return pages.withColumn("text", of_pages(F.coalesce("html", F.lit("")))).drop("html")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: the main text of all ``pages`` and its length in code points."""
    texts = extract_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))

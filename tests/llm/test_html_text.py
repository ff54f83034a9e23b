"""Main text of web pages: pages are built around known texts, which must come back exactly."""

from __future__ import annotations

import html
import random
import time

import pytest

from shopflow.llm.html_text import extract_text, main_text

PROSE = "The harbour was quiet in the morning, and the boats that had left at night were not yet back from the sea."
# Made-up surroundings of an article, each with text that must not come through.
AROUND = [
    "<nav><ul><li><a href='/'>Home</a></li><li><a href='/b'>The news of the day and all that is in it</a></li></ul></nav>",
    f'<div class="ad">{PROSE}</div>', f"<aside><p>{PROSE}</p></aside>",
    f'<div id="cookie-notice"><p>{PROSE}<button>OK</button></p></div>', f"<form><p>{PROSE}</p><input name=q></form>",
    f'<script>var t = "</p><p>{PROSE}";</script>', "<style>p{margin:0}</style>", f"<!-- <p>{PROSE}</p> -->",
    f'<section class="comments"><article class="comment"><p>{PROSE}</p></article></section>',
    f'<div role="complementary">{PROSE}</div>', f"<footer>&copy; 2024 {PROSE}</footer>",
]
TEXTS = [PROSE, "Short.", "Überschrift & more", 'Quotes "<b>" and a < b > c', "LOUD!! WORDS!! " * 12, "x " * 3000, "1 2 3",
         "Der Hafen war am Morgen still, und die Boote, die in der Nacht ausliefen, sind noch nicht zurück."]


def page_around(rng, texts):
    """An article of ``texts`` between and around made-up surroundings, with some tags left open."""
    pick = lambda: "".join(rng.choices(AROUND, k=rng.randint(0, 3)))
    parts = []
    for text in texts:
        body = html.escape(text).replace(" ", rng.choice([" ", "\n  ", " <br>", "&nbsp;", " <i>", "</i> "]))
        tag = rng.choice(["p", "p", "h2", "div", "blockquote"])
        parts.append(f"<{tag}>{body}" + (f"</{tag}>" if tag != "p" or rng.random() < 0.5 else ""))
        parts.append(rng.choice(AROUND) if rng.random() < 0.3 else "")
    return (f"<!DOCTYPE html><html><head><title>{PROSE}</title></head><body class='has-sidebar'>{pick()}"
            f"<header><h2>Site</h2><p>{PROSE}</p></header>"
            f"<div class=page-with-sidebar><article>{''.join(parts)}</article></div>{pick()}</body></html>")


@pytest.mark.parametrize("seed", range(30))
def test_known_texts_come_back(seed):
    rng = random.Random(seed)
    texts = rng.choices(TEXTS, k=rng.randint(1, 8))
    assert main_text(page_around(rng, texts)) == " ".join(" ".join(texts).split())


def test_the_header_of_an_article_is_its_own():
    assert main_text(f"<header>Site</header><article><header><h1>Title</h1></header><p>{PROSE}</article>") == f"Title {PROSE}"


def test_pages_without_an_article_element():
    links = "".join(f"<li><a href=/{i}>Entry {i}</a></li>" for i in range(5))
    page = (f"<body><div><ul>{links}</ul></div><div><h1>Title</h1><p>{PROSE}</p><p>Short one.</p><p>{PROSE}</p></div>"
            f"<div><h3>More</h3><ul>{links}</ul></div><div>© 2024 Harbour News</div></body>")
    assert main_text(page) == f"Title {PROSE} Short one. {PROSE}"


@pytest.mark.parametrize("page, text", [
    ("", ""), ("no markup", "no markup"), ("<p>cut <b", "cut"), ("<p>a<p>b<!-- open", "a b"), ("a < b <3", "a < b <3"),
    ('<p title="a > b">x</p>', "x"), ('<p title="open>x</p>', "x"), ("<script>never closed", ""), ("&lt;p&gt; &#8364;&amp", "<p> €&"),
    ("</div></p><p>x", "x"), ("<nav><p>a</nav>b", "b"), ("one<b>word</b>", "oneword"), ("<p>a</p >b<>c", "a b<>c"),
])
def test_odd_pages(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize("part", ["<a ", "<p>x", "<div>", "</div>", "<b x='", '<i y="', "<!--", "<script>", "&amp", "<", "</"])
def test_time_grows_with_the_page(part):
    """No repeated part makes reading slower than in proportion to the page."""
    begun = time.perf_counter()
    main_text(part * 100_000)
    assert time.perf_counter() - begun < 5


def test_table_of_pages(spark):
    pages = spark.createDataFrame([(1, f"<article>{PROSE}</article>", "old"), (1, f"<article>{PROSE}</article>", "old"),
                                   (None, None, None), (2, "", "x")], "page_id long, html string, text string")
    got = sorted(map(tuple, extract_text(pages).collect()), key=str)
    assert got == sorted([(1, PROSE), (1, PROSE), (None, ""), (2, "")], key=str)
    assert extract_text(pages.limit(0)).collect() == []

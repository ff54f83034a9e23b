"""Collocations against a brute-force count on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from shopflow.llm import collocations as module
from shopflow.llm.collocations import collocations

COLUMNS = "text string, lang string, rank int, phrase string"


def brute_force(rows, top, min_count):
    """All phrases counted in dictionaries, as the docstring of ``collocations`` defines them."""
    counts = {}
    for text, lang in rows:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        f = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\n-\r]", lower):
            words = re.findall(r"[^ \t]+", piece)
            f.update(tuple(words[i:i + m]) for m in range(1, 5) for i in range(len(words) - m + 1))
            f[()] += len(words)
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        inside = lambda p, q: len(p) < len(q) and any(q[i:i + len(p)] == p for i in range(len(q)))
        kept = []
        for p, a in candidates.items():
            if any(inside(p, q) and 100 * b >= 80 * a for q, b in candidates.items()):
                continue
            score, k = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, f[()], -s) for i, (s, a, p, l, r) in enumerate(sorted(kept)[:top])]
    return sorted(out)


def made_up_texts(seed):
    """Invented words with repeated runs, so that phrases of every length occur."""
    rng = random.Random(seed)
    words = ["the", "The", "of", "Öl", "öl", "x", "data", "lake", "new", "york", "city", "a b", "...", "%"]
    runs = [" ".join(rng.choices(words, k=rng.randint(2, 6))) for _ in range(8)]
    rows = []
    for _ in range(120):
        parts = rng.choices(runs + words * 2, k=rng.randint(0, 30))
        rows.append((rng.choice([" ", "  ", "\t", ", ", " \n"]).join(parts), rng.choice(["en", "en", "de", None, "und"])))
    return rows + rows[:10] + [(None, "en"), ("", None), (" \t\n", "fr")]


def found(spark, rows, **options):
    docs = spark.createDataFrame([(*r, 7, "clashing") for r in rows], COLUMNS)
    return sorted(tuple(r) for r in collocations(docs, **options).collect())


@pytest.mark.parametrize("seed, top, min_count", [(1, 10, 4), (2, 5, 3), (3, 1000, 2)])
def test_equals_brute_force(spark, seed, top, min_count):
    rows = made_up_texts(seed)
    assert found(spark, rows, top=top, min_count=min_count) == brute_force(rows, top, min_count)


def test_bars_and_blocks_do_not_change_the_result(spark, monkeypatch):
    """A bar so high that too few phrases survive is lowered; texts may be split and counted in small blocks."""
    rows = made_up_texts(4)
    want = brute_force(rows, 12, 3)
    assert found(spark, rows, top=12, min_count=3, bars=(1,)) == want
    assert found(spark, rows, top=12, min_count=3, bars=()) == want
    words = list(module._word_numbers(b"one two. three four", module._Vocabulary()))
    monkeypatch.setattr(module, "BLOCK_BYTES", 2)
    split = list(module._word_numbers(b"one two. three four", module._Vocabulary()))
    assert len(split) > 1 and sum(map(list, split), []) == sum(map(list, words), [])


def test_empty_table(spark):
    assert found(spark, [], top=5, min_count=1) == []

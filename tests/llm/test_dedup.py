"""Exact and near duplicates against brute force."""

from __future__ import annotations

import random
import re

import xxhash
from pyspark.sql import functions as F

from shopflow.llm.exact_dedup import exact_duplicates
from shopflow.llm.simhash import close_links, fingerprint, near_duplicates
from shopflow.llm.components import connected_components

SCHEMA = "doc_id long, text string, hash string, body string, keep_id long, component long"
TEXTS = [(5, "a b"), (2, "ab"), (9, "a\tb\n"), (1, None), (3, ""), (4, " \r\n"), (7, "ab\u00a0"), (8, "long " * 30_000),
         (6, "x y z"), (6, "x y z"), (None, "lost"), (10, "lost "), (11, "Ünï"), (12, "Ü nï")]


def odd_docs(spark):
    return spark.createDataFrame([(i, t, "x", "y", 0, 0) for i, t in TEXTS], SCHEMA)


def brute_exact(rows):
    groups = {}
    for i, t in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append((-len(t or ""), i is None, i))
    return sorted((repr(m[2]), repr(min(g)[2]), len(g)) for g in groups.values() for m in g)


def test_exact_duplicates_equal_brute_force_and_survive_collisions(spark):
    docs = odd_docs(spark)
    for found in (exact_duplicates(docs), exact_duplicates(docs, hash_of=lambda sha: F.substring(sha, 1, 1)),
                  exact_duplicates(docs, hash_of=lambda sha: F.lit("same"))):
        rows = found.collect()
        assert sorted((repr(r.doc_id), repr(r.keep_id), r.group_size) for r in rows) == brute_exact(TEXTS)
        assert all(r.kept == (r.doc_id == r.keep_id) for r in rows)


def test_empty_tables(spark):
    docs = odd_docs(spark).limit(0)
    assert exact_duplicates(docs).count() == 0 and near_duplicates(docs).count() == 0


def plain_fingerprint(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text)) if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(prints):
    label = {p: p for p in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if bin((a ^ b) & (2 ** 64 - 1)).count("1") <= 2 and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def test_fingerprint_equals_plain_version():
    for text in ("", "One", "one TWO", "a b c", "Ä b c d ä", "x " * 70_000 + "y", "a\u00a0b c\x1cd e"):
        assert fingerprint(text.encode()) % 2 ** 64 == plain_fingerprint(text)


def test_close_links_connect_exactly_the_close_fingerprints(spark):
    random.seed(5)
    prints = {0, -1, 1, -(1 << 63)}
    for _ in range(12):
        value = random.getrandbits(64)
        for _ in range(8):
            for _ in range(random.randint(0, 4)):
                value ^= 1 << random.randrange(64)
            prints.add(value - (1 << 64) if value >> 63 else value)
    links = close_links(spark.createDataFrame([(p,) for p in prints], "fingerprint long"))
    assert all(1 <= bin((r.u ^ r.v) & (2 ** 64 - 1)).count("1") <= 2 for r in links.collect())
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert {p: found.get(p, p) for p in prints} == brute_components(prints)


def test_components_of_a_long_chain(spark):
    links = spark.range(60).selectExpr("id * 7 % 61 AS u", "(id + 1) * 7 % 61 AS v")
    assert {(r.component) for r in connected_components(links).collect()} == {0}
    assert connected_components(links).count() == 61


def test_near_duplicates_with_odd_rows(spark):
    rows = near_duplicates(odd_docs(spark)).collect()
    assert len(rows) == len(TEXTS)
    component = {r.doc_id: r.component_id for r in rows}
    assert component[1] == component[3] == component[4] == 1
    assert {r.doc_id: int(r.fingerprint, 16) for r in rows} == {i: plain_fingerprint(t or "") for i, t in TEXTS}

"""Personal data against a plain search with the same patterns."""

from __future__ import annotations

import hashlib
import re
import time

from shopflow.llm import pii
from shopflow.llm.pii import find_personal_data, personal_data_digests
from shopflow.llm.storage import read_table

KINDS = ("email", "ip", "card", "phone")


def luhn(digits):
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(map(int, reversed(digits)))) % 10 == 0


def plain_spans(text):
    digits = lambda m: re.sub("[^0-9]", "", m.group())
    found = [(m, "email") for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(m, "ip") for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(p) <= 255 for p in m.group().split("."))]
    found += [(m, "card") for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 14 <= len(digits(m)) <= 19 and luhn(digits(m))]
    found += [(m, "phone") for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 10 <= len(digits(m)) <= 15]
    return [(m.start(), KINDS.index(k), m.end(), k) for m, k in sorted(found, key=lambda f: (f[0].start(), KINDS.index(f[1])))]


# Made up for the test: no real person's data.
TEXTS = [None, "", "é😀 a@b.c_d@e.f, x@y z@w.de", "1.2.3.4.5 256.1.1.1 000.01.1.1 1.2.3", "4111 1111 1111 1111 and 4111-1111-1111-1112",
         "+1 (555) 010-9999 +12 +1 2 3 4 5 6 7 8 9 0", "a" * 50_000, "1" * 50_000, "1 " * 20_000, "a@b" * 2_000, "x@y.zz " * 500,
         "@", "+", "a@b.c@d.e", "_x@y.z+q@r.s", "12345678901234567890", "card 4111111111111111."]


def test_strict_matches_equal_a_plain_search(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, strict string")
    for r in find_personal_data(docs).collect():
        assert [tuple(s) for s in r.found if s.kind in KINDS] == plain_spans(TEXTS[r.doc_id] or ""), TEXTS[r.doc_id]
    assert find_personal_data(docs.limit(0)).count() == 0


def test_other_forms_are_reported(spark):
    # Made up for the test: no real person's data.
    forms = ["jane.roe [at] mail [dot] example [dot] org", "j(at)example.org", "(555) 010-9999", "555-010-9999", "030 1234567", "01 23 45 67 89"]
    others = ["version 12345678", "2024-01-10 12:30:45", "meet (at) noon", "1234567890123456789012"]
    rows = [(i, f"Write to {t}. Then wait") for i, t in enumerate(forms + others)]
    rows += [(100 + i, f"mail a{i}@example.org or +1 555 010 {1000 + i}, item 77{i:06d}, at 12:30:45:{i:03d}") for i in range(200)]
    found = {r.doc_id: r.found for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, form in enumerate(forms):
        assert [(s.kind, rows[i][1][s.start:s.end]) for s in found[i]] == [("likely", form)]
    assert not any(found[len(forms) + i] for i in range(len(others)))


def test_digests_of_stored_documents(spark, data_root):
    path = f"{data_root}/sf0.01"
    texts = {r.doc_id: r.text for r in read_table(spark, path, "documents").collect()}
    rows = personal_data_digests(spark, path).collect()
    assert len(rows) == len(texts)
    for r in rows:
        spans = ",".join(f"{k}:{a}:{b}" for a, _, b, k in plain_spans(texts[r.doc_id] or ""))
        assert r.base_sha256 == hashlib.sha256(spans.encode()).hexdigest()


def test_time_grows_with_the_number_of_matches(spark):
    """Made-up addresses: forty times as many in one text take seconds, not hours, and each keeps its place."""
    seconds = {}
    for n in (1000, 40_000):
        text = " ".join(f"{i % 200}.2.{i % 7}.4 x" for i in range(n))
        begun = time.perf_counter()
        found = find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()["found"]
        seconds[n] = time.perf_counter() - begun
        assert len(found) == n and all(text[s.start:s.end].count(".") == 3 for s in found)
    assert seconds[40_000] < seconds[1000] + 30


def test_trees_learn_from_all_proposals(spark, monkeypatch):
    kept, stored = [], pii.stored
    monkeypatch.setattr(pii, "stored", lambda df: kept.append(stored(df)) or kept[-1])
    features = ", ".join(f"'{name}', CAST(id % 2 AS DOUBLE)" for name in pii.FEATURES)
    found = spark.range(21_000).selectExpr("id AS doc_id", f"""array(named_struct('start', 0, 'value', 'x',
        'features', named_struct({features}), 'label', CAST(id % 2 AS DOUBLE))) AS loose""")
    assert pii.learn_trees(found) is not None
    assert kept[0].agg({"n": "sum"}).first()[0] == 21_000

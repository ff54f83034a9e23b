"""Language, toxicity, URL and format models: held-out accuracy and odd rows."""

from __future__ import annotations

import random
from itertools import product

from shopflow.llm import language_id, secrets, toxicity, url_filter
from shopflow.llm.storage import read_table

ODD = [(1, None), (2, ""), (3, "12 34 !!"), (None, "the and of"), (4, "a" * 200_000)]


def test_languages_of_held_out_documents(spark, data_root):
    path = f"{data_root}/sf0.01"
    known = {r.doc_id: r.lang for r in read_table(spark, path, "documents").collect()}
    rows = [r for r in language_id.document_languages(spark, path).collect() if r.held_out]
    assert sum(r.lang_pred == known[r.doc_id] for r in rows) > 0.95 * len(rows)


def test_language_of_odd_rows_and_without_profiles(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in ODD], "doc_id long, text string, score string")
    profiles = {"en": language_id.most_frequent(*language_id.ngrams("the end and the hand of the land"))}
    found = {r.doc_id: (r.lang_pred, r.score) for r in language_id.identify(docs, profiles).collect()}
    assert found[1] == found[2] == found[3] == ("und", 0.0) and found[None][0] == "en"
    assert {r.lang_pred for r in language_id.identify(docs, {}).collect()} == {"und"}


def test_toxicity_finds_gapped_insults(spark):
    # Made up for the test: invented sentences, with mild insults in every third one.
    random.seed(2)
    plain = ["river", "stone", "garden", "winter", "letter", "window", "bridge", "market", "silver", "candle"]
    rows = [(i, " ".join(random.choices(plain, k=12) + (["moron", "idiot"] if i % 3 == 0 else []))) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i, _ in rows] + [(900, None)], "doc_id long, toxic int")
    model = toxicity.learn(docs, labels)
    new = spark.createDataFrame([(1, "you i.d.i.o.t and mo-ron"), (2, "idxiot moroon"), (3, "river and stone"), (5, "you i d i o t and m o r o n"), (6, "you 1d10t and m0r0n"), *[
        (i and i + 10, t) for i, t in ODD]], "doc_id long, text string")
    predicted = {r.doc_id: r.predicted for r in toxicity.score_toxicity(new, model).collect()}
    assert predicted == {1: 1, 2: 1, 3: 0, 5: 1, 6: 1, 11: 0, 12: 0, 13: 0, 14: 0, None: 0}
    # Made up for the test: a thousand different harmless words, with and without two insults in their midst.
    many = ["".join(w) for w in product(plain, repeat=3)]
    long = [(1, " ".join(many)), (2, " ".join([*many[:500], "you idiot and moron", *many[500:]]))]
    long = toxicity.score_toxicity(spark.createDataFrame(long, "doc_id long, text string"), model)
    assert {r.doc_id: r.predicted for r in long.collect()} == {1: 0, 2: 1}
    assert toxicity.learn(docs, labels.limit(0)) is None
    assert {r.score for r in toxicity.score_toxicity(new, None).collect()} == {0.0}


def test_urls_by_rule_and_by_model(spark):
    random.seed(3)
    rules = {"good.net/": "allow", "bad.net/": "block", "bad.net/about": "allow"}
    page = lambda i, word, host: (i, f"https://a.{host}/{word}/{random.randrange(999)}", "x")
    pages = [page(i, random.choice(["news", "story"]), "good.net") for i in range(200)]
    pages += [page(200 + i, random.choice(["casino", "bonus"]), "bad.net") for i in range(200)]
    pages += [(1000, "HTTP://X.BAD.net/about?q", "x"), (1001, "https://other.org/news/5", "x"),
              (1002, "https://other.org/casino/5", "x"), (1003, None, "x"), (1004, "no scheme", "x"),
              (1005, "http://notbad.net", "x"), (1006, "a://b://c/d#e?f", "x")]
    found = {r.page_id: r for r in url_filter.filter_urls(spark.createDataFrame(pages, "page_id long, url string, score string"), rules).collect()}
    assert len(found) == len(pages)
    assert (found[1000].host, found[1000].path, found[1000].rule, found[1000].verdict) == ("x.bad.net", "/about", "bad.net/about", "allow")
    assert (found[1001].verdict, found[1002].verdict) == ("allow", "block")
    assert all((found[i].host, found[i].path) == ("", "") for i in (1003, 1004))
    assert (found[1005].rule, found[1006].host, found[1006].path) == (None, "b:", "//c/d")
    assert url_filter.filter_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0


def test_url_models_learn_from_all_decided_urls(spark, monkeypatch):
    rules = {"good.net/": "allow", "bad.net/": "block"}
    pages = [(i, f"https://{host}/{word}/{i}") for i in range(60) for host, word in [("good.net", "news"), ("bad.net", "casino")]]
    pages = spark.createDataFrame([*pages, (900, "https://other.org/casino/5"), (901, "https://other.org/news/5")], "page_id long, url string")
    scores = lambda: {r.page_id: round(r.score, 9) for r in url_filter.filter_urls(pages, rules).filter("rule IS NULL").collect()}
    of_all = scores()
    calibrating, best_cut = [], url_filter.best_cut
    monkeypatch.setattr(url_filter, "best_cut", lambda scored: calibrating.append(scored.count()) or best_cut(scored))
    assert scores() == of_all and calibrating == [120]


def test_all_decided_urls_calibrate_the_cut(spark, monkeypatch):
    calibrating = []
    monkeypatch.setattr(url_filter, "best_cut", lambda scored: calibrating.append(scored.count()) or 0.0)
    pages = spark.range(51_000).selectExpr("id AS page_id", "concat('https://a.b/', id) AS url")
    url_filter.filter_urls(pages, {"a.b/": "allow"})
    assert calibrating == [51_000]


def test_urls_that_differ_in_case_are_each_judged(spark):
    rules = {"good.net/news": "allow", "bad.net/": "block"}
    pages = [(i, f"https://{host}/{i}") for i in range(60) for host in ("good.net/news", "bad.net/casino")]
    pages += [(900, "https://good.net/NEWS/1"), (901, "good.net/news/2")]
    for rows in (pages, pages[::-1]):
        found = url_filter.filter_urls(spark.createDataFrame(rows, "page_id long, url string").coalesce(1), rules)
        found = {r.page_id: r for r in found.filter("page_id >= 900").collect()}
        assert all(found[i].rule is None and found[i].score > 0 and found[i].verdict == "allow" for i in (900, 901))


def test_formats_are_inferred_from_examples(spark):
    # Made up for the test: random hexadecimal strings in the place of credentials.
    random.seed(4)
    secret = lambda n: "".join(random.choices("0123456789abcdef", k=n))
    words = lambda: " ".join("".join(random.choices("ghijklmnopqrst", k=18)) for _ in range(20))
    rows = [(i, f"é {words()} token = '{secret(30)}' {words()}") for i in range(120)]
    rows += [(500, f"left behind {secret(30)} here"), (501, None), (502, "password: short"), (503, "AKIA12 AKIA1234567890AB"), (504, "all letters " + "bdfaceebadcfabdecafebbdeadfeed")]
    found = {r.doc_id: r.secrets for r in secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [s.kind for s in found[500]] == ["format"] and found[501] == found[502] == []
    assert [s.kind for s in found[504]] == ["format"] and "value" not in found[504][0]
    assert [(s.kind, s.start, s.end) for s in found[503]] == [("access", 7, 23)]
    assert all(f[0].kind == "assign" and rows[i][1][f[0].start:f[0].end].startswith("token = '") for i, f in found.items() if i < 120)


def test_numbers_are_no_letters():
    assert all(len(language_id.ngrams(text)[0]) == 0 for text in ("½ ²", "Ⅷ", "12 _", None))
    assert [list(x) for x in language_id.ngrams("a² b")] == [list(x) for x in language_id.ngrams("A b")]

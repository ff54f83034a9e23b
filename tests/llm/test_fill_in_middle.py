"""Fill-in-the-middle examples against a plain version, and the learned line index."""

from __future__ import annotations

import hashlib
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shopflow.llm.fill_in_middle import (MAX_ERROR, SLOPE_BITS, fill_in_middle, fit_segments, index_lines, line_ends,
                                         restored_text)

# Made-up texts: empty, blank, marked, uneven lines, and one very long text.
TEXTS = [None, "", "\n", "one", "one\n", "a\n\nb", "ä\nöü\n😀 end", "has <S> inside\nand more", "\r\nx\r", "a\x00b\nc",
         "\n".join("w" * (i * i % 977) for i in range(3000)), "x\n" * 5000 + "y" * 100_000 + "\nz" * 4000]


def plain_version(doc_id, text, seed=7):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")):
        return doc_id, len(units), "plain", None, None, text
    if h[3] % 100 < 50:
        return doc_id, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_equals_the_plain_version_and_restores_the_text(spark):
    rows = [(None if i == 5 else i, TEXTS[i % len(TEXTS)], "clashing") for i in range(60)]
    docs = spark.createDataFrame(rows + rows[3:4], "doc_id long, text string, output string")
    got = fill_in_middle(docs)
    key = lambda r: (r[0] is None, r[0] or 0)
    assert sorted(map(tuple, got.collect()), key=key) == sorted((plain_version(*r[:2]) for r in rows + rows[3:4]), key=key)
    back = got.select(restored_text(F.col("output"), F.col("form"))).collect()
    assert sorted(r[0] for r in back) == sorted(r[1] or "" for r in rows + rows[3:4])
    assert fill_in_middle(docs.limit(0)).collect() == []


def test_a_stored_index_serves_any_seed(spark):
    docs = index_lines(spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string"))
    for seed in (1, 2):
        got = sorted(map(tuple, fill_in_middle(docs, seed=seed).collect()))
        assert got == [plain_version(i, t, seed) for i, t in enumerate(TEXTS)]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 3000), max_size=400))
def test_segments_are_exact_within_the_error(lengths):
    offsets = np.cumsum([0, *lengths])
    ranks, starts, slopes, missed = fit_segments(offsets)
    assert np.abs(missed.astype(int)).max() <= MAX_ERROR
    for i, offset in enumerate(offsets):
        at = sum(r <= i for r in ranks) - 1
        assert starts[at] + ((i - ranks[at]) * slopes[at] >> SLOPE_BITS) + int(missed[i]) == offset


def test_even_lines_need_one_segment():
    assert len(fit_segments(line_ends(b"abcdefg\n" * 10_000))[0]) == 1

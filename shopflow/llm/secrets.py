"""Secret scanning: fixed patterns, and formats inferred from the credentials they find.

The credentials found by the patterns are the labelled examples. Their prefix tree is
merged state by state wherever two states continue alike within statistical bounds,
which leaves a probabilistic automaton of the credentials' formats. A second automaton
is learnt from long words without a digit. Every other long token is a candidate, those
words too; it is reported if the first automaton explains it better than the second.
What is stored on the way are places and formats, never the credentials.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate
from math import log, sqrt
from zlib import crc32

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.storage import read_table, stored
from shopflow.session import ship_package

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
#: Tokens that may be credentials; those without a digit also serve as examples of ordinary words.
TOKEN = re.compile(r"[A-Za-z0-9+/_.=-]{16,}")
#: Examples of each kind that an automaton is inferred from, the first by a hash.
EXAMPLES = 1_000
#: Risk of keeping two states apart that continue alike.
RISK = 0.01
UNSEEN = 1e-4

#: Examples of one format are told apart by a mark of so few values that it gives no credential away.
MARKS = 1 << 12

FOUND = "array<struct<kind:string,start:int,end:int,form:string,mark:int>>"


def scan(text: str) -> list[tuple[str, int, int, str]]:
    """Pattern matches in ``text``, and its other long tokens as ``candidate``."""
    found = [("assign", *m.span(), m[1]) for m in ASSIGN.finditer(text) if len(m[1]) >= 8]
    found += [("access", *m.span(), m[0]) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span(), m[0]) for m in HEX.finditer(text)]
    taken = sorted((start, end) for _, start, end, _ in found)
    reach = list(accumulate((end for _, end in taken), max))
    for m in TOKEN.finditer(text):
        before = bisect_left(taken, (m.end(),))
        if not before or reach[before - 1] <= m.start():
            found.append(("candidate", *m.span(), m[0]))
    return found


def format_of(token: str) -> str:
    """A token's characters by class: digits, letters that are hexadecimal digits or not, in either case, others."""
    return "".join("9" if c.isdigit() else ("a" if c in "abcdef" else "z") if c.islower() else
                   ("A" if c in "ABCDEF" else "Z") if c.isupper() else c for c in token)


class Automaton:
    """A probabilistic automaton, inferred from strings by merging the states of their prefix tree."""

    def __init__(self, strings: list[str]) -> None:
        self.seen: dict[int, int] = defaultdict(int)
        self.ends: dict[int, int] = defaultdict(int)
        self.next: dict[int, dict[str, int]] = defaultdict(dict)
        made = 0
        for string in strings:
            state = 0
            self.seen[0] += 1
            for c in string:
                if c not in self.next[state]:
                    made += 1
                    self.next[state][c] = made
                state = self.next[state][c]
                self.seen[state] += 1
            self.ends[state] += 1
        self._merge_alike()

    def _alike(self, a: int, b: int) -> bool:
        """Whether ends and continuations of both states, and of what follows, agree within Hoeffding's bound."""
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            bound = sqrt(0.5 * log(2 / RISK)) * (1 / sqrt(self.seen[a]) + 1 / sqrt(self.seen[b]))
            if abs(self.ends[a] / self.seen[a] - self.ends[b] / self.seen[b]) > bound:
                return False
            for c in self.next[a].keys() | self.next[b].keys():
                to_a, to_b = self.next[a].get(c), self.next[b].get(c)
                if abs((self.seen[to_a] if to_a else 0) / self.seen[a] - (self.seen[to_b] if to_b else 0) / self.seen[b]) > bound:
                    return False
                if to_a and to_b and to_a != to_b and bound < 1:
                    todo.append((to_a, to_b))
        return True

    def _fold(self, kept: int, tree: int) -> None:
        """Add the counts of a subtree that no merged state points into to the states that it matches."""
        todo = [(kept, tree)]
        while todo:
            kept, tree = todo.pop()
            self.seen[kept] += self.seen[tree]
            self.ends[kept] += self.ends[tree]
            for c, child in self.next.pop(tree, {}).items():
                if c in self.next[kept]:
                    todo.append((self.next[kept][c], child))
                else:
                    self.next[kept][c] = child

    def _merge_alike(self) -> None:
        settled = [0]
        at = 0
        while at < len(settled):
            state = settled[at]
            for c in sorted(self.next[state]):
                child = self.next[state][c]
                if child in settled:
                    continue
                same = next((s for s in settled if self._alike(s, child)), None)
                if same is None:
                    settled.append(child)
                else:
                    self.next[state][c] = same
                    self._fold(same, child)
            # A merge may have hung new subtrees under states that were done.
            at = next((i for i, s in enumerate(settled) if set(self.next[s].values()) - set(settled)), len(settled))

    def likelihood(self, string: str) -> float:
        """Mean log-probability of a character; what was never seen there counts as very unlikely."""
        state, total = 0, 0.0
        for c in string:
            to = self.next[state].get(c) if state is not None else None
            total += log(max(UNSEEN, self.seen[to] / self.seen[state] if to is not None else 0))
            state = to
        return total / max(1, len(string))


def find_secrets(docs: DataFrame) -> DataFrame:
    """Secrets in every whole text of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    Returns ``doc_id`` and ``secrets``, an array of kind, start, end (code points, end
    exclusive), form (:func:`format_of`) and mark, by start and then kind. Kind ``format`` marks tokens found by
    the inferred formats alone. NULL and empty texts have none. If the patterns find
    nothing anywhere, there are no examples and no formats. Rows that repeat an id are
    each returned; an empty table gives an empty result.
    """
    ship_package(docs.sparkSession)

    def span(kind: str, start: int, end: int, value: str) -> dict:
        return {"kind": kind, "start": start, "end": end, "form": format_of(value), "mark": crc32(value.encode()) % MARKS}

    @F.pandas_udf(FOUND)
    def scan_all(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[span(*f) for f in scan(t)] for t in texts])

    found = stored(docs.select("doc_id", scan_all(F.coalesce("text", F.lit(""))).alias("found")))
    is_word = (F.col("kind") == "candidate") & ~F.col("form").contains("9")
    values = (found.select(F.explode("found").alias("s")).select("s.kind", "s.form", "s.mark")
              .withColumn("kind", F.when(is_word, "word").otherwise(F.col("kind"))).filter("kind <> 'candidate'"))
    models = {}
    for kind in (*KINDS, "word"):
        examples = (values.filter(F.col("kind") == kind).select("form", "mark").distinct()
                    .orderBy(F.xxhash64("form", "mark"), "form", "mark").limit(EXAMPLES).toPandas()["form"])
        if len(examples):
            models[kind] = Automaton(examples.tolist())

    def is_credential(form: str) -> bool:
        known = max((models[k].likelihood(form) for k in KINDS if k in models), default=log(UNSEEN))
        return known > (models["word"].likelihood(form) if "word" in models else log(UNSEEN) / 2)

    order = {kind: i for i, kind in enumerate((*KINDS, "format"))}

    @F.pandas_udf(FOUND)
    def judge(rows: pd.Series) -> pd.Series:
        out = []
        fits = {form: is_credential(form) for form in {s["form"] for spans in rows for s in spans if s["kind"] == "candidate"}}
        for spans in rows:
            kept = [s | {"kind": "format"} if s["kind"] == "candidate" else s for s in spans
                    if s["kind"] in KINDS or s["kind"] == "candidate" and fits[s["form"]]]
            out.append(sorted(kept, key=lambda s: (s["start"], order[s["kind"]])))
        return pd.Series(out)

    return found.select("doc_id", judge("found").alias("secrets"))


def secret_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: counts and places of the secrets in all ``documents``, without their values."""
    found = find_secrets(read_table(spark, data_dir, "documents"))
    place = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    base = F.filter("secrets", lambda s: s["kind"].isin(*KINDS))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(F.concat_ws(",", F.transform(base, place)), 256).alias("base_sha256"),
                        F.concat_ws(",", F.transform("secrets", place)).alias("spans"))

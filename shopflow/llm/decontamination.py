"""Benchmark decontamination: find questions in documents even if their particulars were changed.

Texts become templates: numbers, names and units are replaced by typed placeholders.
Windows of five template words are hashed and joined with those of the benchmark. What
stood in the placeholders must then agree: along one alignment, the same value of the
question always has the same counterpart in the document; windows with a value that has
several do not count. Names of several words are one placeholder. A capitalised word that opens a
sentence may be a name or not, so windows that hold one are read both ways. The share of a
question's windows that are found this way decides.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.storage import broadcast_below, read_table, stored
from shopflow.session import ship_package

WINDOW_WORDS = 5
#: Words in a window that must not be placeholders, so that lists of numbers or names say nothing.
LEAST_PLAIN = 3
#: Share of a question's windows from which a document counts as containing it.
LEAST_COVERED = 0.5
#: Benchmark windows up to which they are broadcast; beyond, the join shuffles.
BROADCAST_ROWS = 2_000_000
#: Slots of the fixed-size table that spares most windows the join: one bit each.
FILTER_BITS = 24

#: Units of measure and currency, as they stand behind numbers.
UNITS = frozenset("""
    mm cm m km in inch inches ft foot feet yd yard yards mile miles mg g kg lb lbs oz ounce ounces pound pounds
    ton tons tonne tonnes ml cl l liter liters litre litres gallon gallons s sec second seconds min minute minutes
    h hour hours day days week weeks month months year years cent cents dollar dollars euro euros usd eur gbp
    mph kmh percent degree degrees celsius fahrenheit watt watts volt volts joule joules newton newtons hertz hz
    meter meters metre metres kilometer kilometers kilometre kilometres centimeter centimeters gram grams kilogram
    kilograms
""".split())
#: Numbers that may be spelled out, with their digits. ``one`` is left out: it mostly is no number.
SMALL_NUMBERS = """
    two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen
    nineteen
""".split()
TENS = "twenty thirty forty fifty sixty seventy eighty ninety".split()
SPELLED = ({word: str(n) for n, word in enumerate(SMALL_NUMBERS, 2)}
           | {ten + one: str(10 * t + n) for t, ten in enumerate(TENS, 2) for n, one in enumerate(["", "one", *SMALL_NUMBERS[:8]])}
           | {"hundred": "100", "thousand": "1000", "million": "1000000"})
NOT_WORD = re.compile(r"[\W_]+")
PLAIN, NUMBER, UNIT, NAME = range(4)
MULTIPLIERS = np.array([xxhash.xxh64_intdigest(bytes([k])) | 1 for k in range(64)], dtype=np.uint64)
PLACEHOLDERS = np.array([0] + [xxhash.xxh64_intdigest(f"<{k}>") for k in (NUMBER, UNIT, NAME)], dtype=np.uint64)
#: What a character can be: bits that :func:`character` adds up.
SPACE, LETTER, DIGIT, CAPITAL, SMALL, STOP = (1 << k for k in range(6))
#: Characters that are read at a time; a longer text is read alone.
BLOCK_CHARACTERS = 1 << 16

WINDOWS = "array<struct<hash:long,at:int,named:boolean,slots:array<string>>>"


@lru_cache(maxsize=1 << 16)
def character(code: int) -> tuple[int, int]:
    """What a character is, and a number for it that ignores case. Digits count as letters too."""
    c = chr(code)
    small = c.islower() or c.istitle() and not c.isupper()
    return (SPACE * c.isspace() | LETTER * c.isalnum() | DIGIT * c.isdigit() | CAPITAL * c.isupper() | SMALL * small
            | STOP * (c in ".!?:")), xxhash.xxh64_intdigest(c.lower())


@dataclass
class Words:
    """The words of a text that have a letter or digit: place, hash without case and punctuation, character bits."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray
    all: np.ndarray
    last: np.ndarray


def read_words(text: str) -> Words:
    """Split ``text``, which begins and ends with white space, by array arithmetic over its characters."""
    codes = np.frombuffer(text.encode("utf-32-le"), dtype="<u4")
    used = np.flatnonzero(np.bincount(codes))
    bits, numbers = np.zeros(used[-1] + 1, np.uint8), np.zeros(used[-1] + 1, np.uint64)
    known = [character(c) for c in used.tolist()]
    bits[used], numbers[used] = [b for b, _ in known], np.array([n for _, n in known], dtype=np.uint64)

    is_a = bits[codes]
    blank = is_a & SPACE
    edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    start, end = edges[::2], edges[1::2]
    is_letter = (is_a & LETTER) > 0
    letters = np.flatnonzero(is_letter)
    before = np.cumsum(is_letter, dtype=np.int64)
    first, after = before[start - 1], before[end - 1]
    start, end, first, after = (x[after > first] for x in (start, end, first, after))
    if not len(start):
        return Words(start, end, *[np.empty(0, t) for t in (np.uint64, np.uint8, np.uint8, np.uint8)])
    nth = np.arange(len(letters)) - np.repeat(first, after - first)
    places = MULTIPLIERS[nth & 63] * (2 * nth + 1).astype(np.uint64)
    return Words(start, end, np.add.reduceat(numbers[codes[letters]] * places, first), is_a[letters[first]],
                 np.bitwise_or.reduceat(is_a[letters], first), is_a[end - 1])


@lru_cache(maxsize=2)
def hashes_of(words: frozenset[str]) -> np.ndarray:
    return np.sort(read_words(f" {' '.join(words)} ").hash)


def is_among(words: Words, known: frozenset[str]) -> np.ndarray:
    hashes = hashes_of(known)
    return hashes[np.minimum(np.searchsorted(hashes, words.hash), len(hashes) - 1)] == words.hash


def word_kinds(words: Words, text_of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number, unit, name or plain word, and whether a word only continues the placeholder before it.

    Units stand behind a number. Names are judged by their capital only.
    """
    spelled = is_among(words, frozenset(SPELLED))
    is_number = (words.first & DIGIT > 0) | spelled
    same_text = text_of[1:] == text_of[:-1]
    measured = np.concatenate([[False], is_number[:-1] & same_text])
    is_name = (words.first & CAPITAL > 0) & (words.all & SMALL > 0)
    kinds = np.select([is_number, measured & is_among(words, UNITS), is_name], [NUMBER, UNIT, NAME], PLAIN)
    opens = np.concatenate([[True], (words.last[:-1] & STOP > 0) | ~same_text])
    part = (kinds == NAME) & ~opens | spelled
    continues = np.zeros(len(part), dtype=bool)
    continues[1:] = part[1:] & part[:-1] & (kinds[1:] == kinds[:-1]) & (words.last[:-1] & LETTER > 0) & same_text
    return kinds, continues


def slot_value(text: str) -> str:
    """What a placeholder replaced: without case and punctuation, spelled-out numbers in digits."""
    value = NOT_WORD.sub("", text).lower()
    return SPELLED.get(value, value)


def template_windows(texts: list[str], known: np.ndarray | None = None, both_ways: bool = False) -> list[list[dict]]:
    """The windows of each text: hash, position among its words, and what the placeholders replaced.

    A capitalised word at the start of a sentence counts as a plain word. If ``both_ways``,
    windows with such a word come once more, marked ``named``, where it counts as a name.
    ``known`` is the bit table of :func:`window_filter`; windows that it rules out are left out.
    """
    out: list[list[dict]] = [[] for _ in texts]
    joined = "\n".join(["", *texts, ""])
    words = read_words(joined)
    if len(words.start) < WINDOW_WORDS:
        return out
    ends = np.cumsum([len(t) + 1 for t in texts])
    text_of = np.searchsorted(ends, words.start, side="right") if len(texts) > 1 else np.zeros(len(words.start), np.int64)
    kinds, continues = word_kinds(words, text_of)
    if continues.any():
        begins = np.flatnonzero(~continues)
        ends_with = np.append(begins[1:], len(continues)) - 1
        words = Words(words.start[begins], words.end[ends_with], words.hash[begins], words.first[begins],
                      words.all[begins], words.last[ends_with])
        kinds, text_of = kinds[begins], text_of[begins]
    n = len(words.start) - WINDOW_WORDS + 1
    if n < 1:
        return out
    first_word = np.searchsorted(text_of, np.arange(len(texts)))

    opens = np.concatenate([[True], (words.last[:-1] & STOP > 0) | (text_of[1:] != text_of[:-1])])
    openers = opens & (kinds == NAME)
    same_text = text_of[:n] == text_of[WINDOW_WORDS - 1:]
    for named in (False, True) if both_ways else (False,):
        read = kinds if named else np.where(openers, PLAIN, kinds)
        hashes = np.where(read == PLAIN, words.hash, PLACEHOLDERS[read])
        hashes ^= hashes >> np.uint64(29)
        window = np.zeros(n, dtype=np.uint64)
        plain = np.zeros(n, dtype=np.int8)
        use = np.full(n, not named)
        for k in range(WINDOW_WORDS):
            window += hashes[k:k + n] * MULTIPLIERS[k]
            plain += read[k:k + n] == PLAIN
            use |= openers[k:k + n]
        use &= (plain >= LEAST_PLAIN) & same_text
        if known is not None:
            slot = window >> np.uint64(64 - FILTER_BITS)
            use &= (known[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1

        for i in np.flatnonzero(use).tolist():
            slots = [slot_value(joined[words.start[j]:words.end[j]]) for j in range(i, i + WINDOW_WORDS) if read[j] != PLAIN]
            out[text_of[i]].append({"hash": int(window[i].astype(np.int64)), "at": int(i - first_word[text_of[i]]),
                                    "named": named, "slots": slots})
    return out


def windows_of(rows: DataFrame, key: str, known: np.ndarray | None = None) -> DataFrame:
    """One row per window of the column ``text``: ``key``, ``hash``, ``at``, ``named`` and ``slots``."""
    ship_package(rows.sparkSession)
    shared = rows.sparkSession.sparkContext.broadcast(known)

    @F.pandas_udf(WINDOWS)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found: list[list[dict]] = []
            for _, block in texts.groupby(texts.str.len().cumsum() // BLOCK_CHARACTERS):
                found += template_windows(block.tolist(), shared.value, both_ways=True)
            yield pd.Series(found)

    text = F.coalesce(F.col("text"), F.lit(""))
    return rows.select(key, F.explode(find(text)).alias("w")).select(key, "w.*")


def window_filter(windows: DataFrame) -> np.ndarray:
    """A table of 2**FILTER_BITS bits, set where a window's hash begins so; its size is fixed."""
    slots = windows.select(F.shiftrightunsigned("hash", 64 - FILTER_BITS).alias("slot")).distinct().toPandas()["slot"]
    table = np.zeros(1 << (FILTER_BITS - 3), dtype=np.uint8)
    np.bitwise_or.at(table, slots.to_numpy(np.int64) >> 3, np.uint8(1) << (slots.to_numpy(np.int64) & 7).astype(np.uint8))
    return table


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of a document and a benchmark question that it contains.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and ``text``; other
    columns are ignored. Returns ``doc_id``, ``item_id``, ``covered`` (share of the
    question's windows found, from 0.5) and ``changed`` (whether a number, name or unit
    differs). NULL and empty texts match nothing, nor do questions of fewer than five
    words (a name counts as one) or without a window of three plain words. Rows that repeat an id count as one
    text. Empty tables give an empty result.
    """
    asked = stored(windows_of(benchmark.filter(F.col("item_id").isNotNull()), "item_id")
                   .select("item_id", "hash", F.col("at").alias("item_at"), F.col("named").alias("item_named"),
                           F.col("slots").alias("item_slots")))
    sizes = asked.groupBy("item_id").agg(F.countDistinct("item_at").alias("n_windows"))
    pairs = F.arrays_zip(F.col("item_slots").alias("a"), F.col("slots").alias("b"))
    named = F.col("named") | F.col("item_named")
    aligned = (windows_of(docs.filter(F.col("doc_id").isNotNull()), "doc_id", window_filter(asked))
               .join(broadcast_below(asked, BROADCAST_ROWS), "hash")
               .groupBy("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift"))
               .agg(F.collect_set(F.when(~named, F.struct("item_at", pairs.alias("pairs")))).alias("plain"),
                    F.collect_set(F.when(named, F.struct("item_at", pairs.alias("pairs")))).alias("named")))
    # Windows where a value of the question has another counterpart than elsewhere are not found this way, but
    # do not speak against the others. Sentence openers read as names must agree with the other slots, or else
    # among themselves.
    slots_of = lambda windows: F.array_distinct(F.flatten(F.transform(windows, lambda w: w["pairs"])))
    differs = lambda among, s: F.exists(among, lambda t: (t["a"] == s["a"]) & (t["b"] != s["b"]))
    without = lambda windows, wrong: F.filter(windows, lambda w: ~F.exists(w["pairs"], lambda s: F.array_contains(wrong, s)))
    settled = lambda s: F.exists("slots", lambda t: t["a"] == s["a"])
    aligned = (aligned.withColumn("slots", slots_of("plain"))
               .withColumn("wrong", F.filter("slots", lambda s: differs("slots", s)))
               .withColumn("plain", without("plain", F.col("wrong"))).withColumn("openers", slots_of("named"))
               .withColumn("wrong", F.filter("openers", lambda s: differs("slots", s) | ~settled(s) & differs("openers", s)))
               .withColumn("windows", F.concat("plain", without("named", F.col("wrong"))))
               .withColumn("slots", slots_of("windows")).withColumn("found", F.transform("windows", lambda w: w["item_at"])))
    changed = F.exists("slots", lambda s: s["a"] != s["b"])
    covered = F.size(F.array_distinct(F.flatten(F.collect_set("found")))) / F.first("n_windows")
    return (aligned.join(sizes, "item_id")
            .groupBy("doc_id", "item_id").agg(covered.alias("covered"), F.max(changed).alias("changed"))
            .filter(F.col("covered") >= LEAST_COVERED))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: the questions of ``benchmark`` found in all ``documents``."""
    return contaminated(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))

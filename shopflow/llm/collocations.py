"""Phrases whose words belong together, the best of each language.

A phrase scores by how often its parts occur together: at every cut the phrase's count is
set against the counts of the two parts, and its worst cut decides. Phrases are grown best
first. No phrase that begins with a prefix is more frequent than the prefix, so the
prefix's own count bounds the score of all that grows from it. Per language a bar is set at
the score that a few thousand word pairs reach; only prefixes whose bound reaches it grow,
and only phrases that reach it are checked for longer ones that cover them. If enough
survive above the bar, the language is settled, ties included. Otherwise the bar is
lowered, in the end to zero.

Texts are read once for each length. Tasks add up their own counts before the shuffle, and
skip phrases by bit tables of fixed size that hold the parts still worth growing. A table
may let a phrase through that it does not hold, never the reverse, so all counts are exact.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.llm.storage import read_table, stored
from shopflow.session import ship_package

MIN_COUNT = 30
TOP = 2000
#: A phrase is dropped if a longer one has at least this share of its occurrences, in percent.
COVERED = 80
LONGEST = 4
SCALE = 2_000_000
#: Word pairs above the first and the second bar, as a multiple of the phrases asked for.
BARS = (2, 16)

COUNTS = "lang string, phrase string, f long"
#: Bits of a table of phrases (4 MB).
TABLE_BITS = 1 << 25
#: Words counted together in a task, texts read between two looks at their number, bytes split into words at a
#: time, and rows handed over at a time. They bound a task's memory.
BLOCK_WORDS = 1 << 21
BLOCK_TEXTS = 500
BLOCK_BYTES = 1 << 22
BLOCK_ROWS = 1 << 16

#: A byte that no UTF-8 text holds stands for the end of a piece; the empty word lies between two spaces.
BREAK, EMPTY = b"\xff", b""
PIECE_ENDS = b".,;:!?\n\v\f\r"
_BYTES = bytes.maketrans(PIECE_ENDS + b"\t", BREAK * len(PIECE_ENDS) + b" ").translate(
    bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256)))


@dataclass(frozen=True)
class PhraseTable:
    """A fixed-size bit table of phrases of ``length`` words."""
    length: int
    bits: np.ndarray

    def has(self, keys: np.ndarray) -> np.ndarray:
        slots = keys % np.uint64(TABLE_BITS)
        return (self.bits[slots >> np.uint64(6)] >> (slots & np.uint64(63))) & np.uint64(1) == 1


def phrase_keys(lang: np.ndarray, words: list[np.ndarray]) -> np.ndarray:
    """One 64-bit key for each phrase, from the hashes of its language and its words in order."""
    key = lang
    for word in words:
        key = (key ^ word) * np.uint64(0x9E3779B97F4A7C15)
        key = key ^ (key >> np.uint64(29))
    return key


def _hashes(values: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, values), dtype=np.uint64, count=len(values))


def phrase_table(phrases: DataFrame, length: int) -> PhraseTable:
    """Put ``phrases`` (``lang``, ``phrase``) of ``length`` words into a bit table; only the table reaches the driver."""

    @F.pandas_udf("long")
    def slot(lang: pd.Series, phrase: pd.Series) -> pd.Series:
        words = [p.encode().split(b" ") for p in phrase]
        keys = phrase_keys(_hashes([x.encode() for x in lang]), [_hashes([w[k] for w in words]) for k in range(length)])
        return pd.Series((keys % np.uint64(TABLE_BITS)).astype(np.int64))

    slots = phrases.select(slot("lang", "phrase").alias("slot"))
    rows = (slots.groupBy((F.col("slot") / 64).cast("int").alias("at"))
            .agg(F.expr("bit_or(shiftleft(1L, cast(slot % 64 AS int)))").alias("bits")).toArrow())
    bits = np.zeros(TABLE_BITS // 64, dtype=np.uint64)
    bits[rows["at"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return PhraseTable(length, bits)


class _Vocabulary(dict):
    """Numbers words in the order in which they are first met; 0 and 1 are the end of a piece and the empty word."""

    def __init__(self) -> None:
        super().__init__({BREAK: 0, EMPTY: 1})

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _word_numbers(text: bytes, vocabulary: _Vocabulary) -> Iterator[np.ndarray]:
    """The words and piece ends of a text as numbers, split a block at a time at a space."""
    start = 0
    while start < len(text):
        end = text.find(b" ", start + BLOCK_BYTES)
        end = len(text) if end < 0 else end
        block = text[start:end].translate(_BYTES).replace(BREAK, b" " + BREAK + b" ")
        words = pc.split_pattern(pa.array([block], pa.binary()), pattern=b" ").values.dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False)
        numbers = np.fromiter(map(vocabulary.__getitem__, distinct), dtype=np.int32, count=len(distinct))
        numbers = numbers[words.indices.to_numpy()]
        yield numbers[numbers != 1]
        start = end


#: Ways for a phrase to pass: in each way, every table must hold the part that begins at the given word.
Ways = list[list[tuple[int, PhraseTable]]]


def _count_block(lang: str, numbers: np.ndarray, words: pa.Array, hashes: np.ndarray, length: int,
                 ways: Ways) -> pa.RecordBatch:
    """Count the phrases of ``length`` words that pass; piece ends have the number 0."""
    n = max(0, len(numbers) - length + 1)
    starts = np.flatnonzero(np.logical_and.reduce([numbers[k:n + k] != 0 for k in range(length)]))
    if ways:
        seed = np.array([xxhash.xxh64_intdigest(lang.encode())], dtype=np.uint64)
        passed = np.zeros(len(starts), dtype=bool)
        for way in ways:
            left = np.flatnonzero(~passed)
            for first, table in way:
                parts = [hashes[numbers[starts[left] + first + k]] for k in range(table.length)]
                left = left[table.has(phrase_keys(seed, parts))]
            passed[left] = True
        starts = starts[passed]
    code, before = numbers[starts].astype(np.int64), []
    for k in range(1, length):
        if k > 1:  # keeps the code within 64 bits
            codes, code = np.unique(code, return_inverse=True)
            before.append(codes)
        code = code * len(words) + numbers[starts + k]
    code, counts = np.unique(code, return_counts=True)
    columns = []
    for k in range(length - 1, 0, -1):
        code, last = np.divmod(code, len(words))
        columns.insert(0, words.take(pa.array(last)))
        code = before.pop()[code] if k > 1 else code
    columns.insert(0, words.take(pa.array(code)))
    phrases = pc.binary_join_element_wise(*columns, b" ").cast(pa.string())
    if length == 1:  # the empty phrase stands for all words
        phrases = pa.concat_arrays([phrases, pa.array([""])])
        counts = np.append(counts, len(starts))
    return pa.RecordBatch.from_arrays([pa.array([lang] * len(phrases), pa.string()), phrases,
                                       pa.array(counts, pa.int64())], names=["lang", "phrase", "f"])


def count_phrases(texts: DataFrame, length: int, ways: Ways, min_count: int) -> DataFrame:
    """``lang``, ``phrase`` and count ``f`` of phrases of ``length`` words that pass and occur ``min_count`` times.

    ``texts`` has ``lang`` and the ``text`` in UTF-8. With single words comes the empty phrase,
    which counts all words of a language.
    """
    shared = texts.sparkSession.sparkContext.broadcast(ways)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def new() -> None:
            nonlocal vocabulary, blocks, size
            vocabulary, blocks, size = _Vocabulary(), defaultdict(list), 0

        def counted() -> Iterator[pa.RecordBatch]:
            words = pa.array(vocabulary, pa.binary())
            hashes = _hashes(list(vocabulary)) if shared.value else np.empty(0, dtype=np.uint64)
            for lang, numbers in blocks.items():
                rows = _count_block(lang, np.concatenate(numbers), words, hashes, length, shared.value)
                yield from (rows.slice(at, BLOCK_ROWS) for at in range(0, rows.num_rows, BLOCK_ROWS))

        vocabulary, blocks, size = None, None, 0
        new()
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_TEXTS):
                some, of_lang = batch.slice(at, BLOCK_TEXTS), defaultdict(list)
                for lang, text in zip(some.column("lang").to_pylist(), some.column("text").to_pylist()):
                    of_lang[lang].append(text)
                for lang, its_texts in of_lang.items():
                    for numbers in _word_numbers(b"\n".join(its_texts) + b"\n", vocabulary):
                        blocks[lang].append(numbers)
                        size += len(numbers)
                if size >= BLOCK_WORDS:
                    yield from counted()
                    new()
        if size:
            yield from counted()

    return stored(texts.mapInArrow(count, COUNTS).groupBy("lang", "phrase").agg(F.sum("f").alias("f"))
                  .filter((F.col("f") >= min_count) | (F.col("phrase") == "")))


def _scored(phrases: DataFrame, length: int, known: DataFrame) -> DataFrame:
    """Score ``phrases`` of ``length`` words by their worst cut; ``known`` counts their parts.

    Adds ``score``, the counts ``l`` and ``r`` of the parts at that cut, and ``bound``, which no
    phrase that grows from this one exceeds.
    """
    parts = [F.struct(F.lit(k).alias("k"), F.lit(side).alias("side"), F.substring_index("phrase", " ", at).alias("part"))
             for k in range(1, length) for side, at in ((0, k), (1, k - length))]
    count_of = known.select("lang", F.col("phrase").alias("part"), F.col("f").alias("f_part"))
    side = lambda n: F.max(F.when(F.col("side") == n, F.col("f_part")))
    cuts = (phrases.select("lang", "phrase", "f", F.inline(F.array(*parts))).join(count_of, ["lang", "part"])
            .groupBy("lang", "phrase", "f", "k").agg(side(0).alias("l"), side(1).alias("r")))
    ratio = lambda below: F.expr(f"CAST(f AS DECIMAL(20, 0)) * {SCALE} DIV ({below})")
    return (cuts.withColumn("cut", F.struct(ratio("l + r").alias("score"), "k", "l", "r"))
            .groupBy("lang", "phrase", "f")
            .agg(F.min("cut").alias("cut"), F.min(F.when(F.col("k") == 1, ratio("l + f"))).alias("bound"))
            .select("lang", "phrase", "f", "cut.score", "cut.l", "cut.r", "bound"))


def _surviving(phrases: DataFrame, longer: DataFrame, length: int) -> DataFrame:
    """``phrases`` of ``length`` words without those that a phrase of one more word covers.

    Longer ones still need no look: where they cover a phrase, so does one between the two.
    """
    ends = F.array(F.substring_index("phrase", " ", length), F.substring_index("phrase", " ", -length))
    covering = (longer.select("lang", F.explode(ends).alias("phrase"), F.col("f").alias("f_longer"))
                .groupBy("lang", "phrase").agg(F.max("f_longer").alias("f_longer")))
    return (phrases.join(covering, ["lang", "phrase"], "left")
            .filter(f"f_longer IS NULL OR 100 * f_longer < {COVERED} * f").drop("f_longer"))


def collocations(docs: DataFrame, top: int = TOP, min_count: int = MIN_COUNT,
                 bars: tuple[int, ...] = BARS) -> DataFrame:
    """The ``top`` phrases of two to four words of each language.

    ``docs`` needs ``text`` and ``lang``; other columns are ignored. A-Z are lower-cased, texts
    are split at ``.,;:!?`` and line ends, and these pieces at spaces and tabs. A phrase counts
    if it occurs ``min_count`` times within pieces, overlaps and repeated rows included. NULL
    texts are empty, a NULL language is ``und``, and languages without such a phrase have no
    row. An empty table gives an empty result.

    Returns ``lang``, ``rank`` from 1 (by score, then count, then the phrase's bytes), ``phrase``,
    its count ``a``, the counts ``l`` and ``r`` of its parts at the worst cut, the language's
    number of words ``n``, and ``score``, which is floor(2000000 a / (l + r)).
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"),
                        F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    words = count_phrases(texts, 1, [], min_count)
    frequent = phrase_table(words.filter("phrase <> ''"), 1)
    pairs = count_phrases(texts, 2, [[(0, frequent), (1, frequent)]], min_count)
    pairs = stored(_scored(pairs, 2, words))
    frequent = phrase_table(pairs, 2)
    best_first = Window.partitionBy("lang").orderBy(F.desc("score"))

    found, open_langs = [], pairs.select("lang").distinct()
    for bar in (*bars, None):
        heads = pairs.join(open_langs, "lang", "left_semi")
        if bar:
            reached = (heads.withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= bar * top)
                       .groupBy("lang").agg(F.count("*").alias("n"), F.min("score").alias("lowest")))
            level = reached.select("lang", F.when(F.col("n") < bar * top, 0).otherwise(F.col("lowest")).alias("bar"))
        else:
            level = open_langs.withColumn("bar", F.lit(0))
        level = stored(level)
        here = texts.join(level, "lang", "left_semi")

        growing = {2: pairs.join(level, "lang")}
        known = [words, pairs.select("lang", "phrase", "f")]
        for length in range(3, LONGEST + 1):
            shorter = growing[length - 1]
            ways = [[(0, phrase_table(shorter.filter("bound >= bar"), length - 1)), (length - 2, frequent)],
                    [(0, frequent), (1, phrase_table(shorter.filter("score >= bar"), length - 1))]]
            counts = count_phrases(here, length, ways, min_count)
            if length > 3:  # an end of a phrase may not have grown itself
                ends = counts.select("lang", F.substring_index("phrase", " ", 1 - length).alias("phrase")).distinct()
                ends = stored(ends.join(known[-1], ["lang", "phrase"], "left_anti"))
                if not ends.isEmpty():
                    more = count_phrases(here, length - 1, [[(0, phrase_table(ends, length - 1))]], min_count)
                    known.append(more.join(ends, ["lang", "phrase"], "left_semi"))
            scored = _scored(counts, length, reduce(DataFrame.unionByName, known))
            growing[length] = stored(scored.join(level, "lang"))
            known.append(counts)

        kept = [growing[LONGEST].filter("score >= bar")]
        kept += [_surviving(growing[n].filter("score >= bar"), growing[n + 1], n) for n in range(2, LONGEST)]
        kept = stored(reduce(DataFrame.unionByName, kept))
        enough = kept.groupBy("lang").count().filter(F.col("count") >= top)
        settled = stored(level.filter("bar = 0").select("lang").unionByName(enough.select("lang")).distinct())
        found.append(kept.join(settled, "lang", "left_semi"))
        open_langs = stored(level.select("lang").join(settled, "lang", "left_anti"))
        if open_langs.isEmpty():
            break

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("f"), "phrase")
    total = words.filter("phrase = ''").select("lang", F.col("f").alias("n"))
    return (reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order))
            .filter(F.col("rank") <= top).join(total, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", F.col("f").alias("a"), "l", "r", "n", "score"))


def corpus_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: the phrases of all ``documents``."""
    return collocations(read_table(spark, data_dir, "documents"))

"""Pack documents into training sequences of a fixed number of tokens.

Best fit is planned over the histogram of piece lengths, not over documents: a plan
says which sequences take how many pieces of a length and at which offset. It is made
from one count per length, so its size depends on the sequence length alone. Pieces
then take the planned slots by their rank among the pieces of their length.
"""

from __future__ import annotations

import json
import os
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopflow.llm.storage import read_table, stored
from shopflow.session import ship_package

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
VOCABULARY = "byte_bpe_50k.json"
#: Rows of one length that are ranked together; longer runs are split and their counts added up.
RANK_ROWS = 100_000
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES = "array<struct<piece:int,start:long,length:long,ids_crc32:long,ids:array<int>>>"
PLAN = "length long, first_rank long, last_rank long, in_sequence long, first_sequence long, first_offset long"


@lru_cache(maxsize=2)
def load_encoding(path: str) -> tiktoken.Encoding:
    """The byte-level BPE of a ``tokenizers`` file; it gives the same ids, several times faster."""
    with open(path, encoding="utf-8") as f:
        model = json.load(f)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["content"]: t["id"] for t in model["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def token_ids(text: str, path: str) -> list[int]:
    """Ids of a text; the slower tokenizer reads what overflows the faster one's stack, such as a million blanks."""
    try:
        return load_encoding(path).encode(text, allowed_special="all")
    except ValueError:
        return load_tokenizer(path).encode(text, add_special_tokens=False).ids


def cut(n_tokens: int, capacity: int) -> list[tuple[int, int]]:
    """Start and length of a document's pieces: all full but the first, which takes what is over."""
    ends = range((n_tokens - 1) % capacity + 1, n_tokens + 1, capacity)
    return [(max(0, end - capacity), end - max(0, end - capacity)) for end in ends]


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """Tokenize whole texts, end each with token 0 and cut those longer than ``capacity``.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32`` (of the ids as
    little-endian 32-bit numbers), and the ``ids`` themselves if asked. ``vocabulary`` is a local path on the submitting machine;
    Spark sends the file to the executors.
    """
    spark = docs.sparkSession
    ship_package(spark)
    spark.sparkContext.addFile(vocabulary)
    name = os.path.basename(vocabulary)

    @F.pandas_udf(PIECES)
    def pieces_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        path = SparkFiles.get(name)
        for texts in batches:
            out = []
            for text in texts:
                ids = [*token_ids(text, path), END_OF_DOCUMENT]
                raw = struct.pack(f"<{len(ids)}I", *ids)
                out.append([{"piece": i, "start": at, "length": n, "ids_crc32": zlib.crc32(raw[4 * at:4 * (at + n)]),
                             "ids": ids[at:at + n] if with_ids else None}
                            for i, (at, n) in enumerate(cut(len(ids), capacity))])
            yield pd.Series(out)

    text = F.coalesce(F.col("text"), F.lit(""))
    pieces = docs.select("doc_id", F.explode(pieces_of(text)).alias("p")).select("doc_id", "p.*")
    return pieces if with_ids else pieces.drop("ids")


def plan_slots(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[int, ...]]:
    """Best-fit decreasing over a histogram {length: pieces}; rows as in ``PLAN``.

    Sequences with the same free space and neighbouring numbers are planned as one run.
    Pieces of a length fill the runs with the least space that still fits, then new ones.
    """
    runs: dict[int, list[tuple[int, int]]] = {}  # free space -> [(first sequence, sequences)]
    plan, made = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        for free in [*sorted(f for f in runs if f >= length), capacity]:
            fit, rest = free // length, []
            todo = runs.pop(free, [])
            if free == capacity and left:
                todo.append((made, -(-left // fit)))
                made += todo[-1][1]
            for first, n in todo:
                full = min(n, left // fit)
                over = left - full * fit if full < n else 0
                for at, many, each in ((first, full, fit), (first + full, int(over > 0), over)):
                    if many:
                        plan.append((length, rank, rank + many * each - 1, each, at, capacity - free))
                        runs.setdefault(free - each * length, []).append((at, many))
                        rank, left = rank + many * each, left - many * each
                used = full + int(over > 0)
                if used < n:
                    rest.append((first + used, n - used))
            if rest:
                runs.setdefault(free, []).extend(rest)
            if not left:
                break
    return plan


def rank_within_length(pieces: DataFrame) -> DataFrame:
    """Add ``rank``, from 0, among the rows of the same ``length``; no task ranks a whole length.

    Rows of a length are dealt over shares by a hash of their id, ranked within a share, and
    moved up by the sizes of the shares before it.
    """
    shares = max(1, -(-pieces.count() // RANK_ROWS))
    dealt = pieces.withColumn("share", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shares)))
    sizes = stored(dealt.groupBy("length", "share").agg(F.count("*").alias("n")))
    before = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("length", "share", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    inside = Window.partitionBy("length", "share").orderBy("doc_id", "piece", "ids_crc32")
    return (dealt.withColumn("inside", F.row_number().over(inside) - 1).join(offsets, ["length", "share"])
            .withColumn("rank", F.col("before") + F.col("inside")).drop("share", "inside", "before"))


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give every piece a ``sequence_id`` and an ``offset`` in it, without gaps.

    ``pieces`` comes from :func:`token_pieces`. The histogram has at most ``capacity`` rows
    and the plan a few dozen runs for each length, so both fit on the driver and in a
    broadcast at any input size. Pieces of rows that repeat a ``doc_id`` are each packed.
    """
    pieces = stored(pieces)
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    plan = pieces.sparkSession.createDataFrame(plan_slots(counts, capacity), PLAN)
    nth = F.col("rank") - F.col("first_rank")
    return (rank_within_length(pieces)
            .join(F.broadcast(plan.withColumnRenamed("length", "of_length")),
                  (F.col("length") == F.col("of_length")) & F.col("rank").between(F.col("first_rank"), F.col("last_rank")))
            .withColumn("sequence_id", F.col("first_sequence") + F.floor(nth / F.col("in_sequence")))
            .withColumn("offset", F.col("first_offset") + nth % F.col("in_sequence") * F.col("length"))
            .select(*pieces.columns, "sequence_id", "offset"))


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """Tokenize and pack ``docs`` (``doc_id``, ``text``; other columns are ignored).

    With ``with_ids`` each piece carries its token ids, ready for training. A NULL or empty text is the end token alone. An empty table gives an empty result.
    """
    return pack(token_pieces(docs, vocabulary, capacity, with_ids), capacity)


def default_vocabulary() -> str:
    """The vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: all ``documents`` packed into sequences of 2,048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), default_vocabulary())

"""Near duplicates by SimHash: fingerprints of at most two differing bits are linked.

Search by pigeonring. The 64 bits form a ring of five segments. Two differing bits
allow 2/5 of a bit for each segment, so from some start on the ring a chain of
consecutive segments keeps its cumulative differences within these budgets: none in
the first two segments, at most one in the first three and four. One of the third
and the fourth segment is therefore equal too. Each fingerprint emits the ten keys this
leaves (three equal segments, about 38 bits) and drops out if it shares none of them.

The Hamming check of the rest needs no pairs either: two fingerprints differ in at most
two bits exactly when flipping at most one bit of each gives the same value. Grouping
by that value finds all of them, with at most 65 fingerprints in any group, however
dense a region of near copies is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.components import connected_components
from shopflow.llm.storage import read_table, stored
from shopflow.session import ship_package

SHINGLE_WORDS = 3
HASH_SEED = 42
SEGMENT_BITS = (13, 13, 13, 13, 12)
#: Shingles whose bits are counted at a time, to bound memory for very long texts.
BLOCK = 1 << 16


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of one text in UTF-8: a bit is 1 if more than half of the shingles' hashes have it."""
    words = text.lower().split()
    if not words:
        return 0
    starts = range(max(1, len(words) - shingle_words + 1))
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(starts), BLOCK):
        hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle_words]), HASH_SEED)
                              for i in starts[at:at + BLOCK]), dtype=">u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(starts)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a 64-bit number) of every document."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("long")
    def of_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return docs.select("doc_id", of_texts(text).alias("fingerprint"))


def _chain_masks() -> list[int]:
    """For each start on the ring: its first two segments with the third, and with the fourth."""
    masks, shift = [], 64
    for bits in SEGMENT_BITS:
        shift -= bits
        masks.append(((1 << bits) - 1) << shift)
    n = len(masks)
    chains = [masks[i] | masks[(i + 1) % n] | masks[(i + k) % n] for i in range(n) for k in (2, 3)]
    return [m - (1 << 64) if m >> 63 else m for m in chains]


def close_links(prints: DataFrame) -> DataFrame:
    """Links (``u``, ``v``) that connect all fingerprints of at most two differing bits.

    ``prints`` holds distinct values of ``fingerprint``. Every link is exact; those that
    follow from others of the same group are left out.
    """
    value = F.col("fingerprint")
    keys = prints.select("fingerprint", F.posexplode(F.array(*[value.bitwiseAND(F.lit(m)) for m in _chain_masks()]))
                         .alias("chain", "key"))
    shared = (keys.groupBy("chain", "key").agg(F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high"))
              .filter("low <> high").select("chain", "key"))
    candidates = keys.join(shared, ["chain", "key"], "left_semi").select("fingerprint").distinct()

    flips = [F.lit(0).cast("long")] + [F.lit(1 << b if b < 63 else -(1 << 63)).cast("long") for b in range(64)]
    meeting = (candidates.select("fingerprint", F.explode(F.array(*[value.bitwiseXOR(f) for f in flips])).alias("at"))
               .groupBy("at").agg(F.collect_list("fingerprint").alias("near")).filter(F.size("near") > 1))
    return (meeting.select(F.array_min("near").alias("v"), F.explode("near").alias("u")).filter("u <> v")
            .select("u", "v").distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per document: its fingerprint and the smallest ``doc_id`` it is linked to, over any number of links.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A-Z are lower-cased,
    words are split at ASCII white space and shingled; a text of fewer words is one shingle.
    NULL and blank texts have fingerprint zero and are linked like any other. Rows that
    repeat a ``doc_id`` are each returned. NULL ids never represent a component with other
    ids. An empty table gives an empty result.
    """
    found = stored(fingerprints(docs, shingle_words))
    heads = stored(found.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    parts = connected_components(close_links(heads.select("fingerprint")))
    whole = stored(heads.join(parts.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
                   .withColumn("component", F.coalesce("component", "fingerprint")))
    smallest = whole.groupBy("component").agg(F.min("first_id").alias("component_id"))
    members = stored(whole.join(smallest, "component").select("fingerprint", "component_id"))
    return (found.join(members, "fingerprint")
            .select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: the SimHash near duplicates among all ``documents``."""
    return near_duplicates(read_table(spark, data_dir, "documents"))

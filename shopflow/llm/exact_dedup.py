"""Exact duplicates: documents whose texts are equal but for white space.

Documents are grouped by a 128-bit content hash. Hashes are counted first, so that only
texts whose hash repeats are compared. The comparison is an aggregation that carries the
smallest and the largest text of each group: where these are equal, so are all bytes
between them, and the group is proven. Groups that fail this proof (hash collisions)
are grouped again by the text itself. All steps combine before the shuffle, so a group
that holds a third of all rows sends one row per task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.storage import read_table, stored

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def content_hash(sha256: Column) -> Column:
    """The first 128 bits of a hexadecimal SHA-256."""
    return F.unhex(F.substring(sha256, 1, 32))


def _best(rows: DataFrame, *keys: str) -> DataFrame:
    """Per group: its size and the document that stays (longest original text, then smallest id)."""
    rank = F.struct(-F.col("n_code_points"), F.col("doc_id").isNull(), F.col("doc_id").alias("keep_id"))
    return rows.groupBy(*keys).agg(F.count("*").alias("group_size"), F.min(rank).alias("best"),
                                   (F.min("body") == F.max("body")).alias("proven"))


def exact_duplicates(docs: DataFrame, hash_of: Callable[[Column], Column] = content_hash) -> DataFrame:
    """One row per document: the group of equal texts it belongs to and whether it stays.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Texts are compared
    after all of space and ``\\t\\n\\v\\f\\r`` is deleted; NULL counts as empty, so all
    empty texts form one group. The longest original text stays, of these the smallest
    ``doc_id`` (NULL ids last). Rows that repeat a ``doc_id`` with an equal text are one
    document: each counts in ``group_size`` and they stay or go together. An empty table
    gives an empty result.

    ``hash_of`` turns the SHA-256 of a text into the grouping hash.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = (docs.select("doc_id", F.char_length(text).alias("n_code_points"),
                        F.regexp_replace(text, WHITE_SPACE, "").alias("body"))
            .withColumn("text_sha256", F.sha2("body", 256))
            .withColumn("hash", hash_of(F.col("text_sha256"))))

    repeated = stored(rows.groupBy("hash").agg(F.count("*").alias("n")).filter("n > 1").select("hash"))
    groups = stored(_best(rows.join(repeated, "hash", "left_semi"), "hash")
                    .select("hash", "group_size", "best.keep_id", "proven"))
    judged = rows.drop("body", "n_code_points").join(groups, "hash", "left")
    collided = groups.filter(~F.col("proven")).select("hash")
    if not collided.isEmpty():
        same_hash = rows.join(collided, "hash", "left_semi")
        exact = _best(same_hash, "body").select("body", "group_size", "best.keep_id")
        apart = same_hash.join(exact, "body")
        columns = ["doc_id", "text_sha256", "keep_id", "group_size"]
        judged = judged.filter("proven IS NULL OR proven").select(columns).unionByName(apart.select(columns))

    alone = F.col("group_size").isNull()
    keep_id = F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id"))
    return judged.select("doc_id", keep_id.alias("keep_id"),
                         F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                         F.col("doc_id").eqNullSafe(keep_id).alias("kept"), "text_sha256")


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: the exact duplicates among all ``documents``."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))

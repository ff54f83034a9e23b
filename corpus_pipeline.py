"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, and is stored before the
next begins, so a stage that fails can be repeated alone. Stages drop rows, not ids: where a
``doc_id`` repeats or is NULL, every row is judged by its own text. An empty table stays empty.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.decontamination import contaminated
from shopflow.llm.exact_dedup import exact_duplicates
from shopflow.llm.packing import default_vocabulary, pack_documents
from shopflow.llm.simhash import near_duplicates
from shopflow.llm.storage import read_table, stored, with_row_id
from shopflow.llm.toxicity import learn, score_toxicity


def _without(docs: DataFrame, rejected: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``docs`` without the rows that ``rejected`` returns; it is given a ``doc_id`` that is unique for each row."""
    rows = with_row_id(docs)
    found = rejected(rows.drop("doc_id").withColumnRenamed("row_id", "doc_id"))
    ids = stored(found.select(F.col("doc_id").alias("rejected_id")).distinct())
    return rows.join(ids, F.col("row_id") == F.col("rejected_id"), "left_anti").drop("row_id")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the model finds toxic; it learns from all labels. Empty texts stay."""
    model = learn(docs, read_table(spark, sf_dir, "labels"))
    return _without(docs, lambda rows: score_toxicity(rows, model).filter("predicted = 1"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of equal texts: the longest original text, of these the smallest ``doc_id``."""
    return _without(docs, lambda rows: exact_duplicates(rows).filter("NOT kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` of each group of near duplicates."""
    return _without(docs, lambda rows: near_duplicates(rows).filter("doc_id <> component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark question."""
    return _without(docs, lambda rows: contaminated(rows, read_table(spark, sf_dir, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str, with_ids: bool = False) -> DataFrame:
    """Pack what is left: one row per piece with its sequence and offset, and its token ids if asked."""
    return pack_documents(docs, default_vocabulary(), with_ids=with_ids)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs

"""Reading the text tables and keeping intermediate results in shared storage."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.session import output_root


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` in the folder ``data_dir``, which may be on any store that Spark reads."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet to the session's shared folder and continue from the written copy.

    Later steps then read it instead of repeating the work, also after an executor is lost.
    """
    path = f"{output_root(df.sparkSession)}/_steps/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_row_id(docs: DataFrame) -> DataFrame:
    """Add ``row_id``, unique for every row also where ``doc_id`` repeats or is NULL, and ordered by ``doc_id`` first.

    It is the row's place in its file, so ``docs`` that are not read from Parquet files as they are get stored first.
    """
    place = [F.col("doc_id"), F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")]
    try:
        return docs.select("*", F.struct(*place).alias("row_id"))
    except AnalysisException:
        return stored(docs).select("*", F.struct(*place).alias("row_id"))


def broadcast_below(df: DataFrame, rows: int) -> DataFrame:
    """Hint a broadcast of the stored table ``df`` if it has at most ``rows`` rows; else joins shuffle it."""
    return F.broadcast(df) if df.count() <= rows else df

"""Locations and declared schemas of the store's stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

INTERVAL_COUNTS_SCHEMA = T.StructType([
    T.StructField("series_key", T.StringType()),
    T.StructField("chunk_no", T.IntegerType()),
    T.StructField("interval_start", T.TimestampNTZType()),
    T.StructField("view", T.LongType()),
    T.StructField("cart", T.LongType()),
    T.StructField("remove_from_cart", T.LongType()),
    T.StructField("purchase", T.LongType()),
])

SCORING_REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

FEATURE_SLOTS_SCHEMA = T.StructType([
    T.StructField("slot", T.IntegerType()),
    T.StructField("feature", T.StringType()),
])

SUPPORT_VECTORS_SCHEMA = T.StructType([
    T.StructField("sv_id", T.LongType()),
    T.StructField("dual_coef", T.DoubleType()),
    T.StructField("price_scaled", T.DoubleType()),
    T.StructField("flag_slots", T.ArrayType(T.IntegerType())),
])

MODEL_PARAMS_SCHEMA = T.StructType([
    T.StructField("param", T.StringType()),
    T.StructField("value", T.DoubleType()),
])


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def read_interval_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "interval_counts"), INTERVAL_COUNTS_SCHEMA)


def read_scoring_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "scoring_requests"), SCORING_REQUESTS_SCHEMA)

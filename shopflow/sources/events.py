"""The raw event log: declared schema, strict time parsing and quarantine.

Raw event times are text. A row is *clean* when its time is exactly
'YYYY-MM-DD HH:MM:SS UTC' naming a real date and time; it then carries the
parsed wall clock (TIMESTAMP_NTZ) and its hour of day. Every other column is
passed through untouched: no trimming, case change or filling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.functions.time import parse_event_time
from shopflow.session import broadcast_small
from shopflow.sources.sinks import NO_VALUE
from shopflow.sources.tables import table_path

RAW_EVENT_SCHEMA = T.StructType([
    T.StructField("event_time", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("category_id", T.LongType()),
    T.StructField("category_code", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("user_session", T.StringType()),
])

EVENT_COLUMNS = [f.name for f in RAW_EVENT_SCHEMA.fields]
CLEAN_COLUMNS = EVENT_COLUMNS + ["hour"]
ROW_ID = "_rid"
CHUNK = "chunk"
BAD_TIME = "bad_time"


def read_raw_events(spark: SparkSession, path: str, row_id: bool = False) -> DataFrame:
    """Scan raw events with the declared schema (no inference).

    With ``row_id`` a column ``_rid`` identifies each physical row by file and
    position, so exact copies stay distinct for sampling; it does not depend
    on how files are split into tasks.
    """
    df = spark.read.schema(RAW_EVENT_SCHEMA).parquet(path)
    if row_id:
        df = df.withColumn(ROW_ID, F.xxhash64(F.col("_metadata.file_path"),
                                              F.col("_metadata.row_index")))
    return df


def with_chunks(raw: DataFrame, chunk_rows: int) -> DataFrame:
    """Adds ``chunk``, from 0: the log in file order, cut every ``chunk_rows`` rows.

    Row numbers are places in a file plus the rows of the files before it (by path), so nothing is sorted.
    """
    placed = raw.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    files = placed.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    starts = broadcast_small(files.select("_file", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start")))
    chunk = F.floor((F.col("_start") + F.col("_row")) / chunk_rows).cast("long")
    return placed.join(starts, "_file").withColumn(CHUNK, chunk).drop("_file", "_row", "_start")


def with_parsed_time(raw: DataFrame) -> DataFrame:
    return raw.withColumn("_ts", parse_event_time("event_time"))


def clean_events(raw: DataFrame) -> DataFrame:
    """Rows with a valid event time, parsed, plus ``hour``; ``_rid`` and ``chunk`` are kept when present."""
    parsed = with_parsed_time(raw).where(F.col("_ts").isNotNull())
    extra = [c for c in (ROW_ID, CHUNK) if c in raw.columns]
    cols: list[Column] = [F.col("_ts").alias("event_time")]
    cols += [F.col(c) for c in EVENT_COLUMNS[1:]]
    cols += [F.hour("_ts").cast("int").alias("hour")] + [F.col(c) for c in extra]
    return parsed.select(*cols)


def quarantined_events(raw: DataFrame) -> DataFrame:
    """Rows with a NULL, empty or invalid event time, raw values kept, with a reason."""
    return (with_parsed_time(raw).where(F.col("_ts").isNull())
            .select(*[F.col(c) for c in EVENT_COLUMNS], F.lit(BAD_TIME).alias("reason")))


def load_clean_events(spark: SparkSession, data_dir: str, row_id: bool = False) -> DataFrame:
    """Clean events of ``<data_dir>/store_events.parquet``."""
    return clean_events(read_raw_events(spark, table_path(data_dir, "store_events"), row_id))


def load_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw_events(spark, table_path(data_dir, "store_events"))


def read_events_csv(spark: SparkSession, path: str) -> DataFrame:
    """Scan a headered raw-event CSV export with the declared schema (no inference)."""
    return (spark.read.schema(RAW_EVENT_SCHEMA).option("header", True).option("mode", "PERMISSIVE")
            .option("escape", '"').option("nullValue", NO_VALUE).option("multiLine", True).option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False).csv(path))

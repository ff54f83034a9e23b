"""Writers that replace their own output and hand back what was stored."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: What the CSV readers take an unquoted empty field for, so that it stays apart from quoted empty text.
NO_VALUE = "\0"
#: Rows of a CSV file. Quoted text may hold line breaks, so a reader takes each file whole, in one task.
CSV_FILE_ROWS = 500_000


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                  dynamic: bool = False) -> DataFrame:
    """Write ``df`` as Parquet, replacing a previous run's output, and read it back.

    With ``dynamic`` only the partitions present in ``df`` are replaced, which
    makes re-applying the same batch idempotent.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)
    return df.sparkSession.read.schema(_read_schema(df, partition_by)).parquet(path)


def _read_schema(df: DataFrame, partition_by: Sequence[str]) -> T.StructType:
    fields = [f for f in df.schema.fields if f.name not in partition_by]
    fields += [f for f in df.schema.fields if f.name in partition_by]
    return T.StructType(fields)


def write_csv(df: DataFrame, path: str, timestamp_format: str = "yyyy-MM-dd HH:mm:ss") -> None:
    """Headered CSV folder; quotes and escapes so any text survives a round trip."""
    (df.write.mode("overwrite")
     .option("header", True)
     .option("maxRecordsPerFile", CSV_FILE_ROWS)
     .option("timestampNTZFormat", timestamp_format)
     .option("timestampFormat", timestamp_format)
     .option("quoteAll", False)
     .option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .option("encoding", "UTF-8")
     .csv(path))


def read_csv(spark, path: str, schema: T.StructType,
             timestamp_format: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """Read a folder written by :func:`write_csv` with a declared schema."""
    return (spark.read.schema(schema)
            .option("header", True)
            .option("timestampNTZFormat", timestamp_format)
            .option("timestampFormat", timestamp_format)
            .option("escape", '"')
            .option("nullValue", NO_VALUE)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("multiLine", True)
            .option("encoding", "UTF-8")
            .option("mode", "FAILFAST")
            .csv(path))

"""Streams equal batch and survive restarts; plans stay JVM-side and pushed down."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest

from shopflow.operators.series import bucket_counts
from shopflow.sources.events import RAW_EVENT_SCHEMA, clean_events
from shopflow.streaming.jobs import count_stream, ingest_stream
from tests.conftest import rows_of


@pytest.fixture()
def landing(spark, data_root):
    """A landing folder fed with the raw log in three files, the last one holding late rows."""
    src = spark.read.parquet(os.path.join(data_root, "sf0.001", "store_events.parquet"))
    folder = tempfile.mkdtemp(prefix="landing-")
    parts = src.randomSplit([0.4, 0.4, 0.2], seed=3)
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(os.path.join(folder, f"batch{i}"))
    return folder, src


def _copy_batch(folder, i, dest):
    for name in os.listdir(os.path.join(folder, f"batch{i}")):
        if name.endswith(".parquet"):
            shutil.copy(os.path.join(folder, f"batch{i}", name), os.path.join(dest, f"part{i}.parquet"))


def test_stream_counts_equal_batch_and_survive_restart(spark, landing):
    folder, src = landing
    inbox, out = tempfile.mkdtemp(prefix="inbox-"), tempfile.mkdtemp(prefix="counts-")
    stream = spark.readStream.schema(RAW_EVENT_SCHEMA).option("maxFilesPerTrigger", 1).parquet(inbox)
    for i in range(3):                       # a restart before each new file
        _copy_batch(folder, i, inbox)
        count_stream(stream, out + "/table", out + "/chk")
    count_stream(stream, out + "/table", out + "/chk")      # nothing new: nothing changes
    want = bucket_counts(clean_events(src)).toPandas()
    assert rows_of(spark.read.parquet(out + "/table").toPandas()[list(want.columns)]) == rows_of(want)


def test_stream_ingest_neither_loses_nor_repeats(spark, landing):
    folder, src = landing
    inbox, out = tempfile.mkdtemp(prefix="inbox-"), tempfile.mkdtemp(prefix="ingest-")
    stream = spark.readStream.schema(RAW_EVENT_SCHEMA).parquet(inbox)
    for i in range(3):
        _copy_batch(folder, i, inbox)
        ingest_stream(stream, out + "/clean", out + "/bad", out + "/chk")
        ingest_stream(stream, out + "/clean", out + "/bad", out + "/chk")
    clean = spark.read.parquet(out + "/clean")
    bad = spark.read.parquet(out + "/bad")
    assert clean.count() + bad.count() == src.count()
    assert clean.count() == clean_events(src).count()


def test_stream_ingest_reads_a_file_in_small_tasks(spark, tmp_path):
    """Made-up events of one day and one file: several tasks write them, none holding more than its share."""
    spark.range(20_000).selectExpr("'2023-11-05 12:00:00 UTC' AS event_time", "id * 7919 % 100003 AS product_id").coalesce(1).write.option(
        "parquet.block.size", 16_384).parquet(f"{tmp_path}/in")
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    stream = spark.readStream.schema(RAW_EVENT_SCHEMA).parquet(f"{tmp_path}/in")
    ingest_stream(stream, f"{tmp_path}/clean", f"{tmp_path}/bad", f"{tmp_path}/chk", task_bytes="32k")
    stored = spark.read.parquet(f"{tmp_path}/clean")
    assert stored.count() == 20_000 and len(stored.inputFiles()) > 1
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == usual


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_row_at_a_time_python_udfs(spark, data_root):
    from shopflow.plans import counts, explore, scoring
    sf = os.path.join(data_root, "sf0.001")
    for job in (explore.describe_numeric, counts.bucket_counts_by_category, scoring.score_events_with_model,
                counts.naive_backtest_errors):
        assert "BatchEvalPython" not in _plan(job(spark, sf))


def test_scan_reads_only_needed_columns(spark, data_root):
    from shopflow.plans import explore
    plan = _plan(explore.hourly_activity(spark, os.path.join(data_root, "sf0.001")))
    assert "ReadSchema: struct<event_time:string>" in plan

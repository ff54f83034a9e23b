"""Streaming jobs. Each one reads its source as a file stream with a declared
schema, keeps its progress in a checkpoint under the job's output folder, and
can be stopped and restarted without losing or repeating rows.

``trigger`` defaults to ``availableNow``: process what has arrived, then stop.
Pass ``{"processingTime": "1 minute"}`` to run continuously.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.time import floor_minutes
from shopflow.operators.kernel_model import RbfModel
from shopflow.operators.series import BUCKET_MINUTES, EVENT_TYPES, bucket_counts
from shopflow.plans.scoring import response_column, score_requests
from shopflow.session import job_output
from shopflow.sources.events import CLEAN_COLUMNS, RAW_EVENT_SCHEMA, clean_events, quarantined_events
from shopflow.sources.tables import SCORING_REQUESTS_SCHEMA

AVAILABLE_NOW = {"availableNow": True}
READ_BYTES = "spark.sql.files.maxPartitionBytes"


def stream_path(data_dir: str, name: str) -> str:
    """Stream source for table ``name``: a one-name glob, so the table may be one file or a folder of files."""
    return f"{data_dir.rstrip('/')}/[{name[0]}]{name[1:]}.parquet"


def _stream(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.readStream.schema(schema).parquet(path)


def _run(trigger: dict, *writers) -> None:
    """Start all queries, then wait for each; under a continuous trigger they run side by side."""
    queries = [writer.trigger(**trigger).start() for writer in writers]
    for query in queries:
        query.awaitTermination()


def ingest_stream(raw: DataFrame, clean_path: str, quarantine_path: str, checkpoint_root: str,
                  trigger: dict = AVAILABLE_NOW, task_bytes: str = "32m") -> None:
    """Append clean rows (partitioned by event date) and quarantined rows through file sinks.

    The file sink commits each micro-batch through its own log, so a restart
    from the checkpoint neither loses nor repeats rows; nothing is dropped for
    lateness because nothing is aggregated. A task sorts all its rows by date before it
    writes them, so it reads at most ``task_bytes``, whose rows take many times that in memory.
    """
    clean = clean_events(raw).withColumn("event_date", F.to_date("event_time"))
    settings = raw.sparkSession.conf
    usual = settings.get(READ_BYTES)
    settings.set(READ_BYTES, task_bytes)
    try:
        _run(trigger, clean.writeStream.format("parquet").partitionBy("event_date").outputMode("append")
             .option("path", clean_path).option("checkpointLocation", f"{checkpoint_root}/clean"),
             quarantined_events(raw).writeStream.format("parquet").outputMode("append")
             .option("path", quarantine_path).option("checkpointLocation", f"{checkpoint_root}/quarantine"))
    finally:
        settings.set(READ_BYTES, usual)


def stream_ingest_events(spark: SparkSession, data_dir: str, trigger: dict = AVAILABLE_NOW) -> DataFrame:
    """Ingest the raw log as a file stream: clean events appended, bad times quarantined."""
    base = job_output(spark, data_dir, "stream_ingest")
    raw = _stream(spark, stream_path(data_dir, "store_events"), RAW_EVENT_SCHEMA)
    ingest_stream(raw, f"{base}/clean_events", f"{base}/quarantine", f"{base}/_checkpoints", trigger)
    return spark.read.parquet(f"{base}/clean_events").select(*CLEAN_COLUMNS)


def count_stream(raw: DataFrame, table_path_: str, checkpoint: str, trigger: dict = AVAILABLE_NOW) -> None:
    """Keep 5-minute counts per type current in a stored table.

    The aggregation state holds one row per bucket and has no lateness
    cut-off, so rows days late still update their bucket. Each micro-batch
    rewrites the (small, bucket-sized) count table in place; replaying a
    batch after a restart rewrites the same content.
    """
    counts = bucket_counts(clean_events(raw))

    def publish(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table_path_)

    _run(trigger, counts.writeStream.outputMode("complete").foreachBatch(publish)
         .option("checkpointLocation", checkpoint))


def stream_bucket_counts(spark: SparkSession, data_dir: str, trigger: dict = AVAILABLE_NOW) -> DataFrame:
    """5-minute counts per event type kept current as events stream in."""
    base = job_output(spark, data_dir, "stream_bucket_counts")
    raw = _stream(spark, stream_path(data_dir, "store_events"), RAW_EVENT_SCHEMA)
    count_stream(raw, f"{base}/counts", f"{base}/_checkpoint", trigger)
    return spark.read.parquet(f"{base}/counts")


OPEN_COUNTS = "interval_start timestamp_ntz, event_type string, n long, newest timestamp_ntz, after_batch long"


def publish_counts(raw: DataFrame, base: str, checkpoint: str, delay_minutes: int = 60,
                   trigger: dict = AVAILABLE_NOW) -> None:
    """Publish the counts of each 5-minute bucket once, for consumers that cannot take updates.

    A bucket closes when an event ``delay_minutes`` past its end has been seen; its counts are
    then appended to ``<base>/published``. Events that arrive later are appended to
    ``<base>/corrections``. Counts of open buckets wait in ``<base>/open``, in two slots that
    batches use in turn: each batch reads what the one before it left and writes only parts
    of its own, so one that is repeated after a restart replaces its own output.
    """
    spark = raw.sparkSession
    closes = F.timestamp_add("MINUTE", F.lit(BUCKET_MINUTES + delay_minutes), F.col("interval_start"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        buckets = (clean_events(batch).groupBy(floor_minutes("event_time", BUCKET_MINUTES).alias("interval_start"))
                   .agg(F.max("event_time").alias("newest"),
                        *[F.count_if(F.col("event_type").eqNullSafe(t)).alias(t) for t in EVENT_TYPES]).persist())
        waiting = spark.createDataFrame([], OPEN_COUNTS)
        if batch_id:
            waiting = spark.read.schema(OPEN_COUNTS).parquet(f"{base}/open/slot={(batch_id - 1) % 2}")
        before = waiting.agg(F.max("newest")).first()[0]
        after = max((t for t in (before, buckets.agg(F.max("newest")).first()[0]) if t), default=None)
        wall_clock = lambda time: F.lit(time and time.isoformat()).cast("timestamp_ntz")  # as text it has no zone
        closed_by = lambda time: F.coalesce(closes <= wall_clock(time), F.lit(False))

        counts = buckets.select("interval_start", F.inline(F.array(*[
            F.struct(F.lit(t).alias("event_type"), F.col(t).alias("n")) for t in EVENT_TYPES]))).where("n > 0")
        counts.where(closed_by(before)).write.mode("overwrite").parquet(f"{base}/corrections/batch={batch_id}")
        waiting = (waiting.where("interval_start IS NOT NULL").select(*counts.columns)
                   .unionByName(counts.where(~closed_by(before)))
                   .groupBy("interval_start", "event_type").agg(F.sum("n").alias("n")))
        waiting.where(closed_by(after)).write.mode("overwrite").parquet(f"{base}/published/batch={batch_id}")
        # A row without a bucket keeps the newest event time when no bucket is open.
        still = waiting.where(~closed_by(after)).unionByName(spark.range(1).select(), allowMissingColumns=True)
        (still.select("*", wall_clock(after).alias("newest"), F.lit(batch_id).cast("long").alias("after_batch"))
         .write.mode("overwrite").parquet(f"{base}/open/slot={batch_id % 2}"))
        buckets.unpersist()

    _run(trigger, raw.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint))


def published_counts(spark: SparkSession, base: str) -> DataFrame:
    """What :func:`publish_counts` has stored when its input has ended, one row per bucket and type.

    No later event will close the buckets that are still open, so they count as published.
    """
    open_counts = spark.read.schema(OPEN_COUNTS).parquet(f"{base}/open/slot=[01]")
    last = open_counts.agg(F.max("after_batch")).first()[0]
    stored = lambda name: (spark.read.schema("interval_start timestamp_ntz, event_type string, n long, batch long")
                           .parquet(f"{base}/{name}").where(F.col("batch") <= last).drop("batch"))
    published = stored("published").unionByName(
        open_counts.where((F.col("after_batch") == last) & F.col("interval_start").isNotNull()).select("interval_start", "event_type", "n"))
    both = published.withColumn("late", F.lit(0)).unionByName(stored("corrections").withColumn("late", F.lit(1)))
    return both.groupBy("interval_start", "event_type").agg(
        F.sum(F.col("n") * (1 - F.col("late"))).alias("published"), F.sum(F.col("n") * F.col("late")).alias("corrected"),
        F.sum("n").alias("total"))


def stream_publish_counts(spark: SparkSession, data_dir: str, trigger: dict = AVAILABLE_NOW) -> DataFrame:
    """5-minute counts per event type, published when each bucket closes, with later events as corrections."""
    base = job_output(spark, data_dir, "stream_publish_counts")
    raw = _stream(spark, stream_path(data_dir, "store_events"), RAW_EVENT_SCHEMA)
    publish_counts(raw, base, f"{base}/_checkpoint", trigger=trigger)
    return published_counts(spark, base)


def score_stream(requests: DataFrame, model: RbfModel, out_path: str, checkpoint: str,
                 trigger: dict = AVAILABLE_NOW) -> None:
    """Score requests as they arrive, answering each request id once.

    The ids answered so far are kept in the stream's state, so a retried request,
    which repeats its body, is not answered again. Each micro-batch writes to its
    own ``batch_id`` partition with dynamic overwrite: a batch that is replayed
    after a restart replaces its own output.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        scored = score_requests(batch, model)
        replies = scored.withColumn("response", response_column()).withColumn("batch_id", F.lit(batch_id))
        (replies.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(out_path))

    _run(trigger, requests.dropDuplicates(["request_id"]).writeStream.foreachBatch(publish)
         .option("checkpointLocation", checkpoint))


def stream_score_requests(spark: SparkSession, data_dir: str, trigger: dict = AVAILABLE_NOW) -> DataFrame:
    """Score streamed JSON requests with the stored classifier; one reply per request id."""
    base = job_output(spark, data_dir, "stream_score_requests")
    model = RbfModel.load(spark, data_dir)
    requests = _stream(spark, stream_path(data_dir, "scoring_requests"), SCORING_REQUESTS_SCHEMA)
    score_stream(requests, model, f"{base}/replies", f"{base}/_checkpoint", trigger)
    return spark.read.parquet(f"{base}/replies").select("request_id", "predictions", "margins", "error")

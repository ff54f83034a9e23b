"""Issued forecasts set against the counts that arrive later.

Scored forecasts are stored with their actual counts, partitioned by the day they are for.
Counts come in batches that may be late: each batch is stored under its name, so applying
it again replaces it, and only the days that it can change are scored anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.functions.time import floor_minutes, minutes_between
from shopflow.operators import series
from shopflow.plans.counts import SERIES_KEY
from shopflow.session import job_output
from shopflow.sources.sinks import write_parquet
from shopflow.sources.tables import read_interval_counts, read_table, table_path

ISSUED_FORECASTS_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("issued_at", T.TimestampNTZType()),
    T.StructField("series_key", T.StringType()),
    T.StructField("interval_start", T.TimestampNTZType()),
    T.StructField("predicted_purchases", T.DoubleType()),
    T.StructField("lower", T.DoubleType()),
    T.StructField("upper", T.DoubleType()),
])
FORECAST_KEY = ["run_id", SERIES_KEY, "interval_start"]


def real_forecasts(issued: DataFrame) -> DataFrame:
    """Forecasts made before their bucket began, once each, with their ``step`` ahead (1: the next bucket to begin)."""
    ahead = minutes_between(floor_minutes("issued_at", series.BUCKET_MINUTES), "interval_start") / series.BUCKET_MINUTES
    made = issued.where("predicted_purchases IS NOT NULL AND interval_start > issued_at")
    return made.dropDuplicates(FORECAST_KEY).withColumn("step", ahead.cast("int"))


def align_forecasts(forecasts: DataFrame, counts: DataFrame) -> DataFrame:
    """Pair each forecast with the ``actual`` purchases of its series and bucket.

    A bucket without counts had none if it lies between the series' first and last bucket;
    forecasts for buckets outside of that span are left out.
    """
    spans = counts.groupBy(SERIES_KEY).agg(F.min("interval_start").alias("_first"), F.max("interval_start").alias("_last"))
    inside = forecasts.join(spans, SERIES_KEY).where("interval_start BETWEEN _first AND _last").drop("_first", "_last")
    actual = counts.select(SERIES_KEY, "interval_start", F.col("purchase").alias("actual"))
    return inside.join(actual, [SERIES_KEY, "interval_start"], "left").fillna(0, "actual")


def apply_counts(store: str, issued: DataFrame, counts: DataFrame, batch_id: str) -> DataFrame:
    """Store a batch of partial counts and bring the scores up to date; returns all scored forecasts.

    ``batch_id`` names one delivery of counts. A batch also decides about buckets without
    counts between its own and those already known, so these days are scored anew as well.
    """
    parts = counts.select(SERIES_KEY, "interval_start", "purchase", F.lit(batch_id).alias("batch"))
    known = write_parquet(parts, f"{store}/counts", partition_by=["batch"], dynamic=True)
    merged = series.merge_partial_counts(known, [SERIES_KEY, "interval_start"], ["purchase"])

    its_span = known.where(F.col("batch") == batch_id).groupBy(SERIES_KEY).agg(
        F.min("interval_start").alias("_from"), F.max("interval_start").alias("_to"))
    near = known.join(its_span, SERIES_KEY).groupBy(SERIES_KEY, "_from", "_to").agg(
        F.max(F.when(F.col("interval_start") < F.col("_from"), F.col("interval_start"))).alias("_before"),
        F.min(F.when(F.col("interval_start") > F.col("_to"), F.col("interval_start"))).alias("_after"))
    days = near.agg(F.to_date(F.min(F.coalesce("_before", "_from"))).alias("first"),
                    F.to_date(F.max(F.coalesce("_after", "_to"))).alias("last")).first()

    due = real_forecasts(issued).withColumn("day", F.to_date("interval_start")).where(F.col("day").between(days["first"], days["last"]))
    return write_parquet(align_forecasts(due, merged), f"{store}/scores", partition_by=["day"], dynamic=True)


def accuracy_by_step(scores: DataFrame) -> DataFrame:
    """Errors of scored forecasts by series and step ahead, and how often both bounds held the actual count."""
    error = F.col("actual") - F.col("predicted_purchases")
    held = F.when(F.col("lower").isNotNull() & F.col("upper").isNotNull(),
                  F.col("actual").between(F.col("lower"), F.col("upper")).cast("double"))
    return scores.groupBy(SERIES_KEY, "step").agg(
        F.count("*").alias("n"), F.avg(error).alias("bias"), F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(error * error)).alias("rmse"), F.avg(held).alias("coverage"))


def track_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all issued forecasts by the counts of ``interval_counts``, and sum up their errors."""
    issued = read_table(spark, table_path(data_dir, "issued_forecasts"), ISSUED_FORECASTS_SCHEMA)
    scores = apply_counts(job_output(spark, data_dir, "forecast_scores"), issued, read_interval_counts(spark, data_dir),
                          "interval_counts")
    return accuracy_by_step(scores)


TRACK_FORECAST_ACCURACY_SQL = """
WITH counts AS (SELECT series_key, interval_start, sum(coalesce(purchase, 0)) AS purchase FROM interval_counts GROUP BY 1, 2),
spans AS (SELECT series_key, min(interval_start) AS f, max(interval_start) AS l FROM counts GROUP BY 1),
scored AS (
  SELECT i.series_key, (epoch(i.interval_start) - epoch(time_bucket(INTERVAL 5 MINUTE, issued_at))) // 300 AS step,
         coalesce(purchase, 0)::DOUBLE AS actual, coalesce(purchase, 0)::DOUBLE - predicted_purchases AS e, lower, upper
  FROM (SELECT DISTINCT * FROM issued_forecasts) i JOIN spans s ON s.series_key = i.series_key AND i.interval_start BETWEEN f AND l
  LEFT JOIN counts c ON c.series_key = i.series_key AND c.interval_start = i.interval_start
  WHERE predicted_purchases IS NOT NULL AND i.interval_start > issued_at)
SELECT series_key, CAST(step AS INTEGER) AS step, count(*) AS n, avg(e) AS bias, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse,
       avg((actual BETWEEN lower AND upper)::INT) FILTER (WHERE lower IS NOT NULL AND upper IS NOT NULL) AS coverage
FROM scored GROUP BY 1, 2"""

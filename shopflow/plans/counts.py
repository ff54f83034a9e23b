"""Count-series jobs: 5-minute event counts, stored partial counts, and the
dense per-series purchase history that forecasting reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.text import fill_unknown
from shopflow.functions.time import floor_hours, time_spine
from shopflow.operators import profile, series
from shopflow.operators.metrics import durbin_watson as dw_stat
from shopflow.operators.metrics import forecast_errors
from shopflow.operators.series import EVENT_TYPES
from shopflow.plans.explore import histogram_sql
from shopflow.plans.sql import DENSE_PURCHASES_CTE, MERGED_COUNTS_CTE, with_clean
from shopflow.session import job_output
from shopflow.sources.events import load_clean_events
from shopflow.sources.sinks import read_csv, write_csv, write_parquet
from shopflow.sources.tables import INTERVAL_COUNTS_SCHEMA, read_interval_counts
from pyspark.sql import types as T

SERIES_KEY = "series_key"
DAY_BUCKETS = 288          # 5-minute buckets in a day
HISTORY_BUCKETS = 576      # two days


def bucket_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """5-minute counts per event type for the whole store, stored as a table."""
    counts = series.bucket_counts(load_clean_events(spark, data_dir))
    return write_parquet(counts, job_output(spark, data_dir, "bucket_event_counts"))


BUCKET_EVENT_COUNTS_SQL = with_clean("""
SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS interval_start,
       CAST(count(*) FILTER (WHERE event_type = 'view') AS BIGINT) AS view,
       CAST(count(*) FILTER (WHERE event_type = 'cart') AS BIGINT) AS cart,
       CAST(count(*) FILTER (WHERE event_type = 'remove_from_cart') AS BIGINT) AS remove_from_cart,
       CAST(count(*) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS purchase
FROM clean WHERE event_type IN ('view', 'cart', 'remove_from_cart', 'purchase') GROUP BY 1""")


def bucket_counts_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """5-minute counts per type for each category code (missing as the unknown token)."""
    ev = load_clean_events(spark, data_dir).withColumn("category_code", fill_unknown("category_code"))
    return series.bucket_counts(ev, keys=["category_code"])


BUCKET_COUNTS_BY_CATEGORY_SQL = with_clean("""
SELECT coalesce(category_code, 'desconocido') AS category_code,
       time_bucket(INTERVAL 5 MINUTE, event_time) AS interval_start,
       CAST(count(*) FILTER (WHERE event_type = 'view') AS BIGINT) AS view,
       CAST(count(*) FILTER (WHERE event_type = 'cart') AS BIGINT) AS cart,
       CAST(count(*) FILTER (WHERE event_type = 'remove_from_cart') AS BIGINT) AS remove_from_cart,
       CAST(count(*) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS purchase
FROM clean WHERE event_type IN ('view', 'cart', 'remove_from_cart', 'purchase') GROUP BY 1, 2""")


def merged_counts(spark: SparkSession, data_dir: str, chunks: bool = False) -> DataFrame:
    """Stored partial counts consolidated to one row per (series_key, interval_start)."""
    parts = read_interval_counts(spark, data_dir)
    return series.merge_partial_counts(parts, [SERIES_KEY, "interval_start"],
                                       chunks_col="chunks" if chunks else None)


def merge_interval_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate stored partial counts into one row per series and bucket, stored as a table."""
    merged = merged_counts(spark, data_dir, chunks=True)
    return write_parquet(merged, job_output(spark, data_dir, "merged_interval_counts"))


MERGE_INTERVAL_COUNTS_SQL = f"WITH {MERGED_COUNTS_CTE} SELECT * FROM merged"


def event_series_counts(events: DataFrame) -> DataFrame:
    """Counts of clean events per series: 'all' and 'cat:<category_code>' when the code is known."""
    keyed = events.select("event_time", "event_type", F.explode(F.array_compact(F.array(
        F.lit("all"), F.concat(F.lit("cat:"), F.col("category_code"))))).alias(SERIES_KEY))
    return series.bucket_counts(keyed, keys=[SERIES_KEY])


BATCH_COL = "batch"
HISTORY_BATCH = "history"


def upsert_counts(store_path: str, history: DataFrame | None, batch: DataFrame | None,
                  batch_id: str) -> DataFrame:
    """Upsert counts into the stored series table, one row per series and bucket, and return it.

    The table ``<store_path>_by_key`` is made from its sources in ``store_path``, which keeps each source's contribution in its own partition
    (``batch=<id>``) and is written with dynamic partition overwrite, so
    re-applying a batch replaces its own contribution instead of adding it
    twice, and a job stopped midway leaves the other batches untouched.
    """
    writes = []
    if history is not None:
        writes.append(history.withColumn(BATCH_COL, F.lit(HISTORY_BATCH)))
    if batch is not None:
        writes.append(batch.withColumn(BATCH_COL, F.lit(batch_id)))
    for part in writes:
        write_parquet(part.select(SERIES_KEY, "interval_start", *EVENT_TYPES, BATCH_COL), store_path,
                      partition_by=[BATCH_COL], dynamic=True)
    parts = part.sparkSession.read.parquet(store_path)
    return write_parquet(series.merge_partial_counts(parts, [SERIES_KEY, "interval_start"]), f"{store_path}_by_key")


def upsert_interval_counts(spark: SparkSession, data_dir: str, batch_id: str = "store_events") -> DataFrame:
    """Add the new month's clean-event counts to the stored count history, once per batch."""
    history = merged_counts(spark, data_dir)
    batch = event_series_counts(load_clean_events(spark, data_dir))
    return upsert_counts(job_output(spark, data_dir, "series_counts"), history, batch, batch_id)


UPSERT_INTERVAL_COUNTS_SQL = with_clean("""
SELECT series_key, interval_start, CAST(sum(view) AS BIGINT) AS view, CAST(sum(cart) AS BIGINT) AS cart,
       CAST(sum(remove_from_cart) AS BIGINT) AS remove_from_cart, CAST(sum(purchase) AS BIGINT) AS purchase
FROM (
  SELECT series_key, interval_start, coalesce(view, 0) AS view, coalesce(cart, 0) AS cart,
         coalesce(remove_from_cart, 0) AS remove_from_cart, coalesce(purchase, 0) AS purchase
  FROM interval_counts
  UNION ALL
  SELECT k AS series_key, time_bucket(INTERVAL 5 MINUTE, event_time) AS interval_start,
         (event_type = 'view')::INT, (event_type = 'cart')::INT, (event_type = 'remove_from_cart')::INT,
         (event_type = 'purchase')::INT
  FROM (SELECT *, unnest(CASE WHEN category_code IS NULL THEN ['all'] ELSE ['all', 'cat:' || category_code] END) AS k
        FROM clean WHERE event_type IN ('view', 'cart', 'remove_from_cart', 'purchase'))
) GROUP BY 1, 2""")


COUNTS_CSV_SCHEMA = T.StructType([f for f in INTERVAL_COUNTS_SCHEMA.fields if f.name != "chunk_no"])


def export_counts_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the consolidated series as a headered CSV folder and read it back."""
    path = job_output(spark, data_dir, "interval_counts_csv")
    write_csv(merged_counts(spark, data_dir), path)
    return read_csv(spark, path, COUNTS_CSV_SCHEMA)


EXPORT_COUNTS_CSV_SQL = f"WITH {MERGED_COUNTS_CTE} SELECT * EXCLUDE (chunks) FROM merged"


def dense_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free 5-minute series per key from the stored history, absent buckets 0."""
    return series.densify(merged_counts(spark, data_dir), [SERIES_KEY])


def dense_bucket_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series, every 5-minute bucket from its first to its last, empty ones 0."""
    return dense_counts(spark, data_dir)


DENSE_BUCKET_COUNTS_SQL = f"""WITH {DENSE_PURCHASES_CTE}
SELECT series_key, interval_start, CAST(view AS BIGINT) AS view, CAST(cart AS BIGINT) AS cart,
       CAST(remove_from_cart AS BIGINT) AS remove_from_cart, purchase FROM dense"""


def dense_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return dense_counts(spark, data_dir).select(SERIES_KEY, "interval_start", "purchase")


def minmax_scale_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-series 0-1 scaling of dense purchase counts, with the fitted min and max stored."""
    dense = dense_purchases(spark, data_dir)
    stats = write_parquet(series.minmax_fit(dense, "purchase", [SERIES_KEY]),
                          job_output(spark, data_dir, "purchase_minmax"))
    return series.minmax_apply(dense, stats, "purchase", [SERIES_KEY]).select(
        SERIES_KEY, "interval_start", "purchase", "scaled", "min", "max")


MINMAX_SCALE_SERIES_SQL = f"""WITH {DENSE_PURCHASES_CTE},
mm AS (SELECT series_key, min(purchase) AS mn, max(purchase) AS mx FROM dense GROUP BY 1)
SELECT series_key, interval_start, purchase,
       CASE WHEN mx = mn THEN 0.0 ELSE (purchase - mn) / (mx - mn) END AS scaled,
       CAST(mn AS BIGINT) AS min, CAST(mx AS BIGINT) AS max
FROM dense JOIN mm USING (series_key)"""


def minmax_inverse_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale dense purchases per series and map them back with the stored min and max."""
    dense = dense_purchases(spark, data_dir)
    stats = series.minmax_fit(dense, "purchase", [SERIES_KEY])
    scaled = series.minmax_apply(dense, stats, "purchase", [SERIES_KEY])
    return series.minmax_inverse(scaled, stats, "scaled", [SERIES_KEY]).select(
        SERIES_KEY, "interval_start", "purchase", "scaled", "restored")


MINMAX_INVERSE_ROUNDTRIP_SQL = f"""WITH {DENSE_PURCHASES_CTE},
mm AS (SELECT series_key, min(purchase) AS mn, max(purchase) AS mx FROM dense GROUP BY 1),
sc AS (SELECT series_key, interval_start, purchase, mn, mx,
              CASE WHEN mx = mn THEN 0.0 ELSE (purchase - mn) / (mx - mn) END AS scaled
       FROM dense JOIN mm USING (series_key))
SELECT series_key, interval_start, purchase, scaled, scaled * (mx - mn) + mn AS restored FROM sc"""


def purchase_windows(spark: SparkSession, data_dir: str, length: int = 12) -> DataFrame:
    """Each dense purchase count with the twelve counts before it, per series."""
    return series.sliding_windows(dense_purchases(spark, data_dir), "purchase", "interval_start",
                                  [SERIES_KEY], length)


PURCHASE_WINDOWS_SQL = f"""WITH {DENSE_PURCHASES_CTE}
SELECT series_key, interval_start, x, y FROM (
  SELECT series_key, interval_start, pos,
         list(purchase::DOUBLE) OVER (PARTITION BY series_key ORDER BY interval_start
                                      ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) AS x,
         purchase::DOUBLE AS y FROM dense) WHERE pos > 12"""


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each dense purchase series split in time order into train, validation and test."""
    split = series.chronological_split(dense_purchases(spark, data_dir), "interval_start",
                                       [SERIES_KEY], 0.8, 0.8)
    return split.select(SERIES_KEY, "interval_start", "purchase", "role")


CHRONOLOGICAL_SPLIT_SQL = f"""WITH {DENSE_PURCHASES_CTE}
SELECT series_key, interval_start, purchase,
       CASE WHEN pos > floor(0.8 * n) THEN 'test'
            WHEN pos > floor(0.8 * floor(0.8 * n)) THEN 'validation' ELSE 'train' END AS role
FROM dense"""


def series_tail(spark: SparkSession, data_dir: str, n: int = 12) -> DataFrame:
    """The last twelve stored buckets of each series, the seed of a recursive forecast."""
    tail = series.tail_n(merged_counts(spark, data_dir), "interval_start", [SERIES_KEY], n)
    return tail.select(SERIES_KEY, "interval_start", "purchase", F.col("pos_from_end").cast("int"))


SERIES_TAIL_SQL = f"""WITH {MERGED_COUNTS_CTE}
SELECT series_key, interval_start, purchase, pos_from_end FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY series_key ORDER BY interval_start DESC) AS INTEGER) AS pos_from_end
  FROM merged) WHERE pos_from_end <= 12"""


def forecast_timestamps(spark: SparkSession, data_dir: str, steps: int = 288) -> DataFrame:
    """The 288 bucket starts after each series' latest stored bucket."""
    last = read_interval_counts(spark, data_dir).groupBy(SERIES_KEY).agg(
        F.max("interval_start").alias("last"))
    return series.horizon(last, [SERIES_KEY], "last", steps)


FORECAST_TIMESTAMPS_SQL = """
SELECT series_key, CAST(k AS INTEGER) AS step, last + k * INTERVAL 5 MINUTE AS interval_start
FROM (SELECT series_key, max(interval_start) AS last FROM interval_counts GROUP BY 1), range(1, 289) t(k)"""


def hourly_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense hourly counts per event type over the whole event span (long form).

    One aggregation per hour (all events, plus one conditional count per
    type) gives both the span and the counts; the hour spine and the
    unpivot then run over that small table.
    """
    ev = load_clean_events(spark, data_dir)
    hourly = ev.groupBy(floor_hours("event_time").alias("hour_start")).agg(
        *[F.count(F.when(F.col("event_type") == t, 1)).alias(t) for t in EVENT_TYPES])
    bounds = hourly.agg(F.min("hour_start").alias("f"), F.max("hour_start").alias("l"))
    spine = bounds.select(F.explode(time_spine("f", "l", 60)).alias("hour_start"))
    dense = spine.join(hourly, on="hour_start", how="left")
    long = dense.select("hour_start", F.explode(F.array(*[
        F.struct(F.lit(t).alias("event_type"), F.coalesce(F.col(t), F.lit(0)).alias("n")) for t in EVENT_TYPES
    ])).alias("_e"))
    return long.select("hour_start", "_e.event_type", F.col("_e.n").cast("bigint").alias("n"))


HOURLY_TYPE_COUNTS_SQL = with_clean("""
SELECT h AS hour_start, t AS event_type,
       CAST((SELECT count(*) FROM clean c WHERE date_trunc('hour', c.event_time) = h AND c.event_type = t) AS BIGINT) AS n
FROM (SELECT unnest(generate_series(date_trunc('hour', min(event_time)), date_trunc('hour', max(event_time)), INTERVAL 1 HOUR)) AS h FROM clean),
     (SELECT unnest(['view', 'cart', 'remove_from_cart', 'purchase']) AS t)""")


# --- same-time-yesterday backtests ----------------------------------------

def naive_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out residuals of the same-time-yesterday forecast on dense purchase series."""
    split = series.chronological_split(dense_purchases(spark, data_dir), "interval_start",
                                       [SERIES_KEY], 0.8, None)
    with_fc = series.lagged(split, "purchase", "interval_start", [SERIES_KEY], DAY_BUCKETS)
    scored = with_fc.where((F.col("role") == "test") & F.col("forecast").isNotNull())
    return scored.select(SERIES_KEY, "interval_start", F.col("purchase").cast("double").alias("actual"),
                         F.col("forecast").cast("double").alias("forecast"),
                         (F.col("purchase") - F.col("forecast")).cast("double").alias("e"))


NAIVE_RESIDUALS_CTE = DENSE_PURCHASES_CTE + """,
lagged AS (SELECT *, lag(purchase, 288) OVER (PARTITION BY series_key ORDER BY interval_start) AS fc FROM dense),
resid AS (SELECT series_key, interval_start, purchase::DOUBLE AS actual, fc::DOUBLE AS forecast,
                 (purchase - fc)::DOUBLE AS e FROM lagged WHERE pos > floor(0.8 * n) AND fc IS NOT NULL)"""


def naive_backtest_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-series hold-out errors (MAE, MSE, RMSE, relative and percentage) of the naive forecast."""
    return forecast_errors(naive_residuals(spark, data_dir), "actual", "forecast", [SERIES_KEY])


NAIVE_BACKTEST_ERRORS_SQL = f"""WITH {NAIVE_RESIDUALS_CTE}
SELECT series_key, CAST(count(*) AS BIGINT) AS n, avg(abs(e)) AS mae, avg(e * e) AS mse, sqrt(avg(e * e)) AS rmse,
       avg(actual) AS mean_actual,
       CASE WHEN avg(actual) <> 0 THEN 100 * avg(abs(e)) / avg(actual) END AS mae_pct,
       CASE WHEN avg(actual) <> 0 THEN 100 * avg(e * e) / (avg(actual) * avg(actual)) END AS mse_pct,
       CASE WHEN avg(actual) <> 0 THEN 100 * sqrt(avg(e * e)) / avg(actual) END AS rmse_pct,
       100 * avg(abs(e) / greatest(abs(actual), 2.220446049250313e-16)) AS mape
FROM resid GROUP BY series_key"""


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty-bin histogram of the naive forecast's hold-out residuals over all series."""
    return profile.histogram(naive_residuals(spark, data_dir), "e", 30)


RESIDUAL_HISTOGRAM_SQL = f"""WITH {NAIVE_RESIDUALS_CTE}, hist AS ({histogram_sql("SELECT e AS x FROM resid", 30)})
SELECT * FROM hist"""


def durbin_watson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Durbin-Watson statistic of each series' naive-forecast hold-out residuals."""
    return dw_stat(naive_residuals(spark, data_dir), "e", "interval_start", [SERIES_KEY])


DURBIN_WATSON_SQL = f"""WITH {NAIVE_RESIDUALS_CTE}
SELECT series_key, CAST(count(*) AS BIGINT) AS n,
       CASE WHEN sum(e * e) <> 0 THEN sum(CASE WHEN pe IS NOT NULL THEN (e - pe) ^ 2 ELSE 0 END) / sum(e * e) END AS dw
FROM (SELECT *, lag(e) OVER (PARTITION BY series_key ORDER BY interval_start) AS pe FROM resid)
GROUP BY series_key"""


def history_with_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last two days of each series, then a same-time-yesterday forecast for the next day."""
    dense = dense_purchases(spark, data_dir)
    history = series.tail_n(dense, "interval_start", [SERIES_KEY], HISTORY_BUCKETS).select(
        SERIES_KEY, "interval_start", F.lit("history").alias("segment"),
        F.col("purchase").cast("double").alias("value"))
    last = dense.groupBy(SERIES_KEY).agg(F.max("interval_start").alias("last"))
    future = series.horizon(last, [SERIES_KEY], "last", DAY_BUCKETS).withColumn(
        "_src", F.timestamp_add("MINUTE", F.lit(-24 * 60), F.col("interval_start")))
    source = dense.select(SERIES_KEY, F.col("interval_start").alias("_src"),
                          F.col("purchase").cast("double").alias("value"))
    forecast = future.join(source, on=[SERIES_KEY, "_src"], how="left").select(
        SERIES_KEY, "interval_start", F.lit("forecast").alias("segment"), "value")
    return history.unionByName(forecast)


HISTORY_WITH_FORECAST_SQL = f"""WITH {DENSE_PURCHASES_CTE}
SELECT series_key, interval_start, 'history' AS segment, purchase::DOUBLE AS value FROM dense WHERE pos > n - 576
UNION ALL
SELECT f.series_key, f.interval_start, 'forecast', d.purchase::DOUBLE
FROM (SELECT series_key, max(interval_start) + k * INTERVAL 5 MINUTE AS interval_start
      FROM dense, range(1, 289) t(k) GROUP BY series_key, k) f
LEFT JOIN dense d ON d.series_key = f.series_key AND d.interval_start = f.interval_start - INTERVAL 24 HOUR"""

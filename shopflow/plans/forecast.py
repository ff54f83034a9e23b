"""Forecasts of the stored purchase series, and the candidate orders of a seasonal ARIMA search."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators import series
from shopflow.plans.counts import SERIES_KEY, dense_purchases
from shopflow.session import cut_lineage, job_output
from shopflow.sources.sinks import read_csv, write_csv, write_parquet
from shopflow.sources.tables import read_interval_counts

WINDOW = 12
DAY = 288
TRAIN_SHARE = 0.8


def sarima_order_grid(spark: SparkSession, data_dir: str, max_order: int = 2, s: int = 12) -> DataFrame:
    """Every (p,d,q)(P,D,Q,12) candidate, orders 0..2, numbered lexicographically, per series."""
    base = max_order + 1
    keys = read_interval_counts(spark, data_dir).select(SERIES_KEY).distinct()
    cand = keys.select(SERIES_KEY, F.explode(F.sequence(F.lit(0), F.lit(base ** 6 - 1))).alias("candidate"))
    digits = {name: (F.floor(F.col("candidate") / base ** (5 - i)) % base).cast("int")
              for i, name in enumerate(["p", "d", "q", "sp", "sd", "sq"])}
    return cand.select(SERIES_KEY, F.col("candidate").cast("int"), *[v.alias(k) for k, v in digits.items()],
                       F.lit(s).alias("s"))


SARIMA_ORDER_GRID_SQL = """
SELECT series_key, CAST(c AS INTEGER) AS candidate, CAST(c // 243 AS INTEGER) AS p, CAST(c // 81 % 3 AS INTEGER) AS d,
       CAST(c // 27 % 3 AS INTEGER) AS q, CAST(c // 9 % 3 AS INTEGER) AS sp, CAST(c // 3 % 3 AS INTEGER) AS sd,
       CAST(c % 3 AS INTEGER) AS sq, 12 AS s
FROM (SELECT DISTINCT series_key FROM interval_counts), range(729) t(c)"""


def _predicted(window, weights: list[float], intercept: float):
    """The model's value for an array of the last scaled counts, oldest first."""
    total = F.lit(intercept)
    for i, weight in enumerate(weights):
        total = total + window[i] * weight
    return total


def forecast_purchases_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases of the next day per series, by one linear model on windows of twelve counts.

    The model is fitted on the earlier windows of all scaled series; its errors on the later
    ones stand beside those of the count one day before. The fitted coefficients are stored,
    and the forecast is written as headered CSV and read back. A series too short for a
    window keeps its rows, without a forecast.
    """
    dense = cut_lineage(dense_purchases(spark, data_dir))
    stats = series.minmax_fit(dense, "purchase", [SERIES_KEY])
    scaled = series.minmax_apply(series.lagged(dense, "purchase", "interval_start", [SERIES_KEY], DAY, "day_before"), stats,
                                 "purchase", [SERIES_KEY])
    windows = series.sliding_windows(scaled, "scaled", "interval_start", [SERIES_KEY], WINDOW,
                                     keep=["purchase", "day_before", "min", "max"])
    windows = cut_lineage(series.chronological_split(windows, "interval_start", [SERIES_KEY], TRAIN_SHARE, None))
    training = windows.where("role = 'train'").select(array_to_vector("x").alias("features"), F.col("y").alias("label"))
    if training.isEmpty():
        weights, intercept = [0.0] * WINDOW, 0.0
    else:
        model = LinearRegression(solver="normal").fit(training)
        weights, intercept = [float(w) for w in model.coefficients], float(model.intercept)
    write_parquet(spark.createDataFrame([(i, w) for i, w in enumerate([*weights, intercept])], "term int, weight double"),
                  job_output(spark, data_dir, "purchase_regression"))

    span = F.col("max") - F.col("min")
    error = _predicted(F.col("x"), weights, intercept) * span + F.col("min") - F.col("purchase")
    naive = F.col("day_before") - F.col("purchase")
    errors = windows.where("role = 'test' AND day_before IS NOT NULL").groupBy(SERIES_KEY).agg(
        F.avg(F.abs(error)).alias("mae"), F.sqrt(F.avg(error * error)).alias("rmse"),
        F.avg(F.abs(naive)).alias("naive_mae"), F.sqrt(F.avg(naive * naive)).alias("naive_rmse"))

    last = series.tail_n(series.minmax_apply(dense, stats, "purchase", [SERIES_KEY]), "interval_start", [SERIES_KEY], WINDOW)
    last = last.groupBy(SERIES_KEY, "min", "max").agg(
        F.max("interval_start").alias("last"), F.array_sort(F.collect_list(F.struct("interval_start", "scaled"))).alias("tail"))
    ahead = F.aggregate(F.sequence(F.lit(1), F.lit(DAY)), F.transform("tail", lambda t: t["scaled"]),
                        lambda seen, _: F.concat(seen, F.array(_predicted(F.slice(seen, -WINDOW, WINDOW), weights, intercept))))
    steps = last.select(SERIES_KEY, "last", "min", "max", F.posexplode(
        F.when(F.size("tail") == WINDOW, F.slice(ahead, WINDOW + 1, DAY))
        .otherwise(F.array_repeat(F.lit(None).cast("double"), DAY))).alias("at", "value"))
    forecast = steps.select(SERIES_KEY, (F.col("at") + 1).alias("step"),
                            F.timestamp_add("MINUTE", (F.col("at") + 1) * series.BUCKET_MINUTES, "last").alias("interval_start"),
                            (F.col("value") * span + F.col("min")).alias("forecast"))
    out = forecast.join(errors, SERIES_KEY, "left")
    path = job_output(spark, data_dir, "purchase_forecast_csv")
    write_csv(out, path)
    return read_csv(spark, path, out.schema)

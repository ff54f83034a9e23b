"""Jobs over times and shopping sessions of the event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators.ordering import exact_quantiles
from shopflow.plans.sql import with_clean
from shopflow.sources.events import EVENT_COLUMNS, load_clean_events


def describe_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, earliest, exact quartiles and latest of the clean event times, in one row."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    micros = F.timestamp_diff("MICROSECOND", epoch, F.col("event_time"))
    times = load_clean_events(spark, data_dir).select(F.lit(1).alias("all"), micros.alias("t"))
    whole = times.agg(F.count("t").alias("count"), F.avg(F.col("t").cast("decimal(20,0)")).alias("mean"), F.min("t").alias("min"), F.max("t").alias("max"))
    quartiles = exact_quantiles(times, "all", "t", [0.25, 0.5, 0.75]).select(
        F.col("q0").alias("q25"), F.col("q1").alias("q50"), F.col("q2").alias("q75"))
    back = lambda name: F.timestamp_add("MICROSECOND", F.round(name).cast("long"), epoch).alias(name)
    return (whole.withColumn("all", F.lit(1)).join(quartiles.withColumn("all", F.lit(1)), "all", "left")
            .select("count", *map(back, ("mean", "min", "q25", "q50", "q75", "max"))))


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each shopping session from first view to purchase: activity, products left in the cart, revenue.

    Events that are logged twice count once. Products are summed up first, so a session of a
    crawler with very many events is combined before it meets in one place.
    """
    events = load_clean_events(spark, data_dir).where(F.col("user_session").isNotNull()).select(*EVENT_COLUMNS).distinct()
    session = ["user_id", "user_session"]
    of_type = lambda name: F.count_if(F.col("event_type") == name)
    paid = F.when(F.col("event_type") == "purchase", F.coalesce("price", F.lit(0.0))).otherwise(0.0)
    products = events.groupBy(*session, "product_id").agg(
        F.min("event_time").alias("started"), F.max("event_time").alias("ended"), of_type("view").alias("views"),
        of_type("cart").alias("carts"), of_type("purchase").alias("purchases"), F.sum(paid).alias("revenue"))
    return products.groupBy(*session).agg(
        F.min("started").alias("started"), F.max("ended").alias("ended"), F.sum("views").alias("views"),
        F.sum("carts").alias("carts"), F.sum("purchases").alias("purchases"), F.count("*").alias("products"),
        F.count_if((F.col("carts") > 0) & (F.col("purchases") == 0)).alias("abandoned"), F.sum("revenue").alias("revenue"))


SESSION_FUNNEL_SQL = with_clean("""
SELECT user_id, user_session, min(event_time) AS started, max(event_time) AS ended,
       CAST(count(*) FILTER (event_type = 'view') AS BIGINT) AS views, CAST(count(*) FILTER (event_type = 'cart') AS BIGINT) AS carts,
       CAST(count(*) FILTER (event_type = 'purchase') AS BIGINT) AS purchases, CAST(count(DISTINCT product_id) AS BIGINT) AS products,
       CAST(count(DISTINCT product_id) FILTER (event_type = 'cart') - count(DISTINCT CASE WHEN event_type = 'cart' AND bought THEN product_id END) AS BIGINT) AS abandoned,
       coalesce(sum(price) FILTER (event_type = 'purchase'), 0)::DOUBLE AS revenue
FROM (SELECT *, bool_or(event_type = 'purchase') OVER (PARTITION BY user_id, user_session, product_id) AS bought
      FROM (SELECT DISTINCT * FROM clean WHERE user_session IS NOT NULL))
GROUP BY user_id, user_session""")

DESCRIBE_EVENT_TIME_SQL = with_clean("""
SELECT CAST(count(*) AS BIGINT) AS count, make_timestamp(CAST((2 * sum(epoch_us(event_time)) + count(*)) // (2 * count(*)) AS BIGINT)) AS mean,
       min(event_time) AS min, make_timestamp(CAST(round(quantile_cont(epoch_us(event_time), 0.25)) AS BIGINT)) AS q25,
       make_timestamp(CAST(round(quantile_cont(epoch_us(event_time), 0.5)) AS BIGINT)) AS q50,
       make_timestamp(CAST(round(quantile_cont(epoch_us(event_time), 0.75)) AS BIGINT)) AS q75, max(event_time) AS max
FROM clean""")

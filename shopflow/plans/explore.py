"""Exploration and data-quality jobs over the raw and clean event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.functions.text import fill_unknown
from shopflow.functions.time import floor_hours, time_spine
from shopflow.operators import profile
from shopflow.operators.series import interpolate_linear, mean_by_time
from shopflow.plans.sql import with_clean
from shopflow.sources.events import EVENT_COLUMNS, load_clean_events, load_raw_events

TOP_K = 10


def _filled(df: DataFrame) -> DataFrame:
    return (df.withColumn("brand", fill_unknown("brand"))
              .withColumn("category_code", fill_unknown("category_code")))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the raw log, the first quality check."""
    return profile.null_counts(load_raw_events(spark, data_dir), EVENT_COLUMNS)


NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) - count({c}) AS BIGINT) AS nulls, "
    f"CAST(count(*) AS BIGINT) AS rows FROM store_events" for c in EVENT_COLUMNS)


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows that exactly repeat an earlier row (NULL equals NULL); nothing removed."""
    return profile.duplicate_count(load_raw_events(spark, data_dir), EVENT_COLUMNS)


DUPLICATE_COUNT_SQL = f"""
SELECT CAST(sum(c) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_rows,
       CAST(sum(c) - count(*) AS BIGINT) AS duplicates
FROM (SELECT count(*) AS c FROM store_events GROUP BY {', '.join(EVENT_COLUMNS)})"""

NUMERIC_COLUMNS = ["product_id", "category_id", "price", "user_id"]
TEXT_COLUMNS = ["event_type", "category_code", "brand", "user_session"]


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, sample std, min, quartiles and max of the numeric columns."""
    return profile.describe_numeric(load_clean_events(spark, data_dir), NUMERIC_COLUMNS)


DESCRIBE_NUMERIC_SQL = with_clean(" UNION ALL ".join(f"""
SELECT '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS count, avg({c}::DOUBLE) AS mean,
       CASE WHEN count({c}) >= 2 THEN stddev_samp({c}::DOUBLE) END AS std, min({c}::DOUBLE) AS min,
       quantile_cont({c}::DOUBLE, 0.25) AS q25, quantile_cont({c}::DOUBLE, 0.5) AS q50,
       quantile_cont({c}::DOUBLE, 0.75) AS q75, max({c}::DOUBLE) AS max
FROM clean""" for c in NUMERIC_COLUMNS))


def describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, distinct values, most frequent value and its count of the text columns."""
    return profile.describe_categorical(_filled(load_clean_events(spark, data_dir)), TEXT_COLUMNS)


DESCRIBE_CATEGORICAL_SQL = with_clean(" UNION ALL ".join(f"""
SELECT '{c}' AS column_name, CAST(sum(n) AS BIGINT) AS count, CAST(count(*) AS BIGINT) AS unique,
       arg_min(v, (-n, v)) AS top, CAST(max(n) AS BIGINT) AS freq
FROM (SELECT {f"coalesce({c}, 'desconocido')" if c in ('brand', 'category_code') else c} AS v,
             count(*) AS n FROM clean GROUP BY 1 HAVING v IS NOT NULL)""" for c in TEXT_COLUMNS))


def distinct_event_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct event type values, malformed variants and NULL included."""
    return profile.distinct_values(load_clean_events(spark, data_dir), "event_type")


DISTINCT_EVENT_TYPES_SQL = with_clean("SELECT DISTINCT event_type FROM clean")


def event_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class balance: rows per exact non-NULL event type."""
    return profile.value_counts(load_clean_events(spark, data_dir), "event_type")


EVENT_TYPE_COUNTS_SQL = with_clean(
    "SELECT event_type, CAST(count(*) AS BIGINT) AS n FROM clean WHERE event_type IS NOT NULL GROUP BY 1")


def hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per hour of day, the daily activity cycle."""
    return load_clean_events(spark, data_dir).groupBy("hour").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"))


HOURLY_ACTIVITY_SQL = with_clean("SELECT hour, CAST(count(*) AS BIGINT) AS n FROM clean GROUP BY hour")


def purchase_rate_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events, purchases and purchase share per hour of day."""
    ev = load_clean_events(spark, data_dir)
    return ev.groupBy("hour").agg(
        F.count(F.lit(1)).cast("bigint").alias("events"),
        F.count_if(F.col("event_type") == "purchase").cast("bigint").alias("purchases"),
    ).withColumn("rate", F.col("purchases") / F.col("events"))


PURCHASE_RATE_BY_HOUR_SQL = with_clean("""
SELECT hour, CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS purchases,
       count(*) FILTER (WHERE event_type = 'purchase') / count(*) AS rate
FROM clean GROUP BY hour""")


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent category codes, missing counted as the unknown token."""
    return profile.top_k_values(_filled(load_clean_events(spark, data_dir)), "category_code", TOP_K)


def top_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent brands, missing counted as the unknown token."""
    return profile.top_k_values(_filled(load_clean_events(spark, data_dir)), "brand", TOP_K)


def _top_sql(col: str) -> str:
    return with_clean(f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, v) AS INTEGER) AS rank, v AS {col}, n
FROM (SELECT coalesce({col}, 'desconocido') AS v, CAST(count(*) AS BIGINT) AS n FROM clean GROUP BY 1)
ORDER BY n DESC, v LIMIT {TOP_K}""")


TOP_CATEGORIES_SQL = _top_sql("category_code")
TOP_BRANDS_SQL = _top_sql("brand")


def events_in_top_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean events whose (filled) brand is among the ten most frequent."""
    ev = _filled(load_clean_events(spark, data_dir))
    return profile.filter_top_k(ev, "brand", TOP_K).select(*EVENT_COLUMNS)


EVENTS_IN_TOP_BRANDS_SQL = with_clean(f"""
SELECT event_time, event_type, product_id, category_id, coalesce(category_code, 'desconocido') AS category_code,
       coalesce(brand, 'desconocido') AS brand, price, user_id, user_session
FROM clean WHERE coalesce(brand, 'desconocido') IN (
  SELECT v FROM (SELECT coalesce(brand, 'desconocido') AS v, count(*) AS n FROM clean GROUP BY 1)
  ORDER BY n DESC, v LIMIT {TOP_K})""")


def type_by_top_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event counts by type within the ten most frequent categories, types ranked overall."""
    ev = _filled(load_clean_events(spark, data_dir))
    return profile.crosstab_top_k(ev, "category_code", "event_type", TOP_K)


TYPE_BY_TOP_CATEGORY_SQL = with_clean(f"""
SELECT c.category_code, c.event_type, c.n, r.type_rank FROM (
  SELECT coalesce(category_code, 'desconocido') AS category_code, event_type, CAST(count(*) AS BIGINT) AS n
  FROM clean WHERE event_type IS NOT NULL AND coalesce(category_code, 'desconocido') IN (
    SELECT v FROM (SELECT coalesce(category_code, 'desconocido') AS v, count(*) AS n FROM clean GROUP BY 1)
    ORDER BY n DESC, v LIMIT {TOP_K})
  GROUP BY 1, 2) c
JOIN (SELECT event_type, CAST(row_number() OVER (ORDER BY count(*) DESC, event_type) AS INTEGER) AS type_rank
      FROM clean WHERE event_type IS NOT NULL GROUP BY 1) r USING (event_type)""")


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifty equal-width price bins with counts, empty bins included."""
    return profile.histogram(load_clean_events(spark, data_dir), "price", 50)


def histogram_sql(values_sql: str, bins: int) -> str:
    """Reference SQL for an equal-width histogram of column x of ``values_sql``."""
    return f"""
WITH v AS ({values_sql}),
s AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo0,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi0 FROM v),
b AS (SELECT range::INTEGER AS bin, lo0 + (range - 1) * (hi0 - lo0) / {bins} AS lo,
             lo0 + range * (hi0 - lo0) / {bins} AS hi FROM s, range(1, {bins + 1}))
SELECT b.bin, b.lo, b.hi,
       CAST((SELECT count(*) FROM v WHERE v.x >= b.lo AND (v.x < b.hi OR (b.bin = {bins} AND v.x <= (SELECT hi0 FROM s)))) AS BIGINT) AS n
FROM b"""


PRICE_HISTOGRAM_SQL = with_clean("SELECT * FROM hist", "hist AS (" + histogram_sql(
    "SELECT price AS x FROM clean WHERE price IS NOT NULL", 50) + ")")


def price_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of price on a 200-point grid, also scaled to histogram counts."""
    return profile.kde(load_clean_events(spark, data_dir), "price", 200, 50)


PRICE_DENSITY_SQL = with_clean("""
SELECT g.i::INTEGER AS i, g.p AS price,
       sum(v.c * exp(-((g.p - v.x) ^ 2) / (2 * s.h * s.h))) / (s.n * s.h * sqrt(2 * pi())) AS density,
       sum(v.c * exp(-((g.p - v.x) ^ 2) / (2 * s.h * s.h))) / (s.n * s.h * sqrt(2 * pi())) * s.n * (s.hi - s.lo) / 50 AS count_scale
FROM s, g, v GROUP BY g.i, g.p, s.n, s.h, s.lo, s.hi""",
    "v AS (SELECT price AS x, count(*)::DOUBLE AS c FROM clean WHERE price IS NOT NULL GROUP BY 1)",
    "s AS (SELECT count(*) AS n, min(price) AS lo, max(price) AS hi, stddev_samp(price) * pow(count(*), -0.2) AS h FROM clean WHERE price IS NOT NULL)",
    "g AS (SELECT range AS i, s.lo + range * (s.hi - s.lo) / 199 AS p FROM s, range(200))")


def _box_sql(group_expr: str, name: str, where: str) -> str:
    return f"""
SELECT {name}, CAST(n AS BIGINT) AS n, q1, median, q3,
       (SELECT min(x) FROM r WHERE r.g = q.g AND r.x >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       (SELECT max(x) FROM r WHERE r.g = q.g AND r.x <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       (SELECT CAST(count(*) AS BIGINT) FROM r WHERE r.g = q.g AND (r.x < q1 - 1.5 * (q3 - q1) OR r.x > q3 + 1.5 * (q3 - q1))) AS outliers
FROM (SELECT g, g AS {name}, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM r GROUP BY g) q""".replace(
        "FROM r", f"FROM (SELECT {group_expr} AS g, price AS x FROM clean WHERE price IS NOT NULL AND {where}) r")


def price_box_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of price per exact event type; a type without any price has no row."""
    ev = load_clean_events(spark, data_dir).where("event_type IS NOT NULL AND price IS NOT NULL")
    return profile.box_stats(ev, "event_type", "price")


PRICE_BOX_BY_TYPE_SQL = with_clean(_box_sql("event_type", "event_type", "event_type IS NOT NULL"))


def price_box_by_top_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of price for each of the ten most frequent brands."""
    ev = profile.filter_top_k(_filled(load_clean_events(spark, data_dir)), "brand", TOP_K)
    return profile.box_stats(ev, "brand", "price")


PRICE_BOX_BY_TOP_BRAND_SQL = with_clean(_box_sql(
    "coalesce(brand, 'desconocido')", "brand",
    f"""coalesce(brand, 'desconocido') IN (SELECT v FROM (SELECT coalesce(brand, 'desconocido') AS v,
        count(*) AS n FROM clean GROUP BY 1) ORDER BY n DESC, v LIMIT {TOP_K})"""))


def mean_price_by_hour_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price per one-hour bucket over the whole span, a regular price series."""
    means = mean_by_time(load_clean_events(spark, data_dir), "event_time", "price", (), 60)
    return means.select("bucket", "price", F.col("n_values").alias("n_prices"), F.col("n_rows").alias("n_events"))


MEAN_PRICE_BY_HOUR_BUCKET_SQL = with_clean("""
SELECT date_trunc('hour', event_time) AS bucket, avg(price) AS price,
       CAST(count(price) AS BIGINT) AS n_prices, CAST(count(*) AS BIGINT) AS n_events
FROM clean GROUP BY 1""")


def interpolate_price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly mean price over every hour of the span, gaps filled linearly by position."""
    hourly = mean_price_by_hour_bucket(spark, data_dir).select("bucket", "price")
    bounds = hourly.agg(F.min("bucket").alias("f"), F.max("bucket").alias("l"))
    spine = bounds.select(F.explode(time_spine("f", "l", 60)).alias("bucket"))
    series = spine.join(hourly, on="bucket", how="left")
    return interpolate_linear(series, "price", "bucket", (), "filled").select("bucket", "price", "filled")


INTERPOLATE_PRICE_GAPS_SQL = with_clean("""
SELECT bucket, price,
       CASE WHEN price IS NOT NULL THEN price WHEN pv IS NULL THEN NULL WHEN nv IS NULL THEN pv
            ELSE pv + (nv - pv) * (pos - pp) / (np - pp) END AS filled
FROM (SELECT *, last_value(price IGNORE NULLS) OVER up AS pv, last_value(CASE WHEN price IS NOT NULL THEN pos END IGNORE NULLS) OVER up AS pp,
             first_value(price IGNORE NULLS) OVER down AS nv, first_value(CASE WHEN price IS NOT NULL THEN pos END IGNORE NULLS) OVER down AS np
      FROM (SELECT s.bucket, h.price, row_number() OVER (ORDER BY s.bucket) AS pos
            FROM (SELECT unnest(generate_series(date_trunc('hour', min(event_time)), date_trunc('hour', max(event_time)), INTERVAL 1 HOUR)) AS bucket FROM clean) s
            LEFT JOIN (SELECT date_trunc('hour', event_time) AS bucket, avg(price) AS price FROM clean GROUP BY 1) h USING (bucket))
      WINDOW up AS (ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
             down AS (ORDER BY pos ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))""")


def earliest_events(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first five clean events by time, then by the other columns (NULLs first)."""
    ev = load_clean_events(spark, data_dir).select(*EVENT_COLUMNS)
    order = [F.col(c).asc_nulls_first() for c in EVENT_COLUMNS]
    first = ev.orderBy(*order).limit(n)
    return first.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("pos"), *EVENT_COLUMNS)


EARLIEST_EVENTS_SQL = with_clean(f"""
SELECT CAST(row_number() OVER (ORDER BY {', '.join(c + ' ASC NULLS FIRST' for c in EVENT_COLUMNS)}) AS INTEGER) AS pos,
       {', '.join(EVENT_COLUMNS)}
FROM clean ORDER BY pos LIMIT 5""")


def approx_price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based price quartiles per event type, rank error far below 1% of n."""
    return profile.approx_quartiles(load_clean_events(spark, data_dir), "event_type", "price")


def approx_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users, products, sessions, brands and categories."""
    cols = ["user_id", "product_id", "user_session", "brand", "category_code"]
    return profile.approx_distinct(load_clean_events(spark, data_dir), cols)


def price_series_prefix(spark: SparkSession, data_dir: str, n: int = 5_000_000) -> DataFrame:
    """Mean price per distinct time over the earliest ``n`` clean events (ties at the cut kept).

    The n-th smallest time is found in two small steps - counts per hour,
    then per second inside the one hour that crosses n - so no global sort
    or single-partition window over events is needed.
    """
    ev = load_clean_events(spark, data_dir).select("event_time", "price")
    cut = nth_smallest_time(ev, "event_time", n)
    prefix = ev.where(F.col("event_time") <= _wall_clock(cut)) if cut is not None else ev.limit(0)
    return prefix.groupBy("event_time").agg(F.avg("price").alias("price"),
                                            F.count(F.lit(1)).cast("bigint").alias("n_events"))


def _wall_clock(value) -> F.Column:
    """A zone-free literal; Spark would otherwise read the value in the time zone of the driver's machine."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def nth_smallest_time(df: DataFrame, time_col: str, n: int):
    """The n-th smallest value of ``time_col`` counting repeats (the largest if fewer rows)."""
    hours = df.groupBy(floor_hours(time_col).alias("h")).agg(F.count(F.lit(1)).alias("c"))
    upto = Window.orderBy("h").rowsBetween(Window.unboundedPreceding, 0)
    hours = hours.withColumn("cum", F.sum("c").over(upto))
    crossing = hours.where(F.col("cum") >= n).orderBy("h").select("h", (F.col("cum") - F.col("c")).alias("before")).first()
    if crossing is None:
        last = df.agg(F.max(time_col).alias("t")).first()
        return last["t"] if last else None
    inside = df.where(floor_hours(time_col) == _wall_clock(crossing["h"])).groupBy(time_col).agg(
        F.count(F.lit(1)).alias("c"))
    inside = inside.withColumn("cum", F.sum("c").over(
        Window.orderBy(time_col).rowsBetween(Window.unboundedPreceding, 0)) + F.lit(crossing["before"]))
    return inside.where(F.col("cum") >= n).agg(F.min(time_col).alias("t")).first()["t"]


PRICE_SERIES_PREFIX_SQL = with_clean("""
SELECT event_time, avg(price) AS price, CAST(count(*) AS BIGINT) AS n_events
FROM clean WHERE event_time <= (
  SELECT coalesce(max(event_time) FILTER (WHERE rn <= 5000000), max(event_time))
  FROM (SELECT event_time, row_number() OVER (ORDER BY event_time) AS rn FROM clean))
GROUP BY event_time""")

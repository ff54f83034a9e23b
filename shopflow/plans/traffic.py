"""Daily health of the purchase scorer: what its requests hold that the stored model does not know."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators.features import with_slots
from shopflow.session import job_output
from shopflow.sources.requests import body_items, is_object, item_price, item_text
from shopflow.sources.sinks import write_parquet
from shopflow.sources.tables import FEATURE_SLOTS_SCHEMA, MODEL_PARAMS_SCHEMA, read_scoring_requests, read_table, table_path


def price_scaler(spark: SparkSession, data_dir: str) -> tuple[float, float]:
    """Mean and standard deviation of the stored model's prices."""
    params = read_table(spark, table_path(data_dir, "model_params"), MODEL_PARAMS_SCHEMA)
    value = {r["param"]: r["value"] for r in params.where("param IN ('price_mean', 'price_std')").collect()}
    return value["price_mean"], value["price_std"]


def traffic_by_day(requests: DataFrame, manifest: DataFrame, price_mean: float, price_std: float) -> DataFrame:
    """One row per UTC day of ``received_at``, in any session time zone.

    Counts requests (retries included), their ids, bodies that are neither a JSON object nor a
    list, and items. An item is valid if it is an object whose price is a number or decimal
    text. Of valid items it counts prices sent as text, and brands and categories without a
    slot in ``manifest``, and averages the price as the model scales it.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("received_at") / 86_400_000_000).cast("int"))
    items = requests.select(day.alias("day"), "request_id", body_items(F.col("body")).alias("_items"))
    rows = items.select("day", "request_id", F.col("_items").isNull().alias("_bad"),
                        F.posexplode_outer("_items").alias("_pos", "_item"))
    item = F.col("_item")
    read = rows.select("day", "request_id", "_bad", F.coalesce(F.col("_pos") == 0, F.lit(True)).alias("_first"),
                       F.col("_pos").isNotNull().alias("_is_item"), F.when(is_object(item), item_price(item)).alias("price"),
                       item_text(item, "price").isNotNull().alias("_text_price"), item_text(item, "brand").alias("brand"),
                       item_text(item, "category").alias("category"))
    valid = F.col("price").isNotNull()
    count = lambda condition: F.count_if(condition)
    return with_slots(read, manifest, "brand", "category").groupBy("day").agg(
        count(F.col("_first")).alias("requests"), F.count_distinct("request_id").alias("request_ids"),
        count(F.col("_first") & F.col("_bad")).alias("bad_bodies"), count(F.col("_is_item")).alias("items"),
        count(valid).alias("valid_items"), count(valid & F.col("_text_price")).alias("text_prices"),
        count(valid & F.col("brand_slot").isNull()).alias("unknown_brands"),
        count(valid & F.col("category_slot").isNull()).alias("unknown_categories"),
        F.avg((F.col("price") - price_mean) / price_std).alias("mean_price_scaled"))


def monitor_scoring_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily report over all stored requests, written as a table."""
    manifest = read_table(spark, table_path(data_dir, "feature_slots"), FEATURE_SLOTS_SCHEMA)
    report = traffic_by_day(read_scoring_requests(spark, data_dir), manifest, *price_scaler(spark, data_dir))
    return write_parquet(report, job_output(spark, data_dir, "scoring_traffic"))


MONITOR_SCORING_TRAFFIC_SQL = r"""
WITH bodies AS (
  SELECT CAST(timezone('UTC', received_at) AS DATE) AS day, request_id,
         CASE json_type(try_cast(body AS JSON)) WHEN 'ARRAY' THEN CAST(json_extract(body, '$[*]') AS JSON[])
                                                WHEN 'OBJECT' THEN [body::JSON] END AS list FROM scoring_requests),
items AS (SELECT day, unnest(list) AS i FROM bodies),
kinds AS (SELECT day, i, CASE WHEN json_type(i) = 'OBJECT' THEN json_type(i, '$.price') END AS kind FROM items),
fields AS (
  SELECT day, kind = 'VARCHAR' AS is_text,
         CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
                OR kind = 'VARCHAR' AND regexp_full_match(i->>'$.price', '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN CAST(i->>'$.price' AS DOUBLE) END AS price,
         'brand_' || lower(CASE WHEN json_type(i, '$.brand') = 'VARCHAR' THEN i->>'$.brand' ELSE 'desconocido' END) AS brand,
         'category_code_' || lower(CASE WHEN json_type(i, '$.category') = 'VARCHAR' THEN i->>'$.category' ELSE 'desconocido' END)
           AS category
  FROM kinds),
valid AS (SELECT day, count(*) AS valid_items, count_if(is_text) AS text_prices,
                 count_if(brand NOT IN (SELECT feature FROM feature_slots)) AS unknown_brands,
                 count_if(category NOT IN (SELECT feature FROM feature_slots)) AS unknown_categories,
                 avg((price - (SELECT value FROM model_params WHERE param = 'price_mean'))
                     / (SELECT value FROM model_params WHERE param = 'price_std')) AS mean_price_scaled
          FROM fields WHERE price IS NOT NULL GROUP BY day)
SELECT day, count(*) AS requests, count(DISTINCT request_id) AS request_ids, CAST(count_if(list IS NULL) AS BIGINT) AS bad_bodies,
       CAST(coalesce(sum(len(list)), 0) AS BIGINT) AS items, coalesce(any_value(valid_items), 0) AS valid_items,
       CAST(coalesce(any_value(text_prices), 0) AS BIGINT) AS text_prices,
       CAST(coalesce(any_value(unknown_brands), 0) AS BIGINT) AS unknown_brands,
       CAST(coalesce(any_value(unknown_categories), 0) AS BIGINT) AS unknown_categories, any_value(mean_price_scaled) AS mean_price_scaled
FROM bodies LEFT JOIN valid USING (day) GROUP BY day"""

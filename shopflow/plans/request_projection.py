"""The classifier's features reduced to their main components, for requests that come later.

A feature vector holds a scaled price and at most one flag each for brand and category. All
products of two features therefore follow from counts and price sums per pair of flags: one
aggregation over the events, whose size depends on the manifest alone.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.text import feature_key, level_of
from shopflow.operators.features import with_slots
from shopflow.operators.multivariate import principal_components
from shopflow.plans.traffic import price_scaler
from shopflow.session import broadcast_small, job_output
from shopflow.sources.events import load_clean_events
from shopflow.sources.requests import body_items, is_object, item_price, item_text
from shopflow.sources.sinks import write_parquet
from shopflow.sources.tables import FEATURE_SLOTS_SCHEMA, read_scoring_requests, read_table, table_path

COMPONENTS = 5


def feature_moments(rows: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean vector and covariance matrix of features given as ``scaled_price``, ``brand_slot`` and ``category_slot``."""
    price = F.col("scaled_price")
    pairs = rows.groupBy("brand_slot", "category_slot").agg(
        F.count("*").cast("double").alias("n"), F.sum(price).alias("s"), F.sum(price * price).alias("q")).toArrow().to_pydict()
    n, s, q = (np.array(pairs[c], dtype=float) for c in ("n", "s", "q"))
    slots = [np.array([-1 if v is None else v for v in pairs[c]], dtype=int) for c in ("brand_slot", "category_slot")]
    total, products = np.zeros(size), np.zeros((size, size))
    total[0], products[0, 0] = s.sum(), q.sum()
    for slot in slots:
        has = slot >= 0
        np.add.at(total, slot[has], n[has])
        np.add.at(products, (slot[has], slot[has]), n[has])
        np.add.at(products, (0, slot[has]), s[has])
        np.add.at(products, (slot[has], 0), s[has])
    both = (slots[0] >= 0) & (slots[1] >= 0)
    np.add.at(products, (slots[0][both], slots[1][both]), n[both])
    np.add.at(products, (slots[1][both], slots[0][both]), n[both])
    mean = total / n.sum()
    return mean, products / n.sum() - np.outer(mean, mean)


def fit_projection(events: DataFrame, manifest: DataFrame, price_mean: float, price_std: float, path: str,
                   components: int = COMPONENTS) -> None:
    """Fit the main components on ``events`` with a price and save them under ``path``.

    ``features`` holds each feature's mean and its ``loadings`` on all components, ``variance``
    what each component explains and the centre's score on it.
    """
    spark = events.sparkSession
    names = [r["feature"] for r in manifest.orderBy("slot").select("feature").toLocalIterator()]
    rows = with_slots(events.where("price IS NOT NULL"), manifest, "brand", "category_code")
    mean, covariance = feature_moments(rows.withColumn("scaled_price", (F.col("price") - price_mean) / price_std), len(names))
    values, vectors = principal_components(covariance)
    loadings = vectors[:components]
    write_parquet(spark.createDataFrame([(i, f, float(mean[i]), loadings[:, i].tolist()) for i, f in enumerate(names)],
                                        "slot int, feature string, mean double, loadings array<double>"), f"{path}/features")
    write_parquet(spark.createDataFrame([(k + 1, float(values[k]), float(values[k] / values.sum()), float(loadings[k] @ mean))
                                         for k in range(len(loadings))],
                                        "component int, variance double, share double, centre double"), f"{path}/variance")


def apply_projection(items: DataFrame, path: str, price_mean: float, price_std: float) -> DataFrame:
    """``items`` (``price``, ``brand``, ``category``) with their ``scores`` on the saved components; works on streams too."""
    spark = items.sparkSession
    features = spark.read.parquet(f"{path}/features")
    centre = [r["centre"] for r in spark.read.parquet(f"{path}/variance").orderBy("component").collect()]
    of_price = features.where("slot = 0").first()["loadings"]
    flags = broadcast_small(features.where("slot > 0").select("feature", "loadings"))
    out = items
    for column, prefix in (("brand", "brand"), ("category", "category_code")):
        known = flags.select(F.col("feature").alias(f"_{column}"), F.col("loadings").alias(f"_of_{column}"))
        out = out.join(known, feature_key(prefix, level_of(column)) == F.col(f"_{column}"), "left").drop(f"_{column}")
    scaled = (F.col("price") - price_mean) / price_std
    part = lambda column, k: F.coalesce(F.col(f"_of_{column}")[k], F.lit(0.0))
    scores = [scaled * of_price[k] + part("brand", k) + part("category", k) - centre[k] for k in range(len(centre))]
    return out.withColumn("scores", F.array(*scores)).drop("_of_brand", "_of_category")


def valid_items(requests: DataFrame) -> DataFrame:
    """``price``, ``brand`` and ``category`` of every valid item; a brand or category that is no text is missing."""
    item = F.col("_item")
    rows = requests.select("request_id", "received_at", F.posexplode(body_items(F.col("body"))).alias("item_pos", "_item"))
    return rows.select("request_id", "received_at", "item_pos", F.when(is_object(item), item_price(item)).alias("price"),
                       item_text(item, "brand").alias("brand"), item_text(item, "category").alias("category")).where("price IS NOT NULL")


def reduce_request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the projection on the event log, save it, and score every valid item of the stored requests by it."""
    path = job_output(spark, data_dir, "feature_projection")
    manifest = read_table(spark, table_path(data_dir, "feature_slots"), FEATURE_SLOTS_SCHEMA)
    scaler = price_scaler(spark, data_dir)
    fit_projection(load_clean_events(spark, data_dir), manifest, *scaler, path)
    items = valid_items(read_scoring_requests(spark, data_dir))
    return apply_projection(items, path, *scaler).select("request_id", "received_at", "item_pos", "scores")

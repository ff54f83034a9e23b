"""Feature jobs: manifest, training rows, price scaling, one-hot slots, KMO and PCA."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.text import level_of
from shopflow.operators import multivariate as mv
from shopflow.operators.features import (apply_standard, dropped_levels, feature_manifest as manifest_of,
                                         fit_standard, label, with_slots)
from shopflow.session import job_output
from shopflow.sources.events import load_clean_events
from shopflow.sources.sinks import write_parquet
from shopflow.sources.tables import FEATURE_SLOTS_SCHEMA, read_table, table_path
from shopflow.plans.sql import with_clean

PCA_COLUMNS = ["product_id", "category_id", "price"]


def feature_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered feature manifest from clean events, stored for the serving job."""
    manifest = manifest_of(load_clean_events(spark, data_dir))
    return write_parquet(manifest.coalesce(1), job_output(spark, data_dir, "feature_manifest"))


FEATURE_MANIFEST_SQL = with_clean("""
SELECT CAST(row_number() OVER (ORDER BY f, v) - 1 AS INTEGER) AS slot, name AS feature FROM (
  SELECT 0 AS f, '' AS v, 'price' AS name
  UNION ALL SELECT 1, v, 'brand_' || v FROM (SELECT DISTINCT lower(coalesce(brand, 'desconocido')) AS v FROM clean)
    WHERE v > (SELECT min(lower(coalesce(brand, 'desconocido'))) FROM clean)
  UNION ALL SELECT 2, v, 'category_code_' || v FROM (SELECT DISTINCT lower(coalesce(category_code, 'desconocido')) AS v FROM clean)
    WHERE v > (SELECT min(lower(coalesce(category_code, 'desconocido'))) FROM clean))""")


def training_rows(events: DataFrame, mean: float | None, std: float | None) -> DataFrame:
    """Label, scaled price and first-level-dropped feature names of each event."""
    names = dropped_levels(events)
    return events.select("event_time", "user_id", "product_id", label("event_type").alias("label"),
                         apply_standard(F.col("price"), mean, std).alias("price_scaled"),
                         names["brand"].alias("brand_feature"),
                         names["category_code"].alias("category_feature"))


def build_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classifier training rows; the price scaler and the manifest are stored for serving."""
    ev = load_clean_events(spark, data_dir)
    mean, std = fit_standard(ev, "price")
    spark.createDataFrame([("price_mean", mean), ("price_std", std)], "param string, value double") \
        .coalesce(1).write.mode("overwrite").parquet(job_output(spark, data_dir, "price_scaler"))
    write_parquet(manifest_of(ev).coalesce(1), job_output(spark, data_dir, "feature_manifest"))
    return training_rows(ev, mean, std)


BUILD_TRAINING_TABLE_SQL = with_clean("""
SELECT event_time, user_id, product_id, (event_type IS NOT DISTINCT FROM 'purchase')::INTEGER AS label,
       CASE WHEN price IS NULL THEN NULL WHEN s.sd = 0 THEN 0.0 ELSE (price - s.m) / s.sd END AS price_scaled,
       CASE WHEN lower(coalesce(brand, 'desconocido')) <> s.fb THEN 'brand_' || lower(coalesce(brand, 'desconocido')) END AS brand_feature,
       CASE WHEN lower(coalesce(category_code, 'desconocido')) <> s.fc THEN 'category_code_' || lower(coalesce(category_code, 'desconocido')) END AS category_feature
FROM clean, (SELECT avg(price) AS m, stddev_pop(price) AS sd, min(lower(coalesce(brand, 'desconocido'))) AS fb,
                    min(lower(coalesce(category_code, 'desconocido'))) AS fc FROM clean) s""")


def scale_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population-standardised price of every clean event; mean and std stored for later data."""
    ev = load_clean_events(spark, data_dir)
    mean, std = fit_standard(ev, "price")
    spark.createDataFrame([("price_mean", mean), ("price_std", std)], "param string, value double") \
        .coalesce(1).write.mode("overwrite").parquet(job_output(spark, data_dir, "price_scaler"))
    return ev.select("event_time", "user_id", "product_id", "price",
                     apply_standard(F.col("price"), mean, std).alias("price_scaled"),
                     F.lit(mean).cast("double").alias("mean"), F.lit(std).cast("double").alias("std"))


SCALE_PRICE_SQL = with_clean("""
SELECT event_time, user_id, product_id, price,
       CASE WHEN price IS NULL THEN NULL WHEN s.sd = 0 THEN 0.0 ELSE (price - s.m) / s.sd END AS price_scaled,
       s.m AS mean, s.sd AS std
FROM clean, (SELECT avg(price) AS m, stddev_pop(price) AS sd FROM clean) s""")


def one_hot_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand and category slot of each clean event in the stored manifest (NULL if none)."""
    manifest = read_table(spark, table_path(data_dir, "feature_slots"), FEATURE_SLOTS_SCHEMA)
    ev = with_slots(load_clean_events(spark, data_dir), manifest, "brand", "category_code")
    return ev.select("event_time", "user_id", "product_id", F.col("brand_slot").cast("int"),
                     F.col("category_slot").cast("int"))


ONE_HOT_EVENTS_SQL = with_clean("""
SELECT c.event_time, c.user_id, c.product_id, fb.slot AS brand_slot, fc.slot AS category_slot
FROM clean c
LEFT JOIN feature_slots fb ON fb.feature = 'brand_' || lower(coalesce(c.brand, 'desconocido'))
LEFT JOIN feature_slots fc ON fc.feature = 'category_code_' || lower(coalesce(c.category_code, 'desconocido'))""")


def _pca_input(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_clean_events(spark, data_dir).where(F.col("price").isNotNull())


def kmo_adequacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """KMO sampling adequacy per variable and overall for product_id, category_id and price."""
    r = mv.correlation_matrix(_pca_input(spark, data_dir), PCA_COLUMNS)
    per, overall = mv.kmo(r)
    rows = [(c, float(v)) for c, v in zip(PCA_COLUMNS, per)] + [("overall", overall)]
    return spark.createDataFrame(rows, "variable string, kmo double")


def pca_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loadings of the principal components of the standardised numeric columns."""
    _, comps = mv.principal_components(mv.correlation_matrix(_pca_input(spark, data_dir), PCA_COLUMNS))
    rows = [(f"PC{k + 1}", c, float(comps[k, i])) for k in range(len(comps)) for i, c in enumerate(PCA_COLUMNS)]
    return spark.createDataFrame(rows, "component string, variable string, loading double")


def pca_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variance share per principal component, with the running cumulative share."""
    vals, _ = mv.principal_components(mv.correlation_matrix(_pca_input(spark, data_dir), PCA_COLUMNS))
    ratio = vals / vals.sum()
    cum = ratio.cumsum()
    rows = [(f"PC{k + 1}", float(ratio[k]), float(cum[k])) for k in range(len(vals))]
    return spark.createDataFrame(rows, "component string, variance_ratio double, cumulative double")


def pca_scores(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """Scores of each clean priced event on the first two principal components."""
    ev = _pca_input(spark, data_dir)
    _, comps = mv.principal_components(mv.correlation_matrix(ev, PCA_COLUMNS))
    zs, _, _ = mv.standardized(ev, PCA_COLUMNS)
    scores = mv.project(zs, comps, k)
    return ev.select("event_time", "user_id", "product_id",
                     *[s.alias(f"pc{i + 1}") for i, s in enumerate(scores)])


def store_training_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training set as stored for classifiers: label, and the feature vector's slots and values.

    The ordered manifest is stored beside it. Slot 0 is the scaled price; a brand or category
    adds a slot unless it is its field's dropped first level.
    """
    events = load_clean_events(spark, data_dir)
    manifest = write_parquet(manifest_of(events), job_output(spark, data_dir, "training_manifest"))
    mean, std = fit_standard(events, "price")
    flags = F.array_compact(F.array("brand_slot", "category_slot"))
    rows = with_slots(events, manifest, "brand", "category_code").select(
        label("event_type").alias("label"), F.concat(F.array(F.lit(0)), flags).alias("slots"),
        F.concat(F.array(apply_standard(F.col("price"), mean, std)), F.transform(flags, lambda _: F.lit(1.0))).alias("values"))
    return write_parquet(rows, job_output(spark, data_dir, "training_vectors"))

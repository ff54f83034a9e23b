"""Feature engineering for the purchase classifier.

The feature space is ``price`` plus one flag per brand and per category
level, with the first level of each dropped. It is kept as a manifest table
``(slot, feature)`` and sparse ``(slot, value)`` data rather than thousands
of columns; level names may hold dots, which would clash with column paths.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.text import feature_key, is_exactly, level_of
from shopflow.session import broadcast_small

FIELDS = (("brand", "brand"), ("category_code", "category_code"))
POSITIVE_TYPE = "purchase"


def feature_manifest(events: DataFrame, numeric: Sequence[str] = ("price",),
                     fields: Sequence[tuple[str, str]] = FIELDS) -> DataFrame:
    """Ordered (slot, feature): numerics, then each field's sorted levels less the first.

    The vocabulary is a distinct aggregate, small next to the events; the
    single ordered window runs over it, not over rows.
    """
    spark = events.sparkSession
    numeric_rows = spark.createDataFrame([(i, 0, n) for i, n in enumerate(numeric)],
                                         "_f int, _lvl_rank int, feature string")
    parts = [numeric_rows]
    for i, (col, prefix) in enumerate(fields, start=len(numeric)):
        levels = events.select(level_of(col).alias("level")).distinct()
        ranked = levels.withColumn("_lvl_rank", F.row_number().over(Window.orderBy("level")))
        parts.append(ranked.where(F.col("_lvl_rank") > 1).select(
            F.lit(i).alias("_f"), "_lvl_rank", feature_key(prefix, F.col("level")).alias("feature")))
    allf = parts[0]
    for p in parts[1:]:
        allf = allf.unionByName(p)
    order = Window.orderBy("_f", "_lvl_rank")
    return allf.select((F.row_number().over(order) - 1).cast("int").alias("slot"), "feature")


def dropped_levels(events: DataFrame, fields: Sequence[tuple[str, str]] = FIELDS) -> dict[str, Column]:
    """Per field, an expression that is the feature name or NULL for the dropped first level."""
    firsts = {}
    for col, _ in fields:
        # Sorting the few distinct levels is cheaper than comparing the text of every event.
        first = events.select(col).distinct().select(level_of(col).alias("level")).sort("level").first()
        firsts[col] = first and first[0]
    return {col: F.when(level_of(col) != F.lit(firsts[col]), feature_key(prefix, level_of(col))) for col, prefix in fields}


def fit_standard(df: DataFrame, col: str) -> tuple[float | None, float | None]:
    """Population mean and standard deviation of the non-NULL values (a bounded scalar result)."""
    row = df.agg(F.avg(col).alias("m"), F.stddev_pop(col).alias("s")).first()
    return row["m"], row["s"]


def apply_standard(col: Column, mean: float | None, std: float | None) -> Column:
    """(x - mean) / std; 0 when std is 0; NULL stays NULL."""
    if mean is None:
        return F.lit(None).cast("double")
    if not std:
        return F.when(col.isNotNull(), F.lit(0.0))
    return (col - F.lit(mean)) / F.lit(std)


def label(col: Column | str, positive: str = POSITIVE_TYPE) -> Column:
    return is_exactly(col, positive)


def slot_lookup(manifest: DataFrame) -> DataFrame:
    """(feature, slot) for joins; broadcast if the vocabulary is small."""
    return broadcast_small(manifest.select(F.col("feature").alias("_feature"), F.col("slot").alias("_slot")))


def with_slots(df: DataFrame, manifest: DataFrame, brand_col: str, category_col: str) -> DataFrame:
    """Adds brand_slot and category_slot: the manifest slot of each lower-cased level, or NULL."""
    lookup = slot_lookup(manifest)
    out = df
    for src, prefix, name in ((brand_col, "brand", "brand_slot"), (category_col, "category_code", "category_slot")):
        key = feature_key(prefix, level_of(src))
        out = (out.withColumn("_key", key)
               .join(lookup, F.col("_key") == F.col("_feature"), "left")
               .withColumnRenamed("_slot", name).drop("_key", "_feature"))
    return out

"""Scoring requests: JSON bodies parsed with Spark's VARIANT type.

A body is an object (one item) or a list of items. An item is *valid* when
it is an object whose ``price`` is a JSON number or a numeric string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BAD_BODY = "bad_body"
BAD_ITEM = "bad_item"

# Sign, digits with an optional fraction, exponent; not 'NaN', '15d' or padded text.
DECIMAL_TEXT = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_NUMERIC_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def body_items(body: Column) -> Column:
    """Array of item variants; NULL when the body is missing, unparseable, or neither object nor list."""
    # Of repeated keys in an object the last counts.
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    v = F.try_parse_json(body)
    as_list = F.try_variant_get(v, "$", "array<variant>")
    return F.when(_kind(v).startswith("ARRAY"), as_list).when(_kind(v).startswith("OBJECT"), F.array(v))


def item_price(item: Column) -> Column:
    """A JSON number, or a string read as a decimal number; otherwise NULL."""
    price = F.try_variant_get(item, "$.price", "variant")
    kind = _kind(price)
    decimal = F.try_variant_get(item, "$.price", "string").rlike(DECIMAL_TEXT)
    numeric = kind.isin(*_NUMERIC_KINDS) | kind.startswith("DECIMAL") | ((kind == "STRING") & decimal)
    return F.when(numeric, F.try_variant_get(item, "$.price", "double"))


def item_text(item: Column, field: str) -> Column:
    """A field of an item if it is JSON text; otherwise NULL."""
    value = F.try_variant_get(item, f"$.{field}", "variant")
    return F.when(_kind(value) == "STRING", F.try_variant_get(item, f"$.{field}", "string"))


def is_object(item: Column) -> Column:
    return _kind(item).startswith("OBJECT")


def parse_requests(requests: DataFrame, body_col: str = "body") -> DataFrame:
    """One row per item of each body, keeping its position (``item_pos`` from 0).

    Bodies that are NULL, unparseable, empty lists or neither object nor list
    give no rows; non-object elements give a row with NULL fields, not valid.
    """
    keep = [c for c in requests.columns if c != body_col]
    items = requests.select(*keep, F.posexplode(body_items(F.col(body_col))).alias("item_pos", "_item"))
    is_obj = _kind(F.col("_item")).startswith("OBJECT")
    price = F.when(is_obj, item_price(F.col("_item")))
    return items.select(
        *keep, F.col("item_pos").cast("int").alias("item_pos"), price.alias("price"),
        F.when(is_obj, F.try_variant_get("_item", "$.brand", "string")).alias("brand"),
        F.when(is_obj, F.try_variant_get("_item", "$.category", "string")).alias("category"),
        (is_obj & price.isNotNull()).alias("valid"))


def request_status(body: Column) -> Column:
    """``bad_body`` when the body cannot give items, else NULL (item checks come later)."""
    return F.when(body_items(body).isNull(), F.lit(BAD_BODY))


def latest_copy(requests: DataFrame, key: str = "request_id", time_col: str = "received_at") -> DataFrame:
    """One row per request id; retries share a body, so the first copy answers."""
    others = [c for c in requests.columns if c != key]
    first = F.min_by(F.struct(*[F.col(c) for c in others]), F.col(time_col))
    return requests.groupBy(key).agg(first.alias("_r")).select(key, *[F.col(f"_r.{c}").alias(c) for c in others])

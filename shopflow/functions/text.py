"""Text expressions for categorical event fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token the store uses for a missing brand or category.
UNKNOWN_TOKEN = "desconocido"


def fill_unknown(col: Column | str, token: str = UNKNOWN_TOKEN) -> Column:
    col = F.col(col) if isinstance(col, str) else col
    return F.coalesce(col, F.lit(token))


def level_of(col: Column | str, token: str = UNKNOWN_TOKEN) -> Column:
    """Encoding level of a brand or category: NULL becomes the token, then lower case (no trimming)."""
    return F.lower(fill_unknown(col, token))


def feature_key(field: str, value: Column) -> Column:
    """'<field>_<value>', the name of a one-hot feature."""
    return F.concat(F.lit(field + "_"), value)


def is_exactly(col: Column | str, value: str) -> Column:
    """1 when the value equals ``value`` exactly, else 0 (NULL included)."""
    col = F.col(col) if isinstance(col, str) else col
    return F.when(col == F.lit(value), 1).otherwise(0).cast("int")

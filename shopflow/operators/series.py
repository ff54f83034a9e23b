"""Time-series roll-ups and ordered operators over keyed series.

Series are long tables ``(keys..., time, values...)``. Every ordered operator
windows *per series key*, so the work spreads over keys; a single series is
one task, which suits bucketed series (12 x 24 = 288 rows a day per key).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.time import add_minutes, floor_time, minutes_between, time_spine

# Event types the store's count series carry, in column order.
EVENT_TYPES = ("view", "cart", "remove_from_cart", "purchase")
BUCKET_MINUTES = 5


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]


def bucket_counts(events: DataFrame, time_col: str = "event_time", type_col: str = "event_type",
                  types: Sequence[str] = EVENT_TYPES, interval_minutes: int = BUCKET_MINUTES,
                  keys: Sequence[str] = (), bucket_col: str = "interval_start") -> DataFrame:
    """Events per bucket, one BIGINT column per type, 0 for an absent type.

    Types match exactly; other values and NULL are not counted, and a bucket
    appears only when it holds a counted event. One hash aggregate with a
    conditional count per type: partial counts are combined map-side, so the
    shuffle carries one row per bucket and key per task.
    """
    counted = events.where(F.col(type_col).isin(list(types)))
    bucket = floor_time(F.col(time_col), interval_minutes).alias(bucket_col)
    aggs = [F.count(F.when(F.col(type_col) == t, 1)).alias(t) for t in types]
    return counted.groupBy(*_cols(keys), bucket).agg(*aggs)


def merge_partial_counts(parts: DataFrame, keys: Sequence[str], count_cols: Sequence[str] = EVENT_TYPES,
                         chunks_col: str | None = None) -> DataFrame:
    """Sum partial count rows per key; a NULL count means 0, so sums are never NULL.

    Associative and commutative: merging any split of the input and then
    merging the results gives the same table.
    """
    aggs = [F.sum(F.coalesce(F.col(c), F.lit(0))).cast("bigint").alias(c) for c in count_cols]
    if chunks_col:
        aggs.append(F.count(F.lit(1)).alias(chunks_col))
    return parts.groupBy(*_cols(keys)).agg(*aggs)


def densify(counts: DataFrame, keys: Sequence[str], time_col: str = "interval_start",
            value_cols: Sequence[str] = EVENT_TYPES, interval_minutes: int = BUCKET_MINUTES) -> DataFrame:
    """Gap-free series per key from its first to its last bucket; absent buckets get 0.

    The spine comes from one min/max aggregate per key exploded into buckets,
    then an outer equi-join on (keys, time) fills the values.
    """
    bounds = counts.groupBy(*_cols(keys)).agg(F.min(time_col).alias("_first"),
                                              F.max(time_col).alias("_last"))
    spine = bounds.select(*_cols(keys), F.explode(time_spine("_first", "_last", interval_minutes))
                          .alias(time_col))
    joined = spine.join(counts, on=list(keys) + [time_col], how="left")
    return joined.select(*_cols(keys), F.col(time_col),
                         *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in value_cols])


def minmax_fit(df: DataFrame, value_col: str, keys: Sequence[str]) -> DataFrame:
    """Per-key minimum and maximum, the state of a min-max scaler."""
    return df.groupBy(*_cols(keys)).agg(F.min(value_col).alias("min"), F.max(value_col).alias("max"))


def minmax_apply(df: DataFrame, stats: DataFrame, value_col: str, keys: Sequence[str],
                 out_col: str = "scaled") -> DataFrame:
    """(x - min) / (max - min) with stored per-key state; 0 for a constant series."""
    joined = df.join(stats, on=list(keys), how="inner")
    span = (F.col("max") - F.col("min")).cast("double")
    scaled = F.when(span == 0, F.lit(0.0)).otherwise((F.col(value_col) - F.col("min")) / span)
    return joined.withColumn(out_col, scaled)


def minmax_inverse(df: DataFrame, stats: DataFrame, scaled_col: str, keys: Sequence[str],
                   out_col: str = "restored") -> DataFrame:
    """scaled * (max - min) + min, returning values to original units."""
    joined = df.join(stats, on=list(keys), how="inner") if "min" not in df.columns else df
    span = (F.col("max") - F.col("min")).cast("double")
    return joined.withColumn(out_col, F.col(scaled_col) * span + F.col("min"))


def sliding_windows(df: DataFrame, value_col: str, order_col: str, keys: Sequence[str],
                    length: int = 12, x_col: str = "x", y_col: str = "y",
                    keep: Sequence[str] = ()) -> DataFrame:
    """Pair each value with the ``length`` values before it (oldest first).

    Counts rows, not time; a series of N rows gives max(N - length, 0) rows.
    ``keep`` names extra columns of the target row to carry along.
    """
    w = Window.partitionBy(*_cols(keys)).orderBy(order_col).rowsBetween(-length, -1)
    framed = df.withColumn(x_col, F.collect_list(F.col(value_col).cast("double")).over(w))
    return (framed.where(F.size(x_col) == length)
            .select(*_cols(keys), F.col(order_col), F.col(x_col),
                    F.col(value_col).cast("double").alias(y_col), *_cols(keep)))


def chronological_split(df: DataFrame, order_col: str, keys: Sequence[str], train: float = 0.8,
                        validation: float | None = 0.8, role_col: str = "role") -> DataFrame:
    """Split each series in time order.

    The first floor(train * N) rows are training, the rest 'test'. With
    ``validation`` the first floor(validation * T) training rows are 'train'
    and the remainder 'validation'; without it all training rows are 'train'.
    """
    w = Window.partitionBy(*_cols(keys)).orderBy(order_col)
    n = F.count(F.lit(1)).over(Window.partitionBy(*_cols(keys)))
    pos = F.row_number().over(w)
    t = F.floor(n * F.lit(train))
    role = F.when(pos > t, F.lit("test"))
    if validation is None:
        role = role.otherwise(F.lit("train"))
    else:
        role = role.when(pos > F.floor(t * F.lit(validation)), F.lit("validation")).otherwise(F.lit("train"))
    return df.withColumn(role_col, role)


def interpolate_linear(df: DataFrame, value_col: str, order_col: str, keys: Sequence[str] = (),
                       out_col: str = "filled") -> DataFrame:
    """Linear fill by position between known neighbours.

    Leading gaps stay NULL; trailing gaps repeat the last known value.
    """
    order = Window.partitionBy(*_cols(keys)).orderBy(order_col)
    before = order.rowsBetween(Window.unboundedPreceding, 0)
    after = order.rowsBetween(0, Window.unboundedFollowing)
    known_pos = F.when(F.col(value_col).isNotNull(), F.col("_pos"))
    staged = (df.withColumn("_pos", F.row_number().over(order))
              .withColumn("_prev_v", F.last(value_col, ignorenulls=True).over(before))
              .withColumn("_prev_p", F.last(known_pos, ignorenulls=True).over(before))
              .withColumn("_next_v", F.first(value_col, ignorenulls=True).over(after))
              .withColumn("_next_p", F.first(known_pos, ignorenulls=True).over(after)))
    frac = (F.col("_pos") - F.col("_prev_p")) / (F.col("_next_p") - F.col("_prev_p"))
    filled = (F.when(F.col(value_col).isNotNull(), F.col(value_col))
              .when(F.col("_prev_v").isNull(), F.lit(None))
              .when(F.col("_next_v").isNull(), F.col("_prev_v"))
              .otherwise(F.col("_prev_v") + (F.col("_next_v") - F.col("_prev_v")) * frac))
    return staged.withColumn(out_col, filled.cast("double")).drop(
        "_pos", "_prev_v", "_prev_p", "_next_v", "_next_p")


def tail_n(df: DataFrame, order_col: str, keys: Sequence[str], n: int,
           pos_col: str = "pos_from_end") -> DataFrame:
    """The ``n`` latest rows per key, numbered 1 for the latest (a per-key top-k)."""
    w = Window.partitionBy(*_cols(keys)).orderBy(F.col(order_col).desc())
    return df.withColumn(pos_col, F.row_number().over(w)).where(F.col(pos_col) <= n)


def horizon(last: DataFrame, keys: Sequence[str], time_col: str, steps: int,
            interval_minutes: int = BUCKET_MINUTES, step_col: str = "step",
            out_col: str = "interval_start") -> DataFrame:
    """``steps`` future bucket starts after each key's ``time_col``, ``interval_minutes`` apart."""
    step = F.explode(F.sequence(F.lit(1), F.lit(steps))).alias(step_col)
    exploded = last.select(*_cols(keys), F.col(time_col).alias("_last"), step)
    return exploded.select(*_cols(keys), F.col(step_col).cast("int").alias(step_col),
                           add_minutes(F.col("_last"), F.col(step_col) * interval_minutes).alias(out_col))


def lagged(df: DataFrame, value_col: str, order_col: str, keys: Sequence[str], lag: int,
           out_col: str = "forecast") -> DataFrame:
    """The value ``lag`` rows earlier in the series (a seasonal-naive forecast on dense series)."""
    w = Window.partitionBy(*_cols(keys)).orderBy(order_col)
    return df.withColumn(out_col, F.lag(F.col(value_col), lag).over(w))


def mean_by_time(df: DataFrame, time_col: str, value_col: str, keys: Sequence[str] = (),
                 interval_minutes: int | None = None, out_col: str = "bucket") -> DataFrame:
    """Mean of ``value_col`` per exact time, or per bucket when ``interval_minutes`` is given.

    NULL times are left out; ``n_values`` and ``n_rows`` count what each mean covers.
    """
    t = floor_time(F.col(time_col), interval_minutes) if interval_minutes else F.col(time_col)
    rows = df.where(F.col(time_col).isNotNull())
    return rows.groupBy(*_cols(keys), t.alias(out_col)).agg(
        F.avg(value_col).alias(value_col), F.count(value_col).cast("bigint").alias("n_values"),
        F.count(F.lit(1)).cast("bigint").alias("n_rows"))

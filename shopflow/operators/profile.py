"""Data-quality checks and exploratory aggregates over event tables.

Every profile is one or two aggregations with map-side partial combine;
only bounded results (one row per column, per hour, per bin, or a top-k
list) ever reach the driver or a broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.operators.ordering import exact_quantiles


#: Groups up to which a row per group is broadcast.
FEW_GROUPS = 100_000
#: Whole rows that a task compares with each other.
ROWS_PER_TASK = 500_000


def _scalar_row(df: DataFrame) -> dict:
    """Collect a one-row aggregate (a bounded result) as a dict."""
    row = df.first()
    return row.asDict() if row is not None else {}


def null_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """(column_name, nulls, rows): missing values per column in one pass."""
    cols = list(cols or df.columns)
    aggs = [F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)]
    wide = df.agg(F.count(F.lit(1)).alias("rows"), *aggs)
    pairs = ", ".join(f"'{c}', _n{i}" for i, c in enumerate(cols))
    return wide.select(F.expr(f"stack({len(cols)}, {pairs}) AS (column_name, nulls)"),
                       F.col("rows").cast("bigint").alias("rows")) \
        .select("column_name", F.col("nulls").cast("bigint").alias("nulls"), "rows")


def duplicate_count(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """(rows, distinct_rows, duplicates); NULLs compare equal, nothing is removed.

    Rows are dealt out by their content first, to more tasks the more rows there are, so that
    the different rows which a task holds stay bounded.
    """
    cols = list(cols or df.columns)
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, df.count() // ROWS_PER_TASK + 1)
    groups = df.repartition(tasks, *cols).groupBy(*cols).count()
    return groups.agg(F.sum("count").cast("bigint").alias("rows"),
                      F.count(F.lit(1)).cast("bigint").alias("distinct_rows")) \
        .withColumn("duplicates", F.col("rows") - F.col("distinct_rows"))


def _unpivot(df: DataFrame, cols: Sequence[str], value_type: str) -> DataFrame:
    """Long (column_name, value) rows of the given columns."""
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast(value_type).alias("value"))
        for c in cols])).alias("_kv")).select("_kv.column_name", "_kv.value")


def _names(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per column name, so that a column without values keeps its row."""
    return df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")


def describe_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """count, mean, sample std, min, exact interpolated quartiles and max per column.

    Quartiles come from :func:`exact_quantiles`, which never gathers a
    column's values into one task.
    """
    long = _unpivot(df, cols, "double").where(F.col("value").isNotNull())
    moments = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"), F.max("value").alias("max"))
    quart = exact_quantiles(long, "column_name", "value", [0.25, 0.5, 0.75])
    out = _names(df, cols).join(moments, on="column_name", how="left").join(quart.drop("n"), on="column_name", how="left")
    return out.select("column_name", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"), "mean",
                      F.when(F.col("count") >= 2, F.col("std")).alias("std"), "min",
                      F.col("q0").alias("q25"), F.col("q1").alias("q50"), F.col("q2").alias("q75"), "max")


def describe_categorical(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """count, unique, top (ties to the smallest value) and freq per text column."""
    long = _unpivot(df, cols, "string").where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    best = F.min_by(F.struct(F.col("n"), F.col("value")), F.struct(-F.col("n"), F.col("value")))
    found = counts.groupBy("column_name").agg(F.sum("n").alias("count"), F.count(F.lit(1)).alias("unique"),
                                              best.alias("_best"))
    return _names(df, cols).join(found, on="column_name", how="left").select(
                                    "column_name", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
                                    F.coalesce("unique", F.lit(0)).cast("bigint").alias("unique"),
                                    F.col("_best.value").alias("top"),
                                    F.col("_best.n").cast("bigint").alias("freq"))


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    return df.select(col).distinct()


def value_counts(df: DataFrame, col: str, count_col: str = "n") -> DataFrame:
    """Frequency of each non-NULL value."""
    return df.where(F.col(col).isNotNull()).groupBy(col).agg(
        F.count(F.lit(1)).cast("bigint").alias(count_col))


def rank_by_count(counts: DataFrame, col: str, count_col: str = "n", rank_col: str = "rank") -> DataFrame:
    """Rank values by count descending, ties by value in codepoint order.

    Meant for small tables of distinct values (event types, a top-k list).
    """
    w = Window.orderBy(F.col(count_col).desc(), F.col(col).asc())
    return counts.withColumn(rank_col, F.row_number().over(w).cast("int"))


def top_k_values(df: DataFrame, col: str, k: int = 10, count_col: str = "n") -> DataFrame:
    """(rank, value, n) of the k most frequent values; ties by codepoint order."""
    top = value_counts(df, col, count_col).orderBy(F.col(count_col).desc(), F.col(col).asc()).limit(k)
    return rank_by_count(top, col, count_col).select("rank", col, count_col)


def filter_top_k(df: DataFrame, col: str, k: int = 10) -> DataFrame:
    """Rows whose value is among the k most frequent.

    The list holds at most k values, so it is computed once and applied as an
    ``isin`` filter, which later scans can push down instead of re-deriving it.
    """
    top = [r[col] for r in top_k_values(df, col, k).select(col).collect()]
    return df.where(F.col(col).isin(top)) if top else df.limit(0)


def crosstab_top_k(df: DataFrame, row_col: str, col: str, k: int = 10,
                   count_col: str = "n", rank_col: str = "type_rank") -> DataFrame:
    """Counts by (top-k ``row_col`` value, non-NULL ``col``); ``col`` ranked over the whole table."""
    in_top = filter_top_k(df, row_col, k).where(F.col(col).isNotNull())
    cells = in_top.groupBy(row_col, col).agg(F.count(F.lit(1)).cast("bigint").alias(count_col))
    ranks = rank_by_count(value_counts(df, col, "_total"), col, "_total", rank_col).select(col, rank_col)
    return cells.join(ranks, on=col, how="inner").select(row_col, col, count_col, rank_col)


def histogram(df: DataFrame, col: str, bins: int = 50) -> DataFrame:
    """Equal-width bins over [min, max]; left-closed, last bin closed; empty bins kept.

    A bin is chosen arithmetically and then corrected against the stated
    edges lo0 + (b - 1) w and lo0 + b w, so edge values land exactly.
    """
    spark = df.sparkSession
    values = df.select(F.col(col).cast("double").alias("x")).where(F.col("x").isNotNull())
    stats = _scalar_row(values.agg(F.min("x").alias("lo"), F.max("x").alias("hi")))
    lo0, hi0 = stats.get("lo"), stats.get("hi")
    spine = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    if lo0 is None:
        return spine.select("bin", F.lit(None).cast("double").alias("lo"),
                            F.lit(None).cast("double").alias("hi"), F.lit(0).cast("bigint").alias("n"))
    if lo0 == hi0:
        lo0, hi0 = lo0 - 0.5, hi0 + 0.5
    w = (hi0 - lo0) / bins

    def edge(b: Column) -> Column:
        return F.lit(lo0) + (b - F.lit(1)) * F.lit(w)

    guess = F.least(F.greatest(F.floor((F.col("x") - F.lit(lo0)) / F.lit(w)) + 1, F.lit(1)), F.lit(bins))
    staged = values.withColumn("_b", guess.cast("int"))
    staged = staged.withColumn("_b", F.when((F.col("x") < edge(F.col("_b"))) & (F.col("_b") > 1),
                                            F.col("_b") - 1).otherwise(F.col("_b")))
    staged = staged.withColumn("_b", F.when((F.col("x") >= edge(F.col("_b") + 1)) & (F.col("_b") < bins),
                                            F.col("_b") + 1).otherwise(F.col("_b")))
    counts = staged.groupBy(F.col("_b").alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    return spine.join(counts, on="bin", how="left").select(
        "bin", edge(F.col("bin")).alias("lo"), (F.lit(lo0) + F.col("bin") * F.lit(w)).alias("hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))


def kde(df: DataFrame, col: str, points: int = 200, bins: int = 50) -> DataFrame:
    """Gaussian kernel density on an even grid over [min, max] (Scott-style bandwidth s n^-1/5).

    Distinct values are weighted by their counts; each contributes to every
    grid point through an array expression, and the per-point sums combine
    map-side, so nothing is joined or collected except the global stats.
    """
    values = df.select(F.col(col).cast("double").alias("x")).where(F.col("x").isNotNull())
    stats = _scalar_row(values.agg(F.count(F.lit(1)).alias("n"), F.min("x").alias("lo"),
                                   F.max("x").alias("hi"), F.stddev_samp("x").alias("s")))
    n, lo, hi, s = stats.get("n", 0), stats.get("lo"), stats.get("hi"), stats.get("s")
    spark = df.sparkSession
    if not n or s is None or s == 0 or lo is None:
        return spark.range(points).select(F.col("id").cast("int").alias("i"),
                                          F.lit(None).cast("double").alias("price"),
                                          F.lit(None).cast("double").alias("density"),
                                          F.lit(None).cast("double").alias("count_scale"))
    h = s * n ** (-0.2)
    step = (hi - lo) / (points - 1)
    norm = 1.0 / (n * h * math.sqrt(2 * math.pi))
    weighted = values.groupBy("x").agg(F.count(F.lit(1)).cast("double").alias("c"))
    grid = F.transform(F.sequence(F.lit(0), F.lit(points - 1)),
                       lambda i: F.col("c") * F.exp(-F.pow(F.lit(lo) + i * F.lit(step) - F.col("x"), 2)
                                                    / F.lit(2 * h * h)))
    parts = weighted.select(F.posexplode(grid).alias("i", "k"))
    dens = parts.groupBy("i").agg((F.sum("k") * F.lit(norm)).alias("density"))
    return dens.select(F.col("i").cast("int").alias("i"),
                       (F.lit(lo) + F.col("i") * F.lit(step)).alias("price"), "density",
                       (F.col("density") * F.lit(n * (hi - lo) / bins)).alias("count_scale"))


def box_stats(df: DataFrame, by: str, col: str) -> DataFrame:
    """Quartiles (exact, interpolated), whiskers within 1.5 IQR, and outlier counts per group.

    Group quartiles (distributed, see :func:`exact_quantiles`) are joined back
    to the rows (one small row per group) and a second aggregation finds the
    whiskers and outliers.
    """
    rows = df.where(F.col(col).isNotNull()).select(by, F.col(col).cast("double").alias("x"))
    stats = exact_quantiles(rows, by, "x", [0.25, 0.5, 0.75]).select(
        by, "n", F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3"))
    stats = stats.withColumn("_lo", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))) \
                 .withColumn("_hi", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")))
    fences = stats.select(by, "_lo", "_hi")
    # Few groups hold many rows each: their fences are broadcast unless there are very many groups.
    marked = rows.join(F.broadcast(fences) if fences.count() <= FEW_GROUPS else fences, on=by, how="inner")
    inside = (F.col("x") >= F.col("_lo")) & (F.col("x") <= F.col("_hi"))
    whiskers = marked.groupBy(by).agg(
        F.min(F.when(F.col("x") >= F.col("_lo"), F.col("x"))).alias("lower_whisker"),
        F.max(F.when(F.col("x") <= F.col("_hi"), F.col("x"))).alias("upper_whisker"),
        F.count_if(~inside).cast("bigint").alias("outliers"))
    groups = df.where(F.col(by).isNotNull()).select(by).distinct()
    return groups.join(stats.join(whiskers, on=by, how="inner"), on=by, how="left").select(
        by, F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "q1", "median", "q3", "lower_whisker", "upper_whisker",
        F.coalesce("outliers", F.lit(0)).cast("bigint").alias("outliers"))


def approx_quartiles(df: DataFrame, by: str, col: str, accuracy: int = 10000) -> DataFrame:
    """Quartiles per group from a mergeable sketch; rank error at most n / accuracy."""
    rows = df.where(F.col(col).isNotNull() & F.col(by).isNotNull())
    q = F.percentile_approx(F.col(col), [0.25, 0.5, 0.75], accuracy)
    return rows.groupBy(by).agg(F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("_q")).select(
        by, "n", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"))


def approx_distinct(df: DataFrame, cols: Sequence[str], rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct-count estimates per column in one pass."""
    aggs = [F.approx_count_distinct(F.col(c), rsd).alias(f"_d{i}") for i, c in enumerate(cols)]
    pairs = ", ".join(f"'{c}', CAST(_d{i} AS DOUBLE)" for i, c in enumerate(cols))
    return df.agg(*aggs).select(F.expr(f"stack({len(cols)}, {pairs}) AS (column_name, approx_distinct)"))

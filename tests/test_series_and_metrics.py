"""Series operators and evaluation metrics on small hand-computed inputs."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopflow.operators import series


def _series(spark, values):
    start = dt.datetime(2024, 1, 1)
    rows = [("k", start + dt.timedelta(minutes=5 * i), None if v is None else float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "key string, t timestamp_ntz, v double")


def test_sliding_windows(spark):
    got = series.sliding_windows(_series(spark, [1, 2, 3, 4, 5]), "v", "t", ["key"], 3).orderBy("t").collect()
    assert [(list(r.x), r.y) for r in got] == [([1.0, 2.0, 3.0], 4.0), ([2.0, 3.0, 4.0], 5.0)]


def test_chronological_split(spark):
    roles = [r.role for r in series.chronological_split(_series(spark, list(range(11))), "t", ["key"], 0.8, None)
             .orderBy("t").collect()]
    assert roles == ["train"] * 8 + ["test"] * 3
    roles = [r.role for r in series.chronological_split(_series(spark, list(range(11))), "t", ["key"], 0.8, 0.8)
             .orderBy("t").collect()]
    assert roles == ["train"] * 6 + ["validation"] * 2 + ["test"] * 3


def test_interpolation(spark):
    got = series.interpolate_linear(_series(spark, [None, 1, None, 3, None]), "v", "t", ["key"]).orderBy("t")
    assert [r.filled for r in got.collect()] == [None, 1.0, 2.0, 3.0, 3.0]


def test_merge_is_associative(spark):
    parts = spark.createDataFrame([("a", 1, None), ("a", 2, 5), ("b", 3, 1), ("a", None, 1)],
                                  "k string, view long, cart long")
    whole = series.merge_partial_counts(parts, ["k"], ("view", "cart")).orderBy("k").collect()
    halves = series.merge_partial_counts(parts.limit(2), ["k"], ("view", "cart")).unionByName(
        series.merge_partial_counts(parts.subtract(parts.limit(2)), ["k"], ("view", "cart")))
    twice = series.merge_partial_counts(halves, ["k"], ("view", "cart")).orderBy("k").collect()
    assert [tuple(r) for r in whole] == [tuple(r) for r in twice] == [("a", 3, 6), ("b", 3, 1)]


@pytest.fixture()
def scored(spark):
    return spark.createDataFrame(list(zip([0, 0, 1, 1, 0, 1], [-1.2, -0.3, -0.3, 0.4, 0.6, 1.5])),
                                 "label int, score double").withColumn("pred", (F.col("score") > 0).cast("int"))

"""Values that must come through unchanged, and rows that must not be lost."""

from __future__ import annotations

import os
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopflow.functions.time import parse_event_time
from shopflow.operators import profile
from shopflow.plans import explore, features, forecast
from shopflow.sources.events import RAW_EVENT_SCHEMA, load_clean_events
from shopflow.sources.requests import parse_requests
from shopflow.sources.sinks import write_csv


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo", "America/New_York"])
def test_price_prefix_ignores_the_machine_time_zone(spark, data_root, zone, monkeypatch):
    monkeypatch.setenv("TZ", zone)
    time.tzset()
    try:
        path = os.path.join(data_root, "sf0.001")
        times = sorted(r.event_time for r in load_clean_events(spark, path).select("event_time").collect())
        got = explore.price_series_prefix(spark, path, n=1000)
        assert got.agg(F.sum("n_events")).first()[0] == sum(t <= times[999] for t in times)
    finally:
        monkeypatch.undo()
        time.tzset()


def test_prices_as_text_and_repeated_keys(spark):
    texts = {"19.99": 19.99, "-1e3": -1000.0, ".5": 0.5, "15d": None, "0x1p3": None, "NaN": None, "Infinity": None, " 1": None}
    bodies = [(i, f'{{"price": "{t}"}}') for i, t in enumerate(texts)] + [(99, '{"price": 1, "price": 2}')]
    got = {r.request_id: r.price for r in parse_requests(spark.createDataFrame(bodies, "request_id long, body string")).collect()}
    assert got == {**dict(enumerate(texts.values())), 99: 2.0}


def test_event_time_with_a_trailing_line_break_is_bad(spark):
    df = spark.createDataFrame([("2023-11-01 00:00:00 UTC",), ("2023-11-01 00:00:00 UTC\n",)], "t string")
    assert [r[0] is None for r in df.select(parse_event_time("t")).collect()] == [False, True]


def test_columns_and_groups_without_values_keep_their_row(spark):
    df = spark.createDataFrame([("a", 1.0, None, None), ("b", None, None, None)], "g string, x double, y double, s string")
    numeric = {r.column_name: r["count"] for r in profile.describe_numeric(df, ["x", "y"]).collect()}
    assert numeric == {"x": 1, "y": 0}
    assert [(r["count"], r.unique) for r in profile.describe_categorical(df, ["s"]).collect()] == [(0, 0)]
    assert {r.g: r.n for r in profile.box_stats(df, "g", "x").collect()} == {"a": 1, "b": 0}


def test_event_types_without_prices_have_no_box(spark, tmp_path):
    event = ("2023-11-01 10:00:00 UTC", "view", 1, 1, None, None, 2.0, 1, "s")
    spark.createDataFrame([event, (event[0], "cart", *event[2:6], None, *event[7:])], RAW_EVENT_SCHEMA).write.parquet(f"{tmp_path}/store_events.parquet")
    assert [r["event_type"] for r in explore.price_box_by_type(spark, str(tmp_path)).collect()] == ["view"]


def test_regression_forecast_beats_its_purpose(spark, data_root):
    path = os.path.join(data_root, "sf0.001")
    got = forecast.forecast_purchases_regression(spark, path)
    keys = forecast.dense_purchases(spark, path).select("series_key").distinct().count()
    assert got.count() == 288 * keys and got.select("series_key", "step").distinct().count() == 288 * keys
    whole = got.where("series_key = 'all' AND step = 1").first()
    assert whole.forecast is not None and whole.rmse < whole.naive_rmse


def test_stored_training_vectors_match_the_training_rows(spark, data_root):
    path = os.path.join(data_root, "sf0.001")
    got, rows = features.store_training_vectors(spark, path), features.build_training_table(spark, path)
    assert got.count() == rows.count() and got.agg(F.sum("label")).first() == rows.agg(F.sum("label")).first()
    flags = F.sum(F.col("brand_feature").isNotNull().cast("int") + F.col("category_feature").isNotNull().cast("int") + 1)
    assert got.agg(F.sum(F.size("slots"))).first()[0] == rows.agg(flags).first()[0]
    assert got.where("slots != array_sort(slots) OR size(slots) != size(values)").count() == 0

"""Hand-computed fixtures for parsing, cleaning, profiling, bucketing and features."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopflow.functions.time import parse_event_time
from shopflow.operators import profile, series
from shopflow.operators.features import feature_manifest, fit_standard, with_slots
from shopflow.sources import sinks
from shopflow.sources.events import RAW_EVENT_SCHEMA, clean_events, quarantined_events

# Made-up events: 'cart' and 'view' rows, one missing brand/category pair, one bad time.
EVENTS = [
    ("2019-11-01 00:00:00 UTC", "view", 1, 10, "electronics.smartphone", "samsung", 100.0, 1, "s1"),
    ("2019-11-01 00:00:00 UTC", "view", 2, 10, "electronics.smartphone", "apple", 300.0, 2, "s2"),
    ("2019-11-01 00:04:59 UTC", "purchase", 1, 10, "electronics.smartphone", "samsung", 100.0, 1, "s1"),
    ("2019-11-01 00:05:00 UTC", "view", 3, 20, None, None, 20.0, 3, "s3"),
    ("2019-11-01 00:05:00 UTC", "view", 3, 20, None, None, 20.0, 3, "s3"),
    ("2019-11-01 00:15:30 UTC", "cart", 4, 30, "apparel.shoes", "p.i.t.", 60.0, 4, "s4"),
    ("2019-11-01 01:00:00 UTC", "purchase", 2, 10, "electronics.smartphone", "apple", 300.0, 2, "s2"),
    ("not-a-time", "view", 5, 20, None, "acer", 100.0, 5, "s5"),
]


@pytest.fixture()
def raw(spark):
    return spark.createDataFrame(EVENTS, RAW_EVENT_SCHEMA)


def test_strict_time_parse(spark):
    texts = ["2023-11-05 12:34:56 UTC", "2023-11-31 00:00:00 UTC", "2023-11-05 24:00:00 UTC",
             "2023-11-05 12:34:60 UTC", "2023-1-05 12:34:56 UTC", "0000-01-01 00:00:00 UTC",
             "2023-11-05 12:34:56", "2023-11-05 12:34:56 UTC ", "", None]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string")
           .select(parse_event_time("t")).collect()]
    assert got[0] == dt.datetime(2023, 11, 5, 12, 34, 56)
    assert got[1:] == [None] * (len(texts) - 1)


def test_clean_and_quarantine_partition_the_input(raw):
    clean, bad = clean_events(raw), quarantined_events(raw)
    assert clean.count() + bad.count() == raw.count()
    assert [r.reason for r in bad.collect()] == ["bad_time"]
    assert clean.schema["event_time"].dataType.typeName() == "timestamp_ntz"


def test_null_and_duplicate_counts(raw):
    cols = [c for c in raw.columns if c != "event_id"]
    nulls = {r.column_name: r.nulls for r in profile.null_counts(raw, cols).collect()}
    assert nulls["category_code"] == 3 and nulls["brand"] == 2
    assert profile.duplicate_count(raw, cols).first().duplicates == 1


def test_describe_price(raw):
    row = profile.describe_numeric(raw, ["price"]).first()
    assert row["mean"] == pytest.approx(125.0)
    assert row["std"] == pytest.approx(113.010745, abs=1e-6)
    assert (row["q25"], row["q50"], row["q75"]) == (50.0, 100.0, 150.0)


def test_box_stats_fence_is_inside(raw):
    row = profile.box_stats(raw.withColumn("g", F.lit(1)), "g", "price").first()
    assert (row.lower_whisker, row.upper_whisker, row.outliers) == (20.0, 300.0, 0)


def test_two_bin_histogram(raw):
    rows = profile.histogram(raw, "price", 2).orderBy("bin").collect()
    assert [(r.lo, r.hi, r.n) for r in rows] == [(20.0, 160.0, 6), (160.0, 300.0, 2)]


def test_bucket_counts_sparse_and_dense(raw):
    counts = series.bucket_counts(clean_events(raw), types=("cart", "purchase", "view"))
    got = {r.interval_start.strftime("%H:%M"): (r.cart, r.purchase, r.view) for r in counts.collect()}
    assert got == {"00:00": (0, 1, 2), "00:05": (0, 0, 2), "00:15": (1, 0, 0), "01:00": (0, 1, 0)}
    dense = series.densify(counts.withColumn("k", F.lit("all")), ["k"], value_cols=("cart", "purchase", "view"))
    assert dense.count() == 13


def test_population_scaler_and_manifest(raw):
    mean, std = fit_standard(raw, "price")
    assert mean == pytest.approx(125.0) and std == pytest.approx(105.711873, abs=1e-6)
    names = [r.feature for r in feature_manifest(raw).orderBy("slot").collect()]
    assert names == ["price", "brand_apple", "brand_desconocido", "brand_p.i.t.", "brand_samsung",
                     "category_code_desconocido", "category_code_electronics.smartphone"]


def test_slots_ignore_case_and_unknown_levels(spark, raw):
    manifest = spark.createDataFrame(
        [(0, "price"), (1, "brand_apple"), (2, "brand_desconocido"), (3, "brand_p.i.t."), (4, "brand_samsung")],
        "slot int, feature string")
    probe = spark.createDataFrame([("Samsung",), (None,), ("acer",), ("nokia",)], "brand string") \
        .withColumn("category_code", F.lit(None).cast("string"))
    got = [r.brand_slot for r in with_slots(probe, manifest, "brand", "category_code").collect()]
    assert sorted(got, key=lambda v: (v is None, v)) == [2, 4, None, None]


def test_rows_of_a_duplicate_search_are_dealt_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(profile, "ROWS_PER_TASK", 10)
    rows = spark.range(300).selectExpr("id % 200 AS a", "IF(id % 200 = 7, NULL, 'x') AS b")
    found = profile.duplicate_count(rows)
    assert tuple(found.first()) == (300, 200, 100)
    assert "REPARTITION_BY_NUM" in found._jdf.queryExecution().executedPlan().toString()


def test_csv_files_stay_small_enough_for_one_task(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(sinks, "CSV_FILE_ROWS", 10)
    rows = spark.range(35).selectExpr("id", "concat('a\\n', id) AS text").coalesce(1)
    sinks.write_csv(rows, str(tmp_path / "log"))
    assert len(list((tmp_path / "log").glob("*.csv"))) == 4
    assert sinks.read_csv(spark, str(tmp_path / "log"), rows.schema).exceptAll(rows).count() == 0

"""Forecast bounds, late counts, lag selection, published counts, request projection and traffic."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from shopflow.plans import forecast_tracking, request_projection, traffic
from shopflow.sources.events import RAW_EVENT_SCHEMA
from shopflow.streaming import jobs

START = dt.datetime(2024, 3, 1)
MINUTES = dt.timedelta(minutes=1)
SERIES = "series_key string, interval_start timestamp_ntz, purchase long"


def series_of(values, key="a"):
    return [(key, START + 5 * i * MINUTES, int(v)) for i, v in enumerate(values)]


def test_late_counts_correct_scores_in_any_order(spark, tmp_path):
    """The same batches of counts in any order, some applied twice, leave the same scores."""
    issued = spark.createDataFrame(
        [(run, START + h * 60 * MINUTES, "a", START + (h * 60 + 5 * k) * MINUTES, float(k), 0.0, None if k == 3 else 2.0)
         for run, h in enumerate((0, 24, 60)) for k in range(0, 400, 3)] * 2, forecast_tracking.ISSUED_FORECASTS_SCHEMA)
    rows = series_of([i % 4 for i in range(1200)])
    batches = {"one": rows[:300], "late": rows[100:140] + rows[290:295], "gap": rows[900:1000]}
    results = []
    for n, order in enumerate((["one", "late", "gap"], ["gap", "one", "late", "one", "gap"])):
        for name in order:
            scores = forecast_tracking.apply_counts(str(tmp_path / str(n)), issued, spark.createDataFrame(batches[name], SERIES), name)
        results.append(sorted(map(tuple, scores.select("run_id", "interval_start", "step", "actual").collect())))
    assert results[0] == results[1]
    actual = {}
    for _, t, v in sum(batches.values(), []):
        actual[t] = actual.get(t, 0) + v
    first, last = min(actual), max(actual)
    want = {(r["run_id"], r["interval_start"], actual.get(r["interval_start"], 0)) for r in issued.collect()
            if r["interval_start"] > r["issued_at"] and first <= r["interval_start"] <= last}
    assert {(run, t, a) for run, t, _, a in results[0]} == want and len(results[0]) == len(want)
    assert {s for _, t, s, _ in results[0] if t == START + 15 * MINUTES} == {3}


def lag_errors_by_hand(values, fold, folds, season, p, sp):
    lags = [*range(1, p + 1), *(season * k for k in range(1, sp + 1))]
    x = np.array([[1.0, *(values[i - k] for k in lags)] for i in range(2 * season, len(values))])
    y = np.array(values[2 * season:], dtype=float)
    squares = []
    for k in range(folds, 0, -1):
        cut, end = len(y) - k * fold, len(y) - (k - 1) * fold
        if cut <= 0 or np.linalg.matrix_rank(x[:cut]) < x.shape[1]:
            return None
        w = np.linalg.lstsq(x[:cut], y[:cut], rcond=None)[0]
        squares += list((y[cut:end] - x[cut:end] @ w) ** 2)
    return np.mean(squares)


def test_published_counts_never_change_and_add_up(spark, tmp_path):
    """Events arrive in files, some of them late, with a stop and restart in between."""
    event = lambda minute, kind="view": ((START + minute * MINUTES).strftime("%Y-%m-%d %H:%M:%S UTC"), kind, 1, 1, None, None, 1.0, 1, "s")
    files = [[event(1), event(2, "cart"), event(2), event(0, "other")], [event(3), event(64)], [event(1), event(66)],
             [event(4), event(50), ("no time", *event(0)[1:])], [event(300, "purchase")], [event(66), event(299)]]
    source, base = str(tmp_path / "in"), str(tmp_path / "out")
    seen = {}
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, RAW_EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        if i % 2:  # two files arrive between some runs
            stream = spark.readStream.schema(RAW_EVENT_SCHEMA).option("maxFilesPerTrigger", 1).parquet(source)
            jobs.publish_counts(stream, base, f"{base}/_checkpoint")
            published = {(r["interval_start"], r["event_type"]): r["n"] for r in spark.read.parquet(f"{base}/published").collect()}
            assert seen.items() <= published.items()
            seen = published
    got = {((r["interval_start"] - START) // MINUTES, r["event_type"]): (r["published"], r["corrected"], r["total"])
           for r in jobs.published_counts(spark, base).collect()}
    assert got == {(0, "view"): (4, 1, 5), (0, "cart"): (1, 0, 1), (50, "view"): (1, 0, 1), (60, "view"): (1, 0, 1),
                   (65, "view"): (1, 1, 2), (295, "view"): (1, 0, 1), (300, "purchase"): (1, 0, 1)}


BODIES = [None, "[]", "{", "3", '{"price": 5, "brand": "ACME", "category": "a.b"}', '{"price": "7.5", "brand": 3}',
          '[{"price": "NaN"}, 4, {"price": 1, "price": 9, "brand": " acme"}, {"brand": "acme"}]']


def test_traffic_by_utc_day_in_any_time_zone(spark):
    """Made-up request bodies around midnight, counted in a session far from UTC."""
    at = [dt.datetime(2024, 3, 1, 23, 59, 59, tzinfo=dt.timezone.utc), dt.datetime(2024, 3, 2, tzinfo=dt.timezone.utc)]
    requests = spark.createDataFrame([(i // 2, at[i > 3], b) for i, b in enumerate(BODIES)], "request_id long, received_at timestamp, body string")
    manifest = spark.createDataFrame([(0, "price"), (1, "brand_acme"), (2, "category_code_a.b"), (3, "category_code_desconocido")],
                                     "slot int, feature string")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    try:
        got = [tuple(r) for r in traffic.traffic_by_day(requests, manifest, 1.0, 2.0).orderBy("day").collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [(dt.date(2024, 3, 1), 4, 2, 3, 0, 0, 0, 0, 0, None),
                   (dt.date(2024, 3, 2), 3, 2, 0, 6, 3, 1, 2, 0, pytest.approx((4 + 6.5 + 8) / 2 / 3))]


def test_saved_projection_equals_dense_components(spark, tmp_path):
    rng = np.random.default_rng(3)
    brands, codes = ["a", "b", "c", None], ["x", "y.z", "new"]
    rows = [(float(p), str(b) if b else None, c) for p, b, c in zip(rng.gamma(2, 3, 300), rng.choice(brands, 300), rng.choice(codes, 300))]
    names = ["price", "brand_a", "brand_b", "brand_c", "category_code_x", "category_code_y.z"]
    vector = lambda p, b, c: [(p - 2) / 3, *(float(f in (f"brand_{b}", f"category_code_{c}")) for f in names[1:])]
    dense = np.array([vector(*r) for r in rows])
    values, vectors = np.linalg.eigh(np.cov(dense.T, bias=True))
    vectors = vectors[:, ::-1][:, :3].T
    vectors *= np.sign([v[np.argmax(np.abs(v))] for v in vectors])[:, None]

    manifest = spark.createDataFrame(list(enumerate(names)), "slot int, feature string")
    events = spark.createDataFrame([*rows, (None, "a", "x")], "price double, brand string, category_code string")
    request_projection.fit_projection(events, manifest, 2.0, 3.0, str(tmp_path), components=3)
    items = spark.createDataFrame([(1.0, "B", "Y.z"), (50.0, None, "unseen"), (7.0, "c", None)], "price double, brand string, category string")
    got = {r["price"]: r["scores"] for r in request_projection.apply_projection(items, str(tmp_path), 2.0, 3.0).collect()}
    for price, b, c in [(1.0, "b", "y.z"), (50.0, None, None), (7.0, "c", None)]:
        assert got[price] == pytest.approx(vectors @ (np.array(vector(price, b, c)) - dense.mean(axis=0)), abs=1e-9)

"""Jobs whose results are random or approximate, checked by their laws and bounds."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopflow.operators import multivariate as mv
from shopflow.plans import explore, features
from shopflow.sources.events import load_clean_events


def test_kmo_and_pca_on_equal_correlations():
    r = np.full((3, 3), 0.5) + 0.5 * np.eye(3)
    per, overall = mv.kmo(r)
    assert per == pytest.approx([0.692308] * 3, abs=1e-6) and overall == pytest.approx(0.692308, abs=1e-6)
    vals, comps = mv.principal_components(r)
    assert vals / vals.sum() == pytest.approx([2 / 3, 1 / 6, 1 / 6])
    assert all(c[np.argmax(np.abs(c))] > 0 for c in comps)


def test_pca_jobs_agree_with_numpy(spark, data_root):
    sf = os.path.join(data_root, "sf0.001")
    pdf = load_clean_events(spark, sf).where("price IS NOT NULL").select(
        "product_id", "category_id", "price").toPandas().astype(float)
    r = np.corrcoef(pdf.to_numpy().T)
    ratios = np.sort(np.linalg.eigvalsh(r))[::-1] / 3
    got = [row.variance_ratio for row in features.pca_variance(spark, sf).orderBy("component").collect()]
    assert got == pytest.approx(ratios, abs=1e-9)
    z = (pdf - pdf.mean()) / pdf.std(ddof=0)
    _, comps = mv.principal_components(r)
    scores = features.pca_scores(spark, sf).toPandas()
    assert np.sort(scores.pc1.to_numpy()) == pytest.approx(np.sort(z.to_numpy() @ comps[0]), abs=1e-9)
    kmo = {row.variable: row.kmo for row in features.kmo_adequacy(spark, sf).collect()}
    assert kmo["overall"] == pytest.approx(mv.kmo(r)[1], abs=1e-9)


def test_approximations_within_stated_bounds(spark, data_root):
    sf = os.path.join(data_root, "sf0.01")
    ev = load_clean_events(spark, sf)
    approx = {r.column_name: r.approx_distinct for r in explore.approx_distinct_values(spark, sf).collect()}
    for col, est in approx.items():
        exact = ev.where(F.col(col).isNotNull()).select(col).distinct().count()
        assert abs(est - exact) <= 0.05 * exact
    prices = ev.where("price IS NOT NULL AND event_type IS NOT NULL").groupBy("event_type").agg(
        F.sort_array(F.collect_list("price")).alias("p")).collect()
    sorted_prices = {r.event_type: np.array(r.p) for r in prices}
    for row in explore.approx_price_quartiles(spark, sf).collect():
        values = sorted_prices[row.event_type]
        n = len(values)
        for p, q in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            assert q in values
            lo, hi = np.searchsorted(values, q, "left"), np.searchsorted(values, q, "right")
            assert lo - 0.01 * n - 1 <= p * n <= hi + 0.01 * n + 1

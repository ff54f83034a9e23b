"""Kernel scorer, classifier training and request parsing on made-up data."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from shopflow.sources.requests import parse_requests


def _brute_margin(m, z, slots):
    total = m.intercept
    for a, p, s in zip(m.dual_coef, m.sv_price, m.sv_slots):
        total += a * np.exp(-m.gamma * ((z - p) ** 2 + len(set(slots) ^ set(s.tolist()))))
    return total


def test_parse_requests(spark):
    # Made-up request bodies covering each accepted and rejected shape.
    bodies = [(1, '{"price": 15, "brand": "Samsung", "category": "electronics.smartphone"}'),
              (2, '[{"price": "19.99"}, 5, {"brand": "x"}, {"price": true}, {"Price": 3}]'),
              (3, "[]"), (4, '{"pr'), (5, None), (6, '"text"'),
              (7, '{"brand": "kre\\u00f1al", "price": 2, "extra": 1}')]
    df = spark.createDataFrame(bodies, "request_id long, body string")
    got = {(r.request_id, r.item_pos): (r.price, r.brand, r.category, r.valid)
           for r in parse_requests(df).collect()}
    assert got == {(1, 0): (15.0, "Samsung", "electronics.smartphone", True),
                   (2, 0): (19.99, None, None, True), (2, 1): (None, None, None, False),
                   (2, 2): (None, "x", None, False), (2, 3): (None, None, None, False),
                   (2, 4): (None, None, None, False), (7, 0): (2.0, "kreñal", None, True)}


def _exact_margins(kernel, side, cost):
    """Margins of the exact soft-margin solution, by steps on the most violating pair."""
    weight = np.zeros(len(side))
    for _ in range(100_000):
        lack = side - kernel @ (weight * side)
        up = np.where(side > 0, weight < cost, weight > 0)
        down = np.where(side > 0, weight > 0, weight < cost)
        i, j = np.where(up, lack, -np.inf).argmax(), np.where(down, lack, np.inf).argmin()
        if lack[i] - lack[j] < 1e-6:
            break
        step = min((lack[i] - lack[j]) / (kernel[i, i] + kernel[j, j] - 2 * kernel[i, j]),
                   cost - weight[i] if side[i] > 0 else weight[i], weight[j] if side[j] > 0 else cost - weight[j])
        weight[i] += side[i] * step
        weight[j] -= side[j] * step
    return kernel @ (weight * side) + (lack[i] + lack[j]) / 2

"""Correlation-based multivariate statistics: KMO adequacy and PCA.

The data pass is one distributed aggregation of pairwise correlations; only
the d x d matrix reaches the driver, where NumPy inverts and diagonalises it.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> np.ndarray:
    """Pearson correlations of ``cols`` (rows with any NULL among them dropped)."""
    d = len(cols)
    rows = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).dropna()
    pairs = [(i, j) for i in range(d) for j in range(i + 1, d)]
    got = rows.agg(*[F.corr(cols[i], cols[j]).alias(f"r{i}_{j}") for i, j in pairs]).first()
    r = np.eye(d)
    for i, j in pairs:
        v = got[f"r{i}_{j}"]
        r[i, j] = r[j, i] = np.nan if v is None else v
    return r


def kmo(r: np.ndarray) -> tuple[np.ndarray, float]:
    """Kaiser-Meyer-Olkin adequacy per variable and overall from a correlation matrix."""
    q = np.linalg.inv(r)
    p = -q / np.sqrt(np.outer(np.diag(q), np.diag(q)))
    off = ~np.eye(len(r), dtype=bool)
    r2, p2 = np.where(off, r * r, 0.0), np.where(off, p * p, 0.0)
    per = r2.sum(axis=1) / (r2.sum(axis=1) + p2.sum(axis=1))
    overall = r2.sum() / (r2.sum() + p2.sum())
    return per, float(overall)


def principal_components(r: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (descending) and unit eigenvectors as rows, each signed so its
    largest-magnitude loading is positive."""
    vals, vecs = np.linalg.eigh(r)
    order = np.argsort(vals)[::-1]
    vals, comps = vals[order], vecs[:, order].T.copy()
    for k in range(len(comps)):
        if comps[k, np.argmax(np.abs(comps[k]))] < 0:
            comps[k] = -comps[k]
    return vals, comps


def standardized(df: DataFrame, cols: Sequence[str]) -> tuple[list[Column], list[float], list[float]]:
    """Columns standardised by mean and population std (one aggregate pass)."""
    stats = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(cols)],
                   *[F.stddev_pop(F.col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(cols)]).first()
    means = [stats[f"m{i}"] for i in range(len(cols))]
    stds = [stats[f"s{i}"] for i in range(len(cols))]
    zs = [(F.col(c).cast("double") - F.lit(m)) / F.lit(s) for c, m, s in zip(cols, means, stds)]
    return zs, means, stds


def project(zs: Sequence[Column], comps: np.ndarray, k: int) -> list[Column]:
    """First ``k`` component scores as dot-product expressions (stay in codegen)."""
    out = []
    for c in range(k):
        expr = None
        for z, w in zip(zs, comps[c]):
            term = z * F.lit(float(w))
            expr = term if expr is None else expr + term
        out.append(expr)
    return out

"""Model-based scorers: brute-force checks for mutual information and laws for tree models.

The small tables here are made up for the tests.
"""

from __future__ import annotations

import math
import time

import numpy as np
import pandas as pd
import pytest

from featurelens.functions import ranks
from featurelens.operators import analysis as A
from featurelens.plans import models

EULER = 0.5772156649015329


def _psi(n: int) -> float:
    return sum(1.0 / i for i in range(1, n)) - EULER


def _ross(x: np.ndarray, y: np.ndarray, k: int = 5) -> float:
    """Brute-force Ross (2014) estimate on tie-free one-dimensional x."""
    x = x / x.std()
    classes, counts = np.unique(y, return_counts=True)
    keep = np.isin(y, classes[counts > 1])
    x, y = x[keep], y[keep]
    n = len(x)
    terms = []
    for i in range(n):
        same = np.abs(x[y == y[i]] - x[i])
        kc = min(k, len(same) - 1)
        d = np.sort(same)[kc]          # index 0 is the row itself
        m = int(np.sum(np.abs(x - x[i]) < d))
        terms.append((_psi(kc), _psi(int(np.sum(y == y[i]))), _psi(m)))
    t = np.array(terms)
    return max(0.0, _psi(n) + t[:, 0].mean() - t[:, 1].mean() - t[:, 2].mean())


def _ksg(x: np.ndarray, y: np.ndarray, k: int = 5) -> float:
    x, y = x / x.std(), y / y.std()
    n = len(x)
    nx, ny = [], []
    for i in range(n):
        d = np.maximum(np.abs(x - x[i]), np.abs(y - y[i]))
        d[i] = np.inf
        r = np.sort(d)[k - 1]
        nx.append(int(np.sum(np.abs(x - x[i]) < r)) - 1)
        ny.append(int(np.sum(np.abs(y - y[i]) < r)) - 1)
    return max(0.0, _psi(n) + _psi(k) - np.mean([_psi(a + 1) for a in nx])
               - np.mean([_psi(b + 1) for b in ny]))


@pytest.fixture(scope="module")
def planted(spark):
    # Made-up data: the class depends on a, not on b; c is a permutation of row numbers.
    rng = np.random.default_rng(3)
    n = 600
    a = rng.permutation(n).astype(float) + rng.random(n) * 0.25
    b = rng.permutation(n).astype(float) * 1.5 + rng.random(n) * 0.3
    y = (a + rng.normal(0, 120, n) > n / 2).astype(int)
    y[:2] = [2, 3]                         # two one-row classes, which are dropped
    rows = [(float(a[i]), float(b[i]), int(y[i]), float(a[i] * 0.01 + b[i] * 0.002))
            for i in range(n)]
    return spark.createDataFrame(rows, "a double, b double, y int, t double"), a, b, y


def test_tree_laws(spark, small):
    rf = models.forest_importance(spark, small).collect()
    assert sum(r["importance"] for r in rf) == pytest.approx(1.0, abs=1e-9)
    assert all(r["importance"] >= 0 for r in rf)
    by_rank = sorted(rf, key=lambda r: r["rank"])
    assert by_rank[-1]["cumulative_importance"] == pytest.approx(1.0, abs=1e-9)
    cum = [r["cumulative_importance"] for r in by_rank]
    assert cum == sorted(cum)
    gb = models.boosted_importance(spark, small).collect()
    assert sum(r["importance"] for r in gb) == pytest.approx(1.0, abs=1e-9)
    assert {r["feature"] for r in sorted(gb, key=lambda r: r["rank"])[:2]} & {"sex", "pclass"}


def test_permutation_laws(spark, small):
    rows = models.permutation_importance(spark, small).collect()
    for r in rows:
        assert r["importance_min"] <= r["importance"] <= r["importance_max"]
        assert r["importance_std"] >= 0
        assert -1 <= r["importance_min"] and r["importance_max"] <= 1
    assert sorted(rows, key=lambda r: r["rank"])[0]["feature"] == "sex"


def test_rfe_laws(spark, small):
    rows = models.select_rfe(spark, small).collect()
    ranks = sorted(r["ranking"] for r in rows)
    kept = min(10, len(rows))
    assert ranks.count(1) == kept
    assert ranks[kept:] == list(range(2, len(rows) - kept + 2))
    assert all(r["selected"] == (r["ranking"] == 1) for r in rows)


def test_analyze_all_covers_six_methods(spark, small):
    rows = models.analyze_all(spark, small).collect()
    methods = {r["method"] for r in rows}
    assert methods == set(A.METHODS)
    for m in methods:
        ranks = sorted(r["rank"] for r in rows if r["method"] == m)
        assert ranks == list(range(1, len(ranks) + 1))
    for m in ("random_forest", "xgboost"):
        assert sum(r["importance"] for r in rows if r["method"] == m) == pytest.approx(1.0)


def test_model_free_recommendation(spark, small):
    rows = models.model_free_recommendation(spark, small).collect()
    ranks = sorted(r["final_rank"] for r in rows)
    assert ranks == list(range(1, len(rows) + 1))
    rec = [r for r in rows if r["recommended"]]
    assert len(rec) >= min(5, len(rows))
    assert all((r["confidence"] is None) == (not r["recommended"] or r["rank_std"] is None)
               for r in rows)

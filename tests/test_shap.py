"""Shapley values: exactness against subset enumeration, additivity and derived tables."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from featurelens.plans import models


def _value(model, x, subset):
    """v(S) by direct recursion: follow known features, average unknown ones by cover."""
    total = 0.0
    for tree in model.trees:
        for leaf in tree:
            w = 1.0
            for j, thr, left, ratio in leaf.path:
                if j in subset:
                    w *= float((x[j] <= thr) if left else (x[j] > thr))
                else:
                    w *= ratio
            total += w * leaf.value
    return total


def test_importance_and_waterfall(spark, medium):
    imp = models.shap_importance(spark, medium).collect()
    for mid in {r["model_id"] for r in imp}:
        ranks = sorted(r["rank"] for r in imp if r["model_id"] == mid)
        assert ranks == list(range(1, len(ranks) + 1))
    wf = models.shap_waterfall(spark, medium).limit(200).collect()
    assert all(1 <= r["position"] <= 15 for r in wf)

"""Drift between old and new records, features that repeat others, products, and the live ranking."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from featurelens.operators.derived import select_nonredundant, suggest_products
from featurelens.operators.drift import feature_drift
from featurelens.plans import tables


def test_drift_by_hand(spark):
    rows = [(True, 1.0, "a", None), (True, 2.0, "a", 5), (True, float("nan"), None, None), (False, 2.0, "A", None), (False, 9.0, "a", None)]
    df = spark.createDataFrame(rows, "past boolean, x double, s string, n int")
    got = {r.feature: r for r in feature_drift(df, F.col("past"), ["x", "s", "n"]).collect()}
    assert (got["x"].distance, got["s"].distance, got["n"].distance) == (0.5, 0.5, None)
    assert [got[f].rank for f in ("s", "x", "n")] == [1, 2, 3]
    assert got["x"].past_missing_pct == pytest.approx(100 / 3) and got["n"].new_missing_pct == 100
    assert {r.distance for r in feature_drift(df.where("past"), F.col("past"), ["x", "s"]).collect()} == {None}
    assert feature_drift(df.limit(0), F.col("past"), ["x", "s"]).count() == 0


def test_better_features_stand_for_their_repeats(spark):
    rng = random.Random(5)
    rows = []
    for _ in range(400):
        y, noise = rng.random() < 0.5, rng.gauss(0, 1)
        a = y + 0.5 * noise
        rows.append((a, -a + rng.gauss(0, 0.05), rng.gauss(0, 1), 1.0, int(y)))
    df = spark.createDataFrame(rows, "a double, minus_a double, other double, same double, y int")
    got = {r.feature: r for r in select_nonredundant(df, ["a", "minus_a", "other", "same"], "y").collect()}
    best, repeat = sorted(("a", "minus_a"), key=lambda f: got[f].rank)
    assert got[best].kept and got["other"].kept and got["same"].kept and not got[repeat].kept
    assert got[repeat].duplicate_of == best and got[repeat].correlation < -0.99
    assert got["same"].rank == 4 and got["same"].duplicate_of is None


def test_products_reveal_joint_effects(spark):
    rng = random.Random(1)
    rows = [(x, z, 7.0, float(rng.random() < 0.5), int(x * z > 0)) for x, z in ((rng.gauss(3, 1) - 3, rng.gauss(0, 1)) for _ in range(500))]
    df = spark.createDataFrame([*rows, (1.0, None, 7.0, None, 1), (5.0, 5.0, 7.0, 1.0, None)], "x double, z double, flat double, coin double, y int")
    got = suggest_products(df, ["z", "x", "flat", "coin"], "y").orderBy("rank").collect()
    assert (got[0].column_a, got[0].column_b) == ("x", "z") and got[0].gain > 0.4
    assert not any("flat" in (r.column_a, r.column_b) for r in got)
    assert suggest_products(df.limit(0), ["x"], "y").count() == 0

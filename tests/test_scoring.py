"""Correlation scorers and chart tables against reference SQL and closed forms."""

from __future__ import annotations

import math
import os
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from featurelens.functions.ranks import exact_quantiles
from featurelens.operators.scoring import correlation


def _normal_two_sided(t: float) -> float:
    return math.erfc(abs(t) / math.sqrt(2))


def test_ranges_keep_running_counts_exact(spark):
    from featurelens.functions.ranks import running_counts

    values = spark.range(3000).selectExpr("id % 2 AS k", "cast(floor(sqrt(id)) * 1000000 + id AS double) AS v")
    for buckets in (2, 10, 500):
        got = running_counts(values, "k", ["v"], buckets=buckets)
        assert got.where("_before != floor((v % 1000000) / 2)").count() == 0 and got.count() == 3000


def test_spearman_correlation_with_a_continuous_target(spark, monkeypatch):
    rng = np.random.default_rng(5)
    rows = pd.DataFrame({"a": rng.normal(size=500), "b": rng.integers(0, 4, 500).astype(float), "flat": 1.0})
    rows["y"] = rows["a"] + rows["b"] + rng.normal(size=500)
    expect = {f: np.corrcoef(rows[f].rank(), rows["y"].rank())[0, 1] for f in ("a", "b")} | {"flat": 0.0}
    df = spark.createDataFrame(rows)
    found = correlation.spearman_correlation(df, ["a", "b", "flat"], "y")
    # The ranks of a feature are summed where they are found, not joined to its values again.
    assert not re.search(r"Join \[[^\]]*\bx#", found._jdf.queryExecution().executedPlan().toString())
    assert {r["feature"]: r["spearman_corr"] for r in found.collect()} == pytest.approx(expect)
    monkeypatch.setattr(correlation, "BROADCAST_RANKS", 10)
    found = correlation.spearman_correlation(df, ["a", "b", "flat"], "y")
    assert {r["feature"]: r["spearman_corr"] for r in found.collect()} == pytest.approx(expect)


def test_quantiles_of_many_values_are_exact_and_write_none_of_them(spark):
    """Made-up columns: one with all values distinct, one with few values, one with two rows."""
    kept = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    rows = spark.range(120_000).select(F.explode(F.array(
        F.struct(F.lit("distinct").alias("k"), (F.pmod(F.col("id") * 7919, F.lit(120_000)) / 4.0).alias("v")),
        F.struct(F.lit("few").alias("k"), (F.col("id") % 3).cast("double").alias("v")),
        F.struct(F.when(F.col("id") < 2, "two").alias("k"), F.col("id").cast("double").alias("v")))).alias("c"))
    before = os.listdir(kept)
    found = exact_quantiles(rows.select("c.*").where("k IS NOT NULL"), "k", "v", [0.25, 0.5, 0.75]).collect()
    want = {"distinct": np.arange(120_000) / 4, "few": np.arange(120_000) % 3, "two": np.arange(2)}
    assert {r["k"]: tuple(r)[1:] for r in found} == {
        k: tuple(np.quantile(v, [0.25, 0.5, 0.75])) for k, v in want.items()}
    assert os.listdir(kept) == before

"""Score-table jobs against their reference SQL, over the generated run tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from featurelens.plans import runs, runs_sql
from featurelens.session import read_table
from featurelens.sources.score_store import ScoreStore
from tests.oracle import assert_matches, duck

CASES = [
    ("rank_features", runs_sql.RANK_FEATURES),
    ("normalize_importance", runs_sql.NORMALIZE_IMPORTANCE),
    ("consensus_ranking", runs_sql.CONSENSUS_RANKING),
    ("rank_agreement", runs_sql.RANK_AGREEMENT),
    ("select_top_k", runs_sql.SELECT_TOP_K),
    ("select_by_threshold", runs_sql.SELECT_BY_THRESHOLD),
    ("select_cumulative", runs_sql.SELECT_CUMULATIVE),
    ("recommend_features", runs_sql.RECOMMEND_FEATURES),
    ("confidence_tiers", runs_sql.CONFIDENCE_TIERS),
    ("drop_candidates", runs_sql.DROP_CANDIDATES),
    ("method_summary", runs_sql.METHOD_SUMMARY),
    ("top_features", runs_sql.TOP_FEATURES),
    ("rank_matrix", runs_sql.RANK_MATRIX),
    ("cumulative_curve", runs_sql.CUMULATIVE_CURVE),
    ("method_comparison", runs_sql.METHOD_COMPARISON),
    ("run_summary", runs_sql.RUN_SUMMARY),
    ("upsert_method_scores", runs_sql.UPSERT_METHOD_SCORES),
    ("batch_consensus_runs", runs_sql.BATCH_CONSENSUS_RUNS),
    ("export_importance", runs_sql.EXPORT_IMPORTANCE),
    ("export_feature_list", runs_sql.EXPORT_FEATURE_LIST),
    ("feature_stability", runs_sql.FEATURE_STABILITY),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, medium, name, sql):
    assert_matches(getattr(runs, name)(spark, medium), duck(medium), sql)


@pytest.mark.parametrize("name,sql", CASES[:10], ids=[c[0] for c in CASES[:10]])
def test_odd_tables(spark, data_root, name, sql):
    odd = f"{data_root}/odd"
    assert_matches(getattr(runs, name)(spark, odd), duck(odd), sql)


@pytest.fixture(scope="module")
def few_runs(spark, tmp_path_factory):
    """Three equal made-up runs of three features, whose results are worked out by hand."""
    folder = str(tmp_path_factory.mktemp("runs"))
    spark.sql("""
        SELECT id AS run_id, 'd' AS dataset, array('a', 'b', 'c') AS features, 2 AS target_n_features,
               CAST(NULL AS struct<correlation:double,mutual_info:double,random_forest:double,
                                   xgboost:double,permutation:double,shap:double>) AS weights
        FROM range(1, 4)""").write.parquet(f"{folder}/analysis_runs.parquet")
    scores = [("correlation", "a", 0.5, 0.5, 0.001), ("correlation", "b", 0.2, -0.2, 0.2),
              ("correlation", "c", 0.1, 0.1, 0.01), ("random_forest", "a", 0.6, None, None),
              ("random_forest", "b", 0.3, None, None), ("random_forest", "c", 0.1, None, None)]
    (spark.createDataFrame([(run, *s) for run in (1, 2, 3) for s in scores],
                           "run_id long, method string, feature string, importance double, "
                           "correlation double, p_value double")
     .selectExpr("*", "timestamp '2026-01-01' AS scored_at").write.parquet(f"{folder}/method_scores.parquet"))
    return folder


def test_explanations_by_hand(spark, few_runs):
    got = {r.feature: r for r in runs.feature_explanations(spark, few_runs).where("run_id = 1").collect()}
    assert got["a"].reasons == ["positive_correlation", "significant", "forest_rank"]
    assert got["b"].reasons == ["forest_rank"] and got["c"].reasons == ["significant", "forest_rank"]
    assert [got[f].score for f in "abc"] == [1.0, 0.45, 0.1833]
    assert got["b"].summary == "ranked #2 by the random forest"


def test_recommendation_summary_by_hand(spark, few_runs):
    r = runs.recommendation_summary(spark, few_runs).where("run_id = 1").first()
    assert (r.n_total, r.n_recommended, r.reduction_pct, r.n_high, r.n_medium, r.n_low) == (3, 2, 33.3, 2, 0, 0)
    assert r.top_feature == "a" and "Keeping 2 of 3 features (67% retained" in r.rationale


def test_analysis_state_by_hand(spark, few_runs):
    r = runs.export_analysis_state(spark, few_runs).where("run_id = 1").first()
    assert r.methods_used == ["correlation", "random_forest"]
    assert r.recommended_features == r.high_confidence == ["a", "b"] and r.medium_confidence == []
    assert [x.feature for x in r.aggregated_ranking] == ["a", "b", "c"]


def test_stopped_batch_goes_on_where_it_was(spark, few_runs, tmp_path):
    table = read_table(spark, few_runs, "analysis_runs")
    scores = read_table(spark, few_runs, "method_scores")
    fails = F.when(F.col("run_id") == 3, F.raise_error(F.lit("stopped")).cast("double")).otherwise(F.col("importance"))
    out = str(tmp_path / "decisions")
    with pytest.raises(Exception, match="stopped"):
        runs.run_batch_consensus(spark, table, scores.withColumn("importance", fails), out, runs_per_commit=1)
    written = {r.run_id for r in spark.read.parquet(out).select("run_id").distinct().collect()}
    assert written and 3 not in written
    result = runs.run_batch_consensus(spark, table, scores, out, runs_per_commit=1)
    assert {r.run_id: r["count"] for r in result.groupBy("run_id").count().collect()} == {1: 3, 2: 3, 3: 3}


def test_merge_writes_its_own_batch_only(spark, few_runs, tmp_path):
    table = read_table(spark, few_runs, "analysis_runs")
    scores = read_table(spark, few_runs, "method_scores")
    store = ScoreStore(spark, str(tmp_path / "scores"))
    assert store.read().count() == 0
    store.merge(scores, table)
    before = {f: f.stat().st_mtime_ns for f in (tmp_path / "scores").glob("*.parquet")}
    later = (scores.where("run_id = 1 AND feature = 'a'").withColumn("importance", F.lit(0.9))
             .withColumn("scored_at", F.expr("timestamp '2026-02-01'")))
    for batch in (later, scores, later):
        store.merge(batch, table)
    assert all(f.stat().st_mtime_ns == t for f, t in before.items())
    got = store.read()
    assert got.count() == 18 and got.where("importance = 0.9").count() == 2


def test_score_table_and_decisions_go_on_in_the_same_folder(spark, few_runs, tmp_path):
    scores, decisions = str(tmp_path / "scores"), str(tmp_path / "decisions")
    first = runs.upsert_method_scores(spark, few_runs, scores).collect()
    held = spark.read.parquet(scores).count()
    assert sorted(runs.upsert_method_scores(spark, few_runs, scores).collect()) == sorted(first)
    assert spark.read.parquet(scores).count() == held == 18

    assert runs.batch_consensus_runs(spark, few_runs, decisions).count() == 9
    files = set((tmp_path / "decisions").rglob("*.parquet"))
    assert runs.batch_consensus_runs(spark, few_runs, decisions).count() == 9
    assert set((tmp_path / "decisions").rglob("*.parquet")) == files

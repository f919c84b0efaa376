"""Reference SQL (DuckDB dialect) for the score-table jobs in :mod:`featurelens.plans.runs`.

Each constant states, over the raw ``analysis_runs`` and ``method_scores`` views, what the
job of the same name returns. The tests run them in DuckDB and compare with Spark.
"""

# Current scores: valid submissions, latest per (run, method, feature), larger importance
# on equal time; plus the run feature lists, methods that ran and normalised weights.
_BASE = """
WITH feats AS (
  SELECT DISTINCT run_id, f AS feature
  FROM (SELECT run_id, unnest(features) AS f FROM analysis_runs) WHERE f IS NOT NULL),
valid AS (
  SELECT s.* FROM method_scores s
  WHERE s.importance IS NOT NULL
    AND s.method IN ('correlation','mutual_info','random_forest','xgboost','permutation','shap')
    AND EXISTS (SELECT 1 FROM feats f WHERE f.run_id = s.run_id AND f.feature = s.feature)),
cur AS (
  SELECT run_id, method, feature, importance, correlation, p_value, scored_at FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, method, feature
                                 ORDER BY scored_at DESC, importance DESC,
                                          correlation DESC, p_value DESC) AS rn
    FROM valid) WHERE rn = 1),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY run_id, method
                                    ORDER BY importance DESC, feature) AS INTEGER) AS rank,
         CASE WHEN max(importance) OVER (PARTITION BY run_id, method) > 0
              THEN importance / max(importance) OVER (PARTITION BY run_id, method)
              ELSE 0.0 END AS normalized
  FROM cur),
ran AS (SELECT DISTINCT run_id, method FROM cur),
w_raw AS (
  SELECT r.run_id, m.method, 1.0 AS weight FROM analysis_runs r JOIN ran m USING (run_id)
  WHERE r.weights IS NULL
  UNION ALL
  SELECT run_id, method, weight FROM (
    SELECT run_id, unnest([
      {'method': 'correlation', 'weight': weights.correlation},
      {'method': 'mutual_info', 'weight': weights.mutual_info},
      {'method': 'random_forest', 'weight': weights.random_forest},
      {'method': 'xgboost', 'weight': weights.xgboost},
      {'method': 'permutation', 'weight': weights.permutation},
      {'method': 'shap', 'weight': weights.shap}], recursive := true)
    FROM analysis_runs WHERE weights IS NOT NULL) WHERE weight IS NOT NULL),
w AS (
  SELECT run_id, method, weight / sum(weight) OVER (PARTITION BY run_id) AS weight
  FROM w_raw QUALIFY sum(weight) OVER (PARTITION BY run_id) <> 0),
scored AS (SELECT DISTINCT run_id FROM cur WHERE run_id IN (SELECT run_id FROM w)),
contrib AS (
  SELECT k.run_id, k.feature, sum(w.weight * k.normalized) AS score
  FROM ranked k JOIN w USING (run_id, method) GROUP BY ALL),
consensus AS (
  SELECT f.run_id, f.feature, coalesce(c.score, 0.0) AS weighted_score,
         CAST(row_number() OVER (PARTITION BY f.run_id
                                 ORDER BY coalesce(c.score, 0.0) DESC, f.feature) AS INTEGER)
           AS final_rank
  FROM feats f JOIN scored USING (run_id) LEFT JOIN contrib c USING (run_id, feature)),
wranks AS (
  SELECT k.run_id, k.feature, k.method, k.rank FROM ranked k
  WHERE (k.run_id, k.method) IN (SELECT run_id, method FROM w)),
agreement AS (
  SELECT c.run_id, c.feature, c.weighted_score, c.final_rank,
    max(CASE WHEN r.method = 'correlation' THEN r.rank END) AS correlation_rank,
    max(CASE WHEN r.method = 'mutual_info' THEN r.rank END) AS mutual_info_rank,
    max(CASE WHEN r.method = 'random_forest' THEN r.rank END) AS random_forest_rank,
    max(CASE WHEN r.method = 'xgboost' THEN r.rank END) AS xgboost_rank,
    max(CASE WHEN r.method = 'permutation' THEN r.rank END) AS permutation_rank,
    max(CASE WHEN r.method = 'shap' THEN r.rank END) AS shap_rank,
    sum(r.rank)::BIGINT / count(r.rank) AS avg_rank,
    CASE WHEN count(r.rank) > 1 THEN sqrt(
      (count(r.rank) * sum(r.rank::BIGINT * r.rank) - sum(r.rank::BIGINT) ^ 2)::DOUBLE
      / (count(r.rank) * (count(r.rank) - 1))) END AS rank_std
  FROM consensus c JOIN (
    SELECT run_id, feature, method, rank FROM wranks
    UNION ALL SELECT run_id, feature, 'final', final_rank FROM consensus) r
  USING (run_id, feature)
  GROUP BY c.run_id, c.feature, c.weighted_score, c.final_rank),
rec AS (
  SELECT c.run_id, c.feature, c.final_rank,
    c.final_rank <= coalesce(r.target_n_features,
      CASE WHEN sum(c.weighted_score) OVER (PARTITION BY c.run_id) > 0
           THEN greatest(5, least(1 + count(*) FILTER (WHERE s.share <= 0.95)
                                    OVER (PARTITION BY c.run_id),
                                  count(*) OVER (PARTITION BY c.run_id)))
           ELSE least(10, count(*) OVER (PARTITION BY c.run_id)) END) AS recommended
  FROM consensus c JOIN analysis_runs r USING (run_id)
  JOIN (SELECT run_id, feature,
          sum(weighted_score) OVER (PARTITION BY run_id ORDER BY final_rank
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
          / sum(weighted_score) OVER (PARTITION BY run_id) AS share
        FROM consensus) s USING (run_id, feature)),
tiers AS (
  SELECT r.run_id, r.feature, r.final_rank, a.rank_std,
    CASE WHEN a.rank_std IS NULL THEN NULL WHEN a.rank_std < 3 THEN 'high'
         WHEN a.rank_std < 6 THEN 'medium' ELSE 'low' END AS confidence
  FROM rec r JOIN agreement a USING (run_id, feature) WHERE r.recommended)
"""

RANK_FEATURES = _BASE + "SELECT run_id, method, feature, importance, rank FROM ranked"

NORMALIZE_IMPORTANCE = _BASE + \
    "SELECT run_id, method, feature, importance, normalized FROM ranked"

CONSENSUS_RANKING = _BASE + "SELECT * FROM consensus"

RANK_AGREEMENT = _BASE + "SELECT * FROM agreement"

UPSERT_METHOD_SCORES = _BASE + "SELECT * FROM cur"

SELECT_TOP_K = _BASE + """
SELECT run_id, method, feature, importance, rank FROM ranked WHERE importance >= 0.01
QUALIFY row_number() OVER (PARTITION BY run_id, method ORDER BY rank) <= 10"""

SELECT_BY_THRESHOLD = _BASE + """
SELECT run_id, method, feature, importance FROM ranked
QUALIFY importance >= 0.05 * max(importance) OVER (PARTITION BY run_id, method)"""

SELECT_CUMULATIVE = _BASE + """
, s AS (
  SELECT run_id, method, feature, importance, rank AS position,
    sum(importance) OVER (PARTITION BY run_id, method) AS total,
    sum(importance) OVER (PARTITION BY run_id, method ORDER BY rank
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
  FROM ranked)
SELECT run_id, method, feature, importance, position,
  CASE WHEN total = 0 THEN NULL ELSE running / total END AS cumulative_share
FROM s WHERE (total = 0 AND position <= 5)
   OR (total <> 0 AND (running / total <= 0.95 OR position = 1))"""

RECOMMEND_FEATURES = _BASE + "SELECT * FROM rec"

CONFIDENCE_TIERS = _BASE + "SELECT * FROM tiers"

DROP_CANDIDATES = _BASE + """
SELECT c.run_id, c.feature, c.weighted_score, r.recommended
FROM consensus c JOIN rec r USING (run_id, feature) WHERE c.weighted_score < 0.1"""

METHOD_SUMMARY = _BASE + """
SELECT run_id, method, CAST(count(*) AS INTEGER) AS feature_count,
  arg_min(feature, rank) AS top_feature, max(importance) AS max_importance
FROM ranked GROUP BY ALL"""

TOP_FEATURES = _BASE + """
SELECT run_id, final_rank, feature, weighted_score, round(avg_rank, 1) AS avg_rank,
  round(rank_std, 2) AS rank_std FROM agreement WHERE final_rank <= 20"""

RANK_MATRIX = _BASE + """
SELECT * FROM (
  SELECT run_id, feature, 'correlation' AS method, correlation_rank AS rank FROM agreement
   WHERE final_rank <= 15
  UNION ALL SELECT run_id, feature, 'mutual_info', mutual_info_rank FROM agreement
   WHERE final_rank <= 15
  UNION ALL SELECT run_id, feature, 'random_forest', random_forest_rank FROM agreement
   WHERE final_rank <= 15
  UNION ALL SELECT run_id, feature, 'xgboost', xgboost_rank FROM agreement
   WHERE final_rank <= 15
  UNION ALL SELECT run_id, feature, 'permutation', permutation_rank FROM agreement
   WHERE final_rank <= 15
  UNION ALL SELECT run_id, feature, 'shap', shap_rank FROM agreement WHERE final_rank <= 15
  UNION ALL SELECT run_id, feature, 'final', final_rank FROM agreement
   WHERE final_rank <= 15)
WHERE rank IS NOT NULL"""

CUMULATIVE_CURVE = _BASE + """
, s AS (
  SELECT run_id, final_rank AS position, feature, weighted_score,
    CASE WHEN sum(weighted_score) OVER (PARTITION BY run_id) > 0
         THEN sum(weighted_score) OVER (PARTITION BY run_id ORDER BY final_rank
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
              / sum(weighted_score) OVER (PARTITION BY run_id)
         ELSE 0.0 END AS cumulative_share,
    count(*) OVER (PARTITION BY run_id) AS p
  FROM consensus),
t AS (
  SELECT *, CAST(count(*) FILTER (WHERE cumulative_share <= 0.95)
                   OVER (PARTITION BY run_id) AS INTEGER) AS n_within FROM s)
SELECT run_id, position, feature, weighted_score, cumulative_share, n_within,
  CAST(least(n_within + 1, p) AS INTEGER) AS n_needed,
  100.0 * (1 - least(n_within + 1, p) / p) AS reduction_pct
FROM t"""

METHOD_COMPARISON = _BASE + """
, cands AS (
  SELECT run_id, feature, min(rank) AS best FROM ranked WHERE rank <= 15 GROUP BY ALL),
kept AS (
  SELECT run_id, feature FROM cands
  QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY best, feature) <= 15)
SELECT k.run_id, k.feature, m.method, coalesce(r.normalized, 0.0) AS normalized
FROM kept k JOIN ran m USING (run_id)
LEFT JOIN ranked r ON r.run_id = k.run_id AND r.feature = k.feature AND r.method = m.method"""

RUN_SUMMARY = _BASE + """
, d AS (SELECT r.run_id, r.feature, r.recommended, t.confidence
        FROM rec r LEFT JOIN tiers t USING (run_id, feature)),
g AS (
  SELECT run_id, CAST(count(*) AS INTEGER) AS n_features,
    CAST(count(*) FILTER (WHERE recommended) AS INTEGER) AS n_recommended,
    CAST(count(*) FILTER (WHERE confidence = 'high') AS INTEGER) AS n_high,
    CAST(count(*) FILTER (WHERE confidence = 'medium') AS INTEGER) AS n_medium,
    CAST(count(*) FILTER (WHERE confidence = 'low') AS INTEGER) AS n_low
  FROM d GROUP BY run_id)
SELECT g.run_id, CAST((SELECT count(*) FROM ran WHERE ran.run_id = g.run_id) AS INTEGER)
    AS n_methods, n_features, n_recommended,
  n_high, 100.0 * n_high / nullif(n_recommended, 0) AS pct_high,
  n_medium, 100.0 * n_medium / nullif(n_recommended, 0) AS pct_medium,
  n_low, 100.0 * n_low / nullif(n_recommended, 0) AS pct_low
FROM g"""

BATCH_CONSENSUS_RUNS = _BASE + """
SELECT a.run_id, a.feature, a.weighted_score, a.final_rank, a.rank_std, r.recommended,
  t.confidence, a.weighted_score < 0.1 AS drop_candidate
FROM agreement a JOIN rec r USING (run_id, feature)
LEFT JOIN tiers t USING (run_id, feature)"""

EXPORT_IMPORTANCE = RANK_AGREEMENT

EXPORT_FEATURE_LIST = _BASE + """
SELECT run_id, CAST(row_number() OVER (PARTITION BY run_id ORDER BY final_rank) AS INTEGER)
    AS rank, feature,
  CASE confidence WHEN 'high' THEN 'High Confidence' WHEN 'medium' THEN 'Medium Confidence'
       ELSE 'Low Confidence' END AS category
FROM tiers"""

FEATURE_STABILITY = _BASE + """
SELECT r.dataset, c.feature, CAST(count(*) AS INTEGER) AS n_runs,
  avg(c.final_rank) AS mean_rank, stddev_samp(c.final_rank) AS rank_std,
  min(c.final_rank) AS best_rank, max(c.final_rank) AS worst_rank,
  avg(CASE WHEN x.recommended THEN 1.0 ELSE 0.0 END) AS recommended_share
FROM consensus c JOIN rec x USING (run_id, feature) JOIN analysis_runs r USING (run_id)
GROUP BY r.dataset, c.feature"""

"""Per-method scores → consensus ranking, rank agreement, explanations and recommendations.

Every function works on many analysis runs at once: scores are a long table
``(run_id, method, feature, importance, ...)`` and each window is partitioned by run (and
method), so a run's rows never leave one task while different runs spread over the cluster.
A run holds at most a few hundred features, so no window partition grows with the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The scoring methods, in the order reports list them.
METHODS = ["correlation", "mutual_info", "random_forest", "xgboost", "permutation", "shap"]

SHARE_THRESHOLD = 0.95
DROP_THRESHOLD = 0.1


# ---------------------------------------------------------------------------------------
# Current scores
# ---------------------------------------------------------------------------------------

def run_features(runs: DataFrame) -> DataFrame:
    """``(run_id, feature, position)``: distinct feature names of each run, first place kept."""
    exploded = runs.select("run_id", F.posexplode("features").alias("pos", "feature"))
    return (exploded.where(F.col("feature").isNotNull())
            .groupBy("run_id", "feature").agg(F.min("pos").alias("position")))


def valid_scores(scores: DataFrame, runs: DataFrame) -> DataFrame:
    """Score submissions that may enter the current table.

    Drops rows with a null importance, an unknown method (exact lower-case match) or a
    feature missing from the run's feature list.
    """
    feats = run_features(runs).select("run_id", "feature")
    return (scores.where(F.col("importance").isNotNull() & F.col("method").isin(METHODS))
            .join(feats, ["run_id", "feature"], "left_semi"))


def latest_scores(submissions: DataFrame) -> DataFrame:
    """One row per ``(run_id, method, feature)``: the latest submission wins.

    On equal ``scored_at`` the larger importance wins, so identical repeats collapse and the
    result does not depend on arrival order. ``max`` over a struct is a plain aggregate with
    a map-side partial step, so a key that is submitted very often still shuffles one row
    per task.
    """
    best = F.max(F.struct("scored_at", "importance", "correlation", "p_value")).alias("b")
    return (submissions.groupBy("run_id", "method", "feature").agg(best)
            .select("run_id", "method", "feature", "b.importance", "b.correlation",
                    "b.p_value", "b.scored_at"))


def current_scores(scores: DataFrame, runs: DataFrame) -> DataFrame:
    """The current score table: valid submissions reduced to the latest per key."""
    return latest_scores(valid_scores(scores, runs))


# ---------------------------------------------------------------------------------------
# Per-method ranking and normalisation
# ---------------------------------------------------------------------------------------

def _by_method() -> Window:
    return Window.partitionBy("run_id", "method")


def _importance_order() -> Window:
    return _by_method().orderBy(F.col("importance").desc(), F.col("feature").asc())


def rank_features(current: DataFrame) -> DataFrame:
    """Rank each method's features by importance, ties by feature name, from 1 without gaps."""
    return current.withColumn("rank", F.row_number().over(_importance_order()))


def normalize_importance(current: DataFrame) -> DataFrame:
    """Importance over the method's maximum in the run; 0 for all when that maximum is <= 0."""
    mx = F.max("importance").over(_by_method())
    return current.withColumn(
        "normalized",
        F.when(mx > 0, F.try_divide(F.col("importance"), mx)).otherwise(F.lit(0.0)))


# ---------------------------------------------------------------------------------------
# Consensus
# ---------------------------------------------------------------------------------------

def methods_ran(current: DataFrame) -> DataFrame:
    """``(run_id, method)`` for every method with at least one current score."""
    return current.select("run_id", "method").distinct()


def method_weights(runs: DataFrame, current: DataFrame) -> DataFrame:
    """``(run_id, method, weight)`` normalised to sum 1 per run.

    Without custom weights each method that ran weighs 1. With custom weights every
    non-null field counts, including methods that never ran, so their share is lost (the
    total still includes them). Runs whose total is 0 get no rows.
    """
    ran = methods_ran(current)
    custom = (runs.where(F.col("weights").isNotNull())
              .select("run_id", F.explode(F.array(*[
                  F.struct(F.lit(m).alias("method"), F.col("weights")[m].alias("weight"))
                  for m in METHODS])).alias("w"))
              .select("run_id", "w.method", "w.weight")
              .where(F.col("weight").isNotNull()))
    equal = (ran.join(runs.where(F.col("weights").isNull()).select("run_id"), "run_id")
             .withColumn("weight", F.lit(1.0)))
    weights = custom.unionByName(equal)
    total = F.sum("weight").over(Window.partitionBy("run_id"))
    return (weights.withColumn("total", total).where(F.col("total") != 0)
            .select("run_id", "method", F.try_divide(F.col("weight"), F.col("total")).alias("weight")))


def consensus_ranking(current: DataFrame, runs: DataFrame) -> DataFrame:
    """``(run_id, feature, weighted_score, final_rank)`` for every run with scores.

    weighted_score sums weight × normalised importance over the methods that ran and carry
    a weight; a method that lacks a feature adds 0. final_rank orders by weighted_score
    descending, ties by feature name.
    """
    weights = method_weights(runs, current)
    contrib = (normalize_importance(current)
               .join(weights, ["run_id", "method"])
               .groupBy("run_id", "feature")
               .agg(F.sum(F.col("weight") * F.col("normalized")).alias("score")))
    scored_runs = weights.select("run_id").distinct().join(
        current.select("run_id").distinct(), "run_id")
    feats = run_features(runs).select("run_id", "feature").join(scored_runs, "run_id")
    out = (feats.join(contrib, ["run_id", "feature"], "left")
           .select("run_id", "feature",
                   F.coalesce("score", F.lit(0.0)).alias("weighted_score")))
    order = Window.partitionBy("run_id").orderBy(F.col("weighted_score").desc(),
                                                 F.col("feature").asc())
    return out.withColumn("final_rank", F.row_number().over(order))


def rank_agreement(current: DataFrame, runs: DataFrame,
                   consensus: DataFrame | None = None) -> DataFrame:
    """Consensus rows with each method's rank, and the mean and sample std of all ranks.

    ``<method>_rank`` is null when the method did not run, carries no weight or lacks the
    feature. final_rank counts as one more rank in avg_rank and rank_std; rank_std is null
    when only one rank exists.
    """
    if consensus is None:
        consensus = consensus_ranking(current, runs)
    weighted = method_weights(runs, current).select("run_id", "method")
    ranks = (rank_features(current).join(weighted, ["run_id", "method"], "left_semi")
             .select("run_id", "feature", "method", "rank"))
    finals = consensus.select("run_id", "feature", F.lit("final").alias("method"),
                              F.col("final_rank").alias("rank"))
    long = ranks.unionByName(finals).join(
        consensus.select("run_id", "feature"), ["run_id", "feature"], "left_semi")
    agg = long.groupBy("run_id", "feature").agg(
        *[F.max(F.when(F.col("method") == m, F.col("rank"))).alias(f"{m}_rank")
          for m in METHODS],
        F.count("rank").alias("_n"), F.sum(F.col("rank").cast("long")).alias("_s"),
        F.sum(F.col("rank").cast("long") * F.col("rank")).alias("_ss"))
    # Ranks are integers, so the spread comes from exact integer sums: a sample standard
    # deviation of exactly 3 or 6 is exactly that, whatever the aggregation order.
    n, s_, ss = F.col("_n"), F.col("_s"), F.col("_ss")
    agg = agg.withColumn("avg_rank", s_ / n).withColumn(
        "rank_std", F.when(n > 1, F.sqrt((n * ss - s_ * s_).cast("double") / (n * (n - 1)))))
    return (consensus.join(agg, ["run_id", "feature"])
            .select("run_id", "feature", "weighted_score", "final_rank",
                    *[F.col(f"{m}_rank").cast("int").alias(f"{m}_rank") for m in METHODS],
                    "avg_rank", "rank_std"))


# ---------------------------------------------------------------------------------------
# Explanations
# ---------------------------------------------------------------------------------------

def feature_explanations(current: DataFrame, runs: DataFrame, top_n: int = 15,
                         consensus: DataFrame | None = None) -> DataFrame:
    """Reasons each method gives for the run's top features, with a one-line summary.

    Reason codes, in order, each only when its method scored the feature:
    positive/negative_correlation (|r| > 0.3), significant (p < 0.05),
    high_mutual_information (MI > 0.1), forest_rank, boosting_rank and shap_rank
    (the method ranks the feature in its top 10).
    """
    if consensus is None:
        consensus = consensus_ranking(current, runs)
    ranked = rank_features(current)
    per = ranked.groupBy("run_id", "feature").agg(
        F.max(F.when(F.col("method") == "correlation", F.col("correlation"))).alias("r"),
        F.max(F.when(F.col("method") == "correlation", F.col("p_value"))).alias("p"),
        F.max(F.when(F.col("method") == "correlation", F.lit(True))).alias("has_corr"),
        F.max(F.when(F.col("method") == "mutual_info", F.col("importance"))).alias("mi"),
        F.max(F.when(F.col("method") == "random_forest", F.col("rank"))).alias("rf_rank"),
        F.max(F.when(F.col("method") == "xgboost", F.col("rank"))).alias("xgb_rank"),
        F.max(F.when(F.col("method") == "shap", F.col("rank"))).alias("shap_rank"),
        F.max(F.when(F.col("method") == "shap", F.col("importance"))).alias("shap_imp"))

    def reason(cond: Column, code: str, text: Column) -> Column:
        return F.when(cond, F.struct(F.lit(code).alias("code"), text.alias("text")))

    r, p = F.col("r"), F.col("p")
    reasons = F.array_compact(F.array(
        reason(F.col("has_corr") & (F.abs(r) > 0.3) & (r > 0), "positive_correlation",
               F.format_string("strong positive correlation with the target (r = %.3f)", r)),
        reason(F.col("has_corr") & (F.abs(r) > 0.3) & (r < 0), "negative_correlation",
               F.format_string("strong negative correlation with the target (r = %.3f)", r)),
        reason(F.col("has_corr") & (p < 0.05), "significant",
               F.lit("statistically significant relationship (p < 0.05)")),
        reason(F.col("mi") > 0.1, "high_mutual_information",
               F.format_string("high mutual information (%.3f nats)", F.col("mi"))),
        reason(F.col("rf_rank") <= 10, "forest_rank",
               F.format_string("ranked #%d by the random forest", F.col("rf_rank"))),
        reason(F.col("xgb_rank") <= 10, "boosting_rank",
               F.format_string("ranked #%d by gradient boosting", F.col("xgb_rank"))),
        reason(F.col("shap_rank") <= 10, "shap_rank",
               F.format_string("large Shapley contribution (mean |SHAP| = %.4f)",
                               F.col("shap_imp"))),
    ))
    generic = F.lit("contributes to the prediction in combination with other features")
    top = consensus.where(F.col("final_rank") <= top_n)
    return (top.join(per, ["run_id", "feature"], "left")
            .withColumn("rs", reasons)
            .select("run_id", "feature", F.col("final_rank").alias("rank"),
                    F.round("weighted_score", 4).alias("score"),
                    F.transform("rs", lambda x: x["code"]).alias("reasons"),
                    F.when(F.size("rs") > 0,
                           F.array_join(F.transform(F.slice("rs", 1, 3),
                                                    lambda x: x["text"]), "; "))
                    .otherwise(generic).alias("summary")))


# ---------------------------------------------------------------------------------------
# Recommendation
# ---------------------------------------------------------------------------------------

def _running_share(score: str = "weighted_score", order: str = "final_rank") -> Column:
    w = Window.partitionBy("run_id").orderBy(order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    total = F.sum(score).over(Window.partitionBy("run_id"))
    return F.try_divide(F.sum(score).over(w), total)


def recommend_features(consensus: DataFrame, runs: DataFrame) -> DataFrame:
    """Mark the best m features of each run by final rank.

    m is the run's ``target_n_features`` when given; otherwise the number of features whose
    running share of the total weighted score is <= 95%, plus one, at least 5 and at most
    the feature count; with a non-positive total, min(10, p).
    """
    by_run = Window.partitionBy("run_id")
    total = F.sum("weighted_score").over(by_run)
    share = _running_share()
    within = F.sum(F.when(F.col("share") <= SHARE_THRESHOLD, 1).otherwise(0)).over(by_run)
    p = F.count(F.lit(1)).over(by_run)
    automatic = F.when(F.col("total") > 0,
                       F.greatest(F.lit(5), F.least(F.col("within") + 1, F.col("p")))) \
        .otherwise(F.least(F.lit(10), F.col("p")))
    return (consensus.join(runs.select("run_id", "target_n_features"), "run_id", "left")
            .withColumn("total", total).withColumn("share", share)
            .withColumn("within", within).withColumn("p", p)
            .withColumn("m", F.coalesce(F.col("target_n_features"), automatic))
            .select("run_id", "feature", "final_rank",
                    (F.col("final_rank") <= F.col("m")).alias("recommended")))


def tier(rank_std: Column) -> Column:
    """Confidence tier from the spread of a feature's ranks across methods."""
    return (F.when(rank_std.isNull(), F.lit(None).cast("string"))
            .when(rank_std < 3, "high").when(rank_std < 6, "medium").otherwise("low"))


def confidence_tiers(recommended: DataFrame, agreement: DataFrame) -> DataFrame:
    """high / medium / low confidence for each recommended feature."""
    return (recommended.where("recommended")
            .join(agreement.select("run_id", "feature", "rank_std"), ["run_id", "feature"])
            .select("run_id", "feature", "final_rank", "rank_std",
                    tier(F.col("rank_std")).alias("confidence")))


def drop_candidates(consensus: DataFrame, recommended: DataFrame) -> DataFrame:
    """Features whose weighted score is below 0.1, recommended or not."""
    return (consensus.where(F.col("weighted_score") < DROP_THRESHOLD)
            .join(recommended.select("run_id", "feature", "recommended"),
                  ["run_id", "feature"])
            .select("run_id", "feature", "weighted_score", "recommended"))


def feature_decisions(current: DataFrame, runs: DataFrame) -> DataFrame:
    """Everything known about each (run, feature): consensus, agreement and decisions."""
    consensus = consensus_ranking(current, runs)
    agreement = rank_agreement(current, runs, consensus)
    rec = recommend_features(consensus, runs)
    return (agreement.join(rec.select("run_id", "feature", "recommended"),
                           ["run_id", "feature"])
            .withColumn("confidence", F.when(F.col("recommended"), tier(F.col("rank_std"))))
            .withColumn("drop_candidate", F.col("weighted_score") < DROP_THRESHOLD))


def recommendation_summary(decisions: DataFrame) -> DataFrame:
    """One row per run: counts, reduction, tiers, top feature and a plain-language rationale."""
    conf = F.col("confidence")
    agg = decisions.groupBy("run_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_total"),
        F.count_if("recommended").cast("int").alias("n_recommended"),
        F.count_if(conf == "high").cast("int").alias("n_high"),
        F.count_if(conf == "medium").cast("int").alias("n_medium"),
        F.count_if(conf == "low").cast("int").alias("n_low"),
        F.count_if("drop_candidate").cast("int").alias("n_drop_candidates"),
        F.min_by("feature", "final_rank").alias("top_feature"))
    share = F.col("n_recommended") / F.col("n_total")
    out = (agg.withColumn("reduction_pct", F.round((1 - share) * 100, 1))
           .withColumn("retention_pct", F.round(share * 100, 0).cast("int")))
    rationale = F.format_string(
        "Keeping %d of %d features (%d%% retained, %.1f%% fewer). "
        "%d recommended features have high confidence and %d medium confidence; "
        "%s ranks first.",
        "n_recommended", "n_total", "retention_pct", "reduction_pct",
        "n_high", "n_medium", "top_feature")
    return out.select("run_id", "n_total", "n_recommended", "reduction_pct", "retention_pct",
                      "n_high", "n_medium", "n_low", "n_drop_candidates", "top_feature",
                      rationale.alias("rationale"))


# ---------------------------------------------------------------------------------------
# Selectors over score tables
# ---------------------------------------------------------------------------------------

def select_top_k(ranked: DataFrame, k: int = 10, min_importance: float = 0.01) -> DataFrame:
    """Per run and method: importance >= the floor, then the k best by rank."""
    w = _by_method().orderBy("rank")
    return (ranked.where(F.col("importance") >= min_importance)
            .withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= k)
            .select("run_id", "method", "feature", "importance", "rank"))


def select_by_threshold(current: DataFrame, threshold: float = 0.05) -> DataFrame:
    """Per run and method: rows whose importance reaches threshold × the maximum."""
    mx = F.max("importance").over(_by_method())
    return (current.withColumn("_max", mx)
            .where(F.col("importance") >= F.lit(threshold) * F.col("_max"))
            .select("run_id", "method", "feature", "importance"))


def select_cumulative(current: DataFrame, threshold: float = SHARE_THRESHOLD) -> DataFrame:
    """Leading features whose running share of the total stays within the threshold.

    The feature that crosses the threshold is left out; at least the first one is kept,
    and the first five when the total is 0 (cumulative_share is then null).
    """
    order = _importance_order()
    running = F.sum("importance").over(order.rowsBetween(Window.unboundedPreceding,
                                                          Window.currentRow))
    total = F.sum("importance").over(_by_method())
    df = (current.withColumn("position", F.row_number().over(order))
          .withColumn("_total", total)
          .withColumn("cumulative_share",
                      F.when(F.col("_total") == 0, F.lit(None).cast("double"))
                      .otherwise(F.try_divide(running, F.col("_total")))))
    keep = F.when(F.col("_total") == 0, F.col("position") <= 5).otherwise(
        (F.col("cumulative_share") <= threshold) | (F.col("position") == 1))
    return (df.where(keep)
            .select("run_id", "method", "feature", "importance", "position",
                    "cumulative_share"))


# ---------------------------------------------------------------------------------------
# Report tables
# ---------------------------------------------------------------------------------------

def top_features(agreement: DataFrame, top_n: int = 20) -> DataFrame:
    """The top consensus features of each run with rounded agreement figures."""
    return (agreement.where(F.col("final_rank") <= top_n)
            .select("run_id", "final_rank", "feature", "weighted_score",
                    F.round("avg_rank", 1).alias("avg_rank"),
                    F.round("rank_std", 2).alias("rank_std")))


def method_comparison(current: DataFrame, top_n: int = 15) -> DataFrame:
    """Normalised score per method for the features any method ranks in its top n.

    Candidates are ordered by their best rank over methods, then by name, and cut to n.
    """
    ranked = rank_features(normalize_importance(current))
    cands = (ranked.where(F.col("rank") <= top_n)
             .groupBy("run_id", "feature").agg(F.min("rank").alias("best")))
    order = Window.partitionBy("run_id").orderBy("best", "feature")
    kept = (cands.withColumn("_n", F.row_number().over(order))
            .where(F.col("_n") <= top_n).select("run_id", "feature"))
    grid = kept.join(methods_ran(current), "run_id")
    return (grid.join(ranked.select("run_id", "feature", "method", "normalized"),
                      ["run_id", "feature", "method"], "left")
            .select("run_id", "feature", "method",
                    F.coalesce("normalized", F.lit(0.0)).alias("normalized")))


def cumulative_curve(consensus: DataFrame, threshold: float = SHARE_THRESHOLD) -> DataFrame:
    """Running share of the consensus score by position, and how many features reach 95%."""
    by_run = Window.partitionBy("run_id")
    total = F.sum("weighted_score").over(by_run)
    share = F.when(F.col("_total") > 0, _running_share()).otherwise(F.lit(0.0))
    df = (consensus.withColumn("_total", total).withColumn("cumulative_share", share)
          .withColumn("_p", F.count(F.lit(1)).over(by_run))
          .withColumn("n_within", F.sum(F.when(F.col("cumulative_share") <= threshold, 1)
                                        .otherwise(0)).over(by_run).cast("int")))
    n_needed = F.least(F.col("n_within") + 1, F.col("_p")).cast("int")
    return (df.withColumn("n_needed", n_needed)
            .select("run_id", F.col("final_rank").alias("position"), "feature",
                    "weighted_score", "cumulative_share", "n_within", "n_needed",
                    (100.0 * (1 - F.col("n_needed") / F.col("_p"))).alias("reduction_pct")))


def rank_matrix(agreement: DataFrame, top_n: int = 15) -> DataFrame:
    """Feature × method rank grid for each run's top consensus features, final rank included."""
    cols = [(m, F.col(f"{m}_rank")) for m in METHODS] + [("final", F.col("final_rank"))]
    cells = F.explode(F.array(*[F.struct(F.lit(m).alias("method"),
                                         c.cast("int").alias("rank")) for m, c in cols]))
    return (agreement.where(F.col("final_rank") <= top_n)
            .select("run_id", "feature", cells.alias("c"))
            .select("run_id", "feature", "c.method", "c.rank")
            .where(F.col("rank").isNotNull()))


def run_summary(current: DataFrame, decisions: DataFrame) -> DataFrame:
    """Dashboard figures per run: methods, features, recommendations and tier shares."""
    n_methods = methods_ran(current).groupBy("run_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_methods"))
    rec = F.col("recommended")
    agg = decisions.groupBy("run_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_features"),
        F.count_if(rec).cast("int").alias("n_recommended"),
        *[F.count_if(rec & (F.col("confidence") == t)).cast("int").alias(f"n_{t}")
          for t in ("high", "medium", "low")])
    pct = [F.try_divide(100.0 * F.col(f"n_{t}"), F.col("n_recommended")).alias(f"pct_{t}")
           for t in ("high", "medium", "low")]
    return (agg.join(n_methods, "run_id")
            .select("run_id", "n_methods", "n_features", "n_recommended",
                    "n_high", pct[0], "n_medium", pct[1], "n_low", pct[2]))


def method_summary(ranked: DataFrame) -> DataFrame:
    """Per run and method: feature count, top feature and highest importance."""
    return ranked.groupBy("run_id", "method").agg(
        F.count(F.lit(1)).cast("int").alias("feature_count"),
        F.min_by("feature", "rank").alias("top_feature"),
        F.max("importance").alias("max_importance"))


def feature_stability(decisions: DataFrame, runs: DataFrame) -> DataFrame:
    """How consistently each feature ranks across all analysed runs of the same dataset.

    Per (dataset, feature): the runs that scored it, the mean, spread (sample std), best and
    worst final rank, and the share of those runs that recommended it.
    """
    joined = decisions.join(runs.select("run_id", "dataset"), "run_id")
    return joined.groupBy("dataset", "feature").agg(
        F.count(F.lit(1)).cast("int").alias("n_runs"),
        F.avg("final_rank").alias("mean_rank"),
        F.stddev_samp("final_rank").alias("rank_std"),
        F.min("final_rank").alias("best_rank"),
        F.max("final_rank").alias("worst_rank"),
        F.avg(F.col("recommended").cast("double")).alias("recommended_share"))

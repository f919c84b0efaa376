"""Jobs over the score submissions of many analysis runs (``analysis_runs``, ``method_scores``).

Each public job takes ``(spark, base)`` where ``base`` is the folder holding the tables as
``<name>.parquet``, and returns a DataFrame.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurelens.operators import consensus as C
from featurelens.session import new_job_dir, read_table
from featurelens.sources.score_store import ScoreStore


def _inputs(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    runs = read_table(spark, base, "analysis_runs")
    scores = read_table(spark, base, "method_scores")
    return runs, C.current_scores(scores, runs)


def upsert_method_scores(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Merge all submissions, batch by batch in arrival order, into a keyed score table.

    Submissions arrive in calendar-month batches. With ``out`` naming the folder of an earlier
    call, the merge goes on with that table, and submissions it already holds are not written again.
    """
    runs = read_table(spark, base, "analysis_runs")
    scores = read_table(spark, base, "method_scores")
    store = ScoreStore(spark, out or new_job_dir(spark, "current_scores"))
    month = F.date_trunc("month", "scored_at")
    for row in scores.select(month.alias("m")).distinct().orderBy("m").collect():
        store.merge(scores.where(month.eqNullSafe(F.lit(row["m"]))), runs)
    return store.read()


def rank_features(spark: SparkSession, base: str) -> DataFrame:
    runs, current = _inputs(spark, base)
    return C.rank_features(current).select("run_id", "method", "feature", "importance", "rank")


def normalize_importance(spark: SparkSession, base: str) -> DataFrame:
    runs, current = _inputs(spark, base)
    return C.normalize_importance(current).select("run_id", "method", "feature", "importance",
                                                  "normalized")


def consensus_ranking(spark: SparkSession, base: str) -> DataFrame:
    runs, current = _inputs(spark, base)
    return C.consensus_ranking(current, runs)


def rank_agreement(spark: SparkSession, base: str) -> DataFrame:
    runs, current = _inputs(spark, base)
    return C.rank_agreement(current, runs)


def feature_explanations(spark: SparkSession, base: str) -> DataFrame:
    runs, current = _inputs(spark, base)
    return C.feature_explanations(current, runs, top_n=15)


def select_top_k(spark: SparkSession, base: str) -> DataFrame:
    runs, current = _inputs(spark, base)
    return C.select_top_k(C.rank_features(current), k=10, min_importance=0.01)


def select_by_threshold(spark: SparkSession, base: str) -> DataFrame:
    runs, current = _inputs(spark, base)
    return C.select_by_threshold(current, threshold=0.05)


def select_cumulative(spark: SparkSession, base: str) -> DataFrame:
    runs, current = _inputs(spark, base)
    return C.select_cumulative(current, threshold=0.95)


def recommend_features(spark: SparkSession, base: str) -> DataFrame:
    runs, current = _inputs(spark, base)
    return C.recommend_features(C.consensus_ranking(current, runs), runs)


def confidence_tiers(spark: SparkSession, base: str) -> DataFrame:
    runs, current = _inputs(spark, base)
    consensus = C.consensus_ranking(current, runs)
    return C.confidence_tiers(C.recommend_features(consensus, runs),
                              C.rank_agreement(current, runs, consensus))


def drop_candidates(spark: SparkSession, base: str) -> DataFrame:
    runs, current = _inputs(spark, base)
    consensus = C.consensus_ranking(current, runs)
    return C.drop_candidates(consensus, C.recommend_features(consensus, runs))


def recommendation_summary(spark: SparkSession, base: str) -> DataFrame:
    runs, current = _inputs(spark, base)
    return C.recommendation_summary(C.feature_decisions(current, runs))


def top_features(spark: SparkSession, base: str) -> DataFrame:
    runs, current = _inputs(spark, base)
    return C.top_features(C.rank_agreement(current, runs), top_n=20)


def method_comparison(spark: SparkSession, base: str) -> DataFrame:
    runs, current = _inputs(spark, base)
    return C.method_comparison(current, top_n=15)


def cumulative_curve(spark: SparkSession, base: str) -> DataFrame:
    runs, current = _inputs(spark, base)
    return C.cumulative_curve(C.consensus_ranking(current, runs))


def rank_matrix(spark: SparkSession, base: str) -> DataFrame:
    runs, current = _inputs(spark, base)
    return C.rank_matrix(C.rank_agreement(current, runs), top_n=15)


def run_summary(spark: SparkSession, base: str) -> DataFrame:
    runs, current = _inputs(spark, base)
    return C.run_summary(current, C.feature_decisions(current, runs))


def method_summary(spark: SparkSession, base: str) -> DataFrame:
    runs, current = _inputs(spark, base)
    return C.method_summary(C.rank_features(current))


def feature_stability(spark: SparkSession, base: str) -> DataFrame:
    runs, current = _inputs(spark, base)
    return C.feature_stability(C.feature_decisions(current, runs), runs)


# ---------------------------------------------------------------------------------------
# Batch consensus with resume
# ---------------------------------------------------------------------------------------

DECISION_COLUMNS = ["run_id", "feature", "weighted_score", "final_rank", "rank_std",
                    "recommended", "confidence", "drop_candidate"]

DECISION_SCHEMA = T.StructType([
    T.StructField("feature", T.StringType()),
    T.StructField("weighted_score", T.DoubleType()),
    T.StructField("final_rank", T.IntegerType()),
    T.StructField("rank_std", T.DoubleType()),
    T.StructField("recommended", T.BooleanType()),
    T.StructField("confidence", T.StringType()),
    T.StructField("drop_candidate", T.BooleanType()),
    T.StructField("run_id", T.LongType()),
])


def run_batch_consensus(spark: SparkSession, runs: DataFrame, scores: DataFrame, out: str,
                        runs_per_commit: int = 1_000_000) -> DataFrame:
    """Write each run's consensus decisions to ``out``, partitioned by run.

    Runs already present in ``out`` are skipped, so a rerun after a stop processes only the
    unfinished runs. Pending runs are committed in run-id ranges of about
    ``runs_per_commit`` runs; each range is one write job, and a job that dies commits no
    files, so every run's rows are written exactly once. Range bounds come from approximate
    quantiles of the pending run ids, so only the bounds reach the driver.
    """
    spark.createDataFrame([], DECISION_SCHEMA).write.mode("ignore").partitionBy("run_id").parquet(out)
    done = spark.read.schema(DECISION_SCHEMA).parquet(out).select("run_id").distinct()
    pending = runs.join(done, "run_id", "left_anti")
    n_pending = pending.count()
    if n_pending == 0:
        return spark.read.schema(DECISION_SCHEMA).parquet(out).select(*DECISION_COLUMNS)
    n_chunks = -(-n_pending // runs_per_commit)
    cuts = []
    if n_chunks > 1:
        probs = [i / n_chunks for i in range(1, n_chunks)]
        cuts = pending.approxQuantile("run_id", probs, 0.001)
    bounds = [None] + sorted(set(cuts)) + [None]
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        in_range = F.lit(True)
        if lo is not None:
            in_range = in_range & (F.col("run_id") > lo)
        if hi is not None:
            in_range = in_range & (F.col("run_id") <= hi)
        chunk_runs = pending.where(in_range)
        current = C.current_scores(scores.where(in_range), chunk_runs)
        decisions = C.feature_decisions(current, chunk_runs).select(*DECISION_COLUMNS)
        (decisions.repartition("run_id").write.mode("append")
         .partitionBy("run_id").parquet(out))
    return spark.read.schema(DECISION_SCHEMA).parquet(out).select(*DECISION_COLUMNS)


def batch_consensus_runs(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Consensus decisions of every run; with the ``out`` of an earlier call, only new runs are worked out."""
    runs = read_table(spark, base, "analysis_runs")
    scores = read_table(spark, base, "method_scores")
    return run_batch_consensus(spark, runs, scores, out or new_job_dir(spark, "batch_consensus"))


# ---------------------------------------------------------------------------------------
# Exports
# ---------------------------------------------------------------------------------------

AGREEMENT_SCHEMA = T.StructType(
    [T.StructField("run_id", T.LongType()), T.StructField("feature", T.StringType()),
     T.StructField("weighted_score", T.DoubleType()),
     T.StructField("final_rank", T.IntegerType())]
    + [T.StructField(f"{m}_rank", T.IntegerType()) for m in C.METHODS]
    + [T.StructField("avg_rank", T.DoubleType()), T.StructField("rank_std", T.DoubleType())])

RANKED_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()), T.StructField("feature", T.StringType()),
    T.StructField("importance", T.DoubleType()), T.StructField("rank", T.IntegerType()),
    T.StructField("method", T.StringType())])


def write_importance(current: DataFrame, runs: DataFrame, out: str) -> None:
    """Consensus table as CSV under ``out/consensus``; method scores under ``out/methods``.

    The method tables are partitioned by method, giving one CSV folder per method. Doubles
    are written with full precision so that they read back to the same values.
    """
    (C.rank_agreement(current, runs).write.option("header", True)
     .csv(f"{out}/consensus"))
    (C.rank_features(current).select("run_id", "feature", "importance", "rank", "method")
     .write.option("header", True).partitionBy("method").csv(f"{out}/methods"))


def export_importance(spark: SparkSession, base: str) -> DataFrame:
    runs, current = _inputs(spark, base)
    out = new_job_dir(spark, "importance_export")
    write_importance(current, runs, out)
    return spark.read.schema(AGREEMENT_SCHEMA).option("header", True).csv(f"{out}/consensus")


FEATURE_LIST_SCHEMA = T.StructType([
    T.StructField("rank", T.IntegerType()), T.StructField("feature", T.StringType()),
    T.StructField("category", T.StringType()), T.StructField("run_id", T.LongType())])


def feature_list(tiers: DataFrame) -> DataFrame:
    """Recommended features per run in final-rank order with a confidence category."""
    from pyspark.sql import Window

    rank = F.row_number().over(Window.partitionBy("run_id").orderBy("final_rank"))
    category = (F.when(F.col("confidence") == "high", "High Confidence")
                .when(F.col("confidence") == "medium", "Medium Confidence")
                .otherwise("Low Confidence"))
    return tiers.select("run_id", rank.alias("rank"), "feature", category.alias("category"))


def export_feature_list(spark: SparkSession, base: str) -> DataFrame:
    runs, current = _inputs(spark, base)
    consensus = C.consensus_ranking(current, runs)
    tiers = C.confidence_tiers(C.recommend_features(consensus, runs),
                               C.rank_agreement(current, runs, consensus))
    out = new_job_dir(spark, "feature_list")
    (feature_list(tiers).repartition("run_id").write.option("header", True)
     .partitionBy("run_id").csv(out))
    return (spark.read.schema(FEATURE_LIST_SCHEMA).option("header", True).csv(out)
            .select("run_id", "rank", "feature", "category"))


STATE_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("exported_at", T.TimestampType()),
    T.StructField("methods_used", T.ArrayType(T.StringType())),
    T.StructField("aggregated_ranking", T.ArrayType(T.StructType([
        T.StructField("feature", T.StringType()),
        T.StructField("weighted_score", T.DoubleType()),
        T.StructField("final_rank", T.IntegerType()),
        T.StructField("avg_rank", T.DoubleType()),
        T.StructField("rank_std", T.DoubleType())]))),
    T.StructField("n_recommended", T.IntegerType()),
    T.StructField("recommended_features", T.ArrayType(T.StringType())),
    T.StructField("high_confidence", T.ArrayType(T.StringType())),
    T.StructField("medium_confidence", T.ArrayType(T.StringType())),
    T.StructField("rationale", T.StringType()),
])


def analysis_state(current: DataFrame, runs: DataFrame, exported_at) -> DataFrame:
    """One record per run: methods used, top 30 consensus rows and the recommendations."""
    decisions = C.feature_decisions(current, runs)
    summary = C.recommendation_summary(decisions).select("run_id", "rationale")
    order = F.array_position(F.array(*[F.lit(m) for m in C.METHODS]), F.col("method"))
    used = (C.methods_ran(current).groupBy("run_id")
            .agg(F.sort_array(F.collect_list(F.struct(order.alias("o"), "method")))
                 .alias("m"))
            .select("run_id", F.transform("m", lambda x: x["method"]).alias("methods_used")))

    def names(cond):
        picked = F.filter(F.col("ranked"), lambda x: cond(x))
        return F.transform(picked, lambda x: x["feature"])

    entry = F.struct("final_rank", "feature", "weighted_score", "avg_rank", "rank_std",
                     "recommended", "confidence")
    per_run = (decisions.groupBy("run_id")
               .agg(F.sort_array(F.collect_list(entry)).alias("ranked")))
    top = F.transform(F.slice("ranked", 1, 30), lambda x: F.struct(
        x["feature"].alias("feature"), x["weighted_score"].alias("weighted_score"),
        x["final_rank"].alias("final_rank"), x["avg_rank"].alias("avg_rank"),
        x["rank_std"].alias("rank_std")))
    rec = names(lambda x: x["recommended"])
    return (per_run.join(used, "run_id").join(summary, "run_id")
            .select("run_id", F.lit(exported_at).cast("timestamp").alias("exported_at"),
                    "methods_used", top.alias("aggregated_ranking"),
                    F.size(rec).cast("int").alias("n_recommended"),
                    rec.alias("recommended_features"),
                    names(lambda x: x["recommended"] & (x["confidence"] == "high"))
                    .alias("high_confidence"),
                    names(lambda x: x["recommended"] & (x["confidence"] == "medium"))
                    .alias("medium_confidence"),
                    "rationale"))


def export_analysis_state(spark: SparkSession, base: str,
                          exported_at: _dt.datetime | None = None) -> DataFrame:
    runs, current = _inputs(spark, base)
    if exported_at is None:
        exported_at = _dt.datetime(2027, 1, 1, tzinfo=_dt.timezone.utc)
    out = new_job_dir(spark, "analysis_state")
    analysis_state(current, runs, exported_at).write.json(out)
    return spark.read.schema(STATE_SCHEMA).json(out)

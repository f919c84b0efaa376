"""The whole feature analysis of one prepared table: score, combine, explain and recommend.

:func:`analyze` persists the prepared rows once, runs the chosen scoring methods over them,
and materialises every method's small score table (one row per feature). Consensus,
explanations and recommendations are then plans over those score tables, built with the same
operators that serve many runs at once (:mod:`featurelens.operators.consensus`), here with a
single run.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurelens.functions import columns as K
from featurelens.operators import consensus as C
from featurelens.operators import prepare as P
from featurelens.operators.profile import detect_target, target_profile
from featurelens.operators.scoring import correlation as S
from featurelens.operators.scoring import mutual_info as M
from featurelens.operators.scoring import shap as H
from featurelens.operators.scoring import trees as R

METHODS = C.METHODS

SCORE_SCHEMA = T.StructType([T.StructField("method", T.StringType()),
                             T.StructField("feature", T.StringType()),
                             T.StructField("importance", T.DoubleType()),
                             T.StructField("rank", T.IntegerType())])


@dataclass
class ModelSizes:
    forest_trees: int = 100
    forest_depth: int = 10
    boosting_rounds: int = 100
    boosting_depth: int = 6
    learning_rate: float = 0.3
    permutation_repeats: int = 10
    fallback_trees: int = 50
    fallback_depth: int = 8
    seed: int = 42


@dataclass
class AnalysisResult:
    """Score tables per method, fitted models and the methods that failed."""

    features: list[str]
    problem: str
    tables: dict[str, DataFrame] = field(default_factory=dict)
    forest: R.FittedTrees | None = None
    booster: R.FittedTrees | None = None
    failures: list[tuple[str, str]] = field(default_factory=list)
    skipped: list[str] = field(default_factory=list)

    def scores(self) -> DataFrame:
        """``(method, feature, importance, rank)`` for every method that ran."""
        parts = [t.select(F.lit(m).alias("method"), "feature", "importance",
                          F.col("rank").cast("int").alias("rank"))
                 for m, t in self.tables.items()]
        if not parts:
            spark = SparkSession.getActiveSession()
            return spark.createDataFrame([], SCORE_SCHEMA)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def score_rows(self) -> DataFrame:
        """Scores in the run-table shape: ``(run_id, method, feature, importance,
        correlation, p_value)`` with run 0, as consumed by the consensus operators."""
        base = self.scores().select(F.lit(0).cast("long").alias("run_id"), "method",
                                    "feature", "importance")
        if "correlation" in self.tables:
            corr = self.tables["correlation"].select(
                F.lit("correlation").alias("method"), "feature", "correlation", "p_value")
            return base.join(corr, ["method", "feature"], "left")
        return (base.withColumn("correlation", F.lit(None).cast("double"))
                .withColumn("p_value", F.lit(None).cast("double")))

    def run_table(self, target_n_features: int | None = None,
                  weights: dict[str, float] | None = None) -> DataFrame:
        """A one-row run description for the consensus operators."""
        spark = SparkSession.getActiveSession()
        wtype = T.StructType([T.StructField(m, T.DoubleType()) for m in METHODS])
        schema = T.StructType([T.StructField("run_id", T.LongType()),
                               T.StructField("features", T.ArrayType(T.StringType())),
                               T.StructField("weights", wtype),
                               T.StructField("target_n_features", T.IntegerType())])
        w = None if weights is None else tuple(weights.get(m) for m in METHODS)
        return spark.createDataFrame([(0, list(self.features), w, target_n_features)], schema)


def _materialise(df: DataFrame) -> DataFrame:
    """Compute a small per-feature table once and keep it as local rows."""
    return df.sparkSession.createDataFrame(df.collect(), df.schema)


def analyze(prepared: DataFrame, features: list[str], target: str, problem: str,
            methods: list[str] | None = None, on_error: str = "raise",
            sizes: ModelSizes | None = None, shap_rows: int | None = None) -> AnalysisResult:
    """Run the chosen methods (default: all six) over the prepared rows.

    Unknown method names are ignored and listed in ``skipped``. A failing method raises,
    unless ``on_error='skip'``, in which case it is recorded in ``failures`` and has no
    rows. Permutation reuses the forest, and Shapley values the booster (else the forest),
    fitting a smaller forest only when neither ran. ``shap_rows`` optionally limits the
    Shapley pass to a seeded sample; by default every row is explained.
    """
    sizes = sizes or ModelSizes()
    wanted = METHODS if methods is None else methods
    result = AnalysisResult(features=list(features), problem=problem)
    result.skipped = [m for m in wanted if m not in METHODS]
    run = [m for m in wanted if m in METHODS]
    data = prepared.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for m in run:
            try:
                result.tables[m] = _materialise(_one(m, data, features, target, problem,
                                                     sizes, result, shap_rows))
            except Exception as exc:  # recorded or re-raised by policy
                if on_error != "skip":
                    raise
                result.failures.append((m, f"{type(exc).__name__}: {exc}"))
    finally:
        data.unpersist()
    return result


def _forest(data, features, target, problem, sizes, result) -> R.FittedTrees:
    if result.forest is None:
        result.forest = R.fit_forest(data, features, target, problem, sizes.forest_trees,
                                     sizes.forest_depth, sizes.seed)
    return result.forest


def _one(method: str, data: DataFrame, features: list[str], target: str, problem: str,
         sizes: ModelSizes, result: AnalysisResult, shap_rows: int | None) -> DataFrame:
    spark = data.sparkSession
    if method == "correlation":
        return S.pearson_importance(data, features, target)
    if method == "mutual_info":
        if problem == R.CLASSIFICATION:
            return M.mutual_info_classification(data, features, target)
        return M.mutual_info_regression(data, features, target)
    if method == "random_forest":
        return R.forest_importance(spark, _forest(data, features, target, problem, sizes,
                                                  result))
    if method == "xgboost":
        result.booster = R.fit_boosted(data, features, target, problem, sizes.boosting_rounds,
                                       sizes.boosting_depth, sizes.learning_rate, sizes.seed)
        return R.boosted_importance(spark, result.booster)
    if method == "permutation":
        fitted = result.forest or R.fit_forest(data, features, target, problem,
                                               sizes.fallback_trees, sizes.fallback_depth,
                                               sizes.seed)
        return R.permutation_importance(data, fitted, target, sizes.permutation_repeats,
                                        sizes.seed)
    if method == "shap":
        fitted = result.booster or result.forest or R.fit_forest(
            data, features, target, problem, sizes.fallback_trees, sizes.fallback_depth,
            sizes.seed)
        rows = data
        if shap_rows is not None:
            from featurelens.operators.sampling import sample_rows
            rows = sample_rows(data, shap_rows, sizes.seed)
        ensembles = R.to_ensembles(spark, fitted)
        long = H.shap_long(H.shap_rows(rows, ensembles, []), [])
        # Average |SHAP| over classes (one ensemble per class for one-vs-rest) and rows.
        per_class = long.groupBy("model_id", "feature").agg(F.avg(F.abs("shap")).alias("a"),
                                                            F.stddev_pop(F.abs("shap"))
                                                            .alias("s"),
                                                            F.avg("shap").alias("signed"))
        agg = per_class.groupBy("feature").agg(F.avg("a").alias("importance"),
                                               F.avg("s").alias("std_shap"),
                                               F.avg("signed").alias("mean_signed"))
        return S.rank_by_importance(agg.withColumn("mean_shap", F.col("importance")))
    raise ValueError(f"unknown method {method!r}")


def decisions(result: AnalysisResult, target_n_features: int | None = None,
              weights: dict[str, float] | None = None) -> DataFrame:
    """Per feature: weighted score, final rank, rank agreement, recommendation, tier, drop."""
    runs = result.run_table(target_n_features, weights)
    current = C.latest_scores(result.score_rows().withColumn("scored_at",
                                                             F.current_timestamp()))
    return C.feature_decisions(current, runs)


def explanations(result: AnalysisResult, top_n: int = 15,
                 weights: dict[str, float] | None = None) -> DataFrame:
    runs = result.run_table(None, weights)
    current = C.latest_scores(result.score_rows().withColumn("scored_at",
                                                             F.current_timestamp()))
    return C.feature_explanations(current, runs, top_n)


#: Score columns of a report: the signed correlation, then the other methods' importances.
SCORE_COLUMNS = ["correlation", "mutual_info", "random_forest", "xgboost", "permutation", "shap"]


@dataclass
class TableAnalysis:
    """What :func:`analyze_table` found out about a raw table."""

    target: str
    problem: str
    preparation: P.PreparedModel
    prepared: DataFrame
    result: AnalysisResult

    def report(self) -> DataFrame:
        """One row per feature: every score, the decisions, reasons and value statistics.

        Scores of failed methods are null, and reasons beyond the fifteenth feature.
        """
        features = self.preparation.features
        rows = self.result.score_rows()
        value = F.when(F.col("method") == "correlation", F.col("correlation")).otherwise(F.col("importance"))
        scores = rows.groupBy("feature").agg(
            *[F.max(F.when(F.col("method") == m, value)).alias(m) for m in SCORE_COLUMNS])
        stats = self.prepared.agg(*[
            F.struct(F.avg(x), F.stddev_samp(x), F.min(x), F.max(x)).alias(f"s{i}")
            for i, x in enumerate(K.col(f).cast("double") for f in features)]).first()
        described = self.prepared.sparkSession.createDataFrame(
            [(f, *stats[i]) for i, f in enumerate(features)],
            "feature string, mean double, std double, min double, max double")
        return (scores.join(decisions(self.result), "feature")
                .join(explanations(self.result).select("feature", "reasons"), "feature", "left")
                .join(described, "feature")
                .select(F.lit(self.target).alias("target_column"), F.lit(self.problem).alias("problem_type"),
                        "feature", *SCORE_COLUMNS, "weighted_score", "final_rank", "recommended",
                        "confidence", "reasons",
                        *[F.round(c, 4).alias(c) for c in ("mean", "std", "min", "max")]))


def analyze_table(df: DataFrame, target: str | None = None, problem: str | None = None,
                  on_error: str = "raise", sizes: ModelSizes | None = None) -> TableAnalysis:
    """From a raw table to scores in one call.

    The target is found by its name or position and the problem by the target's values where
    they are not given; the table is prepared by the default rules and scored by all methods.
    """
    target = target or detect_target(df)[0]
    if target is None:
        raise ValueError("no column looks like a target; name one")
    problem = problem or target_profile(df, target).first()["problem_type"]
    preparation = P.fit_preparation(df, target)
    prepared = preparation.transform(df)
    result = analyze(prepared, preparation.features, target, problem, on_error=on_error, sizes=sizes)
    return TableAnalysis(target, problem, preparation, prepared, result)

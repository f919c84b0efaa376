"""Model-based jobs over prepared passengers and churn accounts.

Shapley values of stored tree models, tree-model importances, mutual information, recursive
elimination and the complete analysis. Each public job takes ``(spark, base)``, where
``base`` holds the tables as ``<name>.parquet``, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelens.operators import analysis as A
from featurelens.operators.export import write_prepared
from featurelens.operators.scoring import mutual_info as M
from featurelens.operators.scoring import shap as H
from featurelens.operators.scoring import trees as TR
from featurelens.plans.tables import (CHURN_TARGET, PASSENGER_TARGET, passengers,
                                      prepared_churn, prepared_passengers, write_profile)
from featurelens.session import ensure_checkpoint_dir, new_job_dir, read_table

ROW_KEYS = ["passenger_id", "recorded_at"]


# ---------------------------------------------------------------------------------------
# Shapley values of stored models
# ---------------------------------------------------------------------------------------

def stored_models(spark: SparkSession, base: str) -> list[H.TreeEnsemble]:
    return H.load_tree_models(read_table(spark, base, "tree_models"),
                              read_table(spark, base, "tree_nodes"))


def _shap_rows(spark: SparkSession, base: str) -> DataFrame:
    _, prepared = prepared_passengers(spark, base)
    return H.shap_rows(prepared, stored_models(spark, base), ROW_KEYS)


def shap_values(spark: SparkSession, base: str) -> DataFrame:
    return H.shap_long(_shap_rows(spark, base), ROW_KEYS)


def shap_importance(spark: SparkSession, base: str) -> DataFrame:
    return H.shap_importance(shap_values(spark, base))


def shap_summary(spark: SparkSession, base: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    # Computed once: the ranking, the value ranges and the result all read the values.
    long = H.shap_long(_shap_rows(spark, base).checkpoint(), ROW_KEYS)
    return H.shap_summary(long, H.shap_importance(long), ROW_KEYS, 15)


def shap_waterfall(spark: SparkSession, base: str) -> DataFrame:
    return H.shap_waterfall(_shap_rows(spark, base), ROW_KEYS, 15)


# ---------------------------------------------------------------------------------------
# Tree models and neighbour estimators
# ---------------------------------------------------------------------------------------

def forest_importance(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Impurity importance; the fitted forest is kept in ``out`` (``FittedTrees.load``)."""
    model, prepared = prepared_passengers(spark, base)
    fitted = TR.fit_forest(prepared, model.features, PASSENGER_TARGET, TR.CLASSIFICATION)
    fitted.save(spark, out or new_job_dir(spark, "forest"))
    return TR.forest_importance(spark, fitted)


def boosted_importance(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Average split gain; the fitted booster is kept in ``out`` (``FittedTrees.load``)."""
    model, prepared = prepared_passengers(spark, base)
    fitted = TR.fit_boosted(prepared, model.features, PASSENGER_TARGET, TR.CLASSIFICATION)
    fitted.save(spark, out or new_job_dir(spark, "booster"))
    return TR.boosted_importance(spark, fitted)


def shap_values_fitted(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Shapley values of a forest and a booster fitted to the prepared passengers.

    Both are stored below ``out`` as ``tree_models`` and ``tree_nodes`` and explained from
    there, so the values can be worked out again from what is stored.
    """
    out = out or new_job_dir(spark, "explained_models")
    model, prepared = prepared_passengers(spark, base)
    prepared = prepared.repartition(spark.sparkContext.defaultParallelism)
    for i, fit in enumerate((TR.fit_forest, TR.fit_boosted)):
        fitted = fit(prepared, model.features, PASSENGER_TARGET, TR.CLASSIFICATION)
        models, nodes = TR.model_tables(spark, fitted, first_id=i)
        models.coalesce(1).write.mode("append").parquet(f"{out}/tree_models")
        nodes.write.mode("append").parquet(f"{out}/tree_nodes")
    stored = H.load_tree_models(spark.read.parquet(f"{out}/tree_models"), spark.read.parquet(f"{out}/tree_nodes"))
    kind = F.get(F.array(*[F.lit(m.kind) for m in stored]), F.col("model_id").cast("int"))
    keys = ["passenger_id", "recorded_at"]
    cells = F.arrays_zip(F.col("features").alias("feature"), F.col("values").alias("value"),
                         F.col("shap").alias("shap"))
    return (H.shap_rows(prepared, stored, keys)
            .select(kind.alias("kind"), *keys, "base_value", "prediction", F.inline(cells))
            .select("kind", *keys, "feature", "value", "shap", "base_value", "prediction"))


def reduced_set_accuracy(spark: SparkSession, base: str) -> DataFrame:
    """Accuracy on held-out passengers with all features, the recommended ones, and none.

    Every fifth passenger is held out with all records; scoring, recommendation and forests see
    the others only.
    """
    model, prepared = prepared_passengers(spark, base)
    held_out = F.col("passenger_id") % 5 == 0
    train, test = prepared.where(~held_out), prepared.where(held_out)
    result = A.analyze(train, model.features, PASSENGER_TARGET, TR.CLASSIFICATION)
    best = {r["feature"] for r in A.decisions(result).where("recommended").select("feature").collect()}
    classes = train.groupBy(PASSENGER_TARGET).count().orderBy(F.desc("count"), PASSENGER_TARGET).collect()
    n_train, n_test = sum(r["count"] for r in classes), test.count()
    usual = test.agg(F.avg((F.col(PASSENGER_TARGET) == classes[0][0]).cast("double"))).first()[0]
    rows = [("none", 0, n_train, n_test, usual)]
    for name, features in (("all", model.features), ("recommended", [f for f in model.features if f in best])):
        fitted = result.forest if name == "all" else TR.fit_forest(
            train, features, PASSENGER_TARGET, TR.CLASSIFICATION)
        rows.append((name, len(features), n_train, n_test, TR.accuracy(test, fitted, PASSENGER_TARGET)))
    return spark.createDataFrame(rows, "feature_set string, n_features int, train_rows bigint, "
                                       "test_rows bigint, accuracy double")


def permutation_importance(spark: SparkSession, base: str) -> DataFrame:
    model, prepared = prepared_passengers(spark, base)
    fitted = TR.fit_forest(prepared, model.features, PASSENGER_TARGET, TR.CLASSIFICATION)
    return TR.permutation_importance(prepared, fitted, PASSENGER_TARGET, repeats=10)


def select_rfe(spark: SparkSession, base: str) -> DataFrame:
    model, prepared = prepared_churn(spark, base)
    return TR.recursive_elimination(prepared, model.features, CHURN_TARGET, TR.CLASSIFICATION,
                                    n_features=10, step=1, n_trees=50, max_depth=6)


def mutual_info_classification(spark: SparkSession, base: str) -> DataFrame:
    model, prepared = prepared_passengers(spark, base)
    return M.mutual_info_classification(prepared, model.features, PASSENGER_TARGET)


def mutual_info_regression(spark: SparkSession, base: str) -> DataFrame:
    model, prepared = prepared_passengers(spark, base)
    feats = [f for f in model.features if f != "fare"]
    return M.mutual_info_regression(prepared, feats, "fare")


def mutual_info_regression_exact(spark: SparkSession, base: str) -> DataFrame:
    """The same over all passengers at once: the yardstick for the blockwise scores."""
    model, prepared = prepared_passengers(spark, base)
    return M.mutual_info_regression_exact(prepared, [f for f in model.features if f != "fare"], "fare")


# ---------------------------------------------------------------------------------------
# Whole analyses
# ---------------------------------------------------------------------------------------

def _write_failures(spark: SparkSession, result: A.AnalysisResult, path: str) -> None:
    spark.createDataFrame(result.failures + [(m, "unknown method") for m in result.skipped],
                          "method string, error string").coalesce(1).write.parquet(path)


def analyze_all(spark: SparkSession, base: str, on_error: str = "raise") -> DataFrame:
    """All six methods over prepared passengers.

    A failing method ends the job unless ``on_error`` is ``skip``. Failed methods and ignored
    names are written beside the scores.
    """
    model, prepared = prepared_passengers(spark, base)
    result = A.analyze(prepared, model.features, PASSENGER_TARGET, TR.CLASSIFICATION,
                       on_error=on_error)
    _write_failures(spark, result, f"{new_job_dir(spark, 'analysis')}/failures")
    return result.scores()


def model_free_recommendation(spark: SparkSession, base: str) -> DataFrame:
    """Consensus of correlation and mutual information for the churn table."""
    model, prepared = prepared_churn(spark, base)
    result = A.analyze(prepared, model.features, CHURN_TARGET, TR.CLASSIFICATION,
                       methods=["correlation", "mutual_info"])
    return A.decisions(result).select("feature", "weighted_score", "final_rank", "rank_std",
                                      "recommended", "confidence")


def analyze_feature_importance(spark: SparkSession, base: str) -> DataFrame:
    """Load, profile, prepare, score with all six methods, combine, explain, recommend and
    export, writing every product below one job folder; returns the explained decisions."""
    out = new_job_dir(spark, "feature_analysis")
    raw = passengers(spark, base)
    write_profile(raw, f"{out}/profile")
    model_, prepared = prepared_passengers(spark, base)
    model_.save(spark, f"{out}/preparation")
    result = A.analyze(prepared, model_.features, PASSENGER_TARGET, TR.CLASSIFICATION,
                       on_error="skip")
    decisions = A.decisions(result)
    explained = A.explanations(result, top_n=15).select("feature", "reasons", "summary")
    report = decisions.join(explained, "feature", "left").drop("run_id")
    report.write.parquet(f"{out}/decisions")
    result.scores().write.option("header", True).csv(f"{out}/scores")
    kept = [r["feature"] for r in decisions.where("recommended").orderBy("final_rank")
            .select("feature").collect()]
    write_prepared(prepared, PASSENGER_TARGET, f"{out}/reduced", features=kept)
    return spark.read.parquet(f"{out}/decisions")


def export_reduced_dataset(spark: SparkSession, base: str) -> DataFrame:
    """Prepared passengers reduced to the recommended features, in recommendation order,
    plus the target, written as CSV and read back. Recommendations come from correlation,
    mutual information and the random forest."""
    model_, prepared = prepared_passengers(spark, base)
    result = A.analyze(prepared, model_.features, PASSENGER_TARGET, TR.CLASSIFICATION,
                       methods=["correlation", "mutual_info", "random_forest"])
    kept = [r["feature"] for r in A.decisions(result).where("recommended")
            .orderBy("final_rank").select("feature").collect()]
    out = new_job_dir(spark, "reduced")
    schema = write_prepared(prepared, PASSENGER_TARGET, out, features=kept)
    return spark.read.schema(schema).option("header", True).csv(out)


def analyze_any_table(spark: SparkSession, base: str, out: str | None = None,
                      on_error: str = "raise") -> DataFrame:
    """Ranked, explained and recommended features of each table, given nothing but the table.

    The preparation audit and any failed methods of each table go below ``out``.
    """
    out = out or new_job_dir(spark, "table_analyses")
    reports = []
    for name in ("passengers", "churn_accounts"):
        found = A.analyze_table(read_table(spark, base, name), on_error=on_error)
        found.preparation.audit_frame(spark).coalesce(1).write.parquet(f"{out}/{name}/audit")
        _write_failures(spark, found.result, f"{out}/{name}/failures")
        reports.append(found.report().select(F.lit(name).alias("table_name"), "*"))
    return reports[0].unionByName(reports[1])


def analyze_regression(spark: SparkSession, base: str, out: str | None = None,
                       on_error: str = "raise") -> DataFrame:
    """Which passenger attributes explain the fare, by all six methods."""
    found = A.analyze_table(passengers(spark, base), "fare", TR.REGRESSION, on_error)
    _write_failures(spark, found.result, f"{out or new_job_dir(spark, 'regression')}/failures")
    return found.report().select("feature", *A.SCORE_COLUMNS, "weighted_score", "final_rank", "recommended")

"""Profiling and preparation jobs over the passenger and churn-account tables.

Each public job takes ``(spark, base)``, where ``base`` holds the tables as
``<name>.parquet``, and returns a DataFrame. Passenger jobs predict ``survived``; churn jobs
predict ``churn``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurelens.functions import columns as K
from featurelens.operators import drift as D
from featurelens.operators import prepare as P
from featurelens.operators import profile as R
from featurelens.session import new_job_dir, read_table

PASSENGER_TARGET = "survived"
CHURN_TARGET = "churn"
#: Records from this time on are new to a model fitted on the earlier ones.
NEW_SINCE = "2026-10-01T00:00:00Z"


def passengers(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "passengers")


def churn_accounts(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "churn_accounts")


def churn_numeric_features(df: DataFrame) -> list[str]:
    """Numeric churn features: every integral, floating or decimal column except the key."""
    return [f.name for f in df.schema.fields
            if K.kind_of(f.dataType) == K.NUMERIC and f.name != "account_id"]


# ---------------------------------------------------------------------------------------
# Profiling
# ---------------------------------------------------------------------------------------

def dataset_summary(spark: SparkSession, base: str) -> DataFrame:
    return R.dataset_summary(passengers(spark, base))


def missing_profile(spark: SparkSession, base: str) -> DataFrame:
    return R.missing_profile(passengers(spark, base))


def distinct_counts(spark: SparkSession, base: str) -> DataFrame:
    return R.distinct_counts(passengers(spark, base)).select("column_name", "distinct_count")


def approx_distinct_counts(spark: SparkSession, base: str) -> DataFrame:
    return R.approx_distinct_counts(passengers(spark, base))


def duplicate_rows(spark: SparkSession, base: str) -> DataFrame:
    return R.duplicate_rows(passengers(spark, base))


def numeric_column_stats(spark: SparkSession, base: str) -> DataFrame:
    return R.numeric_column_stats(passengers(spark, base))


def approx_numeric_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return R.approx_numeric_quantiles(passengers(spark, base))


def categorical_column_stats(spark: SparkSession, base: str) -> DataFrame:
    return R.categorical_column_stats(passengers(spark, base))


def describe_numeric(spark: SparkSession, base: str) -> DataFrame:
    return R.describe_numeric(passengers(spark, base))


def feature_info(spark: SparkSession, base: str) -> DataFrame:
    return R.feature_info(churn_accounts(spark, base))


PROFILE_SCHEMA = T.StructType([
    T.StructField("position", T.IntegerType()), T.StructField("column_name", T.StringType()),
    T.StructField("spark_type", T.StringType()), T.StructField("kind", T.StringType()),
    T.StructField("null_count", T.LongType()), T.StructField("null_pct", T.DoubleType()),
    T.StructField("distinct_count", T.LongType())])


def write_profile(df: DataFrame, out: str) -> None:
    """Write the column profile to ``out/columns`` and the one-row summary to ``out/summary``."""
    R.column_profile(df).write.parquet(f"{out}/columns")
    summary = R.dataset_summary(df).select("row_count", "column_count", "duplicate_rows")
    summary.write.parquet(f"{out}/summary")


def profile_dataset(spark: SparkSession, base: str) -> DataFrame:
    out = new_job_dir(spark, "profile")
    write_profile(passengers(spark, base), out)
    return spark.read.schema(PROFILE_SCHEMA).parquet(f"{out}/columns")


def preview(spark: SparkSession, base: str) -> DataFrame:
    return R.preview(passengers(spark, base), ["passenger_id", "recorded_at"], 10)


def detect_target(spark: SparkSession, base: str) -> DataFrame:
    rows = []
    for name in ("passengers", "churn_accounts"):
        target, how = R.detect_target(read_table(spark, base, name))
        rows.append((name, target, how))
    return spark.createDataFrame(rows, "table_name string, target_column string, how string")


TARGET_CANDIDATES = [("passengers", "survived"), ("passengers", "pclass"),
                     ("passengers", "age"), ("passengers", "fare"),
                     ("passengers", "embarked"), ("churn_accounts", "churn"),
                     ("churn_accounts", "tenure_months"), ("churn_accounts", "m00")]


def detect_problem_type(spark: SparkSession, base: str) -> DataFrame:
    parts = []
    for table, column in TARGET_CANDIDATES:
        prof = R.target_profile(read_table(spark, base, table), column)
        parts.append(prof.select(F.lit(table).alias("table_name"),
                                 F.lit(column).alias("column_name"), "distinct", "rows",
                                 "problem_type"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def target_summary(spark: SparkSession, base: str) -> DataFrame:
    parts = []
    for table, column in (("passengers", PASSENGER_TARGET), ("churn_accounts", CHURN_TARGET)):
        prof = R.target_profile(read_table(spark, base, table), column)
        parts.append(prof.select(F.lit(table).alias("table_name"),
                                 F.lit(column).alias("target_column"), "distinct", "missing",
                                 (100.0 * F.col("missing") / F.col("rows")).alias("missing_pct"),
                                 "problem_type"))
    return parts[0].unionByName(parts[1])


# ---------------------------------------------------------------------------------------
# Preparation
# ---------------------------------------------------------------------------------------

def prepared_passengers(spark: SparkSession, base: str) -> tuple[P.PreparedModel, DataFrame]:
    df = passengers(spark, base)
    model = P.fit_preparation(df, PASSENGER_TARGET)
    return model, model.transform(df)


def prepared_churn(spark: SparkSession, base: str) -> tuple[P.PreparedModel, DataFrame]:
    df = churn_accounts(spark, base)
    model = P.fit_preparation(df, CHURN_TARGET)
    return model, model.transform(df)


def prepare_dataset(spark: SparkSession, base: str) -> DataFrame:
    """Prepare passengers, write the table, the fitted model and the audit; read back."""
    df = passengers(spark, base)
    model = P.fit_preparation(df, PASSENGER_TARGET)
    out = new_job_dir(spark, "prepared")
    prepared = model.transform(df)
    prepared.write.parquet(f"{out}/rows")
    model.save(spark, f"{out}/model")
    model.audit_frame(spark).coalesce(1).write.parquet(f"{out}/audit")
    return spark.read.schema(prepared.schema).parquet(f"{out}/rows")


def preparation_audit(spark: SparkSession, base: str) -> DataFrame:
    model = P.fit_preparation(passengers(spark, base), PASSENGER_TARGET)
    return model.audit_frame(spark).where(~F.col("step").isin("dropped_unsupported_type"))


def drop_constant_columns(spark: SparkSession, base: str) -> DataFrame:
    df = churn_accounts(spark, base)
    return P.drop_constant_report(df, [c for c in df.columns if c != CHURN_TARGET])


def drop_high_cardinality(spark: SparkSession, base: str) -> DataFrame:
    df = passengers(spark, base)
    strings = [c for c in K.columns_of_kind(df, K.CATEGORICAL) if c != PASSENGER_TARGET]
    return P.high_cardinality_report(df, strings, P.CARDINALITY_THRESHOLD)


def drop_incomplete_rows(spark: SparkSession, base: str) -> DataFrame:
    df = K.cleaned(passengers(spark, base))
    return P.drop_incomplete_rows(df, P.prune(df, PASSENGER_TARGET).kept, PASSENGER_TARGET)


def drop_missing_target(spark: SparkSession, base: str) -> DataFrame:
    return P.missing_target_report(passengers(spark, base), PASSENGER_TARGET)


def _passenger_numeric_features(df: DataFrame) -> list[str]:
    return [c for c in K.columns_of_kind(df, K.NUMERIC) if c != PASSENGER_TARGET]


def _impute(spark: SparkSession, df: DataFrame, fills: DataFrame, out: str | None) -> DataFrame:
    """Write ``df`` with its nulls filled below ``out`` and return the fill values.

    ``fills`` has one row per column, so it is computed once and kept as local rows.
    """
    rows = fills.where(F.col("fill_value").isNotNull()).collect()
    filled = P.fill_nulls(df, {r["column_name"]: r["fill_value"] for r in rows})
    filled.write.parquet(f"{out or new_job_dir(spark, 'imputed')}/rows")
    return spark.createDataFrame(rows, fills.schema)


def impute_median(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Fill numeric nulls with column medians; the filled table goes below ``out``."""
    df = K.cleaned(passengers(spark, base))
    return _impute(spark, df, P.medians(df, _passenger_numeric_features(df)), out)


def impute_mean(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Fill numeric nulls with column means; the filled table goes below ``out``."""
    df = K.cleaned(passengers(spark, base))
    return _impute(spark, df, P.means(df, _passenger_numeric_features(df)), out)


def impute_mode(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Fill string nulls with the most frequent value; the filled table goes below ``out``."""
    df = passengers(spark, base)
    strings = [c for c in K.columns_of_kind(df, K.CATEGORICAL) if c != PASSENGER_TARGET]
    return _impute(spark, df, P.modes(df, strings), out)


def label_encode(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Codes of the string features; the fitted preparation is saved below ``out`` for new rows."""
    model, prepared = prepared_passengers(spark, base)
    model.save(spark, f"{out or new_job_dir(spark, 'encoding')}/model")
    return P.vocabulary_table(model, prepared)


def encode_target(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Class codes of the target; saved with the fitted preparation below ``out``."""
    model, _ = prepared_churn(spark, base)
    model.save(spark, f"{out or new_job_dir(spark, 'target_encoding')}/model")
    return P.target_classes_table(churn_accounts(spark, base), CHURN_TARGET)


def scale_standard(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Mean and deviation of each feature; the standardised rows go below ``out``."""
    model, prepared = prepared_passengers(spark, base)
    params = P.standard_scaling(prepared, model.features)
    rows = params.collect()
    P.apply_standard(prepared, {r["column_name"]: (r["mean"], r["std"]) for r in rows}) \
        .write.parquet(f"{out or new_job_dir(spark, 'standardised')}/rows")
    return spark.createDataFrame(rows, params.schema)


def scale_minmax(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Range of each feature; the rows scaled to the unit interval go below ``out``."""
    model, prepared = prepared_passengers(spark, base)
    params = P.minmax_scaling(prepared, model.features)
    rows = params.collect()
    P.apply_minmax(prepared, {r["column_name"]: (r["min"], r["max"]) for r in rows}) \
        .write.parquet(f"{out or new_job_dir(spark, 'unit_scaled')}/rows")
    return spark.createDataFrame(rows, params.schema)


def zero_fill(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Nulls per numeric feature; the table with zeros in their place goes below ``out``."""
    df = churn_accounts(spark, base)
    filled, report = P.zero_fill(df, churn_numeric_features(df))
    filled.write.parquet(f"{out or new_job_dir(spark, 'zero_filled')}/rows")
    return report


def prepare_unencoded(spark: SparkSession, base: str) -> DataFrame:
    """Prepared passengers whose strings stay text, for models that take categories as they are."""
    df = passengers(spark, base)
    return P.fit_preparation(df, PASSENGER_TARGET, encode=False).transform(df)


def recorded_before(since: str) -> Column:
    return F.coalesce(F.col("recorded_at") < F.lit(since).cast("timestamp"), F.lit(False))


def prepare_new_records(spark: SparkSession, base: str, out: str | None = None,
                        since: str = NEW_SINCE) -> DataFrame:
    """Prepare records from ``since`` on as the earlier ones were.

    The preparation fitted on earlier records is saved below ``out``, read back and applied.
    Records without a target stay. Those with a string that earlier records never had go to
    ``out/quarantine``.
    """
    out = out or new_job_dir(spark, "new_records")
    df = passengers(spark, base)
    earlier = recorded_before(since)
    P.fit_preparation(df.where(earlier), PASSENGER_TARGET).save(spark, f"{out}/model")
    model = P.PreparedModel.load(spark, f"{out}/model")
    known, unknown = model.split_unknown(df.where(~earlier))
    unknown.write.parquet(f"{out}/quarantine")
    return model.transform(known, keep_unlabelled=True)


def feature_drift(spark: SparkSession, base: str, since: str = NEW_SINCE) -> DataFrame:
    """How far each prepared column of the passengers recorded from ``since`` on differs from before."""
    df = passengers(spark, base)
    names = P.prune(df, PASSENGER_TARGET).kept + [PASSENGER_TARGET]
    return D.feature_drift(df, recorded_before(since), names)


def select_by_variance(spark: SparkSession, base: str) -> DataFrame:
    df = churn_accounts(spark, base)
    return P.variance_selection(df, churn_numeric_features(df), 0.01)


def top_variance_features(spark: SparkSession, base: str) -> DataFrame:
    df = churn_accounts(spark, base)
    return P.top_variance(df, churn_numeric_features(df), 20)


def project_selected(spark: SparkSession, base: str) -> DataFrame:
    _, prepared = prepared_passengers(spark, base)
    return P.project_selected(prepared, ["fare", "sex", "Age", "pclass", "cabin_deck", "fare"])


def sample_rows(spark: SparkSession, base: str, k: int = 1000, seed: int = 42) -> DataFrame:
    from featurelens.operators.sampling import sample_rows as draw

    _, prepared = prepared_passengers(spark, base)
    return draw(prepared, k, seed)


def export_prepared_dataset(spark: SparkSession, base: str) -> DataFrame:
    from featurelens.operators.export import write_prepared

    model, prepared = prepared_passengers(spark, base)
    out = new_job_dir(spark, "prepared_csv")
    schema = write_prepared(prepared, model.target, out)
    return spark.read.schema(schema).option("header", True).csv(out)

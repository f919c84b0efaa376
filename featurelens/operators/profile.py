"""Profiling: counts, distinct values, moments, quantiles and frequent values per column.

All per-column statistics of one kind are computed in one aggregation over the table, then
unpivoted to one row per column. Distinct values go through a long ``(column, value)`` form
with a map-side partial aggregation, so wide tables and skewed values do not multiply rows
in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurelens.functions import columns as K
from featurelens.functions.ranks import exact_quantiles, long_values

TARGET_NAMES = ["target", "label", "class", "y", "outcome", "result", "survived", "churn",
                "default", "fraud", "click"]


def _unpivot(row_df: DataFrame, columns: list[str], stats: dict[str, str],
             types: dict[str, str], keep: tuple[str, ...] = ()) -> DataFrame:
    """Turn a one-row frame with columns ``<stat>__<i>`` into one row per column.

    Columns named in ``keep`` are carried along onto every output row.
    """
    structs = []
    for i, c in enumerate(columns):
        fields = [F.lit(c).alias("column_name")]
        for stat in stats:
            fields.append(F.col(f"{stat}__{i}").cast(types[stat]).alias(stat))
        structs.append(F.struct(*fields))
    return (row_df.select(*keep, F.explode(F.array(*structs)).alias("_r"))
            .select(*keep, "_r.*"))


def missing_profile(df: DataFrame, with_rows: bool = False) -> DataFrame:
    """``(column_name, missing_count, missing_pct)``; NaN counts as missing in floats.

    ``with_rows`` adds the table's row count as ``_rows`` on every row.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        aggs.append(F.count_if(K.clean(f.name, f.dataType).isNull()).alias(f"m__{i}"))
    out = _unpivot(df.agg(*aggs), [f.name for f in fields], {"m": 0}, {"m": "bigint"},
                   keep=("_rows",))
    return out.select("column_name", F.col("m").alias("missing_count"),
                      (100.0 * F.col("m") / F.col("_rows")).alias("missing_pct"),
                      *(["_rows"] if with_rows else []))


def value_counts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """``(column_name, value, count)``: how often each non-missing value occurs per column.

    Values are compared through :func:`featurelens.functions.columns.distinct_key`.
    """
    fields = [f for f in df.schema.fields if columns is None or f.name in columns]
    long = long_values(df, [f.name for f in fields],
                       [K.distinct_key(f.name, f.dataType) for f in fields], value="value")
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))


def distinct_counts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """``(column_name, distinct_count)`` for every column, 0 for all-missing ones."""
    names = [f.name for f in df.schema.fields if columns is None or f.name in columns]
    counted = value_counts(df, names).groupBy("column_name").agg(
        F.count(F.lit(1)).alias("distinct_count"))
    spark = df.sparkSession
    all_cols = spark.createDataFrame([(n, i) for i, n in enumerate(names)],
                                     "column_name string, position int")
    return (F.broadcast(all_cols).join(counted, "column_name", "left")
            .select("column_name", F.coalesce("distinct_count", F.lit(0)).cast("bigint")
                    .alias("distinct_count"), "position"))


def approx_distinct_counts(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimates of the distinct non-missing values of every column, one pass."""
    fields = df.schema.fields
    aggs = [F.approx_count_distinct(K.distinct_key(f.name, f.dataType), rsd).alias(f"d__{i}")
            for i, f in enumerate(fields)]
    out = _unpivot(df.agg(*aggs), [f.name for f in fields], {"d": 0}, {"d": "double"})
    return out.withColumnRenamed("d", "approx_distinct")


def duplicate_rows(df: DataFrame) -> DataFrame:
    """``(duplicate_rows, has_duplicates)``: rows equal in every column to an earlier row.

    Nulls compare equal and so do NaNs. The grouping has a map-side partial step, so even a
    row repeated across a third of the table collapses before the shuffle.
    """
    cols = [K.col(c) for c in df.columns]
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    dup = F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint")
    return counted.agg(dup.alias("duplicate_rows")).select(
        "duplicate_rows", (F.col("duplicate_rows") > 0).alias("has_duplicates"))


def logical_bytes(field: T.StructField) -> Column:
    """Logical size in bytes of one column's non-null values, summed over rows."""
    c, t = K.col(field.name), field.dataType
    width = None
    if isinstance(t, (T.LongType, T.DoubleType, T.TimestampType, T.TimestampNTZType)):
        width = 8
    elif isinstance(t, (T.IntegerType, T.FloatType, T.DateType)):
        width = 4
    elif isinstance(t, T.ShortType):
        width = 2
    elif isinstance(t, (T.BooleanType, T.ByteType)):
        width = 1
    elif isinstance(t, T.DecimalType):
        width = 8 if t.precision <= 18 else 16
    if width is not None:
        return F.count(c) * width
    if isinstance(t, (T.StringType, T.BinaryType)):
        return F.coalesce(F.sum(F.octet_length(c)), F.lit(0))
    return F.coalesce(F.sum(F.octet_length(F.to_json(c))), F.lit(0))


def dataset_summary(df: DataFrame) -> DataFrame:
    """One row: row and column counts, columns by kind, duplicate rows and size in MB."""
    fields = df.schema.fields
    sizes = [logical_bytes(f) for f in fields]
    total = sizes[0]
    for s in sizes[1:]:
        total = total + s
    base = df.agg(F.count(F.lit(1)).alias("row_count"), total.alias("_bytes"))

    def names(kind):
        return F.array(*[F.lit(f.name) for f in fields if K.kind_of(f.dataType) == kind]) \
            .cast("array<string>")

    return (base.crossJoin(duplicate_rows(df).select("duplicate_rows"))
            .select("row_count", F.lit(len(fields)).alias("column_count"),
                    names(K.NUMERIC).alias("numeric_columns"),
                    names(K.CATEGORICAL).alias("categorical_columns"),
                    names(K.BOOLEAN).alias("boolean_columns"),
                    names(K.DATETIME).alias("datetime_columns"),
                    "duplicate_rows",
                    F.round(F.col("_bytes") / 1048576.0, 2).alias("size_mb")))


def column_profile(df: DataFrame) -> DataFrame:
    """Row per column in table order: type, kind, null count and share, distinct count."""
    fields = df.schema.fields
    spark = df.sparkSession
    meta = spark.createDataFrame(
        [(i + 1, f.name, f.dataType.simpleString(), K.kind_of(f.dataType))
         for i, f in enumerate(fields)],
        "position int, column_name string, spark_type string, kind string")
    miss = missing_profile(df)
    dist = distinct_counts(df).drop("position")
    return (F.broadcast(meta).join(miss, "column_name").join(dist, "column_name")
            .select("position", "column_name", "spark_type", "kind",
                    F.col("missing_count").alias("null_count"),
                    F.col("missing_pct").alias("null_pct"), "distinct_count"))


def _moments(df: DataFrame, names: list[str]) -> DataFrame:
    """Per numeric column: n, min, max, mean, sample std, corrected skew and kurtosis."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(names):
        x = K.as_double(c, fields[c])
        aggs += [F.count(x).alias(f"n__{i}"), F.min(x).alias(f"min__{i}"),
                 F.max(x).alias(f"max__{i}"), F.avg(x).alias(f"mean__{i}"),
                 F.stddev_samp(x).alias(f"std__{i}"), F.var_pop(x).alias(f"vp__{i}"),
                 F.skewness(x).alias(f"g1__{i}"), F.kurtosis(x).alias(f"g2__{i}")]
    row = df.agg(*aggs)
    stats = {"n": 0, "min": 0, "max": 0, "mean": 0, "std": 0, "vp": 0, "g1": 0, "g2": 0}
    types = {k: "double" for k in stats}
    types["n"] = "bigint"
    out = _unpivot(row, names, stats, types, keep=("_rows",))
    n = F.col("n").cast("double")
    constant = F.col("vp") == 0
    skew = (F.when(F.col("n") < 3, None).when(constant, 0.0)
            .otherwise(F.col("g1") * F.sqrt(n * (n - 1)) / (n - 2)))
    kurt = (F.when(F.col("n") < 4, None).when(constant, 0.0)
            .otherwise(((n + 1) * F.col("g2") + 6) * (n - 1) / ((n - 2) * (n - 3))))
    std = F.when(F.col("n") < 2, None).when(constant, 0.0).otherwise(F.col("std"))
    return out.select("column_name", F.col("_rows").alias("rows"), "n", "min", "max", "mean",
                      std.alias("std"), skew.alias("skew"), kurt.alias("kurtosis"))


def numeric_columns(df: DataFrame) -> list[str]:
    return K.columns_of_kind(df, K.NUMERIC)


def quartiles(df: DataFrame, names: list[str]) -> DataFrame:
    """Exact q25, median and q75 per column by linear interpolation."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    vals = long_values(df, names, [K.as_double(c, fields[c]) for c in names])
    return (exact_quantiles(vals, "column_name", "v", [0.25, 0.5, 0.75])
            .select("column_name", F.col("q0").alias("q25"), F.col("q1").alias("median"),
                    F.col("q2").alias("q75")))


def numeric_column_stats(df: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Full statistics of every numeric column (NaN as null); all null for all-null columns."""
    names = names if names is not None else numeric_columns(df)
    mom = _moments(df, names)
    uniq = distinct_counts(df, names).drop("position")
    q = quartiles(df, names)
    return (mom.join(uniq, "column_name").join(q, "column_name", "left")
            .select("column_name", F.col("rows").alias("count"),
                    (F.col("rows") - F.col("n")).alias("missing"),
                    F.col("distinct_count").alias("unique"),
                    "min", "max", "median", "q25", "q75", "mean", "std", "skew", "kurtosis"))


def describe_numeric(df: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Non-null count, mean, std, min, quartiles and max per numeric column, at 2 decimals."""
    names = names if names is not None else numeric_columns(df)
    mom = _moments(df, names)
    q = quartiles(df, names)

    def r(c: str) -> Column:
        return F.round(F.col(c), 2).alias(c)

    return (mom.join(q, "column_name", "left")
            .select("column_name", F.col("n").alias("count"), r("mean"), r("std"), r("min"),
                    r("q25"), r("median"), r("q75"), r("max")))


def approx_numeric_quantiles(df: DataFrame, names: list[str] | None = None,
                             accuracy: int = 1000) -> DataFrame:
    """q25, median and q75 per numeric column from one pass of approximate percentiles.

    The rank error is at most n / accuracy.
    """
    names = names if names is not None else numeric_columns(df)
    fields = {f.name: f.dataType for f in df.schema.fields}
    aggs = [F.percentile_approx(K.as_double(c, fields[c]), [0.25, 0.5, 0.75], accuracy)
            .alias(f"p__{i}") for i, c in enumerate(names)]
    out = _unpivot(df.agg(*aggs), names, {"p": 0}, {"p": "array<double>"})
    return out.select("column_name", F.col("p")[0].alias("q25"), F.col("p")[1].alias("median"),
                      F.col("p")[2].alias("q75"))


def categorical_column_stats(df: DataFrame, names: list[str] | None = None,
                             top: int = 10) -> DataFrame:
    """The ``top`` most frequent values of each string column; rank 1 is the mode.

    Ties go to the smaller value in code-point order. The row-number filter lets Spark keep
    only ``top`` rows per column in each task before the shuffle.
    """
    names = names if names is not None else K.columns_of_kind(df, K.CATEGORICAL)
    counts = value_counts(df, names)
    order = Window.partitionBy("column_name").orderBy(F.col("count").desc(),
                                                      F.col("value").asc())
    return (counts.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= top)
            .select("column_name", "rank", "value", "count"))


def feature_info(df: DataFrame) -> DataFrame:
    """Row per column: type, missing and unique counts with shares, numeric mean/std/range."""
    fields = df.schema.fields
    spark = df.sparkSession
    numeric = [f.name for f in fields if K.kind_of(f.dataType) == K.NUMERIC]
    meta = spark.createDataFrame(
        [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(fields)],
        "position int, column_name string, spark_type string")
    miss = missing_profile(df, with_rows=True)
    dist = distinct_counts(df).drop("position")
    mom = _moments(df, numeric).select("column_name", "mean", "std", "min", "max")
    out = (F.broadcast(meta).join(miss, "column_name").join(dist, "column_name")
           .join(mom, "column_name", "left"))
    return (out.orderBy("position")
            .select("column_name", "spark_type", F.col("missing_count").alias("missing"),
                    F.col("missing_pct"), F.col("distinct_count").alias("unique"),
                    (100.0 * F.col("distinct_count") / F.col("_rows")).alias("unique_pct"),
                    F.round("mean", 2).alias("mean"), F.round("std", 2).alias("std"),
                    "min", "max"))


def preview(df: DataFrame, first: list[str], n: int = 10) -> DataFrame:
    """First ``n`` rows ordered by ``first`` then every other column, nulls first."""
    rest = [c for c in df.columns if c not in first]
    order = [K.col(c).asc_nulls_first() for c in first + rest]
    return df.orderBy(*order).limit(n)


def detect_target(df: DataFrame, max_last_distinct: int = 10) -> tuple[str | None, str | None]:
    """Guess the target: a conventional name first, else a low-cardinality last column."""
    for f in df.schema.fields:
        if f.name.lower() in TARGET_NAMES:
            return f.name, "name"
    last = df.schema.fields[-1]
    probe = (df.select(K.clean(last.name, last.dataType).alias("v")).dropna().distinct()
             .limit(max_last_distinct + 1).count())
    if probe <= max_last_distinct:
        return last.name, "last_column"
    return None, None


def problem_type_of(distinct: Column, rows: Column, is_string: bool,
                    max_classes: int = 20, ratio: float = 0.05) -> Column:
    """classification when the target is a string, has few values, or few per row."""
    if is_string:
        return F.lit("classification")
    return (F.when((distinct <= max_classes) | (distinct / rows < ratio), "classification")
            .otherwise("regression"))


def target_profile(df: DataFrame, target: str) -> DataFrame:
    """``(distinct, rows, missing, problem_type)`` for one target column, one pass."""
    dtype = df.schema[target].dataType
    x = K.clean(target, dtype)
    stats = df.agg(F.count_distinct(x).alias("distinct"), F.count(F.lit(1)).alias("rows"),
                   F.count_if(x.isNull()).alias("missing"))
    is_string = K.kind_of(dtype) == K.CATEGORICAL
    return stats.withColumn("problem_type",
                            problem_type_of(F.col("distinct"), F.col("rows"), is_string))

"""Preparation: prune useless columns, fill nulls, drop rows without a target, encode strings.

:func:`fit_preparation` is the eager half: it computes per-column statistics on the cluster
(distinct counts, medians, modes, vocabularies) and keeps only those on the driver, in a
:class:`PreparedModel`. :meth:`PreparedModel.transform` is the lazy half: one filter and one
projection, so Catalyst pushes the column selection into the scan. The model saves to and
loads from JSON, so new rows can be given the same treatment later.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurelens.functions import columns as K
from featurelens.functions.ranks import exact_quantiles, long_values
from featurelens.operators.profile import distinct_counts, value_counts
from featurelens.session import ensure_checkpoint_dir, new_job_dir

CARDINALITY_THRESHOLD = 50
# Vocabularies up to this size are applied as literal maps, longer ones by a join.
LITERAL_VOCAB_LIMIT = 10_000


@dataclass
class PreparedModel:
    """Everything needed to prepare rows the same way again."""

    target: str
    target_kind: str
    features: list[str]                       # kept features, in table order
    kinds: dict[str, str]                     # kind of each kept feature
    numeric_fills: dict[str, float]           # fill value per numeric-like feature
    string_fills: dict[str, str]              # fill value per string feature
    vocabularies: dict[str, list[str]]        # sorted distinct values per string feature
    target_classes: list[str] | None          # sorted classes of a string target
    strategy: str = "median"
    audit: list[tuple] = field(default_factory=list)
    scaling: str | None = None                # None, "standard" or "minmax"
    scales: dict[str, list[float]] = field(default_factory=dict)   # (shift, divisor)
    encode: bool = True                       # whether strings become codes
    # Folders of (value, code) for string features with long vocabularies.
    vocabulary_tables: dict[str, str] = field(default_factory=dict)

    # -- applying -------------------------------------------------------------------------

    def _filled_string(self, name: str) -> Column:
        return F.coalesce(K.col(name), F.lit(self.string_fills.get(name)))

    def _code(self, name: str) -> Column:
        """Code of a string feature, null for values outside its vocabulary."""
        if name in self.vocabulary_tables:
            return K.col(f"__code_{name}")
        codes = F.create_map(*[x for i, v in enumerate(self.vocabularies[name])
                               for x in (F.lit(v), F.lit(i))])
        return F.element_at(codes, self._filled_string(name)).cast("int")

    def _with_long_vocabularies(self, df: DataFrame) -> DataFrame:
        for c, path in self.vocabulary_tables.items():
            words = df.sparkSession.read.parquet(path).select(
                F.col("value").alias(f"__value_{c}"), F.col("code").alias(f"__code_{c}"))
            df = df.join(words, self._filled_string(c) == K.col(f"__value_{c}"), "left")
        return df

    def feature_columns(self, df: DataFrame) -> list[Column]:
        types = {f.name: f.dataType for f in df.schema.fields}
        out = []
        for c in self.features:
            if self.kinds[c] == K.CATEGORICAL:
                x = self._code(c) if self.encode else self._filled_string(c)
            else:
                x = K.as_double(c, types[c])
                fill = self.numeric_fills.get(c)
                if fill is not None:
                    x = F.coalesce(x, F.lit(float(fill)))
            out.append(self._scaled(c, x).alias(c))
        return out

    def _scaled(self, name: str, value: Column) -> Column:
        """Apply the fitted scaling of one column; constant columns become 0."""
        if name not in self.scales:
            return value
        shift, divisor = self.scales[name]
        if not divisor:
            return F.lit(0.0)
        return (value - F.lit(shift)) / F.lit(divisor)

    def target_column(self, df: DataFrame) -> Column:
        t = K.col(self.target)
        if self.target_classes is not None:
            mapping = F.create_map(*[x for i, v in enumerate(self.target_classes)
                                     for x in (F.lit(v), F.lit(i))])
            return F.element_at(mapping, t).cast("int").alias(self.target)
        types = {f.name: f.dataType for f in df.schema.fields}
        return K.clean(self.target, types[self.target]).alias(self.target)

    def transform(self, df: DataFrame, keep_target: bool = True,
                  keep_unlabelled: bool = False) -> DataFrame:
        """Prepared rows: features in table order, then the target.

        Rows without a target are left out unless ``keep_unlabelled`` is set, as for new rows
        that a model is to predict. With the strategy ``drop`` rows that lack any feature are
        left out as well.
        """
        types = {f.name: f.dataType for f in df.schema.fields}
        present = F.lit(True) if keep_unlabelled else K.clean(self.target, types[self.target]).isNotNull()
        if self.strategy == "drop":
            for c in self.features:
                present = present & K.clean(c, types[c]).isNotNull()
        cols = self.feature_columns(df) + ([self.target_column(df)] if keep_target else [])
        return self._with_long_vocabularies(df.where(present)).select(*cols)

    def split_unknown(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """``df`` in two: rows whose strings all have a code, and rows with an unknown string."""
        unknown = F.lit(False)
        for c in self.features:
            if self.kinds[c] == K.CATEGORICAL:
                unknown = unknown | (K.col(c).isNotNull() & self._code(c).isNull())
        marked = self._with_long_vocabularies(df)
        columns = [K.col(c) for c in df.columns]
        return marked.where(~unknown).select(*columns), marked.where(unknown).select(*columns)

    # -- persistence ----------------------------------------------------------------------

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @staticmethod
    def from_json(text: str) -> "PreparedModel":
        d = json.loads(text)
        d["audit"] = [tuple(a) for a in d.get("audit", [])]
        return PreparedModel(**d)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as one JSON text file below ``path`` (any Hadoop file system).

        Fails if ``path`` already exists, so an earlier model is never replaced silently.
        """
        spark.createDataFrame([(self.to_json(),)], "value string").coalesce(1) \
            .write.text(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> "PreparedModel":
        return PreparedModel.from_json(spark.read.text(path).first()[0])

    def audit_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.audit, "step string, column_name string, value bigint")


# ---------------------------------------------------------------------------------------
# Fitting
# ---------------------------------------------------------------------------------------

def modes(df: DataFrame, names: list[str]) -> DataFrame:
    """``(column_name, mode, filled_count)``: most frequent value, smallest on a tie."""
    if not names:
        return df.sparkSession.createDataFrame(
            [], "column_name string, fill_value string, filled_count bigint")
    counts = value_counts(df, names)
    order = Window.partitionBy("column_name").orderBy(F.col("count").desc(),
                                                      F.col("value").asc())
    top = (counts.withColumn("_r", F.row_number().over(order)).where(F.col("_r") == 1)
           .select("column_name", F.col("value").alias("fill_value")))
    nulls = _null_counts(df, names)
    return top.join(nulls, "column_name").select("column_name", "fill_value", "filled_count")


def numeric_modes(df: DataFrame, names: list[str]) -> DataFrame:
    """``(column_name, fill_value)``: most frequent number per column, the smallest on a tie."""
    types = {f.name: f.dataType for f in df.schema.fields}
    counts = (long_values(df, names, [K.as_double(c, types[c]) for c in names])
              .groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("count")))
    first = F.struct(-F.col("count"), "v")
    return counts.groupBy("column_name").agg(F.min_by("v", first).alias("fill_value"))


def fill_nulls(df: DataFrame, fills: dict[str, float | str]) -> DataFrame:
    """``df`` with the nulls (and NaN) of each listed column replaced; numbers become doubles."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.select(*[
        K.col(c) if c not in fills else
        F.coalesce(K.col(c) if isinstance(fills[c], str) else K.as_double(c, types[c]),
                   F.lit(fills[c])).alias(c) for c in df.columns])


def _null_counts(df: DataFrame, names: list[str]) -> DataFrame:
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = [F.count_if(K.clean(c, types[c]).isNull()).alias(f"n{i}") for i, c in
            enumerate(names)]
    row = df.agg(*aggs)
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                         F.col(f"n{i}").alias("filled_count"))
                                for i, c in enumerate(names)]))
    return row.select(cells.alias("_c")).select("_c.*")


def medians(df: DataFrame, names: list[str], with_nulls: bool = True) -> DataFrame:
    """``(column_name, fill_value, filled_count)``: exact interpolated median of non-nulls.

    ``with_nulls=False`` leaves out ``filled_count`` and the scan that counts nulls.
    """
    if not names:
        return df.sparkSession.createDataFrame(
            [], "column_name string, fill_value double, filled_count bigint")
    types = {f.name: f.dataType for f in df.schema.fields}
    vals = long_values(df, names, [K.as_double(c, types[c]) for c in names])
    med = exact_quantiles(vals, "column_name", "v", [0.5]).select(
        "column_name", F.col("q0").alias("fill_value"))
    if not with_nulls:
        return med
    return med.join(_null_counts(df, names), "column_name")


def means(df: DataFrame, names: list[str]) -> DataFrame:
    """``(column_name, fill_value, filled_count)``: mean of non-nulls; all-null columns omitted."""
    types = {f.name: f.dataType for f in df.schema.fields}
    row = df.agg(*[F.avg(K.as_double(c, types[c])).alias(f"a{i}") for i, c in enumerate(names)])
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                         F.col(f"a{i}").alias("fill_value"))
                                for i, c in enumerate(names)]))
    avg = row.select(cells.alias("_c")).select("_c.*").where(F.col("fill_value").isNotNull())
    return avg.join(_null_counts(df, names), "column_name")


@dataclass
class Pruning:
    """Kept features, audit rows of the dropped ones, and what one scan found on the way."""

    kept: list[str]
    audit: list[tuple]
    distinct: dict[str, int]                  # distinct values of each string feature
    nulls: dict[str, int]                     # nulls per column, the target's included
    rows: int


def prune(df: DataFrame, target: str, remove_high_cardinality: bool = True,
          threshold: int = CARDINALITY_THRESHOLD) -> Pruning:
    """Drop constant features and strings with more than ``threshold`` distinct values.

    A column is constant when its smallest value is its largest, which one aggregation without
    a shuffle of values finds; only strings have their distinct values counted.
    """
    df = K.cleaned(df)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, f in enumerate(df.schema.fields):
        aggs.append(F.count(K.col(f.name)).alias(f"n{i}"))
        if K.kind_of(f.dataType) != K.OTHER:
            aggs.append((F.min(K.col(f.name)) == F.max(K.col(f.name))).alias(f"same{i}"))
    found = df.agg(*aggs).first()
    strings = [c for c in K.columns_of_kind(df, K.CATEGORICAL) if c != target]
    distinct = {r["column_name"]: r["distinct_count"]
                for r in distinct_counts(df, strings).collect()} if strings else {}
    kept, audit, nulls = [], [], {}
    for i, f in enumerate(df.schema.fields):
        nulls[f.name] = found["rows"] - found[f"n{i}"]
        if f.name == target:
            continue
        if K.kind_of(f.dataType) == K.OTHER:
            audit.append(("dropped_unsupported_type", f.name, None))
        elif not found[f"n{i}"] or found[f"same{i}"]:
            audit.append(("dropped_constant", f.name, min(found[f"n{i}"], 1)))
        elif remove_high_cardinality and distinct.get(f.name, 0) > threshold:
            audit.append(("dropped_high_cardinality", f.name, distinct[f.name]))
        else:
            kept.append(f.name)
    return Pruning(kept, audit, distinct, nulls, found["rows"])


def _write_vocabulary(values: DataFrame) -> str:
    """Number the distinct ``value`` rows in sorted order from 0; returns the folder written.

    Each sorted partition numbers its own rows, and the sizes of those before it are added.
    """
    ensure_checkpoint_dir(values.sparkSession)
    numbered = (values.orderBy("value").withColumn("id", F.monotonically_increasing_id())
                .select("value", F.shiftright("id", 33).alias("part"),
                        F.col("id").bitwiseAND((1 << 33) - 1).alias("slot")).checkpoint())
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition.
    starts = (numbered.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
              .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")))
    path = new_job_dir(values.sparkSession, "vocabulary")
    (numbered.join(F.broadcast(starts), "part")
     .select("value", (F.col("start") + F.col("slot")).cast("int").alias("code")).write.parquet(path))
    return path


def fit_preparation(df: DataFrame, target: str, handle_missing: str = "auto",
                    remove_high_cardinality: bool = True,
                    cardinality_threshold: int = CARDINALITY_THRESHOLD,
                    scale: str | None = None, encode: bool = True) -> PreparedModel:
    """Fit the default preparation of a table for scoring against ``target``.

    In order: drop features with at most one distinct non-null value; drop string features
    with more than ``cardinality_threshold`` values; fit fill values on all rows (interpolated
    median for ``auto``/``median``, mean for ``mean``, most frequent value for strings);
    drop rows whose target is null; fit each string feature's sorted vocabulary on the
    remaining, filled rows. Timestamps become UTC epoch seconds and booleans 0/1. With
    ``scale="standard"`` every feature, codes included, is then centred and divided by its
    population standard deviation; with ``scale="minmax"`` mapped to [0, 1]; both are fitted
    on the prepared rows, and constant columns become 0. With ``encode=False`` strings are
    filled but stay text, and are never scaled.
    """
    if scale not in (None, "standard", "minmax"):
        raise ValueError(f"unknown scaling {scale!r}")
    if target not in df.columns:
        raise ValueError(f"target column {target!r} is not in the table")
    if handle_missing not in ("auto", "median", "mean", "mode", "drop"):
        raise ValueError(f"unknown missing-value strategy {handle_missing!r}")
    df = K.cleaned(df)
    types = {f.name: f.dataType for f in df.schema.fields}
    target_kind = K.kind_of(types[target])
    has_target = K.col(target).isNotNull()
    pruning = prune(df, target, remove_high_cardinality, cardinality_threshold)
    kept, null_counts, n_rows = pruning.kept, pruning.nulls, pruning.rows
    kinds = {c: K.kind_of(types[c]) for c in kept}
    strings = [c for c in kept if kinds[c] == K.CATEGORICAL]
    numeric_like = [c for c in kept if kinds[c] != K.CATEGORICAL]

    numeric_fills: dict[str, float] = {}
    string_fills: dict[str, str] = {}
    if handle_missing != "drop":
        if handle_missing in ("auto", "median"):
            fitted = medians(df, numeric_like, with_nulls=False)
        elif handle_missing == "mean":
            fitted = means(df, numeric_like)
        else:
            fitted = numeric_modes(df, numeric_like)
        for r in fitted.collect():
            numeric_fills[r["column_name"]] = float(r["fill_value"])
        for r in modes(df, strings).collect():
            string_fills[r["column_name"]] = r["fill_value"]
    kept_rows = df.where(has_target)
    if handle_missing == "drop":
        complete = F.lit(True)
        for c in kept:
            complete = complete & K.col(c).isNotNull()
        kept_rows = kept_rows.where(complete)

    filled = kept_rows.select(*[F.coalesce(K.col(c), F.lit(string_fills.get(c))).alias(c)
                                for c in strings])
    vocabularies: dict[str, list[str]] = {c: [] for c in strings}
    vocabulary_tables: dict[str, str] = {}
    if encode and strings:
        long = [c for c in strings if pruning.distinct[c] > LITERAL_VOCAB_LIMIT]
        vocabulary_tables = {c: _write_vocabulary(
            filled.select(K.col(c).alias("value")).distinct()) for c in long}
        short = [c for c in strings if c not in long]
        if short:
            for r in (value_counts(filled, short).select("column_name", "value")
                      .orderBy("column_name", "value").collect()):
                vocabularies[r["column_name"]].append(r["value"])
    target_classes = None
    if target_kind == K.CATEGORICAL:
        target_classes = [r[0] for r in kept_rows.select(target).distinct().orderBy(target)
                          .collect()]

    audit = [("rows_before", None, n_rows), ("columns_before", None, len(df.columns))] + pruning.audit
    for c in kept:
        if null_counts[c] > 0 and (c in numeric_fills or c in string_fills):
            audit.append(("imputed", c, null_counts[c]))
    for c in strings if encode else []:
        size = (df.sparkSession.read.parquet(vocabulary_tables[c]).count()
                if c in vocabulary_tables else len(vocabularies[c]))
        audit.append(("encoded", c, size))
    if null_counts[target] > 0:
        audit.append(("dropped_target_rows", target, null_counts[target]))
    model = PreparedModel(target=target, target_kind=target_kind, features=kept, kinds=kinds,
                          numeric_fills=numeric_fills, string_fills=string_fills,
                          vocabularies=vocabularies, target_classes=target_classes,
                          strategy=handle_missing, audit=audit, encode=encode,
                          vocabulary_tables=vocabulary_tables)
    rows_after = kept_rows.count() if handle_missing == "drop" else n_rows - null_counts[target]
    model.audit += [("rows_after", None, rows_after), ("columns_after", None, len(kept) + 1)]
    scaled = kept if encode else numeric_like
    if scale is not None and scaled:
        prepared = model.transform(df, keep_target=False)
        if scale == "standard":
            params = standard_scaling(prepared, scaled).collect()
            model.scales = {r["column_name"]: [r["mean"], r["std"]] for r in params}
        else:
            params = minmax_scaling(prepared, scaled).collect()
            model.scales = {r["column_name"]: [r["min"], r["max"] - r["min"]] for r in params}
        model.scaling = scale
        for c in scaled:
            model.audit.append(("scaled", c, None))
    return model


# ---------------------------------------------------------------------------------------
# Individual steps, as tables of what they would do
# ---------------------------------------------------------------------------------------

def drop_constant_report(df: DataFrame, features: list[str]) -> DataFrame:
    """``(column_name, distinct_nonnull, dropped)``: at most one distinct non-null value goes."""
    counts = distinct_counts(K.cleaned(df), features)
    return counts.select("column_name", F.col("distinct_count").alias("distinct_nonnull"),
                         (F.col("distinct_count") <= 1).alias("dropped"))


def high_cardinality_report(df: DataFrame, features: list[str],
                            threshold: int = CARDINALITY_THRESHOLD) -> DataFrame:
    """``(column_name, distinct_count, dropped)`` for string features."""
    counts = distinct_counts(df, features)
    return counts.select("column_name", "distinct_count",
                         (F.col("distinct_count") > threshold).alias("dropped"))


def drop_incomplete_rows(df: DataFrame, features: list[str], target: str) -> DataFrame:
    """Rows complete (no null, no NaN) in every listed feature and the target, raw values."""
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = features + [target]
    complete = F.lit(True)
    for c in cols:
        complete = complete & K.clean(c, types[c]).isNotNull()
    return df.where(complete).select(*[K.col(c) for c in cols])


def missing_target_report(df: DataFrame, target: str) -> DataFrame:
    """``(rows_before, rows_dropped, rows_after)`` for dropping rows without a target."""
    types = {f.name: f.dataType for f in df.schema.fields}
    missing = K.clean(target, types[target]).isNull()
    return (df.agg(F.count(F.lit(1)).alias("rows_before"),
                   F.count_if(missing).alias("rows_dropped"))
            .withColumn("rows_after", F.col("rows_before") - F.col("rows_dropped")))


def vocabulary_table(model: PreparedModel, prepared: DataFrame) -> DataFrame:
    """``(column_name, value, code, row_count)`` for every encoded string feature."""
    spark = prepared.sparkSession
    strings = [c for c in model.features if model.kinds[c] == K.CATEGORICAL]
    vocab = spark.createDataFrame(
        [(c, v, i) for c in strings for i, v in enumerate(model.vocabularies[c])],
        "column_name string, value string, code int")
    for c, path in model.vocabulary_tables.items():
        vocab = vocab.unionByName(spark.read.parquet(path).withColumn("column_name", F.lit(c)))
    codes = long_values(prepared, strings, [K.col(c) for c in strings], value="code")
    counts = codes.groupBy("column_name", "code").agg(F.count(F.lit(1)).alias("row_count"))
    return (vocab.join(counts, ["column_name", "code"], "left")
            .select("column_name", "value", "code",
                    F.coalesce("row_count", F.lit(0)).alias("row_count")))


def target_classes_table(df: DataFrame, target: str) -> DataFrame:
    """``(class_value, code, row_count)`` for a string target; rows without target dropped."""
    counts = (df.where(K.col(target).isNotNull())
              .groupBy(K.col(target).alias("class_value"))
              .agg(F.count(F.lit(1)).alias("row_count")))
    code = F.row_number().over(Window.orderBy("class_value")) - 1
    # One row per class: the window runs over the (small) list of distinct classes.
    return counts.select("class_value", code.cast("int").alias("code"), "row_count")


def standard_scaling(prepared: DataFrame, features: list[str]) -> DataFrame:
    """``(column_name, mean, std)``: column mean and population standard deviation."""
    row = prepared.agg(*[F.struct(F.avg(K.col(c)).alias("mean"),
                                  F.stddev_pop(K.col(c)).alias("std")).alias(f"s{i}")
                         for i, c in enumerate(features)])
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"s{i}.mean")
                                         .alias("mean"), F.col(f"s{i}.std").alias("std"))
                                for i, c in enumerate(features)]))
    return row.select(cells.alias("_c")).select("_c.*")


def minmax_scaling(prepared: DataFrame, features: list[str]) -> DataFrame:
    """``(column_name, min, max)`` of every feature."""
    row = prepared.agg(*[F.struct(F.min(K.col(c)).cast("double").alias("min"),
                                  F.max(K.col(c)).cast("double").alias("max")).alias(f"s{i}")
                         for i, c in enumerate(features)])
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                         F.col(f"s{i}.min").alias("min"),
                                         F.col(f"s{i}.max").alias("max"))
                                for i, c in enumerate(features)]))
    return row.select(cells.alias("_c")).select("_c.*")


def apply_standard(prepared: DataFrame, params: dict[str, tuple[float, float]]) -> DataFrame:
    """(x − mean) / std per column, 0 for every row of a column whose std is 0."""
    out = []
    for c in prepared.columns:
        if c in params:
            mean, std = params[c]
            expr = F.lit(0.0) if not std else (K.col(c) - F.lit(mean)) / F.lit(std)
            out.append(expr.alias(c))
        else:
            out.append(K.col(c))
    return prepared.select(*out)


def apply_minmax(prepared: DataFrame, params: dict[str, tuple[float, float]]) -> DataFrame:
    """(x − min) / (max − min) per column, 0 when max equals min."""
    out = []
    for c in prepared.columns:
        if c in params:
            lo, hi = params[c]
            expr = F.lit(0.0) if hi == lo else (K.col(c) - F.lit(lo)) / F.lit(hi - lo)
            out.append(expr.alias(c))
        else:
            out.append(K.col(c))
    return prepared.select(*out)


def zero_fill(df: DataFrame, features: list[str]) -> tuple[DataFrame, DataFrame]:
    """Replace nulls (and NaN) by 0 in numeric features; also report the count per column."""
    types = {f.name: f.dataType for f in df.schema.fields}
    report = _null_counts(df, features)
    filled = df.select(*[F.coalesce(K.as_double(c, types[c]), F.lit(0.0)).alias(c)
                         if c in features else K.col(c) for c in df.columns])
    return filled, report


def variance_selection(df: DataFrame, features: list[str], threshold: float = 0.01,
                       fallback: bool = True) -> DataFrame:
    """``(column_name, variance, selected)``: population variance after zero fill.

    A column is selected when its variance is strictly above the threshold; when no column
    passes and ``fallback`` is set, every column is selected.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    row = df.agg(*[F.var_pop(F.coalesce(K.as_double(c, types[c]), F.lit(0.0))).alias(f"v{i}")
                   for i, c in enumerate(features)])
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                         F.col(f"v{i}").alias("variance"))
                                for i, c in enumerate(features)]))
    long = row.select(cells.alias("_c")).select("_c.*")
    passes = F.col("variance") > threshold
    any_pass = F.max(passes.cast("int")).over(Window.partitionBy())
    # The window spans one row per feature, not per table row.
    sel = passes | (F.lit(fallback) & (any_pass == 0))
    return long.withColumn("selected", sel)


def top_variance(df: DataFrame, features: list[str], top_n: int = 20) -> DataFrame:
    """``(column_name, variance, rank)``: the top_n columns by sample variance.

    Ties go by column name and null variances (fewer than two values) come last.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    row = df.agg(*[F.var_samp(K.as_double(c, types[c])).alias(f"v{i}")
                   for i, c in enumerate(features)])
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                         F.col(f"v{i}").alias("variance"))
                                for i, c in enumerate(features)]))
    long = row.select(cells.alias("_c")).select("_c.*")
    order = Window.orderBy(F.col("variance").desc_nulls_last(), F.col("column_name"))
    # One row per feature: this window never sees table rows.
    return (long.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= top_n))


def project_selected(prepared: DataFrame, names: list[str]) -> DataFrame:
    """The listed columns in list order; unknown names ignored, repeats kept once."""
    seen, kept = set(), []
    for n in names:
        if n in prepared.columns and n not in seen:
            seen.add(n)
            kept.append(n)
    if not kept:
        raise ValueError("no listed feature is present in the table")
    return prepared.select(*[K.col(c) for c in kept])

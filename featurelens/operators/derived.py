"""Features that repeat others, and products of columns that would make good new features."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featurelens.functions import columns as K
from featurelens.operators.scoring.correlation import pearson_importance, pearson_table
from featurelens.operators.views import pearson_matrix

#: A product whose spread is below this share of its size is constant but for rounding.
FLAT = 1e-12


def select_nonredundant(prepared: DataFrame, features: list[str], target: str, limit: float = 0.9) -> DataFrame:
    """Keep each feature unless a better one already kept correlates with it by ``limit`` or more.

    Features are taken in the order of their correlation with the target. ``duplicate_of`` is the
    best kept feature that stands for a dropped one. Only the correlations between columns, never
    rows, reach the driver.
    """
    ranked = pearson_importance(prepared, features, target).orderBy("rank").collect()
    alike = {(r["col_a"], r["col_b"]): r["r"]
             for r in pearson_matrix(prepared, features).where(F.abs("r") >= limit).collect()}
    kept, rows = [], []
    for r in ranked:
        name = r["feature"]
        better = next((k for k in kept if (name, k) in alike), None)
        if better is None:
            kept.append(name)
        rows.append((name, r["importance"], r["rank"], better is None, better, alike.get((name, better))))
    return prepared.sparkSession.createDataFrame(
        rows, "feature string, importance double, rank int, kept boolean, duplicate_of string, correlation double")


def suggest_products(df: DataFrame, names: list[str], target: str) -> DataFrame:
    """Correlation of the target with every product of two centred columns, squares included.

    ``gain`` is how much stronger that is than the better of the two columns alone. ``target`` is a
    numeric column; rows without it are left out, and so are columns with fewer than two
    distinct values and products without a defined correlation.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    data = (df.where(K.col(target).isNotNull())
            .select(K.col(target).cast("double").alias("y"), *[K.as_double(n, types[n]).alias(f"x{i}") for i, n in enumerate(names)]))
    columns = [f"x{i}" for i in range(len(names))]
    found = data.agg(*[f(c).alias(f"{k}_{c}") for c in columns for k, f in (("mean", F.avg), ("low", F.min), ("high", F.max))]).first()
    columns = sorted((c for c in columns if found[f"low_{c}"] != found[f"high_{c}"]), key=lambda c: names[int(c[1:])])
    result = "column_a string, column_b string, correlation double, parent_correlation double, gain double, rank int"
    if not columns:
        return df.sparkSession.createDataFrame([], result)
    single = {r["feature"]: r["r"] for r in pearson_table(data, columns, "y").collect()}
    pairs = [(i, a, b) for i, (a, b) in enumerate((a, b) for k, a in enumerate(columns) for b in columns[k:])]
    centred = data.select("y", *[(F.col(c) - F.lit(found[f"mean_{c}"])).alias(c) for c in columns])
    # One row per pair leaves each task, however many rows it reads.
    products = (centred.select("y", F.posexplode(F.array(*[F.col(a) * F.col(b) for _, a, b in pairs])).alias("pair", "x")).where("x is not null")
                .groupBy("pair").agg(F.covar_pop("x", "y").alias("c"), F.stddev_pop("x").alias("sx"), F.stddev_pop("y").alias("sy"),
                                     F.avg(F.abs("x")).alias("size")))
    parents = [(i, names[int(a[1:])], names[int(b[1:])], max((abs(single[c]) for c in (a, b) if single[c] is not None), default=None))
               for i, a, b in pairs]
    table = df.sparkSession.createDataFrame(parents, "pair int, column_a string, column_b string, parent_correlation double")
    r = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("c") / (F.col("sx") * F.col("sy"))))
    return (products.where((F.col("sx") > FLAT * F.col("size")) & (F.col("sy") > 0)).join(F.broadcast(table), "pair")
            .select("column_a", "column_b", r.alias("correlation"), "parent_correlation")
            .withColumn("gain", F.abs("correlation") - F.col("parent_correlation"))
            .withColumn("rank", F.row_number().over(Window.orderBy(F.desc("gain"), "column_a", "column_b"))))

"""Correlation-based scores: Pearson, Spearman, and univariate F tests.

Every scorer reads the prepared table once with one aggregation covering all features, so a
wide table costs one pass, not one per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featurelens.functions import columns as K
from featurelens.functions.ranks import running_counts
from featurelens.functions.stats import f_upper_tail, pearson_p_value
from featurelens.session import ensure_checkpoint_dir

#: So many ranks of a target, a few megabytes, are sent to every task.
BROADCAST_RANKS = 100_000


def rank_by_importance(scores: DataFrame) -> DataFrame:
    """Add ``rank``: importance descending, ties by feature name, from 1.

    The window spans one row per feature, never table rows.
    """
    order = Window.orderBy(F.col("importance").desc(), F.col("feature").asc())
    return scores.withColumn("rank", F.row_number().over(order))


def _unpivot(row: DataFrame, features: list[str], fields: list[str]) -> DataFrame:
    cells = F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.lit(i).alias("position"),
                 *[F.col(f"{k}__{i}").alias(k) for k in fields])
        for i, f in enumerate(features)]))
    keep = [c for c in row.columns if not any(c.startswith(f"{k}__") for k in fields)]
    return row.select(*keep, cells.alias("_c")).select(*keep, "_c.*")


def pearson_table(df: DataFrame, features: list[str], target: str) -> DataFrame:
    """``(feature, position, n, r)`` over rows where feature and target are both present.

    r is null when either side is constant on those rows or fewer than two rows exist.
    """
    y = K.col(target).cast("double")
    aggs = []
    for i, f in enumerate(features):
        x = K.col(f).cast("double")
        both = x.isNotNull() & y.isNotNull()
        xm, ym = F.when(both, x), F.when(both, y)
        aggs += [F.count(xm).alias(f"n__{i}"), F.covar_pop(xm, ym).alias(f"cov__{i}"),
                 F.stddev_pop(xm).alias(f"sx__{i}"), F.stddev_pop(ym).alias(f"sy__{i}")]
    long = _unpivot(df.agg(*aggs), features, ["n", "cov", "sx", "sy"])
    r = F.when((F.col("n") >= 2) & (F.col("sx") > 0) & (F.col("sy") > 0),
               F.greatest(F.lit(-1.0), F.least(F.lit(1.0),
                                               F.col("cov") / (F.col("sx") * F.col("sy")))))
    return long.select("feature", "position", "n", r.alias("r"))


def pearson_importance(df: DataFrame, features: list[str], target: str) -> DataFrame:
    """|r| with the target, signed r, two-sided p-value, significance and rank.

    A constant feature gets r = 0, importance 0 and p = 1.
    """
    t = pearson_table(df, features, target)
    r = F.coalesce(F.col("r"), F.lit(0.0))
    p = F.when(F.col("r").isNull(), F.lit(1.0)).otherwise(pearson_p_value(r, F.col("n")))
    out = t.select("feature", F.abs(r).alias("importance"), r.alias("correlation"),
                   p.alias("p_value"))
    return rank_by_importance(out.withColumn("significant", F.col("p_value") < 0.05)).select(
        "feature", "importance", "correlation", "p_value", "significant", "rank")


def mid_ranks(long: DataFrame, key: str, value: str) -> DataFrame:
    """``(key, value, cnt, avg_rank)``: average 1-based rank of each distinct value per key.

    Tied values share the mean of the positions they occupy. Exact, and computed on value
    counts through range-cut running sums, so no task holds a whole column.
    """
    ensure_checkpoint_dir(long.sparkSession)
    # Checkpointed so that the range cuts and the running sums share one scan of the source.
    counts = long.groupBy(key, value).agg(F.count(F.lit(1)).alias("cnt")).checkpoint()
    ranked = running_counts(counts, key, [value], "cnt")
    return ranked.select(key, value, "cnt",
                         (F.col("_before") + (F.col("cnt") + 1) / 2.0).alias("avg_rank"))


def spearman_correlation(df: DataFrame, features: list[str], target: str) -> DataFrame:
    """Pearson correlation of average ranks of each feature and of the target.

    Rows get the rank of their target first. As equal feature values share a rank, all that
    then counts is how many rows hold a value and the sum of their targets' ranks, so no rank
    of a feature goes back to its rows. A constant feature gives 0.
    """
    ensure_checkpoint_dir(df.sparkSession)
    rows = df.select(K.col(target).cast("double").alias("y"),
                     F.array(*[K.col(f).cast("double") for f in features]).alias("x")).where("y IS NOT NULL")
    y_ranks = mid_ranks(rows.select(F.lit(0).alias("k"), "y"), "k", "y").select("y", F.col("avg_rank").alias("ry")).checkpoint()
    # Ranks of a few classes go to every task; those of a continuous target are sorted and merged.
    y_ranks = F.broadcast(y_ranks) if y_ranks.count() <= BROADCAST_RANKS else y_ranks.hint("merge")
    ry = F.col("ry")
    values = (rows.join(y_ranks, "y").select("ry", F.posexplode("x").alias("position", "x")).where("x IS NOT NULL")
              .groupBy("position", "x").agg(F.count(F.lit(1)).alias("cnt"), F.sum(ry).alias("sy"),
                                            F.sum(ry * ry).alias("syy")).checkpoint())
    c, rx = F.col("cnt").cast("double"), F.col("_before") + (F.col("cnt") + 1) / 2.0
    agg = running_counts(values, "position", ["x"], "cnt").groupBy("position").agg(
        F.sum(c).alias("n"), F.sum(c * rx).alias("sx"), F.sum("sy").alias("sy"),
        F.sum(c * rx * rx).alias("sxx"), F.sum("syy").alias("syy"), F.sum(rx * F.col("sy")).alias("sxy"))
    n = F.col("n")
    cov = F.col("sxy") - F.col("sx") * F.col("sy") / n
    vx = F.col("sxx") - F.col("sx") * F.col("sx") / n
    vy = F.col("syy") - F.col("sy") * F.col("sy") / n
    rho = F.when((vx > 1e-9 * n) & (vy > 1e-9 * n), cov / F.sqrt(vx * vy)).otherwise(0.0)
    names = df.sparkSession.createDataFrame(list(enumerate(features)), "position int, feature string")
    return (F.broadcast(names).join(agg, "position", "left")
            .select("feature", F.coalesce(rho, F.lit(0.0)).alias("spearman_corr")))


def select_best(scores: DataFrame, k: int) -> DataFrame:
    """Mark the min(k, p) highest scores (ties by table position, nulls last)."""
    order = Window.orderBy(F.col("score").desc_nulls_last(), F.col("position"))
    return scores.withColumn("selected", F.row_number().over(order) <= k)


def regression_f(df: DataFrame, features: list[str], target: str, k: int = 10) -> DataFrame:
    """F = (n − 2) r² / (1 − r²) per feature, its upper-tail p-value and the best k."""
    t = pearson_table(df, features, target)
    r2 = F.col("r") * F.col("r")
    f = F.when(F.col("r").isNull() | (r2 >= 1), F.lit(None).cast("double")) \
        .otherwise((F.col("n") - 2) * r2 / (1 - r2))
    out = t.select("feature", (F.col("position") + 1).cast("int").alias("position"),
                   f.alias("score"), "n")
    p = f_upper_tail(F.col("score"), F.lit(1.0), F.col("n") - 2)
    return select_best(out.withColumn("p_value", p), k).select(
        "feature", "position", "score", "p_value", "selected")


def anova_f(df: DataFrame, features: list[str], target: str, k: int = 10) -> DataFrame:
    """One-way ANOVA F of each feature across target classes, its p-value and the best k.

    Per class count, mean and population variance come from one grouped aggregation; the
    rest combines at most (features × classes) rows. SSW = 0 gives null score and p-value.
    """
    per = (df.groupBy(K.col(target).alias("_y"))
           .agg(F.count(F.lit(1)).alias("nj"),
                *[F.struct(F.avg(K.col(f).cast("double")).alias("m"),
                           F.var_pop(K.col(f).cast("double")).alias("v")).alias(f"s{i}")
                  for i, f in enumerate(features)]))
    long = per.select("_y", "nj", F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.lit(i + 1).alias("position"),
                 F.col(f"s{i}.m").alias("m"), F.col(f"s{i}.v").alias("v"))
        for i, f in enumerate(features)])).alias("_c")).select("_y", "nj", "_c.*")
    w = Window.partitionBy("feature")
    n = F.sum("nj").over(w)
    grand = F.sum(F.col("nj") * F.col("m")).over(w) / n
    long = long.withColumn("n", n).withColumn("grand", grand)
    stats = long.groupBy("feature", "position").agg(
        F.first("n").alias("n"), F.count(F.lit(1)).alias("c"),
        F.sum(F.col("nj") * (F.col("m") - F.col("grand")) ** 2).alias("ssb"),
        F.sum(F.col("nj") * F.col("v")).alias("ssw"))
    d1, d2 = F.col("c") - 1, F.col("n") - F.col("c")
    score = F.when((F.col("ssw") <= 0) | (d1 <= 0) | (d2 <= 0), F.lit(None).cast("double")) \
        .otherwise((F.col("ssb") / d1) / (F.col("ssw") / d2))
    out = stats.select("feature", F.col("position").cast("int").alias("position"),
                       score.alias("score"), d1.alias("d1"), d2.alias("d2"))
    p = f_upper_tail(F.col("score"), F.col("d1"), F.col("d2"))
    return select_best(out.withColumn("p_value", p), k).select(
        "feature", "position", "score", "p_value", "selected")

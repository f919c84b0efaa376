"""How far the values of each column have moved between earlier and newer records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurelens.functions import columns as K
from featurelens.functions.ranks import running_sums
from featurelens.session import ensure_checkpoint_dir


def feature_drift(df: DataFrame, is_past: Column, names: list[str]) -> DataFrame:
    """``(feature, past_missing_pct, new_missing_pct, distance, rank)`` for each named column.

    ``distance`` lies between 0 and 1: for numbers and dates the largest gap between the two
    cumulative distributions, for strings half the sum of the gaps between the shares of each
    value. It is null where a side has no values, and a share of missing values is null where
    a side has no records. Without any rows there is no result row.

    All columns are counted by value in one aggregation that combines equal values before the
    shuffle, and everything after it works on these counts.
    """
    ensure_checkpoint_dir(df.sparkSession)
    types = {f.name: f.dataType for f in df.schema.fields}
    text = {n for n in names if K.kind_of(types[n]) == K.CATEGORICAL}
    cells = F.array(*[
        F.struct(F.lit(n).alias("feature"),
                 (F.lit(None) if n in text else K.as_double(n, types[n])).cast("double").alias("number"),
                 (K.col(n) if n in text else F.lit(None)).cast("string").alias("text"))
        for n in names])
    past = F.coalesce(is_past, F.lit(False)).cast("long")
    counts = (df.select(past.alias("past"), F.explode(cells).alias("c")).groupBy("c.feature", "c.number", "c.text")
              .agg(F.sum("past").alias("past"), F.sum(1 - F.col("past")).alias("new")).checkpoint())
    present = F.col("number").isNotNull() | F.col("text").isNotNull()
    sides = counts.groupBy("feature").agg(*[
        F.sum(c).alias(n) for side in ("past", "new")
        for n, c in ((f"{side}_rows", F.col(side)), (f"{side}_values", F.when(present, F.col(side)).otherwise(0)))])

    def gap(past_count: Column, new_count: Column) -> Column:
        return F.abs(F.try_divide(past_count, "past_values") - F.try_divide(new_count, "new_values"))

    small = F.broadcast(sides)  # one row per column
    numbers = running_sums(counts.where("number is not null"), "feature", ["number"], ["past", "new"]).join(small, "feature")
    strings = counts.where("text is not null").join(small, "feature")
    distances = (numbers.groupBy("feature").agg(F.max(gap(F.col("_before_past") + F.col("past"), F.col("_before_new") + F.col("new"))).alias("distance"))
                 .unionByName(strings.groupBy("feature").agg((F.sum(gap(F.col("past"), F.col("new"))) / 2).alias("distance"))))
    missing = [(100 * F.try_divide(F.col(f"{s}_rows") - F.col(f"{s}_values"), F.col(f"{s}_rows"))).alias(f"{s}_missing_pct") for s in ("past", "new")]
    order = Window.orderBy(F.desc_nulls_last("distance"), "feature")
    return (sides.join(distances, "feature", "left").select("feature", *missing, "distance")
            .withColumn("rank", F.row_number().over(order)))

"""Exact running counts and quantiles over many sorted columns at once, without hot tasks.

A window partitioned only by column would put every distinct value of a column into one
task. Instead each column's values are cut into ranges at approximate quantiles; a running
sum inside each range plus the total of all lower ranges gives the exact count of rows
before a value. The cuts only balance the work: the counts stay exact whatever they are.
"""

from __future__ import annotations

import functools
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Ranges per key: at least so many, and more where they would hold more rows than this.
MIN_BUCKETS = 64
ROWS_PER_BUCKET = 1_000_000
#: Accuracy of the sketch that says where quantiles lie.
SKETCH = 5_000


def _range_cuts(df: DataFrame, key: str, value: str, buckets: int | None) -> DataFrame:
    """``(key, _step, _groups)``: approximate quantile cuts per key, in groups of ``_step``.

    Collected once and rebuilt as a small local DataFrame so that every later stage sees the
    same cuts (an approximate aggregate need not repeat itself exactly when recomputed). The
    table has one row per key, so its size is bounded by the number of keys, not rows.
    """
    def cut(ranges: int) -> list:
        probs = [i / ranges for i in range(1, ranges)]
        # The cuts only balance work, so a sketch a few times finer than the ranges does.
        return df.groupBy(key).agg(F.percentile_approx(value, probs, 4 * ranges).alias("c"),
                                   F.count(F.lit(1)).alias("n")).collect()

    found = cut(buckets or MIN_BUCKETS)
    needed = -(-max([r["n"] for r in found], default=0) // ROWS_PER_BUCKET)
    if buckets is None and needed > MIN_BUCKETS:
        found = cut(needed)
    step = max(1, math.isqrt(buckets or max(needed, MIN_BUCKETS)))
    rows = [(r[0], step, [[float(c) for c in r["c"][i:i + step]] for i in range(0, len(r["c"] or []), step)])
            for r in found]
    schema = T.StructType([T.StructField(key, df.schema[key].dataType),
                           T.StructField("_step", T.IntegerType()),
                           T.StructField("_groups", T.ArrayType(T.ArrayType(T.DoubleType())))])
    return df.sparkSession.createDataFrame(rows, schema)


def _bucketed(df: DataFrame, key: str, value: str, buckets: int | None) -> DataFrame:
    """Add ``_bucket``: the range of ``value`` among the cuts of its key.

    A value is compared with the last cut of each group and then within one group, so with
    about twice the square root of the number of cuts.
    """
    cuts = F.broadcast(_range_cuts(df, key, value, buckets))
    passed = F.size(F.filter("_groups", lambda g: F.element_at(g, -1) < F.col(value)))
    rest = F.size(F.filter(F.coalesce(F.get("_groups", F.col("_passed")), F.array().cast("array<double>")),
                           lambda c: c < F.col(value)))
    return (df.join(cuts, key).withColumn("_passed", passed)
            .withColumn("_bucket", F.col("_passed") * F.col("_step") + rest)
            .drop("_passed", "_step", "_groups"))


def running_counts(df: DataFrame, key: str, order: list[str], count: str | None = None,
                   buckets: int | None = None, along: Column | None = None) -> DataFrame:
    """Add ``_before``: the total ``count`` of rows of the same ``key`` that sort before.

    ``order`` lists the sort columns. Ranges are cut by the number ``along``, which must never
    fall along that order; by default it is the first sort column. Where many rows share their
    first value, let ``along`` depend on the later ones too, so that they spread over several
    ranges. Rows must be unique in ``(key, *order)``: reduce to value counts first and pass
    the multiplicity as ``count`` (1 per row when omitted). The result is exact.
    """
    weight = F.col(count) if count else F.lit(1)
    cut = df.withColumn("_along", (F.col(order[0]) if along is None else along).cast("double"))
    bucketed = _bucketed(cut, key, "_along", buckets).drop("_along").withColumn("_w", weight.cast("long"))
    totals = bucketed.groupBy(key, "_bucket").agg(F.sum("_w").alias("_bt"))
    lower = Window.partitionBy(key).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select(key, "_bucket",
                            F.coalesce(F.sum("_bt").over(lower), F.lit(0)).alias("_off"))
    inside = Window.partitionBy(key, "_bucket").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1)
    before_in = F.coalesce(F.sum("_w").over(inside), F.lit(0))
    return (bucketed.join(F.broadcast(offsets), [key, "_bucket"])
            .withColumn("_before", before_in + F.col("_off"))
            .drop("_bucket", "_w", "_off"))


def running_sums(df: DataFrame, key: str, order: list[str], weights: list[str],
                 buckets: int | None = None) -> DataFrame:
    """Like :func:`running_counts` for several weight columns at once.

    Adds ``_before_<w>`` for each weight column ``w``: the sum of ``w`` over rows of the
    same ``key`` that sort strictly before (rows unique in ``(key, *order)``).
    """
    first = order[0]
    bucketed = _bucketed(df, key, first, buckets)
    totals = bucketed.groupBy(key, "_bucket").agg(*[F.sum(w).alias(f"_bt_{w}")
                                                    for w in weights])
    lower = Window.partitionBy(key).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select(key, "_bucket", *[
        F.coalesce(F.sum(f"_bt_{w}").over(lower), F.lit(0)).alias(f"_off_{w}")
        for w in weights])
    inside = Window.partitionBy(key, "_bucket").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1)
    return bucketed.join(F.broadcast(offsets), [key, "_bucket"]).select(*df.columns, *[
        (F.coalesce(F.sum(w).over(inside), F.lit(0)) + F.col(f"_off_{w}")).alias(f"_before_{w}")
        for w in weights])


def exact_quantiles(values: DataFrame, key: str, value: str, probs: list[float]) -> DataFrame:
    """Exact quantiles by linear interpolation at position p·(n − 1), per key.

    ``values`` holds one row per non-null value. A sketch gives a narrow range around each
    quantile; one more pass counts every value inside these ranges, and all rows between them
    together. So only a small share of the values is ever shuffled. Returns
    ``(key, q0, q1, ...)``, one column per probability, as doubles.
    """
    around = [min(max(p + side / SKETCH, 0.0), 1.0) for p in probs for side in (-2, 2)]
    found = values.groupBy(key).agg(F.percentile_approx(F.col(value).cast("double"), around, SKETCH).alias("c"),
                                    F.count(F.lit(1)).alias("n")).collect()
    # The sketch is off by n / SKETCH ranks at most; where that is only a few, every value counts.
    everything = [-math.inf, math.inf] * len(probs)
    cuts = [(r[0], r["n"], [float(c) for c in (r["c"] if r["n"] > 10 * SKETCH else everything)]) for r in found]
    schema = T.StructType([T.StructField(key, values.schema[key].dataType), T.StructField("_n", T.LongType()),
                           T.StructField("_cuts", T.ArrayType(T.DoubleType()))])
    v = F.col(value).cast("double")
    lows, highs = ([F.get("_cuts", F.lit(2 * i + side)) for i in range(len(probs))] for side in (0, 1))
    inside = functools.reduce(lambda a, b: a | b, [(v >= low) & (v <= high) for low, high in zip(lows, highs)])
    passed = functools.reduce(lambda a, b: a + b, [(v >= low).cast("int") for low in lows])
    counts = (values.join(F.broadcast(values.sparkSession.createDataFrame(cuts, schema)), key)  # one row per key
              .select(key, "_n", passed.alias("_passed"), F.when(inside, v).alias("_v"))
              .groupBy(key, "_n", "_passed", "_v").agg(F.count(F.lit(1)).alias("_cnt")))
    # Rows beyond the ranges passed so far follow all values inside them.
    order = Window.partitionBy(key).orderBy("_passed", F.col("_v").asc_nulls_last())
    ranked = counts.withColumn("_end", F.sum("_cnt").over(order.rowsBetween(Window.unboundedPreceding, 0)))

    def at(rank: Column) -> Column:
        return F.max(F.when((F.col("_end") - F.col("_cnt") <= rank) & (rank < F.col("_end")), F.col("_v")))

    quantiles = []
    for i, p in enumerate(probs):
        position = F.lit(p) * (F.col("_n") - 1)
        low, high = at(F.floor(position)), at(F.ceil(position))
        quantiles.append((low + F.max(position - F.floor(position)) * (high - low)).alias(f"q{i}"))
    return ranked.groupBy(key).agg(*quantiles)


def long_values(df: DataFrame, columns: list[str], value_exprs: list[Column],
                name: str = "column_name", value: str = "v") -> DataFrame:
    """Unpivot ``columns`` to ``(name, value)``, one row per non-null cell."""
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias(name), e.alias(value))
                                for c, e in zip(columns, value_exprs)]))
    return df.select(cells.alias("_c")).select("_c.*").where(F.col(value).isNotNull())

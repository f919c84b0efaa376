"""Mixing sources to target weights by Poisson replication.

Each source gets a target share of the output. The share over the source's own size is its
mean repetition rate. Every document is repeated a Poisson number of times with that mean: the
Poisson distribution is inverted at a number hashed from the document, so a rerun draws the
same counts. The copies are then shuffled globally by a second hash.

Rates above ``STEP`` are drawn as a sum of independent Poisson numbers, which is again Poisson,
so a small source with a large share needs no cap.

Sources without a weight of their own, null sources included, share ``other`` as one group.
Shares count over the groups that have documents. Documents with null or empty text count
as ``OVERHEAD`` bytes. Repeated rows draw equal counts. An empty table gives no rows.
The columns ``copy_no`` and ``shuffle_key`` are added; input columns of these names are replaced.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from featurelens.llm.expressions import total, uniform

#: Bytes that a document counts besides its text.
OVERHEAD = 8
#: Largest mean that is drawn in one step, and the terms of its distribution that are tabled:
#: beyond them less than 2**-53 of the probability is left.
STEP, TERMS = 16.0, 80


def balanced_weights(docs: DataFrame, power: float = 0.5, named: int = 100) -> tuple[dict[str, float], float]:
    """Target weights that lift small sources: each share grows with the source's size to ``power``.

    Returns the weights of the ``named`` largest sources and one weight for all others together,
    null sources included, which keep their proportions among each other.
    """
    size = F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + OVERHEAD).cast("double")
    sizes = docs.groupBy("source").agg(size.alias("bytes")).cache()
    largest = sizes.where("source is not null").orderBy(F.desc("bytes"), "source").limit(named).collect()
    rest = (sizes.agg(F.sum("bytes")).first()[0] or 0.0) - sum(r["bytes"] for r in largest)
    sizes.unpersist()
    shares = [r["bytes"] ** power for r in largest] + [max(rest, 0.0) ** power]
    return {r["source"]: s / sum(shares) for r, s in zip(largest, shares)}, shares[-1] / (sum(shares) or 1.0)


def repetition_rates(docs: DataFrame, weights: Mapping[str, float], other: float, size: float = 1.0) -> DataFrame:
    """Per group of sources, its mean repetition rate: (_group, rate), one row for each weight at most and one more.

    ``size`` is the wanted output size as a multiple of the input.
    """
    share = F.coalesce(*[F.when(F.col("_group") == k, F.lit(float(w))) for k, w in weights.items()], F.lit(float(other)))
    sizes = docs.groupBy(_group(weights).alias("_group")).agg(
        F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + OVERHEAD).cast("double").alias("bytes"))
    every = Window.partitionBy()
    return sizes.withColumn("share", share).select(
        "_group", (F.lit(float(size)) * F.col("share") / F.sum("share").over(every) * F.sum("bytes").over(every)
                   / F.col("bytes")).alias("rate"))


def _group(weights: Mapping[str, float]):
    return F.when(F.col("source").isin(*weights), F.col("source")) if weights else F.lit(None).cast("string")


def _distributions(rates: DataFrame) -> DataFrame:
    """Adds ``_steps`` and ``_cdf``: the cumulative Poisson probabilities of one step."""
    grow = lambda a, k: F.struct((a["p"] * F.col("_mean") / k).alias("p"),
                                 F.concat(a["cdf"], F.array(F.element_at(a["cdf"], -1) + a["p"] * F.col("_mean") / k)).alias("cdf"))
    first = F.exp(-F.col("_mean"))
    return (rates.withColumn("_steps", F.greatest(F.ceil(F.col("rate") / STEP), F.lit(1)))
            .withColumn("_mean", F.col("rate") / F.col("_steps"))
            .select("_group", "_steps", F.aggregate(F.sequence(F.lit(1), F.lit(TERMS)),
                                                    F.struct(first.alias("p"), F.array(first).alias("cdf")), grow)["cdf"].alias("_cdf")))


def mix(docs: DataFrame, weights: Mapping[str, float], other: float, size: float = 1.0, seed: int = 0) -> DataFrame:
    """Documents repeated to the target weights, in random order.

    The rates have one row per weight and one more, so they are broadcast and no source, however
    large, is shuffled by its name. Texts are shuffled once, by the hash of document and copy.
    """
    columns = [c for c in docs.columns if c.lower() not in ("copy_no", "shuffle_key")]
    table = F.broadcast(_distributions(repetition_rates(docs, weights, other, size)).withColumnRenamed("_group", "_of"))
    below = lambda u: F.size(F.filter("_cdf", lambda c: c < u)).cast("long")
    text = F.xxhash64("text")
    copies = total(F.transform(F.sequence(F.lit(1), F.col("_steps")), lambda j: below(uniform(F.lit(seed), F.col("doc_id"), text, j))))
    return (docs.select(*[docs[c] for c in columns]).join(table, _group(weights).eqNullSafe(F.col("_of")))
            .withColumn("_copies", copies).where("_copies > 0")
            .select(*columns, F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies"))).alias("copy_no"))
            .withColumn("shuffle_key", F.xxhash64(F.lit(seed + 1), "doc_id", text, "copy_no"))
            .repartition("shuffle_key").sortWithinPartitions("shuffle_key"))

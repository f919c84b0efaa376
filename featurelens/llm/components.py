"""Connected components of a graph kept in a DataFrame."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelens.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b), both long and never null.

    Each round merges every node into the neighbour that comes first in an order hashed anew
    for the round, and keeps only the edges between merged nodes. So long chains shrink by a
    constant factor too, and a node with very many edges only takes part in a minimum, which
    Spark computes before its shuffle. Rounds are checkpointed; nothing reaches the driver but
    whether edges are left: joins are merged, never broadcast. ``component`` is one of the component's nodes.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.where("a <> b").distinct().checkpoint()
    merged = []
    while not edges.isEmpty():
        order = F.struct(F.xxhash64(F.lit(len(merged)), "b").alias("h"), F.col("b").alias("b"))
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        own = F.struct(F.xxhash64(F.lit(len(merged)), "a").alias("h"), F.col("a").alias("b"))
        step = (both.groupBy("a").agg(F.min(order).alias("first"))
                .select(F.col("a").alias("node"), F.least("first", own)["b"].alias("into")).checkpoint())
        merged.append(step)
        for end in ("a", "b"):
            edges = edges.join(step.hint("merge"), F.col(end) == F.col("node")).drop("node", end).withColumnRenamed("into", end)
        edges = edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().checkpoint()
    if not merged:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))

    def follow(later: DataFrame, earlier: DataFrame) -> DataFrame:
        """Nodes of the earlier round with the place that the later rounds moved them to."""
        then = later.select(F.col("node").alias("into"), F.col("into").alias("end"))
        return earlier.join(then.hint("merge"), "into", "left").select("node", F.coalesce("end", "into").alias("into"))

    return reduce(follow, reversed(merged)).select("node", F.col("into").alias("component"))

"""Near-duplicate texts by SimHash fingerprints and ball hashing.

A text's fingerprint has the majority bit of the hashes of its three-word shingles. Texts are
linked when their fingerprints differ in at most three of the 64 bits, and groups are the
connected components of these links.

Links are found by meeting in the middle: every fingerprint emits the variants within half the
radius (up to two flipped bits) and variants are matched by a shuffle. Two fingerprints that are
three bits apart meet where one of them flips a single bit and the other flips two. Of any three
bits two lie in the same half of the fingerprint, so pairs flipped across the halves are not
needed. A match of a single-flip with any other is within three bits by construction, so each
variant links its members to one of them and no pairs are listed; a variant has at most 2,081
different members.

Before that, fingerprints that cannot have a partner are set aside: within three bits, one of
the halves differs by one bit at most, so a fingerprint whose halves, exact or with one flipped
bit, occur nowhere else has none. No link is lost by this.

Joins sort and merge: every side grows with the corpus, and a broadcast would pass through the
driver's memory.

Null, empty and blank texts have fingerprint zero and link like any other. Rows without a
doc_id have a fingerprint and no component.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from featurelens.llm.components import connected_components
from featurelens.llm.texts import lower_words, map_texts
from featurelens.session import new_job_dir

SHINGLE = 3
SEED = 42


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


#: Variants with at most one flipped bit, and those with two flipped bits in the same half.
NEAR = [0, *(_signed(1 << i) for i in range(64))]
FAR = [_signed(1 << i | 1 << j) for half in (range(32), range(32, 64)) for i, j in combinations(half, 2)]


def fingerprint(text: bytes) -> int:
    """Majority bits of the shingle hashes, as a signed 64-bit number."""
    words = lower_words(text)
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(SHINGLE)))) if len(words) >= SHINGLE else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame) -> DataFrame:
    """(doc_id, fingerprint) of every document."""
    return map_texts(docs, lambda texts: {"fingerprint": [fingerprint(t) for t in texts]}, "fingerprint long")


def _with_possible_partner(prints: DataFrame) -> DataFrame:
    """Fingerprints with a half that another one has too, or has with one bit flipped."""
    upper = F.shiftrightunsigned("fingerprint", 32)
    halves = prints.select("fingerprint", F.explode(F.array(
        F.struct(F.lit(0).alias("side"), F.col("fingerprint").bitwiseAND(F.lit((1 << 32) - 1)).alias("half")),
        F.struct(F.lit(1).alias("side"), upper.alias("half")))).alias("h")).select("fingerprint", "h.*")
    there = halves.groupBy("side", "half").agg(F.count("*").alias("n"))
    flips = F.array(*(F.lit(m).cast("long") for m in [0, *(1 << i for i in range(32))]))
    asked = (halves.select("fingerprint", "side", "half", F.explode(flips).alias("flip"))
             .select("fingerprint", "side", F.col("half").bitwiseXOR(F.col("flip")).alias("half"), (F.col("flip") == 0).alias("same")))
    return asked.join(there.hint("merge"), ["side", "half"]).where("not same or n > 1").select("fingerprint").distinct()


def links(prints: DataFrame) -> DataFrame:
    """Edges (a, b) that connect all distinct fingerprints within three bits of each other."""
    # One literal array, folded when the query is planned; the first masks are the near ones.
    masks = F.posexplode(F.split(F.lit(",".join(map(str, NEAR + FAR))), ",").cast("array<long>"))
    # Each fingerprint grows to a thousand variants, so few small partitions would hold all the work.
    spread = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    variants = (_with_possible_partner(prints).repartition(spread, "fingerprint").select("fingerprint", masks.alias("at", "mask"))
                .select(F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("variant"), "fingerprint", (F.col("at") < len(NEAR)).alias("near")))
    centre = F.min(F.when(F.col("near"), F.col("fingerprint"))).over(Window.partitionBy("variant"))
    return (variants.select("fingerprint", centre.alias("centre")).where("centre <> fingerprint")
            .where(F.bit_count(F.col("centre").bitwiseXOR(F.col("fingerprint"))) <= 3)
            .select(F.col("centre").alias("a"), F.col("fingerprint").alias("b")).distinct())


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document.

    ``component_id`` is the smallest doc_id that can be reached over links. Copies share one
    fingerprint, so a group of any size is one node of the graph. The fingerprints are written
    once to the shared folder, since every later step reads them.
    """
    spark = docs.sparkSession
    path = new_job_dir(spark, "fingerprints")
    fingerprints(docs).write.parquet(path)
    prints = spark.read.parquet(path)
    nodes = prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    found = connected_components(links(nodes)).withColumnRenamed("node", "fingerprint")
    placed = nodes.join(found.hint("merge"), "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    lowest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = placed.join(lowest.hint("merge"), "component").select("fingerprint", "component_id")
    return (prints.join(groups.hint("merge"), "fingerprint", "left")
            .select("doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")))


def keep_one(docs: DataFrame) -> DataFrame:
    """One document of each group, the one with the smallest doc_id, with all its columns.

    Rows without a doc_id all stay; rows that repeat a doc_id stay once.
    """
    first = near_duplicates(docs).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first.hint("merge"), "doc_id", "left_semi").dropDuplicates(["doc_id"]).unionByName(docs.where("doc_id is null"))

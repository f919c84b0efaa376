"""Resharding a table with the fewest bytes moved.

The rows of each old shard fall into blocks by the hash of their key. From the shard sizes and
the capacities of the new shards a minimum-cost flow decides how many bytes each old shard keeps
and gives: staying costs nothing, every moved byte costs one. Whole blocks then carry out these
transfers, the largest first, so shards end up equal to within a small block. Only shards that
give or receive a block are written anew; files of the others stay as they are.

The flow and the dealing of blocks see one number per shard and block, which does not grow with
the rows. Rows with null keys form a block like any other, null texts count no bytes, repeated
rows stay together, and an empty table gives no rows.
"""

from __future__ import annotations

import heapq
from collections import defaultdict, deque
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from featurelens.session import new_job_dir

#: Blocks of each old shard.
BLOCKS = 2048
#: Bytes that a row counts besides its text.
OVERHEAD = 8
FILE_BYTES = 128 << 20


def minimum_cost_flow(supply: dict, demand: dict, arcs: dict) -> dict:
    """Cheapest flow from ``supply`` to ``demand`` over ``arcs``, {(from, to): cost}, by augmenting shortest paths.

    Returns {(from, to): amount}. All amounts are whole numbers.
    """
    source, sink = object(), object()
    room, cost, near = defaultdict(int), {}, defaultdict(set)
    whole = sum(supply.values())
    for (a, b), c, most in [*(((source, k), 0, v) for k, v in supply.items()), *(((k, sink), 0, v) for k, v in demand.items()),
                            *((arc, c, whole) for arc, c in arcs.items())]:
        room[a, b] += most
        cost[a, b], cost[b, a] = c, -c
        near[a].add(b)
        near[b].add(a)
    while True:
        far, before, queue = {source: 0}, {}, deque([source])
        while queue:
            a = queue.popleft()
            for b in near[a]:
                if room[a, b] > 0 and far[a] + cost[a, b] < far.get(b, float("inf")):
                    far[b], before[b] = far[a] + cost[a, b], a
                    queue.append(b)
        if sink not in far:
            return {arc: room[arc[1], arc[0]] for arc in arcs if room[arc[1], arc[0]] > 0}
        way, b = [], sink
        while b is not source:
            way.append((before[b], b))
            b = before[b]
        amount = min(room[arc] for arc in way)
        for a, b in way:
            room[a, b] -= amount
            room[b, a] += amount


def deal_blocks(blocks: dict[tuple[int, int], int], capacities: Sequence[int]) -> dict[tuple[int, int], int]:
    """New shard of each block (old shard, block) with the given bytes.

    Moved bytes pass through one pool, so the flow has a few arcs per shard.
    """
    sizes = defaultdict(int)
    for (old, _), size in blocks.items():
        sizes[old] += size
    shards = range(len(capacities))
    flow = minimum_cost_flow(
        {("old", s): n for s, n in sizes.items()}, {("new", s): capacities[s] for s in shards},
        {(("old", s), ("new", s)): 0 for s in sizes if s in shards} | {(("old", s), "pool"): 1 for s in sizes} | {("pool", ("new", s)): 0 for s in shards})
    gives = {s: flow.get((("old", s), "pool"), 0) for s in sizes}
    missing = {s: flow.get(("pool", ("new", s)), 0) for s in shards}
    placed, pool = {}, []
    for (old, block), size in sorted(blocks.items(), key=lambda x: (-x[1], x[0])):
        if size <= gives[old] or old not in shards:
            gives[old] -= size
            pool.append((old, block))
        else:
            placed[old, block] = old
    for old, left in gives.items():  # bytes that no whole block could carry stay
        if old in shards:
            missing[old] -= left
    open_shards = [(-n, s) for s, n in missing.items()]
    heapq.heapify(open_shards)
    for key in pool:
        left, shard = open_shards[0]
        placed[key] = shard
        heapq.heapreplace(open_shards, (left + blocks[key], shard))
    return placed


def row_size(text: Column) -> Column:
    return (F.coalesce(F.octet_length(text), F.lit(0)) + OVERHEAD).cast("long")


def reshard(docs: DataFrame, old_shard: Column, shards: int) -> DataFrame:
    """Writes ``docs`` as ``shards`` shards of equal bytes and returns the new table.

    ``old_shard`` (a whole number from 0) says where a row lies now. The result has all columns of
    ``docs`` and ``shard``, ``slot`` (gapless from 0 within the shard), ``row_bytes`` and ``old_shard``,
    which replace input columns of these names. Rows of shards that keep exactly what they have are
    read from where they are.
    """
    spark = docs.sparkSession
    made = ("shard", "slot", "row_bytes", "old_shard")
    # Columns needed on the way start with more underscores than any column of ``docs``.
    mark = "_" * (1 + max(len(c) - len(c.lstrip("_")) for c in docs.columns))
    in_block, first_slot, file, moved = (mark + name for name in ("block", "first_slot", "file", "changed"))
    rows = docs.select(*(docs[c] for c in docs.columns if c.lower() not in made), old_shard.cast("int").alias("old_shard"),
                       F.pmod(F.xxhash64("doc_id"), F.lit(BLOCKS)).cast("int").alias(in_block), row_size(docs["text"]).alias("row_bytes"))
    found = rows.groupBy("old_shard", in_block).agg(F.sum("row_bytes").alias("bytes"), F.count("*").alias("n")).collect()
    blocks = {(r["old_shard"], r[in_block]): r["bytes"] for r in found}
    counts = {(r["old_shard"], r[in_block]): r["n"] for r in found}
    every = sum(blocks.values())
    placed = deal_blocks(blocks, [every * (s + 1) // shards - every * s // shards for s in range(shards)])

    changed = {s for (old, _), new in placed.items() if old != new for s in (old, new)}
    first, filled, table = defaultdict(int), defaultdict(int), []
    for (old, block), new in sorted(placed.items(), key=lambda x: (x[1], x[0])):
        table.append((old, block, new, first[new], filled[new] // FILE_BYTES, new in changed))
        first[new] += counts[old, block]
        filled[new] += blocks[old, block]
    places = F.broadcast(spark.createDataFrame(
        table, f"old_shard int, {in_block} int, shard int, {first_slot} long, {file} int, {moved} boolean"))

    dealt = rows.join(places, ["old_shard", in_block])
    path = new_job_dir(spark, "shards")
    dealt.where(F.col(moved)).drop(moved).repartition("shard", file).drop(file).write.partitionBy("shard").parquet(path)
    whole = spark.read.schema(dealt.drop(moved, file).schema).parquet(path)
    if any(new not in changed for new in placed.values()):
        whole = whole.unionByName(dealt.where(~F.col(moved)).drop(moved, file))
    order = Window.partitionBy("old_shard", in_block).orderBy("doc_id", "row_bytes")
    return whole.withColumn("slot", F.col(first_slot) + F.row_number().over(order) - 1).drop(first_slot, in_block)

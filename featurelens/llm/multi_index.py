"""Nearest vectors by an inverted multi-index.

Each vector is cut into two halves, and each half is assigned to the nearest centre of its own
codebook, whose size grows with the table. A cell is a pair of centres. A query goes through the
cells in the order of summed distance, taken from a heap, until they hold enough vectors, and
the vectors found are reranked by their exact cosine.

How many are enough is measured: for up to ``TRIED`` of the queries, all vectors are compared once to
see how far their true neighbours lie along that order, and every query goes so far that the wanted
``recall`` would have been reached. Where vectors lie in clusters that is a small and, in larger
tables, a shrinking share; among vectors without any near neighbours it is a large one.

Equal vectors are one entry with the smallest ids that a result can need, so a vector that
repeats a million times is compared once. Large cells are cut into blocks, and queries into
groups, so no task holds more than ``BLOCK`` entries and ``BLOCK`` queries at a time. The
codebooks are learnt from a bounded sample (``SAMPLE``); every vector is indexed. A cell is copied
only as often as the number of queries that visit it needs.

Vectors that are null, zero, or hold nulls or non-finite numbers take no part, and neither do rows
without an id. Vectors of another length than most of the sample are left out too. Repeated rows
count once. With fewer than ``k`` other vectors all of them are returned.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from featurelens.session import ensure_importable, new_job_dir

SAMPLE, ROUNDS = 10_000, 12
#: Centres of each half: so many that a cell holds about ``PER_CELL`` vectors, between these bounds.
FEWEST, MOST, PER_CELL = 24, 256, 64
#: Queries that the number of visited vectors is measured on, and how many are visited at least.
TRIED, AT_LEAST = 200, 1000
BLOCK = 4096


def usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length one; scaled first, so that very large or small numbers do not overflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


def learn_centres(points: np.ndarray, n: int, rng: np.random.Generator) -> np.ndarray:
    """``n`` k-means centres of one half of the sample."""
    centres = points[rng.choice(len(points), min(n, len(points)), replace=False)]
    for _ in range(ROUNDS):
        nearest = distances(points, centres).argmin(axis=1)
        for c in np.unique(nearest):
            centres[c] = points[nearest == c].mean(axis=0)
    return centres


def distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (points**2).sum(axis=1)[:, None] - 2 * points @ centres.T + (centres**2).sum(axis=1)


def nearest_cells(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, wanted: float) -> Iterator[int]:
    """Cells in the order of summed distance until they hold ``wanted`` vectors; empty ones are passed over."""
    a, b = np.argsort(first), np.argsort(second)
    heap, held = [(first[a[0]] + second[b[0]], 0, 0)], 0
    while heap and held < wanted:
        _, i, j = heapq.heappop(heap)
        cell = int(a[i]) * len(second) + int(b[j])
        if sizes[cell]:
            held += sizes[cell]
            yield cell
        if j + 1 < len(b):
            heapq.heappush(heap, (first[a[i]] + second[b[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (first[a[i + 1]] + second[b[0]], i + 1, 0))


def visits_needed(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """For each of ``cells``, how many vectors :func:`nearest_cells` must be asked for to reach it."""
    order = np.argsort((first[:, None] + second[None, :]).ravel(), kind="stable")
    before = np.empty(len(order))
    before[order] = np.cumsum(sizes[order]) - sizes[order]
    return before[cells] + 1


def search(vectors: DataFrame, is_query: Column, k: int = 5, recall: float = 0.95) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest other vectors of each row that ``is_query`` selects.

    ``vectors`` has vec_id and embedding. Ties go to the smaller vec_id.
    """
    spark = vectors.sparkSession
    ensure_importable(spark)
    rows = (vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), is_query.alias("asks"))
            .where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).withColumn("dim", F.size("embedding")))
    sample = rows.select("vec_id", "embedding", "dim").orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toPandas()
    result = "query_id long, rank int, vec_id long, score double"
    if sample.empty:
        return spark.createDataFrame([], result)
    dim = int(sample["dim"].mode()[0])
    half, rng = dim // 2, np.random.default_rng(0)
    known = unit(_matrix(sample.loc[sample["dim"] == dim, "embedding"]))
    n_centres = int(min(MOST, max(FEWEST, (rows.count() / PER_CELL) ** 0.5)))
    books = learn_centres(known[:, :half], n_centres, rng), learn_centres(known[:, half:], n_centres, rng)
    width = len(books[1])

    # One entry for equal vectors: k + 1 ids are enough, since a query passes over itself only.
    same = Window.partitionBy("embedding").orderBy("vec_id")
    rows = rows.where(F.col("dim") == dim).dropDuplicates(["vec_id"]).select("vec_id", "embedding", "asks")
    entries = (rows.withColumn("n", F.row_number().over(same)).where(F.col("n") <= k + 1)
               .groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")))

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                points = unit(_matrix(rows["embedding"]))
                cells = distances(points[:, :half], books[0]).argmin(axis=1) * width + distances(points[:, half:], books[1]).argmin(axis=1)
                yield rows.assign(cell=cells.astype(np.int32))

    path = new_job_dir(spark, "multi-index")
    entries.mapInPandas(assign, "embedding array<double>, ids array<long>, cell int").write.parquet(path)
    index = spark.read.parquet(path)
    sizes = np.zeros(len(books[0]) * width, np.int64)
    for r in index.groupBy("cell").count().collect():
        sizes[r["cell"]] = r["count"]

    asking = rows.where("asks").groupBy("embedding").agg(F.min("vec_id").alias("asker"))
    tried = asking.orderBy(F.xxhash64("asker"), "asker").limit(TRIED).toPandas()
    if tried.empty:
        return spark.createDataFrame([], result)
    points = unit(_matrix(tried["embedding"]))

    def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The ``k`` + 1 nearest entries of each batch for the queries tried, themselves among them."""
        for rows in batches:
            if len(rows):
                cosines = points @ unit(_matrix(rows["embedding"])).T
                best = np.argsort(-cosines, axis=1)[:, : k + 1]
                yield pd.DataFrame({"query": np.repeat(np.arange(len(points)), best.shape[1]), "score": np.take_along_axis(cosines, best, 1).ravel(),
                                    "cell": rows["cell"].to_numpy()[best.ravel()]})

    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "cell"))
    true = (index.select("embedding", "cell").mapInPandas(nearest, "query int, score double, cell int")
            .withColumn("place", place).where(F.col("place").between(2, k + 1)).toPandas())
    first, second = distances(points[:, :half], books[0]), distances(points[:, half:], books[1])
    needed = [visits_needed(first[q], second[q], sizes, mine["cell"].to_numpy()) for q, mine in true.groupby("query")]
    wanted = max(AT_LEAST, np.quantile(np.concatenate(needed), recall, method="higher")) if needed else AT_LEAST

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                points = unit(_matrix(rows["embedding"]))
                first, second = distances(points[:, :half], books[0]), distances(points[:, half:], books[1])
                yield rows.assign(cells=[list(nearest_cells(a, b, sizes, wanted)) for a, b in zip(first, second)])

    path = new_job_dir(spark, "index-visits")
    asking.mapInPandas(visit, "embedding array<double>, asker long, cells array<int>").write.parquet(path)
    asked = spark.read.parquet(path)
    # One row per visited cell: into how many blocks its entries are cut, and into how many groups its queries.
    visits = asked.select(F.explode("cells").alias("cell")).groupBy("cell").count().collect()
    cuts = F.broadcast(spark.createDataFrame([(r["cell"], int(-(-sizes[r["cell"]] // BLOCK)), -(-r["count"] // BLOCK)) for r in visits],
                                             "cell int, parts int, groups int"))
    blocks = index.join(cuts, "cell").select("cell", F.pmod(F.xxhash64("embedding"), F.col("parts")).cast("int").alias("part"),
                                             F.explode(F.sequence(F.lit(0), F.col("groups") - 1)).alias("group"), "embedding", "ids")
    questions = (asked.withColumn("cell", F.explode("cells")).join(cuts, "cell")
                 .select("cell", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
                         F.pmod(F.xxhash64("asker"), F.col("groups")).cast("int").alias("group"), "embedding", "asker"))

    def rerank(entries: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        """Best entries of one block for each query; as many as may be needed with all ties."""
        if entries.empty or queries.empty:
            return pd.DataFrame({"asker": [], "score": [], "ids": []})
        entries = entries.assign(first=entries["ids"].str[0]).sort_values("first")
        cosines = unit(_matrix(queries["embedding"])) @ unit(_matrix(entries["embedding"])).T
        best = np.argsort(-cosines, axis=1, kind="stable")[:, : k + 1]
        return pd.DataFrame({"asker": np.repeat(queries["asker"].to_numpy(), best.shape[1]), "score": np.take_along_axis(cosines, best, 1).ravel(),
                             "ids": entries["ids"].to_numpy()[best.ravel()]})

    key = ["cell", "part", "group"]
    found = blocks.groupBy(*key).cogroup(questions.groupBy(*key)).applyInPandas(rerank, "asker long, score double, ids array<long>")
    best = Window.partitionBy("asker").orderBy(F.desc("score"), "vec_id")
    near = (found.withColumn("vec_id", F.explode("ids")).drop("ids").withColumn("n", F.row_number().over(best)).where(F.col("n") <= k + 1).drop("n"))
    # Equal queries share their answers; each passes over itself.
    askers = rows.where("asks").join(asking, "embedding").select(F.col("vec_id").alias("query_id"), "asker")
    own = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (askers.join(near, "asker").where("vec_id <> query_id").withColumn("rank", F.row_number().over(own))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))

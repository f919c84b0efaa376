"""A persistent table of current method scores, keyed by (run_id, method, feature)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurelens.operators import consensus as C

SCORE_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()), T.StructField("method", T.StringType()),
    T.StructField("feature", T.StringType()), T.StructField("importance", T.DoubleType()),
    T.StructField("correlation", T.DoubleType()), T.StructField("p_value", T.DoubleType()),
    T.StructField("scored_at", T.TimestampType())])


class ScoreStore:
    """Score submissions below one folder, read as the current score of each key.

    A merge appends its batch, reduced to one row per key and without rows that the table
    already holds. Reading folds all batches with the latest-wins rule of
    :func:`featurelens.operators.consensus.latest_scores`. The rule does not depend on order or
    repeats, so merging batches in any order gives the same table, a replayed batch adds no
    rows, and a merge that dies can simply be run again.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        spark.createDataFrame([], SCORE_SCHEMA).write.mode("ignore").parquet(path)

    def read(self) -> DataFrame:
        return C.latest_scores(self.spark.read.schema(SCORE_SCHEMA).parquet(self.path))

    def merge(self, batch: DataFrame, runs: DataFrame) -> None:
        new = C.latest_scores(C.valid_scores(batch, runs)).alias("new")
        held = self.spark.read.schema(SCORE_SCHEMA).parquet(self.path).alias("held")
        same = [F.col(f"new.{c}").eqNullSafe(F.col(f"held.{c}")) for c in SCORE_SCHEMA.names]
        new.join(held, same, "left_anti").write.mode("append").parquet(self.path)

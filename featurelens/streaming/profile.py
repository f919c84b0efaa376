"""A missing-value profile kept up to date while records stream in."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurelens.functions import columns as K


#: A backlog of files is taken in at most so many batches.
BACKLOG_BATCHES = 8


def record_stream(spark: SparkSession, source_dir: str, schema: T.StructType,
                  glob: str = "*.parquet", files_per_trigger: int = 1) -> DataFrame:
    return (spark.readStream.schema(schema).option("pathGlobFilter", glob)
            .option("maxFilesPerTrigger", files_per_trigger).parquet(source_dir))


def files_per_batch(table: DataFrame) -> int:
    """How many of the table's files a batch takes, so that more files do not mean ever more batches."""
    return max(1, -(-len(table.inputFiles()) // BACKLOG_BATCHES))


def missing_counts(stream: DataFrame) -> DataFrame:
    """Running ``(column_name, missing_count, rows)``; NaN counts as missing.

    No watermark is set, so late records are always counted; one row of totals is the only
    state, kept in the query's checkpoint.
    """
    fields = stream.schema.fields
    totals = stream.groupBy().agg(F.count(F.lit(1)).alias("rows"), *[
        F.count_if(K.clean(f.name, f.dataType).isNull()).alias(f"m{i}") for i, f in enumerate(fields)])
    cells = F.explode(F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f"m{i}").alias("missing_count"))
                                for i, f in enumerate(fields)]))
    return totals.where("rows > 0").select("rows", cells.alias("_c")).select("_c.*", "rows")


def publish_missing_profile(stream: DataFrame, out: str, checkpoint: str,
                            available_now: bool = True):
    """After every micro-batch, publish the running totals as a new epoch below ``out``.

    Each batch writes ``out/epoch=<batch>-<tag>``; nothing is overwritten. A batch replayed
    after a restart writes the same totals again under a new tag.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        (batch.select("column_name", "missing_count",
                      (100.0 * F.col("missing_count") / F.col("rows")).alias("missing_pct"))
         .coalesce(1).write.parquet(f"{out}/epoch={batch_id:010d}-{uuid.uuid4().hex[:8]}"))

    writer = (missing_counts(stream).writeStream.outputMode("complete")
              .foreachBatch(publish).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def latest_profile(spark: SparkSession, out: str) -> DataFrame:
    """The most recently published, fully written profile below ``out``."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(out)
    fs = root.getFileSystem(conf)
    epochs = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("epoch=") and fs.exists(
                jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            epochs.append(name)
    if not epochs:
        raise ValueError(f"no profile published below {out}")
    return spark.read.parquet(f"{out}/{max(epochs)}")

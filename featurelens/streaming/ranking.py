"""A feature ranking kept up to date while records, and corrections of earlier ones, stream in."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featurelens.functions import columns as K
from featurelens.operators.scoring.correlation import pearson_table

PROVIDER = "spark.sql.streaming.stateStore.providerClass"
#: Keeps state on disk, where one record per key may take more room than the executors' memory.
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def current_records(stream: DataFrame, key: str, time: str, names: list[str]) -> DataFrame:
    """The latest record of each key; on equal times the greatest by ``names`` in order, nulls lowest.

    The running state is one record per key. There is no watermark, so a late record always
    counts. Records without a key count as one.
    """
    types = {f.name: f.dataType for f in stream.schema.fields}
    record = F.struct(F.col(time).alias("_time"), *[K.clean(n, types[n]).alias(n) for n in names])
    return stream.groupBy(key).agg(F.max(record).alias("r"))


def rank_current(records: DataFrame, features: list[str], target: str) -> DataFrame:
    """``(feature, pair_rows, correlation, rank)`` over rows where feature and target are present."""
    order = Window.orderBy(F.desc_nulls_last(F.abs("correlation")), "feature")
    return (pearson_table(records, features, target)
            .select("feature", F.col("n").alias("pair_rows"), F.col("r").alias("correlation"))
            .withColumn("rank", F.row_number().over(order)))


def publish_ranking(stream: DataFrame, key: str, time: str, features: list[str], target: str,
                    out: str, checkpoint: str, available_now: bool = True):
    """After every micro-batch, publish the ranking of all current records as a new epoch below ``out``.

    A correction replaces its record in the state before anything is computed, so nothing has to be
    taken back. A batch replayed after a restart publishes the same ranking under a new tag.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        rank_current(batch.select("r.*"), features, target).write.parquet(
            f"{out}/epoch={batch_id:010d}-{uuid.uuid4().hex[:8]}")

    writer = (current_records(stream, key, time, [target, *features]).writeStream.outputMode("complete")
              .foreachBatch(publish).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    conf = stream.sparkSession.conf
    before = conf.get(PROVIDER)
    conf.set(PROVIDER, ON_DISK)
    try:
        return writer.start()  # the query keeps the settings that it starts with
    finally:
        conf.set(PROVIDER, before)

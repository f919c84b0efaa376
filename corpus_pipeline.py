"""From raw documents to a shuffled, tokenised training corpus in five stages.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame. ``run`` writes each result
to the shared folder as Parquet and hands it to the next stage, so a lost executor never costs
more than one stage. ``folder`` holds the ``labels`` that the two quality stages learn from.

An empty table passes through all stages. Null, empty and very short texts fail the quality
rules; what the later stages do with odd rows stands in their modules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from featurelens.llm import byte_bpe, jobs, mixing, quality_gam, quality_rules, simhash
from featurelens.session import new_job_dir, read_table


def drop_unlike_trusted(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    trusted = quality_rules.trusted_ids(read_table(spark, folder, "labels"))
    return quality_rules.keep_good(docs, quality_rules.log_ratios(docs, trusted))


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier takes for good ones.

    It learns from all documents: among those that passed the rules, hardly any bad example is left.
    """
    model = quality_gam.fit(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return quality_gam.keep_good(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_one(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated to the target weights of their sources, in random order."""
    return mixing.mix(docs, *mixing.balanced_weights(docs)).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document."""
    return byte_bpe.encode(docs, jobs.byte_ranks())


STAGES = [
    ("quality rules", drop_unlike_trusted),
    ("quality classifier", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = new_job_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

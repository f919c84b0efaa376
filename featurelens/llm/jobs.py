"""Corpus jobs over a folder of tables.

Each takes the session and the folder, except the URL filter, which takes pages and labelled URLs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelens.llm import byte_bpe, katz, licences, mixing, multi_index, quality_gam, quality_rules, reshard, simhash, url_filter, word_bpe
from featurelens.llm.url_filter import Rule
from featurelens.session import read_table

#: Which sites and languages the corpus takes.
URL_RULES = (Rule("allow", "com/"), Rule("block", "example.com/en/"), Rule("allow", "www.example.com/en/"),
             Rule("block", "net/es/"), Rule("block", "net/fr/"))
SHARDS = 24


def filter_urls(pages: DataFrame, labelled: DataFrame) -> DataFrame:
    """Allow or block every page by its URL; ``labelled`` has a ``url`` and whether it is ``blocked`` (0 or 1)."""
    return url_filter.judge(pages, URL_RULES, labelled)


def apply_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, score and verdict of the quality rules for every document."""
    docs = read_table(spark, folder, "documents")
    trusted = quality_rules.trusted_ids(read_table(spark, folder, "labels"))
    return quality_rules.judge(docs, quality_rules.log_ratios(docs, trusted))


def reshard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Spread the documents from the table's present files over equal shards."""
    docs = read_table(spark, folder, "documents")
    file = F.pmod(F.xxhash64(F.col("_metadata.file_name")), F.lit(SHARDS))
    return reshard.reshard(docs, file, SHARDS).select(
        "doc_id", F.col("row_bytes").alias("size"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "old_shard")


def byte_ranks() -> bytes:
    """The vocabulary file that TOKENIZER_DIR holds."""
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def tokenise(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document and return digests of both."""
    return byte_bpe.check_round_trip(read_table(spark, folder, "documents"), byte_ranks())


def tokenise_words(spark: SparkSession, folder: str) -> DataFrame:
    """The same with the vocabulary that marks word ends."""
    vocabulary = word_bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return word_bpe.check_round_trip(read_table(spark, folder, "documents"), vocabulary)


def classify_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is of good quality."""
    return quality_gam.judge(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def scan_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document names or quotes."""
    return licences.scan(read_table(spark, folder, "documents"))


def score_language(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is under a model of nine tenths of the corpus."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(False))
    return katz.score(read_table(spark, folder, "documents"), held_out)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector."""
    return multi_index.search(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near-duplicates for every document."""
    return simhash.near_duplicates(read_table(spark, folder, "documents")).withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The documents repeated so that large sources weigh less and small ones more, in random order."""
    docs = read_table(spark, folder, "documents")
    return mixing.mix(docs, *mixing.balanced_weights(docs))

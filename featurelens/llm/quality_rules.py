"""Quality rules: does a text read like trusted text or only like the raw crawl?

Every word and every pair of neighbouring words is hashed into a fixed number of buckets. Two
multinomials over the buckets are counted, one over trusted texts and one over the whole
corpus. A text's score is the mean log ratio of the two over its n-grams, so long texts are
not favoured, and a fixed threshold decides. Plain counting rules come first: very short texts
and texts that mostly repeat themselves are rejected whatever their score.

Everything runs as SQL expressions: one aggregation over the corpus to count the buckets, then
one pass without a shuffle to judge the texts.

Null, empty and blank texts have no words, score 0 and are rejected as too short. Equal texts
always get equal verdicts. Without any trusted text every score is 0 and only the counting
rules reject.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelens.llm.expressions import bind, total, words

BUCKETS = 10_000
#: Counts that every bucket has besides its own, at the rate of the whole corpus.
PRIOR = 5.0
#: Mean log ratio from which a text is kept.
THRESHOLD = -0.05
MIN_WORDS = 20
WINDOW = 8
MAX_REPEATED_PERCENT = 30


def trusted_ids(labels: DataFrame) -> DataFrame:
    """Ids of all documents labelled as good."""
    return labels.where(F.col("quality") == 1).select("doc_id").where("doc_id is not null").distinct()


def _word_pairs(text: Column) -> Column:
    """Each word with the word after it (null after the last), as structs ``a``, ``b``."""
    return bind(words(text), lambda w: F.arrays_zip(w.alias("a"), F.slice(w, 2, F.greatest(F.size(w) - 1, F.lit(0))).alias("b")))


def _bucket(value: Column) -> Column:
    return F.pmod(value, F.lit(BUCKETS)).cast("int")


def log_ratios(docs: DataFrame, trusted: DataFrame) -> list[float]:
    """Per bucket, log of its share in trusted texts over its share in all texts.

    ``trusted`` holds distinct ids of trusted documents. Both sides count every document they
    have. ``PRIOR`` counts at the corpus's own rate keep n-grams that are merely rare near 0, so a
    good text isn't punished for words of its own. Ids and texts are merged by a shuffle at any size:
    the ids grow with the corpus, and a broadcast would pass through the driver's memory.
    """
    ids = trusted.select(F.col("doc_id").alias("_trusted_id"))
    one, next_one = F.xxhash64("w.a"), F.xxhash64("w.b")
    rows = (docs.select("doc_id", "text").join(ids.hint("merge"), F.col("doc_id") == F.col("_trusted_id"), "left")
            .select(F.col("_trusted_id").isNotNull().cast("long").alias("good"), F.explode(_word_pairs(F.col("text"))).alias("w"))
            .select("good", F.explode(F.array(one, F.when(F.col("w.b").isNotNull(), F.xxhash64(one, next_one)))).alias("gram"))
            .where("gram is not null").select("good", _bucket(F.col("gram")).alias("bucket")))
    counts = rows.groupBy("bucket").agg(F.count("*").alias("raw"), F.sum("good").alias("good")).collect()
    good, raw = sum(r["good"] for r in counts), sum(r["raw"] for r in counts)
    ratios = [0.0] * BUCKETS
    for r in counts:
        ratios[r["bucket"]] = math.log((r["good"] + PRIOR) / (r["raw"] * good / raw + PRIOR))
    return ratios


def _join(hashes: Column, apart: int) -> Column:
    """Hash of each position together with the one ``apart`` words later."""
    return F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + apart)))


def _repeated_words(fours: Column) -> Column:
    """Number of words that lie in an 8-word window found more than once.

    ``fours`` has the hash of the four words from each position on. Most texts repeat no four
    words, so only the others build and sort their 8-word windows.
    """

    def covered(starts: Column) -> Column:
        return total(F.transform(starts, lambda s, i: F.least(
            F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - s, F.lit(WINDOW))).cast("long")))

    def repeated_starts(ordered: Column) -> Column:
        same = lambda e, j: F.coalesce(F.get(ordered, j)["h"] == e["h"], F.lit(False))
        return F.sort_array(F.array_compact(F.transform(
            ordered, lambda e, j: F.when(same(e, j + 1) | same(e, j - 1), e["i"]))))

    windows = F.slice(_join(fours, WINDOW // 2), 1, F.greatest(F.size(fours) - (WINDOW - 1), F.lit(0)))
    ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return F.when(F.size(F.array_distinct(fours)) == F.size(fours), F.lit(0).cast("long")).otherwise(
        bind(bind(ordered, repeated_starts), covered))


def _verdict(text: Column, ratios: list[float]) -> Column:
    """Struct of all figures and decisions about one text."""
    # One literal array, folded when the query is planned.
    table = F.split(F.lit(",".join(f"{r:.5f}" for r in ratios)), ",").cast("array<double>")
    lines = F.filter(F.split(text, "\n"), lambda s: F.rlike(s, F.lit(r"[^\x20\x09-\x0D]")))
    summed = lambda grams: F.aggregate(grams, F.lit(0.0), lambda a, g: a + F.get(table, _bucket(g)))

    def measure(w: Column) -> Column:
        def of_hashes(one: Column) -> Column:
            def of_pairs(two: Column) -> Column:
                n = F.size(one)
                last = F.when(n > 0, F.get(table, _bucket(F.get(two, n - 1)))).otherwise(0.0)
                return F.struct(
                    n.cast("long").alias("n_words"),
                    bind(_join(two, 2), _repeated_words).alias("n_repeat_words"),
                    ((summed(one) + summed(two) - last) / F.greatest(2 * n - 1, F.lit(1))).alias("score"))

            return bind(_join(one, 1), of_pairs)

        return F.struct(F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
                        bind(F.transform(w, lambda x: F.xxhash64(x)), of_hashes).alias("n"))

    def decide(found: Column) -> Column:
        n = found["n"]
        failed = (n["n_words"] < MIN_WORDS) | (100 * n["n_repeat_words"] > MAX_REPEATED_PERCENT * n["n_words"])
        return F.struct(
            n["n_words"].alias("n_words"), found["word_chars"].alias("word_chars"),
            F.coalesce(F.regexp_count(text, F.lit(r"[#*$%&|<>]")), F.lit(0)).cast("long").alias("n_symbols"),
            F.coalesce(bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))), F.lit(0)).cast("long").alias("n_dup_lines"),
            n["n_repeat_words"].alias("n_repeat_words"), failed.alias("base_failed"), n["score"].alias("score"),
            (~failed & (n["score"] >= THRESHOLD)).alias("kept"))

    return bind(bind(words(text), measure), decide)


def judge(docs: DataFrame, ratios: list[float]) -> DataFrame:
    """One row per document: its id, its counts, the score and whether it is kept."""
    return docs.select("doc_id", _verdict(F.col("text"), ratios).alias("v")).select("doc_id", "v.*")


def keep_good(docs: DataFrame, ratios: list[float]) -> DataFrame:
    """The documents that pass, with all their columns unchanged."""
    return docs.where(_verdict(F.col("text"), ratios)["kept"])

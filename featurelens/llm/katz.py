"""Language-model scores by Katz backoff over word pairs.

The model gives a word after another the Good-Turing discounted share of that pair in the training
texts. Pairs that were never seen back off to the word's own smoothed share, times a weight of the
first word that makes all probabilities after it sum to exactly one. One more occurrence is set
aside after every word, so that something is left for unseen pairs even after frequent words.

Counting pairs as rows would move the whole corpus several times. Instead the texts become chunks
of word numbers, written once. Each chunk asks for its distinct words and pairs, packed into one
row per bucket of the hash; a bucket adds up the counts of all chunks and answers each of them in
the order asked. Chunks and buckets have bounded sizes, also for a word that fills a third of the
corpus, since it is one number per chunk. Words and pairs are told apart by 64-bit hashes.

Null, empty and blank texts have one token, the end of the text. Equal texts get equal scores.
Without training texts every probability is that of an unknown word. Rows keep their doc_id, null
or repeated, as it is.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelens.llm.texts import SLICE, lower_words, raw_texts
from featurelens.session import ensure_importable, new_job_dir

#: Tokens of a chunk and entries of a bucket, about.
CHUNK, BUCKET = 2_000_000, 3_000_000
#: Added to the count of each word, and of the unknown word.
SMOOTHING = 0.1
#: Pairs seen more often than this are not discounted.
DISCOUNTED = 5
END = b""

CHUNKS = "chunk long, held array<boolean>, lengths array<int>, words binary, vocabulary binary, n_words long"
ANSWERS = "chunk long, bucket int, answer binary, tally array<long>"


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as numbers into a vocabulary of their chunk; number 0 ends each text."""
    ids, held, lengths, words = [], [], [], []
    numbers = defaultdict(count().__next__)
    numbers[END]

    def close() -> pa.RecordBatch:
        flat = np.concatenate(words)
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, numbers), np.uint64, len(numbers))
        columns = [pa.array([int.from_bytes(os.urandom(7), "little")], pa.int64()), pa.array([held], pa.list_(pa.bool_())),
                   pa.array([lengths], pa.list_(pa.int32())), pa.array([flat.tobytes()]), pa.array([hashes.tobytes()]),
                   pa.array([len(flat)], pa.int64()), pa.ListArray.from_arrays([0, len(held)], pa.concat_arrays(ids))]
        return pa.RecordBatch.from_arrays(columns, ["chunk", "held", "lengths", "words", "vocabulary", "n_words", "ids"])

    size = 0
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE):
            part = batch.slice(at, SLICE)
            ids.append(part.column("doc_id"))
            held += part.column("held").to_pylist()
            for text in raw_texts(part.column("text")):
                found = lower_words(text)
                found.append(END)
                words.append(np.fromiter(map(numbers.__getitem__, found), np.int32, len(found)))
                lengths.append(len(found))
                size += len(found)
            if size >= CHUNK:
                yield close()
                ids, held, lengths, words, size = [], [], [], [], 0
                numbers = defaultdict(count().__next__)
                numbers[END]
    if lengths:
        yield close()


class _Chunk:
    """One chunk with its distinct words and pairs."""

    def __init__(self, row: dict):
        self.words = np.frombuffer(row["words"], np.int32)
        self.vocabulary = np.frombuffer(row["vocabulary"], np.uint64)
        self.lengths, self.held = np.array(row["lengths"]), np.array(row["held"], bool)
        self.trains = np.repeat(~self.held, self.lengths)

    def pair_up(self) -> None:
        """Sets the distinct pairs, and for each token the number of its pair; a text's first word follows an end."""
        n = len(self.vocabulary)
        codes = np.append(0, self.words[:-1]).astype(np.int64) * n + self.words
        distinct, self.pair_of = np.unique(codes, return_inverse=True)
        self.first, self.second = distinct // n, distinct % n
        mixed = (self.vocabulary[self.first] * np.uint64(0x9E3779B97F4A7C15)) ^ (self.vocabulary[self.first] >> np.uint64(29))
        mixed = (mixed + self.vocabulary[self.second]) * np.uint64(0xBF58476D1CE4E5B9)
        self.pairs = mixed ^ (mixed >> np.uint64(31))

    def asked(self, pairs: bool) -> tuple[np.ndarray, np.ndarray]:
        """Hashes to ask for, and how often the training texts of this chunk have each."""
        if not pairs:
            return self.vocabulary, np.bincount(self.words[self.trains], minlength=len(self.vocabulary))
        self.pair_up()
        return self.pairs, np.bincount(self.pair_of[self.trains], minlength=len(self.pairs))


def _buckets(hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Order that sorts the hashes by bucket, and where each bucket starts and the last ends."""
    bucket = (hashes >> np.uint64(20)) % np.uint64(n)
    order = np.argsort(bucket, kind="stable")
    return order, np.searchsorted(bucket[order], np.arange(n + 1, dtype=np.uint64))


def _count(chunks: DataFrame, pairs: bool, n: int) -> DataFrame:
    """Answers to all chunks: how often the training texts have each asked word or pair.

    The count is negative in one of the answers about it, so that sums over all chunks can take
    each word or pair once. ``tally``: all occurrences, distinct ones, and those seen 1, 2, ... times.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                hashes, counts = _Chunk(row).asked(pairs)
                order, starts = _buckets(hashes, n)
                hashes, counts = hashes[order], counts[order].astype(np.int32)
                full = np.flatnonzero(np.diff(starts))
                cut = lambda a: pa.array([a[starts[b]:starts[b + 1]].tobytes() for b in full], pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(full, pa.int32()), pa.array([row["chunk"]] * len(full), pa.int64()), cut(hashes), cut(counts)],
                                                 ["bucket", "chunk", "hashes", "counts"])

    def answer(asked: pa.Table) -> pa.Table:
        parts = [np.frombuffer(b, np.uint64) for b in asked.column("hashes").to_pylist()]
        counts = np.concatenate([np.frombuffer(b, np.int32) for b in asked.column("counts").to_pylist()])
        distinct, at, which = np.unique(np.concatenate(parts), return_index=True, return_inverse=True)
        totals = np.bincount(which, counts, len(distinct)).astype(np.int64)
        answers = totals[which]
        answers[at] *= -1
        ends = np.cumsum([len(p) for p in parts])
        tally = [int(totals.sum()), int((totals > 0).sum()), *np.bincount(totals[totals <= DISCOUNTED + 1], minlength=DISCOUNTED + 2)[1:].tolist()]
        return pa.table({"chunk": asked.column("chunk"), "bucket": asked.column("bucket"),
                         "answer": pa.array([a.tobytes() for a in np.split(answers, ends[:-1])], pa.binary()),
                         "tally": pa.array([tally] + [None] * (len(parts) - 1), pa.list_(pa.int64()))})

    asked = chunks.select("chunk", "held", "lengths", "words", "vocabulary").mapInArrow(ask, "bucket int, chunk long, hashes binary, counts binary")
    return asked.groupBy("bucket").applyInArrow(answer, ANSWERS)


def _tally(answers: DataFrame) -> list[int]:
    sums = answers.where("tally is not null").select(F.posexplode("tally")).groupBy("pos").agg(F.sum("col").alias("n")).collect()
    return [dict(map(tuple, sums)).get(i, 0) for i in range(DISCOUNTED + 3)]


def discounts(seen: list[int]) -> np.ndarray:
    """Factor for pairs seen 0, 1, ... times, up to ``DISCOUNTED``; ``seen``: how many pairs were seen 1, 2, ... times.

    Where a small corpus gives no usable Good-Turing factor, half an occurrence is taken off.
    """
    n = [0, *seen]
    found = np.ones(DISCOUNTED + 1)
    rest = (DISCOUNTED + 1) * n[DISCOUNTED + 1] / n[1] if n[1] else 1.0
    for r in range(1, DISCOUNTED + 1):
        good_turing = ((r + 1) * n[r + 1] / (r * n[r]) - rest) / (1 - rest) if n[r] and rest < 1 else 0.0
        found[r] = good_turing if 0 < good_turing < 1 else 1 - 0.5 / r
    return found


def score(docs: DataFrame, held_out: Column) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) of every document.

    The model learns from documents that ``held_out`` does not select. ``base_score`` and ``score`` are
    log10 probabilities of the whole text: by single words, and by the backoff model.
    """
    spark = docs.sparkSession
    ensure_importable(spark)

    def stored(frame: DataFrame, name: str, together: int = 1) -> DataFrame:
        # Spark decodes thousands of rows of a row group at once, and these rows hold megabytes: keep about one chunk in each.
        path = new_job_dir(spark, name)
        frame.write.option("compression", "zstd").option("parquet.block.row.count.limit", together).parquet(path)
        return spark.read.parquet(path)

    source = docs.select("doc_id", F.col("text").cast("string").alias("text"), held_out.alias("held"))
    id_type = source.schema["doc_id"].dataType.simpleString()
    chunks = stored(source.mapInArrow(_chunks, f"{CHUNKS}, ids array<{id_type}>"), "word-chunks")
    tokens = chunks.agg(F.coalesce(F.sum("n_words"), F.lit(0))).first()[0]
    few, many = 1 + tokens // (4 * BUCKET), 1 + tokens // BUCKET
    words = stored(_count(chunks, False, few), "word-counts", few)
    pairs = stored(_count(chunks, True, many), "pair-counts", many)
    train_tokens, distinct, *_ = _tally(words)
    factors = discounts(_tally(pairs)[2:])

    def evaluate(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        row = chunk.to_pylist()[0]
        c = _Chunk(row)
        c.pair_up()

        def answered(kind: str, hashes: np.ndarray, n: int) -> np.ndarray:
            mine = sorted((a["bucket"], a["answer"]) for a in answers.to_pylist() if a["kind"] == kind)
            found = np.empty(len(hashes), np.int64)
            found[_buckets(hashes, n)[0]] = np.concatenate([np.frombuffer(a, np.int64) for _, a in mine])
            return found

        known = np.abs(answered("word", c.vocabulary, few))
        share = (known + SMOOTHING) / (train_tokens + SMOOTHING * (distinct + 1))
        seen = answered("pair", c.pairs, many)
        times = np.abs(seen)
        after = factors[np.where(times <= DISCOUNTED, times, 0)] * times / (known[c.first] + 1)

        starts = np.append(0, np.cumsum(c.lengths)[:-1])
        per_text = lambda values: np.add.reduceat(values, starts)
        alone = np.log10(share)[c.words]
        pair_log = np.log10(np.where(times > 0, after, share[c.second]))
        texts = pa.StructArray.from_arrays(
            [chunk.column("ids").combine_chunks().flatten(), pa.array(c.held), pa.array(c.lengths.astype(np.int64)),
             pa.array(per_text((known > 0)[c.words].astype(np.int64))), pa.array(per_text(alone)), pa.array(per_text(pair_log[c.pair_of]))],
            ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"])

        # What each first word has given away so far, each pair counted in one chunk only.
        own = seen < 0
        given = [np.bincount(c.first[own], v[own], len(c.vocabulary)).astype(float) for v in (after, share[c.second])]
        gives = np.flatnonzero(given[0])
        weights = pa.StructArray.from_arrays([pa.array(c.vocabulary.view(np.int64)[gives]), *(pa.array(g[gives]) for g in given)], ["word", "higher", "lower"])
        # Unseen pairs, for which the first word's weight is still missing.
        at = np.flatnonzero(times[c.pair_of] == 0)
        text_of = np.searchsorted(starts, at, side="right") - 1
        gaps, n = np.unique(text_of * len(c.vocabulary) + c.first[c.pair_of[at]], return_counts=True)
        missing = pa.StructArray.from_arrays(
            [pa.array((gaps // len(c.vocabulary)).astype(np.int32)), pa.array(c.vocabulary.view(np.int64)[gaps % len(c.vocabulary)]), pa.array(n)],
            ["text", "word", "n"])
        one = lambda a: pa.ListArray.from_arrays([0, len(a)], a)
        return pa.table({"chunk": chunk.column("chunk"), "texts": one(texts), "weights": one(weights), "missing": one(missing)})

    answers = words.select("chunk", F.lit("word").alias("kind"), "bucket", "answer").unionByName(
        pairs.select("chunk", F.lit("pair").alias("kind"), "bucket", "answer"))
    scored = stored(chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        evaluate, f"chunk long, texts array<struct<doc_id:{id_type},held_out:boolean,n_tokens:long,n_known:long,base_score:double,score:double>>, "
        "weights array<struct<word:long,higher:double,lower:double>>, missing array<struct<text:int,word:long,n:long>>"), "chunk-scores")

    backoff = (scored.select(F.inline("weights")).groupBy("word")
               .agg(F.log10((1 - F.sum("higher")) / (1 - F.sum("lower"))).alias("weight")))
    missing = (scored.select("chunk", F.inline("missing")).join(backoff, "word").groupBy("chunk", "text")
               .agg(F.sum(F.col("n") * F.col("weight")).alias("rest")))
    texts = scored.select("chunk", F.posexplode("texts").alias("text", "t")).select("chunk", "text", "t.*")
    return texts.join(missing, ["chunk", "text"], "left").select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(int(train_tokens)).cast("long").alias("train_tokens"), "base_score",
        (F.col("score") + F.coalesce("rest", F.lit(0.0))).alias("score"))

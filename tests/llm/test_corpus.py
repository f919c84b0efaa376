"""Resharding, tokens, language-model scores, near-duplicates, vector search and mixing."""

from __future__ import annotations

import base64
import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
import tiktoken
from pyspark.sql import functions as F

from featurelens.llm import byte_bpe, katz, mixing, multi_index, reshard, simhash
from featurelens.llm.components import connected_components
from tests.llm.conftest import prose


def test_flow_moves_the_fewest_bytes():
    flow = reshard.minimum_cost_flow({"a": 5, "b": 3}, {"x": 4, "y": 4}, {("a", "x"): 1, ("a", "y"): 3, ("b", "x"): 1, ("b", "y"): 9})
    assert flow == {("a", "x"): 1, ("a", "y"): 4, ("b", "x"): 3}


def test_blocks_stay_where_sizes_allow():
    blocks = {(s, b): 10 for s in range(3) for b in range(20)}
    placed = reshard.deal_blocks(blocks, [200, 200, 100, 100])
    assert Counter(placed.values()) == {0: 20, 1: 20, 2: 10, 3: 10}
    assert sum(old != new for (old, _), new in placed.items()) == 10


def test_reshard_keeps_every_row(odd, nothing):
    old = F.coalesce(F.pmod("doc_id", F.lit(3)), F.lit(0))
    found = reshard.reshard(odd, old, 4).cache()
    assert found.count() == odd.count() and set(odd.columns) - {"shard"} <= set(found.columns)
    for r in found.groupBy("shard").agg(F.sort_array(F.collect_list("slot")).alias("s")).collect():
        assert r.s == list(range(len(r.s)))
    assert reshard.reshard(nothing, old, 4).count() == 0


def test_reshard_takes_any_column_name(odd):
    names = ["file", "changed", "first_slot", "block", "_block", "n", "bytes"]
    docs = odd.select("doc_id", "text", *(F.lit(i).alias(n) for i, n in enumerate(names)))
    found = reshard.reshard(docs, F.coalesce(F.pmod("doc_id", F.lit(3)), F.lit(0)), 4)
    assert found.select(*names).distinct().collect() == [tuple(range(len(names)))]
    assert set(found.columns) == {*docs.columns, "shard", "slot", "row_bytes", "old_shard"}


def test_reshard_leaves_full_shards_alone(spark):
    docs = spark.createDataFrame([(i, "x" * 92, i % 4) for i in range(400)], "doc_id long, text string, at int")
    found = reshard.reshard(docs, F.when(F.col("at") == 3, 2).otherwise(F.col("at")), 4)
    assert found.where("old_shard < 2 and shard <> old_shard").count() == 0
    assert [r["sum(row_bytes)"] for r in found.groupBy("shard").sum("row_bytes").collect()] == [10_000] * 4


@pytest.fixture(scope="module")
def ranks() -> bytes:
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_tokens_equal_those_of_the_split_pattern(ranks):
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    exact = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=table, special_tokens={})
    rng = random.Random(3)
    parts = ["'", "s", "t", "re", "'ll", " ", "  ", "\n", " ", "　", "\0", "a", "é", "1", "٣", "!", "漢", "\U0001F600", "́"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(2000)] + ["", " ", "ab" * 3000, "!" * 999, "<|endoftext|>"]
    assert byte_bpe._encode([t.encode() for t in texts], ranks)[0] == [exact.encode_ordinary(t) for t in texts]


def test_round_trip_and_offsets(odd, nothing, ranks):
    use = byte_bpe.encoder(ranks)
    for r in byte_bpe.encode(odd.where("doc_id is not null").dropDuplicates(["doc_id"]), ranks).join(odd.select("doc_id", "text"), "doc_id").collect():
        assert use.decode(r.token_ids) == (r.text or "").encode()
        assert (r.token_ends or [0])[-1] == len((r.text or "").encode()) and len(r.token_ends) == len(r.token_ids)
    assert byte_bpe.check_round_trip(odd, ranks).count() == odd.count() and byte_bpe.encode(nothing, ranks).count() == 0


def test_katz_matches_a_plain_model(odd, monkeypatch):
    docs = odd.where("doc_id is not null").dropDuplicates(["doc_id"])
    held = lambda i: zlib.crc32(str(i).encode()) % 4 == 0
    texts = {r.doc_id: (r.text or "").encode().lower().split() + [b""] for r in docs.collect()}
    words, pairs = Counter(), Counter()
    for i, w in texts.items():
        if not held(i):
            words.update(w)
            pairs.update(zip([b"", *w], w))
    n, seen = sum(words.values()), Counter(pairs.values())
    low = lambda b: (words[b] + 0.1) / (n + 0.1 * (len(words) + 1))
    cut = katz.discounts([seen[r] for r in range(1, 7)])
    high = lambda a, b: (cut[pairs[a, b]] if pairs[a, b] <= 5 else 1) * pairs[a, b] / (words[a] + 1)
    left, rest = Counter(), Counter()
    for a, b in pairs:
        left[a] += high(a, b)
        rest[a] += low(b)
    after = lambda a, b: high(a, b) if (a, b) in pairs else low(b) * (1 - left[a]) / (1 - rest[a])
    for a in (b"", b"river", b"never"):  # all words and the unknown one
        assert math.isclose(sum(after(a, b) for b in [*words, b"unknown"]), 1)
    found = katz.score(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 0).collect()
    assert len(found) == len(texts)
    for r in found:
        w = texts[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held(r.doc_id), len(w), sum(b in words for b in w), n)
        assert math.isclose(r.base_score, sum(math.log10(low(b)) for b in w), abs_tol=1e-6)
        assert math.isclose(r.score, sum(math.log10(after(a, b)) for a, b in zip([b"", *w], w)), abs_tol=1e-6)


def test_katz_without_rows_or_training(odd, nothing):
    assert katz.score(nothing, F.lit(False)).count() == 0
    found = katz.score(odd, F.lit(True)).collect()
    assert len(found) == odd.count() and all(r.n_known == 0 and math.isfinite(r.score) for r in found)


def test_near_duplicates_match_all_pairs(spark, odd, nothing):
    base = [prose(7, 300).split() for _ in range(1)][0]
    near = [" ".join([*base[:i], "other", *base[i + 1:]]) for i in range(0, 300, 12)]
    docs = odd.select("doc_id", "text").dropDuplicates().unionByName(spark.createDataFrame([(200 + i, t) for i, t in enumerate(near)], "doc_id long, text string"))
    rows = {r.doc_id: r.text for r in docs.where("doc_id is not null").collect()}
    prints = {i: simhash.fingerprint((t or "").encode()) for i, t in rows.items()}
    group = {i: i for i in rows}
    for _ in rows:  # smallest id over all links, until nothing changes
        new = {i: min(group[j] for j in rows if ((prints[i] ^ prints[j]) & (1 << 64) - 1).bit_count() <= 3) for i in rows}
        if new == group:
            break
        group = new
    found = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: r.component_id for r in found if r.doc_id is not None} == group and len(found) == docs.count()
    kept = simhash.keep_one(docs)
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == sorted(set(group.values()))
    assert simhash.near_duplicates(nothing).count() == 0 and simhash.keep_one(odd).columns == odd.columns


def test_links_reach_every_fingerprint_within_three_bits(spark):
    rng = random.Random(5)
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    starts = [rng.getrandbits(64) for _ in range(60)]
    flipped = [s ^ sum(1 << b for b in rng.sample(range(64), 3)) for s in starts]
    far = [s ^ sum(1 << b for b in rng.sample(range(64), 7)) for s in starts[:20]]
    edges = simhash.links(spark.createDataFrame([(signed(x),) for x in starts + flipped + far], "fingerprint long"))
    assert {frozenset(r) for r in edges.collect()} >= {frozenset(map(signed, p)) for p in zip(starts, flipped)}
    assert edges.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) > 3).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(200)] + [(1000, 1000 + i) for i in range(1, 50)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).groupBy("component").count().collect()
    assert sorted(r["count"] for r in found) == [50, 201]


def test_word_counts_are_read_back_in_small_pieces(spark, odd, monkeypatch, tmp_path):
    monkeypatch.setattr(katz, "new_job_dir", lambda _, name: str(tmp_path / name))
    katz.score(odd.select("doc_id", "text"), F.lit(False))
    files = [pq.ParquetFile(f).metadata for f in tmp_path.glob("*-counts/*.parquet")]
    assert sum(m.num_rows for m in files) > len(files)
    assert all(m.row_group(i).num_rows == 1 for m in files for i in range(m.num_row_groups))


def test_near_duplicate_joins_are_not_broadcast(spark):
    prints = spark.range(8).withColumnRenamed("id", "fingerprint")
    edges = spark.range(8).selectExpr("id AS a", "id + 1 AS b")
    docs = spark.range(8).selectExpr("id AS doc_id", "string(id) AS text")
    for frame in (simhash.links(prints), connected_components(edges), simhash.keep_one(docs)):
        assert "Broadcast" not in frame._jdf.queryExecution().executedPlan().toString()


def test_nearest_vectors_against_all_pairs(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(3000, 16)) + rng.normal(size=(6, 16))[rng.integers(6, size=3000)] * 2
    x[100:160] = x[100]  # copies, also among the queries
    rows = [(i, v.tolist(), 1) for i, v in enumerate(x)]
    odd = [(5000, None, 1), (5050, [0.0] * 16, 1), (5100, [float("nan")] * 16, 1), (5150, [1.0, None] * 8, 1), (None, x[0].tolist(), 1), (5200, [1.0], 1)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, rank int")
    found = multi_index.search(vectors, F.col("vec_id") % 50 == 0).toPandas()
    cosine = multi_index.unit(x) @ multi_index.unit(x).T
    hits = 0
    for q, mine in found.groupby("query_id"):
        mine = mine.sort_values("rank")
        assert mine["rank"].tolist() == [1, 2, 3, 4, 5] and q not in set(mine["vec_id"])
        assert np.allclose(mine["score"], cosine[q, mine["vec_id"]], atol=1e-12)
        hits += len(set(mine["vec_id"]) & set([i for i in np.argsort(-cosine[q].round(12), kind="stable") if i != q][:5]))
    assert found["query_id"].nunique() == 60 and hits >= 0.9 * 300
    assert found.query("query_id == 150").sort_values("rank")["vec_id"].tolist() == [100, 101, 102, 103, 104]
    assert multi_index.search(vectors.where("vec_id > 4990"), F.lit(True)).count() == 0
    assert multi_index.search(vectors.where("vec_id < 3"), F.lit(True)).count() == 6


def test_visits_needed_are_those_of_the_walk():
    rng = np.random.default_rng(3)
    first, second, sizes = rng.random(7), rng.random(5), rng.integers(0, 9, 35)
    for cell in np.flatnonzero(sizes):
        wanted = multi_index.visits_needed(first, second, sizes, np.array([cell]))[0]
        assert list(multi_index.nearest_cells(first, second, sizes, wanted))[-1] == cell


def test_mixing_hits_the_target_shares(spark):
    docs = spark.createDataFrame([(i, "x" * 92, "a" if i % 10 else "b") for i in range(20_000)], "doc_id long, text string, source string")
    mixed = mixing.mix(docs, {"b": 0.5}, 0.5).cache()
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(counts["a"] - 10_000) < 500 and abs(counts["b"] - 10_000) < 700
    per = Counter(r["count"] for r in mixed.where("source = 'b'").groupBy("doc_id").count().collect())
    for k in range(2, 9):  # Poisson with mean 5
        assert abs(per[k] / 2000 - math.exp(-5) * 5**k / math.factorial(k)) < 0.04
    assert mixing.mix(docs, {"b": 0.5}, 0.5).exceptAll(mixed).count() == 0


def test_balanced_weights_lift_small_sources(spark):
    rows = [(i, "x" * 92, s) for i, s in enumerate(["a"] * 6400 + ["b"] * 100 + ["c"] * 9 + [None] * 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    weights, other = mixing.balanced_weights(docs, named=2)  # c and the null source share one weight
    assert {k: round(v * 94 / 80, 6) for k, v in weights.items()} == {"a": 1.0, "b": 0.125} and math.isclose(other, 4 / 94)
    assert mixing.balanced_weights(docs.limit(0)) == ({}, 0.0)


def test_mixing_rates_of_any_size_and_odd_rows(spark, odd, nothing):
    docs = spark.createDataFrame([(i, "x" * 92, "a" if i else "b") for i in range(1000)], "doc_id long, text string, source string")
    assert abs(mixing.mix(docs, {"b": 0.5}, 0.5).where("source = 'b'").count() - 500) < 120
    mixed = mixing.mix(odd, {"s0": 0.3}, 0.7, size=20.0)
    assert [c for c in mixed.columns if c.lower() == "copy_no"] == ["copy_no"] and mixed.where("text is null").count() > 0
    assert mixing.mix(nothing, {"s0": 0.3}, 0.7).count() == 0 and mixing.mix(odd, {}, 1.0).count() > 0

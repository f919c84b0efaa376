"""Repeating stretches, conversation repair and BPE with word ends, each against a plain version."""

from __future__ import annotations

import hashlib
import heapq
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from featurelens.llm import conversations, periodic, word_bpe


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """Runs by trying every period at every place."""
    found, n = [], len(words)
    for period in range(1, n // 2 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            size = end - start + period
            smaller = (all(words[k] == words[k + q] for k in range(start, start + size - q)) for q in range(1, period))
            if end > start and size >= max(12, 2 * period) and not any(smaller):
                found.append((start, size, period))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_match_every_period_at_every_place():
    rng = random.Random(1)
    for _ in range(1500):
        words = rng.choices(range(rng.choice([1, 2, 2, 3, 5])), k=rng.randrange(70))
        at, phrase = rng.randrange(len(words) + 1), rng.choices(range(4), k=rng.randrange(1, 9))
        words[at:at] = phrase * rng.randrange(6)
        numbers = np.array(words, np.int64)
        assert periodic.find_runs(numbers) == plain_runs(words)
        assert not plain_runs(words) or len(periodic.repeats_gram(numbers, np.zeros(len(words), np.int64))) == 1


def test_runs_of_very_long_texts():
    assert periodic.find_runs(np.arange(60_000) % 7) == [(0, 60_000, 7)]
    assert periodic.find_runs(np.arange(60_000)) == []


def test_collapse_leaves_one_period(spark, odd, nothing):
    # Made-up repetition.
    docs = spark.createDataFrame([(1, "so  I said go on now\ngo on now go on now go on now and left"), (2, "no " * 11), (3, "no " * 12)], "doc_id long, text string")
    found = {r.doc_id: r for r in periodic.collapse_runs(docs).collect()}
    assert [tuple(r) for r in found[1].runs] == [(3, 12, 3)] and found[1].collapsed == "so I said go on now and left"
    assert found[2].runs == [] and found[2].n_words == 11 and found[3].collapsed == "no"
    rows = periodic.collapse_runs(odd).collect()
    assert len(rows) == odd.count() and {r.n_words for r in rows if not r.collapsed} == {0}
    assert periodic.collapse_runs(nothing).count() == 0


def plain_repair(rows: list[tuple]) -> tuple[int, str, list[str]]:
    """(cost, edits, repaired lines): the cheapest, then least, string of edits, by search over whole strings."""
    seen, faults = set(), []
    for _, role, text in rows:
        end = text.rstrip(" \t\n\r\v\f")[-1:]
        faults.append("gone" if not end or (role, text) in seen else "cut" if end not in ".!?" else "")
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, i, last, lines = heapq.heappop(heap)
        if i == len(rows) and last in ("", "a"):
            return cost, edits, list(lines)
        if (i, last) in done:
            continue
        done.add((i, last))
        due = "assistant" if last == "u" else "user"
        heapq.heappush(heap, (cost + 5, edits + "I", i, due[0], (*lines, due + ":")))
        if i < len(rows):
            _, role, text = rows[i]
            heapq.heappush(heap, (cost + 2, edits + "D", i + 1, last, lines))
            extra = 5 * (faults[i] == "cut")
            if faults[i] != "gone" and (role[:1] == due[0] or role[:1] == "s" and not last):
                heapq.heappush(heap, (cost + extra, edits + "K", i + 1, role[:1], (*lines, f"{role}:{text}")))
            if faults[i] != "gone" and role[:1] != due[0]:
                heapq.heappush(heap, (cost + extra + 1, edits + "R", i + 1, due[0], (*lines, f"{due}:{text}")))


@pytest.fixture(scope="module")
def chats() -> dict[int | None, list[tuple]]:
    """Made-up chats with every fault, in any mix."""
    rng = random.Random(2)
    texts = ["Yes.", "No!", "Why?", "Well", " ", "", "One.\n", "é", "Two. "]
    made = {i: [(t, rng.choice(["user", "assistant", "user", "assistant", "system", "tool", ""]), rng.choice(texts) + rng.choice(["", "", f"{t}."]))
                for t in range(rng.randrange(1, 14))] for i in range(400)}
    made[None] = made[0]
    made[500] = [(t, "user", f"{t}!") for t in range(300)]
    return made


def test_repair_is_the_cheapest(spark, chats, monkeypatch):
    monkeypatch.setattr(conversations, "BLOCK", 50)  # giant conversations pack their decisions
    rows = [(i, *row, "x") for i, chat in chats.items() for row in chat]
    random.Random(3).shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, step string")
    found = {r.conv_id: r for r in conversations.report(table).collect()}
    assert set(found) == set(chats)
    for i, chat in chats.items():
        cost, edits, lines = plain_repair(chat)
        assert (found[i].cost, found[i].audit) == (cost, edits)
        assert found[i].repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()
    log = conversations.repair(table).where("conv_id = 7 and edit <> 'D'").orderBy("step").collect()
    assert [f"{r.new_role}:{r.text}" for r in log] == plain_repair(chats[7])[2]


def test_decisions_of_giant_conversations_are_packed(monkeypatch):
    monkeypatch.setattr(conversations, "BLOCK", 7)
    planner = conversations.Planner()
    for i in range(100):
        planner.add(conversations.ASSISTANT if i % 2 == 0 else conversations.USER)
    assert len(planner.packed) == 14 and len(planner.recent) == 2
    assert [edit for _ in range(100) for edit, _ in planner.next()] == ["K"] * 100


def test_conversation_faults_and_odd_rows(spark):
    # Made-up chat: missing turns, nulls, and a repeat.
    rows = [(1, None, None, None), (1, 2, "user", "Hi."), (1, 5, "user", "Hi."), (1, 6, "assistant", "Hello")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    r = conversations.report(table).first()
    assert (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) == (2, 1, 1, 1, 2, 8, "DDDD")
    assert conversations.report(table.where("false")).count() == 0


@pytest.fixture(scope="module")
def word_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_prefixes_give_the_merged_tokens(word_vocabulary):
    exact, mine = Tokenizer.from_file(word_vocabulary), word_bpe.Encoder(word_bpe.read_vocabulary(word_vocabulary))
    rng = random.Random(3)
    parts = ["'", "s", "'ll", " ", "\n", "　", "\0", "\x1c", "a", "é", "é", "1", "٣", "!", "漢", "\U0001F600", "Σ", "İ", "</w>", "<|endoftext|>", "<|", "THE", "ing"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(3000)]
    texts += ["".join(rng.choices("aeinorst", k=rng.randrange(30))) for _ in range(3000)] + ["a" * 5000, "!" * 999, ""]
    for text in texts:
        ids = exact.encode(text, add_special_tokens=False).ids
        assert mine.encode(text.encode()) == ids
        assert mine.decode(ids).decode() == exact.decode(ids, skip_special_tokens=False)


def test_word_tokens_of_odd_rows(odd, nothing, word_vocabulary):
    vocabulary = word_bpe.read_vocabulary(word_vocabulary)
    found = word_bpe.check_round_trip(odd, vocabulary)
    assert found.count() == odd.count() and found.where(F.col("n_tokens") == 0).count() == 3
    assert word_bpe.encode(nothing, vocabulary).count() == 0

"""Small made-up corpora with the odd rows that real crawls hold."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, shard string, Copy_No int, fingerprint string"


def prose(seed: int, words: int) -> str:
    """Invented text of simple words."""
    rng = random.Random(seed)
    return " ".join(rng.choice(["river", "stone", "walks", "under", "light", "seven", "birds", "calm", "the", "of", "and", "house", "slow"]) + rng.choice(["", "s", "ly"])
                    for _ in range(words))


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    texts = [prose(i, 60 + i) for i in range(30)]
    texts += [texts[0], texts[0], texts[1] + " end", None, "", " \n\t ", "one", "two words", "naïve Été \U0001F600 x", "spam!! " * 80,
              prose(99, 40_000), "a" * 3000]
    rows = [(i, t, "en", "big" if i % 3 else f"s{i % 5}", None, 0.5, "x", 7, "f") for i, t in enumerate(texts)]
    return [*rows, rows[3], (None, texts[5], None, None, None, None, None, None, None)]


@pytest.fixture(scope="session")
def odd(spark, odd_rows):
    """Nulls, blanks, copies, a repeated row, a very long text, and columns named like results."""
    return spark.createDataFrame(odd_rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def labels(spark):
    return spark.createDataFrame([(i, int(i not in (39, 37)), 0) for i in range(40)] + [(None, 1, 0), (41, None, None)], "doc_id long, quality int, toxic int")


@pytest.fixture(scope="session")
def no_labels(spark):
    return spark.createDataFrame([], "doc_id long, quality int, toxic int")

"""Runs: stretches of text that repeat with a fixed period, such as a phrase said five times in a row.

A run is a longest stretch of words in which words one period apart are equal and which holds at
least two periods. All of a text's runs are found at once from how its suffixes resemble each
other. The suffixes are sorted, and neighbours in that order are united in classes, those with the
longest common beginning first. Each class keeps its positions in the text sorted. When two
positions become neighbours in a class and lie no further apart than their common beginning is
long, a run with their distance as its period starts at the first or somewhat before it; the pair
at the very start of the run gives its exact bounds.

Null, empty and blank texts have no words and no runs. Equal texts have equal runs. Texts are taken
whole, however long: time grows with n log n, memory with n.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from featurelens.llm.texts import map_texts

#: Words that the shortest run spans.
SHORTEST = 12
#: Some ``GRAM`` words at the start of every run come again one period later.
GRAM = SHORTEST // 2

Run = tuple[int, int, int]  # first word, number of words, period


def _names(*keys: np.ndarray) -> np.ndarray:
    """Numbers that order and tell apart the rows of ``keys`` (two columns of small numbers)."""
    return np.unique(keys[0] * (int(keys[1].max(initial=0)) + 2) + keys[1] + 1, return_inverse=True)[1]


def _after(values: np.ndarray, step: int) -> np.ndarray:
    """The value ``step`` places later, -1 beyond the end."""
    return np.append(values[step:], np.full(min(step, len(values)), -1))


def repeats_gram(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Numbers of the texts in which some ``GRAM`` words in a row come twice; others have no runs.

    Works on hashes, so a text without repeats may be named by chance, but none is missed.
    """
    mixed = (words.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    size = len(words) - GRAM + 1
    if size <= 0:
        return text[:0]
    hashes = text[:size].astype(np.uint64)
    for k in range(GRAM):
        hashes = hashes * np.uint64(0xBF58476D1CE4E5B9) + mixed[k:k + size]
    hashes = hashes[text[:size] == text[GRAM - 1:]]
    owners = text[:size][text[:size] == text[GRAM - 1:]]
    ordered = np.sort(hashes)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return text[:0]
    place = np.minimum(np.searchsorted(twice, hashes), len(twice) - 1)
    return np.unique(owners[twice[place] == hashes])


def suffix_links(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbours in the order of suffixes that share at least ``GRAM`` words, most shared words first.

    Returns the two positions and the number of shared words. Names of ever longer stretches, each
    made of two halves, give both the order and the shared lengths; a stretch that comes only once
    drops out, since no suffix shares it.
    """
    two = _names(words, _after(words, 1))
    three = _names(two, _after(words, 2))
    order = _names(three, _after(three, 3))
    levels, length = [], GRAM
    active = np.flatnonzero(np.bincount(order)[order] > 1)
    while len(active):
        levels.append((length, order))
        following = np.where(active + length < len(words), order[np.minimum(active + length, len(words) - 1)], -1)
        # New numbers lie within the span that the old number had, so the order only gets finer.
        sort = np.lexsort((following, order[active]))
        at, after = order[active][sort], following[sort]
        new = np.append(True, (at[1:] != at[:-1]) | (after[1:] != after[:-1]))
        finer = np.empty(len(active), np.int64)
        finer[sort] = np.cumsum(new)
        whole = order * (len(active) + 1)
        whole[active] += finer
        order = np.unique(whole, return_inverse=True)[1]
        active = active[np.bincount(order)[order[active]] > 1]
        length *= 2
    if not levels:
        return active, active, active
    sort = np.argsort(order)
    left, right = sort[:-1].copy(), sort[1:].copy()
    close = levels[0][1][left] == levels[0][1][right]
    left, right = left[close], right[close]
    shared = np.zeros(len(left), np.int64)
    padded = np.append(words, [-1])
    for length, names in reversed(levels):
        a, b = np.minimum(left + shared, len(words)), np.minimum(right + shared, len(words))
        names = np.append(names, -1)
        shared += np.where((a < len(words)) & (b < len(words)) & (names[a] == names[b]), length, 0)
    for _ in range(GRAM - 1):  # the rest is shorter than the shortest named stretch
        a, b = np.minimum(left + shared, len(words)), np.minimum(right + shared, len(words))
        shared += (a < len(words)) & (b < len(words)) & (padded[a] == padded[b])
    most = np.argsort(-shared, kind="stable")
    return left[most], right[most], shared[most]


def find_runs(words: np.ndarray) -> list[Run]:
    """All runs of a text, by start and then period; ``words`` are numbers that tell words apart."""
    left, right, shared = (v.tolist() for v in suffix_links(words))
    text = words.tolist()
    parent: dict[int, int] = {}
    classes: dict[int, list[int]] = {}
    runs = []

    def root(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent[up]
        return x

    def meet(i: int, j: int, common: int) -> None:
        """Positions i < j are neighbours now; keep the run if it starts at i."""
        if j - i <= common and j - i + common >= SHORTEST and (i == 0 or text[i - 1] != text[j - 1]):
            runs.append((i, j - i + common, j - i))

    for a, b, common in zip(left, right, shared):
        a, b = root(a), root(b)
        large, small = classes.pop(a, None) or [a], classes.pop(b, None) or [b]
        if len(large) < len(small):
            a, b, large, small = b, a, small, large
        parent[b] = a
        places = [bisect_left(large, x) for x in small]
        for k, (x, at) in enumerate(zip(small, places)):  # only pairs across the two classes are new neighbours
            if at and (k == 0 or places[k - 1] < at):
                meet(large[at - 1], x, common)
            if at < len(large) and (k + 1 == len(small) or places[k + 1] > at):
                meet(x, large[at], common)
        if len(small) < 16:
            for x, at in zip(reversed(small), reversed(places)):
                large.insert(at, x)
        else:
            large += small
            large.sort()
        classes[a] = large
    return sorted(runs, key=lambda r: (r[0], r[2]))


def repeated_words(runs: list[Run], size: int) -> np.ndarray:
    """Whether each of ``size`` words lies in some run behind that run's first period."""
    edges = np.zeros(size + 1, np.int64)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    return np.cumsum(edges[:-1]) > 0


def _collapse(texts: list[bytes]) -> dict:
    numbers = defaultdict(count().__next__)
    split = [t.split() for t in texts]
    sizes = [len(w) for w in split]
    words = np.fromiter(map(numbers.__getitem__, chain.from_iterable(split)), np.int64, sum(sizes))
    ends = np.cumsum(sizes)
    found: list[list[Run]] = [[] for _ in texts]
    for i in repeats_gram(words, np.repeat(np.arange(len(texts)), sizes)).tolist():
        found[i] = find_runs(words[ends[i] - sizes[i]:ends[i]])
        if found[i]:
            again = repeated_words(found[i], sizes[i])
            split[i] = [w for w, drop in zip(split[i], again.tolist()) if not drop]
    runs = [[dict(zip(("start", "length", "period"), r)) for r in row] for row in found]
    return {"n_words": pa.array(sizes, pa.int64()),
            "runs": pa.array(runs, pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))),
            "collapsed": pa.array([b" ".join(w).decode() for w in split], pa.string())}


def collapse_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, runs, collapsed): a text's runs, and its words with one period of each run left."""
    return map_texts(docs, _collapse, "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")

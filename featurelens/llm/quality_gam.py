"""Quality classifier: a generalised additive model with pairwise interactions.

A text becomes a dozen plain measurements. The model is one lookup table per measurement and
one per chosen pair of them, learnt by boosting: shallow trees are fitted to what is still
unexplained, one measurement after the other in turn, and each tree only changes the table of
its own measurement. A score is the sum of one entry from each table, so it is computed by
adding arrays and every part of it can be read off.

The model is fitted on a bounded sample of labelled texts (``SAMPLE``); every text is scored.
Null, empty and blank texts have all measurements zero and get a score like any other. Equal
texts get equal scores. Without both labels in the sample every score is the share of good
labels, or 0.5 without any.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelens.llm.texts import lower_words, map_texts

#: Labelled texts that the model is fitted on, at most; chosen by the hash of their id.
SAMPLE = 20_000
BINS, PAIR_BINS, PAIRS = 32, 8, 6
ROUNDS, PAIR_ROUNDS, RATE = 150, 60, 0.15
#: Least weight of texts in a leaf, and what is added to it against overfitting.
LEAF, RIDGE = 5.0, 1.0

MEASURES = ("words", "word_length", "distinct_words", "commonest_word", "repeated_neighbours", "distinct_pairs", "symbols",
            "exclamations", "punctuation", "capitals", "digits", "non_ascii", "repeated_lines", "line_words")

_OTHERS = {name: bytes(set(range(256)) - set(members)) for name, members in {
    "symbols": b"#*$%&|<>", "exclamations": b"!?", "punctuation": b".,;:", "capitals": bytes(range(65, 91)),
    "digits": b"0123456789", "non_ascii": bytes(range(128, 256))}.items()}


def measure(text: bytes) -> list[float]:
    """The measurements of one text, in the order of ``MEASURES``."""
    words = lower_words(text)
    if not words:
        return [0.0] * len(MEASURES)
    n, size = len(words), len(text)
    counts = Counter(words)
    pairs = list(zip(words, words[1:]))
    lines = [line for line in text.split(b"\n") if line.strip()]
    shares = [len(text.translate(None, _OTHERS[name])) / size for name in
              ("symbols", "exclamations", "punctuation", "capitals", "digits", "non_ascii")]
    return [float(np.log1p(n)), sum(map(len, words)) / n, len(counts) / n, max(counts.values()) / n,
            sum(a == b for a, b in pairs) / n, len(set(pairs)) / max(1, len(pairs)), *shares,
            1 - len(set(lines)) / len(lines), n / len(lines)]


def _leaves(g: np.ndarray, h: np.ndarray, depth: int) -> np.ndarray:
    """Value per bin of the best tree of this depth over ordered bins; g, h: summed gradients and weights."""
    total_g, total_h = g.sum(), h.sum()
    flat = np.full(len(g), total_g / (total_h + RIDGE))
    if depth == 0 or len(g) < 2:
        return flat
    left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    gain = left_g**2 / (left_h + RIDGE) + (total_g - left_g) ** 2 / (total_h - left_h + RIDGE)
    gain[(left_h < LEAF / 4) | (total_h - left_h < LEAF / 4)] = -1
    cut = int(gain.argmax()) + 1
    if gain[cut - 1] <= total_g**2 / (total_h + RIDGE):
        return flat
    return np.concatenate([_leaves(g[:cut], h[:cut], depth - 1), _leaves(g[cut:], h[cut:], depth - 1)])


def _pair_leaves(g: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, float]:
    """Best tree that cuts one side and then each part on the other; and how much it explains."""
    best = (np.zeros_like(g), -1.0)
    for turned in (False, True):
        a, b = (g.T, h.T) if turned else (g, h)
        for cut in range(1, len(a)):
            rows = [_leaves(a[part].sum(axis=0), b[part].sum(axis=0), 1) for part in (slice(None, cut), slice(cut, None))]
            table = np.repeat(rows, (cut, len(a) - cut), axis=0)
            gain = float((a * table).sum())
            if gain > best[1]:
                best = (table.T if turned else table, gain)
    return best


@dataclass
class AdditiveModel:
    """Cuts between bins, a table per measurement, and a table per pair of measurements."""

    base: float
    cuts: list[np.ndarray]
    tables: list[np.ndarray]
    pair_cuts: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of a good text for each row of measurements."""
        total = np.full(len(x), self.base)
        for j, (cuts, table) in enumerate(zip(self.cuts, self.tables)):
            total += table[np.searchsorted(cuts, x[:, j])]
        coarse = [np.searchsorted(cuts, x[:, j]) for j, cuts in enumerate(self.pair_cuts)]
        for (i, j), table in self.pairs.items():
            total += table[coarse[i], coarse[j]]
        return 1 / (1 + np.exp(-total))


def fit_additive(x: np.ndarray, y: np.ndarray) -> AdditiveModel:
    """Fits the tables to measurements ``x`` and labels ``y`` (0 or 1)."""
    width = x.shape[1]
    bounds = lambda n: [np.unique(np.quantile(x[:, j], np.arange(1, n) / n)) if len(x) else np.zeros(0) for j in range(width)]
    share = float(np.clip(y.mean(), 1e-6, 1 - 1e-6)) if len(y) else 0.5
    model = AdditiveModel(float(np.log(share / (1 - share))), bounds(BINS), [], bounds(PAIR_BINS), {})
    model.tables = [np.zeros(len(c) + 1) for c in model.cuts]
    if len(np.unique(y)) < 2:
        return model
    score = np.full(len(y), model.base)
    bins = [np.searchsorted(c, x[:, j]) for j, c in enumerate(model.cuts)]
    coarse = [np.searchsorted(c, x[:, j]) for j, c in enumerate(model.pair_cuts)]

    def sums(where: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-score))
        return np.bincount(where, y - p, n), np.bincount(where, p * (1 - p), n)

    for _ in range(ROUNDS):
        for j, where in enumerate(bins):
            step = RATE * _leaves(*sums(where, len(model.tables[j])), depth=2)
            model.tables[j] += step
            score += step[where]

    def grid(i: int, j: int) -> tuple[np.ndarray, tuple[int, int]]:
        shape = (len(model.pair_cuts[i]) + 1, len(model.pair_cuts[j]) + 1)
        return coarse[i] * shape[1] + coarse[j], shape

    def pair_tree(i: int, j: int) -> tuple[np.ndarray, float]:
        where, shape = grid(i, j)
        return _pair_leaves(*(s.reshape(shape) for s in sums(where, shape[0] * shape[1])))

    gains = {pair: pair_tree(*pair)[1] for pair in combinations(range(width), 2)}
    model.pairs = {pair: np.zeros(grid(*pair)[1]) for pair in sorted(gains, key=gains.get, reverse=True)[:PAIRS]}
    for _ in range(PAIR_ROUNDS):
        for (i, j), table in model.pairs.items():
            step = RATE * pair_tree(i, j)[0]
            table += step
            score += step[coarse[i], coarse[j]]
    return model


def held_out():
    """Whether a document is kept from training, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame) -> AdditiveModel:
    """Model learnt from at most ``SAMPLE`` labelled documents that are not held out."""
    chosen = (labels.select("doc_id", F.col("quality").alias("_good")).where(~held_out() & F.col("_good").isNotNull())
              .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE))
    known = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    measured = map_texts(known, lambda texts: {"x": [measure(t) for t in texts]}, "x array<double>", keep=("doc_id", "_good"))
    # However often an id comes, it counts once, so no more than ``SAMPLE`` rows are collected.
    rows = measured.groupBy("doc_id", "_good").agg(F.min("x").alias("x")).orderBy("doc_id").toPandas()
    x = np.array(rows["x"].tolist(), dtype=float).reshape(len(rows), len(MEASURES))
    return fit_additive(x, rows["_good"].to_numpy(dtype=float))


def score(docs: DataFrame, model: AdditiveModel, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Columns ``keep`` and the probability ``score`` that the text is good."""
    return map_texts(docs, lambda texts: {"score": model.predict(np.array([measure(t) for t in texts]))}, "score double", keep)


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, predicted) of every document."""
    return score(docs, fit(docs, labels)).select("doc_id", held_out().alias("held_out"), "score",
                                                 (F.col("score") >= 0.5).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """The documents with a score of at least 0.5, with all their columns unchanged."""
    predict = F.pandas_udf(lambda texts: _scores(model, texts), "double")
    return docs.where(predict(F.col("text").cast("string")) >= 0.5)


def _scores(model: AdditiveModel, texts):
    return texts.map(lambda t: measure((t or "").encode())).pipe(
        lambda rows: type(texts)(model.predict(np.array(rows.tolist()).reshape(len(rows), len(MEASURES))), index=texts.index))

"""URL filter: host and path rules first, gradient-boosted trees for all other pages.

A rule names a host and a path prefix and holds for the host and all its subdomains; the
longest fitting rule decides. URLs that no rule covers are judged by boosted trees over lexical
features: lengths, depth, shares of digits, entropy, parameters, and how often labelled URLs
with the same host suffix are blocked. The trees learn from labelled URLs.

Null URLs and those without ``://`` have an empty host and path, fit no rule and are judged by
their features. If the labelled URLs do not have both verdicts, unruled URLs get the one there
is, or ``allow`` without any. Repeated rows get equal verdicts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelens.llm.expressions import bind, total

#: Different labelled URLs that the trees are fitted on, at most; chosen by hash. Suffixes are counted over all.
SAMPLE = 20_000
TREES, DEPTH = 20, 4
#: URLs that a suffix counts besides its own, at the overall share of blocked ones.
PRIOR = 10.0

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """``verdict`` (allow or block) for URLs below ``place``, such as ``example.com/en/``."""

    verdict: str
    place: str


def host(url: Column) -> Column:
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, UPPER, LOWER), F.lit(""))


def path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(rules: Sequence[Rule]) -> Column:
    """Struct of the longest rule that fits columns ``host`` and ``path``; null if none does."""

    def fits(rule: Rule) -> Column:
        name, _, rest = rule.place.partition("/")
        return ((F.col("host") == name) | F.endswith("host", F.lit("." + name))) & F.startswith("path", F.lit("/" + rest))

    ordered = sorted(rules, key=lambda r: (-len(r.place), r.place))
    return F.coalesce(*(F.when(fits(r), F.struct(F.lit(r.place).alias("rule"), F.lit(r.verdict).alias("verdict"))) for r in ordered))


def _entropy(text: Column) -> Column:
    """Bits per character."""
    n = F.length(text)
    share = lambda c: (n - F.length(F.replace(text, c, F.lit("")))) / n
    letters = F.array_distinct(F.split(text, ""))
    return F.when(n > 0, total(F.transform(F.filter(letters, lambda c: c != ""), lambda c: bind(share(c), lambda p: -p * F.log2(p))), F.lit(0.0))).otherwise(0.0)


def _features() -> dict[str, Column]:
    """Lexical features of columns ``url``, ``host`` and ``path``."""
    url = F.coalesce(F.col("url"), F.lit(""))
    count = lambda c, pattern: F.regexp_count(c, F.lit(pattern)).cast("double")
    size = F.greatest(F.length(url), F.lit(1))
    return {
        "url_length": F.length(url).cast("double"), "host_length": F.length("host").cast("double"),
        "path_length": F.length("path").cast("double"), "depth": count(F.col("path"), "/"), "labels": count(F.col("host"), r"\."),
        "hyphens": count(F.col("host"), "-"), "digit_share": count(url, "[0-9]") / size, "entropy": _entropy(url),
        "parameters": count(url, "[?&]"), "fragment": count(url, "#"), "secure": F.startswith(url, F.lit("https")).cast("double"),
    }


def _suffixes() -> dict[str, Column]:
    """The last one, two and three labels of the host."""
    return {name: F.substring_index("host", ".", -n) for name, n in (("top", 1), ("domain", 2), ("site", 3))}


def fit(labelled: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Learns from (url, blocked 0 or 1); returns a function that adds ``verdict`` to rows with url, host and path.

    The share of blocked URLs is counted for every host suffix that any labelled URL has. The trees
    are fitted on at most ``SAMPLE`` different URLs; one with both labels takes the commoner.
    """
    known = labelled.where("blocked IS NOT NULL").select(
        "url", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"), F.col("blocked").cast("double").alias("blocked"))
    n, blocked = known.agg(F.count("*"), F.coalesce(F.sum("blocked"), F.lit(0.0))).first()
    if blocked in (0, n):
        return lambda rows: rows.withColumn("verdict", F.lit("block" if n and blocked else "allow"))
    mean = blocked / n
    levels = F.explode(F.array(*(F.struct(F.lit(name).alias("level"), c.alias("_suffix")) for name, c in _suffixes().items())))
    counted = (known.select(levels.alias("s"), "blocked").groupBy("s.level", "s._suffix")
               .agg(((F.sum("blocked") + PRIOR * mean) / (F.count("*") + PRIOR)).alias("share")).cache())
    shares = {name: counted.where(F.col("level") == name).select("_suffix", F.col("share").alias(f"{name}_blocked")) for name in _suffixes()}
    names = [*_features(), *(f"{name}_blocked" for name in shares)]

    def prepare(rows: DataFrame) -> DataFrame:
        rows = rows.withColumns(_features())
        for name, c in _suffixes().items():
            rows = rows.join(shares[name], c == F.col("_suffix"), "left").drop("_suffix")
        return VectorAssembler(inputCols=names, outputCol="features").transform(rows.fillna(mean, [f"{name}_blocked" for name in shares]))

    sample = (known.groupBy("url", "host", "path").agg((F.avg("blocked") >= 0.5).cast("double").alias("blocked"))
              .orderBy(F.xxhash64("url"), "url").limit(SAMPLE))
    training = prepare(sample).select("features", "blocked").cache()
    model = GBTClassifier(labelCol="blocked", maxIter=TREES, maxDepth=DEPTH, seed=0, cacheNodeIds=False).fit(training)
    training.unpersist()
    return lambda rows: model.transform(prepare(rows)).withColumn(
        "verdict", F.when(F.col("prediction") == 1, "block").otherwise("allow"))


def judge(pages: DataFrame, rules: Sequence[Rule], labelled: DataFrame) -> DataFrame:
    """(page_id, host, path, rule, verdict) of every page; ``labelled`` as for ``fit``."""
    rows = pages.select("page_id", "url", host(F.col("url")).alias("host"), path(F.col("url")).alias("path")).withColumn("_found", matching_rule(rules))
    return fit(labelled)(rows).select("page_id", "host", "path", F.col("_found.rule").alias("rule"),
                                      F.coalesce("_found.verdict", "verdict").alias("verdict"))

"""URL filter, quality rules, quality classifier and licence scan."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from featurelens.llm import licences, quality_gam, quality_rules, url_filter
from featurelens.llm.url_filter import Rule
from tests.llm.conftest import prose


def plain_counts(text: str | None) -> tuple:
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]
    places: dict = {}
    for i in range(len(words) - 7):
        places.setdefault(tuple(words[i:i + 8]), []).append(i)
    repeated = {i + k for at in places.values() if len(at) > 1 for i in at for k in range(8)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def test_quality_counts_match_plain_python(spark, odd, labels):
    extra = ["a b c d e f g h " * 2, "a b c d e f g h x a b c d e f g h", "l\nl\n\n \nm | <b>", "a b c d e f g h i a b c d e f g h i"]
    docs = odd.select("doc_id", "text").unionByName(spark.createDataFrame([(100 + i, t) for i, t in enumerate(extra)], "doc_id long, text string"))
    ratios = quality_rules.log_ratios(docs, quality_rules.trusted_ids(labels))
    found = quality_rules.judge(docs, ratios).join(docs.distinct(), "doc_id").collect()
    assert len(found) >= 46
    for r in found:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_counts(r.text)
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        assert not (r.base_failed and r.kept)


def test_quality_rules_reject_what_trusted_texts_lack(spark):
    good = [(i, prose(i, 80)) for i in range(40)]
    bad = [(100 + i, re.sub(r"(\w)\b", r"\1!!", prose(i + 500, 80))) for i in range(10)]
    docs = spark.createDataFrame(good + bad, "doc_id long, text string")
    trusted = spark.createDataFrame([(i,) for i in range(20)], "doc_id long")
    kept = quality_rules.keep_good(docs, quality_rules.log_ratios(docs, trusted))
    assert sorted(r.doc_id for r in kept.collect()) == [i for i, _ in good]


def test_quality_rules_without_rows_or_trust(odd, nothing, labels, no_labels):
    assert quality_rules.judge(nothing, quality_rules.log_ratios(nothing, quality_rules.trusted_ids(labels))).count() == 0
    ratios = quality_rules.log_ratios(odd, quality_rules.trusted_ids(no_labels))
    assert set(ratios) == {0.0}
    assert quality_rules.keep_good(odd, ratios).columns == odd.columns


def test_additive_model_learns_single_and_joint_effects():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(6000, 4))
    y = ((x[:, 0] > 0.3) ^ (x[:, 1] * x[:, 2] > 0)).astype(float)
    model = quality_gam.fit_additive(x[:4000], y[:4000])
    assert (1, 2) in model.pairs or (0, 1) in model.pairs
    alone = quality_gam.fit_additive(x[:4000], (x[:4000, 0] > 0.3).astype(float))
    assert ((alone.predict(x[4000:]) > 0.5) == (x[4000:, 0] > 0.3)).mean() > 0.98
    joint = quality_gam.fit_additive(x[:4000], (x[:4000, 1] * x[:4000, 2] > 0).astype(float))
    assert ((joint.predict(x[4000:]) > 0.5) == (x[4000:, 1] * x[4000:, 2] > 0)).mean() > 0.85


def test_classifier_scores_every_row(odd, nothing, labels, no_labels):
    found = quality_gam.judge(odd, labels).collect()
    assert len(found) == odd.count() and all(0 <= r.score <= 1 for r in found)
    assert quality_gam.judge(nothing, labels).count() == 0
    assert {r.score for r in quality_gam.judge(odd, no_labels).collect()} == {0.5}
    assert quality_gam.keep_good(odd, quality_gam.fit(odd, labels)).columns == odd.columns


def test_classifier_on_held_out_documents(spark, medium):
    docs, marks = (spark.read.parquet(f"{medium}/{t}.parquet") for t in ("documents", "labels"))
    held = quality_gam.judge(docs, marks).where("held_out").join(marks, "doc_id").collect()
    assert np.mean([r.predicted == r.quality for r in held]) > 0.95


def test_quality_score_is_the_mean_log_ratio(spark):
    docs = [(1, "a b c a b"), (2, "b b x"), (3, "x y"), (4, None), (5, "c")]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    grams = {i: (w := (t or "").split()) + list(zip(w, w[1:])) for i, t in docs}
    ratios = quality_rules.log_ratios(table, spark.createDataFrame([(1,), (5,)], "doc_id long"))
    raw, good = Counter(g for i in grams for g in grams[i]), Counter(g for i in (1, 5) for g in grams[i])
    share, prior = sum(good.values()) / sum(raw.values()), quality_rules.PRIOR
    ratio = lambda g: math.log((good[g] + prior) / (raw[g] * share + prior))
    for r in quality_rules.judge(table, ratios).collect():  # no two of these n-grams share a bucket
        assert abs(r.score - sum(map(ratio, grams[r.doc_id])) / max(1, len(grams[r.doc_id]))) < 1e-4


def test_suffixes_count_beyond_the_fitted_urls(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "SAMPLE", 60)
    # Made-up hosts: only the domain tells good from bad, and most domains are outside the sample.
    urls = [(f"http://h{j}.d{i}.org/p{j}", i % 2) for i in range(100) for j in range(30)] + [("http://h1.d1.org/copy", 1)] * 3000
    pages = spark.createDataFrame([(i, u) for i, (u, _) in enumerate(urls)], "page_id long, url string")
    found = url_filter.judge(pages, [Rule("allow", "com/")], spark.createDataFrame(urls, "url string, blocked int")).collect()
    assert np.mean([(r.verdict == "block") == bool(urls[r.page_id][1]) for r in found]) > 0.99


def casinos(pages):
    """Made-up labels: URLs with ``casino`` are blocked."""
    return pages.select("url", F.contains("url", F.lit("casino")).cast("int").alias("blocked"))


def test_url_parts_rules_and_verdicts(spark):
    rules = [Rule("allow", "com/"), Rule("block", "example.com/en/"), Rule("allow", "www.example.com/en/"), Rule("block", "net/es/")]
    urls = {"http://A.Example.COM/en/1?x#y": ("a.example.com", "/en/1", "example.com/en/", "block"),
            "https://www.example.com/en/1": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
            "https://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"), "http://x.com": ("x.com", "", None, "allow"),
            "http://b.net/es/#a": ("b.net", "/es/", "net/es/", "block"), "no url": ("", "", None, "allow"), None: ("", "", None, "allow")}
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    found = url_filter.judge(pages, rules, casinos(pages)).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in found] == list(urls.values())
    assert url_filter.judge(pages.limit(0), rules, casinos(pages.limit(0))).count() == 0


def test_url_trees_extend_labels_to_similar_hosts(spark):
    urls = [f"http://casino-{i % 7}win.example.org/p{i}?a=1&b=2" for i in range(60)] + [f"http://garden{i % 9}.example.org/p{i}" for i in range(200)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = url_filter.judge(pages, [Rule("allow", "com/")], casinos(pages)).collect()
    assert all((r.verdict == "block") == ("casino" in r.host) for r in found)


MIT_TEXT = ("Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software. "
            "The above copyright notice and this permission notice shall be included in\nall copies or substantial portions of the Software.\n\n"
            'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED.')
BSD_TEXT = ("Copyright (c) 2020, Somebody\nAll rights reserved.\n\nRedistribution and use in source and binary forms, with or without\n"
            "modification, are permitted provided that the following conditions are met:\n\n1. Redistributions of source code must retain the above copyright\n"
            "   notice, this list.\n2. Redistributions in binary form must reproduce the above copyright notice.\n")
GPL_TEXT = ("This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by\n"
            "the Free Software Foundation, either version 3 of the License, or\n(at your option) any later version.")
LICENCES = {
    MIT_TEXT: ["MIT"], "The MIT License (MIT)\n\nCopyright (c) 2020 Somebody\n\n" + MIT_TEXT: ["MIT"],
    BSD_TEXT: ["BSD-2-Clause"], BSD_TEXT + "3. Neither the name of Somebody nor the names of others may be used.": ["BSD-3-Clause"],
    GPL_TEXT: ["GPL-3.0-or-later"], GPL_TEXT.replace("Foundation, either", "Foundation; either"): ["GPL-3.0-or-later"],
    "GNU LESSER GENERAL PUBLIC LICENSE\nVersion 2.1, February 1999\n": ["LGPL-2.1-only"],
    'Licensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file except in compliance with the License.': ["Apache-2.0"],
    "Licensed under the Apache License 2.0.": ["Apache-2.0"], "Licensed under the Apache License, Version 2.0. Released under the MIT License.": ["Apache-2.0", "MIT"],
    "This software is released under the MIT License.": ["MIT"], "(c) 2020 Acme, all rights reserved.": ["all-rights-reserved"],
    "// SPDX-License-Identifier: MIT\nimport sys": ["MIT"], "SPDX-License-Identifier: (GPL-2.0+ WITH Classpath-exception-2.0) OR Apache-2.0": ["GPL-2.0-or-later", "Apache-2.0"],
    "It is distributed under the GNU Lesser General Public License, version 2.1.": ["LGPL-2.1-only"], "Our code is available under the LGPL v2.1 or later.": ["LGPL-2.1-or-later"],
    "This file is available under the Mozilla Public License 2.0.": ["MPL-2.0"], "The tool is released under GPL v3.": ["GPL-3.0-only"], "Released under GPLv2+.": ["GPL-2.0-or-later"],
    "You may use it under version 2 of the GNU General Public License.": ["GPL-2.0-only"], "Dual licensed under the MIT and Apache 2.0 licenses.": ["MIT", "Apache-2.0"],
    "Some words\nLicensed under CC BY-NC 4.0.\nmore": ["CC-BY-NC-4.0"], "License: BSD 3-Clause": ["BSD-3-Clause"],
    "This text is available under the Creative Commons Attribution-ShareAlike 3.0 Unported License.": ["CC-BY-SA-3.0"],
    "You may not use this file except in compliance with the License.": ["unknown"],
    # Texts that only speak of licences, or use the same words otherwise.
    "I have a licence to drive.": [], "Many people like the MIT license and the GPL.": [], "She studied at MIT. Version 3 of the plan was better.": [],
    "Der Hund kommt mit.": [], "Redistribution of income was discussed.": [],
}


def test_licence_sentences_and_rules(spark, odd, nothing):
    docs = spark.createDataFrame(list(enumerate(LICENCES)), "doc_id long, text string")
    found = {r.doc_id: r.licences for r in licences.scan(docs).collect()}
    assert {t: found[i] for i, t in enumerate(LICENCES)} == LICENCES
    assert licences.scan(odd).count() == odd.count() and licences.scan(nothing).count() == 0


def test_every_known_licence_sentence_has_a_trigger():
    for text in [*licences.SENTENCES.values(), *(t for t, found in LICENCES.items() if found)]:
        assert licences.may_concern_licences(text.encode())


def test_licences_in_some_slices_of_a_large_partition_only(spark):
    docs = spark.range(2500).select(F.col("id").alias("doc_id"), F.when(F.col("id") == 600, "Released under the MIT License.").otherwise("words").alias("text"))
    assert [r.doc_id for r in licences.scan(docs.coalesce(1)).where("size(licences) > 0").collect()] == [600]

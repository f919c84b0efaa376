"""The corpus pipeline from documents to tokens, on a made-up corpus with planted bad texts."""

from __future__ import annotations

import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")
from tests.llm.conftest import prose


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Good prose, and bad texts of ordinary words in odd proportions that the rules alone let through."""
    rng = random.Random(5)
    good = [prose(i, 80 + i % 40) for i in range(300)]
    bad = [" ".join(w.upper() if rng.random() < 0.5 else w for w in prose(1000 + i, 90).split()) for i in range(100)]
    texts = [*good, *bad, good[0], good[1] + " end", "", None, "short"]
    base = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame([(i, int(i < 300), 0) for i in range(400)], "doc_id long, quality int, toxic int").write.parquet(f"{base}/labels.parquet")
    return base


def test_every_stage_keeps_good_documents_and_the_classifier_drops_bad_ones(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    judged = corpus_pipeline.drop_low_quality(spark, docs, folder)
    kept = {r.doc_id for r in judged.collect()}
    assert judged.columns == docs.columns and len(kept & set(range(300))) > 285 and len(kept & set(range(300, 400))) < 10
    # Once the rules have passed, only good examples may be left; the classifier must work all the same.
    assert corpus_pipeline.drop_low_quality(spark, docs.where("doc_id >= 300 and doc_id < 400"), folder).count() < 10


def test_run_ends_with_tokens_of_good_documents(spark, folder):
    found = corpus_pipeline.run(spark, folder)
    ids = {r.doc_id for r in found.collect()}
    assert "token_ids" in found.columns and len(ids & set(range(300))) > 120
    assert not ids & {400, 401, 402, 403, 404} and len(ids & set(range(300, 400))) < 10

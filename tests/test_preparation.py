"""Fitted preparations on small made-up tables, with results worked out by hand."""

from __future__ import annotations

import pytest

from featurelens.operators import prepare as P
from featurelens.plans import tables


@pytest.fixture(scope="module")
def people(spark):
    rows = [(1, 9.0, "b", 1), (2, 9.0, "a", 0), (3, 10.0, "b", 1), (4, 10.0, None, 0),
            (5, None, "c", None), (None, 12.0, "a", 1)]
    return spark.createDataFrame(rows, "id int, size double, kind string, y int")


def test_equally_frequent_numbers_fill_with_the_smallest(people):
    assert P.fit_preparation(people, "y", handle_missing="mode").numeric_fills["size"] == 9.0


def test_long_vocabularies_give_the_same_codes(people, monkeypatch):
    short = P.fit_preparation(people, "y")
    monkeypatch.setattr(P, "LITERAL_VOCAB_LIMIT", 1)
    long = P.fit_preparation(people, "y")
    assert long.vocabulary_tables and long.audit == short.audit
    assert sorted(long.transform(people).collect()) == sorted(short.transform(people).collect())
    assert sorted(P.vocabulary_table(long, long.transform(people)).collect()) == \
        [("kind", "a", 0, 3), ("kind", "b", 1, 2)]


def test_unknown_strings_are_set_apart(spark, people):
    model = P.fit_preparation(people, "y")
    new = spark.createDataFrame([(7, None, "a", None), (8, 1.0, "A", 1), (9, 2.0, None, 0)],
                                people.schema)
    known, unknown = model.split_unknown(new)
    assert [r["id"] for r in unknown.collect()] == [8]
    got = sorted(tuple(r) for r in model.transform(known, keep_unlabelled=True).collect())
    assert got == [(7.0, 10.0, 0, None), (9.0, 2.0, 0, 0)]


def test_new_records_are_prepared_by_the_earlier_ones(spark, small, tmp_path):
    out = str(tmp_path / "new")
    rows = tables.prepare_new_records(spark, small, out)
    late = tables.passengers(spark, small).where("recorded_at >= '2026-10-01' OR recorded_at IS NULL")
    assert rows.count() + spark.read.parquet(f"{out}/quarantine").count() == late.count() > 0
    assert rows.where("survived IS NULL").count() > 0
    assert rows.drop("survived").where(" OR ".join(
        f"{c} IS NULL" for c in rows.columns if c != "survived")).count() == 0


def test_fills_and_scalings_are_applied(spark, small, tmp_path):
    fills = {r["column_name"]: r for r in tables.impute_median(spark, small, str(tmp_path / "m")).collect()}
    raw, filled = tables.passengers(spark, small), spark.read.parquet(str(tmp_path / "m/rows"))
    assert filled.where("age IS NULL OR isnan(age)").count() == 0
    at_fill = f"age = {fills['age']['fill_value']!r}"
    assert filled.where(at_fill).count() == raw.where(at_fill).count() + fills["age"]["filled_count"]
    tables.scale_minmax(spark, small, str(tmp_path / "u"))
    unit = spark.read.parquet(str(tmp_path / "u/rows")).selectExpr("min(fare) lo", "max(fare) hi").first()
    assert (unit["lo"], unit["hi"]) == (0.0, 1.0)
    tables.zero_fill(spark, small, str(tmp_path / "z"))
    assert spark.read.parquet(str(tmp_path / "z/rows")).where("m00 IS NULL").count() == 0
    tables.encode_target(spark, small, str(tmp_path / "e"))
    assert P.PreparedModel.load(spark, str(tmp_path / "e/model")).target_classes == ["no", "yes"]

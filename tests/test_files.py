"""The generic file loader, on files made up for the test in a fresh folder."""

from __future__ import annotations

import json
import os
import tempfile

import pytest

from featurelens.sources.files import load_dataset
from tests.test_uploads import HEADER, _xlsx


@pytest.fixture(scope="module")
def folder():
    return tempfile.mkdtemp(prefix="files-")


def _write(folder, name, data: bytes) -> str:
    path = os.path.join(folder, name)
    with open(path, "wb") as f:
        f.write(data)
    return path


def test_csv_encodings_tokens_and_quotes(spark, folder):
    a = _write(folder, "a.csv", (HEADER + "\n1,0,3,\"Mül, Mr. A\",male,22.5,1,0,A/5,7.25,NA,S\n")
               .encode("latin-1"))
    b = _write(folder, "b.csv", (HEADER + "\n2,1,1,\"Doe, Mrs. \"\"Bee\"\"\nline\",female,"
                                 "N/A,0,0,PC 17,71.28,,C\n").encode("utf-8"))
    df = load_dataset(spark, [a, b])
    types = dict(df.dtypes)
    assert types["passenger_id"] == "bigint" and types["age"] == "double"
    assert types["ticket"] == "string"
    rows = {r["passenger_id"]: r for r in df.collect()}
    assert rows[1]["name"] == "Mül, Mr. A" and rows[1]["cabin"] is None
    assert rows[2]["name"] == 'Doe, Mrs. "Bee"\nline' and rows[2]["age"] is None


def test_json_both_layouts(spark, folder):
    a = _write(folder, "a.json", json.dumps([{"x": 1, "y": "p"}, {"x": 2, "y": None}]).encode())
    b = _write(folder, "b.json", json.dumps({"x": {"0": 3, "1": 4}, "y": {"1": "q"}}).encode())
    rows = sorted((r["x"], r["y"]) for r in load_dataset(spark, [a, b]).collect())
    assert rows == [(1, "p"), (2, None), (3, None), (4, "q")]


def test_workbook_and_unknown_extension(spark, folder):
    path = _write(folder, "a.xlsx", _xlsx([["k", "v"], [1, "one"], [2, None]]))
    rows = sorted((r["k"], r["v"]) for r in load_dataset(spark, [path]).collect())
    assert rows == [(1, "one"), (2, None)]
    with pytest.raises(ValueError):
        load_dataset(spark, [os.path.join(folder, "x.xls")])


def test_csv_columns_are_matched_by_name(spark, folder):
    a = _write(folder, "order_a.csv", b"x,y\n1,p\n")
    b = _write(folder, "order_b.csv", b"y,x\nq,2\n")
    assert sorted((r["x"], r["y"]) for r in load_dataset(spark, [a, b]).collect()) == [(1, "p"), (2, "q")]


def test_unreadable_files_are_named(spark, folder):
    good = _write(folder, "good.json", b'[{"x": 1}]')
    bad = _write(folder, "bad.json", b"x = 1")
    with pytest.raises(ValueError, match="bad.json"):
        load_dataset(spark, [good, bad])
    good = _write(folder, "good.xlsx", _xlsx([["k"], [1]]))
    bad = _write(folder, "bad.xlsx", b"no workbook")
    with pytest.raises(ValueError, match="bad.xlsx"):
        load_dataset(spark, [good, bad])

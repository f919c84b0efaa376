"""Uploads of unknown layout. All files are made up for the test."""

from __future__ import annotations

import json

import pytest
from featurelens.sources import untyped
from tests.test_uploads import _xlsx

FILES = [
    (1, "a.csv", "n,b,Text,gone\n1,true,a,NA\n1.0,FALSE,A,\n10e-1,True, a,null\n-0,true,NaN,N/A\n".encode()),
    (2, "b.json", json.dumps([{"x y": 1, "t": "12"}, {"x y": 1.0, "t": "0012"}, {"t": None, "deep": {"a": [1]}}]).encode()),
    (3, "c.JSON", json.dumps({"u": {"10": 5, "2": "five"}, "v": {"2": True}}).encode()),
    (4, "d.xlsx", _xlsx([["k", "v"], [1.5, "one"], [2, None], [None, "2"]])),
    (5, "e.csv", b"only,header\n"),
    (6, "f.csv", b"a,b\n1\n"), (7, "g.json", b'[{"a": NaN}]'), (8, "h.json", '[{"a": "é"}]'.encode("latin-1")), (9, "i.txt", b"x"), (10, "j.csv", b""),
]


def test_equal_numbers_share_a_key():
    assert len({untyped.number_key(t) for t in ("1", "1.0", "+01.", "10e-1", ".1E1")}) == 1
    assert untyped.number_key("-0.00") == untyped.number_key("0") and untyped.number_key("100") != untyped.number_key("10")
    assert untyped.number_key("12345678901234567890123456789012345") != untyped.number_key("12345678901234567890123456789012346")
    assert {untyped.number_key(t) for t in ("", " 1", "1_0", "NaN", "inf", "1e", "٣", ".")} == {None}


def test_kinds_and_counts_per_file(spark):
    uploads = spark.createDataFrame([(i, n, len(c), bytearray(c)) for i, n, c in FILES], "file_id long, file_name string, size_bytes long, content binary")
    parsed = untyped.parse(uploads).cache()
    columns = untyped.profile(parsed).cache()
    found = {(r.file_id, r.column_name): (r.kind, r.missing_count, r.missing_pct, r.unique_count) for r in columns.collect()}
    assert found == {
        (1, "n"): ("numeric", 0, 0.0, 2), (1, "b"): ("boolean", 0, 0.0, 2), (1, "Text"): ("categorical", 1, 25.0, 3), (1, "gone"): ("numeric", 4, 100.0, 0),
        (2, "x y"): ("numeric", 1, 100 / 3, 1), (2, "t"): ("numeric", 1, 100 / 3, 1), (2, "deep"): ("categorical", 2, 200 / 3, 1),
        (3, "u"): ("categorical", 0, 0.0, 2), (3, "v"): ("boolean", 1, 50.0, 1),
        (4, "k"): ("numeric", 1, 100 / 3, 2), (4, "v"): ("categorical", 1, 100 / 3, 2),
        (5, "only"): ("numeric", 0, None, 0), (5, "header"): ("numeric", 0, None, 0)}
    values = {(r.file_id, r.row_index, r.column_name): (r.number, r.flag, r.text) for r in untyped.typed_values(parsed, columns).collect()}
    assert values[1, 2, "n"] == (1.0, None, None) and values[1, 1, "b"] == (None, False, None) and values[1, 2, "Text"] == (None, None, " a")
    assert {r.file_id: r.file_name for r in untyped.rejected(parsed, uploads).collect()} == {i: n for i, n, _ in FILES[5:]}

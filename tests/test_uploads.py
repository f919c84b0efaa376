"""Upload readers, the quarantine, and the two streaming jobs across stops and restarts.

Every file below is made up for the test; names and values are invented.
"""

from __future__ import annotations

import datetime as dt
import io
import json
import os
import tempfile
import zipfile

import pytest

from featurelens.plans import tables
from featurelens.streaming import profile as SP

HEADER = "passenger_id,survived,pclass,name,sex,age,sib_sp,parch,ticket,fare,cabin,embarked"


def _xlsx(rows: list[list]) -> bytes:
    def cell(ref, v):
        if v is None:
            return ""
        if isinstance(v, str):
            return f'<c r="{ref}" t="inlineStr"><is><t>{v}</t></is></c>'
        return f'<c r="{ref}"><v>{v}</v></c>'
    body = "".join(
        f'<row r="{i + 1}">' + "".join(cell(f"{chr(65 + j)}{i + 1}", v)
                                       for j, v in enumerate(r)) + "</row>"
        for i, r in enumerate(rows))
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml",
                   f'<workbook {ns} xmlns:r="http://schemas.openxmlformats.org/'
                   'officeDocument/2006/relationships"><sheets><sheet name="S" sheetId="1" '
                   'r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/'
                   'relationships"><Relationship Id="rId1" Type="x" '
                   'Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet {ns}><sheetData>{body}"
                                               "</sheetData></worksheet>")
    return buf.getvalue()


def _files() -> list[tuple[int, str, bytes]]:
    latin = (HEADER + "\n1,0,3,\"Mül, Mr. A\",male,22.0,1,0,A/5 1,7.25,NA,S\n").encode("latin-1")
    quoted = ("﻿" + HEADER + "\r\n2,1,1,\"Doe, Mrs. \"\"Bee\"\"\r\nline two\",female,"
              "N/A,0,0,PC 17,71.28,C85,C\r\n3,1,3,\"Roe, Miss. C\",female,,0,0,3101,7.9,null,s"
              "\r\n").encode("utf-8")
    records = json.dumps([{"passenger_id": 4, "survived": 0, "pclass": 2, "name": "Poe, Mr. D",
                           "sex": "male", "age": None, "sib_sp": 0, "parch": 0,
                           "ticket": "244", "fare": 13.0, "cabin": None, "embarked": "Q"}])
    columns = json.dumps({"passenger_id": {"1": 6, "0": 5}, "survived": {"0": 1, "1": 0},
                          "pclass": {"0": 1, "1": 3}, "name": {"0": "Ax, Mr. E",
                                                               "1": "Bx, Mr. F"},
                          "sex": {"0": "male"}, "age": {"0": 30.5, "1": 2.0},
                          "sib_sp": {"0": 0, "1": 1}, "parch": {"0": 0, "1": 2},
                          "ticket": {"0": "11", "1": "12"}, "fare": {"0": 5.0, "1": 6.5},
                          "cabin": {}, "embarked": {"0": "S", "1": "C"}})
    book = _xlsx([HEADER.split(","),
                  [7, 1, 2, "Cy, Mrs. G", "female", 40.5, 1, 1, "230", 26.0, None, "S"],
                  [8, 0, 3, "Dy, Mr. H", "male", None, 0, 0, 345, 8.05, None, "S"]])
    garbage = (HEADER + "\n9,0,3,\"Ey, Mr. I\",male,20,0,0,1,7,,S\n#!junk,,\n").encode()
    bad_type = (HEADER + "\n10,zero,3,\"Fy, Mr. J\",male,20,0,0,1,7,,S\n").encode()
    return [(1, "a.csv", latin), (2, "b.CSV", quoted), (3, "c.json", records.encode()),
            (4, "d.json", columns.encode()), (5, "e.XLSX", book), (6, "f.csv", b""),
            (7, "g.xls", b"\x00\x01"), (8, "h.csv", garbage), (9, "i.csv", bad_type),
            (10, "j.json", b"[{\"passenger_id\": 1,"), (11, "k.xlsx", b"not a zip")]


def test_streaming_missing_profile_matches_batch(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    schema = spark.read.parquet(f"{base}/passengers.parquet").schema
    rows = spark.read.parquet(f"{base}/passengers.parquet")
    land = tempfile.mkdtemp(prefix="records-land-")
    out = tempfile.mkdtemp(prefix="records-out-")
    parts = rows.randomSplit([0.3, 0.3, 0.4], seed=7)
    for n, part in enumerate(parts):
        part.write.parquet(f"{land}/p{n}")
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true") \
            .parquet(land)
        SP.publish_missing_profile(stream, f"{out}/profile", f"{out}/_ckpt").awaitTermination()
    got = {r["column_name"]: (r["missing_count"], r["missing_pct"])
           for r in SP.latest_profile(spark, f"{out}/profile").collect()}
    from featurelens.operators.profile import missing_profile
    want = {r["column_name"]: (r["missing_count"], r["missing_pct"])
            for r in missing_profile(rows).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][0] == want[k][0]
        assert got[k][1] == pytest.approx(want[k][1])

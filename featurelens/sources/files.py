"""Load a dataset from files on shared storage, choosing the reader by extension.

* ``.csv``: header row, quoted fields with doubled quotes and line breaks. One scan by lines
  tells each file's header and whether it is valid UTF-8 (else it is read as Latin-1); files
  that agree in both are read together by Spark's CSV reader. Missing-value tokens become NULL, then
  each column takes the narrowest of bigint, double or string that all its values fit,
  decided by one aggregation of ``try_cast`` failures.
* ``.json``: an array of records per file (multi-line JSON); column-layout documents
  ``{column: {row index: value}}`` are turned into rows with ``explode`` and a pivot.
* ``.parquet``: read as is.
* ``.xlsx``: first sheet, header in row 1, parsed per file in ``mapInPandas``; cells are
  strings and are typed like CSV values.

A file that cannot be read ends the load with an error that names it; none is skipped.
"""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurelens.functions import columns as K
from featurelens.session import ensure_importable

NULL_TOKENS = ["", "NA", "null", "N/A", "NaN"]


def _extension(path: str) -> str:
    return os.path.splitext(path.rstrip("/"))[1].lower()


def infer_types(df: DataFrame, tokens: list[str] = NULL_TOKENS) -> DataFrame:
    """String columns with missing tokens nulled and cast to bigint or double when every
    non-null value converts; decided for all columns in one aggregation."""
    cleaned = df.select(*[F.when(K.col(c).isin(tokens), F.lit(None).cast("string"))
                          .otherwise(K.col(c)).alias(c) for c in df.columns])
    checks = []
    for i, c in enumerate(df.columns):
        v = K.col(c)
        checks += [F.count_if(v.isNotNull() & F.expr(f"try_cast(`{c.replace('`', '``')}` "
                                                     "AS BIGINT)").isNull()).alias(f"l{i}"),
                   F.count_if(v.isNotNull() & F.expr(f"try_cast(`{c.replace('`', '``')}` "
                                                     "AS DOUBLE)").isNull()).alias(f"d{i}")]
    if not checks:
        return cleaned
    fails = cleaned.agg(*checks).first()
    out = []
    for i, c in enumerate(df.columns):
        if fails[f"l{i}"] == 0:
            out.append(K.col(c).cast("bigint").alias(c))
        elif fails[f"d{i}"] == 0:
            out.append(K.col(c).cast("double").alias(c))
        else:
            out.append(K.col(c))
    return cleaned.select(*out)


def read_csv(spark: SparkSession, paths: list[str]) -> DataFrame:
    """CSV files with per-file encoding detection and inferred column types.

    Columns are matched by name, whatever their order in each file: files with the same first
    line and encoding are read together, and the results are joined by column name. A record
    whose length differs from its header ends the load with an error.
    """
    lines = spark.read.text(paths).select("value", "_metadata.file_path", "_metadata.file_block_start")
    probe = (lines.groupBy("file_path")
             .agg(F.bool_and(F.is_valid_utf8("value")).alias("utf8"),
                  F.first(F.when(F.col("file_block_start") == 0, F.col("value")), ignorenulls=True).alias("header")).collect())
    groups: dict[tuple[str, str], list[str]] = {}
    for r in probe:
        groups.setdefault(("UTF-8" if r["utf8"] else "ISO-8859-1", r["header"]), []).append(r["file_path"])
    if not groups:
        raise ValueError("no CSV file with a header row")
    bom = "\ufeff"
    df = None
    for (encoding, _), files in sorted(groups.items()):
        part = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
                .option("encoding", encoding).option("inferSchema", False).option("mode", "FAILFAST").csv(files))
        part = part.select(*[K.col(c).alias(c.lstrip(bom)) for c in part.columns])
        df = part if df is None else df.unionByName(part, allowMissingColumns=True)
    return infer_types(df)


def read_json(spark: SparkSession, paths: list[str]) -> DataFrame:
    """JSON files holding an array of records, or one object of columns to row maps.

    The layout of each file is told from its first character in one text scan.
    """
    text = (spark.read.option("wholetext", True).text(paths)
            .select(F.input_file_name().alias("path"), F.trim("value").alias("v")))
    layouts = {r["path"]: r["first"] for r in
               text.select("path", F.substring("v", 1, 1).alias("first")).collect()}
    unreadable = sorted(p for p, c in layouts.items() if c not in ("[", "{"))
    if unreadable:
        raise ValueError(f"neither a JSON array nor an object: {', '.join(unreadable)}")
    array_files = [p for p, c in layouts.items() if c == "["]
    column_files = [p for p, c in layouts.items() if c == "{"]
    parts = []
    if array_files:
        parts.append(spark.read.option("multiLine", True).option("mode", "FAILFAST").json(array_files))
    if column_files:
        as_map = F.from_json("v", T.MapType(T.StringType(),
                                            T.MapType(T.StringType(), T.StringType())))
        cells = (text.where(F.col("path").isin(column_files))
                 .select("path", F.explode(as_map).alias("column", "by_row"))
                 .select("path", "column", F.explode("by_row").alias("row", "value")))
        names = [r[0] for r in cells.select("column").distinct().orderBy("column").collect()]
        wide = (cells.groupBy("path", F.col("row").cast("long").alias("_row"))
                .pivot("column", names).agg(F.first("value"))
                .drop("path", "_row"))
        parts.append(infer_types(wide, ["null"]))
    if not parts:
        raise ValueError("no JSON array or object found")
    df = parts[0]
    for p in parts[1:]:
        df = df.unionByName(p, allowMissingColumns=True)
    return df


def _xlsx_rows(batches):
    from featurelens.sources.untyped import read_table
    from featurelens.sources.uploads import Rejected

    for pdf in batches:
        out = []
        for path, content in zip(pdf["path"], pdf["content"]):
            try:
                out += [(path, None, row, cells) for row, cells in read_table(path, content)[1]]
            except Rejected as exc:
                out.append((path, str(exc), None, None))
        yield pd.DataFrame(out, columns=["path", "reason", "row", "cells"]).astype({"row": "Int64"})


def read_workbooks(spark: SparkSession, paths: list[str]) -> DataFrame:
    """First sheet of each workbook, row 1 as header; cells typed like CSV values."""
    ensure_importable(spark)
    cells = spark.read.format("binaryFile").load(paths).mapInPandas(
        _xlsx_rows, "path string, reason string, row long, cells map<string, string>")
    unreadable = cells.where("reason is not null").select("path", "reason").take(20)
    if unreadable:
        raise ValueError("unreadable workbooks: " + ", ".join(f"{r.path} ({r.reason})" for r in unreadable))
    names = [r[0] for r in cells.select(F.explode(F.map_keys("cells"))).distinct()
             .orderBy(F.col("col")).collect()]
    wide = cells.select(*[F.col("cells")[n].alias(n) for n in names])
    return infer_types(wide)


def load_dataset(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read files of one format (by lower-cased extension) into one DataFrame."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    kinds = {_extension(p) for p in paths}
    if len(kinds) != 1:
        raise ValueError(f"files of one format expected, got {sorted(kinds)}")
    ext = kinds.pop()
    if ext == ".csv":
        return read_csv(spark, paths)
    if ext == ".json":
        return read_json(spark, paths)
    if ext == ".parquet":
        return spark.read.parquet(*paths)
    if ext == ".xlsx":
        return read_workbooks(spark, paths)
    raise ValueError(f"unsupported file type {ext!r}")

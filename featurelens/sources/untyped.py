"""Uploads of unknown layout: columns and their kinds are found per file.

Every file is parsed once, by the rules of :mod:`featurelens.sources.uploads`, into records of one
fixed schema: one for the file, one for each of its columns and one for each value that isn't
missing. What kind a column is of is then one aggregation over the values of all files together,
however many layouts they have.

Values compare by what they say: text exactly, numbers by value, so ``1``, ``1.0`` and ``10e-1``
are one number. A file is rejected if its format is unsupported, it is empty or it doesn't parse,
never because of a value.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from decimal import Decimal, InvalidOperation

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelens.session import ensure_importable
from featurelens.sources.uploads import NULL_TOKENS, Rejected, csv_table, file_format, json_table, sheet_table

NUMERIC, BOOLEAN, CATEGORICAL = "numeric", "boolean", "categorical"
_NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")

#: ``record`` is file, column or value. ``n_rows`` and ``reason`` belong to files, ``number`` to values that are one.
PARSED_SCHEMA = ("file_id long, record string, reason string, n_rows long, row_index long, column_name string, "
                 "value string, number string")


def number_key(text: str) -> str | None:
    """The same text for equal numbers, None for anything else; exact for any number of digits."""
    if not _NUMBER.fullmatch(text):
        return None
    try:
        sign, digits, exponent = Decimal(text).as_tuple()
    except InvalidOperation:  # an exponent of twenty digits
        return text.lower()
    written = "".join(map(str, digits))
    short = written.rstrip("0")
    if not short:
        return "0"
    return f"{'-' * sign}{short.lstrip('0')}e{exponent + len(written) - len(short)}"


def _text(value) -> str | None:
    """A JSON value or sheet number as text; whole numbers have no decimal point."""
    if value is None or isinstance(value, str):
        return value
    if isinstance(value, float) and value.is_integer():
        return str(int(value))
    return json.dumps(value)


def _unique(names: list[str]) -> list[str]:
    """Column names as written; a name that comes again gets its place in the table added."""
    seen: set[str] = set()
    return [n if n not in seen and not seen.add(n) else f"{n}.{i}" for i, n in enumerate(names)]


def read_table(file_name: str, content: bytes | None) -> tuple[list[str], list[tuple[int, dict[str, str | None]]]]:
    """``(columns, [(row index, {column: text})])`` of one file; raises :class:`Rejected`."""
    fmt = file_format(file_name)
    if fmt is None:
        raise Rejected("unsupported file type")
    if not content:
        raise Rejected("empty file")
    try:
        if fmt == "csv":
            header, body, _ = csv_table(content)
            header = _unique(header)
            return header, [(i, {c: None if v in NULL_TOKENS else v for c, v in zip(header, rec)}) for i, rec in enumerate(body)]
        if fmt == "json":
            rows = [(i, {c: _text(v) for c, v in rec.items()}) for i, rec in json_table(content)]
            return list(dict.fromkeys(c for _, rec in rows for c in rec)), rows
        header, rows = sheet_table(content)
        return list(dict.fromkeys(header)), [(i, {c: _text(v) for c, (v, _) in rec.items()}) for i, rec in rows]
    except Rejected:
        raise
    except (ValueError, LookupError, TypeError, ArithmeticError, RecursionError) as exc:
        raise Rejected(f"malformed {fmt}: {type(exc).__name__}") from exc


def _parse_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [field.split()[0] for field in PARSED_SCHEMA.split(", ")]
    for batch in batches:
        for file_id, file_name, content in zip(batch["file_id"], batch["file_name"], batch["content"]):
            try:
                columns, rows = read_table(file_name, content)
                out = [(file_id, "file", None, len(rows), None, None, None, None)]
            except Rejected as exc:
                columns, rows = [], []
                out = [(file_id, "file", str(exc), None, None, None, None, None)]
            out += [(file_id, "column", None, None, None, c, None, None) for c in columns]
            out += [(file_id, "value", None, None, i, c, v, number_key(v)) for i, rec in rows for c, v in rec.items() if v is not None]
            yield pd.DataFrame(out, columns=names).astype({"n_rows": "Int64", "row_index": "Int64"})


def parse(uploads: DataFrame, target_bytes: int = 32 << 20) -> DataFrame:
    """Records of every upload, see ``PARSED_SCHEMA``; each task parses about ``target_bytes`` of files."""
    spark = uploads.sparkSession
    ensure_importable(spark)
    total = uploads.agg(F.coalesce(F.sum("size_bytes"), F.lit(0))).first()[0]
    parts = max(spark.sparkContext.defaultParallelism, -(-int(total) // target_bytes))
    return uploads.select("file_id", "file_name", "content").repartition(parts, "file_id").mapInPandas(_parse_batches, PARSED_SCHEMA)


def profile(parsed: DataFrame) -> DataFrame:
    """``(file_id, column_name, kind, missing_count, missing_pct, unique_count)`` of every accepted file's columns.

    The share of missing values is null for a file without rows.
    """
    key = ["file_id", "column_name"]
    lower = F.lower("value")
    found = (parsed.where("record = 'value'").groupBy(*key, "value", "number").agg(F.count(F.lit(1)).alias("n"))
             .groupBy(*key).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("texts"), F.count_distinct("number").alias("numbers"),
                                F.bool_and(F.col("number").isNotNull()).alias("numeric"), F.bool_and(lower.isin("true", "false")).alias("boolean"),
                                (F.max((lower == "true").cast("long")) + F.max((lower == "false").cast("long"))).alias("booleans")))
    numeric = F.coalesce("numeric", F.lit(True))  # also where every value is missing
    kind = F.when(numeric, NUMERIC).when(F.col("boolean"), BOOLEAN).otherwise(CATEGORICAL)
    unique = F.when(numeric, F.col("numbers")).when(F.col("boolean"), F.col("booleans")).otherwise(F.col("texts"))
    missing = F.col("n_rows") - F.coalesce("n", F.lit(0))
    sizes = parsed.where("record = 'file' and reason is null").select("file_id", "n_rows")
    return (parsed.where("record = 'column'").select(*key).join(found, key, "left").join(sizes, "file_id")
            .select(*key, kind.alias("kind"), missing.alias("missing_count"),
                    F.try_divide(100.0 * missing, F.col("n_rows")).alias("missing_pct"), F.coalesce(unique, F.lit(0)).alias("unique_count")))


def typed_values(parsed: DataFrame, columns: DataFrame) -> DataFrame:
    """Every value in the type of its column: ``number``, ``flag`` or ``text`` is filled, as ``kind`` says.

    One row per file, row and column with a value; ``columns`` is what :func:`profile` returned.
    """
    return (parsed.where("record = 'value'").select("file_id", "row_index", "column_name", "value")
            .join(columns.select("file_id", "column_name", "kind"), ["file_id", "column_name"])
            .select("file_id", "row_index", "column_name", "kind",
                    F.when(F.col("kind") == NUMERIC, F.col("value").try_cast("double")).alias("number"),
                    F.when(F.col("kind") == BOOLEAN, F.lower("value") == "true").alias("flag"),
                    F.when(F.col("kind") == CATEGORICAL, F.col("value")).alias("text")))


def rejected(parsed: DataFrame, uploads: DataFrame) -> DataFrame:
    """``(file_id, file_name, reason)`` of every file that could not be read."""
    return (parsed.where("record = 'file' and reason is not null").select("file_id", "reason")
            .join(uploads.select("file_id", "file_name"), "file_id").select("file_id", "file_name", "reason"))

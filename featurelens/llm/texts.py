"""Running Python over whole texts, one bounded slice of an Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelens.session import ensure_importable

#: Texts handled together; Arrow batches hold more.
SLICE = 500


def raw_texts(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; null counts as empty."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def lower_words(text: bytes) -> list[bytes]:
    """Words between ASCII white space, with A-Z lower-cased and other letters untouched."""
    return text.lower().split()


def map_texts(docs: DataFrame, function: Callable[[list[bytes]], dict], schema: str, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Columns ``keep`` and what ``function`` returns for each slice of the texts.

    ``function`` maps a list of texts to one list or array per column of ``schema``. Other
    columns of ``docs`` are not read.
    """
    ensure_importable(docs.sparkSession)
    source = docs.select(*keep, F.col("text").cast("string").alias("text"))
    target = ", ".join([*(f"{c} {source.schema[c].dataType.simpleString()}" for c in keep), schema])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                part = batch.slice(at, SLICE)
                made = function(raw_texts(part.column("text")))
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in keep), *(v if isinstance(v, pa.Array) else pa.array(v) for v in made.values())],
                    names=[*keep, *made])

    return source.mapInArrow(run, target)

"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ASCII white space, the only characters that separate words.
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is computed once per row.

    A plain column reference inside a lambda may be replaced by its defining expression and
    then run for every array element; a lambda argument never is.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def words(text: Column) -> Column:
    """The text's words in order; an empty array for null, empty or blank texts."""
    return F.coalesce(F.array_remove(F.split(text, WHITE_SPACE), ""), F.array().cast("array<string>"))


def uniform(*parts: Column) -> Column:
    """A number in (0, 1) that depends only on the hash of ``parts``."""
    return (F.shiftrightunsigned(F.xxhash64(*parts), 11).cast("double") + 0.5) * F.lit(2.0 ** -53)


def total(array: Column, start: Column | None = None) -> Column:
    """Sum of an array of numbers, 0 when it is empty."""
    return F.aggregate(array, F.lit(0).cast("long") if start is None else start, lambda a, x: a + x)

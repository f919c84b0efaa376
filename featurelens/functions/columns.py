"""Column kinds, quoting and missing-value handling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC = "numeric"
CATEGORICAL = "categorical"
BOOLEAN = "boolean"
DATETIME = "datetime"
OTHER = "other"


def kind_of(dtype: T.DataType) -> str:
    """Column kind used throughout profiling and preparation."""
    if isinstance(dtype, T.BooleanType):
        return BOOLEAN
    if isinstance(dtype, T.NumericType):
        return NUMERIC
    if isinstance(dtype, (T.StringType, T.VarcharType, T.CharType)):
        return CATEGORICAL
    if isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return DATETIME
    return OTHER


def is_floating(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.DoubleType, T.FloatType))


def col(name: str) -> Column:
    """Reference a column by its exact name, whatever characters it holds."""
    return F.col("`" + name.replace("`", "``") + "`")


def clean(name: str, dtype: T.DataType) -> Column:
    """The column with NaN turned into NULL, so that NaN counts as missing everywhere."""
    c = col(name)
    if is_floating(dtype):
        return F.when(F.isnan(c), F.lit(None).cast(dtype)).otherwise(c)
    return c


def cleaned(df: DataFrame) -> DataFrame:
    """``df`` with NaN replaced by NULL in every floating column."""
    return df.select([clean(f.name, f.dataType).alias(f.name) for f in df.schema.fields])


def columns_of_kind(df: DataFrame, *kinds: str) -> list[str]:
    return [f.name for f in df.schema.fields if kind_of(f.dataType) in kinds]


def as_double(name: str, dtype: T.DataType) -> Column:
    """A numeric, boolean or datetime column as a double, NaN as NULL.

    Booleans become 0/1 and timestamps UTC epoch seconds with their fraction.
    """
    c = col(name)
    if isinstance(dtype, T.BooleanType):
        return c.cast("int").cast("double")
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(c.cast("timestamp")) / F.lit(1_000_000.0)
    if isinstance(dtype, T.DateType):
        return F.unix_date(c).cast("double") * F.lit(86400.0)
    return clean(name, dtype).cast("double")


def distinct_key(name: str, dtype: T.DataType) -> Column:
    """A string that is equal for two values exactly when the values are equal.

    Used to count distinct values of many columns in one long-form aggregation. Doubles
    compare by value (0.0 equals -0.0), strings byte for byte, nested values element-wise.
    """
    c = clean(name, dtype)
    if is_floating(dtype):
        return F.when(c == 0, F.lit("0")).otherwise(c.cast("double").cast("string"))
    if isinstance(dtype, (T.ArrayType, T.MapType, T.StructType)):
        return F.to_json(c)
    if isinstance(dtype, T.BinaryType):
        return F.base64(c)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(c.cast("timestamp")).cast("string")
    return c.cast("string")

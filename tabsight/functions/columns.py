"""Generic column expressions: completeness, type names, time and hashing."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Types the model jobs accept as numeric features.
FEATURE_TYPES = (T.IntegerType, T.LongType, T.FloatType, T.DoubleType)
# Types whose values the statistics treat as numbers.
NUMBER_TYPES = FEATURE_TYPES + (T.DecimalType, T.ShortType, T.ByteType)
FLOATING_TYPES = (T.FloatType, T.DoubleType)


def quoted(name: str) -> str:
    """Backtick-quote a column name so dots and spaces are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def c(name: str) -> Column:
    """Column reference that is safe for any name (dots, spaces, unicode)."""
    return F.col(quoted(name))


def type_name(data_type: T.DataType) -> str:
    """Short SQL type name: int, bigint, double, decimal(22,0), array<string>."""
    name = data_type.simpleString()
    return name.replace("timestamp_ntz", "timestamp")


def is_feature_type(data_type: T.DataType) -> bool:
    return isinstance(data_type, FEATURE_TYPES)


def is_number_type(data_type: T.DataType) -> bool:
    return isinstance(data_type, NUMBER_TYPES)


def missing(field: T.StructField) -> Column:
    """True when the value is NULL, or NaN in a floating-point column."""
    col = c(field.name)
    if isinstance(field.dataType, FLOATING_TYPES):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def complete_row(df: DataFrame, subset: list[str] | None = None) -> Column:
    """True when no column of ``subset`` (default all) is NULL or NaN."""
    fields = [f for f in df.schema.fields if subset is None or f.name in subset]
    if not fields:
        return F.lit(True)
    return ~reduce(lambda a, b: a | b, (missing(f) for f in fields))


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def seconds_between(later: Column, earlier: Column) -> Column:
    """Seconds from ``earlier`` to ``later`` with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1e6)


def md5_bucket(key: Column, seed: int = 1, buckets: int = 100) -> Column:
    """Stable hash bucket: the first 8 hex digits of md5('<seed>:<key>'),
    read as an unsigned number, modulo ``buckets``."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
            % F.lit(buckets)).cast("int")


def to_text(col: Column, data_type: T.DataType) -> Column:
    """Render a value as text: booleans as true/false, numbers in full."""
    if isinstance(data_type, T.BooleanType):
        return F.when(col, F.lit("true")).when(~col, F.lit("false"))
    return col.cast("string")

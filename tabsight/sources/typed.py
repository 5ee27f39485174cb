"""Typed reading of text records with a given schema.

Types are given, not inferred.  A field that doesn't fit its type becomes NULL
and is reported by name; its record and the other fields stay as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabsight.operators.inference import DATE, DOUBLE, INTEGER, TIMESTAMP, digits


def typed_value(text: Column, kind: T.DataType) -> Column:
    """``text`` as a value of type ``kind``, NULL when it doesn't fit.

    The accepted forms are those of type inference; a double also takes whole
    numbers and a timestamp also takes a date.  Timestamps are in UTC, whatever
    the session's time zone."""
    if isinstance(kind, T.StringType):
        return text
    if isinstance(kind, (T.IntegerType, T.LongType)):
        return F.when(text.rlike(INTEGER), text.try_cast(kind))
    if isinstance(kind, T.DecimalType) and kind.scale == 0:
        return F.when(text.rlike(INTEGER) & (digits(text) <= kind.precision), text.try_cast(kind))
    if isinstance(kind, T.DoubleType):
        return F.when(text.rlike(DOUBLE), text.try_cast(kind))
    if isinstance(kind, T.BooleanType):
        return F.when(F.lower(text).isin("true", "false"), F.lower(text) == "true")
    if isinstance(kind, T.DateType):
        return F.when(text.rlike(DATE), text.try_cast(kind))
    if isinstance(kind, T.TimestampType):
        full = F.when(text.rlike(DATE), F.concat(text, F.lit(" 00:00:00"))).when(text.rlike(TIMESTAMP), text)
        return F.concat(full, F.lit("Z")).try_cast(kind)
    raise ValueError(f"records can't be read as {kind.simpleString()}")


def read_typed(records: DataFrame, schema: T.StructType, null_markers: tuple[str, ...] = (),
               fields: str = "fields") -> DataFrame:
    """Replace the column ``fields`` (texts in schema order, NULL when empty)
    by one typed column per field of ``schema`` and ``bad_fields``, the names
    of those that don't fit, in schema order.

    The texts in ``null_markers``, exactly so, are NULL in every column.
    Missing fields are NULL and fields beyond the schema are ignored."""
    keys = [c for c in records.columns if c != fields]
    text = F.transform(fields, lambda x: F.when(~x.isin(*null_markers), x)) if null_markers else F.col(fields)
    texts = records.select(*keys, text.alias("__texts"))
    typed = texts.select(*keys, "__texts", *(
        typed_value(F.get("__texts", F.lit(i)), f.dataType).alias(f.name) for i, f in enumerate(schema)))
    bad = F.array(*(F.when(F.get("__texts", F.lit(i)).isNotNull() & F.col(f"`{f.name}`").isNull(), F.lit(f.name))
                    for i, f in enumerate(schema)))
    return typed.withColumn("bad_fields", F.array_compact(bad)).drop("__texts")

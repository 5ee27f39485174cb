"""Column type inference for delimited text, as the upload reader does it.

Every non-NULL field gets the first type that parses all of it: int, bigint,
decimal(p,0), double, boolean, date, timestamp, else string.  A column's type
joins its fields' types: numbers widen int < bigint < decimal < double, date
with timestamp gives timestamp, any other mix gives string, and a column
without values is string.  Per column this is a handful of max() flags - an
aggregation that is partial on the map side, so a huge upload is fine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ["int", "bigint", "decimal", "double", "boolean", "date", "timestamp",
         "string"]

INTEGER = r"^[+-]?[0-9]+\z"
DOUBLE = r"^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)\z"
DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"


def digits(v: Column) -> Column:
    return F.length(F.regexp_replace(v, "^[+-]", ""))


def number_value(v: Column) -> Column:
    """The number that the text ``v`` reads as by the forms above, else NULL.
    A plain cast would also take ``7d`` or ``0x1p3``."""
    return F.when(v.rlike(DOUBLE), v.try_cast("double"))


def field_kind(v: Column) -> Column:
    """The first type that parses the text ``v`` (NULL for NULL)."""
    is_int = v.rlike(INTEGER)
    ts_ok = F.try_to_timestamp(v, F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSSSSS]"))
    date_ok = F.try_to_timestamp(v, F.lit("yyyy-MM-dd"))
    return (F.when(v.isNull(), F.lit(None))
            .when(is_int & v.try_cast("int").isNotNull(), F.lit("int"))
            .when(is_int & v.try_cast("bigint").isNotNull(), F.lit("bigint"))
            .when(is_int, F.lit("decimal"))
            .when(v.rlike(DOUBLE), F.lit("double"))
            .when(F.lower(v).isin("true", "false"), F.lit("boolean"))
            .when(v.rlike(DATE) & date_ok.isNotNull(), F.lit("date"))
            .when(v.rlike(TIMESTAMP) & ts_ok.isNotNull(), F.lit("timestamp"))
            .otherwise(F.lit("string")))


def column_kinds(values: DataFrame, keys: list[str], value: str = "value",
                 also: dict[str, Column] | None = None) -> DataFrame:
    """Join the field kinds of ``value`` per ``keys`` into one type name
    (``data_type``).  ``also`` names further aggregates over ``values``, taken
    in the same pass."""
    also = also or {}
    # The kind is projected once per value, then only compared in the
    # aggregation (referenced from nine aggregates it would be re-evaluated).
    kinds = values.select("*", field_kind(F.col(value)).alias("__kind"),
                          F.when(F.col(value).rlike(INTEGER), digits(F.col(value)))
                          .alias("__digits"))
    kind = F.col("__kind")
    has = {k: F.max(F.when(kind == k, 1).otherwise(0)).alias(k) for k in KINDS}
    prec = F.max(F.when(kind == "decimal", F.col("__digits"))).alias("__p")
    g = kinds.groupBy(*keys).agg(*has.values(), prec, *(a.alias(f"__{n}") for n, a in also.items()))
    num = F.col("int") + F.col("bigint") + F.col("decimal") + F.col("double")
    other = F.col("boolean") + F.col("date") + F.col("timestamp")
    dtype = (F.when(F.col("string") > 0, "string")
             .when((num > 0) & (other > 0), "string")
             .when(F.col("double") > 0, "double")
             .when(F.col("decimal") > 0,
                   F.concat(F.lit("decimal("), F.col("__p"), F.lit(",0)")))
             .when(F.col("bigint") > 0, "bigint")
             .when(F.col("int") > 0, "int")
             .when((F.col("boolean") > 0) & (F.col("date") + F.col("timestamp") > 0),
                   "string")
             .when(F.col("boolean") > 0, "boolean")
             .when(F.col("timestamp") > 0, "timestamp")
             .when(F.col("date") > 0, "date")
             .otherwise("string"))
    return g.select(*keys, dtype.alias("data_type"), *(F.col(f"__{n}").alias(n) for n in also))

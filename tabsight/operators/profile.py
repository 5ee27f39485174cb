"""Column profiling: shape, types, null shares, summary statistics, distinct
counts and quantiles.

Every whole-table profile is a single aggregation with partial (map-side)
aggregation, followed by an ``inline`` that turns the one wide result row into
one row per column, so nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabsight.functions.columns import (
    FLOATING_TYPES, c, is_feature_type, is_number_type, type_name)
from tabsight.operators.inference import number_value


def _rows_from_wide(wide: DataFrame, structs: list[Column]) -> DataFrame:
    """Unpivot a one-row aggregate into one row per struct."""
    return wide.select(F.inline(F.array(*structs)))


def table_shape(df: DataFrame) -> DataFrame:
    """One row: ``rows`` (every row, repeats included) and ``columns``
    (top-level columns)."""
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        "rows", F.lit(len(df.columns)).cast("int").alias("columns"))


def column_types(df: DataFrame) -> DataFrame:
    """One row per top-level column: position, name, type name and whether
    the model jobs accept it as a numeric feature (int, bigint, float,
    double)."""
    spark = df.sparkSession
    rows = [(i, f.name, type_name(f.dataType), is_feature_type(f.dataType))
            for i, f in enumerate(df.schema.fields)]
    schema = "position int, column string, dtype string, numeric boolean"
    return spark.createDataFrame(rows, schema)


def select_numeric(df: DataFrame) -> DataFrame:
    """Keep the int, bigint, float and double columns in table order."""
    cols = [c(f.name) for f in df.schema.fields if is_feature_type(f.dataType)]
    if not cols:
        raise ValueError("the dataset has no numeric column")
    return df.select(*cols)


def null_percentages(df: DataFrame) -> DataFrame:
    """Share of NULLs per column on a 0-100 scale; NaN and empty lists are
    values.  NULL for an empty table."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, f in enumerate(df.schema.fields):
        aggs.append(F.count_if(c(f.name).isNull()).alias(f"n{i}"))
    wide = df.agg(*aggs)
    structs = [F.struct(F.lit(f.name).alias("column"),
                        (F.try_divide(F.col(f"n{i}") * F.lit(100.0),
                                      F.col("__rows"))).alias("null_pct"))
               for i, f in enumerate(df.schema.fields)]
    return _rows_from_wide(wide, structs)


def _stat_columns(df: DataFrame, include_decimal: bool = True):
    fields = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.DecimalType):
            if include_decimal:
                fields.append(f)
        elif is_feature_type(f.dataType) or is_number_type(f.dataType):
            fields.append(f)
    return fields


def _as_double(f: T.StructField) -> Column:
    return c(f.name).cast("double")


def _mean(f: T.StructField) -> Column:
    """The mean as a double.  Decimals are summed exactly; their own average
    would be cut after a few places."""
    col = c(f.name)
    if isinstance(f.dataType, T.DecimalType):
        return F.try_divide(F.sum(col).cast("double"), F.count(col))
    return F.avg(col).cast("double")


def summary_stats(df: DataFrame) -> DataFrame:
    """count, mean, sample stddev, min and max of every int, bigint, float,
    double and decimal column, as doubles, in table order.

    NULLs are skipped; a NaN counts, makes mean and stddev NaN and is the
    maximum.  Decimal means are summed exactly before the final cast."""
    fields = _stat_columns(df)
    if not fields:
        schema = ("column string, count bigint, mean double, stddev double, "
                  "min double, max double")
        return df.sparkSession.createDataFrame([], schema)
    aggs = []
    for i, f in enumerate(fields):
        col = c(f.name)
        aggs += [F.count(col).alias(f"c{i}"),
                 _mean(f).alias(f"m{i}"),
                 F.stddev_samp(_as_double(f)).alias(f"s{i}"),
                 F.min(col).cast("double").alias(f"lo{i}"),
                 F.max(col).cast("double").alias(f"hi{i}")]
    wide = df.agg(*aggs)
    structs = [F.struct(F.lit(f.name).alias("column"),
                        F.col(f"c{i}").alias("count"),
                        F.col(f"m{i}").alias("mean"),
                        F.col(f"s{i}").alias("stddev"),
                        F.col(f"lo{i}").alias("min"),
                        F.col(f"hi{i}").alias("max"))
               for i, f in enumerate(fields)]
    return _rows_from_wide(wide, structs)


def describe_columns(df: DataFrame) -> DataFrame:
    """The descriptive-statistics table: one row per column with its type
    name, the table's shape, the column's NULL share and, for numeric,
    decimal and string columns, count, mean, sample stddev, min and max.

    Strings contribute to mean and stddev only where they read as numbers;
    min and max compare numbers by value and strings by code point and are
    rendered as text.  Other types leave the statistics NULL.  Everything is
    one aggregation over one scan."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, f in enumerate(fields):
        col = c(f.name)
        aggs.append(F.count_if(col.isNull()).alias(f"n{i}"))
        dt = f.dataType
        if is_number_type(dt):
            aggs += [F.count(col).alias(f"c{i}"),
                     _mean(f).alias(f"m{i}"),
                     F.stddev_samp(col.cast("double")).alias(f"s{i}"),
                     F.min(col).cast("string").alias(f"lo{i}"),
                     F.max(col).cast("string").alias(f"hi{i}")]
        elif isinstance(dt, T.StringType):
            num = number_value(col)
            aggs += [F.count(col).alias(f"c{i}"),
                     F.avg(num).alias(f"m{i}"),
                     F.stddev_samp(num).alias(f"s{i}"),
                     F.min(col).alias(f"lo{i}"),
                     F.max(col).alias(f"hi{i}")]
        else:
            aggs += [F.lit(None).cast("bigint").alias(f"c{i}"),
                     F.lit(None).cast("double").alias(f"m{i}"),
                     F.lit(None).cast("double").alias(f"s{i}"),
                     F.lit(None).cast("string").alias(f"lo{i}"),
                     F.lit(None).cast("string").alias(f"hi{i}")]
    wide = df.agg(*aggs)
    ncols = len(fields)
    structs = [F.struct(
        F.lit(f.name).alias("column"),
        F.lit(type_name(f.dataType)).alias("dtype"),
        F.col("__rows").alias("rows"),
        F.lit(ncols).cast("int").alias("columns"),
        F.try_divide(F.col(f"n{i}") * F.lit(100.0),
                     F.col("__rows")).alias("null_pct"),
        F.col(f"c{i}").alias("count"),
        F.col(f"m{i}").alias("mean"),
        F.col(f"s{i}").alias("stddev"),
        F.col(f"lo{i}").alias("min"),
        F.col(f"hi{i}").alias("max")) for i, f in enumerate(fields)]
    return _rows_from_wide(wide, structs)


def profile(df: DataFrame) -> DataFrame:
    """The descriptive-statistics table of ``df`` (see
    :func:`describe_columns`)."""
    return describe_columns(df)


def distinct_counts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Exact number of distinct non-NULL values per column.

    Each column is deduplicated on its own (a scan that reads only that
    column, partial distinct on the map side, then a count), and the per
    column counts are unioned.  This avoids the row-multiplying Expand that
    several COUNT(DISTINCT) in one aggregate would plan."""
    names = columns if columns is not None else df.columns
    parts = []
    for name in names:
        col = c(name)
        parts.append(df.select(col.alias("v")).where(F.col("v").isNotNull())
                     .distinct().agg(F.count(F.lit(1)).alias("n_distinct"))
                     .select(F.lit(name).alias("column"), "n_distinct"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def approx_distinct_counts(df: DataFrame, lg_size: int = 12) -> DataFrame:
    """Estimated distinct non-NULL values per column in one pass.

    Rows are unpivoted into (column, 64-bit value hash) pairs and one
    HyperLogLog sketch of ``2 ** lg_size`` cells is kept per column (relative
    standard deviation 1.6 % at 12).  A sketch lists its first values one by
    one, so small counts come out exact.  Columns without values have 0."""
    pairs = F.array(*[F.struct(F.lit(f.name).alias("column"),
                               F.when(c(f.name).isNotNull(), F.xxhash64(c(f.name))).alias("h"))
                      for f in df.schema.fields])
    return (df.select(F.inline(pairs)).groupBy("column")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("h", lg_size)).alias("n_distinct_est")))


def approx_quantiles(df: DataFrame, probabilities=(0.25, 0.5, 0.75),
                     accuracy: int = 10000) -> DataFrame:
    """Quartiles of every int, bigint and double column, NULLs and NaNs
    excluded, with rank error at most 1/``accuracy`` of the count."""
    fields = [f for f in df.schema.fields
              if isinstance(f.dataType, (T.IntegerType, T.LongType,
                                          T.DoubleType, T.FloatType))]
    aggs = []
    for i, f in enumerate(fields):
        col = c(f.name).cast("double")
        if isinstance(f.dataType, FLOATING_TYPES):
            col = F.when(~F.isnan(col), col)
        aggs.append(F.percentile_approx(col, list(probabilities), accuracy)
                    .alias(f"q{i}"))
    wide = df.agg(*aggs)
    structs = [F.struct(F.lit(f.name).alias("column"),
                        F.col(f"q{i}")[0].alias("p25"),
                        F.col(f"q{i}")[1].alias("p50"),
                        F.col(f"q{i}")[2].alias("p75"))
               for i, f in enumerate(fields)]
    return _rows_from_wide(wide, structs)


__all__ = ["table_shape", "column_types", "select_numeric", "null_percentages",
           "summary_stats", "describe_columns", "profile", "distinct_counts",
           "approx_distinct_counts", "approx_quantiles"]

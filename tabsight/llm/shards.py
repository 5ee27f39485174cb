"""Reproducible shuffle of a table into shards of equal row counts.

Every row gets its number in a global order.  A keyed Feistel network permutes
the numbers 0 to n - 1, and the permuted number gives shard and slot.  Anyone
with n and the key can compute where a row went, or which row fills a slot,
without reading the table.  All steps are built-in Spark functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsight.llm.ordering import number_rows
from tabsight.llm.texts import without

ROUNDS = 4


def _sides(n: int) -> tuple[int, int]:
    """Two near-equal sides whose product is n or little more."""
    left = max(1, math.isqrt(max(n - 1, 0)) + 1)
    return left, max(1, -(-n // left))


def _step(number: Column, n: int, key: int, back: bool = False) -> Column:
    """One pass through the Feistel network over left x right numbers."""
    left, right = _sides(n)

    def moved(value: Column, by: Column, round_key: Column, size: int) -> Column:
        shift = F.pmod(F.xxhash64(by, round_key), F.lit(size))
        return F.pmod(value - shift if back else value + shift, F.lit(size))

    def forth(s: Column, k: Column) -> Column:
        l = moved(s["l"], s["r"], k, left)
        return F.struct(l.alias("l"), moved(s["r"], l, k, right).alias("r"))

    def undone(s: Column, k: Column) -> Column:
        r = moved(s["r"], s["l"], k, right)
        return F.struct(moved(s["l"], r, k, left).alias("l"), r.alias("r"))

    keys = [F.lit(key * ROUNDS + i).cast("long") for i in range(ROUNDS)]
    rest = F.pmod(number, F.lit(right)).cast("long")
    start = F.struct(F.call_function("div", number - rest, F.lit(right)).alias("l"),
                     rest.alias("r"))
    return F.aggregate(F.array(*(keys[::-1] if back else keys)), start,
                       undone if back else forth,
                       lambda s: s["l"] * F.lit(right) + s["r"])


def _walk(spark: SparkSession, n: int, key: int, back: bool) -> int:
    """Most passes that any number outside 0 to n - 1 needs to come back in.
    Fewer than sqrt(n) + 1 numbers lie outside, so this is a small job."""
    left, right = _sides(n)
    outside, steps = spark.range(n, left * right), 0
    while not outside.isEmpty():
        steps += 1
        outside = (outside.select(_step(F.col("id"), n, key, back).alias("id"))
                   .filter(F.col("id") >= n))
    return steps


def permute(rows: DataFrame, column: str, n: int, key: int, back: bool = False) -> DataFrame:
    """Replace the numbers 0 to n - 1 in ``column`` by their permuted numbers,
    or with ``back`` by the numbers they came from.  Numbers that leave the
    range walk on along their cycle until they are in it again."""
    if not n:
        return rows
    rows = rows.withColumn(column, _step(F.col(column), n, key, back))
    for _ in range(_walk(rows.sparkSession, n, key, back)):
        rows = rows.withColumn(column, F.when(
            F.col(column) >= n, _step(F.col(column), n, key, back)).otherwise(F.col(column)))
    return rows


def assign_shards(rows: DataFrame, order: list[str], shards: int, key: int = 1) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0 in each
    shard) to every row.

    ``order`` names the columns that fix the rows' global order.  Shard sizes
    differ by at most one row.  NULLs come first in the order; rows equal in
    all order columns take any of their places; an empty table stays empty;
    existing columns called shard or slot are replaced.
    """
    numbered, n = number_rows(without(rows, "shard", "slot", "row_number"), order)
    return (permute(numbered, "row_number", n, key)
            .withColumn("shard", F.pmod("row_number", F.lit(shards)).cast("int"))
            .withColumn("slot", F.expr(f"row_number div {shards}"))
            .drop("row_number"))


def row_at(places: DataFrame, n: int, shards: int, key: int = 1) -> DataFrame:
    """For rows of (shard, slot), add the global ``row_number`` found there."""
    return permute(places.withColumn("row_number", F.col("slot") * shards + F.col("shard")),
                   "row_number", n, key, back=True)

"""Global order and dense row numbers for tables of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabsight.session import materialize


def in_global_order(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Range-partition and sort ``rows`` by ``keys``.  Rows equal in all keys
    are dealt out by where they were read, so one frequent key value fills
    many partitions instead of one."""
    order = [*keys, "_read_at"]
    return (rows.withColumn("_read_at", F.monotonically_increasing_id())
            .repartitionByRange(*order).sortWithinPartitions(*order)
            .drop("_read_at"))


def starts_of_parts(totals: DataFrame, part: str, amount: str, name: str) -> DataFrame:
    """Running total of ``amount`` before each ``part``: one row per part of a
    partitioned table, never per row."""
    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    return totals.select(part, F.coalesce(F.sum(amount).over(before), F.lit(0)).alias(name))


def number_rows(rows: DataFrame, keys: list[str]) -> tuple[DataFrame, int]:
    """Add ``row_number``, 0 to n - 1 in the order of ``keys``, and return n.

    Each partition numbers its own rows; only one count per partition is
    summed up globally, so nothing passes through a single task.
    """
    place = F.monotonically_increasing_id()     # partition number and row in it
    table = materialize(
        in_global_order(rows, keys)
        .withColumn("_part", F.shiftright(place, 33))
        .withColumn("_row", place.bitwiseAND(F.lit((1 << 33) - 1))), "numbered")
    totals = table.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    n = totals.agg(F.sum("_rows")).first()[0] or 0
    numbered = (table.join(starts_of_parts(totals, "_part", "_rows", "_before"), "_part")
                .withColumn("row_number", F.col("_before") + F.col("_row"))
                .drop("_part", "_row", "_before"))
    return numbered, n

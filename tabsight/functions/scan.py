"""Ordered scans (running values) that stay parallel under key skew.

A window partitioned by a key sends all rows of that key to one task, so one
hot key (a huge upload, a popular job) would serialise the whole scan.  These
helpers split every key into ordered chunks: each chunk is scanned on its own,
one summary row per chunk is scanned per key (few rows), and the carry from
earlier chunks is joined back.  The result equals a single ordered scan.

The chunk summary is aggregated from the already chunk-partitioned rows, so
Spark reuses that shuffle; chained scans on the same chunks keep the rows in
place and only move the small summaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _windows(keys: list[str], chunk: str, order: list[str], inclusive: bool):
    end = Window.currentRow if inclusive else -1
    w_local = (Window.partitionBy(*keys, chunk).orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, end))
    w_chunks = (Window.partitionBy(*keys).orderBy(chunk)
                .rowsBetween(Window.unboundedPreceding, -1))
    return w_local, w_chunks


def running_last(df: DataFrame, keys: list[str], chunk: str,
                 order: list[str], value: Column, out: str,
                 inclusive: bool = True) -> DataFrame:
    """Add ``out``: the last non-NULL ``value`` at or before (``inclusive``)
    or strictly before each row, in ``order`` within ``keys``.

    ``chunk`` must never decrease along ``order`` within a key (for example
    the day of a timestamp, or a line number divided by a block size)."""
    w_local, w_chunks = _windows(keys, chunk, order, inclusive)
    v, lo, ca = f"__v_{out}", f"__l_{out}", f"__c_{out}"
    local = (df.withColumn(v, value)
             .withColumn(lo, F.last(v, ignorenulls=True).over(w_local)))
    order_key = F.when(F.col(v).isNotNull(), F.struct(*[F.col(o) for o in order]))
    summary = local.groupBy(*keys, chunk).agg(F.max_by(v, order_key).alias("__last"))
    carry = (summary.withColumn(ca, F.last("__last", ignorenulls=True).over(w_chunks))
             .select(*keys, chunk, ca))
    return (local.join(carry, [*keys, chunk], "left")
            .withColumn(out, F.coalesce(F.col(lo), F.col(ca)))
            .drop(v, lo, ca))


def running_sum(df: DataFrame, keys: list[str], chunk: str, order: list[str],
                value: Column, out: str, inclusive: bool = True) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows up to each row (or
    strictly before it) in ``order`` within ``keys``; chunked like
    :func:`running_last`."""
    w_local, w_chunks = _windows(keys, chunk, order, inclusive)
    v, lo, ca = f"__v_{out}", f"__l_{out}", f"__c_{out}"
    local = (df.withColumn(v, value)
             .withColumn(lo, F.coalesce(F.sum(v).over(w_local), F.lit(0))))
    summary = local.groupBy(*keys, chunk).agg(F.sum(v).alias("__sum"))
    carry = (summary.withColumn(ca, F.coalesce(F.sum("__sum").over(w_chunks), F.lit(0)))
             .select(*keys, chunk, ca))
    return (local.join(carry, [*keys, chunk], "left")
            .withColumn(out, F.col(lo) + F.col(ca))
            .drop(v, lo, ca))

"""Keyed change tables written by streaming micro-batches."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_batch(batch: DataFrame, batch_id: int, table: str,
                partition_by: str | list[str] | None = None) -> None:
    """Write one micro-batch's changes; a replayed batch overwrites its own
    folder, which makes the sink idempotent.  ``partition_by`` lays the rows
    out by those columns so later reads can prune to the parts they need."""
    writer = batch.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(f"{table}/batch_id={batch_id}")


def history_of(spark: SparkSession, table: str, column: str, values: list) -> DataFrame:
    """Rows of a partitioned change table whose partition ``column`` is one
    of ``values`` (only those folders are read)."""
    df = changes(spark, table)
    return df.where(F.col(column).isin(values)).drop("batch_id")


def changes(spark: SparkSession, table: str) -> DataFrame | None:
    try:
        return spark.read.parquet(table)
    except AnalysisException:
        return None


def latest_by_key(spark: SparkSession, table: str, keys: list[str],
                  schema: str | None = None) -> DataFrame:
    """The current table: for every key, its row from the latest batch that
    changed it."""
    df = changes(spark, table)
    if df is None:
        return spark.createDataFrame([], schema)
    cols = [c for c in df.columns if c != "batch_id"]
    latest = F.max_by(F.struct(*cols), F.col("batch_id"))
    return df.groupBy(*keys).agg(latest.alias("__row")).select("__row.*")


def latest_group(spark: SparkSession, table: str, group: list[str],
                 schema: str | None = None) -> DataFrame:
    """The current table when a batch replaces whole groups: the rows of
    every group from the latest batch that wrote that group."""
    df = changes(spark, table)
    if df is None:
        return spark.createDataFrame([], schema)
    # A hash join, as sorting whole groups would take memory with their size.
    last = df.groupBy(*group).agg(F.max("batch_id").alias("batch_id"))
    return df.join(last.hint("shuffle_hash"), [*group, "batch_id"]).select(
        *(c for c in df.columns if c != "batch_id"))


def run_until_caught_up(query) -> None:
    """Wait for an ``availableNow`` query to process everything available."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()

"""Keeping the newest version of each keyed record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabsight.functions.columns import c


def latest_versions(df: DataFrame, key: str, version: str) -> DataFrame:
    """One row per ``key``: the row with the greatest ``version`` (any one
    of several rows tied on it) plus ``versions``, the number of distinct
    ``version`` values.  A keyed aggregation, partial on the map side."""
    others = [f for f in df.columns]
    latest = F.max_by(F.struct(*[c(n) for n in others]), c(version))
    return (df.groupBy(c(key)).agg(latest.alias("__row"),
                                   F.count_distinct(c(version)).alias("versions"))
            .select(*[F.col("__row")[n].alias(n) for n in others], "versions"))

"""Connected components of links between rows, found by Spark jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabsight.session import materialize


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root"))).first())


def components(links: DataFrame, one: str, other: str) -> DataFrame:
    """Distributed union-find: for every node in the columns ``one`` and
    ``other``, its ``root``, the smallest node that links lead to.

    In each round every node points its larger neighbours at the smallest
    node it knows, then itself and its smaller neighbours at the smallest of
    them, until only stars are left.  That takes about log(n) rounds, and no
    node's neighbours ever meet in one place: only their minimum is formed.
    Links with a NULL end are ignored.
    """
    edges = materialize(
        links.select(F.greatest(one, other).alias("node"), F.least(one, other).alias("root"))
        .filter(F.col(one).isNotNull() & F.col(other).isNotNull())
        .filter("node <> root").distinct(), "links")
    state = _state(edges)
    while state[0]:
        both = edges.union(edges.select("root", "node"))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
        large = (both.filter("root > node").join(least, "node")
                 .select(F.col("root").alias("node"), F.col("least").alias("root")).distinct())
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = (large.join(least, "node")
                 .select(F.col("root").alias("node"), F.col("least").alias("root"))
                 .filter("node <> root").union(least).distinct())
        edges = materialize(small, "links")
        before, state = state, _state(edges)
        if state == before:
            break
    return edges.union(edges.select("root", "root").distinct())

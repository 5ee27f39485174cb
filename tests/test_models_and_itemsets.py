"""Model and itemset operators on small inputs with known answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tabsight.operators import itemsets


def baskets(spark):
    rows = ([("red", "S")] * 12 + [("red", "L")] * 8 + [("blue", "L")] * 3
            + [("green", "S")] * 2)
    return spark.createDataFrame(rows, "color string, size string")


def test_frequent_items_bounds_against_exact_counts(spark):
    # Made-up skewed item stream: item i appears (i + 1) * 37 times.
    rows = [(f"item{i}",) for i in range(60) for _ in range((i + 1) * 37)]
    df = spark.createDataFrame(rows, "item string").repartition(5)
    n = len(rows)
    exact = {}
    for (item,) in rows:
        exact[item] = exact.get(item, 0) + 1
    got = {r.item: r.count_est for r in
           itemsets.frequent_items(df, "item", 0.01, 0.001).collect()}
    for item, count in exact.items():
        if count >= 0.01 * n:
            assert item in got
        if count < 0.005 * n:
            assert item not in got
    for item, est in got.items():
        assert abs(est - exact[item]) <= 0.005 * n


def test_sampled_itemsets_within_bounds(spark, small_dir):
    from tabsight.plans.listing_reports import amenity_itemsets, sampled_itemsets
    exact = {tuple(r["items"]): r.freq for r in amenity_itemsets(spark, small_dir).collect()}
    n = (spark.read.parquet(f"{small_dir}/listings.parquet")
         .where(F.col("features").isNotNull()).count())
    est = {tuple(r["items"]): r.support_est
           for r in sampled_itemsets(spark, small_dir).collect()}
    for items, freq in exact.items():
        if freq / n >= 0.12:
            assert items in est
    for items, s in est.items():
        assert exact.get(items, 0) / n >= 0.08
        assert abs(s - exact[items] / n) <= 0.02

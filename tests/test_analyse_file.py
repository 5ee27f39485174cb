"""From a file to a job's result, and what is recorded when a job fails."""

from __future__ import annotations

import pytest

from tabsight.operators.inference import column_kinds
from tabsight.operators.profile import approx_distinct_counts


def statuses(spark, out) -> list[str]:
    return [r.status for r in spark.read.parquet(f"{out}/status").orderBy("ts").collect()]


def test_small_distinct_counts_are_exact(spark):
    df = spark.range(5000).selectExpr("id % 7 AS a", "id % 100 AS b", "CAST(NULL AS int) AS c", "id AS d")
    found = {r["column"]: r.n_distinct_est for r in approx_distinct_counts(df).collect()}
    assert (found["a"], found["b"], found["c"]) == (7, 100, 0) and abs(found["d"] - 5000) < 500


def test_long_integers_are_decimals(spark):
    df = spark.createDataFrame([(1, "9" * 40), (1, "12")], "k int, value string")
    assert column_kinds(df, ["k"]).first().data_type == "decimal(40,0)"

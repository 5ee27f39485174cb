"""Values that are long, odd or late.  All rows are made up for the tests."""

from __future__ import annotations

import pytest

LONG = "x" * 100_000


@pytest.mark.parametrize("text, fields", [
    (f'"{LONG}",b', [f'"{LONG}"', "b"]),
    (f'a,"{LONG}', ["a", f'"{LONG}']),
    ('a,"b,c', ["a", '"b,c']),
    ('"a ""b"", c",d', ['"a ""b"", c"', "d"]),
])
def test_quoted_fields_of_any_length(spark, text, fields):
    from pyspark.sql import functions as F
    from tabsight.sources.delimited import split_fields, unquote
    df = spark.createDataFrame([(text,)], "text string")
    row = df.select(split_fields(F.col("text"), ",").alias("f")).select(
        "f", F.transform("f", unquote).alias("v")).first()
    assert row["f"] == fields
    assert len(row["v"]) == len(fields)


def test_lone_surrogates_stay_escaped():
    import json
    from tabsight.sources.json_docs import _record
    record = _record(json.loads('{"a": "\\ud800", "b": "é"}'))
    assert record["record"] == '{"a": "\\ud800", "b": "é"}'
    record["record"].encode("utf-8")


def test_a_line_break_makes_no_integer(spark):
    from pyspark.sql import functions as F
    from tabsight.operators.inference import field_kind
    df = spark.createDataFrame([("12",), ("12\n",)], "v string")
    assert [r[0] for r in df.select(field_kind(F.col("v"))).collect()] == ["int", "string"]


def test_upsert_refuses_other_columns_and_keeps_rows(spark, tmp_path):
    from tabsight.sinks import upsert_table
    path = str(tmp_path / "table")
    upsert_table(spark, path, spark.createDataFrame([(1, 1)], "k int, v int"), ["k"], ["v"])
    with pytest.raises(ValueError):
        upsert_table(spark, path, spark.createDataFrame([(2, 1, 1)], "k int, v int, w int"), ["k"], ["v"])
    kept = upsert_table(spark, path, spark.createDataFrame([(3, 1)], "k int, v int"), ["k"], ["v"])
    assert sorted(r.k for r in kept.collect()) == [1, 3]

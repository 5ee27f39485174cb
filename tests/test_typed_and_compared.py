"""Typed reading of records and the comparison of regression models."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import types as T
from tabsight.sources.typed import read_typed

UTC = dt.timezone.utc


def typed(spark, kind, texts, markers=("n/a", "NULL")):
    """Each text's value, or 'bad' when it doesn't fit."""
    schema = T.StructType([T.StructField("a", T.StringType()), T.StructField("x.y", kind)])
    rows = spark.createDataFrame([(i, ["kept", t, "extra"]) for i, t in enumerate(texts)], "id int, fields array<string>")
    got = read_typed(rows, schema, markers).orderBy("id").collect()
    assert all(r["a"] == "kept" and r["bad_fields"] in ([], ["x.y"]) for r in got)
    return ["bad" if r["bad_fields"] else r["x.y"] for r in got]


def test_numbers_and_flags(spark):
    assert typed(spark, T.IntegerType(), ["7", "-7", "+07", "2147483648", "1.0", " 7", "7 ", "7\n", "", None, "n/a", "N/A"]) \
        == [7, -7, 7, "bad", "bad", "bad", "bad", "bad", "bad", None, None, "bad"]
    assert typed(spark, T.LongType(), ["2147483648", "9223372036854775808"]) == [2147483648, "bad"]
    got = typed(spark, T.DoubleType(), ["3", "3.", ".5", "-1e3", "Infinity", "NaN", "nan", "3d", "0x1p3", "1,5", "NULL"])
    assert got[:5] == [3, 3, .5, -1000, math.inf] and math.isnan(got[5]) and got[6:] == ["bad"] * 4 + [None]
    assert typed(spark, T.BooleanType(), ["true", "FALSE", "yes", "1", "t"]) == [True, False, "bad", "bad", "bad"]
    assert [str(v) for v in typed(spark, T.DecimalType(22, 0), ["1" * 22, "1" * 23])] == ["1" * 22, "bad"]
    with pytest.raises(ValueError):
        typed(spark, T.BinaryType(), ["x"])


def test_times_are_utc_in_any_session(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    texts = ["2026-03-29 02:30:00", "2026-03-01", "2026-01-01 10:00:00.25", "2026-02-30", "2026-02-29 01:00:00",
             "2026-01-01 25:00:00", "2026-01-01T10:00:00", "1.1.2026"]
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
        got = typed(spark, T.TimestampType(), texts)
        assert [g.astimezone(UTC) for g in got[:3]] == [
            dt.datetime(2026, 3, 29, 2, 30, tzinfo=UTC), dt.datetime(2026, 3, 1, tzinfo=UTC),
            dt.datetime(2026, 1, 1, 10, 0, 0, 250000, UTC)]
        assert got[3:] == ["bad"] * 5
        assert typed(spark, T.DateType(), texts[1:4]) == [dt.date(2026, 3, 1), "bad", "bad"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_short_records_keep_their_fields(spark):
    schema = T.StructType([T.StructField(c, T.IntegerType()) for c in "abc"])
    rows = spark.createDataFrame([(["x", "2"],), ([],)], "fields array<string>")
    assert [tuple(r) for r in read_typed(rows, schema).collect()] == [(None, 2, None, ["a"]), (None, None, None, [])]


def test_meter_exports_become_one_table(spark, small_dir):
    from tabsight.plans import upload_reports as reports
    got = {(r.upload_id, r.record_no): r for r in reports.load_with_schema(spark, small_dir).collect()}
    names = reports.METER_SCHEMA.names
    heads = {}
    for r in reports.normalise_headers(spark, small_dir).orderBy("position").collect():
        heads.setdefault(r.upload_id, []).append(r.raw_name)
    read = reports.read_csv_records(spark, small_dir).union(reports.read_tsv_records(spark, small_dir)).collect()
    want = {(r.upload_id, r.record_no): r.fields for r in read if heads[r.upload_id] == names}
    assert got.keys() == want.keys() and got
    for key, fields in want.items():
        row = got[key]
        for name, text in zip(names, fields):
            missing = text is None or text in reports.METER_NULLS
            assert (name in row.bad_fields) == (not missing and row[name] is None), (row, fields)
            if name == "phase" and not missing:
                assert row.phase == text

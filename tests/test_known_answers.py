"""Reports over small tables made up for the tests, with answers worked out by hand."""

from __future__ import annotations

import math
from datetime import datetime

import pytest

from tabsight.plans import listing_reports, upload_reports


def save(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_column_types_tell_numeric_features(spark, tmp_path):
    save(spark, tmp_path, "listings", [(1, 2, 0.5, "x", True)], "id long, rooms int, area double, city string, sold boolean")
    rows = listing_reports.column_types(spark, str(tmp_path)).orderBy("position").collect()
    assert [(r["column"], r.numeric) for r in rows] == [
        ("id", True), ("rooms", True), ("area", True), ("city", False), ("sold", False)]


def test_json_lines_give_their_objects(spark, tmp_path):
    at = datetime(2026, 1, 1)
    save(spark, tmp_path, "uploads", [(i, f"job{i}", f"{i}.json", 9, at, 1) for i in (1, 2, 3)],
         "upload_id long, job_id string, file_name string, size_bytes long, uploaded_at timestamp, nodes_setting int")
    lines = [(1, 1, '{"b": 1, "a": 2}'), (1, 2, " "), (1, 4, "7"), (1, 5, "{}"), (1, 5, "{}"),
             (2, 1, "["), (2, 2, '{"a": 1}]'), (3, 1, '{"a": 1}'), (3, 2, "{")]
    save(spark, tmp_path, "upload_lines", lines, "upload_id long, line_no int, line string")
    found = upload_reports.read_json_lines(spark, str(tmp_path)).orderBy("line_no").collect()
    assert [(r.upload_id, r.line_no, list(r["keys"])) for r in found] == [(1, 1, ["a", "b"]), (1, 5, [])]


def test_command_analyses_a_file(spark, tmp_path, capfd):
    from tabsight.__main__ import main
    file = tmp_path / "two.csv"
    file.write_text("a,b\n1,x\n2,\n")
    assert main(["analyse", str(file), "statistics", str(tmp_path / "out")]) == 0
    assert "null_pct" in capfd.readouterr().out


def test_profiles_of_a_small_table(spark):
    from decimal import Decimal
    from tabsight.operators import profile
    nan = float("nan")
    df = spark.createDataFrame(
        [(1, 2.0, "7", Decimal("10"), [1]), (2, nan, "7d", None, []), (3, None, "0x1p3", Decimal("20"), None),
         (3, None, None, Decimal("20"), None)], "`a.b` int, x double, s string, d decimal(20,0), l array<int>")
    assert [tuple(r) for r in profile.table_shape(df).collect()] == [(4, 5)]
    assert [tuple(r) for r in profile.table_shape(df.limit(0)).collect()] == [(0, 5)]
    numeric = profile.select_numeric(df)
    assert numeric.columns == ["a.b", "x"] and sorted(r[0] for r in numeric.collect()) == [1, 2, 3, 3]
    with pytest.raises(ValueError):
        profile.select_numeric(df.select("s", "d"))
    stats = {r["column"]: tuple(r)[1:] for r in profile.summary_stats(df).collect()}
    assert stats["a.b"] == (4, 2.25, pytest.approx(0.957427107756338), 1.0, 3.0)
    assert stats["d"] == (3, pytest.approx(50 / 3), pytest.approx(5.773502691896258), 10.0, 20.0)
    count, mean, spread, low, high = stats["x"]
    assert (count, low) == (2, 2.0) and all(map(math.isnan, (mean, spread, high))) and "s" not in stats
    # Only "7" reads as a number.
    described = {r["column"]: r for r in profile.profile(df).collect()}
    assert (described["s"].mean, described["s"]["count"], described["s"]["min"], described["s"]["max"]) == (7.0, 3, "0x1p3", "7d")
    assert (described["l"].null_pct, described["l"]["count"], described["x"].null_pct) == (50.0, None, 50.0)


def test_newest_versions_are_merged_into_the_kept_table(spark, tmp_path):
    schema = "listing_id long, price double, updated_at timestamp"
    day = [datetime(2026, 1, d) for d in range(1, 5)]
    spark.conf.set("tabsight.output.dir", str(tmp_path / "out"))
    try:
        save(spark, tmp_path / "one", "listings", [(1, 10.0, day[0]), (1, 12.0, day[2]), (2, 5.0, day[1])], schema)
        save(spark, tmp_path / "two", "listings", [(1, 11.0, day[1]), (2, 6.0, day[3]), (3, 7.0, day[0])], schema)
        first = listing_reports.listing_latest_versions(spark, str(tmp_path / "one")).collect()
        assert sorted((r.listing_id, r.price, r.versions) for r in first) == [(1, 12.0, 2), (2, 5.0, 1)]
        listing_reports.listing_latest_versions(spark, str(tmp_path / "two"))
    finally:
        spark.conf.unset("tabsight.output.dir")
    kept = spark.read.parquet(str(tmp_path / "out/listings/v0000000002")).collect()
    assert sorted((r.listing_id, r.price) for r in kept) == [(1, 12.0), (2, 6.0), (3, 7.0)]

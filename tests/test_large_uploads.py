"""Work on stored uploads that must not grow with a task, a join or a cache."""

from __future__ import annotations

from pyspark.sql import functions as F

from tabsight.operators.inference import column_kinds, number_value
from tabsight.operators.uploads import upload_intake
from tabsight.sources import delimited as D


def stored(spark, n=200):
    """One made-up CSV upload of ``n`` records; every fiftieth is short."""
    uploads = spark.createDataFrame(
        [(1, "j1", "a.csv", 10, 8)], "upload_id long, job_id string, file_name string, size_bytes long, nodes_setting int") \
        .withColumn("uploaded_at", F.current_timestamp())
    lines = [(1, 1, "a,b")] + [(1, i + 1, f"{i}" if i % 50 == 0 else f"{i},x") for i in range(1, n + 1)]
    return upload_intake(uploads), spark.createDataFrame(lines, "upload_id long, line_no int, line string")


def test_more_lines_make_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(D, "LINES_PER_TASK", 10)
    monkeypatch.setattr(D, "LINES_PER_CHUNK", 5)
    lines = D.delimited_lines(*stored(spark))
    assert lines.rdd.getNumPartitions() >= 20
    got = D.aligned_records(D.records(lines)).orderBy("record_no").collect()
    assert [r.fields for r in got] == [[str(i), None if i % 50 == 0 else "x"] for i in range(1, 201)]


def test_records_know_the_width_of_their_header(spark):
    recs = D.records(D.delimited_lines(*stored(spark)))
    bad = D.malformed_records(recs).orderBy("record_no").collect()
    assert [(r.record_no, r.reason, r.n_fields, r.n_header) for r in bad] == [(i, "short", 1, 2) for i in (50, 100, 150, 200)]


def test_types_and_statistics_come_from_one_pass(spark):
    cells = spark.createDataFrame([(0, "1"), (0, "2.5"), (0, None), (1, "7"), (1, "n/a")], "position int, value string")
    x = F.col("number")
    got = column_kinds(cells.withColumn("number", number_value(F.col("value"))), ["position"],
                       also={"count": F.count(x), "max": F.max(x)}).orderBy("position").collect()
    assert [tuple(r) for r in got] == [(0, "double", 2, 2.5), (1, "string", 1, 7.0)]


def test_latest_groups_are_found_without_sorting_them(spark, tmp_path):
    from tabsight.streaming.changes import latest_group, write_batch
    for batch, rows in enumerate([[(1, "a"), (1, "b"), (2, "c")], [(1, "d")]]):
        write_batch(spark.createDataFrame(rows, "k long, v string"), batch, f"{tmp_path}/t")
    latest = latest_group(spark, f"{tmp_path}/t", ["k"])
    assert sorted(map(tuple, latest.collect())) == [(1, "d"), (2, "c")]
    plan = latest._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and "Sort " not in plan


def test_cells_are_made_of_analysed_uploads_only(spark):
    from tabsight.plans.requested_runs import cells_of
    rows = spark.createDataFrame([(u, 1, [("a", "x"), ("b", None)]) for u in (1, 2, 3)],
                                 "upload_id long, record_no long, cells array<struct<column: string, value: string>>")
    runs = spark.createDataFrame([(7, 2), (8, 2)], "run_id long, upload_id long")
    assert sorted(map(tuple, cells_of(rows, runs).collect())) == [(2, 1, "a", "x"), (2, 1, "b", None)]

"""Streaming reports equal their batch counterparts after all input has
arrived, also when the input arrives in several files and the stream is
stopped and restarted in between."""

from __future__ import annotations

import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tabsight.operators import joblog, scaling
from tabsight.operators.profile import summary_stats
from tabsight.operators.versions import latest_versions
from tabsight.sources.tables import read_table
from tabsight.streaming import reports as S
from tabsight.streaming.changes import latest_by_key
from tests.compare import diff


def split_into_files(df, folder, name, parts=3):
    """Write ``df`` as ``parts`` separate Parquet inputs named <name>-<i>."""
    pieces = df.randomSplit([1.0] * parts, seed=11)
    paths = []
    for i, piece in enumerate(pieces):
        path = f"{folder}/{name}-{i}.parquet"
        piece.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def stream_of(spark, folder, name, schema):
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
            .parquet(f"{folder}/{name}-*.parquet"))


def run_in_two_sessions(spark, table, name, start, tmp):
    """Feed two of three input files, stop, add the third and resume from
    the same checkpoint."""
    src = tempfile.mkdtemp(dir=tmp)
    root = tempfile.mkdtemp(dir=tmp)
    pieces = table.randomSplit([1.0, 1.0, 1.0], seed=5)
    for i, piece in enumerate(pieces[:2]):
        piece.coalesce(1).write.parquet(f"{src}/{name}-{i}.parquet")
    start(stream_of(spark, src, name, table.schema), root)
    pieces[2].coalesce(1).write.parquet(f"{src}/{name}-2.parquet")
    start(stream_of(spark, src, name, table.schema), root)
    return root


@pytest.fixture(scope="module")
def tmp(spark):
    return tempfile.mkdtemp(prefix="tabsight-stream-")


def test_job_status_stream_equals_batch(spark, small_dir, tmp):
    log = read_table(spark, small_dir, "job_events")
    root = run_in_two_sessions(spark, log, "job_events", S.job_status_upsert, tmp)
    got = latest_by_key(spark, f"{root}/table", ["job_id"])
    want = joblog.current_status(log)
    a, b = diff(got.select(*want.columns).collect(), want.collect())
    assert not a and not b


def test_status_counts_windowed_equals_batch(spark, small_dir, tmp):
    log = read_table(spark, small_dir, "job_events")
    root = run_in_two_sessions(spark, log, "job_events", S.hourly_status_counts, tmp)
    got = latest_by_key(spark, f"{root}/table", ["window_start", "status"])
    want = (joblog.distinct_events(log)
            .groupBy(F.window("ts", "1 hour").start.alias("window_start"), "status")
            .agg(F.count(F.lit(1)).alias("events")))
    a, b = diff(got.collect(), want.collect())
    assert not a and not b


def test_listings_upsert_stream_equals_batch(spark, small_dir, tmp):
    listings = read_table(spark, small_dir, "listings")
    root = run_in_two_sessions(spark, listings, "listings", S.listings_upsert, tmp)
    got = latest_by_key(spark, f"{root}/table", ["listing_id"])
    want = latest_versions(listings, "listing_id", "updated_at")
    key = ["listing_id", "updated_at", "versions"]
    a, b = diff(got.select(*key).collect(), want.select(*key).collect())
    assert not a and not b


def test_incremental_profile_equals_batch(spark, small_dir, tmp):
    listings = read_table(spark, small_dir, "listings")
    root = run_in_two_sessions(spark, listings, "listings",
                               S.incremental_profile_stream, tmp)
    got = latest_by_key(spark, f"{root}/table", ["column"])
    a, b = diff(got.collect(), summary_stats(listings).collect())
    assert not a and not b


def test_run_metrics_stream_equals_batch(spark, small_dir, tmp):
    runs = read_table(spark, small_dir, "job_runs")
    root = run_in_two_sessions(spark, runs, "job_runs", S.run_metrics_upsert, tmp)
    got = latest_by_key(spark, f"{root}/table", ["run_id"])
    want = scaling.scaling_metrics(runs).select(*got.columns)
    a, b = diff(got.collect(), want.collect())
    assert not a and not b


def test_late_runs_only_rescore_the_months_they_change(spark, tmp):
    schema = "run_id long, job_name string, nodes int, started_at timestamp, seconds double"

    def run(i, nodes, month, day, seconds, job="K-Means"):
        return i, job, nodes, datetime(2026, month, day, 12), seconds

    batches = [[run(1, 1, 1, 5, 100.0), run(2, 2, 1, 9, 50.0), run(3, 4, 2, 3, 20.0), run(4, 1, 3, 1, 60.0),
                run(5, 2, 3, 2, 30.0), run(6, 2, 5, 1, 20.0), run(7, 2, 2, 3, 5.0, "Statistics")],
               [run(8, 1, 2, 1, 80.0)],                         # late: a new baseline for February
               [run(9, 2, 6, 1, 10.0), run(10, 2, 1, 2, 9.0, "Statistics")]]
    source, root = tempfile.mkdtemp(dir=tmp), tempfile.mkdtemp(dir=tmp)
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{source}/job_runs-{i}.parquet")
        S.run_metrics_upsert(stream_of(spark, source, "job_runs", schema), root)
    scored = {b: {r.run_id: r.speedup for r in spark.read.parquet(f"{root}/table/batch_id={b}").collect()} for b in range(3)}
    assert scored[0] == {1: 1.0, 2: 2.0, 3: 5.0, 4: 1.0, 5: 2.0, 6: 3.0, 7: 0.0}
    # Up to March, which has the next baseline, and no other job.
    assert scored[1] == {8: 1.0, 3: 4.0, 4: 1.0, 5: 2.0}
    assert scored[2] == {9: 6.0, 10: 0.0, 7: 0.0}


def test_upload_lines_ingest_equals_batch(spark, small_dir, tmp):
    from tabsight.plans import upload_reports as U
    from tabsight.streaming.changes import latest_group
    lines = read_table(spark, small_dir, "upload_lines")
    uploads = read_table(spark, small_dir, "uploads")

    def start(source, root):
        S.upload_lines_ingest(source, uploads, root)

    root = run_in_two_sessions(spark, lines, "upload_lines", start, tmp)
    got = latest_group(spark, f"{root}/records", ["upload_id"]).where("record_no IS NOT NULL")
    want = (U.read_csv_records(spark, small_dir).withColumn("file_type", F.lit("csv"))
            .unionByName(U.read_tsv_records(spark, small_dir)
                         .withColumn("file_type", F.lit("txt"))))
    cols = ["upload_id", "file_type", "record_no", "fields"]
    a, b = diff(got.select(*cols).collect(), want.select(*cols).collect())
    assert not a and not b

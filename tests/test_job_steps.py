"""The service jobs' side effects: result CSV, JSON summary, status log."""

from __future__ import annotations

import glob
import json
import math
import tempfile

from pyspark.sql import functions as F

from tabsight.plans import listing_reports as L


def test_kmeans_assign_picks_the_nearest_result_centre(spark, small_dir):
    rows = L.kmeans_assign(spark, small_dir)
    centres = rows.select("cluster_id", "center_lat", "center_lon").distinct().collect()
    dists = [F.sqrt((F.col("lat") - c.center_lat) ** 2 + (F.col("lon") - c.center_lon) ** 2)
             for c in centres]
    nearest = F.least(*dists)
    bad = rows.where(F.abs(F.col("distance") - nearest) > 1e-9).count()
    assert bad == 0 and rows.count() > 0


def test_upload_steps_record_statuses(spark, small_dir):
    from tabsight.plans import upload_reports as U
    out = tempfile.mkdtemp(prefix="tabsight-uploads-")
    spark.conf.set("tabsight.output.dir", out)
    try:
        reg = U.upload_intake(spark, small_dir)
        n_jobs = reg.select("job_id").distinct().count()
        log = spark.read.parquet(f"{out}/intake/status")
        per_job = log.groupBy("job_id").agg(
            F.sort_array(F.collect_list(F.struct("ts", "status"))).alias("s"))
        assert per_job.count() == n_jobs
        assert all([x.status for x in r.s] == ["RECEIVED", "STORED"] for r in per_job.collect())
        result = U.upload_validation(spark, small_dir)
        failed = result.where("status = 'FAILED'").count()
        vlog = spark.read.parquet(f"{out}/validation/status")
        assert vlog.where("status = 'VALIDATING'").count() == result.count()
        errors = vlog.where("status = 'FAILED'").select(
            F.get_json_object("detail", "$.error").alias("e")).collect()
        assert len(errors) == failed and all(r.e for r in errors)
    finally:
        spark.conf.unset("tabsight.output.dir")


def test_quarantine_and_pdf_statistics_outputs(spark, small_dir):
    from tabsight.plans import upload_reports as U
    out = tempfile.mkdtemp(prefix="tabsight-outputs-")
    spark.conf.set("tabsight.output.dir", out)
    try:
        bad = U.quarantine_malformed_rows(spark, small_dir)
        good = spark.read.parquet(f"{out}/quarantine/parsed")
        everything = U.read_csv_records(spark, small_dir).count() + \
            U.read_tsv_records(spark, small_dir).count()
        assert bad.count() + good.count() == everything
        assert good.join(bad, ["upload_id", "record_no"]).count() == 0
        stats = U.pdf_descriptive_statistics(spark, small_dir)
        uploads = stats.count()
        assert len(glob.glob(f"{out}/pdf_statistics/stats_table/upload_id=*")) == uploads
        assert len(glob.glob(f"{out}/pdf_statistics/stats_summary/upload_id=*")) == uploads
        log = spark.read.parquet(f"{out}/pdf_statistics/status")
        assert log.where("status = 'RUNNING'").count() == log.where("status = 'FINISHED'").count()
    finally:
        spark.conf.unset("tabsight.output.dir")

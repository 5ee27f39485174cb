"""Reports over the job status log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabsight.operators import joblog
from tabsight.session import output_dir
from tabsight.sinks import upsert_table
from tabsight.sources.tables import read_table


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "job_events")


def job_status_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each job's current status, written to the status table."""
    cur = joblog.current_status(events(spark, data_dir))
    return upsert_table(spark, output_dir(spark, "job_status"), cur, ["job_id"], ["ts"])


def job_status_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each job's ordered status history without repeats."""
    return joblog.status_timeline(events(spark, data_dir))


def job_funnel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jobs per day and how many reached each status."""
    return joblog.daily_funnel(events(spark, data_dir))


def stuck_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jobs still RUNNING more than an hour before the log's newest entry."""
    return joblog.stuck_jobs(events(spark, data_dir))


def failed_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed jobs with error, file type and recovery."""
    return joblog.failed_jobs(events(spark, data_dir))


def status_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifecycle and delivery anomalies per job."""
    return joblog.status_anomalies(events(spark, data_dir))


def job_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload-to-ready and run-to-finish seconds per job."""
    return joblog.job_latency(events(spark, data_dir))


def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late status records per day and status, with the worst delay."""
    return joblog.late_events(events(spark, data_dir))

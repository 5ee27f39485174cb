"""Job status log analytics.

The log holds one record per status change of a job (RECEIVED, STORED,
VALIDATING, READY or FAILED, RUNNING, FINISHED) with the time it was set
(``ts``) and the time it reached the log (``arrived_at``).  Records can
arrive late, twice, or be redelivered; everything here is computed from the
distinct (job_id, status, ts, detail) events, so arrival order and repeats
do not change the answers.  All per-job work is a keyed aggregation with
map-side partial aggregation; jobs are small, bounded groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabsight.functions.columns import seconds_between, utc_date

# Lifecycle order of the statuses, used to break ties between equal times.
STATUS_ORDER = ["RECEIVED", "STORED", "VALIDATING", "FAILED", "READY",
                "RUNNING", "FINISHED"]

LATE_AFTER_SECONDS = 300


def status_rank(status: Column) -> Column:
    """Position of a status in the lifecycle (unknown statuses last)."""
    expr = F.lit(len(STATUS_ORDER))
    for i, name in reversed(list(enumerate(STATUS_ORDER))):
        expr = F.when(status == name, F.lit(i)).otherwise(expr)
    return expr


def distinct_events(log: DataFrame) -> DataFrame:
    """The distinct (job_id, status, ts, detail) events of the log."""
    return log.select("job_id", "status", "ts", "detail").distinct()


def status_timeline(log: DataFrame) -> DataFrame:
    """Each job's ordered status history: ``seq`` from 1 in ts order, ties
    by lifecycle order, then by detail (NULL first)."""
    ev = distinct_events(log).withColumn("__rank", status_rank(F.col("status")))
    w = Window.partitionBy("job_id").orderBy(
        "ts", "__rank", F.col("detail").asc_nulls_first())
    return ev.select("job_id", F.row_number().over(w).cast("int").alias("seq"),
                     "status", "ts", "detail")


def current_status(log: DataFrame) -> DataFrame:
    """One row per job: the current status (greatest ts, then the later
    lifecycle status, then the greater detail), its ts and detail, the
    number of distinct events and the latest arrival time."""
    per_event = (log.groupBy("job_id", "status", "ts", "detail")
                 .agg(F.max("arrived_at").alias("arrived_at")))
    order = F.struct("ts", status_rank(F.col("status")).alias("r"), "detail")
    latest = F.max_by(F.struct("status", "ts", "detail"), order)
    return (per_event.groupBy("job_id")
            .agg(latest.alias("cur"), F.count(F.lit(1)).alias("events"),
                 F.max("arrived_at").alias("last_arrived_at"))
            .select("job_id", "cur.status", "cur.ts", "cur.detail", "events",
                    "last_arrived_at"))


def daily_funnel(log: DataFrame) -> DataFrame:
    """Per day (UTC date of a job's first RECEIVED, else of its first
    event): jobs, and how many of them reached each status."""
    flags = [F.max(F.when(F.col("status") == s, 1).otherwise(0)).alias(s.lower())
             for s in STATUS_ORDER]
    per_job = log.groupBy("job_id").agg(
        F.min(F.when(F.col("status") == "RECEIVED", F.col("ts"))).alias("first_received"),
        F.min("ts").alias("first_ts"), *flags)
    day = utc_date(F.coalesce("first_received", "first_ts"))
    order = ["received", "stored", "validating", "ready", "failed", "running",
             "finished"]
    return (per_job.groupBy(day.alias("day"))
            .agg(F.count(F.lit(1)).alias("jobs"),
                 *[F.sum(s).cast("bigint").alias(s) for s in order]))


def stuck_jobs(log: DataFrame, older_than_seconds: int = 3600) -> DataFrame:
    """Jobs whose current status is RUNNING and was set more than
    ``older_than_seconds`` before the newest ts in the log."""
    as_of = log.agg(F.max("ts").alias("as_of")).first()["as_of"]
    cur = current_status(log).where(F.col("status") == "RUNNING")
    as_of_col = F.lit(as_of).cast("timestamp")
    waited = seconds_between(as_of_col, F.col("ts"))
    return (cur.where(waited > older_than_seconds)
            .select("job_id", F.col("ts").alias("running_since"),
                    F.get_json_object("detail", "$.job").alias("job"),
                    waited.alias("waited_seconds")))


def failed_jobs(log: DataFrame) -> DataFrame:
    """Jobs with a FAILED event: when they first failed, the error of that
    event, the file type recorded when stored, and whether a READY came at
    or after the failure."""
    st = F.col("status")
    failed = F.min(F.when(st == "FAILED", F.struct(
        F.col("ts"), F.get_json_object("detail", "$.error").isNull().alias("n"),
        F.get_json_object("detail", "$.error").alias("error"))))
    stored = F.min(F.when(st == "STORED", F.struct(
        F.col("ts"), F.get_json_object("detail", "$.file_type").isNull().alias("n"),
        F.get_json_object("detail", "$.file_type").alias("file_type"))))
    # Only three statuses matter; the filter reaches the Parquet scan.
    relevant = log.where(st.isin("FAILED", "STORED", "READY"))
    per_job = relevant.groupBy("job_id").agg(
        failed.alias("f"), stored.alias("s"),
        F.max(F.when(st == "READY", F.col("ts"))).alias("last_ready"))
    return (per_job.where(F.col("f").isNotNull())
            .select("job_id", F.col("f.ts").alias("failed_at"),
                    F.col("f.error").alias("error"),
                    F.col("s.file_type").alias("file_type"),
                    F.coalesce(F.col("last_ready") >= F.col("f.ts"), F.lit(False))
                    .alias("recovered")))


def job_latency(log: DataFrame) -> DataFrame:
    """Per job with a RECEIVED event: seconds from upload to READY/FAILED
    and from run start to finish (NULL when an end is missing)."""
    st = F.col("status")

    def first(cond: Column) -> Column:
        return F.min(F.when(cond, F.col("ts")))

    per_job = log.groupBy("job_id").agg(
        first(st == "RECEIVED").alias("rcv"),
        first(st.isin("READY", "FAILED")).alias("rdy"),
        first(st == "RUNNING").alias("run"),
        first(st == "FINISHED").alias("fin"))
    return (per_job.where(F.col("rcv").isNotNull())
            .select("job_id",
                    seconds_between(F.col("rdy"), F.col("rcv")).alias("ready_seconds"),
                    seconds_between(F.col("fin"), F.col("run")).alias("run_seconds")))


def _late(log: DataFrame) -> Column:
    return seconds_between(F.col("arrived_at"), F.col("ts")) > LATE_AFTER_SECONDS


def late_events(log: DataFrame) -> DataFrame:
    """Per (UTC day of ts, status): rows that reached the log more than five
    minutes late, and the worst delay in seconds."""
    delay = seconds_between(F.col("arrived_at"), F.col("ts"))
    return (log.where(_late(log))
            .groupBy(utc_date(F.col("ts")).alias("day"), "status")
            .agg(F.count(F.lit(1)).alias("late_rows"),
                 F.max(delay).alias("max_delay_seconds")))


def status_anomalies(log: DataFrame) -> DataFrame:
    """One row per (job_id, anomaly) that occurs, with its count:
    failed_then_ready, running_without_ready, finished_without_running,
    late_arrival and duplicate_delivery."""
    per_event = (log.groupBy("job_id", "status", "ts", "detail")
                 .agg(F.count(F.lit(1)).alias("copies"),
                      F.count_if(_late(log)).alias("late")))
    w = Window.partitionBy("job_id")
    st = F.col("status")

    def first(status: str) -> Column:
        return F.min(F.when(st == status, F.col("ts"))).over(w)

    def before(first_col: str) -> Column:
        return F.col(first_col).isNull() | (F.col(first_col) > F.col("ts"))

    ev = (per_event.withColumn("first_failed", first("FAILED"))
          .withColumn("first_ready", first("READY"))
          .withColumn("first_running", first("RUNNING")))
    per_job = ev.groupBy("job_id").agg(
        F.count_if((st == "READY") & (F.col("ts") >= F.col("first_failed")))
        .alias("failed_then_ready"),
        F.count_if((st == "RUNNING") & before("first_ready"))
        .alias("running_without_ready"),
        F.count_if((st == "FINISHED") & before("first_running"))
        .alias("finished_without_running"),
        F.sum("late").alias("late_arrival"),
        F.sum(F.col("copies") - 1).alias("duplicate_delivery"))
    names = ["failed_then_ready", "running_without_ready",
             "finished_without_running", "late_arrival", "duplicate_delivery"]
    pairs = F.array(*[F.struct(F.lit(n).alias("anomaly"),
                               F.col(n).cast("bigint").alias("n")) for n in names])
    return (per_job.select("job_id", F.inline(pairs))
            .where(F.col("n") > 0))

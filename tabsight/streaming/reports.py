"""Streaming reports: each reads its table as a file stream, keeps its state
in a checkpoint folder, writes keyed changes per micro-batch, and returns the
table's current content once the available input has been processed.

Checkpoints and change tables live under ``tabsight.stream.dir`` when set
(so a restarted stream resumes where it stopped), else under a fresh folder
below the session's checkpoint root.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsight.functions.columns import c, utc_date
from tabsight.operators import joblog, scaling
from tabsight.session import work_dir
from tabsight.sources import delimited as D
from tabsight.sources.tables import read_table, stream_table
from tabsight.streaming.changes import (
    changes, history_of, latest_by_key, latest_group, run_until_caught_up, write_batch)

# Stored upload lines are laid out in this many buckets of upload_id, so a
# batch re-reads only the buckets of the uploads it touched.
UPLOAD_BUCKETS = 1024


def stream_root(spark: SparkSession, name: str) -> str:
    base = spark.conf.get("tabsight.stream.dir", None)
    return f"{base.rstrip('/')}/{name}" if base else work_dir(spark, name)


def _start(df: DataFrame, root: str, handler, mode: str = "update"):
    return (df.writeStream.outputMode(mode).foreachBatch(handler)
            .option("checkpointLocation", f"{root}/checkpoint")
            .trigger(availableNow=True).start())


# -- listings -----------------------------------------------------------------

def listings_upsert(source: DataFrame, root: str) -> None:
    """Merge arriving listing rows into the keyed table at ``root/table``:
    each listing keeps its newest version (greatest ``updated_at``) and
    ``versions``, the number of distinct ``updated_at`` seen.  Exact repeats
    and older versions arriving late change nothing."""
    cols = source.columns
    latest = F.max_by(F.struct(*[c(n) for n in cols]), F.col("updated_at"))
    state = (source.dropDuplicates(["listing_id", "updated_at"])
             .groupBy("listing_id")
             .agg(latest.alias("row"), F.count(F.lit(1)).alias("versions")))

    def handler(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select(*[F.col("row")[n].alias(n) for n in cols], "versions"),
                    batch_id, f"{root}/table")

    run_until_caught_up(_start(state, root, handler))


def listings_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listings table kept current from a stream of listing rows."""
    root = stream_root(spark, "listings_upsert")
    listings_upsert(stream_table(spark, data_dir, "listings"), root)
    return latest_by_key(spark, f"{root}/table", ["listing_id"])


def incremental_profile_stream(source: DataFrame, root: str) -> None:
    """Running count, mean, sample stddev, min and max of every int, bigint,
    double and decimal column; the aggregates live in the state store, so
    old rows are never read again."""
    from pyspark.sql import types as T
    fields = [f for f in source.schema.fields
              if isinstance(f.dataType, (T.IntegerType, T.LongType, T.DoubleType,
                                         T.FloatType, T.DecimalType))]
    aggs = []
    for i, f in enumerate(fields):
        col = c(f.name)
        aggs += [F.count(col).alias(f"c{i}"), F.avg(col).cast("double").alias(f"m{i}"),
                 F.stddev_samp(col.cast("double")).alias(f"s{i}"),
                 F.min(col).cast("double").alias(f"lo{i}"),
                 F.max(col).cast("double").alias(f"hi{i}")]
    state = source.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(f.name).alias("column"),
                              F.col(f"c{i}").alias("count"), F.col(f"m{i}").alias("mean"),
                              F.col(f"s{i}").alias("stddev"), F.col(f"lo{i}").alias("min"),
                              F.col(f"hi{i}").alias("max"))
                     for i, f in enumerate(fields)])

    def handler(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select(F.inline(rows)), batch_id, f"{root}/table")

    run_until_caught_up(_start(state, root, handler, mode="complete"))


def incremental_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric column statistics of the listings kept current as rows
    arrive."""
    root = stream_root(spark, "incremental_profile")
    incremental_profile_stream(stream_table(spark, data_dir, "listings"), root)
    return latest_by_key(spark, f"{root}/table", ["column"])


# -- job status log -------------------------------------------------------------

def job_status_upsert(source: DataFrame, root: str) -> None:
    """Keep each job's current status in the keyed table at ``root/table``.

    One stateful aggregation per job: the current event (greatest ts, then
    later lifecycle status, then greater detail), the set of distinct events
    (a job has a handful) and the latest arrival.  No watermark: late rows
    are never dropped; repeated rows change nothing but the arrival time."""
    order = F.struct("ts", joblog.status_rank(F.col("status")).alias("r"), "detail")
    state = source.groupBy("job_id").agg(
        F.max_by(F.struct("status", "ts", "detail"), order).alias("cur"),
        F.collect_set(F.struct("status", "ts", "detail")).alias("__events"),
        F.max("arrived_at").alias("last_arrived_at"))

    def handler(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select("job_id", "cur.status", "cur.ts", "cur.detail",
                                 F.size("__events").cast("bigint").alias("events"),
                                 "last_arrived_at"),
                    batch_id, f"{root}/table")

    run_until_caught_up(_start(state, root, handler))


def job_status_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each job's current status maintained from the status log stream."""
    root = stream_root(spark, "job_status")
    job_status_upsert(stream_table(spark, data_dir, "job_events"), root)
    return latest_by_key(spark, f"{root}/table", ["job_id"])


def hourly_status_counts(source: DataFrame, root: str) -> None:
    """Distinct status events per hour of event time (UTC-aligned) and
    status.  Repeats are dropped by a stateful deduplication; without a
    watermark, late rows still count."""
    events = source.dropDuplicates(["job_id", "status", "ts", "detail"])
    state = events.groupBy(F.window("ts", "1 hour").alias("w"), "status").count()

    def handler(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select(F.col("w.start").alias("window_start"), "status",
                                 F.col("count").alias("events")),
                    batch_id, f"{root}/table")

    run_until_caught_up(_start(state, root, handler))


def status_counts_windowed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status events per hour of event time from the status log stream."""
    root = stream_root(spark, "status_counts")
    hourly_status_counts(stream_table(spark, data_dir, "job_events"), root)
    return latest_by_key(spark, f"{root}/table", ["window_start", "status"])


# -- run records ------------------------------------------------------------------

def run_metrics_upsert(source: DataFrame, root: str) -> None:
    """Score runs as they arrive.

    Each job's baselines are kept as state: for every month, its last one-node
    run.  A new run changes scores only from its own place on up to the next
    baseline.  So a batch reads, per job, the months from its first new run to
    the first later month with a baseline, starts from the last baseline
    before them and writes those months' scores anew, keyed by run_id.  Runs
    (``root/runs``), scores (``root/table``) and state (``root/baselines``) are
    written per batch, so a batch that is replayed replaces its own output."""
    spark = source.sparkSession
    point = F.struct("started_at", "run_id")

    def handler(batch: DataFrame, batch_id: int) -> None:
        dated = batch.withColumn("month", F.trunc(utc_date(F.col("started_at")), "month"))
        write_batch(dated, batch_id, f"{root}/runs", partition_by=["job_name", "month"])
        spans = dated.groupBy("job_name").agg(F.min("month").alias("first"), F.max("month").alias("last"))
        state = latest_by_key(spark, f"{root}/baselines", ["job_name", "month"],
                              "job_name string, month date, seconds double")
        later, earlier = F.col("month") > F.col("last"), F.col("month") < F.col("first")
        spans = spans.join(state, "job_name", "left").groupBy("job_name", "first").agg(
            F.min(F.when(later, F.col("month"))).alias("until"),
            F.max_by(F.when(earlier, F.col("seconds")), F.when(earlier, F.col("month"))).alias("prior_baseline")).collect()
        if not spans:
            return
        # Literal conditions on the folders' columns, so that Spark lists and
        # reads only these months.
        wanted = reduce(or_, [
            (F.col("job_name") == r["job_name"]) & (F.col("month") >= F.lit(r["first"]))
            & (F.lit(True) if r["until"] is None else F.col("month") <= F.lit(r["until"])) for r in spans])
        runs = changes(spark, f"{root}/runs").where(wanted).drop("batch_id")
        prior = spark.createDataFrame([(r["job_name"], r["prior_baseline"]) for r in spans],
                                      "job_name string, prior_baseline double")
        scored = scaling.scaling_metrics(runs, prior=prior)
        write_batch(scored.select("run_id", "job_name", "nodes", "seconds", "speedup",
                                  "efficiency"), batch_id, f"{root}/table")
        write_batch(runs.where("nodes = 1 AND seconds IS NOT NULL").groupBy("job_name", "month")
                    .agg(F.max_by("seconds", point).alias("seconds")), batch_id, f"{root}/baselines")

    run_until_caught_up(_start(source, root, handler, mode="append"))


def run_metrics_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speedup and efficiency of runs scored as run records arrive."""
    root = stream_root(spark, "run_metrics")
    run_metrics_upsert(stream_table(spark, data_dir, "job_runs"), root)
    return latest_by_key(spark, f"{root}/table", ["run_id"])


# -- upload lines -----------------------------------------------------------------

def upload_lines_ingest(source: DataFrame, uploads: DataFrame, root: str) -> None:
    """Parse delimited upload lines as they arrive.  Lines are appended to
    the line history per batch (laid out by upload bucket); every upload
    touched by a batch is parsed again from its lines, reading only the
    touched buckets, and its records (and quarantined records) replace
    the upload's earlier output, so a record appears once all its lines are
    present and repeated lines add nothing."""
    spark = source.sparkSession
    from tabsight.operators.uploads import upload_intake
    intake = upload_intake(uploads)

    def handler(batch: DataFrame, batch_id: int) -> None:
        bucketed = batch.withColumn("bucket", F.pmod(F.col("upload_id"), F.lit(UPLOAD_BUCKETS)))
        # Each task sorts its lines by bucket: it gets few buckets, and of a
        # huge upload only some blocks.
        block = (F.col("line_no") / D.LINES_PER_CHUNK).cast("long")
        write_batch(D.spread(bucketed, "bucket", block), batch_id, f"{root}/lines", partition_by="bucket")
        buckets = [r[0] for r in bucketed.select("bucket").distinct().collect()]
        history = history_of(spark, f"{root}/lines", "bucket", buckets).drop("bucket")
        touched = batch.select("upload_id").distinct()
        recs = D.records(D.delimited_lines(intake.join(touched, "upload_id", "left_semi"), history))
        aligned = D.aligned_records(recs)
        # One marker row per touched upload (record_no NULL): the batch then
        # replaces the upload's earlier output even when no record remains.
        markers = touched.select("upload_id", F.lit(None).cast("string").alias("file_type"),
                                 F.lit(None).cast("bigint").alias("record_no"),
                                 F.lit(None).cast("array<string>").alias("fields"))
        write_batch(aligned.select("upload_id", "file_type", "record_no", "fields")
                    .unionByName(markers), batch_id, f"{root}/records")
        bad = D.malformed_records(recs)
        write_batch(bad.unionByName(touched.select(
            "upload_id", *[F.lit(None).cast(t).alias(n) for n, t in
                           [("record_no", "bigint"), ("reason", "string"),
                            ("n_fields", "int"), ("n_header", "int"), ("raw", "string")]])),
            batch_id, f"{root}/quarantine")

    run_until_caught_up(_start(source, root, handler, mode="append"))


def upload_lines_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """CSV and TSV records parsed from the stream of stored lines."""
    root = stream_root(spark, "upload_ingest")
    upload_lines_ingest(stream_table(spark, data_dir, "upload_lines"),
                        read_table(spark, data_dir, "uploads"), root)
    records = latest_group(spark, f"{root}/records", ["upload_id"],
                           "upload_id bigint, file_type string, record_no bigint, "
                           "fields array<string>")
    return records.where(F.col("record_no").isNotNull())

"""Speedup and efficiency of analysis runs against one-node baselines.

A one-node run of a job sets that job's baseline; every later multi-node run
of the job is compared with the latest earlier baseline:
speedup = baseline seconds / run seconds, efficiency = speedup / nodes.
Missing baselines, zero baselines, non-positive or missing durations score
0.0 instead of NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabsight.functions.columns import utc_date
from tabsight.functions.scan import running_last


def scaling_metrics(runs: DataFrame, keys: tuple[str, ...] = ("job_name",),
                    order: tuple[str, ...] = ("started_at", "run_id"),
                    nodes: str = "nodes", seconds: str = "seconds",
                    chunk_by: str = "started_at",
                    prior: DataFrame | None = None) -> DataFrame:
    """Add ``speedup`` and ``efficiency`` to every run.

    Runs are ordered within ``keys`` by ``order``.  The running baseline is a
    chunked ordered scan (chunks are days of ``chunk_by``), so a job with a
    huge number of runs is still scanned in parallel.  ``prior`` (``keys``
    plus ``prior_baseline``) gives the baseline in force before the first of
    ``runs``, for scoring only the later part of a run history."""
    secs = F.col(seconds)
    is_base = (F.col(nodes) == 1) & secs.isNotNull()
    rows = runs.withColumn("__day", utc_date(F.col(chunk_by)))
    scanned = running_last(rows, list(keys), "__day", list(order),
                           F.when(is_base, secs), "__baseline", inclusive=False)
    if prior is not None:
        scanned = (scanned.join(prior, list(keys), "left")
                   .withColumn("__baseline", F.coalesce("__baseline", "prior_baseline"))
                   .drop("prior_baseline"))
    base = F.col("__baseline")
    speedup = (F.when(secs.isNull(), 0.0)
               .when(F.col(nodes) == 1, 1.0)
               .when(base.isNull() | (base == 0) | (secs <= 0), 0.0)
               .otherwise(base / secs))
    scored = scanned.withColumn("speedup", speedup.cast("double"))
    efficiency = (F.when(secs.isNull(), 0.0).when(F.col(nodes) == 1, 1.0)
                  .when(F.col("speedup") == 0, 0.0)
                  .otherwise(F.col("speedup") / F.col(nodes)))
    return (scored.withColumn("efficiency", efficiency.cast("double"))
            .drop("__day", "__baseline"))


def speedup_summary(scored: DataFrame) -> DataFrame:
    """Per (job_name, nodes): run count, finished runs, mean seconds, and
    mean speedup and efficiency over runs that scored above 0."""
    pos = F.col("speedup") > 0
    return scored.groupBy("job_name", "nodes").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count("seconds").alias("finished"),
        F.avg("seconds").alias("mean_seconds"),
        F.avg(F.when(pos, F.col("speedup"))).alias("mean_speedup"),
        F.avg(F.when(pos, F.col("efficiency"))).alias("mean_efficiency"))


def current_baselines(runs: DataFrame) -> DataFrame:
    """Each job's current baseline: its latest one-node run with a duration
    (ordered by started_at, then run_id).  A plain keyed max, so the
    aggregation is partial on the map side."""
    base = runs.where((F.col("nodes") == 1) & F.col("seconds").isNotNull())
    latest = F.max_by(F.struct("run_id", "started_at", "seconds"),
                      F.struct("started_at", "run_id"))
    return (base.groupBy("job_name").agg(latest.alias("b"))
            .select("job_name", "b.run_id", "b.started_at",
                    F.col("b.seconds").alias("baseline_seconds")))

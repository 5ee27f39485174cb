"""Writing job results.

* ``write_result_csv``   – a result table as a CSV folder with a header; list
  and struct columns are written as JSON text (the CSV writer has no lists).
* ``write_summary_json`` – a job's parameters, scalar results and timings as
  one JSON record, non-ASCII text unescaped.
* ``record_status``      – append a job status (RUNNING, FINISHED, ...) to
  the status log table; the current status of a job is its latest entry.
* ``run_timer``          – time a job and score it against the latest
  one-node run of the same job kept in the run log.
"""

from __future__ import annotations

import datetime as dt
import json
import time
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabsight.operators.scaling import scaling_metrics


def _flatten_for_csv(df: DataFrame) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        col = F.col("`" + f.name + "`")
        if isinstance(f.dataType, (T.ArrayType, T.StructType, T.MapType)):
            col = F.to_json(col)
        cols.append(col.alias(f.name))
    return df.select(*cols)


def write_result_csv(df: DataFrame, out_dir: str, run_id: str, name: str) -> str:
    """Write ``df`` as CSV with a header to ``<out_dir>/<run_id>_<name>``."""
    path = f"{out_dir.rstrip('/')}/{run_id}_{name}"
    (_flatten_for_csv(df).write.mode("overwrite")
     .option("header", True).option("escape", '"').csv(path))
    return path


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Write ``df`` as a Parquet table."""
    df.write.mode(mode).parquet(path)
    return path


def write_summary_json(spark: SparkSession, summary: dict, out_dir: str,
                       run_id: str, name: str) -> str:
    """Write one JSON record with the job's summary fields."""
    path = f"{out_dir.rstrip('/')}/{run_id}_{name}"
    text = json.dumps(summary, ensure_ascii=False, default=str)
    (spark.createDataFrame([(text,)], "value string").coalesce(1)
     .write.mode("overwrite").text(path))
    return path


_STATUS_SCHEMA = "job_id string, status string, ts timestamp, detail string"


def record_status(spark: SparkSession, status_dir: str, job_id: str,
                  status: str, detail: dict | None = None) -> None:
    """Append one status entry for ``job_id`` to the status log table."""
    now = dt.datetime.now(dt.timezone.utc)
    text = json.dumps(detail, ensure_ascii=False, default=str) if detail else None
    (spark.createDataFrame([(job_id, status, now, text)], _STATUS_SCHEMA)
     .write.mode("append").parquet(status_dir))


def record_statuses(jobs: DataFrame, status_dir: str, status: str,
                    detail=None) -> None:
    """Append a status entry for every job of ``jobs`` (column ``job_id``);
    ``detail`` is an optional column of JSON text."""
    detail_col = detail if detail is not None else F.lit(None).cast("string")
    (jobs.select("job_id", F.lit(status).alias("status"),
                 F.current_timestamp().alias("ts"), detail_col.alias("detail"))
     .write.mode("append").parquet(status_dir))


_RUN_SCHEMA = "job_name string, nodes int, started_at timestamp, seconds double"


@contextmanager
def run_timer(spark: SparkSession, runs_dir: str, job_name: str, nodes: int):
    """Time the body and yield a dict that gets ``seconds``, ``speedup`` and
    ``efficiency`` once the body has finished.  A one-node run becomes the
    job's baseline; other runs are compared with the latest earlier one."""
    result: dict = {"nodes_setting": nodes}
    started = dt.datetime.now(dt.timezone.utc)
    t0 = time.perf_counter()
    yield result
    seconds = time.perf_counter() - t0
    (spark.createDataFrame([(job_name, nodes, started, seconds)], _RUN_SCHEMA)
     .write.mode("append").parquet(runs_dir))
    runs = spark.read.parquet(runs_dir).where(F.col("job_name") == job_name)
    scored = scaling_metrics(runs, order=("started_at",))
    score = scored.where(F.col("started_at") == F.lit(started)).first()
    result.update(execution_time_sec=seconds, speedup=score["speedup"],
                  efficiency=score["efficiency"])


def _versions(spark: SparkSession, path: str) -> list[str]:
    """Complete versions of a table kept by ``upsert_table``, oldest first."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    done = fs.globStatus(spark._jvm.org.apache.hadoop.fs.Path(path, "v*/_SUCCESS"))
    return sorted(f.getPath().getParent().toString() for f in done or [])


def upsert_table(spark: SparkSession, path: str, fresh: DataFrame, keys: list[str],
                 order: list[str]) -> DataFrame:
    """Merge ``fresh`` into the table kept under ``path``: per key, the row
    with the greatest ``order`` wins (fresh rows win ties).

    Every merge writes a new version beside the old one and returns it.  A
    version counts once it is complete, so a crash loses nothing.  Rows whose
    columns differ from the table's are refused."""
    versions = _versions(spark, path)
    merged = fresh
    if versions:
        old = spark.read.parquet(versions[-1])
        if dict(old.dtypes) != dict(fresh.dtypes):
            raise ValueError(f"columns {fresh.dtypes} don't match the table's {old.dtypes}")
        cols = fresh.columns
        both = (old.withColumn("__fresh", F.lit(0))
                .unionByName(fresh.withColumn("__fresh", F.lit(1))))
        win = F.max_by(F.struct(*cols), F.struct(*[F.col(o) for o in order], "__fresh"))
        merged = both.groupBy(*keys).agg(win.alias("__row")).select("__row.*")
    number = int(versions[-1].rsplit("/v", 1)[1]) + 1 if versions else 1
    version = f"{path.rstrip('/')}/v{number:010d}"
    merged.write.mode("overwrite").parquet(version)
    return spark.read.parquet(version)

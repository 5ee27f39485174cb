"""Session helpers: recommended settings and the shared working folder."""

from __future__ import annotations

import contextlib
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the library is tuned for.  Callers own their session; these are
# what tests and benchmarks apply and what a cluster deployment should carry.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
}


# Additional settings for a large cluster reading tens of terabytes: many
# shuffle partitions that adaptive execution coalesces to about 256 MB each,
# input splits of 256 MB, skew-join splitting of partitions over 1 GB, and
# RocksDB-backed streaming state (state lives on local disk, not the heap).
CLUSTER_CONF = {
    **RECOMMENDED_CONF,
    "spark.sql.shuffle.partitions": "20000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1g",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_local_session(cores: int = 8, app: str = "tabsight",
                        shuffle_partitions: int | None = None) -> SparkSession:
    """A local session with the recommended settings (tests, benchmarks)."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions",
                       str(shuffle_partitions or cores)))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir``, set when the session is built,
    or else from the SparkContext's checkpoint directory.  Only a local-mode
    session without either gets a fresh folder of its own; a cluster session
    must name a shared folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "build the session with spark.checkpoint.dir set to a folder "
            "shared by all executors")
    root = tempfile.mkdtemp(prefix="tabsight-")
    sc.setCheckpointDir(root)
    return root


# Intermediate tables written by this process and not yet removed.
_work_paths: list[str] = []


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique path under the checkpoint root for one run's output.
    Spark creates it when it writes there."""
    path = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    _work_paths.append(path)
    return path


def remove_work_tables(spark: SparkSession, since: int = 0) -> None:
    """Remove the intermediate tables that this process has written, from the
    ``since``-th on.  Call it once the results built on them are written."""
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    while len(_work_paths) > since:
        path = jvm.org.apache.hadoop.fs.Path(_work_paths.pop())
        path.getFileSystem(conf).delete(path, True)


@contextlib.contextmanager
def temporary_tables(spark: SparkSession):
    """Remove on leaving the block the intermediate tables written inside it:
    write the block's results before it ends."""
    since = len(_work_paths)
    try:
        yield
    finally:
        remove_work_tables(spark, since)


def materialize_alone(spark: SparkSession, make, name: str):
    """``materialize`` the table that ``make()`` returns, then remove the
    intermediate tables written while it was made, and the shuffle files:
    Spark deletes those once the JVM has collected the plans they belong to."""
    path = work_dir(spark, name)
    with temporary_tables(spark):
        df = make()
        df.write.parquet(path)
    spark._jvm.System.gc()
    return spark.read.schema(df.schema).parquet(path)


def output_dir(spark: SparkSession, name: str) -> str:
    """Where report results are written: ``tabsight.output.dir`` if set,
    else a fresh folder under the checkpoint root, which is kept."""
    base = (spark.conf.get("tabsight.output.dir", None)
            or f"{checkpoint_root(spark)}/out-{uuid.uuid4().hex[:12]}")
    return f"{base.rstrip('/')}/{name}"


def materialize(df, name: str):
    """Write ``df`` once as a Parquet table in a new folder under the
    checkpoint root and return it read back: later branches read the table
    instead of recomputing the lineage, and lost executors cost nothing.
    The table stays until ``remove_work_tables`` or the end of the enclosing
    ``temporary_tables`` block."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

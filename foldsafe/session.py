"""Spark session defaults and the shared output folder used by jobs that persist results."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Rows a partition holds at least and at most when a table is dealt out for model fits.
LEAST_SPREAD_ROWS, MOST_SPREAD_ROWS = 25_000, 500_000


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "foldsafe") -> SparkSession:
    """A session with the settings every job here assumes: AQE on, UTC, UI off."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir). Only a local-mode
    session with none configured gets a fresh private folder, so that lineage can still be cut.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = sc.getConf().get("spark.checkpoint.dir", None)
    if not conf:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
        conf = tempfile.mkdtemp(prefix="foldsafe-ckpt-")
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir()


def spread(rows: DataFrame, count: int, key: str = "id") -> DataFrame:
    """Checkpoint rows that many passes will read, dealt evenly over the cluster's cores.

    Adaptive execution joins partitions by their compressed size, which can leave millions of rows to a
    few tasks; a model fit would then keep a few cores busy in every one of its hundreds of passes.
    A small table stays as it lies, in its own order.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    busy = min(2 * spark.sparkContext.defaultParallelism, count // LEAST_SPREAD_ROWS)
    partitions = max(busy, count // MOST_SPREAD_ROWS)
    return (rows.repartition(partitions, key).sortWithinPartitions(key) if partitions > 1 else rows).checkpoint()


def output_root(spark: SparkSession) -> str:
    """Folder for written tables: ``spark.foldsafe.outputDir`` if set, else beside the checkpoints."""
    configured = spark.conf.get("spark.foldsafe.outputDir", None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_root(spark).rstrip("/") + "/foldsafe-output"


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of a job: written once, never reused."""
    return f"{output_root(spark)}/{name}/run-{uuid.uuid4().hex}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python-side file checks work on local folders."""
    if path.startswith("file:"):
        path = path[5:]
        while path.startswith("//"):
            path = path[1:]
    return path


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, through Hadoop's file system so it works on any store."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))

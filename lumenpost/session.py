"""Spark session settings and the shared working folder.

Every job in this package runs on one ``SparkSession``.  Times are UTC
throughout: capture clocks, upload epochs and the date partitions derived from
them must not depend on the host's zone, so :func:`use_utc` pins the session
zone before a job builds its plan.

Jobs that write intermediate or output tables take a folder under the cluster's
shared checkpoint folder (``spark.checkpoint.dir``).  That setting is read from
the session; only a local session without one gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

UTC = "UTC"


def build_session(master: str = "local[*]", app_name: str = "lumenpost",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    Adaptive execution is on so that shuffle partition counts, join strategies
    and skewed partitions are re-planned from runtime sizes.  Streaming state
    is kept in RocksDB, off the JVM heap.  The web UI is off.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.session.timeZone", UTC)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC; every date and hour here is a UTC one."""
    spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


#: What opening a file counts for, in bytes, when Spark deals files out to tasks.
OPEN_COST = 64 * 1024


def list_in_few_tasks(spark: SparkSession) -> SparkSession:
    """Let each task list many folders, and read many small files.

    Spark otherwise starts a listing task for every folder or file, up to 10,000
    of them, and again for each micro-batch of a stream; starting one takes far
    longer than listing a small folder.  When reading, it counts every file as
    4 MB more than it holds, so that a task gets a few dozen small files at most.
    """
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism",
                   str(4 * spark.sparkContext.defaultParallelism))
    spark.conf.set("spark.sql.files.openCostInBytes", str(OPEN_COST))
    return spark


@contextmanager
def partitions_by_cores(spark: SparkSession) -> Iterator[None]:
    """Streams started within have at most four shuffle partitions for each core.

    Every micro-batch starts a task for each partition and commits its state,
    however few rows it brings; Spark's usual 200 partitions take far longer
    than the rows of a small batch.  A stream keeps the settings it started with.
    """
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, str(min(int(before), 4 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from ``SparkContext.getCheckpointDir()`` or ``spark.checkpoint.dir``.
    A local session with neither gets a new folder so that tests can run;
    a cluster session without one is an error, since a machine-local folder
    would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="lumenpost-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder for one job's outputs under the shared folder."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/lumenpost/{purpose}/{uuid.uuid4().hex}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so local folders can be handled by the OS."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def is_local_fs(path: str) -> bool:
    return path.startswith("/") or path.startswith("file:") or os.path.isabs(path)

"""Session helpers: building a session and choosing shared working folders."""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings that suit every job in the package: AQE re-plans joins and
# partition counts at run time from real sizes, and splits skewed partitions.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "idolake",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the package defaults.

    On a cluster, leave ``master`` unset so spark-submit decides.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only when neither is set in a local session, as in tests, a fresh folder
    is made and registered, so later calls agree on it.  On a cluster, whose
    machines do not share a temporary folder, a missing setting is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured:
        if not (sc.master or "").startswith("local[") and sc.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="idolake-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint root for one run of a job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/idolake-work/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint root and read it back: the
    result has a short lineage and survives a lost executor."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


FIRST_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
ROWS_PER_PARTITION = 100_000
_jobs: list[int] = []
_before: list[str | None] = []
_lock = threading.Lock()


def shuffle_partitions(spark: SparkSession) -> int:
    """The number of partitions that a shuffle planned now begins with."""
    return int(spark.conf.get(FIRST_PARTITIONS, None) or spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def shuffles_for(*inputs: DataFrame) -> Iterator[None]:
    """Let the shuffles of a job that reads ``inputs`` begin with a partition for
    every ``ROWS_PER_PARTITION`` rows of the largest one, so that a task's share does
    not grow with the tables.  AQE merges small partitions again.

    The setting is the session's: jobs that run at once share the largest number,
    and the last to end puts the old value back."""
    spark = inputs[0].sparkSession
    wanted = max(df.count() for df in inputs) // ROWS_PER_PARTITION + 1
    with _lock:
        if not _jobs:
            _before[:] = [spark.conf.get(FIRST_PARTITIONS, None)]
        _jobs.append(wanted)
        spark.conf.set(FIRST_PARTITIONS, str(max(shuffle_partitions(spark), wanted)))
    try:
        yield
    finally:
        with _lock:
            _jobs.remove(wanted)
            if not _jobs and _before[0] is None:
                spark.conf.unset(FIRST_PARTITIONS)
            elif not _jobs:
                spark.conf.set(FIRST_PARTITIONS, _before[0])


def local_path(path: str) -> str | None:
    """The local file-system path of ``path`` when it is local, else None."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
        return path
    if "://" in path:
        return None
    return os.path.abspath(path)

"""Session helpers: a local session for tests and benchmarks, and job folders.

Persisted job state (checkpoints, merge targets, saved models, stream
progress) lives under the folder the cluster names in ``spark.checkpoint.dir``
so that it survives the loss of any executor.  Only when that setting is
absent (a laptop or a unit test) is a fresh local folder created and set.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession


#: Where ``materialize`` notes the folders it writes, if the job at work deletes them.
_noted: ContextVar[list[str] | None] = ContextVar("noted", default=None)


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "orderlens") -> SparkSession:
    """A local session configured the way the jobs expect (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    In local mode a fresh local folder is set if there is none.  On a cluster
    that is an error, since executors could not read each other's files there.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        # spark.checkpoint.dir is a core setting that a running session cannot
        # change, so the fallback folder is handed to the SparkContext instead.
        root = tempfile.mkdtemp(prefix="orderlens-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def job_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the checkpoint root."""
    path = os.path.join(checkpoint_root(spark), "orderlens", f"{job}-{uuid.uuid4().hex[:12]}")
    return path


def materialize(df):
    """Write ``df`` once to the shared checkpoint folder and continue from the copy.

    Used where a costly plan feeds several later passes (levels, shares and
    ranges of the model table): each pass then scans the written copy instead
    of recomputing the joins, and the lineage is cut, so a lost executor only
    costs the re-read of its own blocks.

    The copy is a Parquet table rather than an RDD checkpoint: an eager
    checkpoint of an uncached plan computes it twice (once for the action,
    once for the checkpoint write), while the table is written in one pass
    and later reads prune columns and push filters into its scan.
    """
    path = job_folder(df.sparkSession, "materialized")
    if (noted := _noted.get()) is not None:
        noted.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def noted_copies(paths: list[str]) -> Iterator[list[str]]:
    """Within the block, ``paths`` takes the folder of every copy that :func:`materialize` writes."""
    before = _noted.set(paths)
    try:
        yield paths
    finally:
        _noted.reset(before)


def delete_copies(spark: SparkSession, paths: list[str]) -> None:
    """Delete copies noted by :func:`noted_copies` and empty the list; no table that reads them can be used afterwards."""
    while paths:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(paths.pop())
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)

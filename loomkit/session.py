"""Session-level helpers: where jobs write their tables and models.

Jobs that write tables, models or streaming checkpoints put them under the
shared folder the cluster names in ``spark.checkpoint.dir``.  Only a local
session with no such setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  A
    local session without one gets a new temporary folder; a cluster session
    without one is an error, since machine-local folders are not shared.
    """
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; jobs need a folder shared by all executors"
        )
    folder = tempfile.mkdtemp(prefix="loomkit-")
    spark.sparkContext.setCheckpointDir(folder)
    spark.conf.set(CHECKPOINT_DIR_KEY, folder)
    return folder


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, not yet existing folder for one run of ``job``."""
    return f"{shared_dir(spark)}/loomkit-runs/{job}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str | None:
    """The local file-system path for ``path``, or None for remote storage."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
        return path
    if "://" in path:
        return None
    return path


def _on_storage(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and the path on it."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def storage_path(spark: SparkSession, path: str) -> tuple[str, bool]:
    """The absolute path on its file system, without scheme and host, and whether it is a
    folder."""
    fs, hadoop_path = _on_storage(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath(), fs.getFileStatus(hadoop_path).isDirectory()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and those above it where they are missing."""
    fs, hadoop_path = _on_storage(spark, path)
    fs.mkdirs(hadoop_path)


def is_single_file(path: str) -> bool:
    local = local_path(path)
    return local is not None and os.path.isfile(local)


def run_concurrently(*actions: Callable[[], Any], max_workers: int = 4) -> list[Any]:
    """Run independent Spark actions from a few driver threads and return
    their results in order; their jobs then share the cluster instead of
    waiting for each other.  The first error is raised."""
    if len(actions) <= 1:
        return [a() for a in actions]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(actions))) as pool:
        futures = [pool.submit(a) for a in actions]
        return [f.result() for f in futures]

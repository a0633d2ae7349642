"""Session settings and the shared work folder.

All time logic assumes instants are stored as UTC ``TIMESTAMP`` values; local
wall-clock time is derived with a fixed offset and kept as ``TIMESTAMP_NTZ``.
The column expressions are written to be independent of the session zone, but
the session zone is still pinned to UTC so that printed timestamps read as
stored.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable
from typing import Any

from pyspark import InheritableThread
from pyspark.sql import SparkSession

# Settings every job relies on: UTC session clock, adaptive execution with
# partition coalescing and skew-join splitting (one track or listener can hold
# a large share of all plays).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "encore",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for reliable checkpoints and written scratch tables.

    On a cluster this is the folder named by ``spark.checkpoint.dir`` (or set
    with ``SparkContext.setCheckpointDir``).  Only a local-mode session without
    one gets a fresh temporary folder, so that tests and single-machine runs
    work out of the box.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs need a shared folder "
                "for checkpoints and staged tables")
        root = tempfile.mkdtemp(prefix="encore-ckpt-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    elif sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root."""
    root = checkpoint_root(spark)
    path = join_path(root, f"{purpose}-{uuid.uuid4().hex[:12]}")
    if "://" not in path or path.startswith("file:"):
        os.makedirs(strip_file_scheme(path), exist_ok=True)
    return path


def run_together(spark: SparkSession, jobs: dict[str, Callable[[], Any]]) -> dict[str, tuple[Any, Exception | None]]:
    """Run jobs that don't depend on each other at the same time.

    Small jobs wait for planning and scheduling more than they compute, so they
    take about as long together as the longest alone.  All jobs end before this
    returns each one's result and error.
    """
    ended: dict[str, tuple[Any, Exception | None]] = {}

    def run(name: str) -> None:
        try:
            ended[name] = jobs[name](), None
        except Exception as error:
            ended[name] = None, error

    threads = [InheritableThread(target=run, args=(name,), session=spark) for name in jobs]
    for thread in threads:
        thread.start()
    for thread in threads:
        thread.join()
    return {name: ended[name] for name in jobs}


def all_together(spark: SparkSession, *jobs: Callable[[], Any]) -> list:
    """Results of jobs that run at the same time; raises the first one's error."""
    ended = run_together(spark, {str(i): job for i, job in enumerate(jobs)}).values()
    for _, error in ended:
        if error is not None:
            raise error
    return [result for result, _ in ended]


def strip_file_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def join_path(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/")] + [p.strip("/") for p in parts])

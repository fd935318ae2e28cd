"""Session helpers: time zone and shared working folders."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> SparkSession:
    """All stored times are UTC instants; day, week and minute keys are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def tasks_kept_apart(spark: SparkSession) -> AbstractContextManager[None]:
    """Write many small files from all tasks: inside, tasks with little data are not merged into one."""
    return _setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false")


def folders_listed_together(spark: SparkSession) -> AbstractContextManager[None]:
    """Open tables of many folders: inside, each task lists a share of the folders, where Spark would start up to 10,000 tasks."""
    return _setting(spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", str(4 * spark.sparkContext.defaultParallelism))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting points at shared storage and is only read.  When
    it is unset (a local session), a private folder is created and set, so the
    same code also runs on a laptop.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root and not spark.sparkContext.master.startswith("local"):
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
    if not root:
        root = tempfile.mkdtemp(prefix="launchpulse-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd"))
    return root


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run's outputs."""
    return os.path.join(checkpoint_root(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")

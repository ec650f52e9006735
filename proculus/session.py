"""Spark session settings for the warehouse jobs and the shared work folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

#: Settings every job relies on: UTC dates, adaptive execution with skew
#: splitting, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "proculus",
                  shuffle_partitions: int | None = None, conf: dict | None = None) -> SparkSession:
    """A session with the warehouse defaults; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The folder every executor can reach for written tables and stream progress.

    The cluster names it in ``spark.checkpoint.dir``.  Without that setting a
    session on one machine uses the SQL warehouse folder; a cluster has no safe
    default, so there it is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``checkpoint()`` at the shared folder when the session has no checkpoint folder yet."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    target = f"{shared_root(spark)}/checkpoints"
    spark.sparkContext.setCheckpointDir(target)
    return spark.sparkContext.getCheckpointDir()


@contextmanager
def small_batches(spark: SparkSession, size: str = "4m") -> Iterator[None]:
    """While this holds, tasks hand rows to Python in Arrow batches of about this many bytes, which bounds the workers' memory.

    It counts for jobs that run inside, not for plans that run later.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, size)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def new_run_id() -> str:
    """A unique id for the folders one run writes."""
    return uuid.uuid4().hex[:16]

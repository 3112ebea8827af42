"""Session settings and shared storage locations.

Every job calls :func:`prepare` first: results depend on the session time zone
(trip times are UTC wall-clock values), so each job pins it rather than trusting
whoever built the session.
"""

from __future__ import annotations

import hashlib
import os
import threading
from contextlib import contextmanager

from pyspark.sql import SparkSession

LAKE_DIR_CONF = "fareline.lake.dir"

_SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Rows go to Python in batches of this size, so that long texts don't fill a worker's memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4194304b",
}

_locks: dict[str, threading.Lock] = {}
_locks_guard = threading.Lock()


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings the jobs rely on; returns the same session."""
    for key, value in _SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    checkpoint_dir(spark)
    return spark


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]):
    """Apply SQL settings for the duration of a block, then restore them."""
    previous = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield spark
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def _warehouse_dir(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster.

    Only when the session names none (a bare local session) is one placed under
    the warehouse folder, which is shared storage on a cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    target = configured or _warehouse_dir(spark).rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def lake_dir(spark: SparkSession) -> str:
    """Root folder for tables the jobs write.

    ``fareline.lake.dir`` wins; otherwise a folder beside the shared checkpoint
    folder is used.
    """
    configured = spark.conf.get(LAKE_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    base = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not base:
        base = _warehouse_dir(spark)
    return base.rstrip("/") + "/fareline-lake"


def source_lake_dir(spark: SparkSession, source_dir: str) -> str:
    """Lake folder for tables derived from one source folder.

    Different source folders (for example two scale factors) never share
    derived tables.
    """
    norm = os.path.normpath(source_dir)
    tag = hashlib.sha1(norm.encode("utf-8")).hexdigest()[:10]
    name = os.path.basename(norm) or "source"
    safe = "".join(ch if ch.isalnum() or ch in "._-" else "_" for ch in name)
    return f"{lake_dir(spark)}/{safe}-{tag}"


def path_lock(path: str) -> threading.Lock:
    """A process-wide lock per output path, so concurrent jobs in one
    application never write the same table at once."""
    with _locks_guard:
        lock = _locks.get(path)
        if lock is None:
            lock = _locks[path] = threading.Lock()
        return lock

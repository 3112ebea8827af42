"""Keyed tables that keep every micro-batch in a folder of its own, and
idempotent appends.

Both are meant for ``foreachBatch``: replaying a micro-batch leaves the
table unchanged. A keyed table never rewrites what is stored: each batch
writes a new folder and then, in one step, a list of the folders that are
valid from now on. Readers go by the newest list, so they see the table as of
one batch, also while others write or merge, and a write that breaks off
changes nothing.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.storage import names_in, path_exists, read_note, remove, write_note

#: Every so many batches the newest rows of all keys are stored together, so that
#: readers need not go further back.
MERGE_EVERY = 100
#: Seconds for which folders and lists stay after newer ones have replaced them, so that
#: queries that read them can end.
KEEP_REPLACED = 3600.0
_BATCH = "__batch"

# What this run has written, and since when it has been replaced (None: still valid).
_written: dict[str, float | None] = {}


def upsert(batch: DataFrame, batch_id: int, path: str, keys: Sequence[str]) -> None:
    """Store ``batch`` as change number ``batch_id`` of the keyed table at ``path``.

    The batch is computed and written once; it must hold a key at most once. Folders that
    this run has written are deleted some time after they were replaced
    (``KEEP_REPLACED``); those of earlier runs are left alone.
    """
    spark = batch.sparkSession
    lists = names_in(spark, f"{path}/versions")
    earlier = _folders(spark, path, [n for n in lists if int(n.split("-")[0]) < batch_id])
    rows, folder = batch.withColumn(_BATCH, F.lit(batch_id).cast("long")), f"{path}/rows/{batch_id:012d}-{uuid.uuid4().hex}"
    kept = earlier
    if batch_id and batch_id % MERGE_EVERY == 0 and earlier:
        rows, kept = _newest(_read(spark, path, earlier).unionByName(rows), keys), []
    rows.write.parquet(folder)
    # A replayed batch gets a list that sorts behind that of its first run.
    attempt = sum(n.startswith(f"{batch_id:012d}-") for n in lists)
    version = f"{path}/versions/{batch_id:012d}-{attempt:06d}"
    valid = [*kept, folder.removeprefix(f"{path}/")]
    write_note(spark, version, "\n".join(valid))
    _written.update({folder: None, version: None})
    _clean_up(spark, path, {version, *[f"{path}/{name}" for name in valid]})


def _clean_up(spark: SparkSession, path: str, valid: set[str]) -> None:
    """Delete what this run has written to the table at ``path`` and has been replaced for long enough."""
    now = time.monotonic()
    for name, since in [(n, s) for n, s in _written.items() if n.startswith(f"{path}/") and n not in valid]:
        if since is None:
            _written[name] = since = now
        if now - since >= KEEP_REPLACED:
            remove(spark, name)
            del _written[name]


def read_keyed(spark: SparkSession, path: str, keys: Sequence[str], schema: str) -> DataFrame:
    """The newest row of each key (NULL-safe) in the keyed table at ``path``."""
    folders = _folders(spark, path, names_in(spark, f"{path}/versions"))
    if not folders:
        return spark.createDataFrame([], schema)
    return _newest(_read(spark, path, folders), keys).drop(_BATCH)


def _folders(spark: SparkSession, path: str, lists: Sequence[str]) -> list[str]:
    """Folders that are valid by the newest of ``lists``."""
    finished = [n for n in lists if not n.endswith(".draft")]
    return read_note(spark, f"{path}/versions/{max(finished)}").split("\n") if finished else []


def _read(spark: SparkSession, path: str, folders: Sequence[str]) -> DataFrame:
    return spark.read.parquet(*[f"{path}/{name}" for name in folders])


def _newest(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    others = [c for c in rows.columns if c not in keys]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*others), _BATCH).alias("__row"))
    return newest.select(*[F.col(c) if c in keys else F.col("__row")[c].alias(c) for c in rows.columns])


def append_new(batch: DataFrame, path: str, keys: Sequence[str], partition_column: str,
               range_column: str) -> None:
    """Append the rows of ``batch`` whose ``keys`` are not yet in the table.

    Existing keys are looked up only inside the batch's partitions and its
    ``range_column`` bounds per partition, which prunes to the files the batch
    can overlap (offsets rise within a topic partition).
    """
    spark = batch.sparkSession
    fresh = batch.dropDuplicates(list(keys))
    if path_exists(spark, path):
        bounds = fresh.groupBy(partition_column).agg(F.min(range_column).alias("lo"),
                                                     F.max(range_column).alias("hi")).collect()
        if not bounds:
            return
        cond = None
        for b in bounds:
            c = ((F.col(partition_column) == b[partition_column])
                 & F.col(range_column).between(b["lo"], b["hi"]))
            cond = c if cond is None else cond | c
        existing = (spark.read.schema(fresh.schema).option("basePath", path).parquet(path)
                    .where(cond).select(*keys))
        fresh = fresh.join(existing, list(keys), "left_anti")
    fresh.write.mode("append").partitionBy(partition_column).parquet(path)

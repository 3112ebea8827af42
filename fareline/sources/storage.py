"""Reading and writing lake tables (Parquet folders) and checking what exists.

Tables are plain Parquet folders addressed by path, so they work the same on a
local disk, HDFS or an object store, and need no metastore.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..session import path_lock

_MEASURES = "-measures"
#: Trip ids are hex digests, which this packs into half of what Spark's default takes.
PACKED = {"compression": "zstd"}


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write into ``path`` finished (its _SUCCESS marker exists)."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``, none if it doesn't exist."""
    fs, p = _fs_and_path(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(p)) if fs.exists(p) else []


def finished_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders under ``path`` that a finished Spark write has filled."""
    return [n for n in names_in(spark, path) if is_complete(spark, f"{path}/{n}")]


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file that is seen whole or not at all; ``path`` must be new."""
    fs, target = _fs_and_path(spark, path)
    draft = target.suffix(".draft")
    out = fs.create(draft, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(draft, target):
        raise FileExistsError(path)


def read_note(spark: SparkSession, path: str) -> str:
    fs, p = _fs_and_path(spark, path)
    stream = fs.open(p)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def remove(spark: SparkSession, path: str) -> None:
    """Delete a file or folder. Only for what the caller itself has written."""
    fs, p = _fs_and_path(spark, path)
    fs.delete(p, True)


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: Iterable[str] | None = None, fmt: str = "parquet",
                options: dict[str, str] | None = None) -> None:
    writer = df.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.save(path)


def read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(path)


def materialize(spark: SparkSession, path: str, build: Callable[[], DataFrame],
                partition_by: Iterable[str] | None = None, measures: Callable[[], Mapping[str, Column]] | None = None) -> DataFrame:
    """Write ``build()`` to ``path`` unless a finished write is already there,
    then read the table back.

    Callers put a fingerprint of the inputs into ``path``, so a finished table
    at that path was built from the same inputs and can be reused. ``measures`` are
    aggregates that Spark takes while it writes; ``measured`` returns them.
    """
    with path_lock(path):
        if not is_complete(spark, path):
            rows, taken = build(), Observation()
            if measures:
                rows = rows.observe(taken, *[value.alias(name) for name, value in measures().items()])
            write_table(rows, path, partition_by=partition_by, options=PACKED)
            if measures:
                spark.createDataFrame([(json.dumps(taken.get),)], "value string").write.mode("overwrite").text(path + _MEASURES)
    return read_table(spark, path)


def measured(spark: SparkSession, path: str, measures: Callable[[], Mapping[str, Column]]) -> dict[str, int]:
    """The aggregates taken when the table at ``path`` was written. If that run ended before
    it could store them, they are taken from the table."""
    if is_complete(spark, path + _MEASURES):
        return json.loads(spark.read.text(path + _MEASURES).first()["value"])
    return read_table(spark, path).agg(*[value.alias(name) for name, value in measures().items()]).first().asDict()


def source_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A short fingerprint of the files under ``paths`` (names, sizes, times).

    Only file metadata is read. Folders, which may hold any number of files,
    are listed by a Spark job; single files need none.
    """
    found, folders = [], []
    for path in paths:
        fs, p = _fs_and_path(spark, path)
        status = fs.getFileStatus(p)
        if status.isDirectory():
            folders.append(path)
        else:
            found.append((path, status.getLen(), status.getModificationTime()))
    if folders:
        listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folders)
        hashed = F.xxhash64("path", "length", "modificationTime") % F.lit(1_000_000_007)
        found.append(tuple(listing.agg(F.count(F.lit(1)), F.sum(hashed)).first()))
    return hashlib.sha1(repr(found).encode("utf-8")).hexdigest()[:16]

"""File-level sources and sinks: CSV scans, catalog tables over files,
partitioned and clustered writes, pruned scans and data-file statistics."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from urllib.parse import unquote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import strip_compression_suffix
from ..session import session_settings
from .storage import is_directory

MIB = 1024 * 1024


def scan_csv(spark: SparkSession, paths: str | Sequence[str], column_types: Mapping[str, str] | None = None,
             file_name_column: str | None = "filename") -> DataFrame:
    """Read CSV files with a header (gzip or plain), binding columns by name.

    Files with the same header are read together, and the reads are put
    together by column name (in any case), so extra, missing or reordered
    columns in a file cannot shift values. Every column is read as text, then
    the columns in ``column_types`` are cast (malformed values become NULL).
    Gzip files do not split: each one is a single task. The source file name
    (without a compression suffix) is kept in ``file_name_column``.
    """
    groups: dict[str, list[str]] = {}
    for file, header in _first_lines(spark, paths).items():
        groups.setdefault(header, []).append(file)
    base = paths if isinstance(paths, str) and is_directory(spark, paths) else None
    parts = [_scan_same_header(spark, group, column_types or {}, file_name_column, base) for group in groups.values()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def _first_lines(spark: SparkSession, paths: str | Sequence[str]) -> dict[str, str]:
    """The first line of every file ('' if it has none), read in one job: each task opens one
    piece of a file and stops after its first rows."""
    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.slice(0, 1)
                return

    whole = spark.conf.get("spark.sql.files.maxPartitionBytes")
    with session_settings(spark, {"spark.sql.files.openCostInBytes": whole}):  # so that no task gets two files
        text = spark.read.text(list(paths) if not isinstance(paths, str) else paths)
        lines = (text.select(F.input_file_name().alias("file"), F.col("_metadata.file_block_start").alias("start"), "value")
                 .mapInArrow(first, "file string, start long, value string").where("start = 0").collect())
    found = dict.fromkeys(text.inputFiles(), "") | {r["file"]: r["value"] for r in lines}
    return {unquote(file): line for file, line in found.items()}


def _scan_same_header(spark: SparkSession, files: list[str], column_types: Mapping[str, str],
                      file_name_column: str | None, base: str | None) -> DataFrame:
    reader = spark.read.option("header", "true").option("inferSchema", "false")
    if base:  # so that folders named column=value below it give columns
        reader = reader.option("basePath", base)
    df = reader.csv(files)
    types = {name.lower(): kind for name, kind in column_types.items()}
    cols = [F.col(c).try_cast(types[c.lower()]).alias(c) if c.lower() in types else F.col(c)
            for c in df.columns]
    if file_name_column:
        cols.append(strip_compression_suffix(F.col("_metadata.file_name")).alias(file_name_column))
    return df.select(*cols)


def place_files(files: DataFrame, folder: str) -> int:
    """Write each row's ``content`` to ``folder`` under its ``file_name``; returns the
    number of files. Every task writes its own, each under another name until it is whole,
    so ``folder`` must be on storage that all executors share."""
    local = folder.startswith("file:") or "://" not in folder
    where = os.path.abspath("/" + folder[5:].lstrip("/") if folder.startswith("file:") else folder) if local else folder

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(where)
        fs.create_dir(root, recursive=True)
        for batch in batches:
            for name, content in zip(batch["file_name"].to_pylist(), batch["content"], strict=True):
                part = f"{root}/_{uuid.uuid4().hex}"
                with fs.open_output_stream(part, compression=None) as out:
                    out.write(content.as_buffer())
                fs.move(part, f"{root}/{name}")
            yield pa.RecordBatch.from_arrays([batch["file_name"]], ["file_name"])

    return files.select("file_name", "content").mapInArrow(place, "file_name string").count()


def create_external_table(spark: SparkSession, name: str, location: str, fmt: str = "parquet",
                          partitioned: bool = False) -> DataFrame:
    """Create or replace a catalog table over files left in place (no copy).

    For a folder partitioned as ``column=value`` sub-folders, the partitions
    are registered too.
    """
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} USING {fmt} LOCATION '{location}'")
    if partitioned:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    return spark.table(name)


def create_table_as(df: DataFrame, name: str, location: str) -> DataFrame:
    """Create or replace a stored table holding a full copy of ``df``."""
    spark = df.sparkSession
    df.write.mode("overwrite").parquet(location)
    return create_external_table(spark, name, location)


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Name a relation for SQL."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def write_partitioned_clustered(df: DataFrame, path: str, ts: str, cluster_by: str,
                                day_column: str = "dropoff_day") -> None:
    """Write ``df`` partitioned by the day of ``ts``, rows clustered by
    ``cluster_by`` within each day.

    Range partitioning on (day, cluster key, time) keeps each day in few files
    and splits a heavy day, or one busy cluster key of it, over several tasks.
    """
    with_day = df.withColumn(day_column, F.to_date(F.col(ts)))
    (with_day.repartitionByRange(F.col(day_column), F.col(cluster_by), F.col(ts))
     .sortWithinPartitions(day_column, cluster_by)
     .write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy(day_column).parquet(path))


def scan_day_range(spark: SparkSession, path: str, ts: str, start, end, closed: bool = True,
                   day_column: str = "dropoff_day") -> DataFrame:
    """Rows of a day-partitioned table with ``start <= ts <= end`` (or
    ``< end`` when not ``closed``).

    The day predicate is added next to the time predicate so that only the
    touched day folders are listed and read (a time filter alone does not
    prune a derived day column).
    """
    df = spark.read.parquet(path)
    lo, hi = F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz")
    day_filter = (F.col(day_column) >= F.to_date(lo)) & (F.col(day_column) <= F.to_date(hi))
    ts_filter = (F.col(ts) >= lo) & ((F.col(ts) <= hi) if closed else (F.col(ts) < hi))
    return df.where(day_filter & ts_filter)


def write_even_files(df: DataFrame, path: str, n: int = 4) -> None:
    """Write ``df`` as ``n`` Parquet files of about equal row counts
    (round-robin repartition), replacing the folder."""
    df.repartition(n).write.mode("overwrite").parquet(path)


def data_file_sizes(spark: SparkSession, path: str, glob: str = "*.parquet") -> DataFrame:
    """(path, length) of the data files under ``path``; file content is not read."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", glob)
            .option("recursiveFileLookup", "true").load(path).select("path", "length"))


def file_size_stats(spark: SparkSession, path: str) -> DataFrame:
    """Number of data files, total MiB and mean MiB per file (2 places)."""
    sizes = data_file_sizes(spark, path)
    return sizes.agg(
        F.count(F.lit(1)).alias("files"),
        F.round(F.sum("length") / F.lit(MIB), 2).alias("total_mib"),
        F.round(F.avg("length") / F.lit(MIB), 2).alias("mean_file_mib"),
    ).select(F.lit(path).alias("folder"), F.col("files").cast("long"), "total_mib", "mean_file_mib")


def all_text(df: DataFrame, time_format: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """Every column as text; times in ``time_format``."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            cols.append(F.date_format(F.col(f.name), time_format).alias(f.name))
        else:
            cols.append(F.col(f.name).cast("string").alias(f.name))
    return df.select(*cols)

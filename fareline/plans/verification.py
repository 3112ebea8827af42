"""Comparing copied files with their source by content.

Each file first gets a digest of its rows that does not depend on their order but counts
repeats. That takes one pass and a row per file. Only files whose digests differ are then
compared row by row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.broadcast import small_side


def row_hashes(columns: Sequence[str]) -> tuple[Column, Column]:
    """Two 64-bit hashes of a row. NULLs equal each other, and so do NaNs."""
    # Spark's hash skips NULLs, so where they are has to be said.
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in columns])
    return F.xxhash64(nulls, *columns), F.xxhash64(F.lit(1), nulls, *columns)


def file_digests(rows: DataFrame, columns: Sequence[str], file: str) -> DataFrame:
    """``file``, ``rows`` and ``digest`` of each file."""
    total = lambda h: F.sum(h.cast("decimal(38,0)"))
    return rows.groupBy(file).agg(F.count(F.lit(1)).alias("rows"), F.struct(*map(total, row_hashes(columns))).alias("digest"))


def compare_files(source: DataFrame, copy: DataFrame, file: str = "filename") -> DataFrame:
    """A row per file of ``source``: its ``status`` in ``copy``, ``source_rows``, ``copy_rows``,
    ``missing_rows`` (of the source without an equal row left in the copy) and ``extra_rows``.

    A file is 'landed' if both hold the same rows as often, in any order, 'missing' if the copy
    has none of it, else 'mismatch'. The result is stored, so it stays as it is when the copy changes.
    """
    columns = [c for c in source.columns if c != file]
    of_source, of_copy = (file_digests(df, columns, file) for df in (source, copy))
    files = of_source.join(of_copy.toDF(file, "copied", "copy_digest"), file, "left").select(
        file, "rows", F.coalesce("copied", F.lit(0)).alias("copied"), F.col("digest").eqNullSafe(F.col("copy_digest")).alias("same")).checkpoint()
    # A list of files is short; a join that deals out rows by file would give a whole file to one task.
    doubtful = small_side(files.where("NOT same AND copied > 0").select(file))

    def counted(df: DataFrame, sign: int) -> DataFrame:
        one, two = row_hashes(columns)
        return df.join(doubtful, file, "left_semi").select(file, one.alias("one"), two.alias("two"), F.lit(sign).alias("sign"))

    # What is left when a row of the copy cancels an equal one of the source.
    left = counted(source, 1).union(counted(copy, -1)).groupBy(file, "one", "two").agg(F.sum("sign").alias("left"))
    rest = left.groupBy(file).agg(F.sum(F.greatest("left", F.lit(0))).alias("missing"), F.sum(F.greatest(-F.col("left"), F.lit(0))).alias("extra"))
    lost = F.when(F.col("copied") == 0, F.col("rows")).otherwise(F.coalesce("missing", F.lit(0)))
    status = F.when(F.col("copied") == 0, "missing").when(F.col("same"), "landed").otherwise("mismatch")
    return files.join(rest, file, "left").select(
        file, status.alias("status"), F.col("rows").alias("source_rows"), F.col("copied").alias("copy_rows"),
        lost.alias("missing_rows"), F.coalesce("extra", F.lit(0)).alias("extra_rows")).checkpoint()

"""Ordered reports: top-k with a position column, n-th per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int | None = None,
          position: str = "position", partition_by: Sequence[str] | None = None) -> DataFrame:
    """Rows in ``order`` with ``position`` 1, 2, ... (long); at most ``k`` per
    partition when ``k`` is given.

    Without partitions, ``orderBy().limit(k)`` plans as a per-task top-k
    (TakeOrderedAndProject), so only k rows per task move before numbering.
    Per partition, ``row_number() <= k`` plans a partial WindowGroupLimit
    before the shuffle.
    """
    if partition_by:
        w = Window.partitionBy(*partition_by).orderBy(*order)
        out = df.withColumn(position, F.row_number().over(w).cast("long"))
        return out.where(F.col(position) <= k) if k is not None else out
    base = df.orderBy(*order).limit(k) if k is not None else df
    return base.withColumn(position, F.row_number().over(Window.orderBy(*order)).cast("long"))


def nth_dense(df: DataFrame, partition_by: Sequence[str], order: Sequence[Column], n: int,
              rank_col: str = "__dense_rank") -> DataFrame:
    """Rows whose dense rank within their partition is ``n``."""
    w = Window.partitionBy(*partition_by).orderBy(*order)
    return (df.withColumn(rank_col, F.dense_rank().over(w))
              .where(F.col(rank_col) == n).drop(rank_col))

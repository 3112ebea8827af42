"""Keep one row per key."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the first by ``order``.

    Planned as ``row_number() == 1``, which Spark turns into a partial
    per-partition top-1 before the shuffle (WindowGroupLimit), so groups of
    exact copies shrink map-side and a hot key never ships all its rows.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("__rank", F.row_number().over(w))
              .where(F.col("__rank") == 1)
              .drop("__rank"))


def merge_first(stored: DataFrame, new: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """``keep_first`` over both tables, when each has one row per ``keys`` already.

    Only the keys of ``stored`` are shuffled, to find those that ``new`` has as well; its
    other rows stay where they are. Keys are compared NULL-safely.
    """
    def among(rows: DataFrame, others: DataFrame, how: str) -> DataFrame:
        named = others.select(*[F.col(k).alias(f"__{k}") for k in keys])
        return rows.join(named, reduce(and_, [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys]), how)

    both = among(stored.select(*keys), new, "left_semi")
    contested = among(stored, both, "left_semi").unionByName(new)
    return among(stored, both, "left_anti").unionByName(keep_first(contested, keys, order))

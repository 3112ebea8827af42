"""Per-group percentiles, exact or approximate, and attaching group values
back onto rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def group_percentiles(df: DataFrame, value: Column, keys: Sequence[str],
                      fractions: Sequence[float], names: Sequence[str],
                      exact: bool = True, accuracy: int = 10_000) -> DataFrame:
    """One row per group with one double column per fraction.

    Exact percentiles interpolate linearly at position (n - 1) * f. They are
    aggregated with partial (map-side) buffers of distinct values and counts,
    so a hot group costs memory in its distinct values, not its rows. The
    approximate form is a mergeable sketch whose rank error is at most
    n / ``accuracy``.
    """
    v = value.cast("double")
    if exact:
        agg = F.percentile(v, F.array(*[F.lit(f) for f in fractions]))
    else:
        agg = F.percentile_approx(v, [float(f) for f in fractions], accuracy)
    grouped = df.groupBy(*keys).agg(agg.alias("__p"))
    return grouped.select(*keys, *[F.col("__p")[i].alias(name) for i, name in enumerate(names)])


def attach_to_rows(rows: DataFrame, groups: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each row of ``rows`` with its group's columns from ``groups``.

    Keys are compared NULL-safely. The join is left to the planner: AQE
    broadcasts ``groups`` at run time when it is small and splits skewed
    partitions when it is not.
    """
    g = groups.select(*[F.col(k).alias(f"__g_{k}") for k in keys],
                      *[c for c in groups.columns if c not in keys])
    cond = None
    for k in keys:
        c = rows[k].eqNullSafe(g[f"__g_{k}"])
        cond = c if cond is None else cond & c
    return rows.join(g, cond, "inner").drop(*[f"__g_{k}" for k in keys])

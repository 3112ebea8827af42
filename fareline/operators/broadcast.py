"""Broadcast a join side only when its size is checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension sides up to this size are shipped to every task.
MAX_BROADCAST_BYTES = 32 << 20
# More rows than this are not measured, so that the check itself stays cheap.
MAX_BROADCAST_ROWS = 200_000


def small_side(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when ``df`` takes at most ``max_bytes``, else ``df``.

    The size is that of the rows written as text, measured in a scan of at most
    ``max_rows + 1`` rows. A side that is larger, or has more rows, goes through a
    join that Spark chooses and can still convert or split at run time.
    """
    rows, size = (df.limit(max_rows + 1)
                  .agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length(F.to_json(F.struct("*")))), F.lit(0))).first())
    return F.broadcast(df) if rows <= max_rows and size <= max_bytes else df

"""Gap-based sessions over event times, split so that a hot key never lands
whole in one task.

A session of a key starts at an event more than ``gap`` after the key's
previous event and holds every later event within ``gap`` of its
predecessor. Sessions are found in two levels:

1. per (key, time bucket) with a window ordered by time, giving local
   sessions; a hot key is spread over as many tasks as it has buckets;
2. per key over the local sessions only, merging neighbours whose gap is at
   most ``gap`` (they can only meet across a bucket edge). A key has at most
   span / gap local sessions that do not merge, so this level stays small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sessionize(df: DataFrame, keys: Sequence[str], ts: str, gap_seconds: int,
               bucket_seconds: int = 3600) -> DataFrame:
    """One row per session: ``keys``, ``session_start`` (first event),
    ``session_last`` (last event) and ``events``. NULL times are ignored."""
    keys = list(keys)
    t = F.unix_micros(F.col(ts).cast("timestamp"))
    events = df.where(F.col(ts).isNotNull()).select(*keys, t.alias("__t"))
    events = events.withColumn("__b", F.floor(F.col("__t") / F.lit(bucket_seconds * 1_000_000)))
    gap = F.lit(gap_seconds * 1_000_000)

    # Level 1: local sessions inside each (key, bucket).
    w1 = Window.partitionBy(*keys, "__b").orderBy("__t")
    starts = F.when(F.lag("__t").over(w1).isNull() | ((F.col("__t") - F.lag("__t").over(w1)) > gap), 1).otherwise(0)
    local = (events.withColumn("__new", starts)
             .withColumn("__sid", F.sum("__new").over(w1.rowsBetween(Window.unboundedPreceding, 0)))
             .groupBy(*keys, "__b", "__sid")
             .agg(F.min("__t").alias("__first"), F.max("__t").alias("__last"), F.count(F.lit(1)).alias("__n")))

    # Level 2: merge local sessions of a key that lie within the gap.
    w2 = Window.partitionBy(*keys).orderBy("__first", "__b")
    prev_last = F.max("__last").over(w2.rowsBetween(Window.unboundedPreceding, -1))
    merged = (local.withColumn("__new", F.when(prev_last.isNull() | ((F.col("__first") - prev_last) > gap), 1)
                               .otherwise(0))
              .withColumn("__gid", F.sum("__new").over(w2.rowsBetween(Window.unboundedPreceding, 0)))
              .groupBy(*keys, "__gid")
              .agg(F.min("__first").alias("__first"), F.max("__last").alias("__last"),
                   F.sum("__n").alias("events")))
    return merged.select(*keys, F.timestamp_micros("__first").alias("session_start"),
                         F.timestamp_micros("__last").alias("session_last"),
                         F.col("events").cast("long"))

"""Daily summaries of the trips, from which any period can be answered.

However many trips a day had, its summary keeps their number, the zones and routes used as
bitmaps, and the fares as a quantile sketch. All of these can be merged, so a question about
a period reads its days' summaries and no trips: counts and distinct counts are exact, and
percentiles have a small, known error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .marts import FARE_FRACTIONS, FARE_NAMES, is_paid_fare

#: Size of a fare sketch. The ranks of its percentiles are off by about 0.2 % of the fares.
SKETCH_K = 1600
_BITS = 32768  # places in one of Spark's bitmaps
_DAY = ["service_type", "day"]


def daily_totals(fact: DataFrame) -> DataFrame:
    """``trips``, ``fares`` (a sketch of what was paid) and ``paid`` (their number) per
    service and day of pickup."""
    fare = F.when(is_paid_fare(), F.col("fare_amount").cast("double"))
    return (fact.where("pickup_datetime IS NOT NULL").groupBy("service_type", F.to_date("pickup_datetime").alias("day"))
            .agg(F.count(F.lit(1)).alias("trips"), F.count(fare).alias("paid"), F.kll_sketch_agg_double(fare, F.lit(SKETCH_K)).alias("fares")))


def daily_sets(fact: DataFrame) -> DataFrame:
    """The ``pickup_zones`` and ``routes`` used per service and day: rows of ``kind``, the
    block ``high``, ``low`` of ids, and ``bits``, a bitmap of those in it.

    A block of routes holds 64 pickup by 512 drop-off ids, so the bitmaps grow with the
    zones and not with the trips, and ids of any size count.
    """
    pickup, dropoff = F.col("pickup_locationid"), F.col("dropoff_locationid")
    block = lambda value, size: F.floor(value / size)
    place = lambda kind, high, low, bit: F.struct(F.lit(kind).alias("kind"), high.cast("long").alias("high"), low.cast("long").alias("low"), bit.alias("bit"))
    both = F.array(place("pickup_zones", block(pickup, _BITS), F.lit(0), F.pmod(pickup, F.lit(_BITS))),
                   place("routes", block(pickup, 64), block(dropoff, 512), F.pmod(pickup, F.lit(64)) * 512 + F.pmod(dropoff, F.lit(512))))
    # One row per route and day is left before anything is set in a bitmap.
    used = fact.where("pickup_datetime IS NOT NULL").select("service_type", F.to_date("pickup_datetime").alias("day"), "pickup_locationid", "dropoff_locationid").distinct()
    return (used.select(*_DAY, F.explode(both).alias("at")).select(*_DAY, "at.*")
            .groupBy(*_DAY, "kind", "high", "low").agg(F.bitmap_construct_agg("bit").alias("bits")))


def _percentiles(merged: Column, paid: Column) -> list[Column]:
    return [F.when(paid > 0, F.kll_sketch_get_quantile_double(merged, F.lit(f))).alias(name) for f, name in zip(FARE_FRACTIONS, FARE_NAMES, strict=True)]


def summarise_period(totals: DataFrame, sets: DataFrame, start: str, end: str) -> DataFrame:
    """Trips, pickup zones, routes and fare percentiles per service of the days from
    ``start`` to ``end``, both included, from the stored summaries."""
    within = F.col("day").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    merged = totals.where(within).groupBy("service_type").agg(F.sum("trips").alias("trips"), F.sum("paid").alias("paid"), F.kll_merge_agg_double("fares").alias("fares"))
    blocks = sets.where(within).groupBy("service_type", "kind", "high", "low").agg(F.bitmap_count(F.bitmap_or_agg("bits")).alias("n"))
    used = blocks.groupBy("service_type").agg(*[F.sum(F.when(F.col("kind") == k, F.col("n"))).alias(k) for k in ("pickup_zones", "routes")])
    return merged.join(used, "service_type").select("service_type", "trips", "pickup_zones", "routes", *_percentiles(F.col("fares"), F.col("paid")))


def _each_period(rows: DataFrame, keys: Sequence[str], days_back: int) -> tuple[DataFrame, Window]:
    """``rows`` with one for every day whose period holds any, and the window of that period.
    There is a row per day at most, so a window is small whatever the number of trips."""
    days = rows.select(*keys, F.explode(F.sequence("day", F.date_add("day", days_back))).alias("day")).distinct()
    period = Window.partitionBy(*keys).orderBy(F.unix_date("day")).rangeBetween(-days_back, 0)
    return days.join(rows, [*keys, "day"], "left"), period


def trailing_summary(totals: DataFrame, sets: DataFrame, days_back: int = 30) -> DataFrame:
    """For every service and day the same figures over that day and the ``days_back`` before
    it. Days without a trip in their period have no row."""
    days, period = _each_period(totals, ["service_type"], days_back)
    merged = days.select(*_DAY, F.sum("trips").over(period).alias("trips"), F.sum("paid").over(period).alias("paid"),
                         F.kll_merge_agg_double("fares").over(period).alias("fares"))
    blocks, period = _each_period(sets, ["service_type", "kind", "high", "low"], days_back)
    counted = blocks.select(*_DAY, "kind", F.bitmap_count(F.bitmap_or_agg("bits").over(period)).alias("n"))
    used = counted.groupBy(*_DAY).agg(*[F.sum(F.when(F.col("kind") == k, F.col("n"))).alias(k) for k in ("pickup_zones", "routes")])
    return merged.join(used, _DAY).select(*_DAY, "trips", "pickup_zones", "routes", *_percentiles(F.col("fares"), F.col("paid")))

"""Approximate aggregates for very large months: distinct counts,
percentiles and heavy hitters, all mergeable so they aggregate map-side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import file_month
from ..operators.percentiles import group_percentiles
from .marts import FARE_FRACTIONS, FARE_NAMES, paid_fare_population, route_durations


def approx_distinct_pickup_locations(yellow: DataFrame, fhv: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct pickup ids per service and file month (HyperLogLog++,
    relative standard deviation ``rsd``)."""
    y = yellow.select(F.lit("yellow").alias("service"), file_month("filename").alias("file_month"),
                      F.col("PULocationID").alias("id"))
    f = fhv.select(F.lit("fhv").alias("service"), file_month("filename").alias("file_month"),
                   F.col("PUlocationID").alias("id"))
    return y.unionByName(f).groupBy("service", "file_month").agg(
        F.approx_count_distinct("id", rsd).cast("long").alias("approx_distinct"))


def approx_monthly_fare_percentiles(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Fare p97/p95/p90 per service, year and month from a quantile sketch.

    Each value is a fare of its group whose rank is within n / ``accuracy`` of
    the exact rank.
    """
    return group_percentiles(paid_fare_population(fact), F.col("fare_amount"),
                             ["service_type", "year", "month"], FARE_FRACTIONS, FARE_NAMES,
                             exact=False, accuracy=accuracy)


def approx_route_travel_p90(fhv_core: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """p90 of for-hire travel seconds per month and zone pair from a quantile
    sketch, over groups with at least one duration."""
    d = route_durations(fhv_core).where(F.col("trip_duration").isNotNull())
    return group_percentiles(d, F.col("trip_duration"), ["year", "month", "pulocationid", "dolocationid"],
                             (0.9,), ("p90",), exact=False, accuracy=accuracy)


def hot_pickup_zones(yellow: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Pickup ids holding at least ``min_share`` of all pickups, with counts.

    Counting every id is a partial aggregation that leaves one row per id and
    task before the shuffle, so a hot id costs nothing extra. The total is a
    plain row count (answered from Parquet metadata), so no step gathers all
    ids in one task.
    """
    total = yellow.count()
    counts = yellow.groupBy(F.col("PULocationID").alias("pulocationid")).agg(
        F.count(F.lit(1)).alias("approx_count"))
    return counts.where(F.col("approx_count") >= F.lit(min_share * total))

"""Core layer: the zone dimension and the two trip fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas as S
from ..functions import year_quarter
from ..operators.broadcast import small_side


def dim_zones(lookup: DataFrame) -> DataFrame:
    """Zone dimension: the lookup with 'Boro' replaced by 'Green' in
    ``service_zone`` (case-sensitive); every other value is kept as is."""
    return lookup.select(
        F.col("locationid").cast("long").alias("locationid"), "borough", "zone",
        F.replace(F.col("service_zone"), F.lit("Boro"), F.lit("Green")).alias("service_zone"))


def _known_zone_ends(zones: DataFrame):
    """Pickup and drop-off views of the zones whose borough is known."""
    known = small_side(zones.where(F.col("borough") != "Unknown")
                       .select("locationid", "borough", "zone"))
    pickup = known.select(F.col("locationid").alias("__pu"), F.col("borough").alias("pickup_borough"),
                          F.col("zone").alias("pickup_zone"))
    dropoff = known.select(F.col("locationid").alias("__do"), F.col("borough").alias("dropoff_borough"),
                           F.col("zone").alias("dropoff_zone"))
    return pickup, dropoff


def fact_trips(green: DataFrame, yellow: DataFrame, zones: DataFrame) -> DataFrame:
    """Union of staged green and yellow trips whose both ends are known zones.

    Trips are tagged 'Green' or 'Yellow' and kept whole (no dedup across
    services). Both zone joins are broadcast joins against the size-checked
    dimension, so the trip side is never shuffled.
    """
    trips = (green.withColumn("service_type", F.lit("Green"))
             .unionByName(yellow.withColumn("service_type", F.lit("Yellow"))))
    pickup, dropoff = _known_zone_ends(zones)
    joined = (trips.join(pickup, trips["pickup_locationid"] == pickup["__pu"], "inner")
                   .join(dropoff, trips["dropoff_locationid"] == dropoff["__do"], "inner"))
    ts = F.col("pickup_datetime")
    with_calendar = (joined
                     .withColumn("year", F.year(ts).cast("long"))
                     .withColumn("quarter", F.quarter(ts).cast("long"))
                     .withColumn("year_quarter", year_quarter(ts))
                     .withColumn("month", F.month(ts).cast("long")))
    return with_calendar.select(*S.FACT_COLUMNS)


def fhv_trips_core(fhv_staged: DataFrame, zones: DataFrame) -> DataFrame:
    """Staged for-hire trips whose both zones are known, with zone names,
    year and month; repeated rows stay repeated."""
    pickup, dropoff = _known_zone_ends(zones)
    joined = (fhv_staged.join(pickup, fhv_staged["pulocationid"] == pickup["__pu"], "inner")
                        .join(dropoff, fhv_staged["dolocationid"] == dropoff["__do"], "inner"))
    ts = F.col("pickup_datetime")
    return (joined.withColumn("year", F.year(ts).cast("long"))
                  .withColumn("month", F.month(ts).cast("long"))
                  .select(*S.FHV_CORE_COLUMNS))

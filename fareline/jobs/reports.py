"""Report jobs: analyses over loaded, raw and warehouse trips.

Each job takes the session and a source folder, plus the report's own
parameters with their usual defaults.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas as S
from ..plans import analyses as A
from ..plans.warehouse import Warehouse
from ..session import prepare
from ..sources.tables import green_as_loaded, read_source, text_time_range, zone_lookup


def _green(spark: SparkSession, source_dir: str, column: str | None = None, start=None, end=None) -> DataFrame:
    """Loaded green trips; with ``column``, ``start`` and ``end`` the raw text
    is first narrowed to [start, end) so the scan can skip row groups."""
    raw = read_source(prepare(spark), source_dir, S.GREEN)
    if column is not None:
        raw = text_time_range(raw, column, start, end)
    return green_as_loaded(raw)


def _next_day(day) -> str:
    return (dt.date.fromisoformat(str(day)[:10]) + dt.timedelta(days=1)).isoformat()


def _yellow(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(prepare(spark), source_dir, S.YELLOW)


def distance_bands(spark: SparkSession, source_dir: str, start="2019-10-01 00:00:00",
                   end="2019-11-01 00:00:00") -> DataFrame:
    """Green trips dropped off in [start, end) per distance band."""
    green = _green(spark, source_dir, "lpep_dropoff_datetime", start, end)
    return A.distance_bands(green, start, end)


def longest_trip_day(spark: SparkSession, source_dir: str, first=None, last=None) -> DataFrame:
    """Pickup day of the longest green trip distance."""
    return A.longest_trip_day(_green(spark, source_dir), first, last)


def top_pickup_zones_by_revenue(spark: SparkSession, source_dir: str, day="2019-10-18",
                                over: float = 13000.0) -> DataFrame:
    """Green pickup zones whose revenue on ``day`` exceeds ``over``."""
    green = _green(spark, source_dir, "lpep_pickup_datetime", day, _next_day(day))
    return A.top_pickup_zones_by_revenue(green, zone_lookup(spark, source_dir), day, over)


def largest_tip_dropoff_zone(spark: SparkSession, source_dir: str, pickup_zone: str | None = None,
                             first="2019-10-01", last="2019-10-31") -> DataFrame:
    """Drop-off zone of the best-tipped green trip from ``pickup_zone``."""
    green = _green(spark, source_dir, "lpep_pickup_datetime", first, _next_day(last))
    return A.largest_tip_dropoff_zone(green, zone_lookup(spark, source_dir), pickup_zone, first, last)


def longest_trips_hours(spark: SparkSession, source_dir: str,
                        filename="yellow_tripdata_2019-10.parquet", k: int = 5) -> DataFrame:
    """The k longest yellow trip durations of one file, in hours."""
    return A.longest_trips_hours(_yellow(spark, source_dir), filename, k)


def rarest_pickup_zones(spark: SparkSession, source_dir: str,
                        filename="yellow_tripdata_2019-10.parquet", k: int = 5) -> DataFrame:
    """The k yellow pickup zones with the fewest pickups in one file."""
    return A.rarest_pickup_zones(_yellow(spark, source_dir), zone_lookup(spark, source_dir), filename, k)


def zero_fare_trip_count(spark: SparkSession, source_dir: str, files: Sequence[str] | None = None) -> DataFrame:
    """Yellow trips with a zero fare in the given files (default 2019-01..06)."""
    return A.zero_fare_trip_count(_yellow(spark, source_dir), files)


def distinct_pickup_locations(spark: SparkSession, source_dir: str,
                              files: Sequence[str] | None = None) -> DataFrame:
    """Exact number of distinct yellow pickup location ids."""
    return A.distinct_pickup_locations(_yellow(spark, source_dir), files)


def pickups_per_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yellow pickups per zone id and name."""
    return A.pickups_per_zone(_yellow(spark, source_dir), zone_lookup(spark, source_dir))


def zones_with_trip_revenue(spark: SparkSession, source_dir: str, day="2019-10-18") -> DataFrame:
    """Every zone with its green pickups and revenue on ``day``."""
    green = _green(spark, source_dir, "lpep_pickup_datetime", day, _next_day(day))
    return A.zones_with_trip_revenue(green, zone_lookup(spark, source_dir), day)


def trips_with_zone_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every loaded green trip with both zone names."""
    return A.trips_with_zone_names(_green(spark, source_dir), zone_lookup(spark, source_dir))


def trips_on_day_count(spark: SparkSession, source_dir: str, day="2019-10-15") -> DataFrame:
    """Yellow trips picked up on ``day``."""
    return A.trips_on_day_count(_yellow(spark, source_dir), day)


def best_worst_quarter(spark: SparkSession, source_dir: str, year: int = 2020) -> DataFrame:
    """Best and worst year-on-year quarter per service in ``year``."""
    return A.best_worst_quarter(Warehouse(spark, source_dir).quarterly_revenue_yoy(), year)


def fare_percentiles_for_month(spark: SparkSession, source_dir: str, year: int = 2020,
                               month: int = 4) -> DataFrame:
    """Fare p97/p95/p90 per service for one month."""
    pcts = Warehouse(spark, source_dir).monthly_fare_percentiles(collapse=True)
    return A.fare_percentiles_for_month(pcts, year, month)


def nth_slowest_dropoff(spark: SparkSession, source_dir: str, year: int = 2019, month: int = 11,
                        pickup_zones: Sequence[str] | None = None, n: int = 2) -> DataFrame:
    """Per pickup zone, the drop-off zones with the n-th slowest p90."""
    p90 = Warehouse(spark, source_dir).route_travel_time_p90(collapse=True)
    return A.nth_slowest_dropoff(p90, year, month, pickup_zones, n)


def recent_trips(spark: SparkSession, source_dir: str, days_back: int | None = None, as_of=None) -> DataFrame:
    """Fact trips picked up within the last ``days_back`` days before ``as_of``."""
    return A.recent_trips(Warehouse(spark, source_dir).fact_trips(), days_back, as_of)


def staging_test_run(spark: SparkSession, source_dir: str, test_run: bool = True, n: int = 100) -> DataFrame:
    """Development run of green staging: the n smallest trip ids."""
    from ..plans.staging import stage_green
    staged = stage_green(read_source(prepare(spark), source_dir, S.GREEN), test_run=test_run, test_rows=n)
    return staged.select("tripid", "vendorid", "pickup_datetime", "total_amount")


def busiest_routes(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """Per service, the k busiest zone-to-zone routes."""
    return A.busiest_routes(Warehouse(spark, source_dir).fact_trips(), k)


def hourly_pickup_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips and median minutes per service, weekday and hour."""
    return A.hourly_pickup_profile(Warehouse(spark, source_dir).fact_trips())


def daily_trips_by_service(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily trips, revenue, tips and distance per service."""
    return A.daily_trips_by_service(Warehouse(spark, source_dir).fact_trips())


def monthly_payment_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly share of trips per payment type and service."""
    return A.monthly_payment_mix(Warehouse(spark, source_dir).fact_trips())


def fhv_base_monthly_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly for-hire trips and shared rides per base."""
    return A.fhv_base_monthly_trips(Warehouse(spark, source_dir).stage_fhv())


def monthly_trip_yoy_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly trips per service with year-on-year growth."""
    return A.monthly_trip_yoy_growth(Warehouse(spark, source_dir).fact_trips())


def revenue_per_mile_by_borough(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly revenue per mile by service and pickup borough."""
    return A.revenue_per_mile_by_borough(Warehouse(spark, source_dir).fact_trips())


def airport_trip_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly share of trips touching an airport zone, per service."""
    wh = Warehouse(spark, source_dir)
    return A.airport_trip_share(wh.fact_trips(), wh.dim_zones())


def peak_trips_under_way(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per service and day, the most trips under way at once and when that was first so."""
    fact = Warehouse(spark, source_dir).fact_trips().select("service_type", "pickup_datetime", "dropoff_datetime")
    app = read_source(spark, source_dir, S.APP).select(
        F.lit("App").alias("service_type"), *[F.col(c).cast("timestamp").alias(c) for c in ("pickup_datetime", "dropoff_datetime")])
    return A.peak_trips_under_way(fact.unionByName(app))

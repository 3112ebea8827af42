"""Warehouse jobs: each builds (or reuses) its stored table and returns it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas as S
from ..plans.monthly import MonthlyWarehouse
from ..plans.summaries import trailing_summary
from ..plans.warehouse import Warehouse
from ..session import path_lock


def stage_green(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged green trips: typed, deduplicated per (vendor, pickup time)."""
    return Warehouse(spark, source_dir).stage_green()


def stage_yellow(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged yellow trips in the green staging shape."""
    return Warehouse(spark, source_dir).stage_yellow()


def stage_fhv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged for-hire trips: rows with a dispatching base."""
    return Warehouse(spark, source_dir).stage_fhv()


def dim_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Zone dimension with 'Boro' service zones relabelled 'Green'."""
    return Warehouse(spark, source_dir).dim_zones()


def fact_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Green and yellow trips between known zones, with calendar columns."""
    return Warehouse(spark, source_dir).fact_trips()


def fhv_trips_core(spark: SparkSession, source_dir: str) -> DataFrame:
    """For-hire trips between known zones, with zone names, year and month."""
    return Warehouse(spark, source_dir).fhv_trips_core()


def monthly_zone_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue per pickup zone name and service."""
    return Warehouse(spark, source_dir).monthly_zone_revenue()


def quarterly_revenue_yoy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarterly revenue per service with year-on-year growth."""
    return Warehouse(spark, source_dir).quarterly_revenue_yoy()


def monthly_fare_percentiles(spark: SparkSession, source_dir: str, collapse: bool = False) -> DataFrame:
    """Exact fare p97/p95/p90 per service and month; one row per paid trip
    unless ``collapse``."""
    return Warehouse(spark, source_dir).monthly_fare_percentiles(collapse=collapse)


def route_travel_time_p90(spark: SparkSession, source_dir: str, collapse: bool = False) -> DataFrame:
    """Exact p90 of for-hire travel seconds per month and zone pair; one row
    per trip unless ``collapse``."""
    return Warehouse(spark, source_dir).route_travel_time_p90(collapse=collapse)


REVENUE_CHANGE = ("revenue_zone string, revenue_month timestamp, service_type string, trips_before long, trips_after long, "
                  "revenue_before decimal(38,9), revenue_after decimal(38,9)")


def warehouse_add_month(spark: SparkSession, source_dir: str, month: str = "2021-07", target: str | None = None) -> DataFrame:
    """Add the trip files of one month to the stored warehouse and report the revenue groups
    whose trips or total revenue changed.

    ``target`` is the folder of a warehouse that grows by months; it is first filled with
    all other files if it is empty. Without it, the source has one for each month. Adding a
    month again changes nothing and gives the same report.
    """
    wh = Warehouse(spark, source_dir)
    root = target or f"{wh.root}/all_but_{month}"
    ours = F.contains("filename", F.lit(month))
    with path_lock(root):
        stored = MonthlyWarehouse(spark, root)
        for load, part in (("earlier files", ~ours), (month, ours)):
            if not stored.now.number or (load == month and stored.revenue_changes(month) is None):
                stored.add(wh.raw(S.GREEN).where(part), wh.raw(S.YELLOW).where(part), wh.zones(), load)
    changes = stored.revenue_changes(month)
    return spark.createDataFrame([], REVENUE_CHANGE) if changes is None else changes


def trailing_30_day_summary(spark: SparkSession, source_dir: str, days_back: int = 30) -> DataFrame:
    """Trips, pickup zones, routes and fare percentiles per service over the last 30 days,
    for every day. Only the stored daily summaries are read."""
    wh = Warehouse(spark, source_dir)
    return trailing_summary(wh.daily_totals(), wh.daily_sets(), days_back)

"""Quality, load-report and approximate-aggregate jobs."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas as S
from ..plans import approx, loads, quality
from ..plans.warehouse import Warehouse
from ..session import prepare, source_lake_dir
from ..sources.storage import read_table, write_table
from ..sources.tables import read_source, zone_lookup


def _raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return read_source(prepare(spark), source_dir, name)


def _trip_tables(spark: SparkSession, source_dir: str):
    return (_raw(spark, source_dir, S.YELLOW), _raw(spark, source_dir, S.GREEN), _raw(spark, source_dir, S.FHV))


# -- data-quality checks -------------------------------------------------------

def check_unique_tripid(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trip ids occurring more than once in the fact table."""
    return quality.check_unique_tripid(Warehouse(spark, source_dir).fact_trips())


def check_not_null_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue mart rows whose total revenue is NULL."""
    return quality.check_not_null_revenue(Warehouse(spark, source_dir).monthly_zone_revenue())


def check_zone_relationship(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged pickup or drop-off ids missing from the zone lookup."""
    wh = Warehouse(spark, source_dir)
    return quality.check_zone_relationship({"Green": wh.stage_green(), "Yellow": wh.stage_yellow()},
                                           wh.zones())


def check_payment_type_accepted(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged payment codes outside 1-6, with row counts."""
    wh = Warehouse(spark, source_dir)
    return quality.check_payment_type_accepted({"Green": wh.stage_green(), "Yellow": wh.stage_yellow()})


def quality_check_suite(spark: SparkSession, source_dir: str, fail_on_error: bool = False) -> DataFrame:
    """Status of the eleven configured checks, run over the written tables.

    With ``fail_on_error`` the job raises when any 'error' check fails.
    """
    statuses = _run_checks(Warehouse(spark, source_dir))
    return quality.enforce(statuses) if fail_on_error else statuses


def _run_checks(wh: Warehouse) -> DataFrame:
    green, yellow, _ = wh.stage_green(), wh.stage_yellow(), wh.monthly_zone_revenue()
    tables = ("stg_green_tripdata", "stg_yellow_tripdata", "dm_monthly_zone_revenue")
    return quality.quality_check_suite(green, yellow, {table: wh.measured(table) for table in tables})


def warehouse_build(spark: SparkSession, source_dir: str, fail_on_error: bool = False) -> DataFrame:
    """Write every warehouse table, then run all checks.

    Returns one row per step: each table with its row count ('built') and each
    check with its failure count and status. Row counts and row-level checks are
    taken while the tables are written. With ``fail_on_error`` the run raises
    after the report is computed if any 'error' check failed.
    """
    wh = Warehouse(spark, source_dir)
    built = spark.createDataFrame([("table", name, wh.measured(name)["rows"], "built") for name in wh.build_all()],
                                  "step string, name string, rows long, status string")
    statuses = _run_checks(wh)
    if fail_on_error:
        quality.enforce(statuses)
    return built.unionByName(statuses.select(F.lit("check").alias("step"), F.col("check_name").alias("name"), F.col("failures").alias("rows"), "status"))


# -- load reports -------------------------------------------------------------------

def rows_per_file(spark: SparkSession, source_dir: str, pattern: str = "yellow_tripdata_2020%") -> DataFrame:
    """Rows per raw file whose name matches ``pattern``."""
    return loads.rows_per_file(*_trip_tables(spark, source_dir), pattern=pattern)


def trips_per_file_and_service(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load report: rows, missing owners and pickup range per raw file."""
    return loads.trips_per_file_and_service(*_trip_tables(spark, source_dir))


def off_month_file_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per raw file picked up outside the file's month."""
    return loads.off_month_file_rows(*_trip_tables(spark, source_dir))


def duplicate_trip_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows removed by staging dedup and exact repeats, per service."""
    return loads.duplicate_trip_keys(_raw(spark, source_dir, S.GREEN), _raw(spark, source_dir, S.YELLOW))


def check_row_counts(spark: SparkSession, source_dir: str,
                     expected: Sequence[tuple[str, int, str | None]] = loads.DEFAULT_EXPECTED_COUNTS) -> DataFrame:
    """Loaded against expected row counts."""
    tables = {name: _raw(spark, source_dir, name) for name in (S.YELLOW, S.GREEN, S.FHV)}
    return loads.check_row_counts(tables, expected)


def describe_dataset(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tables, columns, types and row counts of the loaded dataset."""
    prepare(spark)
    tables = {name: spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet") for name in S.RAW_TABLES}
    return loads.describe_dataset(spark, tables)


def trip_anomaly_quarantine(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Validate raw yellow and green trips.

    Each service gets two tables: ``clean`` with the raw columns unchanged, and
    ``quarantined`` with the reasons as well. Returns the quarantined rows.
    """
    prepare(spark)
    root = output_dir or f"{source_lake_dir(spark, source_dir)}/trip_validation"
    zones = zone_lookup(spark, source_dir)

    def validate(service: str, name: str) -> DataFrame:
        validated = loads.with_anomaly_reasons(_raw(spark, source_dir, name), zones)
        path = f"{root}/{service}"
        write_table(validated.where(F.size("reasons") == 0).drop("reasons"), f"{path}/clean", mode="overwrite")
        write_table(validated.where(F.size("reasons") > 0), f"{path}/quarantined", mode="overwrite")
        return loads.quarantine_view(read_table(spark, f"{path}/quarantined"))

    # The two services are independent writes; run them as concurrent jobs.
    with ThreadPoolExecutor(max_workers=2) as pool:
        views = list(pool.map(lambda pair: validate(*pair), (("yellow", S.YELLOW), ("green", S.GREEN))))
    return views[0].unionByName(views[1])


# -- approximate aggregates ----------------------------------------------------------

def approx_distinct_pickup_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct pickup ids per service and file month."""
    return approx.approx_distinct_pickup_locations(_raw(spark, source_dir, S.YELLOW), _raw(spark, source_dir, S.FHV))


def approx_monthly_fare_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketched fare percentiles per service and month."""
    return approx.approx_monthly_fare_percentiles(Warehouse(spark, source_dir).fact_trips())


def approx_route_travel_p90(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketched p90 of for-hire travel seconds per month and zone pair."""
    return approx.approx_route_travel_p90(Warehouse(spark, source_dir).fhv_trips_core())


def hot_pickup_zones_approx(spark: SparkSession, source_dir: str, min_share: float = 0.05) -> DataFrame:
    """Yellow pickup ids holding at least ``min_share`` of pickups."""
    return approx.hot_pickup_zones(_raw(spark, source_dir, S.YELLOW), min_share)

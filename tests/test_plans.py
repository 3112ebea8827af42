"""Physical plans: broadcasts where sizes are checked, partial top-1 before
the dedup shuffle, filters and column pruning at the scans, no Python UDFs."""

from __future__ import annotations

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from fareline.functions import double_to_money, money_as_double
from fareline.jobs import checks, reports, warehouse
from fareline.plans import staging
from fareline.plans.quality import quality_check_suite
from fareline.sources.storage import materialize
from fareline.sources.tables import read_source

from .conftest import data_dir


def plan_of(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_fact_joins_are_broadcast(spark):
    source = data_dir("sf0.01")
    wh_stage = warehouse.stage_green(spark, source)
    assert wh_stage.count() > 0
    from fareline.plans import core
    from fareline.plans.warehouse import Warehouse
    wh = Warehouse(spark, source)
    plan = plan_of(core.fact_trips(wh.stage_green(), wh.stage_yellow(), wh.dim_zones()))
    assert plan.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in plan


def test_dedup_limits_before_the_shuffle(spark):
    plan = plan_of(staging.stage_yellow(read_source(spark, data_dir("sf0.01"), "yellow_trips")))
    # The partial limit sits below the exchange, the final one above it.
    assert plan.count("WindowGroupLimit") == 2
    assert plan.index("Exchange") < plan.rindex("WindowGroupLimit")


def test_filters_reach_the_scan(spark):
    plan = plan_of(reports.zero_fare_trip_count(spark, data_dir("sf0.01")))
    pushed = plan[plan.index("PushedFilters"):]
    assert "EqualTo(fare_amount,0.0)" in pushed and "In(filename" in pushed
    assert "ReadSchema: struct<fare_amount:double,filename:string>" in plan
    plan = plan_of(checks.rows_per_file(spark, data_dir("sf0.01")))
    assert "StringStartsWith(filename,yellow)" in plan


def test_no_python_in_hot_plans(spark):
    source = data_dir("sf0.01")
    for df in (warehouse.monthly_zone_revenue(spark, source), reports.hourly_pickup_profile(spark, source),
               checks.duplicate_trip_keys(spark, source), checks.trip_anomaly_quarantine(spark, source)):
        plan = plan_of(df)
        assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_stored_tables_are_packed(spark, tmp_path):
    materialize(spark, str(tmp_path / "t"), lambda: spark.range(100).select(F.md5(F.col("id").cast("string")).alias("tripid")))
    files = list((tmp_path / "t").glob("*.parquet"))
    assert files and {pq.ParquetFile(f).metadata.row_group(0).column(0).compression for f in files} == {"ZSTD"}


def test_repeated_trip_ids_are_found_by_their_bytes(spark):
    """Made-up ids: one comes twice, one is NULL."""
    staged = spark.createDataFrame([("ab" * 16,), ("ab" * 16,), ("cd" * 16,), (None,), (None,)], "tripid string")
    measures = {t: dict.fromkeys(("rows", "not_null", "pickup", "dropoff", "payment"), 0)
                for t in ("stg_green_tripdata", "stg_yellow_tripdata", "dm_monthly_zone_revenue")}
    suite = quality_check_suite(staged, staged.where("false"), measures)
    assert {r["table_name"]: r["failures"] for r in suite.where("check_name LIKE 'unique%'").collect()} == {"stg_green_tripdata": 1, "stg_yellow_tripdata": 0}
    assert "unhex(tripid" in suite._jdf.queryExecution().optimizedPlan().toString()


def test_amounts_as_doubles_equal_their_decimals(spark):
    values = [0.0, -0.0, 0.1, 2.675, -7.35, 1e-10, 5e-10, 0.1 + 0.2, 999_999.99, 1_000_000.01, 123456789.123456789, 1e300, float("nan"), float("inf"), None]
    both = spark.createDataFrame([(v,) for v in values], "x double").select(money_as_double("x").alias("fast"), double_to_money("x").cast("double").alias("slow"))
    assert both.where("NOT fast <=> slow").isEmpty()

"""Data-quality checks on staging and marts.

Each single check returns its violations (empty means pass). The suite runs
all configured checks with their severities and returns one status row per
check; its row-level checks are taken while the tables are written.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.broadcast import small_side

ACCEPTED_PAYMENT_TYPES = (1, 2, 3, 4, 5, 6)


class DataQualityError(RuntimeError):
    """Raised when a check with severity 'error' fails."""


def check_unique(df: DataFrame, column: str, count_name: str = "occurrences") -> DataFrame:
    """Non-NULL values of ``column`` that occur more than once, with counts."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > 1))


def check_not_null(df: DataFrame, column: str, carry: Sequence[str]) -> DataFrame:
    """Rows whose ``column`` is NULL, carrying ``carry`` columns."""
    return df.where(F.col(column).isNull()).select(*carry)


def check_relationship(child: DataFrame, column: str, parent: DataFrame, key: str) -> DataFrame:
    """Rows of ``child`` whose non-NULL ``column`` has no ``key`` in ``parent``."""
    keys = small_side(parent.select(F.col(key).alias("__key")).distinct())
    return child.where(F.col(column).isNotNull()).join(keys, F.col(column) == F.col("__key"), "left_anti")


def check_accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Distinct non-NULL values of ``column`` outside ``values``, with row counts."""
    return (df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
            .groupBy(column).agg(F.count(F.lit(1)).alias("rows")))


def check_unique_tripid(fact: DataFrame) -> DataFrame:
    return check_unique(fact, "tripid")


def check_not_null_revenue(mart: DataFrame) -> DataFrame:
    return check_not_null(mart, "revenue_monthly_total_amount",
                          ["revenue_zone", "revenue_month", "service_type"])


def _service_ids(staged: dict[str, DataFrame]) -> DataFrame:
    """(service_type, column_name, locationid) for both ends of every staged trip."""
    parts = []
    for service, df in staged.items():
        parts.append(df.select(F.lit(service).alias("service_type"), F.explode(F.array(
            F.struct(F.lit("pickup_locationid").alias("column_name"), F.col("pickup_locationid").alias("locationid")),
            F.struct(F.lit("dropoff_locationid").alias("column_name"), F.col("dropoff_locationid").alias("locationid")),
        )).alias("e")).select("service_type", "e.column_name", "e.locationid"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_zone_relationship(staged: dict[str, DataFrame], zones: DataFrame) -> DataFrame:
    """Staged ids missing from the zone lookup, counted per service, column and id."""
    ids = _service_ids(staged)
    missing = check_relationship(ids, "locationid", zones, "locationid")
    return missing.groupBy("service_type", "column_name", "locationid").agg(
        F.count(F.lit(1)).alias("violations"))


def check_payment_type_accepted(staged: dict[str, DataFrame]) -> DataFrame:
    """Staged payment codes outside 1-6 with their row counts, per service."""
    parts = [check_accepted_values(df, "payment_type", ACCEPTED_PAYMENT_TYPES)
             .select(F.lit(service).alias("service_type"), "payment_type", "rows")
             for service, df in staged.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def staging_measures(zone_ids: Sequence[int]) -> dict[str, Column]:
    """Rows of a staging table and those that fail each row-level check, as aggregates that
    Spark can take while it writes the table."""
    unknown = lambda column: F.count_if(F.col(column).isNotNull() & ~F.col(column).isin(list(zone_ids)))
    other = F.when(~F.col("payment_type").isin(list(ACCEPTED_PAYMENT_TYPES)), F.col("payment_type"))
    return {"rows": F.count(F.lit(1)), "not_null": F.count_if(F.col("tripid").isNull()), "pickup": unknown("pickup_locationid"),
            "dropoff": unknown("dropoff_locationid"), "payment": F.size(F.collect_set(other))}


def revenue_measures() -> dict[str, Column]:
    """Rows of the revenue mart and those without a total."""
    return {"rows": F.count(F.lit(1)), "not_null": F.count_if(F.col("revenue_monthly_total_amount").isNull())}


def quality_check_suite(stage_green: DataFrame, stage_yellow: DataFrame, measures: Mapping[str, Mapping[str, int]],
                        green_table: str = "stg_green_tripdata", yellow_table: str = "stg_yellow_tripdata",
                        mart_table: str = "dm_monthly_zone_revenue") -> DataFrame:
    """Eleven checks with failure counts and pass / warn / error status.

    ``measures`` has what ``staging_measures`` and ``revenue_measures`` found in each table.
    Only the check for repeated trip ids, which no single row can fail, reads the tables.
    """
    checks = [("not_null", mart_table, "revenue_monthly_total_amount", "error", measures[mart_table]["not_null"])]
    for table, dropoff in ((green_table, "error"), (yellow_table, "warn")):
        found = measures[table]
        checks += [("not_null", table, "tripid", "warn", found["not_null"]), ("relationships", table, "pickup_locationid", "warn", found["pickup"]),
                   ("relationships", table, "dropoff_locationid", dropoff, found["dropoff"]), ("accepted_values", table, "payment_type", "warn", found["payment"])]
    spark = stage_green.sparkSession
    rows = spark.createDataFrame(checks, "test string, table_name string, column_name string, severity string, failures long")
    for table, df in ((green_table, stage_green), (yellow_table, stage_yellow)):
        repeated = check_unique(df.select(F.unhex("tripid").alias("tripid")), "tripid").agg(F.count(F.lit(1)).alias("failures"))
        rows = rows.unionByName(repeated.select(F.lit("unique").alias("test"), F.lit(table).alias("table_name"), F.lit("tripid").alias("column_name"),
                                                F.lit("warn").alias("severity"), "failures"))
    status = F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.col("severity"))
    return rows.select(F.concat_ws("_", "test", "table_name", "column_name").alias("check_name"), "table_name", "column_name", "severity", "failures",
                       status.alias("status"))


def enforce(statuses: DataFrame) -> DataFrame:
    """Raise :class:`DataQualityError` when any check ended in 'error'."""
    failed = [r["check_name"] for r in statuses.where(F.col("status") == "error").select("check_name").collect()]
    if failed:
        raise DataQualityError("checks failed with severity error: " + ", ".join(sorted(failed)))
    return statuses

"""Load reports over the raw monthly files: rows per file, off-month rows,
duplicates, expected counts, dataset description and trip validation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import (as_timestamp, diff_seconds, file_month, file_service, integer_text, like_with_prefix,
                         number_text, parse_timestamp)
from ..operators.broadcast import small_side


def file_pickups(yellow: DataFrame, green: DataFrame, fhv: DataFrame) -> DataFrame:
    """(service, filename, pickup_datetime, missing_owner) over all raw trip rows.

    ``missing_owner`` marks rows without a vendor (taxis) or dispatching base
    (for-hire). Only the needed columns are read from each table.
    """
    y = yellow.select(F.lit("yellow").alias("service"), "filename",
                      as_timestamp("tpep_pickup_datetime").alias("pickup_datetime"),
                      F.col("VendorID").isNull().alias("missing_owner"))
    g = green.select(F.lit("green").alias("service"), "filename",
                     parse_timestamp("lpep_pickup_datetime").alias("pickup_datetime"),
                     F.col("VendorID").isNull().alias("missing_owner"))
    f = fhv.select(F.lit("fhv").alias("service"), "filename",
                   as_timestamp("pickup_datetime").alias("pickup_datetime"),
                   F.col("dispatching_base_num").isNull().alias("missing_owner"))
    return y.unionByName(g).unionByName(f)


def rows_per_file(yellow: DataFrame, green: DataFrame, fhv: DataFrame,
                  pattern: str = "yellow_tripdata_2020%") -> DataFrame:
    """Row count per source file whose name matches an SQL LIKE ``pattern``.

    The pattern filter sits on each scan, where it becomes a pushed filter.
    """
    parts = [t.where(like_with_prefix("filename", pattern)).select("filename") for t in (yellow, green, fhv)]
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return rows.groupBy("filename").agg(F.count(F.lit(1)).alias("rows"))


def trips_per_file_and_service(yellow: DataFrame, green: DataFrame, fhv: DataFrame) -> DataFrame:
    """Per raw file: service, rows, rows without vendor or base, first and last pickup."""
    return file_pickups(yellow, green, fhv).groupBy("filename", "service").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("missing_owner").alias("null_vendor_or_base"),
        F.min("pickup_datetime").alias("first_pickup"), F.max("pickup_datetime").alias("last_pickup"))


def off_month_file_rows(yellow: DataFrame, green: DataFrame, fhv: DataFrame) -> DataFrame:
    """Per raw file: rows whose pickup falls before or after the file's month."""
    rows = file_pickups(yellow, green, fhv)
    start = F.to_date(F.concat(file_month("filename"), F.lit("-01")))
    rows = rows.withColumn("file_month", start)
    return rows.groupBy("filename", "file_month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("pickup_datetime") < F.col("file_month").cast("timestamp")).alias("earlier_rows"),
        F.count_if(F.col("pickup_datetime") >= F.add_months("file_month", 1).cast("timestamp")).alias("later_rows"),
    ).select("filename", file_service("filename").alias("service"), "file_month", "rows",
             "earlier_rows", "later_rows")


def _duplicate_counts(service: str, rows: DataFrame, vendor, pickup) -> DataFrame:
    """raw rows, distinct (vendor, pickup) and distinct whole rows, in two
    grouped passes: copies collapse map-side in the first. Only the key and a
    128-bit hash of each row are shuffled."""
    # The hash passes over NULLs, so it needs to be told where they are.
    columns = [rows[c] for c in rows.columns]
    row = [F.concat(*[F.when(c.isNull(), "1").otherwise("0") for c in columns]), *columns]
    keyed = (rows.select(vendor.alias("__v"), pickup.alias("__p"), F.xxhash64(*row).alias("__h1"), F.xxhash64(F.lit(1), *row).alias("__h2"))
             .groupBy("__v", "__p", "__h1", "__h2").agg(F.count(F.lit(1)).alias("__n")))
    per_key = keyed.groupBy("__v", "__p").agg(F.sum("__n").alias("__rows"), F.count(F.lit(1)).alias("__whole"))
    return per_key.agg(
        F.sum("__rows").alias("raw_rows"), F.count(F.lit(1)).alias("staged_rows"),
        F.sum("__whole").alias("__distinct_rows"),
    ).select(F.lit(service).alias("service_type"), F.col("raw_rows").cast("long"),
             F.col("staged_rows").cast("long"),
             (F.col("raw_rows") - F.col("staged_rows")).cast("long").alias("removed_rows"),
             (F.col("raw_rows") - F.col("__distinct_rows")).cast("long").alias("exact_repeat_rows"))


def duplicate_trip_keys(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Per service, rows the staging dedup removes and rows that are exact repeats.

    Only rows kept by the staging vendor rule count.
    """
    g = green.where(integer_text("VendorID").isNotNull())
    y = yellow.where(F.col("VendorID").isNotNull())
    return _duplicate_counts("Green", g, integer_text("VendorID"), parse_timestamp("lpep_pickup_datetime")).unionByName(
        _duplicate_counts("Yellow", y, F.col("VendorID").cast("long"), F.col("tpep_pickup_datetime")))


# Expected loaded row counts of the published trip files: table, rows, file pattern.
DEFAULT_EXPECTED_COUNTS = (
    ("green_trips", 7_778_101, None),
    ("yellow_trips", 109_047_518, None),
    ("fhv_trips", 43_244_696, "fhv_tripdata_2019-%"),
)


def check_row_counts(tables: Mapping[str, DataFrame],
                     expected: Sequence[tuple[str, int, str | None]] = DEFAULT_EXPECTED_COUNTS) -> DataFrame:
    """Actual against expected row counts, one row per expectation.

    All expectations on one table are conditional counts of one scan.
    """
    parts = []
    by_table: dict[str, list[tuple[int, int, str | None]]] = {}
    for i, (name, rows, pattern) in enumerate(expected):
        by_table.setdefault(name, []).append((i, rows, pattern))
    for name, entries in by_table.items():
        df = tables[name]
        aggs = [(F.count_if(F.col("filename").like(p)) if p is not None else F.count(F.lit(1))).alias(f"a{i}")
                for i, _, p in entries]
        counts = df.agg(*aggs)
        stack = ", ".join(
            f"'{name}', {'NULL' if p is None else repr(p)}, CAST({rows} AS BIGINT), a{i}"
            for i, rows, p in entries)
        parts.append(counts.selectExpr(
            f"stack({len(entries)}, {stack}) as (table_name, pattern, expected_rows, actual_rows)"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out = out.select("table_name", F.col("pattern").cast("string"), F.col("expected_rows").cast("long"),
                     F.col("actual_rows").cast("long"))
    return (out.withColumn("difference", F.col("actual_rows") - F.col("expected_rows"))
               .withColumn("matches", F.col("difference") == 0))


def describe_dataset(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per (table, column): stored name, 1-based position, Spark type
    name and the table's row count. Columns come from the schemas; row counts
    are one aggregate per table."""
    meta = [(name, field.name, i + 1, field.dataType.simpleString())
            for name, df in tables.items() for i, field in enumerate(df.schema.fields)]
    columns = spark.createDataFrame(meta, "table_name string, column_name string, ordinal long, data_type string")
    counts = None
    for name, df in tables.items():
        c = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("__t"), "rows")
        counts = c if counts is None else counts.unionByName(c)
    return columns.join(F.broadcast(counts), columns["table_name"] == counts["__t"], "inner").select(
        "table_name", "column_name", "ordinal", "data_type", F.col("rows").cast("long"))


# Validation reasons, in reporting order.
ANOMALY_REASONS = (
    "negative_fare", "dropoff_before_pickup", "over_24_hours",
    "pickup_outside_file_month", "unknown_zone_id", "missing_vendor",
)


def field_columns(raw: DataFrame) -> list[tuple[str, Column]]:
    """Validated fields of raw yellow (typed) or green (text) trips, as
    (name, expression) pairs over the raw columns."""
    if "tpep_pickup_datetime" in raw.columns:
        return [
            ("service_type", F.lit("yellow")), ("filename", F.col("filename")),
            ("vendorid", F.col("VendorID").cast("long")),
            ("pickup_datetime", as_timestamp("tpep_pickup_datetime")),
            ("dropoff_datetime", as_timestamp("tpep_dropoff_datetime")),
            ("pulocationid", F.col("PULocationID").cast("long")),
            ("dolocationid", F.col("DOLocationID").cast("long")),
            ("fare_amount", F.col("fare_amount").cast("double")),
        ]
    return [
        ("service_type", F.lit("green")), ("filename", F.col("filename")),
        ("vendorid", number_text("VendorID").cast("long")),
        ("pickup_datetime", parse_timestamp("lpep_pickup_datetime")),
        ("dropoff_datetime", parse_timestamp("lpep_dropoff_datetime")),
        ("pulocationid", number_text("PULocationID").cast("long")),
        ("dolocationid", number_text("DOLocationID").cast("long")),
        ("fare_amount", number_text("fare_amount")),
    ]


def with_anomaly_reasons(raw: DataFrame, zones: DataFrame) -> DataFrame:
    """``raw`` columns plus ``reasons``: the failed checks, in reporting order.

    NULL values fail no check except the missing vendor. The zone check is a
    left join against the size-checked, broadcast lookup ids.
    """
    fields = dict(field_columns(raw))
    keys = small_side(zones.select(F.col("locationid").alias("__z")).distinct())
    pu = keys.select(F.col("__z").alias("__pu_z"))
    do = keys.select(F.col("__z").alias("__do_z"))
    joined = (raw.join(pu, fields["pulocationid"] == F.col("__pu_z"), "left")
                 .join(do, fields["dolocationid"] == F.col("__do_z"), "left"))
    pickup, dropoff = fields["pickup_datetime"], fields["dropoff_datetime"]
    checks = [
        fields["fare_amount"] < 0,
        dropoff < pickup,
        diff_seconds(pickup, dropoff) > 24 * 3600,
        F.date_format(pickup, "yyyy-MM") != file_month(fields["filename"]),
        (fields["pulocationid"].isNotNull() & F.col("__pu_z").isNull())
        | (fields["dolocationid"].isNotNull() & F.col("__do_z").isNull()),
        fields["vendorid"].isNull(),
    ]
    reasons = F.filter(F.array(*[F.when(c, F.lit(name)) for c, name in zip(checks, ANOMALY_REASONS)]),
                       lambda x: x.isNotNull())
    return joined.select(*raw.columns, reasons.alias("reasons"))


def quarantine_view(validated: DataFrame) -> DataFrame:
    """Quarantined rows of a validated raw table in the report shape."""
    fields = field_columns(validated)
    return validated.where(F.size("reasons") > 0).select(
        *[expr.alias(name) for name, expr in fields], "reasons")

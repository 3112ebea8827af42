"""Staging layer: typed, cleaned and deduplicated trips.

Green and yellow staging share one 21-column shape. A staged trip is keyed by
(vendor, pickup time); its ``tripid`` is the hex MD5 of that key.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import schemas as S
from ..functions import (as_timestamp, decimal_text, double_to_money, integer_text,
                         money_as_double, parse_timestamp, payment_description, round_to_long, trip_key)
from ..operators.dedup import keep_first

# Survivor order among rows sharing (vendorid, pickup_datetime): the listed
# columns first, then every other output column, all ascending, NULLs last.
_SURVIVOR_FIRST = [
    "dropoff_datetime", "pickup_locationid", "dropoff_locationid", "trip_distance",
    "fare_amount", "tip_amount", "payment_type",
]


TRIP_KEYS = ["vendorid", "pickup_datetime"]


def survivor_order(constant: Collection[str] = ()) -> list[Column]:
    """The order of rows that share a key; columns that are ``constant`` don't matter."""
    rest = [c for c in S.STAGING_COLUMNS
            if c not in _SURVIVOR_FIRST and c not in constant
            and c not in ("tripid", "vendorid", "pickup_datetime", "payment_type_description")]
    return [F.col(c).asc_nulls_last() for c in _SURVIVOR_FIRST + rest]


def _finish(kept: DataFrame, test_run: bool, test_rows: int) -> DataFrame:
    """Add the key and the payment description, order the columns."""
    staged = (kept.withColumn("tripid", trip_key("vendorid", "pickup_datetime"))
                    .withColumn("payment_type_description", payment_description("payment_type"))
                    .select(*S.STAGING_COLUMNS))
    if test_run:
        staged = staged.orderBy("tripid").limit(test_rows)
    return staged


def stage_green(raw: DataFrame, test_run: bool = False, test_rows: int = 100) -> DataFrame:
    """Stage raw green trips (all text).

    Rows whose VendorID is NULL or not an integer numeral are dropped. Codes
    and ids keep only integer numerals ('1.0' and 'NaN' become NULL); amounts
    keep their exact decimal value; a missing or non-integer payment type
    becomes 0. One row survives per (vendor, pickup time).
    ``test_run`` keeps the ``test_rows`` smallest trip ids, for development runs.
    """
    typed = raw.select(
        integer_text("VendorID").alias("vendorid"),
        integer_text("RatecodeID").alias("ratecodeid"),
        integer_text("PULocationID").alias("pickup_locationid"),
        integer_text("DOLocationID").alias("dropoff_locationid"),
        parse_timestamp("lpep_pickup_datetime").alias("pickup_datetime"),
        parse_timestamp("lpep_dropoff_datetime").alias("dropoff_datetime"),
        F.col("store_and_fwd_flag"),
        integer_text("passenger_count").alias("passenger_count"),
        decimal_text("trip_distance").alias("trip_distance"),
        integer_text("trip_type").alias("trip_type"),
        *[decimal_text(c).alias(c) for c in S.MONEY_COLUMNS],
        F.coalesce(integer_text("payment_type"), F.lit(0).cast("long")).alias("payment_type"),
    ).where(F.col("vendorid").isNotNull())
    return _finish(keep_first(typed, TRIP_KEYS, survivor_order()), test_run, test_rows)


def stage_yellow(raw: DataFrame, test_run: bool = False, test_rows: int = 100) -> DataFrame:
    """Stage raw yellow trips (typed Parquet) into the green staging shape.

    Rows without a vendor are dropped. Rate code and passenger count are
    rounded half away from zero; trip_type is 1 and ehail_fee 0 on every row;
    amounts are the stored doubles rounded to 9 places; a missing payment type
    becomes 0.
    """
    amounts = ["trip_distance", *[c for c in S.MONEY_COLUMNS if c != "ehail_fee"]]
    typed = raw.select(
        F.col("VendorID").cast("long").alias("vendorid"),
        round_to_long("RatecodeID").alias("ratecodeid"),
        F.col("PULocationID").cast("long").alias("pickup_locationid"),
        F.col("DOLocationID").cast("long").alias("dropoff_locationid"),
        as_timestamp("tpep_pickup_datetime").alias("pickup_datetime"),
        as_timestamp("tpep_dropoff_datetime").alias("dropoff_datetime"),
        F.col("store_and_fwd_flag"),
        round_to_long("passenger_count").alias("passenger_count"),
        # As doubles these values keep their order and take a third of the room in the sort and shuffle.
        *[money_as_double(c).alias(c) for c in amounts],
        F.coalesce(F.col("payment_type").cast("long"), F.lit(0).cast("long")).alias("payment_type"),
    ).where(F.col("vendorid").isNotNull())
    kept = keep_first(typed, TRIP_KEYS, survivor_order(constant=("trip_type", "ehail_fee")))
    return _finish(kept.withColumns({
        **{c: double_to_money(c) for c in amounts}, "trip_type": F.lit(1).cast("long"), "ehail_fee": F.lit(0).cast(S.MONEY)}), test_run, test_rows)


def stage_fhv(raw: DataFrame) -> DataFrame:
    """Stage for-hire trips: drop rows without a dispatching base, nothing else.

    Repeated rows stay, values are untouched; column names become lower case.
    """
    kept = raw.where(F.col("dispatching_base_num").isNotNull())
    return kept.select(*[
        (as_timestamp(c) if c in ("pickup_datetime", "dropOff_datetime") else F.col(c)).alias(c.lower())
        for c in raw.columns
    ])

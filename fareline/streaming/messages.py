"""Trip messages: parsing topic records, landing them once, quarantining the
unparseable ones, and publishing trips as messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import TIME_FORMAT, parse_timestamp, to_json_record
from ..schemas import TRIP_MESSAGE_FIELDS

_CORRUPT = "_corrupt_record"


def _whole_number_to_int(x: Column) -> Column:
    """1.0 -> 1; NaN, NULL and fractions -> NULL."""
    return F.when(~F.isnan(x) & (x == F.floor(x)), x.try_cast("int"))


def parse_messages(records: DataFrame) -> DataFrame:
    """Topic records to typed trips plus a validity flag.

    A record is valid when its value is a JSON object whose pickup and
    drop-off times parse as 'yyyy-MM-dd HH:mm:ss'. Output columns: partition,
    offset, timestamp, raw_value (invalid UTF-8 replaced), the seven typed trip
    fields (NULL where the value has another type) and ``valid``.
    Works on batch and streaming frames alike.
    """
    # Read as text, so that one badly typed field is NULL and does not spoil the record.
    schema = T.StructType([T.StructField(f.name, T.StringType()) for f in TRIP_MESSAGE_FIELDS]
                          + [T.StructField(_CORRUPT, T.StringType())])
    raw_value = F.make_valid_utf8(F.col("value").cast("string"))
    parsed = records.select(
        "partition", "offset", F.col("timestamp").cast("timestamp").alias("timestamp"),
        raw_value.alias("raw_value"),
        F.from_json(raw_value, schema, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT,
                                        "allowNonNumericNumbers": "true"}).alias("j"))
    # The bare token NaN arrives in quotes.
    number = lambda name: F.btrim(F.col(f"j.{name}"), F.lit('"')).try_cast("double")
    pickup = parse_timestamp(F.col("j.lpep_pickup_datetime"))
    dropoff = parse_timestamp(F.col("j.lpep_dropoff_datetime"))
    out = parsed.select(
        "partition", "offset", "timestamp", "raw_value",
        pickup.alias("lpep_pickup_datetime"), dropoff.alias("lpep_dropoff_datetime"),
        _whole_number_to_int(number("PULocationID")).alias("PULocationID"),
        _whole_number_to_int(number("DOLocationID")).alias("DOLocationID"),
        _whole_number_to_int(number("passenger_count")).alias("passenger_count"),
        number("trip_distance").alias("trip_distance"), number("tip_amount").alias("tip_amount"),
        (F.col("j").isNotNull() & F.col(f"j.{_CORRUPT}").isNull() & pickup.isNotNull() & dropoff.isNotNull())
        .alias("valid"))
    return out


TRIP_COLUMNS = ["partition", "offset", "lpep_pickup_datetime", "lpep_dropoff_datetime", "PULocationID",
                "DOLocationID", "passenger_count", "trip_distance", "tip_amount"]
QUARANTINE_COLUMNS = ["partition", "offset", "timestamp", "raw_value"]


def trip_message_values(green_loaded: DataFrame) -> DataFrame:
    """Loaded green trips as JSON message values with the seven trip fields.

    NULL or non-numeric values are written as JSON null, never omitted;
    times are text 'yyyy-MM-dd HH:mm:ss'; zone ids are integers.
    """
    return green_loaded.select(to_json_record([
        F.date_format("lpep_pickup_datetime", TIME_FORMAT).alias("lpep_pickup_datetime"),
        F.date_format("lpep_dropoff_datetime", TIME_FORMAT).alias("lpep_dropoff_datetime"),
        F.col("PULocationID").cast("long").alias("PULocationID"),
        F.col("DOLocationID").cast("long").alias("DOLocationID"),
        F.col("passenger_count").alias("passenger_count"),
        F.col("trip_distance").alias("trip_distance"),
        F.col("tip_amount").alias("tip_amount"),
    ]).alias("value"))

"""Declared schemas and column lists of the inputs and the warehouse tables."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = "decimal(38,9)"

# Source table names inside a source folder (one Parquet dataset each).
YELLOW = "yellow_trips"
GREEN = "green_trips"
FHV = "fhv_trips"
ZONES = "taxi_zones"
MESSAGES = "trip_messages"
API_PAGES = "api_pages"
HITS = "hit_events"
CSV_FILES = "trip_csv_files"
APP = "app_trips"

RAW_TABLES = (YELLOW, GREEN, FHV, ZONES, MESSAGES, API_PAGES, HITS)

# Raw green files arrive as CSV text: every column is a string.
GREEN_RAW_COLUMNS = [
    "VendorID", "lpep_pickup_datetime", "lpep_dropoff_datetime", "store_and_fwd_flag",
    "RatecodeID", "PULocationID", "DOLocationID", "passenger_count", "trip_distance",
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
    "improvement_surcharge", "total_amount", "payment_type", "trip_type",
    "congestion_surcharge", "filename",
]
GREEN_RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in GREEN_RAW_COLUMNS])

# Green as loaded into the relational store: codes and amounts as double.
GREEN_LOADED_DOUBLES = [
    "VendorID", "RatecodeID", "PULocationID", "DOLocationID", "passenger_count",
    "trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "ehail_fee", "improvement_surcharge", "total_amount", "payment_type", "trip_type",
    "congestion_surcharge",
]

YELLOW_RAW_SCHEMA = T.StructType([
    T.StructField("VendorID", T.LongType()),
    T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
    T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
    T.StructField("passenger_count", T.DoubleType()),
    T.StructField("trip_distance", T.DoubleType()),
    T.StructField("RatecodeID", T.DoubleType()),
    T.StructField("store_and_fwd_flag", T.StringType()),
    T.StructField("PULocationID", T.LongType()),
    T.StructField("DOLocationID", T.LongType()),
    T.StructField("payment_type", T.LongType()),
    T.StructField("fare_amount", T.DoubleType()),
    T.StructField("extra", T.DoubleType()),
    T.StructField("mta_tax", T.DoubleType()),
    T.StructField("tip_amount", T.DoubleType()),
    T.StructField("tolls_amount", T.DoubleType()),
    T.StructField("improvement_surcharge", T.DoubleType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("congestion_surcharge", T.DoubleType()),
    T.StructField("airport_fee", T.DoubleType()),
    T.StructField("filename", T.StringType()),
])

FHV_RAW_SCHEMA = T.StructType([
    T.StructField("dispatching_base_num", T.StringType()),
    T.StructField("pickup_datetime", T.TimestampNTZType()),
    T.StructField("dropOff_datetime", T.TimestampNTZType()),
    T.StructField("PUlocationID", T.LongType()),
    T.StructField("DOlocationID", T.LongType()),
    T.StructField("SR_Flag", T.LongType()),
    T.StructField("Affiliated_base_number", T.StringType()),
    T.StructField("filename", T.StringType()),
])

ZONES_SCHEMA = T.StructType([
    T.StructField("LocationID", T.LongType()),
    T.StructField("Borough", T.StringType()),
    T.StructField("Zone", T.StringType()),
    T.StructField("service_zone", T.StringType()),
])

MESSAGES_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("timestampType", T.IntegerType()),
])

API_PAGES_SCHEMA = T.StructType([
    T.StructField("page_number", T.LongType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

HITS_SCHEMA = T.StructType([
    T.StructField("test_data", T.IntegerType()),
    T.StructField("event_timestamp", T.TimestampNTZType()),
])

# The seven trip fields a trip message carries, as the consumer declares them.
TRIP_MESSAGE_FIELDS = T.StructType([
    T.StructField("lpep_pickup_datetime", T.StringType()),
    T.StructField("lpep_dropoff_datetime", T.StringType()),
    T.StructField("PULocationID", T.IntegerType()),
    T.StructField("DOLocationID", T.IntegerType()),
    # Producers send pandas values: counts arrive as 1.0 or the bare token NaN.
    T.StructField("passenger_count", T.DoubleType()),
    T.StructField("trip_distance", T.DoubleType()),
    T.StructField("tip_amount", T.DoubleType()),
])

# Fields of one ride record of the paged ride API, with the API's own names.
API_RIDE_FIELDS = T.StructType([
    T.StructField("End_Lat", T.DoubleType()),
    T.StructField("End_Lon", T.DoubleType()),
    T.StructField("Fare_Amt", T.DoubleType()),
    T.StructField("Passenger_Count", T.LongType()),
    T.StructField("Payment_Type", T.StringType()),
    T.StructField("Rate_Code", T.StringType()),
    T.StructField("Start_Lat", T.DoubleType()),
    T.StructField("Start_Lon", T.DoubleType()),
    T.StructField("Tip_Amt", T.DoubleType()),
    T.StructField("Tolls_Amt", T.DoubleType()),
    T.StructField("Total_Amt", T.DoubleType()),
    T.StructField("Trip_Distance", T.DoubleType()),
    T.StructField("Trip_Dropoff_DateTime", T.StringType()),
    T.StructField("Trip_Pickup_DateTime", T.StringType()),
    T.StructField("mta_tax", T.DoubleType()),
    T.StructField("store_and_forward", T.StringType()),
    T.StructField("surcharge", T.DoubleType()),
    T.StructField("vendor_name", T.StringType()),
])

# Staging layer: 21 columns shared by green and yellow.
STAGING_COLUMNS = [
    "tripid", "vendorid", "ratecodeid", "pickup_locationid", "dropoff_locationid",
    "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag", "passenger_count",
    "trip_distance", "trip_type", "fare_amount", "extra", "mta_tax", "tip_amount",
    "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount", "payment_type",
    "payment_type_description",
]

MONEY_COLUMNS = [
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
    "improvement_surcharge", "total_amount",
]

# Trip fact table: 30 columns.
FACT_COLUMNS = [
    "tripid", "vendorid", "service_type", "ratecodeid", "pickup_locationid",
    "pickup_borough", "pickup_zone", "dropoff_locationid", "dropoff_borough",
    "dropoff_zone", "pickup_datetime", "year", "quarter", "year_quarter", "month",
    "dropoff_datetime", "store_and_fwd_flag", "passenger_count", "trip_distance",
    "trip_type", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "ehail_fee", "improvement_surcharge", "total_amount", "payment_type",
    "payment_type_description",
]

# For-hire fact table: 13 columns.
FHV_CORE_COLUMNS = [
    "dispatching_base_num", "pickup_datetime", "year", "month", "dropoff_datetime",
    "pulocationid", "dolocationid", "sr_flag", "affiliated_base_number",
    "pickup_borough", "pickup_zone", "dropoff_borough", "dropoff_zone",
]

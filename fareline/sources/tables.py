"""Source tables of a source folder, read with declared schemas.

A source folder holds one Parquet dataset per raw table (``yellow_trips``,
``green_trips``, ``fhv_trips``, ``taxi_zones``, ``trip_messages``,
``api_pages``, ``hit_events``). Reads are lazy: Catalyst prunes columns and
pushes filters into each scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas as S
from ..functions import number_text, parse_timestamp

_SCHEMAS = {
    S.YELLOW: S.YELLOW_RAW_SCHEMA,
    S.GREEN: S.GREEN_RAW_SCHEMA,
    S.FHV: S.FHV_RAW_SCHEMA,
    S.ZONES: S.ZONES_SCHEMA,
    S.MESSAGES: S.MESSAGES_SCHEMA,
    S.API_PAGES: S.API_PAGES_SCHEMA,
    S.HITS: S.HITS_SCHEMA,
}


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One raw table, with its declared schema when it has one."""
    reader = spark.read
    schema = _SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(source_dir, name))


def stream_source(spark: SparkSession, source_dir: str, name: str, max_files_per_trigger: int | None = None
                  ) -> DataFrame:
    """A raw table read as a stream of new files, with its declared schema.

    A table stored as a single file is watched through its folder with a
    file-name filter; a table stored as a folder is watched directly.
    """
    from .storage import is_directory
    path = table_path(source_dir, name)
    reader = spark.readStream.schema(_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(source_dir.rstrip("/"))


def text_time_range(raw: DataFrame, column: str, start, end) -> DataFrame:
    """Rows whose time text lies in [start, end), compared as text.

    Text in the fixed 'yyyy-MM-dd HH:mm:ss' layout orders like the times it
    denotes, and text in any other layout does not parse, so this keeps every
    row whose parsed time is in range. Unlike a filter on the parsed value it
    reaches the Parquet scan, which skips row groups by their min/max text.
    Callers still filter on the parsed value.
    """
    lo = F.date_format(F.lit(start).cast("timestamp"), "yyyy-MM-dd HH:mm:ss")
    hi = F.date_format(F.lit(end).cast("timestamp"), "yyyy-MM-dd HH:mm:ss")
    return raw.where((F.col(column) >= lo) & (F.col(column) < hi))


def topic_stream(spark: SparkSession, bootstrap_servers: str, topic: str) -> DataFrame:
    """Records of a message-broker topic from the earliest offset, in the
    same shape as the ``trip_messages`` table (needs the Kafka connector)."""
    return (spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic).option("startingOffsets", "earliest").load()
            .select("key", "value", "topic", "partition", "offset", "timestamp", "timestampType"))


def green_as_loaded(green_raw: DataFrame) -> DataFrame:
    """Raw green text as loaded into the relational store.

    Times become timestamps; codes, ids and amounts become double ('1' and
    '1.0' both 1.0, 'NaN' and other text NULL); the flag and file name stay
    text. Column order is kept.
    """
    cols = []
    for name in S.GREEN_RAW_COLUMNS:
        if name in ("lpep_pickup_datetime", "lpep_dropoff_datetime"):
            cols.append(parse_timestamp(name).alias(name))
        elif name in S.GREEN_LOADED_DOUBLES:
            cols.append(number_text(name).alias(name))
        else:
            cols.append(F.col(name))
    return green_raw.select(*cols)


def zone_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """The zone lookup with lower snake_case names."""
    z = read_source(spark, source_dir, S.ZONES)
    return z.select(F.col("LocationID").alias("locationid"), F.col("Borough").alias("borough"),
                    F.col("Zone").alias("zone"), F.col("service_zone"))


#: Decimal numbers; Spark's cast would also take NaN, infinities and suffixes like 1d.
_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def csv_trips(text: DataFrame) -> DataFrame:
    """Green trips from text columns in any case and order: two timestamps, the flag as
    text and all other columns as double; what is missing or unreadable is NULL."""
    found = {c.lower(): c for c in text.columns}

    def typed(name: str) -> Column:
        value = F.col(found[name.lower()]) if name.lower() in found else F.lit(None).cast("string")
        if name == "filename":
            return value
        if name == "store_and_fwd_flag":
            return F.nullif(value, F.lit(""))
        if name.endswith("datetime"):
            return F.try_to_timestamp(value, F.lit("yyyy-MM-dd HH:mm:ss"))
        return F.when(value.rlike(_NUMBER), value.try_cast("double"))

    return text.select(*[typed(c).alias(c) for c in S.GREEN_RAW_COLUMNS])

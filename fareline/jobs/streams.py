"""Streaming jobs over a source folder.

Each job runs its streaming queries over what the source holds
(``available_now``) and returns the resulting table. State, checkpoints and
outputs live under ``<lake>/<source>/streams-<code>``; running a job again
resumes from its checkpoints, so it neither loses nor repeats records, while
a new version of the streaming logic starts from fresh checkpoints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas as S
from ..operators.ranking import top_k
from ..operators.upsert import read_keyed
from ..operators.sessions import sessionize
from ..session import path_lock, prepare, source_lake_dir
from ..sources import jdbc
from ..sources.storage import path_exists
from ..sources.tables import green_as_loaded, read_source, stream_source, topic_stream
from ..streaming import queries as P
from ..streaming.messages import QUARANTINE_COLUMNS, TRIP_COLUMNS, trip_message_values

LANDED_SCHEMA = ("partition int, offset long, lpep_pickup_datetime timestamp, lpep_dropoff_datetime timestamp, "
                 "PULocationID int, DOLocationID int, passenger_count int, trip_distance double, tip_amount double")
QUARANTINE_SCHEMA = "partition int, offset long, timestamp timestamp, raw_value string"


def _code_fingerprint() -> str:
    """Hash of the streaming logic: a new version starts fresh checkpoints
    and tables instead of resuming state built by the old one."""
    import hashlib
    import inspect

    from ..operators import upsert
    from ..streaming import messages, sessions
    from .. import __version__
    digest = hashlib.sha1()
    try:
        for module in (messages, sessions, P, upsert):
            digest.update(inspect.getsource(module).encode("utf-8"))
    except (OSError, TypeError):
        # Installed without sources: fall back to the package version.
        digest.update(__version__.encode("utf-8"))
    return digest.hexdigest()[:8]


_CODE = _code_fingerprint()


def _root(spark: SparkSession, source_dir: str, *parts: str) -> str:
    return "/".join([source_lake_dir(prepare(spark), source_dir), f"streams-{_CODE}", *parts])


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def land_messages(spark: SparkSession, source_dir: str, trigger: str = P.AVAILABLE_NOW,
                  bootstrap_servers: str | None = None, topic: str = "green-trips") -> tuple[str, str]:
    """Run the landing stream of the trip topic; returns (landed, quarantine) paths.

    Records come from the broker at ``bootstrap_servers`` (earliest offset
    first) when given, else from the ``trip_messages`` files of the source.
    """
    root = _root(spark, source_dir, "trip_messages")
    records = (topic_stream(spark, bootstrap_servers, topic) if bootstrap_servers
               else stream_source(spark, source_dir, S.MESSAGES))
    with path_lock(f"{root}/_checkpoint"):
        P.land_trip_messages(records, f"{root}/landed", f"{root}/quarantine", f"{root}/_checkpoint", trigger)
    return f"{root}/landed", f"{root}/quarantine"


def landed_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    landed, _ = land_messages(spark, source_dir)
    return _read(spark, landed, LANDED_SCHEMA).select(*TRIP_COLUMNS)


def stream_parse_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed trips landed from the topic, one row per (partition, offset)."""
    return landed_trips(spark, source_dir)


def stream_message_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Topic records that could not be parsed, with raw text and position."""
    _, quarantine = land_messages(spark, source_dir)
    return _read(spark, quarantine, QUARANTINE_SCHEMA).select(*QUARANTINE_COLUMNS)


def _landed_stream(spark: SparkSession, source_dir: str, trigger: str = P.AVAILABLE_NOW,
                   bootstrap_servers: str | None = None) -> DataFrame:
    landed, _ = land_messages(spark, source_dir, trigger, bootstrap_servers)
    if not path_exists(spark, landed):
        spark.createDataFrame([], LANDED_SCHEMA).write.mode("append").partitionBy("partition").parquet(landed)
    return spark.readStream.schema(LANDED_SCHEMA).parquet(landed)


_ROUTE_SCHEMA = ("PULocationID int, DOLocationID int, window_start timestamp, window_end timestamp, "
                 "session_duration long, trip_count long")


def _keyed(spark: SparkSession, target: str, keys: list[str], schema: str, jdbc_url: str | None = None) -> DataFrame:
    return jdbc.read_table(spark, jdbc_url, target) if jdbc_url else read_keyed(spark, target, keys, schema)


def stream_route_windows(spark: SparkSession, source_dir: str, size: str = "5 minutes",
                         watermark: str = "5 seconds", trigger: str = P.AVAILABLE_NOW,
                         bootstrap_servers: str | None = None, jdbc_url: str | None = None) -> DataFrame:
    """Trips per route in tumbling drop-off windows, from the keyed table the
    stream upserts into. Late-row counts go to the query's metrics table.

    With ``trigger="10 seconds"`` landing and counting keep running as a service,
    committing every 10 seconds and logging late rows; the returned table is its
    current state. ``bootstrap_servers`` names a broker to read the topic from, and
    ``jdbc_url`` a database that takes the table ``route_windows``.
    """
    root = _root(spark, source_dir, "route_windows")
    trips = _landed_stream(spark, source_dir, trigger, bootstrap_servers)
    target, checkpoint = ("route_windows", f"{root}/_checkpoint_jdbc") if jdbc_url else (f"{root}/table", f"{root}/_checkpoint")
    with path_lock(checkpoint):
        query = P.route_windows(trips, target, checkpoint, trigger=trigger, size=size, watermark=watermark, jdbc_url=jdbc_url)
    if trigger == P.AVAILABLE_NOW:
        P.record_metrics(spark, f"{root}/_metrics", "route_windows", query)
    return _keyed(spark, target, P.ROUTE_KEYS, _ROUTE_SCHEMA, jdbc_url)


def stream_route_sessions(spark: SparkSession, source_dir: str, gap: str = "5 minutes",
                          watermark: str = "5 seconds", trigger: str = P.AVAILABLE_NOW,
                          bootstrap_servers: str | None = None, jdbc_url: str | None = None) -> DataFrame:
    """Trip sessions per route (gap ``gap``), those still open included. They never
    overlap: a trip that comes late, but within the watermark, corrects the stored
    sessions. ``trigger``, ``bootstrap_servers`` and ``jdbc_url`` are as for
    :func:`stream_route_windows`; the database table is ``route_sessions``."""
    root = _root(spark, source_dir, "route_sessions")
    trips = _landed_stream(spark, source_dir, trigger, bootstrap_servers)
    target, checkpoint = ("route_sessions", f"{root}/_checkpoint_jdbc") if jdbc_url else (f"{root}/table", f"{root}/_checkpoint")
    with path_lock(checkpoint):
        query = P.route_sessions(trips, target, checkpoint, trigger=trigger, gap=gap, watermark=watermark, jdbc_url=jdbc_url)
    if trigger == P.AVAILABLE_NOW:
        P.record_metrics(spark, f"{root}/_metrics", "route_sessions", query)
    return _keyed(spark, target, P.ROUTE_KEYS, _ROUTE_SCHEMA, jdbc_url).where("trip_count > 0")


def stream_hourly_zone_pickups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly trips, distance, tips and passengers per pickup zone."""
    root = _root(spark, source_dir, "hourly_zone_pickups")
    trips = _landed_stream(spark, source_dir)
    with path_lock(f"{root}/_checkpoint"):
        P.hourly_zone_pickups(trips, f"{root}/table", f"{root}/_checkpoint")
    schema = ("hour_start timestamp, PULocationID int, trips long, total_distance double, total_tip double, "
              "avg_passengers double")
    return read_keyed(spark, f"{root}/table", P.ZONE_HOUR_KEYS, schema)


def longest_route_streak(spark: SparkSession, source_dir: str, k: int = 1, gap_seconds: int = 300) -> DataFrame:
    """The k route sessions (drop-offs at most ``gap_seconds`` apart) with
    the most trips; ties by longer span, route ids, then earlier start."""
    trips = landed_trips(spark, source_dir)
    sessions = sessionize(trips, ["PULocationID", "DOLocationID"], "lpep_dropoff_datetime", gap_seconds)
    sessions = sessions.select("PULocationID", "DOLocationID", F.col("session_start").alias("window_start"),
                               (F.col("session_last") + F.make_interval(secs=F.lit(gap_seconds)))
                               .alias("window_end"),
                               F.col("events").alias("trip_count"),
                               (F.unix_micros("session_last") - F.unix_micros("session_start")).alias("__span"))
    ranked = top_k(sessions, [F.col("trip_count").desc(), F.col("__span").desc(), F.col("PULocationID").asc(),
                              F.col("DOLocationID").asc(), F.col("window_start").asc()], k=k)
    return ranked.select("position", "PULocationID", "DOLocationID", "window_start", "window_end", "trip_count")


def stream_land_hits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every test event, appended to the landing table by the stream."""
    root = _root(spark, source_dir, "hits_landing")
    with path_lock(f"{root}/_checkpoint"):
        P.land_hits(stream_source(spark, source_dir, S.HITS), f"{root}/table", f"{root}/_checkpoint")
    return _read(spark, f"{root}/table", "test_data int, event_timestamp timestamp")


def stream_hourly_hits(spark: SparkSession, source_dir: str, watermark: str | None = None) -> DataFrame:
    """Hits per hour and test value from the event stream."""
    root = _root(spark, source_dir, "hourly_hits")
    with path_lock(f"{root}/_checkpoint"):
        P.hourly_hits(stream_source(spark, source_dir, S.HITS), f"{root}/table", f"{root}/_checkpoint",
                      watermark=watermark)
    return read_keyed(spark, f"{root}/table", P.HIT_KEYS, "event_hour timestamp, test_data int, num_hits int")


def publish_trip_messages(spark: SparkSession, source_dir: str, filename: str = "green_tripdata_2019-10.csv",
                          bootstrap_servers: str | None = None, topic: str = "green-trips",
                          target: str | None = None) -> DataFrame:
    """Publish one month of green trips as unkeyed JSON messages.

    With ``bootstrap_servers`` the messages go to the topic (the write returns
    once every producer has flushed); otherwise they are written as text
    files, one message per line, under ``target``. Returns the published
    values.
    """
    green = green_as_loaded(read_source(prepare(spark), source_dir, S.GREEN)).where(F.col("filename") == filename)
    values = trip_message_values(green)
    if bootstrap_servers:
        (values.select(F.col("value").cast("binary").alias("value")).write.format("kafka")
         .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic).save())
        return values
    path = target or _root(spark, source_dir, "published", topic)
    values.write.mode("overwrite").text(path)
    return spark.read.text(path).select("value")

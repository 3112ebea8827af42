"""Streaming queries: landing trip messages, windowed and hourly aggregates
into keyed tables, and the test-event stream.

Every query checkpoints to its own folder, so a restart resumes from the
committed offsets and keeps open windows. Keyed outputs are written by
idempotent ``foreachBatch`` upserts: replaying a batch changes nothing.
``trigger`` is either ``"available_now"`` (process what is there, then stop)
or a processing-time interval such as ``"10 seconds"``.
"""

from __future__ import annotations

import logging
import threading
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from ..functions import nan_to_null
from ..operators.upsert import append_new, upsert
from ..session import session_settings
from .messages import QUARANTINE_COLUMNS, TRIP_COLUMNS, parse_messages
from .sessions import STATE_SETTINGS, corrected_sessions

log = logging.getLogger(__name__)

AVAILABLE_NOW = "available_now"


class LateRows(StreamingQueryListener):
    """Adds up the rows that one query drops as late, over its whole run."""

    def __init__(self, query_name: str):
        self.query_name, self.dropped, self.ended = query_name, 0, threading.Event()
        self._run_id = None

    def onQueryStarted(self, event) -> None:
        if event.name == self.query_name:
            self._run_id = event.runId

    def onQueryProgress(self, event) -> None:
        if event.progress.runId == self._run_id:
            late = sum(op.numRowsDroppedByWatermark for op in event.progress.stateOperators)
            self.dropped += late
            if late:
                log.warning("%s: %d rows came too late, %d so far", self.query_name, late, self.dropped)

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        if event.runId == self._run_id:
            self.ended.set()


def _start(writer, trigger: str, checkpoint: str) -> StreamingQuery:
    """Start a query; if it is to process what is there, wait until it has.
    ``late_rows`` of the returned query keeps count of its late rows."""
    name = f"stream-{uuid.uuid4().hex}"
    writer = writer.queryName(name).option("checkpointLocation", checkpoint)
    if trigger == AVAILABLE_NOW:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=trigger)
    streams, late = SparkSession.active().streams, LateRows(name)
    streams.addListener(late)
    query = writer.start()
    query.late_rows = late
    if trigger == AVAILABLE_NOW:
        try:
            query.awaitTermination()
            late.ended.wait(60)  # the last progress is reported before the end
        finally:
            streams.removeListener(late)
    return query


def dropped_by_watermark(query: StreamingQuery) -> int:
    """Rows the query's stateful operators have dropped as late since it started."""
    return query.late_rows.dropped


def record_metrics(spark: SparkSession, path: str, name: str, query: StreamingQuery) -> int:
    """Append the query's late-row count to a small metrics table; returns it."""
    dropped = dropped_by_watermark(query)
    log.info("%s: %d rows dropped by the watermark", name, dropped)
    spark.createDataFrame([(name, str(query.id), dropped)],
                          "query string, query_id string, rows_dropped_by_watermark long") \
        .write.mode("append").json(path)
    return dropped


# -- trip messages ----------------------------------------------------------------------

def land_trip_messages(records: DataFrame, landed_path: str, quarantine_path: str, checkpoint: str,
                       trigger: str = AVAILABLE_NOW) -> StreamingQuery:
    """Parse topic records once each and land them.

    Valid records go to ``landed_path`` and the others, with their raw text
    and position, to ``quarantine_path``; both are keyed by (partition,
    offset) and partitioned by topic partition, and a redelivered or replayed
    record is never written twice.
    """
    parsed = parse_messages(records)

    def land(batch: DataFrame, batch_id: int) -> None:
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            append_new(batch.where("valid").select(*TRIP_COLUMNS), landed_path,
                       ["partition", "offset"], "partition", "offset")
            append_new(batch.where(~F.col("valid")).select(*QUARANTINE_COLUMNS), quarantine_path,
                       ["partition", "offset"], "partition", "offset")
        finally:
            batch.unpersist()

    return _start(parsed.writeStream.foreachBatch(land), trigger, checkpoint)


def read_landed_stream(spark: SparkSession, landed_path: str) -> DataFrame:
    """The landed trips as a stream of new files."""
    schema = spark.read.parquet(landed_path).schema
    return spark.readStream.schema(schema).parquet(landed_path)


ROUTE_KEYS = ["PULocationID", "DOLocationID", "window_start"]
ZONE_HOUR_KEYS = ["hour_start", "PULocationID"]
HIT_KEYS = ["event_hour", "test_data"]


# -- test events ---------------------------------------------------------------------------

def land_hits(events: DataFrame, target: str, checkpoint: str, trigger: str = AVAILABLE_NOW) -> StreamingQuery:
    """Append every event to a Parquet landing table; the file sink commits
    each batch once, so a restart neither loses nor doubles rows."""
    out = events.select(F.col("test_data").cast("int"), F.col("event_timestamp").cast("timestamp"))
    writer = out.writeStream.format("parquet").option("path", target).outputMode("append")
    return _start(writer, trigger, checkpoint)


__all__ = [
    "AVAILABLE_NOW", "dropped_by_watermark", "land_hits",
    "land_trip_messages", "read_landed_stream", "record_metrics",
]

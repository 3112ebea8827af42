"""Sessions that are corrected in place: a trip that comes late, but not too late, extends the
session it belongs to, moves its start, or joins two into one, whether or not they were reported."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

#: What a query that calls :func:`corrected_sessions` needs to be started with.
STATE_SETTINGS = {"spark.sql.streaming.stateStore.providerClass":
                  "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"}


def add_to_sessions(sessions: list[tuple[int, int, int]], at: int, gap: int) -> None:
    """Add one event to ``sessions``, (first, last, events) in order of time, which are more
    than ``gap`` apart and stay so."""
    lo = bisect_left(sessions, at - gap, key=lambda s: s[1])
    hi = bisect_right(sessions, at + gap, key=lambda s: s[0])
    near = sessions[lo:hi]
    sessions[lo:hi] = [(min([at, *(s[0] for s in near)]), max([at, *(s[1] for s in near)]), 1 + sum(s[2] for s in near))]


class _Sessions(StatefulProcessor):
    """Keeps the sessions of a key that an event could still join, and reports each change."""

    def __init__(self, gap: int, keys: Sequence[str]):
        self.gap, self.row = gap, Row(*keys, "first", "last", "events")

    def init(self, handle) -> None:
        self.handle = handle
        self.open = handle.getListState("sessions", "first long, last long, events long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        before = {tuple(s) for s in self.open.get()}
        sessions = sorted(before)
        for row in rows:
            add_to_sessions(sessions, row["__at"], self.gap)
        self.open.put(sessions)
        # No event up to the watermark comes any more, so a session can go once it is a gap behind.
        self.handle.registerTimer((sessions[-1][1] + self.gap) // 1000 + 1)
        starts = {s[0] for s in sessions}
        for first, last, events in sessions:
            if (first, last, events) not in before:
                yield self.row(*key, first, last, events)
        for first, last, _ in before:
            if first not in starts:
                yield self.row(*key, first, last, 0)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        reached = timerValues.getCurrentWatermarkInMs() * 1000
        left = [tuple(s) for s in self.open.get() if s[1] + self.gap >= reached]
        if left:
            self.open.put(left)
        else:
            self.open.clear()
        return iter(())


def corrected_sessions(events: DataFrame, keys: Sequence[str], time: str, gap: Column) -> DataFrame:
    """Changes to the sessions per ``keys``: ``window_start``, ``window_end`` (``gap`` after the
    last event) and ``events``. A later row for the same start replaces an earlier one, and one
    with 0 events says that there is no such session any more, as it starts earlier now.

    ``events`` needs a watermark on ``time``. Events that come later than that are dropped, and so are
    those without a time. State is kept for sessions that may still change, not for their events.
    """
    length = events.sparkSession.range(1).select(F.unix_micros(F.timestamp_seconds(F.lit(0)) + gap)).first()[0]
    kinds = ", ".join(f"`{k}` {events.schema[k].dataType.simpleString()}" for k in keys)
    changes = (events.where(F.col(time).isNotNull()).select(*keys, time, F.unix_micros(time).alias("__at")).groupBy(*keys)
               .transformWithState(_Sessions(length, keys), f"{kinds}, first long, last long, events long", "Update", "EventTime"))
    return changes.select(*keys, F.timestamp_micros("first").alias("window_start"),
                          F.timestamp_micros(F.col("last") + length).alias("window_end"), "events")

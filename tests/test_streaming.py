"""Streaming behaviour: late rows against the watermark, exactly-once
landing across restarts and redeliveries, and replay-safe upserts.

All records below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
import time

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given
from hypothesis import strategies as st

from fareline.jobs import streams
from fareline.operators import upsert as keyed
from fareline.operators.upsert import read_keyed, upsert
from fareline.streaming.sessions import add_to_sessions

T0 = dt.datetime(2019, 10, 1, 0, 0)


def _write_batches(folder: str, batches: list[pa.Table]) -> None:
    """One Parquet file per batch, with increasing modification times so the
    file source reads them in order."""
    os.makedirs(folder, exist_ok=True)
    base = time.time() - 1000
    for i, table in enumerate(batches):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table, path)
        os.utime(path, (base + i, base + i))


def _trip(minute_offset: float, pu: int = 1, do: int = 2) -> dict:
    drop = T0 + dt.timedelta(minutes=minute_offset)
    return {"partition": 0, "offset": int(minute_offset * 100), "lpep_pickup_datetime": drop - dt.timedelta(minutes=3),
            "lpep_dropoff_datetime": drop, "PULocationID": pu, "DOLocationID": do, "passenger_count": 1,
            "trip_distance": 1.0, "tip_amount": 0.0}


def _landed_table(rows: list[dict]) -> pa.Table:
    schema = pa.schema([("partition", pa.int32()), ("offset", pa.int64()),
                        ("lpep_pickup_datetime", pa.timestamp("us", tz="UTC")),
                        ("lpep_dropoff_datetime", pa.timestamp("us", tz="UTC")),
                        ("PULocationID", pa.int32()), ("DOLocationID", pa.int32()),
                        ("passenger_count", pa.int32()), ("trip_distance", pa.float64()),
                        ("tip_amount", pa.float64())])
    cols = {f.name: [r[f.name] if not isinstance(r[f.name], dt.datetime) else r[f.name].replace(tzinfo=dt.timezone.utc)
                     for r in rows] for f in schema}
    return pa.table(cols, schema=schema)


def test_upsert_replay_leaves_table_unchanged(spark, monkeypatch):
    monkeypatch.setattr(keyed, "MERGE_EVERY", 2)
    path, kind, keys = os.path.join(tempfile.mkdtemp(prefix="upsert-"), "t"), "a int, b int, n long", ["a", "b"]
    assert read_keyed(spark, path, keys, kind).count() == 0
    batches = [[(1, None, 5), (2, 3, 1)], [(1, None, 7)], [(4, 4, 4)], [(2, 3, None)]]
    want = {}
    for i, rows in enumerate(batches):
        want |= {r[:2]: r for r in rows}
        for _ in range(2):
            upsert(spark.createDataFrame(rows, kind), i, path, keys)
            assert {tuple(r) for r in read_keyed(spark, path, keys, kind).collect()} == set(want.values())
    # A batch whose write broke off before it was listed does not count, and its replay replaces it.
    for name in os.listdir(os.path.join(path, "versions")):
        if f"{3:012d}" in name:
            os.remove(os.path.join(path, "versions", name))
    assert (2, 3, 1) in {tuple(r) for r in read_keyed(spark, path, keys, kind).collect()}
    upsert(spark.createDataFrame(batches[3], kind), 3, path, keys)
    assert {tuple(r) for r in read_keyed(spark, path, keys, kind).collect()} == set(want.values())


def test_readers_of_a_keyed_table_keep_their_version_until_it_is_cleaned_up(spark, monkeypatch):
    monkeypatch.setattr(keyed, "MERGE_EVERY", 2)
    path, kind = os.path.join(tempfile.mkdtemp(prefix="versions-"), "t"), "a int, n long"
    folders = lambda: len(os.listdir(os.path.join(path, "rows")))
    put = lambda number: upsert(spark.createDataFrame([(1, number), (number + 2, number)], kind), number, path, ["a"])
    put(0), put(1)
    before = read_keyed(spark, path, ["a"], kind)
    put(2)  # merges all rows into one folder
    assert sorted(map(tuple, before.collect())) == [(1, 1), (2, 0), (3, 1)]
    want = [(1, 2), (2, 0), (3, 1), (4, 2)]
    assert sorted(map(tuple, read_keyed(spark, path, ["a"], kind).collect())) == want and folders() == 3
    monkeypatch.setattr(keyed, "KEEP_REPLACED", 0.0)
    put(3)
    assert folders() == 2 and len([n for n in os.listdir(os.path.join(path, "versions")) if not n.startswith(".")]) == 1
    assert sorted(map(tuple, read_keyed(spark, path, ["a"], kind).collect())) == [(1, 3), *want[1:], (5, 3)]


def test_sessions_hold_every_trip_once_after_several_runs(spark):
    source = tempfile.mkdtemp(prefix="topic-")
    folder = os.path.join(source, "trip_messages.parquet")
    _write_batches(folder, [_messages_table([_message(0, 0, _trip_json(10)), _message(0, 1, _trip_json(12))])])
    assert [r.trip_count for r in streams.stream_route_sessions(spark, source).collect()] == [2]
    # An earlier trip in time moves the start of the open session.
    for n, minute in enumerate((8, 40), 2):
        pq.write_table(_messages_table([_message(0, n, _trip_json(minute))]), os.path.join(folder, f"part-90{n}.parquet"))
        sessions = streams.stream_route_sessions(spark, source).collect()
        assert sum(r.trip_count for r in sessions) == n + 1


def _message(partition: int, offset: int, value: bytes) -> dict:
    return {"key": None, "value": value, "topic": "green-trips", "partition": partition, "offset": offset,
            "timestamp": T0 + dt.timedelta(seconds=offset), "timestampType": 0}


def _messages_table(rows: list[dict]) -> pa.Table:
    schema = pa.schema([("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()),
                        ("partition", pa.int32()), ("offset", pa.int64()), ("timestamp", pa.timestamp("us")),
                        ("timestampType", pa.int32())])
    return pa.table({f.name: [r[f.name] for r in rows] for f in schema}, schema=schema)


def _trip_json(minute: int, passengers="1.0") -> bytes:
    drop = T0 + dt.timedelta(minutes=minute)
    pick = drop - dt.timedelta(minutes=5)
    return (f'{{"lpep_pickup_datetime": "{pick:%Y-%m-%d %H:%M:%S}", "lpep_dropoff_datetime": "{drop:%Y-%m-%d %H:%M:%S}", '
            f'"PULocationID": 7, "DOLocationID": 9, "passenger_count": {passengers}, "trip_distance": NaN, '
            f'"tip_amount": 1.5}}').encode()


def test_landing_is_exactly_once_across_restarts(spark):
    source = tempfile.mkdtemp(prefix="topic-")
    folder = os.path.join(source, "trip_messages.parquet")
    first = [_message(0, 0, _trip_json(1)), _message(0, 1, _trip_json(2, "NaN")),
             _message(0, 1, _trip_json(2, "NaN")),                         # delivered twice
             _message(1, 0, b'{"lpep_pickup_datetime": "'),               # truncated
             _message(1, 1, _trip_json(3, "2.5"))]
    _write_batches(folder, [_messages_table(first)])
    landed = {(r.partition, r.offset): r for r in streams.stream_parse_messages(spark, source).collect()}
    assert set(landed) == {(0, 0), (0, 1), (1, 1)}
    assert landed[(0, 0)].passenger_count == 1 and landed[(0, 1)].passenger_count is None
    assert landed[(1, 1)].passenger_count is None and landed[(0, 0)].trip_distance != landed[(0, 0)].trip_distance
    # A restart with one redelivered and one new record adds only the new one.
    second = [_message(0, 1, _trip_json(2, "NaN")), _message(0, 2, _trip_json(4))]
    path = os.path.join(folder, "part-900.parquet")
    pq.write_table(_messages_table(second), path)
    again = [(r.partition, r.offset) for r in streams.stream_parse_messages(spark, source).collect()]
    assert sorted(again) == [(0, 0), (0, 1), (0, 2), (1, 1)]
    bad = streams.stream_message_quarantine(spark, source).collect()
    assert [(r.partition, r.offset, r.raw_value) for r in bad] == [(1, 0, '{"lpep_pickup_datetime": "')]
    # Nothing new: nothing changes.
    assert streams.stream_parse_messages(spark, source).count() == 4


def test_landing_hits_resumes_without_loss_or_doubling(spark):
    source = tempfile.mkdtemp(prefix="hits-")
    folder = os.path.join(source, "hit_events.parquet")
    schema = pa.schema([("test_data", pa.int32()), ("event_timestamp", pa.timestamp("ms"))])
    t1 = pa.table({"test_data": [1, 1, None], "event_timestamp": [T0, T0, T0]}, schema=schema)
    _write_batches(folder, [t1])
    assert streams.stream_land_hits(spark, source).count() == 3
    t2 = pa.table({"test_data": [2], "event_timestamp": [T0 + dt.timedelta(hours=1)]}, schema=schema)
    pq.write_table(t2, os.path.join(folder, "part-900.parquet"))
    assert streams.stream_land_hits(spark, source).count() == 4
    hourly = {(r.event_hour.hour, r.test_data): r.num_hits for r in streams.stream_hourly_hits(spark, source).collect()}
    assert hourly == {(0, 1): 2, (0, None): 1, (1, 2): 1}


def test_published_messages_are_complete_json(spark):
    from tests.conftest import data_dir
    values = [json.loads(r.value) for r in streams.publish_trip_messages(spark, data_dir("odd")).collect()]
    assert values, "the month has rows"
    keys = {"lpep_pickup_datetime", "lpep_dropoff_datetime", "PULocationID", "DOLocationID",
            "passenger_count", "trip_distance", "tip_amount"}
    for v in values:
        assert set(v) == keys
        assert v["PULocationID"] is None or isinstance(v["PULocationID"], int)
        assert len(v["lpep_pickup_datetime"]) == 19


@given(st.lists(st.integers(0, 60), min_size=1, max_size=40), st.integers(0, 6))
def test_sessions_do_not_depend_on_the_order_of_events(times, gap):
    sessions, want = [], []
    for at in times:
        add_to_sessions(sessions, at, gap)
    for at in sorted(times):
        if want and at - want[-1][1] <= gap:
            want[-1] = (want[-1][0], at, want[-1][2] + 1)
        else:
            want.append((at, at, 1))
    assert sessions == want

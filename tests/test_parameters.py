"""Reports with parameters of their own, on trips made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from fareline.__main__ import main
from fareline.operators.broadcast import small_side
from fareline.plans import analyses

from .conftest import data_dir


def at(day, hour=0, minute=0):
    return dt.datetime(2019, 10, day, hour, minute)


@pytest.fixture(scope="module")
def zones(spark):
    return spark.createDataFrame([(1, "Mill"), (2, "Quay"), (3, "Quay"), (4, "Park")], "locationid long, zone string")


@pytest.fixture(scope="module")
def green(spark):
    return spark.createDataFrame(
        [(at(5, 9), 1, 2, 30.0, 1.0), (at(5, 23, 59), 2, 4, 20.0, 7.0), (at(5), 3, 9, 25.0, 9.0),
         (at(6), 1, 4, 500.0, None), (at(5, 12), 4, 1, 40.0, 2.0), (at(7), 2, 1, 5.0, 8.0)],
        "lpep_pickup_datetime timestamp, PULocationID long, DOLocationID long, total_amount double, tip_amount double")


def test_top_zones_exceed_the_threshold(green, zones):
    top = lambda over: [tuple(r) for r in analyses.top_pickup_zones_by_revenue(green, zones, "2019-10-05", over).collect()]
    assert top(30) == [(1, "Quay", 45.0), (2, "Park", 40.0)]  # ids of one name add up; 30 itself is not above
    assert top(29.5)[-1] == (3, "Mill", 30.0)


def test_best_tip_from_a_named_zone(green, zones):
    best = lambda zone, first, last: [tuple(r) for r in analyses.largest_tip_dropoff_zone(green, zones, zone, first, last).collect()]
    assert best("Quay", "2019-10-05", "2019-10-07") == [(None, 9.0)]  # drop-off id 9 has no name
    assert best("Quay", "2019-10-06", "2019-10-07") == [("Mill", 8.0)]
    assert best("Mill", "2019-10-05", "2019-10-06") == [("Quay", 1.0)]
    assert best("Nowhere", "2019-10-05", "2019-10-07") == []


def test_recent_trips_begin_at_midnight(spark):
    fact = spark.createDataFrame([("a", at(4, 23, 59)), ("b", at(5)), ("c", at(20))], "tripid string, pickup_datetime timestamp")
    fact = fact.selectExpr("'Green' AS service_type", "*", "1.0 AS total_amount")
    assert sorted(r["tripid"] for r in analyses.recent_trips(fact, 3, "2019-10-08").collect()) == ["b", "c"]


def test_slowest_dropoffs_of_named_zones(spark):
    p90 = spark.createDataFrame(
        [(2019, 11, "Mill", 1, 2, "Quay", 50.0), (2019, 11, "Mill", 1, 4, "Park", 50.0), (2019, 11, "Mill", 1, 1, "Mill", 40.0),
         (2019, 11, "Park", 4, 1, "Mill", 9.0), (2019, 11, "Park", 4, 2, "Quay", 8.0), (2019, 12, "Mill", 1, 3, "Quay", 45.0)],
        "year int, month int, pickup_zone string, pulocationid long, dolocationid long, dropoff_zone string, p90 double")
    slow = lambda names, n: [tuple(r)[3:] for r in analyses.nth_slowest_dropoff(p90, 2019, 11, names, n).collect()]
    assert slow(["Mill"], 2) == [("Mill", 40.0)]  # two share the first rank
    assert slow(["Park"], 1) == [("Mill", 9.0)]


def test_trips_under_way_across_midnight(spark):
    trips = spark.createDataFrame(
        [("A", at(1, 10), at(1, 11)), ("A", at(1, 11), at(1, 12)), ("A", at(1, 23), at(4)), ("A", at(2, 8), at(2, 9)),
         ("A", at(6), at(6)), ("A", at(6), None), ("B", at(9, 5), at(9, 4))],
        "service_type string, pickup_datetime timestamp, dropoff_datetime timestamp")
    got = sorted(tuple(r)[1:] for r in analyses.peak_trips_under_way(trips).collect())
    assert got == [(dt.date(2019, 10, 1), 1, at(1, 10)), (dt.date(2019, 10, 2), 2, at(2, 8)), (dt.date(2019, 10, 3), 1, at(3))]


def test_only_small_sides_are_broadcast(spark):
    wide = spark.range(100).selectExpr("id", "repeat('x', 1000) AS text")
    hinted = lambda df: "hint" in df._jdf.queryExecution().logical().toString().lower()
    assert hinted(small_side(wide))
    assert not hinted(small_side(wide, max_bytes=50_000))
    assert not hinted(small_side(wide, max_rows=99))


def test_missing_revenue_fails_the_run(spark, tmp_path):
    run = lambda folder: main(["run", "monthly_zone_revenue", "--source", data_dir(folder), "--output", str(tmp_path / folder)])
    assert run("odd") == 1
    assert (tmp_path / "odd" / "_SUCCESS").exists()  # the mart is written all the same
    assert run("sf0.01") == 0

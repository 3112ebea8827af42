"""A warehouse that grows by months equals one built at once, and daily summaries answer
for any period what the trips themselves would."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from fareline.jobs import warehouse
from fareline.plans import marts, monthly, summaries
from fareline.plans.monthly import MonthlyWarehouse
from fareline.plans.warehouse import Warehouse
from fareline.sources.versions import Version

from .conftest import data_dir


def same(a, b) -> bool:
    return a.schema.simpleString() == b.schema.simpleString() and a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.fixture(scope="module")
def full(spark):
    return Warehouse(spark, data_dir("odd"))


@pytest.fixture(scope="module")
def grown(spark, full, tmp_path_factory):
    """The same trips, added in three loads whose months are mixed."""
    stored = MonthlyWarehouse(spark, str(tmp_path_factory.mktemp("monthly")))
    for load in range(3):
        ours = F.crc32(F.regexp_extract("filename", r"\d{4}-\d{2}", 0)) % 3 == load
        stored.add(full.raw("green_trips").where(ours), full.raw("yellow_trips").where(ours), full.zones(), f"load {load}")
    return stored


def test_months_added_one_by_one_equal_a_full_build(full, grown):
    whole = {
        monthly.GREEN: full.stage_green(), monthly.YELLOW: full.stage_yellow(), monthly.ZONES: full.dim_zones(), monthly.FACT: full.fact_trips(),
        monthly.REVENUE: full.monthly_zone_revenue(), monthly.GROWTH: full.quarterly_revenue_yoy(),
        "fct_monthly_fare_percentiles": full.monthly_fare_percentiles(collapse=True), "daily_sets": full.daily_sets()}
    for table, rows in whole.items():
        assert same(grown.read(table), rows), table
    assert same(grown.read("daily_totals").drop("fares"), full.daily_totals().drop("fares"))


def test_new_trips_are_stored_once(spark, full, tmp_path):
    """Staged trips go straight into the table, not into a checkpoint first, and what was merged is not kept beside it."""
    stored = MonthlyWarehouse(spark, str(tmp_path / "w"))
    checkpoints = lambda: {p.name for p in Path(spark.sparkContext.getCheckpointDir().removeprefix("file:")).iterdir()}
    before = checkpoints()
    trips = full.raw("yellow_trips").where("VendorID = 1").limit(5).localCheckpoint()
    for load in ("first", "again"):
        stored.add(full.raw("green_trips").where("false"), trips, full.zones(), load)
    assert checkpoints() == before
    files = [p for p in (tmp_path / "w" / monthly.YELLOW).rglob("*.parquet")]
    assert spark.read.parquet(*map(str, files)).count() == 2 * stored.read(monthly.YELLOW).count()  # two versions


def test_a_late_trip_takes_the_place_of_a_stored_one(spark, full, tmp_path):
    """Made-up trips: one of the next file has the key of a stored trip and comes first in order."""
    trip = full.raw("yellow_trips").where("VendorID = 1 AND tpep_pickup_datetime >= '2019-03-05' AND tpep_pickup_datetime < '2019-03-09' AND PULocationID = 161 AND DOLocationID < 200").limit(1)
    stored = MonthlyWarehouse(spark, str(tmp_path))
    none = full.raw("green_trips").where("false")
    assert not stored.add(none, trip.where("false"), full.zones().where("false"), "nothing")
    stored.add(none, trip, full.zones(), "first")
    earlier = trip.withColumns({"tpep_dropoff_datetime": F.col("tpep_dropoff_datetime") - F.expr("INTERVAL 1 SECOND"), "total_amount": F.col("total_amount") + 5})
    later = trip.withColumns({"tpep_dropoff_datetime": F.col("tpep_dropoff_datetime") + F.expr("INTERVAL 1 SECOND"), "total_amount": F.lit(-1.0)})
    stored.add(none, earlier.union(later), full.zones(), "second")
    fact = stored.read(monthly.FACT).collect()
    assert len(fact) == 1 and float(fact[0]["total_amount"]) == pytest.approx(trip.first()["total_amount"] + 5)
    change = stored.revenue_changes("second").collect()
    assert [(r["trips_before"], r["trips_after"], r["revenue_after"] - r["revenue_before"]) for r in change] == [(1, 1, 5)]
    assert stored.revenue_changes("third") is None


def test_adding_a_month_again_changes_nothing(spark, full, grown):
    tables = {table for table, _ in grown.now.folders}
    before = {t: grown.read(t).drop("fares") for t in tables}  # folders of a version never change
    known = grown.revenue_changes("load 2").collect()
    ours = F.contains("filename", F.lit("2019-05"))
    assert grown.add(full.raw("green_trips").where(ours), full.raw("yellow_trips").where(ours), full.zones(), "again")
    assert all(same(grown.read(t).drop("fares"), rows) for t, rows in before.items())
    assert grown.revenue_changes("again").isEmpty()
    assert sorted(grown.revenue_changes("load 2").collect()) == sorted(known) != []


def test_the_job_reports_the_same_twice_and_nothing_for_a_month_without_files(spark):
    source = data_dir("sf0.001")
    first = warehouse.warehouse_add_month(spark, source, "2021-05")
    assert same(first, warehouse.warehouse_add_month(spark, source, "2021-05")) and not first.isEmpty()
    assert warehouse.warehouse_add_month(spark, source, "2031-05").isEmpty()


def test_readers_see_a_change_only_when_it_is_whole(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "n long, part string")
    first = Version(spark, str(tmp_path))
    assert first.read("t") is None
    first.replace("t", rows, F.col("part"), [])
    assert Version(spark, str(tmp_path)).number == 0
    second = first.commit("one")
    second.replace("t", rows.where("n = 1").withColumn("n", F.lit(5).cast("long")), F.col("part"), ["a", "b"])
    assert sorted(r["n"] for r in Version(spark, str(tmp_path)).read("t").collect()) == [1, 2]
    assert [r["n"] for r in second.commit("two").read("t").collect()] == [5]
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        first.commit("meanwhile")


def near(fares, value, fraction) -> bool:
    """Whether a rank of ``value`` is within 1 % (or 1) of the wanted one."""
    rank, slack = math.ceil(fraction * len(fares)), max(1, len(fares) / 100)
    return value in fares and bisect_left(fares, value) + 1 - slack <= rank <= bisect_right(fares, value) + slack


def test_periods_are_answered_from_daily_summaries(spark):
    wh = Warehouse(spark, data_dir("sf0.01"))
    trips = [(r[0], r[1].date(), r[2], r[3], float(r[4]) if r[5] else None) for r in wh.fact_trips().select(
        "service_type", "pickup_datetime", "pickup_locationid", "dropoff_locationid", "fare_amount", F.coalesce(marts.is_paid_fare(), F.lit(False))).collect()]

    def check(row, service, start, end):
        own = [t for t in trips if t[0] == service and start <= t[1] <= end]
        fares = sorted(t[4] for t in own if t[4] is not None)
        assert (row["trips"], row["pickup_zones"], row["routes"]) == (len(own), len({t[2] for t in own}), len({t[2:4] for t in own}))
        assert [row[n] is None for n in marts.FARE_NAMES] == [not fares] * 3
        assert all(near(fares, row[n], f) for f, n in zip(marts.FARE_FRACTIONS, marts.FARE_NAMES)) if fares else True
        return len(fares)

    rows = warehouse.trailing_30_day_summary(spark, data_dir("sf0.01")).collect()
    assert {(r["service_type"], r["day"]) for r in rows} == {(s, d + timedelta(i)) for s, d in {t[:2] for t in trips} for i in range(31)}
    for r in sorted(rows, key=lambda r: (r["service_type"], r["day"]))[::40]:
        check(r, r["service_type"], r["day"] - timedelta(30), r["day"])
    first, last = min(t[1] for t in trips), max(t[1] for t in trips)
    sizes = [check(r, r["service_type"], first, last) for r in summaries.summarise_period(wh.daily_totals(), wh.daily_sets(), str(first), str(last)).collect()]
    assert max(sizes) > 4 * summaries.SKETCH_K  # large enough to make the sketch forget fares

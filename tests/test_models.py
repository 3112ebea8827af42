"""Held-out accuracy of the learned models and shape of the clusters."""

from __future__ import annotations

import shutil
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from fareline.jobs import models
from fareline.plans import models as M
from fareline.plans.warehouse import Warehouse

from .conftest import data_dir


def test_fare_model_beats_half_the_median_baseline(spark):
    source = data_dir("sf0.01")
    scored = models.fare_estimate_model(spark, source)
    train, _ = M.split_by_time(M.fare_population(Warehouse(spark, source).fact_trips()), models.TRAIN_CUTOFF)
    median = train.agg(F.percentile("fare_amount", 0.5)).first()[0]
    mae = scored.agg(F.avg(F.abs(F.col("actual_fare") - F.col("predicted_fare")))).first()[0]
    base = scored.agg(F.avg(F.abs(F.col("actual_fare") - F.lit(median)))).first()[0]
    assert scored.count() > 0 and mae <= 0.5 * base


def test_duration_model_keeps_both_error_bounds(spark):
    """Taxis: about as good as exact route medians; apps: well below one pace for all trips."""
    source = data_dir("sf0.01")
    scored = models.trip_duration_model(spark, source)
    trips = M.timed_trips(Warehouse(spark, source).fact_trips(), spark.read.parquet(f"{source}/app_trips.parquet"))
    train, test = M.split_by_time(trips, models.TRAIN_CUTOFF)
    taxis = train.where("service_type != 'App'")
    usual = taxis.agg(F.percentile("duration", 0.5)).first()[0]
    pace = train.where("service_type = 'App' AND miles > 0").agg(F.percentile(F.col("duration") / F.col("miles"), 0.5)).first()[0]
    pairs = taxis.groupBy("pu", "do").agg(F.percentile("duration", 0.5).alias("m"))
    plain = test.join(pairs, ["pu", "do"], "left").withColumn("m", F.when(F.col("service_type") == "App", F.col("miles") * pace).otherwise(F.coalesce("m", F.lit(usual))))
    joined = scored.join(plain, ["service_type", "tripid"])
    assert joined.count() == scored.count() == test.count() > 0
    error = lambda c: F.avg(F.abs(F.col("actual_seconds") - F.col(c)))
    for rows, bound in (("service_type != 'App'", 1.05), ("service_type = 'App' AND miles > 0", 0.7)):
        ours, theirs = joined.where(rows).agg(error("predicted_seconds"), error("m")).first()
        assert ours <= bound * theirs
    assert scored.where("predicted_seconds IS NULL").isEmpty()


def test_demand_forecast_beats_the_weeks_before_and_ignores_what_comes_after(spark, tmp_path):
    source = data_dir("sf0.01")
    forecast = models.zone_demand_forecast(spark, source).orderBy("locationid", "hour_start").collect()
    start = datetime(2021, 7, 5)
    trips = Counter((r[0], (r[1] - start) // timedelta(hours=1)) for r in spark.read.parquet(f"{source}/app_trips.parquet").select("PULocationID", "pickup_datetime").collect())
    hours = [(zone, hour) for zone in range(1, 266) for hour in range(672)]
    assert [(r[0], (r[1] - start) // timedelta(hours=1)) for r in forecast] == hours
    assert [r["actual_trips"] for r in forecast] == [trips[h] for h in hours]
    ours = sum((r["actual_trips"] - r["predicted_trips"]) ** 2 for r in forecast)
    assert ours <= 0.65 * sum((trips[z, h] - trips[z, h - 672]) ** 2 for z, h in hours)
    for name in ("fhv_trips", "green_trips", "yellow_trips", "taxi_zones"):
        shutil.copyfile(f"{source}/{name}.parquet", tmp_path / f"{name}.parquet")
    spark.read.parquet(f"{source}/app_trips.parquet").where("pickup_datetime < '2021-07-05'").write.parquet(str(tmp_path / "app_trips.parquet"))
    alone = models.zone_demand_forecast(spark, str(tmp_path)).orderBy("locationid", "hour_start").collect()
    assert [r["predicted_trips"] for r in alone] == pytest.approx([r["predicted_trips"] for r in forecast])
    assert not any(r["actual_trips"] for r in alone)


def test_every_pickup_zone_gets_one_cluster(spark):
    source = data_dir("sf0.01")
    out = models.zone_demand_clusters(spark, source, k=4).collect()
    fact = Warehouse(spark, source).fact_trips()
    zones = {r[0] for r in fact.select("pickup_locationid").distinct().collect()}
    assert {r.locationid for r in out} == zones
    assert {r.cluster for r in out} <= {0, 1, 2, 3}
    assert all(1 <= r.peak_weekday <= 7 and 0 <= r.peak_hour <= 23 for r in out)


def test_demand_profiles_are_shares_of_each_zone(spark):
    fact = Warehouse(spark, data_dir("odd")).fact_trips()
    profiles = M.weekly_demand_profiles(fact).collect()
    counts = {r[0]: r[1] for r in fact.where(F.col("pickup_datetime").isNotNull())
              .groupBy("pickup_locationid").count().collect()}
    assert {p.pickup_locationid for p in profiles} == set(counts)
    for p in profiles:
        assert len(p.shares) == M.SLOTS and abs(sum(p.shares) - 1.0) < 1e-9
        assert p.trips == counts[p.pickup_locationid]

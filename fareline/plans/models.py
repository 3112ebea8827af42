"""Learned and graph analyses over the fact table: zone importance in the
trip graph, demand-profile clusters, and fare and duration models."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import diff_seconds
from ..operators.broadcast import small_side
from ..operators.graph import weighted_pagerank


def zone_flow_rank(fact: DataFrame, zones: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of zones in the directed graph of trips, edges weighted by
    trip counts (self-loops included), with zone names."""
    edges = fact.groupBy(F.col("pickup_locationid").alias("src"), F.col("dropoff_locationid").alias("dst")).agg(
        F.count(F.lit(1)).alias("weight"))
    ranks = weighted_pagerank(edges, damping=damping)
    return ranks.join(zones.select(F.col("locationid").alias("id"), "zone"), "id", "left").select(
        F.col("id").alias("locationid"), "zone", "rank")


SLOTS = 7 * 24


def weekly_demand_profiles(fact: DataFrame) -> DataFrame:
    """Per pickup zone: trips and ``shares``, the fraction of its pickups in
    each of the 168 (weekday, hour) slots, Monday 00h first.

    Counts are aggregated per (zone, slot) first, so each zone gathers at
    most 168 small entries.
    """
    slot = ((F.dayofweek("pickup_datetime") + 5) % 7) * 24 + F.hour("pickup_datetime")
    per_slot = (fact.where(F.col("pickup_datetime").isNotNull())
                .groupBy("pickup_locationid", slot.alias("slot")).agg(F.count(F.lit(1)).alias("n")))
    per_zone = per_slot.groupBy("pickup_locationid").agg(
        F.map_from_entries(F.collect_list(F.struct("slot", "n"))).alias("m"), F.sum("n").alias("trips"))
    dense = F.transform(F.sequence(F.lit(0), F.lit(SLOTS - 1)),
                        lambda i: F.coalesce(F.col("m")[i], F.lit(0)).cast("double"))
    return per_zone.select("pickup_locationid", "trips",
                           F.transform(dense, lambda x: x / F.col("trips")).alias("shares"))


def zone_demand_clusters(fact: DataFrame, zones: DataFrame, k: int = 6, seed: int = 7) -> DataFrame:
    """Cluster pickup zones by their weekly hourly demand profile (k-means on
    the unit-length slot-share vectors). Returns zone, trips, cluster and the
    zone's peak slot."""
    profiles = weekly_demand_profiles(fact)
    features = Normalizer(inputCol="profile", outputCol="features", p=2.0).transform(
        profiles.withColumn("profile", array_to_vector("shares"))).checkpoint(eager=True)
    n_zones = features.count()
    model = KMeans(k=max(1, min(k, n_zones)), seed=seed, featuresCol="features").fit(features)
    clustered = model.transform(features)
    peak = F.array_position(F.col("shares"), F.array_max("shares")) - 1
    return clustered.join(zones.select(F.col("locationid").alias("pickup_locationid"), "zone"),
                          "pickup_locationid", "left").select(
        F.col("pickup_locationid").alias("locationid"), "zone", F.col("trips").cast("long"),
        F.col("prediction").cast("long").alias("cluster"),
        (F.floor(peak / 24) + 1).cast("long").alias("peak_weekday"), (peak % 24).cast("long").alias("peak_hour"))


# -- supervised models ------------------------------------------------------------------------

def trip_features(fact: DataFrame) -> DataFrame:
    """Model inputs per fact trip: duration (seconds), distance, ids, time of
    day. Missing codes and distances become -1, a value trees can split off."""
    return fact.select(
        "service_type", "tripid", "pickup_datetime",
        diff_seconds("pickup_datetime", "dropoff_datetime").cast("double").alias("duration"),
        F.coalesce(F.col("trip_distance").cast("double"), F.lit(-1.0)).alias("trip_distance"),
        F.col("fare_amount").cast("double").alias("fare_amount"),
        F.coalesce(F.col("ratecodeid"), F.lit(-1)).cast("double").alias("ratecode"),
        F.col("pickup_locationid").cast("double").alias("pu"),
        F.col("dropoff_locationid").cast("double").alias("do"),
        F.hour("pickup_datetime").cast("double").alias("hour"),
        ((F.dayofweek("pickup_datetime") + 5) % 7 + 1).cast("double").alias("weekday"))


def split_by_time(df: DataFrame, cutoff: str | Column):
    ts, cutoff = F.col("pickup_datetime"), (F.lit(cutoff) if isinstance(cutoff, str) else cutoff).cast("timestamp")
    return df.where(ts < cutoff), df.where(ts >= cutoff)


def _gbt(features: list[str], label: str, seed: int, max_iter: int, max_depth: int) -> Pipeline:
    indexer = StringIndexer(inputCol="service_type", outputCol="service_index", handleInvalid="keep")
    assembler = VectorAssembler(inputCols=["service_index", *features], outputCol="features",
                                handleInvalid="keep")
    gbt = GBTRegressor(featuresCol="features", labelCol=label, lossType="absolute", maxIter=max_iter,
                       maxDepth=max_depth, maxBins=64, seed=seed, stepSize=0.3)
    return Pipeline(stages=[indexer, assembler, gbt])


def fare_population(fact: DataFrame) -> DataFrame:
    f = trip_features(fact)
    return f.where((F.col("fare_amount") > 0) & (F.col("trip_distance") > 0)
                   & (F.col("duration") > 0) & (F.col("duration") <= 3 * 3600))


def fit_fare_model(train: DataFrame, seed: int = 11, max_iter: int = 10, max_depth: int = 5):
    """Gradient-boosted trees (absolute loss) from distance, duration, rate
    code, both zone ids, hour and service to fare."""
    return _gbt(["trip_distance", "duration", "ratecode", "pu", "do", "hour"], "fare_amount",
                seed, max_iter, max_depth).fit(train)


LONGEST = 3 * 3600  # seconds; longer trips are taken for errors
APP = "App"
_SLOT = ["service_type", "weekday", "hour"]
_ROUTE = ["by_app", "pu", "do"]
_BAND = ["service_type", "band"]


def timed_trips(fact: DataFrame, app: DataFrame) -> DataFrame:
    """Trips of all services with a plausible duration, and what it may depend on. Trips
    ordered through apps become the service 'App'."""
    columns = ["service_type", "tripid", "pickup_datetime", "dropoff_datetime", "pickup_locationid", "dropoff_locationid"]
    own = app.select(F.lit(APP), F.col("trip_id").cast("string"), F.col("pickup_datetime").cast("timestamp"), F.col("dropoff_datetime").cast("timestamp"),
                     "PULocationID", "DOLocationID", "trip_miles").toDF(*columns, "miles")
    trips = fact.select(*columns, F.col("trip_distance").cast("double").alias("miles")).unionByName(own)
    # Meters report absurd distances now and then.
    miles = F.when(F.col("miles") > 0, F.greatest(F.least("miles", F.lit(200.0)), F.lit(0.05)))
    return trips.select(
        "service_type", "tripid", "pickup_datetime", diff_seconds("pickup_datetime", "dropoff_datetime").cast("double").alias("duration"),
        (F.col("service_type") == APP).alias("by_app"), F.col("pickup_locationid").alias("pu"), F.col("dropoff_locationid").alias("do"),
        F.weekday("pickup_datetime").alias("weekday"), F.hour("pickup_datetime").alias("hour"), miles.alias("miles"),
        F.floor(F.log2(miles) * 2).alias("band")).where(f"duration > 0 AND duration <= {LONGEST}")


class DurationModel(NamedTuple):
    """What trips of a route take, and how fast trips are by time of the week and distance.

    ``routes`` has the median duration of each pair of zones and ``usual`` that of all; ``pace``
    has seconds a mile by service, weekday and hour, and ``bend`` the factor for a distance.
    """

    routes: DataFrame
    usual: DataFrame
    pace: DataFrame
    bend: DataFrame

    def predict(self, trips: DataFrame) -> DataFrame:
        """Adds ``by_route`` and ``by_pace``, two estimates of the duration."""
        known = (trips.join(small_side(self.routes), _ROUTE, "left").join(F.broadcast(self.usual), "by_app", "left")
                 .join(F.broadcast(self.pace), _SLOT, "left").join(F.broadcast(self.bend), _BAND, "left"))
        by_route = F.coalesce("route_seconds", "usual_seconds", F.lit(0.0))
        by_pace = F.col("miles") * F.col("pace") * F.coalesce("bend", F.lit(1.0))
        return known.select(*trips.columns, by_route.alias("by_route"), F.coalesce(F.least(by_pace, F.lit(float(LONGEST))), by_route).alias("by_pace"))


def fit_durations(trips: DataFrame) -> DurationModel:
    """Fit both estimates. Durations have few distinct values, so their medians are exact;
    those of ratios come from sketches. Either takes little memory for a busy group."""
    routes = trips.groupBy(*_ROUTE).agg(F.percentile("duration", 0.5).alias("route_seconds")).checkpoint()
    usual = trips.groupBy("by_app").agg(F.percentile("duration", 0.5).alias("usual_seconds")).checkpoint()
    moving = trips.where("miles > 0").withColumn("ratio", F.col("duration") / F.col("miles"))
    median = lambda by: F.percentile_approx(F.col("ratio") / by, 0.5, 10_000)
    pace = moving.groupBy(*_SLOT).agg(median(F.lit(1.0)).alias("pace")).checkpoint()
    # Long trips are faster at any hour, and some hours have more of them: one is taken out of the other.
    bend = moving.join(F.broadcast(pace), _SLOT).groupBy(*_BAND).agg(median(F.col("pace")).alias("bend")).checkpoint()
    pace = moving.join(F.broadcast(bend), _BAND).groupBy(*_SLOT).agg(median(F.col("bend")).alias("pace")).checkpoint()
    return DurationModel(routes, usual, pace, bend)


def estimate_errors(predicted: DataFrame) -> dict[str, tuple[float, float]]:
    """Mean absolute error of both estimates per service."""
    error = lambda c: F.avg(F.abs(F.col("duration") - F.col(c)))
    return {r[0]: (r[1], r[2]) for r in predicted.groupBy("service_type").agg(error("by_route"), error("by_pace")).collect()}  # three services


# -- demand ------------------------------------------------------------------------------------

WEEK = 7 * 24
#: Weeks of the overall pattern that count as much as one of the zone's own.
PRIORS = (0.25, 1.0, 4.0, 16.0)


def hourly_pickups(trips: DataFrame, start: str) -> DataFrame:
    """``locationid``, ``hour`` (counted from ``start``, negative before it) and ``n`` pickups."""
    hour = F.floor((F.unix_timestamp(F.col("pickup_datetime").cast("timestamp")) - F.unix_timestamp(F.lit(start).cast("timestamp"))) / 3600)
    return trips.groupBy(F.col("PULocationID").alias("locationid"), hour.alias("hour")).agg(F.count(F.lit(1)).alias("n"))


def weekly_rates(hourly: DataFrame, zones: DataFrame, first: int, last: int, prior: float) -> DataFrame:
    """Expected pickups of every zone and hour of the week, from the hours ``first`` to
    ``last`` (not included), a whole number of weeks.

    A zone's own mean is drawn towards its share of the pattern of all zones, which counts as
    ``prior`` weeks: quiet zones have too few pickups to show a pattern of their own.
    """
    weeks = max(1, (last - first) // WEEK)
    past = hourly.where(F.col("hour").between(first, last - 1)).withColumn("slot", F.pmod("hour", F.lit(WEEK)))
    own = past.groupBy("locationid", "slot").agg(F.sum("n").alias("own"))
    level = past.groupBy("locationid").agg((F.sum("n") / weeks).alias("level"))
    shape = past.groupBy("slot").agg(F.sum("n").alias("all")).select("slot", (F.col("all") / F.sum("all").over(Window.partitionBy())).alias("share"))  # 168 rows
    grid = zones.select("locationid").distinct().withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(WEEK - 1))))
    usual = F.coalesce(F.col("level") * F.col("share"), F.lit(0.0))
    return (grid.join(own, ["locationid", "slot"], "left").join(level, "locationid", "left").join(shape, "slot", "left")
            .select("locationid", "slot", ((F.coalesce("own", F.lit(0)) + prior * usual) / (weeks + prior)).alias("rate")))


def forecast_hours(rates: DataFrame, hourly: DataFrame, zones: DataFrame, first: int, hours: int) -> DataFrame:
    """``locationid``, ``hour``, ``actual`` and ``predicted`` pickups of ``hours`` hours from
    ``first`` on, for every zone."""
    grid = zones.select("locationid").withColumn("hour", F.explode(F.sequence(F.lit(first).cast("long"), F.lit(first + hours - 1).cast("long"))))
    return (grid.withColumn("slot", F.pmod("hour", F.lit(WEEK))).join(rates, ["locationid", "slot"])
            .join(hourly.where(F.col("hour").between(first, first + hours - 1)), ["locationid", "hour"], "left")
            .select("locationid", "hour", F.coalesce("n", F.lit(0)).cast("long").alias("actual"), F.col("rate").alias("predicted")))


def squared_error(forecast: DataFrame) -> float:
    return forecast.agg(F.avg((F.col("actual") - F.col("predicted")) ** 2)).first()[0] or 0.0

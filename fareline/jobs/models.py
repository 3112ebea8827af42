"""Graph, clustering and model jobs over the warehouse fact table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas as S
from ..plans import models as M
from ..plans.warehouse import Warehouse

log = logging.getLogger(__name__)

TRAIN_CUTOFF = "2021-01-01"


def zone_flow_rank(spark: SparkSession, source_dir: str, damping: float = 0.85) -> DataFrame:
    """PageRank of zones in the trip graph."""
    wh = Warehouse(spark, source_dir)
    return M.zone_flow_rank(wh.fact_trips(), wh.dim_zones(), damping)


def zone_demand_clusters(spark: SparkSession, source_dir: str, k: int = 6) -> DataFrame:
    """Pickup zones clustered by weekly hourly demand profile."""
    wh = Warehouse(spark, source_dir)
    return M.zone_demand_clusters(wh.fact_trips(), wh.dim_zones(), k)


def _save_metrics(spark: SparkSession, root: str, metrics: dict[str, float]) -> None:
    spark.createDataFrame([tuple(float(v) for v in metrics.values())], ", ".join(f"`{k}` double" for k in metrics)) \
        .write.mode("overwrite").json(f"{root}/metrics")
    log.info("%s: %s", root.rsplit("/", 1)[-1], metrics)


def fare_estimate_model(spark: SparkSession, source_dir: str, cutoff: str = TRAIN_CUTOFF) -> DataFrame:
    """Fit the fare model on trips before ``cutoff`` and score later trips.

    The fitted pipeline, the scores and the test mean absolute error (with the error of
    always predicting the training median) are saved beside the warehouse.
    """
    wh = Warehouse(spark, source_dir)
    root = f"{wh.root}/models/fare_estimate"
    train, test = M.split_by_time(M.fare_population(wh.fact_trips()), cutoff)
    model = M.fit_fare_model(train)
    model.write().overwrite().save(f"{root}/model")
    model.transform(test).select(
        "service_type", "tripid", F.col("fare_amount").alias("actual_fare"),
        F.col("prediction").cast("double").alias("predicted_fare")).write.mode("overwrite").parquet(f"{root}/scores")
    scored = spark.read.parquet(f"{root}/scores")
    median = train.agg(F.percentile_approx("fare_amount", 0.5, 10_000)).first()[0] or 0.0
    error = lambda guess: F.coalesce(F.avg(F.abs(F.col("actual_fare") - guess)), F.lit(0.0))
    found = scored.agg(error(F.col("predicted_fare")).alias("test_mae"), error(F.lit(median)).alias("median_baseline_mae")).first()
    _save_metrics(spark, root, found.asDict())
    return scored


def trip_duration_model(spark: SparkSession, source_dir: str, cutoff: str = TRAIN_CUTOFF,
                        validation_months: int = 3) -> DataFrame:
    """Expected trip seconds of all services, apps included, learnt from trips before
    ``cutoff`` and scored on later ones.

    There are two estimates: what trips of the same route take, and the distance at the pace
    of that hour of the week. Each service uses the one that was closer in the last
    ``validation_months`` of training. The fitted tables, the scores and the errors are saved
    beside the warehouse.
    """
    wh = Warehouse(spark, source_dir)
    root = f"{wh.root}/models/trip_duration"
    train, test = M.split_by_time(M.timed_trips(wh.fact_trips(), wh.raw(S.APP)), cutoff)
    earlier, validation = M.split_by_time(train, F.add_months(F.lit(cutoff).cast("date"), -validation_months))
    errors = M.estimate_errors(M.fit_durations(earlier).predict(validation))
    paced = [service for service, (by_route, by_pace) in errors.items() if by_pace < by_route]

    model = M.fit_durations(train)
    for name, table in model._asdict().items():
        table.write.mode("overwrite").parquet(f"{root}/{name}")
    guess = F.when(F.col("service_type").isin(paced), F.col("by_pace")).otherwise(F.col("by_route"))
    model.predict(test).select("service_type", "tripid", F.col("duration").alias("actual_seconds"), guess.alias("predicted_seconds")) \
        .write.mode("overwrite").parquet(f"{root}/scores")
    scored = spark.read.parquet(f"{root}/scores")
    found = scored.groupBy("service_type").agg(F.avg(F.abs(F.col("actual_seconds") - F.col("predicted_seconds")))).collect()  # three services
    if found:
        _save_metrics(spark, root, {f"{service}_test_mae": mae for service, mae in found})
    return scored


def zone_demand_forecast(spark: SparkSession, source_dir: str, start: str = "2021-07-05 00:00:00", weeks: int = 4) -> DataFrame:
    """Hourly app pickups of every zone for the ``weeks`` from ``start`` on, learnt from the
    year before, next to what they were.

    Each zone has a rate per hour of the week. How much it leans on the pattern of all zones
    is chosen by forecasting the last ``weeks`` before ``start``. The rates and the mean
    squared error are saved beside the warehouse.
    """
    wh = Warehouse(spark, source_dir)
    root = f"{wh.root}/models/zone_demand"
    zones, ahead = wh.zones().select("locationid").checkpoint(), weeks * M.WEEK
    hourly = M.hourly_pickups(wh.raw(S.APP), start).checkpoint()
    oldest = hourly.where("hour < 0").agg(F.min("hour")).first()[0] or 0
    first = max(-52, -(-oldest // M.WEEK)) * M.WEEK  # whole weeks, of a year at most

    def tried(prior: float) -> float:
        rates = M.weekly_rates(hourly, zones, first, -ahead, prior)
        return M.squared_error(M.forecast_hours(rates, hourly, zones, -ahead, ahead))

    prior = min(M.PRIORS, key=tried) if first < -ahead else M.PRIORS[0]
    M.weekly_rates(hourly, zones, first, 0, prior).write.mode("overwrite").parquet(f"{root}/rates")
    forecast = M.forecast_hours(spark.read.parquet(f"{root}/rates"), hourly, zones, 0, ahead).checkpoint()
    _save_metrics(spark, root, {"test_mse": M.squared_error(forecast), "prior_weeks": prior})
    moment = F.timestamp_seconds(F.unix_timestamp(F.lit(start).cast("timestamp")) + F.col("hour") * 3600)
    return forecast.select("locationid", moment.alias("hour_start"), F.col("actual").alias("actual_trips"), F.col("predicted").alias("predicted_trips"))

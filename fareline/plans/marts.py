"""Marts over the fact tables: revenue, growth and percentile reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import schemas as S
from ..functions import diff_seconds, growth_ratio, year_quarter
from ..operators.broadcast import small_side
from ..operators.percentiles import attach_to_rows, group_percentiles

_REVENUE_SUMS = [(c, f"revenue_monthly_{c if c != 'fare_amount' else 'fare'}") for c in S.MONEY_COLUMNS]


def _mean_of(c: str):
    """Mean of the non-NULL values: exact decimal sum over the count, as double."""
    return F.sum(F.col(c)).cast("double") / F.count(F.col(c))


def monthly_zone_revenue(fact: DataFrame) -> DataFrame:
    """Per pickup zone name, month start and service: eight money sums
    (NULL when every input is NULL), the trip count and two means."""
    grouped = fact.groupBy(
        F.col("pickup_zone").alias("revenue_zone"),
        F.date_trunc("month", F.col("pickup_datetime")).alias("revenue_month"),
        F.col("service_type"),
    )
    return grouped.agg(
        *[F.sum(src).alias(dst) for src, dst in _REVENUE_SUMS],
        F.count(F.lit(1)).alias("total_monthly_trips"),
        _mean_of("passenger_count").alias("avg_monthly_passenger_count"),
        _mean_of("trip_distance").alias("avg_monthly_trip_distance"),
    )


def quarterly_revenue_yoy(fact: DataFrame) -> DataFrame:
    """Quarterly revenue per service with growth on the same quarter a year
    earlier. Quarters without a prior-year quarter are absent; a zero or NULL
    prior revenue gives NULL growth."""
    q = fact.groupBy("service_type", "year", "quarter").agg(
        F.sum("total_amount").alias("quarterly_revenues"))
    prev = q.select(F.col("service_type").alias("__s"), (F.col("year") + 1).alias("__y"),
                    F.col("quarter").alias("__q"), F.col("quarterly_revenues").alias("__prior"))
    joined = q.join(prev, (q["service_type"] == prev["__s"]) & (q["year"] == prev["__y"])
                    & (q["quarter"] == prev["__q"]), "inner")
    return joined.select(
        "year", "quarter",
        F.concat(F.col("year").cast("string"), F.lit("-Q"), F.col("quarter").cast("string")).alias("year_quarter"),
        "service_type", "quarterly_revenues",
        growth_ratio("quarterly_revenues", "__prior").alias("quarterly_yoy_growth"))


FARE_FRACTIONS = (0.97, 0.95, 0.90)
FARE_NAMES = ("p97", "p95", "p90")
_FARE_KEYS = ["service_type", "year", "month"]


def is_paid_fare() -> Column:
    """Whether a trip has a positive fare and distance, and was paid in cash or by card."""
    return ((F.col("fare_amount") > 0) & (F.col("trip_distance") > 0)
            & F.lower(F.col("payment_type_description")).isin("cash", "credit card"))


def paid_fare_population(fact: DataFrame) -> DataFrame:
    """Trips with a positive fare and distance, paid in cash or by card."""
    return fact.where(is_paid_fare())


def monthly_fare_percentiles(fact: DataFrame, collapse: bool = False, exact: bool = True,
                             groups: DataFrame | None = None) -> DataFrame:
    """Fare p97, p95, p90 per service, year and month over paid trips.

    Percentiles are aggregated per group (never a window over a whole month)
    and, unless ``collapse``, attached back to every population row. ``groups`` may
    hold the collapsed result if it is stored already. It has a row per service and
    month, and is broadcast once that is checked, so no fare row is shuffled for it.
    """
    population = paid_fare_population(fact)
    groups = groups or group_percentiles(population, F.col("fare_amount"), _FARE_KEYS,
                               FARE_FRACTIONS, FARE_NAMES, exact=exact)
    if collapse:
        return groups.select(*_FARE_KEYS, *FARE_NAMES)
    rows = population.select(*_FARE_KEYS)
    return attach_to_rows(rows, small_side(groups), _FARE_KEYS).select(*_FARE_KEYS, *FARE_NAMES)


_ROUTE_KEYS = ["year", "month", "pulocationid", "dolocationid"]


def route_durations(fhv_core: DataFrame) -> DataFrame:
    return fhv_core.withColumn("trip_duration", diff_seconds("pickup_datetime", "dropoff_datetime"))


def route_travel_time_p90(fhv_core: DataFrame, collapse: bool = False, exact: bool = True,
                          groups: DataFrame | None = None) -> DataFrame:
    """p90 of for-hire travel seconds per year, month and zone-id pair.

    No duration is filtered out; a NULL drop-off gives a NULL duration that the
    percentile ignores. Unless ``collapse``, every trip row carries its group's
    value and the zone names of its pair. ``groups`` may hold the collapsed result
    if it is stored already.
    """
    # Zone names depend only on the ids, so grouping by them too keeps
    # the groups and carries the names without a second pass.
    keys = _ROUTE_KEYS + ["pickup_zone", "dropoff_zone"]
    out = groups or group_percentiles(route_durations(fhv_core), F.col("trip_duration"), keys, (0.9,), ("p90",), exact=exact)
    if not collapse:
        out = attach_to_rows(fhv_core.select(*keys), out, keys)
    return out.select(*_ROUTE_KEYS, "pickup_zone", "dropoff_zone", "p90")


__all__ = [
    "FARE_FRACTIONS", "FARE_NAMES", "monthly_fare_percentiles", "monthly_zone_revenue",
    "paid_fare_population", "quarterly_revenue_yoy", "route_durations",
    "route_travel_time_p90", "year_quarter",
]

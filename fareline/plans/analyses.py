"""Named analyses over raw, loaded and warehouse trips.

Every function is a lazy DataFrame plan. Filters sit directly above the scans
so they reach Parquet as pushed filters; aggregations run partial (map-side)
before their shuffle; zone lookups are size-checked broadcasts.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import diff_hours, diff_seconds, growth_ratio
from ..operators.broadcast import small_side
from ..operators.ranking import nth_dense, top_k

# Distance bands (miles) of the distance report: label and upper edge;
# a band holds distances above the previous edge up to its own edge.
DISTANCE_BANDS = (
    ("up to 1", 1.0),
    ("1 to 3", 3.0),
    ("3 to 7", 7.0),
    ("7 to 10", 10.0),
    ("over 10", None),
)


def _ts(value) -> Column:
    return F.lit(value).cast("timestamp")


def _day(value) -> Column:
    return F.lit(value).cast("date")


def distance_bands(green: DataFrame, start="2019-10-01 00:00:00", end="2019-11-01 00:00:00",
                   bands=DISTANCE_BANDS) -> DataFrame:
    """Trips dropped off in [start, end) counted per distance band, in one pass.

    All band counts are conditional counts of a single aggregation, unpivoted
    into one row per band; an empty band gives 0 and a NULL distance is in none.
    """
    d = F.col("trip_distance")
    rows = green.where((F.col("lpep_dropoff_datetime") >= _ts(start))
                       & (F.col("lpep_dropoff_datetime") < _ts(end)))
    aggs, lower = [], None
    for i, (_, upper) in enumerate(bands):
        cond = d.isNotNull()
        if lower is not None:
            cond = cond & (d > lower)
        if upper is not None:
            cond = cond & (d <= upper)
        aggs.append(F.count_if(cond).alias(f"b{i}"))
        lower = upper
    counts = rows.agg(*aggs)
    stack = ", ".join(f"'{label}', b{i}" for i, (label, _) in enumerate(bands))
    return counts.selectExpr(f"stack({len(bands)}, {stack}) as (band, trips)").select(
        "band", F.col("trips").cast("long"))


def longest_trip_day(green: DataFrame, first=None, last=None) -> DataFrame:
    """The pickup day holding the single longest trip distance (earliest day
    on a tie), with that distance.

    The day of the maximum per-day maximum is the day of the overall longest
    trip, so this is one top-1 scan rather than a grouped aggregation.
    """
    day = F.to_date("lpep_pickup_datetime")
    rows = green.where(F.col("trip_distance").isNotNull() & F.col("lpep_pickup_datetime").isNotNull())
    if first is not None:
        rows = rows.where(day >= _day(first))
    if last is not None:
        rows = rows.where(day <= _day(last))
    rows = rows.select(day.alias("pickup_day"), F.col("trip_distance").alias("max_trip_distance"))
    return rows.orderBy(F.col("max_trip_distance").desc(), F.col("pickup_day").asc()).limit(1)


def _zone_names(zones: DataFrame) -> DataFrame:
    return small_side(zones.select("locationid", "zone"))


def top_pickup_zones_by_revenue(green: DataFrame, zones: DataFrame, day="2019-10-18",
                                over: float = 13000.0) -> DataFrame:
    """Pickup zone names whose summed total_amount on ``day`` exceeds ``over``,
    largest first (ties by name), with position 1, 2, ..."""
    on_day = green.where((F.col("lpep_pickup_datetime") >= _ts(day))
                         & (F.col("lpep_pickup_datetime") < F.date_add(_day(day), 1).cast("timestamp")))
    per_id = on_day.groupBy("PULocationID").agg(F.sum("total_amount").alias("amount"),
                                                F.count(F.lit(1)).alias("n"))
    z = _zone_names(zones)
    named = per_id.join(z, per_id["PULocationID"] == z["locationid"], "inner")
    per_zone = (named.groupBy("zone").agg(F.sum("amount").alias("total_amount"))
                .where(F.col("total_amount") > F.lit(over)))
    ranked = top_k(per_zone, [F.col("total_amount").desc(), F.col("zone").asc()])
    return ranked.select("position", "zone", F.col("total_amount").cast("double"))


def largest_tip_dropoff_zone(green: DataFrame, zones: DataFrame, pickup_zone: str | None = None,
                             first="2019-10-01", last="2019-10-31") -> DataFrame:
    """Drop-off zone of the best-tipped trip picked up in ``pickup_zone``
    between the inclusive days ``first`` and ``last``.

    NULL tips rank last; ties go to the drop-off zone name that sorts first
    (NULL last). The drop-off zone is NULL when its id is not in the lookup.
    Without ``pickup_zone`` the busiest pickup zone of the range is used.
    """
    in_range = green.where((F.col("lpep_pickup_datetime") >= _ts(first))
                           & (F.col("lpep_pickup_datetime") < F.date_add(_day(last), 1).cast("timestamp")))
    z = _zone_names(zones)
    if pickup_zone is None:
        busiest = (in_range.groupBy("PULocationID").count()
                   .join(z, F.col("PULocationID") == z["locationid"], "inner")
                   .groupBy("zone").agg(F.sum("count").alias("n"))
                   .orderBy(F.col("n").desc(), F.col("zone").asc()).limit(1))
        origin_ids = z.join(busiest.select("zone"), "zone", "left_semi")
    else:
        origin_ids = z.where(F.col("zone") == F.lit(pickup_zone))
    origin_ids = origin_ids.select(F.col("locationid").alias("__origin"))
    candidates = in_range.join(origin_ids,
                               in_range["PULocationID"] == origin_ids["__origin"], "left_semi")
    drop = z.select(F.col("locationid").alias("__do"), F.col("zone").alias("dropoff_zone"))
    with_names = candidates.join(drop, candidates["DOLocationID"] == drop["__do"], "left")
    return (with_names.select("dropoff_zone", F.col("tip_amount").cast("double"))
            .orderBy(F.col("tip_amount").desc_nulls_last(), F.col("dropoff_zone").asc_nulls_last())
            .limit(1))


def longest_trips_hours(yellow: DataFrame, filename="yellow_tripdata_2019-10.parquet", k: int = 5) -> DataFrame:
    """The k longest trip durations in hours within one monthly file."""
    rows = yellow.where(F.col("filename") == filename).select(
        diff_hours("tpep_pickup_datetime", "tpep_dropoff_datetime").alias("hour_difference"))
    return top_k(rows.where(F.col("hour_difference").isNotNull()),
                 [F.col("hour_difference").desc()], k=k).select("position", "hour_difference")


def rarest_pickup_zones(yellow: DataFrame, zones: DataFrame, filename="yellow_tripdata_2019-10.parquet",
                        k: int = 5) -> DataFrame:
    """The k (id, zone) groups with the fewest pickups in one monthly file;
    ids missing from the lookup are dropped, ties go to the smaller id."""
    counts = (yellow.where(F.col("filename") == filename)
              .groupBy("PULocationID").agg(F.count(F.lit(1)).alias("frequency")))
    z = _zone_names(zones)
    named = counts.join(z, counts["PULocationID"] == z["locationid"], "inner").select(
        F.col("locationid").alias("pickup_locationid"), F.col("zone").alias("zone_name"), "frequency")
    return top_k(named, [F.col("frequency").asc(), F.col("pickup_locationid").asc()], k=k).select(
        "position", "pickup_locationid", "zone_name", "frequency")


def best_worst_quarter(yoy: DataFrame, year: int = 2020) -> DataFrame:
    """Per service, the quarter of ``year`` with the highest and with the
    lowest year-on-year growth (earlier quarter on ties)."""
    rows = yoy.where((F.col("year") == year) & F.col("quarterly_yoy_growth").isNotNull())
    g = F.col("quarterly_yoy_growth")
    best = F.max_by(F.struct(g.alias("g"), F.col("year_quarter").alias("q")),
                    F.struct(g, -F.col("quarter")))
    worst = F.min_by(F.struct(g.alias("g"), F.col("year_quarter").alias("q")),
                     F.struct(g, F.col("quarter")))
    agg = rows.groupBy("service_type").agg(best.alias("b"), worst.alias("w"))
    return agg.select("service_type", F.col("b.q").alias("best_year_quarter"), F.col("b.g").alias("best_growth"),
                      F.col("w.q").alias("worst_year_quarter"), F.col("w.g").alias("worst_growth"))


def fare_percentiles_for_month(percentiles: DataFrame, year: int = 2020, month: int = 4) -> DataFrame:
    """One fare percentile row per service for one month (collapsed input)."""
    return percentiles.where((F.col("year") == year) & (F.col("month") == month)).select(
        "service_type", "p97", "p95", "p90")


def nth_slowest_dropoff(p90: DataFrame, year: int = 2019, month: int = 11,
                        pickup_zones: Sequence[str] | None = None, n: int = 2) -> DataFrame:
    """Per pickup zone name, the zone pairs of one month whose p90 travel time
    has dense rank ``n`` from the slowest. ``p90`` is the collapsed route
    percentile table; without ``pickup_zones`` every pickup zone is ranked."""
    rows = p90.where((F.col("year") == year) & (F.col("month") == month) & F.col("p90").isNotNull())
    if pickup_zones is not None:
        rows = rows.where(F.col("pickup_zone").isin(list(pickup_zones)))
    picked = nth_dense(rows, ["pickup_zone"], [F.col("p90").desc()], n)
    return picked.select("pickup_zone", "pulocationid", "dolocationid", "dropoff_zone", "p90")


def _file_filter(rows: DataFrame, files: Sequence[str] | None) -> DataFrame:
    return rows if files is None else rows.where(F.col("filename").isin(list(files)))


def month_range(first: str, last: str) -> list[str]:
    """Every month from ``first`` to ``last`` ('yyyy-MM', inclusive)."""
    y, m = (int(x) for x in first.split("-"))
    ly, lm = (int(x) for x in last.split("-"))
    out = []
    while (y, m) <= (ly, lm):
        out.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def month_files(service: str, first: str, last: str, extension: str) -> list[str]:
    """File names '<service>_tripdata_<yyyy-MM>.<extension>' for every month
    from ``first`` to ``last`` ('yyyy-MM', inclusive)."""
    return [f"{service}_tripdata_{month}.{extension}" for month in month_range(first, last)]


def zero_fare_trip_count(yellow: DataFrame, files: Sequence[str] | None = None) -> DataFrame:
    """Trips with a fare of exactly zero in the given monthly files."""
    if files is None:
        files = month_files("yellow", "2019-01", "2019-06", "parquet")
    rows = _file_filter(yellow, files).where(F.col("fare_amount") == 0.0)
    return rows.agg(F.count(F.lit(1)).alias("trips"))


def distinct_pickup_locations(yellow: DataFrame, files: Sequence[str] | None = None) -> DataFrame:
    """Exact number of distinct non-NULL pickup location ids."""
    rows = _file_filter(yellow, files)
    return rows.agg(F.count_distinct("PULocationID").alias("distinct_pickup_locations"))


def pickups_per_zone(yellow: DataFrame, zones: DataFrame) -> DataFrame:
    """Pickups per zone id with its name; ids missing from the lookup drop out.

    Counting happens before the join, so only one row per id meets the lookup.
    """
    counts = yellow.groupBy("PULocationID").agg(F.count(F.lit(1)).alias("pickups"))
    z = _zone_names(zones)
    return counts.join(z, counts["PULocationID"] == z["locationid"], "inner").select(
        F.col("locationid").alias("pickup_locationid"), F.col("zone").alias("zone_name"), "pickups")


def zones_with_trip_revenue(green: DataFrame, zones: DataFrame, day="2019-10-18") -> DataFrame:
    """Every zone with its pickups and revenue on ``day``; zones without trips
    keep 0 trips and NULL revenue."""
    on_day = green.where((F.col("lpep_pickup_datetime") >= _ts(day))
                         & (F.col("lpep_pickup_datetime") < F.date_add(_day(day), 1).cast("timestamp")))
    per_id = on_day.groupBy("PULocationID").agg(F.count(F.lit(1)).alias("trips"),
                                                F.sum("total_amount").alias("revenue"))
    z = zones.select("locationid", "zone")
    joined = z.join(per_id, z["locationid"] == per_id["PULocationID"], "left")
    return joined.select("locationid", "zone", F.coalesce("trips", F.lit(0)).cast("long").alias("trips"),
                         F.col("revenue").cast("double"))


def trips_with_zone_names(green: DataFrame, zones: DataFrame) -> DataFrame:
    """Every loaded green trip with its pickup and drop-off zone names (NULL
    when an id is NULL or not in the lookup)."""
    z = _zone_names(zones)
    pu = z.select(F.col("locationid").alias("__pu"), F.col("zone").alias("pickup_zone"))
    do = z.select(F.col("locationid").alias("__do"), F.col("zone").alias("dropoff_zone"))
    joined = (green.join(pu, green["PULocationID"] == pu["__pu"], "left")
                   .join(do, green["DOLocationID"] == do["__do"], "left"))
    return joined.select("lpep_pickup_datetime", F.col("PULocationID").cast("long").alias("pulocationid"),
                         F.col("DOLocationID").cast("long").alias("dolocationid"), "pickup_zone",
                         "dropoff_zone", "tip_amount", "total_amount")


def recent_trips(fact: DataFrame, days_back: int | None = None, as_of=None) -> DataFrame:
    """Fact trips picked up on or after midnight ``days_back`` days before
    ``as_of`` (no upper bound). ``days_back`` falls back to the DAYS_BACK
    environment setting, then 30; ``as_of`` defaults to today."""
    if days_back is None:
        days_back = int(os.environ.get("DAYS_BACK", "30"))
    as_of = dt.date.today().isoformat() if as_of is None else str(as_of)
    since = F.date_sub(_day(as_of), int(days_back)).cast("timestamp")
    return fact.where(F.col("pickup_datetime") >= since).select(
        "service_type", "tripid", "pickup_datetime", "total_amount")


def trips_on_day_count(yellow: DataFrame, day="2019-10-15") -> DataFrame:
    """Trips whose pickup falls on ``day`` (midnight to next midnight)."""
    start = F.lit(day).cast("timestamp_ntz")
    end = F.date_add(_day(day), 1).cast("timestamp_ntz")
    rows = yellow.where((F.col("tpep_pickup_datetime") >= start) & (F.col("tpep_pickup_datetime") < end))
    return rows.agg(F.count(F.lit(1)).alias("trips")).select(_day(day).alias("day"), "trips")


def busiest_routes(fact: DataFrame, k: int = 10) -> DataFrame:
    """Per service, the k zone-to-zone routes with the most trips."""
    counts = fact.groupBy("service_type", "pickup_locationid", "dropoff_locationid").agg(
        F.count(F.lit(1)).alias("trips"),
        F.first("pickup_zone").alias("pickup_zone"), F.first("dropoff_zone").alias("dropoff_zone"))
    ranked = top_k(counts, [F.col("trips").desc(), F.col("pickup_locationid").asc(),
                            F.col("dropoff_locationid").asc()], k=k, partition_by=["service_type"])
    return ranked.select("service_type", "position", "pickup_locationid", "dropoff_locationid",
                         "pickup_zone", "dropoff_zone", "trips")


def hourly_pickup_profile(fact: DataFrame) -> DataFrame:
    """Trips and exact median duration (minutes) per service, weekday
    (1 = Monday) and pickup hour."""
    weekday = ((F.dayofweek("pickup_datetime") + 5) % 7 + 1).cast("long")
    minutes = diff_seconds("pickup_datetime", "dropoff_datetime").cast("double") / 60.0
    return (fact.groupBy("service_type", weekday.alias("weekday"),
                         F.hour("pickup_datetime").cast("long").alias("hour"))
            .agg(F.count(F.lit(1)).alias("trips"), F.percentile(minutes, 0.5).alias("median_minutes")))


def daily_trips_by_service(fact: DataFrame) -> DataFrame:
    """Daily trips, revenue, tips and distance per service."""
    return fact.groupBy("service_type", F.to_date("pickup_datetime").alias("pickup_day")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue"),
        F.sum("tip_amount").alias("tips"), F.sum("trip_distance").alias("distance"))


def monthly_payment_mix(fact: DataFrame) -> DataFrame:
    """Monthly share of trips per payment type description and service."""
    counts = fact.groupBy("service_type", "year", "month", "payment_type_description").agg(
        F.count(F.lit(1)).alias("trips"))
    w = Window.partitionBy("service_type", "year", "month")
    return counts.withColumn("share", F.col("trips") / F.sum("trips").over(w))


def fhv_base_monthly_trips(fhv_staged: DataFrame) -> DataFrame:
    """Monthly trips, shared rides and trips with a pickup zone per base."""
    ts = F.col("pickup_datetime")
    return fhv_staged.groupBy("dispatching_base_num", F.year(ts).cast("long").alias("year"),
                              F.month(ts).cast("long").alias("month")).agg(
        F.count(F.lit(1)).alias("trips"), F.count_if(F.col("sr_flag") == 1).alias("shared_trips"),
        F.count("pulocationid").alias("with_pickup_zone"))


def monthly_trip_yoy_growth(fact: DataFrame) -> DataFrame:
    """Monthly trips per service with the same month a year before."""
    counts = fact.groupBy("service_type", "year", "month").agg(F.count(F.lit(1)).alias("trips"))
    prior = counts.select(F.col("service_type").alias("__s"), (F.col("year") + 1).alias("__y"),
                          F.col("month").alias("__m"), F.col("trips").alias("prior_trips"))
    joined = counts.join(prior, (counts["service_type"] == prior["__s"]) & (counts["year"] == prior["__y"])
                         & (counts["month"] == prior["__m"]), "left")
    return joined.select("service_type", "year", "month", "trips", "prior_trips",
                         growth_ratio("trips", "prior_trips").alias("growth"))


def revenue_per_mile_by_borough(fact: DataFrame) -> DataFrame:
    """Yearly revenue per mile by service and pickup borough."""
    rows = fact.where((F.col("trip_distance") > 0) & F.col("total_amount").isNotNull())
    agg = rows.groupBy("service_type", "year", "pickup_borough").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue"),
        F.sum("trip_distance").alias("miles"))
    return agg.withColumn("revenue_per_mile", F.col("revenue").cast("double") / F.col("miles").cast("double"))


def airport_trip_share(fact: DataFrame, zones: DataFrame, airport_label: str = "Airports") -> DataFrame:
    """Monthly share of trips with an airport zone at either end, per service."""
    airports = small_side(zones.where(F.col("service_zone") == airport_label).select("locationid"))
    pu = airports.select(F.col("locationid").alias("__pu"), F.lit(True).alias("__pu_air"))
    do = airports.select(F.col("locationid").alias("__do"), F.lit(True).alias("__do_air"))
    flagged = (fact.join(pu, fact["pickup_locationid"] == pu["__pu"], "left")
                   .join(do, fact["dropoff_locationid"] == do["__do"], "left"))
    touches = F.coalesce(F.col("__pu_air"), F.lit(False)) | F.coalesce(F.col("__do_air"), F.lit(False))
    agg = flagged.groupBy("service_type", "year", "month").agg(
        F.count(F.lit(1)).alias("trips"), F.count_if(touches).alias("airport_trips"))
    return agg.withColumn("share", F.col("airport_trips") / F.col("trips"))


def peak_trips_under_way(trips: DataFrame) -> DataFrame:
    """Per service and day, the largest number of trips under way at one instant and
    the earliest such instant.

    A trip is under way from its pickup until just before its drop-off, on every day
    between them. Changes are summed per instant before they are sorted, and each day is
    sorted on its own, starting from the number still under way at midnight; so the longest
    sort has as many rows as a day has instants, however many trips there are.
    """
    changes = (trips.where("dropoff_datetime > pickup_datetime")
               .selectExpr("service_type", "inline(array(struct(pickup_datetime AS at, 1L AS change), struct(dropoff_datetime AS at, -1L AS change)))")
               .groupBy("service_type", "at").agg(F.sum("change").alias("change"))
               .withColumn("day", F.to_date("at")))
    by_day = Window.partitionBy("service_type").orderBy("day")  # one row a day
    nights = (changes.groupBy("service_type", "day").agg(F.sum("change").alias("change"))
              .withColumns({"left": F.sum("change").over(by_day), "next": F.lead("day").over(by_day)}))
    # Days on which no trip begins or ends still have those that go on.
    last = F.when(F.col("left") > 0, F.date_sub("next", 1)).otherwise(F.col("day"))
    midnights = (nights.withColumn("on", F.explode(F.sequence("day", last)))
                 .select("service_type", F.col("on").cast("timestamp").alias("at"),
                         F.when(F.col("on") == F.col("day"), F.col("left") - F.col("change")).otherwise(F.col("left")).alias("change"),
                         F.col("on").alias("day")))
    # Rows of the same instant are peers in this window, so each has the number after all of them.
    so_far = Window.partitionBy("service_type", "day").orderBy("at")
    return (changes.unionByName(midnights).withColumn("trips", F.sum("change").over(so_far))
            .groupBy("service_type", "day")
            .agg(F.max("trips").alias("peak_trips"), F.max_by("at", F.struct("trips", -F.unix_micros("at"))).alias("peak_at"))
            .where("peak_trips > 0"))

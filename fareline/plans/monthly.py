"""A warehouse that grows by months.

Every table is kept in parts by month of pickup. New files are staged by themselves and meet
the stored trips only in the months they have pickups in: the trips that share a vendor and
pickup time choose their survivor again, and the facts and marts of those months are made
anew. Most late trips belong to the month before, so a new month costs about two months'
work, whatever the warehouse holds.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.dedup import merge_first
from ..session import prepare
from ..sources.versions import Version
from . import core, marts, staging, summaries

GREEN, YELLOW, FACT, ZONES = "stg_green_tripdata", "stg_yellow_tripdata", "fact_trips", "dim_zones"
REVENUE, GROWTH = "dm_monthly_zone_revenue", "fct_quarterly_revenue"


def _month(when: str) -> Column:
    return F.coalesce(F.date_format(F.expr(when), "yyyy-MM"), F.lit("none"))


#: Marts whose rows depend on the trips of one month: how to make them, and when a row's month is.
_BY_MONTH = {
    REVENUE: (marts.monthly_zone_revenue, "revenue_month"),
    "fct_monthly_fare_percentiles": (lambda fact: marts.monthly_fare_percentiles(fact, collapse=True), "make_date(year, month, 1)"),
    "daily_totals": (summaries.daily_totals, "day"),
    "daily_sets": (summaries.daily_sets, "day"),
}


class MonthlyWarehouse:
    """The warehouse stored under ``root``, in its newest version."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = prepare(spark)
        self.now = Version(self.spark, root)

    def read(self, table: str) -> DataFrame | None:
        """A table by its name; None before the first trips are added."""
        return self.now.read(table)

    def add(self, green: DataFrame, yellow: DataFrame, zones: DataFrame, load: str) -> bool:
        """Add raw trips of newly arrived files; False if there are none to add.

        All tables change at once and then equal those of a warehouse built over all trips
        together. Trips that are there already change nothing. ``load`` names the change.
        A zone lookup that differs from the stored one renews the facts of all months.
        """
        next_ = Version(self.spark, self.now.root, self.now.number)
        months: set[str] = set()
        for table, new in ((GREEN, staging.stage_green(green)), (YELLOW, staging.stage_yellow(yellow))):
            months |= next_.merge(table, new, _month("pickup_datetime"),
                                  lambda stored, added: merge_first(stored, added, staging.TRIP_KEYS, staging.survivor_order()))
        dimension, known = core.dim_zones(zones), next_.read(ZONES)
        if not months and known is None:
            return False
        if known is None or not dimension.exceptAll(known).isEmpty() or not known.exceptAll(dimension).isEmpty():
            months |= next_.parts(GREEN) | next_.parts(YELLOW)
            next_.replace(ZONES, dimension, F.lit("all"), ["all"])
        if not months:
            return False

        empty = new.where("false")
        staged = [next_.read(table, months) or empty for table in (GREEN, YELLOW)]
        next_.replace(FACT, core.fact_trips(*staged, next_.read(ZONES)), _month("pickup_datetime"), months)
        fact = next_.read(FACT, months)
        if fact is None:  # no trip of these months has two known zones
            fact = core.fact_trips(empty, empty, next_.read(ZONES))
        with ThreadPoolExecutor(len(_BY_MONTH)) as pool:  # independent tables, written side by side
            list(pool.map(lambda item: next_.replace(item[0], item[1][0](fact), _month(item[1][1]), months), _BY_MONTH.items()))
        # Money is added exactly, so quarters can be added up from the months' revenue.
        if (revenue := next_.read(REVENUE)) is not None:
            month = F.col("revenue_month")
            sums = revenue.select("service_type", F.year(month).cast("long").alias("year"), F.quarter(month).cast("long").alias("quarter"),
                                  F.col("revenue_monthly_total_amount").alias("total_amount"))
            next_.replace(GROWTH, marts.quarterly_revenue_yoy(sums), F.lit("all"), ["all"])
        self.now = next_.commit(load)
        return True

    def revenue_changes(self, load: str) -> DataFrame | None:
        """How the change named ``load`` altered the monthly revenue: a row per group whose
        trips or total revenue differ. Only months that it touched are compared. None if
        there was no such change."""
        after = self.now
        while after.number and after.load != load:
            after = Version(self.spark, after.root, after.number - 1)
        if not after.number:
            return None
        before = Version(self.spark, after.root, after.number - 1)
        changed = {part for (table, part), folder in (before.folders.items() ^ after.folders.items()) if table == REVENUE}
        sides = []
        for name, version in (("before", before), ("after", after)):
            rows = version.read(REVENUE, changed)
            if rows is not None:
                sides.append(rows.select("revenue_zone", "revenue_month", "service_type", F.lit(name).alias("side"), "total_monthly_trips", "revenue_monthly_total_amount"))
        if not sides:
            return None
        both = sides[0] if len(sides) == 1 else sides[0].unionByName(sides[1])
        of = lambda side, column: F.max(F.when(F.col("side") == side, F.col(column)))
        groups = both.groupBy("revenue_zone", "revenue_month", "service_type").agg(
            *[F.coalesce(of(side, "total_monthly_trips"), F.lit(0)).alias(f"trips_{side}") for side in ("before", "after")],
            *[of(side, "revenue_monthly_total_amount").alias(f"revenue_{side}") for side in ("before", "after")])
        return groups.where("trips_before != trips_after OR NOT revenue_before <=> revenue_after")

"""The warehouse: staging, dimension, facts and marts written as lake tables.

Each table is written once per version of its inputs and read back by
whatever needs it, so the marts all read one stored fact table instead of
re-deriving it. Table folders live under
``<lake>/<source>-<hash>/warehouse-<code>-<fingerprint>/``: the fingerprint
covers the names, sizes and times of the raw files, and ``<code>`` the
modules that define the tables, so new inputs or new logic get new tables.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas as S
from ..session import prepare, source_lake_dir
from ..sources.storage import materialize, measured, source_fingerprint
from ..sources.tables import green_as_loaded, read_source, table_path, zone_lookup
from . import core, marts, quality, staging, summaries

#: Zone ids are compared with a list that goes to every task.
MAX_ZONES = 10_000

_WAREHOUSE_INPUTS = (S.GREEN, S.YELLOW, S.FHV, S.ZONES)


def _code_fingerprint() -> str:
    """Hash of the modules that define the stored tables, so a change to
    their logic never reuses tables built by the old logic."""
    import hashlib
    import inspect

    from .. import functions, schemas
    from ..functions import columns
    from ..operators import broadcast, dedup, percentiles
    from .. import __version__
    from . import monthly
    digest = hashlib.sha1()
    try:
        for module in (schemas, functions, columns, broadcast, dedup, percentiles, staging, core, marts, summaries, monthly, quality):
            digest.update(inspect.getsource(module).encode("utf-8"))
    except (OSError, TypeError):
        # Installed without sources: fall back to the package version.
        digest.update(__version__.encode("utf-8"))
    return digest.hexdigest()[:8]


_CODE = _code_fingerprint()


class Warehouse:
    """Lazily built warehouse over one source folder."""

    def __init__(self, spark: SparkSession, source_dir: str, root: str | None = None):
        """The raw files are fingerprinted once per object, so a new one sees
        what has changed since."""
        self.spark = prepare(spark)
        self.source_dir = source_dir.rstrip("/")
        self._root = root

    @property
    def root(self) -> str:
        if self._root is None:
            fp = source_fingerprint(self.spark, [table_path(self.source_dir, t) for t in _WAREHOUSE_INPUTS])
            self._root = f"{source_lake_dir(self.spark, self.source_dir)}/warehouse-{_CODE}-{fp}"
        return self._root

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    # raw inputs -----------------------------------------------------------
    def raw(self, name: str) -> DataFrame:
        return read_source(self.spark, self.source_dir, name)

    def green_loaded(self) -> DataFrame:
        return green_as_loaded(self.raw(S.GREEN))

    def zones(self) -> DataFrame:
        return zone_lookup(self.spark, self.source_dir)

    # stored tables ------------------------------------------------------------
    def _table(self, name: str, build) -> DataFrame:
        return materialize(self.spark, self.path(name), build, measures=lambda: self._measures(name))

    def _measures(self, name: str) -> dict[str, Column]:
        if name in ("stg_green_tripdata", "stg_yellow_tripdata"):
            return quality.staging_measures(self._zone_ids())
        return quality.revenue_measures() if name == "dm_monthly_zone_revenue" else {"rows": F.count(F.lit(1))}

    def _zone_ids(self) -> list[int]:
        """Ids of the zone lookup, a table of a few hundred rows."""
        ids = [r[0] for r in self.zones().where("locationid IS NOT NULL").select("locationid").distinct().limit(MAX_ZONES + 1).collect()]
        if len(ids) > MAX_ZONES:
            raise ValueError(f"the zone lookup has more than {MAX_ZONES} ids")
        return ids

    def measured(self, name: str) -> dict[str, int]:
        """Row count and failed row-level checks of a stored table, taken as it was written."""
        return measured(self.spark, self.path(name), lambda: self._measures(name))

    def dim_zones(self) -> DataFrame:
        return self._table("dim_zones", lambda: core.dim_zones(self.zones()))

    def stage_green(self) -> DataFrame:
        return self._table("stg_green_tripdata", lambda: staging.stage_green(self.raw(S.GREEN)))

    def stage_yellow(self) -> DataFrame:
        return self._table("stg_yellow_tripdata", lambda: staging.stage_yellow(self.raw(S.YELLOW)))

    def stage_fhv(self) -> DataFrame:
        return self._table("stg_fhv_tripdata", lambda: staging.stage_fhv(self.raw(S.FHV)))

    def fact_trips(self) -> DataFrame:
        return self._table("fact_trips", lambda: core.fact_trips(
            self.stage_green(), self.stage_yellow(), self.dim_zones()))

    def fhv_trips_core(self) -> DataFrame:
        return self._table("dim_fhv_trips", lambda: core.fhv_trips_core(self.stage_fhv(), self.dim_zones()))

    def monthly_zone_revenue(self) -> DataFrame:
        return self._table("dm_monthly_zone_revenue", lambda: marts.monthly_zone_revenue(self.fact_trips()))

    def quarterly_revenue_yoy(self) -> DataFrame:
        return self._table("fct_quarterly_revenue", lambda: marts.quarterly_revenue_yoy(self.fact_trips()))

    def monthly_fare_percentiles(self, collapse: bool = False) -> DataFrame:
        if collapse:
            return self._table("fct_monthly_fare_percentiles",
                               lambda: marts.monthly_fare_percentiles(self.fact_trips(), collapse=True))
        return marts.monthly_fare_percentiles(self.fact_trips(), groups=self.monthly_fare_percentiles(collapse=True))

    def route_travel_time_p90(self, collapse: bool = False) -> DataFrame:
        if collapse:
            return self._table("fct_route_travel_time_p90",
                               lambda: marts.route_travel_time_p90(self.fhv_trips_core(), collapse=True))
        return marts.route_travel_time_p90(self.fhv_trips_core(), groups=self.route_travel_time_p90(collapse=True))

    def daily_totals(self) -> DataFrame:
        return self._table("daily_totals", lambda: summaries.daily_totals(self.fact_trips()))

    def daily_sets(self) -> DataFrame:
        return self._table("daily_sets", lambda: summaries.daily_sets(self.fact_trips()))

    def build_all(self, parallel: int = 4) -> dict[str, DataFrame]:
        """Write every warehouse table and return them.

        Tables are built level by level in dependency order; the tables of one
        level do not depend on each other, so up to ``parallel`` of them run
        as concurrent Spark jobs and share the cluster.
        """
        builders = {
            "dim_zones": self.dim_zones,
            "stg_green_tripdata": self.stage_green,
            "stg_yellow_tripdata": self.stage_yellow,
            "stg_fhv_tripdata": self.stage_fhv,
            "fact_trips": self.fact_trips,
            "dim_fhv_trips": self.fhv_trips_core,
            "dm_monthly_zone_revenue": self.monthly_zone_revenue,
            "fct_quarterly_revenue": self.quarterly_revenue_yoy,
            "fct_monthly_fare_percentiles": lambda: self.monthly_fare_percentiles(collapse=True),
            "fct_route_travel_time_p90": lambda: self.route_travel_time_p90(collapse=True),
        }
        levels = [
            ["dim_zones", "stg_green_tripdata", "stg_yellow_tripdata", "stg_fhv_tripdata"],
            ["fact_trips", "dim_fhv_trips"],
            ["dm_monthly_zone_revenue", "fct_quarterly_revenue", "fct_monthly_fare_percentiles",
             "fct_route_travel_time_p90"],
        ]
        self.root  # fingerprint once, before the threads start
        built: dict[str, DataFrame] = {}
        with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
            for level in levels:
                built.update(zip(level, pool.map(lambda name: builders[name](), level)))
        return {name: built[name] for name in builders}

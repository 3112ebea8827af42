"""Approximate aggregates stay within their stated error of brute-force
exact answers computed in DuckDB over the same tables."""

from __future__ import annotations

import math

import pytest

from fareline.jobs import checks
from fareline.sql import oracle_queries

from .compare import duckdb_rows
from .conftest import data_dir

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_within_ten_percent(spark, folder):
    source = data_dir(folder)
    got = {(r.service, r.file_month): r.approx_distinct
           for r in checks.approx_distinct_pickup_locations(spark, source).collect()}
    _, exact = duckdb_rows(source, """
        SELECT 'yellow', regexp_extract(filename, '(\\d{4}-\\d{2})', 1), count(DISTINCT PULocationID) FROM yellow_trips GROUP BY 1, 2
        UNION ALL
        SELECT 'fhv', regexp_extract(filename, '(\\d{4}-\\d{2})', 1), count(DISTINCT PUlocationID) FROM fhv_trips GROUP BY 1, 2""")
    assert set(got) == {(s, m) for s, m, _ in exact}
    for s, m, n in exact:
        assert abs(got[(s, m)] - n) <= 0.1 * n, (s, m, got[(s, m)], n)


def _rank_ok(values_sorted, reported, fraction):
    """``reported`` is a value whose 1-based rank is within 1% of n (at least
    one rank) of ceil(fraction * n)."""
    n = len(values_sorted)
    target = math.ceil(fraction * n)
    slack = max(1, math.ceil(0.01 * n))
    ranks = [i + 1 for i, v in enumerate(values_sorted) if abs(v - reported) < 1e-9]
    return any(abs(r - target) <= slack for r in ranks)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_fare_percentiles_rank_error(spark, folder):
    source = data_dir(folder)
    fact_sql = oracle_queries()["fact_trips"]
    _, rows = duckdb_rows(source, f"""
        SELECT service_type, year, month, list(CAST(fare_amount AS DOUBLE) ORDER BY fare_amount)
        FROM ({fact_sql}) WHERE fare_amount > 0 AND trip_distance > 0
          AND lower(payment_type_description) IN ('cash', 'credit card') GROUP BY 1, 2, 3""")
    groups = {(s, y, m): v for s, y, m, v in rows}
    got = checks.approx_monthly_fare_percentiles(spark, source).collect()
    assert len(got) == len(groups)
    for r in got:
        values = groups[(r.service_type, r.year, r.month)]
        assert r.p90 <= r.p95 <= r.p97
        for f, v in ((0.97, r.p97), (0.95, r.p95), (0.90, r.p90)):
            assert _rank_ok(values, v, f), (r, f)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_route_p90_rank_error(spark, folder):
    source = data_dir(folder)
    core_sql = oracle_queries()["fhv_trips_core"]
    _, rows = duckdb_rows(source, f"""
        SELECT year, month, pulocationid, dolocationid,
          list(CAST(date_diff('second', pickup_datetime, dropoff_datetime) AS DOUBLE)
               ORDER BY date_diff('second', pickup_datetime, dropoff_datetime))
        FROM ({core_sql}) WHERE dropoff_datetime IS NOT NULL GROUP BY 1, 2, 3, 4""")
    groups = {tuple(r[:4]): r[4] for r in rows}
    got = checks.approx_route_travel_p90(spark, source).collect()
    assert len(got) == len(groups)
    for r in got:
        assert _rank_ok(groups[(r.year, r.month, r.pulocationid, r.dolocationid)], r.p90, 0.9), r


@pytest.mark.parametrize("folder", FOLDERS)
def test_hot_zones_thresholds(spark, folder):
    source = data_dir(folder)
    _, rows = duckdb_rows(source, "SELECT PULocationID, count(*) FROM yellow_trips GROUP BY 1")
    n = sum(c for _, c in rows)
    got = {r.pulocationid: r.approx_count for r in checks.hot_pickup_zones_approx(spark, source).collect()}
    for zone, c in rows:
        if c >= 0.05 * n:
            assert zone in got and abs(got[zone] - c) <= 0.01 * n
        if c < 0.04 * n:
            assert zone not in got

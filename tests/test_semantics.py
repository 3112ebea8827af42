"""Edge cases of the building blocks, on small rows built here.

All trip rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import math
import random

import numpy as np
from pyspark.sql import functions as F

from fareline.functions import (double_to_money, integer_text, minute_boundaries, number_text, payment_description,
                                register_sql_functions)
from fareline.operators.graph import weighted_pagerank
from fareline.operators.ranking import top_k
from fareline.operators.sessions import sessionize
from fareline.plans import analyses, marts, quality, staging
from fareline.schemas import GREEN_RAW_COLUMNS, MONEY_COLUMNS


def green_rows(spark, rows):
    """Raw green text rows from dicts; unspecified columns are NULL."""
    full = [tuple(r.get(c) for c in GREEN_RAW_COLUMNS) for r in rows]
    return spark.createDataFrame(full, ", ".join(f"{c} string" for c in GREEN_RAW_COLUMNS))


def test_text_parsing(spark):
    df = spark.createDataFrame([("1",), ("1.0",), ("NaN",), (" 7 ",), ("x",), (None,), ("-2",)], "v string")
    got = df.select(integer_text("v").alias("i"), number_text("v").alias("d")).collect()
    assert [r.i for r in got] == [1, None, None, 7, None, None, -2]
    assert [r.d for r in got] == [1.0, 1.0, None, 7.0, None, None, -2.0]


def test_payment_description_and_minutes(spark):
    df = spark.createDataFrame([(1,), (6,), (7,), (0,), (None,)], "p long")
    assert [r[0] for r in df.select(payment_description("p")).collect()] == \
        ["Credit card", "Voided trip", "EMPTY", "EMPTY", "EMPTY"]
    t = spark.createDataFrame([(dt.datetime(2020, 1, 1, 0, 0, 59), dt.datetime(2020, 1, 1, 0, 1, 1)),
                               (dt.datetime(2020, 1, 1, 0, 2, 0), dt.datetime(2020, 1, 1, 0, 0, 30))],
                              "a timestamp, b timestamp")
    assert [r[0] for r in t.select(minute_boundaries("a", "b")).collect()] == [1, -2]


def test_sql_function_matches_column_function(spark):
    register_sql_functions(spark)
    got = [r[0] for r in spark.sql(
        "SELECT payment_type_description(c) FROM VALUES (1L), (5L), (9L), (NULL) AS t(c)").collect()]
    assert got == ["Credit card", "Unknown", "EMPTY", "EMPTY"]


def test_csv_scan_binds_columns_by_name(spark, tmp_path):
    # Two made-up monthly files whose columns come in different orders.
    (tmp_path / "a.csv").write_text("VendorID,fare_amount\n1,2.5\n")
    (tmp_path / "b.csv").write_text("fare_amount,VendorID\n3.5,2\n")
    from fareline.sources.files import scan_csv
    rows = sorted(tuple(r) for r in scan_csv(spark, [str(tmp_path / "a.csv")], {"VendorID": "long",
                                                                                "fare_amount": "double"}).collect())
    rows += sorted(tuple(r) for r in scan_csv(spark, [str(tmp_path / "b.csv")], {"VendorID": "long",
                                                                                 "fare_amount": "double"}).collect())
    assert rows == [(1, 2.5, "a.csv"), (3.5, 2, "b.csv")]


def test_stage_green_dedup_and_types(spark):
    raw = green_rows(spark, [
        # Two rows share vendor and pickup time: the earlier drop-off survives.
        {"VendorID": "2", "lpep_pickup_datetime": "2019-10-01 10:00:00", "lpep_dropoff_datetime": "2019-10-01 10:20:00",
         "PULocationID": "5", "DOLocationID": "6", "payment_type": "1", "fare_amount": "10.5", "RatecodeID": "1.0"},
        {"VendorID": "2", "lpep_pickup_datetime": "2019-10-01 10:00:00", "lpep_dropoff_datetime": "2019-10-01 10:10:00",
         "PULocationID": "7", "DOLocationID": "8", "payment_type": None, "fare_amount": "3", "RatecodeID": "1"},
        # No vendor: dropped. A '1.0' vendor is not an integer numeral: dropped too.
        {"VendorID": None, "lpep_pickup_datetime": "2019-10-01 11:00:00", "lpep_dropoff_datetime": "2019-10-01 11:05:00"},
        {"VendorID": "1.0", "lpep_pickup_datetime": "2019-10-01 12:00:00", "lpep_dropoff_datetime": "2019-10-01 12:05:00"},
        {"VendorID": "1", "lpep_pickup_datetime": "2019-10-01 13:00:00", "lpep_dropoff_datetime": "2019-10-01 13:05:00",
         "payment_type": "7", "passenger_count": "NaN"},
    ])
    out = {r.vendorid: r for r in staging.stage_green(raw).collect()}
    assert set(out) == {1, 2}
    kept = out[2]
    assert kept.pickup_locationid == 7 and kept.ratecodeid == 1
    assert kept.payment_type == 0 and kept.payment_type_description == "EMPTY"
    assert str(kept.fare_amount) == "3.000000000"
    assert kept.tripid == hashlib.md5(b"2-2019-10-01 10:00:00").hexdigest()
    assert out[1].payment_type == 7 and out[1].payment_type_description == "EMPTY"
    assert out[1].passenger_count is None


def test_stage_yellow_rounding(spark):
    cols = ["VendorID long", "tpep_pickup_datetime timestamp_ntz", "tpep_dropoff_datetime timestamp_ntz",
            "passenger_count double", "trip_distance double", "RatecodeID double", "store_and_fwd_flag string",
            "PULocationID long", "DOLocationID long", "payment_type long", "fare_amount double", "extra double",
            "mta_tax double", "tip_amount double", "tolls_amount double", "improvement_surcharge double",
            "total_amount double", "congestion_surcharge double", "airport_fee double", "filename string"]
    t = dt.datetime(2020, 1, 1, 8)
    row = (1, t, t + dt.timedelta(minutes=5), 2.5, 1.1, float("nan"), "N", 1, 2, None, 5.675, 0.0, 0.5, 1.0,
           0.0, 0.3, 7.475, None, None, "yellow_tripdata_2020-01.parquet")
    df = spark.createDataFrame([row], ", ".join(cols))
    r = staging.stage_yellow(df).first()
    assert r.passenger_count == 3 and r.ratecodeid is None
    assert r.payment_type == 0 and r.trip_type == 1 and str(r.ehail_fee) == "0E-9"
    assert str(r.fare_amount) == "5.675000000"


def test_distance_band_edges(spark):
    rows = [{"lpep_dropoff_datetime": dt.datetime(2019, 10, 5), "trip_distance": d}
            for d in (0.0, 1.0, 3.0, 7.0, 10.0, 10.01, None)]
    rows.append({"lpep_dropoff_datetime": dt.datetime(2019, 11, 1), "trip_distance": 2.0})
    df = spark.createDataFrame([(r["lpep_dropoff_datetime"], r["trip_distance"]) for r in rows],
                               "lpep_dropoff_datetime timestamp, trip_distance double")
    got = {r.band: r.trips for r in analyses.distance_bands(df).collect()}
    assert got == {"up to 1": 2, "1 to 3": 1, "3 to 7": 1, "7 to 10": 1, "over 10": 1}


def _fact(spark, rows):
    schema = ("service_type string, year long, month long, quarter long, fare_amount decimal(38,9), "
              "trip_distance decimal(38,9), payment_type_description string, total_amount decimal(38,9)")
    return spark.createDataFrame(rows, schema)


def test_fare_percentiles_interpolate(spark):
    import decimal
    rows = [("Green", 2020, 1, 1, decimal.Decimal(f), decimal.Decimal(1), "Cash", decimal.Decimal(f))
            for f in range(1, 11)]
    out = marts.monthly_fare_percentiles(_fact(spark, rows), collapse=True).first()
    assert (round(out.p97, 6), round(out.p95, 6), round(out.p90, 6)) == (9.73, 9.55, 9.1)
    assert marts.monthly_fare_percentiles(_fact(spark, rows)).count() == 10


def test_quarterly_growth_needs_prior_year(spark):
    import decimal
    rows = [("Green", y, 1, 1, None, None, "Cash", decimal.Decimal(v)) for y, v in ((2019, 100), (2020, 75), (2022, 50))]
    rows += [("Yellow", 2019, 1, 1, None, None, "Cash", decimal.Decimal(0)),
             ("Yellow", 2020, 1, 1, None, None, "Cash", decimal.Decimal(5))]
    got = {(r.service_type, r.year): r.quarterly_yoy_growth
           for r in marts.quarterly_revenue_yoy(_fact(spark, rows)).collect()}
    assert got == {("Green", 2020): -0.25, ("Yellow", 2020): None}


def test_top_k_positions(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([5.0, 9.0, 9.0, 1.0, 7.0])], "i long, v double")
    got = top_k(df, [F.col("v").desc(), F.col("i").asc()], k=3).collect()
    assert [(r.position, r.i) for r in got] == [(1, 1), (2, 2), (3, 4)]


def _brute_sessions(events, gap):
    out = []
    for key in sorted({k for k, _ in events}):
        ts = sorted(t for k, t in events if k == key)
        start = prev = ts[0]
        n = 1
        for t in ts[1:]:
            if (t - prev).total_seconds() > gap:
                out.append((key, start, prev, n))
                start, n = t, 0
            n += 1
            prev = t
        out.append((key, start, prev, n))
    return sorted(out)


def test_sessionize_matches_brute_force(spark):
    rng = random.Random(5)
    base = dt.datetime(2019, 10, 1)
    events = [("hot", base + dt.timedelta(seconds=s)) for s in range(0, 4000, 170)]   # one long run
    events += [("hot", base + dt.timedelta(seconds=4300)), ("hot", base + dt.timedelta(seconds=4600))]
    events += [("a", base), ("a", base + dt.timedelta(seconds=300)), ("a", base + dt.timedelta(seconds=601))]
    events += [("b", base + dt.timedelta(seconds=rng.randrange(0, 20000))) for _ in range(200)]
    events += [("b", base + dt.timedelta(seconds=50))] * 3          # repeated rows
    df = spark.createDataFrame(events, "k string, t timestamp")
    got = sorted((r.k, r.session_start, r.session_last, r.events)
                 for r in sessionize(df, ["k"], "t", 300, bucket_seconds=600).collect())
    assert got == _brute_sessions(events, 300)


def test_pagerank_matches_fixed_point(spark):
    edges = [(1, 2, 3.0), (2, 1, 1.0), (2, 3, 1.0), (3, 3, 2.0), (1, 4, 1.0), (5, 1, 1.0)]  # 4 is dangling
    df = spark.createDataFrame(edges, "src long, dst long, weight double")
    got = {r.id: r.rank for r in weighted_pagerank(df).collect()}
    ids = sorted(got)
    ix = {v: i for i, v in enumerate(ids)}
    n = len(ids)
    w = np.zeros((n, n))
    for a, b, c in edges:
        w[ix[a], ix[b]] += c
    out = w.sum(1)
    r = np.full(n, 1.0 / n)
    for _ in range(5000):
        m = (r[out > 0, None] * w[out > 0] / out[out > 0, None]).sum(0) + r[out == 0].sum() / n
        r = 0.15 / n + 0.85 * m
    for v in ids:
        assert math.isclose(got[v], r[ix[v]], rel_tol=1e-9)
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-12)


def test_quality_enforce_raises(spark):
    statuses = spark.createDataFrame([("a", "error"), ("b", "pass")], "check_name string, status string")
    try:
        quality.enforce(statuses)
    except quality.DataQualityError as e:
        assert "a" in str(e)
    else:
        raise AssertionError("an error-severity failure must stop the run")


def test_like_with_prefix_equals_like(spark):
    from fareline.functions import like_with_prefix
    names = ["yellow_tripdata_2020-01.parquet", "yellowXtripdata_2020-01.parquet", "green_tripdata_2020-01.csv",
             "yellow_tripdata_2019-12.parquet", "", None]
    df = spark.createDataFrame([(n,) for n in names], "f string")
    for pattern in ("yellow_tripdata_2020%", "%2020%", "_ellow%", "green_tripdata_2020-01.csv", "%"):
        plain = [r[0] for r in df.where(F.col("f").like(pattern)).collect()]
        fast = [r[0] for r in df.where(like_with_prefix("f", pattern)).collect()]
        assert plain == fast, pattern


def test_month_file_names(spark):
    from fareline.functions import file_month, file_service, month_file_name
    df = spark.createDataFrame([("2019-01",), ("2020-12",)], "m string")
    names = [r[0] for r in df.select(month_file_name("fhv", "m", "csv")).collect()]
    assert names == ["fhv_tripdata_2019-01.csv", "fhv_tripdata_2020-12.csv"]
    back = spark.createDataFrame([(n,) for n in names], "f string").select(file_service("f"), file_month("f")).collect()
    assert [tuple(r) for r in back] == [("fhv", "2019-01"), ("fhv", "2020-12")]
    assert analyses.month_files("green", "2020-11", "2021-02", "csv") == [
        "green_tripdata_2020-11.csv", "green_tripdata_2020-12.csv", "green_tripdata_2021-01.csv",
        "green_tripdata_2021-02.csv"]


def test_map_values_applies_python_in_batches(spark):
    from fareline.functions import map_values
    # A made-up collection: the integers 1 to 5 and a NULL.
    df = spark.createDataFrame([(1,), (2,), (3,), (4,), (5,), (None,)], "n long")
    got = [r[0] for r in df.select(map_values("n", lambda v: v * 2, "long")).collect()]
    assert got == [2, 4, 6, 8, 10, None]
    plan = df.select(map_values("n", lambda v: v * 2, "long"))._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" in plan


def test_yellow_amounts_are_deduplicated_as_doubles_and_stay_exact(spark, monkeypatch):
    amounts = [0.1 + 0.2, -0.0, 1.0000000004, 8388607.123456789, 8388609.1234567891, 123456789.12345679, 1e15 / 3, 1e40, math.nan, None]
    rows = spark.createDataFrame([(i, a) for i, a in enumerate(amounts)], "VendorID long, amount double")
    codes = ["RatecodeID", "PULocationID", "DOLocationID", "passenger_count", "payment_type"]
    raw = rows.select("VendorID", *[F.lit(1.0).alias(c) for c in codes], F.lit("N").alias("store_and_fwd_flag"),
                      *[F.lit("2020-01-01").cast("timestamp").alias(f"tpep_{end}_datetime") for end in ("pickup", "dropoff")],
                      *[F.col("amount").alias(c) for c in ["trip_distance", *MONEY_COLUMNS] if c != "ehail_fee"])
    kinds, keep_first = [], staging.keep_first
    monkeypatch.setattr(staging, "keep_first", lambda df, *args: kinds.extend(k for _, k in df.dtypes) or keep_first(df, *args))
    staged = {r.vendorid: (r.trip_distance, r.fare_amount, r.total_amount) for r in staging.stage_yellow(raw).collect()}
    assert staged == {r[0]: (r[1],) * 3 for r in rows.select("VendorID", double_to_money("amount")).collect()}
    assert kinds and not any(k.startswith("decimal") for k in kinds)

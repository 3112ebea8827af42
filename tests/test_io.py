"""Sources and sinks: backfill reruns, landing, the paged API source, JDBC,
file layout and partition pruning.

Trip rows built below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from fareline.sources.api import fetch_page, load_new_rides, read_rides, snake_case

from .conftest import data_dir


def _yellow(rows):
    schema = pa.schema([("VendorID", pa.int64()), ("tpep_pickup_datetime", pa.timestamp("us")),
                        ("tpep_dropoff_datetime", pa.timestamp("us")), ("passenger_count", pa.float64()),
                        ("trip_distance", pa.float64()), ("RatecodeID", pa.float64()),
                        ("store_and_fwd_flag", pa.string()), ("PULocationID", pa.int64()),
                        ("DOLocationID", pa.int64()), ("payment_type", pa.int64()), ("fare_amount", pa.float64()),
                        ("extra", pa.float64()), ("mta_tax", pa.float64()), ("tip_amount", pa.float64()),
                        ("tolls_amount", pa.float64()), ("improvement_surcharge", pa.float64()),
                        ("total_amount", pa.float64()), ("congestion_surcharge", pa.float64()),
                        ("airport_fee", pa.float64()), ("filename", pa.string())])
    cols = {f.name: [] for f in schema}
    for pickup, filename in rows:
        values = {"VendorID": 1, "tpep_pickup_datetime": pickup, "tpep_dropoff_datetime": pickup + dt.timedelta(minutes=9),
                  "PULocationID": 1, "DOLocationID": 2, "filename": filename, "fare_amount": 5.0}
        for f in schema:
            cols[f.name].append(values.get(f.name))
    return pa.table(cols, schema=schema)


def _source_with_yellow(rows) -> str:
    source = tempfile.mkdtemp(prefix="yellow-src-")
    pq.write_table(_yellow(rows), os.path.join(source, "yellow_trips.parquet"))
    return source


def test_api_pages_are_fetched_once_and_only_new_ones_later(spark):
    folder = tempfile.mkdtemp(prefix="pages-")
    log = os.path.join(folder, "log")

    def put(page: int, fares: list[int]) -> None:  # made-up ride records
        with open(os.path.join(folder, f"page-{page}.json"), "w") as fh:
            json.dump([{"Trip_Pickup_DateTime": "2009-06-01 10:00:00", "Fare_Amt": float(f)} for f in fares], fh)

    def fetch(url: str) -> str | None:
        with open(log, "a") as fh:
            fh.write(url.rsplit("-", 1)[1].split(".")[0] + "\n")
        return fetch_page(url)

    def run() -> tuple[list[tuple[int, float]], list[int]]:
        open(log, "w").close()
        rides = load_new_rides(spark, f"file://{folder}/page-{{page}}.json", f"{folder}/store", page_size=2, pages_per_task=2, fetch=fetch)
        found = sorted((r.page_number, r.fare_amt) for r in rides.collect())
        with open(log) as fh:
            return found, sorted(map(int, fh))

    assert run() == ([], [1])
    for page in range(1, 6):
        put(page, [2 * page, 2 * page + 1] if page < 5 else [10])
    put(6, [])
    put(7, [99])  # behind the end of the run
    first = [(n // 2, float(n)) for n in range(2, 11)]
    # Blocks of two pages: 1-2, then 3-4 and 5-6.
    assert run() == (first, [1, 2, 3, 4, 5, 6])
    # Only the last page, which was not full, can have grown.
    assert run() == ([], [5, 6])
    put(5, [10, 11])
    put(6, [12, 13])
    os.remove(os.path.join(folder, "page-7.json"))
    # After blocks 5-6 come two at once, 7-8 and 9-10, which both end at their first page.
    assert run() == ([(5, 11.0), (6, 12.0), (6, 13.0)], [5, 6, 7, 9])
    assert run() == ([], [7])
    assert sorted(r.fare_amt for r in read_rides(spark, f"{folder}/store").collect()) == [float(n) for n in range(2, 14)]


def test_names_of_ride_fields():
    assert snake_case("Trip_Pickup_DateTime") == "trip_pickup_date_time"
    assert snake_case("End_Lat") == "end_lat" and snake_case("vendor_name") == "vendor_name"


def test_stored_table_and_view_serve_sql(spark):
    from fareline.sources.files import create_table_as, register_view
    from fareline.sources.tables import zone_lookup
    zones = zone_lookup(spark, data_dir("odd"))
    location = os.path.join(tempfile.mkdtemp(prefix="ctas-"), "zones_copy")
    stored = create_table_as(zones, "zones_copy_for_test", location)
    assert stored.count() == zones.count() == 265
    register_view(zones.where("borough = 'Unknown'"), "unknown_zones_for_test")
    got = spark.sql("SELECT count(*) FROM zones_copy_for_test z JOIN unknown_zones_for_test u USING (locationid)").first()[0]
    assert got == 2
    # Replacing the stored table keeps one copy of the rows.
    assert create_table_as(zones, "zones_copy_for_test", location).count() == 265


def test_command_line_lists_and_runs_jobs(spark, tmp_path, capsys):
    from fareline.__main__ import available_jobs, main
    jobs = available_jobs()
    assert {"monthly_zone_revenue", "distance_bands", "stream_route_windows", "zone_flow_rank"} <= set(jobs)
    assert main(["list"]) == 0
    assert "distance_bands:" in capsys.readouterr().out
    out = str(tmp_path / "bands")
    assert main(["run", "distance_bands", "--source", data_dir("sf0.01"), "--output", out,
                 "--param", "start=2019-10-01 00:00:00", "--param", "end=2019-11-01 00:00:00"]) == 0
    assert spark.read.parquet(out).count() == 5


def test_warehouse_tables_are_written_once_and_reused(spark):
    from fareline.plans.warehouse import Warehouse
    source = data_dir("odd")
    wh = Warehouse(spark, source)
    first = wh.stage_fhv().count()
    marker = os.path.join(wh.path("stg_fhv_tripdata").replace("file:", ""), "_SUCCESS")
    stamp = os.path.getmtime(marker)
    again = Warehouse(spark, source)
    assert again.root == wh.root
    assert again.stage_fhv().count() == first
    assert os.path.getmtime(marker) == stamp


def test_file_size_stats_match_the_file_system(spark, tmp_path):
    from fareline.sources.files import file_size_stats
    folder = str(tmp_path / "sized")
    spark.range(0, 50_000).selectExpr("id", "cast(id * 7 as string) as s").repartition(3) \
        .write.parquet(folder)
    sizes = [os.path.getsize(os.path.join(folder, f)) for f in os.listdir(folder) if f.endswith(".parquet")]
    row = file_size_stats(spark, folder).first()
    assert row.files == len(sizes) == 3
    assert row.mean_file_mib == round(sum(sizes) / len(sizes) / (1024 * 1024), 2)
    assert row.total_mib == round(sum(sizes) / (1024 * 1024), 2)

"""Behaviour that depends on inputs changing or differing between files."""

from __future__ import annotations

import json
import shutil

import pytest

from fareline.jobs import warehouse
from fareline.operators.graph import weighted_pagerank
from fareline.sources import api
from fareline.sources.files import scan_csv
from fareline.streaming.messages import parse_messages

from .conftest import data_dir


def test_changed_source_files_change_the_next_result(spark, tmp_path):
    source = tmp_path / "source"
    source.mkdir()
    for name in ("fhv_trips", "green_trips", "yellow_trips", "taxi_zones"):
        shutil.copyfile(f"{data_dir('sf0.001')}/{name}.parquet", source / f"{name}.parquet")
    before = warehouse.stage_fhv(spark, str(source)).count()
    spark.read.parquet(str(source / "fhv_trips.parquet")).limit(50).write.parquet(str(tmp_path / "half"))
    part = next((tmp_path / "half").glob("part-*.parquet"))
    shutil.copyfile(part, source / "fhv_trips.parquet")
    assert warehouse.stage_fhv(spark, str(source)).count() <= 50 < before


def test_csv_columns_are_bound_by_name_across_files(spark, tmp_path):
    (tmp_path / "a.csv").write_text("VendorID,fare_amount\n1,2.5\n")
    (tmp_path / "b.csv").write_text("fare_amount,vendorid,extra\n3.5,2,x\n")
    rows = scan_csv(spark, str(tmp_path), {"VendorID": "long", "fare_amount": "double"}).orderBy("VendorID").collect()
    assert [(r["VendorID"], r["fare_amount"], r["extra"], r["filename"]) for r in rows] == [(1, 2.5, None, "a.csv"), (2, 3.5, "x", "b.csv")]


def test_an_empty_page_ends_the_run(spark, tmp_path):
    for page in range(1, 40):
        (tmp_path / f"{page}.json").write_text(json.dumps([] if page in (20, 30) else [{"a": page}]))
    pages = api.land_new_pages(spark, f"file://{tmp_path}/{{page}}.json", f"{tmp_path}/store", pages_per_task=4).read("pages")
    assert sorted(r.page_number for r in pages.collect()) == list(range(1, 20))


@pytest.mark.parametrize(("field", "want"), [("74.0", 74), ('"x"', None), ("74", 74)])
def test_a_badly_typed_field_does_not_spoil_a_message(spark, field, want):
    """Made-up messages."""
    text = ('{"lpep_pickup_datetime": "2019-10-01 00:00:00", "lpep_dropoff_datetime": "2019-10-01 00:05:00", '
            '"PULocationID": %s, "DOLocationID": 7, "passenger_count": NaN, "trip_distance": 1.5, "tip_amount": 0}' % field)
    frame = spark.createDataFrame([(0, 1, None, text.encode()), (0, 2, None, b"\xff\xfe{")], "partition int, offset long, timestamp timestamp, value binary")
    good, bad = parse_messages(frame).orderBy("offset").collect()
    assert good["valid"] and (good["PULocationID"], good["DOLocationID"], good["passenger_count"], good["trip_distance"]) == (want, 7, None, 1.5)
    assert not bad["valid"] and bad["raw_value"] == "��{"


def test_ranks_that_do_not_settle_are_an_error(spark):
    edges = spark.createDataFrame([(1, 2, 1.0), (2, 3, 1.0), (3, 1, 2.0), (1, 3, 1.0)], "src long, dst long, weight double")
    with pytest.raises(ArithmeticError):
        weighted_pagerank(edges, damping=0.9999, max_iter=10)

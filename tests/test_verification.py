"""Landed files are compared by content, and tables are measured while they are written."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from fareline.jobs import checks
from fareline.plans.verification import compare_files
from fareline.plans.warehouse import Warehouse
from fareline.sources.storage import measured

from .conftest import data_dir

#: Made-up rows of five files, with a NaN, NULLs in different places and repeats.
ROWS = [("a", "x", None, 1.0), ("a", None, "x", 1.0), ("a", "x", None, 1.0), ("b", "y", "y", float("nan")), ("b", "z", "z", 0.0),
        ("c", "1", "2", 3.0), ("d", None, None, None), ("e", "k", "k", 5.0), ("e", "k", "k", 5.0)]
COPY = [("a", "x", None, 1.0), ("a", "x", None, 1.0), ("a", "x", None, 1.0), ("b", "z", "z", -0.0), ("b", "y", "y", float("nan")),
        ("d", None, None, None), ("d", None, None, 4.0), ("e", "k", "k", 5.0), ("f", "only", "here", 0.0)]
SCHEMA = "filename string, p string, q string, v double"


@pytest.fixture(scope="module")
def source(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_rows_are_paired_by_all_columns(spark, source):
    found = {r[0]: tuple(r)[1:] for r in compare_files(source, spark.createDataFrame(COPY, SCHEMA).repartition(3)).collect()}
    assert found == {"a": ("mismatch", 3, 3, 1, 1), "b": ("landed", 2, 2, 0, 0), "c": ("missing", 1, 0, 1, 0), "d": ("mismatch", 1, 2, 0, 1), "e": ("mismatch", 2, 1, 1, 0)}
    assert compare_files(source.where("false"), source).isEmpty()


def test_figures_taken_while_writing_equal_those_of_the_stored_tables(spark, tmp_path):
    wh = Warehouse(spark, data_dir("odd"), root=str(tmp_path / "warehouse"))
    tables = wh.build_all()
    for name, rows in tables.items():
        again = rows.agg(*[value.alias(key) for key, value in wh._measures(name).items()]).first().asDict()
        assert wh.measured(name) == again and again["rows"] == rows.count()
    assert wh.measured("stg_green_tripdata")["dropoff"] > 0
    plain = str(tmp_path / "plain")
    tables["dim_zones"].write.parquet(plain)
    assert measured(spark, plain, lambda: {"rows": F.count(F.lit(1))}) == {"rows": tables["dim_zones"].count()}


def test_the_build_report_lists_every_table_and_check(spark):
    report = checks.warehouse_build(spark, data_dir("odd")).collect()
    assert Counter(r["step"] for r in report) == {"table": 10, "check": 11}


def test_rows_of_a_file_are_not_gathered_to_compare_them(spark, monkeypatch):
    source = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], "filename string, x long")
    plans, checkpoint = [], type(source).checkpoint
    monkeypatch.setattr(type(source), "checkpoint", lambda df: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or checkpoint(df))
    found = compare_files(source, source.where("x != 2"))
    assert {r.filename: r.status for r in found.collect()} == {"a": "mismatch", "b": "landed"}
    joins = [line for plan in plans for line in plan.splitlines() if "Join LeftSemi" in line]
    assert joins and all("strategy=broadcast" in line for line in joins)

"""Loading folders of trip files, and tables that must agree with each other."""

from __future__ import annotations

import csv
import gzip
import io
import os
import re
import tempfile

import pytest

from fareline import schemas as S
from fareline.jobs import checks, warehouse
from tests.conftest import data_dir


def _expected(name: str, content: bytes) -> list[tuple]:
    rows = []
    for line in csv.DictReader(io.StringIO(gzip.decompress(content).decode(), newline="")):
        line = {k.lower(): v for k, v in line.items()}
        row = []
        for column in S.GREEN_RAW_COLUMNS[:-1]:
            value = line.get(column.lower()) or None
            if column in S.GREEN_LOADED_DOUBLES:
                value = float(value) if value and re.fullmatch(r"[+-]?[0-9.]+([eE][+-]?[0-9]+)?", value) else None
            row.append(value)
        rows.append((*row, name.removesuffix(".gz")))
    return rows


def test_clean_trips_keep_their_columns(spark):
    root, source = tempfile.mkdtemp(prefix="validated-"), data_dir("odd")
    bad = checks.trip_anomaly_quarantine(spark, source, output_dir=root)
    clean = {s: spark.read.parquet(f"{root}/{s}/clean") for s in ("yellow", "green")}
    raw = {s: spark.read.parquet(f"{source}/{s}_trips.parquet") for s in clean}
    assert all(clean[s].columns == raw[s].columns for s in clean)
    assert sum(t.count() for t in clean.values()) + bad.count() == sum(t.count() for t in raw.values())
    assert bad.where("size(reasons) = 0").isEmpty()


def test_fare_percentiles_reach_trips_without_a_shuffle(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = warehouse.monthly_fare_percentiles(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan

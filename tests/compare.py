"""Compare a Spark result with rows computed by DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from fareline.schemas import APP, RAW_TABLES


def _norm_value(v, places: int = 6):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, places) + 0.0
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x, places) for x in v)
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalize(rows, places: int = 6):
    out = [tuple(_norm_value(v, places) for v in r) for r in rows]
    return sorted(out, key=_sort_key)


def duckdb_rows(source_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in (*RAW_TABLES, APP):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def assert_same(spark_df, source_dir: str, sql: str, places: int = 6):
    cols, expected = duckdb_rows(source_dir, sql)
    got = [tuple(r) for r in spark_df.collect()]
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    ne, ng = normalize(expected, places), normalize(got, places)
    assert len(ng) == len(ne), f"row count {len(ng)} != {len(ne)}"
    for a, b in zip(ng, ne):
        assert a == b, f"first difference:\n spark  {a}\n duckdb {b}"

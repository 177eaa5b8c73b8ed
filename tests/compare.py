"""Compare a Spark result with reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame

TABLES = ("fb_ads", "google_ads", "tiktok_ads", "business_daily")

# DuckDB type names for Spark's simple type names.
_TYPES = {
    "bigint": {"BIGINT"},
    "int": {"INTEGER"},
    "double": {"DOUBLE"},
    "string": {"VARCHAR"},
    "date": {"DATE"},
    "boolean": {"BOOLEAN"},
    "decimal(18,4)": {"DECIMAL(18,4)"},
}


def data_root() -> str:
    """The folder that holds the data sets."""
    return os.environ["TEST_DATA_DIR"]


def duckdb_result(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    types = [str(d[1]) for d in cur.description]
    return names, types, cur.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) if not isinstance(v, (int, float)) else (1, f"{v:.9g}") for v in row)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if a == b:
            return True
        return abs(a - b) <= rel * max(abs(a), abs(b), 1e-300)
    return a == b


def assert_matches(df: DataFrame, folder: str, sql: str, rel: float = 1e-9) -> int:
    """Assert same columns, types, row count and values (floats within ``rel``).

    Returns the number of float cells that differ at all, for reporting.
    """
    names, types, expected = duckdb_result(folder, sql)
    assert df.columns == names, f"columns {df.columns} != {names}"
    for f, t in zip(df.schema.fields, types):
        spark_t = f.dataType.simpleString()
        assert t in _TYPES.get(spark_t, {spark_t.upper()}), f"{f.name}: {spark_t} vs {t}"
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    want = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(want), f"{len(got)} rows != {len(want)}"
    got.sort(key=_key)
    want.sort(key=_key)
    inexact = 0
    for g, w in zip(got, want):
        for a, b, n in zip(g, w, names):
            assert _close(a, b, rel), f"{n}: {a!r} != {b!r} in {g} vs {w}"
            if a != b:
                inexact += 1
    return inexact


def same_rows(a, b):
    return sorted((tuple(r) for r in a.collect()), key=_key) == sorted((tuple(r) for r in b.collect()), key=_key)

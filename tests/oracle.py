"""Compare a Spark result with the same query run in DuckDB."""

from __future__ import annotations

import decimal
import math
import os

import duckdb
from pyspark.sql import DataFrame

SOURCE_TABLES = ("patients", "doctors", "appointments", "admissions", "billing",
                 "pipeline_audit", "ingestion_metadata", "patients_deliveries", "doctors_deliveries",
                 "appointments_deliveries", "admissions_deliveries", "billing_deliveries")


def duckdb_result(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return round(float(v), 2)
    if isinstance(v, float):
        return round(v, 6)
    if hasattr(v, "isoformat"):
        return v.isoformat()[:19] if hasattr(v, "hour") else v.isoformat()
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        return tuple(v.tolist() if hasattr(v, "tolist") else v)
    return v


def _rows(records, columns) -> list[tuple]:
    out = [tuple(_norm(r[c]) for c in columns) for r in records]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def spark_rows(df: DataFrame) -> list[tuple]:
    return _rows([r.asDict() for r in df.collect()], df.columns)


def duck_rows(columns, rows) -> list[tuple]:
    return _rows([dict(zip(columns, r)) for r in rows], columns)


def assert_same(df: DataFrame, folder: str, sql: str, approx_rel: float = 1e-9) -> None:
    columns, rows = duckdb_result(folder, sql)
    assert columns == df.columns, (columns, df.columns)
    got = spark_rows(df)
    want = duck_rows(columns, rows)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=approx_rel, abs_tol=1e-6), (g, w)
            else:
                assert a == b, (g, w)

"""Value comparison of a Spark result with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("txn_lines", "visit_scans", "channel_base", "store_report_raw")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, bool):
        return int(value)
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def normalise(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same(spark_df, sql: str, tables_dir: str) -> int:
    """Assert the Spark result equals the SQL result as a bag of rows."""
    con = duck(tables_dir)
    expected_rel = con.sql(sql)
    exp_cols = [c.lower() for c in expected_rel.columns]
    got_cols = [c.lower() for c in spark_df.columns]
    assert got_cols == exp_cols, f"columns {got_cols} != {exp_cols}"
    expected = normalise(expected_rel.fetchall())
    got = normalise([tuple(r) for r in spark_df.collect()])
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    for g, e in zip(got, expected):
        assert g == e, f"row {g} != {e}"
    return len(got)

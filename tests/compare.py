"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime
import math

import duckdb

TABLES = ("campaigns", "impressions", "app_events", "installs", "rollup_batches")


def duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        if math.isinf(value):
            return ("inf", value > 0)
        return ("num", float(f"{value:.9g}"))
    if isinstance(value, bool):
        return ("bool", value)
    if isinstance(value, int):
        return ("num", float(value))
    if isinstance(value, datetime.datetime):
        return ("ts", value.replace(tzinfo=None).isoformat())
    if isinstance(value, datetime.date):
        return ("date", value.isoformat())
    if value is None:
        return ("null",)
    if hasattr(value, "__float__") and not isinstance(value, str):
        return ("num", float(f"{float(value):.9g}"))
    if isinstance(value, (list, tuple)):
        return ("list", tuple(_norm(v) for v in value))
    if isinstance(value, dict):
        return ("map", tuple(sorted((k, _norm(v)) for k, v in value.items())))
    return ("str", str(value))


def normalised_rows(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=repr)


def _close(a, b) -> bool:
    if a[0] == "num" and b[0] == "num":
        return math.isclose(a[1], b[1], rel_tol=1e-7, abs_tol=1e-7)
    return a == b


def compare(spark_df, con, sql: str) -> tuple[bool, str]:
    """(equal, message): column names and rows must match (doubles to 1e-7)."""
    expected = con.execute(sql)
    exp_cols = [d[0] for d in expected.description]
    exp_rows = expected.fetchall()
    got_cols = spark_df.columns
    if [c.lower() for c in exp_cols] != [c.lower() for c in got_cols]:
        return False, f"columns differ: spark {got_cols} vs sql {exp_cols}"
    got = normalised_rows(tuple(r) for r in spark_df.collect())
    exp = normalised_rows(exp_rows)
    if len(got) != len(exp):
        return False, f"row counts differ: spark {len(got)} vs sql {len(exp)}"
    for i, (g, e) in enumerate(zip(got, exp)):
        if len(g) != len(e) or not all(_close(a, b) for a, b in zip(g, e)):
            return False, f"row {i} differs:\n spark {g}\n sql   {e}"
    return True, f"{len(got)} rows equal"


def frames_equal(left, right) -> tuple[bool, str]:
    """Two Spark DataFrames hold the same rows (doubles to 1e-7), as multisets."""
    if left.columns != right.columns:
        return False, f"columns differ: {left.columns} vs {right.columns}"
    a = normalised_rows(tuple(r) for r in left.collect())
    b = normalised_rows(tuple(r) for r in right.collect())
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        if not all(_close(p, q) for p, q in zip(x, y)):
            return False, f"row {i} differs:\n {x}\n {y}"
    return True, f"{len(a)} rows equal"

"""Row-set comparison of a Spark DataFrame with a DuckDB query result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np

TABLES = ["plc_frames", "landed_frames", "raw_readings", "curated_readings",
          "shift_kpi_target", "bronze_lines"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each table of ``root`` as a view."""
    con = duckdb.connect()
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM "
                    f"'{root}/{table}.parquet'")
    return con


def _norm(value):
    if value is None:
        return ("null",)
    if isinstance(value, float) and math.isnan(value):
        return ("nan",)
    if isinstance(value, (np.floating, float)):
        return ("num", float(value))
    if isinstance(value, (bool, np.bool_)):
        return ("bool", bool(value))
    if isinstance(value, (int, np.integer)):
        return ("num", float(value))
    if isinstance(value, dt.datetime):
        return ("ts", value.replace(tzinfo=None).isoformat())
    if isinstance(value, dt.date):
        return ("ts", dt.datetime.combine(value, dt.time()).isoformat())
    if isinstance(value, dict):
        return ("map", tuple(sorted((k, _norm(v)) for k, v in value.items())))
    if isinstance(value, (list, tuple, np.ndarray)):
        return ("list", tuple(_norm(v) for v in value))
    return ("str", str(value))


def _rows(records, positions: list[int]) -> list[tuple]:
    out = [tuple(_norm(rec[i]) for i in positions) for rec in records]
    return sorted(out, key=repr)


def _close(a, b, rel: float) -> bool:
    if a[0] == "num" and b[0] == "num":
        x, y = a[1], b[1]
        if math.isinf(x) or math.isinf(y):
            return x == y
        return abs(x - y) <= rel * max(1.0, abs(x), abs(y))
    if a[0] == "list" and b[0] == "list":
        return len(a[1]) == len(b[1]) and all(
            _close(p, q, rel) for p, q in zip(a[1], b[1]))
    return a == b


def mismatches(actual, expected, ignore: tuple[str, ...] = (),
               rel: float = 1e-9, limit: int = 5) -> list[str]:
    """Differences between two row sets (order ignored), empty when equal.

    ``actual`` is a Spark DataFrame; ``expected`` a DuckDB relation result
    given as ``(columns, rows)``.  Values are compared as Python objects,
    so NULL and NaN stay distinct.
    """
    want_cols, want_rows = expected
    got_cols = actual.columns
    cols = [c for c in want_cols if c not in ignore]
    missing = [c for c in cols if c not in got_cols]
    if missing:
        return [f"missing columns {missing}; got {list(got_cols)}"]
    got_rows = actual.collect()
    if len(got_rows) != len(want_rows):
        return [f"row count {len(got_rows)} != expected {len(want_rows)}"]
    got = _rows(got_rows, [got_cols.index(c) for c in cols])
    want = _rows(want_rows, [want_cols.index(c) for c in cols])
    problems = []
    for g, w in zip(got, want):
        if not all(_close(a, b, rel) for a, b in zip(g, w)):
            problems.append(f"got {g} want {w}")
            if len(problems) >= limit:
                break
    return problems


def run_sql(con: duckdb.DuckDBPyConnection, text: str):
    """(columns, rows) of a DuckDB query."""
    cur = con.execute(text)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()

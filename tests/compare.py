"""Order-insensitive comparison of query results with float tolerance."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["order_changes", "customer_records", "fx_rates", "rate_payloads", "catalog_files",
          "seen_files", "country_regions", "run_log", "load_marks"]


def duck(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", v.astimezone(dt.timezone.utc).isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if hasattr(v, "asDict"):
        return ("r", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("r", tuple(_norm(x) for x in v.values()))
    return ("v", v)


def _key(row):
    return tuple(repr(("f", round(x[1], 4)) if x[0] == "f" else x) for x in row)


def _close(a, b) -> bool:
    if a[0] == "f" and b[0] == "f":
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-6)
    if a[0] == "l" and b[0] == "l":
        return len(a[1]) == len(b[1]) and all(_close(x, y) for x, y in zip(a[1], b[1]))
    if a[0] == "r" and b[0] == "r":
        return len(a[1]) == len(b[1]) and all(_close(x, y) for x, y in zip(a[1], b[1]))
    if a[0] == "v" and b[0] == "f" or a[0] == "f" and b[0] == "v":
        return a[1] is not None and b[1] is not None and math.isclose(a[1], b[1], abs_tol=1e-6)
    return a == b


def assert_same_rows(actual: list, expected: list, context: str = "") -> None:
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    assert len(a) == len(e), f"{context}: {len(a)} rows, expected {len(e)}"
    for i, (ra, re_) in enumerate(zip(a, e)):
        assert len(ra) == len(re_), f"{context}: row width differs"
        for x, y in zip(ra, re_):
            assert _close(x, y), f"{context}: row {i} differs: {ra} vs {re_}"

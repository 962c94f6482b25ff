"""Comparing Spark results with the SQL statement of the same result run on DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import re

import duckdb

TABLES = ("accounts", "programs", "sales_reps", "deals", "deal_updates", "flat_deals", "targets", "rep_quotas")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "to_pydatetime"):
        return _norm(v.to_pydatetime())
    return v


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def _key(row):
    return tuple((x is None, str(round(x, 4)) if isinstance(x, float) else str(x)) for x in row)


def is_ordered(sql: str) -> bool:
    """True when the statement ends with a top-level ORDER BY (optionally followed by LIMIT)."""
    tail = sql.strip().splitlines()[-3:]
    return any(re.match(r"^ORDER BY", line.strip()) for line in tail)


def spark_rows(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same(got, want, ordered: bool, label: str = "") -> None:
    assert len(got) == len(want), f"{label}: {len(got)} rows, the SQL gives {len(want)}"
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    for i, (g, w) in enumerate(zip(got, want)):
        assert len(g) == len(w), f"{label}: row width {len(g)} vs {len(w)}"
        if not all(_close(a, b) for a, b in zip(g, w)):
            raise AssertionError(f"{label}: row {i} differs\n  spark: {g}\n  sql:   {w}")

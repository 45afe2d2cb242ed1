"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from importlib import resources

import duckdb

TABLES = ("grid_readings", "raw_csv_lines", "run_timings", "point_lines", "run_plan", "live_readings")


def load_sql(package: str, name: str) -> str:
    return resources.files(package).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return ("nan",)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__), str(x)) for x in row)


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _round_key(row):
    out = []
    for x in row:
        if isinstance(x, float):
            out.append((False, "float", f"{x:.6g}"))
        else:
            out.append((x is None, str(type(x).__name__), str(x)))
    return tuple(out)


def assert_same_rows(df, tables_dir: str, sql: str) -> None:
    """Same column names and the same multiset of rows, doubles within 1e-9."""
    cols, expected = duckdb_rows(tables_dir, sql)
    assert df.columns == cols, f"columns {df.columns} != {cols}"
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    exp = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(exp), f"{len(got)} rows, expected {len(exp)}"
    got.sort(key=_round_key)
    exp.sort(key=_round_key)
    for g, e in zip(got, exp):
        assert len(g) == len(e) and all(_close(x, y) for x, y in zip(g, e)), f"row {g} != {e}"

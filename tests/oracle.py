"""Compare a Spark result with a DuckDB reference query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb
import pandas as pd

TABLES = ["access_log", "networks", "host_facts", "kv_lines", "task_attempts"]


def duck(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, Decimal):
        return int(v) if v == int(v) else round(float(v), 9)
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, bool):
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows(data: list[tuple], names: list[str], columns: list[str]) -> list[tuple]:
    idx = [names.index(c) for c in columns]
    out = [tuple(_norm(r[i]) for i in idx) for r in data]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    return cols, rows([tuple(r) for r in df.collect()], cols, cols)


def compare(df, tables_dir: str, sql: str, ignore: tuple[str, ...] = ()) -> tuple[bool, str]:
    """Whether the Spark result equals the reference query's rows as a bag (order ignored)."""
    cols, got = spark_rows(df.drop(*ignore) if ignore else df)
    ref_names, ref_rows = duck(tables_dir, sql)
    missing = [c for c in cols if c not in ref_names]
    if missing:
        return False, f"reference lacks columns {missing}"
    want = rows(ref_rows, ref_names, cols)
    if got == want:
        return True, f"{len(got)} rows equal"
    gs, ws = set(got), set(want)
    extra = [r for r in got if r not in ws][:3]
    lack = [r for r in want if r not in gs][:3]
    return False, f"spark {len(got)} rows, reference {len(want)}; spark only {extra}; reference only {lack}"

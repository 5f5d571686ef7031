"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb

TABLES = ["listen_events", "song_catalog", "log_lines", "song_files", "json_paths"]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, bool) or v is None or isinstance(v, (str, datetime.date)):
        return v
    if isinstance(v, (int, float)):
        return float(v)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else (x if not isinstance(x, float) else round(x, 6))) for x in row)


def same_rows(left: list[tuple], right: list[tuple], rel_tol: float = 1e-9) -> tuple[bool, str]:
    """Equal as multisets of rows; floats equal within ``rel_tol``."""
    a = sorted((tuple(_norm(v) for v in r) for r in left), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in right), key=_key)
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                if not (math.isclose(u, v, rel_tol=rel_tol, abs_tol=1e-9) or (math.isnan(u) and math.isnan(v))):
                    return False, f"{x} != {y}"
            elif u != v:
                return False, f"{x} != {y}"
    return True, ""

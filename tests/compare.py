"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter


def _norm(value, digits: int = 6):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (float, decimal.Decimal)):
        v = float(value)
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(value, int):
        return float(value) if abs(value) < 2**53 else float(f"{float(value):.{digits}g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v, digits)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return _norm(value.asDict(), digits)
    if isinstance(value, (bytes, bytearray)):
        return bytes(value)
    return value


def normalised(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def duckdb_rows(data_dir: str, sql: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(data_dir):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{data_dir}/{name}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def diff(spark_rows, sql_rows, digits: int = 6) -> tuple[Counter, Counter]:
    a, b = normalised(spark_rows, digits), normalised(sql_rows, digits)
    return a - b, b - a

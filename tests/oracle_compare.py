"""Compare a Spark query with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import json
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame

TABLES = ("trip_records", "trip_file_lines", "dock_stations", "fleet_stats", "station_versions",
          "dock_readings", "weather_obs", "postal_areas", "system_summary")


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(sf_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) if abs(v) < 1e6 else float(f"{v:.{digits + 6}g}")
    if isinstance(v, dict):
        return tuple(sorted((_norm(k, digits), _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=False), digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, str) and v[:1] in "{[":
        try:
            return ("json", _norm(json.loads(v), digits))
        except ValueError:
            return v
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def spark_rows(df: DataFrame, digits: int) -> Counter:
    return Counter(tuple(_norm(x, digits) for x in r) for r in df.collect())


def duck_rows(con, sql: str, columns: list[str], digits: int) -> Counter:
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    out = Counter()
    for r in rel.fetchall():
        out[tuple(_norm(r[i], digits) for i in idx)] += 1
    return out


def compare(df: DataFrame, con, sql: str, digits: int = 6) -> tuple[int, int, list, list]:
    """Rows only in Spark and rows only in DuckDB (a few of each)."""
    a = spark_rows(df, digits)
    b = duck_rows(con, sql, df.columns, digits)
    only_a = list((a - b).elements())
    only_b = list((b - a).elements())
    return sum(a.values()), sum(b.values()), only_a[:5], only_b[:5]

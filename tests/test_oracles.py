"""Every query that has DuckDB SQL stating its result is compared with it, row for
row, on the sample tables and on the small table set with nulls and repeats."""

from __future__ import annotations

import importlib
import os

import pytest

from tests.oracle_compare import compare, duck

SQL_MODULES = ("trips_sql", "stations_sql", "flows_sql", "demand_sql", "occupancy_sql",
               "weather_sql", "datasets_sql")
PLAN_MODULES = ("trips", "stations", "flows", "demand", "occupancy", "weather", "exports",
                "streams")


def _pairs():
    plans = [importlib.import_module(f"velotide.plans.{m}") for m in PLAN_MODULES]
    out = []
    for m in SQL_MODULES:
        mod = importlib.import_module(f"velotide.plans.{m}")
        for const, sql in vars(mod).items():
            if not (const.endswith("_SQL") and isinstance(sql, str)):
                continue
            name = const[:-4].lower()
            fn = next(getattr(p, name) for p in plans if hasattr(p, name))
            out.append((name, fn, sql))
    return out


PAIRS = _pairs()


def _folders(data_dir: str) -> list[str]:
    folders = [os.path.join(data_dir, "sf0.01")]
    odd = os.path.join(os.path.dirname(os.path.normpath(data_dir)), "odd")
    inner = os.path.join(data_dir, "odd")
    folders += [p for p in (inner, odd) if os.path.isdir(p)][:1]
    return folders


@pytest.mark.parametrize("name,fn,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_query_matches_sql(spark, data_dir, name, fn, sql):
    for folder in _folders(data_dir):
        n_spark, n_sql, only_spark, only_sql = compare(fn(spark, folder), duck(folder), sql)
        assert not only_spark and not only_sql, (folder, only_spark, only_sql)
        assert n_spark == n_sql

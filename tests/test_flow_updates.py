"""Flow counts kept current month by month, and stored trips read from a date on."""

from __future__ import annotations

import os
from datetime import datetime

from tests.oracle_compare import spark_rows
from velotide.operators import flow_updates
from velotide.operators import flows as fl
from velotide.plans import flows, inputs
from velotide.sinks.tables import read_stored, read_trips, write_trips


def _files(folder: str) -> dict[str, float]:
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f))
            for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def test_periods_arrive_one_by_one(spark, data_dir, tmp_path):
    base, store = os.path.join(data_dir, "sf0.01"), str(tmp_path / "store")
    trips, stations = inputs.trips(spark, base).cache(), inputs.feed_catalogue(spark, base)
    periods = sorted(r.period for r in trips.select("period").distinct().collect())
    found, before = [], {}
    for period in [*periods, periods[-1]]:
        flow_updates.add_trips(trips.where(trips.period == period), stations, store)
        found.append(spark_rows(flow_updates.revisions(read_stored(spark, store), period), 6))
        after = _files(store)
        kept = {f: t for f, t in before.items() if f"period={period}" not in f}
        assert kept.items() <= after.items()
        before = after
    assert found[-1] == found[-2]
    assert sum(map(len, found[:-1])) == flows.monthly_flow_update(spark, base).count()
    now = flow_updates.current_counts(read_stored(spark, store))
    want = flows.flow_station_bins(spark, base).select(now.columns)
    assert spark_rows(now, 6) == spark_rows(want, 6)


def test_stored_trips_skip_earlier_months(spark, data_dir, tmp_path):
    base, path = os.path.join(data_dir, "sf0.01"), str(tmp_path / "trips")
    trips, stations = inputs.trips(spark, base), inputs.feed_catalogue(spark, base)
    write_trips(trips, path)
    start, end = datetime(2022, 8, 1), datetime(2022, 9, 1)
    stored = fl.select_trips(read_trips(spark, path, start), stations, start, end)
    plan = stored._jdf.queryExecution().executedPlan().toString()
    assert "period" in plan.split("PartitionFilters: [")[1].split("]")[0]
    want = fl.select_trips(trips, stations, start, end).select(stored.columns)
    assert spark_rows(stored, 6) == spark_rows(want, 6)
    assert {r.period for r in stored.select("period").distinct().collect()} >= {"202208", "202209"}

"""Physical plans of the main queries: no Python evaluation of rows, no nested-loop or
Cartesian joins, and filters and column pruning reaching the Parquet scans."""

from __future__ import annotations

import contextlib
import io
import os
import re

import pytest

from velotide.plans import demand, exports, flows, occupancy, stations, trips, weather

QUERIES = {
    "ingest_trips": trips.ingest_trips,
    "identifier_audit": trips.identifier_audit,
    "approx_active_stations": trips.approx_active_stations,
    "flow_station_bins": flows.flow_station_bins,
    "flow_od_counts": flows.flow_od_counts,
    "flow_frames": flows.flow_frames,
    "flow_dataset_family": flows.flow_dataset_family,
    "flow_dataset_document": exports.flow_dataset_document,
    "demand_bucket_counts": demand.demand_bucket_counts,
    "demand_dataset": demand.demand_dataset,
    "station_daily_balance": demand.station_daily_balance,
    "occupancy_changes": occupancy.occupancy_changes,
    "occupancy_dataset_document": occupancy.occupancy_dataset_document,
    "snapshot_gap_report": occupancy.snapshot_gap_report,
    "station_distances": stations.station_distances,
    "weather_frames": weather.weather_frames,
}

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin",
             "CartesianProduct", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_plan_stays_in_the_jvm(spark, data_dir, name):
    plan = _plan(QUERIES[name](spark, os.path.join(data_dir, "sf0.001")))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


def test_flow_scan_is_pruned_and_filtered(spark, data_dir):
    plan = _plan(flows.flow_station_bins(spark, os.path.join(data_dir, "sf0.001")))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan[plan.index("trip_records"):])
    assert schema is not None
    read = schema.group(1)
    assert "rideable_type" not in read and "member_casual" not in read
    assert re.search(r"PushedFilters: \[[^\]]*started_at", plan)


def test_flow_document_reads_trips_once(spark, data_dir):
    plan = _plan(exports.flow_dataset_document(spark, os.path.join(data_dir, "sf0.001")))
    assert len(re.findall(r"Location: [^\n]*trip_records", plan)) == 1

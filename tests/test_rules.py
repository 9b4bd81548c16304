"""Hand-worked cases of CSV lines, audits, forecasts, weather records and zone settings.

All rows are made up for the tests.
"""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from velotide.operators import occupancy as oc
from velotide.operators import trips as tr
from velotide.operators import weather as wx
from velotide.operators import zones as zn
from velotide.operators.forecast import usual_week_errors
from velotide.operators.kmeans import kmeans
from velotide.plans.datasets import export_zone_flow_datasets
from velotide.profiles import ZONE_FLOW_REGIONS, Split
from velotide.sinks.materialize import reuse
from velotide.sinks.tables import write_trips
from velotide.sources.legacy_lines import legacy_ends

DAY = 86_400


def _legacy_line(start_name: str, stop_id: str, stop_name: str) -> str:
    return (f'60,"2022-01-01 00:00:00","2022-01-01 00:10:00",S1,"{start_name}",1,2,{stop_id},'
            f'"{stop_name}",1,2,7,Member,1980,0')


@pytest.fixture(scope="module")
def legacy(spark):
    texts = ["header", _legacy_line('The ""Dock"", East', "E1", "End"),
             _legacy_line("Quay\\", "E2", "North\u0085End"), _legacy_line("Mill", "NULL", "")]
    return spark.createDataFrame(
        [(i, "202201-lake-tripdata_1.csv", i, t) for i, t in enumerate(texts)],
        "line_id long, file_name string, line_no int, text string")


def test_legacy_fields_keep_quotes_and_backslashes(legacy):
    got = {(*r.ids, *r.names) for r in legacy_ends(legacy).collect()}
    assert got == {("S1", "E1", 'The "Dock", East', "End"), ("S1", "E2", "Quay\\", "North\u0085End"),
                   ("S1", None, "Mill", None)}


def test_field_audit_finds_the_field_in_use(spark, legacy):
    feed = spark.createDataFrame([("lake", "1", "S1", "Mill"), ("lake", "E1", None, "End"),
                                  ("other", "E2", "E2", "x")],
                                 "provider string, station_id string, short_name string, name string")
    modern = spark.createDataFrame(
        [("lake", "", "S1", "NULL", None)],
        "provider string, start_station_id string, end_station_id string, "
        "start_station_name string, end_station_name string")
    got = {r.verify_field: (r.total, r.empty, r.nan, r.missing, r.valid)
           for r in tr.station_field_audit(modern, legacy, feed).collect()}
    assert got == {"station_id": (8, 1, 1, 5, 1), "short_name": (8, 1, 1, 2, 4),
                   "name": (8, 0, 2, 4, 2)}


def test_usual_week_errors(spark):
    bins = "provider string, index long, station_id string, in_interval long"
    training = spark.createDataFrame([("p", 0, "A", 3), ("p", 7, "A", 1), ("p", 2, "A", 4)], bins)
    held = spark.createDataFrame([("p", 0, "A", 5), ("p", 1, "C", 1)], bins)
    stations = spark.createDataFrame([("p", s) for s in "ABC"], "provider string, station_key string")
    train = Split("train", datetime(2022, 3, 1), datetime(2022, 3, 15))
    later = Split("held", datetime(2022, 3, 15), datetime(2022, 3, 18))
    got = {r.station_key: (r.n_arrivals, r.forecast_arrivals, r.mean_abs_error) for r in
           usual_week_errors(stations, training, held, train, later, DAY).collect()}
    assert got == {"A": (5, 4.0, pytest.approx(5 / 3)), "B": (0, 0.0, 0.0),
                   "C": (1, 0.0, pytest.approx(1 / 3))}
    with pytest.raises(ValueError):
        usual_week_errors(stations, training, held, train, later, 5 * DAY)


def test_matched_weather_of_nulls_stays_a_record(spark):
    seen = spark.createDataFrame([("p", "2022-03-01 01", None, None, None, 1)],
                                 "city string, time_str string, condition string, temperature double, "
                                 "wind_speed double, source_order long")
    got = wx.weather_records(seen, seen, datetime(2022, 3, 1), datetime(2022, 3, 1, 3), 3600)
    assert [(r.weather is None, r.matched) for r in got.orderBy("index").collect()] == [
        (True, False), (False, True), (False, False)]


def test_gap_report_compares_with_every_earlier_reading(spark):
    at = datetime(2022, 1, 1)
    rows = [(i, "c", "s", at, 10, bikes, 0, 10 - bikes) for i, bikes in enumerate((3, 4, 4))]
    frame = spark.createDataFrame(rows, "reading_row long, city string, tfl_id string, "
                                  "timestamp timestamp_ntz, total_docks int, bikes int, ebikes int, spaces int")
    row = oc.gap_report(frame).first()
    assert (row.n_slots_covered, row.n_repeated, row.n_conflicting) == (1, 1, 2)


def test_zone_settings_per_city(spark):
    blob = [(50.0 + (i % 3) * 1e-3, 50.0 + (i // 3) * 1e-3) for i in range(6)]
    points = [(0.0, 0.0), (1e-3, 0.0), *blob]
    stations = spark.createDataFrame([(c, f"s{i}", *p) for c in "ab" for i, p in enumerate(points)],
                                     "city string, station_id string, lon double, lat double")
    small = F.when(F.col("city") == "b", 2)
    zones = zn.two_pass_zones(stations, "city", "station_id", F.lit(2), small)
    zn.check_zoning(zones, stations, "city", "station_id")
    got = {c: {} for c in "ab"}
    for r in zones.collect():
        got[r.city].setdefault(r.zone_id, set()).add(r.station_id)
        assert r.city == "b" or r.zone_id == r.first_zone
    assert {frozenset(z) for z in got["a"].values()} == {
        frozenset({"s0", "s1"}), frozenset(f"s{i}" for i in range(2, 8))}
    assert got["b"]["0"] == {"s0", "s1"} and set(got["b"]) == {"0", "1", "2"}
    with pytest.raises(ValueError):
        zn.check_zoning(zones.where("station_id <> 's3'"), stations, "city", "station_id")


def test_unconverged_zones_raise(spark):
    points = spark.range(40).selectExpr("'g' AS g", "sin(id * 7D) AS lon", "cos(id * 3D) AS lat")
    with pytest.raises(RuntimeError):
        kmeans(points, "g", 5, restarts=2, max_iter=1)


def test_stored_tables_follow_their_sources(spark, tmp_path):
    source = f"{tmp_path}/stations.parquet"
    spark.range(3).write.parquet(source)

    def stored() -> int:
        return reuse(spark, "rows", str(tmp_path), ("stations",),
                     lambda: spark.read.parquet(source).select(F.uuid().alias("made"))).collect()

    first = stored()
    assert stored() == first
    spark.range(2).write.mode("append").parquet(source)
    assert len(stored()) == 5


def test_large_months_are_written_by_several_tasks(spark, tmp_path):
    month = spark.range(200_000).selectExpr("uuid() AS ride_id", "'p' AS provider", "'202201' AS period")
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(size, "1m")
    write_trips(month.repartition(8), str(tmp_path / "trips"))
    spark.conf.unset(size)
    assert len(list((tmp_path / "trips/provider=p/period=202201").glob("*.parquet"))) > 1
    write_trips(month.limit(5).withColumn("period", F.lit("202202")), str(tmp_path / "trips"))
    assert spark.read.parquet(str(tmp_path / "trips")).count() == 200_005


def test_region_datasets_are_written_with_their_stations(spark, data_dir, tmp_path):
    export_zone_flow_datasets(spark, os.path.join(data_dir, "sf0.001"), str(tmp_path))
    frames = spark.read.json(f"{tmp_path}/frames")
    bins = {(r.provider, r.split): r["count"] for r in frames.groupBy("provider", "split").count().collect()}
    assert {n for (_, split), n in bins.items() if split == "training"} == {153 * 144}
    assert {n for (_, split), n in bins.items() if split == "evaluation"} == {31 * 144}
    nodes = spark.read.json(f"{tmp_path}/nodes").collect()
    assert nodes and {r.zone_id for r in nodes} <= set(ZONE_FLOW_REGIONS)
    for r in nodes:
        assert {n.station_id for n in r.neighbours} <= {m.station_key for m in nodes}


def test_conflicting_readings_count_against_all_earlier_ones(spark):
    """Bikes 3, 5, 3 at one time: the second and the third differ from an earlier reading."""
    at = datetime(2022, 1, 1)
    rows = [(i, "c", s, at, 9, b, 0, 1) for i, (s, b) in enumerate(
        [("a", 3), ("a", 5), ("a", 3), ("b", None), ("b", None), ("b", 2), ("b", None)])]
    frame = spark.createDataFrame(
        rows, "reading_row long, city string, tfl_id string, timestamp timestamp_ntz, "
              "total_docks int, bikes int, ebikes int, spaces int")
    got = {r.station_id: (r.n_repeated, r.n_conflicting) for r in oc.gap_report(frame).collect()}
    assert got == {"a": (1, 2), "b": (2, 2)}

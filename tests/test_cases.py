"""Hand-worked cases for the rules with edges, ties and nulls.

All rows are made up for the tests; expected values were worked out by hand from
the rules each operator documents.
"""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from velotide.functions import timegrid as tg
from velotide.operators import demand as dm
from velotide.operators import flows as fl
from velotide.operators import occupancy as oc
from velotide.operators import stations as st
from velotide.operators import trips as tr
from velotide.operators import weather as wx

DAY = datetime(2022, 3, 1)


def at(hh: int, mm: int, ss: int = 0) -> datetime:
    return DAY.replace(hour=hh, minute=mm, second=ss)


TRIP_SCHEMA = ("provider string, start_station_id string, stop_station_id string, "
               "start_time timestamp_ntz, stop_time timestamp_ntz")


@pytest.fixture(scope="module")
def flow_case(spark):
    rows = [
        ("A", "B", at(0, 1), at(0, 5)),     # same-bin trip
        ("A", "B", at(0, 2), at(0, 10)),    # stops on the end of its own bin: bin 0
        ("A", "C", at(0, 3), at(0, 12)),    # carried into bin 1
        ("B", "C", at(0, 4), at(0, 20)),    # stops on a later edge: arrives in bin 2
        ("C", "C", at(0, 11), at(0, 12)),   # round trip of exactly 60 s: kept
        ("C", "A", at(0, 13), at(0, 13, 59)),  # 59 s: dropped
        ("A", "Z", at(0, 14), at(0, 19)),   # one end not selected
        ("B", "A", at(0, 21), at(0, 25)),   # same-bin departure: B not active in bin 2
        ("B", "A", at(0, 35), at(0, 40)),   # stop equals the end of the range: dropped
        ("A", "B", at(0, 6), at(0, 6)),     # zero length: dropped at ingest
        (None, "B", at(0, 7), at(0, 9)),    # null origin: dropped by the station filter
    ]
    trips = spark.createDataFrame([("p", *r) for r in rows], TRIP_SCHEMA)
    trips = tr.with_duration(trips).where(F.col("stop_time") > F.col("start_time"))
    stations = spark.createDataFrame([("p", s) for s in "ABC"], "provider string, station_key string")
    binned = fl.with_bins(fl.select_trips(trips, stations, DAY, at(0, 40), 60), DAY, 600)
    return stations, binned


def test_flow_station_bins(flow_case):
    _, binned = flow_case
    got = {(r["index"], r["station_id"]): (r["in_interval"], r["out_interval"])
           for r in fl.station_bins(binned).collect()}
    assert got == {(0, "A"): (0, 1), (0, "B"): (2, 1), (1, "C"): (2, 0), (2, "A"): (1, 0),
                   (2, "C"): (1, 0)}


def test_flow_origins(flow_case):
    _, binned = flow_case
    got = {(r["index"], r["stop_station_id"], r["start_station_id"]): r["n_bikes"]
           for r in fl.od_counts(binned).collect()}
    assert got == {(0, "B", "A"): 2, (1, "C", "A"): 1, (1, "C", "C"): 1, (2, "A", "B"): 1,
                   (2, "C", "B"): 1}


def test_flow_frames_are_dense(flow_case):
    stations, binned = flow_case
    frames = fl.frames(stations, fl.station_bins(binned), 4, DAY, 600).orderBy("index").collect()
    assert [r["n_stations"] for r in frames] == [2, 1, 2, 0]
    assert frames[3]["date"] == "2022-03-01T00:30:00"


def test_flow_properties(flow_case):
    _, binned = flow_case
    bins = fl.station_bins(binned)
    od = fl.od_counts(binned)
    arrivals = bins.agg(F.sum("in_interval")).first()[0]
    assert arrivals == binned.count() == od.agg(F.sum("n_bikes")).first()[0]
    again = fl.station_bins(binned.repartition(7))
    assert sorted(again.collect()) == sorted(bins.collect())


SNAP_SCHEMA = "city string, station_id string, ts timestamp_ntz, bikes int, source_order long"


@pytest.fixture(scope="module")
def occupancy_case(spark):
    a = [(0, 0, 10), (0, 4, 12), (0, 8, 11), (0, 10, 11), (0, 20, 15), (0, 30, 15), (0, 35, 9)]
    b = [(0, 12, 5), (0, 15, 7), (0, 18, 5)]
    rows = [("c", "A", at(h, m), v) for h, m, v in a] + [("c", "B", at(h, m), v) for h, m, v in b]
    rows.append(("c", "A", at(0, 25), None))  # a null reading is skipped
    snaps = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], SNAP_SCHEMA)
    stations = spark.createDataFrame([("c", "A"), ("c", "B")], "city string, station_id string")
    return oc.differences(snaps, stations, DAY, at(0, 40), 600)


def test_occupancy_last_change(occupancy_case):
    got = {(r["index"], r["station_id"]): r["change"]
           for r in oc.last_changes(occupancy_case).collect()}
    assert got == {(1, "A"): -1, (2, "A"): 4, (2, "B"): -2}


def test_occupancy_net_change(occupancy_case):
    got = {(r["index"], r["station_id"]): r["net_change"]
           for r in oc.net_changes(occupancy_case).collect()}
    assert got == {(1, "A"): 1, (2, "A"): 4, (2, "B"): 0}


def test_occupancy_chunks_do_not_change_differences(spark, occupancy_case):
    snaps = occupancy_case.select("city", "station_id", "ts", "bikes", "source_order")
    stations = spark.createDataFrame([("c", "A"), ("c", "B")], "city string, station_id string")
    small = oc.differences(snaps, stations, DAY, at(0, 40), 600, bins_per_chunk=1)
    key = ["station_id", "ts", "d"]
    assert sorted(small.select(key).collect()) == sorted(occupancy_case.select(key).collect())


def test_weather_fill_and_gaps(spark):
    # Local observations at 00:10, 00:51 and 04:51 on hourly bins over 00:00-06:00.
    obs = spark.createDataFrame(
        [("x", "2022-03-01 00", 0, "Fair", 3.0, 11.0),
         ("x", "2022-03-01 00", 1, "Cloudy", 2.0, 9.0),
         ("x", "2022-03-01 04", 2, "Rain", 1.0, None)],
        "city string, time_str string, source_order long, condition string, "
        "temperature double, wind_speed double")
    cities = spark.createDataFrame([("x",)], "city string")
    frames = wx.weather_frames(cities, obs, DAY, at(6, 0), 3600).orderBy("index").collect()
    assert [r["condition"] for r in frames] == ["Fair"] * 4 + ["Rain"] * 2
    assert frames[5]["wind_speed"] is None and frames[3]["wind_speed"] == 11.0
    assert [r["matched"] for r in frames] == [True, False, False, False, True, False]
    flags = wx.weather_gap_flags(cities, obs, DAY, at(6, 0), 3600).orderBy("hour_key").collect()
    assert [r["missing_run"] for r in flags] == [0, 1, 2, 3, 0, 1]
    assert [r["flagged"] for r in flags] == [False, False, False, True, False, False]


def test_weather_leading_gap_is_null(spark):
    obs = spark.createDataFrame([("x", "2022-03-01 02", 0, "Fog", 1.0, 2.0)],
                                "city string, time_str string, source_order long, "
                                "condition string, temperature double, wind_speed double")
    cities = spark.createDataFrame([("x",)], "city string")
    frames = wx.weather_frames(cities, obs, DAY, at(4, 0), 3600).orderBy("index").collect()
    assert [r["condition"] for r in frames] == [None, None, "Fog", "Fog"]


def test_weather_repeated_autumn_hour(spark):
    raw = spark.createDataFrame(
        [(0, "nh", 200, "S", "Station", 1667713860, "US/Eastern", 5.0, 3.0, "Fair"),
         (1, "nh", 200, "S", "Station", 1667717460, "US/Eastern", 4.0, 2.0, "Fair"),
         (2, "nh", 200, "S", "Station", 1667713860, "US/Eastern", 9.0, 9.0, "Copy"),
         (3, "nh", 500, None, None, None, "US/Eastern", None, None, None)],
        "obs_row long, city string, status_code int, obs_id string, obs_name string, "
        "valid_time_gmt long, time_zone string, temp double, wspd double, wx_phrase string")
    got = wx.ingest_weather(raw).orderBy("time_utc").collect()
    assert [r["time_str"] for r in got] == ["2022-11-06 01", "2022-11-06 01"]
    assert [r["source_order"] for r in got] == [0, 1]


VERSION_SCHEMA = ("version_row long, city string, ucl_id string, curr_size int, lon double, "
                  "lat double, updated_dt timestamp_ntz")


def test_station_history_latest_valid_version(spark):
    d1, d2 = datetime(2021, 1, 1), datetime(2022, 1, 1)
    rows = [("1", 20, 53.1, d1), ("1", 30, 53.2, d2), ("1", 40, 53.3, d2),
            ("2", 20, 53.1, d1), ("2", 25, 953.1, d2),
            ("3", 5, 53.1, d1),
            ("4", 20, 53.1, d1), ("4", 22, 53.1, None),
            ("5", 20, 53.1, d1),
            ("7", 20, 53.1, d1), ("7", 21, 53.1, None), ("7", 23, 53.1, None), ("7", 24, 53.1, d2),
            ("8", 20, 53.1, d1), ("8", 26, 53.1, d2)]
    versions = spark.createDataFrame(
        [(i, "c", k, s, -0.1 if k != "8" or s != 26 else float("nan"), lat, dt)
         for i, (k, s, lat, dt) in enumerate(rows)], VERSION_SCHEMA)
    observed = spark.createDataFrame([("c", k) for k in ("1", "2", "3", "4", "6", "7", "8")],
                                     "city string, station_id string")
    got = {r["station_id"]: r["capacity"]
           for r in st.station_catalogue_history(versions, observed).collect()}
    assert got == {"1": 30, "2": 20, "4": 22, "7": 23, "8": 20}


def test_coordinate_repair(spark):
    rows = [(0, "c", "1", 10, -0.1, 53.0, None), (1, "c", "1", 10, float("nan"), 953.0, None),
            (2, "c", "2", 10, 200.0, 91.0, None)]
    got = {r["version_row"]: (r["lon"], r["lat"], r["repaired"])
           for r in st.coordinate_repair(spark.createDataFrame(rows, VERSION_SCHEMA)).collect()}
    assert got[1] == (-0.1, 53.0, True)
    assert got[2] == (200.0, 91.0, False)


STATS_SCHEMA = "entry_id long, provider string, sdate string, stat string, svalue string"


def test_fleet_statistics_and_initial_bikes(spark):
    rows = [("d1", "bikes", "50"), ("d1", "docks", "100"), ("d1", "stations", " 4 "),
            ("d2", "bikes", "50"), ("d2", "docks", "250"), ("d2", "stations", "8"),
            ("d2", "docks", "200"),  # a later entry corrects the earlier one
            ("d3", "bikes", "70"), ("d3", "docks", "200"),  # stations missing: dropped
            ("d4", "bikes", "x"), ("d4", "docks", "1"), ("d4", "stations", "1")]
    dates = {"d1": "2022-01-01", "d2": "2022-01-02", "d3": "2022-01-03", "d4": "2022-01-04"}
    stats = spark.createDataFrame([(i, "p", dates[d], s, v) for i, (d, s, v) in enumerate(rows)],
                                  STATS_SCHEMA)
    pivot = st.fleet_stats_pivot(stats)
    assert sorted((r["sdate"], r["docks"]) for r in pivot.collect()) == [
        (date(2022, 1, 1), 100), (date(2022, 1, 2), 200)]
    ratio = st.fill_ratio_from_stats(pivot).first()["bikes_percentage"]
    assert ratio == pytest.approx(0.375)
    cat = spark.createDataFrame([("p", "s5", 5), ("p", "s10", 10), ("p", "sn", None)],
                                "provider string, station_key string, capacity int")
    got = {(r["station_key"], r["sdate"].day): r["available_bikes"]
           for r in st.initial_bikes(cat, pivot).collect()}
    assert got == {("s5", 1): 2.0, ("s5", 2): 1.0, ("s10", 1): 5.0, ("s10", 2): 2.0,
                   ("sn", 1): None, ("sn", 2): None}


def test_fill_ratio_from_summary_skips_nulls(spark):
    rows = [("c", 40, 10, 100), ("c", 50, 0, 200), ("c", 50, None, 100), ("c", 5, 1, 0)]
    summary = spark.createDataFrame(rows, "city string, bikes int, ebikes int, total_docks int")
    assert st.fill_ratio_from_summary(summary).first()["bikes_percentage"] == pytest.approx(0.375)


def test_demand_removes_over_capacity_stations(spark):
    b0, b1 = datetime(2022, 3, 1, 0), datetime(2022, 3, 1, 4)
    counts = spark.createDataFrame(
        [("p", b0, "A", "start", 3), ("p", b0, "B", "start", 1), ("p", b0, "B", "end", 1),
         ("p", b0, "Z", "start", 1), ("p", b1, "B", "end", 3)],
        "provider string, date timestamp_ntz, station string, operation string, value long")
    cat = spark.createDataFrame([("p", "A", 3), ("p", "B", 2)],
                                "provider string, station_key string, capacity int")
    net = dm.net_demand(counts, cat)
    frames = dm.demand_frames(dm.with_keep(net)).orderBy("index").collect()
    assert [r["n_stations"] for r in frames] == [1, 0]
    assert frames[0]["stations"]["A"]["slots_necessary"] == 3
    assert frames[0]["date"] == "2022-03-01 00:00:00"
    missing = {r["station"]: r["n_buckets"] for r in dm.missing_station_report(net).collect()}
    assert missing == {"Z": 1}
    over = dm.over_capacity_stations(net).collect()
    assert [(r["station"], r["n_buckets_over"], r["worst_excess"]) for r in over] == [("B", 1, 1)]


def test_bucket_counts_calendar(spark):
    trips = spark.createDataFrame(
        [("p", "A", "B", datetime(2022, 3, 7, 3, 59, 59), datetime(2022, 3, 7, 4, 0)),
         ("p", "", None, datetime(2022, 3, 7, 5, 0), datetime(2022, 3, 7, 6, 0))], TRIP_SCHEMA)
    got = dm.with_calendar(dm.bucket_counts(trips)).collect()
    assert sorted((r["station"], r["operation"], r["hour"], r["weekday"]) for r in got) == [
        ("A", "start", 0, 0), ("B", "end", 4, 0)]


def test_identifier_audit_counts_every_end(spark):
    records = spark.createDataFrame(
        [("r1", "p", "A", "A"), ("r2", "p", "A", "Z"), ("r3", "p", None, "A"),
         ("r3", "p", None, "A"), ("r4", "p", "", "A")],
        "ride_id string, provider string, start_station_id string, end_station_id string")
    lines = spark.createDataFrame([], "line_id long, file_name string, line_no int, text string")
    keys = spark.createDataFrame([("p", "A")], "provider string, station_key string")
    r = tr.identifier_audit(records, lines, keys).first()
    assert (r["total"], r["empty"], r["nan"], r["missing"], r["valid"]) == (10, 1, 2, 1, 6)


def test_duration_counts_whole_days(spark):
    trips = spark.createDataFrame(
        [("p", "A", "B", datetime(2022, 3, 1, 0, 0), datetime(2022, 3, 2, 1, 0, 0, 500_000))],
        TRIP_SCHEMA)
    assert tr.with_duration(trips).first()["duration_s"] == 90_000


def test_time_grid_edges(spark):
    df = spark.createDataFrame([(at(0, 0),), (at(0, 9, 59),), (at(0, 10),), (at(23, 59),)],
                               "ts timestamp_ntz")
    got = df.select(tg.floor_bin(DAY, 600, F.col("ts")).alias("f"),
                    tg.ceil_bin(DAY, 600, F.col("ts")).alias("c")).collect()
    assert [(r["f"], r["c"]) for r in got] == [(0, 0), (0, 1), (1, 1), (143, 144)]
    assert tg.n_bins(DAY, at(0, 41), 600) == 5


def test_bin_summary_lists_trips_in_start_order(flow_case):
    _, binned = flow_case
    rows = {r["index"]: r for r in fl.bin_summary(binned, with_trips=True).collect()}
    assert rows[0]["n_trips"] == 4 and rows[0]["max_duration_s"] == 960
    assert [t["start_time"] for t in rows[0]["trips"]] == [at(0, 1), at(0, 2), at(0, 3), at(0, 4)]


def test_bin_units():
    assert tg.width_seconds("minute", 10) == 600
    assert tg.width_seconds("day", 1) == 86_400
    with pytest.raises(ValueError):
        tg.width_seconds("month", 1)


def test_history_catalogue_with_repair(spark):
    rows = [(0, "c", "1", 10, -0.1, 53.0, datetime(2021, 1, 1)),
            (1, "c", "1", 12, -0.1, 953.0, datetime(2022, 1, 1))]
    versions = spark.createDataFrame(rows, VERSION_SCHEMA)
    observed = spark.createDataFrame([("c", "1")], "city string, station_id string")
    plain = st.station_catalogue_history(versions, observed).first()
    fixed = st.station_catalogue_history(versions, observed, repair=True).first()
    assert plain["capacity"] == 10
    assert (fixed["capacity"], fixed["lat"]) == (12, 53.0)

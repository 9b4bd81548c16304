"""Generated inputs checked against plain-Python versions of the rules.

Trips and readings are made up by Hypothesis, with times drawn on a coarse grid so
bin edges, equal timestamps and zero-length trips come up often. The Python versions
walk the bins one by one (a different route from the bin arithmetic of the
operators).
"""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from velotide.operators import flows as fl
from velotide.operators import occupancy as oc
from velotide.operators import trips as tr

T0 = datetime(2022, 3, 1)
W = 600
N_BINS = 6
T_MAX = T0 + timedelta(seconds=W * N_BINS)
STATIONS = ["A", "B", "C", None]

trip = st.tuples(st.sampled_from(STATIONS), st.sampled_from(STATIONS + ["Z"]),
                 st.integers(-2, N_BINS * 20 + 2), st.integers(0, 40))
SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def _brute_flows(rows):
    """Walk bins for each kept trip: arrival bin and spilling departure."""
    bins = [(T0 + timedelta(seconds=W * i), T0 + timedelta(seconds=W * (i + 1)))
            for i in range(N_BINS)]
    arrivals, departures, od = Counter(), Counter(), Counter()
    for a, b, start, stop in rows:
        if a not in ("A", "B", "C") or b not in ("A", "B", "C"):
            continue
        if not (stop > start and (stop - start).total_seconds() >= 60 and start >= T0
                and stop < T_MAX):
            continue
        s = next(i for i, (lo, hi) in enumerate(bins) if lo <= start < hi)
        spills = stop > bins[s][1]
        e = next(i for i, (lo, hi) in enumerate(bins) if lo <= stop < hi) if spills else s
        arrivals[(e, b)] += 1
        od[(e, b, a)] += 1
        if spills:
            departures[(s, a)] += 1
    keys = set(arrivals) | set(departures)
    return {k: (arrivals[k], departures[k]) for k in keys}, dict(od)


@SETTINGS
@given(st.lists(trip, max_size=25))
def test_flows_match_a_bin_walk(spark, trips):
    rows = [(a, b, T0 + timedelta(seconds=30 * s), T0 + timedelta(seconds=30 * s + 30 * d))
            for a, b, s, d in trips]
    df = spark.createDataFrame([("p", *r) for r in rows],
                               "provider string, start_station_id string, "
                               "stop_station_id string, start_time timestamp_ntz, "
                               "stop_time timestamp_ntz")
    df = tr.with_duration(df).where(F.col("stop_time") > F.col("start_time"))
    cat = spark.createDataFrame([("p", s) for s in "ABC"], "provider string, station_key string")
    binned = fl.with_bins(fl.select_trips(df, cat, T0, T_MAX, 60), T0, W)
    got = {(r["index"], r["station_id"]): (r["in_interval"], r["out_interval"])
           for r in fl.station_bins(binned).collect()}
    got_od = {(r["index"], r["stop_station_id"], r["start_station_id"]): r["n_bikes"]
              for r in fl.od_counts(binned).collect()}
    want, want_od = _brute_flows(rows)
    assert got == want
    assert got_od == want_od
    ended = defaultdict(int)
    for (i, b, _), n in got_od.items():
        ended[(i, b)] += n
    assert all(got[k][0] == ended.get(k, 0) for k in got)


reading = st.tuples(st.sampled_from(["A", "B"]), st.integers(-3, N_BINS * 4 + 3),
                    st.one_of(st.none(), st.integers(0, 6)))


def _brute_changes(rows):
    """Per station, readings in (time, order); each bin labelled by its end."""
    last_label = T0 + timedelta(seconds=W * (N_BINS - 1))
    changes, nets = {}, defaultdict(int)
    moved = set()
    for station in ("A", "B"):
        mine = sorted((ts, order, bikes) for s, ts, bikes, order in rows
                      if s == station and bikes is not None and T0 <= ts <= last_label)
        prev = None
        for ts, order, bikes in mine:
            if prev is not None:
                d = bikes - prev
                idx = 1
                while T0 + timedelta(seconds=W * idx) < ts:
                    idx += 1
                nets[(idx, station)] += d
                if d != 0:
                    changes[(idx, station)] = d
                    moved.add((idx, station))
            prev = bikes
    return changes, {k: v for k, v in nets.items() if k in moved}


@SETTINGS
@given(st.lists(reading, max_size=30))
def test_occupancy_matches_a_reading_walk(spark, readings):
    rows = [(s, T0 + timedelta(seconds=150 * t), b, i) for i, (s, t, b) in enumerate(readings)]
    df = spark.createDataFrame([("c", s, ts, b, i) for s, ts, b, i in rows],
                               "city string, station_id string, ts timestamp_ntz, bikes int, "
                               "source_order long")
    cat = spark.createDataFrame([("c", "A"), ("c", "B")], "city string, station_id string")
    diffs = oc.differences(df, cat, T0, T_MAX, W, bins_per_chunk=2)
    got = {(r["index"], r["station_id"]): r["change"] for r in oc.last_changes(diffs).collect()}
    got_net = {(r["index"], r["station_id"]): r["net_change"]
               for r in oc.net_changes(diffs).collect()}
    want, want_net = _brute_changes(rows)
    assert got == want
    assert got_net == want_net

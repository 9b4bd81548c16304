"""Postal areas and zoning against brute-force Python over the sample tables, and
hand-made shapes with known answers (made up for the tests)."""

from __future__ import annotations

import json
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from velotide.functions.geo import haversine_m
from velotide.operators import postal as po
from velotide.operators import zones as zn
from velotide.plans import postal, zones
from velotide.sources.tables import read_table


def _parts(geom_type: str, coordinates: str):
    c = json.loads(coordinates)
    return c if geom_type == "MultiPolygon" else [c]


def _on_segment(px, py, x1, y1, x2, y2) -> bool:
    cross = (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)
    if abs(cross) > 1e-12:
        return False
    return min(x1, x2) - 1e-12 <= px <= max(x1, x2) + 1e-12 and \
        min(y1, y2) - 1e-12 <= py <= max(y1, y2) + 1e-12


def _in_ring(px, py, ring) -> tuple[bool, bool]:
    inside, edge = False, False
    for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
        if _on_segment(px, py, x1, y1, x2, y2):
            edge = True
        if (y1 > py) != (y2 > py):
            x = x1 + (py - y1) * (x2 - x1) / (y2 - y1)
            if px < x:
                inside = not inside
    return inside, edge


def _contains(parts, px, py) -> bool:
    for rings in parts:
        inside, edge = _in_ring(px, py, rings[0])
        if not (inside or edge):
            continue
        holes = [_in_ring(px, py, h) for h in rings[1:]]
        if not any(i and not e for i, e in holes):
            return True
    return False


def _seg_dist(px, py, x1, y1, x2, y2) -> float:
    dx, dy = x2 - x1, y2 - y1
    t = 0.0 if dx == dy == 0 else max(0.0, min(1.0, ((px - x1) * dx + (py - y1) * dy)
                                               / (dx * dx + dy * dy)))
    return math.hypot(px - (x1 + t * dx), py - (y1 + t * dy))


def _brute_assignment(areas, stations):
    out = {}
    for s in stations:
        inside = [a["area_id"] for a in areas if _contains(a["parts"], s["lon"], s["lat"])]
        if inside:
            out[s["station_key"]] = (min(inside), True)
            continue
        best = min((_seg_dist(s["lon"], s["lat"], *p, *q), a["area_id"])
                   for a in areas for rings in a["parts"] for ring in rings
                   for p, q in zip(ring, ring[1:]))
        out[s["station_key"]] = (best[1], False)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_postal_assignment_matches_brute_force(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    areas = [dict(r.asDict(), parts=_parts(r["geom_type"], r["coordinates"]))
             for r in read_table(spark, base, "postal_areas").collect()]
    stations = [r.asDict() for r in postal._stations(spark, base).collect()]
    got = {r["station_key"]: (r["area_id"], r["inside"])
           for r in postal.postal_area_assignment(spark, base).collect()}
    assert got == _brute_assignment(areas, stations)


def test_postal_centroids_and_sweep(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    areas = read_table(spark, base, "postal_areas").collect()
    cents = {r["postal_code"]: r for r in postal.postal_area_centroids(spark, base).collect()}
    for code, c in cents.items():
        a = mx = my = 0.0
        for r in areas:
            if r["postal_code"] != code:
                continue
            for rings in _parts(r["geom_type"], r["coordinates"]):
                for k, ring in enumerate(rings):
                    ra = rx = ry = 0.0
                    for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
                        cr = x1 * y2 - x2 * y1
                        ra += cr / 2
                        rx += (x1 + x2) * cr / 6
                        ry += (y1 + y2) * cr / 6
                    sign = (1 if k == 0 else -1) * (1 if ra > 0 else -1)
                    a, mx, my = a + sign * ra, mx + sign * rx, my + sign * ry
        assert c["area"] == pytest.approx(a, rel=1e-9)
        assert c["centroid_lon"] == pytest.approx(mx / a, rel=1e-9)
        assert c["centroid_lat"] == pytest.approx(my / a, rel=1e-9)
    sweep = postal.postal_sweep_order(spark, base).orderBy("position").collect()
    assert [r["position"] for r in sweep] == list(range(1, len(sweep) + 1))
    ranks = [r["area_rank"] for r in sweep]
    assert ranks == sorted(ranks)
    south = min(cents.values(), key=lambda c: (c["centroid_lat"], c["postal_code"]))
    assert sweep[0]["postal_code"] == south["postal_code"]


def test_squares_edge_and_nearest(spark):
    square = "[[[{0},0],[{1},0],[{1},2],[{0},2],[{0},0]]]"
    holed = "[[[10,0],[14,0],[14,4],[10,4],[10,0]],[[11,1],[13,1],[13,3],[11,3],[11,1]]]"
    multi = "[[[[20,0],[21,0],[21,1],[20,1],[20,0]]],[[[30,0],[31,0],[31,1],[30,1],[30,0]]]]"
    areas = spark.createDataFrame(
        [(1, "P1", "Polygon", square.format(0, 2)), (2, "P2", "Polygon", square.format(2, 4)),
         (3, "H", "Polygon", holed), (4, "M", "MultiPolygon", multi)],
        "area_id long, postal_code string, geom_type string, coordinates string") \
        .withColumn("po_name", F.lit("n")).withColumn("state", F.lit("s")) \
        .withColumn("borough", F.lit(None).cast("string"))
    pts = spark.createDataFrame(
        [("in", 1.0, 1.0), ("edge", 2.0, 1.0), ("out", 5.0, 1.0), ("hole", 12.0, 2.0),
         ("hole_edge", 11.0, 2.0), ("island", 30.5, 0.5)],
        "station_key string, lon double, lat double")
    got = {r["station_key"]: (r["area_id"], r["inside"])
           for r in po.assign_areas(pts, areas, cell=0.5).collect()}
    assert got == {"in": (1, True), "edge": (1, True), "out": (2, False), "hole": (3, False),
                   "hole_edge": (3, True), "island": (4, True)}


def test_ring_and_mean_centroid(spark):
    members = spark.createDataFrame(
        [("p", "0", "a", 0.0, 0.0, 0), ("p", "0", "b", 4.0, 0.0, 1), ("p", "0", "c", 4.0, 1.0, 2),
         ("p", "0", "d", 0.0, 3.0, 3), ("p", "1", "e", 9.0, 9.0, 4)],
        "provider string, zone_id string, station_key string, lon double, lat double, "
        "feed_pos int")
    got = {r["zone_id"]: r for r in
           zn.zone_summary(members, "provider", "station_key", "feed_pos").collect()}
    z = got["0"]
    assert (z["mean_lon"], z["mean_lat"]) == (2.0, 1.0)
    assert z["ring_lon"] == pytest.approx(5 / 3) and z["ring_lat"] == pytest.approx(13 / 12)
    assert z["nodes"] == ["a", "b", "c", "d"] and z["n_nodes"] == 4
    assert (got["1"]["ring_lon"], got["1"]["ring_lat"]) == (9.0, 9.0)


def test_degree_lengths(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 1.0)], "la double, lo double, lb double, lob double")
    row = df.select(haversine_m("la", "lo", "lb", "lob", 6_378_100.0).alias("s"),
                    haversine_m("la", "lo", "lb", "lob", 6_371_008.8).alias("z")).first()
    assert row["s"] == pytest.approx(111_318.85, abs=0.01)
    assert row["z"] == pytest.approx(111_195.08, abs=0.01)


def test_zone_audit_reports_repeats_and_gaps(spark):
    membership = spark.createDataFrame([("p", "0", "A"), ("p", "0", "B"), ("p", "1", "B")],
                                       "provider string, zone_id string, station_key string")
    stations = spark.createDataFrame([("p", "A"), ("p", "B"), ("p", "C")],
                                     "provider string, station_key string")
    got = {r["station_key"]: (r["kind"], r["n_listings"], r["zones"])
           for r in zn.zone_audit(membership, stations, "provider", "station_key").collect()}
    assert got == {"B": ("duplicated", 2, ["0", "1"]), "C": ("unassigned", 0, [])}


def _sse(x, labels, k):
    return sum(((x[labels == z] - x[labels == z].mean(axis=0)) ** 2).sum()
               for z in range(k) if (labels == z).any())


def _best_of_starts(x, k, starts=100, seed=0):
    rng = np.random.default_rng(seed)
    best = math.inf
    for _ in range(starts):
        c = x[rng.choice(len(x), size=k, replace=False)]
        for _ in range(300):
            lab = ((x[:, None] - c[None]) ** 2).sum(axis=2).argmin(axis=1)
            new = np.array([x[lab == z].mean(axis=0) if (lab == z).any() else c[z]
                            for z in range(k)])
            if np.allclose(new, c):
                break
            c = new
        best = min(best, _sse(x, lab, k))
    return best


def test_kmeans_zones_are_a_fixed_point(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    assigned = zones.zoning_kmeans(spark, base)
    stations = zones.zoned_feed_stations(spark, base)
    rows = assigned.join(stations.select("provider", "station_key", "lon", "lat"),
                         ["provider", "station_key"]).collect()
    assert zn.zone_audit(assigned, stations, "provider", "station_key").count() == 0
    for provider in {r["provider"] for r in rows}:
        mine = [r for r in rows if r["provider"] == provider]
        x = np.array([(r["lon"], r["lat"]) for r in mine])
        ids = sorted({r["zone_id"] for r in mine}, key=int)
        k = min(10, len({tuple(p) for p in x}))
        assert ids == [str(i) for i in range(k)]
        labels = np.array([int(r["zone_id"]) for r in mine])
        cents = np.array([x[labels == z].mean(axis=0) for z in range(k)])
        for r, p, lab in zip(mine, x, labels):
            assert (r["centroid_lon"], r["centroid_lat"]) == pytest.approx(tuple(cents[lab]))
            d2 = ((cents - p) ** 2).sum(axis=1)
            assert d2[lab] <= d2.min() + 1e-12
        assert _sse(x, labels, k) <= _best_of_starts(x, k) * 1.01 + 1e-15


def test_two_pass_keeps_small_zones(spark):
    far = [(0.0 + i * 1e-3, 0.0) for i in range(2)]
    blob = [(50.0 + (i % 3) * 1e-3, 50.0 + (i // 3) * 1e-3) for i in range(6)]
    stations = spark.createDataFrame(
        [("c", f"s{i}", lon, lat) for i, (lon, lat) in enumerate(far + blob)],
        "city string, station_id string, lon double, lat double")
    got = {r["station_id"]: r["zone_id"]
           for r in zn.two_pass_zones(stations, "city", "station_id", k=2, small=2).collect()}
    assert got["s0"] == got["s1"] == "0"
    assert {got[f"s{i}"] for i in range(2, 8)} == {"1", "2"}


def test_zone_tables_follow_their_rules(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    assigned = zones.zoning_kmeans(spark, base)
    cat = {(r["provider"], r["station_key"]): r for r in
           zones.zoned_feed_stations(spark, base).collect()}
    members: dict[tuple[str, str], list] = {}
    for r in assigned.collect():
        members.setdefault((r["provider"], r["zone_id"]), []).append(cat[(r["provider"],
                                                                           r["station_key"])])
    prof = zones.zone_profile(spark, base).collect()
    for p in prof:
        caps = sorted(m["capacity"] for m in members[(p["provider"], p["zone_id"])]
                      if m["capacity"] is not None)
        assert p["zone_size"] == len(members[(p["provider"], p["zone_id"])])
        assert p["zone_capacity_mean"] == pytest.approx(np.mean(caps))
        assert p["zone_capacity_median"] == pytest.approx(np.median(caps))
        if len(caps) > 1:
            assert p["zone_capacity_stddev"] == pytest.approx(np.std(caps, ddof=1))
        else:
            assert p["zone_capacity_stddev"] is None
    dist = zones.zone_distances(spark, base).collect()
    summary = {(r["provider"], r["zone_id"]): r for r in zones.zone_summary(spark, base).collect()}
    for d in dist:
        a, b = summary[(d["provider"], d["src_zone"])], summary[(d["provider"], d["dst_zone"])]
        la1, lo1, la2, lo2 = map(math.radians, (a["mean_lat"], a["mean_lon"], b["mean_lat"],
                                                b["mean_lon"]))
        h = math.sin((la2 - la1) / 2) ** 2 + math.cos(la1) * math.cos(la2) * \
            math.sin((lo2 - lo1) / 2) ** 2
        assert d["meters"] == pytest.approx(2 * 6_371_008.8 * math.asin(math.sqrt(h)), abs=1e-6)
    for (prov, src_zone) in {(d["provider"], d["src_zone"]) for d in dist}:
        mine = sorted((d for d in dist if d["provider"] == prov and d["src_zone"] == src_zone),
                      key=lambda d: d["rank"])
        assert [d["rank"] for d in mine] == list(range(1, len(mine) + 1))
        assert [(d["meters"], d["dst_zone"]) for d in mine] == sorted(
            (d["meters"], d["dst_zone"]) for d in mine)
    quart = zones.approx_zone_capacity_quantiles(spark, base).collect()
    for q in quart:
        caps = sorted(m["capacity"] for m in members[(q["provider"], q["zone_id"])]
                      if m["capacity"] is not None)
        n = len(caps)
        ranks = [i + 1 for i, c in enumerate(caps) if c == q["value"]]
        assert q["n_members"] == n
        assert any(abs(r - q["q"] * n) <= max(1, 0.01 * n) for r in ranks)


def test_stations_by_zone_order(spark):
    membership = spark.createDataFrame(
        [("p", "0", "b", 2), ("p", "0", "a", 5), ("p", "2", "c", 1), ("p", "10", "a", 0),
         ("p", "2", "d", 3)],
        "provider string, zone_id string, station_key string, feed_pos int")
    got = {r["station_key"]: (r["zone_id"], r["position"]) for r in
           zn.stations_by_zone(membership, "provider", "station_key", "feed_pos",
                               ["10", "2", "0"]).collect()}
    assert got == {"b": ("0", 1), "a": ("0", 2), "c": ("2", 3), "d": ("2", 4)}
    only = zn.stations_by_zone(membership, "provider", "station_key", "feed_pos", ["10"])
    assert [(r["station_key"], r["position"]) for r in only.collect()] == [("a", 1)]


def test_zone_size_check(spark):
    assigned = spark.createDataFrame([("p", "a", "0"), ("p", "b", "1"), ("p", "c", "1")],
                                     "provider string, station_key string, zone_id string")
    zn.check_zone_size(assigned.limit(2), "provider", 2, 1)
    with pytest.raises(ValueError):
        zn.check_zone_size(assigned, "provider", 2, 1)

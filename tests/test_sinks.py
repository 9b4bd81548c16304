"""Sinks and export shapes: lossless re-chunking, rerun-safe partitioned writes,
GeoJSON features and the nested dataset documents."""

from __future__ import annotations

import json
import math
import os

import pytest
from pyspark.sql import functions as F

from velotide.operators import exports as ex
from velotide.plans import exports, flows, inputs, paths, weather, zones
from velotide.sinks.rechunk import rechunk_trip_records
from velotide.sinks.tables import read_stored, read_written, write_trips
from velotide.sources.tables import read_table


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_rechunk_loses_no_row(spark, base, tmp_path):
    records = read_table(spark, base, "trip_records")
    out = str(tmp_path / "chunks")
    report = {(r["provider"], r["period"]): (r["n_rows"], r["n_chunks"])
              for r in rechunk_trip_records(spark, records, out, max_rows=500).collect()}
    expected = {(r["provider"], r["period"]): r["n"] for r in records.groupBy(
        "provider", F.substring_index("source_file", "-", 1).alias("period"))
        .agg(F.count(F.lit(1)).alias("n")).collect()}
    assert {k: v[0] for k, v in report.items()} == expected
    assert all(v[1] == math.ceil(v[0] / 500) for v in report.values())
    written = spark.read.option("header", True).option("multiLine", True).csv(out)
    per_file = written.groupBy(F.col("_metadata.file_path")).count()
    assert per_file.agg(F.max("count")).first()[0] <= 500
    got = written.select("ride_id").groupBy("ride_id").count()
    want = records.select("ride_id").groupBy("ride_id").count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_trip_rewrite_replaces_periods(spark, base, tmp_path):
    trips = inputs.trips(spark, base)
    out = str(tmp_path / "trips")
    write_trips(trips, out)
    write_trips(trips.where(F.col("period") == "202203"), out)
    again = read_written(spark, out, trips)
    assert again.count() == trips.count()
    assert dict(again.groupBy("period").count().collect()) == \
        dict(trips.groupBy("period").count().collect())


def test_geojson_features(spark, base):
    cat = {(r["provider"], r["station_key"]): r for r in inputs.feed_catalogue(spark, base).collect()}
    rows = exports.geojson_export(spark, base).collect()
    assert len(rows) == len(cat)
    for r in rows:
        f = json.loads(r["feature"])
        c = cat[(r["provider"], r["station_key"])]
        assert f["type"] == "Feature"
        assert f["geometry"] == {"type": "Point", "coordinates": [c["lon"], c["lat"]]}
        assert set(f["properties"]) == set(ex.FEATURE_PROPERTIES)
        assert f["properties"]["capacity"] == c["capacity"]


def test_flow_document_agrees_with_flat_tables(spark, base):
    docs = exports.flow_dataset_document(spark, base)
    bins = flows.flow_station_bins(spark, base)
    od = flows.flow_od_counts(spark, base)
    n_frames = flows.flow_frames(spark, base).count()
    assert docs.count() == n_frames
    flat = docs.select("provider", "index", F.explode("stations").alias("station_id", "s"))
    got = flat.select("provider", "index", "station_id", F.col("s.started.in_interval"),
                      F.col("s.started.out_interval"))
    assert got.exceptAll(bins.drop("date")).count() == 0
    assert got.count() == bins.count()
    ended = flat.select("provider", "index", F.col("station_id").alias("stop_station_id"),
                        F.explode("s.ended").alias("start_station_id", "n_bikes"))
    assert ended.exceptAll(od).count() == 0 and od.exceptAll(ended).count() == 0
    wx = weather.weather_frames(spark, base).where(F.col("matched")).limit(50)
    joined = docs.join(wx, ["provider", "index"]).where(
        F.col("weather.condition").eqNullSafe(F.col("condition")) == F.lit(False))
    assert joined.count() == 0


def test_node_export_and_zone_export(spark, base):
    nodes = exports.node_export(spark, base).collect()
    assert all(len(n["neighbours"]) == sum(1 for m in nodes if m["provider"] == n["provider"])
               for n in nodes)
    assert all(n["neighbours"][0]["meters"] == 0.0 for n in nodes)
    zone_rows = zones.zone_export(spark, base).collect()
    for z in zone_rows:
        same = [y for y in zone_rows if y["provider"] == z["provider"]]
        assert set(z["distances"]) == {y["zone_id"] for y in same}
        assert z["distances"][z["zone_id"]] == 0.0
        assert z["n_nodes"] == len(z["nodes"])


def test_trip_path_skips_stages(spark, base, tmp_path):
    out = str(tmp_path / "path")
    first = {r["table"]: r["n_rows"] for r in paths.run_trip_path(spark, base, out).collect()}
    assert first["trips"] == inputs.trips(spark, base).count()
    again = paths.run_trip_path(spark, base, out, skip=("ingest", "weather", "catalogue",
                                                          "distances", "zones", "postal"))
    assert {r["table"]: r["n_rows"] for r in again.collect()} == {"flows": first["flows"]}
    stored = read_stored(spark, os.path.join(out, "trips"))
    assert dict(stored.dtypes)["period"] == "string"


def test_dataset_exports(spark, base, tmp_path):
    from velotide.plans import datasets, demand, occupancy

    flow_out = str(tmp_path / "flow")
    datasets.export_flow_dataset(spark, base, flow_out)
    frames = spark.read.json(os.path.join(flow_out, "frames"))
    assert frames.count() == flows.flow_frames(spark, base).count()
    for part in ("nodes", "zones", "stations", "weather_stats"):
        assert os.listdir(os.path.join(flow_out, part))

    demand_out = str(tmp_path / "demand")
    datasets.export_demand_dataset(spark, base, demand_out)
    assert spark.read.json(os.path.join(demand_out, "frames")).count() == \
        demand.demand_dataset(spark, base).count()

    occ_out = str(tmp_path / "occupancy")
    datasets.export_occupancy_dataset(spark, base, occ_out)
    cities = sorted(os.listdir(os.path.join(occ_out, "frames")))
    cities = [c for c in cities if c.startswith("city=")]
    assert len(cities) == 2
    keep = os.path.join(occ_out, "frames", cities[0])
    before = sorted(os.listdir(keep))
    redo = cities[1].split("=", 1)[1]
    datasets.export_occupancy_dataset(spark, base, occ_out, cities=[redo])
    assert sorted(os.listdir(keep)) == before
    n = spark.read.json(os.path.join(occ_out, "frames")).count()
    assert n == occupancy.occupancy_frames(spark, base).count()


def test_city_zones_export(spark, base, tmp_path):
    from velotide.plans import datasets

    datasets.export_city_zones(spark, base, str(tmp_path))
    docs = {r["city"]: json.loads(r["value"])
            for r in spark.read.text(os.path.join(str(tmp_path), "zones")).collect()}
    zoned: dict = {}
    for r in zones.zoning_city_settings(spark, base).collect():
        zoned.setdefault(r["city"], {}).setdefault(r["zone_id"], set()).add(r["station_id"])
    assert set(docs) == set(zoned)
    for city, doc in docs.items():
        assert sorted(sorted(z["nodes"]) for z in doc["zones"]) == \
            sorted(sorted(nodes) for nodes in zoned[city].values())
        assert all(z["n_nodes"] == len(z["nodes"]) and len(z["centroid"]) == 2
                   and len(z["distances"]) == len(zoned[city]) for z in doc["zones"])


def test_zones_by_id(spark, base):
    from velotide.plans import datasets

    rows = zones.zone_export(spark, base)
    docs = {r["provider"]: json.loads(r["value"])
            for r in datasets.zones_by_id(rows, "provider", ["0", "1"]).collect()}
    for provider, doc in docs.items():
        assert set(doc) <= {"0", "1"}
        n_all = rows.where(F.col("provider") == provider).count()
        assert all(len(z["distances"]) == n_all for z in doc.values())

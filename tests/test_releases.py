"""Released datasets: every folder holds its files, and documents come back frame by frame."""

from __future__ import annotations

import glob
import json
import os

import pytest

from tests.oracle_compare import spark_rows
from velotide.plans import flows, occupancy, releases, stations
from velotide.sources.files import read_document


@pytest.fixture(scope="module")
def release(spark, data_dir, tmp_path_factory):
    base, out = os.path.join(data_dir, "sf0.01"), str(tmp_path_factory.mktemp("release") / "all")
    releases.write_releases(spark, base, out)
    return base, out


def _load(folder: str, part: str):
    """A part of a dataset, which is one file."""
    (path,) = glob.glob(os.path.join(folder, f"part={part}", "*.txt"))
    with open(path, encoding="utf-8") as file:
        return json.load(file)


def test_every_folder_is_complete(spark, release):
    base, out = release
    near = stations.subset_distances(spark, base).collect()
    for folder in glob.glob(os.path.join(out, "kind=*", "*", "*", "*")):
        names = dict(x.split("=") for x in os.path.relpath(folder, out).split(os.sep))
        frames, nodes = _load(folder, "dataset"), _load(folder, "nodes")
        assert list(frames) == [str(i) for i in range(len(frames))]
        assert all(f["index"] == int(i) and f["n_stations"] == len(f["stations"])
                   for i, f in frames.items())
        assert nodes["ids"] == sorted(nodes["nodes"])
        listed = {s for z in _load(folder, "zones")["zones"] for s in z["nodes"]}
        assert {i for i, n in nodes["nodes"].items() if n["zone_id"] is not None} <= listed
        for node in nodes["nodes"].values():
            assert set(node["distances"]) == set(nodes["ids"])
            assert list(node["distances"].values()) == sorted(node["distances"].values())
        if names["kind"] == "flow":
            points = _load(folder, "stations")["features"]
            assert {p["properties"]["station_key"] for p in points} == set(nodes["ids"])
            assert set(nodes["ids"]) == {r.src for r in near if r.provider == names["source"]
                                         and str(r.n) == names["variant"]}


def test_report_agrees_with_the_queries(spark, release):
    base, out = release
    report = {tuple(r)[:4]: r for r in releases.release_report(spark, out).collect()}
    want = flows.flow_split_frames(spark, base).selectExpr(
        "provider", "string(n)", "split", "n_stations").toPandas()
    for key, own in want.groupby(["provider", "n", "split"]):
        row = report.pop(("flow", *key))
        assert (row.n_frames, row.n_active_frames, row.n_entries) == (
            len(own), (own.n_stations > 0).sum(), own.n_stations.sum())
    trips = flows.variant_trips(spark, base).groupBy("provider", "n", "split").count().collect()
    found = {tuple(r)[:4]: r.total for r in releases.release_report(spark, out).collect()}
    assert all(found["flow", r[0], str(r[1]), r[2]] == r[3] for r in trips)
    own = occupancy.occupancy_split_datasets(spark, base).selectExpr(
        "city", "split", "n_stations", "aggregate(map_values(stations), 0, (a, b) -> a + b) total")
    for (city, split), rows in own.toPandas().groupby(["city", "split"]):
        row = report.pop(("occupancy", city, "all", split))
        assert (row.n_frames, row.n_entries, row.total) == (
            len(rows), rows.n_stations.sum(), rows.total.sum())
    assert not report


def test_a_document_is_split_over_tasks(spark, tmp_path):
    """The layout of ``json.dump(..., indent=2)`` with station ids that look like the layout."""
    odd = ["index", "3000.00", 'a": {"index": 1', '\n  "7": {', "é\\"]
    document = {str(i): {"index": i, "date": f"d{i}", "n_stations": 1, "weather": {},
                         "stations": {odd[i % len(odd)]: i}} for i in range(3000)}
    path = tmp_path / "dataset.json"
    path.write_text(json.dumps(document, indent=2), encoding="utf-8")
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "40000")
    try:
        rows = read_document(spark, str(path), "index long, date string, stations map<string,int>")
        assert rows.rdd.getNumPartitions() > 4
        got = spark_rows(rows.select("key", "frame.index", "frame.date", "frame.stations"), 6)
    finally:
        spark.conf.set(key, before)
    assert sum(got.values()) == 3000
    assert {(k, i, d, s) for k, i, d, s in got} == {
        (k, f["index"], f["date"], tuple(f["stations"].items())) for k, f in document.items()}

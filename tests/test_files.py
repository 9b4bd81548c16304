"""Round trips through the raw file formats: each sample table is written out in its
provider format (in a fresh temporary folder), read back with the readers and
compared with the table."""

from __future__ import annotations

import csv
import json
import os
import zipfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.oracle_compare import spark_rows
from velotide.operators import exports as ex
from velotide.plans import exports, inputs, zones
from velotide.sinks import files as sink
from velotide.sources import archives
from velotide.sources import files as src
from velotide.sources.tables import read_table


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture()
def small_splits(spark):
    """Split files into many small pieces so row order must survive splitting."""
    key = "spark.sql.files.maxPartitionBytes"
    old = spark.conf.get(key)
    spark.conf.set(key, "4096")
    yield
    spark.conf.set(key, old)


def _rank(df, order_col, group="city"):
    return df.withColumn(order_col, (F.row_number().over(
        Window.partitionBy(group).orderBy(order_col)) - 1).cast("long"))


def test_zipped_archives(spark, base, tmp_path):
    lines = read_table(spark, base, "trip_file_lines")
    by_file: dict[str, list[tuple[int, str]]] = {}
    for r in lines.collect():
        by_file.setdefault(r["file_name"], []).append((r["line_no"], r["text"]))
    for i, (name, rows) in enumerate(sorted(by_file.items())):
        with zipfile.ZipFile(tmp_path / f"archive{i}.zip", "w") as z:
            z.writestr(f"folder/{name}", "\n".join(t for _, t in sorted(rows)) + "\n")
            z.writestr(f"__MACOSX/folder/._{name}", "not a csv")
    got = archives.read_trip_archives(spark, str(tmp_path / "*.zip"))
    cols = ["file_name", "line_no", "text"]
    assert spark_rows(got.select(cols), 6) == spark_rows(lines.select(cols), 6)


def _field(v) -> str:
    """CSV text of one value: null as a bare empty field, text always quoted."""
    if v is None:
        return ""
    if hasattr(v, "isoformat"):
        v = v.isoformat(sep=" ")
    return '"' + str(v).replace('"', '""') + '"'


def test_trip_csv(spark, base, tmp_path, small_splits):
    records = read_table(spark, base, "trip_records")
    cols = ["ride_id", "rideable_type", "started_at", "ended_at", "start_station_id",
            "start_station_name", "end_station_id", "end_station_name", "member_casual"]
    files: dict[str, list[str]] = {}
    for r in records.select("source_file", *cols).collect():
        files.setdefault(r["source_file"], [",".join(cols)]).append(
            ",".join(_field(r[c]) for c in cols))
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    got = src.read_trip_csv(spark, str(tmp_path / "*.csv"))
    want = records.select("ride_id", "provider", "source_file", *cols[1:])
    assert spark_rows(got.select(want.columns), 6) == spark_rows(want, 6)


def _write_csv(path, header, rows):
    with open(path, "w", newline="") as f:
        w = csv.writer(f)
        w.writerow(header)
        for r in rows:
            w.writerow(["" if v is None else v for v in r])


def test_snapshot_history_and_summary_csv(spark, base, tmp_path, small_splits):
    readings = read_table(spark, base, "dock_readings")
    city = readings.select("city").first()[0]
    mine = readings.where(F.col("city") == city).orderBy("reading_row")
    header = ["tfl_id", "timestamp", "total_docks", "bikes", "ebikes", "spaces"]
    _write_csv(tmp_path / "ind.csv", header,
               [[r["tfl_id"], r["timestamp"].isoformat(sep=" "), r["total_docks"], r["bikes"],
                 r["ebikes"], r["spaces"]] for r in mine.collect()])
    got = src.read_snapshot_csv(spark, str(tmp_path / "ind.csv"), city)
    assert spark_rows(got, 6) == spark_rows(_rank(mine, "reading_row"), 6)

    versions = read_table(spark, base, "station_versions").where(F.col("city") == city)
    vh = ["ucl_id", "operator_name", "curr_size", "lon", "lat", "updated_dt"]
    _write_csv(tmp_path / "loc.csv", vh,
               [[r["ucl_id"], r["operator_name"], r["curr_size"], repr(r["lon"]), repr(r["lat"]),
                 r["updated_dt"].isoformat(sep=" ") if r["updated_dt"] else None]
                for r in versions.orderBy("version_row").collect()])
    got_v = src.read_station_history_csv(spark, str(tmp_path / "loc.csv"), city)
    assert spark_rows(got_v, 6) == spark_rows(_rank(versions, "version_row").select(
        got_v.columns), 6)

    summary = read_table(spark, base, "system_summary").where(F.col("city") == city)
    _write_csv(tmp_path / "sum.csv", ["timestamp", "bikes", "ebikes", "total_docks"],
               [[r["timestamp"].isoformat(sep=" "), r["bikes"], r["ebikes"], r["total_docks"]]
                for r in summary.orderBy("summary_row").collect()])
    got_s = src.read_system_summary_csv(spark, str(tmp_path / "sum.csv"), city)
    assert spark_rows(got_s, 6) == spark_rows(_rank(summary, "summary_row").select(
        got_s.columns), 6)


def test_station_feed_and_stats(spark, base, tmp_path):
    feed = read_table(spark, base, "dock_stations")
    stats = read_table(spark, base, "fleet_stats")
    for provider in [r[0] for r in feed.select("provider").distinct().collect()]:
        rows = feed.where(F.col("provider") == provider).orderBy("feed_pos").collect()
        fields = ["station_id", "short_name", "name", "capacity", "lon", "lat", "region_id",
                  "legacy_id", "external_id"]
        doc = {"data": {"stations": [{k: r[k] for k in fields} for r in rows]}}
        (tmp_path / f"{provider}.json").write_text(json.dumps(doc))
        got = src.read_station_feed(spark, str(tmp_path / f"{provider}.json"), provider)
        want = feed.where(F.col("provider") == provider)
        want = want.withColumn("feed_pos", (F.row_number().over(
            Window.orderBy("feed_pos")) - 1).cast("int"))
        assert spark_rows(got, 6) == spark_rows(want.select(got.columns), 6)

        srows = stats.where(F.col("provider") == provider).orderBy("entry_id").collect()
        (tmp_path / f"{provider}_stats.json").write_text(json.dumps(
            {"stats": [{"sdate": r["sdate"], "stat": r["stat"], "svalue": r["svalue"]}
                       for r in srows]}))
        got_s = src.read_fleet_stats(spark, str(tmp_path / f"{provider}_stats.json"), provider)
        assert [tuple(r) for r in got_s.orderBy("entry_id").collect()] == [
            (i, provider, r["sdate"], r["stat"], r["svalue"]) for i, r in enumerate(srows)]


def test_weather_responses(spark, base, tmp_path, small_splits):
    obs = read_table(spark, base, "weather_obs")
    city, zone = obs.select("city", "time_zone").first()
    rows = obs.where(F.col("city") == city).orderBy("obs_row").collect()
    with open(tmp_path / "responses.json", "w") as f:
        for r in rows:
            body = {"metadata": {"status_code": r["status_code"]}}
            if r["valid_time_gmt"] is not None or r["obs_id"] is not None:
                body["observations"] = [{"obs_id": r["obs_id"], "obs_name": r["obs_name"],
                                         "valid_time_gmt": r["valid_time_gmt"], "temp": r["temp"],
                                         "wspd": r["wspd"], "wx_phrase": r["wx_phrase"]}]
            f.write(json.dumps(body) + "\n")
    got = src.read_weather_responses(spark, str(tmp_path / "responses.json"), city, zone)
    want = _rank(obs.where(F.col("city") == city), "obs_row")
    assert spark_rows(got, 6) == spark_rows(want.select(got.columns), 6)


def test_postal_geojson(spark, base, tmp_path):
    areas = read_table(spark, base, "postal_areas")
    feats = [{"type": "Feature",
              "properties": {"OBJECTID": r["area_id"], "postalCode": r["postal_code"],
                             "PO_NAME": r["po_name"], "STATE": r["state"],
                             "borough": r["borough"]},
              "geometry": {"type": r["geom_type"], "coordinates": json.loads(r["coordinates"])}}
             for r in areas.orderBy("area_id").collect()]
    (tmp_path / "areas.geojson").write_text(json.dumps({"type": "FeatureCollection",
                                                        "features": feats}, indent=1))
    got = src.read_postal_geojson(spark, str(tmp_path / "areas.geojson"))
    assert spark_rows(got, 9) == spark_rows(areas.select(got.columns), 9)


def test_frames_zones_and_features_round_trip(spark, base, tmp_path, monkeypatch):
    docs = exports.flow_dataset_document(spark, base).where(F.col("index") < 2000)
    monkeypatch.setattr(sink, "FRAMES_PER_FILE", 300)
    sink.write_frames(docs, str(tmp_path / "frames"), 1800)
    for folder in (tmp_path / "frames").glob("provider=*"):
        files = sorted(folder.glob("*.json"))
        lines = [line for f in files for line in f.read_text("utf-8").splitlines()]
        assert [json.loads(line)["index"] for line in lines] == list(range(2000)) and len(files) == 6
    schema = StructType([f for f in docs.schema.fields if f.name != "provider"]
                        + [docs.schema["provider"]])
    back = src.read_frames(spark, str(tmp_path / "frames"), schema)
    assert spark_rows(back.select(docs.columns), 6) == spark_rows(docs, 6)

    zone_rows = zones.zone_export(spark, base)
    docs_z = sink.zones_document(zone_rows, "provider").collect()
    for r in docs_z:
        path = tmp_path / f"zones_{r['provider']}.json"
        path.write_text(r["value"])
        members = src.read_zones(spark, str(path)).collect()
        want = {(z["zone_id"], k) for z in zone_rows.where(F.col("provider") == r["provider"])
                .collect() for k in z["nodes"]}
        assert {(m["zone_id"], m["station_key"]) for m in members} == want

    cat = inputs.feed_catalogue(spark, base)
    sink.write_feature_collections(cat, str(tmp_path / "geo"), "provider", "station_key",
                                   ex.FEATURE_PROPERTIES)
    texts = spark.read.text(str(tmp_path / "geo")).collect()
    counts = {r["provider"]: len(json.loads(r["value"])["features"]) for r in texts}
    assert counts == dict(cat.groupBy("provider").count().collect())


def test_zipped_modern_trip_files(spark, base, tmp_path):
    records = read_table(spark, base, "trip_records")
    cols = ["ride_id", "rideable_type", "started_at", "ended_at", "start_station_id",
            "start_station_name", "end_station_id", "end_station_name", "member_casual"]
    files: dict[str, list] = {}
    for r in records.select("source_file", *cols).collect():
        files.setdefault(r["source_file"], []).append(r)
    for i, (name, rows) in enumerate(sorted(files.items())):
        # Every other file puts its columns in another order, adds a column, and names
        # one column as an older header did.
        order = cols if i % 2 == 0 else list(reversed(cols)) + ["bike_colour"]
        header = ["tripid" if c == "ride_id" and i % 2 else c for c in order]
        lines = [",".join(header)]
        for r in rows:
            lines.append(",".join(_field(r[c]) if c in r.asDict() else '"red"' for c in order))
        with zipfile.ZipFile(tmp_path / f"{i}.zip", "w") as z:
            z.writestr(name, "\n".join(lines) + "\n")
    raw = archives.read_trip_archives(spark, str(tmp_path / "*.zip"))
    got = src.trip_rows_from_lines(raw, header_map={"tripid": "ride_id"})
    assert spark_rows(got, 6) == spark_rows(records.select(got.columns), 6)

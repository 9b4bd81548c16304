"""Write a whole dataset with the files that go beside it.

Each writer stores, under one output folder:

- ``frames/``: the dataset records, JSON Lines in index order per provider or city,
- ``nodes/``: station descriptions (fields, nearest-first neighbours, zone, fill ratio),
- ``zones/``: the zones document per provider or city,
- ``stations/``: a GeoJSON FeatureCollection of the stations used,
- side tables: weather statistics, the missing-station report.

Folders are partitioned by provider or city with dynamic partition overwrite, so a
rerun for one city replaces only that city's files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velotide.functions import timegrid as tg
from velotide.operators import exports as ex
from velotide.operators import zones as zn
from velotide.plans import demand, exports, inputs, occupancy, weather, zones
from velotide.profiles import (DEFAULT_ZONES, DEMAND_BUCKET_SECONDS, FLOW_BIN_SECONDS, FLOW_END,
                               FLOW_START, MODEL_SPLITS, OCCUPANCY_BIN_SECONDS, OCCUPANCY_END, OCCUPANCY_START)
from velotide.sinks import files as sink

NODE_PROPERTIES = ("station_key", "name", "capacity")


def _write_json(df: DataFrame, path: str, group: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("ignoreNullFields", False).partitionBy(group).json(path))


def _write_text(df: DataFrame, path: str, group: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(group).text(path))


def export_flow_dataset(spark: SparkSession, base: str, out: str) -> None:
    """The flow dataset of every provider with its nodes, zones, used stations and
    weather statistics."""
    docs = exports.flow_dataset_document(spark, base)
    bins = tg.n_bins(FLOW_START, FLOW_END, FLOW_BIN_SECONDS)
    sink.write_frames(docs, os.path.join(out, "frames"), bins)
    _write_json(exports.node_export(spark, base), os.path.join(out, "nodes"), "provider")
    _write_text(sink.zones_document(zones.zone_export(spark, base), "provider"),
                os.path.join(out, "zones"), "provider")
    used = exports.stations_in_use(spark, base)
    _write_text(sink.feature_collections(used, "provider", "station_key", NODE_PROPERTIES),
                os.path.join(out, "stations"), "provider")
    sink.write_records(weather.weather_stats(spark, base), os.path.join(out, "weather_stats"))


def export_zone_flow_datasets(spark: SparkSession, base: str, out: str) -> None:
    """The training and evaluation datasets of the chosen regions, each in its own folder, with
    the nodes, zones and stations they share and the weather statistics."""
    bins = max(tg.n_bins(s.start, s.end, FLOW_BIN_SECONDS) for s in MODEL_SPLITS)
    sink.write_frames(exports.zone_flow_datasets(spark, base), os.path.join(out, "frames"), bins,
                      ("provider", "split"), keep_others=True)
    selected = exports.region_stations(spark, base).withColumn("zone_id", F.col("region_id"))
    _write_json(exports.nodes_among(spark, base, selected, selected), os.path.join(out, "nodes"),
                "provider")
    summary = zn.zone_summary(selected, "provider", "station_key", "feed_pos")
    zone_rows = zn.zone_export(summary, zn.zone_distances(summary, "provider"), "provider")
    _write_text(sink.zones_document(zone_rows, "provider"), os.path.join(out, "zones"), "provider")
    _write_text(sink.feature_collections(selected, "provider", "station_key", NODE_PROPERTIES),
                os.path.join(out, "stations"), "provider")
    sink.write_records(weather.weather_stats(spark, base), os.path.join(out, "weather_stats"))


def export_demand_dataset(spark: SparkSession, base: str, out: str) -> None:
    """The demand dataset with its missing-station report and the stations it uses
    (as a list and as GeoJSON)."""
    frames = demand.demand_dataset(spark, base)
    bins = tg.n_bins(FLOW_START, FLOW_END, DEMAND_BUCKET_SECONDS)
    sink.write_frames(frames, os.path.join(out, "frames"), bins)
    sink.write_records(demand.missing_station_report(spark, base),
                       os.path.join(out, "missing_stations"))
    used = (frames.select("provider", F.explode(F.map_keys("stations")).alias("station_key"))
            .distinct())
    cat = inputs.feed_catalogue(spark, base).join(used, ["provider", "station_key"],
                                                  "left_semi")
    _write_json(cat.select("provider", "station_key", "name", "capacity", "lon", "lat"),
                os.path.join(out, "used_stations"), "provider")
    _write_text(sink.feature_collections(cat, "provider", "station_key",
                                         ex.FEATURE_PROPERTIES),
                os.path.join(out, "stations"), "provider")


def export_occupancy_dataset(spark: SparkSession, base: str, out: str,
                             cities: list[str] | None = None) -> None:
    """The occupancy dataset per city folder with its nodes and zones; with ``cities``
    only those cities are rewritten and the others stay as they are."""
    def only(df: DataFrame) -> DataFrame:
        return df if cities is None else df.where(F.col("city").isin(*cities))

    docs = only(occupancy.occupancy_dataset_document(spark, base))
    bins = tg.n_bins(OCCUPANCY_START, OCCUPANCY_END, OCCUPANCY_BIN_SECONDS)
    sink.write_frames(docs, os.path.join(out, "frames"), bins, ("city",), keep_others=True)
    _write_json(only(exports.occupancy_node_export(spark, base)), os.path.join(out, "nodes"),
                "city")
    zone_rows = city_zones(spark, base, zones.zoning_two_pass(spark, base))
    _write_text(only(sink.zones_document(zone_rows, "city")), os.path.join(out, "zones"), "city")


def export_equal_zones(spark: SparkSession, base: str, out: str, k: int = DEFAULT_ZONES,
                       zone_size: int | None = None) -> None:
    """The zones document of every provider with zones of equal size."""
    zoned = zones.zoning_equal_size(spark, base, k, zone_size).select("provider", "station_key",
                                                                       "zone_id")
    members = inputs.feed_catalogue(spark, base).join(zoned, ["provider", "station_key"])
    summary = zn.zone_summary(members, "provider", "station_key", "feed_pos")
    zone_rows = zn.zone_export(summary, zn.zone_distances(summary, "provider"), "provider")
    _write_text(sink.zones_document(zone_rows, "provider"), os.path.join(out, "zones"), "provider")


def export_city_zones(spark: SparkSession, base: str, out: str) -> None:
    """The zones document of every snapshot city, zoned with the city's own settings."""
    zone_rows = city_zones(spark, base, zones.zoning_city_settings(spark, base))
    _write_text(sink.zones_document(zone_rows, "city"), os.path.join(out, "zones"), "city")


def city_zones(spark: SparkSession, base: str, zoned: DataFrame) -> DataFrame:
    """Zones of a snapshot-city zoning with members, size, centroid and distances."""
    cat = inputs.history_catalogue(spark, base)
    members = zoned.join(cat.select("city", "station_id", "lon", "lat"), ["city", "station_id"])
    summary = (zn.zone_summary(members.withColumn("_order", F.col("station_id")), "city",
                               "station_id", "_order"))
    return zn.zone_export(summary, zn.zone_distances(summary, "city"), "city")


def zones_by_id(zone_rows: DataFrame, group: str, selected: list[str]) -> DataFrame:
    """The id-keyed zones document of the selected zones per group, as JSON text:
    ``{zone_id: {zone, n_nodes, nodes, centroid, distances}}``. Distances still reach
    every zone."""
    z = F.struct(F.col("zone_id").alias("zone"), "n_nodes", "nodes", "centroid", "distances")
    picked = zone_rows.where(F.col("zone_id").isin(*selected))
    return (picked.groupBy(group)
            .agg(F.map_from_entries(F.collect_list(F.struct("zone_id", z))).alias("_m"))
            .select(group, F.to_json("_m").alias("value")))

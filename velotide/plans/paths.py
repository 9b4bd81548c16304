"""Whole-path jobs: every stage of the trip path or the snapshot path in one call.

Each stage writes its tables under the output folder and the next stage reads them
back, so every stage starts from stored data (short lineage; a lost executor only
recomputes the current stage). A stage named in ``skip`` is not rerun; later stages
read its tables from an earlier run in the same folder, or compute them from the
sources when there is none. Each call returns a table of what was written: one row
per stored table with its row count, counted by Spark from the stored files.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velotide.operators import exports as ex
from velotide.operators import flows as fl
from velotide.operators import occupancy as oc
from velotide.operators import postal as po
from velotide.operators import stations as st
from velotide.operators import trips as tr
from velotide.operators import weather as wx
from velotide.operators import zones as zn
from velotide.profiles import FLOW_SPLITS, SUBSET_SIZES
from velotide.session import run_folder
from velotide.sinks.tables import (read_stored, try_read, write_by, write_partitioned,
                                   write_snapshots, write_trips)
from velotide.sources.legacy_lines import legacy_rejects
from velotide.sources.tables import read_table

TRIP_STAGES = ("ingest", "weather", "catalogue", "distances", "zones", "postal", "flows")
SNAPSHOT_STAGES = ("catalogue", "readings", "zones", "dataset")


class _Store:
    """Tables of one run folder: write once, then always read back from storage."""

    def __init__(self, spark: SparkSession, out: str, skip: Iterable[str]):
        self.spark, self.out, self.skip = spark, out, set(skip)
        self.written: list[tuple[str, str, str]] = []

    def path(self, name: str) -> str:
        return os.path.join(self.out, name)

    def table(self, stage: str, name: str, build: Callable[[], DataFrame],
              write: Callable[[DataFrame, str], None]) -> DataFrame:
        path = self.path(name)
        if stage not in self.skip:
            frame = build()
            write(frame, path)
            self.written.append((stage, name, path))
            return self.spark.read.schema(frame.schema).parquet(path)
        if try_read(self.spark, path) is not None:
            return read_stored(self.spark, path)
        return build()

    def report(self) -> DataFrame:
        parts = [self.spark.read.parquet(p).agg(F.count(F.lit(1)).alias("n_rows"))
                 .select(F.lit(s).alias("stage"), F.lit(n).alias("table"),
                         F.lit(p).alias("path"), "n_rows")
                 for s, n, p in self.written]
        if not parts:
            return self.spark.createDataFrame([], "stage string, table string, path string, "
                                                  "n_rows bigint")
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def _plain(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def run_trip_path(spark: SparkSession, base: str, out: str,
                  skip: Iterable[str] = ()) -> DataFrame:
    """Ingest of trips and weather, station catalogue, distances, zones, postal areas
    and the flow dataset family of the trip providers, each stage stored under ``out``."""
    s = _Store(spark, out, skip)
    records = read_table(spark, base, "trip_records")
    lines = read_table(spark, base, "trip_file_lines")
    trips = s.table("ingest", "trips", lambda: tr.ingest_trips(records, lines), write_trips)
    s.table("ingest", "trip_rejects", lambda: legacy_rejects(lines), _plain)
    obs = read_table(spark, base, "weather_obs")
    s.table("weather", "weather", lambda: wx.ingest_weather(obs),
            lambda df, p: write_by(df, p, "city"))
    s.table("weather", "weather_failures", lambda: wx.failed_responses(obs), _plain)
    feed = read_table(spark, base, "dock_stations")
    cat = s.table("catalogue", "stations", lambda: st.station_catalogue_feed(feed),
                  lambda df, p: write_by(df, p, "provider"))
    s.table("catalogue", "feed_key_duplicates", lambda: st.feed_key_duplicates(feed), _plain)
    pivot = st.fleet_stats_pivot(read_table(spark, base, "fleet_stats"))
    s.table("catalogue", "initial_bikes", lambda: st.initial_bikes(cat, pivot),
            lambda df, p: write_by(df, p, "provider"))
    s.table("distances", "distances", lambda: st.station_distances(cat, "provider", "station_key"),
            lambda df, p: write_by(df, p, "provider"))
    zoned = cat.where(F.col("capacity") > 0)
    zones = s.table("zones", "zones", lambda: zn.zone_stations(zoned, "provider", "station_key"),
                    _plain)
    if "zones" not in s.skip:
        problems = zn.zone_audit(zones, zoned, "provider", "station_key")
        if problems.limit(1).count() > 0:
            raise ValueError("zoning left stations duplicated or unassigned")
    members = zones.join(zoned.select("provider", "station_key", "lon", "lat", "feed_pos"),
                         ["provider", "station_key"])
    summary = zn.zone_summary(members, "provider", "station_key", "feed_pos")
    s.table("zones", "zone_export",
            lambda: zn.zone_export(summary, zn.zone_distances(summary, "provider"), "provider"),
            _plain)
    s.table("postal", "postal_areas",
            lambda: po.assign_areas(cat.where(F.col("provider") == "northharbor"),
                                    read_table(spark, base, "postal_areas")), _plain)
    selections = st.nearest_stations(cat, SUBSET_SIZES).select("provider", "n", "station_key")
    ranges = [(x.name, x.start, x.end) for x in FLOW_SPLITS]

    def family() -> DataFrame:
        tagged = fl.select_variant_trips(trips, selections, ranges)
        binned = fl.with_bins_from(tagged, F.col("t0"))
        return fl.station_bins(binned, ("provider", "n", "split"))

    s.table("flows", "flows", family,
            lambda df, p: write_partitioned(df, p, ("provider", "n", "split")))
    return s.report()


def run_snapshot_path(spark: SparkSession, base: str, out: str,
                      skip: Iterable[str] = ()) -> DataFrame:
    """Station history, readings, zones and the occupancy dataset of every snapshot
    city, each stage stored under ``out`` and partitioned by city."""
    s = _Store(spark, out, skip)
    readings = read_table(spark, base, "dock_readings")
    versions = read_table(spark, base, "station_versions")
    cat = s.table("catalogue", "stations",
                  lambda: st.station_catalogue_history(versions, st.observed_station_ids(readings)),
                  lambda df, p: write_by(df, p, "city"))
    dist = s.table("catalogue", "distances",
                   lambda: st.station_distances(cat, "city", "station_id"),
                   lambda df, p: write_by(df, p, "city"))
    snaps = s.table("readings", "snapshots", lambda: oc.ingest_snapshots(readings),
                    write_snapshots)
    zones = s.table("zones", "zones", lambda: zn.two_pass_zones(cat, "city", "station_id"),
                    _plain)
    changes = s.table("dataset", "changes",
                      lambda: oc.last_changes(oc.differences(snaps, cat)),
                      lambda df, p: write_by(df, p, "city"))
    cities = readings.select("city").distinct()
    s.table("dataset", "frames", lambda: oc.documents(cities, changes),
            lambda df, p: write_by(df, p, "city"))
    ratio = st.fill_ratio_from_summary(read_table(spark, base, "system_summary"))
    s.table("dataset", "nodes",
            lambda: ex.node_rows(cat, st.neighbour_lists(dist, "city"), zones, ratio, "city",
                                 "station_id", ("capacity", "lon", "lat")),
            lambda df, p: write_by(df, p, "city"))
    return s.report()


def trip_path_all(spark: SparkSession, base: str) -> DataFrame:
    """The whole trip path into a new run folder under the shared checkpoint root."""
    return run_trip_path(spark, base, run_folder(spark, "trip_path_all"))


def snapshot_path_all(spark: SparkSession, base: str) -> DataFrame:
    """The whole snapshot path into a new run folder under the shared checkpoint root."""
    return run_snapshot_path(spark, base, run_folder(spark, "snapshot_path_all"))

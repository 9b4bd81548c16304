"""Queries that shape datasets for export: GeoJSON, node files and flow documents."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velotide.functions import timegrid as tg
from velotide.operators import exports as ex
from velotide.operators import flows as fl
from velotide.operators import stations as st
from velotide.plans import inputs, stations, weather, zones
from velotide.profiles import (FLOW_BIN_SECONDS, FLOW_END, FLOW_START, MIN_TRIP_SECONDS,
                               MODEL_SPLITS, ZONE_FLOW_REGIONS)


def geojson_export(spark: SparkSession, base: str) -> DataFrame:
    """One GeoJSON point feature per catalogue station."""
    return ex.geojson_features(inputs.feed_catalogue(spark, base))


def stations_in_use(spark: SparkSession, base: str) -> DataFrame:
    """Catalogue rows of the stations that occur in the flow dataset."""
    cat = inputs.feed_catalogue(spark, base)
    return ex.stations_in_use(cat, fl.select_trips(inputs.trips(spark, base), cat))


def node_export(spark: SparkSession, base: str) -> DataFrame:
    """Trip-provider stations with neighbours, zone and the provider's fill ratio."""
    return nodes_among(spark, base, inputs.feed_catalogue(spark, base),
                       zones.zoning_kmeans(spark, base))


def nodes_among(spark: SparkSession, base: str, selected: DataFrame, zoned: DataFrame) -> DataFrame:
    """Node rows of the ``selected`` catalogue rows, with neighbours among them only and zones
    from ``zoned`` (provider, station_key, zone_id)."""
    dist = st.station_distances(selected, "provider", "station_key")
    return ex.node_rows(selected, st.neighbour_lists(dist, "provider"), zoned,
                        stations.fill_ratio_from_stats(spark, base), "provider", "station_key",
                        ("name", "capacity", "lon", "lat"))


def occupancy_node_export(spark: SparkSession, base: str) -> DataFrame:
    """Snapshot-city stations with neighbours, zone and the city's fill ratio."""
    cat = inputs.history_catalogue(spark, base)
    dist = st.station_distances(cat, "city", "station_id")
    return ex.node_rows(cat, st.neighbour_lists(dist, "city"),
                        zones.zoning_two_pass(spark, base),
                        stations.fill_ratio_from_summary(spark, base), "city", "station_id",
                        ("capacity", "lon", "lat"))


def flow_dataset(spark: SparkSession, base: str, selected: DataFrame,
                 start: datetime = FLOW_START, end: datetime = FLOW_END,
                 width_s: int = FLOW_BIN_SECONDS, min_seconds: int = MIN_TRIP_SECONDS,
                 trips: DataFrame | None = None) -> DataFrame:
    """The flow dataset of the trips between ``selected`` stations (provider, station_key).

    The selection can be the stations of some zones (``region_stations``,
    ``zones.stations_by_zone``) or those nearest a pivot
    (``operators.stations.nearest_stations``). Every provider of the catalogue has one record
    per bin of ``[start, end)``; indexes start at 0, and no trip or weather record enters from
    outside the range. ``trips`` may be a stored trip table (``sinks.tables.read_trips``), which
    need not reach back before ``start``; without one, trips are ingested from ``base``.
    """
    trips = fl.select_trips(inputs.trips(spark, base) if trips is None else trips, selected, start, end, min_seconds)
    spine = tg.spine(inputs.feed_catalogue(spark, base).select("provider").distinct(),
                     tg.n_bins(start, end, width_s))
    return ex.flow_documents(spine, weather.weather_between(spark, base, start, end, width_s),
                             fl.bin_documents(fl.with_bins(trips, start, width_s)), start, width_s)


def flow_dataset_document(spark: SparkSession, base: str) -> DataFrame:
    """The flow dataset as one nested record per provider and 10-minute bin."""
    return flow_dataset(spark, base, inputs.feed_catalogue(spark, base))


def region_stations(spark: SparkSession, base: str,
                    regions: tuple[str, ...] = ZONE_FLOW_REGIONS) -> DataFrame:
    """Catalogue rows of the stations with docks in any of ``regions``."""
    return zones.zoned_feed_stations(spark, base).where(F.col("region_id").isin(*regions))


def zone_flow_datasets(spark: SparkSession, base: str) -> DataFrame:
    """Training and evaluation flow datasets of the stations in the chosen regions."""
    selected = region_stations(spark, base)
    parts = [flow_dataset(spark, base, selected, s.start, s.end).withColumn("split", F.lit(s.name))
             for s in MODEL_SPLITS]
    return reduce(DataFrame.unionByName, parts).select(
        "provider", "split", "index", "date", "n_stations", "weather", "stations")

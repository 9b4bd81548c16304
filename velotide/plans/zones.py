"""Zoning queries for trip providers and snapshot cities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velotide.operators import zones as zn
from velotide.plans import inputs
from velotide.profiles import CITY_ZONES, DEFAULT_ZONES, OTHER_CITY_ZONES, ZoneSetting
from velotide.sinks.materialize import reuse

HISTORY_TABLES = ("station_versions", "dock_readings")


def zoned_feed_stations(spark: SparkSession, base: str, region: str | None = None) -> DataFrame:
    """Trip-provider stations that take part in zoning: capacity above 0, and in
    ``region`` (exact ``region_id`` text) when one is given."""
    stations = inputs.feed_catalogue(spark, base).where(F.col("capacity") > 0)
    if region is not None:
        stations = stations.where(F.col("region_id") == region)
    return stations


def zoning_equal_size(spark: SparkSession, base: str, k: int = DEFAULT_ZONES,
                      zone_size: int | None = None, region: str | None = None) -> DataFrame:
    """Each provider's stations in ``k`` compact zones of equal size, or one apart.

    With ``zone_size``, fails unless every provider has exactly ``k * zone_size`` stations.
    """
    stations = zoned_feed_stations(spark, base, region)
    if zone_size is not None:
        zn.check_zone_size(stations, "provider", k, zone_size)
    return zn.equal_zones(stations, "provider", "station_key", k)


def zoning_kmeans(spark: SparkSession, base: str) -> DataFrame:
    """Each provider's stations partitioned into 10 zones by k-means on degrees."""
    return reuse(spark, "zoning_kmeans", base, ("dock_stations",), lambda: zn.zone_stations(
        zoned_feed_stations(spark, base), "provider", "station_key"))


def _members(spark: SparkSession, base: str) -> DataFrame:
    stations = zoned_feed_stations(spark, base)
    return (zoning_kmeans(spark, base)
            .join(stations.select("provider", "station_key", "lon", "lat", "feed_pos"),
                  ["provider", "station_key"]))


def zone_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per zone: members in feed order, size, mean and ring centroids."""
    return zn.zone_summary(_members(spark, base), "provider", "station_key", "feed_pos")


def zone_distances(spark: SparkSession, base: str) -> DataFrame:
    """Metres between every ordered pair of zone centroids, ranked."""
    return zn.zone_distances(zone_summary(spark, base), "provider")


def zone_export(spark: SparkSession, base: str) -> DataFrame:
    """Zones with members, size, centroid and distances to every zone."""
    summary = zone_summary(spark, base)
    return zn.zone_export(summary, zn.zone_distances(summary, "provider"), "provider")


def zone_audit(spark: SparkSession, base: str) -> DataFrame:
    """Stations zoned twice or not at all (empty for a clean zoning)."""
    return zn.zone_audit(zoning_kmeans(spark, base), zoned_feed_stations(spark, base),
                         "provider", "station_key")


def zone_profile(spark: SparkSession, base: str) -> DataFrame:
    """Each zoned station with its zone's size and capacity statistics."""
    return zn.zone_profile(zoning_kmeans(spark, base), inputs.feed_catalogue(spark, base),
                           "provider", "station_key")


def approx_zone_capacity_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate capacity quartiles per zone."""
    return zn.approx_capacity_quantiles(zoning_kmeans(spark, base),
                                        inputs.feed_catalogue(spark, base),
                                        "provider", "station_key")


def stations_by_zone(spark: SparkSession, base: str,
                     zone_ids: list[str] | None = None) -> DataFrame:
    """Stations of the listed zones (all by default) in file order."""
    return zn.stations_by_zone(_members(spark, base), "provider", "station_key", "feed_pos",
                               zone_ids)


def zoning_two_pass(spark: SparkSession, base: str) -> DataFrame:
    """Snapshot-city zoning: small zones kept, the rest clustered once more."""
    return reuse(spark, "zoning_two_pass", base, HISTORY_TABLES, lambda: zn.two_pass_zones(
        inputs.history_catalogue(spark, base), "city", "station_id"))


def zoning_city_settings(spark: SparkSession, base: str) -> DataFrame:
    """Snapshot-city zoning with each city's own number of zones and small-zone threshold."""
    stations = inputs.history_catalogue(spark, base)
    zoned = reuse(spark, "zoning_city_settings", base, HISTORY_TABLES, lambda: zn.two_pass_zones(
        stations, "city", "station_id", _setting("zones"), _setting("small")))
    zn.check_zoning(zoned, stations, "city", "station_id")
    return zoned.select("city", "station_id", "first_zone", "zone_id", "centroid_lon",
                        "centroid_lat")


def _setting(field: str, cities: dict[str, ZoneSetting] = CITY_ZONES,
             other: ZoneSetting = OTHER_CITY_ZONES) -> Column:
    """A field of each city's zone setting, as an expression of ``city``."""
    value = F.lit(getattr(other, field))
    for city, setting in cities.items():
        value = F.when(F.col("city") == city, F.lit(getattr(setting, field))).otherwise(value)
    return value.cast("int")

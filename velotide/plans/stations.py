"""Station catalogues, fleet statistics and distances as queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from velotide.operators import stations as st
from velotide.plans import inputs
from velotide.profiles import SUBSET_SIZES
from velotide.sources.tables import read_table


def station_catalogue_feed(spark: SparkSession, base: str) -> DataFrame:
    """Each trip provider's stations keyed by the id its trip files use."""
    return st.catalogue_columns(inputs.feed_catalogue(spark, base))


def feed_key_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Station keys listed more than once in a provider's feed."""
    return st.feed_key_duplicates(read_table(spark, base, "dock_stations"))


def fleet_stats_pivot(spark: SparkSession, base: str) -> DataFrame:
    """Daily bikes, docks and stations per provider, complete dates only."""
    return st.fleet_stats_pivot(read_table(spark, base, "fleet_stats"))


def fill_ratio_from_stats(spark: SparkSession, base: str) -> DataFrame:
    """Mean daily fleet fill ratio per trip provider."""
    return st.fill_ratio_from_stats(fleet_stats_pivot(spark, base))


def fill_ratio_from_summary(spark: SparkSession, base: str) -> DataFrame:
    """Mean share of docks holding a bike per snapshot city."""
    return st.fill_ratio_from_summary(read_table(spark, base, "system_summary"))


def initial_bikes(spark: SparkSession, base: str) -> DataFrame:
    """Estimated bikes per station and statistics date."""
    return st.initial_bikes(inputs.feed_catalogue(spark, base), fleet_stats_pivot(spark, base))


def station_distances(spark: SparkSession, base: str) -> DataFrame:
    """Haversine metres between every ordered pair of a provider's stations, ranked."""
    cat = inputs.feed_catalogue(spark, base)
    return st.station_distances(cat, "provider", "station_key")


def nearest_stations(spark: SparkSession, base: str) -> DataFrame:
    """The 10, 20 and 40 stations nearest each provider's pivot station."""
    return st.nearest_stations(inputs.feed_catalogue(spark, base), SUBSET_SIZES)


def subset_distances(spark: SparkSession, base: str) -> DataFrame:
    """Distances within each nearest-station subset, re-ranked."""
    cat = inputs.feed_catalogue(spark, base)
    return st.subset_distances(cat, st.nearest_stations(cat, SUBSET_SIZES))


def observed_station_ids(spark: SparkSession, base: str) -> DataFrame:
    """Distinct station ids per snapshot city with reading counts and time range."""
    return st.observed_station_ids(read_table(spark, base, "dock_readings"))


def station_catalogue_history(spark: SparkSession, base: str) -> DataFrame:
    """Latest valid version of every observed snapshot-city station."""
    return inputs.history_catalogue(spark, base)


def history_station_distances(spark: SparkSession, base: str) -> DataFrame:
    """Haversine metres between every ordered pair of a city's stations, ranked."""
    cat = inputs.history_catalogue(spark, base)
    d = st.station_distances(cat, "city", "station_id")
    return d.select("city", "src", "dst", "meters", "rank")


def coordinate_repair(spark: SparkSession, base: str) -> DataFrame:
    """Station versions with out-of-range coordinates repaired from earlier versions."""
    return st.coordinate_repair(read_table(spark, base, "station_versions"))

"""Demand dataset queries: 4-hour start and end counts, net demand and its frames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from velotide.operators import demand as dm
from velotide.operators import stations as st
from velotide.plans import inputs
from velotide.profiles import SUBSET_SIZES


def bucket_counts(spark: SparkSession, base: str) -> DataFrame:
    return dm.bucket_counts(inputs.parsed_trips(spark, base))


def demand_bucket_counts(spark: SparkSession, base: str) -> DataFrame:
    """Starts and ends per provider, 4-hour bucket and station, with calendar parts."""
    return dm.with_calendar(bucket_counts(spark, base))


def net_demand(spark: SparkSession, base: str) -> DataFrame:
    """Started, ended and net rides per bucket and station, with capacity."""
    return dm.net_demand(bucket_counts(spark, base), inputs.feed_catalogue(spark, base))


def capacity_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Every bucket count with its station's capacity and name, if known."""
    return dm.capacity_lookup(bucket_counts(spark, base), inputs.feed_catalogue(spark, base))


def missing_station_report(spark: SparkSession, base: str) -> DataFrame:
    """Stations named in trips but unknown to the catalogue, with their bucket count."""
    return dm.missing_station_report(net_demand(spark, base))


def over_capacity_stations(spark: SparkSession, base: str) -> DataFrame:
    """Known stations whose net demand exceeds capacity in some bucket."""
    return dm.over_capacity_stations(net_demand(spark, base))


def demand_dataset(spark: SparkSession, base: str) -> DataFrame:
    """Frames per active bucket of the known stations that fit their capacity."""
    return dm.demand_frames(dm.with_keep(net_demand(spark, base)))


def subset_demand_dataset(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """The demand dataset cut to the ``n`` stations nearest each provider's pivot;
    buckets left without a station are dropped and the rest renumbered."""
    cat = inputs.feed_catalogue(spark, base)
    near = (st.nearest_stations(cat, SUBSET_SIZES if n in SUBSET_SIZES else (n,))
            .where(f"n = {int(n)}").selectExpr("provider", "station_key AS station"))
    flagged = dm.with_keep(net_demand(spark, base)).join(near, ["provider", "station"],
                                                          "left_semi")
    return dm.demand_frames(flagged, keep_empty=False)


def station_daily_balance(spark: SparkSession, base: str) -> DataFrame:
    """Trips started and ended per provider, day and station over the trip table, and
    the net change in docked bikes they cause."""
    return dm.daily_balance(inputs.trips(spark, base))

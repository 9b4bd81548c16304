"""Occupancy dataset queries over dock snapshots."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velotide.operators import occupancy as oc
from velotide.plans import inputs
from velotide.profiles import OCCUPANCY_SPLITS
from velotide.sources.tables import read_table


def ingest_snapshots(spark: SparkSession, base: str) -> DataFrame:
    """Dock readings as typed snapshots, every reading kept once."""
    return oc.ingest_snapshots(read_table(spark, base, "dock_readings"))


def differences(spark: SparkSession, base: str) -> DataFrame:
    return oc.differences(ingest_snapshots(spark, base), inputs.history_catalogue(spark, base))


def occupancy_changes(spark: SparkSession, base: str) -> DataFrame:
    """The last non-zero change in parked bikes per city, bin and station."""
    return oc.last_changes(differences(spark, base))


def occupancy_net_change(spark: SparkSession, base: str) -> DataFrame:
    """The net change in parked bikes per city, bin and station."""
    return oc.net_changes(differences(spark, base))


def _cities(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "dock_readings").select("city").distinct()


def occupancy_frames(spark: SparkSession, base: str) -> DataFrame:
    """Every bin per city with the number of stations that changed in it."""
    return oc.frames(_cities(spark, base), occupancy_changes(spark, base))


def occupancy_dataset_document(spark: SparkSession, base: str) -> DataFrame:
    """One record per city and bin with each changed station's last change."""
    return oc.documents(_cities(spark, base), occupancy_changes(spark, base))


def occupancy_between(spark: SparkSession, base: str, start: datetime, end: datetime) -> DataFrame:
    """The occupancy dataset of every city for one date range, with indexes from 0.

    Only readings of the range count, so a station's first one is its baseline.
    """
    catalogue = inputs.history_catalogue(spark, base)
    changes = oc.last_changes(oc.differences(ingest_snapshots(spark, base), catalogue, start, end))
    return oc.dataset(catalogue, changes, start, end)


def occupancy_split_datasets(spark: SparkSession, base: str) -> DataFrame:
    """Separate training and evaluation datasets; no change spans the two ranges."""
    parts = [occupancy_between(spark, base, s.start, s.end).withColumn("split", F.lit(s.name))
             for s in OCCUPANCY_SPLITS]
    return reduce(DataFrame.unionByName, parts).select(
        "city", "split", "index", "date", "n_stations", "stations")


def occupancy_hourly_profile(spark: SparkSession, base: str) -> DataFrame:
    """Mean change in parked bikes per city, station and hour of day, to compare rhythms."""
    return oc.hourly_profile(occupancy_changes(spark, base))


def station_outage_spells(spark: SparkSession, base: str) -> DataFrame:
    """When each station had no bike to rent or no free dock, and for how long."""
    return oc.outage_spells(ingest_snapshots(spark, base))


def occupancy_dataset_all_cities(spark: SparkSession, base: str) -> DataFrame:
    """Changes of every city in one table, with each city's station count."""
    counts = (inputs.history_catalogue(spark, base).groupBy("city")
              .agg(F.count(F.lit(1)).alias("n_city_stations")))
    return occupancy_changes(spark, base).join(counts, "city")


def snapshot_gap_report(spark: SparkSession, base: str) -> DataFrame:
    """Per station: slots without a reading, repeated and conflicting readings."""
    return oc.gap_report(read_table(spark, base, "dock_readings"))

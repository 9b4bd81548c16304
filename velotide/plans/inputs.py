"""Shared building blocks of the query plans: trips and station catalogues."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from velotide.operators import stations as st
from velotide.operators import trips as tr
from velotide.sources.tables import read_table


def trips(spark: SparkSession, base: str) -> DataFrame:
    """The ingested trip table (stop strictly after start)."""
    return tr.ingest_trips(read_table(spark, base, "trip_records"),
                           read_table(spark, base, "trip_file_lines"))


def parsed_trips(spark: SparkSession, base: str) -> DataFrame:
    """Every parsed trip, each ride once, before the stop-after-start rule."""
    return tr.parsed_trips(read_table(spark, base, "trip_records"),
                           read_table(spark, base, "trip_file_lines"))


def feed_catalogue(spark: SparkSession, base: str) -> DataFrame:
    """Station catalogue of the trip providers (with ``feed_pos`` for ordering)."""
    return st.station_catalogue_feed(read_table(spark, base, "dock_stations"))


def history_catalogue(spark: SparkSession, base: str) -> DataFrame:
    """Station catalogue of the snapshot cities."""
    readings = read_table(spark, base, "dock_readings")
    return st.station_catalogue_history(read_table(spark, base, "station_versions"),
                                        st.observed_station_ids(readings))

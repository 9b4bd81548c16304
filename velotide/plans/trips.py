"""Trip ingest and trip audits as queries over a folder of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from velotide.operators import trips as tr
from velotide.plans import inputs
from velotide.sources.legacy_lines import legacy_rejects
from velotide.session import run_folder
from velotide.sinks.rechunk import rechunk_trip_records
from velotide.sources.tables import read_table


def ingest_trips(spark: SparkSession, base: str) -> DataFrame:
    """Modern rows and legacy lines as one trip table with whole-second durations."""
    return inputs.trips(spark, base)


def legacy_line_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Legacy lines ingest cannot parse, with reason 'fields' or 'time'."""
    return legacy_rejects(read_table(spark, base, "trip_file_lines"))


def late_trip_rows(spark: SparkSession, base: str) -> DataFrame:
    """Rows per provider and file period, and how many started in an earlier month."""
    return tr.late_trip_rows(read_table(spark, base, "trip_records"))


def trip_duration_check(spark: SparkSession, base: str) -> DataFrame:
    """How the total-seconds and the day-dropping durations differ per provider."""
    return tr.trip_duration_check(inputs.trips(spark, base))


def identifier_audit(spark: SparkSession, base: str) -> DataFrame:
    """Both station ends of every raw trip row classed as empty, nan, missing or valid."""
    return tr.identifier_audit(read_table(spark, base, "trip_records"),
                               read_table(spark, base, "trip_file_lines"),
                               inputs.feed_catalogue(spark, base))


def station_field_audit(spark: SparkSession, base: str) -> DataFrame:
    """Which feed field each provider's trip files refer to: ends found under each field."""
    return tr.station_field_audit(read_table(spark, base, "trip_records"),
                                  read_table(spark, base, "trip_file_lines"),
                                  read_table(spark, base, "dock_stations"))


def approx_active_stations(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct stations with a trip start or end, per provider and day."""
    return tr.active_stations_per_day(inputs.trips(spark, base))


def rechunk_trip_files(spark: SparkSession, base: str) -> DataFrame:
    """Every trip source file rewritten as CSV chunks of at most 10,000 rows per
    provider and month, in a new folder under the shared checkpoint root; returns the
    rows and chunks written per provider and period."""
    out = run_folder(spark, "rechunk_trip_files")
    return rechunk_trip_records(spark, read_table(spark, base, "trip_records"), out)

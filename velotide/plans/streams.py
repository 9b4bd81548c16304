"""Streaming queries: run each job over the stored tables to the end of its input and
return the table it maintains. Outputs and checkpoints live in a new run folder under
the shared checkpoint root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velotide.plans import inputs
from velotide.session import run_folder
from velotide.sources.tables import table_path
from velotide.streaming import jobs


def streaming_trip_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Trips ingested from streams of modern rows and legacy lines."""
    out = run_folder(spark, "streaming_trip_ingest")
    jobs.await_all(jobs.start_trip_ingest(spark, table_path(base, "trip_records"),
                                          table_path(base, "trip_file_lines"), out))
    return jobs.trip_result(spark, out).select(
        "ride_id", "provider", "period", "start_time", "stop_time", "start_station_id",
        "stop_station_id", "duration_s")


def streaming_snapshot_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Dock readings appended to the snapshot table as they arrive."""
    out = run_folder(spark, "streaming_snapshot_ingest")
    jobs.await_all(jobs.start_snapshot_ingest(spark, table_path(base, "dock_readings"), out))
    return jobs.snapshot_result(spark, out).select(
        "city", "station_id", "ts", "capacity", "bikes", "ebikes", "empty_slots", "source_order")


def streaming_weather_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Weather observations deduplicated across batches."""
    out = run_folder(spark, "streaming_weather_ingest")
    jobs.await_all(jobs.start_weather_ingest(spark, table_path(base, "weather_obs"), out))
    return jobs.weather_result(spark, out)


def streaming_demand_counts(spark: SparkSession, base: str) -> DataFrame:
    """4-hour start and end counts accumulated from a trip stream."""
    out = run_folder(spark, "streaming_demand_counts")
    jobs.await_all(jobs.start_demand_counts(spark, table_path(base, "trip_records"),
                                            table_path(base, "trip_file_lines"), out))
    return jobs.demand_result(spark, out)


def streaming_flow_counts(spark: SparkSession, base: str) -> DataFrame:
    """10-minute arrival and still-riding departure counts from a trip stream."""
    out = run_folder(spark, "streaming_flow_counts")
    cat = inputs.feed_catalogue(spark, base).select("provider", "station_key")
    jobs.await_all(jobs.start_flow_counts(spark, table_path(base, "trip_records"),
                                          table_path(base, "trip_file_lines"), cat, out))
    return jobs.flow_result(spark, out)


def streaming_occupancy_changes(spark: SparkSession, base: str) -> DataFrame:
    """Occupancy changes maintained while readings stream in."""
    out = run_folder(spark, "streaming_occupancy_changes")
    jobs.await_all(jobs.start_occupancy_changes(spark, table_path(base, "dock_readings"),
                                                inputs.history_catalogue(spark, base), out))
    res = jobs.occupancy_result(spark, out)
    return res.select("city", "index", "station_id", F.col("change").cast("int"))

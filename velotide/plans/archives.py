"""Ingest trip files from the zipped monthly archives that providers publish."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velotide.functions.ids import clean_station_id, period_of_file, provider_of_file
from velotide.operators.trips import with_duration
from velotide.sinks.tables import read_written, write_trips
from velotide.sources.archives import read_archived_rows

_COLUMNS = ("ride_id", "started_at", "ended_at", "start_station_id", "end_station_id")


def ingest_archives(spark: SparkSession, archives: str | list[str], out: str) -> DataFrame:
    """Store the trips of the archives under ``out`` and account for every file.

    The trip table is written by provider and source period. Returns, per provider and
    ``source_file``: ``n_rows`` in the file, ``n_trips`` (different rides that stop after they start),
    ``n_open_trips`` (those without a station at one end or both) and their ``ride_seconds``.
    """
    rows = read_archived_rows(spark, archives, _COLUMNS).withColumn(
        "provider", provider_of_file(F.col("source_file")))
    files = f"{out}/files"
    # Each ride once, with the number of its rows; a busy file is summed up in pieces.
    rides = (rows.groupBy("provider", "source_file", *_COLUMNS).agg(F.count("*").alias("copies"))
             .select("provider", "source_file", "ride_id", "copies",
                     period_of_file(F.col("source_file")).alias("period"),
                     F.col("started_at").try_cast("timestamp_ntz").alias("start_time"),
                     F.col("ended_at").try_cast("timestamp_ntz").alias("stop_time"),
                     clean_station_id(F.col("start_station_id")).alias("start_station_id"),
                     clean_station_id(F.col("end_station_id")).alias("stop_station_id")))
    rides = with_duration(rides)
    write_trips(rides, files)
    rides = read_written(spark, files, rides)
    trip = F.coalesce(F.col("stop_time") > F.col("start_time"), F.lit(False))
    write_trips(rides.where(trip).drop("copies", "source_file"), f"{out}/trips")
    is_open = F.col("start_station_id").isNull() | F.col("stop_station_id").isNull()
    return rides.groupBy("provider", "source_file").agg(
        F.sum("copies").alias("n_rows"), F.count_if(trip).alias("n_trips"),
        F.count_if(trip & is_open).alias("n_open_trips"),
        F.coalesce(F.sum(F.when(trip, F.col("duration_s"))), F.lit(0)).alias("ride_seconds"))

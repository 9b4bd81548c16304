"""Read the stored source tables by name from a base folder.

Each table is one Parquet dataset ``<base>/<name>.parquet``. Reads are lazy, so the
projections and filters of the operators reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SOURCE_TABLES = (
    "trip_records", "trip_file_lines", "dock_stations", "fleet_stats",
    "station_versions", "dock_readings", "weather_obs", "postal_areas", "system_summary",
)


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))

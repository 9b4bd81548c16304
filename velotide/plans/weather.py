"""Weather queries: ingest, per-bin records, gap flags and statistics."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from velotide.operators import weather as wx
from velotide.sources.tables import read_table


def ingest_weather(spark: SparkSession, base: str) -> DataFrame:
    """Successful hourly observations with UTC instant and local hour key."""
    return wx.ingest_weather(read_table(spark, base, "weather_obs"))


def _cities(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "weather_obs").select("city").distinct()


def weather_frames(spark: SparkSession, base: str) -> DataFrame:
    """The weather record of every 10-minute flow bin, carried forward over gaps."""
    return wx.weather_frames(_cities(spark, base), ingest_weather(spark, base))


def weather_between(spark: SparkSession, base: str, start: datetime, end: datetime,
                    width_s: int) -> DataFrame:
    """The weather record of every bin of a date range; nothing is carried in from before it."""
    return wx.weather_records(_cities(spark, base), ingest_weather(spark, base), start, end, width_s)


def weather_gap_flags(spark: SparkSession, base: str) -> DataFrame:
    """Local hours where the lookup has failed more than twice in a row."""
    return wx.weather_gap_flags(_cities(spark, base), ingest_weather(spark, base))


def weather_stats(spark: SparkSession, base: str) -> DataFrame:
    """Distinct conditions and temperature and wind ranges per weather city."""
    return wx.weather_stats(ingest_weather(spark, base))


def weather_failures(spark: SparkSession, base: str) -> DataFrame:
    """Failed weather responses per city, reported beside the ingest."""
    return wx.failed_responses(read_table(spark, base, "weather_obs"))

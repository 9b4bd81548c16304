"""Hourly weather: ingest, per-bin lookup by local hour, gap flags and statistics.

A bin looks up the observation whose local hour key (``yyyy-MM-dd HH``) equals the
key of the bin's label, so a 00:00 bin can take a 00:51 observation. Bins without a
match carry the previous bin's whole record forward; null fields of a matched
record stay null.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velotide.functions import timegrid as tg
from velotide.profiles import FLOW_BIN_SECONDS, FLOW_END, FLOW_START

RECORD_FIELDS = ("condition", "temperature", "wind_speed")


def ingest_weather(weather_obs: DataFrame) -> DataFrame:
    """Successful observations, one per (city, obs_id, instant), smallest obs_row kept.

    ``time_utc`` is the instant; ``time_str`` is its wall-clock hour in the city's
    zone, so the repeated autumn hour gives two instants with one key.
    """
    ok = weather_obs.where((F.col("status_code") == 200) & F.col("valid_time_gmt").isNotNull())
    kept = (ok.groupBy("city", "obs_id", "valid_time_gmt")
            .agg(F.min_by(F.struct("obs_name", "time_zone", "temp", "wspd", "wx_phrase",
                                   "obs_row"), F.col("obs_row")).alias("o")))
    utc_wall = F.timestamp_add("SECOND", F.col("valid_time_gmt"), tg.ntz(tg.EPOCH))
    local = F.convert_timezone(F.lit("UTC"), F.col("o.time_zone"), utc_wall)
    return kept.select(
        "city", F.col("obs_id").alias("station_id"), F.col("o.obs_name").alias("station_name"),
        F.timestamp_seconds("valid_time_gmt").alias("time_utc"),
        tg.hour_key(local).alias("time_str"), F.col("o.time_zone").alias("time_timezone"),
        F.col("o.temp").alias("temperature"), F.col("o.wspd").alias("wind_speed"),
        F.col("o.wx_phrase").alias("condition"), F.col("o.obs_row").alias("source_order"))


def failed_responses(weather_obs: DataFrame) -> DataFrame:
    """Per city: responses whose status is not 200, their distinct status codes, and
    the range of response positions they span (to locate outages)."""
    return (weather_obs.where(F.col("status_code") != 200).groupBy("city")
            .agg(F.count(F.lit(1)).alias("n_failed"),
                 F.sort_array(F.collect_set("status_code")).alias("status_codes"),
                 F.min("obs_row").alias("first_row"), F.max("obs_row").alias("last_row")))


def hourly_records(weather: DataFrame) -> DataFrame:
    """The first stored observation (smallest source_order) per city and hour key."""
    return (weather.groupBy("city", "time_str")
            .agg(F.min_by(F.struct(*RECORD_FIELDS), F.col("source_order")).alias("record")))


def bin_keys(cities: DataFrame, start: datetime = FLOW_START, end: datetime = FLOW_END,
             width_s: int = FLOW_BIN_SECONDS) -> DataFrame:
    """Every bin per city with its local hour key."""
    n = tg.n_bins(start, end, width_s)
    return (tg.spine(cities.select("city").distinct(), n)
            .withColumn("hour_key", tg.hour_key(tg.bin_start(start, width_s, F.col("index")))))


def weather_records(cities: DataFrame, weather: DataFrame, start: datetime = FLOW_START,
                    end: datetime = FLOW_END, width_s: int = FLOW_BIN_SECONDS) -> DataFrame:
    """Per provider (weather city) and bin: the matched or carried ``weather`` record, null
    before the first match, and whether the bin itself was ``matched``.

    The fill runs on the spine (bins), never on observations, and the window is
    partitioned by city: its size is the number of bins, a parameter of the dataset.
    """
    keyed = bin_keys(cities, start, end, width_s)
    joined = keyed.join(hourly_records(weather).withColumnRenamed("time_str", "hour_key"),
                        ["city", "hour_key"], "left")
    w = (Window.partitionBy("city").orderBy("index")
         .rowsBetween(Window.unboundedPreceding, 0))
    return joined.select(F.col("city").alias("provider"), "index",
                         F.last("record", ignorenulls=True).over(w).alias("weather"),
                         F.col("record").isNotNull().alias("matched"))


def weather_frames(cities: DataFrame, weather: DataFrame, start: datetime = FLOW_START,
                   end: datetime = FLOW_END, width_s: int = FLOW_BIN_SECONDS) -> DataFrame:
    """``weather_records`` with the record's fields as columns."""
    return weather_records(cities, weather, start, end, width_s).select(
        "provider", "index", *[F.col(f"weather.{f}").alias(f) for f in RECORD_FIELDS], "matched")


def weather_gap_flags(cities: DataFrame, weather: DataFrame, start: datetime = FLOW_START,
                      end: datetime = FLOW_END, width_s: int = FLOW_BIN_SECONDS) -> DataFrame:
    """Per provider and visited hour key: consecutive unmatched keys ending there."""
    hours = bin_keys(cities, start, end, width_s).select("city", "hour_key").distinct()
    found = weather.select("city", F.col("time_str").alias("hour_key")).distinct() \
        .withColumn("matched", F.lit(True))
    marked = (hours.join(found, ["city", "hour_key"], "left")
              .withColumn("matched", F.coalesce(F.col("matched"), F.lit(False))))
    order = Window.partitionBy("city").orderBy("hour_key")
    pos = marked.withColumn("_pos", F.row_number().over(order))
    last_hit = F.last(F.when(F.col("matched"), F.col("_pos")), ignorenulls=True).over(
        order.rowsBetween(Window.unboundedPreceding, 0))
    run = F.when(F.col("matched"), F.lit(0)).otherwise(F.col("_pos") - F.coalesce(last_hit, F.lit(0)))
    return pos.select(F.col("city").alias("provider"), "hour_key", "matched",
                      run.cast("int").alias("missing_run")) \
        .withColumn("flagged", F.col("missing_run") > 2)


def weather_stats(weather: DataFrame) -> DataFrame:
    """Distinct conditions and temperature and wind ranges per city."""
    return (weather.groupBy("city")
            .agg(F.sort_array(F.collect_set("condition")).alias("conditions"),
                 F.max("temperature").alias("max_temperature"),
                 F.min("temperature").alias("min_temperature"),
                 F.max("wind_speed").alias("max_wind_speed"),
                 F.min("wind_speed").alias("min_wind_speed")))

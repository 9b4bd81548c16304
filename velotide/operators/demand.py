"""Station demand in 4-hour buckets.

Starts are counted in the bucket of the start time at the start station, ends in
the bucket of the stop time at the stop station. Counts come from one hash
aggregation over all trips; any later merge of partial counts sums them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velotide.functions import timegrid as tg
from velotide.profiles import DEMAND_BUCKET_SECONDS


def bucket_counts(trips: DataFrame, width_s: int = DEMAND_BUCKET_SECONDS) -> DataFrame:
    """Per (provider, bucket, station, operation): the number of starts or ends."""
    start = F.struct(tg.bucket_start(width_s, F.col("start_time")).alias("date"),
                     F.col("start_station_id").alias("station"), F.lit("start").alias("operation"))
    end = F.struct(tg.bucket_start(width_s, F.col("stop_time")).alias("date"),
                   F.col("stop_station_id").alias("station"), F.lit("end").alias("operation"))
    events = (trips.select("provider", F.inline(F.array(start, end)))
              .where(F.col("station").isNotNull() & (F.col("station") != "")))
    return (events.groupBy("provider", "date", "station", "operation")
            .agg(F.count(F.lit(1)).alias("value")))


def with_calendar(counts: DataFrame) -> DataFrame:
    """Add month, day, weekday (Monday = 0) and hour of the bucket start."""
    d = F.col("date")
    return counts.select("provider", "date", F.month(d).alias("month"),
                         F.dayofmonth(d).alias("day"), F.weekday(d).alias("weekday"),
                         F.hour(d).alias("hour"), "station", "operation", "value")


def capacity_lookup(counts: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Every count with its station's capacity and name; ``known`` if found."""
    cat = catalogue.select("provider", F.col("station_key").alias("station"), "capacity", "name",
                           F.lit(True).alias("_found"))
    return (counts.join(cat, ["provider", "station"], "left")
            .select("provider", "date", "station", "operation", "value", "capacity", "name",
                    F.coalesce(F.col("_found"), F.lit(False)).alias("known")))


def net_demand(counts: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Started and ended rides, their difference, and capacity per bucket and station."""
    op, v = F.col("operation"), F.col("value")
    per_station = (counts.groupBy("provider", "date", "station")
                   .agg(F.coalesce(F.sum(F.when(op == "start", v)), F.lit(0)).cast("long")
                        .alias("started_rides"),
                        F.coalesce(F.sum(F.when(op == "end", v)), F.lit(0)).cast("long")
                        .alias("ended_rides")))
    cap = catalogue.select("provider", F.col("station_key").alias("station"), "capacity")
    return (per_station.join(cap, ["provider", "station"], "left")
            .select("provider", "date", "station", "started_rides", "ended_rides",
                    (F.col("started_rides") - F.col("ended_rides")).alias("slots_necessary"),
                    "capacity"))


def missing_station_report(net: DataFrame) -> DataFrame:
    """Unknown stations (absent from the catalogue or without a capacity, so their
    ``capacity`` in ``net`` is null) and the number of buckets each appears in."""
    return (net.where(F.col("capacity").isNull())
            .groupBy("provider", "station")
            .agg(F.count(F.lit(1)).alias("n_buckets")))


def over_capacity_stations(net: DataFrame) -> DataFrame:
    """Known stations whose |net demand| exceeds capacity in some bucket."""
    excess = F.abs(F.col("slots_necessary")) - F.col("capacity")
    return (net.where(F.col("capacity").isNotNull() & (excess > 0))
            .groupBy("provider", "station")
            .agg(F.count(F.lit(1)).alias("n_buckets_over"),
                 F.max(excess).cast("long").alias("worst_excess"),
                 F.min("date").alias("first_date")))


def with_keep(net: DataFrame) -> DataFrame:
    """Add ``keep``: the station is known and never needs more slots than its capacity
    in any bucket (equal is allowed).

    The window spans one station's buckets (six a day), not its trips, so a busy
    station is no larger here than a quiet one.
    """
    over = F.col("capacity").isNotNull() & (F.abs(F.col("slots_necessary")) > F.col("capacity"))
    ever_over = F.max(over).over(Window.partitionBy("provider", "station"))
    return net.withColumn("keep", F.col("capacity").isNotNull() & ~ever_over)


ENTRY_TYPE = ("struct<started_rides:bigint,ended_rides:bigint,capacity:int,"
              "slots_necessary:bigint>")


def demand_frames(flagged: DataFrame, keep_empty: bool = True) -> DataFrame:
    """One frame per (provider, bucket), densely indexed by date, mapping each kept
    station to its counts.

    With ``keep_empty`` every bucket of ``flagged`` is a frame, even if all its
    stations were left out; otherwise only buckets with a kept station. Left-out rows
    contribute no map entry. Only the dates are numbered in one task per provider (six a
    day), and the numbers joined to the station maps, which stay spread out.
    """
    entry = F.when(F.col("keep"), F.struct(
        F.col("station"),
        F.struct("started_rides", "ended_rides", "capacity", "slots_necessary")
        .cast(ENTRY_TYPE)))
    rows = flagged if keep_empty else flagged.where(F.col("keep"))
    per_bucket = (rows.groupBy("provider", "date")
                  .agg(F.map_from_entries(F.collect_list(entry)).alias("stations")))
    w = Window.partitionBy("provider").orderBy("date")
    numbers = rows.select("provider", "date").distinct().select(
        "provider", "date", (F.row_number().over(w) - 1).cast("long").alias("index"))
    return per_bucket.join(numbers, ["provider", "date"]).select(
        "provider", "index",
        tg.spaced_label(F.col("date")).alias("date"),
        F.size("stations").cast("long").alias("n_stations"), "stations")


def daily_balance(trips: DataFrame) -> DataFrame:
    """Per (provider, day, station): trips started, trips ended and the net change
    (ended minus started), the daily rebalancing need of a station.

    Each trip emits a start event (start day, start station) and an end event (stop
    day, stop station); null or empty ids are not counted. One hash aggregation with
    map-side combining, so a very busy station is summed in pieces.
    """
    start = F.struct(F.to_date("start_time").alias("day"),
                     F.col("start_station_id").alias("station"),
                     F.lit(1).alias("s"), F.lit(0).alias("e"))
    end = F.struct(F.to_date("stop_time").alias("day"),
                   F.col("stop_station_id").alias("station"),
                   F.lit(0).alias("s"), F.lit(1).alias("e"))
    events = (trips.select("provider", F.inline(F.array(start, end)))
              .where(F.col("station").isNotNull() & (F.col("station") != "")))
    return (events.groupBy("provider", "day", "station")
            .agg(F.sum("s").cast("long").alias("n_started"),
                 F.sum("e").cast("long").alias("n_ended"))
            .withColumn("net", F.col("n_ended") - F.col("n_started")))
